"""The learning jobs on held-out data."""

from pyspark.sql import functions as F

from sales_mart.plans import models
from sales_mart.sources.tables import Sources


def _metrics(df):
    return {r.metric: r.value for r in df.collect()}


def test_low_review_model_beats_chance(spark, sf_medium):
    m = _metrics(models.low_review_model(spark, sf_medium))
    assert m["test_rows"] > 0 and m["auc"] > 0.55


def test_late_delivery_model_beats_chance(spark, sf_medium):
    m = _metrics(models.late_delivery_model(spark, sf_medium))
    assert m["test_rows"] > 0 and m["auc"] > 0.6


def test_forecast_horizon(spark, sf_small):
    s = Sources(spark, sf_small)
    last = models.daily_revenue_history(s).agg(F.max("day")).first()[0]
    forecast = models.daily_revenue_forecast(spark, sf_small).orderBy("forecast_date").collect()
    assert len(forecast) == 28
    assert forecast[0].forecast_date > last
    assert all(r.revenue_forecast >= 0 for r in forecast)


def test_forecast_beats_mean_on_held_out_weeks(spark, data_root):
    err = models.forecast_holdout_error(spark, f"{data_root}/sf0.1")
    assert err["model_mae"] < err["mean_mae"]


def test_segments_cover_every_person(spark, sf_small):
    seg = models.customer_segments(spark, sf_small)
    assert seg.where(F.col("segment").isNull()).count() == 0
    assert seg.select("customer_unique_id").distinct().count() == seg.count()
    assert seg.select("segment").distinct().count() <= 4
