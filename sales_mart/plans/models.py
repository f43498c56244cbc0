"""Learning jobs with Spark ML: low-review and late-delivery classifiers, a daily revenue
forecast and customer segments.

Features are built with DataFrame aggregations and joins; training runs distributed in
Spark ML. The classifiers report held-out quality next to a trivial baseline so a reader can
tell whether the model has learned anything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_mart.functions import dates, geo
from sales_mart.operators import common
from sales_mart.plans import geography
from sales_mart.session import checkpointed
from sales_mart.sources.tables import read_sources

P = common.PURCHASE
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"
SEED = 42


def _metrics(name: str, scored: DataFrame, label: str, train_rows: int) -> DataFrame:
    """Held-out metrics: rows, positive rate, ROC AUC, accuracy and the majority baseline."""
    spark = scored.sparkSession
    auc = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    agg = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(label)).alias("pos"),
                     F.avg((F.col("prediction") == F.col(label)).cast("double")).alias("acc")).first()
    n, pos, acc = agg["n"], agg["pos"] or 0.0, agg["acc"] or 0.0
    rows = [("train_rows", float(train_rows)), ("test_rows", float(n)), ("positive_rate", float(pos)),
            ("auc", float(auc)), ("accuracy", float(acc)), ("baseline_accuracy", float(max(pos, 1 - pos)))]
    return spark.createDataFrame([(name, m, v) for m, v in rows], "model string, metric string, value double")


def _fit_classifier(data: DataFrame, features: list[str], label: str, name: str,
                    categorical: list[str] | None = None) -> tuple[DataFrame, object]:
    categorical = categorical or []
    encoded = [f"{c}_vec" for c in categorical]
    stages = []
    if categorical:
        stages.append(OneHotEncoder(inputCols=categorical, outputCols=encoded, handleInvalid="keep"))
    stages += [VectorAssembler(inputCols=features + encoded, outputCol="raw_features", handleInvalid="keep"),
               StandardScaler(inputCol="raw_features", outputCol="features"),
               LogisticRegression(featuresCol="features", labelCol=label, weightCol="weight", maxIter=50,
                                  regParam=0.01)]
    data = checkpointed(data)  # read by every round of the fit
    train, test = data.randomSplit([0.8, 0.2], seed=SEED)
    # Balance the classes: each class weighs half of the training set.
    rate = train.agg(F.avg(label)).first()[0] or 0.5
    rate = min(max(rate, 1e-6), 1 - 1e-6)
    weight = F.when(F.col(label) == 1, 0.5 / rate).otherwise(0.5 / (1 - rate))
    model = Pipeline(stages=stages).fit(train.withColumn("weight", weight))
    train_rows = train.count()
    return _metrics(name, model.transform(test), label, train_rows), model


def order_review_features(s) -> DataFrame:
    """One row per reviewed order: delivery, price and freight facts and the low-review label."""
    o = s.orders
    items = s.items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").cast("double").alias("price_total"),
        F.sum("freight_value").cast("double").alias("freight_total"),
        F.countDistinct("seller_id").alias("sellers"))
    label = s.reviews.groupBy("order_id").agg(
        F.max((F.col("review_score") <= 2).cast("int")).cast("double").alias("low_review"))
    delay = dates.days_between_ts(F.col(DELIVERED), F.col(ESTIMATED))
    return (o.join(label, "order_id").join(items, "order_id", "left").select(
        "order_id", "low_review",
        F.coalesce(delay, F.lit(0.0)).alias("delay_days"),
        F.coalesce(dates.days_between_ts(F.col(DELIVERED), F.col(P)), F.lit(0.0)).alias("transit_days"),
        F.col(DELIVERED).isNull().cast("double").alias("not_delivered"),
        (F.coalesce(delay, F.lit(0.0)) > 0).cast("double").alias("late"),
        F.coalesce("items", F.lit(0)).cast("double").alias("items"),
        F.coalesce("price_total", F.lit(0.0)).alias("price_total"),
        F.coalesce("freight_total", F.lit(0.0)).alias("freight_total"),
        F.coalesce("sellers", F.lit(0)).cast("double").alias("sellers"),
        (F.coalesce("freight_total", F.lit(0.0)) / F.greatest(F.coalesce("price_total", F.lit(0.0)), F.lit(1.0)))
        .alias("freight_ratio")))


def low_review_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logistic regression predicting a review score of 2 or less from an order's delivery
    delay, transit time, item count, price and freight; held-out metrics."""
    s = read_sources(spark, source_dir)
    data = order_review_features(s)
    features = ["delay_days", "transit_days", "not_delivered", "late", "items", "price_total",
                "freight_total", "sellers", "freight_ratio"]
    metrics, _ = _fit_classifier(data, features, "low_review", "low_review")
    return metrics


def purchase_time_features(s) -> DataFrame:
    """Facts known when an order is placed, for delivered orders, with the late label."""
    o = s.orders.where((F.col("order_status") == "delivered") & F.col(DELIVERED).isNotNull()
                       & F.col(ESTIMATED).isNotNull() & F.col(P).isNotNull())
    products = s.products.select("product_id", "product_weight_g").distinct()
    cen = geography.centroids(s.geolocation)
    sellers = (s.sellers.select("seller_id", "seller_zip_code_prefix", "seller_state").distinct()
               .join(cen.withColumnRenamed("zip", "seller_zip_code_prefix")
                     .withColumnRenamed("lat", "s_lat").withColumnRenamed("lng", "s_lng"),
                     "seller_zip_code_prefix", "left"))
    items = (s.items.select("order_id", "product_id", "seller_id", "price", "freight_value")
             .join(products, "product_id", "left").join(sellers, "seller_id", "left")
             .groupBy("order_id").agg(
                 F.count(F.lit(1)).alias("items"), F.sum("price").cast("double").alias("price_total"),
                 F.sum("freight_value").cast("double").alias("freight_total"),
                 F.sum("product_weight_g").cast("double").alias("weight_g"),
                 F.countDistinct("seller_id").alias("sellers"),
                 F.avg("s_lat").alias("s_lat"), F.avg("s_lng").alias("s_lng"),
                 F.min("seller_state").alias("seller_state")))
    customers = (s.customers.select("customer_id", "customer_zip_code_prefix", "customer_state").distinct()
                 .join(cen.withColumnRenamed("zip", "customer_zip_code_prefix")
                       .withColumnRenamed("lat", "c_lat").withColumnRenamed("lng", "c_lng"),
                       "customer_zip_code_prefix", "left"))
    rows = o.join(items, "order_id").join(customers, "customer_id", "left")
    distance = geo.haversine_km(F.col("c_lat"), F.col("c_lng"), F.col("s_lat"), F.col("s_lng"))
    return rows.select(
        "order_id",
        (F.col(DELIVERED) > F.col(ESTIMATED)).cast("double").alias("late"),
        dates.days_between_ts(F.col(ESTIMATED), F.col(P)).alias("promised_days"),
        F.coalesce(distance, F.lit(-1.0)).alias("distance_km"),
        distance.isNull().cast("double").alias("no_distance"),
        (F.col("seller_state") == F.col("customer_state")).cast("double").alias("same_state"),
        F.col("items").cast("double").alias("items"), "price_total", "freight_total",
        F.coalesce("weight_g", F.lit(0.0)).alias("weight_g"), F.col("sellers").cast("double").alias("sellers"),
        F.month(P).cast("double").alias("month"), dates.iso_weekday(F.col(P)).cast("double").alias("weekday"))


def late_delivery_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logistic regression predicting, from facts known at purchase, whether a delivered order
    arrives after its estimated date; held-out metrics."""
    s = read_sources(spark, source_dir)
    data = purchase_time_features(s).na.fill(0.0)
    features = ["promised_days", "distance_km", "no_distance", "same_state", "items", "price_total",
                "freight_total", "weight_g", "sellers", "month", "weekday"]
    metrics, _ = _fit_classifier(data, features, "late", "late_delivery")
    return metrics


def daily_revenue_history(s) -> DataFrame:
    """Item revenue per purchase day on a gap-free calendar (days without sales are 0)."""
    cal = (s.orders.agg(F.min(F.to_date(P)).alias("lo"), F.max(F.to_date(P)).alias("hi"))
           .where(F.col("lo").isNotNull())
           .select("lo", F.explode(F.sequence("lo", "hi")).alias("day")))
    daily = (common.sale_rows(s.orders, s.items).where(F.col(P).isNotNull())
             .groupBy(F.to_date(P).alias("day")).agg(F.sum("price").cast("double").alias("revenue")))
    return cal.join(daily, "day", "left").select("day", "lo", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def _calendar_features(df: DataFrame, origin_col: str = "lo") -> DataFrame:
    return df.select("*", F.datediff("day", origin_col).cast("double").alias("t"),
                     (dates.iso_weekday(F.col("day")) - 1).cast("double").alias("weekday"))


def _trend_weekday_model(history: DataFrame):
    return Pipeline(stages=[
        OneHotEncoder(inputCols=["weekday"], outputCols=["weekday_vec"]),
        VectorAssembler(inputCols=["t", "weekday_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="revenue", regParam=0.0)]).fit(history)


def forecast_after(history: DataFrame, horizon_days: int) -> DataFrame:
    """Fit trend plus weekday effects on ``history`` (day, lo, revenue) and predict the
    ``horizon_days`` after its last day."""
    feats = _calendar_features(history)
    model = _trend_weekday_model(feats)
    future = (history.agg(F.max("day").alias("hi"), F.min("lo").alias("lo"))
              .select("lo", F.explode(F.sequence(F.date_add("hi", 1), F.date_add("hi", horizon_days)))
                      .alias("day")))
    return model.transform(_calendar_features(future)).select(
        F.col("day").alias("forecast_date"), F.greatest(F.col("prediction"), F.lit(0.0)).alias("revenue_forecast"))


def daily_revenue_forecast(spark: SparkSession, source_dir: str, horizon_days: int = 28) -> DataFrame:
    """Forecast item revenue for the ``horizon_days`` after the last purchase day with a linear
    trend plus weekday effects fitted on the gap-free daily history."""
    return forecast_after(daily_revenue_history(read_sources(spark, source_dir)), horizon_days)


def forecast_holdout_error(spark: SparkSession, source_dir: str, holdout_days: int = 28) -> dict[str, float]:
    """Mean absolute error over the last ``holdout_days`` of history when fitting on the days
    before them, for the model and for the training mean as a baseline."""
    history = daily_revenue_history(read_sources(spark, source_dir))
    cut = history.agg(F.date_sub(F.max("day"), holdout_days).alias("c")).first()["c"]
    train, test = history.where(F.col("day") <= cut), history.where(F.col("day") > cut)
    pred = forecast_after(train, holdout_days).withColumnRenamed("forecast_date", "day")
    mean = train.agg(F.avg("revenue")).first()[0]
    row = (test.join(pred, "day")
           .agg(F.avg(F.abs(F.col("revenue") - F.col("revenue_forecast"))).alias("model"),
                F.avg(F.abs(F.col("revenue") - F.lit(mean))).alias("mean")).first())
    return {"model_mae": row["model"], "mean_mae": row["mean"]}


def customer_segments(spark: SparkSession, source_dir: str, k: int = 4,
                      as_of: dt.date = dt.date(2018, 10, 1)) -> DataFrame:
    """K-means segments of persons over standardised recency, frequency and log spending."""
    s = read_sources(spark, source_dir)
    po = common.person_orders(s.orders, s.customers)
    m = po.groupBy("customer_unique_id").agg(F.max(P).alias("last_ts"), F.count(F.lit(1)).alias("frequency"))
    pay = (po.select("order_id", "customer_unique_id").join(s.payments.select("order_id", "payment_value"),
                                                            "order_id")
           .groupBy("customer_unique_id").agg(F.sum("payment_value").cast("double").alias("monetary")))
    rfm = (m.join(pay, "customer_unique_id", "left")
           .select("customer_unique_id",
                   F.datediff(F.lit(as_of), F.to_date("last_ts")).cast("double").alias("recency_days"),
                   F.col("frequency").cast("double").alias("frequency"),
                   F.coalesce("monetary", F.lit(0.0)).alias("monetary"))
           .withColumn("log_monetary", F.log1p(F.greatest(F.col("monetary"), F.lit(0.0)))))
    rfm = checkpointed(rfm)  # read by every round of the fit
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["recency_days", "frequency", "log_monetary"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=SEED)])
    model = pipeline.fit(rfm)
    return model.transform(rfm).select("customer_unique_id", F.col("segment").cast("int").alias("segment"),
                                       "recency_days", "frequency", "monetary")

