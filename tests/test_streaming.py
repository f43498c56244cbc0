"""Streaming jobs over files that arrive in several batches, with a stop and restart."""

import os

from pyspark.sql import functions as F

from fixtures import ts
from sales_mart import model
from sales_mart.plans import star_tables
from sales_mart.session import fresh_location
from sales_mart.sources.lake import read_lake_table
from sales_mart.sources.tables import Sources
from sales_mart.streaming import daily_revenue, fact_stream, orders_ingest


def _land(spark, rows_df, folder, k):
    rows_df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"arrival={k:04d}"))


def _order(oid, status, when):
    return (oid, "c1", status, ts(when), None, None, None, ts("2018-05-01 00:00:00"))


def test_orders_ingest_drops_resent_ids_across_restarts(spark):
    schema = model.stored_schema(model.ORDERS)
    incoming = fresh_location(spark, "t-incoming")
    lake_dir = fresh_location(spark, "t-lake")
    ck = fresh_location(spark, "t-ck")
    # made-up orders: o1 is re-sent later with another status, o0 has no id
    _land(spark, spark.createDataFrame([_order("o1", "created", "2018-04-01 10:00:00"),
                                        _order("o2", "created", "2018-04-01 11:00:00")], schema), incoming, 0)
    _land(spark, spark.createDataFrame([_order("o3", "created", "2018-03-30 09:00:00"),
                                        _order(None, "created", "2018-04-01 12:00:00")], schema), incoming, 1)
    orders_ingest.ingest_order_stream(spark, incoming, lake_dir, ck)
    _land(spark, spark.createDataFrame([_order("o1", "delivered", "2018-04-01 10:00:00"),
                                        _order("o4", "created", "2018-04-02 08:00:00")], schema), incoming, 2)
    orders_ingest.ingest_order_stream(spark, incoming, lake_dir, ck)
    orders_ingest.ingest_order_stream(spark, incoming, lake_dir, ck)
    got = {r.order_id: r.order_status for r in read_lake_table(spark, lake_dir, model.ORDERS).collect()}
    assert got == {"o1": "created", "o2": "created", "o3": "created", "o4": "created"}


def _land_items(spark, sf_dir, incoming, parts):
    items = spark.read.parquet(Sources(spark, sf_dir).path(model.ITEMS))
    n = items.count()
    items = items.withColumn("__k", F.floor(F.col("_metadata.row_index") * parts / n))
    for k in range(parts):
        _land(spark, items.where(F.col("__k") == k).drop("__k"), incoming, k)


def test_fact_stream_equals_batch_fact(spark, sf_small):
    incoming = fresh_location(spark, "t-items")
    fact_dir, ck = fresh_location(spark, "t-fact"), fresh_location(spark, "t-fact-ck")
    _land_items(spark, sf_small, incoming, 3)
    tables = Sources(spark, sf_small).bundle()
    fact_stream.build_fact_stream(spark, incoming, tables, fact_dir, ck)
    fact_stream.build_fact_stream(spark, incoming, tables, fact_dir, ck)
    # A replayed batch adds nothing, and a folder that a stopped batch left is not read.
    fact_stream.append_facts(tables[model.ITEMS], 1, tables, fact_dir)
    star_tables.fact_sales(spark, sf_small).write.parquet(f"{fact_dir}/batch-3-stopped")
    got = fact_stream.read_fact(spark, fact_dir)
    want = star_tables.fact_sales(spark, sf_small)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_daily_revenue_stream_counts_each_item_once(spark, sf_small):
    incoming = fresh_location(spark, "t-rev-items")
    out, ck = fresh_location(spark, "t-rev"), fresh_location(spark, "t-rev-ck")
    _land_items(spark, sf_small, incoming, 3)
    s = Sources(spark, sf_small)
    daily_revenue.run_daily_revenue(spark, incoming, s.orders, out, ck)
    daily_revenue.run_daily_revenue(spark, incoming, s.orders, out, ck)
    got = daily_revenue.read_daily_revenue(spark, out)
    dated = s.orders.where(F.col("order_purchase_timestamp").isNotNull())
    want = (s.items.join(dated, "order_id").groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date"))
            .agg(F.count(F.lit(1)).alias("item_rows"), F.sum("price").alias("revenue"),
                 F.sum("freight_value").alias("freight"), F.countDistinct("order_id").alias("orders")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _review(rid, oid, score, created):
    return (rid, oid, score, None, "made-up review text", ts(created), ts(created))


def test_low_review_alert_counts_repeats_once(spark):
    from sales_mart.streaming import review_alerts
    schema = model.stored_schema(model.REVIEWS)
    incoming = fresh_location(spark, "t-reviews")
    out, ck = fresh_location(spark, "t-alerts"), fresh_location(spark, "t-alerts-ck")
    # made-up data: seller s1 gets three low reviews on one day (one sent twice), s2 only two
    items = spark.createDataFrame([("o1", "1", "p1", "s1", None, 10.0, 1.0), ("o2", "1", "p1", "s1", None, 10.0, 1.0),
                                   ("o3", "1", "p1", "s1", None, 10.0, 1.0), ("o3", "2", "p2", "s2", None, 5.0, 1.0),
                                   ("o4", "1", "p2", "s2", None, 5.0, 1.0)], model.stored_schema(model.ITEMS))
    first = [_review("r1", "o1", 1, "2018-05-01 00:00:00"), _review("r2", "o2", 2, "2018-05-01 00:00:00")]
    second = [_review("r2", "o2", 2, "2018-05-01 00:00:00"), _review("r3", "o3", 1, "2018-05-01 00:00:00"),
              _review("r4", "o4", 5, "2018-05-01 00:00:00")]
    _land(spark, spark.createDataFrame(first, schema), incoming, 0)
    review_alerts.run_low_review_alerts(spark, incoming, items, out, ck)
    _land(spark, spark.createDataFrame(second, schema), incoming, 1)
    review_alerts.run_low_review_alerts(spark, incoming, items, out, ck)
    got = [tuple(r) for r in review_alerts.read_alerts(spark, out).collect()]
    import datetime as dt
    assert got == [("s1", dt.date(2018, 5, 1), 3, 3)]
