"""Exact order statistics and approximate aggregates against brute force."""

import statistics

from pyspark.sql import functions as F

from sales_mart.operators import common, ranking
from sales_mart.plans import customers, sales
from sales_mart.sources.tables import Sources


def test_global_position_is_the_sorted_rank(spark):
    df = spark.range(0, 5000, numPartitions=7).select(((F.col("id") * 7919) % 5000).alias("v"))
    got = {r.v: r.position for r in ranking.with_global_position(df.repartition(5), [F.col("v")]).collect()}
    assert got == {v: v + 1 for v in range(5000)}


def test_exact_median_per_group(spark):
    rows = [("a", float(x)) for x in (5, 1, 3)] + [("b", float(x)) for x in (4, 2, 8, 6)] + [("c", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r.m for r in ranking.exact_median(df, ["g"], "x", "m").collect()}
    assert got == {"a": 3.0, "b": 5.0}


def test_median_matches_statistics_module(spark, sf_small):
    orders = Sources(spark, sf_small).orders.where(F.col("order_approved_at").isNotNull())
    d = orders.select(common.month_of().alias("month"),
                      (F.unix_timestamp("order_approved_at") - F.unix_timestamp("order_purchase_timestamp"))
                      .cast("double").alias("x"))
    got = {r.month: r.m for r in ranking.exact_median(d, ["month"], "x", "m").collect()}
    by = {}
    for r in d.collect():
        by.setdefault(r.month, []).append(r.x)
    assert got == {k: statistics.median(v) for k, v in by.items()}


def test_approx_monthly_buyers_within_five_percent(spark, sf_medium):
    got = {r.month: (r.orders, r.buyers) for r in customers.approx_monthly_buyers(spark, sf_medium).collect()}
    s = Sources(spark, sf_medium)
    po = common.person_orders(s.orders, s.customers)
    exact = {r.month: (r.o, r.b) for r in po.groupBy(common.month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("o"), F.countDistinct("customer_unique_id").alias("b")).collect()}
    assert set(got) == set(exact)
    for m, (o, b) in exact.items():
        assert got[m][0] == o
        assert abs(got[m][1] - b) <= 0.05 * b


def test_approx_price_quantiles_rank_error(spark, sf_medium):
    s = Sources(spark, sf_medium)
    rows = common.with_category(s.items.select("product_id", "price"), s.products, s.category_translation)
    prices = {}
    for r in rows.collect():
        prices.setdefault(r.category, []).append(float(r.price))
    for r in sales.approx_price_quantiles(spark, sf_medium).collect():
        values = sorted(prices[r.category])
        n = len(values)
        assert r["items"] == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
