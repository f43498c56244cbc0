"""The sales fact's plan: which tables it shuffles and how often it reads them."""

import re

import pytest

from sales_mart import model
from sales_mart.operators import slicing, star
from sales_mart.plans import warehouse
from sales_mart.session import fresh_database
from sales_mart.sources import catalog
from sales_mart.sources.tables import Sources


@pytest.fixture
def without_broadcasts(spark):
    """Small test tables would otherwise be joined without any shuffle."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_orders_are_not_shuffled(spark, odd_dir, without_broadcasts):
    tables, database = Sources(spark, odd_dir).bundle(), fresh_database(spark, "buckets")
    plain = star.star_schema(tables)[model.FACT_SALES]
    day = slicing.latest_purchase_day(tables[model.ORDERS])
    warehouse.bucket_orders(spark, slicing.prior_slice(tables, day), database, 8)
    for _ in range(2):
        warehouse.bucket_orders(spark, tables, database, 8)
    fact = star.star_schema(warehouse.with_bucketed_orders(spark, tables, database))[model.FACT_SALES]
    by_order = re.compile(r"Exchange hashpartitioning\(order_id")
    assert len(by_order.findall(_plan(plain))) == 4
    assert len(by_order.findall(_plan(fact))) == 1  # only the orders, which come from the join with their customers
    assert fact.exceptAll(plain).isEmpty() and plain.exceptAll(fact).isEmpty()


def test_a_daily_load_builds_the_fact_once(spark, sf_small):
    tables, database = Sources(spark, sf_small).bundle(), fresh_database(spark, "once")
    day = slicing.latest_purchase_day(tables[model.ORDERS])
    warehouse.build_full(spark, slicing.prior_slice(tables, day), database)
    facts = warehouse.missing_facts(slicing.day_slice(tables, day, materialize=True), catalog.read_table(spark, database, model.FACT_SALES), day)
    assert facts.count() > 0
    for table in (model.PAYMENTS, model.CUSTOMERS, model.PRODUCTS):
        assert _plan(facts).count(f"{table}.parquet") == 1, table
