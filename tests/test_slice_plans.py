"""Daily runs select a day's rows without shuffling the tables they come from."""

import datetime as dt

import pytest

from fixtures import edge_tables
from sales_mart import model
from sales_mart.operators import incremental, slicing, star
from sales_mart.plans import warehouse
from sales_mart.session import checkpointed_slice


@pytest.fixture
def tables(spark, tmp_path):
    for t, rows in edge_tables().items():
        spark.createDataFrame(rows, model.SCHEMAS[t]).write.parquet(f"{tmp_path}/{t}")
    return {t: spark.read.parquet(f"{tmp_path}/{t}") for t in model.LAKE_TABLES}


@pytest.fixture
def large_tables(spark):
    """Tables count as too large to be broadcast, however small they are here."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _joins(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")


def test_a_day_slice_does_not_shuffle_its_tables(tables, large_tables):
    day = slicing.day_slice(tables, dt.date(2018, 3, 31), materialize=True)
    for t in (model.PAYMENTS, model.REVIEWS, model.CUSTOMERS, model.PRODUCTS, model.SELLERS):
        assert _joins(day[t]) == (1, 0), t


def test_new_keys_are_looked_up_without_shuffling_the_target(tables, large_tables):
    batch = checkpointed_slice(tables[model.CUSTOMERS].limit(1))
    new = incremental.rows_with_new_keys(batch, tables[model.CUSTOMERS], "customer_id")
    assert _joins(new)[0] == 1
    assert new.isEmpty()


def test_a_built_fact_is_shuffled_by_order_once(tables, large_tables):
    plain, built = (star.star_schema(tables, items_first=first)[model.FACT_SALES] for first in (False, True))
    plan = warehouse.clustered_fact(built)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(order_id") == 4  # items, orders, payments, reviews
    assert plain.count() > 0 and plain.exceptAll(built).isEmpty() and built.exceptAll(plain).isEmpty()
