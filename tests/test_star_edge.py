"""The star schema on a hand-written fixture: fan-out, unpaid orders, cleaned-out products,
unknown customers, midnight and ISO-week boundaries."""

import datetime as dt
import decimal

import pytest

from fixtures import edge_tables, write_tables
from sales_mart import model
from sales_mart.operators import slicing, star
from sales_mart.plans import star_tables, warehouse
from sales_mart.session import fresh_database
from sales_mart.sources.tables import Sources


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("edge")), edge_tables())


def test_fact_fan_out_and_drops(spark, edge_dir):
    fact = star_tables.fact_sales(spark, edge_dir)
    rows = fact.collect()
    assert len(rows) == 10
    assert sum(r.sales_amount for r in rows) == decimal.Decimal("150.00")
    assert sum(r.total_amount for r in rows if r.total_amount is not None) == decimal.Decimal("143.00")
    per_order = {r.order_id: r["count"] for r in fact.groupBy("order_id").count().collect()}
    assert per_order == {"o1": 8, "o2": 1, "o5": 1}
    assert fact.schema["date_id"].dataType.typeName() == "timestamp_ntz"
    assert str(fact.schema["sales_amount"].dataType) == "DecimalType(12,2)"


def test_dim_date_grain_and_calendar(spark, edge_dir):
    d = {r.full_date: r for r in star_tables.dim_date(spark, edge_dir).collect()}
    assert len(d) == 6
    assert sum(1 for r in d.values() if r.date_id == "20180331") == 2
    null_row = d[None]
    assert null_row.is_weekend == 0 and null_row.date_id is None
    jan1 = d[dt.datetime(2017, 1, 1)]
    assert (jan1.year, jan1.week_number, jan1.is_weekend) == (2017, 52, 1)
    dec31 = d[dt.datetime(2018, 12, 31, 8)]
    assert (dec31.year, dec31.week_number) == (2018, 1)


def test_dim_product_drops_unclean(spark, edge_dir):
    ids = {r.product_id for r in star_tables.dim_product(spark, edge_dir).collect()}
    assert ids == {"p1", "p2"}


def test_day_slice_counts(spark, edge_dir):
    day = slicing.day_slice(Sources(spark, edge_dir).bundle(), dt.date(2018, 3, 31))
    counts = {t: df.count() for t, df in day.items()}
    assert counts == {model.ORDERS: 2, model.ITEMS: 3, model.PAYMENTS: 2, model.REVIEWS: 2,
                      model.CUSTOMERS: 2, model.PRODUCTS: 2, model.SELLERS: 1}


def test_empty_day_keeps_schemas(spark, edge_dir):
    day = slicing.day_slice(Sources(spark, edge_dir).bundle(), dt.date(2020, 1, 1))
    for t, df in day.items():
        assert df.count() == 0
        assert df.columns == model.SCHEMAS[t].fieldNames()


def test_daily_load_adds_one_fact_row_and_is_repeat_safe(spark, edge_dir):
    tables = Sources(spark, edge_dir).bundle()
    run = dt.date(2018, 4, 1)
    db = fresh_database(spark, "edge")
    warehouse.build_full(spark, slicing.prior_slice(tables, run), db)
    before = spark.table(f"{db}.fact_sales").count()
    warehouse.load_day(spark, tables, db, run)
    after = spark.table(f"{db}.fact_sales").count()
    warehouse.load_day(spark, tables, db, run)
    again = spark.table(f"{db}.fact_sales").count()
    assert (after - before, again - after) == (1, 0)
    expected = star.star_schema(slicing.slice_through(tables, run))
    for name in model.WAREHOUSE_TABLES:
        got = spark.table(f"{db}.{name}")
        assert got.exceptAll(expected[name]).count() == 0
        assert expected[name].exceptAll(got).count() == 0


def test_item_grain_allocation(spark, edge_dir):
    rows = {(r.order_id, r.order_item_id): r for r in star_tables.fact_sales_item_grain(spark, edge_dir).collect()}
    assert set(rows) == {("o1", "1"), ("o1", "2"), ("o2", "1"), ("o5", "1")}
    assert rows[("o1", "1")].allocated_payment == decimal.Decimal("11.00")
    assert rows[("o2", "1")].allocated_payment is None
    assert rows[("o5", "1")].allocated_payment == decimal.Decimal("55.00")


def test_fact_plan_has_no_cartesian_product_or_python(spark, edge_dir):
    plan = star_tables.fact_sales(spark, edge_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_day_filter_is_pushed_into_scan(spark, edge_dir):
    day = slicing.day_orders(Sources(spark, edge_dir).orders, dt.date(2018, 3, 31))
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(order_purchase_timestamp" in plan


def test_fact_rows_per_order_follow_the_fan_out_law(spark, odd_dir):
    from pyspark.sql import functions as F
    from sales_mart.plans import star_queries
    fact = star_tables.fact_sales(spark, odd_dir)
    per_order = fact.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), F.sum("sales_amount").alias("s"))
    report = star_queries.fact_fanout_report(spark, odd_dir)
    joined = report.join(per_order, "order_id", "full")
    assert joined.where(F.col("n").isNull() | F.col("fact_rows").isNull()).count() == 0
    assert joined.where((F.col("n") != F.col("fact_rows")) | (F.col("s") != F.col("fact_sales_amount"))).count() == 0
