"""Physical plans: filters reach the Parquet scan, scans read only the needed columns, and no
query plans a Cartesian product or a row-at-a-time Python UDF."""

import re

import pytest

from sales_mart.plans import customers, orders, payments, sales, sellers, star_tables


@pytest.fixture(autouse=True)
def _full_metadata(spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str, table: str) -> list[str]:
    out = []
    for line in plan.splitlines():
        if "FileScan parquet" in line and f"/{table}.parquet" in line:
            m = re.search(r"ReadSchema: struct<([^>]*)>", line)
            if m:
                out.append(m.group(1))
    return out


def test_status_by_month_reads_two_order_columns(spark, sf_small):
    schemas = _read_schemas(_plan(orders.order_status_monthly(spark, sf_small)), "shop_orders")
    assert schemas and all(set(s.split(",")) == {"order_status:string", "order_purchase_timestamp:timestamp_ntz"}
                           for s in schemas)


def test_overdue_filter_is_pushed(spark, sf_small):
    plan = _plan(orders.overdue_open_orders(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "IsNull(order_delivered_customer_date)" in scan
    assert "LessThan(order_estimated_delivery_date" in scan


def test_installments_read_only_payment_columns(spark, sf_small):
    schemas = _read_schemas(_plan(payments.installment_profile(spark, sf_small)), "order_payments")
    assert schemas and all("order_id" not in s for s in schemas)


@pytest.mark.parametrize("query", [star_tables.fact_sales, sales.daily_sales_summary, customers.repeat_customers,
                                   sellers.seller_scorecard, sales.copurchase_product_pairs])
def test_no_cartesian_product_or_row_udf(spark, sf_small, query):
    plan = _plan(query(spark, sf_small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan
