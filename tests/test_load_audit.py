"""The audit of daily loads on made-up orders: rows that are lost, doubled or changed."""

import datetime as dt

from fixtures import ts
from sales_mart.plans.audit import differing_days


def test_differing_days(spark):
    days = [ts("2018-03-01 10:00:00"), ts("2018-03-01 23:59:59"), ts("2018-03-02 00:00:00"), None]
    orders = spark.createDataFrame([(f"o{i}", d) for i, d in enumerate(days)], "order_id string, order_purchase_timestamp timestamp_ntz")
    schema = "order_id string, note string, other string"
    expected = [("o0", "a", None), ("o0", "a", None), ("o1", None, "a"), ("o2", "", None), ("o3", "x", "y"), (None, "n", None)]
    found = [("o0", "a", None), ("o1", "a", None), ("o2", "", None), ("o2", "", None), ("o3", "x", "y"), (None, "n", None), ("o9", "z", None)]
    tables = spark.createDataFrame(expected, schema), spark.createDataFrame(found, schema)
    got = sorted(map(tuple, differing_days(orders, {"notes": tables, "same": (tables[0], tables[0])}).collect()), key=str)
    assert got == sorted([(dt.date(2018, 3, 1), "notes", 3, 2, 2, 1), (dt.date(2018, 3, 2), "notes", 1, 2, 0, 1),
                          (None, "notes", 2, 3, 0, 1)], key=str)


def test_each_table_is_shuffled_once(spark):
    orders = spark.createDataFrame([("o1", ts("2018-03-01 10:00:00"))], "order_id string, order_purchase_timestamp timestamp_ntz")
    notes = spark.createDataFrame([("o1", "a"), ("o1", "b")], "order_id string, note string")
    plan = differing_days(orders, {"notes": (notes, notes), "more": (notes, notes)})._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(order_id") == 3  # the two tables and the orders
