"""Insert-only dimension loads and key merges."""

from sales_mart.operators import incremental
from sales_mart.session import fresh_database


def test_insert_missing_keeps_target_and_adds_new_keys(spark):
    db = fresh_database(spark, "inc")
    target = spark.createDataFrame([("a", 1), (None, 0)], "k string, v int")
    batch = spark.createDataFrame([("a", 9), ("b", 2), ("b", 3), (None, 0)], "k string, v int")
    spark.sql(f"DROP TABLE IF EXISTS {db}.d")
    target.write.saveAsTable(f"{db}.d")
    incremental.insert_missing(spark, batch, db, "d", "k", null_safe=False)
    got = sorted(spark.table(f"{db}.d").collect(), key=lambda r: (r.k is None, r.k or "", r.v))
    assert [(r.k, r.v) for r in got] == [("a", 1), ("b", 2), ("b", 3), (None, 0), (None, 0)]
    incremental.insert_missing(spark, batch, db, "d", "k", null_safe=True)
    assert spark.table(f"{db}.d").count() == 5


def test_merge_by_key_replaces_and_inserts(spark):
    db = fresh_database(spark, "merge")
    incremental.merge_by_key(spark, spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), db, "t", "k")
    batch = spark.createDataFrame([("b", 20), ("c", 3)], "k string, v int")
    incremental.merge_by_key(spark, batch, db, "t", "k")
    incremental.merge_by_key(spark, batch, db, "t", "k")
    assert sorted(tuple(r) for r in spark.table(f"{db}.t").collect()) == [("a", 1), ("b", 20), ("c", 3)]


def test_an_older_batch_keeps_newer_rows(spark):
    db = fresh_database(spark, "order")
    for rows in ([("a", 5, "new"), ("b", 1, "old")], [("a", 2, "old"), ("b", 2, "new"), ("c", 1, "new")]):
        incremental.merge_by_key(spark, spark.createDataFrame(rows, "k string, at int, v string"), db, "t", "k", newest="at")
    assert sorted(tuple(r) for r in spark.table(f"{db}.t").collect()) == [("a", 5, "new"), ("b", 2, "new"), ("c", 1, "new")]
