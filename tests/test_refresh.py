"""Refreshing lake and warehouse, and taking over a lake with repeated rows. All rows are made up."""

import os

import pytest
from pyspark.sql import functions as F

from fixtures import edge_tables, money, ts
from sales_mart import model
from sales_mart.operators import star
from sales_mart.operators.comparison import row_changes
from sales_mart.plans import lake, refresh, warehouse
from sales_mart.session import fresh_database
from sales_mart.sources import catalog
from sales_mart.sources import lake as lake_files


def _frames(spark, rows):
    return {t: spark.createDataFrame(rows[t], model.SCHEMAS[t]) for t in model.LAKE_TABLES}


def _bag(df):
    return sorted(map(str, df.collect()))


def _assert_current(spark, tables, lake_dir, database):
    for t in model.LAKE_TABLES:
        assert _bag(lake_files.read_lake_table(spark, lake_dir, t)) == _bag(tables[t]), t
    for t, want in star.star_schema(tables).items():
        assert _bag(catalog.read_table(spark, database, t)) == _bag(want), t


def test_row_changes_count_repeated_and_null_rows(spark):
    schema = "a string, b int"
    before = spark.createDataFrame([("x", 1), ("x", 1), (None, 2), ("y", None)], schema)
    after = spark.createDataFrame([(1, "x"), (2, None), (None, "y"), (None, "Y")], "b int, a string")
    assert row_changes(before, after) == (4, 1, 1)
    assert row_changes(before.limit(0), before.limit(0)) == (0, 0, 0)


@pytest.fixture
def built(spark, tmp_path):
    lake_dir, database = str(tmp_path / "lake"), fresh_database(spark)
    lake.copy_all(spark, _frames(spark, edge_tables()), lake_dir)
    warehouse.build_full(spark, warehouse.open_tables(spark, lake_dir), database)
    return lake_dir, database


def _changed_tables(spark):
    rows = edge_tables()
    rows[model.ORDERS][0] = (*rows[model.ORDERS][0][:2], "canceled", *rows[model.ORDERS][0][3:])
    rows[model.PAYMENTS].append(("o2", 1, "voucher", 1, money(22)))  # paid late
    rows[model.REVIEWS].pop()  # withdrawn
    rows[model.CUSTOMERS].append(("c9", "u9", None, "manaus", "AM"))  # arrives after its order
    return _frames(spark, rows)


def test_refresh_brings_in_late_changes_once(spark, built):
    tables = _changed_tables(spark)
    got = {r["table_name"]: tuple(r)[2:] for r in refresh.refresh(spark, tables, *built).collect()}
    assert got[model.ORDERS] == (6, 1, 1) and got[model.PAYMENTS] == (4, 0, 1) and got[model.REVIEWS] == (2, 1, 0)
    assert got[model.SELLERS] == (1, 0, 0) and got[model.DIM_CUSTOMER] == (3, 0, 1)
    _assert_current(spark, tables, *built)
    versions = sorted(os.listdir(built[0]))
    assert all(r["rows_removed"] == r["rows_added"] == 0 for r in refresh.refresh(spark, tables, *built).collect())
    assert sorted(os.listdir(built[0])) == versions  # nothing was written


def test_a_stopped_refresh_is_completed(spark, built, monkeypatch):
    tables, written, replace = _changed_tables(spark), [], refresh.replace_lake_table

    def stop_at_second(*args):
        if written:
            raise InterruptedError
        written.append(args[2])
        replace(*args)

    monkeypatch.setattr(refresh, "replace_lake_table", stop_at_second)
    with pytest.raises(InterruptedError):
        refresh.refresh(spark, tables, *built)
    monkeypatch.undo()
    refresh.refresh_lake(spark, tables, built[0])  # stopped again, before the warehouse
    refresh.refresh(spark, tables, *built)
    _assert_current(spark, tables, *built)


def test_daily_runs_go_on_after_a_refresh(spark, built):
    tables = _changed_tables(spark)
    refresh.refresh(spark, tables, *built)
    new = spark.createDataFrame([("o7", "c1", "created", ts("2019-01-05 10:00:00"), None, None, None, None)], model.SCHEMAS[model.ORDERS])
    tables[model.ORDERS] = tables[model.ORDERS].union(new)
    assert lake.ingest(spark, tables, built[0], ts("2019-01-05").date()) == "daily"
    assert lake_files.read_lake_table(spark, built[0], model.ORDERS).count() == 7


def test_takeover_keeps_each_row_once_in_exact_types(spark, tmp_path):
    tables, lake_dir, database = _frames(spark, edge_tables()), str(tmp_path / "lake"), fresh_database(spark)
    for t, df in tables.items():
        floats = {c: F.col(c).cast("float") for c in (*model.MONEY_COLUMNS, "payment_sequential") if c in df.columns}
        for _ in range(2):  # appended twice, as by a repeated run
            df.withColumns(floats).write.mode("append").parquet(f"{lake_dir}/{t}")
    once = {t: df.distinct() for t, df in tables.items()}
    counts = {t: df.count() for t, df in once.items()}
    got = {r["table_name"]: tuple(r)[2:] for r in refresh.take_over_lake(spark, lake_dir, database).collect()}
    assert {t: got[t] for t in counts} == {t: (2 * tables[t].count(), n) for t, n in counts.items()}
    _assert_current(spark, once, lake_dir, database)
    again = {r["table_name"]: tuple(r)[2:] for r in refresh.take_over_lake(spark, lake_dir, database).collect()}
    assert {t: again[t] for t in counts} == {t: (n, n) for t, n in counts.items()}
    assert lake.ingest(spark, tables, lake_dir, ts("2018-04-01").date()) == "daily"
    _assert_current(spark, once, lake_dir, database)


def test_takeover_of_tables_without_rows(spark, tmp_path):
    lake_dir = str(tmp_path / "lake")
    lake.copy_all(spark, {t: df.limit(0) for t, df in _frames(spark, edge_tables()).items()}, lake_dir)
    assert {r["row_count"] for r in refresh.take_over_lake(spark, lake_dir, fresh_database(spark)).collect()} == {0}


def test_repeated_rows_are_found_in_one_shuffle(spark):
    rows = spark.createDataFrame([("o1", None), ("o1", None), ("o1", "A"), ("o1", "a"), (None, "a")], "order_id string, note string")
    once = refresh.each_row_once(rows, "order_id")
    assert once.repartition("order_id")._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert _bag(once) == _bag(rows.distinct())
