"""Laws of the lake and warehouse jobs on the small scale: a full build before a day plus a
daily load of that day equals a full build through the day; repeating a day changes nothing."""

import datetime as dt

from sales_mart import model
from sales_mart.operators import slicing, star
from sales_mart.plans import etl, lake, warehouse
from sales_mart.session import fresh_database, fresh_location
from sales_mart.sources.lake import read_lake_table
from sales_mart.sources.tables import Sources


def _bag_equal(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_load_equals_full_build(spark, odd_dir):
    tables = Sources(spark, odd_dir).bundle()
    run = slicing.latest_purchase_day(tables[model.ORDERS])
    db = fresh_database(spark, "law")
    warehouse.build_full(spark, slicing.prior_slice(tables, run), db)
    lake_dir = fresh_location(spark, "law-lake")
    lake.copy_all(spark, tables, lake_dir)
    for _ in range(2):
        warehouse.warehouse_daily_load(spark, lake_dir, db, run)
    expected = star.star_schema(slicing.slice_through(tables, run))
    for name in model.WAREHOUSE_TABLES:
        assert _bag_equal(spark.table(f"{db}.{name}"), expected[name]), name


def test_lake_ingest_daily_mode_adds_only_new_keys(spark, sf_small):
    tables = Sources(spark, sf_small).bundle()
    run = slicing.latest_purchase_day(tables[model.ORDERS])
    lake_dir = fresh_location(spark, "law-ingest")
    assert lake.ingest(spark, slicing.prior_slice(tables, run), lake_dir, run - dt.timedelta(days=1)) == "full"
    assert lake.ingest(spark, tables, lake_dir, run) == "daily"
    assert lake.ingest(spark, tables, lake_dir, run) == "daily"
    expected = slicing.slice_through(tables, run)
    for t in model.LAKE_TABLES:
        assert _bag_equal(read_lake_table(spark, lake_dir, t), expected[t]), t


def test_daily_run_twice_and_empty_day(spark, sf_small):
    tables = Sources(spark, sf_small).bundle()
    run = slicing.latest_purchase_day(tables[model.ORDERS])
    lake_dir, db = fresh_location(spark, "law-run"), fresh_database(spark, "lawrun")
    assert etl.run_day(spark, sf_small, lake_dir, db, run) == ("full", "full")
    first = {(r.layer, r.table_name): r.row_count for r in etl.layer_counts(spark, lake_dir, db).collect()}
    assert etl.run_day(spark, sf_small, lake_dir, db, run) == ("daily", "daily")
    assert etl.run_day(spark, sf_small, lake_dir, db, dt.date(2030, 1, 1)) == ("daily", "daily")
    second = {(r.layer, r.table_name): r.row_count for r in etl.layer_counts(spark, lake_dir, db).collect()}
    assert first == second
    full = star.star_schema(tables)
    for name in model.WAREHOUSE_TABLES:
        assert _bag_equal(spark.table(f"{db}.{name}"), full[name]), name


def test_backfill_resumes_after_stop(spark, sf_small):
    tables = Sources(spark, sf_small).bundle()
    last = slicing.latest_purchase_day(tables[model.ORDERS])
    first = last - dt.timedelta(days=9)
    lake_dir, db = fresh_location(spark, "law-bf"), fresh_database(spark, "lawbf")
    lake.copy_all(spark, slicing.prior_slice(tables, first), lake_dir)
    warehouse.build_full(spark, warehouse.open_tables(spark, lake_dir), db)

    class Stop(Exception):
        pass

    seen = []

    def stop_after_three(day):
        seen.append(day)
        if len(seen) == 3:
            raise Stop()

    try:
        etl.backfill(spark, tables, lake_dir, db, first, last, stop_after_three)
    except Stop:
        pass
    done = {r.run_date for r in etl.finished_days(spark, db).collect()}
    assert len(done) == 3
    etl.backfill(spark, tables, lake_dir, db, first, last)
    assert len({r.run_date for r in etl.finished_days(spark, db).collect()}) == 10
    expected = star.star_schema(slicing.slice_through(tables, last))
    for name in model.WAREHOUSE_TABLES:
        assert _bag_equal(spark.table(f"{db}.{name}"), expected[name]), name


def test_latest_address_merge_equals_build_through_the_day(spark, odd_dir):
    from pyspark.sql import functions as F
    from sales_mart.functions import dates
    from sales_mart.operators import incremental
    from sales_mart.plans import customers
    s = Sources(spark, odd_dir)
    run = slicing.latest_purchase_day(s.orders)
    db = fresh_database(spark, "latest")
    prior = s.orders.where(dates.before_day_predicate(F.col("order_purchase_timestamp"), run))
    incremental.merge_by_key(spark, customers.latest_customer_rows(prior, s.customers), db, "customer_latest",
                             "customer_unique_id")
    for _ in range(2):
        got = customers.merge_day_into_latest(spark, odd_dir, db, run)
    assert _bag_equal(got, customers.latest_customer_rows(s.orders, s.customers))
