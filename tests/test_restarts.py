"""Jobs that were stopped inside a write, tables without rows, and warehouses opened by a new
process. Stopped writes are imitated by files placed or left out on purpose."""

import datetime as dt
import os

from pyspark.sql import functions as F

from sales_mart import model
from sales_mart.operators import incremental
from sales_mart.plans import lake, warehouse
from sales_mart.sources import catalog
from sales_mart.sources.lake import append_to_lake, lake_table_exists, read_lake_table
from sales_mart.sources.tables import Sources
from sales_mart.streaming import orders_ingest


def _database(spark, name, folder):
    spark.sql(f"CREATE DATABASE {name} LOCATION '{folder}'")
    return name


def _counts(rows):
    return {r["table_name"]: r[1] for r in rows.collect()}


def test_a_stopped_first_copy_is_completed(spark, sf_small, tmp_path):
    bundle = Sources(spark, sf_small).bundle()
    want = {t: df.count() for t, df in bundle.items()}
    folder = str(tmp_path / "lake")
    # All orders arrived, and of the items only whole orders, as one finished file leaves them.
    append_to_lake(bundle[model.ORDERS], folder, model.ORDERS, dt.date(2018, 9, 30))
    some = bundle[model.ITEMS].where(F.pmod(F.xxhash64("order_id"), F.lit(3)) == 0)
    append_to_lake(some, folder, model.ITEMS, dt.date(2018, 9, 30))
    os.remove(f"{folder}/{model.ITEMS}/_SUCCESS")
    assert lake.ingest(spark, sf_small, folder, dt.date(2018, 9, 30)) == "full"
    assert _counts(lake.lake_counts(spark, folder)) == want


def test_a_key_never_spans_files(spark, sf_small, tmp_path):
    append_to_lake(Sources(spark, sf_small).bundle()[model.ITEMS], str(tmp_path), model.ITEMS, dt.date(2018, 9, 30), num_files=5)
    files = (spark.read.parquet(f"{tmp_path}/{model.ITEMS}").select("order_id", F.input_file_name().alias("file")).distinct()
             .groupBy("order_id").agg(F.count(F.lit(1)).alias("n")))
    assert files.where("n > 1").isEmpty()


def test_a_source_table_without_rows_is_copied_once(spark, sf_small, tmp_path):
    bundle = Sources(spark, sf_small).bundle()
    bundle[model.REVIEWS] = bundle[model.REVIEWS].limit(0)
    folder, day = str(tmp_path / "lake"), dt.date(2018, 9, 30)
    assert lake.ingest(spark, bundle, folder, day) == "full"
    before = _counts(lake.lake_counts(spark, folder))
    assert lake_table_exists(spark, folder, model.REVIEWS) and read_lake_table(spark, folder, model.REVIEWS).isEmpty()
    assert lake.ingest(spark, bundle, folder, day) == "daily"
    assert _counts(lake.lake_counts(spark, folder)) == before


def test_a_new_process_finds_the_warehouse(spark, sf_small, tmp_path):
    folder = str(tmp_path / "warehouse")
    (tmp_path / "warehouse" / "fact_sales").mkdir(parents=True)
    (tmp_path / "warehouse" / "fact_sales" / "part-0.parquet").write_bytes(b"left by a stopped write")
    first = _counts(warehouse.warehouse_full_build(spark, sf_small, _database(spark, "first_process", folder)))
    warehouse.warehouse_full_build(spark, sf_small, "first_process")
    # A catalog that starts empty over the same folder stands for the next day's process.
    again = _database(spark, "next_process", folder)
    assert not catalog.table_exists(spark, again, model.FACT_SALES)
    catalog.register_tables(spark, again)
    assert _counts(warehouse.warehouse_counts(spark, again)) == first


def test_a_new_process_merges_into_the_person_table(spark, tmp_path):
    folder = str(tmp_path / "persons")
    rows = spark.createDataFrame([(f"p{i}", i) for i in range(100)], "person string, at int")
    incremental.merge_by_key(spark, rows, _database(spark, "persons_first", folder), "latest", "person")
    again = _database(spark, "persons_next", folder)
    catalog.register_tables(spark, again)
    incremental.merge_by_key(spark, rows.where("at < 3").withColumn("at", F.lit(500)), again, "latest", "person")
    assert spark.table(f"{again}.latest").agg(F.count("*"), F.sum("at")).first()[:] == (100, sum(range(3, 100)) + 1500)


def test_an_order_stream_stopped_in_its_first_write(spark, sf_small, tmp_path):
    orders = Sources(spark, sf_small).orders
    arrivals = orders.withColumn("__arrival", F.monotonically_increasing_id())
    folder = str(tmp_path / "lake")
    orders_ingest.append_new_orders(spark, arrivals.where(F.pmod(F.xxhash64("order_id"), F.lit(2)) == 0), folder)
    os.remove(f"{folder}/{model.ORDERS}/_SUCCESS")
    orders_ingest.append_new_orders(spark, arrivals, folder)  # the batch comes again
    assert sorted(r[0] for r in read_lake_table(spark, folder, model.ORDERS).select("order_id").collect()) \
        == sorted(r[0] for r in orders.select("order_id").collect())


def test_versions_that_nobody_needs_are_listed(spark, tmp_path):
    database, root = _database(spark, "old_versions", str(tmp_path / "versions")), tmp_path / "versions"
    for n in range(3):
        catalog.overwrite_table(spark.range(10 * n), database, "numbers")
    catalog.overwrite_table(spark.range(3), database, "other")
    stopped = root / "numbers-v0123456789ab" / "_temporary"
    stopped.mkdir(parents=True)
    (stopped / "part-0.parquet").write_bytes(b"left by a stopped write")
    states = {(r["table_name"], r["state"]): r for r in catalog.table_versions(spark, database).collect()}
    assert set(states) == {("numbers", "current"), ("numbers", "replaced"), ("numbers", "unfinished"), ("other", "current")}
    assert warehouse.removable_versions(spark, database).isEmpty()
    later = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(days=8)
    old = warehouse.removable_versions(spark, database, as_of=later).collect()
    current = spark.sql(f"DESCRIBE FORMATTED {database}.numbers").where("col_name = 'Location'").first()["data_type"]
    assert sorted(r["state"] for r in old) == ["replaced", "replaced", "unfinished"]
    assert all(os.path.isdir(r["location"].removeprefix("file:")) and r["size_bytes"] > 0 for r in old)
    assert os.path.basename(current) not in {os.path.basename(r["location"]) for r in old}
