"""Shared locations: the checkpoint folder comes from the session, and every scratch location
and database is new."""

from sales_mart.session import ensure_checkpoint_dir, fresh_database, fresh_location, work_root


def test_checkpoint_folder_is_set(spark):
    folder = ensure_checkpoint_dir(spark)
    assert folder and spark.sparkContext.getCheckpointDir()


def test_fresh_locations_are_new_and_under_the_root(spark):
    root = work_root(spark)
    a, b = fresh_location(spark, "x"), fresh_location(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_fresh_database_is_created(spark):
    name = fresh_database(spark, "t")
    assert spark.catalog.databaseExists(name)
