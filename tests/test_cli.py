"""The command line runs the daily job and the full build on the given tables."""

from sales_mart import model
from sales_mart.__main__ import main
from sales_mart.operators import star
from sales_mart.session import fresh_database, fresh_location
from sales_mart.sources.tables import Sources


def test_daily_then_build(spark, sf_small, capsys):
    lake_dir, db = fresh_location(spark, "cli-lake"), fresh_database(spark, "cli")
    main(["daily", "--source", sf_small, "--lake", lake_dir, "--database", db, "--run-date", "2018-09-30"])
    printed = capsys.readouterr().out
    assert "fact_sales" in printed and "shop_orders" in printed
    expected = star.star_schema(Sources(spark, sf_small).bundle())
    for name in model.WAREHOUSE_TABLES:
        assert spark.table(f"{db}.{name}").count() == expected[name].count()
    db2 = fresh_database(spark, "cli2")
    main(["build", "--lake", lake_dir, "--database", db2])
    assert spark.table(f"{db2}.fact_sales").count() == expected[model.FACT_SALES].count()
    main(["refresh", "--source", sf_small, "--lake", lake_dir, "--database", db])
    assert "rows_removed" in capsys.readouterr().out
