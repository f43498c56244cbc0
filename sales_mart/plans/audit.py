"""Audit of the daily loads: which purchase days the lake or the sales fact lost, doubled or holds in part."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_mart import model
from sales_mart.operators import common, star
from sales_mart.operators.comparison import row_digest
from sales_mart.sources import catalog
from sales_mart.sources.lake import ORDER_LEVEL_TABLES, read_lake_table


def _counted(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Per order and different row, how often it is expected and found. Rows are compared by a digest
    of all columns, so that only ids and digests are shuffled, and that once; NULL equals NULL."""
    def side(df: DataFrame, e: int) -> DataFrame:
        return df.select("order_id", row_digest(expected.columns).alias("row"), F.lit(e).alias("e"), F.lit(1 - e).alias("f"))

    both = side(expected, 1).unionByName(side(found, 0)).repartition("order_id")
    return both.groupBy("order_id", "row").agg(F.sum("e").alias("e"), F.sum("f").alias("f"))


def differing_days(orders: DataFrame, pairs: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """One row per purchase day and table whose expected and found rows differ.

    ``pairs`` gives the two versions of each table. Returns ``purchase_day`` (of the row's order in
    ``orders``, NULL if unknown), ``table_name``, ``expected_rows``, ``found_rows``, ``missing_rows``
    and ``extra_rows``.
    """
    few, many = F.greatest(F.col("e") - F.col("f"), F.lit(0)), F.greatest(F.col("f") - F.col("e"), F.lit(0))
    per_order = [_counted(*pair).groupBy("order_id").agg(F.sum("e").alias("e"), F.sum("f").alias("f"), F.sum(few).alias("few"), F.sum(many).alias("many"))
                 .withColumn("table_name", F.lit(name)) for name, pair in pairs.items()]
    days = orders.select("order_id", F.to_date(common.PURCHASE).alias("purchase_day"))
    return (reduce(DataFrame.unionByName, per_order).join(days, "order_id", "left").groupBy("purchase_day", "table_name")
            .agg(F.sum("e").alias("expected_rows"), F.sum("f").alias("found_rows"), F.sum("few").alias("missing_rows"), F.sum("many").alias("extra_rows"))
            .where("missing_rows + extra_rows > 0"))


def load_audit_daily(spark: SparkSession, tables: dict[str, DataFrame], lake_dir: str, database: str | None) -> DataFrame:
    """Compare the lake's order-level tables with the source ``tables``, and the warehouse's sales fact
    with the one that these tables give. A faultless load gives no rows."""
    pairs = {name: (tables[name], read_lake_table(spark, lake_dir, name)) for name in ORDER_LEVEL_TABLES}
    fact = star.star_schema(tables, items_first=True)[model.FACT_SALES]
    pairs[model.FACT_SALES] = (fact, catalog.read_table(spark, database, model.FACT_SALES).select(*fact.columns))
    return differing_days(tables[model.ORDERS], pairs)
