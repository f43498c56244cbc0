"""File jobs: loading the nine source CSV files and writing the cleaned products as CSV."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sales_mart import model
from sales_mart.operators import star
from sales_mart.session import fresh_location
from sales_mart.sources import csv_files
from sales_mart.sources.tables import read_sources

PRODUCTS_CSV_CLEAN_SQL = """
SELECT * FROM shop_products
WHERE product_id IS NOT NULL AND product_category_name IS NOT NULL
  AND product_name_lenght IS NOT NULL AND product_description_lenght IS NOT NULL
  AND product_photos_qty IS NOT NULL AND product_weight_g IS NOT NULL
  AND product_length_cm IS NOT NULL AND product_height_cm IS NOT NULL
  AND product_width_cm IS NOT NULL
"""


def csv_path(csv_dir: str, table: str) -> str:
    return f"{csv_dir.rstrip('/')}/{table}.csv"


def source_csv_load(spark: SparkSession, csv_dir: str, out_dir: str | None = None,
                    tables: tuple[str, ...] = model.SOURCE_TABLES) -> DataFrame:
    """Load ``<csv_dir>/<table>.csv`` for each source table into typed Parquet tables under
    ``out_dir`` (new under the shared root when not given), quarantining unparseable lines.
    Returns rows loaded and rejected per table."""
    out_dir = out_dir or fresh_location(spark, "typed-sources")
    parts = [csv_files.load_csv_table(spark, csv_path(csv_dir, t), t, out_dir) for t in tables]
    return reduce(lambda a, b: a.unionByName(b), parts)


def products_csv_clean(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop every product row with a NULL in any column, write the rest as a CSV data set with a
    header to a new location and return the rows read back from it."""
    out_dir = out_dir or fresh_location(spark, "clean-products")
    clean = star.clean_products(read_sources(spark, source_dir).products)
    csv_files.write_csv(clean, out_dir)
    schema = model.SCHEMAS[model.PRODUCTS]
    # No value is missing, so nothing in the files stands for NULL: quoted empty text stays text.
    return (spark.read.schema(schema).options(**csv_files.CSV_OPTIONS).option("multiLine", "true").option("nullValue", "\0")
            .csv(out_dir))
