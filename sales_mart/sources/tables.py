"""Reading the source tables and conforming them to the source model."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_mart import model


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the model's columns in model order with the model's types.

    Money arrives as single-precision-looking doubles; it is rounded to cents here so that
    every later sum is exact decimal arithmetic.
    """
    schema = model.SCHEMAS[table]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    return conform(spark.read.parquet(path), table)


class Sources:
    """The source tables of one folder (``<folder>/<table>.parquet``), read on first use.

    Reads are lazy DataFrames, so filters and column selections of each query reach the
    Parquet scan.
    """

    def __init__(self, spark: SparkSession, folder: str, suffix: str = ".parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.suffix = suffix

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}{self.suffix}"

    def table(self, table: str) -> DataFrame:
        return read_parquet_table(self.spark, self.path(table), table)

    @cached_property
    def orders(self) -> DataFrame:
        return self.table(model.ORDERS)

    @cached_property
    def items(self) -> DataFrame:
        return self.table(model.ITEMS)

    @cached_property
    def payments(self) -> DataFrame:
        return self.table(model.PAYMENTS)

    @cached_property
    def reviews(self) -> DataFrame:
        return self.table(model.REVIEWS)

    @cached_property
    def customers(self) -> DataFrame:
        return self.table(model.CUSTOMERS)

    @cached_property
    def sellers(self) -> DataFrame:
        return self.table(model.SELLERS)

    @cached_property
    def products(self) -> DataFrame:
        return self.table(model.PRODUCTS)

    @cached_property
    def geolocation(self) -> DataFrame:
        return self.table(model.GEOLOCATION)

    @cached_property
    def category_translation(self) -> DataFrame:
        return self.table(model.CATEGORY_TRANSLATION)

    def bundle(self, tables: tuple[str, ...] = model.LAKE_TABLES) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in tables}


def read_sources(spark: SparkSession, folder: str) -> Sources:
    return Sources(spark, folder)
