"""Data-quality reports over the nine source tables: NULL and blank profiles, exact
duplicates, implied-key conflicts, orphan references and untranslated categories.

Each table is scanned once per report; per-column measures are computed together in one
aggregation and then unpivoted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sales_mart import model
from sales_mart.functions import text
from sales_mart.operators import slicing
from sales_mart.sources.tables import read_sources

KEY_CONFLICT_TABLES = (model.ORDERS, model.ITEMS, model.PAYMENTS, model.REVIEWS, model.CUSTOMERS,
                       model.PRODUCTS, model.SELLERS, model.CATEGORY_TRANSLATION)

UNTRANSLATED_CATEGORIES_SQL = """
WITH p AS (SELECT DISTINCT product_id, product_category_name FROM shop_products
           WHERE product_category_name IS NOT NULL
             AND product_category_name NOT IN (SELECT product_category_name FROM category_translation))
SELECT p.product_category_name, count(DISTINCT p.product_id) AS products,
       (SELECT count(*) FROM order_items i WHERE i.product_id IN
          (SELECT product_id FROM p p2 WHERE p2.product_category_name = p.product_category_name)) AS item_rows
FROM p GROUP BY 1
"""


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and column: rows, NULLs and, for text columns, blank values."""
    s = read_sources(spark, source_dir)
    parts = []
    for table in model.SOURCE_TABLES:
        df = s.table(table)
        fields = model.SCHEMAS[table].fields
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, f in enumerate(fields):
            aggs.append(F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"n{i}"))
            if isinstance(f.dataType, T.StringType):
                aggs.append(F.count(F.when(text.is_blank(F.col(f.name)), 1)).alias(f"b{i}"))
        one = df.agg(*aggs)
        rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                                  (F.col(f"b{i}") if isinstance(f.dataType, T.StringType)
                                   else F.lit(None).cast("long")).alias("blank_count"))
                         for i, f in enumerate(fields)])
        parts.append(one.select(F.lit(table).alias("table_name"), F.col("__rows").alias("row_count"),
                                F.explode(rows).alias("c"))
                     .select("table_name", "c.column_name", "row_count", "c.null_count", "c.blank_count"))
    return _union(parts)


def duplicate_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table: rows, distinct rows (NULLs equal), repeated rows and rows in repeat groups."""
    s = read_sources(spark, source_dir)
    parts = []
    for table in model.SOURCE_TABLES:
        df = s.table(table)
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(groups.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.coalesce(F.sum(F.when(F.col("__n") >= 2, F.col("__n"))), F.lit(0)).cast("long")
            .alias("rows_in_repeats"))
            .select(F.lit(table).alias("table_name"), "row_count", "distinct_rows",
                    (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"), "rows_in_repeats"))
    return _union(parts)


def _key_report(df: DataFrame, name: str, key: list[str], other: list[str]) -> DataFrame:
    """One pass: group by the key (NULL parts included), then summarise the groups."""
    per_key = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("__n"),
        F.countDistinct(F.struct(*other)).alias("__v") if other else F.lit(1).alias("__v"))
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    return per_key.agg(
        F.coalesce(F.sum(F.when(null_key, F.col("__n"))), F.lit(0)).cast("long").alias("null_key_rows"),
        F.count(F.when(~null_key, 1)).alias("distinct_keys"),
        F.count(F.when(~null_key & (F.col("__n") >= 2), 1)).alias("repeated_keys"),
        F.count(F.when(~null_key & (F.col("__v") >= 2), 1)).alias("conflicting_keys"),
    ).select(F.lit(name).alias("table_name"), "null_key_rows", "distinct_keys", "repeated_keys",
             "conflicting_keys")


def key_conflict_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Implied-key checks per table: NULL key rows, distinct keys, repeated keys and keys
    whose rows disagree elsewhere; plus review ids linked to more than one order."""
    s = read_sources(spark, source_dir)
    parts = []
    for table in KEY_CONFLICT_TABLES:
        df = s.table(table)
        key = list(model.IMPLIED_KEYS[table])
        parts.append(_key_report(df, table, key, [c for c in df.columns if c not in key]))
    parts.append(_key_report(s.reviews.select("review_id", "order_id"), "order_reviews.review_id",
                             ["review_id"], ["order_id"]))
    return _union(parts)


def orphan_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per relationship: child rows with a reference, orphans among them, distinct orphan
    references and child rows with a NULL reference."""
    s = read_sources(spark, source_dir)
    parts = []
    for relation, child, ccol, parent, pcol in model.RELATIONSHIPS:
        refs = s.table(child).select(F.col(ccol).alias("ref"))
        parents = slicing.keys_in(s.table(parent), pcol, "ref").withColumn("__found", F.lit(True))
        marked = refs.join(parents, "ref", "left")
        orphan = F.col("ref").isNotNull() & F.col("__found").isNull()
        parts.append(marked.agg(
            F.count("ref").alias("child_rows"),
            F.count(F.when(orphan, 1)).alias("orphan_rows"),
            F.countDistinct(F.when(orphan, F.col("ref"))).alias("orphan_keys"),
            F.count(F.when(F.col("ref").isNull(), 1)).alias("null_refs"))
            .select(F.lit(relation).alias("relation"), "child_rows", "orphan_rows", "orphan_keys", "null_refs"))
    return _union(parts)


def untranslated_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories without an English translation, with their products and sold item rows."""
    s = read_sources(spark, source_dir)
    products = (s.products.where(F.col("product_category_name").isNotNull())
                .select("product_id", "product_category_name").distinct()
                .join(s.category_translation.select("product_category_name"), "product_category_name",
                      "left_anti"))
    counts = products.groupBy("product_category_name").agg(F.countDistinct("product_id").alias("products"))
    item_rows = (products.join(s.items.select("product_id"), "product_id")
                 .groupBy("product_category_name").agg(F.count(F.lit(1)).alias("item_rows")))
    return (counts.join(item_rows, "product_category_name", "left")
            .select("product_category_name", "products",
                    F.coalesce("item_rows", F.lit(0).cast("long")).alias("item_rows")))


def _column_null_profile_sql() -> str:
    parts = []
    for table in model.SOURCE_TABLES:
        for f in model.SCHEMAS[table].fields:
            blank = (f"count(*) FILTER (WHERE regexp_matches({f.name}, '^[\\s\\p{{Z}}]*$'))"
                     if isinstance(f.dataType, T.StringType) else "CAST(NULL AS BIGINT)")
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
                         f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_count, {blank} AS blank_count "
                         f"FROM {table}")
    return "\nUNION ALL ".join(parts)


def _duplicate_row_report_sql() -> str:
    parts = []
    for table in model.SOURCE_TABLES:
        cols = ", ".join(model.SCHEMAS[table].fieldNames())
        parts.append(f"SELECT '{table}' AS table_name, sum(n) AS row_count, count(*) AS distinct_rows, "
                     f"sum(n) - count(*) AS repeated_rows, COALESCE(sum(n) FILTER (WHERE n >= 2), 0) AS rows_in_repeats "
                     f"FROM (SELECT {cols}, count(*) AS n FROM {table} GROUP BY {cols}) g")
    return "\nUNION ALL ".join(parts)


def _key_conflict_sql(table: str, name: str, key: list[str], other: list[str]) -> str:
    nk = " OR ".join(f"{k} IS NULL" for k in key)
    kc = ", ".join(key)
    return (f"SELECT '{name}' AS table_name, COALESCE(sum(n) FILTER (WHERE {nk}), 0) AS null_key_rows, "
            f"count(*) FILTER (WHERE NOT ({nk})) AS distinct_keys, "
            f"count(*) FILTER (WHERE NOT ({nk}) AND n >= 2) AS repeated_keys, "
            f"count(*) FILTER (WHERE NOT ({nk}) AND v >= 2) AS conflicting_keys "
            f"FROM (SELECT {kc}, count(*) AS n, count(DISTINCT row({', '.join(other)})) AS v "
            f"FROM {table} GROUP BY {kc}) g")


def _key_conflict_report_sql() -> str:
    parts = []
    for table in KEY_CONFLICT_TABLES:
        key = list(model.IMPLIED_KEYS[table])
        parts.append(_key_conflict_sql(table, table, key,
                                       [c for c in model.SCHEMAS[table].fieldNames() if c not in key]))
    parts.append(_key_conflict_sql(model.REVIEWS, "order_reviews.review_id", ["review_id"], ["order_id"]))
    return "\nUNION ALL ".join(parts)


def _orphan_reference_report_sql() -> str:
    parts = []
    for relation, child, ccol, parent, pcol in model.RELATIONSHIPS:
        orphan = "c.ref IS NOT NULL AND p.ref IS NULL"
        parts.append(f"SELECT '{relation}' AS relation, count(c.ref) AS child_rows, "
                     f"count(*) FILTER (WHERE {orphan}) AS orphan_rows, "
                     f"count(DISTINCT c.ref) FILTER (WHERE {orphan}) AS orphan_keys, "
                     f"count(*) FILTER (WHERE c.ref IS NULL) AS null_refs "
                     f"FROM (SELECT {ccol} AS ref FROM {child}) c "
                     f"LEFT JOIN (SELECT DISTINCT {pcol} AS ref FROM {parent}) p ON c.ref = p.ref")
    return "\nUNION ALL ".join(parts)


# SQL statements of the four reports, built from the source model's column lists.
COLUMN_NULL_PROFILE_SQL = _column_null_profile_sql()
DUPLICATE_ROW_REPORT_SQL = _duplicate_row_report_sql()
KEY_CONFLICT_REPORT_SQL = _key_conflict_report_sql()
ORPHAN_REFERENCE_REPORT_SQL = _orphan_reference_report_sql()
