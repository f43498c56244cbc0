"""CSV sources and sinks: typed loading with a quarantine, and CSV writing.

Files are comma-separated with one header line; fields may be double-quoted with doubled
quotes inside and may hold commas, CR and line breaks. Columns are taken by position
against the declared schema. A quote inside an unquoted field is plain text. Lines are read in
parallel and joined into records by the quoted fields that they open and close. Every value is first read as text, missing-value tokens become NULL unless they
are quoted, and each column is then cast; a row whose field count is wrong or whose value does not
parse is quarantined with its file name and line number instead of being loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sales_mart import model
from sales_mart.session import checkpointed

# Unquoted tokens that the exporting tools write for a missing value.
MISSING_TOKENS = ("\\N", "NULL", "NA")
CORRUPT = "_corrupt_record"
_QUOTED = "\ue000"  # stands before a token that was quoted, while its record is parsed

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Only a quote at the beginning of a field opens it, and only one that is not doubled closes it.
_FIELD = r'(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+)?'
_OPEN_FIELD = r'"(?:[^"]++|"")*+\z'
_OPENS = rf"\A(?:{_FIELD},)*+{_OPEN_FIELD}"
_STAYS_OPEN = rf'\A(?:[^"]++|"")*+(?:\z|"[^,]*+,(?:{_FIELD},)*+{_OPEN_FIELD})'


def _with_states(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Whether each row begins inside a quoted field: ``inside_0`` if its group begins outside of
    one, ``inside_1`` if its group begins inside.

    ``after_0`` and ``after_1`` tell the same for the end of the row. Either they are equal and the
    row settles the state, or it keeps or flips the state before it. So the last row that settled
    it and the number of flips since then are enough."""
    before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    flips = F.when(F.col("after_0") & ~F.col("after_1"), 1).otherwise(0)
    rows = rows.withColumn("flips", F.coalesce(F.sum(flips).over(before), F.lit(0)))
    settled = F.when(F.col("after_0") == F.col("after_1"), F.struct(F.col("after_0").alias("inside"), "flips"))
    rows = rows.withColumn("settled", F.last(settled, ignorenulls=True).over(before))
    flipped = (F.col("flips") - F.coalesce("settled.flips", F.lit(0))) % 2 == 1
    return rows.withColumns({f"inside_{i}": F.coalesce("settled.inside", F.lit(bool(i))) != flipped for i in (0, 1)}).drop("flips", "settled")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a CSV file set without headers and blank lines: ``__file``, ``__line`` (a
    record's first line, from 1) and ``__raw``.

    A line begins a record unless it begins inside a quoted field. Each block of a file is read
    for both cases, which gives a small table from the state before the block to the state after
    it. Joined in order, the tables tell which case holds; so a large file is read by many tasks.
    A quoted field that is never closed reaches to the end of its file.
    """
    block = ["__file", "__block"]
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("__file"), F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__at"), "value",
        F.col("value").rlike(_OPENS).alias("after_0"), F.col("value").rlike(_STAYS_OPEN).alias("after_1"))
    order = Window.partitionBy(*block).orderBy("__at")

    def counts(number: int) -> dict[str, Column]:
        inside = F.col(f"inside_{number}")
        return {f"begun_{number}": F.sum(F.when(inside, 0).otherwise(1)).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
                f"left_{number}": F.when(inside, F.col("after_1")).otherwise(F.col("after_0"))}

    counted = checkpointed(_with_states(lines, block, "__at").withColumns({"nth": F.row_number().over(order)} | counts(0) | counts(1))
                           .select(*block, "value", "nth", "begun_0", "begun_1", "left_0", "left_1"))

    earlier = Window.partitionBy("__file").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)

    def sum_before(column: str) -> Column:
        return F.coalesce(F.sum(column).over(earlier), F.lit(0))

    blocks = counted.groupBy(*block).agg(
        F.max("nth").alias("lines"), F.max("begun_0").alias("records_0"), F.max("begun_1").alias("records_1"),
        F.max_by("left_0", "nth").alias("after_0"), F.max_by("left_1", "nth").alias("after_1"))
    blocks = (_with_states(blocks, ["__file"], "__block")
              .withColumn("records", F.when(F.col("inside_0"), F.col("records_1")).otherwise(F.col("records_0")))
              .select(*block, F.col("inside_0").alias("inside"), sum_before("lines").alias("lines_before"), sum_before("records").alias("records_before")))
    begun = F.when(F.col("inside"), F.col("begun_1")).otherwise(F.col("begun_0"))
    placed = counted.join(blocks, block).select(
        "__file", (F.col("records_before") + begun).alias("record"), (F.col("lines_before") + F.col("nth")).alias("line"), "value")
    joined = placed.groupBy("__file", "record").agg(F.sort_array(F.collect_list(F.struct("line", "value"))).alias("parts"))
    text = F.regexp_replace(F.array_join(F.col("parts.value"), "\n"), r"\r\z", "")
    return (joined.where("record > 1").select("__file", F.col("parts")[0]["line"].alias("__line"), text.alias("__raw"))
            .where(F.col("__raw") != ""))


def _missing_to_null(c: Column) -> Column:
    return (F.when(c.isin(*MISSING_TOKENS) | (c == ""), F.lit(None))
            .when(c.isin(*[_QUOTED + t for t in MISSING_TOKENS]), F.substring(c, 2, 10)).otherwise(c))


def parse_value(raw: Column, data_type: T.DataType) -> Column:
    """Cast text to ``data_type``; NULL when it does not parse. Integers also accept a
    whole number written with a decimal part, such as ``40.0``."""
    if isinstance(data_type, T.StringType):
        return raw
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        exact = raw.try_cast(data_type)
        as_dec = raw.try_cast(T.DecimalType(38, 10))
        whole = F.when(as_dec == F.floor(as_dec), as_dec.try_cast(data_type))
        return F.coalesce(exact, whole)
    return raw.try_cast(data_type)


def check_rows(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed columns of the schema plus ``__file``, ``__line``, ``__raw`` (as given) and
    ``__reason`` (NULL for a good row)."""
    # Quotes inside a quoted field are doubled, so this finds whole fields only.
    marked = F.regexp_replace("__raw", r'(?<=^|,)"(\\N|NULL|NA)"(?=,|\z)', f'"{_QUOTED}$1"')
    fields = ", ".join(f"`{name}` string" for name in [*schema.fieldNames(), CORRUPT])
    parsed = F.from_csv(marked, fields, CSV_OPTIONS | {
        "multiLine": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    rows = records.select("__file", "__line", "__raw", parsed.alias("row")).select("__file", "__line", "__raw", "row.*")
    typed, failures = [], []
    for f in schema.fields:
        text = _missing_to_null(F.col(f.name))
        value = parse_value(text, f.dataType)
        typed.append(value.alias(f.name))
        failures.append(F.when(text.isNotNull() & value.isNull(), F.lit(f.name)))
    bad_columns = F.filter(F.array(*failures), lambda x: x.isNotNull())
    reason = (F.when(F.col(CORRUPT).isNotNull(), F.lit("field count"))
              .when(F.size(bad_columns) > 0, F.concat(F.lit("unparsed: "), F.array_join(bad_columns, ","))))
    return rows.select(*typed, "__file", F.col("__line").cast("long").alias("__line"),
                       reason.alias("__reason"), "__raw")


def load_csv_table(spark: SparkSession, path: str, table: str, out_dir: str) -> DataFrame:
    """Load one CSV table into ``<out_dir>/<table>`` (Parquet) and its rejected lines into
    ``<out_dir>/_quarantine/<table>``; return (table_name, rows_loaded, rows_rejected). Both
    folders must not exist yet: nothing already there is replaced."""
    schema = model.SCHEMAS[table]
    checked = checkpointed(check_rows(read_records(spark, path), schema))
    good = checked.where(F.col("__reason").isNull()).select(*schema.fieldNames())
    bad = checked.where(F.col("__reason").isNotNull()).select(
        F.col("__file").alias("file_name"), F.col("__line").alias("line_number"),
        F.col("__reason").alias("reason"), F.col("__raw").alias("raw_record"))
    good.write.mode("errorifexists").parquet(f"{out_dir}/{table}")
    bad.write.mode("errorifexists").parquet(f"{out_dir}/_quarantine/{table}")
    return checked.agg(F.count(F.when(F.col("__reason").isNull(), 1)).alias("rows_loaded"),
                       F.count(F.when(F.col("__reason").isNotNull(), 1)).alias("rows_rejected")
                       ).select(F.lit(table).alias("table_name"), "rows_loaded", "rows_rejected")


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a CSV data set with a header to a new location (never over its input).

    Quotes inside text are doubled and white space is kept as is.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("errorifexists").options(**CSV_OPTIONS)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").option("nullValue", "")
     .option("emptyValue", '""').csv(path))
