"""CSV loading: quoting, line breaks, missing-value tokens, integers written with a decimal
part, and quarantined lines with their file name and line number."""

import csv
import os
import random

import pytest

from sales_mart import model
from sales_mart.plans import files
from sales_mart.sources import csv_files

# Made-up seller rows for the test, including broken lines.
SELLERS_CSV = (
    "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"
    's1,01037,"sao paulo, centro",SP\n'
    's2,20000,"rio ""de"" janeiro",RJ\n'
    's3,30000,"belo\nhorizonte",MG\n'
    "s4,\\N,NULL,NA\n"
    "s5,40000,only three\n"
    "s6,,curitiba,PR\n"
)

# Made-up product rows: one integer written as 40.0, one unparseable integer.
PRODUCTS_CSV = (
    "product_id,product_category_name,product_name_lenght,product_description_lenght,product_photos_qty,"
    "product_weight_g,product_length_cm,product_height_cm,product_width_cm\n"
    "p1,beleza,40.0,300,1,500,10,10,10\n"
    "p2,beleza,forty,300,1,500,10,10,10\n"
    "p3,,41,301,,600,11,11,11\n"
)


def _write(folder, table, text):
    path = os.path.join(folder, f"{table}.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_load_with_quarantine(spark, tmp_path):
    src = str(tmp_path / "csv")
    os.makedirs(src)
    _write(src, model.SELLERS, SELLERS_CSV)
    _write(src, model.PRODUCTS, PRODUCTS_CSV)
    out = str(tmp_path / "typed")
    res = {r.table_name: (r.rows_loaded, r.rows_rejected) for r in
           files.source_csv_load(spark, src, out, tables=(model.SELLERS, model.PRODUCTS)).collect()}
    assert res == {model.SELLERS: (5, 1), model.PRODUCTS: (2, 1)}
    sellers = {r.seller_id: r for r in spark.read.parquet(f"{out}/{model.SELLERS}").collect()}
    assert sellers["s1"].seller_city == "sao paulo, centro"
    assert sellers["s1"].seller_zip_code_prefix == "01037"
    assert sellers["s2"].seller_city == 'rio "de" janeiro'
    assert sellers["s3"].seller_city == "belo\nhorizonte"
    assert (sellers["s4"].seller_zip_code_prefix, sellers["s4"].seller_city, sellers["s4"].seller_state) == (
        None, None, None)
    assert sellers["s6"].seller_zip_code_prefix is None
    bad = spark.read.parquet(f"{out}/_quarantine/{model.SELLERS}").collect()
    assert [(r.line_number, r.reason) for r in bad] == [(7, "field count")]
    assert bad[0].file_name.endswith("shop_sellers.csv")
    products = {r.product_id: r for r in spark.read.parquet(f"{out}/{model.PRODUCTS}").collect()}
    assert products["p1"].product_name_lenght == 40
    assert products["p3"].product_category_name is None
    pbad = spark.read.parquet(f"{out}/_quarantine/{model.PRODUCTS}").collect()
    assert [(r.line_number, r.reason) for r in pbad] == [(3, "unparsed: product_name_lenght")]


def test_round_trip_of_source_tables(spark, sf_small, tmp_path):
    from sales_mart.sources.tables import Sources
    s = Sources(spark, sf_small)
    src = str(tmp_path / "rt")
    for t in model.SOURCE_TABLES:
        csv_files.write_csv(s.table(t), files.csv_path(src, t), single_file=True)
    out = str(tmp_path / "typed")
    res = files.source_csv_load(spark, src, out).collect()
    assert all(r.rows_rejected == 0 for r in res)
    for t in model.SOURCE_TABLES:
        a, b = spark.read.parquet(f"{out}/{t}"), s.table(t)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_products_csv_clean_writes_new_csv(spark, odd_dir, tmp_path):
    out = str(tmp_path / "clean")
    kept = files.products_csv_clean(spark, odd_dir, out)
    from sales_mart.sources.tables import Sources
    products = Sources(spark, odd_dir).products
    with_null = products.where(" OR ".join(f"{c} IS NULL" for c in products.columns)).count()
    assert kept.count() == products.count() - with_null
    assert kept.exceptAll(products).count() == 0
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.endswith(".csv"))
    assert text.startswith("product_id,") and ".0," not in text


def test_quoted_tokens_blank_lines_and_many_blocks(spark, tmp_path):
    # Made-up rows: quoted tokens are text, and some quoted fields hold blank lines.
    rows = "".join(f's{i},"NA","a,""NA"",\n\nb{i}",NA\n\n' for i in range(300))
    path = _write(str(tmp_path), model.SELLERS, "id,zip,city,state\n\n" + rows + "bad,1\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 4
        checked = csv_files.check_rows(csv_files.read_records(spark, path), model.SCHEMAS[model.SELLERS])
        got = sorted(tuple(r)[:4] + (r["__line"], r["__reason"]) for r in checked.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    good = [(f"s{i}", "NA", f'a,"NA",\n\nb{i}', None, 3 + 4 * i, None) for i in range(300)]
    assert [r for r in got if r[5] is None] == sorted(good)
    assert [r[4:] for r in got if r[5]] == [(1203, "field count")]


def test_a_quote_inside_a_field_is_text(spark, tmp_path):
    # Made-up rows: sizes in inches hold a single quote.
    rows = ['x1,1,a,SP', 'x2,5" pipe,a,SP', 'x3,1,"b, ""c""\nd",SP', 'x4,1,a"",SP', 'x5,1,"a"b,SP', 'x6,1,e"f"g,SP']
    src, out = str(tmp_path / "csv"), str(tmp_path / "typed")
    os.makedirs(src)
    _write(src, model.SELLERS, "\n".join(["id,zip,city,state", *rows]) + "\n")
    assert [tuple(r)[1:] for r in files.source_csv_load(spark, src, out, tables=(model.SELLERS,)).collect()] == [(6, 0)]
    loaded = {r.seller_id: r for r in spark.read.parquet(f"{out}/{model.SELLERS}").collect()}
    assert loaded["x2"].seller_zip_code_prefix == '5" pipe' and loaded["x3"].seller_city == 'b, "c"\nd'
    assert loaded["x4"].seller_city == 'a""' and loaded["x6"].seller_city == 'e"f"g'


@pytest.mark.parametrize("seed", range(3))
def test_records_of_any_text_equal_the_plain_reader(spark, tmp_path, seed):
    """Random text of quotes, commas and line breaks, in files cut into many blocks."""
    chance, want = random.Random(seed), []
    for n in range(6):
        text = "head\n" + "".join(chance.choice('aa",,\n\n"' if n % 2 else 'aaaa,"\n') for _ in range(chance.randint(0, 900)))
        text = text.rstrip("\n")
        path = _write(str(tmp_path), f"t{n}", text)
        with open(path, encoding="utf-8", newline="") as lines:
            reader, line = csv.reader(lines), 0
            for record in reader:
                if line and record:
                    want.append((f"t{n}.csv", line + 1, "\n".join(text.split("\n")[line:reader.line_num])))
                line = reader.line_num
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "60")
    try:
        found = csv_files.read_records(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((os.path.basename(r[0]), r[1], r[2]) for r in found) == sorted(want)


def test_a_very_long_record(spark, tmp_path):
    # Made up for the test: many fields, and a field of many doubled quotes.
    path = _write(str(tmp_path), "long", "head\n" + 'a,"b",' * 200_000 + '"' + '""' * 300_000 + '\nend"\nnext\n')
    found = sorted((r[1], len(r[2])) for r in csv_files.read_records(spark, path).collect())
    assert found == [(2, 1_200_000 + 600_001 + 5), (4, 4)]
