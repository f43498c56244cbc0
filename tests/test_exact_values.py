"""Values at the edges of rounding and of Unicode."""

from sales_mart import model
from sales_mart.functions import text
from sales_mart.operators import star


def test_allocation_is_exact_before_rounding(spark):
    def rows(data, schema):
        return spark.createDataFrame(data, schema)
    money = "decimal(12,2)"
    orders = rows([("o", "c", None)], "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz")
    items = spark.sql(f"""SELECT 'o' order_id, i order_item_id, 'p' product_id, 's' seller_id, CAST(v AS {money}) price,
        CAST(0 AS {money}) freight_value FROM VALUES ('1', 1000.00), ('2', 14000.01) AS t(i, v)""")
    payments = spark.sql(f"SELECT 'o' order_id, 1 payment_sequential, 'x' payment_type, 1 payment_installments, CAST(7500.08 AS {money}) payment_value")
    products = rows([tuple("p" if f.name == "product_id" else "x" if f.dataType.typeName() == "string" else 1
                           for f in model.SCHEMAS[model.PRODUCTS].fields)], model.SCHEMAS[model.PRODUCTS])
    got = star.fact_sales_item_grain(orders, items, payments, rows([("c",)], "customer_id string"), rows([("s",)], "seller_id string"), products)
    paid, total = 750008, 1500001
    assert {r["order_item_id"]: int(r["allocated_payment"] * 100) for r in got.collect()} == {
        i: (2 * paid * cents + total) // (2 * total) for i, cents in (("1", 100000), ("2", 1400001))}


def test_words_are_split_before_case_changes(spark):
    got = spark.sql("SELECT 'İstanbul é bom!' t").select(text.words(text.F.col("t"))).first()[0]
    assert got == ["İstanbul".lower(), "é", "bom"]


def test_all_combining_marks_are_dropped():
    assert text.city_key_of("São⃝ Paulo️") == "sao paulo"
