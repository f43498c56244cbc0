"""Analyst queries over the star schema, and the report that explains the fact's fan-out.

The query functions take the warehouse tables as DataFrames, so they run the same against
catalog tables (``spark.table``) or against the star built on the fly from source tables.
The fact's ``date_id`` is a timestamp and joins ``dim_date.full_date``; ``dim_date.date_id``
is day text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_mart import model
from sales_mart.operators import star
from sales_mart.plans.star_tables import CLEAN_PRODUCTS_SQL, FACT_SALES_SQL, DIM_DATE_SQL
from sales_mart.sources import catalog
from sales_mart.sources.tables import read_sources

STAR_QUARTERLY_CATEGORY_SALES_SQL = f"""
WITH f AS ({FACT_SALES_SQL}), d AS ({DIM_DATE_SQL}),
p AS (SELECT DISTINCT product_id, product_category_name FROM ({CLEAN_PRODUCTS_SQL}) c)
SELECT d.year, d.quarter, p.product_category_name, count(*) AS fact_rows, sum(f.sales_amount) AS sales_amount,
       sum(f.freight_value) AS freight, count(DISTINCT f.order_id) AS orders
FROM f JOIN d ON f.date_id = d.full_date JOIN p ON f.product_id = p.product_id
GROUP BY 1, 2, 3
"""

STAR_WEEKEND_STATE_SALES_SQL = f"""
WITH f AS ({FACT_SALES_SQL}), d AS ({DIM_DATE_SQL})
SELECT c.customer_state, s.seller_state, d.is_weekend, count(*) AS fact_rows, sum(f.sales_amount) AS sales_amount,
       sum(f.total_amount) AS total_amount, count(DISTINCT f.order_id) AS orders
FROM f JOIN (SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
             FROM shop_customers) c ON f.customer_id = c.customer_id
JOIN (SELECT DISTINCT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM shop_sellers) s
  ON f.seller_id = s.seller_id
JOIN d ON f.date_id = d.full_date
GROUP BY 1, 2, 3
"""

FACT_FANOUT_REPORT_SQL = f"""
WITH clean AS ({CLEAN_PRODUCTS_SQL}),
m AS (SELECT o.order_id, count(*) AS matched_items, sum(CAST(i.price AS DECIMAL(12,2))) AS item_sales
      FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
      JOIN shop_customers c ON o.customer_id = c.customer_id JOIN shop_sellers s ON i.seller_id = s.seller_id
      JOIN clean p ON i.product_id = p.product_id GROUP BY 1),
pay AS (SELECT order_id, count(*) AS n FROM order_payments GROUP BY 1),
rev AS (SELECT order_id, count(*) AS n FROM order_reviews GROUP BY 1)
SELECT m.order_id, m.matched_items, COALESCE(pay.n, 0) AS payment_rows, COALESCE(rev.n, 0) AS review_rows,
       m.matched_items * greatest(1, COALESCE(pay.n, 0)) * greatest(1, COALESCE(rev.n, 0)) AS fact_rows,
       m.item_sales, m.item_sales * greatest(1, COALESCE(pay.n, 0)) * greatest(1, COALESCE(rev.n, 0)) AS fact_sales_amount
FROM m LEFT JOIN pay USING (order_id) LEFT JOIN rev USING (order_id)
"""


def quarterly_category_sales(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows, sales, freight and orders per calendar year, quarter and product category."""
    d = dim_date.select("full_date", "year", "quarter")
    p = dim_product.select("product_id", "product_category_name")
    rows = fact.join(d, fact["date_id"] == d["full_date"]).join(p, "product_id")
    return rows.groupBy("year", "quarter", "product_category_name").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("sales_amount").alias("sales_amount"),
        F.sum("freight_value").alias("freight"), F.countDistinct("order_id").alias("orders"))


def weekend_state_sales(fact: DataFrame, dim_customer: DataFrame, dim_seller: DataFrame,
                        dim_date: DataFrame) -> DataFrame:
    """Weekend against weekday sales per customer state and seller state."""
    d = dim_date.select("full_date", "is_weekend")
    rows = (fact.join(dim_customer.select("customer_id", "customer_state"), "customer_id")
            .join(dim_seller.select("seller_id", "seller_state"), "seller_id")
            .join(d, fact["date_id"] == d["full_date"]))
    return rows.groupBy("customer_state", "seller_state", "is_weekend").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("sales_amount").alias("sales_amount"),
        F.sum("total_amount").alias("total_amount"), F.countDistinct("order_id").alias("orders"))


def _star(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return star.star_schema(read_sources(spark, source_dir).bundle())


def star_quarterly_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _star(spark, source_dir)
    return quarterly_category_sales(t[model.FACT_SALES], t[model.DIM_PRODUCT], t[model.DIM_DATE])


def star_weekend_state_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _star(spark, source_dir)
    return weekend_state_sales(t[model.FACT_SALES], t[model.DIM_CUSTOMER], t[model.DIM_SELLER],
                               t[model.DIM_DATE])


def warehouse_quarterly_category_sales(spark: SparkSession, database: str) -> DataFrame:
    """The quarterly category query over a warehouse database's catalog tables."""
    return quarterly_category_sales(catalog.read_table(spark, database, model.FACT_SALES),
                                    catalog.read_table(spark, database, model.DIM_PRODUCT),
                                    catalog.read_table(spark, database, model.DIM_DATE))


def fact_fanout_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order with matched items: how payment and review rows multiply its fact rows and
    inflate the summed sales amount. Payments and reviews are counted per order before
    joining, so the report never materialises the multiplied rows."""
    s = read_sources(spark, source_dir)
    matched = (s.items.select("order_id", "product_id", "seller_id", "price")
               .join(star.clean_products(s.products).select("product_id"), "product_id")
               .join(s.sellers.select("seller_id"), "seller_id")
               .join(s.orders.select("order_id", "customer_id").join(s.customers.select("customer_id"),
                                                                     "customer_id"), "order_id"))
    m = matched.groupBy("order_id").agg(F.count(F.lit(1)).alias("matched_items"),
                                        F.sum("price").alias("item_sales"))
    pay = s.payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("payment_rows"))
    rev = s.reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("review_rows"))
    r = (m.join(pay, "order_id", "left").join(rev, "order_id", "left")
         .select("order_id", "matched_items",
                 F.coalesce("payment_rows", F.lit(0).cast("long")).alias("payment_rows"),
                 F.coalesce("review_rows", F.lit(0).cast("long")).alias("review_rows"), "item_sales"))
    mult = F.greatest(F.lit(1), F.col("payment_rows")) * F.greatest(F.lit(1), F.col("review_rows"))
    return r.select("order_id", "matched_items", "payment_rows", "review_rows",
                    (F.col("matched_items") * mult).alias("fact_rows"), "item_sales",
                    (F.col("item_sales") * mult.cast("decimal(20,0)")).cast("decimal(38,2)")
                    .alias("fact_sales_amount"))
