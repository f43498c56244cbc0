"""The star-schema tables computed straight from a folder of source tables.

Each function takes a session and the folder holding ``<table>.parquet`` files and returns the
table as a DataFrame; nothing is written. The SQL constants state the same results in plain
SQL over the source tables and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sales_mart.operators import star
from sales_mart.sources.tables import read_sources

CLEAN_PRODUCTS_SQL = """
SELECT * FROM shop_products
WHERE product_id IS NOT NULL AND product_category_name IS NOT NULL
  AND product_name_lenght IS NOT NULL AND product_description_lenght IS NOT NULL
  AND product_photos_qty IS NOT NULL AND product_weight_g IS NOT NULL
  AND product_length_cm IS NOT NULL AND product_height_cm IS NOT NULL
  AND product_width_cm IS NOT NULL
"""

FACT_SALES_SQL = f"""
WITH clean AS ({CLEAN_PRODUCTS_SQL})
SELECT o.order_purchase_timestamp AS date_id, o.order_id, i.product_id, c.customer_id, s.seller_id,
       CAST(i.price AS DECIMAL(12,2)) AS sales_amount,
       CAST(i.freight_value AS DECIMAL(12,2)) AS freight_value,
       CAST(y.payment_value AS DECIMAL(12,2)) AS total_amount
FROM shop_orders o
JOIN order_items i ON o.order_id = i.order_id
JOIN shop_customers c ON o.customer_id = c.customer_id
JOIN shop_sellers s ON i.seller_id = s.seller_id
JOIN clean p ON i.product_id = p.product_id
LEFT JOIN order_payments y ON o.order_id = y.order_id
LEFT JOIN order_reviews r ON o.order_id = r.order_id
"""

DIM_CUSTOMER_SQL = """
SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM shop_customers
"""

DIM_PRODUCT_SQL = f"""
SELECT DISTINCT product_id, product_category_name, product_name_lenght, product_description_lenght
FROM ({CLEAN_PRODUCTS_SQL}) clean
"""

DIM_SELLER_SQL = """
SELECT DISTINCT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM shop_sellers
"""

DIM_DATE_SQL = """
SELECT full_date, strftime(full_date, '%Y%m%d') AS date_id,
       CAST(day(full_date) AS INT) AS day, CAST(month(full_date) AS INT) AS month,
       CAST(year(full_date) AS INT) AS year, CAST(quarter(full_date) AS INT) AS quarter,
       CAST(weekofyear(full_date) AS INT) AS week_number,
       CASE WHEN dayofweek(full_date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM (SELECT DISTINCT order_purchase_timestamp AS full_date FROM shop_orders) t
"""

DIM_CALENDAR_DAY_SQL = """
WITH b AS (SELECT min(CAST(order_purchase_timestamp AS DATE)) AS lo,
                  max(CAST(order_purchase_timestamp AS DATE)) AS hi FROM shop_orders),
days AS (SELECT CAST(d AS DATE) AS full_date FROM b, range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
         WHERE b.lo IS NOT NULL)
SELECT full_date, strftime(full_date, '%Y%m%d') AS date_id,
       CAST(day(full_date) AS INT) AS day, CAST(month(full_date) AS INT) AS month,
       CAST(year(full_date) AS INT) AS year, CAST(quarter(full_date) AS INT) AS quarter,
       CAST(weekofyear(full_date) AS INT) AS week_number,
       CASE WHEN dayofweek(full_date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM days
"""

FACT_SALES_ITEM_GRAIN_SQL = f"""
WITH clean AS ({CLEAN_PRODUCTS_SQL}),
rows AS (
  SELECT o.order_purchase_timestamp AS date_id, i.order_id, i.order_item_id, i.product_id,
         o.customer_id, i.seller_id,
         CAST(i.price AS DECIMAL(12,2)) AS price, CAST(i.freight_value AS DECIMAL(12,2)) AS freight
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  WHERE EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
    AND EXISTS (SELECT 1 FROM shop_sellers s WHERE s.seller_id = i.seller_id)
    AND EXISTS (SELECT 1 FROM clean p WHERE p.product_id = i.product_id)),
paid AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(12,2))) AS paid
         FROM (SELECT DISTINCT * FROM order_payments) d GROUP BY order_id),
tot AS (SELECT order_id, sum(price + freight) AS order_value FROM rows GROUP BY order_id)
SELECT r.date_id, r.order_id, r.order_item_id, r.product_id, r.customer_id, r.seller_id,
       r.price AS sales_amount, r.freight AS freight_value,
       CASE WHEN p.paid IS NULL OR t.order_value = 0 THEN NULL
            ELSE CAST(floor((2 * CAST(p.paid * 100 AS HUGEINT) * CAST((r.price + r.freight) * 100 AS HUGEINT)
                             + CAST(t.order_value * 100 AS HUGEINT))
                            / (2 * CAST(t.order_value * 100 AS HUGEINT))) / 100 AS DECIMAL(12,2)) END
         AS allocated_payment
FROM rows r JOIN tot t ON r.order_id = t.order_id LEFT JOIN paid p ON r.order_id = p.order_id
"""


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact at the original grain over the source folder."""
    s = read_sources(spark, source_dir)
    return star.fact_sales(s.orders, s.items, s.payments, s.reviews, s.customers, s.sellers, s.products)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_customer(read_sources(spark, source_dir).customers)


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_product(read_sources(spark, source_dir).products)


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_seller(read_sources(spark, source_dir).sellers)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_date(read_sources(spark, source_dir).orders)


def dim_calendar_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_calendar_day(read_sources(spark, source_dir).orders)


def fact_sales_item_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    return star.fact_sales_item_grain(s.orders, s.items, s.payments, s.customers, s.sellers, s.products)
