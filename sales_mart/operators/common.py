"""Shared building blocks of the analytic queries: persons, sale rows and product categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_mart.functions import dates

PURCHASE = "order_purchase_timestamp"


def person_of_customer(customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, customer_unique_id) pairs; repeated customer rows count once."""
    return customers.select("customer_id", "customer_unique_id").distinct()


def person_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """A person's orders: orders with a purchase time whose customer id has a customer row.

    Columns: order_id, customer_id, customer_unique_id, order_purchase_timestamp.
    """
    return (orders.where(F.col(PURCHASE).isNotNull())
            .select("order_id", "customer_id", PURCHASE)
            .join(person_of_customer(customers), "customer_id"))


def order_item_totals(items: DataFrame) -> DataFrame:
    """Per order id: item rows, sum of price and sum of freight (repeated rows count each time)."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum("price").alias("price_sum"),
        F.sum("freight_value").alias("freight_sum"))


def sale_rows(orders: DataFrame, items: DataFrame, order_columns: tuple[str, ...] = (PURCHASE,)) -> DataFrame:
    """Item rows joined to their order (items without an order are left out)."""
    return items.join(orders.select("order_id", *order_columns), "order_id")


def product_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Per product id: the English category name, else the source name when untranslated,
    else NULL. Repeated product rows count once."""
    names = translation.select("product_category_name", "product_category_name_english").distinct()
    return (products.select("product_id", "product_category_name").distinct()
            .join(names, "product_category_name", "left")
            .select("product_id", F.coalesce("product_category_name_english", "product_category_name")
                    .alias("category")))


def with_category(rows: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Attach the category of each row's product; unknown or NULL products get NULL."""
    return rows.join(product_categories(products, translation), "product_id", "left")


def month_of(c: str = PURCHASE):
    return dates.month_key(F.col(c))


def zero_money() -> F.Column:
    """A zero with the type of a money sum, for groups without rows."""
    return F.lit(0).cast("decimal(22,2)")
