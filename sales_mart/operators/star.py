"""Star-schema builders: the sales fact and the customer, product, seller and date dimensions.

All builders are pure DataFrame transformations. Joins carry no strategy hints: adaptive
execution broadcasts a side only when its measured size is under the broadcast threshold and
splits skewed partitions (one seller holds a large share of items) otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_mart import model
from sales_mart.functions import dates


def clean_products(products: DataFrame) -> DataFrame:
    """Product rows with no NULL in any of the nine source columns.

    A row is dropped for a NULL in any column, even one the warehouse never reads.
    """
    return products.na.drop(how="any", subset=list(model.SCHEMAS[model.PRODUCTS].fieldNames()))


def fact_sales(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
               customers: DataFrame, sellers: DataFrame, products: DataFrame, items_first: bool = False) -> DataFrame:
    """Sales fact at its original grain: item x customer rows x seller rows x product rows
    x payments (or one NULL payment) x reviews (or none).

    Inner joins drop items whose order, customer, seller or clean product is missing.
    Payment and review rows multiply the item rows, so summing ``sales_amount`` over this
    fact counts an item once per payment-review combination.

    Plan: the orders are matched to their customers on ``customer_id``; then items, orders,
    payments and reviews all join on ``order_id``, so those joins share one hash partitioning, which
    tables bucketed by ``order_id`` already have. Sellers and clean products come last. With
    ``items_first`` the items meet them before all else: then narrow item rows are shuffled for these two
    joins and not whole fact rows, and the fact comes out partitioned by ``order_id``.
    """
    item_rows = items.select(
        "order_id", "product_id", "seller_id",
        F.col("price").alias("sales_amount"), "freight_value")
    order_customer = (orders.select("order_id", "customer_id",
                                    F.col("order_purchase_timestamp").alias("date_id"))
                      .join(customers.select("customer_id"), "customer_id"))
    sold_by = [(clean_products(products).select("product_id"), "product_id"), (sellers.select("seller_id"), "seller_id")]
    if items_first:
        item_rows = reduce(lambda rows, other: rows.join(*other), sold_by, item_rows)
    fact = (item_rows.join(order_customer, "order_id")
            .join(payments.select("order_id", F.col("payment_value").alias("total_amount")),
                  "order_id", "left")
            .join(reviews.select("order_id"), "order_id", "left"))
    if not items_first:
        fact = reduce(lambda rows, other: rows.join(*other), sold_by, fact)
    return fact.select(
        F.col("date_id").cast("timestamp_ntz").alias("date_id"), "order_id", "product_id",
        "customer_id", "seller_id",
        F.col("sales_amount").cast(model.MONEY).alias("sales_amount"),
        F.col("freight_value").cast(model.MONEY).alias("freight_value"),
        F.col("total_amount").cast(model.MONEY).alias("total_amount"))


def dim_customer(customers: DataFrame) -> DataFrame:
    """Distinct customer rows over five columns (exact text; NULLs equal)."""
    return customers.select(*model.DIM_CUSTOMER_COLUMNS).distinct()


def dim_product(products: DataFrame) -> DataFrame:
    """Distinct clean product rows over four columns."""
    return clean_products(products).select(*model.DIM_PRODUCT_COLUMNS).distinct()


def dim_seller(sellers: DataFrame) -> DataFrame:
    """Distinct seller rows over four columns."""
    return sellers.select(*model.DIM_SELLER_COLUMNS).distinct()


def dim_date(orders: DataFrame) -> DataFrame:
    """Calendar attributes of each distinct purchase timestamp (one row per timestamp,
    NULL included); ``date_id`` is day text and so is shared by a day's timestamps."""
    ts = orders.select(F.col("order_purchase_timestamp").alias("full_date")).distinct()
    return ts.select("full_date", *dates.calendar_columns(F.col("full_date")))


def dim_calendar_day(orders: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last purchase day, without gaps."""
    bounds = orders.agg(F.min(F.to_date("order_purchase_timestamp")).alias("lo"),
                        F.max(F.to_date("order_purchase_timestamp")).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("full_date"))
    return days.select("full_date", *dates.calendar_columns(F.col("full_date")))


def _money_cents(c) -> F.Column:
    return (c * 100).cast("decimal(38,0)")


def fact_sales_item_grain(orders: DataFrame, items: DataFrame, payments: DataFrame,
                          customers: DataFrame, sellers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per sold item whose order, customer, seller and clean product exist, with the
    order's payments allocated to its items in proportion to price + freight.

    Existence checks are semi-joins, so repeated customer, seller or product rows never
    multiply items. An order's paid amount counts an exactly repeated payment row once.
    The allocation is exact integer arithmetic in cents, rounded half up.
    """
    order_rows = orders.select("order_id", "customer_id",
                               F.col("order_purchase_timestamp").alias("date_id"))
    order_rows = order_rows.join(customers.select("customer_id"), "customer_id", "left_semi")
    item_rows = (items
                 .join(clean_products(products).select("product_id"), "product_id", "left_semi")
                 .join(sellers.select("seller_id"), "seller_id", "left_semi")
                 .join(order_rows, "order_id"))
    paid = (payments.select("order_id", "payment_sequential", "payment_type",
                            "payment_installments", "payment_value").distinct()
            .groupBy("order_id").agg(F.sum("payment_value").alias("paid")))
    value = F.col("price") + F.col("freight_value")
    per_order = item_rows.groupBy("order_id").agg(F.sum(value).alias("order_value"))
    joined = item_rows.join(per_order, "order_id").join(paid, "order_id", "left")
    num = _money_cents(F.col("paid")) * _money_cents(value)
    den = _money_cents(F.col("order_value"))
    # round half up (away from zero) of num / den in cents: sign * ((2|num| + den) div (2 den))
    sign = F.when(num < 0, F.lit(-1)).otherwise(F.lit(1))
    cents = sign * F.call_function("div", F.lit(2) * F.abs(num) + den, F.lit(2) * den)
    allocated = F.when((F.col("paid").isNull()) | (den == 0), F.lit(None)).otherwise(
        (cents.cast("decimal(38,0)") / 100).cast(model.MONEY))
    return joined.select(
        F.col("date_id").cast("timestamp_ntz").alias("date_id"), "order_id", "order_item_id",
        "product_id", "customer_id", "seller_id",
        F.col("price").cast(model.MONEY).alias("sales_amount"),
        F.col("freight_value").cast(model.MONEY).alias("freight_value"),
        allocated.alias("allocated_payment"))


def star_schema(tables: dict[str, DataFrame], items_first: bool = False) -> dict[str, DataFrame]:
    """The five warehouse tables over a bundle of the seven order-management tables. ``items_first`` suits
    a fact that is written or compared by order (see ``fact_sales``)."""
    t = tables
    return {
        model.DIM_CUSTOMER: dim_customer(t[model.CUSTOMERS]),
        model.DIM_PRODUCT: dim_product(t[model.PRODUCTS]),
        model.DIM_SELLER: dim_seller(t[model.SELLERS]),
        model.DIM_DATE: dim_date(t[model.ORDERS]),
        model.FACT_SALES: fact_sales(t[model.ORDERS], t[model.ITEMS], t[model.PAYMENTS],
                                     t[model.REVIEWS], t[model.CUSTOMERS], t[model.SELLERS],
                                     t[model.PRODUCTS], items_first),
    }
