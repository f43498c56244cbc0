"""Day slices: one day's orders and every source row linked to them.

Key sets stay distributed: a slice is a chain of left-semi joins, never a collected list of
ids. A semi-join neither repeats rows for repeated keys nor matches NULL keys. The key set of a
materialised slice is broadcast when it is small, so that the tables it selects from are only scanned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_mart import model
from sales_mart.functions import dates
from sales_mart.session import checkpointed_slice

PURCHASE = "order_purchase_timestamp"


def day_orders(orders: DataFrame, run_date: dt.date) -> DataFrame:
    """Orders purchased on ``run_date``; a NULL purchase time never matches.

    The range predicate is pushed into the Parquet or JDBC scan.
    """
    return orders.where(dates.day_range_predicate(F.col(PURCHASE), run_date))


def prior_orders(orders: DataFrame, run_date: dt.date) -> DataFrame:
    """Orders purchased before ``run_date`` or without a purchase time."""
    c = F.col(PURCHASE)
    return orders.where(c.isNull() | dates.before_day_predicate(c, run_date))


def orders_through(orders: DataFrame, last_day: dt.date) -> DataFrame:
    """Orders purchased up to and including ``last_day`` or without a purchase time."""
    return prior_orders(orders, last_day + dt.timedelta(days=1))


def keys_in(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Distinct non-NULL values of one column, as a one-column DataFrame."""
    name = alias or column
    return df.select(F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct()


def with_keys(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among ``keys`` (a one-column DataFrame)."""
    k = keys.select(F.col(keys.columns[0]).alias(column))
    return df.join(k, column, "left_semi").select(*df.columns)


def linked_rows(tables: dict[str, DataFrame], orders: DataFrame, materialize: bool = False
                ) -> dict[str, DataFrame]:
    """The given orders and the rows linked to them: items, payments and reviews by order id,
    customers by the orders' customer ids, products and sellers through the linked items.

    With ``materialize`` the selected orders and items are checkpointed once (to the shared
    checkpoint folder), so the item table, the largest, is scanned once for the whole slice
    rather than once for each table that follows from the items.
    """
    if materialize:
        orders = checkpointed_slice(orders)
    order_ids = keys_in(orders, "order_id")
    items = with_keys(tables[model.ITEMS], "order_id", order_ids)
    if materialize:
        items = checkpointed_slice(items)
    return {
        model.ORDERS: orders,
        model.ITEMS: items,
        model.PAYMENTS: with_keys(tables[model.PAYMENTS], "order_id", order_ids),
        model.REVIEWS: with_keys(tables[model.REVIEWS], "order_id", order_ids),
        model.CUSTOMERS: with_keys(tables[model.CUSTOMERS], "customer_id", keys_in(orders, "customer_id")),
        model.PRODUCTS: with_keys(tables[model.PRODUCTS], "product_id", keys_in(items, "product_id")),
        model.SELLERS: with_keys(tables[model.SELLERS], "seller_id", keys_in(items, "seller_id")),
    }


def day_slice(tables: dict[str, DataFrame], run_date: dt.date, materialize: bool = False
              ) -> dict[str, DataFrame]:
    """The seven-table slice of one purchase day."""
    return linked_rows(tables, day_orders(tables[model.ORDERS], run_date), materialize)


def prior_slice(tables: dict[str, DataFrame], run_date: dt.date, materialize: bool = False
                ) -> dict[str, DataFrame]:
    """Everything before ``run_date``: prior orders (NULL purchase time included) and their rows."""
    return linked_rows(tables, prior_orders(tables[model.ORDERS], run_date), materialize)


def slice_through(tables: dict[str, DataFrame], last_day: dt.date) -> dict[str, DataFrame]:
    return linked_rows(tables, orders_through(tables[model.ORDERS], last_day))


def latest_purchase_day(orders: DataFrame) -> dt.date | None:
    """The last purchase day in the data (one scalar)."""
    row = orders.agg(F.max(F.to_date(PURCHASE)).alias("d")).first()
    return row["d"] if row else None


def date_literal(day: dt.date | str) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def row_counts(tables: dict[str, DataFrame], name_col: str, count_col: str) -> DataFrame:
    """One row per table with its row count, computed as one union of count aggregates."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(t).alias(name_col), count_col)
             for t, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

