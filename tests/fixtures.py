"""Small hand-written source tables for edge cases (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import decimal
import os

from sales_mart import model


def ts(s: str | None):
    return None if s is None else dt.datetime.fromisoformat(s)


def money(x):
    return None if x is None else decimal.Decimal(str(x)).quantize(decimal.Decimal("0.01"))


def edge_tables() -> dict[str, list[tuple]]:
    """Customers c1, c2; seller s1; products p1, p2, p3 (p3 has no weight, so it is not clean).
    Orders: o1 (two items, two payments, two reviews), o2 (unpaid), o3 (unclean product),
    o4 (unknown customer), o5 (next day), o6 (no items, no purchase time)."""
    orders = [
        ("o1", "c1", "delivered", ts("2018-03-31 10:00:00"), None, None, None, ts("2018-04-10 00:00:00")),
        ("o2", "c2", "delivered", ts("2018-03-31 23:59:59"), None, None, None, ts("2018-04-10 00:00:00")),
        ("o3", "c1", "delivered", ts("2017-01-01 00:00:00"), None, None, None, ts("2017-01-10 00:00:00")),
        ("o4", "c9", "delivered", ts("2018-12-31 08:00:00"), None, None, None, ts("2019-01-10 00:00:00")),
        ("o5", "c2", "delivered", ts("2018-04-01 00:00:00"), None, None, None, ts("2018-04-10 00:00:00")),
        ("o6", "c1", "created", None, None, None, None, ts("2018-05-01 00:00:00")),
    ]
    items = [
        ("o1", "1", "p1", "s1", None, money(10), money(1)),
        ("o1", "2", "p1", "s1", None, money(10), money(1)),
        ("o2", "1", "p2", "s1", None, money(20), money(2)),
        ("o3", "1", "p3", "s1", None, money(30), money(3)),
        ("o4", "1", "p1", "s1", None, money(40), money(4)),
        ("o5", "1", "p1", "s1", None, money(50), money(5)),
    ]
    payments = [("o1", 1, "credit_card", 1, money(15)), ("o1", 2, "voucher", 1, money(7)),
                ("o5", 1, "boleto", 1, money(55))]
    reviews = [("r1", "o1", 5, None, None, ts("2018-04-02 00:00:00"), ts("2018-04-03 00:00:00")),
               ("r2", "o1", 1, None, "Não chegou", ts("2018-04-05 00:00:00"), ts("2018-04-06 00:00:00")),
               ("r5", "o5", 4, None, None, ts("2018-04-05 00:00:00"), ts("2018-04-05 10:00:00"))]
    customers = [("c1", "u1", "01037", "sao paulo", "SP"), ("c2", "u2", "20000", "rio de janeiro", "RJ")]
    sellers = [("s1", "13023", "campinas", "SP")]
    products = [("p1", "beleza_saude", 40, 300, 1, 500, 10, 10, 10),
                ("p2", "esporte_lazer", 41, 301, 2, 600, 11, 11, 11),
                ("p3", "esporte_lazer", 42, 302, 3, None, None, None, None)]
    geolocation = [("01037", -23.5, -46.6, "sao paulo", "SP"), ("13023", -22.9, -47.1, "campinas", "SP")]
    translation = [("beleza_saude", "health_beauty")]
    return {model.ORDERS: orders, model.ITEMS: items, model.PAYMENTS: payments, model.REVIEWS: reviews,
            model.CUSTOMERS: customers, model.SELLERS: sellers, model.PRODUCTS: products,
            model.GEOLOCATION: geolocation, model.CATEGORY_TRANSLATION: translation}


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write each table as ``<folder>/<table>.parquet`` with the source model's schema."""
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        spark.createDataFrame(rows, model.SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
