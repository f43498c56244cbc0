"""The SQL the database reader sends for a day slice, checked as text (no database is started)."""

import datetime as dt

import pytest

from sales_mart import model
from sales_mart.sources.jdbc import JdbcSource


def _source(names=None):
    # The session is never used: only the SQL text is built.
    return JdbcSource(spark=None, url="jdbc:unused", table_names=names or {})


def test_slice_queries_cover_the_seven_tables():
    q = _source({model.ORDERS: "shop.orders"}).slice_queries(dt.date(2018, 3, 31))
    assert set(q) == set(model.LAKE_TABLES)
    assert "FROM shop.orders WHERE order_purchase_timestamp >= TIMESTAMP('2018-03-31 00:00:00') " \
           "AND order_purchase_timestamp < TIMESTAMP('2018-04-01 00:00:00')" in q[model.ORDERS]
    assert q[model.ITEMS].startswith("SELECT * FROM order_items WHERE order_id IN (SELECT order_id FROM shop.orders")
    assert "customer_id IN (SELECT customer_id FROM shop.orders" in q[model.CUSTOMERS]
    assert "product_id IN (SELECT product_id FROM order_items WHERE order_id IN" in q[model.PRODUCTS]
    assert "seller_id IN (SELECT seller_id FROM order_items WHERE order_id IN" in q[model.SELLERS]


def test_month_end_and_year_end_ranges():
    q = _source().slice_queries(dt.date(2017, 12, 31))[model.ORDERS]
    assert "< TIMESTAMP('2018-01-01 00:00:00')" in q


@pytest.mark.parametrize("bad", ["orders; DROP TABLE x", "o rders", "1orders", "a.b.c"])
def test_table_names_must_be_plain_identifiers(bad):
    with pytest.raises(ValueError):
        _source({model.ORDERS: bad}).slice_queries(dt.date(2018, 1, 1))
