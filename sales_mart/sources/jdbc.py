"""Reading the order-management database over JDBC.

Whole tables can be read in parallel ranges of a numeric column. Day slices are sent to the
database as key subqueries, so only the linked rows cross the wire (a Spark semi-join
against a JDBC table would pull the whole table first).
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from sales_mart import model
from sales_mart.sources.tables import conform

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain SQL identifier: {name!r}")
    return name


@dataclass
class JdbcSource:
    """Connection settings and the database's name for each source table."""

    spark: SparkSession
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    table_names: dict[str, str] = field(default_factory=dict)
    fetch_size: int = 10_000

    def db_table(self, table: str) -> str:
        return _ident(self.table_names.get(table, table))

    def _reader(self):
        r = (self.spark.read.format("jdbc").option("url", self.url)
             .option("fetchsize", str(self.fetch_size))
             .option("preferTimestampNTZ", "true"))
        for k, v in self.properties.items():
            r = r.option(k, v)
        return r

    def read_query(self, table: str, dbtable: str, partition_column: str | None = None,
                   lower_bound: int | None = None, upper_bound: int | None = None,
                   num_partitions: int | None = None) -> DataFrame:
        r = self._reader().option("dbtable", dbtable)
        if partition_column:
            r = (r.option("partitionColumn", _ident(partition_column))
                 .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                 .option("numPartitions", str(num_partitions or 1)))
        return conform(r.load(), table)

    def table(self, table: str, predicates: list[str] | None = None, **partitioning) -> DataFrame:
        """A whole source table, optionally read in parallel: by ranges of a numeric or time
        column (``partition_column``, bounds, ``num_partitions``) or by one task per
        ``predicates`` entry, e.g. disjoint hash buckets of a text key written in the
        database's own SQL."""
        if predicates:
            props = {**self.properties, "fetchsize": str(self.fetch_size), "preferTimestampNTZ": "true"}
            return conform(self.spark.read.jdbc(self.url, self.db_table(table), predicates=predicates,
                                                properties=props), table)
        return self.read_query(table, self.db_table(table), **partitioning)

    def bundle(self, tables: tuple[str, ...] = model.LAKE_TABLES) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in tables}

    def slice_queries(self, run_date: dt.date) -> dict[str, str]:
        """The SQL that selects one purchase day's slice of each table inside the database:
        the day's orders by a half-open time range, the other tables by key subqueries."""
        start = dt.datetime.combine(run_date, dt.time())
        end = start + dt.timedelta(days=1)
        o = self.db_table(model.ORDERS)
        i = self.db_table(model.ITEMS)
        day = (f"order_purchase_timestamp >= TIMESTAMP('{start:%Y-%m-%d %H:%M:%S}') "
               f"AND order_purchase_timestamp < TIMESTAMP('{end:%Y-%m-%d %H:%M:%S}')")
        day_ids = f"SELECT order_id FROM {o} WHERE {day}"
        return {
            model.ORDERS: f"SELECT * FROM {o} WHERE {day}",
            model.ITEMS: f"SELECT * FROM {i} WHERE order_id IN ({day_ids})",
            model.PAYMENTS: f"SELECT * FROM {self.db_table(model.PAYMENTS)} WHERE order_id IN ({day_ids})",
            model.REVIEWS: f"SELECT * FROM {self.db_table(model.REVIEWS)} WHERE order_id IN ({day_ids})",
            model.CUSTOMERS: (f"SELECT * FROM {self.db_table(model.CUSTOMERS)} WHERE customer_id IN "
                              f"(SELECT customer_id FROM {o} WHERE {day})"),
            model.PRODUCTS: (f"SELECT * FROM {self.db_table(model.PRODUCTS)} WHERE product_id IN "
                             f"(SELECT product_id FROM {i} WHERE order_id IN ({day_ids}))"),
            model.SELLERS: (f"SELECT * FROM {self.db_table(model.SELLERS)} WHERE seller_id IN "
                            f"(SELECT seller_id FROM {i} WHERE order_id IN ({day_ids}))"),
        }

    def day_slice(self, run_date: dt.date) -> dict[str, DataFrame]:
        """The seven-table slice of one purchase day, filtered inside the database."""
        return {t: self.read_query(t, f"({q}) slice_{n}")
                for n, (t, q) in enumerate(self.slice_queries(run_date).items())}
