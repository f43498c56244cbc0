"""Sales analytics over item rows: daily, weekly and monthly revenue, categories, state flows,
basket sizes, price quantiles and co-purchased product pairs.

Sale rows are item rows joined to their order; repeated item rows count each time and no
status filter applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sales_mart.functions import dates
from sales_mart.operators import common, graph
from sales_mart.sources.tables import read_sources

P = common.PURCHASE

CATEGORY_CTE = """
cat AS (SELECT p.product_id, COALESCE(t.product_category_name_english, p.product_category_name) AS category
        FROM (SELECT DISTINCT product_id, product_category_name FROM shop_products) p
        LEFT JOIN (SELECT DISTINCT * FROM category_translation) t
          ON p.product_category_name = t.product_category_name)"""

DAILY_SALES_SUMMARY_SQL = """
WITH d AS (SELECT order_id, customer_id, CAST(order_purchase_timestamp AS DATE) AS purchase_date
           FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL),
o AS (SELECT purchase_date, count(*) AS orders FROM d GROUP BY 1),
i AS (SELECT d.purchase_date, count(*) AS item_rows, sum(CAST(price AS DECIMAL(12,2))) AS revenue,
             sum(CAST(freight_value AS DECIMAL(12,2))) AS freight
      FROM d JOIN order_items it ON d.order_id = it.order_id GROUP BY 1),
b AS (SELECT d.purchase_date, count(DISTINCT c.customer_unique_id) AS buyers
      FROM d JOIN shop_customers c ON d.customer_id = c.customer_id GROUP BY 1)
SELECT o.purchase_date, o.orders, COALESCE(i.item_rows, 0) AS item_rows, COALESCE(i.revenue, 0) AS revenue,
       COALESCE(i.freight, 0) AS freight, COALESCE(b.buyers, 0) AS buyers
FROM o LEFT JOIN i USING (purchase_date) LEFT JOIN b USING (purchase_date)
"""

REVENUE_MOVING_AVERAGE_SQL = """
WITH b AS (SELECT min(CAST(order_purchase_timestamp AS DATE)) AS lo, max(CAST(order_purchase_timestamp AS DATE)) AS hi
           FROM shop_orders),
days AS (SELECT CAST(d AS DATE) AS purchase_date FROM b, range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
         WHERE b.lo IS NOT NULL),
r AS (SELECT CAST(o.order_purchase_timestamp AS DATE) AS purchase_date, sum(CAST(i.price AS DECIMAL(12,2))) AS revenue
      FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
      WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1),
cal AS (SELECT d.purchase_date, COALESCE(r.revenue, 0) AS revenue FROM days d LEFT JOIN r USING (purchase_date))
SELECT purchase_date, revenue,
       avg(CAST(revenue AS DOUBLE)) OVER (ORDER BY purchase_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM cal
"""

WEEKLY_SALES_PRIOR_YEAR_SQL = """
WITH w AS (SELECT CAST(isoyear(o.order_purchase_timestamp) AS INT) AS iso_year,
                  CAST(weekofyear(o.order_purchase_timestamp) AS INT) AS iso_week,
                  sum(CAST(i.price AS DECIMAL(12,2))) AS revenue
           FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
           WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT w.iso_year, w.iso_week, w.revenue, p.revenue AS prior_revenue,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE CAST(w.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1 END AS growth
FROM w LEFT JOIN w p ON p.iso_year = w.iso_year - 1 AND p.iso_week = w.iso_week
"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""
WITH {CATEGORY_CTE}
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, cat.category, count(*) AS item_rows,
       count(DISTINCT i.order_id) AS orders, sum(CAST(i.price AS DECIMAL(12,2))) AS revenue
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id LEFT JOIN cat ON i.product_id = cat.product_id
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {CATEGORY_CTE},
u AS (SELECT cat.category, i.product_id, count(*) AS units, sum(CAST(i.price AS DECIMAL(12,2))) AS revenue
      FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id LEFT JOIN cat ON i.product_id = cat.product_id
      WHERE i.product_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY units DESC, revenue DESC, product_id) AS INT) AS rank
      FROM u)
SELECT category, rank, product_id, units, revenue FROM r WHERE rank <= 5
"""

STATE_SALES_FLOWS_SQL = """
SELECT s.seller_state, c.customer_state, count(*) AS item_rows, count(DISTINCT i.order_id) AS orders,
       sum(CAST(i.price AS DECIMAL(12,2))) AS revenue, sum(CAST(i.freight_value AS DECIMAL(12,2))) AS freight
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
JOIN (SELECT DISTINCT seller_id, seller_state FROM shop_sellers) s ON i.seller_id = s.seller_id
JOIN (SELECT DISTINCT customer_id, customer_state FROM shop_customers) c ON o.customer_id = c.customer_id
GROUP BY 1, 2
"""

WEEKDAY_HOUR_ORDERS_SQL = """
WITH o AS (SELECT order_id, CAST(isodow(order_purchase_timestamp) AS INT) AS weekday,
                  CAST(hour(order_purchase_timestamp) AS INT) AS hour
           FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL),
r AS (SELECT order_id, sum(CAST(price AS DECIMAL(12,2))) AS rev FROM order_items GROUP BY 1),
c AS (SELECT weekday, hour, count(*) AS orders FROM o GROUP BY 1, 2),
v AS (SELECT o.weekday, o.hour, sum(CAST(i.price AS DECIMAL(12,2))) AS revenue
      FROM o JOIN order_items i ON o.order_id = i.order_id GROUP BY 1, 2)
SELECT c.weekday, c.hour, c.orders, COALESCE(v.revenue, 0) AS revenue FROM c LEFT JOIN v USING (weekday, hour)
"""

BASKET_SIZE_HISTOGRAM_SQL = """
WITH b AS (SELECT o.order_id, count(i.order_id) AS basket_size, count(DISTINCT i.product_id) AS products
           FROM shop_orders o LEFT JOIN order_items i ON o.order_id = i.order_id GROUP BY o.order_id)
SELECT basket_size, count(*) AS orders, avg(products) AS distinct_products_avg FROM b GROUP BY 1
"""

FREIGHT_SHARE_BY_CATEGORY_SQL = f"""
WITH {CATEGORY_CTE}
SELECT cat.category, count(*) AS item_rows, sum(CAST(i.price AS DECIMAL(12,2))) AS price_sum,
       sum(CAST(i.freight_value AS DECIMAL(12,2))) AS freight_sum,
       CASE WHEN sum(CAST(i.price AS DECIMAL(12,2))) = 0 THEN NULL
            ELSE CAST(sum(CAST(i.freight_value AS DECIMAL(12,2))) AS DOUBLE)
                 / CAST(sum(CAST(i.price AS DECIMAL(12,2))) AS DOUBLE) END AS freight_ratio,
       count(*) FILTER (WHERE i.freight_value = 0) AS zero_freight_rows
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id LEFT JOIN cat ON i.product_id = cat.product_id
GROUP BY 1
"""

COPURCHASE_PRODUCT_PAIRS_SQL = """
WITH op AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL AND order_id IS NOT NULL),
sup AS (SELECT product_id, count(*) AS support FROM op GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
          FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
          HAVING count(*) >= 2)
SELECT p.product_a, p.product_b, p.orders, sa.support AS support_a, sb.support AS support_b
FROM pairs p JOIN sup sa ON p.product_a = sa.product_id JOIN sup sb ON p.product_b = sb.product_id
"""


def daily_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per purchase day: orders, item rows, revenue, freight and distinct buying persons."""
    s = read_sources(spark, source_dir)
    day = s.orders.where(F.col(P).isNotNull()).select(
        "order_id", "customer_id", F.to_date(P).alias("purchase_date"))
    orders = day.groupBy("purchase_date").agg(F.count(F.lit(1)).alias("orders"))
    items = (day.select("order_id", "purchase_date")
             .join(s.items.select("order_id", "price", "freight_value"), "order_id")
             .groupBy("purchase_date").agg(F.count(F.lit(1)).alias("item_rows"),
                                           F.sum("price").alias("revenue"),
                                           F.sum("freight_value").alias("freight")))
    buyers = (day.join(common.person_of_customer(s.customers), "customer_id")
              .groupBy("purchase_date").agg(F.countDistinct("customer_unique_id").alias("buyers")))
    return (orders.join(items, "purchase_date", "left").join(buyers, "purchase_date", "left")
            .select("purchase_date", "orders",
                    F.coalesce("item_rows", F.lit(0).cast("long")).alias("item_rows"),
                    F.coalesce("revenue", common.zero_money()).alias("revenue"),
                    F.coalesce("freight", common.zero_money()).alias("freight"),
                    F.coalesce("buyers", F.lit(0).cast("long")).alias("buyers")))


def _daily_revenue(s) -> DataFrame:
    return (common.sale_rows(s.orders, s.items).where(F.col(P).isNotNull())
            .groupBy(F.to_date(P).alias("purchase_date")).agg(F.sum("price").alias("revenue")))


def revenue_moving_average(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """Daily revenue on a gap-free calendar with its trailing ``days``-day mean.

    The trailing mean is a join of each day's revenue onto the next ``days`` days followed by
    a grouped sum, so no window has to hold the whole calendar in one task.
    """
    s = read_sources(spark, source_dir)
    cal = (s.orders.agg(F.min(F.to_date(P)).alias("lo"), F.max(F.to_date(P)).alias("hi"))
           .where(F.col("lo").isNotNull())
           .select("lo", F.explode(F.sequence("lo", "hi")).alias("purchase_date")))
    daily = cal.join(_daily_revenue(s), "purchase_date", "left").select(
        "purchase_date", "lo", F.coalesce("revenue", common.zero_money()).alias("revenue"))
    spread = daily.select(F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k"), "purchase_date",
                          "revenue")
    spread = spread.select(F.date_add("purchase_date", F.col("k")).alias("purchase_date"),
                           F.col("revenue").alias("r"))
    trailing = spread.groupBy("purchase_date").agg(F.sum("r").alias("__sum"))
    n_days = F.least(F.lit(days), F.datediff("purchase_date", "lo") + 1)
    return (daily.join(trailing, "purchase_date")
            .select("purchase_date", "revenue", (F.col("__sum").cast("double") / n_days).alias("avg_7d")))


def weekly_sales_prior_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per ISO week-based year and week, beside the same week of the year before."""
    s = read_sources(spark, source_dir)
    ts = F.col(P)
    weekly = (common.sale_rows(s.orders, s.items).where(ts.isNotNull())
              .groupBy(dates.iso_year(ts).alias("iso_year"), dates.iso_week(ts).alias("iso_week"))
              .agg(F.sum("price").alias("revenue")))
    prior = weekly.select((F.col("iso_year") + 1).alias("iso_year"), "iso_week",
                          F.col("revenue").alias("prior_revenue"))
    return (weekly.join(prior, ["iso_year", "iso_week"], "left")
            .select("iso_year", "iso_week", "revenue", "prior_revenue",
                    F.when(F.col("prior_revenue").isNull() | (F.col("prior_revenue") == 0), F.lit(None))
                    .otherwise(F.col("revenue").cast("double") / F.col("prior_revenue").cast("double") - 1)
                    .alias("growth")))


def _category_sales(s) -> DataFrame:
    return common.with_category(common.sale_rows(s.orders, s.items), s.products, s.category_translation)


def monthly_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item rows, orders and revenue per purchase month and English category."""
    s = read_sources(spark, source_dir)
    return (_category_sales(s).where(F.col(P).isNotNull())
            .groupBy(common.month_of().alias("month"), "category")
            .agg(F.count(F.lit(1)).alias("item_rows"), F.countDistinct("order_id").alias("orders"),
                 F.sum("price").alias("revenue")))


def top_products_per_category(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by units in each category (ties by revenue, then id).

    The rank filter is planned as a window group limit, so each task keeps only its top rows
    per category before the shuffle.
    """
    s = read_sources(spark, source_dir)
    units = (_category_sales(s).where(F.col("product_id").isNotNull())
             .groupBy("category", "product_id")
             .agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("revenue")))
    w = Window.partitionBy("category").orderBy(F.col("units").desc(), F.col("revenue").desc(),
                                               F.col("product_id"))
    return (units.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("category", "rank", "product_id", "units", "revenue"))


def state_sales_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Origin-destination matrix of sales from seller states to customer states."""
    s = read_sources(spark, source_dir)
    rows = (common.sale_rows(s.orders, s.items, ("customer_id",))
            .join(s.sellers.select("seller_id", "seller_state").distinct(), "seller_id")
            .join(s.customers.select("customer_id", "customer_state").distinct(), "customer_id"))
    return rows.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("item_rows"), F.countDistinct("order_id").alias("orders"),
        F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight"))


def weekday_hour_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and item revenue by ISO weekday and hour of purchase."""
    s = read_sources(spark, source_dir)
    ts = F.col(P)
    o = s.orders.where(ts.isNotNull()).select(
        "order_id", dates.iso_weekday(ts).alias("weekday"), F.hour(ts).alias("hour"))
    counts = o.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("orders"))
    revenue = (o.join(s.items.select("order_id", "price"), "order_id")
               .groupBy("weekday", "hour").agg(F.sum("price").alias("revenue")))
    return (counts.join(revenue, ["weekday", "hour"], "left")
            .select("weekday", "hour", "orders", F.coalesce("revenue", common.zero_money()).alias("revenue")))


def basket_size_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders by number of item rows (0 included) with the mean number of distinct products."""
    s = read_sources(spark, source_dir)
    per_order = s.items.groupBy("order_id").agg(F.count(F.lit(1)).alias("basket_size"),
                                                F.countDistinct("product_id").alias("products"))
    baskets = (s.orders.select("order_id").join(per_order, "order_id", "left")
               .select(F.coalesce("basket_size", F.lit(0).cast("long")).alias("basket_size"),
                       F.coalesce("products", F.lit(0).cast("long")).alias("products")))
    return baskets.groupBy("basket_size").agg(F.count(F.lit(1)).alias("orders"),
                                              F.avg("products").alias("distinct_products_avg"))


def freight_share_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight against price per category, with the rows that carry no freight."""
    s = read_sources(spark, source_dir)
    return (_category_sales(s).groupBy("category").agg(
        F.count(F.lit(1)).alias("item_rows"), F.sum("price").alias("price_sum"),
        F.sum("freight_value").alias("freight_sum"),
        F.count(F.when(F.col("freight_value") == 0, 1)).alias("zero_freight_rows"))
        .select("category", "item_rows", "price_sum", "freight_sum",
                F.when(F.col("price_sum") == 0, F.lit(None))
                .otherwise(F.col("freight_sum").cast("double") / F.col("price_sum").cast("double"))
                .alias("freight_ratio"),
                "zero_freight_rows"))


def approx_price_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of item price per category.

    ``percentile_approx`` keeps a mergeable sketch per group, so a large category is
    summarised on every task before the shuffle; rank error is at most n / accuracy.
    """
    s = read_sources(spark, source_dir)
    rows = common.with_category(s.items.select("product_id", "price"), s.products, s.category_translation)
    q = F.percentile_approx(F.col("price").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("category").agg(F.count(F.lit(1)).alias("items"), q.alias("q"))
            .select("category", "items", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def copurchase_product_pairs(spark: SparkSession, source_dir: str, min_orders: int = 2) -> DataFrame:
    """Unordered pairs of different products bought together in at least ``min_orders``
    orders, with each product's order support.

    A pair can only reach ``min_orders`` if both products do, so products below that support
    are removed before the order-level self-join (a join on order id, never a cross join).
    """
    s = read_sources(spark, source_dir)
    op = (s.items.where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull())
          .select("order_id", "product_id").distinct())
    support = op.groupBy("product_id").agg(F.count(F.lit(1)).alias("support"))
    frequent = op.join(support.where(F.col("support") >= min_orders), "product_id")
    a = frequent.select("order_id", F.col("product_id").alias("product_a"), F.col("support").alias("support_a"))
    b = frequent.select("order_id", F.col("product_id").alias("product_b"), F.col("support").alias("support_b"))
    pairs = (a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b", "support_a", "support_b")
             .agg(F.count(F.lit(1)).alias("orders"))
             .where(F.col("orders") >= min_orders))
    return pairs.select("product_a", "product_b", "orders", "support_a", "support_b")


def copurchase_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected components of the co-purchase graph: each product with the smallest product
    id it is linked to through shared orders, and the component's size.

    Each order contributes edges from its products to its smallest product only; that star
    joins the same products as all pairs would, with one edge per product instead of a
    quadratic number.
    """
    s = read_sources(spark, source_dir)
    op = (s.items.where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull())
          .select("order_id", "product_id").distinct())
    hub = op.groupBy("order_id").agg(F.min("product_id").alias("hub"))
    edges = (op.join(hub, "order_id").where(F.col("product_id") != F.col("hub"))
             .select(F.col("product_id").alias("src"), F.col("hub").alias("dst")))
    nodes = op.select(F.col("product_id").alias("id")).distinct()
    comp = graph.connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("id").alias("product_id"),
                                                F.col("component").alias("component_id"), "component_size")


CATEGORY_BASKET_AFFINITY_SQL = f"""
WITH {CATEGORY_CTE},
oc AS (SELECT DISTINCT i.order_id, cat.category FROM order_items i JOIN cat ON i.product_id = cat.product_id
       WHERE cat.category IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM oc),
sup AS (SELECT category, count(*) AS s FROM oc GROUP BY 1),
pairs AS (SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders
          FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.category < b.category GROUP BY 1, 2
          HAVING count(*) >= 2)
SELECT p.category_a, p.category_b, p.orders, sa.s AS orders_a, sb.s AS orders_b,
       CAST(p.orders AS DOUBLE) * n.n / (CAST(sa.s AS DOUBLE) * sb.s) AS lift
FROM pairs p JOIN sup sa ON p.category_a = sa.category JOIN sup sb ON p.category_b = sb.category, n
"""


def category_basket_affinity(spark: SparkSession, source_dir: str, min_orders: int = 2) -> DataFrame:
    """Pairs of product categories bought in the same order in at least ``min_orders``
    orders, with each category's order count and the pair's lift over independent buying
    (orders with a categorised item as the base). Categories below the threshold are removed
    before the order-level self-join."""
    s = read_sources(spark, source_dir)
    oc = (common.with_category(s.items.select("order_id", "product_id"), s.products, s.category_translation)
          .where(F.col("category").isNotNull()).select("order_id", "category").distinct())
    total = oc.select("order_id").distinct().count()
    support = oc.groupBy("category").agg(F.count(F.lit(1)).alias("support"))
    frequent = oc.join(support.where(F.col("support") >= min_orders), "category")
    a = frequent.select("order_id", F.col("category").alias("category_a"), F.col("support").alias("orders_a"))
    b = frequent.select("order_id", F.col("category").alias("category_b"), F.col("support").alias("orders_b"))
    pairs = (a.join(b, "order_id").where(F.col("category_a") < F.col("category_b"))
             .groupBy("category_a", "category_b", "orders_a", "orders_b").agg(F.count(F.lit(1)).alias("orders"))
             .where(F.col("orders") >= min_orders))
    lift = F.col("orders").cast("double") * F.lit(float(total)) / (
        F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("category_a", "category_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
