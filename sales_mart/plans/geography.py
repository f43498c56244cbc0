"""Geography: zip-prefix centroids, outlier points, customer-seller distances, distance bands,
demand per zip and canonical city names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_mart.functions import dates, geo, text
from sales_mart.operators import common
from sales_mart.sources.tables import read_sources

P = common.PURCHASE
ZIP = "geolocation_zip_code_prefix"
LAT, LNG = "geolocation_lat", "geolocation_lng"

USABLE_PREDICATE = "geolocation_lat BETWEEN -34.0 AND 5.5 AND geolocation_lng BETWEEN -74.0 AND -34.0"
CENTROIDS_CTE = f"""
cen AS (SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
        FROM geolocation WHERE {USABLE_PREDICATE} GROUP BY 1)"""
HAVERSINE_EXPR = """2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(sc.lat - cc.lat) / 2), 2)
        + cos(radians(cc.lat)) * cos(radians(sc.lat)) * pow(sin(radians(sc.lng - cc.lng) / 2), 2))))"""
DISTANCE_ROWS_CTE = f"""
{CENTROIDS_CTE},
d AS (SELECT i.order_id, i.order_item_id, i.seller_id, o.customer_id, c.customer_zip_code_prefix AS customer_zip,
             s.seller_zip_code_prefix AS seller_zip, {HAVERSINE_EXPR} AS distance_km,
             o.order_status, o.order_purchase_timestamp, o.order_delivered_customer_date, o.order_estimated_delivery_date
      FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
      JOIN (SELECT DISTINCT customer_id, customer_zip_code_prefix FROM shop_customers) c ON o.customer_id = c.customer_id
      JOIN (SELECT DISTINCT seller_id, seller_zip_code_prefix FROM shop_sellers) s ON i.seller_id = s.seller_id
      JOIN cen cc ON c.customer_zip_code_prefix = cc.zip JOIN cen sc ON s.seller_zip_code_prefix = sc.zip)"""

ZIP_CENTROIDS_SQL = f"""
WITH {CENTROIDS_CTE.strip()},
pts AS (SELECT geolocation_zip_code_prefix AS zip, count(*) AS points,
               count(*) FILTER (WHERE {USABLE_PREDICATE}) AS usable_points FROM geolocation GROUP BY 1),
st AS (SELECT zip, state FROM (SELECT geolocation_zip_code_prefix AS zip, geolocation_state AS state,
                                      row_number() OVER (PARTITION BY geolocation_zip_code_prefix
                                                         ORDER BY count(*) DESC, geolocation_state) AS rn
                               FROM geolocation GROUP BY 1, 2) t WHERE rn = 1)
SELECT pts.zip AS zip_code_prefix, points, usable_points, cen.lat, cen.lng, st.state
FROM pts LEFT JOIN cen USING (zip) LEFT JOIN st USING (zip)
"""

GEOLOCATION_OUTLIERS_SQL = """
SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state,
       CASE WHEN NOT (geolocation_lat BETWEEN -34.0 AND 5.5) AND NOT (geolocation_lng BETWEEN -74.0 AND -34.0) THEN 'both'
            WHEN NOT (geolocation_lat BETWEEN -34.0 AND 5.5) THEN 'lat' ELSE 'lng' END AS reason
FROM geolocation
WHERE NOT (geolocation_lat BETWEEN -34.0 AND 5.5) OR NOT (geolocation_lng BETWEEN -74.0 AND -34.0)
"""

CUSTOMER_SELLER_DISTANCE_SQL = f"""
WITH {DISTANCE_ROWS_CTE.strip()}
SELECT order_id, order_item_id, seller_id, customer_id, customer_zip, seller_zip, distance_km FROM d
"""

DISTANCE_DELIVERY_BANDS_SQL = f"""
WITH {DISTANCE_ROWS_CTE.strip()},
b AS (SELECT *, CASE WHEN distance_km < 50 THEN '0-50' WHEN distance_km < 200 THEN '50-200'
                     WHEN distance_km < 500 THEN '200-500' WHEN distance_km < 1000 THEN '500-1000' ELSE '1000+' END AS band
      FROM d WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
        AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL)
SELECT band, count(*) AS item_rows, count(DISTINCT order_id) AS orders,
       avg((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS avg_transit_days,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) / count(*) AS late_share
FROM b GROUP BY 1
"""

ZIP_DEMAND_MAP_SQL = f"""
WITH {CENTROIDS_CTE.strip()},
oc AS (SELECT o.order_id, c.customer_unique_id, c.customer_zip_code_prefix AS zip
       FROM shop_orders o JOIN (SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix
                                FROM shop_customers) c ON o.customer_id = c.customer_id
       WHERE c.customer_zip_code_prefix IS NOT NULL),
a AS (SELECT zip, count(DISTINCT customer_unique_id) AS buyers, count(*) AS orders FROM oc GROUP BY 1),
r AS (SELECT oc.zip, sum(CAST(i.price AS DECIMAL(12,2))) AS revenue FROM oc JOIN order_items i ON oc.order_id = i.order_id GROUP BY 1)
SELECT a.zip AS zip_code_prefix, a.buyers, a.orders, COALESCE(r.revenue, 0) AS revenue, cen.lat, cen.lng
FROM a LEFT JOIN r USING (zip) LEFT JOIN cen USING (zip)
"""


def _usable(df: DataFrame):
    return geo.usable_point(F.col(LAT), F.col(LNG))


def centroids(geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude of each zip prefix's points inside the bounding box."""
    return (geolocation.where(_usable(geolocation))
            .groupBy(F.col(ZIP).alias("zip")).agg(F.avg(LAT).alias("lat"), F.avg(LNG).alias("lng")))


def zip_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """One coordinate per zip prefix with its point counts and most frequent state."""
    g = read_sources(spark, source_dir).geolocation
    pts = g.groupBy(F.col(ZIP).alias("zip")).agg(
        F.count(F.lit(1)).alias("points"), F.count(F.when(_usable(g), 1)).alias("usable_points"))
    state_counts = g.groupBy(F.col(ZIP).alias("zip"), F.col("geolocation_state").alias("state")).agg(
        F.count(F.lit(1)).alias("n"))
    # most frequent state, ties to the smallest text: the minimum of (-count, state)
    state = state_counts.groupBy("zip").agg(F.min(F.struct((-F.col("n")).alias("k"), "state")).alias("s"))
    return (pts.join(centroids(g), "zip", "left").join(state.select("zip", "s.state"), "zip", "left")
            .select(F.col("zip").alias("zip_code_prefix"), "points", "usable_points", "lat", "lng", "state"))


def geolocation_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Geolocation rows outside the country's bounding box, with the coordinate at fault."""
    g = read_sources(spark, source_dir).geolocation
    bad_lat, bad_lng = ~geo.lat_ok(F.col(LAT)), ~geo.lng_ok(F.col(LNG))
    reason = F.when(bad_lat & bad_lng, "both").when(bad_lat, "lat").otherwise("lng")
    return g.where(bad_lat | bad_lng).select(*g.columns, reason.alias("reason"))


def distance_rows(s) -> DataFrame:
    """Item rows with the customer's and seller's zips and their great-circle distance, for
    items whose order, customer, seller and both zip centroids exist."""
    cen = centroids(s.geolocation)
    cc = cen.select(F.col("zip").alias("customer_zip"), F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    sc = cen.select(F.col("zip").alias("seller_zip"), F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    orders = s.orders.select("order_id", "customer_id", "order_status", P, "order_delivered_customer_date",
                             "order_estimated_delivery_date")
    customers = s.customers.select("customer_id", F.col("customer_zip_code_prefix").alias("customer_zip")).distinct()
    sellers = s.sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("seller_zip")).distinct()
    rows = (s.items.select("order_id", "order_item_id", "seller_id").join(orders, "order_id")
            .join(customers, "customer_id").join(sellers, "seller_id")
            .join(cc, "customer_zip").join(sc, "seller_zip"))
    return rows.withColumn("distance_km", geo.haversine_km(F.col("c_lat"), F.col("c_lng"),
                                                           F.col("s_lat"), F.col("s_lng")))


def customer_seller_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Great-circle distance between customer and seller zip centroids for every sold item."""
    d = distance_rows(read_sources(spark, source_dir))
    return d.select("order_id", "order_item_id", "seller_id", "customer_id", "customer_zip", "seller_zip",
                    "distance_km")


BANDS = ((0.0, 50.0, "0-50"), (50.0, 200.0, "50-200"), (200.0, 500.0, "200-500"),
         (500.0, 1000.0, "500-1000"), (1000.0, None, "1000+"))


def distance_band(km) -> F.Column:
    expr = None
    for lo, hi, name in BANDS:
        cond = km >= lo if hi is None else (km >= lo) & (km < hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def distance_delivery_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transit time and lateness of delivered items per customer-seller distance band."""
    d = distance_rows(read_sources(spark, source_dir))
    delivered, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    rows = d.where((F.col("order_status") == "delivered") & F.col(P).isNotNull() & delivered.isNotNull()
                   & estimated.isNotNull())
    late = delivered > estimated
    return rows.groupBy(distance_band(F.col("distance_km")).alias("band")).agg(
        F.count(F.lit(1)).alias("item_rows"), F.countDistinct("order_id").alias("orders"),
        F.avg(dates.days_between_ts(delivered, F.col(P))).alias("avg_transit_days"),
        (F.count(F.when(late, 1)) / F.count(F.lit(1))).alias("late_share"))


def zip_demand_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers, orders and item revenue per customer zip prefix with the zip's centroid."""
    s = read_sources(spark, source_dir)
    customers = s.customers.select("customer_id", "customer_unique_id",
                                   F.col("customer_zip_code_prefix").alias("zip")).distinct()
    oc = (s.orders.select("order_id", "customer_id").join(customers, "customer_id")
          .where(F.col("zip").isNotNull()))
    agg = oc.groupBy("zip").agg(F.countDistinct("customer_unique_id").alias("buyers"),
                                F.count(F.lit(1)).alias("orders"))
    revenue = (oc.select("order_id", "zip").join(s.items.select("order_id", "price"), "order_id")
               .groupBy("zip").agg(F.sum("price").alias("revenue")))
    return (agg.join(revenue, "zip", "left").join(centroids(s.geolocation), "zip", "left")
            .select(F.col("zip").alias("zip_code_prefix"), "buyers", "orders",
                    F.coalesce("revenue", F.lit(0).cast("decimal(22,2)")).alias("revenue"), "lat", "lng"))


def city_name_canonical(spark: SparkSession, source_dir: str) -> DataFrame:
    """One canonical city key per zip prefix over customers, sellers and geolocation rows: the
    key used by most rows (ties to the smallest key), with spelling and row counts.

    Rows are reduced to (zip, raw city) counts before the key is computed, so the Python key
    function runs once per distinct spelling rather than once per row.
    """
    s = read_sources(spark, source_dir)
    raw = (s.customers.select(F.col("customer_zip_code_prefix").alias("zip"), F.col("customer_city").alias("city"))
           .unionByName(s.sellers.select(F.col("seller_zip_code_prefix").alias("zip"),
                                         F.col("seller_city").alias("city")))
           .unionByName(s.geolocation.select(F.col(ZIP).alias("zip"), F.col("geolocation_city").alias("city")))
           .where(F.col("zip").isNotNull() & F.col("city").isNotNull()))
    spellings = raw.groupBy("zip", "city").agg(F.count(F.lit(1)).alias("n"))
    keyed = spellings.withColumn("key", text.city_key(F.col("city")))
    per_key = keyed.groupBy("zip", "key").agg(F.sum("n").alias("key_rows"))
    best = per_key.groupBy("zip").agg(F.min(F.struct((-F.col("key_rows")).alias("k"), "key", "key_rows")).alias("b"))
    per_zip = keyed.groupBy("zip").agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("all_rows"))
    return (per_zip.join(best, "zip")
            .select(F.col("zip").alias("zip_code_prefix"), F.col("b.key").alias("city_key"), "spellings",
                    F.col("b.key_rows").alias("key_rows"), "all_rows"))
