"""Review analytics: scores by lateness and category, answer latency, the latest review per
order and word frequencies of review messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_mart import model
from sales_mart.functions import dates, text
from sales_mart.operators import common
from sales_mart.sources.tables import read_sources

REVIEW_COLUMNS = list(model.SCHEMAS[model.REVIEWS].fieldNames())

REVIEW_SCORE_BY_LATENESS_SQL = """
WITH r AS (SELECT r.review_score, r.order_id,
                  CASE WHEN o.order_delivered_customer_date IS NULL THEN 'not_delivered'
                       WHEN date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                                      CAST(o.order_delivered_customer_date AS DATE)) <= 0 THEN 'on_time'
                       WHEN date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                                      CAST(o.order_delivered_customer_date AS DATE)) <= 3 THEN 'late_1_3'
                       WHEN date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                                      CAST(o.order_delivered_customer_date AS DATE)) <= 7 THEN 'late_4_7'
                       ELSE 'late_8_plus' END AS bucket
           FROM order_reviews r JOIN shop_orders o ON r.order_id = o.order_id)
SELECT bucket, count(*) AS reviews, avg(review_score) AS avg_score,
       count(*) FILTER (WHERE review_score <= 2) / count(*) AS low_share, count(DISTINCT order_id) AS orders
FROM r GROUP BY 1
"""

CATEGORY_REVIEW_SCORES_SQL = """
WITH cat AS (SELECT p.product_id, COALESCE(t.product_category_name_english, p.product_category_name) AS category
             FROM (SELECT DISTINCT product_id, product_category_name FROM shop_products) p
             LEFT JOIN (SELECT DISTINCT * FROM category_translation) t
               ON p.product_category_name = t.product_category_name),
oc AS (SELECT DISTINCT i.order_id, cat.category FROM order_items i LEFT JOIN cat ON i.product_id = cat.product_id)
SELECT oc.category, count(*) AS reviews, avg(r.review_score) AS avg_score,
       count(*) FILTER (WHERE r.review_score = 1) AS score_1, count(*) FILTER (WHERE r.review_score = 2) AS score_2,
       count(*) FILTER (WHERE r.review_score = 3) AS score_3, count(*) FILTER (WHERE r.review_score = 4) AS score_4,
       count(*) FILTER (WHERE r.review_score = 5) AS score_5
FROM order_reviews r JOIN oc ON r.order_id = oc.order_id GROUP BY 1
"""

REVIEW_ANSWER_LATENCY_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_reviews),
h AS (SELECT strftime(review_creation_date, '%Y-%m') AS month, review_score,
             (epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3600000000.0 AS hrs FROM r)
SELECT month, review_score, count(*) AS reviews, avg(hrs) AS avg_answer_hours, max(hrs) AS max_answer_hours,
       count(*) FILTER (WHERE hrs <= 24) AS answered_within_day
FROM h GROUP BY 1, 2
"""

REVIEW_LATEST_PER_ORDER_SQL = """
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date,
       review_answer_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST,
                                   review_creation_date DESC NULLS LAST, review_id DESC NULLS LAST) AS rn
      FROM (SELECT DISTINCT * FROM order_reviews WHERE order_id IS NOT NULL) d) t
WHERE rn = 1
"""

REVIEW_WORD_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_reviews WHERE review_comment_message IS NOT NULL),
w AS (SELECT review_id, order_id, review_score,
             unnest(regexp_split_to_array(lower(review_comment_message), '[^\\p{L}\\p{N}]+')) AS word FROM r),
pw AS (SELECT word, review_id, order_id, any_value(review_score) AS score, count(*) AS n
       FROM w WHERE word <> '' GROUP BY 1, 2, 3)
SELECT word, sum(n) AS occurrences, count(*) AS reviews, avg(score) AS avg_score FROM pw GROUP BY 1
"""


def review_score_by_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review counts, mean score and low-score share by how many days late the order came."""
    s = read_sources(spark, source_dir)
    orders = s.orders.select("order_id", "order_delivered_customer_date", "order_estimated_delivery_date")
    rows = s.reviews.select("order_id", "review_score").join(orders, "order_id")
    late = F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date"))
    bucket = (F.when(F.col("order_delivered_customer_date").isNull(), "not_delivered")
              .when(late <= 0, "on_time").when(late <= 3, "late_1_3").when(late <= 7, "late_4_7")
              .otherwise("late_8_plus"))
    return rows.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score"),
        (F.count(F.when(F.col("review_score") <= 2, 1)) / F.count(F.lit(1))).alias("low_share"),
        F.countDistinct("order_id").alias("orders"))


def category_review_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review count, mean score and score histogram per product category; a review counts
    once for each distinct category among its order's items."""
    s = read_sources(spark, source_dir)
    order_categories = (common.with_category(s.items.select("order_id", "product_id"), s.products,
                                             s.category_translation)
                        .select("order_id", "category").distinct())
    rows = s.reviews.select("order_id", "review_score").join(order_categories, "order_id")
    score = F.col("review_score")
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(score).alias("avg_score"),
        *[F.count(F.when(score == k, 1)).alias(f"score_{k}") for k in range(1, 6)])


def review_answer_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answer latency of distinct reviews by creation month and score."""
    r = read_sources(spark, source_dir).reviews.distinct()
    hrs = dates.hours_between(F.col("review_answer_timestamp"), F.col("review_creation_date"))
    return (r.select(dates.month_key(F.col("review_creation_date")).alias("month"), "review_score",
                     hrs.alias("h"))
            .groupBy("month", "review_score")
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("h").alias("avg_answer_hours"),
                 F.max("h").alias("max_answer_hours"),
                 F.count(F.when(F.col("h") <= 24, 1)).alias("answered_within_day")))


def review_latest_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """One review per order: the latest answered, then the latest created, then the largest
    review id. A grouped max over that ordering aggregates before the shuffle."""
    r = read_sources(spark, source_dir).reviews.where(F.col("order_id").isNotNull())
    best = r.groupBy("order_id").agg(F.max(F.struct(
        F.col("review_answer_timestamp").alias("__a"), F.col("review_creation_date").alias("__c"),
        F.col("review_id").alias("__i"), *[F.col(c) for c in REVIEW_COLUMNS if c != "order_id"])).alias("r"))
    return best.select(*[F.col(f"r.{c}").alias(c) if c != "order_id" else F.col("order_id")
                         for c in REVIEW_COLUMNS])


def review_word_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word frequencies over distinct review messages with the number of reviews using each
    word and their mean score.

    Words are counted per review first and then per word, so a very common word is spread
    over many tasks in the first aggregation.
    """
    r = (read_sources(spark, source_dir).reviews.distinct()
         .where(F.col("review_comment_message").isNotNull()))
    w = r.select("review_id", "order_id", "review_score",
                 F.explode(text.words(F.col("review_comment_message"))).alias("word"))
    per_review = w.groupBy("word", "review_id", "order_id", "review_score").agg(
        F.count(F.lit(1)).alias("n"))
    return per_review.groupBy("word").agg(F.sum("n").alias("occurrences"),
                                          F.count(F.lit(1)).alias("reviews"),
                                          F.avg("review_score").alias("avg_score"))
