"""Gold: the review fact table and its date, product, user and category dimensions.

All five read ``reviews_clean``. The fact is a narrow projection (no shuffle);
each dimension is one grouped aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revue.functions import date_key, day_of_week, is_weekend, rounded_ratio, surrogate_key
from revue.operators.cleaning import filter_required
from revue.plans.silver import RATING_DECIMAL, SILVER_CLEAN_SQL
from revue.plans.sqltext import round_half_up
from revue.schemas import FACT_COLUMNS


FACT_REQUIRED = ("user_id", "product_id", "event_datetime")


def fact_row_condition():
    """True for the clean rows that become fact rows."""
    cond = F.lit(True)
    for c in FACT_REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond


def fact_reviews(clean: DataFrame) -> DataFrame:
    """One row per clean review with a time, keyed by a hash that may repeat."""
    rows = filter_required(clean, FACT_REQUIRED)
    ts = F.col("event_datetime")
    return rows.select(
        surrogate_key("user_id", "product_id", ts, "rating").alias("event_id"),
        "user_id", "product_id",
        date_key(ts).alias("date_key"),
        "category", "rating", "helpful_vote",
        F.col("verified_purchase").cast(T.IntegerType()).alias("verified_purchase_flag"),
        "sentiment", "event_type",
        F.year(ts).alias("year"), F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"), day_of_week(ts).alias("day_of_week"),
        "event_datetime", "data_source", "ingestion_ts",
    ).select(*FACT_COLUMNS)


def dim_date(clean: DataFrame) -> DataFrame:
    """One row per UTC date holding at least one clean review; gaps are not filled."""
    dates = (clean.where(F.col("event_datetime").isNotNull())
                  .select(F.to_date("event_datetime").alias("date")).distinct())
    d = F.col("date")
    return dates.select(
        date_key(d).alias("date_key"), "date",
        F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
        day_of_week(d).alias("day_of_week"), F.quarter(d).alias("quarter"),
        is_weekend(d).alias("is_weekend"),
    )


def product_sums(clean: DataFrame) -> DataFrame:
    """Sums per (product, category) that merge with those of other reviews."""
    s = F.col("sentiment")
    return clean.groupBy("product_id", "category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum(F.col("rating").cast(RATING_DECIMAL)).alias("rating_sum"),
        F.sum("helpful_vote").alias("helpful_votes"),
        F.count("helpful_vote").alias("votes_n"),
        F.count_if(s == "positive").alias("positive"),
        F.count_if(s == "neutral").alias("neutral"),
        F.count_if(s == "negative").alias("negative"),
        F.min("event_datetime").alias("first_review"),
        F.max("event_datetime").alias("last_review"),
    )


def user_sums(clean: DataFrame) -> DataFrame:
    """Sums per (user, category) that merge with those of other reviews."""
    return clean.groupBy("user_id", "category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum(F.col("rating").cast(RATING_DECIMAL)).alias("rating_sum"),
        F.count_if(F.coalesce(F.col("verified_purchase"), F.lit(False))).alias("verified"),
        F.min("event_datetime").alias("first_review"),
        F.max("event_datetime").alias("last_review"),
    )


def merged(sums: DataFrame, *keys: str) -> DataFrame:
    """Add up sums of the same keys."""
    how = {"first_review": F.min, "last_review": F.max}
    return sums.groupBy(*keys).agg(*(how.get(c, F.sum)(c).alias(c) for c, kind in sums.dtypes
                                     if c not in keys and kind != "string"))


def dim_product(clean: DataFrame) -> DataFrame:
    """Per (product, category): ratings, volume, helpful votes and first/last review."""
    return product_rows(product_sums(clean))


def product_rows(sums: DataFrame) -> DataFrame:
    return sums.select(
        "product_id", "category",
        rounded_ratio("rating_sum", "reviews").alias("avg_rating"),
        "reviews",
        F.col("helpful_votes").cast("long").alias("helpful_votes"),
        rounded_ratio("helpful_votes", "votes_n").alias("avg_helpful_votes"),
        "first_review", "last_review",
    )


def dim_user(clean: DataFrame) -> DataFrame:
    """Per user: reviews, average rating given, verified purchases and their share,
    activity span and distinct categories."""
    return user_rows(user_sums(clean))


def user_rows(sums: DataFrame) -> DataFrame:
    """``sums`` has one row per user and category, so categories are counted, not compared."""
    g = merged(sums.withColumn("categories", F.when(F.col("category").isNotNull(), 1).otherwise(0)), "user_id")
    return g.select(
        "user_id", "reviews",
        rounded_ratio("rating_sum", "reviews").alias("avg_rating"),
        "verified",
        rounded_ratio(F.col("verified") * 100, "reviews").alias("pct_verified"),
        "first_review", "last_review", "categories",
    )


def dim_category(clean: DataFrame) -> DataFrame:
    """Per non-null category: volume, distinct products and users, average rating,
    sentiment counts and percent positive."""
    s = F.col("sentiment")
    return category_rows(clean.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("user_id").alias("users"),
        F.sum(F.col("rating").cast(RATING_DECIMAL)).alias("rating_sum"),
        F.count_if(s == "positive").alias("positive"),
        F.count_if(s == "neutral").alias("neutral"),
        F.count_if(s == "negative").alias("negative"),
    ))


def category_rows(sums: DataFrame) -> DataFrame:
    return sums.select(
        "category", "reviews", "products", "users",
        rounded_ratio("rating_sum", "reviews").alias("avg_rating"),
        "positive", "neutral", "negative",
        rounded_ratio(F.col("positive") * 100, "reviews").alias("pct_positive"),
    )


# Reference SQL (DuckDB) over the table ``review_events``.
FACT_REVIEWS_SQL = f"""
SELECT sha256(concat_ws('|', user_id, product_id, strftime(event_datetime, '%Y-%m-%d %H:%M:%S'),
                        CAST(rating AS VARCHAR))) AS event_id,
       user_id, product_id, CAST(strftime(event_datetime, '%Y%m%d') AS INTEGER) AS date_key,
       category, rating, helpful_vote, CAST(verified_purchase AS INTEGER) AS verified_purchase_flag,
       sentiment, event_type,
       CAST(year(event_datetime) AS INTEGER) AS year, CAST(month(event_datetime) AS INTEGER) AS month,
       CAST(day(event_datetime) AS INTEGER) AS day,
       CAST(dayofweek(event_datetime) + 1 AS INTEGER) AS day_of_week,
       event_datetime, data_source, ingestion_ts
FROM ({SILVER_CLEAN_SQL})
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_datetime IS NOT NULL
"""

DIM_DATE_SQL = f"""
SELECT DISTINCT CAST(strftime(event_datetime, '%Y%m%d') AS INTEGER) AS date_key,
       CAST(event_datetime AS DATE) AS date,
       CAST(year(event_datetime) AS INTEGER) AS year, CAST(month(event_datetime) AS INTEGER) AS month,
       CAST(day(event_datetime) AS INTEGER) AS day,
       CAST(dayofweek(event_datetime) + 1 AS INTEGER) AS day_of_week,
       CAST(quarter(event_datetime) AS INTEGER) AS quarter,
       dayofweek(event_datetime) IN (0, 6) AS is_weekend
FROM ({SILVER_CLEAN_SQL}) WHERE event_datetime IS NOT NULL
"""

DIM_PRODUCT_SQL = f"""
SELECT product_id, category,
       {round_half_up('sum(CAST(rating AS DOUBLE))', 'count(*)')} AS avg_rating,
       count(*) AS reviews, CAST(sum(helpful_vote) AS BIGINT) AS helpful_votes,
       {round_half_up('sum(helpful_vote)', 'count(helpful_vote)')} AS avg_helpful_votes,
       min(event_datetime) AS first_review, max(event_datetime) AS last_review
FROM ({SILVER_CLEAN_SQL}) GROUP BY product_id, category
"""

DIM_USER_SQL = f"""
SELECT user_id, count(*) AS reviews,
       {round_half_up('sum(CAST(rating AS DOUBLE))', 'count(*)')} AS avg_rating,
       count(*) FILTER (WHERE verified_purchase) AS verified,
       {round_half_up('100 * count(*) FILTER (WHERE verified_purchase)', 'count(*)')} AS pct_verified,
       min(event_datetime) AS first_review, max(event_datetime) AS last_review,
       count(DISTINCT category) AS categories
FROM ({SILVER_CLEAN_SQL}) GROUP BY user_id
"""

DIM_CATEGORY_SQL = f"""
SELECT category, count(*) AS reviews, count(DISTINCT product_id) AS products,
       count(DISTINCT user_id) AS users,
       {round_half_up('sum(CAST(rating AS DOUBLE))', 'count(*)')} AS avg_rating,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       {round_half_up("100 * count(*) FILTER (WHERE sentiment = 'positive')", 'count(*)')} AS pct_positive
FROM ({SILVER_CLEAN_SQL}) WHERE category IS NOT NULL GROUP BY category
"""

STAR_JOIN_SQL = f"""
WITH f AS ({FACT_REVIEWS_SQL}), d AS ({DIM_DATE_SQL}), p AS ({DIM_PRODUCT_SQL}),
     u AS ({DIM_USER_SQL}), c AS ({DIM_CATEGORY_SQL})
SELECT f.event_id, f.user_id, f.product_id, f.date_key, f.category, f.rating, f.sentiment,
       d.is_weekend, d.quarter, p.avg_rating AS product_avg_rating, u.reviews AS user_reviews,
       c.pct_positive AS category_pct_positive
FROM f
LEFT JOIN d ON f.date_key = d.date_key
LEFT JOIN p ON f.product_id = p.product_id AND f.category IS NOT DISTINCT FROM p.category
LEFT JOIN u ON f.user_id = u.user_id
LEFT JOIN c ON f.category = c.category
"""
