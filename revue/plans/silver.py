"""Silver: validated reviews, in two models.

* ``reviews_clean`` deduplicates on (user, product, raw millisecond) and keeps
  second-precision times; Gold is built from it.
* ``reviews_enriched`` keeps the latest row per event id, keeps milliseconds and
  adds date parts and per-product rating statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revue.config import DATASET, RATING_MAX, RATING_MIN
from revue.functions import (day_of_week, event_time_seconds, rounded_ratio, sentiment,
                             trim_spaces, try_int)
from revue.operators.cleaning import (SURVIVOR_ORDER, dedup_by_key, fill_defaults, filter_rating_range,
                                      filter_required, latest_per_key)
from revue.operators.joins import enrich_product_stats
from revue.plans.bronze import BRONZE_ROWS_SQL
from revue.plans.sqltext import round_half_up
from revue.schemas import SILVER_CLEAN_COLUMNS, SILVER_ENRICHED_COLUMNS

DEDUP_KEYS = ("user_id", "product_id", "timestamp")

# Columns the dedup carries; wide text and title never enter the shuffle.
_CLEAN_INPUT = ("user_id", "product_id", "timestamp", "event_type", "rating", "category",
                "verified_purchase", "helpful_vote", "data_source", "ingestion_ts",
                "_kafka_partition", "_kafka_offset")


def valid_reviews(bronze: DataFrame, required=("user_id", "rating", "product_id")) -> DataFrame:
    """Rows with the required ids and a rating in range (NaN fails)."""
    return filter_rating_range(filter_required(bronze, required), "rating", RATING_MIN, RATING_MAX)


def silver_clean(bronze: DataFrame) -> DataFrame:
    """Clean, validate and deduplicate Bronze rows into ``reviews_clean``.

    Filters run before the dedup, so the shuffle only carries valid rows. One
    row survives per (user, product, millisecond), the earliest message
    position first.
    """
    return typed_reviews(unique_reviews(bronze)).select(*SILVER_CLEAN_COLUMNS)


def unique_reviews(bronze: DataFrame) -> DataFrame:
    """Valid Bronze rows, one per (user, product, millisecond)."""
    return dedup_by_key(valid_reviews(bronze.select(*_CLEAN_INPUT)), DEDUP_KEYS)


def typed_reviews(unique: DataFrame) -> DataFrame:
    """The columns of ``reviews_clean``, and the raw ``timestamp`` that a review is known by."""
    return unique.select(
        "user_id", "product_id", "event_type",
        F.col("rating").cast(T.FloatType()).alias("rating"),
        sentiment("rating").alias("sentiment"),
        trim_spaces("category").alias("category"),
        F.col("verified_purchase").cast(T.BooleanType()).alias("verified_purchase"),
        try_int("helpful_vote").alias("helpful_vote"),
        event_time_seconds("timestamp").alias("event_datetime"),
        "data_source", "ingestion_ts", "timestamp",
    )


def retention(bronze: DataFrame, clean: DataFrame) -> DataFrame:
    """One row: Bronze rows in, Silver rows out, removed, and percent kept."""
    b = bronze.agg(F.count(F.lit(1)).alias("bronze_rows"))
    s = clean.agg(F.count(F.lit(1)).alias("silver_rows"))
    return b.crossJoin(s).select(
        "bronze_rows", "silver_rows",
        (F.col("bronze_rows") - F.col("silver_rows")).alias("removed"),
        rounded_ratio(F.col("silver_rows") * 100, F.col("bronze_rows")).alias("pct_kept"),
    )


def rejection_rule() -> Column:
    """The first validity rule a Bronze row fails, in Silver's order; null if none."""
    r = F.col("rating")
    return (F.when(F.col("user_id").isNull(), "null_user")
             .when(r.isNull(), "null_rating")
             .when((r < RATING_MIN) | (r > RATING_MAX) | F.isnan(r), "rating_out_of_range")
             .when(F.col("product_id").isNull(), "null_product"))


def rejection_reasons(bronze: DataFrame) -> DataFrame:
    """Count rejected Bronze rows by the first rule they fail; duplicates last.

    The sum equals the rows Silver removes.
    """
    reason = rejection_rule()
    tagged = bronze.select(*DEDUP_KEYS, reason.alias("reason"))
    failed = tagged.where(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"))
    copies = (tagged.where(F.col("reason").isNull()).groupBy(*DEDUP_KEYS)
                    .agg(F.count(F.lit(1)).alias("n"))
                    .agg(F.sum(F.col("n") - 1).alias("rows"))
                    .select(F.lit("duplicate").alias("reason"), "rows"))
    return failed.unionByName(copies).where(F.col("rows") > 0).select(
        "reason", F.col("rows").cast("long").alias("rows"))


def sentiment_counts(clean: DataFrame) -> DataFrame:
    """Silver reviews per category and sentiment, ordered by category, nulls first."""
    return (clean.groupBy("category", "sentiment").agg(F.count(F.lit(1)).alias("reviews"))
                 .orderBy(F.col("category").asc_nulls_first(), "sentiment"))


def run_time_text(now: Column | None = None) -> Column:
    """The run time as text, the default for a missing ``ingestion_ts``."""
    return (F.current_timestamp() if now is None else now).cast(T.StringType())


def enriched_rows(bronze: DataFrame, dataset: str = DATASET, now: Column | None = None,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Validated rows with defaults and typed columns, before the dedup.

    ``keep`` names further input columns carried along unchanged."""
    valid = valid_reviews(bronze, ("user_id", "rating", "product_id", "event_id"))
    base = fill_defaults(valid, {"event_type": "review", "data_source": dataset,
                                 "ingestion_ts": run_time_text(now)})
    return base.select(
        "event_id", "user_id", "product_id", "event_type",
        F.col("rating").cast(T.FloatType()).alias("rating"),
        "category",
        F.col("verified_purchase").cast(T.BooleanType()).alias("verified_purchase"),
        try_int("helpful_vote").alias("helpful_vote"),
        "event_datetime", "data_source", "ingestion_ts", "_kafka_partition", "_kafka_offset", *keep,
    )


# Survivor order of the event-id dedup: every column takes part, so the
# survivor is fixed and both uses of the deduplicated rows (the statistics
# and the rows themselves) share one shuffle.
ENRICHED_TIE_BREAK = SURVIVOR_ORDER + ("user_id", "product_id")


def with_date_parts(events: DataFrame) -> DataFrame:
    """Add sentiment and the UTC date parts of ``event_datetime``."""
    ts = F.col("event_datetime")
    return events.withColumns({
        "sentiment": sentiment("rating"),
        "review_year": F.year(ts), "review_month": F.month(ts),
        "review_day": F.dayofmonth(ts), "day_of_week": day_of_week(ts),
    })


# Ratings are summed as exact decimals so the average rounds from the exact ratio.
RATING_DECIMAL = T.DecimalType(18, 9)


def product_stats(events: DataFrame) -> DataFrame:
    """Average rating (2 dp, half up) and review count per product.

    A grouped aggregate with map-side partial sums, so a hot product costs no
    more than any other.
    """
    return (events.groupBy("product_id")
                  .agg(F.sum(F.col("rating").cast(RATING_DECIMAL)).alias("_rating_sum"),
                       F.count(F.lit(1)).alias("total_reviews_product"))
                  .select("product_id",
                          rounded_ratio("_rating_sum", "total_reviews_product").alias("avg_product_rating"),
                          "total_reviews_product"))


def silver_enriched(bronze: DataFrame, dataset: str = DATASET, now: Column | None = None) -> DataFrame:
    """Build ``reviews_enriched``: one row per event id, latest event time first."""
    latest = latest_per_key(enriched_rows(bronze, dataset, now), ["event_id"], "event_datetime",
                            ENRICHED_TIE_BREAK)
    joined = enrich_product_stats(latest, product_stats(latest))
    return with_date_parts(joined).select(*SILVER_ENRICHED_COLUMNS)


# Reference SQL (DuckDB) over the table ``review_events``.

_SENTIMENT_SQL = ("CASE WHEN rating >= 4.0 THEN 'positive' WHEN rating = 3.0 THEN 'neutral' "
                  "ELSE 'negative' END")
_VALID_SQL = ("user_id IS NOT NULL AND rating IS NOT NULL AND rating BETWEEN 1.0 AND 5.0 "
              "AND NOT isnan(rating) AND product_id IS NOT NULL")
_SURVIVOR_SQL = ", ".join(f"{c} ASC NULLS LAST" for c in
                          ("_kafka_partition", "_kafka_offset", "event_type", "rating", "category",
                           "verified_purchase", "helpful_vote", "data_source", "ingestion_ts"))

SILVER_CLEAN_SQL = f"""
WITH bronze AS ({BRONZE_ROWS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, product_id, "timestamp"
                               ORDER BY {_SURVIVOR_SQL}) AS _rank
  FROM bronze WHERE {_VALID_SQL}
)
SELECT user_id, product_id, event_type, CAST(rating AS FLOAT) AS rating, {_SENTIMENT_SQL} AS sentiment,
       trim(category, ' ') AS category, verified_purchase, TRY_CAST(helpful_vote AS INTEGER) AS helpful_vote,
       epoch_ms("timestamp" - ("timestamp" % 1000)) AS event_datetime, data_source, ingestion_ts
FROM ranked WHERE _rank = 1
"""

SILVER_RETENTION_SQL = f"""
WITH b AS (SELECT count(*) AS n FROM review_events),
     s AS (SELECT count(*) AS n FROM ({SILVER_CLEAN_SQL}))
SELECT b.n AS bronze_rows, s.n AS silver_rows, b.n - s.n AS removed,
       {round_half_up('100 * s.n', 'b.n')} AS pct_kept
FROM b, s
"""

SILVER_SENTIMENT_COUNTS_SQL = f"""
SELECT category, sentiment, count(*) AS reviews FROM ({SILVER_CLEAN_SQL})
GROUP BY category, sentiment ORDER BY category NULLS FIRST, sentiment
"""

REJECTION_REASONS_SQL = f"""
WITH bronze AS ({BRONZE_ROWS_SQL}),
tagged AS (
  SELECT user_id, product_id, "timestamp",
         CASE WHEN user_id IS NULL THEN 'null_user'
              WHEN rating IS NULL THEN 'null_rating'
              WHEN rating < 1.0 OR rating > 5.0 OR isnan(rating) THEN 'rating_out_of_range'
              WHEN product_id IS NULL THEN 'null_product' END AS reason
  FROM bronze
),
counted AS (
  SELECT reason, count(*) AS rows FROM tagged WHERE reason IS NOT NULL GROUP BY reason
  UNION ALL
  SELECT 'duplicate', sum(n - 1) FROM (
    SELECT count(*) AS n FROM tagged WHERE reason IS NULL GROUP BY user_id, product_id, "timestamp")
)
SELECT reason, CAST(rows AS BIGINT) AS rows FROM counted WHERE rows > 0
"""


def silver_enriched_sql(now_text: str) -> str:
    """Reference SQL of ``reviews_enriched`` with the run time fixed to ``now_text``."""
    return f"""
WITH bronze AS ({BRONZE_ROWS_SQL}),
base AS (
  SELECT event_id, user_id, product_id, coalesce(event_type, 'review') AS event_type,
         CAST(rating AS FLOAT) AS rating, {_SENTIMENT_SQL} AS sentiment, category,
         verified_purchase, TRY_CAST(helpful_vote AS INTEGER) AS helpful_vote, event_datetime,
         CAST(year(event_datetime) AS INTEGER) AS review_year,
         CAST(month(event_datetime) AS INTEGER) AS review_month,
         CAST(day(event_datetime) AS INTEGER) AS review_day,
         CAST(dayofweek(event_datetime) + 1 AS INTEGER) AS day_of_week,
         coalesce(data_source, '{DATASET}') AS data_source,
         coalesce(ingestion_ts, '{now_text}') AS ingestion_ts,
         _kafka_partition, _kafka_offset
  FROM bronze
  WHERE {_VALID_SQL} AND event_id IS NOT NULL
),
latest AS (
  SELECT * EXCLUDE (_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_datetime DESC NULLS LAST,
           _kafka_partition ASC NULLS LAST, _kafka_offset ASC NULLS LAST, event_type ASC NULLS LAST,
           rating ASC NULLS LAST, category ASC NULLS LAST, verified_purchase ASC NULLS LAST,
           helpful_vote ASC NULLS LAST, data_source ASC NULLS LAST,
           ingestion_ts ASC NULLS LAST, user_id ASC NULLS LAST, product_id ASC NULLS LAST) AS _rank
    FROM base) WHERE _rank = 1
),
stats AS (
  SELECT product_id, {round_half_up('sum(CAST(rating AS DOUBLE))', 'count(*)')} AS avg_product_rating,
         count(*) AS total_reviews_product
  FROM latest GROUP BY product_id
)
SELECT l.event_id, l.user_id, l.product_id, l.event_type, l.rating, l.sentiment, l.category,
       l.verified_purchase, l.helpful_vote, l.event_datetime, l.review_year, l.review_month,
       l.review_day, l.day_of_week, l.data_source, l.ingestion_ts, s.avg_product_rating,
       s.total_reviews_product
FROM latest l LEFT JOIN stats s ON l.product_id = s.product_id
"""
