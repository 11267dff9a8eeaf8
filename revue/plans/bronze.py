"""Bronze: raw review rows with audit and derived columns; nothing is dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revue.config import DATASET, RATING_MAX, RATING_MIN
from revue.functions import (category_from_filename, event_time_millis, event_time_seconds,
                             resolve_product_id)
from revue.schemas import BRONZE_COLUMNS, DECLARATIVE_FIELDS, LANDING_FIELDS


def load_time(now: Column | None = None) -> Column:
    """The load time stamped on Bronze rows; fixed by the caller when results must repeat."""
    return F.current_timestamp() if now is None else now


def bronze_rows(landed: DataFrame, file_name: Column | str = "file_name",
                now: Column | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Turn landed rows (the 18 landing fields plus the file name) into Bronze rows.

    ``product_id`` falls back to ``asin``; a null category is taken from the
    file name; ``event_datetime`` keeps milliseconds; ``_source`` copies
    ``data_source``. The same transform serves batch loads and streams.
    ``extra`` names further landed fields kept after the Bronze columns.
    """
    fname = F.col(file_name) if isinstance(file_name, str) else file_name
    return landed.select(
        *[F.col(n) for n, _ in LANDING_FIELDS if n not in ("product_id", "category")],
        resolve_product_id().alias("product_id"),
        category_from_filename("category", fname).alias("category"),
        load_time(now).alias("_bronze_load_ts"),
        F.col("data_source").alias("_source"),
        event_time_millis("timestamp").alias("event_datetime"),
        *[F.col(c) for c in extra],
    ).select(*BRONZE_COLUMNS, *extra)


def expectations() -> dict[str, Column]:
    """The declarative load's named row predicates; a row meets one when it is true."""
    rating = F.col("rating")
    return {
        "event_id_no_nulo": F.col("event_id").isNotNull(),
        "rating_valido": rating.between(RATING_MIN, RATING_MAX) & ~F.isnan(rating),
        "user_id_no_nulo": F.col("user_id").isNotNull(),
        "product_id_no_nulo": F.col("product_id").isNotNull(),
    }


def declarative_bronze_rows(landed: DataFrame, dataset: str = DATASET,
                            now: Column | None = None, *extra: Column) -> DataFrame:
    """Declarative Bronze: the 14 narrow fields, a constant ``_source`` and
    second-precision event time; no fallbacks, and rows failing expectations are kept.
    ``extra`` columns follow."""
    return landed.select(
        *[F.col(n) for n, _ in DECLARATIVE_FIELDS],
        load_time(now).alias("_bronze_load_ts"),
        F.lit(dataset).alias("_source"),
        event_time_seconds("timestamp").alias("event_datetime"),
        *extra,
    )


def null_profile(bronze: DataFrame) -> DataFrame:
    """One row: total rows, nulls in four key columns and ratings out of range.

    NaN counts as above the range and null ratings are not counted; empty
    input gives zeros.
    """
    r = F.col("rating")
    return bronze.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_id").isNull()).alias("null_event_id"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_id"),
        F.count_if(F.col("product_id").isNull()).alias("null_product_id"),
        F.count_if(r.isNull()).alias("null_rating"),
        F.count_if((r < RATING_MIN) | (r > RATING_MAX) | F.isnan(r)).alias("rating_out_of_range"),
    )


def category_counts(bronze: DataFrame) -> DataFrame:
    """Rows per raw category value, null a group of its own, sorted nulls first."""
    return (bronze.groupBy("category").agg(F.count(F.lit(1)).alias("rows"))
                  .orderBy(F.col("category").asc_nulls_first()))


# Reference SQL (DuckDB) over the table ``review_events``; the load time is left out.
BRONZE_ROWS_SQL = """
SELECT event_id, user_id, asin, parent_asin, coalesce(product_id, asin) AS product_id, event_type,
       rating,
       coalesce(category, CASE WHEN contains(file_name, 'Electronics') THEN 'Electronics'
                               WHEN contains(file_name, 'Home_and_Kitchen') THEN 'Home_and_Kitchen'
                          END) AS category,
       "timestamp", verified_purchase, helpful_vote, data_source, ingestion_ts,
       _kafka_partition, _kafka_offset, _kafka_topic, text, title,
       data_source AS _source, epoch_ms("timestamp") AS event_datetime
FROM review_events
"""

BRONZE_NULL_PROFILE_SQL = f"""
WITH bronze AS ({BRONZE_ROWS_SQL})
SELECT count(*) AS rows,
       count(*) FILTER (WHERE event_id IS NULL) AS null_event_id,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
       count(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
       count(*) FILTER (WHERE rating IS NULL) AS null_rating,
       count(*) FILTER (WHERE rating < 1.0 OR rating > 5.0 OR isnan(rating)) AS rating_out_of_range
FROM bronze
"""

BRONZE_CATEGORY_COUNTS_SQL = f"""
WITH bronze AS ({BRONZE_ROWS_SQL})
SELECT category, count(*) AS rows FROM bronze GROUP BY category ORDER BY category NULLS FIRST
"""
