"""Row filters, deduplication and defaults used by the Silver models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revue.config import RATING_MAX, RATING_MIN
from revue.functions import as_column


def filter_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows holding a null in any of ``columns``."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def rating_in_range(rating: Column | str = "rating", lo: float = RATING_MIN,
                    hi: float = RATING_MAX) -> Column:
    """True for ratings in ``[lo, hi]``; null and NaN are never in range.

    Spark orders NaN above every number, so ``between`` already rejects it; the
    explicit test keeps the intent visible and the predicate false, not null.
    """
    r = as_column(rating)
    return F.coalesce(r.between(lo, hi) & ~F.isnan(r), F.lit(False))


def filter_rating_range(df: DataFrame, column: str = "rating", lo: float = RATING_MIN,
                        hi: float = RATING_MAX) -> DataFrame:
    return df.where(rating_in_range(column, lo, hi))


def fill_defaults(df: DataFrame, defaults: Mapping[str, Column | str]) -> DataFrame:
    """Replace nulls column by column with a default value or expression."""
    return df.withColumns({
        c: F.coalesce(F.col(c), v if isinstance(v, Column) else F.lit(v))
        for c, v in defaults.items()
    })


# Tie-break order that fixes which of several duplicate rows survives: the
# earliest message position first, then the payload columns themselves, so the
# survivor is the same however the input is partitioned.
SURVIVOR_ORDER = ("_kafka_partition", "_kafka_offset", "event_type", "rating", "category",
                  "verified_purchase", "helpful_vote", "data_source", "ingestion_ts")


def _first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))


def dedup_by_key(df: DataFrame, keys: Sequence[str],
                 tie_break: Sequence[str] = SURVIVOR_ORDER) -> DataFrame:
    """One row per distinct ``keys`` (nulls compare equal).

    The survivor is the first row in ``tie_break`` order, nulls last. Spark
    limits each window group to its first row before and after the shuffle, so
    this costs about as much as ``dropDuplicates``.
    """
    order = [F.col(c).asc_nulls_last() for c in tie_break if c in df.columns and c not in keys]
    return _first_per_key(df, keys, order)


def latest_per_key(df: DataFrame, keys: Sequence[str], time_column: str,
                   tie_break: Sequence[str] = SURVIVOR_ORDER) -> DataFrame:
    """The row with the latest ``time_column`` per key; null times sort last."""
    order = [F.col(time_column).desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in tie_break
              if c in df.columns and c not in keys and c != time_column]
    return _first_per_key(df, keys, order)
