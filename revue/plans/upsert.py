"""Incremental maintenance of ``reviews_enriched`` by merging Bronze batches.

The state is two tables: the event rows (one per event id, remembering the
batch each came from) and per-product rating sums and counts. Merging a batch

1. picks each event id's best row within the batch,
2. contests it against the stored row of the same id: the later event time
   wins; equal times fall back to the same fixed column order the full
   rebuild uses, and on a full tie the stored row stays,
3. replaces the contested rows and applies the change in rating sum and count
   to the touched products only.

The rule picks the greatest row under one total order, so it is associative
and commutative: merging several files at once equals merging them one after
another, the result equals a full rebuild, and merging a batch again changes
nothing. The enriched table is the event rows joined to their product's
statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revue.config import DATASET
from revue.functions import rounded_ratio
from revue.operators.cleaning import latest_per_key
from revue.plans.bronze import bronze_rows
from revue.plans.silver import ENRICHED_TIE_BREAK, RATING_DECIMAL, enriched_rows, with_date_parts
from revue.schemas import SILVER_ENRICHED_COLUMNS
from revue.sources.tables import ensure_layers, overwrite_table

STATE_TABLE = "silver.reviews_enriched_events"
STATS_TABLE = "silver.reviews_enriched_product_stats"
# The same total order as the rebuild, then the stored row on a full tie.
_TIE = ENRICHED_TIE_BREAK + ("_is_new",)


def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    return rows.groupBy("product_id").agg(
        (F.sum(F.col("rating").cast(RATING_DECIMAL)) * sign).alias("rating_sum"),
        (F.count(F.lit(1)) * sign).alias("reviews"))


def merge_batch(state: DataFrame, stats: DataFrame, batch: DataFrame,
                dataset: str = DATASET) -> tuple[DataFrame, DataFrame]:
    """Merge Bronze rows of one or more batches (``_batch`` names each row's file).

    Returns the new event rows and product statistics (not yet written).
    """
    rows = enriched_rows(batch, dataset, keep=("_batch",))
    best_new = latest_per_key(rows.withColumn("_is_new", F.lit(1)), ["event_id"], "event_datetime", _TIE)
    ids = best_new.select("event_id")
    stored = state.join(ids, "event_id", "left_semi").withColumn("_is_new", F.lit(0))
    keep = state.join(ids, "event_id", "left_anti")
    contest = stored.unionByName(best_new.select(*stored.columns))
    winners = latest_per_key(contest, ["event_id"], "event_datetime", _TIE).drop("_is_new")
    winners = winners.select(*state.columns)
    new_state = keep.unionByName(winners)
    delta = _contributions(stored, -1).unionByName(_contributions(winners, 1))
    merged = (stats.unionByName(delta).groupBy("product_id")
                   .agg(F.sum("rating_sum").alias("rating_sum"), F.sum("reviews").alias("reviews"))
                   .where(F.col("reviews") > 0))
    return new_state, merged


def enriched_view(state: DataFrame, stats: DataFrame) -> DataFrame:
    """The enriched table: event rows with their product's average rating and count."""
    s = stats.select("product_id",
                     rounded_ratio("rating_sum", "reviews").alias("avg_product_rating"),
                     F.col("reviews").cast("long").alias("total_reviews_product"))
    return with_date_parts(state.join(s, "product_id", "left")).select(*SILVER_ENRICHED_COLUMNS)


def _empty_state(spark: SparkSession, bronze: DataFrame, dataset: str):
    rows = enriched_rows(bronze.withColumn("_batch", F.lit(None).cast("string")), dataset,
                         keep=("_batch",)).limit(0)
    state = rows
    stats = spark.createDataFrame([], "product_id string, rating_sum decimal(38,9), reviews bigint")
    return state, stats


def upsert_by_file(spark: SparkSession, review_events: DataFrame, run_dir: str,
                   merges: int = 4, dataset: str = DATASET) -> DataFrame:
    """Bring ``reviews_enriched`` up to date batch by batch, one batch per landed file.

    The merge is associative and commutative, so files can be merged in any
    grouping: each file goes to one of ``merges`` rounds by a hash of its
    name, and no list of files is ever gathered on the driver. Each round
    writes the state as new table versions below ``run_dir``, which also cuts
    the lineage. Returns the enriched table.
    """
    warehouse = f"{run_dir}/warehouse"
    ensure_layers(spark, warehouse)
    bronze = bronze_rows(review_events, "file_name", extra=("file_name",)) \
        .withColumnRenamed("file_name", "_batch")
    state, stats = _empty_state(spark, bronze, dataset)
    rounds = max(1, merges)
    for i in range(rounds):
        batch = bronze.where(F.pmod(F.xxhash64("_batch"), F.lit(rounds)) == i)
        state, stats = merge_batch(state, stats, batch, dataset)
        state = overwrite_table(state, STATE_TABLE, warehouse)
        stats = overwrite_table(stats, STATS_TABLE, warehouse)
    return enriched_view(state, stats)
