"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds Parquet tables named ``review_events``, ``products``,
``landing_lines`` and ``topic_messages``. Jobs that the model defines as
writing a table write it below the session's shared folder
(``spark.checkpoint.dir``) and return it read back; the others return a lazy
DataFrame for the caller to act on.
"""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revue import config
from revue.plans import audits, bronze, checks, reports, silver
from revue.plans.pipeline import Layers, build_tables, publish_reports as store_reports
from revue.plans.refresh import StarSchema
from revue.plans.upsert import upsert_by_file
from revue.operators.joins import star_join as attach_dimensions
from revue.schemas import BRONZE_COLUMNS, FACT_COLUMNS, SILVER_CLEAN_COLUMNS, SILVER_ENRICHED_COLUMNS
from revue.sources import tables
from revue.sources.landing import bad_lines
from revue.sources.tables import compact_table, ensure_layers, overwrite_table
from revue.sources.topic import encode_messages

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _job(fn):
    @functools.wraps(fn)
    def run(spark: SparkSession, folder: str) -> DataFrame:
        config.use_utc(spark)
        return fn(spark, folder)
    return run


def layers(spark: SparkSession, folder: str) -> Layers:
    return Layers.from_review_events(spark, read_table(spark, folder, "review_events"))


def _warehouse(spark: SparkSession, name: str) -> str:
    warehouse = f"{config.new_run_dir(spark, name)}/warehouse"
    ensure_layers(spark, warehouse)
    return warehouse


# Bronze ------------------------------------------------------------------------------

@_job
def bronze_bulk_load(spark, folder):
    """Load review rows in the Bronze layout into ``bronze.reviews_raw``."""
    rows = layers(spark, folder).bronze
    return overwrite_table(rows, config.BRONZE_TABLE, _warehouse(spark, "bronze_bulk_load"),
                           ["category"])


@_job
def bronze_compact(spark, folder):
    """Rewrite Bronze into few files per category, ordered by product."""
    wh = _warehouse(spark, "bronze_compact")
    overwrite_table(layers(spark, folder).bronze, config.BRONZE_TABLE, wh, ["category"])
    return compact_table(spark, config.BRONZE_TABLE, "bronze.reviews_compacted", wh).select(*BRONZE_COLUMNS)


@_job
def bronze_cluster_columns(spark, folder):
    """Lay out Bronze by product and reviewer at once; how many files a lookup by either then reads."""
    wh, by = _warehouse(spark, "bronze_cluster_columns"), ["product_id", "user_id"]
    overwrite_table(layers(spark, folder).bronze, config.BRONZE_TABLE, wh, ["category"])
    return tables.files_per_lookup(tables.cluster_table(spark, config.BRONZE_TABLE, "bronze.reviews_clustered", wh, by), by)


@_job
def quarantine_bad_lines(spark, folder):
    """Keep landed lines that Bronze can't read fully in a table of their own, for repair."""
    bad = bad_lines(read_table(spark, folder, "landing_lines"))
    return overwrite_table(bad.select("file_name", "line_number", "reason", "fields", "line"), config.QUARANTINE_TABLE,
                           _warehouse(spark, "quarantine_bad_lines"))


@_job
def bronze_null_profile(spark, folder):
    return bronze.null_profile(layers(spark, folder).bronze)


@_job
def bronze_category_counts(spark, folder):
    return bronze.category_counts(layers(spark, folder).bronze)


@_job
def category_label_variants(spark, folder):
    return audits.category_label_variants(layers(spark, folder).bronze)


@_job
def late_landings(spark, folder):
    return audits.late_landings(read_table(spark, folder, "review_events"))


@_job
def ingestion_lag_quantiles(spark, folder):
    return audits.ingestion_lag_quantiles(read_table(spark, folder, "review_events"))


@_job
def dedup_deliveries(spark, folder):
    return audits.dedup_deliveries(read_table(spark, folder, "review_events"))


@_job
def landing_freshness(spark, folder):
    return audits.landing_freshness(read_table(spark, folder, "review_events"))


@_job
def bronze_growth_by_file(spark, folder):
    """Rows and rule-rejected rows per landed file, with consumer files' landing time."""
    return audits.rows_by_file(read_table(spark, folder, "review_events"))


@_job
def publish_review_messages(spark, folder):
    """The keyed messages the producer publishes for streamed review rows."""
    return encode_messages(read_table(spark, folder, "review_events"))


# Silver ------------------------------------------------------------------------------

@_job
def silver_clean(spark, folder):
    """Write ``silver.reviews_clean`` partitioned by category and log the retention."""
    lay = layers(spark, folder)
    out = overwrite_table(lay.silver_clean, config.SILVER_CLEAN_TABLE,
                          _warehouse(spark, "silver_clean"), ["category"])
    kept = silver.retention(read_table(spark, folder, "review_events"), out).first()
    log.info("silver.reviews_clean: %s Bronze rows in, %s out, %s removed, %s%% kept",
             kept["bronze_rows"], kept["silver_rows"], kept["removed"], kept["pct_kept"])
    return out.select(*SILVER_CLEAN_COLUMNS)


@_job
def drop_replaced_versions(spark, folder):
    """Write ``silver.reviews_clean`` from the bulk rows, then from all rows, and free the first version.

    One row per version: its rows when written, and whether it is still stored.
    """
    wh, name = _warehouse(spark, "drop_replaced_versions"), config.SILVER_CLEAN_TABLE
    rows = layers(spark, folder).bronze
    found = []
    for version, part in enumerate((rows.where("event_id IS NULL"), rows), 1):
        written = overwrite_table(silver.silver_clean(part), name, wh, ["category"])
        location = tables.version_location(spark, tables.current_version(spark, name))
        found.append((version, written.count(), location))
    tables.drop_replaced_versions(spark, name)
    return spark.createDataFrame([(v, n, tables.version_is_stored(spark, at)) for v, n, at in found],
                                 "version int, rows long, stored boolean")


@_job
def silver_retention(spark, folder):
    lay = layers(spark, folder)
    return silver.retention(lay.bronze, lay.silver_clean)


@_job
def silver_sentiment_counts(spark, folder):
    return silver.sentiment_counts(layers(spark, folder).silver_clean)


@_job
def rejection_reasons(spark, folder):
    return silver.rejection_reasons(layers(spark, folder).bronze)


@_job
def silver_enriched(spark, folder):
    """Write ``silver.reviews_enriched``: latest row per event id with product statistics."""
    return overwrite_table(layers(spark, folder).silver_enriched, config.SILVER_ENRICHED_TABLE,
                           _warehouse(spark, "silver_enriched")).select(*SILVER_ENRICHED_COLUMNS)


@_job
def silver_enriched_upsert(spark, folder):
    """Maintain ``reviews_enriched`` by merging Bronze rows file by file."""
    events = read_table(spark, folder, "review_events")
    return upsert_by_file(spark, events, f"{config.new_run_dir(spark, 'silver_upsert')}")


@_job
def silver_clean_checks(spark, folder):
    """The applicable Silver checks, run on the written ``reviews_clean``."""
    lay = layers(spark, folder)
    clean = overwrite_table(lay.silver_clean, config.SILVER_CLEAN_TABLE,
                            _warehouse(spark, "silver_clean_checks"), ["category"])
    return checks.silver_clean_checks(clean)


@_job
def silver_checks(spark, folder):
    """The 25 Silver checks, run on the written ``reviews_enriched``."""
    lay = layers(spark, folder)
    wh = _warehouse(spark, "silver_checks")
    lay.use(silver_enriched=overwrite_table(lay.silver_enriched, config.SILVER_ENRICHED_TABLE, wh))
    return lay.silver_checks


# Gold --------------------------------------------------------------------------------

def _write_gold(spark, folder, attr, table, partition_by=None):
    lay = layers(spark, folder)
    return overwrite_table(getattr(lay, attr), table, _warehouse(spark, attr), partition_by)


@_job
def gold_fact_reviews(spark, folder):
    return _write_gold(spark, folder, "fact", config.FACT_TABLE, ["category"]).select(*FACT_COLUMNS)


@_job
def gold_dim_date(spark, folder):
    return _write_gold(spark, folder, "dim_date", config.DIM_DATE_TABLE)


@_job
def gold_dim_product(spark, folder):
    return _write_gold(spark, folder, "dim_product", config.DIM_PRODUCT_TABLE)


@_job
def gold_dim_user(spark, folder):
    return _write_gold(spark, folder, "dim_user", config.DIM_USER_TABLE)


@_job
def gold_dim_category(spark, folder):
    return _write_gold(spark, folder, "dim_category", config.DIM_CATEGORY_TABLE)


@_job
def gold_incremental_refresh(spark, folder, batches: int = 3):
    """Bring Gold up to date with landed files that arrive in ``batches``; returns the user dimension."""
    rows = read_table(spark, folder, "review_events")
    star = StarSchema(spark, _warehouse(spark, "gold_incremental_refresh"), "_current")
    star.start(bronze.bronze_rows(rows))
    for i in range(batches):
        arrived = rows.where(F.pmod(F.xxhash64("file_name"), F.lit(batches)) == i)
        star.apply(bronze.bronze_rows(arrived), f"batch{i}")
    return star.table("dim_user")


@_job
def gold_checks(spark, folder):
    """The 30 Gold checks, run on the written fact and dimensions."""
    return _built(spark, folder, "gold_checks").gold_checks


@_job
def star_join(spark, folder):
    """Every fact row with its four dimensions; Silver is written once and read by all five."""
    lay = layers(spark, folder)
    lay.use(silver_clean=overwrite_table(lay.silver_clean, config.SILVER_CLEAN_TABLE,
                                         _warehouse(spark, "star_join"), ["category"]))
    return attach_dimensions(lay.fact, lay.dim_date, lay.dim_product, lay.dim_user, lay.dim_category)


@_job
def fact_dimension_orphans(spark, folder):
    """Fact rows without a matching dimension row, per dimension, over the written Gold tables."""
    lay = _built(spark, folder, "fact_dimension_orphans")
    return audits.fact_dimension_orphans(lay.fact, lay.dim_date, lay.dim_product, lay.dim_user,
                                         lay.dim_category)


@_job
def review_burst_users(spark, folder):
    return audits.review_burst_users(layers(spark, folder).fact)


@_job
def repeat_product_reviews(spark, folder):
    return audits.repeat_product_reviews(layers(spark, folder).silver_enriched)


@_job
def fact_key_collisions(spark, folder):
    return audits.fact_key_collisions(layers(spark, folder).fact)


@_job
def product_category_conflicts(spark, folder):
    return audits.product_category_conflicts(layers(spark, folder).silver_clean)


# Reports -----------------------------------------------------------------------------

@_job
def yearly_trend(spark, folder):
    return reports.yearly_trend(layers(spark, folder).fact)


@_job
def reviews_by_year_category(spark, folder):
    return reports.reviews_by_year_category(layers(spark, folder).fact)


@_job
def category_list(spark, folder):
    return reports.category_list(layers(spark, folder).dim_category)


@_job
def year_list(spark, folder):
    return reports.year_list(layers(spark, folder).dim_date)


@_job
def sentiment_share(spark, folder):
    return reports.sentiment_share(layers(spark, folder).fact)


@_job
def verified_share(spark, folder):
    return reports.verified_share(layers(spark, folder).fact)


@_job
def category_ratings(spark, folder):
    return reports.category_ratings(layers(spark, folder).dim_category)


@_job
def operational_kpis(spark, folder):
    return reports.operational_kpis(layers(spark, folder).fact)


@_job
def top_products(spark, folder):
    return reports.top_products(layers(spark, folder).fact, read_table(spark, folder, "products"))


@_job
def sentiment_by_category(spark, folder):
    return reports.sentiment_by_category(layers(spark, folder).fact)


@_job
def rating_distribution(spark, folder):
    return reports.rating_distribution(layers(spark, folder).fact)


@_job
def executive_kpis(spark, folder):
    return reports.executive_kpis(layers(spark, folder).fact)


@_job
def daily_review_volume(spark, folder):
    return reports.daily_review_volume(layers(spark, folder).fact)


@_job
def product_rating_trend(spark, folder):
    return reports.product_rating_trend(layers(spark, folder).fact)


@_job
def reviewer_cohorts(spark, folder):
    return reports.reviewer_cohorts(layers(spark, folder).fact)


@_job
def verified_rating_gap(spark, folder):
    return reports.verified_rating_gap(layers(spark, folder).fact)


@_job
def helpful_vote_leaders(spark, folder):
    return reports.helpful_vote_leaders(layers(spark, folder).fact)


@_job
def category_share_shift(spark, folder):
    return reports.category_share_shift(layers(spark, folder).fact)


@_job
def price_band_ratings(spark, folder):
    return reports.price_band_ratings(layers(spark, folder).fact, read_table(spark, folder, "products"))


@_job
def store_ratings(spark, folder):
    return reports.store_ratings(layers(spark, folder).fact, read_table(spark, folder, "products"))


@_job
def feature_count_ratings(spark, folder):
    return reports.feature_count_ratings(layers(spark, folder).fact, read_table(spark, folder, "products"))


@_job
def sliced_report(spark, folder):
    return reports.sliced_report(layers(spark, folder).fact)


@_job
def completeness(spark, folder):
    return reports.completeness(layers(spark, folder).fact)


@_job
def category_volume(spark, folder):
    return reports.category_volume(layers(spark, folder).silver_clean)


@_job
def approx_distinct_reviewers(spark, folder):
    return audits.approx_distinct_reviewers(layers(spark, folder).fact)


@_job
def layer_counts(spark, folder):
    lay = layers(spark, folder)
    return reports.layer_counts_one_pass(lay.bronze, lay.silver_clean)


def _built(spark, folder, name: str, enriched: bool = False) -> Layers:
    """Layers over written Silver and Gold tables, for jobs that read a layer more
    than once. Bronze stays a lazy read of the input; ``enriched`` also writes
    ``reviews_enriched``."""
    lay = layers(spark, folder)
    return build_tables(spark, lay.bronze, _warehouse(spark, name), checks_too=False,
                        write_bronze=False, write_enriched=enriched)


@_job
def check_summary(spark, folder):
    lay = _built(spark, folder, "check_summary", enriched=True)
    return reports.check_summary(lay.silver_checks, lay.gold_checks)


@_job
def stage_health(spark, folder):
    lay = _built(spark, folder, "stage_health", enriched=True)
    return reports.stage_health(lay.layer_counts, lay.silver_checks, lay.gold_checks)


@_job
def publish_reports(spark, folder):
    """Store the dashboard relations; their rows as another session reads them."""
    lay = _built(spark, folder, "publish_reports", enriched=True)
    names = store_reports(lay, _warehouse(spark, "publish_reports"), read_table(spark, folder, "products"))
    reader = spark.newSession()
    return spark.createDataFrame([(name.partition(".")[2], reader.table(name).count()) for name in names],
                                 "report string, rows long")
