"""Constants and session helpers shared by every layer."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Dataset label written into data_source when a row carries none, and the
# constant _source of the declarative Bronze load.
DATASET = "amazon_reviews_2023"

# The two product categories the pipeline accepts, in the order the file-name
# fallback tests them.
CATEGORIES = ("Electronics", "Home_and_Kitchen")

# Accepted event types and sentiments.
EVENT_TYPES = ("review", "purchase", "view")
SENTIMENTS = ("positive", "neutral", "negative")

# Accepted star ratings.
RATINGS = (1.0, 2.0, 3.0, 4.0, 5.0)

# Rating range kept by Silver, inclusive.
RATING_MIN = 1.0
RATING_MAX = 5.0

# Layer databases and the tables written into them.
LAYERS = ("bronze", "silver", "gold")
BRONZE_TABLE = "bronze.reviews_raw"
QUARANTINE_TABLE = "bronze.quarantined_lines"
SILVER_CLEAN_TABLE = "silver.reviews_clean"
SILVER_ENRICHED_TABLE = "silver.reviews_enriched"
FACT_TABLE = "gold.fact_reviews"
DIM_DATE_TABLE = "gold.dim_date"
DIM_PRODUCT_TABLE = "gold.dim_product"
DIM_USER_TABLE = "gold.dim_user"
DIM_CATEGORY_TABLE = "gold.dim_category"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Date keys, date parts, hashed keys and the text form of timestamps all
    depend on the session zone; events are produced in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Every table, landing folder and streaming checkpoint this library writes
    lives below it, so executors on any host can read what others wrote.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared root.

    Each run gets its own folder, so a job never has to clear an earlier one.
    """
    return f"{shared_root(spark)}/revue/{name}-{uuid.uuid4().hex[:12]}"
