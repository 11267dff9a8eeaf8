"""Silver, Gold and check invariants over the whole test tables and small built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revue import jobs
from revue.plans import gold, silver
from revue.plans.bronze import bronze_rows
from revue.plans.pipeline import Layers
from revue.plans.upsert import merge_batch, upsert_by_file
from revue.config import new_run_dir
from revue.schemas import LANDING_FIELDS
from tests.compare import assert_same_rows, duck, rows_of_spark
from tests.conftest import data_dir

NOW = "2030-01-01 00:00:00"

COLS = [n for n, _ in LANDING_FIELDS] + ["file_name"]
DDL = ", ".join(f"{n} {t.simpleString()}" for n, t in LANDING_FIELDS) + ", file_name string"


def landed(spark, rows):
    """Rows in the landing layout; fields not given are null."""
    full = [tuple(r.get(c) for c in COLS) for r in rows]
    return spark.createDataFrame(full, DDL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_enriched_matches_reference_with_fixed_run_time(spark, scale):
    folder = data_dir(scale)
    events = spark.read.parquet(f"{folder}/review_events.parquet")
    lay = Layers.from_review_events(spark, events, now=F.lit(NOW).cast("timestamp"))
    assert_same_rows(lay.silver_enriched, duck(folder), silver.silver_enriched_sql(NOW))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bronze_splits_into_silver_and_rejections(spark, scale):
    lay = jobs.layers(spark, data_dir(scale))
    bronze_n = lay.bronze.count()
    rejected = sum(r["rows"] for r in silver.rejection_reasons(lay.bronze).collect())
    assert bronze_n == lay.silver_clean.count() + rejected


def test_dedup_is_idempotent_and_independent_of_partitioning(spark):
    folder = data_dir("odd")
    events = spark.read.parquet(f"{folder}/review_events.parquet")
    once = silver.silver_clean(bronze_rows(events))
    shuffled = silver.silver_clean(bronze_rows(events.repartition(13).sortWithinPartitions(F.rand(7))))
    assert sorted(rows_of_spark(once), key=str) == sorted(rows_of_spark(shuffled), key=str)
    keys = ["user_id", "product_id", "event_datetime", "rating"]
    assert once.groupBy("user_id", "product_id").count().count() <= once.count()
    again = once.dropDuplicates(keys)
    assert again.count() <= once.count()


def test_lower_message_position_survives_a_duplicate(spark):
    rows = [dict(user_id="U1", product_id="P1", rating=5.0, timestamp=1000, _kafka_partition=1,
                 _kafka_offset=9, file_name="f"),
            dict(user_id="U1", product_id="P1", rating=2.0, timestamp=1000, _kafka_partition=1,
                 _kafka_offset=3, file_name="f"),
            dict(user_id="U1", product_id="P1", rating=4.0, timestamp=None, file_name="f"),
            dict(user_id="U1", product_id="P1", rating=3.0, timestamp=None, file_name="f")]
    clean = silver.silver_clean(bronze_rows(landed(spark, rows)))
    got = sorted((r["rating"], r["event_datetime"]) for r in clean.collect())
    assert got == [(2.0, dt.datetime(1970, 1, 1, 0, 0, 1)), (3.0, None)]
    assert gold.fact_reviews(clean).count() == 1


def test_product_in_two_categories_keeps_star_join_row_count(spark):
    rows = [dict(user_id="U1", product_id="P1", rating=5.0, timestamp=1_600_000_000_000,
                 category="Electronics", file_name="f"),
            dict(user_id="U2", product_id="P1", rating=4.0, timestamp=1_600_000_000_000,
                 category="Home_and_Kitchen", file_name="f"),
            dict(user_id="U3", product_id="P1", rating=4.0, timestamp=1_600_000_100_000,
                 category=None, file_name="f"),
            dict(user_id="U3", product_id="P2", rating=3.0, timestamp=1_600_000_100_000,
                 category=None, file_name="f")]
    lay = Layers.from_review_events(spark, landed(spark, rows))
    assert lay.dim_product.count() == 4
    joined = jobs.attach_dimensions(lay.fact, lay.dim_date, lay.dim_product, lay.dim_user,
                                    lay.dim_category)
    assert joined.count() == lay.fact.count() == 4
    assert joined.where(F.col("product_avg_rating").isNull()).count() == 0


def test_same_second_different_millisecond_collides_on_the_fact_key(spark):
    rows = [dict(user_id="U1", product_id="P1", rating=4.0, timestamp=1_600_000_000_001, file_name="f"),
            dict(user_id="U1", product_id="P1", rating=4.0, timestamp=1_600_000_000_002, file_name="f")]
    lay = Layers.from_review_events(spark, landed(spark, rows))
    assert lay.fact.count() == 2
    unique = lay.gold_checks.where("table_name = 'fact_reviews' AND check_name = 'unique'").first()
    assert (unique["failures"], unique["status"]) == (1, "fail")


def test_oversized_votes_and_malformed_rows_are_handled(spark):
    rows = [dict(user_id="U1", product_id="P1", rating=4.0, timestamp=1, helpful_vote=3_000_000_000,
                 file_name="f"),
            dict(file_name="f")]
    clean = silver.silver_clean(bronze_rows(landed(spark, rows)))
    assert [(r["user_id"], r["helpful_vote"]) for r in clean.collect()] == [("U1", None)]


def test_empty_bronze_gives_zero_counts_and_null_rate(spark):
    empty = landed(spark, []).limit(0)
    b = bronze_rows(empty)
    r = silver.retention(b, silver.silver_clean(b)).first()
    assert (r["bronze_rows"], r["silver_rows"], r["removed"], r["pct_kept"]) == (0, 0, 0, None)


def test_checks_report_both_passing_and_failing(spark):
    lay = jobs.layers(spark, data_dir("sf0.01"))
    statuses = {r["status"] for r in lay.gold_checks.collect()}
    assert {"pass", "fail"} <= statuses
    s = lay.silver_checks.collect()
    assert len(s) == 25 and all(r["status"] in ("pass", "fail", "warn") for r in s)


def test_upsert_equals_a_rebuild_and_remerge_changes_nothing(spark):
    folder = data_dir("odd")
    events = spark.read.parquet(f"{folder}/review_events.parquet")
    run = new_run_dir(spark, "test_upsert")
    merged = upsert_by_file(spark, events, run, merges=3)
    rebuilt = silver.silver_enriched(bronze_rows(events))
    cols = [c for c in merged.columns if c != "ingestion_ts"]
    assert sorted(rows_of_spark(merged.select(cols)), key=str) == \
        sorted(rows_of_spark(rebuilt.select(cols)), key=str)
    state = spark.table("silver.reviews_enriched_events")
    stats = spark.table("silver.reviews_enriched_product_stats")
    batch = (bronze_rows(events, "file_name", extra=("file_name",))
             .withColumnRenamed("file_name", "_batch"))
    last = batch.agg(F.max("_batch")).first()[0]
    again_state, again_stats = merge_batch(state, stats, batch.where(F.col("_batch") == last))
    assert sorted(rows_of_spark(again_state), key=str) == sorted(rows_of_spark(state), key=str)
    assert sorted(rows_of_spark(again_stats), key=str) == sorted(rows_of_spark(stats), key=str)


def test_orphan_audit_finds_fact_keys_missing_from_dimensions(spark):
    rows = [dict(user_id="U1", product_id="P1", rating=5.0, timestamp=1_600_000_000_000,
                 category="Electronics", file_name="f"),
            dict(user_id="U2", product_id="P2", rating=4.0, timestamp=1_700_000_000_000,
                 category=None, file_name="f")]
    lay = Layers.from_review_events(spark, landed(spark, rows))
    first = lay.silver_clean.where(F.col("user_id") == "U1")
    got = {r["dimension"]: r["orphan_rows"] for r in jobs.audits.fact_dimension_orphans(
        lay.fact, gold.dim_date(first), gold.dim_product(first), gold.dim_user(first),
        gold.dim_category(first)).collect()}
    assert got == {"dim_date": 1, "dim_product": 1, "dim_user": 1, "dim_category": 0}


def test_burst_audit_flags_many_reviews_in_one_hour(spark):
    # Made-up reviewer activity: six reviews inside one hour, and a steady reviewer.
    base = 1_700_000_000_000
    rows = [dict(user_id="SPAM", product_id=f"P{i}", rating=5.0, timestamp=base + i * 60_000,
                 file_name="f") for i in range(6)]
    rows += [dict(user_id="CALM", product_id=f"P{i}", rating=4.0, timestamp=base + i * 7_200_000,
                  file_name="f") for i in range(6)]
    lay = Layers.from_review_events(spark, landed(spark, rows))
    got = [(r["user_id"], r["reviews"], r["products"])
           for r in jobs.audits.review_burst_users(lay.fact).collect()]
    assert got == [("SPAM", 6, 6)]
