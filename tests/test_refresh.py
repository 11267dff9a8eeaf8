"""Gold kept current batch by batch equals Gold built at once, and untouched buckets stay."""

import pytest
from pyspark.sql import functions as F

from revue import jobs
from revue.config import new_run_dir
from revue.plans import gold, silver
from revue.plans.bronze import bronze_rows
from revue.plans.refresh import StarSchema
from revue.sources import tables
from tests.compare import rows_of_spark
from tests.conftest import data_dir


def _star(spark, bronze, suffix, buckets=16):
    star = StarSchema(spark, f"{new_run_dir(spark, 'test_refresh_gold')}/warehouse", suffix, buckets)
    star.start(bronze)
    return star


def _rows(df):
    return sorted(rows_of_spark(df), key=str)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_batches_in_any_order_give_the_full_build(spark, scale):
    events = spark.read.parquet(f"{data_dir(scale)}/review_events.parquet")
    # One row per review, so that no result depends on which duplicate survives.
    events = events.dropDuplicates(["user_id", "product_id", "asin", "timestamp"]).where("product_id IS NULL OR asin IS NULL")
    events.write.parquet(path := f"{new_run_dir(spark, 'test_refresh_events')}/events")
    events = spark.read.parquet(path)
    clean = silver.silver_clean(bronze_rows(events))
    want = {"fact_reviews": gold.fact_reviews(clean), "dim_date": gold.dim_date(clean), "dim_user": gold.dim_user(clean),
            "dim_product": gold.dim_product(clean), "dim_category": gold.dim_category(clean), "reviews": clean}
    want = {name: _rows(df) for name, df in want.items()}
    star = _star(spark, bronze_rows(events), f"_{scale.replace('.', '')}")
    for i in (2, 0, 1):
        star.apply(bronze_rows(events.where(F.pmod(F.xxhash64("file_name"), F.lit(3)) == i)), f"b{i}")
    assert {name: _rows(star.table(name)) for name in want} == want
    star.apply(bronze_rows(events), "all")  # nothing new
    star.apply(bronze_rows(events), "b1")  # repeated under its old name
    assert {name: _rows(star.table(name)) for name in want} == want


def test_a_batch_rewrites_only_its_own_buckets(spark):
    events = spark.read.parquet(f"{data_dir('odd')}/review_events.parquet").where("rating = 5 AND user_id IS NOT NULL")
    one = events.where("product_id IS NOT NULL").orderBy("user_id", "product_id").limit(1).withColumn(
        "timestamp", F.lit(1_700_000_000_123).cast("long"))
    star = _star(spark, bronze_rows(events), "_touched")
    star.apply(bronze_rows(events), "first")

    def files(table):
        stored = spark.table(tables.current_version(spark, star.name(table)))
        return {(r["bucket"], r["file"]) for r in stored.select("bucket", F.col("_metadata.file_path").alias("file")).distinct().collect()}

    before = {t: files(t) for t in ("dim_user", "dim_product")}
    star.apply(bronze_rows(one), "second")
    for t, old in before.items():
        changed = {b for b, _ in old ^ files(t)}
        assert len(changed) == 1 and len({b for b, _ in old}) > 10


def test_a_batch_that_broke_off_is_finished_when_repeated(spark, monkeypatch):
    events = spark.read.parquet(f"{data_dir('odd')}/review_events.parquet")
    star = _star(spark, bronze_rows(events), "_broken")

    def fails(*_):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(StarSchema, "_replace", fails)
    with pytest.raises(RuntimeError):
        star.apply(bronze_rows(events), "only")
    monkeypatch.undo()
    star.apply(bronze_rows(events), "only")
    assert _rows(star.table("dim_user")) == _rows(jobs.gold_dim_user(spark, data_dir("odd")))
    assert star.table("fact_reviews").count() == jobs.gold_fact_reviews(spark, data_dir("odd")).count()
