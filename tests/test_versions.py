"""Table versions, published reports and what other sessions and running readers see of them."""

import pytest
from pyspark.sql import functions as F

from revue import jobs
from revue.config import new_run_dir
from revue.plans.pipeline import STORED_REPORTS
from revue.sources import tables
from tests.compare import rows_of_spark
from tests.conftest import data_dir


def _warehouse(spark):
    return f"{new_run_dir(spark, 'test_versions')}/warehouse"


def test_readers_always_find_a_complete_version(spark):
    wh, name = _warehouse(spark), "silver.swapped"
    tables.overwrite_table(spark.range(100), name, wh)
    reader = spark.table(name)

    def slow(batches):
        yield from batches
        raise RuntimeError("made up for the test")

    with pytest.raises(Exception, match="made up for the test"):
        tables.overwrite_table(spark.range(5).mapInPandas(slow, "id long"), name, wh)
    assert spark.table(name).count() == 100
    tables.overwrite_table(spark.range(7).withColumn("more", F.lit("x")), name, wh)
    # One that began before the switch still reads what it began with.
    assert reader.count() == 100 and spark.newSession().table(name).count() == 7


def test_replaced_versions_go_only_when_asked(spark):
    wh = _warehouse(spark)
    for name in ("silver.freed", "silver.freed_too"):
        for n in (1, 2, 3):
            tables.overwrite_table(spark.range(n), name, wh)
    filling = tables.new_version("silver.freed")
    spark.range(9).write.saveAsTable(filling)
    places = [tables.version_location(spark, v) for v in tables.versions(spark, "silver.freed")]
    assert len(places) == 4 and all(tables.version_is_stored(spark, p) for p in places)
    assert len(tables.drop_replaced_versions(spark, "silver.freed")) == 2
    assert tables.drop_replaced_versions(spark, "silver.freed") == []
    assert [tables.version_is_stored(spark, p) for p in places] == [False, False, True, True]
    assert spark.table("silver.freed").count() == 3 and len(tables.versions(spark, "silver.freed_too")) == 3


def test_versions_of_the_clean_reviews(spark):
    folder = data_dir("odd")
    rows = {r["version"]: (r["rows"], r["stored"]) for r in jobs.drop_replaced_versions(spark, folder).collect()}
    assert rows[1][1] is False and rows[2] == (jobs.silver_clean(spark, folder).count(), True) and rows[1][0] < rows[2][0]


def test_reports_are_stored_for_other_sessions(spark):
    folder = data_dir("odd")
    first = jobs.publish_reports(spark, folder).collect()
    assert {r["report"] for r in first} == set(STORED_REPORTS)
    assert sorted(jobs.publish_reports(spark, folder).collect()) == sorted(first)
    other = spark.newSession()
    for name in ("rejection_reasons", "top_products", "year_list", "layer_counts", "sentiment_share"):
        want = getattr(jobs, name)(spark, folder)
        got = other.table(f"reports.{name}")
        assert got.columns == want.columns
        assert sorted(rows_of_spark(got), key=str) == sorted(rows_of_spark(want), key=str)
