"""Approximate reports against exact answers, and the compaction rewrite."""

import bisect
import os

from pyspark.sql import functions as F

from revue import jobs
from revue.config import new_run_dir
from revue.sources.tables import cluster_table, compact_table, ensure_layers, overwrite_table
from tests.compare import rows_of_spark
from tests.conftest import data_dir


def test_compaction_keeps_rows_and_orders_by_product(spark):
    lay = jobs.layers(spark, data_dir("odd"))
    wh = f"{new_run_dir(spark, 'test_compact')}/warehouse"
    ensure_layers(spark, wh)
    table = overwrite_table(lay.bronze.repartition(16), "bronze.reviews_raw", wh, ["category"])
    out = compact_table(spark, "bronze.reviews_raw", "bronze.reviews_compacted", wh, files_per_partition=3)
    cols = [c for c in table.columns]
    assert sorted(rows_of_spark(out.select(cols)), key=str) == sorted(rows_of_spark(table), key=str)
    files = out.select(F.input_file_name().alias("f"), "category", "product_id")
    per_category = files.groupBy("category").agg(F.count_distinct("f").alias("n")).collect()
    assert all(r["n"] <= 3 for r in per_category)
    ranges = (files.groupBy("category", "f").agg(F.min("product_id").alias("lo"), F.max("product_id").alias("hi"))
                   .collect())
    by_cat = {}
    for r in ranges:
        by_cat.setdefault(r["category"], []).append((r["lo"], r["hi"]))
    for spans in by_cat.values():
        spans = sorted(spans, key=lambda s: (s[0] is None, s[0] or ""))
        for (a_lo, a_hi), (b_lo, b_hi) in zip(spans, spans[1:]):
            assert a_hi is None or b_lo is None or a_hi <= b_lo


def test_clustered_files_are_few_for_either_column(spark):
    for scale in ("odd", "sf0.01"):
        out = {(r["category"], r["column_name"]): r for r in jobs.bronze_cluster_columns(spark, data_dir(scale)).collect()}
        rows, clustered = spark.table("bronze.reviews_raw"), spark.table("bronze.reviews_clustered")
        assert sorted(rows_of_spark(clustered), key=str) == sorted(rows_of_spark(rows), key=str)
        for r in rows.groupBy("category").agg(F.count("*").alias("n"), F.count_distinct("user_id").alias("user_id"),
                                              F.count_distinct("product_id").alias("product_id")).collect():
            for column in ("user_id", "product_id"):
                got = out.pop((r["category"], column))
                assert 16 <= got["files"] <= 32 if r["n"] >= 1000 else got["files"] == 1
                if r["n"] >= 1000 and r[column] >= 100:
                    assert got["files_per_lookup"] <= got["files"] / 2
        assert not out


def test_clustering_never_broadcasts_what_takes_a_pass_over_all_rows(spark):
    wh = new_run_dir(spark, "test_cluster_wait") + "/warehouse"
    key = F.sha1(F.col("id").cast("string"))
    rows = spark.range(0, 3_000_000, 1, 8).select(F.lit("Electronics").alias("category"), key.alias("product_id"),
                                                  F.reverse(key).alias("user_id"))
    overwrite_table(rows, "bronze.reviews_wide", wh, ["category"])
    before = spark.conf.get("spark.sql.broadcastTimeout")
    spark.conf.set("spark.sql.broadcastTimeout", "3")
    try:
        out = cluster_table(spark, "bronze.reviews_wide", "bronze.reviews_wide_clustered", wh, ["product_id", "user_id"])
    finally:
        spark.conf.set("spark.sql.broadcastTimeout", before)
    assert out.count() == 3_000_000
