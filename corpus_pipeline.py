"""From raw documents to token ids for training.

Five stages, each a function of ``(spark, docs, folder)``:

1. ``quality`` drops documents that the quality rules reject.
2. ``near_duplicates`` keeps one document of each class of near-duplicates.
3. ``secrets`` blanks out credentials in the texts.
4. ``mix`` repeats or drops documents so that sources reach their target weights.
5. ``pieces`` cuts the texts into vocabulary pieces.

Each stage's result is written before the next one reads it, so a lost executor costs no more
than the stage at hand. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from revue.llm import mixing, near_duplicates, pieces, quality, queries, secret_scan


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mix(docs)


def cut_into_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pieces.encode(docs, queries.vocabulary())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_copies),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("pieces", cut_into_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = f"{spark.conf.get('spark.checkpoint.dir')}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
