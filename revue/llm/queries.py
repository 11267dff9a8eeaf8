"""Runnable jobs over a folder that holds the tables ``documents`` and ``pages``.

Each takes ``(spark, folder)`` and applies one operator to the whole table.
"""

from __future__ import annotations

import hashlib
import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revue.llm import (
    language,
    mixing,
    near_duplicates,
    page_text,
    phrases,
    pieces,
    pseudonyms,
    quality,
    secret_scan,
    simhash,
    token_counts,
    warc,
)
from revue.llm.text import word_count


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: word and repetition counts, the probability of being good, and the verdict."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    m = F.col("m")
    # Measured once: the model is fitted on the same rows that it then judges.
    measured = quality.measure(docs).select(F.struct("row.doc_id").alias("row"), "m").checkpoint()
    model = quality.fit(measured)
    return measured.select(
        "row.doc_id", *(m[x].alias(x) for x in quality.MEASURES),
        quality.base_failed(m).alias("base_failed"), quality.keep(m, model).alias("kept"),
        model.probability(m).alias("p_good"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: credentials by kind, with their positions."""
    found = secret_scan.scan(_read(spark, folder, "documents").select("doc_id", "text"))
    base = [rule.name for rule in secret_scan.BASE]
    plain = F.filter("spans", lambda s: s["kind"].isin(base))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = ((F.size("spans") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in base)
    return found.select("row.doc_id", *counts,
                        F.sha2(secret_scan.listed(plain), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes."""
    docs = _read(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    chosen = mixing.decide(docs)
    return chosen.select("doc_id", "source", "size", "source_size", "target", "copies", "rows",
                         F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint, and how near it is to an edited text's and to the next document's."""
    return simhash.edit_test(_read(spark, folder, "documents"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the predicted language. A quarter of the documents, by a hash of the id, is
    held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _read(spark, folder, "documents").select("doc_id", "text", "lang")
    learned = language.learn(docs.filter(~held_out))
    return language.predict(docs, learned).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the text with pseudonyms for personal data, and how many values were replaced.

    The key is the session's setting ``spark.revue.pseudonym.secret``. Without it each call draws a
    new one, so that nobody can restore the values or link them to those of another call.
    """
    known = spark.conf.get("spark.revue.pseudonym.secret", None)
    key = hashlib.sha256(known.encode()).digest() if known else secrets.token_bytes(32)
    return pseudonyms.replace_personal_data(_read(spark, folder, "documents"), key)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the smallest doc_id of its class of near-duplicates."""
    return near_duplicates.classes(_read(spark, folder, "documents"))


def sampled_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Per document: a sampled segmentation into vocabulary pieces. ``model`` is a SentencePiece
    model file, by default the one in the folder that TOKENIZER_DIR names."""
    return pieces.encode(_read(spark, folder, "documents"), vocabulary(model))


def vocabulary(model: str | None = None) -> pieces.Vocabulary:
    return pieces.Vocabulary.load(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its record after a round trip through WARC archives."""
    path = f"{spark.conf.get('spark.checkpoint.dir')}/archives-{uuid.uuid4()}"
    warc.write_archives(_read(spark, folder, "pages"), path)
    records = warc.read_archives(spark, path, payloads=False)
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast("long").alias("refers_to"), "url")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: the text of its article and how many characters it has."""
    texts = page_text.main_text(_read(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None, limit: int = 1024) -> DataFrame:
    """Per document: its bytes and tokens, and whether it is over ``limit`` tokens. ``vocabulary`` is a
    tokenizer file, by default the one in the folder that TOKENIZER_DIR names."""
    file = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = F.col("text")
    counted = _read(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(text, file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: the word sequences that hold together most."""
    return phrases.collocations(_read(spark, folder, "documents"))
