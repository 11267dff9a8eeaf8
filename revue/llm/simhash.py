"""SimHash fingerprints: texts that share most of their wording differ in few bits.

A term is a word with the word after it, weighted by the word's length, so that common
short words count little. Each term's 64-bit hash votes, with its weight, for or against
every bit.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revue.llm.text import mix, span_hashes, spans

BITS = 64
# The sign of each of a byte's 8 bits.
_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1


def fingerprint(text: str) -> int:
    """64 bits; 0 for a text without a word."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    starts, ends = spans(data)
    if not len(starts):
        return 0
    words = span_hashes(data, starts, ends)
    terms = mix(words * np.uint64(0x9E3779B97F4A7C15) + np.append(words[1:], np.uint64(0)))
    lanes = terms.astype(">u8").view(np.uint8).reshape(-1, 8) + np.arange(8) * 256
    weight = np.repeat((ends - starts).astype(np.float64), 8)
    counts = np.bincount(lanes.ravel(), weights=weight, minlength=2048).reshape(8, 256)
    return int.from_bytes(np.packbits((counts @ _SIGNS) > 0).tobytes(), "big")


def likeness(a: int, b: int) -> float:
    """Share of equal bits."""
    return 1 - (a ^ b).bit_count() / BITS


EDITED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _edited(key, text: str, print_: int, after: str, print_after: int) -> tuple:
    """Compare a text with itself after its last quarter gave way to the start of the next text."""
    cut = len(text) // 4
    other = text[:len(text) - cut] + after[:cut]
    edited = print_ if other == text else fingerprint(other)
    return (key, len(text), hashlib.sha256(other.encode("utf-8", "surrogatepass")).hexdigest(),
            f"{print_:016x}", f"{edited:016x}", likeness(print_, edited), likeness(print_, print_after))


def edit_test(docs: DataFrame) -> DataFrame:
    """How the fingerprint reacts to an edit, for every document (doc_id, text).

    The edit replaces the last quarter of a text by the beginning of the next document's, in
    ascending doc_id; the last document is followed by the first. Null text counts as empty.

    Documents are sorted by ranges of ids, one range to a task. A task can't see the document
    after its last one; those documents, one per task, are finished in a second, small step.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
    first = rows.mapInPandas(_within, EDITED + ", part int, head string, tail string").checkpoint()
    ends = first.filter("part is not null").select("doc_id", "part", "head", "tail")
    order = Window.orderBy("part")  # one integer per task
    following = ends.select("part").withColumn("then", F.coalesce(
        F.lead("part").over(order), F.min("part").over(Window.partitionBy())))
    heads = ends.select(F.col("part").alias("then"), F.col("head").alias("after"))
    last = ends.join(following, "part").join(heads, "then").select("doc_id", "tail", "after")
    done = first.filter("part is null").drop("part", "head", "tail")
    return done.unionByName(last.mapInPandas(_across, EDITED))


def _within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [x.split()[0] for x in EDITED.split(", ")] + ["part", "head", "tail"]
    before = head = part = None
    for batch in batches:
        out = []
        for key, text, part in zip(batch["doc_id"], batch["text"], batch["part"], strict=True):
            now = (key, text, fingerprint(text))
            if before is None:
                head = text
            else:
                out.append((*_edited(*before, *now[1:]), None, None, None))
            before = now
        yield pd.DataFrame(out, columns=names).astype({"part": "Int32"})
    if before is not None:
        yield pd.DataFrame([(before[0], *[None] * 6, part, head, before[1])], columns=names)


def _across(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame(
            [_edited(key, tail, fingerprint(tail), after, fingerprint(after))
             for key, tail, after in zip(batch["doc_id"], batch["tail"], batch["after"], strict=True)],
            columns=[x.split()[0] for x in EDITED.split(", ")])


def within_radius(prints: DataFrame, queries: DataFrame, radius: int = 3) -> DataFrame:
    """All rows of ``prints`` (id, print) within ``radius`` bits of a row of ``queries`` (id, print).

    The 64 bits are cut into ``radius + 2`` blocks. Two prints that differ in at most ``radius``
    bits agree on two blocks at least, so one table for each pair of blocks, keyed by the bits of
    both, brings them together. Returns (query_id, id, distance), each pair once. Prints are longs;
    a null print is near nothing.
    """
    edges = [BITS * k // (radius + 2) for k in range(radius + 3)]

    def block(k: int) -> Column:
        low = F.shiftrightunsigned("print", edges[k])
        return low.bitwiseAND(F.lit((1 << (edges[k + 1] - edges[k])) - 1).cast("long"))

    def tables(df: DataFrame, name: str) -> DataFrame:
        keys = F.array(*(F.struct(F.lit(t).alias("t"), block(a).alias("a"), block(b).alias("b"))
                         for t, (a, b) in enumerate(itertools.combinations(range(radius + 2), 2))))
        return df.select(F.col("id").alias(name), F.col("print").alias(f"{name}_print"), F.inline(keys))

    met = tables(queries, "query_id").join(tables(prints, "id"), ["t", "a", "b"])
    distance = F.bit_count(F.col("query_id_print").bitwiseXOR(F.col("id_print")))
    return met.select("query_id", "id", distance.alias("distance")).filter(F.col("distance") <= radius).distinct()
