"""Near-duplicate documents by BagMinHash signatures.

A document is the multiset of its five-word shingles; two documents are near-duplicates if
their multisets overlap by 0.8 or more (shared occurrences over all occurrences). Classes
are the connected groups of such links.

1. Each text gets a signature of which each register agrees between two texts with
   probability equal to their overlap. Equal texts are folded into one.
2. Registers are cut into bands; texts that agree on a whole band share a bucket, and those
   that agree on the next band too share a smaller one.
3. Each text is compared by the exact multisets with two texts of each of its buckets: the first,
   and the one that shares most buckets with others. This joins most of a large group.
4. Texts that still share a band with another class are compared by their rarest shingles. Two texts
   that overlap enough must share one of these, so this finds every link among them. So a link
   can only be missed if its texts share no band: 1 in 20,000 of those with an overlap of 0.8, and
   far fewer above.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revue.llm.text import mix, span_hashes, spans

WORDS, OVERLAP = 5, 0.8
SHARED = OVERLAP / (1 + OVERLAP)  # what two near-duplicates share, as a part of both sizes added up
BANDS, ROWS = 33, 6
REGISTERS = BANDS * ROWS
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SIZES = 1.05  # ratio of the largest to the smallest size of a size group
_EDGES = 500_000  # edges that one task handles
_TOGETHER = 4_000_000  # bytes of text whose signatures are made at a time


def shingles(text: str | None) -> np.ndarray:
    """A hash of each run of five words, in order; of all words if there are fewer."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    words = span_hashes(data, *spans(data))
    n = min(WORDS, len(words))
    if not n:
        return words
    out = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for k in range(n):
        out = mix(out + words[k:len(words) - n + 1 + k] * _STEP)
    return out


def signatures(texts: list[str | None]) -> np.ndarray:
    """BagMinHash: REGISTERS numbers for each text; infinite for text without a word.

    A shingle that occurs w times owns the stretch [0, w) of a weight axis. Random points fall
    on time and weight, the same for a shingle in every text; a point belongs to a random
    register, which keeps its earliest point. The axis is cut into [0, 1), [1, 2), [2, 4), ...,
    each with points of its own, so that a large weight costs little more than a small one.
    Points come in order of time, and a shingle stops once all registers hold earlier ones.
    """
    row, seed, low, width, weight = [], [], [], [], []
    for i, text in enumerate(texts):
        own, count = np.unique(shingles(text), return_counts=True)
        level = 0
        while len(own):
            start, size = (0, 1) if level == 0 else (1 << (level - 1), 1 << (level - 1))
            own, count = own[count > start], count[count > start]
            row.append(np.full(len(own), i))
            seed.append(mix(own ^ np.uint64(level)))
            low.append(np.full(len(own), float(start)))
            width.append(np.full(len(own), float(size)))
            weight.append(count.astype(float))
            level += 1
    registers = np.full((len(texts), REGISTERS), np.inf)
    if not row:
        return registers
    row, seed, low, width, weight = map(np.concatenate, (row, seed, low, width, weight))
    flat, time = registers.reshape(-1), np.zeros(len(row))
    while len(row):
        seed = mix(seed + _STEP)
        time = time - np.log1p((seed >> np.uint64(11)) / -float(1 << 53)) / width
        live = time < registers.max(axis=1)[row]
        row, seed, low, width, weight, time = (x[live] for x in (row, seed, low, width, weight, time))
        place = mix(seed)
        held = low + (place >> np.uint64(32)) / float(1 << 32) * width < weight
        register = (place & np.uint64(0xFFFFFFFF)) % np.uint64(REGISTERS)
        np.minimum.at(flat, (row * REGISTERS + register.astype(np.int64))[held], time[held])
    return registers


def buckets(texts: list[str | None]) -> np.ndarray:
    """The keys of each text's buckets: one for each band, then one for each band with its next."""
    parts = signatures(texts).view(np.uint64).reshape(len(texts), BANDS, ROWS)
    start = np.tile(np.arange(BANDS, dtype=np.uint64), (len(texts), 1))
    own = reduce(lambda a, k: mix(a + parts[:, :, k] * _STEP), range(ROWS), start)
    return np.hstack([own, mix(own + np.roll(own, -1, axis=1) * _STEP)])


def occurrences(text: str) -> bytes:
    """The multiset of shingles as a sorted set of 32-bit hashes: the k-th occurrence counts as an own item."""
    own = np.sort(shingles(text))
    new = np.append(True, own[1:] != own[:-1])
    first = np.flatnonzero(new)
    nth = np.arange(len(own)) - np.repeat(first, np.diff(np.append(first, len(own))))
    return np.unique((mix(own + nth.astype(np.uint64) * _STEP) >> np.uint64(32)).astype(np.uint32)).tobytes()


def overlap(a: bytes, b: bytes) -> float:
    """Shared items over all items of two results of ``occurrences``."""
    x, y = np.frombuffer(a, dtype=np.uint32), np.frombuffer(b, dtype=np.uint32)
    both = len(x) + len(y) - len(np.union1d(x, y))
    return both / max(1, len(x) + len(y) - both)


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        size = batch["text"].str.len().cumsum() // _TOGETHER
        for _, some in batch.groupby(size.to_numpy()):
            yield pd.DataFrame({"id": some["id"], "h1": some["h1"], "h2": some["h2"],
                                "buckets": list(buckets(some["text"].tolist()).view(np.int64))})


def _listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"id": batch["id"], "items": [occurrences(t) for t in batch["text"]]})


def _itemised(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        items = [np.frombuffer(occurrences(t), dtype=np.int32) for t in batch["text"]]
        yield pd.DataFrame({"id": batch["id"], "own": batch["own"], "n": [len(i) for i in items], "items": items})


def _alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        near = [overlap(a, b) >= OVERLAP for a, b in zip(batch["own"], batch["other"], strict=True)]
        yield batch.loc[near, ["a", "b"]]


def classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (key, class_id) per document; class_id is the smallest id of its class.

    Ids are integers. A text without a word, or null, is alone in its class. Rows with the
    same id are one document; rows without an id are left out.
    """
    body = F.col(text).cast("string")
    rows = docs.filter(F.col(key).isNotNull()).select(F.col(key).alias("id"), body.alias("text"))
    worded = rows.filter(F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]")))
    hashed = worded.select("id", "text", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"))
    signed = hashed.mapInPandas(_signed, "id long, h1 long, h2 long, buckets array<long>").checkpoint()
    equal = signed.groupBy("h1", "h2").agg(F.min("id").alias("first"))
    copies = signed.select("id", "h1", "h2").join(equal, ["h1", "h2"]).select("id", "first").distinct().checkpoint()
    firsts = copies.select(F.col("first").alias("id")).distinct()
    members = _shared(signed.join(firsts, "id", "left_semi").select("id", F.posexplode("buckets").alias("place", "bucket"))).checkpoint()
    pairs = _pairs(members).checkpoint()
    label = connected(_near(pairs, rows))
    rest = _across(members.filter(F.col("place") < BANDS), label, rows).join(pairs, ["a", "b"], "left_anti").checkpoint()
    label = connected(_near(rest, rows).unionByName(label.select(F.col("id").alias("a"), F.col("label").alias("b"))))
    label = copies.join(label.withColumnRenamed("id", "first"), "first", "left").select(
        "id", F.coalesce("label", "first").alias("label"))
    return (rows.select("id").distinct().join(label, "id", "left")
            .select(F.col("id").alias(key), F.coalesce("label", "id").alias("class_id")))


def _shared(members: DataFrame) -> DataFrame:
    """The members of buckets that hold more than one text."""
    several = members.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    return members.join(several.select("bucket"), "bucket", "left_semi")


def _pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) to compare, a < b: each (id, bucket) with the first and the most central id of its bucket.

    The most central text meets most others, counted over all its buckets.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"))
    central = members.join(sizes, "bucket").groupBy("id").agg(F.sum("n").alias("met"))
    chosen = members.join(central, "id").groupBy("bucket").agg(
        F.min("id").alias("first"), F.max_by("id", F.struct("met", "id")).alias("centre"))
    met = members.join(chosen, "bucket").select("id", F.explode(F.array("first", "centre")).alias("other")).filter("id != other")
    return met.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _across(members: DataFrame, label: DataFrame, rows: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts in different classes, a < b, with every link among texts that share a bucket.

    Only texts with another class in one of their buckets take part.
    """
    placed = members.join(label, "id", "left").select("bucket", "id", F.coalesce("label", "id").alias("own"))
    mixed = placed.groupBy("bucket").agg(F.min("own").alias("least"), F.max("own").alias("most")).filter("least < most")
    texts = placed.join(mixed, "bucket", "left_semi").select("id", "own").distinct()
    return _sharing_rare(rows.join(texts, "id").dropDuplicates(["id"]).mapInPandas(_itemised, "id long, own long, n long, items array<int>").checkpoint())


def _sharing_rare(texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of different classes that may overlap enough, from (id, own, n, items); ``own`` is the class.

    Items are put in order, the rarest first. Two texts share no more than what follows their first common
    item in either, so that item stands near the start of both. A text enters each such item under its own size,
    and looks it up under the sizes that a text no larger than itself may have.
    """
    single = texts.select("id", F.explode("items").alias("item"))
    common = single.groupBy("item").agg(F.count("*").alias("texts")).filter("texts > 1")
    # Items of one text alone come before all others, so that counting from the end can leave them out.
    from_end = Window.partitionBy("id").orderBy(F.desc("texts"), F.desc("item"))
    ranked = single.join(common, "item").select("id", "item", F.row_number().over(from_end).alias("left"))
    # The size that a text sharing all the items left may have.
    fits = F.col("left") / SHARED - F.col("n") + 1e-6
    near_start = ranked.join(texts.select("id", "own", "n"), "id").withColumn("fits", fits).filter(F.col("fits") >= F.col("n") * OVERLAP)

    def group(size: Column) -> Column:
        return F.floor(F.log(size) / math.log(_SIZES))

    looked_up = F.sequence(group(F.col("n") * OVERLAP - 1e-6), group(F.least("fits", F.col("n") + 1e-6)))
    entries = near_start.filter("fits >= n").withColumn("size", group(F.col("n"))).withColumn("enters", F.lit(True)).unionByName(
        near_start.withColumn("size", F.explode(looked_up)).withColumn("enters", F.lit(False)))
    entries = entries.select(F.xxhash64("item", "size").alias("bucket"), "id", "own", "n", "fits", "enters").checkpoint()
    # One text of each pair is outside the largest class of the bucket, so a large class makes no pairs within itself.
    sizes = entries.groupBy("bucket", "own").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("bucket").agg(F.max_by("own", F.struct("n", "own")).alias("largest"), F.count("*").alias("classes")).filter("classes > 1")
    outside = entries.join(largest, "bucket").filter("own != largest")
    met = outside.alias("x").join(entries.alias("y"), F.expr(
        "x.bucket = y.bucket AND x.own != y.own AND x.enters != y.enters AND x.n <= y.fits AND y.n <= x.fits"))
    return met.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _near(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts overlap enough."""
    met = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    items = rows.join(met, "id", "left_semi").mapInPandas(_listed, "id long, items binary").checkpoint()
    return (pairs.join(items.select(F.col("id").alias("a"), F.col("items").alias("own")), "a")
            .join(items.select(F.col("id").alias("b"), F.col("items").alias("other")), "b")
            .mapInPandas(_alike, "a long, b long"))


def connected(links: DataFrame) -> DataFrame:
    """Connected groups of the graph with edges (a, b): (id, label), label the smallest id of the group.

    Every node points to the smallest node it knows of, then its neighbours are handed on to
    that node. This shortens all paths by half at a time and ends when nothing changes.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct().checkpoint()
    before, now = None, _summed(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b")
        edges = small.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
        # As many files as the edges are worth; the rounds would else leave thousands of tiny ones.
        edges = edges.coalesce(now[0] // _EDGES + 1).checkpoint()
        before, now = now, _summed(edges)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("label")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("label")).distinct())


def _summed(edges: DataFrame) -> tuple:
    """How many edges there are, and a sum that tells them from others."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those whose class has a smaller id. Rows without an id stay."""
    gone = classes(docs, key, text).filter(F.col("class_id") != F.col(key)).select(F.col(key).alias("gone"))
    return docs.join(gone, docs[key] == F.col("gone"), "left_anti")
