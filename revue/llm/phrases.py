"""Collocations: phrases of two to four words that occur together far more often than apart.

Phrases are counted level by level. A phrase of k words is a pair of two overlapping phrases of
k - 1 words, and only phrases that are frequent themselves can make a frequent pair.

1. Texts of a language are cut into blocks of a few megabytes, each a sequence of numbers that
   stand for the block's distinct words.
2. Counts of all blocks are added up. The frequent items go back to their blocks and are numbered
   there anew, the most frequent first.
3. Each block counts its neighbouring numbers. Pairs of two such ranks fall into square tiles; a
   full tile is counted by direct address, one cell for each pair, and the sparse ones together as
   a sorted list of coordinates. The pairs are the next level's items, back to step 2.

A block adds one row for each of its distinct pairs, so a common phrase costs no more than one
row a block, and tasks hold one block at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revue.llm.text import span_hashes

LONGEST, FEWEST, COVERED, TOP = 4, 30, 80, 2000
STOPS = ".,;:!?\n\x0b\x0c\r"
_STOP = re.compile(f"[{STOPS}]")
_BLOCK = 4_000_000  # characters of a block
_SIDE = 1024  # ranks along the side of a tile
_PLACES = 24  # bits for the number of an item in its block
_LEVEL = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("sequence", pa.binary()), ("item", pa.int64()),
                    ("word", pa.string()), ("left", pa.int64()), ("right", pa.int64()), ("n", pa.int64())])
_COLUMNS = "block long, lang string, sequence binary, item long, word string, left long, right long, n long"


def count_pairs(left: np.ndarray, right: np.ndarray, ranks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ranks as ``left * ranks + right``, the count of each, and each input's place among them."""
    place = np.empty(len(left), dtype=np.int64)
    across = -(-ranks // _SIDE)
    tile = left // _SIDE * across + right // _SIDE
    sizes = np.bincount(tile) if across < _SIDE else np.zeros(0, dtype=np.int64)
    full = np.flatnonzero(sizes >= _SIDE * _SIDE // 16)
    codes, counts, known = [], [], 0
    for t in full:
        own = np.flatnonzero(tile == t)
        cell = left[own] % _SIDE * _SIDE + right[own] % _SIDE
        n = np.bincount(cell, minlength=_SIDE * _SIDE)
        used = np.flatnonzero(n)
        n_th = np.cumsum(n > 0) - 1 + known
        place[own] = n_th[cell]
        codes.append((t // across * _SIDE + used // _SIDE) * ranks + t % across * _SIDE + used % _SIDE)
        counts.append(n[used])
        known += len(used)
    rest = np.flatnonzero(~np.isin(tile, full)) if len(full) else slice(None)
    code, which, n = np.unique(left[rest] * ranks + right[rest], return_inverse=True, return_counts=True)
    place[rest] = which + known
    return np.concatenate([*codes, code]), np.concatenate([*counts, n]), place


def _level(block: int, lang: str, sequence: np.ndarray | None, n: np.ndarray, **items: pa.Array) -> pa.Table:
    """One row with the block's sequence, then a row for each distinct item."""
    if len(n) >> _PLACES:
        raise ValueError(f"over {1 << _PLACES} different phrases in one stretch of text without punctuation")
    rows = {"block": pa.repeat(block, len(n)), "lang": pa.repeat(lang, len(n)), "n": pa.array(n),
            "item": pa.array((block << _PLACES) + np.arange(len(n)))} | items
    table = pa.table({f.name: rows.get(f.name, pa.nulls(len(n), f.type)) for f in _LEVEL}, schema=_LEVEL)
    if sequence is None:
        return table
    head = {"block": block, "lang": lang, "sequence": sequence.astype(np.int32).tobytes()}
    return pa.concat_tables([pa.Table.from_pylist([head], schema=_LEVEL), table])


def _words(texts: list[str], lang: str, block: int) -> pa.Table:
    data = np.frombuffer("\n".join(texts).encode(), dtype=np.uint8).copy()
    data[(data >= ord("A")) & (data <= ord("Z"))] += 32
    stop = np.isin(data, np.frombuffer(STOPS.encode(), dtype=np.uint8))
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~(stop | (data == ord(" ")) | (data == ord("\t")))
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    _, first, which, n = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True, return_counts=True)
    stops = np.append(0, np.cumsum(stop))
    # A gap in the sequence wherever a stop parts two words.
    place = np.arange(len(starts)) + np.append(0, np.cumsum(stops[starts[1:]] > stops[ends[:-1]]))[:len(starts)]
    sequence = np.full(place[-1] + 1 if len(place) else 0, -1)
    sequence[place] = which
    whole = data.tobytes()
    words = [whole[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
    return _level(block, lang, sequence, n, word=pa.array(words, pa.string()))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 17
    held: dict[str, list[str]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            for part in _parts(text):
                held.setdefault(lang, []).append(part)
                sizes[lang] = sizes.get(lang, 0) + len(part)
                if sizes[lang] >= _BLOCK:
                    yield from _words(held.pop(lang), lang, block).to_batches(100_000)
                    sizes[lang] = 0
                    block += 1
    for lang, texts in held.items():
        yield from _words(texts, lang, block).to_batches(100_000)
        block += 1


def _parts(text: str) -> Iterator[str]:
    """The text in parts of about a block, cut at punctuation."""
    start = 0
    while len(text) - start > _BLOCK and (stop := _STOP.search(text, start + _BLOCK)):
        yield text[start:stop.start()]
        start = stop.end()
    yield text[start:]


def _pairs(last: bool):
    def pairs(sequences: pa.Table, frequent: pa.Table) -> pa.Table:
        if not len(sequences) or not len(frequent):
            return _LEVEL.empty_table()
        block, lang = sequences["block"][0].as_py(), sequences["lang"][0].as_py()
        items, first, total = (frequent[c].to_numpy() for c in ("item", "first", "total"))
        order = np.lexsort((first, -total))
        sequence = np.frombuffer(sequences["sequence"][0].as_py(), dtype=np.int32)
        rank = np.full(max(sequence.max(initial=-1) + 2, 1), -1)  # the last one is for gaps
        rank[items[order] - (block << _PLACES)] = np.arange(len(order))
        ranks = rank[sequence]
        left, right = ranks[:-1], ranks[1:]
        both = (left >= 0) & (right >= 0)
        codes, n, place = count_pairs(left[both], right[both], len(order))
        following = None
        if not last:
            following = np.full(len(left), -1)
            following[both] = place
            following = following[both | np.append(False, both[:-1])]  # one gap is as good as many
        names = first[order]
        return _level(block, lang, following, n, left=pa.array(names[codes // len(order)]), right=pa.array(names[codes % len(order)]))
    return pairs


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST,
                     fewest: int = FEWEST) -> tuple[DataFrame, list[DataFrame]]:
    """Words per language (lang, words), and for each length up to ``longest`` the phrases with
    ``fewest`` occurrences or more: (item, first, total), with (lang, word) for single words and
    (left, right) for longer ones.

    A phrase has a row for each block that holds it. ``first``, the first item of all blocks that
    stands for it, is its id; ``left`` and ``right`` are the ids of the phrase without its last and
    without its first word. All levels are written below the session's checkpoint folder.
    """
    spark = docs.sparkSession
    base = f"{spark.conf.get('spark.checkpoint.dir')}/phrases-{uuid.uuid4()}"

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").alias("text"))
    level = written(texts.filter("text is not null").mapInArrow(_blocks, _COLUMNS), "items-1")
    sizes = level.groupBy("lang").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("words"))
    found = []
    for k in range(1, longest + 1):
        name = ["lang", "word"] if k == 1 else ["left", "right"]
        same = Window.partitionBy(*name)
        counted = level.filter("item is not null").select("item", *name, "n").select(
            "item", *name, F.sum("n").over(same).alias("total"), F.min("item").over(same).alias("first"))
        found.append(written(counted.filter(F.col("total") >= fewest), f"frequent-{k}"))
        if k < longest:
            sequences = level.filter("sequence is not null").select("block", "lang", "sequence").groupBy("block")
            places = found[-1].select(F.shiftright("item", _PLACES).alias("block"), "item", "first", "total").groupBy("block")
            level = written(sequences.cogroup(places).applyInArrow(_pairs(k + 1 == longest), _COLUMNS), f"items-{k + 1}")
    return sizes, found


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", fewest: int = FEWEST, top: int = TOP) -> DataFrame:
    """Each language's ``top`` collocations: (lang, rank, phrase, a, l, r, n, score).

    Punctuation and line ends part the text into pieces, spaces and tabs part a piece into words;
    A-Z count as lower case. A phrase with ``a`` occurrences is cut in two where its parts, with ``l`` and ``r``
    occurrences, hold together least; ``score`` is 2,000,000 * a / (l + r), rounded down, at that
    cut. A phrase is left out if four in five of its occurrences or more are part of one longer
    phrase. ``n`` is the number of words of the language. A null language is ``und``, a null text
    has no words, repeated rows count each time, and an empty table gives no rows.
    """
    sizes, levels = frequent_phrases(docs, text, lang, LONGEST, fewest)
    once = [x.filter("item = first").drop("item") for x in levels]
    total = F.col("total")
    # heads and tails: occurrences of the phrase's first and last 1, 2, ... words.
    shorter = once[0].select("first", "lang", F.col("word").alias("phrase"), F.col("word").alias("end"), "total",
                             F.array(total).alias("heads"), F.array(total).alias("tails"))
    found = None
    for k, phrases in enumerate(once[1:], 2):
        left = shorter.select("lang", F.col("first").alias("left"), F.col("phrase").alias("start"), "heads")
        right = shorter.select(F.col("first").alias("right"), "end", "tails")
        whole = phrases.join(left, "left").join(right, "right")
        cuts = F.array(*(_cut(i, F.col("heads")[i - 1], F.col("tails")[k - i - 1]) for i in range(1, k)))
        named = whole.select("first", "lang", F.concat_ws(" ", "start", "end").alias("phrase"), "end", "total",
                             F.array_append("heads", total).alias("heads"), F.array_append("tails", total).alias("tails"),
                             F.array_min(cuts).alias("cut"))
        kept = named
        if k < LONGEST:
            # The longest phrases around a phrase are no more frequent than those one word longer.
            longer = once[k].select(F.explode(F.array("left", "right")).alias("first"), total.alias("around"))
            kept = named.join(longer.groupBy("first").agg(F.max("around").alias("around")), "first", "left").filter(
                F.coalesce(F.col("around").cast("decimal(38,0)") * 100 < total.cast("decimal(38,0)") * COVERED, F.lit(True)))
        rows = kept.select("lang", "phrase", total.alias("a"), "cut.l", "cut.r", "cut.score")
        found, shorter = rows if found is None else found.unionByName(rows), named
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score")


def _cut(after: int, left: Column, right: Column) -> Column:
    """The score of a phrase cut after so many words, first in order of score, then of place."""
    # Decimals hold products beyond 64 bits; ``div`` rounds down without a fraction in between.
    times = F.col("total").cast("decimal(31,0)") * F.lit(2_000_000)
    return F.struct(F.call_function("div", times, left + right).alias("score"), F.lit(after).alias("after"), left.alias("l"), right.alias("r"))
