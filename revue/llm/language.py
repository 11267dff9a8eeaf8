"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound into one
vector by shifting the first twice, the second once and multiplying all three. A text is the
sum of its trigrams' vectors, a language the sum of its texts' vectors; the language whose
direction is nearest to the text's wins. Vectors follow from code points alone, so nothing
but the languages' sums, one vector each, has to be learned or sent.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revue.llm.text import mix

DIMENSIONS = 1024
UNKNOWN = "und"
_ROWS, _TRIGRAMS = 256, 8192  # texts and trigrams that are multiplied at a time


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def trigrams(text: str | None) -> np.ndarray:
    """Codes of the text's trigrams: lower-case letters, with one space for all that's between words."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return np.zeros(0, dtype=np.uint64)
    points = np.concatenate([[32], np.where(letter, points, 32), [32]]).astype(np.uint64)
    letter = points != 32
    letter[1:] |= letter[:-1]
    letter[0] = True
    x = points[letter]
    return x[:-2] << np.uint64(42) | x[1:-1] << np.uint64(21) | x[2:]


def vectors(codes: np.ndarray) -> np.ndarray:
    """One row of +1 and -1 for each trigram."""
    bound = np.zeros((len(codes), DIMENSIONS), dtype=np.uint8)
    for shift, low in ((2, 42), (1, 21), (0, 0)):
        points = codes >> np.uint64(low) & np.uint64(0x1FFFFF)
        words = mix(points[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64))
        bound ^= np.roll(np.unpackbits(mix(words).view(np.uint8), axis=1), shift, axis=1)
    return 1 - 2 * bound.astype(np.float32)


def bundle(texts: list[str | None]) -> np.ndarray:
    """One row for each text: the sum of its trigrams' vectors."""
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for at in range(0, len(texts), _ROWS):
        own = [trigrams(t) for t in texts[at:at + _ROWS]]
        codes, place = np.unique(np.concatenate(own), return_inverse=True)
        row = np.repeat(np.arange(len(own)), [len(x) for x in own])
        for low in range(0, len(codes), _TRIGRAMS):
            some = codes[low:low + _TRIGRAMS]
            here = (place >= low) & (place < low + len(some))
            counts = np.bincount(row[here] * len(some) + place[here] - low, minlength=len(own) * len(some))
            out[at:at + len(own)] += counts.reshape(len(own), len(some)).astype(np.float32) @ vectors(some)
    return out


def learn(docs: DataFrame) -> dict[str, np.ndarray]:
    """A unit vector for each language in ``docs`` (text, lang); rows without a language are passed over.

    Tasks add up their own texts; the sums, one row per task and language, meet in Spark. A text
    counts by its direction, so that long ones don't outweigh the rest. The driver receives
    DIMENSIONS numbers for each language.
    """
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(DIMENSIONS))
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                some = batch[at:at + _ROWS]
                rows = _unit(bundle(some["text"].tolist()))
                for lang, own in some.groupby("lang").indices.items():
                    total[lang] += rows[own].sum(axis=0)
        if total:
            yield pd.DataFrame({"lang": list(total), "total": [v.tolist() for v in total.values()]})

    rows = docs.filter("lang is not null").select("text", "lang").mapInPandas(sums, "lang string, total array<double>")
    added = rows.select("lang", F.posexplode("total")).groupBy("lang", "pos").agg(F.sum("col").alias("col"))
    lists = added.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "col"))).alias("v")).collect()
    return {r["lang"]: _unit(np.array([[x["col"] for x in r["v"]]]))[0] for r in lists}


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def predict(docs: DataFrame, languages: dict[str, np.ndarray], key: str = "doc_id") -> DataFrame:
    """Columns ``key``, ``lang_pred`` and ``score``, the cosine with that language (0 at least).

    The common part of all languages is taken off first. ``und`` with score 0: null text, text
    without a letter, or nothing learned.
    """
    names = sorted(languages)
    matrix = np.array([languages[n] for n in names]).reshape(len(names), DIMENSIONS)
    centre = matrix.mean(axis=0) if len(names) > 1 else np.zeros(DIMENSIONS)
    matrix = _unit(matrix - centre).astype(np.float32)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            lang, score = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            for at in range(0, len(texts) if names else 0, _ROWS):
                rows = bundle(texts[at:at + _ROWS])
                known = rows.any(axis=1)
                near = _unit(_unit(rows) - centre) @ matrix.T
                best = near.argmax(axis=1)
                lang[at:at + _ROWS] = np.where(known, np.array(names, dtype=object)[best], UNKNOWN)
                score[at:at + _ROWS] = np.where(known, near[np.arange(len(best)), best].clip(0, 1), 0)
            yield pd.DataFrame({key: batch[key], "lang_pred": lang, "score": score})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInPandas(label, f"{key} {kind}, lang_pred string, score double")
