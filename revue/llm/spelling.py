"""Spelling variants: which words differ by one letter, and which frequent word each stands for.

Two words are near if one inserted, deleted or replaced letter turns one into the other. To find
such pairs without comparing all words, the shorter word gives two disjoint chunks, its halves,
and the other its grams at every place that a chunk can meet: the same one, or one further on if
the edit inserted a letter before it. One edit leaves one of the halves whole. It lies in the
other half, which in its turn is two disjoint chunks of which one is whole. So near words meet on
three quarters of their letters, in buckets that stay small however many words begin or end alike.
Pairs that meet are then verified.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORTEST, FEWEST, TIMES = 7, 2, 10


def runs(text: Column, shortest: int = SHORTEST) -> Column:
    """Maximal runs of Latin letters of at least ``shortest`` letters; A-Z in lower case, others as they are."""
    low = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(low, F.lit(rf"[a-zÀ-ÿ]{{{shortest},}}"), F.lit(0))


def _chunk_keys(word: Column, length: Column, shift: int) -> Column:
    """What is left of a word without its first, second, third and last quarter, ``shift`` letters longer."""
    def without(i: int) -> Column:
        low, high = ((length * k / 4).cast("int") for k in (i, i + 1))
        rest = F.concat(F.substring(word, F.lit(1), low), F.substring(word, high + (shift + 1), length))
        return F.struct(F.lit(i).alias("quarter"), high.alias("until"), F.xxhash64(length, F.lit(i), rest).alias("key"))
    return F.inline(F.array(*map(without, range(4))))


def near_pairs(words: DataFrame) -> DataFrame:
    """All near pairs of distinct words (word, n), each pair once: (a, a_n, b, b_n).

    Words need at least four letters. ``b`` is the longer one, or the later one of equal length.
    """
    size = F.char_length("word")
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), _chunk_keys(F.col("word"), size, 0))
    grams = [words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.lit(s).alias("shift"),
                          _chunk_keys(F.col("word"), size - s, s)).drop("quarter", "until") for s in (0, 1)]
    met = chunks.join(grams[0].unionByName(grams[1]), "key").filter((F.col("shift") == 1) | (F.col("a") < F.col("b")))
    # An inserted letter beside its equal can count to two quarters; the later one has the pair.
    here = (F.col("quarter") == 3) | (F.substring("a", F.lit(1), F.col("until")) != F.substring("b", F.lit(1), F.col("until")))
    return met.filter(here & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n")


def variants(occurrences: DataFrame, word: str = "word", fewest: int = FEWEST, times: int = TIMES,
             shortest: int = SHORTEST) -> DataFrame:
    """One row per distinct word of a column of occurrences: (word, form, root, n, n_near, form_n).

    Words of under ``shortest`` letters or with under ``fewest`` occurrences ``n`` are left out, as
    are nulls. ``form`` is the most frequent near word (the first in code-point order on a tie), if it is at
    least ``times`` as frequent as the word itself, else null. ``root`` is where following the
    forms ends; a word without a form is its own root. An empty table gives no rows.
    """
    if shortest < 4 or times < 2:
        raise ValueError("words need four letters or more, and forms twice the frequency or more")
    words = (occurrences.select(F.col(word).alias("word")).filter(F.char_length("word") >= shortest)
             .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= fewest).checkpoint())
    # Negative counts, so that the least of a word's neighbours is its most frequent one.
    def seen_from(a: str, b: str) -> Column:
        return F.struct(F.col(a).alias("word"), F.struct((-F.col(f"{b}_n")).alias("n"), F.col(b).alias("word")).alias("near"))

    both = near_pairs(words).select(F.inline(F.array(seen_from("a", "b"), seen_from("b", "a"))))
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
    counted = words.join(near, "word", "left")
    frequent = -F.col("best.n") >= F.col("n") * times
    formed = counted.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                            F.when(frequent, F.col("best.word")).alias("form"),
                            F.when(frequent, -F.col("best.n")).alias("form_n")).checkpoint()
    return formed.join(_ends(formed.filter("form is not null").select("word", F.col("form").alias("root"))), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _ends(steps: DataFrame) -> DataFrame:
    """Where each chain of steps (word, root) ends. Each round doubles how far all words have
    gone; frequencies grow along a chain, so it has no cycle and a few rounds reach its end."""
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        gone = steps.join(further, "root", "left").checkpoint()
        steps = gone.select("word", F.coalesce("next", "root").alias("root"))
        if gone.filter("next is not null").isEmpty():
            return steps
