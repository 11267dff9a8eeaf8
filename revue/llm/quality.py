"""Document quality by weak supervision.

Each rule looks at one property of a text and votes good, votes bad or abstains. No rule
is trusted by itself: expectation-maximisation over the votes of all documents estimates
how often each rule is right on good and on bad documents, and a document's probability
of being good follows from all its votes. A base rule on length and repetition comes
first and is final.

Everything runs in Spark's own functions. Only the table of vote patterns reaches the
driver: at most ``3 ** len(RULES)`` rows, however many documents there are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revue.llm.text import settled, words

SYMBOLS = "[#*$%&|<>]"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns ``row`` (the document as a struct) and ``m`` (its measures).

    ``m`` holds the counts named in MEASURES and ``n_lines``, ``n_symbol_runs``, ``n_marks``
    (exclamation marks) and ``n_upper`` (ASCII capitals). Null text has no words, lines or characters.
    Repeated three-word windows are found by 64-bit hashes, of which the low bits give way
    to the position: for a text of n words a count can be off with probability n**3 / 2**65.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    step = docs.select(F.struct("*").alias("row"), body.alias("body"))
    step = step.select("row", "body", words(F.col("body")).alias("words"))
    filled = F.filter(F.split("body", "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]")))
    step = step.select(
        "row", "body", F.size("words").alias("n"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.transform("words", lambda x: F.xxhash64(x)).alias("hashes"),
        F.transform(filled, lambda x: F.xxhash64(x)).alias("lines"))
    windows = F.transform(
        F.arrays_zip(*(F.slice("hashes", k, F.greatest(F.col("n") - 2, F.lit(0))).alias(f"w{k}")
                       for k in (1, 2, 3))),
        lambda z: F.xxhash64(z))
    step = step.select(
        "row", "body", "n", "word_chars", "lines",
        # A power of two above every position.
        F.expr("shiftleft(1L, length(bin(n)))").alias("span"), windows.alias("windows"))
    step = settled(step).withColumn("repeats", F.size(F.array_distinct("windows")) < F.size("windows"))
    packed = F.transform("windows", lambda x, i: x.bitwiseAND(-F.col("span")).bitwiseOR(i.cast("long")))
    step = step.withColumn("packed", F.when(F.col("repeats"), F.sort_array(packed)))
    step = step.withColumn("found", _repeated_positions("packed"))
    gaps = F.aggregate(
        _neighbours("found"), F.lit(3).cast("long"),
        lambda total, z: total + F.least(F.lit(3).cast("long"), z["b"] - z["a"]))
    # Settled, or filters on ``m`` would count once for every mention of a measure.
    return settled(step.select("row", F.struct(
        F.col("n").cast("long").alias("n_words"), "word_chars",
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("repeats"), gaps).otherwise(F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.regexp_count("body", F.lit(SYMBOLS + "+")).cast("long").alias("n_symbol_runs"),
        F.regexp_count("body", F.lit("!")).cast("long").alias("n_marks"),
        F.regexp_count("body", F.lit("[A-Z]")).cast("long").alias("n_upper")).alias("m")))


def _neighbours(name: str) -> Column:
    """Every element with the next one, as structs (a, b)."""
    n = F.greatest(F.size(name) - 1, F.lit(0))
    return F.arrays_zip(F.slice(name, 1, n).alias("a"), F.slice(name, 2, n).alias("b"))


def _repeated_positions(name: str) -> Column:
    """Positions of windows whose hash occurs twice or more, ascending."""
    high, low = -F.col("span"), F.col("span") - 1
    same = F.filter(_neighbours(name), lambda z: z["a"].bitwiseAND(high) == z["b"].bitwiseAND(high))
    both = F.flatten(F.transform(
        same, lambda z: F.array(z["a"].bitwiseAND(low), z["b"].bitwiseAND(low))))
    return F.sort_array(F.array_distinct(both))


def base_failed(m: Column) -> Column:
    """Under 50 words, or over half of the words in repeated three-word windows."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rules(m: Column) -> dict[str, Column]:
    """Votes by rule: 1 good, -1 bad, 0 no opinion."""
    n, lines = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["n_lines"], F.lit(1))
    chars = F.greatest(m["word_chars"], F.lit(1))
    symbols, marked = m["n_symbols"] / chars, m["n_symbol_runs"] / n
    mean, upper, marks = m["word_chars"] / n, m["n_upper"] / chars, m["n_marks"] / n
    repeated, copied = m["n_repeat_words"] / n, m["n_dup_lines"] / lines
    return {
        "few_symbols": _vote(symbols > 0.1, symbols < 0.04),
        "plain_words": _vote(marked > 0.3, marked < 0.1),
        "few_marks": _vote(marks > 0.1, marks < 0.05),
        "word_length": _vote((mean < 2.5) | (mean > 12), (mean > 3) & (mean < 10)),
        "few_capitals": _vote(upper > 0.3, upper < 0.15),
        "fresh_wording": _vote(repeated > 0.45, repeated < 0.2),
        "fresh_lines": _vote(copied > 0.4, copied < 0.2),
    }


RULES = ["few_symbols", "plain_words", "few_marks", "word_length", "few_capitals",
         "fresh_wording", "fresh_lines"]


@dataclass(frozen=True)
class QualityModel:
    """``prior``: share of good documents. ``right``: per rule, how often its vote is right
    on good and on bad documents."""

    prior: float
    right: dict[str, tuple[float, float]]

    def log_odds(self, votes: dict[str, int]) -> float:
        total = math.log(self.prior / (1 - self.prior))
        for name, vote in votes.items():
            good, bad = self.right[name]
            total += {1: math.log(good / (1 - bad)), 0: 0.0, -1: math.log((1 - good) / bad)}[vote]
        return total

    def probability(self, m: Column) -> Column:
        """Probability that a document with these measures is good."""
        total = F.lit(math.log(self.prior / (1 - self.prior)))
        for name, vote in rules(m).items():
            good, bad = self.right[name]
            total += (F.when(vote == 1, math.log(good / (1 - bad)))
                      .when(vote == -1, math.log((1 - good) / bad)).otherwise(0.0))
        return 1 / (1 + F.exp(-total))


def fit(measured: DataFrame, rounds: int = 50) -> QualityModel:
    """Estimate the rules' accuracies from the votes on all documents that pass the base rule.

    Expectation-maximisation for a hidden good/bad class with independent rules. Each
    estimate starts from, and is smoothed by, a weak belief that a rule is usually right;
    it also decides for an empty table. A rule can't become worse than chance, which keeps
    the two classes from changing places.
    """
    m = F.col("m")
    votes = measured.filter(~base_failed(m)).select(
        *(v.cast("int").alias(k) for k, v in rules(m).items()))
    patterns = [(dict(zip(RULES, row[:-1], strict=True)), row[-1])
                for row in votes.groupBy(*RULES).count().collect()]
    total = sum(n for _, n in patterns)
    belief = 1 + 0.01 * total
    model = QualityModel(0.8, dict.fromkeys(RULES, (0.95, 0.6)))
    for _ in range(rounds):
        good = [1 / (1 + math.exp(-model.log_odds(v))) for v, _ in patterns]
        right = {}
        for name in RULES:
            both = []
            for side, start in ((1, 0.95), (-1, 0.6)):
                share = [n * (g if side == 1 else 1 - g) for g, (_, n) in zip(good, patterns, strict=True)]
                hit = sum(s for s, (v, _) in zip(share, patterns, strict=True) if v[name] == side)
                voted = sum(s for s, (v, _) in zip(share, patterns, strict=True) if v[name])
                both.append(min(0.999, max(0.5 if side == 1 else 0.05, (hit + belief * start) / (voted + belief))))
            # Votes for good must speak for good: P(good | good) >= P(good | bad).
            right[name] = (both[0], max(both[1], 1.001 - both[0]))
        prior = (sum(g * n for g, (_, n) in zip(good, patterns, strict=True)) + 0.8 * belief) / (total + belief)
        model = QualityModel(min(0.99, max(0.01, prior)), right)
    return model


def keep(m: Column, model: QualityModel, least: float = 0.5) -> Column:
    """Whether a document passes the base rule and is good with probability ``least`` or more."""
    return ~base_failed(m) & (model.probability(m) >= least)


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that are kept, with all their columns; repeated rows are judged alike.

    The texts are measured once to fit the model and once to filter, so nothing but vote
    counts is shuffled.
    """
    measured = measure(docs, text)
    return measured.filter(keep(F.col("m"), fit(measured))).select("row.*")
