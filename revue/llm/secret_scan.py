"""Find credentials in texts: an inverted index of trigrams names the candidates, the
rules' regular expressions confirm them.

``needs`` derives from a regular expression which trigrams every match must contain, as
alternatives of trigram sets. The index holds, for the trigrams that any rule needs, the
documents they occur in. Intersecting the postings of a set leaves the documents that a
rule is tried on. A rule without mandatory trigrams is tried on every document.

Everything runs in Spark's own functions. Positions count code points.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from re import _parser as regex_tree

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revue.llm.text import settled


@dataclass(frozen=True)
class Rule:
    """``pattern`` is tried from left to right without overlaps; a match whose ``group`` is
    shorter than ``least`` characters is passed over."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


BASE = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]+", 0, 32),
]
# Formats of credentials that services publish.
SERVICES = [
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("git_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
]
RULES = BASE + SERVICES


def needs(pattern: str, most: int = 64) -> list[frozenset[str]]:
    """Alternative sets of lower-case trigrams; each match contains all of at least one set.

    An empty list: nothing can be said. Runs of literals, small character classes, optional
    parts and alternations are followed as long as they spell at most ``most`` strings.
    """
    clauses, open_ends = _walk(regex_tree.parse(pattern), [frozenset()], {""}, most)
    clauses = _spelled(clauses, open_ends, most)
    least = [c for c in set(clauses) if not any(d < c for d in clauses)]
    return sorted(least, key=sorted) if all(least) else []


def _spelled(clauses: list[frozenset[str]], strings: set[str], most: int) -> list[frozenset[str]]:
    """The clauses, each extended by the trigrams of one of the strings."""
    sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
    joined = list({c | s for c in clauses for s in sets})
    return joined if len(joined) <= most else clauses


def _walk(tree, clauses, strings, most):
    """Read a sequence: the clauses so far, and what the text just read can have been."""
    for kind, what in tree:
        kind, spelled = str(kind), None
        if kind == "LITERAL":
            spelled = {chr(what).lower()}
        elif kind == "IN" and all(str(k) == "LITERAL" for k, _ in what):
            spelled = {chr(x).lower() for _, x in what}
        elif kind == "AT":
            continue
        elif kind == "SUBPATTERN":
            clauses, strings = _walk(what[3], clauses, strings, most)
            continue
        elif kind == "BRANCH":
            ends = [_walk(option, [frozenset()], {""}, most) for option in what[1]]
            if all(c == [frozenset()] for c, _ in ends):
                spelled = set().union(*(s for _, s in ends))
        elif kind == "MAX_REPEAT" and what[:2] == (0, 1):
            option, ends = _walk(what[2], [frozenset()], {""}, most)
            if option == [frozenset()]:
                spelled = ends | {""}
        joined = {a + b for a, b in itertools.product(strings, spelled)} if spelled else set()
        if spelled and len(joined) <= most:
            strings = joined
        else:  # what follows isn't known to touch what was read
            clauses, strings = _spelled(clauses, strings, most), {""}
    return clauses, strings


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc_id) of those of the trigrams that a text contains in any case."""
    low = settled(docs.select("doc_id", F.lower("text").alias("low")))
    there = F.array_compact(F.array(*(F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams)))
    return low.select("doc_id", F.explode(there).alias("trigram"))


def candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per document that some rule with mandatory trigrams may match: ``rules``, their names."""
    clauses = [(rule.name, k, clause) for rule in rules for k, clause in enumerate(needs(rule.pattern))]
    trigrams = sorted(set().union(*(clause for *_, clause in clauses)))
    of = {t: [F.struct(F.lit(name).alias("rule"), F.lit(k).alias("k"), F.lit(len(clause)).alias("size"))
              for name, k, clause in clauses if t in clause] for t in trigrams}
    wanted = F.create_map(*(x for t in trigrams for x in (F.lit(t), F.array(*of[t]))))
    postings = trigram_index(docs, trigrams).select("doc_id", F.inline(F.element_at(wanted, F.col("trigram"))))
    both = postings.groupBy("doc_id", "rule", "k", "size").agg(F.count("*").alias("n"))
    return both.filter("n >= size").groupBy("doc_id").agg(F.collect_set("rule").alias("rules"))


def _matches(rule: Rule, rank: int) -> Column:
    """Spans (start, rank, end, kind) of the rule's matches in ``body``."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all("body", pattern, F.lit(0))
    value = F.regexp_extract_all("body", pattern, F.lit(rule.group)) if rule.group else found
    between = F.split("body", rule.pattern, -1)
    parts = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("hit"), value.alias("value"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.char_length(part["hit"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.name).alias("kind"))
        return F.struct(end.alias("at"), F.when(
            F.char_length(part["value"]) >= rule.least, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(F.regexp_like("body", F.lit(_screen(rule))), spans).otherwise(none)


def _screen(rule: Rule) -> str:
    """A pattern that finds nothing in a text without a match of the least length."""
    simple = rule.group == 0 and rule.pattern.endswith("]+") and rule.least > 1
    head = rule.pattern[:-1]
    fixed = len(head[:head.rindex("[")]) if simple else 0
    return f"{head}{{{rule.least - fixed},}}" if simple else rule.pattern


def scan(docs: DataFrame, rules: list[Rule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``row`` (the document as a struct), ``body`` (its text, "" for null) and ``spans``.

    Spans (start, rank, end, kind) are sorted by start, then by the rules' order; end is
    exclusive. Rows that share an id, or have none, are each judged by their own text.
    """
    maybe = candidates(docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text")), rules)
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("body"))
    rows = rows.join(maybe, F.col(f"row.{key}").eqNullSafe(F.col("doc_id")), "left")
    tried = [F.when(F.array_contains("rules", rule.name), _matches(rule, k)) if needs(rule.pattern) else _matches(rule, k)
             for k, rule in enumerate(rules)]
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return rows.select("row", "body", F.array_sort(F.concat(*(F.coalesce(x, none) for x in tried))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, rules: list[Rule] = RULES, key: str = "doc_id", text: str = "text",
           mark: str = "[SECRET]") -> DataFrame:
    """The documents with every found span replaced by ``mark``; overlapping spans share one.

    Texts without a secret, null included, stay as they are.
    """
    found = settled(scan(docs, rules, key, text))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring("body", state["at"] + 1, s["start"] - state["at"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(
            (s["start"] >= state["at"]), F.concat(state["text"], gap, F.lit(mark))).otherwise(state["text"]).alias("text"))

    cut = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step, lambda s: F.concat(
        s["text"], F.substring("body", s["at"] + 1, F.char_length("body"))))
    clean = F.when(F.size("spans") > 0, cut).otherwise(F.col(f"row.{text}"))
    return found.select(*((clean.alias(c) if c == text else F.col("row").getField(c).alias(c)) for c in docs.columns))
