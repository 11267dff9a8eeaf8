"""Declarative data checks and row expectations.

A check names a table, a column and a rule; running a suite evaluates every
check as a distributed aggregate and returns one row per check:
``(table_name, column_name, check_name, failures, status)``.

Failure counts follow the usual conventions of SQL data tests:

* ``not_null``: rows where the column is null;
* ``unique``: non-null values seen more than once;
* ``accepted_values``: distinct non-null values outside the list;
* ``relationships``: non-null child rows with no equal parent value.

All ``not_null`` checks of a table share one scan, and all of its
``accepted_values`` checks share another that only emits the offending values.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

@dataclass(frozen=True)
class Check:
    table: str
    column: str
    kind: str  # not_null | unique | accepted_values | relationships
    values: tuple[Any, ...] = field(default=())
    parent: str | None = None  # parent table name for relationships
    parent_column: str | None = None
    severity: str = "error"  # error -> fail, warn -> warn


def not_null_failures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, failures)`` for every column, from a single aggregate."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "failures")


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """``(column_name, failures)``: how many non-null values occur more than once."""
    dup = (df.select(column).where(F.col(column).isNotNull())
             .groupBy(column).count().where(F.col("count") > 1))
    return dup.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(column).alias("column_name"), "failures")


def accepted_values_failures(df: DataFrame, spec: Mapping[str, Sequence[Any]]) -> DataFrame:
    """``(column_name, failures)``: distinct non-null values outside each list.

    Every row contributes only its offending values, so the shuffle carries
    nothing but outliers; one final aggregate gives every column its count,
    zero included.
    """
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.when(~F.col(c).isin(list(values)), F.col(c).cast("string")).alias("value"))
        for c, values in spec.items()
    ])
    bad = (df.select(F.explode(F.filter(pairs, lambda p: p["value"].isNotNull())).alias("p"))
             .select("p.column_name", "p.value").distinct())
    counts = bad.agg(*[F.count_if(F.col("column_name") == c).alias(c) for c in spec])
    return counts.unpivot([], list(spec), "column_name", "failures")


def relationships_failures(child: DataFrame, column: str, parent: DataFrame,
                           parent_column: str) -> DataFrame:
    """``(column_name, failures)``: non-null child rows whose value the parent lacks.

    Parent keys are deduplicated first (map-side), so a value repeated across
    many parent rows cannot become a hot partition of the anti join.
    """
    keys = (parent.select(F.col(parent_column).alias("_parent_key"))
                  .where(F.col("_parent_key").isNotNull()).distinct())
    orphans = (child.select(column).where(F.col(column).isNotNull())
                    .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))
    return orphans.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(column).alias("column_name"), "failures")


def _labelled(part: DataFrame, table: str, kind: str, checks: Sequence[Check]) -> DataFrame:
    """Add table and check names and the status (``warn`` for warn-level checks)."""
    warned = [c.column for c in checks if c.severity == "warn"]
    status = (F.when(F.col("failures") == 0, F.lit("pass"))
               .when(F.col("column_name").isin(warned), F.lit("warn"))
               .otherwise(F.lit("fail")))
    return part.select(F.lit(table).alias("table_name"), "column_name",
                       F.lit(kind).alias("check_name"),
                       F.col("failures").cast("long").alias("failures"), status.alias("status"))


def run_checks(tables: Mapping[str, DataFrame], checks: Iterable[Check]) -> DataFrame:
    """Evaluate ``checks`` against ``tables`` (name -> DataFrame)."""
    checks = list(checks)
    parts: list[DataFrame] = []
    for table in dict.fromkeys(c.table for c in checks):
        df = tables[table]
        mine = [c for c in checks if c.table == table]
        nn = [c for c in mine if c.kind == "not_null"]
        if nn:
            parts.append(_labelled(not_null_failures(df, [c.column for c in nn]), table,
                                   "not_null", nn))
        av = [c for c in mine if c.kind == "accepted_values"]
        if av:
            parts.append(_labelled(accepted_values_failures(df, {c.column: c.values for c in av}),
                                   table, "accepted_values", av))
        for c in mine:
            if c.kind == "unique":
                part = unique_failures(df, c.column)
            elif c.kind == "relationships":
                part = relationships_failures(df, c.column, tables[c.parent], c.parent_column)
            else:
                continue
            parts.append(_labelled(part, table, c.kind, [c]))
    results = parts[0]
    for p in parts[1:]:
        results = results.unionByName(p)
    return results


def expectation_counts(df: DataFrame, expectations: Mapping[str, Column]) -> DataFrame:
    """``(expectation, passed, failed)`` over all rows; a null predicate counts as failed."""
    aggs = []
    for name, predicate in expectations.items():
        ok = F.coalesce(predicate, F.lit(False))
        aggs += [F.count_if(ok).alias(f"{name}__passed"), F.count_if(~ok).alias(f"{name}__failed")]
    row = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("expectation"), F.col(f"{n}__passed").alias("passed"),
                 F.col(f"{n}__failed").alias("failed"))
        for n in expectations
    ]))
    return row.select(stacked.alias("e")).select("e.*")
