"""Live activity of the review topic: events, unreadable messages and ratings per hour.

Producers retry, so an event can arrive in several messages, in any order; the earliest one
counts. The stream remembers for each event id which message counts so far. When an earlier one
turns up, it takes the old one back and counts the new one. Each micro-batch adds its changes,
summed up by hour and category, to a small table under the batch's own name, so a restart counts
nothing twice, and the sum of all changes is the current result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from revue.functions import rounded_ratio
from revue.operators.cleaning import rating_in_range
from revue.schemas import EVENT_SCHEMA
from revue.sources.landing import with_json
from revue.streaming.ingest import StreamTarget, open_table, run_append

ACTIVITY_TABLE = "bronze.topic_activity"

_READ = T.StructType([f for f in EVENT_SCHEMA if f.name in ("event_id", "category", "rating")])
_MESSAGE = "sent long, topic string, partition int, offset long, category string, rating double"
_FIELDS = [field.split()[0] for field in _MESSAGE.split(", ")]
_CHANGE = "sent long, category string, rating double, events int, unreadable int"
_SUMMARY = "hour timestamp, category string, events long, unreadable long, ratings long, rating_sum decimal(28,9)"
_UNREADABLE_GROUPS = 256


def counted_changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The changes that an event's new messages make; unreadable messages just count, one by one."""
    if key[0] is None:
        for batch in batches:
            yield batch[["sent", "category", "rating"]].assign(events=0, unreadable=1)
        return
    before = state.get if state.exists else None
    messages = [m for batch in batches for m in batch[_FIELDS].itertuples(index=False, name=None)]
    first = min(messages if before is None else [*messages, before], key=lambda m: m[:4])
    if before is None or first[:4] != before[:4]:
        state.update(first)
        changes = [(first, 1)] if before is None else [(first, 1), (before, -1)]
        yield pd.DataFrame([(m[0], m[4], m[5], n, 0) for m, n in changes],
                           columns=["sent", "category", "rating", "events", "unreadable"])


def by_hour(changes: DataFrame) -> DataFrame:
    """Changes summed up by hour and category."""
    rated = F.when(rating_in_range("rating"), F.col("events")).otherwise(0)
    amount = F.when(rating_in_range("rating"), F.col("rating")).otherwise(0).cast("decimal(18,9)")
    return changes.groupBy(F.date_trunc("hour", F.timestamp_micros("sent")).alias("hour"), "category").agg(
        F.sum("events").alias("events"), F.sum("unreadable").alias("unreadable"), F.sum(rated).alias("ratings"),
        F.sum(F.when(F.col("events") < 0, -amount).otherwise(F.when(F.col("events") > 0, amount).otherwise(0))).alias("rating_sum"))


def watch_topic(spark: SparkSession, messages: DataFrame, target: StreamTarget, source: str,
                interval: str | None = None):
    """Count the messages of a streaming DataFrame into ``target``; returns the streaming query.

    What has arrived is read and the query ends, or it goes on every ``interval``.
    """
    read = with_json(messages, F.col("value").cast("string"), _READ, "event").select(
        F.unix_micros("timestamp").alias("sent"), "topic", "partition", "offset", "event.category", "event.rating", "event.event_id")
    # Unreadable messages have no id in common; they are dealt out so that no group gets them all.
    spread = F.when(F.col("event_id").isNull(), F.pmod(F.xxhash64("partition", "offset"), F.lit(_UNREADABLE_GROUPS)))
    changes = read.withColumn("spread", spread).groupBy("event_id", "spread").applyInPandasWithState(
        counted_changes, _CHANGE, _MESSAGE, "update", GroupStateTimeout.NoTimeout)
    version = open_table(spark, target, T._parse_datatype_string(_SUMMARY))
    return run_append(changes, source, version, interval, summary=by_hour)


def hourly_activity(changes: DataFrame) -> DataFrame:
    """(hour, category, events, unreadable, avg_rating) from the table that :func:`watch_topic` fills."""
    sums = changes.groupBy("hour", "category").agg(*(F.sum(c).alias(c) for c in ("events", "unreadable", "ratings", "rating_sum")))
    return sums.where((F.col("events") > 0) | (F.col("unreadable") > 0)).select(
        "hour", "category", "events", "unreadable", rounded_ratio("rating_sum", "ratings").alias("avg_rating"))
