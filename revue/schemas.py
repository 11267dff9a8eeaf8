"""Fixed schemas of the landing files, messages and layer tables.

Schemas are always supplied, never inferred: inference would read every landed
file before the first row is processed.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _F, _L, _I, _B = (T.StringType(), T.DoubleType(), T.FloatType(), T.LongType(),
                          T.IntegerType(), T.BooleanType())


def _struct(fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# The eleven fields of a review event as the producer sends it.
EVENT_FIELDS = [
    ("event_id", _S), ("user_id", _S), ("product_id", _S), ("event_type", _S),
    ("rating", _D), ("category", _S), ("timestamp", _L), ("verified_purchase", _B),
    ("helpful_vote", _L), ("data_source", _S), ("ingestion_ts", _S),
]
EVENT_SCHEMA = _struct(EVENT_FIELDS)

# Message coordinates the consumer adds to every landed event.
MESSAGE_FIELDS = [("_kafka_partition", _L), ("_kafka_offset", _L), ("_kafka_topic", _S)]

# The 18 fields of a landed line as the Bronze load reads it: streamed events,
# bulk-dump fields (asin, parent_asin, text, title) and the message coordinates.
LANDING_FIELDS = [
    ("event_id", _S), ("user_id", _S), ("asin", _S), ("parent_asin", _S),
    ("product_id", _S), ("event_type", _S), ("rating", _D), ("category", _S),
    ("timestamp", _L), ("verified_purchase", _B), ("helpful_vote", _L),
    ("data_source", _S), ("ingestion_ts", _S),
    ("_kafka_partition", _L), ("_kafka_offset", _L), ("_kafka_topic", _S),
    ("text", _S), ("title", _S),
]
LANDING_SCHEMA = _struct(LANDING_FIELDS)

# Audit and derived columns Bronze adds after the 18 landing fields.
BRONZE_EXTRA = [("_bronze_load_ts", T.TimestampType()), ("_source", _S),
                ("event_datetime", T.TimestampType())]
BRONZE_COLUMNS = [n for n, _ in LANDING_FIELDS] + [n for n, _ in BRONZE_EXTRA]

# The declarative Bronze load reads 14 fields with narrower numeric types.
DECLARATIVE_FIELDS = [
    ("event_id", _S), ("user_id", _S), ("product_id", _S), ("event_type", _S),
    ("rating", _F), ("category", _S), ("timestamp", _L), ("verified_purchase", _B),
    ("helpful_vote", _I), ("data_source", _S), ("ingestion_ts", _S),
    ("_kafka_partition", _I), ("_kafka_offset", _L), ("_kafka_topic", _S),
]
DECLARATIVE_SCHEMA = _struct(DECLARATIVE_FIELDS)

# Bronze rows decoded straight from the topic (no bulk fields).
TOPIC_BRONZE_COLUMNS = ([n for n, _ in EVENT_FIELDS] + [n for n, _ in MESSAGE_FIELDS]
                        + ["event_datetime", "_source", "_bronze_load_ts"])

# A message of the review topic, in the column layout of Spark's Kafka source.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", _S, True),
    T.StructField("partition", _I, True),
    T.StructField("offset", _L, True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", _I, True),
])

SILVER_CLEAN_COLUMNS = [
    "user_id", "product_id", "event_type", "rating", "sentiment", "category",
    "verified_purchase", "helpful_vote", "event_datetime", "data_source", "ingestion_ts",
]

SILVER_ENRICHED_COLUMNS = [
    "event_id", "user_id", "product_id", "event_type", "rating", "sentiment", "category",
    "verified_purchase", "helpful_vote", "event_datetime", "review_year", "review_month",
    "review_day", "day_of_week", "data_source", "ingestion_ts", "avg_product_rating",
    "total_reviews_product",
]

FACT_COLUMNS = [
    "event_id", "user_id", "product_id", "date_key", "category", "rating", "helpful_vote",
    "verified_purchase_flag", "sentiment", "event_type", "year", "month", "day",
    "day_of_week", "event_datetime", "data_source", "ingestion_ts",
]
