"""Column functions and Silver rules on small rows built here, odd ones included."""

import datetime as dt
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from revue.functions import (category_from_filename, date_key, day_of_week, event_time_millis,
                             event_time_seconds, is_weekend, iso_instant, resolve_product_id,
                             rounded_ratio, sentiment, surrogate_key, trim_spaces, try_int)
from revue.operators.cleaning import rating_in_range


def test_sentiment_follows_the_rating_rule(spark):
    df = spark.createDataFrame([(r,) for r in (1.0, 3.0, 3.5, 4.0, 5.0, 2.5)], "rating double")
    got = [r[0] for r in df.select(sentiment("rating")).collect()]
    assert got == ["negative", "neutral", "negative", "positive", "positive", "negative"]


def test_rating_range_rejects_nan_null_and_outliers(spark):
    df = spark.createDataFrame([(0.99,), (1.0,), (5.0,), (5.01,), (float("nan"),), (None,), (4.5,)],
                               "rating double")
    got = [r[0] for r in df.select(rating_in_range("rating")).collect()]
    assert got == [False, True, True, False, False, False, True]


def test_product_falls_back_to_asin(spark):
    df = spark.createDataFrame([(None, "A1"), ("P1", "A2"), (None, None)], "product_id string, asin string")
    assert [r[0] for r in df.select(resolve_product_id()).collect()] == ["A1", "P1", None]


def test_category_from_file_name_is_case_sensitive(spark):
    rows = [(None, "Electronics.jsonl"), (None, "electronics.jsonl"),
            (None, "Home_and_Kitchen_dump_1.jsonl"), ("Kept", "Electronics.jsonl"),
            (None, "reviews_20240101_000000_1.jsonl"), (None, "Electronics_Home_and_Kitchen.jsonl")]
    df = spark.createDataFrame(rows, "category string, file_name string")
    got = [r[0] for r in df.select(category_from_filename("category", "file_name")).collect()]
    assert got == ["Electronics", None, "Home_and_Kitchen", "Kept", None, "Electronics"]


def test_time_precisions_date_key_and_weekday(spark):
    df = spark.createDataFrame([(1672567200999,), (-1500,), (None,)], "ms long")
    row = df.select(event_time_millis("ms").alias("a"), event_time_seconds("ms").alias("b")).collect()
    assert row[0]["a"] == dt.datetime(2023, 1, 1, 10, 0, 0, 999000)
    assert row[0]["b"] == dt.datetime(2023, 1, 1, 10, 0, 0)
    assert row[1]["b"] == dt.datetime(1969, 12, 31, 23, 59, 59)
    assert row[2]["a"] is None and row[2]["b"] is None
    parts = df.limit(1).select(event_time_seconds("ms").alias("t")).select(
        date_key("t"), day_of_week("t"), is_weekend("t")).first()
    assert tuple(parts) == (20230101, 1, True)


def test_trim_keeps_tabs(spark):
    df = spark.createDataFrame([(" Electronics ",), ("Home_and_Kitchen\t",), (None,)], "c string")
    assert [r[0] for r in df.select(trim_spaces("c")).collect()] == [
        "Electronics", "Home_and_Kitchen\t", None]


def test_narrowing_cast_gives_null_beyond_int(spark):
    df = spark.createDataFrame([(3000000000,), (7,), (-2147483648,)], "v long")
    assert [r[0] for r in df.select(try_int("v")).collect()] == [None, 7, -2147483648]


def test_surrogate_key_formats_seconds_and_float_rating(spark):
    import hashlib
    df = spark.createDataFrame([("U1", "P1", dt.datetime(2023, 1, 1, 10, 0, 0), 4.0)],
                               "u string, p string, t timestamp, r double")
    got = df.select(surrogate_key("u", "p", "t", "r")).first()[0]
    assert got == hashlib.sha256(b"U1|P1|2023-01-01 10:00:00|4.0").hexdigest()


def test_average_of_803_over_200_rounds_up(spark):
    df = spark.createDataFrame([(Fraction(803).numerator, 200)], "n long, d long")
    assert df.select(rounded_ratio("n", "d")).first()[0] == 4.02


def _half_up(n: Fraction) -> float:
    scaled = abs(n) * 100
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    return (whole if n >= 0 else -whole) / 100


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**12), st.integers(1, 10**9)), min_size=1, max_size=30))
def test_rounded_ratio_is_exact_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d")).collect()]
    assert got == [_half_up(Fraction(n, d)) for n, d in pairs]


def test_rounded_ratio_null_on_zero_denominator(spark):
    df = spark.createDataFrame([(5, 0), (None, 3), (3, None)], "n long, d long")
    assert [r[0] for r in df.select(rounded_ratio("n", "d")).collect()] == [None, None, None]


def test_iso_instant_requires_an_offset(spark):
    rows = [("2024-02-26T06:50:04.389000+00:00",), ("2024-02-26T06:50:04-05:00",),
            ("2024-02-26T06:50:04Z",), ("2024-02-26 06:50:04",), ("garbage",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(iso_instant("t")).collect()]
    assert got[0] == dt.datetime(2024, 2, 26, 6, 50, 4, 389000)
    assert got[1] == dt.datetime(2024, 2, 26, 11, 50, 4)
    assert got[2] == dt.datetime(2024, 2, 26, 6, 50, 4)
    assert got[3:] == [None, None, None]


def test_averages_round_from_the_exact_rating(spark):
    from revue.plans.silver import product_stats
    rows = spark.createDataFrame([("a", 4.00496), ("b", 4.0), ("b", 4.5), ("b", 4.5)], "product_id string, rating double")
    assert {r["product_id"]: r["avg_product_rating"] for r in product_stats(rows).collect()} == {"a": 4.0, "b": 4.33}
