"""Lines that aren't one plain JSON object, made up for these tests."""

import json

import pytest

from revue.functions.columns import event_time_millis, event_time_seconds
from tests.conftest import data_dir

BAD = ['{"user_id":"u1"} trailing', '{"user_id":"u1"}{"user_id":"u2"}', '{"user_id":"u1"},{"user_id":"u2"}',
       "{'user_id':'u1'}", '{"user_id":"u1"}] x', '{"user_id":"u1"}} x', '{"user_id":"u1"}]}', '["user_id"]', '{"user_id":"u1', "", None]
FIELDS = [('{"user_id":"u1","rating":4.5}', "u1", 4.5), ('{"user_id":7,"rating":4}', None, 4.0),
          ('{"user_id":{"a":1},"rating":"NaN"}', None, None), ('{"user_id":"u1","rating":"5"}', "u1", None),
          ('{"user_id":null}', None, None)]


def test_times_out_of_range_are_null(spark):
    rows = spark.createDataFrame([(1704067200123000000,), (1704067200123,), (-(2 ** 63),), (None,)], "timestamp long")
    got = rows.select(event_time_millis().cast("string"), event_time_seconds().cast("string")).collect()
    assert [tuple(r) for r in got] == [
        (None, None), ("2024-01-01 00:00:00.123", "2024-01-01 00:00:00"), (None, None), (None, None)]


TYPED = [('{"rating":5,"timestamp":7,"text":null,"other":[1]}', None), ("  {} ", None), ('{"rating":9}', None),
         ('{"rating":1e2,"helpful_vote":1e2}', ["helpful_vote"]), ('{"timestamp":7.0,"asin":1}', ["asin", "timestamp"]),
         ('{"helpful_vote":9223372036854775807}', None), ('{"helpful_vote":9223372036854775808}', ["helpful_vote"]),
         ('{"verified_purchase":"true","title":["x"],"rating":"5"}', ["rating", "title", "verified_purchase"])]


def test_quarantine_holds_the_bad_lines_of_the_landing_zone(spark):
    from revue import jobs
    want = set()
    for r in spark.read.parquet(f"{data_dir('sf0.1')}/landing_lines.parquet").collect():
        try:
            event = json.loads(r["line"])
        except ValueError:
            want.add((r["file_name"], r["line_number"], "malformed"))
        else:
            if isinstance(event.get("rating"), str) or isinstance(event.get("timestamp"), str):
                want.add((r["file_name"], r["line_number"], "wrong_type"))
    for _ in range(2):
        jobs.quarantine_bad_lines(spark, data_dir("sf0.1"))
        rows = spark.table("bronze.quarantined_lines").collect()
        assert len(rows) == len(want) > 20 and {(r["file_name"], r["line_number"], r["reason"]) for r in rows} == want
