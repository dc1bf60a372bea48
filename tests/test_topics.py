"""Strict decoding of topic records and JSON encoding, on hand-built records.

The payloads are made up for the test; several are deliberately broken.
"""

from __future__ import annotations

from stridewise.sources import topics

import datetime as dt

from pyspark.sql import functions as F

from stridewise.schemas import STEP_LOG, TOPIC_RECORDS
from stridewise.sources import topics

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)

CASES = [
    ("steps", '{"entityId":"a","dateOfRecording":"2026-01-05T10:00:00","stepsCount":12}', None),
    ("steps", '{ "entityId" : "a" , "dateOfRecording" : "2026-01-05T10:00:00.5" , "stepsCount" : -3 }', None),
    ("steps", '{"entityId":"a","dateOfRecording":"2026-01-05T10:00:00.123456789","stepsCount":1}', None),
    ("steps", '{"entityId":"a","stepsCount":1}', None),
    ("steps", '{"entityId":null,"dateOfRecording":null,"stepsCount":null}', None),
    ("steps", None, "null_payload"),
    ("steps", "null", "null_payload"),
    ("steps", "", "malformed"),
    ("steps", '{"entityId":"a","dateOf', "malformed"),
    ("steps", "[1,2]", "malformed"),
    ("steps", '"text"', "malformed"),
    ("steps", '{"entityId":"a","stepsCount":1,"device":"x"}', "unknown_field"),
    ("steps", '{"entityId":"a","stepsCount":"12"}', "bad_type"),
    ("steps", '{"entityId":"a","stepsCount":1.5}', "bad_type"),
    ("steps", '{"entityId":"a","stepsCount":2147483648}', "bad_type"),
    ("steps", '{"entityId":"a","dateOfRecording":[2026,1,5,10,0,0]}', "bad_type"),
    ("steps", '{"entityId":"a","dateOfRecording":"2026-02-30T10:00:00"}', "bad_type"),
    ("steps", '{"entityId":7,"stepsCount":1}', "bad_type"),
    ("entities", '{"entityId":"a","entityType":"person","gender":"F","dateOfBirth":"1990-01-02"}', None),
    ("entities", '{"entityId":"a","dateOfBirth":"02/01/1990"}', "bad_type"),
    ("policies", '{"policyId":"p","people":["a",null,"b"],"effectiveTo":null}', None),
    ("policies", '{"policyId":"p","people":["a",1]}', "bad_type"),
    ("policies", '{"policyId":"p","people":"a"}', "bad_type"),
    ("steps-points", '{"stepsFrom":0,"stepsTo":2147483647,"points":-1}', None),
    ("steps-points", '{"stepsFrom":0,"stepsTo":10,"points":1,"stepsCount":1}', "unknown_field"),
]


def _records(spark, cases):
    rows = [(t, 0, i, T0, f"k{i}", v) for i, (t, v, _) in enumerate(cases)]
    rows.append(rows[0])  # an exported copy of the first record
    return spark.createDataFrame(rows, TOPIC_RECORDS)


def test_errors_name_the_first_problem(spark):
    decoded = topics.decode_json_records(_records(spark, CASES)).orderBy("offset").collect()
    assert len(decoded) == len(CASES)
    assert [r["error"] for r in decoded] == [e for _, _, e in CASES]


def test_valid_records_fill_their_topic_columns(spark):
    by_offset = {r["offset"]: r for r in topics.decode_json_records(_records(spark, CASES)).collect()}
    assert by_offset[0]["stepsCount"] == 12 and by_offset[0]["entityType"] is None
    assert by_offset[1]["dateOfRecording"] == dt.datetime(2026, 1, 5, 10, 0, 0, 500000)
    assert by_offset[2]["dateOfRecording"] == dt.datetime(2026, 1, 5, 10, 0, 0, 123456)
    assert by_offset[3]["dateOfRecording"] is None and by_offset[3]["entityId"] == "a"
    assert by_offset[18]["dateOfBirth"] == dt.date(1990, 1, 2)
    assert by_offset[20]["people"] == ["a", None, "b"] and by_offset[20]["effectiveTo"] is None
    assert by_offset[23]["stepsTo"] == 2147483647 and by_offset[23]["points"] == -1
    assert by_offset[13]["stepsCount"] is None and by_offset[13]["entityId"] is None


def test_rejected_records_keep_the_raw_value(spark):
    rejected = topics.rejected_records(topics.decode_json_records(_records(spark, CASES))).collect()
    assert len(rejected) == sum(1 for _, _, e in CASES if e)
    assert {r["value"] for r in rejected if r["error"] == "malformed"} >= {"", "[1,2]"}


def test_arrival_order_across_topics(spark):
    rows = [
        ("steps", 0, 5, T0, "a", "{}"),
        ("policies", 0, 1, T0, "p", "{}"),
        ("entities", 0, 9, T0, "a", "{}"),
        ("steps-points", 0, 3, T0, "r", "{}"),
        ("steps", 0, 4, T0, "a", "{}"),
        ("entities", 0, 0, T0 + dt.timedelta(seconds=1), "a", "{}"),
    ]
    decoded = topics.decode_json_records(spark.createDataFrame(rows, TOPIC_RECORDS))
    order = [(r["topic"], r["offset"]) for r in topics.with_arrival_seq(decoded).orderBy("seq").collect()]
    assert order == [
        ("steps-points", 3),
        ("entities", 9),
        ("policies", 1),
        ("steps", 4),
        ("steps", 5),
        ("entities", 0),
    ]


def test_strict_run_refuses_undecodable_topics(spark, sf_small):
    import pytest

    from stridewise.plans import jobs

    assert jobs.reject_bad_topic_records(spark, sf_small).count() > 0
    with pytest.raises(ValueError):
        jobs.activity_points_from_topics(spark, sf_small, strict=True)


def test_text_after_null_and_line_break_after_a_date(spark):
    # Made-up payloads that a lenient parser would let pass.
    payloads = ["null x", " null ", '{"entityId":"a","dateOfBirth":"2026-01-05\\n"}', '{"entityId":"a","dateOfBirth":"2026-01-05"}']
    rows = [("entities", 0, i, None, "k", value) for i, value in enumerate(payloads)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, key string, value string")
    got = [r.error for r in topics.decode_json_records(records).orderBy("offset").collect()]
    assert got == ["malformed", "null_payload", "bad_type", None]
