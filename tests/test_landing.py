"""Topics landed at different paces give the same logs. All records are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from stridewise.schemas import TOPIC_RECORDS
from stridewise.sources.topics import TOPIC_ORDER
from stridewise.streaming.landing import land_topics
from tests.helpers import assert_same_rows

PARTITIONS = {"steps": [0, 1], "entities": [0], "policies": [0], "steps-points": [0]}
STEP = '{"entityId":"walker","dateOfRecording":"2024-05-01T08:00:00","stepsCount":5}'
ENTITY = '{"entityId":"walker","entityType":"person"}'
POLICY = '{"policyId":"home","people":["walker"]}'
BAND = '{"stepsFrom":0,"stepsTo":9,"points":1}'

# topic, partition, offset, minute, value. Times go back within a partition, and topics share some of them.
RECORDS = [
    ("steps", 0, 3, 1, STEP), ("steps", 0, 4, 9, STEP), ("steps", 0, 7, 2, STEP), ("steps", 0, 8, 9, "{"),
    ("steps", 1, 0, 5, STEP), ("steps", 1, 1, 6, None), ("steps", 1, 2, 20, STEP),
    ("entities", 0, 0, 1, ENTITY), ("entities", 0, 1, 9, ENTITY), ("entities", 0, 2, 9, '{"age":1}'),
    ("policies", 0, 5, 2, POLICY), ("policies", 0, 6, 9, POLICY), ("policies", 0, 9, 8, POLICY),
    ("steps-points", 0, 0, 0, BAND), ("steps-points", 0, 1, 9, BAND),
]


def table(spark, records):
    start = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(t, p, o, start + dt.timedelta(minutes=m), f"{t}-{o}", v) for t, p, o, m, v in records], TOPIC_RECORDS)


def in_order(records):
    """(seq, topic, partition, offset), one record after the other."""
    latest, placed = {}, []
    for topic, part, offset, minute, _ in sorted(records, key=lambda r: (r[0], r[1], r[2])):
        latest[topic, part] = max(minute, latest.get((topic, part), minute))
        placed.append((latest[topic, part], TOPIC_ORDER.index(topic), part, offset, topic))
    return [(seq, topic, part, offset) for seq, (_, _, part, offset, topic) in enumerate(sorted(placed), 1)]


@pytest.mark.parametrize("runs", [1, 2])
def test_streams_land_every_record_in_its_log(spark, tmp_path, runs):
    for run in range(runs):
        streams = {}
        for topic in PARTITIONS:
            rows = [r for i, r in enumerate(r for r in RECORDS if r[0] == topic) if runs == 1 or (i < 2) == (run == 0)]
            table(spark, rows).coalesce(1).write.mode("append").parquet(f"{tmp_path}/source/{topic}")
            streams[topic] = spark.readStream.schema(TOPIC_RECORDS).parquet(f"{tmp_path}/source/{topic}")
        ended = list(PARTITIONS) if run == runs - 1 else []
        logs = land_topics(spark, streams, PARTITIONS, f"{tmp_path}/checkpoint", f"{tmp_path}/tables", ended)
    arrivals = logs.output("arrivals").collect()
    assert_same_rows([(r.seq, r.topic, r.partition, r.offset) for r in arrivals], in_order(RECORDS))
    seqs = {(r.topic, r.partition, r.offset): r.seq for r in arrivals}
    bad = {("steps", 0, 8): "malformed", ("steps", 1, 1): "null_payload", ("entities", 0, 2): "unknown_field"}
    assert {(r.topic, r.partition, r.offset): r.error for r in logs.output("quarantine").collect()} == bad
    for topic, name in {"steps": "step_log", "entities": "entity_log", "policies": "policy_log", "steps-points": "point_bands"}.items():
        assert sorted(r.seq for r in logs.output(name).collect()) == sorted(s for k, s in seqs.items() if k[0] == topic and k not in bad)
