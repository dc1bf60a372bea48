"""Erasing persons from logs and payloads. All persons and texts are made up for the test."""

from __future__ import annotations

import itertools
import json
import re

import pytest
from pyspark.sql import functions as F

from stridewise import schemas
from stridewise.operators.erasure import Persons
from stridewise.sources import logs

IDS = ["ann-1", "Ann-10", "-dash", "dot.", "..x..", "Zoë", "two  words", "a-a", "", "--", None]


def names(text: str, person: str) -> bool:
    """A plain search, place by place."""
    text, person = text.lower(), person.lower()
    places = (m.start() for m in re.finditer(f"(?={re.escape(person)})", text))
    return any(not text[max(0, p - 1) : p].isalnum() and not text[p + len(person) : p + len(person) + 1].isalnum() for p in places)


def test_persons_are_found_as_a_plain_search_finds_them(spark):
    pieces = ["ann-1", "ANN-10", "-dash", "dot.", "..x..", "ZOË", "two  words", "a-a", "x", "-", ".", " ", "7", "\n"]
    texts = ["", "a-a-a-a", "long " * 20_000 + "ann-1", *("".join(p) for n in (1, 2, 3) for p in itertools.product(pieces, repeat=n))]
    table = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "n int, text string").select(F.struct("n").alias("at"), "text")
    found = {r.at.n for r in Persons(spark.createDataFrame([(i,) for i in IDS], "id string")).named_in(table).collect()}
    wanted = [i for i in IDS if i and any(c.isalnum() for c in i)]
    assert found == {n for n, t in enumerate(texts) if any(names(t, i) for i in wanted)}


@pytest.fixture
def folder(spark, tmp_path):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(logs.table_path(str(tmp_path), name))

    write("step_log", [(1, "ann-1", 0, "x", None, 5), (1, "ann-1", 0, "x", None, 5), (2, "ann-10", 0, None, None, None)], schemas.STEP_LOG)
    write("step_feed", [], schemas.STEP_LOG)
    write("entity_log", [(3, None, "ANN-1", "person", None, None), (4, "bob", "bob", "person", "ann", None)], schemas.ENTITY_LOG)
    policies = [
        (5, "p", "p", None, None, "ann-1", ["bob", None, "Ann-1", "bob"]),
        (6, "for ann-1", "p", None, None, "bob", ["ann-1"]),
        (7, "q", "q", None, None, None, None),
    ]
    write("policy_log", policies, schemas.POLICY_LOG)
    write("topic_records", [], schemas.TOPIC_RECORDS)
    payloads = {0: '{"policyId":"p","people":["ann-1","bob"]}', 1: '{"policyId":"p","people":["ann-1"', 2: r'{"principal":"ann-1"}', 3: '{ "policyId": "q" }'}
    rows = spark.createDataFrame(list(payloads.items()), "offset long, value string").selectExpr(
        "'policies' AS topic", "0 AS partition", "offset", "timestamp'2024-05-01' AS timestamp", "'k' AS key", "value"
    )
    rows.write.mode("append").parquet(logs.table_path(str(tmp_path), "topic_records"))
    return str(tmp_path)
