"""Whole policies on results: the list of people is added last, to rows that lie together by policy."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stridewise import schemas
from stridewise.operators import customers as cu

MANY = 1000


@pytest.fixture
def logs(spark):
    """Two policies of many people each, whose members alternate by key."""
    day = dt.date(2025, 1, 1)
    keys = [f"p{i:04}" for i in range(2 * MANY)]
    entities = [(i, k, k, "person", "F", day) for i, k in enumerate(keys)]
    policies = [(5000 + i, f"g{i}", f"g{i}", day, None, None, keys[i::2]) for i in range(2)]
    return spark.createDataFrame(entities, schemas.ENTITY_LOG), spark.createDataFrame(policies, schemas.POLICY_LOG)


def assert_lists_lie_together(rows, seq, people):
    """Every task writes each policy's rows in one run, so that equal lists are stored once or nearly so."""
    got = rows.select(F.spark_partition_id().alias("task"), F.col(seq).alias("seq"), F.size(people).alias("n")).collect()
    assert len(got) == 2 * MANY and {r["n"] for r in got} == {MANY}
    runs = 1 + sum((a["task"], a["seq"]) != (b["task"], b["seq"]) for a, b in zip(got, got[1:]))
    assert runs == len({(r["task"], r["seq"]) for r in got})


def test_latest_policies_lie_together(logs):
    assert_lists_lie_together(cu.latest_policy_per_person(logs[1]), "seq", "people")


def test_customers_lie_together_by_policy(logs):
    assert_lists_lie_together(cu.join_customers(cu.latest_persons(logs[0]), logs[1]), "policy_seq", "policy.people")


def test_earlier_customers_lie_together_by_policy(logs):
    assert_lists_lie_together(cu.customer_snapshot_as_of(*logs, 6000), "policy_seq", "policy.people")


def test_rows_of_a_large_policy_are_dealt_over_tasks(spark, logs):
    """One person may have most rows of a policy; they are written by several tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        policy = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.POLICY.fields if f.name != "people"])
        rows = spark.range(2 * MANY).select("id", F.lit("p0000").alias("key"), policy.alias("policy"), F.lit(5000).cast("long").alias("policy_seq"))
        whole = cu.attach_people(rows, logs[1])
        assert_lists_lie_together(whole, "policy_seq", "policy.people")
        assert whole.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
