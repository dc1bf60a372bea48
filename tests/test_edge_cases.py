"""The award job on small hand-built logs: the demo case and the edge cases.

All records here are made up for the test, in the shape of the demo records
(four persons on one household policy, four point bands).
"""

from __future__ import annotations

import datetime as dt

import pytest

from stridewise.config import JobConfig
from stridewise.plans.pipeline import AwardRun
from stridewise.schemas import ENTITY_LOG, POINT_BANDS, POLICY_LOG, STEP_LOG

D = dt.date
TS = dt.datetime
DAY = "2022-01-19"

RULES = [
    (1, "rule_0", 0, 7000, 0),
    (2, "rule_1", 7000, 10000, 3),
    (3, "rule_2", 10000, 12500, 5),
    (4, "rule_3", 12500, 2147483647, 8),
]
POLICY_1 = (5, "elm_road_12", "elm_road_12", D(2019, 4, 1), D(2026, 3, 31), "customer_3",
            ["customer_3", "customer_2", "customer_4", "customer_1"])
PERSONS = [
    (6, "customer_1", "customer_1", "person", "M", D(1974, 2, 27)),
    (7, "customer_2", "customer_2", "person", "F", D(2001, 8, 5)),
    (8, "customer_3", "customer_3", "person", "X", D(1966, 4, 19)),
    (9, "customer_4", "customer_4", "person", "F", D(1983, 7, 30)),
]


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


class Logs:
    """Builds the four logs; every record gets the next arrival seq."""

    def __init__(self):
        self.seq = 100
        self.steps, self.entities, self.policies, self.rules = [], list(PERSONS), [POLICY_1], list(RULES)

    def _next(self) -> int:
        self.seq += 1
        return self.seq

    def step(self, count, when=f"{DAY}T20:00:00", key="customer_2", part=0):
        self.steps.append((self._next(), key, part, key, at(when), count))
        return self

    def entity(self, key, kind="person", gender="F"):
        self.entities.append((self._next(), key, key, kind, gender, D(1980, 1, 1)))
        return self

    def policy(self, pid, people):
        self.policies.append((self._next(), pid, pid, D(2021, 1, 1), D(2025, 12, 31), people[0], people))
        return self

    def rule(self, key, lo, hi, points):
        self.rules.append((self._next(), key, lo, hi, points))
        return self

    def run(self, spark, **config) -> AwardRun:
        return AwardRun(
            spark,
            step_log=spark.createDataFrame(self.steps, STEP_LOG),
            entity_log=spark.createDataFrame(self.entities, ENTITY_LOG),
            policy_log=spark.createDataFrame(self.policies, POLICY_LOG),
            point_bands=spark.createDataFrame(self.rules, POINT_BANDS),
            config=JobConfig(**config),
        )


def points(df) -> list:
    return [r["points"] for r in df.orderBy("seq").collect()]


def test_demo_case_gives_one_award_of_five(spark):
    run = Logs().step(11000).run(spark)
    rows = run.awards.collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["key"] == "customer_2" and r["points"] == 5 and r["reason"] == "+10000 steps"
    assert r["steps"] == 11000 and r["date"] == D(2022, 1, 19) and r["activityType"] == "steps"
    assert r["customer"]["entityId"] == "customer_2" and r["customer"]["dateOfBirth"] == D(2001, 8, 5)
    assert r["policy"]["policyId"] == "elm_road_12" and len(r["policy"]["people"]) == 4


@pytest.mark.parametrize(
    "count,expected",
    [(1, []), (7000, []), (7001, [3]), (10000, [3]), (10001, [5]), (12500, [5]), (12501, [8])],
)
def test_band_edges_exclude_lower_include_upper(spark, count, expected):
    assert points(Logs().step(count).run(spark).awards) == expected


def test_zero_total_gives_minus_one(spark):
    rows = Logs().step(0).run(spark).awards.collect()
    assert [(r["points"], r["reason"]) for r in rows] == [(-1, "+-1 steps")]


@pytest.mark.parametrize("rows_per_bucket", [2_000_000, 1])
def test_every_update_is_emitted_and_cap_modes(spark, rows_per_bucket):
    logs = Logs()
    for c in (4000, 4000, 1000, 2000, 3000, 500):
        logs.step(c)
    run = logs.run(spark, rows_per_bucket=rows_per_bucket)
    assert points(run.awards) == [3, 3, 5, 8, 8]
    capped = run.capped()
    by_mode = {m: points(capped.where(capped.mode == m)) for m in ("as_written", "capped", "on_change")}
    assert by_mode == {"as_written": [3, 3, 5, 8, 8], "capped": [3, 3, 5, 8], "on_change": [3, 5, 8]}


def test_negative_counts_subtract_and_cap_stops_after_eight(spark):
    run = Logs().step(13000).step(-4000).run(spark)
    assert points(run.awards) == [8, 3]
    capped = run.capped(["capped"])
    assert points(capped) == [8]


def test_days_are_utc_days(spark):
    logs = Logs().step(6000, f"{DAY}T23:59:59").step(6000, "2022-01-20T00:00:00")
    assert points(logs.run(spark).awards) == []


@pytest.mark.parametrize("rows_per_bucket", [2_000_000, 1])
def test_grace_rule_closes_old_days(spark, rows_per_bucket):
    logs = Logs().step(1, "2022-02-01T00:00:00", key="customer_1")
    logs.step(8000, "2022-01-01T23:59:59", key="customer_1").step(8000, "2022-01-02T00:00:00", key="customer_1")
    awards = logs.run(spark, rows_per_bucket=rows_per_bucket).awards.collect()
    assert [(r["date"], r["points"]) for r in awards] == [(D(2022, 1, 2), 3)]


def test_day_is_open_until_thirty_days_after_it_ends(spark):
    logs = Logs().step(1, "2022-01-31T23:59:59", key="customer_1")
    logs.step(8000, "2022-01-01T23:59:59", key="customer_1").step(8000, "2022-01-02T00:00:00", key="customer_1")
    assert points(logs.run(spark).awards) == [3, 3]


def test_unmatched_steps_do_not_advance_stream_time(spark):
    logs = Logs().step(5, "2030-01-01T00:00:00", key="nobody").step(8000)
    assert points(logs.run(spark).awards) == [3]


def test_steps_before_the_customer_exists_are_lost(spark):
    logs = Logs().entity("customer_5").step(8000, key="customer_5")
    logs.policy("policy_2", ["customer_5"]).step(8000, key="customer_5")
    rows = logs.run(spark).awards.collect()
    assert [(r["steps"], r["points"]) for r in rows] == [(8000, 3)]


def test_later_non_person_record_keeps_the_person(spark):
    rows = Logs().entity("customer_2", kind="company").step(8000).run(spark).awards.collect()
    assert [(r["points"], r["customer"]["entityType"]) for r in rows] == [(3, "person")]


def test_membership_is_never_retracted(spark):
    logs = Logs().policy("elm_road_12", ["customer_1", "customer_3"]).step(8000)
    rows = logs.run(spark).awards.collect()
    assert [(r["points"], len(r["policy"]["people"])) for r in rows] == [(3, 4)]


def test_first_customer_of_the_day_is_pinned(spark):
    logs = Logs().step(8000).policy("policy_2", ["customer_2"]).step(3000).step(8000, "2022-01-20T10:00:00")
    rows = logs.run(spark).awards.orderBy("seq").collect()
    assert [(r["points"], r["policy"]["policyId"]) for r in rows] == [
        (3, "elm_road_12"),
        (5, "elm_road_12"),
        (3, "policy_2"),
    ]


def test_policy_dates_are_not_checked(spark):
    assert points(Logs().step(8000, "2030-01-01T10:00:00").run(spark).awards) == [3]


def test_sums_do_not_wrap(spark):
    rows = Logs().step(2147483647).step(1).run(spark).awards.orderBy("seq").collect()
    assert [(r["steps"], r["points"]) for r in rows] == [(2147483647, 8), (2147483648, -1)]


def test_readings_before_1970_are_skipped(spark):
    assert points(Logs().step(8000, "1969-12-31T12:00:00").run(spark).awards) == []


def test_overlapping_rules_first_non_negative_in_key_byte_order(spark):
    rows = Logs().rule("rule_10", 0, 20000, 1).step(11000).run(spark).awards.collect()
    assert [(r["points"], r["reason"]) for r in rows] == [(1, "+0 steps")]


def test_rule_changes_apply_to_later_updates_in_replay(spark):
    run = Logs().step(8000).rule("rule_1", 7000, 10000, 4).step(500).run(spark)
    assert points(run.replay_awards) == [3, 4]
    assert points(run.awards) == [4, 4]


def test_copies_of_a_record_count_once(spark):
    logs = Logs().step(8000)
    logs.steps.append(logs.steps[-1])
    assert points(logs.run(spark).awards) == [3]
