"""The Spark pipeline against a record-by-record model of the award stream.

The model replays the merged logs in arrival order, one record at a time,
as a single-threaded stream processor would: upsert persons and memberships,
enrich each step from the current tables, advance the partition's stream time,
apply the grace rule, add to the day's total and score it. The logs are random
and deliberately dirty, made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from stridewise.config import JobConfig
from stridewise.plans.pipeline import AwardRun
from stridewise.schemas import ENTITY_LOG, POINT_BANDS, POLICY_LOG, STEP_LOG

KEYS = ["m1", "m2", "m3", "M1", "m1 ", "m4", None]
TYPES = ["person", "person", "person", "Person", "company", None, "persons"]


def random_logs(seed: int):
    rnd = random.Random(seed)
    early = iter(rnd.sample(range(1, 10**5), 200))
    seq = iter(rnd.sample(range(10**5, 10**6), 3000))
    base = dt.datetime(2026, 1, 1)

    def dim_seq():
        return next(early) if rnd.random() < 0.7 else next(seq)

    entities = [
        (dim_seq(), k, k if rnd.random() < 0.9 else None, rnd.choice(TYPES), rnd.choice(["F", "M", None]),
         dt.date(1980, 1, 1) + dt.timedelta(days=rnd.randint(0, 9000)))
        for k in rnd.choices(KEYS, k=25)
    ]
    policies = []
    for _ in range(12):
        pid = rnd.choice(["p1", "p2", "g1", None])
        people = rnd.choice([None, [], rnd.choices(KEYS, k=rnd.randint(1, 4)), KEYS[:5], KEYS[:5]])
        policies.append((dim_seq(), pid, pid, dt.date(2021, 1, 1), rnd.choice([None, dt.date(2026, 1, 20)]),
                         rnd.choice(KEYS), people))
    steps = []
    for _ in range(600):
        when = rnd.choice([
            base + dt.timedelta(minutes=rnd.randint(0, 6 * 24 * 60)),
            base + dt.timedelta(minutes=rnd.randint(0, 40 * 24 * 60)),
            dt.datetime(2031, 5, 1) if rnd.random() < 0.02 else base,
            dt.datetime(1969, 12, 31, 23),
            None,
        ])
        count = rnd.choice([rnd.randint(0, 5000), rnd.randint(0, 5000), rnd.randint(0, 5000), -2000, 0, None])
        if rnd.random() < 0.005:
            count = 2147483647
        key = rnd.choice(KEYS)
        row = (next(seq), key, rnd.choice([0, 0, 1]), key, when, count)
        steps.append(row)
        if rnd.random() < 0.05:
            steps.append(row)
    bands = [(next(seq), f"band-{i:02d}", lo, hi, pts) for i, (lo, hi, pts) in enumerate(
        [(0, 5000, 0), (5000, 8000, 2), (8000, 11000, 4), (11000, 2147483647, 8), (0, 1000, -1),
         (rnd.randint(0, 20000), 2147483647, rnd.randint(-1, 9))])]
    bands.append((next(seq), "band-10", 9000, 12000, 5))
    bands.append((next(seq), "band-02", 5000, 8000, 3))
    return steps, entities, policies, bands


def current_bands(bands):
    latest = {}
    for r in sorted(bands, key=lambda r: r[0]):
        if r[1] is not None:
            latest[r[1]] = r
    return sorted(latest.values(), key=lambda r: r[1].encode("utf-8"))


def score(total, bands):
    matches = [r for r in bands if r[2] < total <= r[3]]
    chosen = next((r for r in matches if r[4] >= 0), matches[-1] if matches else None)
    return (-1, -1) if chosen is None else (chosen[4], chosen[2])


def model(steps, entities, policies, bands, grace=30):
    records = [(r[0], "entity", r) for r in entities] + [(r[0], "policy", r) for r in policies]
    records += [(r[0], "step", r) for r in steps]
    persons, members, stream_time, days, seen, out = {}, {}, {}, {}, set(), []
    rules = current_bands(bands)
    for seq, kind, r in sorted(records, key=lambda x: x[0]):
        if kind == "entity":
            if r[3] == "person" and r[1] is not None:
                persons[r[1]] = r
        elif kind == "policy":
            for m in r[6] or []:
                if m is not None:
                    members[m] = r
        else:
            if seq in seen:
                continue
            seen.add(seq)
            _, key, part, _, when, count = r
            if key is None or when is None or count is None or when < dt.datetime(1970, 1, 1):
                continue
            if key not in persons or key not in members:
                continue
            stream_time[part] = max(stream_time.get(part, when), when)
            date = when.date()
            if not dt.datetime.combine(date, dt.time()) + dt.timedelta(days=1 + grace) > stream_time[part]:
                continue
            total, entity, policy = days.get((key, date), (0, persons[key], members[key]))
            total += count
            days[(key, date)] = (total, entity, policy)
            points, lower = score(total, rules)
            if points != 0:
                out.append((key, seq, policy[2], entity[2], date, total, points, f"+{lower} steps"))
    return out


def cap(awards, mode, cap_points=8):
    kept, state = [], {}
    for a in sorted(awards, key=lambda a: a[1]):
        group = (a[2], a[3], a[4])
        reached, last = state.get(group, (False, None))
        if reached:
            continue
        if mode == "on_change" and last == a[6]:
            state[group] = (a[6] == cap_points, last)
            continue
        kept.append(a)
        state[group] = (a[6] == cap_points, a[6])
    return kept


def as_tuples(df):
    return sorted(
        (r["key"], r["seq"], r["policy"]["policyId"], r["customer"]["entityId"], r["date"], r["steps"],
         r["points"], r["reason"])
        for r in df.collect()
    )


@pytest.mark.parametrize("seed", [11, 12, 13, 14, 15, 16])
def test_pipeline_equals_record_by_record_model(spark, seed):
    steps, entities, policies, bands = random_logs(seed)
    run = AwardRun(
        spark,
        step_log=spark.createDataFrame(steps, STEP_LOG),
        entity_log=spark.createDataFrame(entities, ENTITY_LOG),
        policy_log=spark.createDataFrame(policies, POLICY_LOG),
        point_bands=spark.createDataFrame(bands, POINT_BANDS),
        config=JobConfig(rows_per_bucket=4 if seed % 2 else 2_000_000, min_buckets=1),
    )
    expected = model(steps, entities, policies, bands)
    assert as_tuples(run.awards) == sorted(expected)
    capped = run.capped()
    for mode in ("capped", "on_change"):
        assert as_tuples(capped.where(capped.mode == mode)) == sorted(cap(expected, mode))
