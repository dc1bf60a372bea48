"""Long band logs, made up for the test."""

from __future__ import annotations

import random
import time

from stridewise.operators import scoring as sc

BANDS = "seq bigint, key string, stepsFrom int, stepsTo int, points int"


def chosen(total: int, bands: dict) -> tuple:
    """Points and lower bound of a total, by trying every band in order of its key."""
    match = [bands[k] for k in sorted(bands, key=str.encode) if bands[k][0] < total <= bands[k][1]]
    lower, _, points = next((b for b in match if b[2] >= 0), match[-1] if match else (-1, None, -1))
    return points, f"+{lower} steps"


def test_every_band_change_is_found(spark):
    """20,000 different changes of few and of many bands."""
    rnd = random.Random(5)
    for keys in (5, 8000):
        bands, log, readings, expected = {}, [], [], {}
        for seq in range(1, 20_001):
            key = f"rule_{rnd.randrange(keys)}"
            low = rnd.choice([rnd.randrange(0, 20_000), -(2**31), 2**31 - 2])
            bands[key] = (low, min(2**31 - 1, low + rnd.randrange(1, 3_000)), rnd.randrange(-2, 9))
            log.append((2 * seq, key, *bands[key]))
            if seq % 100 == 0:
                readings.append((2 * seq + 1, rnd.choice([rnd.randrange(0, 23_000), 2**31 - 1, 2**40, -(2**40)])))
                expected[2 * seq + 1] = chosen(readings[-1][1], bands)
        point_bands = spark.createDataFrame([*log, (50_000, "no_bounds", None, None, 3), (50_001, None, 0, 9, 9)], BANDS)
        totals = spark.createDataFrame(readings, "seq bigint, steps bigint")
        batch = sc.score_with_rule_history(totals, sc.load_rule_history(point_bands)).collect()
        assert {r.seq: (r.points, r.reason) for r in batch} == expected
        now = sc.score_by_band(totals, sc.load_current_rules(point_bands)).collect()
        assert len(now) == len(totals.collect()) and all((r.points, r.reason) == chosen(r.steps, bands) for r in now)


def test_time_does_not_grow_with_the_changes(spark):
    totals = spark.range(200_000).selectExpr("id * 1000 seq", "id * 7919 % 20000 steps")

    def seconds(changes: int) -> float:
        every = 200_000_000 // changes
        bands = spark.range(changes).selectExpr(f"id * {every} seq", "concat('rule_', id % 7) key", "int(id % 7 * 3000) stepsFrom", "int(id % 7 * 3000 + 3000 - id % 11) stepsTo", "int(id % 9) points")
        start = time.perf_counter()
        sc.score_with_rule_history(totals, sc.load_rule_history(bands)).write.format("noop").mode("overwrite").save()
        return time.perf_counter() - start

    seconds(150)
    assert seconds(20_000) < 4 * seconds(150) + 2
