"""The ledger table keeps every entry once, and its changes add up to the daily points."""

from __future__ import annotations

from pyspark.sql import functions as F

from stridewise.plans import jobs


def test_second_run_appends_nothing_and_changes_add_up(spark, sf_small, tmp_path):
    first = jobs.points_ledger(spark, sf_small, str(tmp_path)).count()
    ledger = jobs.points_ledger(spark, sf_small, str(tmp_path))
    assert ledger.count() == first > 0
    sums = ledger.groupBy("key", "date").agg(F.sum("change").alias("points")).where("points <> 0")
    final = jobs.daily_points(spark, sf_small).where("points > 0").select("key", "date", "points")
    assert sorted(map(tuple, sums.collect())) == sorted(map(tuple, final.collect()))
    assert ledger.where("balance < 0").count() == 0
