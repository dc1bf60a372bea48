"""The batch application writes every output and the counts it reports are the stored ones."""

from __future__ import annotations

import pytest

from stridewise.plans import jobs


def test_quarantines_count_every_rejected_record(spark, sf_small, tmp_path):
    counts = jobs.write_topic_quarantine(spark, sf_small, str(tmp_path)).collect()
    stored = spark.read.parquet(str(tmp_path / "topic_quarantine")).count()
    assert sum(r["count"] for r in counts) == stored == jobs.reject_bad_topic_records(spark, sf_small).count()
    status = {r["status"]: r["count"] for r in jobs.write_step_quarantine(spark, sf_small, str(tmp_path)).collect()}
    assert spark.read.parquet(str(tmp_path / "step_quarantine")).count() == sum(
        v for k, v in status.items() if k != "ok"
    )
