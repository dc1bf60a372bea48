"""Shapes of the physical plans: no Python in batch, pushdown, bounded broadcasts."""

from __future__ import annotations

import pytest

from stridewise.plans import jobs
from stridewise.sources import logs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["activity_points", "cap_daily_points", "daily_points", "activity_points_rule_replay", "decode_json_records"],
)
def test_batch_jobs_run_without_python(spark, sf_small, name):
    text = plan_text(getattr(jobs, name)(spark, sf_small))
    assert not any(node in text for node in PYTHON_NODES)


def test_flagship_has_no_single_partition_exchange(spark, sf_small):
    text = plan_text(jobs.activity_points(spark, sf_small))
    assert "SinglePartition" not in text


def test_scan_prunes_columns_and_pushes_filters(spark, sf_small):
    df = logs.read_table(spark, sf_small, "entity_log").where("entityType = 'person'").select("key", "seq")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(entityType), EqualTo(entityType,person)]" in text
    assert "ReadSchema: struct<seq:bigint,key:string,entityType:string>" in text


def test_declared_types_are_enforced(spark, tmp_path):
    path = str(tmp_path / "step_log.parquet")
    spark.createDataFrame([(1, "k", 0, "k", None, 5)], "seq bigint, key string, part int, entityId string, "
                          "dateOfRecording timestamp_ntz, stepsCount bigint").write.parquet(path)
    with pytest.raises(TypeError):
        logs.read_table(spark, str(tmp_path), "step_log")


def test_daily_totals_are_aggregated_without_a_sort(spark, sf_small):
    assert "SortAggregate" not in plan_text(jobs.daily_step_totals(spark, sf_small))
