"""The award application: one batch run from logs or raw topic records to award records and named tables.

A run sets invalid records aside in a quarantine table, writes the award records keyed by
person, and keeps the job's state tables (persons, policies, customers, steps_sum,
steps_points) queryable. All outputs of a run appear together, as one version of the
tables in its folder; a rerun into the same folder replaces them whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewise.config import DEFAULT_CONFIG, JobConfig
from stridewise.operators import steps as st
from stridewise.plans.jobs import activity_points_from_topics, write_named_tables
from stridewise.plans.pipeline import AwardRun
from stridewise.sources import sinks
from stridewise.sources.versions import VersionedTables


def run_award_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    mode: str = "as_written",
    config: JobConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Run the award job once and return the written row count of every output.

    Outputs: ``step_quarantine`` (invalid step records with their status), ``awards``
    (keyed JSON award records), ``daily_points`` and the named tables. ``mode`` picks the
    cap mode of the written awards.
    """
    run, tables = AwardRun(spark, data_dir, config=config), VersionedTables(spark, out_dir)
    tables.write("step_quarantine", st.quarantined_steps(run.steps))
    awards = run.awards if mode == "as_written" else run.capped([mode]).drop("mode")
    tables.write("awards", sinks.encode_awards(awards))
    tables.write("daily_points", run.daily_points, ["date"])
    names = write_named_tables(run, tables)
    tables.commit()
    return VersionedTables(spark, out_dir).row_counts(["awards", "daily_points", "step_quarantine", *names]).orderBy("table_name")


def run_topic_job(
    spark: SparkSession, data_dir: str, out_dir: str, strict: bool = False, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The same from raw topic records: ``award_records`` by partition and offset, and ``topic_quarantine``.

    With ``strict`` a run that finds undecodable records writes them, and no awards.
    """
    awards = activity_points_from_topics(spark, data_dir, strict, f"{out_dir}/rejected", config)
    value = sinks.encode_awards(awards.withColumn("seq", F.struct("partition", "offset")))
    tables = VersionedTables(spark, out_dir)
    tables.write("award_records", value.select("seq.*", "key", "value"))
    tables.commit()
    rejected = VersionedTables(spark, f"{out_dir}/rejected").row_counts(["topic_quarantine"])
    return VersionedTables(spark, out_dir).row_counts(["award_records"]).unionByName(rejected)
