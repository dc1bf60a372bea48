"""Checks on step records before they may earn points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridewise.functions.time import event_millis

STATUSES = ["null_key", "null_time", "null_count", "before_epoch", "ok"]


def step_status() -> Column:
    """Why a step record cannot earn points, or 'ok'.

    The first that applies: a null key, a null time, a null count, a time
    before 1970-01-01 00:00:00. Zero, negative and extreme counts, far-future
    times and odd keys are valid.
    """
    return (
        F.when(F.col("key").isNull(), F.lit("null_key"))
        .when(F.col("dateOfRecording").isNull(), F.lit("null_time"))
        .when(F.col("stepsCount").isNull(), F.lit("null_count"))
        .when(
            F.col("dateOfRecording") < F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"),
            F.lit("before_epoch"),
        )
        .otherwise(F.lit("ok"))
    )


def validate_step_records(steps: DataFrame) -> DataFrame:
    """One row per step record (distinct seq) with its status."""
    return steps.select("seq", "key", "part", step_status().alias("status"))


def ok_steps(step_log: DataFrame) -> DataFrame:
    """Step rows that may earn points; copies of one record are not removed here."""
    return step_log.where(step_status() == "ok")


def quarantined_steps(steps: DataFrame) -> DataFrame:
    """Step records set aside, with their status; the quarantine table's rows."""
    return steps.select("*", step_status().alias("status")).where(F.col("status") != "ok")


def status_counts(steps: DataFrame) -> DataFrame:
    """Number of step records per status."""
    return validate_step_records(steps).groupBy("status").count()


def assign_event_time(steps: DataFrame) -> DataFrame:
    """Epoch milliseconds of each reading and whether the stream accepts it."""
    return (
        steps.where(F.col("dateOfRecording").isNotNull())
        .select("seq", event_millis("dateOfRecording").alias("event_millis"))
        .withColumn("accepted", F.col("event_millis") >= 0)
    )


def duplicate_step_payloads(steps: DataFrame) -> DataFrame:
    """Readings sent more than once under different seq values.

    Records compare on key, entityId, time and count, nulls equal to nulls.
    The awarding jobs count every copy; this only names them.
    """
    return (
        steps.where(F.col("key").isNotNull())
        .groupBy("key", "entityId", "dateOfRecording", "stepsCount")
        .agg(
            F.count("*").alias("copies"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .where(F.col("copies") >= 2)
    )
