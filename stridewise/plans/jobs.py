"""Runnable jobs: each reads the named tables from a data folder and returns a DataFrame.

Every function takes ``(spark, data_dir)``; optional keyword arguments carry
the job's parameters. The returned DataFrame is lazy unless a stage had to be
materialized to be read twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewise.config import DEFAULT_CONFIG, JobConfig
from stridewise.operators import awards as aw
from stridewise.operators import customers as cu
from stridewise.operators import enrich as en
from stridewise.operators import erasure as er
from stridewise.operators import lateness as la
from stridewise.operators import ledger as le
from stridewise.operators import scoring as sc
from stridewise.operators import steps as st
from stridewise.operators import totals as to
from stridewise.operators.scan import kth_smallest
from stridewise.plans import reports as rp
from stridewise.plans.pipeline import AwardRun
from stridewise.schemas import AWARD_COLUMNS
from stridewise.session import materialize, work_dir
from stridewise.sources import logs, sinks, topics
from stridewise.sources.versions import VersionedTables


def _run(spark: SparkSession, data_dir: str, config: JobConfig | None) -> AwardRun:
    return AwardRun(spark, data_dir, config=config or DEFAULT_CONFIG)


# -- scans and checks ---------------------------------------------------------
def scan_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The step log, one row per record."""
    return logs.scan_steps(logs.read_table(spark, data_dir, "step_log"))


def scan_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entity log, every record unchanged."""
    return logs.scan_entities(logs.read_table(spark, data_dir, "entity_log"))


def scan_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The policy log, member arrays intact."""
    return logs.scan_policies(logs.read_table(spark, data_dir, "policy_log"))


def scan_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current band table."""
    return sc.current_rules(logs.read_table(spark, data_dir, "point_bands"))


def validate_step_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each step record's status."""
    return st.validate_step_records(scan_steps(spark, data_dir))


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's epoch milliseconds and whether the stream accepts it."""
    return st.assign_event_time(scan_steps(spark, data_dir))


def duplicate_step_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings sent more than once."""
    return st.duplicate_step_payloads(scan_steps(spark, data_dir)).select(
        "key", "entityId", "dateOfRecording", "stepsCount", "copies", "first_seq", "last_seq"
    )


def encode_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step records as steps-topic JSON payloads."""
    return sinks.encode_step_records(scan_steps(spark, data_dir))


def json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step records whose JSON encoding does not decode back to the same values."""
    steps = scan_steps(spark, data_dir)
    encoded = sinks.encode_step_records(steps).select(
        F.lit("steps").alias("topic"),
        F.lit(0).alias("partition"),
        F.col("seq").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        "key",
        "value",
    )
    decoded = topics.decode_json_records(encoded).select(
        F.col("offset").alias("seq"),
        F.col("entityId").alias("d_entityId"),
        F.col("dateOfRecording").alias("d_time"),
        F.col("stepsCount").alias("d_count"),
    )
    both = steps.join(decoded, "seq")

    def text(c):
        return c.cast("string")

    def ts_text(c):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")

    checks = [
        ("entityId", F.col("entityId"), F.col("d_entityId"), text),
        ("dateOfRecording", F.col("dateOfRecording"), F.col("d_time"), ts_text),
        ("stepsCount", F.col("stepsCount"), F.col("d_count"), text),
    ]
    field = F.lit(None).cast("string")
    original = F.lit(None).cast("string")
    decoded_text = F.lit(None).cast("string")
    for name, a, b, fmt in reversed(checks):
        differs = ~a.eqNullSafe(b)
        field = F.when(differs, F.lit(name)).otherwise(field)
        original = F.when(differs, fmt(a)).otherwise(original)
        decoded_text = F.when(differs, fmt(b)).otherwise(decoded_text)
    return both.select(
        "seq", field.alias("field"), original.alias("original"), decoded_text.alias("decoded")
    ).where(F.col("field").isNotNull())


# -- topics -------------------------------------------------------------------
def decode_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the raw topic records with their rejection reason."""
    decoded = topics.decode_json_records(logs.read_table(spark, data_dir, "topic_records"))
    return decoded.drop("value", "timestamp")


def reject_bad_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record that fails to decode, with its raw payload."""
    return topics.rejected_records(
        topics.decode_json_records(logs.read_table(spark, data_dir, "topic_records"))
    )


def activity_points_from_topics(
    spark: SparkSession, data_dir: str, strict: bool = False, out_dir: str | None = None, config: JobConfig | None = None
) -> DataFrame:
    """The award stream computed from raw topic records.

    Undecodable records are written to the table ``topic_quarantine`` under ``out_dir`` and
    take no part; with ``strict`` the run then stops without awards if there are any.
    """
    decoded = materialize(topics.decode_json_records(logs.read_table(spark, data_dir, "topic_records")))
    tables = VersionedTables(spark, out_dir or work_dir(spark, "topic-quarantine"))
    tables.write("topic_quarantine", topics.rejected_records(decoded))
    tables.commit()
    if strict:
        topics.require_clean(decoded)
    sequenced = materialize(topics.with_arrival_seq(decoded.where(F.col("error").isNull()).drop("value")))
    typed = topics.topic_logs(sequenced)
    run = AwardRun(spark, config=config or DEFAULT_CONFIG, **typed)
    positions = sequenced.where(F.col("topic") == "steps").select("seq", "partition", "offset")
    return run.awards.join(positions, "seq").select(
        "partition", "offset", *[c for c in AWARD_COLUMNS if c != "seq"]
    )


# -- persons, policies, customers ---------------------------------------------
def filter_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity records of type exactly 'person'."""
    return cu.filter_persons(scan_entities(spark, data_dir))


def latest_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The persons table."""
    return cu.latest_persons(scan_entities(spark, data_dir))


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compacted entity log: last record per key, whatever its type."""
    return cu.latest_by_key(scan_entities(spark, data_dir)).select(
        "key", "seq", "entityId", "entityType", "gender", "dateOfBirth"
    )


def explode_policy_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed policy member."""
    return cu.explode_policy_members(scan_policies(spark, data_dir))


def latest_policy_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """The policies table keyed by person."""
    return cu.latest_policy_per_person(scan_policies(spark, data_dir))


def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current customers table."""
    return _run(spark, data_dir, None).customers


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned customers over arrival order."""
    run = _run(spark, data_dir, None)
    return run.with_people(run.history)


def customer_snapshot_as_of(
    spark: SparkSession, data_dir: str, as_of_seq: int | None = None, config: JobConfig | None = None
) -> DataFrame:
    """The customers table as it stood at ``as_of_seq``.

    Without a position, the lower median of the step log's distinct seq values
    is used, found exactly with bucketed counts.
    """
    run = _run(spark, data_dir, config)
    if as_of_seq is None:
        as_of_seq = kth_smallest(run.step_log, "seq", None, run.buckets)
    return cu.customer_snapshot_as_of(run.entity_log, run.policy_log, as_of_seq)


def ignored_entity_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-person records that leave the persons table unchanged."""
    return cu.ignored_entity_updates(scan_entities(spark, data_dir))


def stale_policy_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members kept on a policy version that a later version no longer lists."""
    return cu.stale_policy_memberships(scan_policies(spark, data_dir))


# -- enrichment, lateness, totals -----------------------------------------------
def enrich_steps_asof(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Valid steps with the customer as of their arrival."""
    run = _run(spark, data_dir, config)
    return run.with_people(run.enriched).select(*en.ENRICHED_COLS)


def project_customer_steps(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Each enriched step as a customer step: the customer, the UTC day and the count."""
    run = _run(spark, data_dir, config)
    return en.customer_steps(run.with_people(run.enriched))


def unmatched_steps(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Valid steps lost for want of a customer on arrival."""
    run = _run(spark, data_dir, config)
    return en.unmatched_steps(run.valid_steps, run.entity_log, run.policy_log)


def drop_late_steps(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """The grace decision of every enriched step."""
    return _run(spark, data_dir, config).gated.select("seq", "key", "part", "date", "stream_time", "kept")


def late_steps_report(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Enriched and late steps per partition and day."""
    return la.late_steps_report(_run(spark, data_dir, config).gated)


def stream_time_by_part(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Final stream time per partition and its first open day."""
    run = _run(spark, data_dir, config)
    return la.stream_time_by_part(run.gated, run.config.grace_days)


def daily_step_totals(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Final total per person and day."""
    return _run(spark, data_dir, config).steps_sum


def running_daily_totals(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """The running day total after every kept step."""
    run = _run(spark, data_dir, config)
    rows = run.with_people(run.running, "pinned_policy_seq")
    return rows.select("seq", "key", "date", "steps", "entity", "policy")


def pinned_customer_drift(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Updates whose pinned customer differs from the one the step saw."""
    return to.pinned_customer_drift(_run(spark, data_dir, config).running)


def daily_active_persons(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Insured persons, readings and steps per day."""
    return rp.daily_active_persons(_run(spark, data_dir, config).kept)


def top_daily_steppers(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """The ten highest daily totals of each day, ties kept."""
    return rp.top_daily_steppers(_run(spark, data_dir, config).daily_totals)


def scalar_expressions(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """The job's scalar conversions on every enriched step."""
    return rp.scalar_expressions(_run(spark, data_dir, config).enriched)


# -- bands and scores -----------------------------------------------------------
def rule_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of each band rule."""
    return sc.rule_versions(logs.read_table(spark, data_dir, "point_bands"))


def check_band_rules(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Overlapping, empty and negative bands."""
    return sc.check_band_rules(scan_rules(spark, data_dir))


def score_by_band(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Every running total scored on the current bands."""
    return _run(spark, data_dir, config).scored.select("seq", "key", "date", "steps", "points", "reason")


def score_with_rule_history(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Every running total scored on the bands in force at its arrival."""
    return _run(spark, data_dir, config).scored_with_history.select(
        "seq", "key", "date", "steps", "points", "reason"
    )


def band_membership(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Each running total with every current band it falls in."""
    run = _run(spark, data_dir, config)
    return sc.band_membership(run.running, run.rules)


# -- awards -----------------------------------------------------------------------
def project_awards(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """The award record of every update, zero points included."""
    run = _run(spark, data_dir, config)
    return run.with_people(run.all_awards).select(*AWARD_COLUMNS)


def drop_zero_points(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Awards other than exactly zero points."""
    return _run(spark, data_dir, config).awards.select(*AWARD_COLUMNS)


def activity_points(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """The full award stream: one award per kept step with non-zero points."""
    return _run(spark, data_dir, config).awards.select(*AWARD_COLUMNS)


def activity_points_rule_replay(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """The award stream with each update scored on the bands in force at its arrival."""
    return _run(spark, data_dir, config).replay_awards.select(*AWARD_COLUMNS)


def cap_daily_points(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Awards kept under each of the three cap modes."""
    return _run(spark, data_dir, config).capped()


def activity_points_capped(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """The award stream with the daily cap enforced."""
    return _run(spark, data_dir, config).capped(["capped"]).drop("mode")


def activity_points_on_change(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """The capped award stream, emitting only changes of points within a day."""
    return _run(spark, data_dir, config).capped(["on_change"]).drop("mode")


def audit_awards(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Every scored update with its fate under each cap mode.

    The result carries an observation named 'point_checks' with the number of
    rows before the checks and kept under each mode, filled when it is read.
    """
    run = _run(spark, data_dir, config)
    return aw.observe_point_checks(aw.audit_awards(materialize(run.all_awards), run.config.cap_points, run.buckets))


def awards_outside_policy_dates(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Awards on days the pinned policy did not cover."""
    return rp.awards_outside_policy_dates(_run(spark, data_dir, config).nonzero_awards)


def daily_points(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Each person-day's final total scored: one award row per person and day."""
    return _run(spark, data_dir, config).daily_points


def policy_daily_points(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Points per policy and day."""
    return rp.policy_daily_points(_run(spark, data_dir, config).scored_days)


def person_monthly_points(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Points per person and calendar month."""
    return rp.person_monthly_points(_run(spark, data_dir, config).scored_days)


def points_tier_distribution(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Persons per day and points tier."""
    return rp.points_tier_distribution(_run(spark, data_dir, config).scored_days)


def award_overcount(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """How summing the per-update stream over-counts each day."""
    run = _run(spark, data_dir, config)
    return rp.award_overcount(run.nonzero_awards, run.scored_days)


def points_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, config: JobConfig | None = None
) -> DataFrame:
    """Append the changes of points to a ledger table and return the table.

    Entries that the table in ``out_dir`` holds already are not appended
    again. Start a new table when the bands change, as they apply to all days.
    """
    path = f"{out_dir or work_dir(spark, 'ledger')}/points_ledger"
    run = _run(spark, data_dir, config)
    entries = le.points_ledger(run.scored, run.buckets)
    entries.limit(0).write.mode("append").parquet(path)
    stored = spark.read.schema(entries.schema).parquet(path).select("seq")
    entries.join(stored, "seq", "left_anti").write.mode("append").parquet(path)
    return spark.read.schema(entries.schema).parquet(path)


def recount_daily_points(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Days that were over- or underpaid against a full recount."""
    run = _run(spark, data_dir, config)
    return le.recount_daily_points(st.ok_steps(run.steps), run.gated, run.customers, run.rules)


def grace_period_impact(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Late steps, points and wrongly paid days for each length of the grace period."""
    run = _run(spark, data_dir, config)
    return le.grace_period_impact(run.gated, run.rules)


def rule_change_impact(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """What each change of the bands does to everyone's daily points."""
    run = _run(spark, data_dir, config)
    return le.rule_change_impact(run.daily_totals, run.point_bands)


def cap_state_key(spark: SparkSession, data_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Display keys of the daily cap states."""
    return rp.cap_state_keys(_run(spark, data_dir, config).nonzero_awards)


def noon_epoch_millis(
    spark: SparkSession, data_dir: str, zone: str = "UTC", config: JobConfig | None = None
) -> DataFrame:
    """Epoch milliseconds of local noon on each award day."""
    return rp.noon_millis_by_day(_run(spark, data_dir, config).nonzero_awards, zone)


def write_activity_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, config: JobConfig | None = None
) -> DataFrame:
    """Append the award records to a folder and return them as read back."""
    out_dir = out_dir or work_dir(spark, "activity-points")
    records = sinks.encode_awards(_run(spark, data_dir, config).awards)
    sinks.write_award_records(records, out_dir)
    return spark.read.schema(records.schema).json(out_dir)


def write_named_tables(run: AwardRun, tables: VersionedTables) -> list[str]:
    """Write persons, policies, customers, steps_sum (partitioned by date) and steps_points; return their names."""
    named = {"persons": run.persons, "policies": run.policies_by_person, "customers": run.customers, "steps_points": run.current_rules}
    for name, rows in named.items():
        tables.write(name, rows)
    tables.write("steps_sum", run.steps_sum, ["date"])
    return [*named, "steps_sum"]


def materialize_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, config: JobConfig | None = None
) -> DataFrame:
    """Write persons, policies, customers, steps_sum and steps_points under ``out_dir``.

    A rerun replaces all five at once; readers of :meth:`VersionedTables.snapshot` see
    the earlier ones until then. Returns the row count of each table as read back.
    """
    out_dir = out_dir or work_dir(spark, "tables")
    tables = VersionedTables(spark, out_dir)
    names = write_named_tables(_run(spark, data_dir, config), tables)
    tables.commit()
    return VersionedTables(spark, out_dir).row_counts(names)


def write_step_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write step records that cannot earn points to a quarantine table; return counts per status."""
    out_dir = out_dir or work_dir(spark, "step-quarantine")
    steps = scan_steps(spark, data_dir)
    sinks.write_table(st.quarantined_steps(steps), out_dir, "step_quarantine")
    return st.status_counts(steps)


def cap_daily_points_replay(
    spark: SparkSession, data_dir: str, modes: list[str] | None = None, config: JobConfig | None = None
) -> DataFrame:
    """The cap modes over the replayed award stream (bands in force at each arrival).

    The batch counterpart of the continuous capped stream.
    """
    return _run(spark, data_dir, config).capped(modes, history=True)


def write_topic_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write undecodable topic records with their error and raw payload; return counts per error."""
    out_dir = out_dir or work_dir(spark, "topic-quarantine")
    decoded = materialize(topics.decode_json_records(logs.read_table(spark, data_dir, "topic_records")))
    sinks.write_table(topics.rejected_records(decoded), out_dir, "topic_quarantine")
    return topics.error_counts(decoded)


# -- erasure --------------------------------------------------------------------
def erase_persons(
    spark: SparkSession, data_dir: str, ids: DataFrame | None = None, out_dir: str | None = None, ended_before: str = "2023-01-01"
) -> DataFrame:
    """Write all logs and topic records anew without given persons; return every record touched.

    ids: a table with the column ``id``; by default everyone whose cover ended before ``ended_before``.
    Policies lose the persons from their members and principal. Any record with a text that still
    names one is removed, payloads that cannot be decoded included. The tables appear together
    under ``out_dir``, and only after a search of what was written has found none of the persons.
    """
    persons = er.Persons(ids if ids is not None else er.cover_ended_before(logs.read_table(spark, data_dir, "policy_log"), ended_before))
    tables = VersionedTables(spark, out_dir or work_dir(spark, "erased"))
    touched = []
    for name in logs.TABLES_WITH_PERSONS:
        rows = logs.read_table(spark, data_dir, name)
        at = ["topic", "partition", "offset"] if name == "topic_records" else ["seq"]
        changed = None
        if name == "policy_log":
            changed = materialize(er.leave_policies(rows, at, persons))
            rows = er.replace_rows(rows, changed, at, ["people", "principal"])
        elif name == "topic_records":
            policies = topics.decode_json_records(rows.where(F.col("topic") == "policies")).where("error is null")
            changed = materialize(sinks.encode_policy_values(er.leave_policies(policies, at, persons), at))
            rows = er.replace_rows(rows, changed, at, ["value"])
        removed = materialize(persons.named_in(er.texts_of(rows, at)).select("at.*").distinct())
        tables.write(name, rows.join(removed, at, "left_anti").select(*rows.columns))
        if not persons.named_in(er.texts_of(tables.written(name), at)).isEmpty():
            raise RuntimeError(f"{name} still names an erased person; nothing was replaced")
        touched.append(er.touched_records(name, removed, changed, at))
    tables.write("touched", reduce(DataFrame.unionByName, touched))
    tables.commit()
    return tables.written("touched")
