"""The award pipeline as one lazily built chain of DataFrames.

    step log ── valid, one per seq ──┐
    entity log ── persons ──┐        │
                            ├─ versioned customers ─ as-of join by (key, bucket)
    policy log ── members ──┘                        │
                                 grace rule per source partition (prefix max)
                                                     │
                          running day totals and pinned customer (prefix sum)
                                                     │
    point bands ── latest per rule, inlined ─── score ─ awards ─ drop 0 ─ cap

Each stage is a property computed on first use, so a job pulls only what it
needs. Stages read more than once are materialized (a reliable checkpoint in
the session's checkpoint folder, else a persisted copy).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewise.config import DEFAULT_CONFIG, JobConfig
from stridewise.operators import awards as aw
from stridewise.operators import customers as cu
from stridewise.operators import enrich as en
from stridewise.operators import lateness as la
from stridewise.operators import scoring as sc
from stridewise.operators import steps as st
from stridewise.operators import totals as to
from stridewise.operators.scan import SeqBuckets, plan_seq_buckets
from stridewise.schemas import AWARD_COLUMNS
from stridewise.session import materialize
from stridewise.sources import logs


class AwardRun:
    """The intermediate tables of one award run over four logs.

    Give either a data folder holding the named tables or the four log
    DataFrames (for instance decoded from topic records).
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        *,
        step_log: DataFrame | None = None,
        entity_log: DataFrame | None = None,
        policy_log: DataFrame | None = None,
        point_bands: DataFrame | None = None,
        config: JobConfig = DEFAULT_CONFIG,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.config = config
        self._given = {
            "step_log": step_log,
            "entity_log": entity_log,
            "policy_log": policy_log,
            "point_bands": point_bands,
        }

    def _log(self, name: str) -> DataFrame:
        given = self._given[name]
        if given is not None:
            return given
        if self.data_dir is None:
            raise ValueError(f"no {name} given and no data folder to read it from")
        return logs.read_table(self.spark, self.data_dir, name)

    # -- inputs ---------------------------------------------------------------
    @cached_property
    def step_log(self) -> DataFrame:
        return self._log("step_log")

    @cached_property
    def entity_log(self) -> DataFrame:
        return self._log("entity_log")

    @cached_property
    def policy_log(self) -> DataFrame:
        return self._log("policy_log")

    @cached_property
    def point_bands(self) -> DataFrame:
        return self._log("point_bands")

    @cached_property
    def steps(self) -> DataFrame:
        """One row per step record (distinct seq)."""
        return logs.scan_steps(self.step_log)

    @cached_property
    def buckets(self) -> SeqBuckets:
        cores = self.spark.sparkContext.defaultParallelism
        return plan_seq_buckets(
            self.step_log, self.config.rows_per_bucket, min_buckets=self.config.min_buckets or 2 * cores
        )

    # -- customers ------------------------------------------------------------
    @cached_property
    def persons(self) -> DataFrame:
        return cu.latest_persons(self.entity_log)

    @cached_property
    def policies_by_person(self) -> DataFrame:
        return cu.latest_policy_per_person(self.policy_log)

    @cached_property
    def customers(self) -> DataFrame:
        return cu.join_customers(self.persons, self.policy_log)

    @cached_property
    def history(self) -> DataFrame:
        return cu.customer_history(self.entity_log, self.policy_log)

    def with_people(self, rows: DataFrame, policy_seq: str = "policy_seq") -> DataFrame:
        """Rows with whole policies; all stages carry them without their list of people."""
        return cu.attach_people(rows, self.policy_log, policy_seq)

    # -- steps through enrichment and the grace rule --------------------------
    @cached_property
    def valid_steps(self) -> DataFrame:
        """Valid steps, one per seq, partitioned by (key, bucket)."""
        return en.bucketed_steps(st.ok_steps(self.step_log), self.buckets)

    @cached_property
    def enriched(self) -> DataFrame:
        return en.enrich_steps_asof(self.valid_steps, self.history)

    @cached_property
    def stored_enriched(self) -> DataFrame:
        """Enriched steps as a lineage cut, for stages that read them more than once."""
        return materialize(self.enriched)

    @cached_property
    def gated(self) -> DataFrame:
        """Enriched steps with their stream time and the grace decision."""
        return materialize(la.drop_late_steps(self.stored_enriched, self.config.grace_days))

    @cached_property
    def kept(self) -> DataFrame:
        """Enriched steps whose day was open, without their stream time."""
        return la.drop_late_steps(self.stored_enriched, self.config.grace_days, stream_time=False).where(F.col("kept"))

    # -- totals, scores and awards --------------------------------------------
    @cached_property
    def running(self) -> DataFrame:
        return to.running_daily_totals(self.kept, self.buckets)

    @cached_property
    def daily_totals(self) -> DataFrame:
        return to.daily_step_totals(self.kept)

    @cached_property
    def current_rules(self) -> DataFrame:
        return sc.current_rules(self.point_bands)

    @cached_property
    def rules(self):
        """The current bands, written into the plan."""
        return sc.load_current_rules(self.point_bands)

    @cached_property
    def rule_history(self):
        """Every change of a band with the range in which it held, written into the plan."""
        return sc.load_rule_history(self.point_bands)

    @cached_property
    def scored(self) -> DataFrame:
        return sc.score_by_band(self.running, self.rules, self.config.no_match_points)

    @cached_property
    def scored_with_history(self) -> DataFrame:
        return sc.score_with_rule_history(self.running, self.rule_history, self.config.no_match_points)

    @cached_property
    def all_awards(self) -> DataFrame:
        """Award records of every update, zero points included."""
        return aw.project_awards(self.scored, self.config.activity_type)

    @cached_property
    def nonzero_awards(self) -> DataFrame:
        return aw.drop_zero_points(self.all_awards)

    @cached_property
    def nonzero_replay(self) -> DataFrame:
        return aw.drop_zero_points(aw.project_awards(self.scored_with_history, self.config.activity_type))

    @cached_property
    def awards(self) -> DataFrame:
        """The 'as_written' award stream: non-zero awards with whole policies."""
        return self.with_people(self.nonzero_awards).select(*AWARD_COLUMNS)

    @cached_property
    def replay_awards(self) -> DataFrame:
        """Non-zero awards scored on the bands in force at each step's arrival, with whole policies."""
        return self.with_people(self.nonzero_replay).select(*AWARD_COLUMNS)

    def capped(self, modes: list[str] | None = None, history: bool = False) -> DataFrame:
        source = materialize(self.nonzero_replay if history else self.nonzero_awards)
        kept = aw.cap_daily_points(source, modes, self.config.cap_points, self.buckets)
        return self.with_people(kept).select("mode", *AWARD_COLUMNS)

    @cached_property
    def steps_sum(self) -> DataFrame:
        """The final daily totals with their customers and whole policies."""
        days = cu.attach_customers(self.daily_totals, self.entity_log, self.policy_log)
        return self.with_people(days).select("key", "date", "steps", "readings", "first_seq", "entity", "policy")

    @cached_property
    def daily_points(self) -> DataFrame:
        """The final daily awards with whole policies."""
        return self.with_people(self.scored_days).drop("policy_seq")

    @cached_property
    def scored_days(self) -> DataFrame:
        """Each person-day's final total scored on the current bands; non-zero rows."""
        scored = sc.score_by_band(self.daily_totals, self.rules, self.config.no_match_points)
        paid = scored.where(F.col("points") != 0)
        return cu.attach_customers(paid, self.entity_log, self.policy_log).select(
            "key",
            "date",
            "policy",
            F.col("entity").alias("customer"),
            F.lit(self.config.activity_type).alias("activityType"),
            "steps",
            "points",
            "reason",
            "readings",
            "policy_seq",
        )
