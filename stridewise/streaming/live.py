"""The award job on one micro-batch: new records on top of the state that earlier ones left.

The state is kept as records that the batch job's own operators can read, so that a
micro-batch runs the same plan as a whole replay. The latest person records and the
policies in force come before the new ones of their logs. The stream time of a source
partition counts as one earlier reading of it, and a day's total so far as the first
reading of that day. Ordered scans carry them on, and split a busy partition or person over
tasks as they do in batch.

A day leaves the state when every source partition known has closed it. Its final total
is kept in an archive, which is read only if a new partition still brings readings of it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridewise import schemas
from stridewise.config import DEFAULT_CONFIG, JobConfig
from stridewise.functions.time import day_start, utc_day
from stridewise.operators import awards as aw
from stridewise.operators import customers as cu
from stridewise.operators import lateness as la
from stridewise.operators import scoring as sc
from stridewise.operators import totals as to
from stridewise.operators.scan import BUCKET
from stridewise.plans.pipeline import AwardRun
from stridewise.session import materialize
from stridewise.sources.versions import VersionedTables

_ENTITY = "struct<entityId:string,entityType:string,gender:string,dateOfBirth:date>"
_POLICY = "struct<policyId:string,effectiveFrom:date,effectiveTo:date,principal:string>"
PARTS = "part int, stream_time timestamp_ntz, enriched long, late long, end_seq long, open_days long, state_rows long"
DAYS = (
    f"key string, date date, steps long, readings long, first_seq long, entity {_ENTITY}, policy {_POLICY}, "
    "entity_seq long, policy_seq long, last_seq long"
)
CAPS = "cap_group struct<policyId:string,entityId:string,date:date>, reached boolean, last_points int, last_seq long"
PART_DAYS = "part int, key string, date date"


def newest(rows: DataFrame, keys: list[str], order: str = "last_seq") -> DataFrame:
    """The row of highest order for each combination of keys."""
    others = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("__r"))
    return latest.select(*keys, "__r.*").select(*rows.columns)


class LiveRun(AwardRun):
    """One micro-batch of the award job.

    records: tagged records (see :mod:`records`), cheap to read again. Records up to the last
    position are copies of ones that earlier micro-batches processed, and take no part.
    """

    def __init__(self, tables: VersionedTables, records: DataFrame, config: JobConfig = DEFAULT_CONFIG):
        super().__init__(tables.spark, config=config)
        self.tables, last = tables, tables.latest
        self.position = last["position"] if last and last["position"] is not None else -(2**62)
        self.closed_before = last["closed_before"] if last else None
        self.records = records.where(F.col("seq") > self.position)

    def _new(self, tag: str, schema) -> DataFrame:
        return self.records.where(F.col("tag") == tag).select(*schema.fieldNames())

    # -- logs: what is in force from before, then what is new -------------------
    @cached_property
    def step_log(self) -> DataFrame:
        return self._new("step", schemas.STEP_LOG)

    @cached_property
    def new_entities(self) -> DataFrame:
        return cu.filter_persons(self._new("entity", schemas.ENTITY_LOG))

    @cached_property
    def new_policies(self) -> DataFrame:
        return self._new("policy", schemas.POLICY_LOG)

    @cached_property
    def new_bands(self) -> DataFrame:
        return self._new("band", schemas.POINT_BANDS)

    @cached_property
    def entity_log(self) -> DataFrame:
        return self.tables.state("entities", schemas.ENTITY_LOG).unionByName(self.new_entities)

    @cached_property
    def policy_log(self) -> DataFrame:
        return self.tables.state("policy_log", schemas.POLICY_LOG).unionByName(self.new_policies)

    @cached_property
    def point_bands(self) -> DataFrame:
        return self.tables.state("bands", schemas.POINT_BANDS).unionByName(self.new_bands)

    @cached_property
    def all_policies(self) -> DataFrame:
        """Every policy record ever, as a day may be pinned to one that has long been replaced."""
        earlier = [self.tables.output("policy_archive")] if self.tables.current else []
        return reduce(DataFrame.unionByName, earlier, self.new_policies)

    def with_people(self, rows: DataFrame, policy_seq: str = "policy_seq") -> DataFrame:
        """Rows for an output table. It stores each list of people once, in the policy archive, from where readers get it back."""
        return cu.refer_to_policies(rows, policy_seq)

    def whole(self, rows: DataFrame) -> DataFrame:
        """Rows with their lists of people, for outputs that leave the tables."""
        return cu.resolve_policies(rows, self.all_policies)

    @cached_property
    def history(self) -> DataFrame:
        """Versioned customers of the persons who have readings in this micro-batch."""
        return cu.customer_history(self.entity_log, self.policy_log, self.valid_steps.select("key").distinct())

    # -- grace rule ---------------------------------------------------------------
    @cached_property
    def parts_before(self) -> DataFrame:
        return self.tables.state("parts", PARTS, last_only=True)

    @cached_property
    def gated(self) -> DataFrame:
        earlier = self.parts_before.select(
            F.lit(self.position).alias("seq"), "part", F.col("stream_time").alias("dateOfRecording"), F.lit(0).cast("long").alias(BUCKET)
        )
        rows = self.enriched.withColumn("is_new", F.lit(True)).unionByName(earlier, allowMissingColumns=True)
        return materialize(la.drop_late_steps(materialize(rows), self.config.grace_days, stream_time=False).where("is_new").drop("is_new"))

    @cached_property
    def kept(self) -> DataFrame:
        return self.gated.where("kept")

    @cached_property
    def parts(self) -> DataFrame:
        """Stream time and counts of every source partition after this micro-batch."""
        late = F.count(F.when(~F.col("kept"), 1))
        new = self.gated.groupBy("part").agg(F.max("dateOfRecording").alias("stream_time"), F.count("*").alias("enriched"), late.alias("late"))
        both = self.parts_before.unionByName(new, allowMissingColumns=True).groupBy("part")
        now = both.agg(F.max("stream_time").alias("stream_time"), F.sum("enriched").alias("enriched"), F.sum("late").alias("late"))
        return now.withColumn("end_seq", F.lit(self.step_log.agg(F.max("seq")).first()[0]).cast("long"))

    @cached_property
    def part_days(self) -> DataFrame:
        """The persons' days with kept readings that each source partition still has open."""
        mine = self.tables.state("part_days", PART_DAYS, last_only=True).unionByName(self.kept.select("part", "key", "date"))
        is_open = day_start("date", 1 + self.config.grace_days) > F.col("stream_time")
        return mine.distinct().join(self.parts.select("part", "stream_time"), "part").where(is_open).drop("stream_time")

    def with_sizes(self, parts: DataFrame) -> DataFrame:
        """Add the open days of each source partition, and the rows of the whole state."""
        state = (self.entity_log, self.policy_log, self.point_bands, self.tables.state("days", DAYS), self.days, parts)
        open_days = self.part_days.groupBy("part").agg(F.count("*").alias("open_days"))
        sized = parts.join(open_days, "part", "left").withColumn("open_days", F.coalesce("open_days", F.lit(0)))
        return sized.withColumn("state_rows", F.lit(sum(rows.count() for rows in state)))

    # -- days -----------------------------------------------------------------------
    def _stored(self, name: str, schema: str, rows: DataFrame) -> DataFrame:
        """A state table by day; with what its archive holds, if any of these rows is of a closed day."""
        stored = self.tables.state(name, schema)
        if self.closed_before and rows.where(F.col("date") < F.lit(self.closed_before)).limit(1).count():
            return stored.unionByName(self.tables.output(f"closed_{name}"))
        return stored

    @cached_property
    def days_before(self) -> DataFrame:
        """What earlier micro-batches left of the days that have readings in this one."""
        stored, touched = self._stored("days", DAYS, self.kept), self.kept.select("key", "date").distinct()
        return materialize(newest(stored.join(touched, ["key", "date"], "left_semi"), ["key", "date"]))

    @cached_property
    def running(self) -> DataFrame:
        earlier = self.days_before.select(
            F.col("first_seq").alias("seq"), "key", "date", F.col("steps").alias("stepsCount"), "entity", "policy", "entity_seq", "policy_seq",
            F.lit(0).cast("long").alias(BUCKET),
        )
        new = self.kept.withColumn("stepsCount", F.col("stepsCount").cast("long"))
        rows = materialize(new.unionByName(earlier, allowMissingColumns=True))
        return to.running_daily_totals(rows, self.buckets).where(F.col("seq") > self.position)

    @cached_property
    def days(self) -> DataFrame:
        """Totals after this micro-batch of the days that have readings in it."""
        new = to.single_readings(self.kept)
        return to.fold_days(new.unionByName(self.days_before.select(*new.columns))).select(*self.days_before.columns)

    # -- caps -----------------------------------------------------------------------
    @cached_property
    def caps_before(self) -> DataFrame:
        groups = self.scored_awards.select(aw.cap_group().alias("cap_group")).distinct()
        return newest(self._stored("caps", CAPS, self.scored_awards).join(groups, "cap_group", "left_semi"), ["cap_group"])

    @cached_property
    def scored_awards(self) -> DataFrame:
        return materialize(self.nonzero_replay)

    def capped(self, modes: list[str] | None = None, history: bool = True) -> DataFrame:
        """Awards kept under the cap modes. A day's last points, or the cap once reached, count as one earlier award."""
        group = F.col("cap_group")
        earlier = self.caps_before.select(
            F.lit(self.position).alias("seq"), _only(self.scored_awards, "policy", policyId=group["policyId"]),
            _only(self.scored_awards, "customer", entityId=group["entityId"]), group["date"].alias("date"),
            F.when(F.col("reached"), F.lit(self.config.cap_points)).otherwise(F.col("last_points")).alias("points"), F.lit(0).cast("long").alias(BUCKET),
        )
        rows = materialize(self.scored_awards.unionByName(earlier, allowMissingColumns=True))
        kept = aw.cap_daily_points(rows, modes, self.config.cap_points, self.buckets).where(F.col("seq") > self.position)
        return self.with_people(kept).select("mode", *schemas.AWARD_COLUMNS)

    @cached_property
    def caps(self) -> DataFrame:
        new = self.scored_awards.select(
            aw.cap_group().alias("cap_group"), (F.col("points") == self.config.cap_points).alias("reached"),
            F.col("points").alias("last_points"), F.col("seq").alias("last_seq"),
        )
        both = new.unionByName(self.caps_before).groupBy("cap_group")
        return both.agg(F.max("reached").alias("reached"), F.max_by("last_points", "last_seq").alias("last_points"), F.max("last_seq").alias("last_seq"))


def _only(rows: DataFrame, name: str, **values: Column) -> Column:
    """A struct like the column of that name, in which only these fields are filled."""
    fields = rows.schema[name].dataType.fields
    return F.struct(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in fields]).alias(name)


Output = Callable[[LiveRun], DataFrame]


def advance(
    tables: VersionedTables,
    records: DataFrame,
    outputs: dict[str, Output],
    config: JobConfig = DEFAULT_CONFIG,
    run: str = "stream",
    small_state: dict[str, DataFrame] | None = None,
    with_caps: bool = False,
    with_sizes: bool = False,
    publish: Callable[[VersionedTables], None] | None = None,
    additions: int = 8,
) -> None:
    """Process one micro-batch: append its outputs and move the state on, all in one new version.

    outputs: name of each table to append to, and how its rows follow from the micro-batch.
    small_state: further tables, complete in every version. with_caps, with_sizes: keep what
    capped outputs need, and measure the state. publish: sends outputs elsewhere, before the
    version counts, so that a failure repeats them and loses none.

    After `additions` versions the state is written whole again: without persons' older
    records, policies that cover nobody any more, and closed days. Run again after a
    failure, a micro-batch adds nothing twice.
    """
    live = LiveRun(tables, records, config)
    position = live.records.agg(F.max("seq")).first()[0]
    tables.write("parts", live.with_sizes(live.parts) if with_sizes else live.parts)
    tables.write("policy_archive", live.new_policies)
    for name, rows in {**{name: make(live) for name, make in outputs.items()}, **(small_state or {})}.items():
        tables.write(name, rows)

    state = {"entities": live.new_entities, "policy_log": live.new_policies, "bands": live.new_bands, "days": live.days}
    whole, closed_before = not tables.current or len(tables.current) > additions, live.closed_before
    if whole:
        first_open = F.date_sub(utc_day(F.min("stream_time")), config.grace_days)
        closed_before = tables.written("parts").agg(first_open).first()[0] or closed_before
        closed = F.coalesce(F.col("date") < F.lit(closed_before), F.lit(False))
        days = materialize(newest(tables.state("days", DAYS).unionByName(live.days), ["key", "date"]))
        tables.write("closed_days", days.where(closed))
        covering = cu.latest_memberships(live.policy_log).select("seq").distinct()
        state = {
            "entities": cu.latest_persons(live.entity_log).select(*schemas.ENTITY_LOG.fieldNames()),
            "policy_log": live.policy_log.join(covering, "seq", "left_semi").select(*schemas.POLICY_LOG.fieldNames()),
            "bands": live.point_bands,
            "days": days.where(~closed),
        }
    if with_caps:
        state["caps"] = live.caps
        if whole:
            all_caps = materialize(newest(tables.state("caps", CAPS).unionByName(live.caps), ["cap_group"]))
            closed = F.coalesce(F.col("cap_group.date") < F.lit(closed_before), F.lit(False))
            tables.write("closed_caps", all_caps.where(closed))
            state["caps"] = all_caps.where(~closed)
    if with_sizes:
        state["part_days"] = live.part_days
    for name, rows in state.items():
        tables.write(name, rows)
    if publish:
        publish(tables)
    tables.commit(whole=whole, position=live.position if position is None else position, closed_before=closed_before, run=run)


# -- the named tables while the job runs ---------------------------------------------
def persons(tables: VersionedTables) -> DataFrame:
    return cu.latest_persons(tables.state("entities", schemas.ENTITY_LOG))


def policies(tables: VersionedTables) -> DataFrame:
    return cu.latest_policy_per_person(tables.state("policy_log", schemas.POLICY_LOG))


def customers(tables: VersionedTables) -> DataFrame:
    return cu.join_customers(persons(tables), tables.state("policy_log", schemas.POLICY_LOG))


def steps_points(tables: VersionedTables) -> DataFrame:
    return sc.current_rules(tables.state("bands", schemas.POINT_BANDS))


def steps_sum(tables: VersionedTables) -> DataFrame:
    """The total of every person and day, closed days included."""
    rows = tables.state("days", DAYS)
    if tables.current:
        rows = rows.unionByName(tables.output("closed_days"))
    archive = tables.output("policy_archive") if tables.current else tables.state("policy_log", schemas.POLICY_LOG)
    whole = cu.attach_people(newest(rows, ["key", "date"]), archive)
    return whole.select("key", "date", "steps", "readings", "first_seq", "entity", "policy")
