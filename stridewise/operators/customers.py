"""The persons, policies and customers tables, current and versioned.

Persons are entity records of type exactly 'person', upserted by record key:
the filter applies to each record before the upsert, so a person later re-sent
as another type keeps its last person record. Policies are fanned out to one
row per listed member and upserted by member, so the last policy record naming
a person wins whatever its id, and membership is never retracted. A customer
is a person key present in both tables.

All per-key work is on dimension records, of which a key has only a few, so
windows by key here never hold a large group. Group policies with many members
are fanned out with ``explode``, which is a narrow operation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridewise.schemas import ENTITY_FIELDS, POLICY_FIELDS

ENTITY_COLS = ["seq", "key", *ENTITY_FIELDS]
MEMBER_COLS = ["member", "seq", "key", *POLICY_FIELDS]

#: The rows of a policy are dealt over one more task for each so many people that it lists.
PEOPLE_PER_SLICE = 200


def filter_persons(entities: DataFrame) -> DataFrame:
    """Entity records whose type is exactly 'person' (case-sensitive, untrimmed)."""
    return entities.where(F.col("entityType") == F.lit("person"))


def latest_by_key(df: DataFrame, key: str = "key", order: str = "seq") -> DataFrame:
    """The record with the highest ``order`` per non-null ``key``; a compacted log.

    A grouped ``max_by`` combines map-side, so a key with many records never
    ships them all to one task.
    """
    others = [c for c in df.columns if c != key]
    latest = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*others), F.col(order)).alias("__r"))
    )
    return latest.select(key, *[F.col(f"__r.{c}").alias(c) for c in others])


def latest_persons(entities: DataFrame) -> DataFrame:
    """The persons table: the last person record per entity key."""
    persons = filter_persons(entities).select(*ENTITY_COLS)
    return latest_by_key(persons).select("key", "seq", *ENTITY_FIELDS)


def explode_policy_members(policies: DataFrame) -> DataFrame:
    """One row per listed member of each policy record.

    A member listed twice gives two equal rows; empty or null arrays and null
    elements give none. The principal is a member only when listed.
    """
    return (
        policies.select(F.explode("people").alias("member"), *[c for c in policies.columns])
        .where(F.col("member").isNotNull())
        .select(*MEMBER_COLS)
    )


def latest_memberships(policies: DataFrame) -> DataFrame:
    """Each member with the seq of the last policy record naming them."""
    members = policies.select(F.explode("people").alias("member"), "seq").where(F.col("member").isNotNull())
    return members.groupBy("member").agg(F.max("seq").alias("seq"))


def with_policy_records(rows: DataFrame, policies: DataFrame, policy_seq: str, columns: list[str]) -> DataFrame:
    """Add ``columns`` of the policy record that each row names by its seq; null where there is none.

    A policy of n people repeats a list of n on each of its rows, so the lists are added last, to rows
    that are sorted by policy: equal lists then lie together, which stores them in little room. The
    rows of a large policy are dealt over slices, each with a copy of the record, as a single person
    in it may have a tenth of all rows. Large policies are few beside the people, so their list is broadcast.
    """
    slices = F.greatest(F.lit(1), F.ceil(F.size("people") / PEOPLE_PER_SLICE)).cast("int")
    large = policies.where(F.size("people") > PEOPLE_PER_SLICE).select(F.col("seq").alias("__large"), slices.alias("__slices"))
    records = policies.select(
        F.col("seq").alias("__policy"),
        F.explode(F.sequence(F.lit(0), slices - 1)).alias("__slice"),
        *[F.col(c).alias(f"__{c}") for c in columns],
    ).hint("merge")
    plain = [name for name, kind in rows.dtypes if not kind.startswith(("struct", "array", "map"))]
    slice_of = F.coalesce(F.pmod(F.xxhash64(*plain), F.col("__slices")), F.lit(0)).cast("int")
    dealt = rows.join(F.broadcast(large), F.col(policy_seq) == F.col("__large"), "left").select(*rows.columns, slice_of.alias("__of"))
    joined = dealt.join(records, (F.col(policy_seq) == F.col("__policy")) & (F.col("__of") == F.col("__slice")), "left")
    return joined.select(*rows.columns, *[F.col(f"__{c}").alias(c) for c in columns])


def latest_policy_per_person(policies: DataFrame) -> DataFrame:
    """The policies table keyed by person: the last policy record naming each member."""
    return with_policy_records(latest_memberships(policies), policies, "seq", ["key", *POLICY_FIELDS]).select(*MEMBER_COLS)


def entity_struct(prefix: str = "") -> "F.Column":
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in ENTITY_FIELDS])


def policy_struct(prefix: str = "") -> "F.Column":
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in POLICY_FIELDS])


def narrow_policy() -> "F.Column":
    """The policy without its list of people."""
    return F.struct(*[f for f in POLICY_FIELDS if f != "people"])


def join_customers(persons: DataFrame, policies: DataFrame) -> DataFrame:
    """Current customers: persons whom a record of the policy log names, with the last such record."""
    p = persons.select("key", entity_struct().alias("entity"), F.col("seq").alias("entity_seq"))
    m = latest_memberships(policies).select(F.col("member").alias("key"), F.col("seq").alias("policy_seq"))
    whole = with_policy_records(p.join(m, on="key", how="inner"), policies, "policy_seq", POLICY_FIELDS)
    return whole.select("key", "entity", policy_struct().alias("policy"), "entity_seq", "policy_seq")


def _side_events(entities: DataFrame, policies: DataFrame) -> DataFrame:
    """Person records and member rows of each key, as one arrival-ordered log.

    Policies leave out their list of people: a policy of n people would carry n of them to each.
    """
    persons = filter_persons(entities).where(F.col("key").isNotNull())
    e = persons.select("key", "seq", entity_struct().alias("entity"), F.col("seq").alias("entity_seq"))
    p = (
        explode_policy_members(policies)
        .dropDuplicates(["member", "seq"])
        .select(
            F.col("member").alias("key"),
            "seq",
            narrow_policy().alias("policy"),
            F.col("seq").alias("policy_seq"),
        )
    )
    return e.unionByName(p, allowMissingColumns=True)


def attach_people(rows: DataFrame, policies: DataFrame, policy_seq: str = "policy_seq") -> DataFrame:
    """Rows with their ``policy`` whole: all fields of its record in the policy log, the list of people included.

    For final results only, as :func:`with_policy_records` explains.
    """
    others = [c for c in rows.columns if c != "policy"]
    whole = with_policy_records(rows.select(*others), policies, policy_seq, POLICY_FIELDS)
    return whole.withColumn("policy", policy_struct()).select(*rows.columns)


def refer_to_policies(rows: DataFrame, policy_seq: str = "policy_seq") -> DataFrame:
    """Rows whose ``policy`` names its record in the policy log (field ``record``) in place of a list of people."""
    return rows.withColumn("policy", F.col("policy").withField("record", F.col(policy_seq)))


def resolve_policies(rows: DataFrame, policies: DataFrame) -> DataFrame:
    """Rows of :func:`refer_to_policies` with whole policies."""
    return attach_people(rows.withColumn("__record", F.col("policy.record")), policies, "__record").drop("__record")


def attach_customers(rows: DataFrame, entities: DataFrame, policies: DataFrame) -> DataFrame:
    """Add ``entity`` and ``policy`` (without people) to rows that name their records by entity_seq and policy_seq.

    For rows that carried only these numbers through an aggregate; plain joins on both sides, so that Spark can split a large group while it runs.
    """
    e = entities.select(F.col("seq").alias("entity_seq"), entity_struct().alias("entity"))
    p = policies.select(F.col("seq").alias("policy_seq"), narrow_policy().alias("policy"))
    return rows.join(e, "entity_seq", "left").join(p, "policy_seq", "left")


def customer_history(entities: DataFrame, policies: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Versioned customers: each key's customer record over arrival order.

    A row opens at every arrival of a person record or member row once both
    sides exist, and is valid until the key's next such arrival
    (``valid_to_seq``, null for the current row). Policies lack their list of
    people; :func:`attach_people` adds it. ``keys`` limits the persons.
    """
    ev = _side_events(entities, policies)
    if keys is not None:
        ev = ev.join(keys, "key", "left_semi")
    upto = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    asof = ev.select(
        "key",
        F.col("seq").alias("valid_from_seq"),
        F.last("entity", ignorenulls=True).over(upto).alias("entity"),
        F.last("policy", ignorenulls=True).over(upto).alias("policy"),
        F.last("entity_seq", ignorenulls=True).over(upto).alias("entity_seq"),
        F.last("policy_seq", ignorenulls=True).over(upto).alias("policy_seq"),
    ).where(F.col("entity_seq").isNotNull() & F.col("policy_seq").isNotNull())
    nxt = Window.partitionBy("key").orderBy("valid_from_seq")
    return asof.select(
        "key",
        "valid_from_seq",
        F.lead("valid_from_seq").over(nxt).alias("valid_to_seq"),
        "entity",
        "policy",
        "entity_seq",
        "policy_seq",
    )


def customer_snapshot_as_of(entities: DataFrame, policies: DataFrame, as_of_seq: int) -> DataFrame:
    """The customers table as it stood at an arrival position."""
    e = entities.where(F.col("seq") <= F.lit(as_of_seq))
    p = policies.where(F.col("seq") <= F.lit(as_of_seq))
    return join_customers(latest_persons(e), p)


def ignored_entity_updates(entities: DataFrame) -> DataFrame:
    """Non-person records arriving after a person record of the same key.

    They leave the persons table unchanged; ``kept_seq`` is the person record
    the table keeps.
    """
    is_person = F.col("entityType") == F.lit("person")
    before = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    return (
        entities.where(F.col("key").isNotNull())
        .select(
            "seq",
            "key",
            "entityType",
            F.coalesce(is_person, F.lit(False)).alias("__person"),
            F.last(F.when(is_person, F.col("seq")), ignorenulls=True).over(before).alias("kept_seq"),
        )
        .where(~F.col("__person") & F.col("kept_seq").isNotNull())
        .drop("__person")
    )


def stale_policy_memberships(policies: DataFrame) -> DataFrame:
    """Persons still covered by a policy version that a later version no longer lists.

    The row a person keeps is the last record naming them, so any later record
    of the same policy key cannot list them: the membership is stale exactly
    when the policy key has a later record. The key's latest seq is computed on
    policy records (few per key) before the fan-out, so no join of members
    against a large group policy is needed.
    """
    latest_seq = F.max("seq").over(Window.partitionBy("key"))
    members = (
        policies.withColumn("latest_seq", latest_seq)
        .select(F.explode("people").alias("member"), "key", "policyId", "seq", "latest_seq")
        .where(F.col("member").isNotNull())
    )
    current = members.groupBy("member").agg(
        F.max_by(F.struct("key", "policyId", "seq", "latest_seq"), F.col("seq")).alias("r")
    )
    return current.select("member", "r.key", "r.policyId", "r.seq", "r.latest_seq").where(
        F.col("key").isNotNull() & (F.col("seq") < F.col("latest_seq"))
    ).drop("key")
