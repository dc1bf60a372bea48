"""Find and take out everything that names given persons, in any text of a record.

A text names a person if it holds the person's id, in any letter case, with no letter or
digit directly before or after it. The words of the id then are whole words of the text, so
ids are looked up by an equality join on runs of as many words, and never text by text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridewise.operators.customers import explode_policy_members
from stridewise.session import materialize

WORD = r"[\p{L}\p{Nd}]"
GAP = r"[^\p{L}\p{Nd}]"
#: Up to so many ids are sent to every task; more are joined by a shuffle.
SMALL_LIST = 100_000


def cover_ended_before(policies: DataFrame, day: str) -> DataFrame:
    """Ids of persons whose every listing in a policy record ended before a day; an open end never does."""
    open_or_later = F.max(F.when(F.col("effectiveTo") < F.lit(day).cast("date"), 0).otherwise(1))
    return explode_policy_members(policies).groupBy(F.col("member").alias("id")).agg(open_or_later.alias("later")).where("later = 0").select("id")


class Persons:
    """Persons to be found in texts. Ids without a letter or digit, and null ids, are skipped."""

    def __init__(self, ids: DataFrame):
        parts = ids.select(F.lower("id").alias("id")).where(F.col("id").rlike(WORD)).distinct().select(
            F.regexp_extract("id", f"^{GAP}*", 0).alias("lead"),
            F.regexp_replace("id", f"^{GAP}+|{GAP}+\\z", "").alias("words"),
            F.regexp_extract("id", f"{GAP}*\\z", 0).alias("tail"),
        )
        self.parts = materialize(parts.withColumn("n", F.size(F.regexp_extract_all("words", F.lit(f"{WORD}+"), F.lit(0)))))
        # One number for each length in words that an id has.
        self.lengths = [r["n"] for r in self.parts.select("n").distinct().collect()]
        if self.parts.count() <= SMALL_LIST:
            self.parts = F.broadcast(self.parts)

    def named_in(self, texts: DataFrame) -> DataFrame:
        """The distinct rows of (at, text) whose text names one of the persons."""
        runs = texts.where(F.col("text").rlike(WORD)).withColumn("runs", F.regexp_extract_all("text", F.lit(f"{WORD}+|{GAP}+"), F.lit(0)))
        size = F.size("runs")
        first = F.when(F.col("runs")[0].rlike(WORD), 1).otherwise(2)

        def phrases(n: int) -> Column:
            """All runs of n words, with what lies around them."""
            starts = F.filter(F.sequence(F.lit(1), size), lambda i: ((i - F.col("first")) % 2 == 0) & (i + (2 * n - 2) <= size))
            return F.transform(
                starts,
                lambda i: F.struct(
                    F.lower(F.array_join(F.slice("runs", i, 2 * n - 1), "")).alias("words"),
                    F.lower(F.coalesce(F.get("runs", i - 2), F.lit(""))).alias("before"),
                    F.lower(F.coalesce(F.get("runs", i + (2 * n - 2)), F.lit(""))).alias("after"),
                    (i == 2).alias("at_start"),
                    (i + (2 * n - 1) == size).alias("at_end"),
                ),
            )

        if not self.lengths:
            return texts.limit(0)
        found = F.explode(F.flatten(F.array(*[phrases(n) for n in self.lengths])))
        places = runs.withColumn("first", first).select("at", "text", found.alias("p")).select("at", "text", "p.*")
        lead, tail = F.col("lead"), F.col("tail")
        fits_before = (lead == "") | (F.col("before").endswith(lead) & (F.col("at_start") | (F.length("before") > F.length(lead))))
        fits_after = (tail == "") | (F.col("after").startswith(tail) & (F.col("at_end") | (F.length("after") > F.length(tail))))
        return places.join(self.parts, "words").where(fits_before & fits_after).select("at", "text").distinct()


def texts_of(rows: DataFrame, at: list[str]) -> DataFrame:
    """Every text of a record, list elements included, with the columns that identify the record."""
    lists = []
    for field in rows.schema.fields:
        if isinstance(field.dataType, T.StringType):
            lists.append(F.array(field.name))
        elif isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType, T.StringType):
            lists.append(F.coalesce(F.col(field.name), F.array().cast("array<string>")))
    return rows.select(F.struct(*at).alias("at"), F.explode(F.array_distinct(F.concat(*lists))).alias("text"))


def leave_policies(policies: DataFrame, at: list[str], persons: Persons) -> DataFrame:
    """The policy records that list a person or have one as principal, without these."""
    named = persons.named_in(texts_of(policies.select(*at, "people", "principal"), at).where("text is not null"))
    gone = named.groupBy("at").agg(F.collect_set("text").alias("gone")).select("at.*", "gone")

    def is_gone(text: Column) -> Column:
        return F.coalesce(F.array_contains("gone", text), F.lit(False))

    left = policies.join(gone, at)
    return left.withColumn("people", F.filter("people", lambda p: ~is_gone(p))).withColumn(
        "principal", F.when(~is_gone(F.col("principal")), F.col("principal"))
    ).drop("gone")


def replace_rows(rows: DataFrame, changed: DataFrame, at: list[str], columns: list[str]) -> DataFrame:
    """Rows with the given columns taken from ``changed`` where it has the record."""
    new = changed.select(*at, F.struct(*columns).alias("__new"))
    values = [F.when(F.col("__new").isNotNull(), F.col(f"__new.{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in rows.columns]
    return rows.join(new, at, "left").select(*values)


def touched_records(table: str, removed: DataFrame, changed: DataFrame | None, at: list[str]) -> DataFrame:
    """One row per record that was removed or changed; one that was both counts as removed."""
    rows = removed.select(*at, F.lit("removed").alias("action"))
    if changed is not None:
        rows = rows.unionByName(changed.select(*at).distinct().join(removed, at, "left_anti").withColumn("action", F.lit("changed")))
    place = {"seq": "bigint", "topic": "string", "partition": "int", "offset": "bigint"}
    columns = [(F.col(c) if c in at else F.lit(None)).cast(kind).alias(c) for c, kind in place.items()]
    return rows.select(F.lit(table).alias("table_name"), "action", *columns)
