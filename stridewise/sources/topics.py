"""Raw keyed JSON topic records: strict decoding, quarantine and arrival order.

Each record is parsed once into a VARIANT value; JSON types are read from the
variant, so a number written as a string, a fraction for an integer or an
array for a date-time is told apart from a valid value, all on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field names and kinds of each topic's JSON payload.
TOPIC_FIELDS = {
    "steps": {"entityId": "string", "dateOfRecording": "datetime", "stepsCount": "int"},
    "entities": {"entityId": "string", "entityType": "string", "gender": "string", "dateOfBirth": "date"},
    "policies": {
        "policyId": "string",
        "effectiveFrom": "date",
        "effectiveTo": "date",
        "principal": "string",
        "people": "string_array",
    },
    "steps-points": {"stepsFrom": "int", "stepsTo": "int", "points": "int"},
}

# Arrival order of topics at equal record time: bands, entities, policies, steps.
TOPIC_ORDER = ["steps-points", "entities", "policies", "steps"]

DECODED_COLUMNS = {
    "entityId": "string",
    "entityType": "string",
    "gender": "string",
    "dateOfBirth": "date",
    "dateOfRecording": "timestamp_ntz",
    "stepsCount": "int",
    "policyId": "string",
    "effectiveFrom": "date",
    "effectiveTo": "date",
    "principal": "string",
    "people": "array<string>",
    "stepsFrom": "int",
    "stepsTo": "int",
    "points": "int",
}

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _absent(sub: Column) -> Column:
    return sub.isNull() | F.is_variant_null(sub)


def _text(sub: Column) -> Column:
    return F.variant_get(sub, "$", "string")


def _type_ok(sub: Column, kind: str) -> Column:
    t = F.schema_of_variant(sub)
    if kind == "string":
        ok = t == "STRING"
    elif kind == "int":
        ok = (t == "BIGINT") & F.try_variant_get(sub, "$", "int").isNotNull()
    elif kind == "date":
        s = _text(sub)
        ok = (t == "STRING") & s.rlike(DATE_TEXT) & s.try_cast("date").isNotNull()
    elif kind == "datetime":
        s = _text(sub)
        ok = (t == "STRING") & s.rlike(DATETIME_TEXT) & s.try_cast("timestamp_ntz").isNotNull()
    elif kind == "string_array":
        items = F.variant_get(sub, "$", "array<variant>")
        ok = t.startswith("ARRAY") & F.forall(
            items, lambda e: F.is_variant_null(e) | (F.schema_of_variant(e) == "STRING")
        )
    else:
        raise ValueError(kind)
    return _absent(sub) | F.coalesce(ok, F.lit(False))


def _value(sub: Column, kind: str) -> Column:
    if kind == "string":
        return _text(sub)
    if kind == "int":
        return F.variant_get(sub, "$", "int")
    if kind == "date":
        return _text(sub).cast("date")
    if kind == "datetime":
        return _text(sub).cast("timestamp_ntz")
    return F.variant_get(sub, "$", "array<string>")


def decode_json_records(records: DataFrame) -> DataFrame:
    """Typed rows of raw topic records, with the first reason each bad one is rejected.

    error: 'null_payload' (null value or JSON null), 'malformed' (empty, not
    parseable, not an object), 'unknown_field' (a top-level name outside the
    topic's fields), 'bad_type' (wrong JSON type, an integer written as text
    or a fraction or beyond 32 bits, a date or date-time not in ISO form), or
    null. Missing fields and JSON nulls read as null. A record exported twice
    (same topic, partition and offset) counts once. The raw value and the
    record time are kept at the end.
    """
    base = records.dropDuplicates(["topic", "partition", "offset"]).withColumn(
        "__v", F.try_parse_json("value")
    )
    v = F.col("__v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    # Text after the object is ignored by the parser; inside a list it is an error or one more element.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit(",0]")))
    alone = (F.try_variant_get(listed, "$[1]", "int") == 0) & F.try_variant_get(listed, "$[2]", "string").isNull()
    alone = F.coalesce(alone, F.lit(False))
    keys = F.json_object_keys("value")

    unknown = F.lit(False)
    bad = F.lit(False)
    for topic, fields in TOPIC_FIELDS.items():
        allowed = F.array(*[F.lit(n) for n in fields])
        unknown = F.when(F.col("topic") == topic, F.size(F.array_except(keys, allowed)) > 0).otherwise(unknown)
        type_ok = F.lit(True)
        for name, kind in fields.items():
            type_ok = type_ok & _type_ok(_field(v, name), kind)
        bad = F.when(F.col("topic") == topic, ~type_ok).otherwise(bad)
    known = F.col("topic").isin(*TOPIC_FIELDS)
    unknown = F.when(known, unknown).otherwise(F.size(keys) > 0)

    error = (
        F.when(F.col("value").isNull() | (alone & F.coalesce(F.is_variant_null(v), F.lit(False))), F.lit("null_payload"))
        .when(v.isNull() | ~alone | ~is_object, F.lit("malformed"))
        .when(unknown, F.lit("unknown_field"))
        .when(bad, F.lit("bad_type"))
    )
    with_error = base.withColumn("error", error)

    typed = []
    for col_name, dtype in DECODED_COLUMNS.items():
        expr = F.lit(None).cast(dtype)
        for topic, fields in TOPIC_FIELDS.items():
            if col_name in fields:
                expr = F.when(
                    (F.col("topic") == topic) & F.col("error").isNull(),
                    _value(_field(v, col_name), fields[col_name]),
                ).otherwise(expr)
        typed.append(expr.cast(dtype).alias(col_name))
    return with_error.select("topic", "partition", "offset", "key", "error", *typed, "value", "timestamp")


def rejected_records(decoded: DataFrame) -> DataFrame:
    """The quarantine: every record that failed to decode, with its raw payload."""
    return decoded.where(F.col("error").isNotNull()).select(
        "topic", "partition", "offset", "key", "error", "value"
    )


def require_clean(decoded: DataFrame) -> None:
    """Refuse to go on when any record failed to decode (the strict mode)."""
    bad = rejected_records(decoded).limit(1).count()
    if bad:
        raise ValueError("topic records failed to decode; see the rejected-records table")


def topic_rank() -> Column:
    """Place of a record's topic among records of one time."""
    return F.array_position(F.array(*[F.lit(t) for t in TOPIC_ORDER]), F.col("topic"))


def with_arrival_seq(decoded: DataFrame) -> DataFrame:
    """Give decoded records one arrival order across topics.

    Order is record time, then topic (bands, entities, policies, steps), then
    partition, then offset. A global sort range-partitions the records and
    ``monotonically_increasing_id`` then numbers them in that order without a
    single-task pass; the caller materializes the result to pin the numbers.
    """
    ordered = decoded.orderBy(F.col("timestamp"), topic_rank(), F.col("partition"), F.col("offset"))
    return ordered.withColumn("seq", F.monotonically_increasing_id())


def topic_logs(sequenced: DataFrame) -> dict[str, DataFrame]:
    """The four typed logs of decoded, sequenced records without errors."""
    good = sequenced.where(F.col("error").isNull())

    def of(topic: str) -> DataFrame:
        return good.where(F.col("topic") == topic)

    return {
        "step_log": of("steps").select(
            "seq", "key", F.col("partition").alias("part"), "entityId", "dateOfRecording", "stepsCount"
        ),
        "entity_log": of("entities").select("seq", "key", "entityId", "entityType", "gender", "dateOfBirth"),
        "policy_log": of("policies").select(
            "seq", "key", "policyId", "effectiveFrom", "effectiveTo", "principal", "people"
        ),
        "point_bands": of("steps-points").select("seq", "key", "stepsFrom", "stepsTo", "points"),
    }


def error_counts(decoded: DataFrame) -> DataFrame:
    """Number of rejected records per topic and error."""
    return rejected_records(decoded).groupBy("topic", "error").count()


def _kafka_rows(df: DataFrame) -> DataFrame:
    return df.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def stream_kafka_topics(spark, servers: str, topic_names: list[str], max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Records of Kafka topics as a stream, in the topic-record shape (needs the Kafka connector).

    The checkpoint of the consuming query tracks the offsets.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topic_names))
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return _kafka_rows(reader.load())
