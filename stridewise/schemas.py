"""Declared schemas of the input logs, the topic records and the award record."""

from __future__ import annotations

from pyspark.sql import types as T

STEP_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("entityId", T.StringType()),
        T.StructField("dateOfRecording", T.TimestampNTZType()),
        T.StructField("stepsCount", T.IntegerType()),
    ]
)

ENTITY_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("entityId", T.StringType()),
        T.StructField("entityType", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("dateOfBirth", T.DateType()),
    ]
)

POLICY_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("policyId", T.StringType()),
        T.StructField("effectiveFrom", T.DateType()),
        T.StructField("effectiveTo", T.DateType()),
        T.StructField("principal", T.StringType()),
        T.StructField("people", T.ArrayType(T.StringType())),
    ]
)

POINT_BANDS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("stepsFrom", T.IntegerType()),
        T.StructField("stepsTo", T.IntegerType()),
        T.StructField("points", T.IntegerType()),
    ]
)

TOPIC_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Field names of the nested records, in the order the JSON payloads carry them.
ENTITY_FIELDS = ["entityId", "entityType", "gender", "dateOfBirth"]
POLICY_FIELDS = ["policyId", "effectiveFrom", "effectiveTo", "principal", "people"]
STEP_FIELDS = ["entityId", "dateOfRecording", "stepsCount"]
RULE_FIELDS = ["stepsFrom", "stepsTo", "points"]

ENTITY = T.StructType([f for f in ENTITY_LOG.fields if f.name in ENTITY_FIELDS])
POLICY = T.StructType([f for f in POLICY_LOG.fields if f.name in POLICY_FIELDS])

# Columns of one award, as written to the award table or topic.
AWARD_COLUMNS = [
    "key",
    "seq",
    "policy",
    "customer",
    "activityType",
    "date",
    "steps",
    "points",
    "reason",
]
