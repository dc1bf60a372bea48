"""Readers of the four typed change logs and of the raw topic records.

Every reader uses the declared schema (no inference) and refuses a file whose
column has another type, so that a producer change fails loudly instead of
being silently cast.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridewise import schemas

TABLES = {
    "step_log": schemas.STEP_LOG,
    "entity_log": schemas.ENTITY_LOG,
    "policy_log": schemas.POLICY_LOG,
    "point_bands": schemas.POINT_BANDS,
    "topic_records": schemas.TOPIC_RECORDS,
    "step_feed": schemas.STEP_LOG,
}
#: Tables with texts that can name a person.
TABLES_WITH_PERSONS = ["step_log", "step_feed", "entity_log", "policy_log", "topic_records"]


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def _check_types(found: T.StructType, declared: T.StructType, path: str) -> None:
    by_name = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        actual = by_name.get(field.name)
        if actual is None:
            continue
        if actual != field.dataType:
            raise TypeError(
                f"{path}: column {field.name} is {actual.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema, failing on a changed type.

    The check compares the file footers' schema with the declared one; it reads
    metadata only. The scan itself uses the declared schema, so column pruning
    and filter pushdown reach the Parquet reader.
    """
    _check_types(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the job's tables by name from a data folder."""
    return read_declared(spark, table_path(data_dir, name), TABLES[name])


def scan_steps(step_log: DataFrame) -> DataFrame:
    """One row per logged step record.

    Rows that share a seq are one exported record written twice; every other
    row, however odd, passes through unchanged.
    """
    return step_log.dropDuplicates(["seq"]).select(*schemas.STEP_LOG.fieldNames())


def scan_entities(entity_log: DataFrame) -> DataFrame:
    """Every entity record, unchanged."""
    return entity_log.select(*schemas.ENTITY_LOG.fieldNames())


def scan_policies(policy_log: DataFrame) -> DataFrame:
    """Every policy record, with member arrays untouched."""
    return policy_log.select(*schemas.POLICY_LOG.fieldNames())

