"""Bounded samples of labelled documents, on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id as text, modulo the divisor: splits documents for training and testing. Null counts as empty."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, seed: int = 17) -> DataFrame:
    """text, label (0 or 1) of about `rows` labelled documents, drawn by a hash of doc_id.

    labels: doc_id and the label's column; null labels are left out. The drawn ids are
    few by construction, so that they are sent to the documents and no text is shuffled.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label")).where("_id is not null and label is not null")
    total = max(1, known.count())
    share = int(min(1.0, rows / total) * (1 << 30))
    drawn = known.where(F.pmod(F.xxhash64("_id", F.lit(seed)), F.lit(1 << 30)) < share)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("_id")).select("text", "label")
