"""Corpus jobs over the tables of a folder: each takes (spark, data_dir)."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridewise.llm.bins import pack_best_fit, word_tokenizer
from stridewise.llm.collocations import mine_collocations
from stridewise.llm.fingerprints import compare_with_edits
from stridewise.llm.labelled import remainder
from stridewise.llm.manifest import build_manifest, leaf_hash, verify
from stridewise.llm.mixing import mix_sources
from stridewise.llm.neighbours import nearest
from stridewise.llm.packing import default_tokenizer, pack_documents
from stridewise.llm.quality import learn_quality, score_quality
from stridewise.llm.repeats import remove_repeats
from stridewise.llm.secrets import scan_secrets
from stridewise.llm.similar import similar_documents
from stridewise.llm.toxicity import learn_toxicity, score_toxicity


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes of each document."""
    mix = mix_sources(table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern spans, and all spans."""
    scanned = scan_secrets(table(spark, data_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return scanned.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "random")).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        count("random").alias("n_random"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its half-edited copy, and their likeness."""
    return compare_with_edits(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in the packed sequences, its ids given by their checksum."""

    def digest(batches):
        for batch in batches:
            lists = batch.column("tokens")
            at, flat = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            rest = {c: batch.column(c) for c in ("doc_tokens", "sequence_id", "offset")}
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "start": batch.column("start"), "length": np.diff(at).astype(np.int64), "ids_crc32": pa.array(sums, pa.int64()), **rest})

    pieces = pack_documents(table(spark, data_dir, "documents"), default_tokenizer())
    return pieces.mapInArrow(digest, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def _judged(scores: DataFrame, divisor: int, held_out: int, limit: float) -> DataFrame:
    is_held_out = remainder(F.col("doc_id"), divisor) == held_out
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", (F.col("score") >= limit).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the rest is held out."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = learn_toxicity(docs, labels.where(remainder(F.col("doc_id"), 3) != 1))
    return _judged(score_toxicity(docs, model), 3, 1, 0.7)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels; the rest is held out."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = learn_quality(docs, labels.where(remainder(F.col("doc_id"), 5) != 0))
    return _judged(score_quality(docs, model), 5, 0, 0.3)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the number of links of each."""
    return similar_documents(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occurred before."""
    size = (F.octet_length("kept") + F.col("n_removed")).cast("long")
    return remove_repeats(table(spark, data_dir, "documents")).select("doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return mine_collocations(table(spark, data_dir, "documents"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its proof in the dataset's manifest, and whether an altered copy is found out.

    Line breaks are deleted from half of the copies, chosen by their id.
    """
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    checked = verify(build_manifest(table(spark, data_dir, "documents"), altered=leaf_hash(text=altered)), "altered")
    siblings = F.array_join(F.transform("path", lambda run: F.concat(run["before"], run["after"])), "")
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"), "folded_root", "verified")


def best_fit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in as few sequences as can be, its ids given by their checksum."""

    def digest(batches):
        for batch in batches:
            lists = batch.column("tokens")
            at, flat = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            kept = {c: batch.column(c) for c in ("doc_id", "piece", "start")}
            yield pa.record_batch({**kept, "length": np.diff(at).astype(np.int64), "ids_crc32": pa.array(sums, pa.int64()), "sequence_id": batch.column("sequence_id"), "offset": batch.column("offset")})

    pieces = pack_best_fit(table(spark, data_dir, "documents"), word_tokenizer())
    return pieces.mapInArrow(digest, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
