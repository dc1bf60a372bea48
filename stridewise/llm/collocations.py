"""Mine collocations: phrases of two or three words that occur together far more often than apart.

Every word position starts a suffix, cut after three words or where its piece of text ends.
Suffixes are divided by their first two words, as in building a suffix tree larger than
memory: prefixes are dealt to groups of a fixed memory budget, and a prefix that would fill
a group alone is extended by its third word. Each group builds its part of the tree by
itself: sorted suffixes are the leaves, and a phrase's count is the total of the leaves below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridewise.llm.words import Hasher, Words, chunks, mix, text_bytes
from stridewise.session import materialize

BREAKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
WORD_BYTES = ~BREAKS & ~np.isin(np.arange(256), [9, 32])
LOWER = np.arange(256, dtype=np.uint8) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint8)

#: Of so many positions in a full group one is looked at to find prefixes that need a third word.
SAMPLED = 64


class _Positions:
    """The words of a chunk of texts: id of each (a hash of language and word), and whether its piece goes on after it."""

    def __init__(self, chunk: pa.RecordBatch, hasher: Hasher):
        self.words = words = Words(chunk.column("text"), WORD_BYTES)
        words.flat = LOWER[words.flat]
        self.langs = chunk.column("lang").fill_null("und").dictionary_encode()
        flat, at = text_bytes(self.langs.dictionary)
        self.lang = self.langs.indices.to_numpy()[words.text]
        self.ids = mix(hasher.words(words) + hasher.ranges(hasher.sums(flat), at[:-1], at[1:])[self.lang] * np.uint64(3))
        breaks = np.concatenate([[0], np.cumsum(BREAKS[words.flat], dtype=np.int32)])
        self.goes_on = np.zeros(len(self.ids), bool)
        self.goes_on[:-1] = (words.text[1:] == words.text[:-1]) & (breaks[words.begin[1:]] == breaks[words.end[:-1]])

    def suffixes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The suffixes of two or more words; the third id is 0 where there is no third word."""
        at = np.flatnonzero(self.goes_on)
        third = np.append(self.ids, np.uint64(0))[np.where(self.goes_on[at + 1], at + 2, len(self.ids))]
        return self.ids[at], self.ids[at + 1], third


def _prefix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first + second * np.uint64(5))


def count_words(docs: DataFrame, stride: int) -> DataFrame:
    """id, lang, word, n of every distinct word of a language; also id, n of the two-word prefix at every stride-th suffix, without word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for chunk in chunks(batch, "text"):
                here = _Positions(chunk, hasher)
                ids, place, n = np.unique(here.ids, return_index=True, return_counts=True)
                lang = here.langs.dictionary.take(pa.array(here.lang[place]))
                yield pa.record_batch({"id": ids.view(np.int64), "lang": lang, "word": here.words.strings(place), "n": n.astype(np.int64)})
                first, second, _ = here.suffixes()
                start = int(first.sum() % np.uint64(stride))  # any place will do, but the same one in a rerun
                ids, n = np.unique(_prefix(first[start::stride], second[start::stride]), return_counts=True)
                none = pa.nulls(len(ids), pa.string())
                yield pa.record_batch({"id": ids.view(np.int64), "lang": none, "word": none, "n": n.astype(np.int64)})

    return docs.select("lang", "text").mapInArrow(count, "id long, lang string, word string, n long").groupBy("id", "lang", "word").agg(F.sum("n").alias("n"))


def deal_suffixes(docs: DataFrame, groups: int, long_prefixes: np.ndarray) -> DataFrame:
    """group, w1, w2, w3, n: the distinct suffixes of a part of the corpus, as one row of lists for each group they go to."""
    extended = docs.sparkSession.sparkContext.broadcast(np.sort(long_prefixes))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for chunk in chunks(batch, "text"):
                words = _Positions(chunk, hasher).suffixes()
                prefix = _prefix(*words[:2])
                whole = mix(prefix + words[2] * np.uint64(7))
                _, place, n = np.unique(whole, return_index=True, return_counts=True)
                by = np.where(np.isin(prefix[place], extended.value), whole[place], prefix[place])
                group = (by % np.uint64(groups)).astype(np.int64)
                order = np.lexsort((words[0][place], group))
                found, begin = np.unique(group[order], return_index=True)
                offsets = pa.array(np.append(begin, len(order)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(w[place][order].view(np.int64))) for w in words]
                counts = pa.ListArray.from_arrays(offsets, pa.array(n[order].astype(np.int32)))
                yield pa.record_batch([pa.array(found), *lists, counts], names=["group", "w1", "w2", "w3", "n"])

    return docs.select("lang", "text").mapInArrow(deal, "group long, w1 array<long>, w2 array<long>, w3 array<long>, n array<int>")


def count_phrases(dealt: DataFrame, least: int, long_prefixes: np.ndarray) -> DataFrame:
    """w1, w2, w3 (0: a phrase of two words), a: every phrase that occurs `least` times or more."""
    extended = dealt.sparkSession.sparkContext.broadcast(np.sort(long_prefixes))

    def subtree(table: pa.Table) -> pa.Table:
        w1, w2, w3, n = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("w1", "w2", "w3", "n"))
        order = np.lexsort((w3, w2, w1))
        w1, w2, w3, n = w1[order], w2[order], w3[order], n[order].astype(np.int64)
        new_pair = np.append(True, (w1[1:] != w1[:-1]) | (w2[1:] != w2[:-1]))[: len(n)]
        leaf = np.flatnonzero(new_pair | np.append(True, w3[1:] != w3[:-1])[: len(n)])
        pair = np.flatnonzero(new_pair)
        place = np.concatenate([leaf[w3[leaf] != 0], pair])
        total = np.concatenate([np.add.reduceat(n, leaf)[w3[leaf] != 0], np.add.reduceat(n, pair)])
        third = np.concatenate([w3[leaf[w3[leaf] != 0]], np.zeros(len(pair), np.int64)])
        # Of an extended prefix other groups hold the rest, so that its count is not yet known.
        partial = np.isin(_prefix(w1[place].view(np.uint64), w2[place].view(np.uint64)), extended.value)
        keep = (total >= least) | (partial & (third == 0))
        return pa.table({"w1": w1[place][keep], "w2": w2[place][keep], "w3": third[keep], "a": total[keep]})

    nodes = dealt.groupBy("group").applyInArrow(subtree, "w1 long, w2 long, w3 long, a long")
    return nodes.groupBy("w1", "w2", "w3").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 a a / (left right)), exactly: products are decimals of 38 digits."""
    a, left, right = (x.cast("decimal(19,0)") for x in (a, left, right))
    return F.call_function("div", (a * a).cast("decimal(32,0)") * F.lit(1_000_000).cast("decimal(7,0)"), (left * right).cast("decimal(38,0)"))


def mine_collocations(docs: DataFrame, least: int = 10, top: int = 2000, budget: int = 1 << 20) -> DataFrame:
    """The strongest collocations of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line breaks; words are
    runs without blanks. a: occurrences of the phrase, `least` or more. Cut in two, its parts
    occur l and r times, and score is a a / (l r) in millionths at the cut where that is lowest.
    n: words of the language. A phrase is left out if half of its occurrences or more belong
    to one longer phrase. Ties in score and a go by phrase.

    Null texts are empty, a null language is `und`, and repeated rows count each. A table
    without phrases gives no rows. budget: suffixes in a group, about 100 bytes each in memory.
    """
    counted = materialize(count_words(docs, max(1, budget // SAMPLED)))
    words = counted.where("word is not null")
    sizes = materialize(words.groupBy("lang").agg(F.sum("n").alias("n")))
    groups = max(1, -(-(sizes.agg(F.sum("n")).first()[0] or 0) // budget))
    # At most a few prefixes for each group can be so frequent.
    long_prefixes = counted.where(F.col("word").isNull() & (F.col("n") > SAMPLED // 4)).select("id").toPandas()["id"].to_numpy(np.int64).view(np.uint64)
    phrases = materialize(count_phrases(deal_suffixes(docs, groups, long_prefixes), least, long_prefixes))

    known = words.where(F.col("n") >= least)
    one = known.select(F.col("id").alias("w1"), "lang", F.col("word").alias("word1"), F.col("n").alias("n1"))
    two = known.select(F.col("id").alias("w2"), F.col("word").alias("word2"), F.col("n").alias("n2"))
    pairs = materialize(phrases.where("w3 = 0").drop("w3").join(one, "w1").join(two, "w2"))
    begins = pairs.select("w1", "w2", "lang", "word1", "word2", "n1", F.col("a").alias("n12"))
    ends = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("word2").alias("word3"), F.col("n2").alias("n3"), F.col("a").alias("n23"))
    triples = materialize(phrases.where("w3 != 0").join(begins, ["w1", "w2"]).join(ends, ["w2", "w3"]))

    longer = triples.select("w1", "w2", "a").union(triples.select("w2", "w3", "a")).groupBy("w1", "w2").agg(F.max("a").alias("longest"))
    free = pairs.join(longer, ["w1", "w2"], "left").where("longest is null or 100 * longest < 50 * a")
    cut = free.select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", F.col("n1").alias("l"), F.col("n2").alias("r"), _score(F.col("a"), F.col("n1"), F.col("n2")).alias("score"))
    early, late = _score(F.col("a"), F.col("n1"), F.col("n23")), _score(F.col("a"), F.col("n12"), F.col("n3"))
    first = F.col("early") <= F.col("late")
    both = triples.withColumn("early", early).withColumn("late", late)
    cut = cut.union(both.select("lang", F.concat_ws(" ", "word1", "word2", "word3"), "a", F.when(first, F.col("n1")).otherwise(F.col("n12")), F.when(first, F.col("n23")).otherwise(F.col("n3")), F.least("early", "late")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = cut.withColumn("rank", place).where(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
