"""Draws documents that resemble a target corpus, by importance weights over hashed word runs.

Every run of one to three words is hashed to a bucket.  A bucket's gain is the
log ratio of its share in the target texts to its share in the documents, and
a document's weight adds up the gains of its runs.  Gumbel noise from a seeded
hash of the id turns the highest scores into a draw without replacement.

Texts are cut into lines.  A line that occurs many times in a block of
documents, as boilerplate does, is hashed once and counted as often as it
occurs; runs that cross a line end are added separately.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netsentry.session import saved

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BUCKETS = 10_000
SHARE = 0.05
MIN_WORDS = 20
SEED = 42
BLOCK_BYTES = 8 << 20
# monotonically_increasing_id keeps the partition above this many bits of the row's position.
POSITION_BITS = 33


def word_runs(words: list[bytes]) -> list[int]:
    """The CRC-32 of every run of one to three words joined by a space."""
    following = [b" " + word for word in words[1:]]
    one = list(map(crc32, words))
    two = list(map(crc32, following, one))
    return one + two + list(map(crc32, following[1:], two))


class Block:
    """The hashed word runs of some texts, held once for each distinct line."""

    def __init__(self, texts: list[bytes], buckets: int):
        known: dict[bytes, int] = {}
        words: list[list[bytes]] = []
        lines, crossing = [], []
        for doc, text in enumerate(texts):
            before: list[bytes] = []
            for line in text.lower().split(b"\n"):
                at = known.get(line)
                if at is None:
                    at = known[line] = len(words)
                    words.append(WORD.findall(line))
                lines.append((doc, at))
                if found := words[at]:
                    if before:
                        first = crc32(b" " + found[0], crc32(before[-1]))
                        crossing.append((doc, first))
                        if len(found) > 1:
                            crossing.append((doc, crc32(b" " + found[1], first)))
                        if len(before) > 1:
                            crossing.append((doc, crc32(b" ".join((*before, found[0])))))
                    before = (before + found[-2:])[-2:]
        runs = [word_runs(w) for w in words]
        self.sizes = np.fromiter(map(len, runs), np.int64, len(runs))
        self.runs = np.fromiter(chain.from_iterable(runs), np.int64, int(self.sizes.sum())) % buckets
        self.n_words = np.fromiter(map(len, words), np.int64, len(words))
        self.docs, self.lines = np.array(lines, np.int64).reshape(-1, 2).T
        self.crossing_docs, crossed = np.array(crossing, np.int64).reshape(-1, 2).T
        self.crossing, self.buckets, self.n_docs = crossed % buckets, buckets, len(texts)

    def counts(self) -> np.ndarray:
        """How often each bucket occurs in all texts."""
        times = np.bincount(self.lines, minlength=len(self.sizes))
        inside = np.bincount(self.runs, np.repeat(times, self.sizes), self.buckets)
        return inside.astype(np.int64) + np.bincount(self.crossing, minlength=self.buckets)

    def per_text(self, by_line: np.ndarray, by_crossing: np.ndarray) -> np.ndarray:
        """Figures of lines and of crossing runs, added up by text."""
        total = np.bincount(self.docs, by_line[self.lines], self.n_docs)
        return (total + np.bincount(self.crossing_docs, by_crossing, self.n_docs)).astype(np.int64)

    def weigh(self, gains: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words, runs and summed gains of each text."""
        line_of_run = np.repeat(np.arange(len(self.sizes)), self.sizes)
        line_gain = np.bincount(line_of_run, gains[self.runs], len(self.sizes))
        none, ones = np.zeros(len(self.crossing)), np.ones(len(self.crossing))
        return (self.per_text(self.n_words, none), self.per_text(self.sizes, ones),
                self.per_text(line_gain, gains[self.crossing]))


def text_blocks(texts: pd.Series, limit: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The texts as UTF-8, some at a time, so that a block's size depends on bytes and not on rows."""
    block, size = [], 0
    for text in texts:
        block.append(text.encode() if isinstance(text, str) else b"")
        size += len(block[-1])
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in the column ``text``; every task sends one row for each bucket at most."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in text_blocks(batch["text"]):
                total += Block(block, buckets).counts()
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    summed = texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in summed.collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed share in the target to that in the documents, floored."""
    n = len(docs)
    return np.floor(1000 * np.log((target + 1.0) * (docs.sum() + n) / ((docs + 1.0) * (target.sum() + n))))


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the id."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8),
               16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))


def importance(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) for every row of ``docs``.

    Both frames need a column ``text``; others are ignored.  Null and empty
    texts have no features and weight 0.  Repeated rows stay repeated.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [np.array(Block(block, buckets).weigh(gains)) for block in text_blocks(batch["text"])]
            n_words, n_features, weight = np.concatenate([np.zeros((3, 0), np.int64), *parts], axis=1)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_words": n_words, "n_features": n_features,
                                "weight": weight})

    weighed = docs.select("doc_id", "text").mapInPandas(weigh, "doc_id long, n_words long, n_features long, weight long")
    return weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))


def draw(scores: DataFrame, share: float = SHARE, min_words: int = MIN_WORDS) -> DataFrame:
    """``scores`` with ``rank``: 1, 2, 3... for the drawn share of the texts that are long enough, else null.

    Ties go to the smaller id.  Rows are sorted in ranges; a row's rank is its
    place in its range after all rows of the ranges before.
    """
    # Sorting in ranges reads its input twice, so the scores are stored first.
    ordered = (saved(scores, "scores").withColumn("long_enough", F.col("n_words") >= min_words)
               .repartitionByRange(F.desc("long_enough"), F.desc("score"), F.asc_nulls_last("doc_id"))
               .sortWithinPartitions(F.desc("long_enough"), F.desc("score"), F.asc_nulls_last("doc_id")))
    placed = saved(ordered.withColumn("place", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("place", POSITION_BITS)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if("long_enough").alias("fit"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    drawn = F.floor(F.sum("fit").over(whole) * round(share * 1_000_000) / 1_000_000)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), drawn.alias("drawn"))
    rank = F.col("start") + F.col("place").bitwiseAND((1 << POSITION_BITS) - 1) + 1
    return (placed.withColumn("part", part).join(starts, "part")
            .withColumn("rank", F.when(rank <= F.col("drawn"), rank)).select(*scores.columns, "rank"))


def resample(docs: DataFrame, target: DataFrame, share: float = SHARE) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns; rows without an id are never drawn."""
    drawn = draw(importance(docs, target), share).where("rank is not null").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi")


def document_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Importance and rank of every document, with the texts of ``benchmark`` as the target."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return draw(importance(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))).select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words")
