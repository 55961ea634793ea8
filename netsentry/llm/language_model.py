"""Scores texts with an interpolated bigram model learned from part of them.

The probability of a word is a mixture of three estimates: how often it
followed the word before, how often it occurs at all, and one share for any
unseen word.  How far the first can be trusted depends on how often the word
before was seen, so contexts are bucketed by frequency and each bucket has its
own mixture weights, learned by expectation-maximisation on documents that
were left out of the counts (deleted interpolation).

Counts cover the whole corpus and never meet in one place.  Texts are packed
into blocks of numbered words.  A block sends each different word and pair,
hashed, to the shard that adds up its counts, and gets the totals back, so the
traffic depends on different pairs and not on how common any of them is.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from netsentry.session import saved

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
END = b"\n"  # no word holds white space
BLOCK_TOKENS = 1_000_000
SHARD_TOKENS = 500_000
# Of FOLDS parts by id, HELD_OUT is scored only; one training text in TUNING sets the mixture weights.
FOLDS, HELD_OUT, TUNING = 5, 1, 10
BUCKETS = 48
MAX_ROUNDS, TOLERANCE = 20, 0.001
START = np.uint64(0x5851F42D4C957F2D)
ODD = np.uint64(0x9E3779B97F4A7C15)
ONE = np.uint64(1)

BLOCK = ("block long, tuning boolean, doc_ids array<long>, held_out array<boolean>, lengths binary, words binary, "
         "hashes binary, train_tokens long")
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double")


def packed(values: np.ndarray) -> bytes:
    """Whole numbers below 2^32, compressed; equal bytes of all numbers lie together, as most of them are 0."""
    return zlib.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


class BlockBuilder:
    """Collects texts as numbered words until there are enough for a block."""

    def __init__(self, tuning: bool):
        self.tuning, self.size = tuning, 0
        self.index: dict[bytes, int] = {}
        self.docs: list[tuple] = []
        self.texts: list[np.ndarray] = []

    def add(self, doc_id: int | None, held_out: bool, text: str | None) -> None:
        words = WORD.findall(text.encode().lower()) if isinstance(text, str) else []
        words.append(END)
        index = self.index
        self.texts.append(np.fromiter((index.setdefault(w, len(index)) for w in words), np.int32, len(words)))
        self.docs.append((doc_id, held_out, len(words)))
        self.size += len(words)

    def row(self, block: int) -> pd.DataFrame:
        words = np.concatenate(self.texts)
        order = np.argsort(-np.bincount(words), kind="stable")  # common words get small numbers, which compress well
        number = np.empty_like(order)
        number[order] = np.arange(len(order))
        hashes = np.fromiter(map(xxh3_64_intdigest, self.index), np.uint64, len(self.index))[order]
        doc_ids, held_out, lengths = zip(*self.docs)
        train = sum(n for _, held, n in self.docs if not held)
        return pd.DataFrame([(block, self.tuning, list(doc_ids), list(held_out), packed(np.array(lengths)),
                              packed(number[words]), hashes.tobytes(), train)],
                            columns=[part.split()[0] for part in BLOCK.split(", ")])


def text_blocks(docs: DataFrame, block_tokens: int) -> DataFrame:
    """All texts in blocks of numbered words; texts that tune the mixture have blocks of their own."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    held_out = fold % FOLDS == HELD_OUT
    tuning = ~held_out & (F.floor(fold / FOLDS) % TUNING == 0)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 32
        builders = {flag: BlockBuilder(flag) for flag in (False, True)}
        for batch in batches:
            for doc_id, text, held, tune in zip(batch["doc_id"].astype("Int64"), batch["text"], batch["held_out"], batch["tuning"]):
                builder = builders[tune]
                builder.add(None if doc_id is pd.NA else int(doc_id), held, text)
                if builder.size >= block_tokens:
                    yield builder.row(block)
                    builders[tune] = BlockBuilder(tune)
                    block += 1
        for builder in builders.values():
            if builder.size:
                yield builder.row(block)
                block += 1

    return docs.select("doc_id", "text", held_out.alias("held_out"), tuning.alias("tuning")).mapInPandas(build, BLOCK)


class Grams:
    """The words and pairs of one block: ``keys`` has each different one once, single words as odd numbers."""

    def __init__(self, row):
        self.lengths, self.words = unpacked(row.lengths), unpacked(row.words)
        self.starts = np.cumsum(self.lengths) - self.lengths
        hashes = np.frombuffer(row.hashes, np.uint64)
        here = hashes[self.words]
        before = np.roll(here, 1)
        before[self.starts] = START
        pairs, self.pairs = np.unique((before * ODD + here) & ~ONE, return_inverse=True)
        self.n_words = len(hashes)
        self.keys = np.concatenate([[START & ~ONE], hashes | ONE, pairs])
        self.before = np.roll(self.words, 1) + 1  # positions in keys
        self.before[self.starts] = 0

    def counts(self, held_out: list[bool]) -> np.ndarray:
        """How often each key occurs in training texts; the first counts the texts, as each has one start."""
        learned = ~np.array(held_out, bool)
        weight = np.repeat(learned, self.lengths)
        return np.concatenate([[learned.sum()], np.bincount(self.words, weight, self.n_words),
                               np.bincount(self.pairs, weight, len(self.keys) - self.n_words - 1)]).astype(np.int64)

    def shards(self, n: int) -> np.ndarray:
        return ((self.keys >> ONE) % np.uint64(n)).astype(np.int64)

    def estimates(self, totals: np.ndarray, n_tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per word of the text: the bucket of its context, and its share after that context and overall."""
        seen = totals[self.before]
        pair = totals[1 + self.n_words + self.pairs] / np.maximum(seen, 1)
        return np.minimum(np.log2(seen + 1).astype(np.int64), BUCKETS - 1), pair, totals[1 + self.words] / max(n_tokens, 1)


def shard_totals(blocks: DataFrame, n_shards: int) -> DataFrame:
    """(block, shard, kept, tuning, n_types): for each block and shard the corpus counts of its keys, in their order."""
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                grams = Grams(row)
                counts, shards = grams.counts(row.held_out), grams.shards(n_shards)
                order = np.argsort(shards, kind="stable")
                ends = np.searchsorted(shards[order], np.arange(n_shards + 1))
                cuts = [(s, order[a:b]) for s, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
                yield pd.DataFrame({"block": row.block, "shard": [s for s, _ in cuts], "tuned": row.tuning,
                                    "keys": [grams.keys[at].tobytes() for _, at in cuts],
                                    "counts": [packed(counts[at]) for _, at in cuts]})

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [np.frombuffer(k, np.uint64) for k in rows["keys"]]
        different, at = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.concatenate([unpacked(c) for c in rows["counts"]])
        tuned = np.repeat(rows["tuned"].to_numpy(bool), [len(k) for k in keys])
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        kept, tuning = (np.bincount(at, np.where(tuned == flag, counts, 0)).astype(np.int64) for flag in (False, True))
        n_types = int((((different & ONE) == 1) & (kept + tuning > 0)).sum())
        return pd.DataFrame({"block": rows["block"], "shard": rows["shard"],
                             "kept": [packed(part) for part in np.split(kept[at], cuts)],
                             "tuning": [packed(part) for part in np.split(tuning[at], cuts)],
                             "n_types": [n_types] + [0] * (len(rows) - 1)})

    asked = blocks.mapInPandas(ask, "block long, shard long, tuned boolean, keys binary, counts binary")
    return asked.groupBy("shard").applyInPandas(add_up, "block long, shard long, kept binary, tuning binary, n_types long")


def received(grams: Grams, answers: pd.DataFrame, n_shards: int, columns: list[str]) -> np.ndarray:
    """The sum of the given counts for each key of a block, from the answers of all shards."""
    out = np.zeros(len(grams.keys), np.int64)
    order = np.argsort(grams.shards(n_shards), kind="stable")
    answers = answers.sort_values("shard")
    for column in columns:
        out[order] += np.concatenate([unpacked(c) for c in answers[column]])
    return out


def mixture_weights(blocks: DataFrame, answers: DataFrame, n_shards: int, n_tokens: int, n_types: int) -> np.ndarray:
    """Weights of pair, word and unseen-word estimates for each bucket of context frequency.

    Learned on the tuning texts, whose own counts are left out.  Each bucket
    starts from equal weights and keeps half an event for each, so a bucket
    without events, or a corpus without tuning texts, still has all three.
    """
    def events(_, rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in rows.itertuples():
            grams = Grams(row)
            bucket, pair, word = grams.estimates(received(grams, found, n_shards, ["kept"]), n_tokens)
            out.append((bucket.astype(np.uint8).tobytes(), pair.tobytes(), word.tobytes()))
        return pd.DataFrame(out, columns=["bucket", "pair", "word"])

    tuned = blocks.where("tuning")
    schema = "bucket binary, pair binary, word binary"
    observed = saved(tuned.groupBy("block").cogroup(answers.join(tuned.select("block"), "block", "left_semi").groupBy("block"))
                     .applyInPandas(events, schema), "events")
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(MAX_ROUNDS):
        def expect(batches: Iterator[pd.DataFrame], weights=weights) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples():
                    bucket = np.frombuffer(row.bucket, np.uint8)
                    pair, word = np.frombuffer(row.pair), np.frombuffer(row.word)
                    parts = weights[bucket] * np.column_stack([pair, word, np.full(len(pair), 1 / (n_types + 1))])
                    parts /= parts.sum(axis=1, keepdims=True)
                    sums = np.column_stack([np.bincount(bucket, part, BUCKETS) for part in parts.T])
                    yield pd.DataFrame(sums, columns=["a", "b", "c"]).assign(bucket=np.arange(BUCKETS))

        sums = (observed.mapInPandas(expect, "a double, b double, c double, bucket int")
                .groupBy("bucket").agg(F.sum("a"), F.sum("b"), F.sum("c")).collect())
        shares = np.full((BUCKETS, 3), 0.5)
        for row in sums:
            shares[row[0]] += row[1:]
        shares /= shares.sum(axis=1, keepdims=True)
        moved, weights = np.abs(shares - weights).max(), shares
        if moved < TOLERANCE:
            break
    return weights


def score_texts(docs: DataFrame, block_tokens: int = BLOCK_TOKENS, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: log10 probabilities under a word model and under the mixture.

    Words are lower-cased in A-Z, and each text ends with an end token.  Null
    and empty texts have only that.  ``base_score`` is the word model with half
    a count added to each word; ``n_known`` counts words seen in training.
    Repeated rows are learned and scored as often as they occur; rows without
    an id are training texts; other columns are ignored.
    """
    blocks = saved(text_blocks(docs, block_tokens), "blocks")
    size = blocks.agg(F.sum("train_tokens"), F.sum(F.when(~F.col("tuning"), F.col("train_tokens"))), F.count("*")).first()
    n_tokens, n_kept = size[0] or 0, size[1] or 0
    n_shards = n_tokens // shard_tokens + 1
    answers = saved(shard_totals(blocks, n_shards), "totals")
    n_types = answers.agg(F.sum("n_types")).first()[0] or 0
    weights = mixture_weights(blocks, answers, n_shards, n_kept, n_types)

    def score(_, rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in rows.itertuples():
            grams = Grams(row)
            totals = received(grams, found, n_shards, ["kept", "tuning"])
            bucket, pair, word = grams.estimates(totals, n_tokens)
            mixed = (weights[bucket] * np.column_stack([pair, word, np.full(len(pair), 1 / (n_types + 1))])).sum(axis=1)
            count = totals[1 + grams.words]
            base = np.log10((count + 0.5) / (n_tokens + 0.5 * (n_types + 1)))
            add = lambda values: np.add.reduceat(values, grams.starts)
            out.append(pd.DataFrame({
                "doc_id": pd.array(list(row.doc_ids), "Int64"), "held_out": list(row.held_out), "n_tokens": grams.lengths,
                "n_known": add((count > 0).astype(np.int64)), "train_tokens": n_tokens, "base_score": add(base),
                "score": add(np.log10(mixed))}))
        return pd.concat(out)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(score, SCORES)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every whole text of ``documents``."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"))
