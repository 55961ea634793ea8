"""Packs tokenised documents into as few fixed-size training sequences as it can.

Pieces of equal length are interchangeable, so packing needs only the number
of pieces of each length, at most as many figures as a sequence has tokens.
For the longest piece left, sums of one, two and three available lengths are
searched for one that fills the gap exactly; if none does, the best-fitting
piece goes in and the search goes on with the smaller gap.  Each combination
is used as often as its lengths last.  Pieces then find their place by their
rank among those of their length.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import batched, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from netsentry.session import saved

CAPACITY = 4096
END_ID = 1
BLOCK_BYTES = 8 << 20
NEW_WORDS = 10_000
# A letter and what ends its word.  "|" is left out because it ends the name in "<|endoftext|>", a single token.
WORD_END = r"([A-Za-zÀ-ÖØ-öø-ÿ])([!-@\[-`{}~])"
VOCABULARY = "word_bpe_49k.json"
RANK_PARTS = 256
RANK_BITS = 44
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds:
    """Token ids of texts as little-endian bytes, looked up by word.

    The tokenizer never joins text across a space, nor a letter with the
    punctuation or digit after it, and it ignores case, so "Then," takes the ids
    of "then" and ",".  Texts are split and joined again by the block; Python
    sees only the distinct words of each.  A worker keeps its words from task to
    task; beyond ``limit`` it starts afresh.
    """

    kept: dict[str, WordIds] = {}

    def __init__(self, path: str, limit: int = 500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already fill the cores
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        self.ids: dict[str, bytes] = {}

    @classmethod
    def of(cls, path: str) -> WordIds:
        """The word ids of a vocabulary, shared by all tasks of a worker."""
        if path not in cls.kept:
            cls.kept[path] = cls(path)
        return cls.kept[path]

    def encode(self, texts: pd.Series) -> Iterator[bytes]:
        """The ids of each text, in order; none for null."""
        column = pa.array(texts, pa.large_string(), from_pandas=True)
        read = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy())
        starts = np.unique(read // BLOCK_BYTES, return_index=True)[1].tolist()
        for start, end in pairwise([*starts, len(column)]):
            yield from self._encode(column[start:end]).to_pylist()

    def _encode(self, texts: pa.Array) -> pa.Array:
        if len(self.ids) > self.limit:
            self.ids.clear()
        spaced = pc.replace_substring_regex(pc.replace_substring(texts, "\n", " "), WORD_END, r"\1 \2")
        words = pc.split_pattern(spaced, " ")
        coded = words.flatten().dictionary_encode()
        distinct = [word.lower() if word.isascii() and word.isalpha() else word for word in coded.dictionary.to_pylist()]
        for new in batched(set(distinct).difference(self.ids), NEW_WORDS):
            for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                self.ids[word] = array("I", found.ids).tobytes()
        ids = pa.array([self.ids[word] for word in distinct], pa.large_binary()).take(coded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), pa.scalar(b"", pa.large_binary()))


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document's token ids, which end with an end-of-text id."""
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordIds.of(vocabulary)
        for batch in batches:
            rows = []
            for at, ids in enumerate(words.encode(batch["text"])):
                ids += end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = ids[4 * start:4 * (start + capacity)]
                    rows.append((at, piece, start, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            out["doc_id"] = batch["doc_id"].astype("Int64").array.take(out["doc_id"].to_numpy(np.int64))
            yield out

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def complement(counts: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap``, the longest first."""
    if counts[gap]:
        return (gap,)
    free = np.flatnonzero(counts[:gap])[::-1]

    def pair(total: int, most: int) -> tuple[int, int] | None:
        first = free[(free < total) & (free <= most) & (2 * free >= total)]
        fits = first[(counts[total - first] > 0) & ((2 * first != total) | (counts[first] > 1))]
        return (int(fits[0]), int(total - fits[0])) if len(fits) else None

    if found := pair(gap, gap):
        return found
    for longest in free:
        if 3 * longest < gap:
            break
        found = pair(gap - int(longest), int(longest))
        if found and all(counts[size] >= n for size, n in Counter((int(longest), *found)).items()):
            return (int(longest), *found)
    return None


def plan_sequences(lengths: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """(piece lengths, number of sequences) so that all pieces of ``lengths`` are used once."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in lengths.items():
        counts[length] = n
    plan = []
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            chosen, gap = [longest], capacity - longest
            counts[longest] -= 1
            while gap:
                exact = complement(counts, gap)
                smaller = np.flatnonzero(counts[:gap + 1])
                if exact is None and not len(smaller):
                    break
                for size in exact or (int(smaller[-1]),):
                    chosen.append(size)
                    counts[size] -= 1
                    gap -= size
            used = Counter(chosen)
            more = min(int(counts[size]) // n for size, n in used.items())
            for size, n in used.items():
                counts[size] -= more * n
            plan.append((tuple(chosen), more + 1))
    return plan


def pack(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document with its sequence and its offset there.

    Null and empty texts are a single end-of-text id; repeated rows and rows
    without an id are packed like others; columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    pieces = saved(cut_pieces(docs, vocabulary, capacity), "pieces").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_PARTS)))
    sizes = saved(pieces.groupBy("length", "part").count(), "lengths")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    places, taken, sequence = [], Counter(), 0
    for chosen, repeats in plan_sequences(counts, capacity):
        offset = 0
        for size in chosen:
            places.append(((size << RANK_BITS) + taken[size], sequence, offset))
            taken[size] += repeats
            offset += size
        sequence += repeats
    table = np.array(sorted(places), np.int64).reshape(-1, 3)

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = (pieces.withColumn("nth", F.row_number().over(order) - 1).join(bases, ["length", "part"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("base") + F.col("nth")).alias("rank")))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            key = (batch["length"].to_numpy(np.int64) << RANK_BITS) + batch.pop("rank").to_numpy(np.int64)
            at = np.searchsorted(table[:, 0], key, side="right") - 1
            yield batch.assign(doc_id=batch["doc_id"].astype("Int64"), sequence_id=table[at, 1] + key - table[at, 0],
                               offset=table[at, 2])

    return ranked.mapInPandas(place, PIECES + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences, with the vocabulary in the folder ``TOKENIZER_DIR`` names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)
