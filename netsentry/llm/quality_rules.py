"""Rejects texts that repeat themselves, by how much of them lies in duplicated passages.

Words are coded as numbers and hashed in rolling windows of several lengths.
The characters that a repeated window covers are measured once per length,
as are the characters of repeated lines; a text over any limit is rejected.
Each row is judged on its own, so the job needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
# Largest share of word characters in repeated windows, by window length in words, and in repeated lines.
NGRAM_LIMITS = {5: 0.20, 6: 0.18, 8: 0.16, 10: 0.14}
LINE_LIMIT = 0.30
MIN_WORDS = 10
BASE = np.uint64(0x9E3779B97F4A7C15)
SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, ngram_coverage double, line_coverage double")


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit polynomial hash of every run of ``size`` word codes."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * BASE + codes[k:k + n]
    return out ^ (out >> np.uint64(32))


def covered(hashes: np.ndarray, size: int, n_words: int, later_only: bool) -> np.ndarray:
    """Marks the words inside windows that occur twice or more, with or without the first occurrence."""
    edges = np.zeros(n_words + 1, np.int64)
    if len(hashes):
        _, first, inverse, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        repeated = counts[inverse] > 1
        if later_only:
            repeated[first] = False
        starts = np.flatnonzero(repeated)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + size, -1)
    return np.cumsum(edges)[:n_words] > 0


def measure(text: str | None) -> tuple:
    """The figures and verdicts of one text, in the order of ``SCHEMA`` after the id."""
    text = text or ""
    words = WORD.findall(text)
    n = len(words)
    lengths = np.fromiter(map(len, words), np.int64, n)
    total = int(lengths.sum())
    index: dict[str, int] = {}
    codes = np.fromiter((index.setdefault(w, len(index) + 1) for w in words), np.uint64, n)
    codes = (codes * np.uint64(0xBF58476D1CE4E5B9)) ^ (codes << np.uint64(29))

    seen: set[str] = set()
    dup_lines = dup_line_chars = 0
    for line in text.split("\n"):
        if WORD.search(line):
            if line in seen:
                dup_lines += 1
                dup_line_chars += sum(map(len, WORD.findall(line)))
            seen.add(line)

    hashes = {size: window_hashes(codes, size) for size in NGRAM_LIMITS}
    repeat_words = int(covered(hashes[5], 5, n, later_only=False).sum())
    base_failed = n < MIN_WORDS or 100 * repeat_words > 20 * n
    shares = {size: float(lengths[covered(h, size, n, later_only=True)].sum()) / max(total, 1)
              for size, h in hashes.items()}
    line_share = dup_line_chars / max(total, 1)
    kept = not base_failed and line_share <= LINE_LIMIT and all(shares[s] <= NGRAM_LIMITS[s] for s in shares)
    return (n, total, len(SYMBOL.findall(text)), dup_lines, repeat_words, base_failed, kept, max(shares.values()),
            line_share)


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per input row with its repetition figures and whether it is kept.

    Null and empty texts have no words and are rejected; repeated rows stay
    repeated; columns other than ``doc_id`` and ``text`` are ignored.
    """
    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        for batch in batches:
            rows = [measure(t if isinstance(t, str) else None) for t in batch["text"]]
            out = pd.DataFrame(rows, columns=names[1:])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy(dtype=object, na_value=None))
            yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(judge, SCHEMA)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns."""
    @F.pandas_udf("boolean")
    def passes(texts: pd.Series) -> pd.Series:
        return pd.Series([measure(t if isinstance(t, str) else None)[6] for t in texts], dtype=bool)

    return docs.where(passes("text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition figures and verdict for every whole text of ``documents``."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
