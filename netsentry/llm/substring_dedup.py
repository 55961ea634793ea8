"""Removes passages that repeat across documents, found by a sample of their character windows.

Of every stretch of neighbouring windows the one with the smallest hash is
sampled, so two texts that share a passage of the wanted length always share a
sampled window inside it.  Windows are compared by hash; the first occurrence
stays.  Later ones are joined to stretches, which grow to the exact ends of the
match by comparing the characters around both occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netsentry.session import saved

MIX = np.uint64(0x9E3779B97F4A7C15)
MIN_RUN = 150
RUN_STEP = 32  # of equal neighbouring windows, as in a long line of dashes, one in 32 is enough


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of two neighbouring runs of characters taken together."""
    both = (left ^ (left >> np.uint64(32))) * MIX + right
    return both ^ (both >> np.uint64(29))


def sliding(values: np.ndarray, size: int, join: np.ufunc) -> np.ndarray:
    """``join`` over every run of ``size`` values, by runs of doubled length; the last two may overlap."""
    span = 1
    while 2 * span <= size:
        values, span = join(values[:-span], values[span:]), 2 * span
    rest = size - span
    return join(values[:-rest], values[rest:]) if rest else values


def sampled_windows(text: str, min_run: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the sampled windows of ``min_run // 2 + 1`` characters.

    Any ``min_run`` characters hold a whole sampled window, and the sampled windows
    inside a longer passage follow each other without a gap.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if len(codes) < min_run:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    size = min_run // 2 + 1
    near = min_run - size + 1
    hashes = sliding((codes.astype(np.uint64) + np.uint64(1)) * MIX, size, joined)
    lowest = np.pad(sliding(hashes, near, np.minimum), near - 1)
    taken = sliding(lowest, near, np.maximum) == hashes
    same = hashes[1:] == hashes[:-1]
    inside = np.append(False, same) & np.append(same, False)
    starts = np.flatnonzero(taken & (~inside | (np.arange(len(hashes)) % RUN_STEP == 0)))
    return starts, hashes[starts]


def grown(text: str, start: int, end: int, before: str, after: str) -> tuple[int, int]:
    """The span with the characters around it that equal those around its first occurrence."""
    left = commonprefix([text[max(0, start - len(before)):start][::-1], before[::-1]])
    return start - len(left), end + len(commonprefix([text[end:end + len(after)], after]))


def cut_repeats(text: str, spans: list[tuple[int, int]], min_run: int) -> tuple[str, int]:
    """``text`` without the repeated spans of ``min_run`` characters or more, and the characters removed.

    Each span is measured alone: short repeats that touch are no long repeat.
    """
    parts, at = [], 0
    for start, end in sorted(span for span in spans if span[1] - span[0] >= min_run):
        parts.append(text[at:start])  # empty where the spans overlap
        at = max(at, end)
    kept = "".join(parts) + text[at:]
    return kept, len(text) - len(kept)


def drop_repeated_passages(docs: DataFrame, min_run: int = MIN_RUN) -> DataFrame:
    """(doc_id, text, n_removed) for every row of ``docs``.

    Every passage of ``min_run`` characters or more that an earlier place holds
    goes whole; the occurrence with the smallest doc_id, then position, stays, and
    so do shorter repeats, also where they touch.
    Null and empty texts and rows without an id are returned as they are; rows
    that share an id count as one document; other columns are ignored.
    """
    size = min_run // 2 + 1

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:  # one frame per batch, since a frame for each text costs more than its hashes
            found = [sampled_windows(text or "", min_run) for text in batch["text"]]
            if found:
                yield pd.DataFrame({"doc_id": np.repeat(batch["doc_id"].to_numpy(np.int64), [len(starts) for starts, _ in found]),
                                    "start": np.concatenate([starts for starts, _ in found]),
                                    "digest": np.concatenate([hashes for _, hashes in found]).view(np.int64)})

    docs = docs.select("doc_id", "text")
    windows = saved(docs.where("doc_id is not null").mapInPandas(sample, "doc_id long, start long, digest long"), "windows")
    place = F.struct("doc_id", "start")
    first = saved(windows.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                  .where("first != last").select("digest", F.col("first.doc_id").alias("source"), F.col("first.start").alias("at")),
                  "digests")
    later = (windows.join(first, "digest").where("doc_id != source or start != at")
             .select("doc_id", "source", "start", (F.col("start") - F.col("at")).alias("shift")))
    # Windows that follow each other here as they do in the first occurrence are one stretch.
    order = Window.partitionBy("doc_id", "source", "shift").orderBy("start")
    opens = F.coalesce(F.col("start") - F.lag("start").over(order) > size, F.lit(True))
    stretches = saved(later.withColumn("opens", opens.cast("int")).withColumn("stretch", F.sum("opens").over(order))
                      .groupBy("doc_id", "source", "shift", "stretch")
                      .agg(F.min("start").alias("start"), (F.max("start") + size).alias("end"))
                      .select("doc_id", "source", "start", "end", (F.col("start") - F.col("shift")).alias("from"),
                              (F.col("end") - F.col("shift")).alias("to")), "stretches")

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(source, p["from"], p["to"], text[max(0, p["from"] - min_run):p["from"]], text[p["to"]:p["to"] + min_run])
                    for source, text, places in zip(batch["source"], batch["text"], batch["places"]) for p in places]
            yield pd.DataFrame(rows, columns=["source", "from", "to", "before", "after"])

    asked = saved(stretches.groupBy("source").agg(F.collect_set(F.struct("from", "to")).alias("places")), "places")
    around = saved(docs.withColumnRenamed("doc_id", "source").where("text is not null").join(asked, "source")
                   .mapInPandas(surroundings, "source long, from long, to long, before string, after string"), "surroundings")
    spans = saved(stretches.join(around, ["source", "from", "to"]).groupBy("doc_id")
                  .agg(F.collect_list(F.struct("start", "end", "before", "after")).alias("spans")), "spans")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, found in zip(batch["text"], batch["spans"]):
                if text and found is not None:
                    grown_spans = [grown(text, s["start"], s["end"], s["before"], s["after"]) for s in found]
                    rows.append(cut_repeats(text, grown_spans, min_run))
                else:
                    rows.append((text, 0))
            out = pd.DataFrame(rows, columns=["text", "n_removed"]).astype({"text": object})
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield out

    return docs.join(spans, "doc_id", "left").mapInPandas(cut, "doc_id long, text string, n_removed long")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` without the passages that an earlier document holds."""
    return drop_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
