"""Counts the tokens of every document in flat token files that have no index.

A file is a run of fixed-width token ids in which each document ends with an
end-of-document id.  Files are cut into blocks that are searched independently;
a document that spans blocks gets its start from the last separator before it,
found with a running maximum over the blocks' summaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netsentry.session import saved

BLOCK_TOKENS = 1 << 18


def count_tokens(spark: SparkSession, path: str, end_id: int, width: int = 4,
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(file, document, start, n_tokens) for every document in the token files at ``path``.

    Ids are little-endian and ``width`` bytes wide.  ``document`` numbers a
    file's documents from 0, ``start`` is the number of ids before it, and
    ``n_tokens`` leaves out the separator, so an empty document has 0.  Ids after
    the last separator are a document too; a partial id at the end of a file
    raises an error.  Empty files have no documents.  Each task reads only its
    own blocks, so files may have any size; they must lie on storage that
    ``pyarrow`` can open, as local, HDFS and object store paths do.
    """
    size = block_tokens * width
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    whole = F.when(F.col("length") % width == 0, F.col("length")).otherwise(
        F.raise_error(F.concat(F.lit("partial token id at the end of "), "path")).cast("long"))
    blocks = (files.select(F.col("path").alias("file"), (whole / width).cast("long").alias("file_tokens"))
              .select("file", F.explode(F.sequence(F.lit(0), F.floor((F.col("file_tokens") - 1) / block_tokens))).alias("block"),
                      "file_tokens").repartition("file", "block"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ends = []
            for file, block in zip(batch["file"], batch["block"]):
                store, name = FileSystem.from_uri(file)
                with store.open_input_file(name) as source:
                    ids = np.frombuffer(source.read_at(size, block * size), f"<u{width}")
                ends.append(np.flatnonzero(ids == end_id) + block * block_tokens)
            yield batch.assign(ends=ends)

    found = saved(blocks.mapInPandas(search, "file string, block long, file_tokens long, ends array<long>"), "separators")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = found.select("file", "block", "file_tokens", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    stitched = summary.select(
        "file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("open"),
        (F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull()).alias("final"))
    # The end of the file closes a document that has no separator.
    ends = F.when(F.col("final") & (F.coalesce(F.array_max("ends"), F.col("open") - 1) < F.col("file_tokens") - 1),
                  F.array_append("ends", F.col("file_tokens"))).otherwise(F.col("ends"))
    closed = found.join(stitched, ["file", "block"]).withColumn("ends", ends)
    starts = F.concat(F.array("open"), F.transform("ends", lambda e: e + 1))
    return (closed.select("file", "earlier", F.posexplode(F.arrays_zip(F.slice(starts, 1, F.size("ends")).alias("start"),
                                                                      F.col("ends").alias("end"))))
            .select("file", (F.col("earlier") + F.col("pos")).alias("document"), F.col("col.start").alias("start"),
                    (F.col("col.end") - F.col("col.start")).alias("n_tokens")))
