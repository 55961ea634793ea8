"""Links documents whose five-word shingles overlap by a Jaccard similarity of 0.8 or more.

Every distinct shingle set gets a MinHash signature in bands of equal length: two
sets are candidates if they agree in any whole band.  The length is the largest at
which pairs at the threshold are found with the wanted recall.  Candidates that hang together are
then compared exactly, in blocks of bounded size, so that a very large group is
spread over many tasks and no table of all its pairs is ever built.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsentry.llm.components import connected_components
from netsentry.session import saved
from netsentry.llm.shingles import shingle_set

THRESHOLD = 0.8
RECALL = 0.9999
TREES, DEPTH = 48, 12
BLOCK_ROWS, BLOCK_SHINGLES = 1000, 400_000
SEEDS = np.random.default_rng(11).integers(0, 2**63, (TREES, DEPTH), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def prefix_length(threshold: float, recall: float = RECALL, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix at which pairs at ``threshold`` still meet in some tree with probability ``recall``."""
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < recall:
        depth -= 1
    return depth


def prefixes(shingles: np.ndarray, length: int) -> list[int]:
    """One hash per tree of the first ``length`` signature values."""
    lows = np.stack([(SEEDS[tree, :length, None] * shingles).min(axis=1) for tree in range(TREES)])
    keys = np.arange(1, TREES + 1, dtype=np.uint64)
    for low in lows.T:
        keys = (keys ^ (low >> np.uint64(7))) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64).tolist()


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all ``sets``, from an incidence matrix read a slice at a time."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    column_of = np.cumsum(shared) - 1
    use = shared[column]
    owner, column = owner[use], column_of[column[use]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((n, n), np.float32)
    width = 2048
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, (start, start + width))
        part = np.zeros((n, width), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        total += part @ part.T
    return total


def link_block(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Exact links inside one pair of blocks: per node the linked rows and its smallest connected node."""
    sets = [shingle_set(t) for t in group["text"]]
    # Rows may share an id; only the text that the signature was made from counts.
    right = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() == bytes(k) for s, k in zip(sets, group["set_key"])]
    sets = [s for s, r in zip(sets, right) if r]
    group = group[right].reset_index(drop=True)
    keep = ~group["node"].duplicated().to_numpy()
    sets, group = [s for s, k in zip(sets, keep) if k], group[keep]
    node = group["node"].to_numpy(np.int64)
    if not len(node):
        return pd.DataFrame({"node": node, "links": node, "label": node})
    common = overlaps(sets)
    sizes = np.array([len(s) for s in sets], np.float64)
    linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-9
    np.fill_diagonal(linked, False)
    first, second, block = group["x"].iloc[0], group["y"].iloc[0], group["block"].to_numpy()
    if first != second:
        linked &= block[:, None] != block[None, :]
    links = linked @ group["copies"].to_numpy(np.int64)
    label = node.copy()
    while True:
        lower = np.minimum(label, np.where(linked, label[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == label).all():
            return pd.DataFrame({"node": node, "links": links, "label": label})
        label = lower


def jaccard_groups(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, class_id, n_links, kept) for every row of ``docs(doc_id, text)``.

    ``class_id`` is the smallest doc_id reachable by links and ``n_links`` the
    number of other rows linked directly, exact copies included.  Null and empty
    texts and null ids link with nothing; a null id has a null class.  Rows that
    share a doc_id count as one document.  Other columns are ignored.
    """
    length = prefix_length(threshold)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                s = shingle_set(text)
                key = hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                rows.append((key, len(s), prefixes(s, length) if len(s) else None))
            out = pd.DataFrame(rows, columns=["set_key", "size", "prefixes"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield out

    docs = docs.select("doc_id", "text")
    signed = saved(docs.mapInPandas(sign, "doc_id long, set_key binary, size long, prefixes array<long>"), "signatures")
    usable = signed.where("set_key is not null and doc_id is not null")
    sets = saved(usable.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"),
                                               F.first("size").alias("size"), F.first("prefixes").alias("prefixes")),
                 "sets")

    spots = sets.select("node", F.explode("prefixes").alias("prefix"))
    heads = saved(spots.groupBy("prefix").agg(F.min("node").alias("head"), F.max("node").alias("last"))
                  .where("head != last").select("prefix", "head"), "prefixes")
    near = connected_components(spots.join(heads, "prefix").select(F.col("node").alias("a"), F.col("head").alias("b")))

    # A group beyond one block is split by size, since similar sets have similar sizes, and then at random.
    band = F.floor(F.log("size") / F.log(F.lit(1 / threshold))).cast("long")
    members = saved(sets.drop("prefixes").join(near, "node").withColumn("band", band), "members")
    groups = saved(members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("size") / BLOCK_SHINGLES)).cast("long").alias("parts"),
        F.min("band").alias("low"), F.max("band").alias("high")), "groups")
    single = F.col("parts") == 1
    block = F.when(single, 0).otherwise(F.col("band") * F.col("parts") + F.pmod(F.xxhash64("node"), "parts"))
    others = F.when(single, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(
        F.greatest("low", F.col("band") - 1) * F.col("parts"),
        (F.least("high", F.col("band") + 1) + 1) * F.col("parts") - 1))
    placed = (members.join(groups, "component").withColumn("block", block)
              .select("node", "set_key", "copies", "component", "parts", "block", others.alias("others")))
    texts = placed.join(docs.withColumnRenamed("doc_id", "node"), "node")
    pairs = (texts.withColumn("other", F.explode("others")).drop("others")
             .withColumn("x", F.least("block", "other")).withColumn("y", F.greatest("block", "other")).drop("other"))
    found = saved(pairs.groupBy("component", "x", "y").applyInPandas(
        lambda group: link_block(group, threshold), "node long, links long, label long"), "found")

    classes = connected_components(found.select(F.col("node").alias("a"), F.col("label").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    result = saved(sets.select("set_key", "node", "copies").join(links, "node", "left").join(classes, "node", "left")
                   .select("set_key", F.coalesce("component", "node").alias("class_id"),
                           (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "classes")
    alone = signed.where("set_key is null or doc_id is null").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return (usable.select("doc_id", "set_key").join(result, "set_key").drop("set_key").union(alone)
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True))))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-identical texts in ``documents``, with the number of links of each document."""
    return jaccard_groups(spark.read.parquet(f"{folder}/documents.parquet"))
