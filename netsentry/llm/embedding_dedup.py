"""Finds groups of near-identical embeddings by counting collisions in one-dimensional projections.

Vectors are first dealt into buckets by the half of several projections in which
they lie, in as many tables as the wanted recall needs.  Within a bucket, two
vectors collide in a projection if one lies in a window centred on the other;
pairs with as many collisions as pairs at the threshold have almost surely are
joined to a group.  Groups are then compared exactly, in blocks of bounded size,
so the pairs of a large group are counted where they are found and never listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, comb, log, log2, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsentry.llm.components import connected_components
from netsentry.session import saved

THRESHOLD = 0.9
RECALL = 0.999
PROJECTIONS, LEVELS, LEVEL_WIDTH = 128, 16, 0.3
BUCKET_ROWS, CROWDED_ROWS, BLOCK_ROWS = 512, 4096, 2048
SEED = 23


def table_plan(vectors: int, threshold: float, recall: float = RECALL) -> tuple[int, int]:
    """(tables, halvings per table): pairs at ``threshold`` share a bucket in some table with probability ``recall``."""
    halvings = max(0, ceil(log2(max(vectors, 1) / BUCKET_ROWS)))
    together = (1 - acos(threshold) / pi) ** halvings
    return (1 if together == 1 else ceil(log(1 - recall) / log(1 - together))), halvings


def least_collisions(threshold: float, recall: float = RECALL) -> int:
    """The most collisions that pairs at ``threshold`` reach with probability ``recall``."""
    deviation = (2 - 2 * threshold) ** 0.5
    gaps = np.abs(np.linspace(-8, 8, 20001))
    # Two values up to one level width apart are always in the window, and at two widths never.
    inside = np.clip(2 - gaps * deviation / LEVEL_WIDTH, 0, 1)
    density = np.exp(-gaps ** 2 / 2)
    p = float((inside * density).sum() / density.sum())
    missed, count = 0.0, 0
    while missed <= 1 - recall:
        missed += comb(PROJECTIONS, count) * p ** count * (1 - p) ** (PROJECTIONS - count)
        count += 1
    return count - 1


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of norm 1 in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def smallest_linked(names: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The smallest name that each row reaches through ``linked``."""
    label = names.copy()
    first, second = np.nonzero(linked)
    while True:
        lower = label.copy()
        np.minimum.at(lower, first, label[second])
        if (lower == label).all():
            return label
        label = lower


def place(vectors: DataFrame, tables: int, halvings: int, with_levels: bool) -> DataFrame:
    """(bucket, node) once per table for ``vectors(node, embedding)``, if wanted with the levels in all projections."""
    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["embedding"].map(len)):
                rows = unit_rows(part["embedding"])
                rng = np.random.default_rng((SEED, size))
                axes = rng.standard_normal((size, PROJECTIONS))
                upper = (rows @ rng.standard_normal((size, tables * halvings)) > 0).reshape(len(rows), tables, halvings)
                bits = (upper << np.arange(halvings)).sum(axis=2, dtype=np.int64)
                buckets = ((size * tables + np.arange(tables)) << halvings) + bits
                out = pd.DataFrame({"bucket": buckets.ravel(), "node": np.repeat(part["node"].to_numpy(), tables)})
                if with_levels:
                    level = np.clip(np.floor(rows @ axes / LEVEL_WIDTH) + LEVELS // 2, 0, LEVELS - 1).astype(np.uint8)
                    packed = level[:, ::2] * LEVELS + level[:, 1::2]
                    out["levels"] = np.repeat(np.array([p.tobytes() for p in packed], dtype=object), tables)
                yield out

    return vectors.select("node", "embedding").mapInPandas(
        project, "bucket long, node long" + (", levels binary" if with_levels else ""))


def count_collisions(bucket: pd.DataFrame, least: int) -> pd.DataFrame:
    """(a, b): rows of a bucket that are joined to a group, with the smallest node of the group."""
    packed = np.frombuffer(b"".join(bucket["levels"]), np.uint8).reshape(len(bucket), -1)
    levels = np.concatenate([packed // LEVELS, packed % LEVELS], axis=1).T
    counts = np.zeros((len(bucket), len(bucket)), np.uint8)
    for level in np.ascontiguousarray(levels):
        counts += (level[:, None] + np.uint8(1)) - level <= 2
    node = bucket["node"].to_numpy(np.int64)
    label = smallest_linked(node, counts >= least)
    return pd.DataFrame({"a": node, "b": label})[node != label]


def link_block(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Exact links inside one pair of blocks: per node the linked rows and its smallest connected node."""
    rows = unit_rows(group["embedding"])
    linked = rows @ rows.T >= threshold
    np.fill_diagonal(linked, False)
    if group["x"].iloc[0] != group["y"].iloc[0]:
        block = group["block"].to_numpy()
        linked &= block[:, None] != block
    node = group["node"].to_numpy(np.int64)
    return pd.DataFrame({"node": node, "links": linked @ group["copies"].to_numpy(np.int64),
                         "label": smallest_linked(node, linked)})


def embedding_groups(table: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``table(vec_id, embedding)``.

    ``n_links`` counts the other rows with a cosine of ``threshold`` or more and
    ``component_id`` is the smallest vec_id reachable by such links.  Vectors that
    are null, empty or zero or hold null or non-finite values link with nothing,
    nor do rows without an id, whose component is null.  Vectors of different
    lengths never link.  Repeated rows link with each other; rows that share an
    id but not a vector are judged each by its own vector.  Other columns are ignored.
    """
    value = "embedding is not null and size(embedding) > 0 and exists(embedding, v -> v != 0) and " \
            "forall(embedding, v -> v is not null and not isnan(v) and abs(v) < double('infinity'))"
    table = table.select("vec_id", "embedding", F.coalesce(F.expr(f"vec_id is not null and {value}"), F.lit(False)).alias("usable"),
                         F.xxhash64("embedding").alias("node"))
    vectors = saved(table.where("usable").groupBy("node").agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("least_id")), "vectors")

    tables, halvings = table_plan(vectors.count(), threshold)
    least = least_collisions(threshold)
    # A bucket far beyond the usual size holds a very large group; all its rows are compared exactly below.
    places = place(vectors, tables, halvings, with_levels=False)
    crowded = saved(places.groupBy("bucket").agg(F.count("*").alias("rows"), F.min("node").alias("head"))
                    .where(F.col("rows") > CROWDED_ROWS), "crowded")
    joined = places.join(crowded, "bucket").select(F.col("node").alias("a"), F.col("head").alias("b"))
    counted = (place(vectors, tables, halvings, with_levels=True).join(crowded, "bucket", "left_anti")
               .groupBy("bucket").applyInPandas(lambda bucket: count_collisions(bucket, least), "a long, b long"))
    near = connected_components(joined.union(counted))

    members = saved(vectors.join(near, "node"), "members")
    parts = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
    placed = (members.join(parts, "component").withColumn("block", F.pmod(F.xxhash64("node", F.lit(SEED)), "parts").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumn("x", F.least("block", "other")).withColumn("y", F.greatest("block", "other")))
    found = saved(placed.select("component", "x", "y", "block", "node", "copies", "embedding").groupBy("component", "x", "y")
                  .applyInPandas(lambda group: link_block(group, threshold), "node long, links long, label long"), "found")

    classes = connected_components(found.select(F.col("node").alias("a"), F.col("label").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = saved(vectors.drop("embedding").join(links, "node", "left").join(classes, "node", "left").select(
        "node", "least_id", F.coalesce("component", "node").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "classes")
    names = known.groupBy("component").agg(F.min("least_id").alias("component_id"))
    result = known.join(names, "component").select("node", "n_links", "component_id")
    linked = table.where("usable").select("vec_id", "node").join(result, "node").select("vec_id", "n_links", "component_id")
    alone = table.where("not usable").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-identical vectors in ``embeddings``, with the number of links of each vector."""
    return embedding_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))
