"""Turns raw documents into packed training sequences.

Documents that repeat themselves go, one document of each group of
near-identical texts stays, secrets are masked, sources are mixed to target
weights, and what is left is packed.  Every stage writes its result to the
shared work folder, from which the next one reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsentry.llm.best_fit_packing import VOCABULARY, pack
from netsentry.llm.jaccard_join import jaccard_groups
from netsentry.llm.quality_rules import keep_good
from netsentry.llm.secret_scans import masked
from netsentry.llm.source_mixing import mix
from netsentry.session import saved


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text passes the repetition rules."""
    return keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-identical texts: the one with the smallest id.

    Rows that repeat the kept id are copies too, so one of them stays; rows without an id all stay.
    """
    dropped = jaccard_groups(docs).where("not kept").select("doc_id").distinct()
    rest = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    return rest.where("doc_id is not null").dropDuplicates(["doc_id"]).union(rest.where("doc_id is null"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a marker in place of each secret."""
    return docs.withColumn("text", masked("text")).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents by language and source in their target shares; small sources may be read more than once."""
    return mix(docs).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in the training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality_rules", drop_repetitive),
    ("jaccard_join", drop_near_copies),
    ("secret_scans", mask_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
