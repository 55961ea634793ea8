"""Reading message feeds.

A feed is a table of Kafka messages ``(topic, kafka_partition, kafka_offset,
arrival, msg_key, value)``.  A message is identified by (topic, partition,
offset); a redelivered copy is an identical row and must count once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsentry.schema import MESSAGE_COLUMNS, MESSAGE_ID, MESSAGE_SCHEMA
from netsentry.session import saved


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table (Parquet) by path."""
    return spark.read.parquet(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a message feed stored as Parquet (a replay of Kafka topics)."""
    return spark.read.parquet(path).select(*MESSAGE_COLUMNS)


def messages(feed: DataFrame, topics: Iterable[str] | None = None) -> DataFrame:
    """Messages of the given topics, copies included.  The topic filter reaches the scan."""
    if topics is not None:
        feed = feed.filter(F.col("topic").isin(list(topics)))
    return feed.select(*MESSAGE_COLUMNS)


def distinct_messages(feed: DataFrame, topics: Iterable[str] | None = None) -> DataFrame:
    """One row per delivered message: identical copies collapse by (topic, partition, offset).

    The shuffle is hashed on the full message id, which spreads evenly however
    skewed the content is.
    """
    return messages(feed, topics).dropDuplicates(MESSAGE_ID)


def distinct_stored_messages(feed: DataFrame, topics: Iterable[str] | None = None) -> DataFrame:
    """:func:`distinct_messages` of a feed read from Parquet, without moving its texts.

    Ids and row positions alone tell which messages have copies and where the
    first one is stored.  Few have any, so Spark sends that small table to the
    tasks that read the texts, as long as its stored size is within
    ``spark.sql.autoBroadcastJoinThreshold``; beyond that it joins by shuffle.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    placed = messages(feed, topics).select(*MESSAGE_COLUMNS, place.alias("place"))
    copied = saved(placed.groupBy(*MESSAGE_ID).agg(F.min("place").alias("first"), F.count("*").alias("copies"))
                   .where("copies > 1").drop("copies"), "copied-messages")
    return placed.join(copied, MESSAGE_ID, "left").where("first is null or place = first").select(*MESSAGE_COLUMNS)


def read_xdr_topics(feed: DataFrame, topics: Iterable[str] | None = None, distinct=distinct_messages) -> DataFrame:
    """The connection topics (default xdr, xdrHttp, xdrFile) as one message stream.

    ``distinct`` removes the copies: :func:`distinct_stored_messages` suits a feed read from Parquet.
    """
    from netsentry.schema import XDR_TOPICS

    return distinct(feed, topics if topics is not None else XDR_TOPICS)


def read_alert_topic(feed: DataFrame, topic: str, start_offsets: Mapping[int, int] | None = None,
                     distinct=distinct_messages) -> DataFrame:
    """One alert topic from per-partition start offsets.

    With no offsets every message is returned (a replay).  With offsets, a
    partition that has none contributes nothing: its reading starts at the
    newest offset.  ``distinct`` is as in :func:`read_xdr_topics`.
    """
    msgs = distinct(feed, [topic])
    if start_offsets is None:
        return msgs
    if not start_offsets:
        return msgs.filter(F.lit(False))
    cond = None
    for partition, offset in sorted(start_offsets.items()):
        term = (F.col("kafka_partition") == F.lit(int(partition))) & (F.col("kafka_offset") >= F.lit(int(offset)))
        cond = term if cond is None else cond | term
    return msgs.filter(cond)


def kafka_options(
    bootstrap_servers: str,
    topics: Iterable[str],
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = False,
) -> dict[str, str]:
    """Options of the Kafka source.

    ``starting_offsets`` is ``latest``, ``earliest`` or the JSON offsets map of
    the Kafka source.  With ``fail_on_data_loss`` false, offsets that are no
    longer retained are skipped instead of failing the query.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: Iterable[str], **settings) -> DataFrame:
    """Subscribe to Kafka topics as a streaming frame of messages; settings as in :func:`kafka_options`."""
    raw = spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topics, **settings)).load()
    return raw.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("arrival"),
        F.col("value").cast("string").alias("value"),
    )


def message_stream_from_files(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Replay messages stored as Parquet files in ``folder`` as a stream."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*MESSAGE_COLUMNS)
