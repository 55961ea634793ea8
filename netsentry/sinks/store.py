"""An idempotent, batch-atomic table store on plain Parquet.

Each output table is a Parquet folder partitioned by ``batch_id``.  Writing a
batch overwrites exactly that batch's partitions (dynamic partition
overwrite), so a retried batch replaces its own rows instead of adding to
them.  After all tables of a batch are written, one row for the batch goes to
the ``_commits`` table; readers only see batches listed there.  The tables of
a batch therefore become visible together, and a batch that failed half-way
stays invisible until its retry commits.

Every attempt at a batch gets its own attempt id, stored in each row and in
the commit, so rows left behind by an earlier attempt that crashed are never
read, even where the retry writes nothing to that table.

Counters are stored as per-batch deltas and summed on read, so merging a
batch twice never double counts.  :meth:`BatchStore.compact` folds the
committed deltas (and the stored base table) into a snapshot, so reads of a
long-running stream start from the newest snapshot instead of every delta.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
# The batch that holds what was stored before the first run; it sorts before every snapshot.
SEED = -(1 << 62)
SNAPSHOTS = "_snapshots"


class BatchStore:
    """Tables under ``root`` written batch by batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.batch_id: int | None = None
        self.attempt: str | None = None

    def begin(self, batch_id: int) -> None:
        """Start an attempt at ``batch_id``; its writes stay invisible until :meth:`commit`."""
        self.batch_id = int(batch_id)
        self.attempt = uuid.uuid4().hex

    def path(self, name: str) -> str:
        """Folder of table ``name``."""
        return os.path.join(self.root, name)

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _exists(self, name: str) -> bool:
        fs, hpath = self._fs_path(self.path(name))
        return fs.exists(hpath)

    def _schema_path(self, name: str) -> str:
        return os.path.join(self.root, "_schemas", f"{name}.json")

    def _save_schema(self, name: str, schema: T.StructType) -> None:
        """Keep the table's schema beside it, so a table whose batches were all empty still reads."""
        fs, hpath = self._fs_path(self._schema_path(name))
        out = fs.create(hpath, True)
        try:
            out.write(bytearray(schema.json(), "utf-8"))
        finally:
            out.close()

    def _load(self, name: str) -> DataFrame:
        fs, hpath = self._fs_path(self._schema_path(name))
        reader = self.spark.read
        if fs.exists(hpath):
            stream = fs.open(hpath)
            try:
                text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            reader = reader.schema(T.StructType.fromJson(json.loads(text)))
        return reader.parquet(self.path(name))

    def write_table(self, name: str, batch_id: int, df: DataFrame,
                    partition_by: Sequence[str] = ()) -> None:
        """Overwrite this batch's partitions of table ``name`` (not yet visible)."""
        if self.batch_id != int(batch_id) or self.attempt is None:
            self.begin(batch_id)
        rows = (df.withColumn("attempt", F.lit(self.attempt))
                .withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")))
        data_cols = [c for c in rows.columns if c not in (*partition_by, "batch_id")]
        rows = rows.select(*data_cols, *partition_by, "batch_id")
        (rows.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by, "batch_id")
         .parquet(self.path(name)))
        self._save_schema(name, rows.schema)

    def write_tables(self, batch_id: int, tables: Mapping[str, DataFrame],
                     partition_by: Mapping[str, Sequence[str]] | None = None, parallel: int = 4) -> None:
        """Write several tables of the current attempt as concurrent Spark jobs."""
        from concurrent.futures import ThreadPoolExecutor

        partition_by = partition_by or {}
        if self.batch_id != int(batch_id) or self.attempt is None:
            self.begin(batch_id)
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            futures = [pool.submit(self.write_table, name, batch_id, df, partition_by.get(name, ()))
                       for name, df in tables.items()]
            for future in futures:
                future.result()

    def commit(self, batch_id: int) -> None:
        """Make every table written for ``batch_id`` visible."""
        marker = self.spark.range(1).select(F.current_timestamp().alias("committed_at"))
        self.write_table(COMMITS, batch_id, marker)
        self.attempt = None

    def write_batch(self, batch_id: int, tables: Mapping[str, DataFrame],
                    partition_by: Mapping[str, Sequence[str]] | None = None) -> None:
        """Write all tables of one batch, then commit it."""
        partition_by = partition_by or {}
        self.begin(batch_id)
        for name, df in tables.items():
            self.write_table(name, batch_id, df, partition_by.get(name, ()))
        self.commit(batch_id)

    def committed_batches(self) -> DataFrame:
        """(batch_id, attempt) of every committed batch."""
        if not self._exists(COMMITS):
            return self.spark.createDataFrame([], "batch_id bigint, attempt string")
        return self._load(COMMITS).select("batch_id", "attempt").distinct()

    def next_batch(self) -> int:
        """The id after the newest committed batch; a failed attempt's id is given out again."""
        newest = self.committed_batches().agg(F.max("batch_id")).first()[0]
        return max(newest if newest is not None else -1, -1) + 1

    def seed(self, tables: Mapping[str, DataFrame], partition_by: Mapping[str, Sequence[str]] | None = None) -> None:
        """Take over rows stored elsewhere, once: a store that has been seeded stays as it is."""
        if not self.is_committed(SEED):
            self.write_batch(SEED, tables, partition_by)

    def is_committed(self, batch_id: int) -> bool:
        """Whether ``batch_id`` has a commit row."""
        return not self.committed_batches().filter(F.col("batch_id") == int(batch_id)).isEmpty()

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Committed rows of table ``name`` (with their ``batch_id``)."""
        if not self._exists(name):
            if schema is None:
                raise FileNotFoundError(self.path(name))
            return self.spark.createDataFrame([], schema + ", batch_id bigint")
        rows = self._load(name)
        return rows.join(self.committed_batches(), ["batch_id", "attempt"], "left_semi").drop("attempt")

    def read_current(self, name: str) -> DataFrame:
        """Rows the current attempt wrote to ``name`` (not yet committed)."""
        rows = self._load(name)
        return (rows.filter((F.col("batch_id") == F.lit(self.batch_id)) & (F.col("attempt") == F.lit(self.attempt)))
                .drop("attempt", "batch_id"))

    def latest_snapshot(self, name: str) -> int | None:
        """Highest batch id folded into a committed snapshot of ``name``, if any."""
        if not self._exists(SNAPSHOTS):
            return None
        marks = self._load(SNAPSHOTS).filter(F.col("name") == name)
        marks = marks.join(self.committed_batches(), ["batch_id", "attempt"], "left_semi")
        row = marks.agg(F.max("upto")).first()
        return None if row is None or row[0] is None else int(row[0])

    def totals(self, name: str, keys: Sequence[str], measures: Sequence[str],
               base: DataFrame | None = None) -> DataFrame:
        """Current counters per key.

        Without a snapshot: the stored base values plus every committed delta.
        With one: the newest snapshot (which already holds the base) plus the
        deltas committed after it.
        """
        upto = self.latest_snapshot(name)
        rows = self.read(name)
        if upto is None:
            rows = rows.select(*keys, *measures)
            if base is not None:
                rows = base.select(*keys, *measures).unionByName(rows)
        else:
            snap = self.read(f"{name}__snapshot").filter(F.col("upto") == upto).select(*keys, *measures)
            rows = snap.unionByName(rows.filter(F.col("batch_id") > upto).select(*keys, *measures))
        return rows.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])

    def compact(self, name: str, keys: Sequence[str], measures: Sequence[str],
                base: DataFrame | None = None) -> int:
        """Write the current totals of ``name`` as a committed snapshot; see :meth:`compact_all`."""
        return self.compact_all([(name, keys, measures, base)])[name]

    def compact_all(self, tables: Sequence[tuple]) -> dict[str, int]:
        """Snapshot several counter tables together, as one committed batch.

        ``tables`` holds (name, keys, measures, base) entries.  Each snapshot
        covers every delta of its table committed so far; the highest batch id
        covered is returned per table.  The batch is committed under a negative
        id derived from those ids, so it never collides with the ids a stream
        assigns, and compacting twice at the same point rewrites the same
        snapshot.  Old deltas stay where they are; reads skip them.
        """
        covered = {}
        for name, _keys, _measures, _base in tables:
            row = self.read(name).agg(F.max("batch_id")).first()
            covered[name] = -1 if row is None or row[0] is None else int(row[0])
        snapshot_id = -(max(covered.values(), default=-1) + 2)
        frames = {name: self.totals(name, keys, measures, base).withColumn("upto", F.lit(covered[name]).cast("bigint"))
                  for name, keys, measures, base in tables}
        self.begin(snapshot_id)
        for name, totals in frames.items():
            self.write_table(f"{name}__snapshot", snapshot_id, totals, ["upto"])
        marks = self.spark.createDataFrame([(n, u) for n, u in covered.items()], "name string, upto bigint")
        self.write_table(SNAPSHOTS, snapshot_id, marks)
        self.commit(snapshot_id)
        return covered
