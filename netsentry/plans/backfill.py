"""Replacing one period of the stored totals after a parser or rule was mended.

The store keeps three tables: traffic totals, scan alerts and daily counters.
A backfill writes the period's new rows and the period itself as one batch.
Rows of earlier batches in that period are no longer in force from the moment
the batch is committed, so all three tables change together or not at all, and
rows outside the period are neither read nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsentry.functions import day_start
from netsentry.operators.alerts import MERGE_DAY_COUNTS_SQL
from netsentry.operators.scans import SCAN_ALERTS_KEYS_SQL, SCAN_KEY
from netsentry.operators.traffic import TRAFFIC_DETAIL_SQL
from netsentry.sinks.store import BatchStore

# The stored tables, each with its time and the amount that is totalled.
STORED = {"traffic_state": ("minute", "bytes"), "scan_alert_state": ("bucket", "hits"), "day_count_state": ("day", "alerts")}
FROM, TO = 1777852800, 1778025600
PERIODS = "replaced_periods"
REPORT = "backfill_report"
# Tables are partitioned by day, so that a period is read without the rest.
MIDNIGHT = "midnight"


def _by_day(name: str, rows: DataFrame) -> DataFrame:
    return rows.withColumn(MIDNIGHT, day_start(F.col(STORED[name][0])))


def seed_totals(store: BatchStore, tables: dict[str, DataFrame]) -> None:
    """Take over the totals stored so far, by table name."""
    store.seed({name: _by_day(name, rows) for name, rows in tables.items()}, {name: [MIDNIGHT] for name in tables})


def in_force(store: BatchStore, name: str, before: int | None = None) -> DataFrame:
    """The rows of a stored table that no later backfill has replaced, as they were before a batch if one is given."""
    later = store.read(PERIODS, "from_day bigint, to_day bigint").withColumnRenamed("batch_id", "later")
    replaced = ((F.col("later") > F.col("batch_id")) & (F.col(MIDNIGHT) >= F.col("from_day")) & (F.col(MIDNIGHT) < F.col("to_day")))
    rows = store.read(name)
    if before is not None:
        # Also keeps clear of files that a failed attempt left and its repetition replaces.
        rows = rows.filter(F.col("batch_id") < before)
    # One row for each backfill that was ever run.
    return rows.join(F.broadcast(later), replaced, "left_anti").drop("batch_id")


def backfill(store: BatchStore, new: dict[str, DataFrame], from_day: int = FROM, to_day: int = TO) -> DataFrame:
    """Replace the stored rows from ``from_day`` up to ``to_day`` (UTC midnights) by ``new`` ones, by table name.

    Returns the number and total of old and new rows per table and time.  A scan
    alert whose key was stored keeps its id.  Running the same backfill again
    changes nothing.
    """
    batch_id = store.next_batch()
    store.begin(batch_id)
    period = (F.col(MIDNIGHT) >= from_day) & (F.col(MIDNIGHT) < to_day)
    report = None
    for name, (time, amount) in STORED.items():
        old = in_force(store, name, batch_id).filter(period)
        rows = _by_day(name, new[name]).filter(period)
        if name == "scan_alert_state":
            known = old.groupBy(*SCAN_KEY).agg(F.min("alert_id").alias("stored_id"))
            rows = (rows.join(known, SCAN_KEY, "left").withColumn("alert_id", F.coalesce("stored_id", "alert_id"))
                    .drop("stored_id"))
        store.write_table(name, batch_id, rows.select(old.columns), [MIDNIGHT])
        both = (old.select(F.col(time).alias("time"), F.col(amount).alias("amount"), F.lit(True).alias("old"))
                .unionByName(store.read_current(name).select(F.col(time).alias("time"), F.col(amount).alias("amount"),
                                                             F.lit(False).alias("old"))))
        counts = both.groupBy(F.lit(name).alias("store"), "time").agg(*[
            column for side, is_old in (("old", F.col("old")), ("new", ~F.col("old")))
            for column in (F.count_if(is_old).alias(f"{side}_rows"),
                           F.sum(F.when(is_old, F.col("amount")).otherwise(0)).alias(f"{side}_amount"))])
        report = counts if report is None else report.unionByName(counts)
    store.write_table(REPORT, batch_id, report)
    store.write_table(PERIODS, batch_id, store.spark.createDataFrame([(from_day, to_day)], "from_day bigint, to_day bigint"))
    store.commit(batch_id)
    return store.read(REPORT).filter(F.col("batch_id") == batch_id).drop("batch_id")


# --- reference SQL (DuckDB) ----------------------------------------------------

def _rows_sql() -> str:
    # What merging adds to the stored daily counters are the new ones.
    new_days = f"""SELECT day, m.alerts - coalesce(s.alerts, 0) AS alerts FROM ({MERGE_DAY_COUNTS_SQL}) m
      LEFT JOIN day_count_state s USING (day, job, category)"""
    new = {"traffic_state": TRAFFIC_DETAIL_SQL, "scan_alert_state": SCAN_ALERTS_KEYS_SQL,
           "day_count_state": f"SELECT * FROM ({new_days}) WHERE alerts <> 0"}
    return " UNION ALL ".join(
        f"SELECT '{name}' AS store, {time} AS time, {amount} AS amount, {old} AS old FROM {source}"
        for name, (time, amount) in STORED.items() for source, old in ((name, "true"), (f"({new[name]})", "false")))


BACKFILL_SQL = f"""SELECT store, time, count_if(old) AS old_rows, CAST(sum(CASE WHEN old THEN amount ELSE 0 END) AS BIGINT) AS old_amount,
       count_if(NOT old) AS new_rows, CAST(sum(CASE WHEN old THEN 0 ELSE amount END) AS BIGINT) AS new_amount
FROM ({_rows_sql()}) WHERE time >= {FROM} AND time < {TO} GROUP BY 1, 2"""
