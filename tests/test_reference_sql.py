"""Each query equals its reference SQL, run by DuckDB over the same tables."""

import os

import pytest
from netsentry.operators import scans as sc
from netsentry.plans import queries as q
from netsentry.sources import feed_sql as fs
from tests.oracle import compare


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_merge_scan_alerts_matches_reference_sql(spark, folder):
    merged = q.merge_scan_alerts(spark, folder)
    new_ids = q.scan_alerts(spark, folder).select(*sc.SCAN_KEY, "alert_id").withColumnRenamed("alert_id", "new_id")
    from pyspark.sql import functions as F

    rows = (merged.join(new_ids, sc.SCAN_KEY, "left")
            .select(F.when(F.col("alert_id") == F.col("new_id"), F.lit(None)).otherwise(F.col("alert_id"))
                    .alias("stored_id"), *sc.SCAN_KEY, "hits"))
    compare(rows, sc.MERGE_SCAN_ALERTS_KEYS_SQL, folder)
