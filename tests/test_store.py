import os

from pyspark.sql import functions as F

from netsentry.plans import jobs
from netsentry.session import scratch_path
from netsentry.sinks.store import BatchStore
from tests.build import messages, xdr


def test_retry_replaces_its_rows_and_uncommitted_attempts_stay_hidden(spark):
    store = BatchStore(spark, scratch_path(spark, "store-test"))
    rows = spark.createDataFrame([("k", 1)], "key string, n bigint")
    store.write_batch(0, {"t": rows, "u": rows})
    store.write_batch(0, {"t": rows, "u": rows})
    assert store.totals("t", ["key"], ["n"]).first().n == 1

    store.begin(1)
    store.write_table("t", 1, rows)
    store.write_table("u", 1, rows)
    assert store.totals("t", ["key"], ["n"]).first().n == 1  # not committed yet

    store.begin(1)
    store.write_table("t", 1, rows.withColumn("n", F.lit(5).cast("bigint")))
    store.commit(1)
    assert store.totals("t", ["key"], ["n"]).first().n == 6
    assert store.totals("u", ["key"], ["n"]).first().n == 1  # the abandoned attempt's row is not read


def test_fresh_messages_skips_copies_taken_by_other_batches(spark):
    store = BatchStore(spark, scratch_path(spark, "fresh-test"))
    first = messages(spark, [[xdr()], [xdr()]])
    store.begin(0)
    assert jobs.fresh_messages(store, 0, first).count() == 2
    store.commit(0)
    store.begin(1)
    again = messages(spark, [[xdr()], [xdr()], [xdr()]])
    assert sorted(r.kafka_offset for r in jobs.fresh_messages(store, 1, again).collect()) == [2]
    store.begin(0)
    assert jobs.fresh_messages(store, 0, first).count() == 2  # a replayed batch sees its own input again
    assert os.path.basename(store.root).startswith("fresh-test")


def test_fresh_messages_moves_no_texts(spark):
    store = BatchStore(spark, scratch_path(spark, "fresh-plan-test"))
    store.begin(0)
    fresh = jobs.fresh_messages(store, 0, messages(spark, [[xdr()], [xdr()]]))
    assert "hashpartitioning" not in fresh._jdf.queryExecution().executedPlan().toString()


def test_compaction_keeps_totals_and_later_batches_add_on_top(spark):
    store = BatchStore(spark, scratch_path(spark, "compact-test"))
    base = spark.createDataFrame([("a", 100)], "key string, n bigint")
    for i in range(3):
        store.write_batch(i, {"deltas": spark.createDataFrame([("a", i + 1), ("b", 10)], "key string, n bigint")})
    before = sorted(tuple(r) for r in store.totals("deltas", ["key"], ["n"], base).collect())
    assert store.compact("deltas", ["key"], ["n"], base) == 2
    assert sorted(tuple(r) for r in store.totals("deltas", ["key"], ["n"], base).collect()) == before
    store.write_batch(3, {"deltas": spark.createDataFrame([("c", 1)], "key string, n bigint")})
    assert sorted(tuple(r) for r in store.totals("deltas", ["key"], ["n"], base).collect()) == before + [("c", 1)]
    assert store.compact("deltas", ["key"], ["n"], base) == 3
    assert sorted(tuple(r) for r in store.totals("deltas", ["key"], ["n"], base).collect()) == before + [("c", 1)]
