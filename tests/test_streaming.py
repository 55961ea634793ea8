import os

from netsentry import streaming as st
from netsentry.operators import traffic as tr
from netsentry.plans import jobs
from netsentry.schema import xdr_schema
from netsentry.session import scratch_path
from netsentry.sinks.store import BatchStore
from netsentry.sources import kafka_options, message_stream_from_files, parse_records
from tests.build import BASE, messages, xdr


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_stream_equals_batch_with_copies_late_records_and_a_restart(spark):
    # Made-up feed: three files, a copy of a message in a later file, and a record hours late.
    root = _local(scratch_path(spark, "stream-test"))
    source = os.path.join(root, "source")
    m1 = messages(spark, [[xdr(time=BASE + 5)], [xdr(time=BASE + 70, sip="203.0.113.8")]], arrival=BASE + 10)
    m2 = messages(spark, [[xdr(time=BASE + 130)]], first_offset=2, arrival=BASE + 140)
    copy = messages(spark, [[xdr(time=BASE + 70, sip="203.0.113.8")]], first_offset=1, arrival=BASE + 11)
    late = messages(spark, [[xdr(time=BASE + 5, up=1000)]], first_offset=3, arrival=BASE + 9000)
    for i, df in enumerate([m1, m2.unionByName(copy), late]):
        df.coalesce(1).write.parquet(os.path.join(source, f"f{i}"))
    store_root, checkpoint = os.path.join(root, "store"), os.path.join(root, "ckpt")

    msgs = message_stream_from_files(spark, os.path.join(source, "f0"), max_files_per_trigger=1)
    st.traffic_stream(spark, msgs, store_root, checkpoint, available_now=True).awaitTermination()
    msgs = message_stream_from_files(spark, os.path.join(source, "*"), max_files_per_trigger=1)
    st.traffic_stream(spark, msgs, store_root, checkpoint, available_now=True, compact_every=2).awaitTermination()

    streamed = sorted(tuple(r) for r in jobs.traffic_totals(BatchStore(spark, store_root)).select(
        *jobs.DETAIL_KEYS, *jobs.DETAIL_MEASURES).collect())
    feed = m1.unionByName(m2).unionByName(copy).unionByName(late)
    batch = tr.traffic_detail(tr.finished_flows(tr.project_flows(
        parse_records(feed, xdr_schema(fields=tr.TRAFFIC_FIELDS)))))
    assert streamed == sorted(tuple(r) for r in batch.collect())
    assert ((BASE, "203.0.113.7", "tcp", "up", 1120, 2)) in streamed
    after = BatchStore(spark, store_root)
    assert after.latest_snapshot("traffic_detail") == 1 and after.latest_snapshot("traffic_by_ip") == 1
    by_ip = sorted(tuple(r) for r in after.totals("traffic_by_ip", ["minute", "sip"], ["bytes"]).collect())
    assert by_ip == sorted(tuple(r) for r in tr.traffic_by_ip(tr.finished_flows(tr.project_flows(
        parse_records(feed, xdr_schema(fields=tr.TRAFFIC_FIELDS))))).collect())
    # A batch run goes on where the stream ended.
    assert jobs.run_job(after, "traffic", feed).filter("start_offset < next_offset").isEmpty()


def test_default_rates_and_lost_offsets_reach_the_reader():
    def options(job, **settings):
        return kafka_options("broker:9092", **st.job_source(job, **settings))

    traffic = options("traffic")
    assert (traffic["subscribe"], traffic["maxOffsetsPerTrigger"]) == ("xdr,xdrHttp,xdrFile", "24000")
    assert traffic["failOnDataLoss"] == "false"
    assert options("portscan")["maxOffsetsPerTrigger"] == "10000"
    assert options("ids", partitions=3, starting_offsets="earliest")["maxOffsetsPerTrigger"] == "1500"
    assert options("waf", max_offsets_per_trigger=7)["maxOffsetsPerTrigger"] == "7"
