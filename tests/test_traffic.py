from netsentry.operators import traffic as tr
from netsentry.schema import xdr_schema
from netsentry.sources import parse_records
from tests.build import BASE, messages, xdr


def _flows(spark, values, topic="xdr"):
    return tr.project_flows(parse_records(messages(spark, values, topic=topic), xdr_schema(fields=tr.TRAFFIC_FIELDS)))


def test_single_record_gives_up_and_down_rows(spark):
    detail = tr.traffic_detail(tr.finished_flows(_flows(spark, [[xdr()]])))
    rows = sorted(tuple(r) for r in detail.collect())
    assert rows == [(BASE, "203.0.113.7", "tcp", "down", 60, 1), (BASE, "203.0.113.7", "tcp", "up", 120, 1)]


def test_rejects_and_zero_end(spark):
    no_bytes = xdr()
    del no_bytes["ConnSt"]["FlowDown"]
    no_end = xdr()
    del no_end["ConnTime"]["End"]
    zero_end = xdr(end=0)
    flows = _flows(spark, [[xdr(), no_bytes, no_end, zero_end]])
    assert flows.count() == 2
    assert tr.finished_flows(flows).count() == 1


def test_missing_source_is_its_own_group_and_proto_defaults_to_udp(spark):
    rec = xdr(sip="", proto=None)
    rec["Conn"].pop("Proto")
    detail = tr.traffic_detail(tr.finished_flows(_flows(spark, [[rec, xdr()]])))
    keys = {(r.sip, r.proto) for r in detail.collect()}
    assert keys == {(None, "udp"), ("203.0.113.7", "tcp")}


def test_copies_count_once_but_two_topics_count_twice(spark):
    msgs = [[xdr()]]
    a = _flows(spark, msgs, "xdr")
    b = _flows(spark, msgs, "xdrHttp")
    flows = a.unionByName(a).unionByName(b)
    up = [r.bytes for r in tr.traffic_detail(tr.finished_flows(tr.dedup_records(flows))).collect()
          if r.direction == "up"]
    assert up == [240]


def test_rollups_reconcile_and_grouping_sets_label_nulls(spark):
    recs = [xdr(sip=f"203.0.113.{i % 3}", up=i, down=2 * i, time=BASE + 7 * i) for i in range(40)]
    recs.append(xdr(sip="", up=5, down=5))
    flows = tr.finished_flows(_flows(spark, [recs]))
    assert all(r.ok for r in tr.rollup_reconciliation(flows).collect())
    gs = tr.traffic_grouping_sets(flows)
    null_sip = gs.filter("sip IS NULL").select("grouping").distinct().collect()
    assert {r.grouping for r in null_sip} == {"minute", "proto", "sip", "sip_proto"}


def test_top_sources_ties_break_by_address(spark):
    recs = [xdr(sip=s, up=100, down=0) for s in ("203.0.113.9", "203.0.113.1", "203.0.113.5")]
    top = tr.top_sources_by_bytes(tr.hourly_traffic(tr.finished_flows(_flows(spark, [recs]))), k=2)
    assert [(r.rank, r.sip) for r in top.orderBy("rank").collect()] == [(1, "203.0.113.1"), (2, "203.0.113.5")]


def test_late_corrections_add_up_to_full_detail(spark):
    on_time = messages(spark, [[xdr(time=BASE + 10)]], arrival=BASE + 20)
    late = messages(spark, [[xdr(time=BASE + 10, up=7, down=3)]], first_offset=5, arrival=BASE + 4000)
    flows = tr.finished_flows(tr.project_flows(
        parse_records(on_time.unionByName(late), xdr_schema(fields=tr.TRAFFIC_FIELDS)), keep_arrival=True))
    corrections = tr.late_traffic_corrections(flows, lateness=60).collect()
    assert sorted((r.direction, r.bytes) for r in corrections) == [("down", 3), ("up", 7)]
