import pytest
from pyspark.sql import functions as F

from netsentry import sources as src
from netsentry.schema import xdr_schema
from tests.build import messages, xdr


def test_split_lines_keeps_every_line_and_its_exact_text(spark):
    # Made-up message values with blank lines, CRLF endings and a trailing newline.
    msgs = messages(spark, ['{"a":1}\r\n{"b":2}\n', "", "x\n\ny"])
    rows = sorted((r.kafka_offset, r.line_no, r.line) for r in src.split_lines(msgs).collect())
    assert rows == [(0, 1, '{"a":1}\r'), (0, 2, '{"b":2}'), (0, 3, ""), (1, 1, ""),
                    (2, 1, "x"), (2, 2, ""), (2, 3, "y")]


def test_decode_json_keeps_only_objects_with_keys(spark):
    # Made-up lines: two records, broken JSON, blanks, an empty object, an array, null and a scalar.
    value = "\n".join(['{"a":1}', '  {"b":2}\r', "{bad", '{"a":5,"b":', "", "   ", "{}", "[1]", "null", "3"])
    records = src.decode_json(src.split_lines(messages(spark, [value]))).collect()
    assert sorted((r.line_no, r.record) for r in records) == [(1, '{"a":1}'), (2, '{"b":2}')]


def test_parse_records_reads_flags_and_alias_spellings(spark):
    rec = xdr()
    rec["Tcp"] = {"Handshake12": 1, "Handshake23": False, "FirstResponseDely": 7}
    parsed = src.parse_records(messages(spark, [[rec]]), xdr_schema()).select(
        F.col("rec.Tcp.Handshake12").alias("h12"), F.col("rec.Tcp.FirstResponseDely").alias("alias")).first()
    assert parsed.h12 == "1" and parsed.alias == 7


def test_distinct_messages_collapses_copies(spark):
    msgs = messages(spark, [[xdr()], [xdr()]])
    doubled = msgs.unionByName(msgs)
    assert src.distinct_messages(doubled).count() == 2


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_copies_in_a_stored_feed_go_by_position(spark, tmp_path, threshold):
    msgs = messages(spark, [[xdr(up=i)] for i in range(40)]).unionByName(messages(spark, ["a\nb"], partition=1))
    copies = msgs.where("kafka_offset % 3 = 0")
    path = str(tmp_path / "feed")
    msgs.unionByName(copies).unionByName(copies).repartition(5, "value", "arrival").write.parquet(path)
    copies.coalesce(1).write.mode("append").parquet(path)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        got = src.distinct_stored_messages(src.read_feed(spark, path))
        assert sorted(got.collect()) == sorted(msgs.select(got.columns).collect())
        if threshold != "-1":
            plan = got._jdf.queryExecution().executedPlan().toString()
            assert "hashpartitioning" not in plan  # no text is shuffled
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert src.distinct_stored_messages(src.read_feed(spark, path), ["xdrFile"]).count() == 0


def test_truncated_records_never_count_even_when_cut_inside_a_wanted_field(spark):
    # Made-up truncated record: it breaks off inside ServSt, after complete traffic fields.
    whole = '{"Conn":{"Proto":6,"Sip":"203.0.113.7"},"ConnSt":{"FlowUp":1,"FlowDown":2},"ConnTime":{"End":60}'
    truncated = whole + ',"ServSt":{"FlowUp":0,"Flow'
    schema = xdr_schema(fields=["ConnSt.FlowUp", "ConnTime.End", "ServSt.FlowUp", "ServSt.FlowDown"])
    rows = src.parse_records(messages(spark, [truncated + "\n" + whole + "}"]), schema).orderBy("line_no").collect()
    assert rows[0].rec is None
    assert rows[1].rec["ConnSt"]["FlowUp"] == 1 and rows[1].rec["ServSt"] is None


def test_only_whole_single_objects_are_records(spark):
    # Made-up lines that hold more or less than one JSON object.
    bad = ['{"a":1} junk', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "{'a':1}", '{"a":NaN}', '{"a":{"b":1}', ']{"a":1}', '{"a":1}]',
           '{"a":1},5] x']
    good = ['{"a":"it\'s"}', '{"a":[1,{"b":null}]}', '{"a":1,"a":2}', '{"a":null}']
    records = src.decode_json(src.split_lines(messages(spark, ["\n".join(bad + good)]))).collect()
    assert sorted(r.record for r in records) == sorted(good)


def test_an_odd_field_never_removes_a_record(spark):
    # Made-up records in which one field has another type than usual.
    odd = []
    for section, field, value in [("Conn", "Proto", "six"), ("Conn", "Dport", {"n": 1}), ("Conn", "SipInfo", 5),
                                  ("Conn", "DipInfo", {"Lat": "north"}), ("Tcp", None, [1]), ("Dns", None, {"Ips": "x"})]:
        rec = xdr()
        if field:
            rec[section][field] = value
        else:
            rec[section] = value
        odd.append(rec)
    rows = src.parse_records(messages(spark, [odd]), xdr_schema()).select(
        "rec.Conn.Sip", "rec.ConnSt.FlowUp", "rec.ConnTime.End").collect()
    want = xdr()
    assert [tuple(r) for r in rows] == [(want["Conn"]["Sip"], want["ConnSt"]["FlowUp"], want["ConnTime"]["End"])] * len(odd)
