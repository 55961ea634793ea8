import json

from pyspark.sql import functions as F

from netsentry.operators import flatten as fl
from netsentry.schema import xdr_fields, xdr_schema
from netsentry.sources import decode_json, infer_record_schema, parse_records, split_lines
from netsentry.session import scratch_path
from tests.build import messages, xdr


def _full_record():
    rec = xdr(proto=17)
    rec.update({
        "Id": 7, "Ipv4": 1, "Vendor": "Sensor-A ",
        "Ftp": {"CurrentDir": "/pub", "TransMode": "bin"},
        "Mail": {"UserName": "someone@example.invalid", "Len": 10},
        "Ssl": {"Server": {"Verfy": True, "Cert": {"CommonName": "cn.example.invalid",
                                                   "FileLocation": {"DbName": "certs"}}}},
        "Dns": {"Ips": ["192.0.2.1", "192.0.2.2", "192.0.2.1"], "PktValid": False},
        "App": {"File": "/f", "FileLocation": {"File": "/loc", "Size": 5}},
    })
    return rec


def test_catalogue_has_227_unique_columns():
    columns = [c for _, _, c, _ in xdr_fields()]
    assert len(columns) == 227 and len(set(columns)) == 227


def test_flatten_xdr_columns(spark):
    records = parse_records(messages(spark, [[_full_record()]]), xdr_schema())
    row = fl.flatten_xdr(records, ["line_no"]).first()
    assert (row.ftp_currentdir, row.ftp_transmode, row.mail_usrname, row.mail_len) == (
        "/pub", "bin", "someone@example.invalid", "10")
    assert (row.scert_comnnam, row.sc_floc_dbnam, row.serv_vfy) == ("cn.example.invalid", "certs", 1)
    assert (row.dns_ips, row.dns_pktvalid, row.ipv4, row.conn_proto) == ("192.0.2.1__192.0.2.2__192.0.2.1", 0, 1, "udp")
    assert (row.time, row.vendor, row.app_file, row.app_flocfile, row.http_url) == (
        1704067230, "Sensor-A ", "/f", "/loc", None)


def test_flatten_paths_layout(spark):
    records = parse_records(messages(spark, [[_full_record()]]), xdr_schema())
    row = fl.flatten_paths(records, []).first().asDict()
    assert row["App_File"] == "/loc" and row["Ftp_CurrentDir"] == "/pub" and row["Http_Url"] == ""
    assert not any(k.startswith("Ssl") for k in row)


def _leaves(obj, prefix=()):
    if isinstance(obj, dict):
        for k, v in obj.items():
            yield from _leaves(v, prefix + (k,))
    else:
        yield prefix, obj


def test_flatten_any_covers_every_field(spark):
    # Made-up records of different shapes, including a field no schema names.
    recs = [_full_record(), {"Alert": {"Attack": "attack-xss", "Tags": ["a"]}, "Extra": {"Deep": {"Leaf": 3}}}]
    lines = split_lines(messages(spark, [[recs[0]], [recs[1]]]))
    records = decode_json(lines).select("kafka_offset", "record")
    schema = infer_record_schema(records, scratch_path(spark, "flatten-test"))
    flat = fl.flatten_any(records.select("kafka_offset", F.from_json("record", schema).alias("rec")), "rec",
                          keep=["kafka_offset"])
    rows = {r.kafka_offset: r.asDict() for r in flat.collect()}
    for offset, rec in enumerate(recs):
        for path, value in _leaves(rec):
            got = rows[offset]["___".join(path)]
            if isinstance(value, list):
                assert list(got) == value
            elif isinstance(value, bool) or isinstance(got, str):
                assert str(got).lower() == json.dumps(value).strip('"').lower()
            else:
                assert got == value
