from netsentry.operators import alerts as al
from netsentry.schema import IDS_TOPIC, VDS_TOPIC, WAF_TOPIC, ids_schema, xdr_schema
from netsentry.sources import parse_records
from tests.build import BASE, messages, xdr


def _ids(spark, recs):
    return al.ids_alerts(parse_records(messages(spark, [recs], topic=IDS_TOPIC), ids_schema()))


def _alert_records(spark, recs, topic):
    return parse_records(messages(spark, [recs], topic=topic), xdr_schema(with_alert=True))


def test_ids_normalisation_and_rejects(spark):
    # Made-up intrusion records.
    base = {"Time": (BASE + 5) * 1_000_000, "Proto": 6, "Threat_class": "DDos", "Src_ip": "198.51.100.1",
            "Dest_ip": "", "Src_port": 1, "Dest_port": 2, "Severity": "3",
            "Src_ip_info": {"Country": "Nordmark", "Province": "", "Lng": 1.5, "Lat": 2.5}}
    variants = [dict(base), dict(base, Threat_class="DDoS"), dict(base, Threat_class=" Malware"),
                {k: v for k, v in base.items() if k != "Proto"}, dict(base, Time=BASE)]
    rows = sorted(_ids(spark, variants).collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in rows] == [1, 2, 3, 5]
    assert [r.threat_class for r in rows] == ["ddos", "other", "other", "ddos"]
    first = rows[0]
    assert (first.time, first.proto, first.dest_ip, first.src_province, first.src_longitude) == (
        BASE + 5, "tcp", None, None, 1.5)


def test_run_tag_and_routes(spark):
    tags = [None, "", "online", "offline", "rule", "Offline"]
    recs = []
    for tag in tags:
        rec = xdr(Alert={"Threatname": "t"})
        if tag is not None:
            rec["Offline_Tag"] = tag
        recs.append(rec)
    recs.append(xdr())  # no Alert object: rejected
    for topic in (VDS_TOPIC, WAF_TOPIC):
        tagged = sorted(al.run_tag(_alert_records(spark, recs, topic)).collect(), key=lambda r: r.line_no)
        assert [r.route for r in tagged] == ["online", "online", "online", "offline", "rule", "online"]
        assert tagged[-1].tag == "Offline"
        routes = {r.line_no: r for r in al.route_alerts(al.run_tag(_alert_records(spark, recs, topic))).collect()}
        if topic == VDS_TOPIC:
            assert (routes[5].alert_table, routes[5].evidence_table, routes[5].counted) == (
                "alert_vds", "xdr_offline_rule", True)
            assert [routes[i].has_task_id for i in range(1, 7)] == [False, False, False, True, False, False]
        else:
            assert (routes[5].alert_table, routes[5].evidence_table, routes[5].counted) == (
                "alert_waf_offline_rule", "xdr_offline_rule", False)
            assert [routes[i].has_task_id for i in range(1, 7)] == [False, False, False, True, True, False]


def test_vds_fields_prefer_first_spelling_and_alert_file(spark):
    rec = xdr(App={"File": "/ctx"}, Alert={"Local_vtype": "Trojan", "Subfile": "s2", "Local_time": "9",
                                            "app_file": "/alert"})
    rec2 = xdr(App={"File": "/ctx"}, Alert={"Local_subfile": "s1", "Subfile": "s2", "log_time": "8", "app_file": ""})
    rows = sorted(al.vds_alerts(_alert_records(spark, [rec, rec2], VDS_TOPIC)).collect(), key=lambda r: r.line_no)
    assert [(r.local_subfile, r.log_time, r.app_file) for r in rows] == [("s2", "9", "/alert"), ("s1", "8", "/ctx")]
    counts = al.vds_daily_counts(al.vds_alerts(_alert_records(spark, [rec, rec2], VDS_TOPIC))).first()
    assert (counts.trojan, counts.other) == (1, 1)


def test_waf_fields(spark):
    # Made-up firewall alert with quotes and SQL text in the request.
    rec = xdr(Http={"Request": "GET /?q=' OR 1=1 -- \\\\", "Response": ""},
              Alert={"Attack": "attack-sqli", "Tags": ["b", "a", "b"], "Rule": {"Line": 12, "Id": "942100"}})
    rec2 = xdr(Alert={"Attack": "attack-SQLI", "Tags": None}, Offline_Tag="rule")
    rows = sorted(al.waf_alerts(_alert_records(spark, [rec, rec2], WAF_TOPIC)).collect(), key=lambda r: r.line_no)
    assert (rows[0].attack, rows[0].tags, rows[0].rule_line, rows[0].rule_id) == ("sqli", "b_a_b", "12", "942100")
    assert rows[0].request == "GET /?q=' OR 1=1 -- \\\\" and rows[0].response is None
    assert (rows[1].attack, rows[1].tags, rows[1].rule_data, rows[1].task_id) == ("other", "", None, "0")
    counts = al.waf_daily_counts(al.waf_alerts(_alert_records(spark, [rec, rec2], WAF_TOPIC))).collect()
    assert [(c.sqli, c.other) for c in counts] == [(1, 0)]


def test_every_alert_has_exactly_one_evidence_row(spark):
    recs = [xdr(Alert={"Attack": "attack-xss"}, Offline_Tag=t) for t in ("online", "offline", "rule", None)]
    records = _alert_records(spark, recs, WAF_TOPIC)
    alerts = al.waf_alert_rows(records)
    evidence = al.alert_evidence(records)
    pairs = al.alerts_with_evidence(alerts, evidence).collect()
    assert len(pairs) == 4 and all(p.time == p.xdr_time for p in pairs)
    assert sorted(p.evidence_table for p in pairs) == ["xdr", "xdr", "xdr_offline", "xdr_offline_rule"]


def test_day_counts_merge(spark):
    state = spark.createDataFrame([(BASE, "ids", "ddos", 5)], "day bigint, job string, category string, alerts bigint")
    counts = spark.createDataFrame([(BASE, 2, 0), (BASE + 86400, 0, 1)], "day bigint, ddos bigint, other bigint")
    rows = al.day_count_rows(counts, "ids")
    merged = sorted(tuple(r) for r in al.merge_day_counts(state, rows).collect())
    assert merged == [(BASE, "ids", "ddos", 7), (BASE + 86400, "ids", "other", 1)]
