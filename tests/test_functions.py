from pyspark.sql import functions as F

from netsentry import functions as nf


def _eval(spark, expr_fn, values, dtype):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr_fn(F.col("x"))).collect()]


def test_epoch_seconds_drops_six_digits_only_from_long_values(spark):
    got = _eval(spark, nf.epoch_seconds, [1704067230999999, 1704067230, 1704067230000, 1777853164174999999, None],
                "bigint")
    assert got == [1704067230, 1704067230, 1704067230000, 1777853164174, None]


def test_day_start_in_utc_and_other_zones(spark):
    assert _eval(spark, lambda c: nf.day_start(c, "UTC"), [1704067200, 1704153599], "bigint") == [1704067200,
                                                                                                  1704067200]
    assert _eval(spark, lambda c: nf.day_start(c, "Asia/Shanghai"), [1704067200], "bigint") == [1704038400]


def test_scan_bucket_boundaries(spark):
    base = 1704067200
    got = _eval(spark, nf.scan_bucket, [base, base + 30, base + 31, base + 59], "bigint")
    assert got == [base, base, base + 30, base + 30]


def test_duration_cuts_each_end_first(spark):
    df = spark.createDataFrame([(900_000 + 10**15, 1_100_000 + 10**15)], "s bigint, e bigint")
    assert df.select(nf.duration(F.col("s"), F.col("e"))).first()[0] == 1


def test_proto_name(spark):
    assert _eval(spark, nf.proto_name, [6, 17, 1, None], "bigint") == ["tcp", "udp", "udp", "udp"]


def test_join_list_and_tags(spark):
    df = spark.createDataFrame([(["a", "b", "a"],), ([],), (None,)], "x array<string>")
    assert [r[0] for r in df.select(nf.join_list(F.col("x"))).collect()] == ["a__b__a", "", None]
    assert [r[0] for r in df.select(nf.join_tags(F.col("x"))).collect()] == ["a_b_a", "", ""]


def test_private_ipv4(spark):
    private = ["10.0.0.0", "172.16.0.0", "172.31.255.255", "192.168.0.1", "010.1.2.3"]
    public = ["172.15.255.255", "172.32.0.0", "127.0.0.1", "::1", "", None, "10.0.0.256", "10.0.0", "10.a.0.1"]
    got = _eval(spark, nf.is_private_ipv4, private + public, "string")
    assert got == [True] * len(private) + [False] * len(public)


def test_flag_to_int(spark):
    assert _eval(spark, nf.flag_to_int, ["true", "false", "1", "0", None, "yes"], "string") == [1, 0, 1, 0, None, None]


def test_categories_are_exact(spark):
    assert _eval(spark, nf.ids_category, ["DDos", "DDoS", " Malware", "CandC", None], "string") == [
        "ddos", "other", "other", "candc", "other"]
    assert _eval(spark, nf.vds_category, ["Trojan", "ransom", " virus", None, "OTHER"], "string") == [
        "trojan", "other", "other", "other", "other"]
    assert _eval(spark, nf.waf_category, ["attack-dos", "attack-SQLI", "attack-dos ", "attack-reputation-crawler",
                                          None], "string") == ["ddos", "other", "other", "scaning", "other"]


def test_local_times_do_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            ts = F.timestamp_seconds(F.lit(1777923060))
            row = spark.range(1).select(nf.hour_label(ts), nf.minute_label(ts), nf.hour_label(ts, "Asia/Shanghai"),
                                        nf.day_start(F.lit(1777923060), "Asia/Shanghai")).first()
            assert tuple(row) == ("2026050419", "31", "2026050503", 1777910400)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
