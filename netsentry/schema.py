"""Record schemas and the XDR field catalogue.

One declarative catalogue yields both the ``from_json`` schema of a nested XDR
connection record and its flat projection (``flatten_xdr``).  Kinds:

* ``long``   integer counters, ports, codes and epoch times
* ``double`` coordinates
* ``string`` text; also fields whose JSON type varies between sensors
* ``flag``   JSON ``true``/``false`` or ``1``/``0``; read as text, stored as 0/1
* ``list``   JSON array of strings
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG, DOUBLE, STRING, FLAG, LIST = "long", "double", "string", "flag", "list"

_SPARK_TYPE = {
    LONG: T.LongType(),
    DOUBLE: T.DoubleType(),
    STRING: T.StringType(),
    FLAG: T.StringType(),
    LIST: T.ArrayType(T.StringType()),
}


def _geo(prefix: str) -> list[tuple[str, str, str]]:
    """The twelve fields of a geo object, flattened with a column prefix."""
    return [
        ("Country", f"{prefix}country", STRING),
        ("Province", f"{prefix}province", STRING),
        ("Organization", f"{prefix}org", STRING),
        ("Network", f"{prefix}network", STRING),
        ("Lng", f"{prefix}lng", DOUBLE),
        ("Lat", f"{prefix}lat", DOUBLE),
        ("TimeZone", f"{prefix}timezone", STRING),
        ("UTC", f"{prefix}utc", STRING),
        ("RegionalismCode", f"{prefix}regioncode", STRING),
        ("PhoneCode", f"{prefix}phonecode", STRING),
        ("CountryCode", f"{prefix}countrycode", STRING),
        ("ContinentCode", f"{prefix}continentcode", STRING),
    ]


def _location(prefix: str) -> list[tuple[str, str, str]]:
    """A stored-file pointer (file, offset, size, signature)."""
    return [
        ("File", f"{prefix}file", STRING),
        ("Offset", f"{prefix}ofst", LONG),
        ("Size", f"{prefix}size", LONG),
        ("Signature", f"{prefix}sgnt", STRING),
    ]


def _cert(prefix: str) -> list[tuple[str, str, str]]:
    """The nine certificate fields of an SSL peer."""
    return [
        ("Version", f"{prefix}ver", STRING),
        ("SerialNumber", f"{prefix}srlnum", STRING),
        ("NotBefore", f"{prefix}nbef", STRING),
        ("NotAfter", f"{prefix}naft", STRING),
        ("KeyUsage", f"{prefix}kusg", STRING),
        ("CountryName", f"{prefix}cntrnam", STRING),
        ("OrganizationName", f"{prefix}ognznam", STRING),
        ("OrganizationUnitName", f"{prefix}ognzunam", STRING),
        ("CommonName", f"{prefix}comnnam", STRING),
    ]


def _cert_store(prefix: str) -> list[tuple[str, str, str]]:
    """Where a certificate is stored."""
    return [
        ("DbName", f"{prefix}dbnam", STRING),
        ("TableName", f"{prefix}tbnam", STRING),
        ("Signature", f"{prefix}sgnt", STRING),
    ]


# The XDR catalogue: JSON path of an object -> (JSON field, flat column, kind).
# Column names are the ones the connection evidence tables use.  The FTP and
# Mail sections pair each field with its own column, and certificates are read
# from the record's ``Ssl`` object.
XDR_CATALOGUE: list[tuple[tuple[str, ...], list[tuple[str, str, str]]]] = [
    ((), [
        ("Id", "xdr_id", LONG), ("Ipv4", "ipv4", FLAG), ("Class", "class", LONG),
        ("Type", "type", LONG), ("Time", "time", LONG), ("Vendor", "vendor", STRING),
        ("Xdr_Details", "xdr_details", STRING), ("Offline_Tag", "offline_tag", STRING),
        ("Task_Id", "task_id", STRING),
    ]),
    (("Conn",), [
        ("Sport", "conn_sport", LONG), ("Dport", "conn_dport", LONG), ("Proto", "conn_proto", LONG),
        ("Sip", "conn_sip", STRING), ("Dip", "conn_dip", STRING),
    ]),
    (("Conn", "SipInfo"), _geo("conn_s")),
    (("Conn", "DipInfo"), _geo("conn_d")),
    (("ConnEx",), [("Over", "cex_over", FLAG), ("Dir", "cex_dir", FLAG)]),
    (("ConnSt",), [
        ("FlowUp", "cst_flup", LONG), ("FlowDown", "cst_fld", LONG), ("PktUp", "cst_pktup", LONG),
        ("PktDown", "cst_pktd", LONG), ("IpFragUp", "cst_ipfragup", LONG),
        ("IpFragDown", "cst_ipfragd", LONG),
    ]),
    (("ConnTime",), [("Start", "ctime_start", LONG), ("End", "ctime_end", LONG)]),
    (("ServSt",), [
        ("FlowUp", "sst_flup", LONG), ("FlowDown", "sst_fld", LONG), ("PktUp", "sst_pktup", LONG),
        ("PktDown", "sst_pktd", LONG), ("IpFragUp", "sst_ipfragup", LONG),
        ("IpFragDown", "sst_ipfragd", LONG), ("TcpDisorderUp", "sst_tcpdsodup", LONG),
        ("TcpDisorderDown", "sst_tcpdsodd", LONG), ("TcpRetranUp", "sst_tcpretrup", LONG),
        ("TcpRetranDown", "sst_tcpretrd", LONG),
    ]),
    (("Tcp",), [
        ("DisorderUp", "tcp_dsodup", LONG), ("DisorderDown", "tcp_dsodd", LONG),
        ("RetranUp", "tcp_retranup", LONG), ("RetranDown", "tcp_retrand", LONG),
        ("SynAckDelay", "tcp_synackdly", LONG), ("AckDelay", "tcp_ackdelay", LONG),
        ("ReportFlag", "tcp_rportflag", LONG), ("CloseReason", "tcp_clsresn", LONG),
        ("FirstRequestDelay", "tcp_fstreqdly", LONG), ("FirstResponseDelay", "tcp_fstrepdly", LONG),
        ("Window", "tcp_window", LONG), ("Mss", "tcp_mss", LONG), ("SynCount", "tcp_syncount", LONG),
        ("SynAckCount", "tcp_synackcont", LONG), ("AckCount", "tcp_ackcount", LONG),
        ("SessionOK", "tcp_sesionok", FLAG), ("Handshake12", "tcp_hndshk12", FLAG),
        ("Handshake23", "tcp_hndshk23", FLAG), ("Open", "tcp_open", LONG), ("Close", "tcp_close", LONG),
    ]),
    (("Http",), [
        ("Host", "http_host", STRING), ("Url", "http_url", STRING), ("XonlineHost", "http_xolhost", STRING),
        ("UserAgent", "http_usragnt", STRING), ("ContentType", "http_cnttype", STRING),
        ("Refer", "http_refer", STRING), ("Cookie", "http_cookie", STRING),
        ("Location", "http_loction", STRING), ("Request", "http_request", STRING),
        ("Response", "http_response", STRING), ("RequestTime", "http_reqtime", LONG),
        ("FirstResponseTime", "http_fstrsptm", LONG), ("LastContentTime", "http_lstcnttm", LONG),
        ("ServTime", "http_servtime", LONG), ("ContentLen", "http_cntntlen", LONG),
        ("StateCode", "http_statcode", LONG), ("Method", "http_method", LONG),
        ("Version", "http_version", LONG), ("HeadFlag", "http_headflag", FLAG),
        ("ServFlag", "http_servflag", LONG), ("RequestFlag", "http_reqflag", FLAG),
        ("Browser", "http_browser", LONG), ("Portal", "http_portal", LONG),
    ]),
    (("Http", "RequestLocation"), _location("http_reql")),
    (("Http", "ResponseLocation"), _location("http_rspl")),
    (("Http", "HostIpInfo"), _geo("http_")),
    (("Sip",), [
        ("CallingNo", "sip_callingno", STRING), ("CalledNo", "sip_calledno", STRING),
        ("SessionId", "sip_sessionid", STRING), ("CallDir", "sip_calldir", LONG),
        ("CallType", "sip_calltype", LONG), ("HangupReason", "sip_hngupresn", LONG),
        ("SignalType", "sip_signaltype", LONG), ("StreamCount", "sip_strmcount", LONG),
        ("Malloc", "sip_malloc", FLAG), ("Bye", "sip_bye", FLAG), ("Invite", "sip_invite", FLAG),
    ]),
    (("Rtsp",), [
        ("Url", "rtsp_Url", STRING), ("UserAgent", "rtsp_usragent", STRING),
        ("ServerIp", "rtsp_serverip", STRING), ("ClientBeginPort", "rtsp_clibgnport", LONG),
        ("ClientEndPort", "rtsp_cliendport", LONG), ("ServerBeginPort", "rtsp_servbgnport", LONG),
        ("ServerEndPort", "rtsp_servendport", LONG), ("VideoStreamCount", "rtsp_vdostrmcnt", LONG),
        ("AudeoStreamCount", "rtsp_adostrmcnt", LONG), ("ResDelay", "rtsp_resdelay", LONG),
    ]),
    (("Ftp",), [
        ("State", "ftp_state", STRING), ("UserCount", "ftp_usrcount", STRING),
        ("CurrentDir", "ftp_currentdir", STRING), ("TransMode", "ftp_transmode", STRING),
        ("TransType", "ftp_transtype", STRING), ("FileCount", "ftp_filecount", STRING),
        ("FileSize", "ftp_filesize", STRING), ("RspTm", "ftp_rsptm", STRING),
        ("TransTm", "ftp_transtm", STRING),
    ]),
    (("Mail",), [
        ("MsgType", "mail_msgtype", STRING), ("RspState", "mail_rspstate", STRING),
        ("UserName", "mail_usrname", STRING), ("RecverInfo", "mail_recvinfo", STRING),
        ("Len", "mail_len", STRING), ("DomainInfo", "mail_domninfo", STRING),
        ("RecvAccount", "mail_recvacont", STRING), ("Hdr", "mail_hdr", STRING),
        ("AcsType", "mail_acstype", STRING),
    ]),
    (("Dns",), [
        ("Domain", "dns_domain", STRING), ("IpCount", "dns_ipcount", STRING),
        ("IpVersion", "dns_ipver", STRING), ("Ip", "dns_ip", STRING), ("Ips", "dns_ips", LIST),
        ("RspCode", "dns_rspcode", STRING), ("ReqCount", "dns_rspcount", STRING),
        ("RspRecordCount", "dns_rsprcdcnt", STRING), ("AuthCnttCount", "dns_authcntcnt", STRING),
        ("ExtraRecordCount", "dns_xtrrcdcnt", STRING), ("RspDelay", "dns_rspdelay", STRING),
        ("PktValid", "dns_pktvalid", FLAG),
    ]),
    (("Dns", "IpInfo"), _geo("dns_")),
    (("Vpn",), [("Type", "vpn_type", STRING)]),
    (("Proxy",), [("Type", "proxy_type", STRING)]),
    (("QQ",), [("Number", "qq_num", STRING)]),
    (("App",), [
        ("ProtoInfo", "app_protoinf", STRING), ("Status", "app_status", STRING),
        ("ClassId", "app_classid", STRING), ("Proto", "app_proto", STRING), ("File", "app_file", STRING),
    ]),
    (("App", "FileLocation"), _location("app_floc")),
    (("Ssl",), [("FailReason", "ssl_failresn", STRING)]),
    (("Ssl", "Server"), [
        ("Verfy", "serv_vfy", FLAG), ("VerfyFailedDesc", "serv_vfyflddsc", STRING),
        ("VerfyFailedIdx", "serv_vfyfldidx", STRING),
    ]),
    (("Ssl", "Server", "Cert"), _cert("scert_")),
    (("Ssl", "Server", "Cert", "FileLocation"), _cert_store("sc_floc_")),
    (("Ssl", "Client"), [
        ("Verfy", "cli_vfy", FLAG), ("VerfyFailedDesc", "cli_vfyflddsc", STRING),
        ("VerfyFailedIdx", "cli_vfyfldidx", STRING),
    ]),
    (("Ssl", "Client", "Cert"), _cert("ccert_")),
    (("Ssl", "Client", "Cert", "FileLocation"), _cert_store("cc_floc_")),
]

# Alternative spellings some sensors send: JSON path -> the spelling also accepted.
XDR_ALIASES = {("Tcp", "FirstResponseDelay"): "FirstResponseDely"}


def xdr_fields() -> list[tuple[tuple[str, ...], str, str, str]]:
    """All catalogue entries as (object path, JSON field, flat column, kind)."""
    return [(path, field, column, kind) for path, fields in XDR_CATALOGUE for field, column, kind in fields]


def _insert(tree: dict, path: tuple[str, ...], field: str, dtype: T.DataType) -> None:
    node = tree
    for part in path:
        node = node.setdefault(part, {})
    node[field] = dtype


def _to_struct(tree: dict) -> T.StructType:
    fields = []
    for name, value in tree.items():
        dtype = _to_struct(value) if isinstance(value, dict) else value
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def struct_from_paths(entries: list[tuple[tuple[str, ...], str, T.DataType]]) -> T.StructType:
    """Build a nested StructType from (object path, field, Spark type) entries."""
    tree: dict = {}
    for path, field, dtype in entries:
        _insert(tree, path, field, dtype)
    return _to_struct(tree)


def _xdr_entries() -> list[tuple[tuple[str, ...], str, T.DataType]]:
    entries = [(path, field, _SPARK_TYPE[kind]) for path, field, _column, kind in xdr_fields()]
    for (*path, field), alias in XDR_ALIASES.items():
        kind = next(k for p, f, _c, k in xdr_fields() if p == tuple(path) and f == field)
        entries.append((tuple(path), alias, _SPARK_TYPE[kind]))
    return entries


# VDS alert object: the fields the VDS alert table keeps, plus the alternative
# spellings ``Subfile`` and ``Local_time`` and the context override ``app_file``.
VDS_ALERT_FIELDS = [
    "Threatname", "Local_threatname", "Local_vtype", "Local_platfrom", "Local_vname",
    "Local_extent", "Local_enginetype", "Local_logtype", "Local_engineip",
    "Local_subfile", "Subfile", "log_time", "Local_time", "app_file",
]

# WAF alert object: scalar fields copied to the WAF alert table.
WAF_ALERT_FIELDS = [
    "Severity", "Hostname", "Rev", "Uri", "Maturity", "Version", "Msg", "Client", "Ref",
    "Unique_id", "Accuracy",
]

# WAF rule object fields.
WAF_RULE_FIELDS = ["Data", "Line", "Ver", "Id", "File"]


def alert_struct() -> T.StructType:
    """Union of the VDS and WAF ``Alert`` objects."""
    fields = [T.StructField(name, T.StringType()) for name in VDS_ALERT_FIELDS]
    fields.append(T.StructField("Attack", T.StringType()))
    fields.append(T.StructField("Tags", T.ArrayType(T.StringType())))
    fields += [T.StructField(name, T.StringType()) for name in WAF_ALERT_FIELDS]
    fields.append(T.StructField("Rule", T.StructType([T.StructField(n, T.StringType()) for n in WAF_RULE_FIELDS])))
    return T.StructType(fields)


def xdr_schema(with_alert: bool = False, fields: list[str] | None = None) -> T.StructType:
    """``from_json`` schema of a nested XDR, optionally with its ``Alert`` object.

    ``fields`` narrows the schema to dotted JSON paths such as ``ConnSt.FlowUp``
    (alternative spellings of a chosen field are kept), so the parser skips
    every other field.
    """
    entries = _xdr_entries()
    if fields is not None:
        wanted = {tuple(f.split(".")) for f in fields}
        aliases = {(*path, alias) for (*path, _f), alias in
                   ((tuple(k), v) for k, v in XDR_ALIASES.items()) if (*path, _f) in wanted}
        entries = [e for e in entries if (*e[0], e[1]) in wanted or (*e[0], e[1]) in aliases]
    schema = struct_from_paths(entries)
    if with_alert:
        schema = schema.add("Alert", alert_struct())
    return schema


def _ids_geo() -> T.StructType:
    return T.StructType([
        T.StructField(name, T.DoubleType() if name in ("Lng", "Lat") else T.StringType())
        for name in ("Country", "Province", "City", "Lng", "Lat")
    ])


def ids_schema() -> T.StructType:
    """``from_json`` schema of an intrusion (IDS) alert record."""
    return T.StructType([
        T.StructField("Time", T.LongType()),
        T.StructField("Proto", T.LongType()),
        T.StructField("Threat_class", T.StringType()),
        T.StructField("Src_ip", T.StringType()),
        T.StructField("Dest_ip", T.StringType()),
        T.StructField("Src_port", T.LongType()),
        T.StructField("Dest_port", T.LongType()),
        T.StructField("Attack_type", T.StringType()),
        T.StructField("Engine", T.StringType()),
        T.StructField("Details", T.StringType()),
        T.StructField("Severity", T.StringType()),
        T.StructField("Src_ip_info", _ids_geo()),
        T.StructField("Dest_ip_info", _ids_geo()),
    ])


# Message tables as the Kafka source delivers them.
MESSAGE_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "arrival", "value"]
MESSAGE_ID = ["topic", "kafka_partition", "kafka_offset"]
RECORD_ID = ["topic", "kafka_partition", "kafka_offset", "line_no"]

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("arrival", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Topic names.
XDR_TOPICS = ["xdr", "xdrHttp", "xdrFile"]
SCAN_TOPIC = "xdr"
IDS_TOPIC, VDS_TOPIC, WAF_TOPIC = "ids-alert", "vds-alert", "waf-alert"
ALERT_TOPICS = [IDS_TOPIC, VDS_TOPIC, WAF_TOPIC]
