"""Small hand-built messages for tests.  All addresses, times and payloads are made up."""

from __future__ import annotations

import datetime as dt
import json

from netsentry.schema import MESSAGE_SCHEMA

BASE = 1704067200  # 2024-01-01 00:00:00 UTC


def xdr(time=BASE + 30, sip="203.0.113.7", dip="10.0.0.5", dport=22, proto=6, up=120, down=60,
        start=None, end=None, serv=(0, 0, 1), hs=(True, False), micros=True, **extra):
    """A connection record; times in seconds, written as microseconds unless ``micros`` is false."""
    scale = 1_000_000 if micros else 1
    start = time if start is None else start
    end = time if end is None else end
    rec = {
        "Time": time * scale,
        "Conn": {"Proto": proto, "Sip": sip, "Sport": 40000, "Dip": dip, "Dport": dport},
        "ConnSt": {"FlowUp": up, "FlowDown": down},
        "ConnTime": {"Start": start * scale, "End": end * scale},
        "ServSt": {"FlowUp": serv[0], "FlowDown": serv[1], "PktUp": serv[2]},
        "Tcp": {"Handshake12": hs[0], "Handshake23": hs[1]},
    }
    for key, value in extra.items():
        if value is None:
            rec.pop(key, None)
        else:
            rec[key] = value
    return rec


def line(rec) -> str:
    return rec if isinstance(rec, str) else json.dumps(rec)


def messages(spark, values, topic="xdr", partition=0, first_offset=0, arrival=BASE + 60):
    """One message per value (a list of records or raw lines joined with newlines)."""
    rows = []
    for i, value in enumerate(values):
        text = value if isinstance(value, str) else "\n".join(line(r) for r in value)
        when = dt.datetime.fromtimestamp(arrival + i, dt.timezone.utc).replace(tzinfo=None)
        rows.append((topic, partition, first_offset + i, when, None, text))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
