import random

import pytest
from netsentry.plans import jobs
from netsentry.schema import IDS_TOPIC, VDS_TOPIC, WAF_TOPIC
from netsentry.session import scratch_path
from netsentry.sinks.store import BatchStore
from tests.build import BASE, messages, xdr


def runs(alerts, gap):
    """Each host's alerts, cut where the pause is longer than the gap."""
    out = []
    for host in sorted({a[1] for a in alerts}):
        mine = sorted((t, s) for _, h, t, s in alerts if h == host)
        cut = [i for i in range(1, len(mine)) if mine[i][0] - mine[i - 1][0] > gap]
        for a, b in zip([0, *cut], [*cut, len(mine)]):
            out.append((host, mine[a][0], mine[b - 1][0], len({s for _, s in mine[a:b]}), b - a))
    return out


def test_store_agrees_after_an_interrupted_write(spark, monkeypatch):
    # Made-up alerts; the second job breaks off between its alert and its count table.
    ids = messages(spark, [[{"Time": BASE * 1_000_000, "Proto": 6, "Threat_class": "DDos"}]], topic=IDS_TOPIC)
    vds = messages(spark, [[xdr(Alert={"Local_vtype": "worm"}, Offline_Tag=t) for t in ("online", "offline")]], topic=VDS_TOPIC)
    waf = messages(spark, [[xdr(Alert={"Attack": "attack-rce"}), xdr(Alert={}, Time=None)]], topic=WAF_TOPIC)
    root = scratch_path(spark, "audit-test")
    jobs.run_alert_job(spark, ids, root, IDS_TOPIC)
    write = BatchStore.write_table

    def stop(self, name, *args):
        if name == "count_deltas":
            raise OSError("stopped")
        write(self, name, *args)

    with monkeypatch.context() as broken:
        broken.setattr(BatchStore, "write_table", stop)
        with pytest.raises(OSError):
            jobs.run_alert_job(spark, vds, root, VDS_TOPIC)
    for _ in range(2):
        jobs.run_alert_job(spark, vds, root, VDS_TOPIC)
    store = jobs.run_alert_job(spark, waf, root, WAF_TOPIC)
    got = {tuple(r) for r in jobs.audit_alerts(store).collect()}
    assert got == {("ids", BASE, 1, 0, 1, 1, True), ("vds", BASE, 2, 2, 1, 1, True),
                   ("waf", BASE, 1, 1, 1, 1, True), ("waf", None, 1, 1, 0, 0, True)}
