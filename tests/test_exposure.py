import random

import pytest

from netsentry.operators.exposure import exposure_spread, first_alerts, internal_contacts
from netsentry.schema import VDS_TOPIC, xdr_schema
from netsentry.sources import parse_records
from tests.build import BASE, messages, xdr


def brute_force(contacts, seeds):
    """Relaxes every contact, both ways, until nothing improves."""
    at, moved = dict(seeds), True
    while moved:
        moved = False
        for a, b, start in contacts:
            for x, y in ((a, b), (b, a)):
                if x in at and at[x] <= start < at.get(y, start + 1):
                    at[y], moved = start, True
    return sorted((host, when, dict(seeds).get(host)) for host, when in at.items())


@pytest.mark.parametrize("slice_contacts", [25, 1_000_000])
def test_equals_brute_force(spark, slice_contacts):
    # Made-up contacts: random ones with many equal times, a chain over all slices, and one within a second.
    rng = random.Random(2)
    contacts = {(*sorted(rng.sample([f"h{i:02}" for i in range(40)], 2)), rng.randrange(50)) for _ in range(60)}
    contacts |= {(f"c{i:02}", f"c{i + 1:02}", i * 4) for i in range(12)} | {(f"s{i}", f"s{i + 1}", 20) for i in range(9)}
    seeds = [("h01", 10), ("h02", 30), ("c00", 0), ("s9", 20), ("alone", 5), ("h03", 99)]
    frame = spark.createDataFrame(sorted(contacts), "a string, b string, start bigint")
    got = exposure_spread(frame, spark.createDataFrame(seeds, "host string, first_alert bigint"), slice_contacts)
    assert sorted(map(tuple, got.collect())) == brute_force(contacts, seeds)


def test_contacts_and_first_alerts_from_records(spark):
    inner = [xdr(sip="10.0.0.9", dip="10.0.0.5", start=BASE), xdr(sip="10.0.0.5", dip="10.0.0.9", start=BASE),
             xdr(), xdr(sip="10.0.0.5"), xdr(sip="10.0.0.9", ConnTime={"End": 5}), xdr(sip="10.0.0.9", start=0)]
    contacts = internal_contacts(parse_records(messages(spark, [inner]), xdr_schema()))
    assert [tuple(r) for r in contacts.collect()] == [("10.0.0.5", "10.0.0.9", BASE)]
    alerts = [xdr(time=BASE + 9, Alert={"Local_vtype": "worm"}), xdr(time=BASE + 3, Alert={"Local_vtype": "worm"}),
              xdr(time=BASE), xdr(dip="8.8.8.8", Alert={"Local_vtype": "worm"})]
    seeds = first_alerts(parse_records(messages(spark, [alerts], topic=VDS_TOPIC), xdr_schema(with_alert=True)))
    assert [tuple(r) for r in seeds.collect()] == [("10.0.0.5", BASE + 3)]
    assert exposure_spread(contacts.limit(0), seeds).count() == 1
