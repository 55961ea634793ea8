"""IPv4 address helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dot-separated groups of one to three digits; each group must also be at most 255.
DOTTED_IPV4 = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$"

# Private IPv4 networks as (network address, prefix length).
PRIVATE_NETWORKS = [("10.0.0.0", 8), ("172.16.0.0", 12), ("192.168.0.0", 16)]


def _octets_to_long(a: int, b: int, c: int, d: int) -> int:
    return (a << 24) | (b << 16) | (c << 8) | d


def ipv4_to_long(ip: Column) -> Column:
    """Dotted IPv4 text to its 32-bit value; NULL for anything else (IPv6, blanks)."""
    parts = F.split(ip, r"\.")
    octets = [F.try_element_at(parts, F.lit(i)).try_cast("bigint") for i in range(1, 5)]
    value = octets[0] * F.lit(1 << 24) + octets[1] * F.lit(1 << 16) + octets[2] * F.lit(1 << 8) + octets[3]
    in_range = octets[0] <= 255
    for octet in octets[1:]:
        in_range = in_range & (octet <= 255)
    return F.when(ip.rlike(DOTTED_IPV4) & in_range, value)


def is_private_ipv4(ip: Column) -> Column:
    """True for dotted IPv4 addresses in 10/8, 172.16/12 or 192.168/16; false otherwise."""
    value = ipv4_to_long(ip)
    tests = []
    for network, prefix in PRIVATE_NETWORKS:
        base = _octets_to_long(*(int(x) for x in network.split(".")))
        tests.append(F.shiftright(value, 32 - prefix) == F.lit(base >> (32 - prefix)))
    test = tests[0]
    for other in tests[1:]:
        test = test | other
    return F.coalesce(test, F.lit(False))
