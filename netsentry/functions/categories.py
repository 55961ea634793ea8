"""Alert classification: label -> counter category."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# IDS threat labels (case-sensitive) and their counters, in counter order;
# anything else is 'other'.
IDS_LABELS = {
    "Privilege-Gain": "privilege_gain",
    "DDos": "ddos",
    "Information-Leak": "information_leak",
    "Web-Attack": "web_attack",
    "Application-Attack": "application_attack",
    "CandC": "candc",
    "Malware": "malware",
    "Misc-Attack": "misc_attack",
}
IDS_CATEGORIES = list(IDS_LABELS.values()) + ["other"]

# VDS virus types, matched on the lower-cased type, in counter order.
VDS_CATEGORIES = [
    "backdoor", "trojan", "risktool", "spyware", "malware", "virus", "worm", "joke",
    "adware", "hacktool", "exploit", "other",
]

# WAF attack labels (case-sensitive) and their counters; anything else is 'other'.
WAF_LABELS = {
    "attack-disclosure": "disclosure",
    "attack-dos": "ddos",
    "attack-reputation-ip": "reputation_ip",
    "attack-lfi": "lfi",
    "attack-sqli": "sqli",
    "attack-xss": "xss",
    "attack-injection-php": "injection_php",
    "attack-generic": "generic",
    "attack-rce": "rce",
    "attack-protocol": "protocol",
    "attack-rfi": "rfi",
    "attack-fixation": "fixation",
    "attack-reputation-scanner": "scaning",
    "attack-reputation-scripting": "scaning",
    "attack-reputation-crawler": "scaning",
}
# WAF counters in counter order.
WAF_COUNTERS = [
    "disclosure", "ddos", "reputation_ip", "lfi", "sqli", "xss", "injection_php", "generic",
    "rce", "protocol", "rfi", "fixation", "scaning", "other",
]
WAF_CATEGORIES = WAF_COUNTERS


def _lookup(mapping: dict[str, str], label: Column) -> Column:
    table = F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair])
    return F.coalesce(F.try_element_at(table, label), F.lit("other"))


def ids_category(label: Column) -> Column:
    """IDS threat label to its counter; exact spelling only."""
    return _lookup(IDS_LABELS, label)


def waf_category(label: Column) -> Column:
    """WAF attack label to its counter; exact spelling only, missing is 'other'."""
    return _lookup(WAF_LABELS, label)


def vds_category(vtype: Column) -> Column:
    """Lower-cased virus type when it names a counter, else 'other'."""
    lowered = F.lower(vtype)
    return F.when(lowered.isin(*VDS_CATEGORIES), lowered).otherwise(F.lit("other"))
