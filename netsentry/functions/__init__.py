"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they stay inside whole-stage code generation; none needs a Python UDF."""

from netsentry.functions.categories import (
    IDS_CATEGORIES, VDS_CATEGORIES, WAF_CATEGORIES, WAF_COUNTERS,
    ids_category, vds_category, waf_category,
)
from netsentry.functions.net import ipv4_to_long, is_private_ipv4
from netsentry.functions.text import empty_to_null, flag_to_int, join_list, join_tags, proto_name
from netsentry.functions.time import (
    day_start, duration, epoch_seconds, floor_to, hour_label, minute_label, minute_start, scan_bucket,
)

__all__ = [
    "IDS_CATEGORIES", "VDS_CATEGORIES", "WAF_CATEGORIES", "WAF_COUNTERS",
    "ids_category", "vds_category", "waf_category", "ipv4_to_long", "is_private_ipv4",
    "empty_to_null", "flag_to_int", "join_list", "join_tags", "proto_name",
    "day_start", "duration", "epoch_seconds", "floor_to", "hour_label", "minute_label",
    "minute_start", "scan_bucket",
]
