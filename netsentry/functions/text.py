"""Text and flag helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Protocol number of TCP; every other value (and a missing one) is reported as UDP.
TCP_PROTO = 6


def proto_name(proto: Column) -> Column:
    """'tcp' for protocol 6, else 'udp' (missing included)."""
    return F.when(proto == F.lit(TCP_PROTO), F.lit("tcp")).otherwise(F.lit("udp"))


def empty_to_null(s: Column) -> Column:
    """Empty text means absent."""
    return F.nullif(s, F.lit(""))


def flag_to_int(flag: Column) -> Column:
    """A flag read as text (``true``/``false`` or ``1``/``0``) to 1/0; NULL when missing."""
    text = F.lower(F.trim(flag))
    return (F.when(text.isin("true", "1"), F.lit(1))
            .when(text.isin("false", "0"), F.lit(0)))


def join_list(items: Column) -> Column:
    """Join a list with ``__`` between every pair of elements."""
    return F.array_join(items, "__")


def join_tags(items: Column) -> Column:
    """Join tags with ``_`` in order; null or empty gives ''."""
    return F.coalesce(F.array_join(items, "_"), F.lit(""))
