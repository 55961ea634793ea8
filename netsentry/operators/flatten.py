"""Flattening nested records into columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netsentry.functions import epoch_seconds, flag_to_int, join_list, proto_name
from netsentry.schema import DOUBLE, FLAG, LIST, LONG, STRING, XDR_ALIASES, XDR_CATALOGUE, xdr_fields

# Flat columns converted on the way out: epoch times to seconds, the protocol to its name.
_EPOCH_COLUMNS = {"time", "ctime_start", "ctime_end"}
_PROTO_COLUMNS = {"conn_proto"}

# Objects left out of the dormant Section_Field layout: SSL and the geo objects.
_PATH_LAYOUT_SKIPPED = {"Ssl", "SipInfo", "DipInfo", "HostIpInfo", "IpInfo", "RequestLocation",
                        "ResponseLocation", "FileLocation"}


def _field(rec: Column, path: tuple[str, ...], field: str) -> Column:
    node = rec
    for part in path:
        node = node[part]
    value = node[field]
    alias = XDR_ALIASES.get((*path, field))
    if alias is not None:
        value = F.coalesce(value, node[alias])
    return value


def flat_xdr_columns(rec: Column, exclude=(), include=None) -> list[Column]:
    """The 227 flat XDR columns of a parsed record, in catalogue order.

    Empty text is NULL, flags are 0/1, lists are joined with ``__``, epoch
    times are whole seconds and the protocol is 'tcp' or 'udp'.  Columns named
    in ``exclude`` are left out; ``include`` keeps only the columns it names.
    """
    out = []
    for path, field, column, kind in xdr_fields():
        if column in exclude or (include is not None and column not in include):
            continue
        value = _field(rec, path, field)
        if column in _EPOCH_COLUMNS:
            value = epoch_seconds(value)
        elif column in _PROTO_COLUMNS:
            value = proto_name(value)
        elif kind == FLAG:
            value = flag_to_int(value)
        elif kind == LIST:
            value = F.nullif(join_list(value), F.lit(""))
        elif kind == STRING:
            value = F.nullif(value, F.lit(""))
        out.append(value.alias(column))
    return out


def flatten_xdr(records: DataFrame, keep: list[str]) -> DataFrame:
    """Flat XDR rows: the ``keep`` columns plus the 227 catalogue columns of ``rec``."""
    return records.select(*keep, *flat_xdr_columns(F.col("rec")))


def flatten_paths(records: DataFrame, keep: list[str]) -> DataFrame:
    """Dormant layout: columns named ``Section_Field`` (top-level fields keep their name).

    Every value is text and a missing one is ''.  SSL, geo and file-location
    objects are left out, except that ``App_File`` is read from
    ``App.FileLocation.File``.  Epoch times are whole seconds, flags 0/1 and
    the protocol its name.
    """
    rec = F.col("rec")
    cols = []
    for path, fields in XDR_CATALOGUE:
        if any(part in _PATH_LAYOUT_SKIPPED for part in path):
            continue
        for field, column, kind in fields:
            name = field if not path else f"{path[0]}_{field}"
            if name == "App_File":
                value = rec["App"]["FileLocation"]["File"]
            else:
                value = _field(rec, path, field)
            if column in _EPOCH_COLUMNS:
                value = epoch_seconds(value)
            elif column in _PROTO_COLUMNS:
                value = proto_name(value)
            elif kind == FLAG:
                value = flag_to_int(value)
            elif kind == LIST:
                value = join_list(value)
            cols.append(F.coalesce(value.cast("string"), F.lit("")).alias(name))
    return records.select(*keep, *cols)


def _leaves(dtype: T.DataType, prefix: list[str]) -> list[list[str]]:
    if isinstance(dtype, T.StructType):
        paths = []
        for f in dtype.fields:
            paths += _leaves(f.dataType, prefix + [f.name])
        return paths
    return [prefix]


def flatten_any(df: DataFrame, column: str, sep: str = "___", keep: list[str] | None = None) -> DataFrame:
    """Flatten every leaf of a struct column into its own column.

    The column name is the leaf's path below ``column`` joined with ``sep``;
    arrays and maps are leaves.  Works for any schema: the select is generated
    from ``df.schema``.
    """
    keep = keep or []
    dtype = df.schema[column].dataType
    cols = []
    for path in _leaves(dtype, []):
        value = F.col(column)
        for part in path:
            value = value[part]
        cols.append(value.alias(sep.join(path)))
    return df.select(*keep, *cols)


__all__ = ["flat_xdr_columns", "flatten_xdr", "flatten_paths", "flatten_any", "LONG", "DOUBLE"]
