"""Helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def unpivot_direction(df: DataFrame, keys: Sequence[str], up: str = "up", down: str = "down",
                      extra: Sequence[str] = ()) -> DataFrame:
    """Two rows per input row: ('up', up bytes) and ('down', down bytes); zeros kept."""
    return df.select(
        *keys, *extra,
        F.inline(F.array(
            F.struct(F.lit("up").alias("direction"), F.col(up).alias("bytes")),
            F.struct(F.lit("down").alias("direction"), F.col(down).alias("bytes")),
        )),
    )


def dedup_records(df: DataFrame) -> DataFrame:
    """Collapse copies of a message's records.

    Copies are identical rows, so a projected record is identified by all of
    its columns, the record id among them.  Grouping on every column keeps the
    aggregation a hash aggregate (no per-column ``first``) and lets filters on
    projected fields run before the shuffle.
    """
    return df.distinct()


def first_non_empty(*cols: Column) -> Column:
    """The first argument that is neither NULL nor ''."""
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in cols])
