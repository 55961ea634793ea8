"""From messages to records.

A message value holds JSON records separated by ``\\n``.  Each line is
numbered from 1.  A line is a record when, trimmed of white space, it is one
whole JSON object with at least one key and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITE_SPACE = " \t\n\x0b\f\r"
# Closes the list a line is checked in; a line cannot hold it by chance.
_MARK = 7046029254386353131


def split_lines(msgs: DataFrame) -> DataFrame:
    """One row per line of each message: ``k`` newlines give ``k + 1`` lines.

    Lines keep their exact text (a ``\\r`` before the newline stays).
    """
    keep = [c for c in msgs.columns if c != "value"]
    return msgs.select(
        *keep,
        F.posexplode(F.split(F.col("value"), "\n", -1)).alias("pos", "line"),
    ).select(*keep, (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def record_text(line: Column) -> Column:
    """The line trimmed of surrounding white space."""
    return F.btrim(line, F.lit(WHITE_SPACE))


def is_blank(line: Column) -> Column:
    """True when the line holds only white space."""
    return record_text(line) == F.lit("")


def is_record(line: Column) -> Column:
    """True when the trimmed line is exactly one JSON object with at least one key.

    Nearly every line is a record, and JSON itself allows the usual white space
    around one, so a line is trimmed, which costs more than the check, only if
    it fails untrimmed.
    """
    return F.coalesce(_is_whole_object(line) | _is_whole_object(record_text(line)), F.lit(False))


def _is_whole_object(text: Column) -> Column:
    """True when ``text`` is one JSON object with a key, and nothing follows it.

    Both tests skip over the values without keeping them.  In a list that a
    mark closes, the mark comes second only if the text is one whole value;
    that parser allows single quotes and bare control characters, so a strict
    one, which stops at the end of the first value, reads the text as well.
    """
    second = F.get_json_object(F.concat(F.lit("["), text, F.lit(f",{_MARK}]")), "$[1]")
    strict = F.from_json(text, "damage string", {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "damage"})
    return text.rlike(r"^\s*\{\s*[^\s}]") & (second == str(_MARK)) & strict["damage"].isNull()


def decode_json(lines: DataFrame) -> DataFrame:
    """Keep record lines; ``record`` is the trimmed text."""
    return lines.filter(is_record(F.col("line"))).withColumn("record", record_text(F.col("line")))


def parse_records(msgs: DataFrame, schema: T.StructType) -> DataFrame:
    """Split messages into numbered lines and parse each with ``schema`` into ``rec``.

    Parsing happens inside the line generator, so each line is parsed exactly
    once: filters on ``rec`` fields cannot be pushed below the generator and
    re-evaluate the parser.  Pass a narrow schema holding only the fields a job
    reads; the parser then skips everything else.

    A line that is not a record (truncated, ``{bad``, an array) gives a NULL
    ``rec``; :func:`is_record` decides, here as in the quarantine, because the
    parser would keep what it read before an error.  A field that is missing or
    of another type than the schema's is NULL and the rest of the record stays,
    so only jobs that require the field reject the record.

    Copies of a message are not removed here: pipelines project the few fields
    they need and then drop duplicates, which shuffles narrow rows instead of
    whole message values.
    """
    keep = [c for c in msgs.columns if c != "value"]
    items = F.transform(
        F.split(F.col("value"), "\n", -1),
        lambda line, i: F.struct(
            (i + 1).cast("int").alias("line_no"),
            line.alias("line"),
            F.when(is_record(line), F.from_json(line, schema)).alias("rec"),
        ),
    )
    return msgs.select(*keep, F.inline(items))


def infer_record_schema(records: DataFrame, folder: str) -> T.StructType:
    """The merged schema of every record, inferred by Spark's JSON reader.

    The record texts are written once to ``folder`` (a new path in a shared
    location) and read back with schema inference, which runs distributed:
    each task infers the schema of its records and the partial schemas are
    merged.  Fields whose type differs between records become strings.
    """
    records.select("record").write.text(folder)
    return records.sparkSession.read.json(folder).schema
