"""Finds credentials in texts and confirms encoded ones by their structure.

Patterns find assignments, access keys and hex runs.  Base64 and hex candidates
are also decoded: a span is added only if the bytes parse as a DER key with
consistent nested lengths, an OpenSSH key, or the header of a signed token.
Each row is scanned on its own, so the job needs no shuffle.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

KINDS = ("assign", "access", "hex", "der_key", "ssh_key", "signed_token")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
# Tried once for each run of token characters, at its first "eyJ", so that long runs take no longer than short ones.
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(?>[A-Za-z0-9_-]*?(?=eyJ))(eyJ[A-Za-z0-9_-]++)\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++")
ANY_HEX = re.compile(r"[0-9A-Fa-f]{16,}")
# Base64 lines may be indented, and their ends written as escapes, as in YAML and JSON files.
LINE_END = r"(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*"
KEY_START = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))(?=M[A-P]|b3Blbn)[A-Za-z0-9+/]{40}")
ENCODED = re.compile(rf"[A-Za-z0-9+/]+(?:{LINE_END}[A-Za-z0-9+/]+)*")
ENCODED_PART = re.compile(rf"{LINE_END}|([A-Za-z0-9+/]+)")
DER_START = re.compile(rb"\x30(?:[\x00-\x7f]|\x81.|\x82..|\x83...|\x84....)\x02\x01[\x00\x01]", re.S)
MARKER = "[secret]"
SSH_MAGIC = b"openssh-key-v1\0"
SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents that fill ``data`` exactly, or None if a length is inconsistent."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size = int.from_bytes(data[at:at + width], "big")
            at += width
        if at + size > len(data):
            return None
        items.append((tag, data[at:at + size]))
        at += size
    return items


def key_kind(data: bytes) -> str | None:
    """The kind of private key that ``data`` encodes, if any."""
    if data.startswith(SSH_MAGIC):
        at = len(SSH_MAGIC)
        for _ in range(3):  # cipher, key derivation and its options, each behind its length
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return "ssh_key" if at + 4 <= len(data) else None
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return None
    inner = der_items(outer[0][1])
    if inner and len(inner) >= 3 and inner[0][0] == 0x02 and inner[0][1] in (b"\0", b"\1"):
        return "der_key"
    return None


class EncodedLines:
    """Base64 digits that may go on over line ends, and where in the text each of them stands."""

    def __init__(self, text: str, start: int, end: int):
        parts = [part for part in ENCODED_PART.finditer(text, start, end) if part[1]]
        self.starts = [part.start() for part in parts]
        self.counts = [0, *accumulate(len(part[1]) for part in parts)]
        self.digits = "".join(part[1] for part in parts)

    def digit_at(self, place: int) -> int:
        """The number of the digit that stands at ``place`` in the text."""
        part = bisect_right(self.starts, place) - 1
        return self.counts[part] + place - self.starts[part]

    def place_after(self, digit: int) -> int:
        """The place in the text behind the first ``digit`` digits."""
        part = bisect_left(self.counts, digit) - 1
        return self.starts[part] + digit - self.counts[part]

    def size_from(self, digit: int) -> int:
        """How many whole bytes the digits from ``digit`` on encode."""
        return (len(self.digits) - digit) * 3 // 4

    def decoded(self, digit: int, start: int, end: int) -> bytes:
        """Bytes ``start`` to ``end`` of what the digits from ``digit`` on encode; only these are decoded."""
        part = self.digits[digit + start // 3 * 4:digit + -(-end // 3) * 4]
        part = part[:len(part) - (len(part) % 4 == 1)]
        return base64.b64decode(part + "=" * (-len(part) % 4))[start % 3:start % 3 + end - start]


def key_size(lines: EncodedLines, digit: int) -> int:
    """The length that the key at ``digit`` states for itself."""
    def number(at: int) -> int:
        return int.from_bytes(lines.decoded(digit, at, at + 4), "big")

    head = lines.decoded(digit, 0, len(SSH_MAGIC))
    if head != SSH_MAGIC:
        width = head[1] & 0x7F if head[1] & 0x80 else 0
        return 2 + width + (int.from_bytes(head[2:2 + width], "big") if width else head[1])
    at, whole = len(SSH_MAGIC), lines.size_from(digit)
    for _ in range(3):
        at += 4 + number(at)
    public = number(at)
    at += 4
    while public >= 0 and at < whole:  # the public keys and then the private part
        at += 4 + number(at)
        public -= 1
    return min(at, whole)


def encoded_keys(text: str) -> Iterator[tuple[str, int, int]]:
    """Private keys in base64 lines; text after a key's stated length is not part of it."""
    runs, run, lines = ENCODED.finditer(text), None, None
    for start in (m.start() for m in KEY_START.finditer(text)):
        head = base64.b64decode(text[start:start + 40])
        if not head.startswith(SSH_MAGIC) and not DER_START.match(head):
            continue
        while run is None or run.end() <= start:
            run, lines = next(runs), None
        lines = lines or EncodedLines(text, *run.span())
        digit = lines.digit_at(start)
        size = key_size(lines, digit)
        if size <= lines.size_from(digit) and (kind := key_kind(lines.decoded(digit, 0, size))):
            end = lines.place_after(min(digit + -(-size * 4 // 3), len(lines.digits)))
            yield kind, start, end + len(re.match("={0,2}", text[end:end + 2])[0])


def signed_header(part: str) -> bool:
    """Whether ``part`` is a base64url JSON object that names its algorithm."""
    try:
        header = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then kind; a null text has none."""
    text = text or ""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    hex_runs = {m.span() for m in HEX.finditer(text) if len(m[0]) >= 16}
    found += [("hex", *run) for run in hex_runs]
    for a, b in hex_runs | {m.span() for m in ANY_HEX.finditer(text)}:
        if (b - a) % 2 == 0 and (kind := key_kind(bytes.fromhex(text[a:b]))):
            found.append((kind, a, b))
    found += [("signed_token", m.start(1), m.end()) for m in TOKEN.finditer(text) if signed_header(m[1])]
    found += encoded_keys(text)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: counts, digest of the pattern spans, and all spans.

    Null and empty texts give zero counts and an empty span list; repeated rows
    stay repeated; columns other than ``doc_id`` and ``text`` are ignored.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                spans = find_secrets(text if isinstance(text, str) else None)
                joined = [f"{k}:{a}:{b}" for k, a, b in spans]
                base = ",".join(s for s, x in zip(joined, spans) if x[0] in KINDS[:3])
                counts = [sum(x[0] == k for x in spans) for k in KINDS[:3]]
                rows.append((doc_id, *counts, hashlib.sha256(base.encode()).hexdigest(), ",".join(joined)))
            out = pd.DataFrame(rows, columns=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(scan, SCHEMA)


def mask(text: str | None) -> str | None:
    """``text`` with every run of overlapping secrets replaced by a marker."""
    if not isinstance(text, str):
        return None
    parts, at, hidden = [], 0, 0
    for _, start, end in find_secrets(text):
        if start >= hidden:
            parts += [text[at:start], MARKER]
        at = hidden = max(hidden, end)
    return "".join(parts) + text[at:]


@F.pandas_udf(StringType())
def masked(texts: pd.Series) -> pd.Series:
    """Texts with their secrets masked; a null text stays null."""
    return texts.map(mask).astype(object)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every whole text of the ``documents`` table."""
    return scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
