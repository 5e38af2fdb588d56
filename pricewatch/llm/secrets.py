"""Secrets in texts: credentials found by pattern and confirmed by structure.

Simple patterns find assignments of passwords and tokens, access key ids and
long hexadecimal runs. Further candidates are long base64 and hexadecimal
runs, which mean little by their looks alone. Those are decoded, and reported
only if the bytes parse as what a secret looks like inside:

* ``jwt``: a signed token, whose header is a JSON object that names an algorithm;
* ``der``: a key in ASN.1, whose nested lengths fill each other exactly;
* ``ssh``: a private key in the OpenSSH container format.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from pricewatch.llm.tables import text_and_rest
from pricewatch.session import ship_code

# Letters of the key word match in either case, ASCII only.
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
# header.payload.signature; a JSON object in base64 begins with "ey".
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])ey[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]*")
# Base64 of an ASN.1 sequence begins with "M"; the lines of a key may be wrapped. They may also be
# indented, as in YAML, or joined by a written "\n", as in JSON.
KEY_LINE = re.compile(r"(?:M|b3BlbnNzaC1rZXktdjE)[A-Za-z0-9+/]{30,}")
LINE_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*"
BASE64_LINES = re.compile(
    rf"(?:(?<![A-Za-z0-9+/])|(?<=\\n)){KEY_LINE.pattern}(?:{LINE_BREAK}[A-Za-z0-9+/]+)*={{0,2}}"
)
BASE64_LINE = re.compile(r"(?<!\\)[A-Za-z0-9+/]+")  # not the letter of a written line break
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{62,}")
OPENSSH_MAGIC = b"openssh-key-v1\x00"

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "jwt", "der", "ssh")


def is_signed_token(candidate: str) -> bool:
    """Whether the first part decodes to a JSON header with a signing algorithm."""
    header = candidate.split(".", 1)[0]
    try:
        fields = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str)


def _element(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, first content byte and end of the ASN.1 element at ``at``, if it fits before ``end``."""
    if at + 2 > end:
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size & 0x80:
        count = size & 0x7F
        if not 1 <= count <= 4 or at + count > end:
            return None
        size, at = int.from_bytes(data[at : at + count]), at + count
    return (tag, at, at + size) if at + size <= end else None


def is_key_encoding(data: bytes) -> bool:
    """Whether bytes are one ASN.1 sequence, exactly filled, that is built like a private key.

    Such keys open with a small version number, encrypted ones with the
    sequence that names their algorithm; a key follows in at least one more
    element. Public keys name an algorithm too, but hold a bit string where
    encrypted ones hold an octet string; they are no secrets.
    """
    outer = _element(data, 0, len(data))
    if not outer or outer[0] != 0x30 or outer[2] != len(data):
        return False
    at, end = outer[1:]
    first = _element(data, at, end)
    if not first:
        return False
    version = first[0] == 0x02 and first[2] - first[1] == 1 and data[first[1]] <= 3
    named = _element(data, first[1], first[2]) if first[0] == 0x30 else None
    second = _element(data, first[2], end)
    encrypted = named and named[0] == 0x06 and second and second[0] == 0x04
    if not version and not encrypted:
        return False
    elements = 0
    while at < end:
        inner = _element(data, at, end)
        if not inner:
            return False
        at, elements = inner[2], elements + 1
    return elements >= 2


def _decoded(symbols: str) -> bytes:
    """Bytes of base64 without padding; a last symbol that fills no byte is left out."""
    symbols = symbols[: len(symbols) - (len(symbols) % 4 == 1)]
    return base64.b64decode(symbols + "=" * (-len(symbols) % 4))


def _container_size(data: bytes) -> int | None:
    """Bytes of the OpenSSH container that ``data`` begins with; null if it is cut off."""

    def number(at: int) -> int:
        return int.from_bytes(data[at : at + 4])

    at = len(OPENSSH_MAGIC)
    cipher = data[at + 4 : at + 4 + number(at)]
    for _ in range(3):  # cipher, key derivation and its options
        at += 4 + number(at)
    left, at = number(at) + 1, at + 4  # public keys, then the private ones together
    while left and at + 4 <= len(data):
        left, at = left - 1, at + 4 + number(at)
    at += 16 * (b"gcm" in cipher or b"poly1305" in cipher)  # these ciphers add a tag that no length counts
    return at if not left and at <= len(data) else None


def _base64_keys(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and kind of every key in base64.

    Further keys or ordinary words may stand on the lines behind a key. Each
    key states its own length, which has to end where a line ends.
    """
    for block in BASE64_LINES.finditer(text):
        lines = list(BASE64_LINE.finditer(text, *block.span()))
        symbols = "".join(line[0] for line in lines)
        ends = list(accumulate(len(line[0]) for line in lines))
        line_at = {end: k for k, end in enumerate(ends)}
        # The first word of a line of prose may end the block.
        prose = len(lines) > 1 and text[lines[-1].end() : lines[-1].end() + 1] not in ("", "=", "\r", "\n", "\\")
        k = 0
        while k < len(lines):
            first, last, kind = ends[k] - len(lines[k][0]), None, "der"
            if KEY_LINE.match(lines[k][0]):
                head = _decoded(symbols[first : first + 24])
                if head.startswith(OPENSSH_MAGIC):
                    kind, size = "ssh", _container_size(_decoded(symbols[first:]))
                    # A damaged container does not tell its end and takes all whole lines.
                    last = line_at.get(first + (4 * (size or 0) + 2) // 3, max(k, len(lines) - 1 - prose))
                elif outer := _element(head, 0, (len(symbols) - first) * 3 // 4):
                    last = line_at.get(first + (4 * outer[2] + 2) // 3)
                    if last is not None and not is_key_encoding(_decoded(symbols[first : ends[last]])):
                        last = None
            if last is not None:
                yield lines[k].start(), block.end() if last == len(lines) - 1 else lines[last].end(), kind
            k = k + 1 if last is None else last + 1


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret, ordered by start, then kind; code points, end exclusive."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGNMENT.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), m.end(), "hex") for m in HEX_RUN.finditer(text)]
    found += [(m.start(), m.end(), "jwt") for m in SIGNED_TOKEN.finditer(text) if is_signed_token(m[0])]
    found += _base64_keys(text)
    for m in HEX_KEY.finditer(text):
        if is_key_encoding(bytes.fromhex(m[0][: len(m[0]) // 2 * 2])):
            found.append((m.start(), m.end(), "der"))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def redact(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with every secret replaced by ``[kind]``; overlapping secrets become one."""
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, clean = [], []
        for value in batch.column(0):
            text = value.as_py()
            spans = find_secrets(text or "")
            found.append([{"kind": kind, "start": start, "end": end} for start, end, kind in spans])
            clean.append(redact(text, spans) if spans else text)
        rest = {name: batch.column(name) for name in batch.schema.names[1:]}
        yield pa.RecordBatch.from_pydict(
            rest | {"secrets": pa.array(found, SPANS), "clean_text": pa.array(clean, pa.string())}
        )


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def scan_secrets(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (default all but the text) with ``secrets`` and ``clean_text``.

    ``secrets`` lists the kind, start and end of every secret, in code points
    with the end exclusive; ``clean_text`` has each replaced by its kind in
    brackets. A null text has no secrets and stays null. Every row is judged
    on its own, so repeated rows repeat. A kept column named ``secrets`` or
    ``clean_text`` is replaced by the result. An empty table gives no rows.
    """
    ship_code(docs.sparkSession)
    inner, names = text_and_rest(docs, text_col, ["secrets", "clean_text"], keep)
    schema = StructType(inner.schema.fields[1:]).add("secrets", from_arrow_type(SPANS)).add("clean_text", "string")
    return inner.mapInArrow(_scan, schema).toDF(*names, "secrets", "clean_text")


def span_text(spans):
    """Column: ``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every row of the ``documents`` table: counts and positions."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = scan_secrets(docs, keep=["doc_id"])
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(span_text(base), 256).alias("base_sha256"),
        span_text(F.col("secrets")).alias("spans"),
    )

