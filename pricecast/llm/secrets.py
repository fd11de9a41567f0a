"""Secrets in texts: known forms, and encoded keys confirmed by their structure.

Three plain forms are reported as they stand: values assigned to names such as
``password`` (``assign``), cloud access ids (``access``) and long runs of
hexadecimal digits (``hex``). Longer base64 and hexadecimal runs are candidates
for encoded credentials. They are reported only if they decode to one:

* ``der_key``: nested length-prefixed fields that form a private key, in which
  every length fits its surroundings exactly;
* ``ssh_key``: a private key container with its marker and its field lengths;
* ``signed_token``: three dotted parts whose first two decode to JSON objects,
  the first naming a signature algorithm.

Base64 may be wrapped into lines, which may be indented (as in YAML) or broken by
an escaped ``\\n`` (as in JSON and source code).

Offsets count characters (code points); ends are exclusive. Null is empty. Texts of
any length are scanned whole, and each block of encoded lines is read once.
"""

from __future__ import annotations

import base64
import binascii
import itertools
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAIN = ("assign", "access", "hex")
KINDS = (*PLAIN, "der_key", "ssh_key", "signed_token")

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: The end of a line, as it is or escaped, and the next line's indentation.
_BREAK = re.compile(r"(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*")
#: Base64 of at least 40 digits, which may be wrapped into lines.
_BASE64 = re.compile(rf"(?:[A-Za-z0-9+/]{{16,}}{_BREAK.pattern})*[A-Za-z0-9+/]+={{0,2}}")
#: What may stand before base64: no digit of the same run, but the letter of an escaped white space.
_BEFORE = re.compile(r"(?<![A-Za-z0-9+/])|(?<=\\[nrt])")
_HEX_KEY = re.compile(r"30[0-9A-Fa-f]{78,}")
#: A run that starts like a token matches as a whole, so that it is read once; only a token has the group.
_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]++(\.eyJ[A-Za-z0-9_-]*+\.[A-Za-z0-9_-]*+)?")
_SSH_MAGIC = b"openssh-key-v1\0"
_SSH_START = "b3BlbnNzaC1rZXktdjEA"
#: How base64 of a private key starts.
_KEY_START = re.compile(rf"M|{_SSH_START}")


def _decode(digits: str) -> bytes | None:
    digits = _BREAK.sub("", digits).replace("=", "").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(digits + "=" * (-len(digits) % 4), validate=True)
    except binascii.Error:
        return None


def _fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tagged fields that fill ``data`` exactly, or None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            wide = size & 0x7F
            if not 1 <= wide <= 4 or at + wide > len(data):
                return None
            size, at = int.from_bytes(data[at:at + wide], "big"), at + wide
        if at + size > len(data):
            return None
        found.append((tag, data[at:at + size]))
        at += size
    return found


def is_der_key(data: bytes) -> bool:
    """Whether the bytes are one private key: a version, then key numbers, a key string, or an algorithm and a key."""
    outer = _fields(data) if data[:1] == b"\x30" else None
    inner = _fields(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner or len(inner) < 3 or inner[0][0] != 0x02 or len(inner[0][1]) != 1:
        return False
    tags = [tag for tag, _ in inner]
    if tags[1] == 0x30 and tags[2] == 0x04:
        algorithm = _fields(inner[1][1])
        return bool(algorithm) and algorithm[0][0] == 0x06
    return len(tags) >= 6 and set(tags) == {0x02} or tags[1] == 0x04 and tags[2] in (0xA0, 0xA1)


def is_ssh_key(data: bytes) -> bool:
    """Whether the bytes are a key container whose length-prefixed fields all fit."""
    if not data.startswith(_SSH_MAGIC):
        return False
    at = len(_SSH_MAGIC)
    for field in range(6):  # cipher, derivation, its options, the number of keys, the public and the private part
        if at + 4 > len(data):
            return False
        size = int.from_bytes(data[at:at + 4], "big")
        at += 4 + (0 if field == 3 else size)
    return at == len(data)


def is_signed_token(text: str) -> bool:
    try:
        header, claims = (json.loads(_decode(part) or b"") for part in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def _key_kind(digits: str, low: int, high: int) -> str | None:
    """The kind of private key that these base64 digits decode to; most places are ruled out by their first bytes."""
    size, head = (high - low) * 3 // 4, _decode(digits[low:min(low + 28, high)]) or b""
    if head.startswith(_SSH_MAGIC):
        return "ssh_key" if int.from_bytes(head[15:19], "big") < size and is_ssh_key(_decode(digits[low:high]) or b"") else None
    if len(head) < 6 or head[0] != 0x30:
        return None
    wide = head[1] & 0x7F if head[1] >= 0x80 else 0
    stated = 2 + wide + int.from_bytes(head[2:2 + wide], "big") if wide else 2 + head[1]
    return "der_key" if wide <= 4 and stated == size and is_der_key(_decode(digits[low:high]) or b"") else None


def _keys_in_block(block: str) -> list[tuple[str, int, int]]:
    """Keys that start at a line of a base64 block and reach to its end.

    The line after an unpadded key may look like more of it, so a key may also end one line earlier.
    """
    breaks = [m.span() for m in _BREAK.finditer(block)]
    starts, ends = [0, *(b for _, b in breaks)], [*(a for a, _ in breaks), len(block)]
    digits = "".join(block[a:b] for a, b in zip(starts, ends)).rstrip("=")
    places = list(itertools.accumulate((b - a for a, b in zip(starts, ends)), initial=0))
    stops = [(ends[-1], len(digits)), *([(ends[-2], places[-2])] if breaks else [])]
    found, done = [], 0
    for start, place in zip(starts, places):
        if start < done or not _KEY_START.match(block, start):
            continue
        for stop, last in stops:
            kind = _key_kind(digits, place, last) if stop - start >= 40 else None
            if kind:
                found.append((kind, start, stop))
                done = stop
                break
    return found


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All ``(kind, start, end)`` of a text, by start and then by kind."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    at = 0
    while start := _KEY_START.search(text, at):
        at = start.start()
        block = _BASE64.match(text, at) if _BEFORE.match(text, at) else None
        if block and len(block[0]) >= 40:
            found += [(kind, at + a, at + b) for kind, a, b in _keys_in_block(block[0])]
        at = block.end() if block else at + 1
    for match in _HEX_KEY.finditer(text):
        if len(match[0]) % 2 == 0 and is_der_key(bytes.fromhex(match[0])):
            found.append(("der_key", *match.span()))
    found += [("signed_token", *m.span()) for m in _TOKEN.finditer(text) if m[1] and is_signed_token(m[0])]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def masked(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    """The text with every run of overlapping spans replaced by the mask."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def scan_secrets(documents: DataFrame, doc_id="doc_id", text="text") -> DataFrame:
    """One row per text: ``doc_id, secrets`` with an array of ``(kind, start, end)``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py() or "")] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _SPANS)], ["doc_id", "secrets"])

    kind = documents.schema[doc_id].dataType.simpleString()
    return documents.select(doc_id, F.col(text).cast("string")).mapInArrow(
        scan, f"doc_id {kind}, secrets array<struct<kind: string, start: bigint, end: bigint>>")


def mask_secrets(documents: DataFrame, text="text", mask="[secret]") -> DataFrame:
    """The documents with all secrets in their texts replaced; every row and column stays."""
    at = documents.columns.index(text)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t if t is None else masked(t, find_secrets(t), mask) for t in (x.as_py() for x in batch.column(at))]
            yield batch.set_column(at, text, pa.array(texts, batch.schema.field(at).type))

    return documents.mapInArrow(scan, documents.schema)
