r"""Conversations as training texts, assembled in one byte buffer per batch.

A turn is written as ``<turn ROLE``, a line break, its text, ``</turn>`` and a
line break. In a text, a backslash goes before every backslash and before every
``<turn`` and ``</turn``; in a role, before every backslash and line break. So a
text can say anything and is read back unchanged.

For a batch of turns, numpy computes the length of every segment, their
cumulative offsets and the place of each byte, and copies headers and contents
into one preallocated buffer, which becomes the Arrow column.

The loss mask lists the byte ranges of the texts that the model learns to write.

Defined results: turns are ordered by turn, then role, then text, nulls first. A
null role or text is empty. Turns without an id form one conversation, whose id is
null. A conversation is one value, so its turns come together in one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm import chunks
from pricecast.llm import words as w

OPEN, AFTER_ROLE, CLOSE = b"<turn ", b"\n", b"</turn>\n"
_TURN = re.compile(rb"<turn ((?:[^\\\n]|\\.)*+)\n((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)
_ESCAPE = re.compile(rb"\\(.)", re.DOTALL)
_BACKSLASH = ord("\\")


def _starts_with(data: np.ndarray, word: bytes) -> np.ndarray:
    """Where the buffer reads ``word``."""
    found = np.zeros(len(data), bool)
    n = len(data) - len(word) + 1
    if n > 0:
        found[:n] = data[:n] == word[0]
        at = np.flatnonzero(found)
        for k, byte in enumerate(word[1:], 1):
            found[at] &= data[at + k] == byte
    return found


def _escaped_lengths(offsets: np.ndarray, escaped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many escapes stand before each byte's place, its own included, and each value's length with escapes."""
    before = np.concatenate([[0], np.cumsum(escaped)])
    return before, np.diff(offsets) + before[offsets[1:]] - before[offsets[:-1]]


def _copy(out: np.ndarray, places: np.ndarray, data: np.ndarray, offsets: np.ndarray, escaped: np.ndarray, before: np.ndarray) -> None:
    shift = np.repeat(places - offsets[:-1] - before[offsets[:-1]], np.diff(offsets))
    to = np.arange(len(data)) + shift + before[1:]
    out[to] = data
    out[to[escaped] - 1] = _BACKSLASH


def format_turns(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The turns' bytes in one buffer, where each turn starts in it, and where its text starts and ends."""
    role, role_at = w.utf8(roles)
    text, text_at = w.utf8(texts)
    role_escaped = (role == _BACKSLASH) | (role == 10)
    text_escaped = (text == _BACKSLASH) | _starts_with(text, b"<turn") | _starts_with(text, b"</turn")
    role_before, role_sizes = _escaped_lengths(role_at, role_escaped)
    text_before, text_sizes = _escaped_lengths(text_at, text_escaped)

    starts = np.concatenate([[0], np.cumsum(role_sizes + text_sizes + len(OPEN) + len(AFTER_ROLE) + len(CLOSE))])
    out = np.empty(starts[-1], np.uint8)
    role_to = starts[:-1] + len(OPEN)
    text_to = role_to + role_sizes + len(AFTER_ROLE)
    for word, places in ((OPEN, starts[:-1]), (AFTER_ROLE, role_to + role_sizes), (CLOSE, text_to + text_sizes)):
        out[places[:, None] + np.arange(len(word))] = np.frombuffer(word, np.uint8)
    _copy(out, role_to, role, role_at, role_escaped, role_before)
    _copy(out, text_to, text, text_at, text_escaped, text_before)
    return out, starts, text_to, text_to + text_sizes


def _first_turns(ids: pa.Array) -> np.ndarray:
    """Where another id than the one before stands, among sorted ids of any type; nulls are one id."""
    if not len(ids):
        return np.zeros(0, np.int64)
    now, before = ids.slice(1), ids.slice(0, len(ids) - 1)
    same = pc.or_(pc.fill_null(pc.equal(now, before), False), pc.and_(pc.is_null(now), pc.is_null(before)))
    return np.concatenate([[0], np.flatnonzero(~same.to_numpy(zero_copy_only=False)) + 1])


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows regrouped so that no conversation is divided."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        for rows in chunks.slices(batch, 3) if len(batch) else ():
            ids = rows.column(0)
            last = int(_first_turns(ids)[-1])
            if waiting and (last or waiting[-1].column(0)[0].as_py() != ids[0].as_py()):
                yield pa.Table.from_batches([*waiting, rows.slice(0, last)])
                waiting = []
            elif last:
                yield pa.Table.from_batches([rows.slice(0, last)])
            waiting.append(rows.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def format_conversations(turns: DataFrame, conv_id="conv_id", turn="turn", role="role", text="text", learned="assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_starts, loss_ends`` (byte offsets)."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_conversations(batches):
            ids, roles, texts = (table.column(k).combine_chunks() for k in (0, 2, 3))
            out, starts, text_from, text_to = format_turns(roles, texts)
            first = _first_turns(ids)
            offsets = np.append(starts[first], starts[-1])
            formatted = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)])
            conversation = np.searchsorted(first, np.arange(len(ids)), "right") - 1
            masked = np.flatnonzero(np.array([r == learned for r in roles.to_pylist()], bool))
            per_row, base = np.bincount(conversation[masked], minlength=len(first)), offsets[conversation[masked]]
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(first)), formatted.cast(pa.string()), w.list_column(text_from[masked] - base, per_row), w.list_column(text_to[masked] - base, per_row)],
                ["conv_id", "formatted", "loss_starts", "loss_ends"])

    kind = turns.schema[conv_id].dataType.simpleString()
    order = [F.col(conv_id), F.col(turn), F.col(role), F.col(text)]
    rows = turns.select(*order).repartition(conv_id).sortWithinPartitions(*order)
    return rows.mapInArrow(scan, f"conv_id {kind}, formatted string, loss_starts array<bigint>, loss_ends array<bigint>")


def unescape(data: bytes) -> str:
    return _ESCAPE.sub(rb"\1", data).decode()


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` pairs that a formatted conversation was made from."""
    data, found, at = formatted.encode(), [], 0
    while at < len(data):
        match = _TURN.match(data, at)
        if not match:
            raise ValueError(f"no turn starts at byte {at}")
        found.append((unescape(match[1]), unescape(match[2])))
        at = match.end()
    return found
