"""Texts as sequences of chunks that a tokenizer treats independently.

A chunk starts at a text's start and at every space that follows something
other than white space: " like", " these.". No token of the supported
vocabularies reaches across such a place. Chunks repeat a lot, so whatever is
costly is computed once for each distinct chunk and looked up for the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from pricecast.llm import words as w

SLICE_BYTES = 1 << 23
REMEMBERED = 1 << 20


def slices(batch: pa.RecordBatch, text_column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with a bounded number of text bytes, but at least one row."""
    _, offsets = w.utf8(batch.column(text_column))
    low = 0
    while low < len(batch):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield batch.slice(low, high - low)
        low = high


def _chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(data == 32)

    def before(k: int) -> np.ndarray:
        return data[np.maximum(starts - k, 0)]

    last = before(1)
    blank = (last == 32) | ((last >= 9) & (last <= 13)) | ((last >= 28) & (last <= 31))
    # White space beyond ASCII starts with these bytes in UTF-8, as does the visible space sign.
    blank |= (last >= 128) & ((before(2) == 0xC2) | np.isin(before(3), (0xE1, 0xE2, 0xE3)))
    texts = offsets[:-1][np.diff(offsets) > 0]
    return np.union1d(starts[~blank], texts)


class ChunkTable:
    """Remembers a row of numbers for every distinct chunk.

    The table starts afresh when it holds ``REMEMBERED`` chunks.
    """

    def __init__(self):
        self.keys = np.zeros(0, np.uint64)
        self.rows: np.ndarray | None = None

    def look_up(self, texts: pa.Array, compute: Callable[[list[bytes]], np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of the distinct chunks, each chunk's index among them, and where each text's chunks start.

        ``compute`` takes a list of new chunks as bytes and returns one row for each. The table does not
        keep it, so that an owner's method can be given and the owner's memory is free once its task ends.
        """
        data, offsets = w.utf8(texts)
        starts = _chunk_starts(data, offsets)
        bounds = np.searchsorted(starts, offsets)
        if not len(starts):
            return compute([]), np.zeros(0, np.int64), bounds
        ends = np.append(starts[1:], len(data))
        hashes, low = [], 0
        while low < len(starts):
            high = max(low + 1, int(np.searchsorted(ends, starts[low] + w.PIECE_BYTES)))
            hashes.append(w.hash_runs(data[starts[low]:ends[high - 1]], starts[low:high] - starts[low]))
            low = high
        codes, distinct = pd.factorize(np.concatenate(hashes))
        first = np.empty(len(distinct), np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]

        if len(self.keys) > REMEMBERED:
            self.keys, self.rows = self.keys[:0], None
        at = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == distinct[inside]
        new = np.flatnonzero(~known)
        if len(new):
            blob = data.tobytes()
            rows = compute([blob[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            keys = np.concatenate([self.keys, distinct[new]])
            order = np.argsort(keys)
            self.keys = keys[order]
            self.rows = (rows if self.rows is None else np.concatenate([self.rows, rows]))[order]
        return self.rows[np.searchsorted(self.keys, distinct)], codes, bounds
