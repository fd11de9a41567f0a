"""Fixed-length training sequences with a controlled mixture of sources.

Every source is a queue of tokens. Deficit round-robin serves the queues window
by window: a source earns its share of each window as credit, spends whole
tokens, and carries the fraction it could not spend into the next window. After
``r`` windows a source has therefore sent ``floor(r * share)`` tokens, so each
window holds the target proportions apart from a token or so per source, and a
token's place in the output follows from its place in its queue alone. No step
runs over the windows one after the other.

Queues run through all partitions: a partition starts in each queue where the
earlier partitions ended. Tokens are written once and laid out by a map over
them; only one count per partition and source is shuffled.

When a queue runs dry, its share of a window goes unused and the others move up,
so all sequences but the last are full.

Defined results: a null or empty text is its end token alone. Documents without
a source share one queue.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator, Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from pricecast.llm import chunks
from pricecast.llm import words as w
from pricecast.session import materialize

#: How byte-level BPE vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


SLICE_TOKENS = 1 << 20


class ByteTokenizer:
    """Encodes whole columns with a byte-level BPE vocabulary given as ranks, each distinct chunk once."""

    def __init__(self, ranks_file: str, special: Mapping[str, int]):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=dict(special))
        self.special = set(special)
        self.pool = np.zeros(0, np.uint32)
        self.table = chunks.ChunkTable()

    def _encode(self, new: list[bytes]) -> np.ndarray:
        found = [self.encoding.encode(c.decode(), allowed_special=self.special, disallowed_special=()) for c in new]
        if self.table.rows is None:
            self.pool = self.pool[:0]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        starts = len(self.pool) + np.cumsum(lengths) - lengths
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))
        self.pool = np.concatenate([self.pool, flat])
        return np.stack([starts, lengths], axis=1)

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids with ``end`` after each text, and where each text's ids start."""
        rows, codes, bounds = self.table.look_up(texts, self._encode)
        starts, lengths = rows[codes, 0], rows[codes, 1]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        which = np.repeat(starts - sums[:-1], lengths) + np.arange(sums[-1])
        ends = sums[bounds[1:]]
        return np.insert(self.pool[which], ends, end), np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])


def tokenize(documents: DataFrame, ranks_file: str, special: Mapping[str, int], end: int, doc_id="doc_id", text="text", source="source") -> DataFrame:
    """``part, source, doc_id, queued, n, ids``: each document's ids and how many its source had before it in this part."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, sent = ByteTokenizer(ranks_file, special), TaskContext.get().partitionId(), {}
        for batch in batches:
            for rows in chunks.slices(batch, 1):
                ids, bounds = tokenizer.encode(rows.column(1), end)
                counts, queued = np.diff(bounds), []
                for name, n in zip(rows.column(2).to_pylist(), counts.tolist()):
                    queued.append(sent.get(name, 0))
                    sent[name] = queued[-1] + n
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(rows), pa.int32()), rows.column(2), rows.column(0), pa.array(queued, pa.int64()), pa.array(counts, pa.int64()),
                     w.list_column(ids.astype(np.int32), counts, pa.int32())], ["part", "source", "doc_id", "queued", "n", "ids"])

    kind = documents.schema[doc_id].dataType.simpleString()
    rows = documents.select(doc_id, F.col(text).cast("string"), F.coalesce(F.col(source).cast("string"), F.lit("")))
    return rows.mapInArrow(scan, f"part int, source string, doc_id {kind}, queued bigint, n bigint, ids array<int>")


class Mixture:
    """Places of queue tokens in the output; ``totals`` and ``weights`` have one number per source."""

    def __init__(self, totals: Mapping[str, int], weights: Mapping[str, float] | None, window: int):
        self.names = sorted(totals)
        self.totals = [totals[s] for s in self.names]
        given = [Fraction(weights[s] if weights else totals[s]) for s in self.names]
        if min(given, default=1) <= 0:
            raise ValueError("every source needs a positive weight")
        self.share = [window * x / sum(given) for x in given]

    def _sent(self, k: int, windows: int) -> int:
        return min(self.totals[k], windows * self.share[k].numerator // self.share[k].denominator)

    def pieces(self, source: str, start: int, n: int) -> Iterator[tuple[int, int, int]]:
        """``(first token, length, place in the output)`` of a document that starts at ``start`` in its queue."""
        k, done = self.names.index(source), 0
        while done < n:
            # The first window whose credit reaches beyond the token.
            window = -(-(start + done + 1) * self.share[k].denominator // self.share[k].numerator)
            before = [self._sent(j, window - 1) for j in range(len(self.names))]
            earlier = sum(self._sent(j, window) - before[j] for j in range(k))
            length = min(n - done, self._sent(k, window) - start - done)
            yield done, length, sum(before) + earlier + start + done - before[k]
            done += length


def _checksums(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The CRC-32 of each piece's ids as little-endian 32-bit numbers."""
    blob, ends = memoryview(ids.astype("<u4").tobytes()), np.cumsum(lengths) * 4
    return pa.array([zlib.crc32(blob[b - 4 * n:b]) for b, n in zip(ends.tolist(), lengths.tolist())], pa.int64())


def _bounded(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with a bounded number of tokens, but at least one row."""
    ends, low = np.cumsum(batch.column(3).to_numpy()), 0
    while low < len(batch):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + SLICE_TOKENS, "right")))
        yield batch.slice(low, high - low)
        low = high


def pack(documents: DataFrame, ranks_file: str, special: Mapping[str, int], end: int, length=2048, window_sequences=32,
         weights: Mapping[str, float] | None = None, doc_id="doc_id", text="text", source="source", with_ids=True) -> DataFrame:
    """One row per piece: ``doc_id, source, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids``.

    The layout can be had alone, without ``ids``; the checksums tell the pieces then.

    A window is ``window_sequences`` sequences of ``length`` tokens. ``weights``
    gives each source's share; by default that is its share of all tokens. One
    number per source goes to every task, as the mixture itself does.
    """
    tokens = materialize(tokenize(documents, ranks_file, special, end, doc_id, text, source))
    counts = tokens.groupBy("part", "source").agg(F.sum("n").alias("n"))
    totals = {r["source"]: r["n"] for r in counts.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    mixture = Mixture(totals, weights, length * window_sequences)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Stored, so that Spark knows the size and need not move the tokens if the offsets are few.
    offsets = materialize(counts.select("part", "source", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")))

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (rows for whole in batches for rows in _bounded(whole)):
            row, spans = [], []
            names, places, sizes = (batch.column(k).to_pylist() for k in (1, 2, 3))
            for k, (name, place, n) in enumerate(zip(names, places, sizes)):
                for first, size, at in mixture.pieces(name, place, n):
                    while size:
                        fits = min(size, length - at % length)
                        row.append(k)
                        spans.append((first, fits, at // length, at % length))
                        first, at, size = first + fits, at + fits, size - fits
            if not row:
                continue
            first, fits, sequence, offset = np.array(spans, np.int64).T
            rows, ids = np.array(row), batch.column(4)
            begins = ids.offsets.to_numpy()[rows] - ids.offsets[0].as_py() + first
            sums = np.cumsum(fits) - fits
            cut = ids.flatten().to_numpy()[np.repeat(begins - sums, fits) + np.arange(fits.sum())]
            taken = batch.select([0, 1, 2, 3]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [taken.column(0), taken.column(1), pa.array(first), pa.array(fits), _checksums(cut, fits), taken.column(3), pa.array(sequence),
                 pa.array(offset), *([w.list_column(cut, fits, pa.int32())] if with_ids else [])], columns)

    kind = tokens.schema["doc_id"].dataType.simpleString()
    fields = [f"doc_id {kind}", "source string", *(f"{c} bigint" for c in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")),
              *(["ids array<int>"] if with_ids else [])]
    columns = [f.split()[0] for f in fields]
    placed = tokens.join(offsets, ["part", "source"]).select("doc_id", "source", F.col("queued") + F.col("base"), "n", "ids")
    return placed.mapInArrow(lay_out, ", ".join(fields))
