"""Token counts of whole texts from a compiled transducer.

A BPE vocabulary compiles to a deterministic transducer over characters. After
every prefix of a chunk, exactly one token can be the last one: a vocabulary
piece that ends there and may follow the token before it. Two tokens may follow
each other if encoding their joined strings gives back the same two tokens. The
state is the last token at each recent place, and a transition emits the change
in the token count.

The transducer returns to its first state between chunks (``chunks``). So each
chunk maps that state to itself and emits a fixed count, such maps compose by
adding their counts, and one prefix scan over a batch gives every text's count.

Defined results: a null or empty text has no tokens. Strings of control tokens
inside a text are ordinary text. Nothing is cut off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm import chunks

SPACE = "▁"
NO_TOKEN = -1
#: Longer chunks are cut where no piece holds both neighbouring characters.
LONG_CHUNK = 64


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Each wanted key's index among the sorted keys, or -1."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


class CountingTransducer:
    """Counts the tokens that a sentencepiece BPE model gives to chunks."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        usable = [i for i in range(len(self.model))
                  if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i))]
        pieces = [self.model.id_to_piece(i) for i in usable]
        alone = self._encode(pieces)
        reached = [(p, i) for p, i, got in zip(pieces, usable, alone) if got == [i]]
        self.pieces = [p for p, _ in reached]
        self.ids = np.array([i for _, i in reached])
        self.longest = max(map(len, self.pieces))
        flat, starts = self._characters(self.pieces)
        hashes = self._hash(flat, starts, np.array([len(p) for p in self.pieces]))
        order = np.argsort(hashes)
        self.piece_keys, self.piece_rows = hashes[order], order
        self.likely = np.zeros(1 << 20, bool)
        self.likely[hashes >> np.uint64(44)] = True
        self.joined = np.unique(np.concatenate(
            [(a := flat[s:s + len(p)].astype(np.uint64))[:-1] << np.uint64(32) | a[1:] for s, p in zip(starts.tolist(), self.pieces) if len(p) > 1]))
        self.pair_keys, self.pair_fits = np.array([-1]), np.array([False])
        self.recent_pair, self.recent_fits = np.full(1 << 20, -1), np.zeros(1 << 20, bool)

    def _encode(self, strings: list[str]) -> list[list[int]]:
        # A line break never joins its neighbours, so it keeps the model's leading space away.
        return [ids[2:] for ids in self.model.encode(["\n" + s for s in strings], num_threads=1)] if strings else []

    @staticmethod
    def _characters(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        flat = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
        return flat, np.cumsum([0, *map(len, strings)])[:-1]

    @staticmethod
    def _hash(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        total = np.zeros(len(starts), np.uint64)
        for k in range(int(lengths.max(initial=0))):
            on = lengths > k
            total[on] = total[on] * np.uint64(0x9E3779B97F4A7C15) + flat[starts[on] + k] + np.uint64(1)
        return total

    def _may_follow(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether tokens (rows of ``pieces``) may stand next to each other."""
        pairs = before * len(self.pieces) + after
        slot = (pairs * 0x9E3779B1 >> 12) & (len(self.recent_pair) - 1)
        missed = np.flatnonzero(self.recent_pair[slot] != pairs)
        fits = self.recent_fits[slot]
        if len(missed):
            fits[missed] = self._look_up_pairs(pairs[missed])
            self.recent_pair[slot[missed]], self.recent_fits[slot[missed]] = pairs[missed], fits[missed]
        return fits

    def _look_up_pairs(self, pairs: np.ndarray) -> np.ndarray:
        at = _find(self.pair_keys, pairs)
        if at.min() < 0:
            new = np.sort(pd.unique(pairs[at < 0]))
            a, b = np.divmod(new, len(self.pieces))
            got = self._encode([self.pieces[x] + self.pieces[y] for x, y in zip(a.tolist(), b.tolist())])
            fits = np.array([ids == [x, y] for ids, x, y in zip(got, self.ids[a].tolist(), self.ids[b].tolist())])
            place = np.searchsorted(self.pair_keys, new)
            self.pair_keys, self.pair_fits = np.insert(self.pair_keys, place, new), np.insert(self.pair_fits, place, fits)
            at = _find(self.pair_keys, pairs)
        return self.pair_fits[at]

    def _run(self, flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Feed all strings to the transducer side by side, one character at a time."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        width = int(lengths[0])
        last = np.full((width + 1, len(starts)), NO_TOKEN)
        count = np.zeros((width + 1, len(starts)), np.int32)
        hashes = np.zeros((self.longest + 1, len(starts)), np.uint64)
        for i in range(1, width + 1):
            n = int(np.searchsorted(-lengths, -i, "right"))
            character = flat[starts[:n] + i - 1]
            hashes[1:, :n] = hashes[:-1, :n] * np.uint64(0x9E3779B97F4A7C15) + character + np.uint64(1)
            hashes[0] = 0
            for size in range(1, min(i, self.longest) + 1):
                on = np.flatnonzero(self.likely[hashes[size, :n] >> np.uint64(44)])
                row = _find(self.piece_keys, hashes[size, on])
                on, row = on[row >= 0], row[row >= 0]
                if not len(on):
                    continue
                token, before = self.piece_rows[row], last[i - size, on]
                free = before == NO_TOKEN
                fits = free.copy()
                fits[~free] = self._may_follow(before[~free], token[~free])
                on, token = on[fits], token[fits]
                last[i, on], count[i, on] = token, count[i - size, on] + 1
            # A character without a piece becomes its UTF-8 bytes, which join nothing.
            bare = np.flatnonzero(count[i, :n] == 0)
            c = character[bare]
            count[i, bare] = count[i - 1, bare] + 1 + (c > 0x7F) + (c > 0x7FF) + (c > 0xFFFF)
        out = np.empty(len(starts), np.int64)
        out[order] = count[lengths, np.arange(len(starts))]
        return out

    def counts(self, strings: list[str]) -> np.ndarray:
        """The number of tokens of each non-empty string."""
        if not strings:
            return np.zeros(0, np.int64)
        flat, starts = self._characters(strings)
        lengths = np.diff(starts, append=len(flat))
        long = np.flatnonzero(lengths > LONG_CHUNK)
        cuts = [starts]
        for k in long.tolist():
            part = flat[starts[k]:starts[k] + lengths[k]].astype(np.uint64)
            cuts.append(starts[k] + 1 + np.flatnonzero(_find(self.joined, part[:-1] << np.uint64(32) | part[1:]) < 0))
        begins = np.unique(np.concatenate(cuts))
        emitted = self._run(flat, begins, np.diff(begins, append=len(flat)))
        return np.add.reduceat(emitted, np.searchsorted(begins, starts))


def count_tokens(documents: DataFrame, model_file: str, doc_id="doc_id", text="text") -> DataFrame:
    """One row per text: ``doc_id, n_bytes, n_tokens``.

    ``model_file`` is a sentencepiece BPE model that every executor can read.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = CountingTransducer(model_file)

        def emitted(new: list[bytes]) -> np.ndarray:
            # The model puts a space before a text; chunks inside one start with their own.
            return transducer.counts([c.decode().replace(" ", SPACE) for c in new])

        table = chunks.ChunkTable()
        for batch in batches:
            for part in chunks.slices(batch, 1):
                counts, codes, bounds = table.look_up(part.column(1), emitted)
                scanned = np.concatenate([[0], np.cumsum(counts[codes])])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(scanned[bounds[1:]] - scanned[bounds[:-1]])], ["doc_id", "n_bytes", "n_tokens"])

    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    led = F.when(F.length(whole) > 0, F.concat(F.lit(" "), whole)).otherwise(whole)
    kind = documents.schema[doc_id].dataType.simpleString()
    return documents.select(doc_id, led, F.octet_length(whole).cast("bigint")).mapInArrow(scan, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
