"""Language identification with unigram models over a fixed public vocabulary.

A word can be cut into vocabulary pieces in many ways. Its probability in a
language is the sum over all of them, each the product of the language's piece
probabilities; a forward pass over the word adds them up without listing them.
A text's probability is the product over its words.

The piece probabilities are fitted by expectation-maximisation on a sample of
labelled texts of about ``sample`` texts per language, taken by a hash of the
id. Only letters count: words are lower-cased, and digits, signs and white space
are left out. Segmentations do not cross every ``LONGEST``-th byte of a word.

Defined results: a text that is null or has no letter is ``und`` with score 0,
and so is every text when no labelled text exists.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.llm import chunks

UNKNOWN = "und"
LONGEST = 32
#: Words whose forward sums are held at the same time.
WORDS_AT_ONCE = 1 << 13
_BASE = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.arange(256)
_KEPT = ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128)


def read_pieces(model_file: str) -> list[bytes]:
    """The vocabulary of a sentencepiece model: lower-cased pieces of letters, a space where a word starts, and all bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i).lower().replace("▁", " ").encode() for i in range(len(model)) if not model.is_byte(i)}
    letters = {p for p in pieces if len(p) > 1 and all(_KEPT[b] for b in p[1:]) and (p[0] == 32 or _KEPT[p[0]])}
    return sorted(letters | {bytes([b]) for b in range(256)})


class Lattice:
    """All ways to cut words into pieces."""

    def __init__(self, pieces: list[bytes]):
        self.size = len(pieces)
        self.lengths = sorted({len(piece) for piece in pieces if len(piece) <= LONGEST})
        hashes = np.zeros(len(pieces), np.uint64)
        for k, piece in enumerate(pieces):
            total = 0
            for byte in piece:
                total = (total * int(_BASE) + byte + 1) & 0xFFFFFFFFFFFFFFFF
            hashes[k] = total
        self.rows = np.argsort(hashes)
        self.keys = hashes[self.rows]
        self.likely = np.zeros(1 << 20, bool)
        self.likely[hashes >> np.uint64(44)] = True

    @staticmethod
    def words(found: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The chunks' letters after a space each: bytes, starts and lengths of the parts, and each part's chunk."""
        data = np.frombuffer(b" ".join([b"", *found]), np.uint8)
        lengths = np.fromiter(map(len, found), np.int64, len(found)) + 1
        starts = np.cumsum(lengths) - lengths
        kept = _KEPT[data]
        kept[starts] = True
        left = np.add.reduceat(kept, starts, dtype=np.int64)
        data, owner = data[kept], np.repeat(np.arange(len(found)), left)
        place = np.arange(len(data)) - np.repeat(np.cumsum(left) - left, left)
        begins = np.flatnonzero(place % LONGEST == 0)
        sizes, owner = np.diff(begins, append=len(data)), owner[begins]
        real = (sizes > 1) | (place[begins] > 0)
        return data, begins[real], sizes[real], owner[real]

    def spans(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """``(end, length, words, pieces)`` of all pieces found; the words come longest first."""
        hashes = np.zeros((self.lengths[-1] + 1, len(starts)), np.uint64)
        for i in range(1, int(sizes[0]) + 1):
            n = int(np.searchsorted(-sizes, -i, "right"))
            hashes[1:, :n] = hashes[:-1, :n] * _BASE + data[starts[:n] + i - 1] + np.uint64(1)
            hashes[0] = 0
            for length in self.lengths:
                if length > i:
                    break
                on = np.flatnonzero(self.likely[hashes[length, :n] >> np.uint64(44)])
                wanted = hashes[length, on]
                at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
                same = self.keys[at] == wanted
                if same.any():
                    yield i, length, on[same], self.rows[at[same]]

    def log_probability(self, found: list[bytes], theta: np.ndarray) -> np.ndarray:
        """Each chunk's log-probability in every language; ``theta`` has a row per piece and a column per language."""
        out = np.zeros((len(found), theta.shape[1]))
        if not found:
            return out
        data, starts, sizes, owner = self.words(found)
        if not len(starts):
            return out
        order = np.argsort(-sizes, kind="stable")
        starts, sizes, owner = starts[order], sizes[order], owner[order]
        logs = np.empty((len(starts), theta.shape[1]))
        for low in range(0, len(starts), WORDS_AT_ONCE):
            begins, ends = starts[low:low + WORDS_AT_ONCE], sizes[low:low + WORDS_AT_ONCE]
            forward = np.zeros((int(ends[0]) + 1, len(begins), theta.shape[1]))
            forward[0] = 1
            for end, length, on, piece in self.spans(data, begins, ends):
                forward[end, on] += forward[end - length, on] * theta[piece]
            logs[low:low + len(begins)] = np.log(forward[ends, np.arange(len(begins))])
        for k in range(theta.shape[1]):
            out[:, k] = np.bincount(owner, logs[:, k], len(found))
        return out

    def fit(self, found: list[bytes], counts: np.ndarray, rounds: int, smoothing: float) -> np.ndarray:
        """Piece probabilities that make the chunks likely, each chunk weighted by its count."""
        theta = np.full(self.size, 1 / self.size)
        data, starts, sizes, owner = self.words(found)
        if not len(starts):
            return theta
        order = np.argsort(-sizes, kind="stable")
        starts, sizes, weight = starts[order], sizes[order], counts[owner[order]]
        spans, rows = list(self.spans(data, starts, sizes)), np.arange(len(starts))
        for _ in range(rounds):
            forward = np.zeros((int(sizes[0]) + 1, len(starts)))
            backward = np.zeros_like(forward)
            forward[0], backward[sizes, rows] = 1, 1
            for end, length, on, piece in spans:
                forward[end, on] += forward[end - length, on] * theta[piece]
            used, scale = np.zeros(self.size), weight / forward[sizes, rows]
            for end, length, on, piece in reversed(spans):
                through = theta[piece] * backward[end, on]
                backward[end - length, on] += through
                used += np.bincount(piece, forward[end - length, on] * through * scale[on], self.size)
            theta = (used + smoothing) / (used.sum() + smoothing * self.size)
        return theta


@dataclass
class LanguageModel:
    pieces: list[bytes]
    languages: list[str]
    theta: np.ndarray


def fit_languages(labelled: DataFrame, pieces: list[bytes], doc_id="doc_id", text="text", lang="lang", sample=500, rounds=4, smoothing=0.1) -> LanguageModel:
    """Fit one unigram model per language on about ``sample`` of its texts."""
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    if not sizes:
        return LanguageModel(pieces, [], np.zeros((len(pieces), 0)))
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, sample / n))])
    drawn = F.pmod(F.xxhash64(F.col(doc_id), F.lit(7)), F.lit(1_000_000)) < F.lit(1_000_000) * share[F.col(lang)]

    def fit(texts: pd.DataFrame) -> pd.DataFrame:
        found, counts = np.unique(np.array(" ".join(texts["text"]).encode().split(), object), return_counts=True)
        theta = Lattice(pieces).fit(found.tolist(), counts, rounds, smoothing)
        return pd.DataFrame({"lang": texts["lang"].iloc[:1], "theta": [theta]})

    chosen = known.where(drawn).select(F.col(lang).alias("lang"), F.lower(text).alias("text"))
    fitted = sorted(chosen.groupBy("lang").applyInPandas(fit, "lang string, theta array<double>").collect())
    return LanguageModel(pieces, [r["lang"] for r in fitted], np.array([r["theta"] for r in fitted]).T.reshape(len(pieces), -1))


def _predictions(batches: Iterator[pa.RecordBatch], model: LanguageModel, at: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with each text's language (its place in the model, or one past the last) and score.

    Column ``at`` holds the lower-cased texts, and the next one whether they have letters.
    """
    lattice = Lattice(model.pieces)
    table = chunks.ChunkTable()

    def score_chunks(new: list[bytes]) -> np.ndarray:
        return lattice.log_probability(new, model.theta)

    for batch in batches:
        for part in chunks.slices(batch, at):
            logs, codes, bounds = table.look_up(part.column(at), score_chunks)
            text_of = np.repeat(np.arange(len(part)), np.diff(bounds))
            total = np.stack([np.bincount(text_of, logs[codes, k], len(part)) for k in range(logs.shape[1])], axis=1)
            score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            letters = part.column(at + 1).to_numpy(zero_copy_only=False)
            yield part, np.where(letters, total.argmax(axis=1), len(model.languages)), np.where(letters, score, 0.0)


def _read_texts(text: str) -> list[Column]:
    return [F.lower(text), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))]


def identify_language(documents: DataFrame, model: LanguageModel, doc_id="doc_id", text="text") -> DataFrame:
    """One row per text: ``doc_id, lang_pred, score``; the score is the language's posterior probability."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*model.languages, UNKNOWN])
        for part, best, score in _predictions(batches, model, 1):
            yield pa.RecordBatch.from_arrays(
                [part.column(0), names.take(pa.array(best)), pa.array(score)], ["doc_id", "lang_pred", "score"])

    kind = documents.schema[doc_id].dataType.simpleString()
    if not model.languages:
        return documents.select(F.col(doc_id).alias("doc_id"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return documents.select(doc_id, *_read_texts(text)).mapInArrow(scan, f"doc_id {kind}, lang_pred string, score double")


def keep_identified(documents: DataFrame, model: LanguageModel, least_score: float, text="text") -> DataFrame:
    """The documents whose language is told with at least ``least_score``, with all their columns.

    Each text is judged where it is read, so no text is shuffled. A model without languages keeps none.
    """
    width = len(documents.columns)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, best, score in _predictions(batches, model, width):
            kept = (best < len(model.languages)) & (score >= least_score)
            yield part.select(list(range(width))).filter(pa.array(kept))

    if not model.languages:
        return documents.limit(0)
    numbered = documents.toDF(*[f"c{i}" for i in range(width)])  # no added column can clash with these
    return numbered.select("*", *_read_texts(f"c{documents.columns.index(text)}")).mapInArrow(scan, documents.schema)
