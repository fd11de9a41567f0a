"""Benchmark passages inside documents, found by a prefix-filtered set join.

A *window* is ``window`` consecutive words of a benchmark item, or the whole
item if it has fewer words. A document contains a window when the same words
follow each other in it. The search runs in four steps:

1. Count how often each short word sequence (shingle) of the benchmark occurs
   in the documents.
2. Order a window's shingles by rarity. Every occurrence of the window contains
   its rarest shingle, so that one alone is joined: the *anchor*.
3. Join the documents' anchors with the items', and extend every match to both
   sides, over at most one window's length, as far as the words agree.
4. Keep extents of at least one whole window. Their union is what was hit.

The items are never collected. Documents are tested against a bitmap of fixed
size first, so that only likely anchors are shuffled.

Defined results: null or wordless texts have no words and are never hit; items
without words have no windows; repeated items count once by id; an item with a
null id marks words as hit but is not listed. Every document row is judged by its
own text, also where ids are null or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm import chunks
from pricecast.llm import words as w
from pricecast.session import materialize

SHINGLE = 3
#: Shingles of a long item that are handled at once.
ITEM_SLICE = 1 << 14


def _anchor_hashes(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of one width that lie within one text, and the places of their first words."""
    found = w.shingle_hashes(hashes, width)
    if not len(found):
        return found, np.zeros(0, np.int64)
    inside = np.ones(len(found), bool)
    for k in range(1, width):
        cut = bounds[1:-1] - k
        inside[cut[(cut >= 0) & (cut < len(found))]] = False
    at = np.flatnonzero(inside)
    return found[at], at


def _surroundings(hashes: np.ndarray, low: np.ndarray, high: np.ndarray, at: np.ndarray, reach: int, pad: int) -> np.ndarray:
    """The words from ``reach`` before to ``reach`` after each place, ``pad`` beyond the text's ends."""
    places = at[:, None] + np.arange(-reach, reach + 1)
    inside = (places >= low[:, None]) & (places < high[:, None])
    return np.where(inside, hashes[np.clip(places, 0, max(len(hashes) - 1, 0))], np.uint64(pad))


def _benchmark_words(benchmark: DataFrame, item_id: str, text: str) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = w.word_hashes(batch.column(1), w.LETTERS_AND_DIGITS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), w.list_column(hashes.view(np.int64), np.diff(bounds))], ["item_id", "words"])

    items = benchmark.select(F.col(item_id).cast("string").alias("item_id"), F.col(text).cast("string").alias("text"))
    return items.mapInArrow(scan, "item_id string, words array<bigint>").where(F.size("words") > 0).distinct()


def _item_shingles(items: DataFrame, window: int) -> DataFrame:
    """Every shingle of every item with the item's words around it; ``item`` numbers the items."""
    reach = window - 1 + SHINGLE

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, item_id, words in zip(batch["item"], batch["item_id"], batch["words"]):
                words = np.asarray(words, np.int64).view(np.uint64)
                found = w.shingle_hashes(words, min(SHINGLE, len(words)))
                for low in range(0, len(found), ITEM_SLICE):
                    tokens = found[low:low + ITEM_SLICE]
                    at = np.arange(low, low + len(tokens))
                    around = _surroundings(words, np.zeros(len(at), np.int64), np.full(len(at), len(words)), at, reach, 0)
                    yield pd.DataFrame({"item": item, "item_id": item_id, "n_words": len(words), "place": at,
                                        "token": tokens.view(np.int64), "item_words": list(around.view(np.int64))})

    numbered = items.select(F.monotonically_increasing_id().alias("item"), "item_id", "words")
    return numbered.mapInPandas(
        cut, "item bigint, item_id string, n_words int, place int, token bigint, item_words array<bigint>")


def _corpus_counts(documents: DataFrame, text: str, wanted: bytes) -> DataFrame:
    """How often the documents hold each shingle that the bitmap lets through."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = w.open_filter(wanted)
        for batch in (part for whole in batches for part in chunks.slices(whole, 0)):
            hashes, bounds = w.word_hashes(batch.column(0), w.LETTERS_AND_DIGITS)
            found = [_anchor_hashes(hashes, bounds, width)[0] for width in range(1, SHINGLE + 1)]
            tokens, counts = np.unique(np.concatenate([x[w.passes(marked, x)] for x in found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(counts)], ["token", "n"])

    counted = documents.select(F.col(text).cast("string")).mapInArrow(scan, "token bigint, n bigint")
    return counted.groupBy("token").agg(F.sum("n").alias("n"))


def _anchors(shingles: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """The rarest shingle of every window with the item's words around it."""
    def choose(item: pd.DataFrame) -> pd.DataFrame:
        item = item.sort_values("place")
        n_words = int(item["n_words"].iloc[0])
        length = min(window, n_words)
        per_window = length - min(SHINGLE, n_words) + 1
        views = np.lib.stride_tricks.sliding_window_view(item["n"].to_numpy(), per_window)
        at = np.unique(np.arange(len(views)) + views.argmin(axis=1))
        return pd.DataFrame({"item": item["item"].iloc[0], "length": length, "place": item["place"].to_numpy()[at]})

    ranked = shingles.select("item", "n_words", "place", "token").join(counts, "token", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    chosen = ranked.groupBy("item").applyInPandas(choose, "item bigint, length int, place int")
    return shingles.join(chosen, ["item", "place"]).select("item_id", "length", "token", "item_words")


def _document_anchors(documents: DataFrame, doc_id: str, text: str, wanted: bytes, window: int) -> DataFrame:
    """One row per document: its number, id and word count, and its likely anchors with the words around them."""
    reach = window - 1 + SHINGLE

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = w.open_filter(wanted)
        for batch in (part for whole in batches for part in chunks.slices(whole, 2)):
            hashes, bounds = w.word_hashes(batch.column(2), w.LETTERS_AND_DIGITS)
            tokens, places = [], []
            for width in range(1, SHINGLE + 1):
                found, at = _anchor_hashes(hashes, bounds, width)
                likely = w.passes(marked, found)
                tokens.append(found[likely])
                places.append(at[likely])
            tokens, places = np.concatenate(tokens), np.concatenate(places)
            order = np.argsort(places, kind="stable")
            tokens, places = tokens[order], places[order]
            text_of = np.searchsorted(bounds, places, "right") - 1
            around = _surroundings(hashes, bounds[text_of], bounds[text_of + 1], places, reach, 1)
            per_text = np.bincount(text_of, minlength=len(batch))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(np.diff(bounds)),
                w.list_column(tokens.view(np.int64), per_text),
                w.list_column(places - bounds[text_of], per_text),
                w.list_column(around.view(np.int64).ravel(), per_text * (2 * reach + 1)),
            ], ["row", "doc_id", "n_words", "tokens", "places", "around"])

    kind = documents.schema[doc_id].dataType.simpleString()
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id), F.col(text).cast("string"))
    return rows.mapInArrow(
        scan, f"row bigint, doc_id {kind}, n_words bigint, tokens array<bigint>, places array<bigint>, around array<bigint>")


def _agreements(matches: DataFrame, window: int) -> DataFrame:
    """Extend each match while the words on both sides agree; keep whole windows."""
    reach = window - 1 + SHINGLE

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            same = np.stack(batch["doc_words"]) == np.stack(batch["item_words"])
            before = np.logical_and.accumulate(same[:, :reach + 1][:, ::-1], axis=1).sum(axis=1) - 1
            after = np.logical_and.accumulate(same[:, reach:], axis=1).sum(axis=1)
            out = pd.DataFrame({"row": batch["row"], "item_id": batch["item_id"],
                                "start": batch["place"] - before, "end": batch["place"] + after})
            yield out[before + after >= batch["length"]]

    return matches.mapInPandas(extend, "row bigint, item_id string, start bigint, end bigint")


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, doc_id="doc_id", text="text",
                            item_id="item_id", item_text="text", window=10) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, item_ids`` (strings, sorted).

    ``n_hit`` counts the document's words inside any occurrence of a window.
    """
    shingles = materialize(_item_shingles(_benchmark_words(benchmark, item_id, item_text), window))
    counts = _corpus_counts(documents, text, w.hash_filter(shingles, F.col("token")))
    anchors = materialize(_anchors(shingles, counts, window))
    scanned = materialize(_document_anchors(documents, doc_id, text, w.hash_filter(anchors, F.col("token")), window))

    width = 2 * (window - 1 + SHINGLE) + 1
    likely = scanned.where(F.size("tokens") > 0).select(
        "row", "around", F.posexplode(F.arrays_zip("tokens", "places")).alias("k", "found"))
    likely = likely.select("row", F.col("found.tokens").alias("token"), F.col("found.places").alias("place"),
                           F.slice("around", F.col("k") * width + 1, width).alias("doc_words"))
    extents = _agreements(likely.join(anchors, "token"), window)
    hits = extents.groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("extents"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    covered = F.aggregate(
        "extents", F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end")),
        lambda seen, x: F.struct((seen["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], seen["end"]))).alias("n"),
                                 F.greatest(seen["end"], x["end"]).alias("end")),
        lambda seen: seen["n"])
    return scanned.select("row", "doc_id", "n_words").join(hits.select("row", covered.alias("n_hit"), "item_ids"), "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, doc_id="doc_id", text="text", **options) -> DataFrame:
    """The documents in which no window of the benchmark occurs, with all their columns.

    Whether a document stays depends on its text alone, so texts are told apart by their digests, not by ids.
    """
    digest = F.md5(F.col(text).cast("string").cast("binary"))
    digests = documents.select(digest.alias("digest"), F.col(text).alias("text"))
    hit = find_benchmark_passages(digests, benchmark, "digest", "text", **options).where("n_hit > 0")
    return documents.join(hit.select(F.col("doc_id").alias("_hit_digest")).distinct(), digest == F.col("_hit_digest"), "left_anti")
