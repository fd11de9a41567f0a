"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

The overlaps of all texts are the product of the sparse document-by-n-gram
matrix with its transpose. Only the blocks of it that can hold a similar pair
are multiplied:

* Texts with equal n-gram sets become one row, the class's first one.
* In one order of all n-grams, rare before widely shared, two similar sets meet
  in their first few n-grams (their *prefix*). Only those columns are multiplied.
* An entry's place in both prefixes and both sizes bound the overlap from above.
  Pairs whose bound is too small are dropped before they are counted.

Each column first compares its rows with one leader, its first row, so that the
columns of one passage mostly have the same leader. Rows that a chain of links
already joins need no further comparison; only rows of a column that lie in
different components are paired up. If many rows have the same leader, they are
not paired one by one: a dense product of their incidence with the leader's
n-grams, block by block, bounds all their overlaps at once. So a large group of
near copies gives few pairs to verify, while no link between components is
missed.

Defined results: a text of fewer words than ``width`` has its whole word
sequence as its only n-gram. Null and wordless texts have none and stay alone.
Ids may be null or repeated, as rows are told apart by numbers of their own. A
group is named by its smallest id, and by null only if it has no other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.llm import chunks
from pricecast.llm import words as w
from pricecast.llm.components import connected_components
from pricecast.session import materialize

SLOT_BITS = 22
LEVEL_BITS = 6
#: Texts are hashed in runs of so many bytes.
TEXT_BYTES = 1 << 21
#: An n-gram is frequent if it occurs so often in one run of ``chunks.SLICE_BYTES``.
FREQUENT = 4
#: The level of frequent n-grams starts here; all others come before them.
FREQUENT_LEVEL = 32
#: Rows with one leader are compared by a dense product if there are at least so many.
CROWD = 4
BLOCK_ROWS = 1024


def _slices(batches: Iterator[pa.RecordBatch], text_column: int, size: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches in runs of rows with a bounded number of text bytes."""
    for batch in batches:
        if len(batch):
            yield from chunks.slices(batch, text_column, size)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - SLOT_BITS)


def _sets(texts: pa.Array, width: int, levels: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text, sorted.

    With ``levels``, an n-gram's first bits are its level, so that sorting puts
    rare n-grams first.
    """
    hashes, bounds = w.word_hashes(texts, w.NOT_SPACE)
    common = None if levels is None else np.minimum(levels[_slots(hashes)], FREQUENT_LEVEL - 1)

    def grams_of(low: int, high: int, n: int) -> np.ndarray:
        found = w.shingle_hashes(hashes[low:high], n)
        if common is None or not len(found):
            return found >> np.uint64(LEVEL_BITS)
        level = levels[_slots(found) + np.uint64(1 << SLOT_BITS)]
        rarest = common[low:high - n + 1].copy()
        for k in range(1, n):
            np.minimum(rarest, common[low + k:high - n + 1 + k], out=rarest)
        level = np.where(level > 0, np.minimum(level, FREQUENT_LEVEL - 1) + FREQUENT_LEVEL, rarest)
        return found >> np.uint64(LEVEL_BITS) | level.astype(np.uint64) << np.uint64(64 - LEVEL_BITS)

    grams = grams_of(0, len(hashes), width)
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if high - low < width:
            yield grams_of(low, high, high - low) if high > low else hashes[:0]
            continue
        found = np.sort(grams[low:high - width + 1])
        keep = np.empty(len(found), bool)
        keep[0] = True
        np.not_equal(found[1:], found[:-1], out=keep[1:])
        yield found[keep]


def _frequent(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slots of n-grams that occur at least ``FREQUENT`` times, and how often."""
    slots = _slots(grams).astype(np.int32)
    coarse = slots >> 2
    slots = slots[np.bincount(coarse, minlength=1)[coarse] >= FREQUENT]  # leaves few to sort
    slots, n = np.unique(slots, return_counts=True)
    return slots[n >= FREQUENT], n[n >= FREQUENT]


def _levels(documents: DataFrame, text: str, width: int) -> bytes:
    """The logarithm of how often words, and then frequent n-grams, occur: one byte for each slot of their hashes.

    An n-gram is at most as frequent as its rarest word, but a passage that many
    texts repeat may well be made of common words. So n-grams that are frequent
    in some run of texts are counted themselves. The table has
    ``2 * 2**SLOT_BITS`` bytes at any input size. It only orders the n-grams, so
    a level that is off makes the search slower, never wrong.
    """
    block = 1 << 12

    def counted(slots: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        for low in range(0, len(slots), 1 << 16):
            part = slice(low, low + (1 << 16))
            yield pa.RecordBatch.from_arrays([pa.array(slots[part].astype(np.int32)), pa.array(n[part].astype(np.int64))], ["slot", "n"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.int32)
        for batch in _slices(batches, 0, chunks.SLICE_BYTES):
            hashes, _ = w.word_hashes(batch.column(0), w.NOT_SPACE)
            slots, n = np.unique(_slots(hashes).astype(np.int32), return_counts=True)
            counts[slots] = np.minimum(counts[slots] + n, np.iinfo(np.int32).max)
            slots, n = _frequent(w.shingle_hashes(hashes, width))
            yield from counted(slots + (1 << SLOT_BITS), n)
        used = np.flatnonzero(counts)
        yield from counted(used, counts[used])

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        levels = np.zeros(block, np.uint8)
        levels[rows["slot"] % block] = np.log2(rows["n"].to_numpy(float)).astype(np.uint8)
        return pd.DataFrame({"block": [rows["slot"].iloc[0] // block], "levels": [levels.tobytes()]})

    found = documents.select(F.col(text).cast("string").alias("text")).mapInArrow(scan, "slot int, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    out = bytearray(2 << SLOT_BITS)
    for at, levels in found.groupBy((F.col("slot") / block).cast("int")).applyInPandas(pack, "block int, levels binary").collect():
        out[at * block:(at + 1) * block] = levels
    return bytes(out)


def _numbered(documents: DataFrame) -> DataFrame:
    """``row, document``: a stored copy of the documents with a unique number each, the same in every later pass."""
    return materialize(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")))


def _signatures(rows: DataFrame, doc_id: str, text: str, width: int, percent: int, levels: bytes) -> DataFrame:
    """Each text's set size, a digest of its set, and the set's prefix."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(levels, np.uint8)
        for batch in _slices(batches, 1):
            sizes, digests, prefixes = [], [], []
            for grams in _sets(batch.column(1), width, table):
                sizes.append(len(grams))
                digests.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None)
                prefixes.append(grams[:len(grams) - -(-percent * len(grams) // 100) + 1])
            lengths = [len(x) for x in prefixes]
            joined = np.concatenate(prefixes) if prefixes else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), w.list_column(joined.view(np.int64), lengths),
                 batch.column(2)], ["row", "n", "set_key", "prefix", "doc_id"])

    texts = rows.select("row", F.col(text).cast("string").alias("text"), F.col(doc_id).alias("doc_id"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(scan, f"row bigint, n bigint, set_key binary, prefix array<bigint>, doc_id {kind}")


def _likely(batches: Iterator[pa.RecordBatch], wanted: bytes) -> Iterator[pa.RecordBatch]:
    """The rows whose last column, a hash of the node, the bitmap lets through."""
    marked = w.open_filter(wanted)
    for batch in batches:
        yield batch.take(pa.array(np.flatnonzero(w.passes(marked, batch.column(batch.num_columns - 1).to_numpy()))))


def _prefix_grams(nodes: DataFrame, classes: bytes) -> DataFrame:
    """Every n-gram of every prefix."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _likely(batches, classes):
            yield pa.RecordBatch.from_arrays([batch.column(0).flatten()], ["gram"])

    return nodes.select("prefix", F.xxhash64("node")).mapInArrow(scan, "gram bigint")


def _entries(nodes: DataFrame, classes: bytes, wanted: bytes) -> DataFrame:
    """The matrix entries of all prefixes: ``gram, node, n, place``, without grams that the bitmap rules out."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = w.open_filter(wanted)
        for batch in _likely(batches, classes):
            prefix = batch.column(2)
            grams = prefix.flatten().to_numpy(zero_copy_only=False)
            lengths = np.diff(prefix.offsets.to_numpy())
            row = np.repeat(np.arange(len(batch)), lengths)
            place = np.arange(len(grams)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            kept = np.flatnonzero(w.passes(marked, grams))
            rows = pa.array(row[kept])
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[kept]), batch.column(0).take(rows), batch.column(1).take(rows), pa.array(place[kept])],
                ["gram", "node", "n", "place"])

    return nodes.select("node", "n", "prefix", F.xxhash64("node")).mapInArrow(scan, "gram bigint, node bigint, n bigint, place bigint")


def _possible(a: str, b: str, percent: int) -> Column:
    """Whether two sets that first meet at these places can overlap enough for their sizes."""
    most = F.least(F.col(f"{a}.n") - F.col(f"{a}.place"), F.col(f"{b}.n") - F.col(f"{b}.place"))
    return (100 + percent) * most >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _compare(rows: DataFrame, text: str, width: int, pairs: DataFrame) -> DataFrame:
    """``a, b, n_a, n_b, common, held`` of each pair's whole sets; bit k of ``held``: a has b's k-th n-gram."""
    pairs = materialize(pairs.distinct())
    nodes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    wanted = w.hash_filter(nodes, F.xxhash64("node"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(_likely(batches, wanted), 1):
            sets = list(_sets(batch.column(1), width))
            joined = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), w.list_column(joined.view(np.int64), [len(x) for x in sets])], ["node", "grams"])

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = []
            for k in (2, 3):
                grams = batch.column(k)
                columns.append((grams.flatten().to_numpy(zero_copy_only=False), (grams.offsets.to_numpy() - grams.offsets[0].as_py()).tolist()))
            (a, a_at), (b, b_at) = columns
            held = [np.isin(b[b_at[k]:b_at[k + 1]], a[a_at[k]:a_at[k + 1]], assume_unique=True) for k in range(len(batch))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(a_at)), pa.array(np.diff(b_at)), pa.array([int(x.sum()) for x in held], pa.int64()),
                 pa.array([np.packbits(x).tobytes() for x in held], pa.binary())], ["a", "b", "n_a", "n_b", "common", "held"])

    texts = rows.select("row", F.col(text).cast("string").alias("text"), F.xxhash64("row"))
    sets = materialize(texts.mapInArrow(scan, "node bigint, grams array<bigint>"))
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("grams").alias("a_grams")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("grams").alias("b_grams")), "b"))
    return materialize(both.select("a", "b", "a_grams", "b_grams").mapInArrow(
        overlap, "a bigint, b bigint, n_a bigint, n_b bigint, common bigint, held binary"))


def _linked(compared: DataFrame, percent: int) -> DataFrame:
    return compared.where((100 + percent) * F.col("common") >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _followers_apart(followers: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of one leader's followers in different components that may be similar enough.

    Two followers have at most those n-grams in common that both share with the
    leader, and the smaller number of those that they do not.
    """
    def multiply(block: pd.DataFrame) -> pd.DataFrame:
        x, y = block[block["side"] == 0], block[block["side"] == 1]
        if x.empty or y.empty:
            return pd.DataFrame({"a": [], "b": []})
        incidence = [np.unpackbits(np.stack([np.frombuffer(h, np.uint8) for h in side["held"]]), axis=1).astype(np.float32) for side in (x, y)]
        extra = [(side["n_a"] - side["common"]).to_numpy() for side in (x, y)]
        most = incidence[0] @ incidence[1].T + np.minimum(extra[0][:, None], extra[1])
        enough = (100 + percent) * most >= percent * (x["n_a"].to_numpy()[:, None] + y["n_a"].to_numpy())
        enough &= x["component"].to_numpy()[:, None] != y["component"].to_numpy()
        i, j = np.nonzero(enough)
        return pd.DataFrame({"a": x["a"].to_numpy()[i], "b": y["a"].to_numpy()[j]})

    counts = followers.groupBy("leader").agg(F.count_if("apart").alias("n_apart"), F.count("*").alias("n_all")).where("n_apart > 0")
    rows = followers.join(counts, "leader")
    columns = ["leader", "i", "j", "a", "n_a", "common", "held", "component", "side"]

    def blocks(count: str) -> Column:
        return F.ceil(F.col(count) / BLOCK_ROWS)

    own, other = F.pmod(F.xxhash64("a"), blocks("n_apart")), F.explode(F.sequence(F.lit(0).cast("bigint"), blocks("n_all") - 1))
    left = rows.where("apart").withColumn("i", own).withColumn("j", other).withColumn("side", F.lit(0)).select(columns)
    own, other = F.pmod(F.xxhash64("a"), blocks("n_all")), F.explode(F.sequence(F.lit(0).cast("bigint"), blocks("n_apart") - 1))
    right = rows.withColumn("j", own).withColumn("i", other).withColumn("side", F.lit(1)).select(columns)
    return left.unionByName(right).groupBy("leader", "i", "j").applyInPandas(multiply, "a bigint, b bigint")


def _grouped(rows: DataFrame, doc_id: str, text: str, width: int, percent: int) -> DataFrame:
    """``row, doc_id, n, first`` of each numbered row; ``first`` has the ``doc_id`` and ``row`` that come first in its group."""
    doc_id, text = f"document.`{doc_id}`", f"document.`{text}`"
    signatures = materialize(_signatures(rows, doc_id, text, width, percent, _levels(rows, text, width)))
    own = F.struct(F.isnull("doc_id").alias("missing"), "doc_id", "row")
    classes = materialize(signatures.where("n > 0").groupBy("set_key").agg(F.min("row").alias("node"), F.min(own).alias("first")))
    # A few other members of a class may slip through. They are near duplicates like any others.
    nodes = signatures.where("n > 0").select(F.col("row").alias("node"), "n", "prefix")
    firsts = w.hash_filter(classes, F.xxhash64("node"))

    shared = _prefix_grams(nodes, firsts).groupBy("gram").count().where("count > 1").select("gram")
    shared = materialize(shared)
    entries = materialize(_entries(nodes, firsts, w.hash_filter(shared, F.col("gram"))).join(shared, "gram", "left_semi"))

    leaders = materialize(entries.groupBy("gram").agg(F.min(F.struct("node", "place", "n")).alias("leader")).select("gram", "leader.*"))
    met = entries.alias("x").join(leaders.alias("y"), "gram").where("x.node != y.node").where(_possible("x", "y", percent))
    compared = _compare(rows, text, width, met.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))
    links = _linked(compared, percent)
    groups = connected_components(links, "a", "b")

    def component(df: DataFrame, node: str, name: str) -> DataFrame:
        named = groups.select(F.col("node").alias(node), F.col("component").alias(name))
        return df.join(named, node, "left").withColumn(name, F.coalesce(name, node))

    crowded = compared.groupBy("b").count().where(F.col("count") >= CROWD).select("b")
    followers = component(component(compared.join(crowded, "b"), "a", "component"), "b", "main").withColumnRenamed("b", "leader")
    followers = materialize(followers.withColumn("apart", F.col("component") != F.col("main")))
    dense = _followers_apart(followers, percent)

    labelled = component(entries, "node", "component").join(
        component(leaders.select("gram", F.col("node").alias("leader")), "leader", "main"), "gram")
    follows = followers.select("leader", F.col("a").alias("node"), F.lit(True).alias("follows"))
    labelled = materialize(labelled.join(follows, ["leader", "node"], "left").withColumn("follows", F.coalesce("follows", F.lit(False))))
    sparse = (labelled.where("component != main").alias("x").join(labelled.alias("y"), "gram")
              .where("x.component != y.component and (y.component = y.main or x.node < y.node) and not (x.follows and y.follows)")
              .where(_possible("x", "y", percent)).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))
    more = dense.unionByName(sparse).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.unionByName(_linked(_compare(rows, text, width, more), percent))
    groups = connected_components(links, "a", "b")

    linked = materialize(classes.join(groups, "node"))
    firsts = linked.groupBy("component").agg(F.min("first").alias("group_first"))
    named = linked.join(firsts, "component").select("node", "group_first")
    members = classes.join(named, "node", "left").select("set_key", F.coalesce("group_first", "first").alias("first"))
    return signatures.select("row", "doc_id", "n", "set_key").join(members, "set_key", "left").select(
        "row", "doc_id", "n", F.coalesce("first", own).alias("first"))


def near_duplicates(documents: DataFrame, doc_id="doc_id", text="text", width=5, percent=80) -> DataFrame:
    """One row per text: ``doc_id, n_shingles, component_id``.

    Texts are linked when their n-gram sets share at least ``percent`` of their
    union. ``component_id`` is the smallest id that a chain of links reaches.
    """
    return _grouped(_numbered(documents.select(doc_id, text)), doc_id, text, width, percent).select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("first.doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, doc_id="doc_id", text="text", width=5, percent=80) -> DataFrame:
    """The documents without near duplicates: of each group one with the smallest id stays."""
    rows = _numbered(documents)
    kept = _grouped(rows, doc_id, text, width, percent).where("row = first.row").select("row")
    return rows.join(kept, "row", "left_semi").select("document.*")
