"""Near-duplicate texts found by similarity sketches and confirmed on their full sets.

A sketch has ``BINS`` coordinates. In each round, all n-grams of a text are
hashed anew to a bin and a value, and every bin that is still empty takes the
least value that falls into it. After ``BINS`` rounds, one more round for each
bin hashes all n-grams into it, so that no coordinate stays empty. Large texts
fill all bins in their first round, small ones need a few more. Two sketches
agree in a share of coordinates that is close to the Jaccard similarity of the
sets, with the concentration of independent samples.

Texts meet when their sketches agree in a whole band of coordinates. A meeting
is compared with its first text only, and those pairs are counted on the full
sets. Texts that chains of links join by then need no further comparison. Only
texts that stay apart from their meeting's first one are compared with the
others there, sketch against sketch in blocks, and confirmed in the same way.
Each one's most similar partner comes first, as every link that is found spares
the comparisons between two groups.

At a similarity of 0.85, a pair shares no band with probability 2e-8, and its
sketches agree in a share that is ``SLACK`` too low with probability 3e-8.

Defined results: a text of fewer words than ``width`` has its whole word
sequence as its only n-gram. Null and wordless texts have none and stay alone.
Ids may be null or repeated, as rows are told apart by numbers of their own. A
group is named by its smallest id, and by null only if it has no other. Other
columns are ignored, whatever their names. Texts of any length are read whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.llm import chunks
from pricecast.llm import words as w
from pricecast.llm.components import connected_components
from pricecast.session import materialize

BANDS, BAND_ROWS = 24, 4
BINS = 2 * BANDS * BAND_ROWS
SLACK = 0.17
#: So many texts are compared with one copy of the text that they met.
FOLLOWERS = 1024
BLOCK_ROWS = 2048
PAIRS_AT_ONCE = 1 << 17
_EMPTY = np.uint32(0xFFFFFFFF)
_SEEDS = np.arange(1, 2 * BINS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text as sorted hashes."""
    words, bounds = w.word_hashes(texts, w.NOT_SPACE)
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        found = np.sort(w.shingle_hashes(words[low:high], min(width, high - low))) if high > low else words[:0]
        yield found[np.append(True, found[1:] != found[:-1])] if len(found) else found


def similarity_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` coordinates for each set; an empty set's row says nothing."""
    out = np.full((len(sets), BINS), _EMPTY)
    open_rows = np.flatnonzero([len(s) > 0 for s in sets])
    grams = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(open_rows)), [len(sets[k]) for k in open_rows])
    for k in range(2 * BINS):
        if not len(open_rows):
            break
        hashed = w.mix(grams + _SEEDS[k])
        bins = ((hashed >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64) if k < BINS else k - BINS
        least = np.full(len(open_rows) * BINS, _EMPTY)
        np.minimum.at(least, owner * BINS + bins, np.minimum(hashed.astype(np.uint32), _EMPTY - np.uint32(1)))
        rows = out[open_rows]
        rows = np.where(rows == _EMPTY, least.reshape(rows.shape), rows)
        out[open_rows] = rows
        still_open = (rows == _EMPTY).any(axis=1)
        grams, owner = grams[still_open[owner]], (np.cumsum(still_open) - 1)[owner[still_open[owner]]]
        open_rows = open_rows[still_open]
    return out


def _bands(sketches: np.ndarray) -> np.ndarray:
    keys = np.broadcast_to(_SEEDS[:BANDS], (len(sketches), BANDS))
    for k in range(BAND_ROWS):
        keys = w.mix(keys + sketches[:, k * BANDS:(k + 1) * BANDS].astype(np.uint64))
    return keys


def _signatures(rows: DataFrame, text: str, width: int) -> DataFrame:
    """Set size, a digest of the set, the sketch's lowest bytes and the bands of every text."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks.slices(batch, 1) if len(batch) else ():
                sets = list(shingle_sets(part.column(1), width))
                sketches = similarity_sketches(sets)
                sizes = np.array([len(s) for s in sets])
                short = sketches.astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                     pa.array([s.tobytes() for s in short], pa.binary()), w.list_column(_bands(sketches).ravel().view(np.int64), np.full(len(sets), BANDS))],
                    ["row", "n", "set_key", "sketch", "bands"])

    return rows.select("row", F.col(text).cast("string").alias("text")).mapInArrow(scan, "row bigint, n bigint, set_key binary, sketch binary, bands array<bigint>")


def _similar_sizes(a: str, b: str, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _agreeing(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sizes and sketches allow the similarity."""
    least = BINS * (percent / 100 - SLACK)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, BINS) for k in (2, 3))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).sum(axis=1) >= least))

    def side(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))

    both = pairs.join(side("a"), "a").join(side("b"), "b").where(_similar_sizes("n_a", "n_b", percent))
    return both.select("a", "b", "sketch_a", "sketch_b").mapInArrow(compare, "a bigint, b bigint")


def _sets_of(chosen: DataFrame, rows: DataFrame, text: str, width: int) -> DataFrame:
    """``row, grams`` for the rows in ``chosen``, and for a few others that share their hash bits."""
    wanted = w.hash_filter(chosen, F.xxhash64("row"))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = w.open_filter(wanted)
        for batch in batches:
            found = batch.select([0, 1]).filter(pa.array(w.passes(marked, batch.column(2).to_numpy())))
            for part in chunks.slices(found, 1) if len(found) else ():
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([s.tobytes() for s in shingle_sets(part.column(1), width)], pa.binary())], ["row", "grams"])

    return materialize(rows.select("row", F.col(text).cast("string").alias("text"), F.xxhash64("row").alias("key")).mapInArrow(select, "row bigint, grams binary"))


def _confirmed(pairs: DataFrame, rows: DataFrame, text: str, width: int, percent: int) -> DataFrame:
    """``a, b, distance, linked`` of each pair, from the whole sets of both texts.

    Many texts may be paired with one text ``b``. They are dealt to tasks in
    groups, each with a copy of the set of ``b`` in front, and stream past it.
    """
    pairs = materialize(pairs)
    sets = _sets_of(pairs.select(F.col("a").alias("row")).unionByName(pairs.select(F.col("b").alias("row"))).distinct(), rows, text, width)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = np.zeros(0, np.uint64)
        for batch in batches:
            found = []
            for a, b, grams in zip(*(batch.column(k).to_pylist() for k in range(2)), batch.column(2)):
                grams = np.frombuffer(grams.as_buffer(), np.uint64)
                if a is None:
                    base = grams.copy()
                    continue
                place = np.minimum(np.searchsorted(base, grams), len(base) - 1)
                common = int((base[place] == grams).sum())
                union = len(grams) + len(base) - common
                found.append((a, b, 1 - common / union, 100 * common >= percent * union))
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*found) if found else [[]] * 4, (pa.int64(), pa.int64(), pa.float64(), pa.bool_()))], ["a", "b", "distance", "linked"])

    groups = pairs.groupBy("b").agg(F.ceil(F.count("*") / FOLLOWERS).alias("groups"))
    followers = pairs.join(groups, "b").join(sets.withColumnRenamed("row", "a"), "a").select("a", "b", "grams", F.pmod(F.xxhash64("a"), "groups").alias("group"))
    copies = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("groups") - 1)).alias("group")
    bases = groups.join(sets.withColumnRenamed("row", "b"), "b").select(F.lit(None).cast("bigint").alias("a"), "b", "grams", copies)
    dealt = bases.unionByName(followers).repartition("b", "group").sortWithinPartitions("b", "group", "a")
    return materialize(dealt.select("a", "b", "grams").mapInArrow(count, "a bigint, b bigint, distance double, linked boolean"))


def _pairs_apart(rows: pa.Table, percent: int, least: float, best: bool) -> tuple[np.ndarray, np.ndarray]:
    """The places of each block's pairs whose sketches agree in ``least`` coordinates, or of the ``best`` such pair of each row."""
    block, side, n, component, near, far = (rows[c].to_numpy() for c in ("block", "side", "n", "component", "near", "far"))
    sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(-1, BINS)
    left = np.flatnonzero(side == 0)
    # Rows are sorted by block and side, so the other side of a row's block is one run.
    order = 2 * np.cumsum(np.append(True, block[1:] != block[:-1])) + side
    first, last = (np.searchsorted(order, order[left] + 1, where) for where in ("left", "right"))
    ends, found, low = np.cumsum(last - first), [], 0
    while low < len(left):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + PAIRS_AT_ONCE, "right")))
        count = (last - first)[low:high]
        x = np.repeat(left[low:high], count)
        y = np.arange(len(x)) + np.repeat(first[low:high] - (np.cumsum(count) - count), count)
        able = (component[x] != component[y]) & (100 * np.minimum(n[x], n[y]) >= percent * np.maximum(n[x], n[y]))
        able &= np.maximum(near[x] - far[y], near[y] - far[x]) <= 1 - percent / 100
        x, y = x[able], y[able]
        agreeing = (sketches[x] == sketches[y]).sum(axis=1)
        kept = np.flatnonzero(agreeing >= least)
        if best:
            kept = kept[np.lexsort((-agreeing[kept], x[kept]))]
            kept = kept[np.diff(x[kept], prepend=-1) > 0]
        found.append((x[kept], y[kept]))
        low = high
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (left, left)


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows regrouped so that no block is divided."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        blocks = batch.column(0).to_numpy()
        last = int(np.flatnonzero(blocks == blocks[-1])[0])
        if last or (waiting and waiting[-1].column(0)[0].as_py() != blocks[0]):
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _blocks(members: DataFrame) -> DataFrame:
    """The texts of each band in blocks: those apart from the first one's component on side 0, all on side 1."""
    counts = members.groupBy("band").agg(F.count_if("apart").alias("n_apart"), F.count("*").alias("n_all")).where("n_apart > 0 and n_all > 1")
    rows = members.join(counts, "band")

    def side(chosen: DataFrame, own: str, own_count: str, other: str, other_count: str, number: int) -> DataFrame:
        blocks = F.ceil(F.col(own_count) / BLOCK_ROWS)
        others = F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col(other_count) / BLOCK_ROWS) - 1)
        placed = chosen.select("*", F.pmod(F.xxhash64("node"), blocks).alias(own), F.explode(others).alias(other), F.lit(number).alias("side"))
        return placed.select(F.xxhash64("band", "i", "j").alias("block"), "side", "node", "n", "component", "near", "far", "sketch")

    return side(rows.where("apart"), "i", "n_apart", "j", "n_all", 0).unionByName(side(rows, "j", "n_all", "i", "n_apart", 1))


def _dealt(blocks: DataFrame) -> DataFrame:
    return blocks.repartition("block").sortWithinPartitions("block", "side")


def _best_pairs(blocks: DataFrame, percent: int) -> DataFrame:
    """Each text's most similar partner in another component, if their sketches are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_blocks(batches):
            a, b = (table["node"].to_numpy()[side] for side in _pairs_apart(table, percent, BINS * percent / 100, True))
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])

    return _dealt(blocks).mapInArrow(compare, "a bigint, b bigint").distinct()


def _links_apart(blocks: DataFrame, rows: DataFrame, text: str, width: int, percent: int) -> DataFrame:
    """All links ``a, b`` between components.

    Sketches tell which texts of a block need their full sets. These are brought
    to the block, and every pair that its sketches allow is counted there. So
    pairs are never listed, however many there are in a large group.
    """
    blocks, least = materialize(blocks), BINS * (percent / 100 - SLACK)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_blocks(batches):
            at = np.unique(np.concatenate(_pairs_apart(table, percent, least, False)))
            yield from table.select(["block", "side", "node"]).take(pa.array(at)).to_batches()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_blocks(batches):
            node, n = table["node"].to_numpy(), table["n"].to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in table["grams"].to_pylist()]
            x, y = _pairs_apart(table, percent, least, False)
            a, b = [node[:0]], [node[:0]]
            for low, high in zip(starts := np.flatnonzero(np.diff(x, prepend=-1)), [*starts[1:], len(x)]):
                base = sets[x[low]]
                for part in np.split(y[low:high], range(64, high - low, 64)):
                    grams = np.concatenate([sets[k] for k in part])
                    held = base[np.minimum(np.searchsorted(base, grams), len(base) - 1)] == grams
                    common = np.add.reduceat(held, np.cumsum(n[part]) - n[part], dtype=np.int64)
                    linked = part[100 * common >= percent * (n[part] + n[x[low]] - common)]
                    a.append(np.full(len(linked), node[x[low]]))
                    b.append(node[linked])
            a, b = np.concatenate(a), np.concatenate(b)
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])

    chosen = materialize(_dealt(blocks).mapInArrow(choose, "block bigint, side int, node bigint"))
    sets = _sets_of(chosen.select(F.col("node").alias("row")).distinct(), rows, text, width).withColumnRenamed("row", "node")
    full = blocks.join(chosen, ["block", "side", "node"]).join(sets, "node").select(*blocks.columns, "grams")
    return materialize(_dealt(full).mapInArrow(count, "a bigint, b bigint").distinct())


def near_duplicate_groups(documents: DataFrame, doc_id="doc_id", text="text", width=5, percent=80) -> DataFrame:
    """One row per text: ``doc_id, n_shingles, component_id``.

    Texts are linked when their n-gram sets share at least ``percent`` of their
    union. ``component_id`` is the smallest id that a chain of links reaches.
    """
    rows = materialize(documents.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    signatures = materialize(_signatures(rows, "text", width))
    classes = signatures.where("n > 0").groupBy("set_key").agg(F.min("row").alias("node"))
    members = materialize(signatures.where("n > 0").select("row", "set_key").join(classes, "set_key").select("row", "node"))
    nodes = materialize(signatures.join(members.where("row = node").select("row"), "row").withColumnRenamed("row", "node").drop("set_key"))

    bands = nodes.select("node", F.explode("bands").alias("band"))
    first = bands.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = materialize(bands.join(first, "band"))
    pairs = met.where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    compared = _confirmed(_agreeing(pairs, nodes, percent), rows, "text", width, percent)
    links = compared.where("linked").select("a", "b")

    distances = compared.select(F.col("a").alias("node"), F.col("b").alias("first"), "distance")
    others = materialize(met.where("node != first").join(distances, ["node", "first"], "left").join(nodes.select("node", "n", "sketch"), "node").select(
        "band", "first", "node", "n", "sketch", F.coalesce("distance", F.lit(0.0)).alias("near"), F.coalesce("distance", F.lit(1.0)).alias("far")))

    def apart(links: DataFrame) -> tuple[DataFrame, DataFrame]:
        groups, placed = connected_components(links, "a", "b"), others
        for node, name in (("node", "component"), ("first", "main")):
            named = groups.select(F.col("node").alias(node), F.col("component").alias(name))
            placed = placed.join(named, node, "left").withColumn(name, F.coalesce(name, node))
        return groups, _blocks(placed.withColumn("apart", F.col("component") != F.col("main")))

    best = _confirmed(_best_pairs(apart(links)[1], percent), rows, "text", width, percent)
    links = links.unionByName(best.where("linked").select("a", "b"))
    groups, blocks = apart(links)
    more = _links_apart(blocks, rows, "text", width, percent)
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more), "a", "b")

    named = members.join(groups, "node", "left").select("row", F.coalesce("component", "node").alias("component"))
    listed = rows.select("row", "doc_id").join(signatures.select("row", "n"), "row").join(named, "row", "left").withColumn("component", F.coalesce("component", "row"))
    listed = materialize(listed)
    smallest = listed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return listed.join(smallest, "component").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
