"""Words of whole text columns as 64-bit hashes, computed on Arrow buffers.

A batch's texts lie in one UTF-8 buffer, so numpy finds and hashes all words of
a batch without making a Python string. Buffers are worked through in pieces of
a fixed size, cut between words, so memory does not grow with a text's length.

Two different words share a hash with probability about 2**-64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 1 << 18
FILTER_BITS = 24

_CODES = np.arange(256)
LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)
#: Bytes of words made of ASCII letters and digits and everything beyond ASCII.
LETTERS_AND_DIGITS = ((_CODES >= 48) & (_CODES <= 57)) | ((_CODES >= 65) & (_CODES <= 90)) | (
    (_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128)
#: Bytes of words that end only at ASCII white space.
NOT_SPACE = (_CODES != 32) & ((_CODES < 9) | (_CODES > 13))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = np.uint64(0xD6E8FEB86659FD93)


def utf8(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and each text's start; a null text is empty."""
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if array.null_count:
        array = array.fill_null("")
    array = array.cast(pa.large_string())
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64)[array.offset:array.offset + len(array) + 1] if len(array) else np.zeros(1, np.int64)
    if data is None or not len(array):
        return np.zeros(0, np.uint8), np.zeros(len(array) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def hash_runs(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash for each run of bytes; a run ends where the next one starts."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(data))
    powers = np.cumprod(np.full(lengths.max(), _BASE, np.uint64))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(_BYTE_VALUES[data] * powers[place], starts))


def _pieces(data: np.ndarray, inside: np.ndarray):
    low = 0
    while low < len(data):
        high = low + PIECE_BYTES
        while high < len(data) and inside[data[high - 1]] and inside[data[high]]:
            high += 1
        yield low, min(high, len(data))
        low = high


def word_hashes(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A to Z lower-cased, and where each text's words start among them."""
    data, offsets = utf8(texts)
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for low, high in _pieces(data, word_bytes):
        part = data[low:high]
        at = np.flatnonzero(word_bytes[part])
        if not len(at):
            continue
        first = np.empty(len(at), bool)
        first[0] = True
        first[1:] = np.diff(at) > 1
        texts_here = offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, high)] - low
        opening = np.searchsorted(at, texts_here)
        first[opening[opening < len(at)]] = True
        starts = np.flatnonzero(first)
        hashes.append(hash_runs(LOWER[part[at]], starts))
        places.append(at[starts] + low)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of ``width`` consecutive words, for every position that has so many after it."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, np.uint64(width))
    for k in range(width):
        total = total * _BASE + words[k:k + n]
    return mix(total)


def list_column(values: np.ndarray, counts, kind=pa.int64()) -> pa.Array:
    """A list column from concatenated values and each row's count."""
    offsets = np.concatenate([[0], np.cumsum(np.asarray(counts, np.int64))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def hash_filter(df: DataFrame, key: Column) -> bytes:
    """A bitmap of ``2**FILTER_BITS`` bits that marks the low bits of every key.

    Its size does not depend on the number of keys. A full bitmap only lets more
    rows through, so whoever uses it must still join on the keys themselves.
    """
    low = F.pmod(key, F.lit(1 << FILTER_BITS)) + 1  # the bitmap functions count from 1
    blocks = (
        df.select(low.alias("low")).distinct()
        .groupBy(F.bitmap_bucket_number("low").alias("block"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("low")).alias("bits"))
    )
    size = 4096
    out = bytearray((1 << FILTER_BITS) // 8)
    for block, bits in blocks.collect():
        out[(block - 1) * size:block * size] = bits
    return bytes(out)


def open_filter(bits: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little").astype(bool)


def passes(filter_bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys the opened filter lets through."""
    return filter_bits[keys.view(np.int64) & ((1 << FILTER_BITS) - 1)]
