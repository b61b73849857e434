"""Hashes of the words of many texts at a time, and a compact filter for such hashes.

Texts arrive as Arrow columns.  Words are found in their UTF-8 bytes and hashed with array
operations over a bounded window of bytes, so the cost per word is small and memory does not
follow the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes worked on at one time.
WINDOW = 1 << 20
# Bytes of text whose words are held at one time, unless a single text is longer.
SLICE = 2 << 20
# Bytes with A-Z in lower case.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# One random number per byte, the same for a capital and its small letter (A-Z).
CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
CODES[65:91] = CODES[97:123]
STEP = 0x9E3779B97F4A7C15
# Letters, digits and every byte of non-ASCII characters.
ALPHANUMERIC = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


class Words(NamedTuple):
    """The words of a column of texts, in order."""

    hashes: np.ndarray  # uint64
    rows: np.ndarray    # which text each is from
    starts: np.ndarray  # byte positions within that text
    ends: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all bits of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_TABLES: dict[str, np.ndarray] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse (modulo 2**64), for at least n positions."""
    if len(_TABLES.get("up", ())) <= n:
        _TABLES.update(up=_powers(STEP, n), down=_powers(pow(STEP, -1, 1 << 64), n))
    return _TABLES["up"], _TABLES["down"]


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(buffers[2] or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``SLICE`` bytes of text (column number ``text``), or of one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < len(batch):
            before = ends[first - 1] if first else 0
            last = max(int(np.searchsorted(ends, before + SLICE, "right")), first + 1)
            yield batch.slice(first, last - first)
            first = last


def words_of(texts: pa.Array) -> Words:
    """Words (runs of letters and digits, A-Z in lower case) of every text; null counts as empty."""
    data, offsets = _bytes_of(texts)
    found, low = [], 0
    while low < len(data):
        high = min(low + WINDOW, len(data))
        while high < len(data) and ALPHANUMERIC[data[high]]:  # never cut a word
            high += 1
        found.append(_window(data[low:high], offsets[(offsets >= low) & (offsets < high)] - low, low))
        low = high
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2)
    rows = np.searchsorted(offsets, starts, "right") - 1
    return Words(hashes, rows, starts - offsets[rows], ends - offsets[rows])


def _window(data: np.ndarray, firsts: np.ndarray, low: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the words in a stretch of bytes; texts begin at ``firsts``."""
    inside = ALPHANUMERIC[data]
    goes_on = np.concatenate([[False], inside[:-1] & inside[1:]])  # the same word as the byte before
    goes_on[firsts] = False
    starts = np.flatnonzero(inside & ~goes_on)
    ends = np.flatnonzero(inside & ~np.concatenate([goes_on[1:], [False]])) + 1
    up, down = _tables(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(CODES[data] * up[:len(data)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * down[starts]), starts + low, ends + low


def line_starts(texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words that begin a line of a text, and those that begin one after a line without words."""
    data, offsets = _bytes_of(texts)
    at, breaks = np.unique(np.searchsorted(words.starts + offsets[words.rows], np.flatnonzero(data == 10)), return_counts=True)
    texts_begin = np.flatnonzero(np.diff(words.rows, prepend=-1))
    lines, blocks = (np.union1d(x[x < len(words.rows)], texts_begin) for x in (at, at[breaks > 1]))
    return lines, blocks


def runs_of(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of k neighbouring words; runs over the end of a text are included."""
    n = max(len(hashes) - k + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total = total * np.uint64(STEP) + hashes[i:i + n]
    return mixed(total)


def bitmap(hashes: DataFrame, column: str, bits: int) -> DataFrame:
    """(at, word): the 64-bit words that are not zero in a bitmap with one bit per value, by its lowest ``bits`` bits."""
    slot = F.col(column).bitwiseAND(F.lit((1 << bits) - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    return hashes.groupBy(F.shiftright(slot, 6).cast("int").alias("at")).agg(F.bit_or(bit).alias("word"))


def marked(rows: DataFrame, column: str, known: DataFrame, bits: int) -> DataFrame:
    """``rows`` with a column ``marked``: false only if the bigint in ``column`` is certainly not in the bitmap.

    The bitmap has at most 2**(bits - 6) words whatever the data, so it is always sent to every executor.
    """
    slot = F.col(column).bitwiseAND(F.lit((1 << bits) - 1))
    hit = F.getbit("word", slot.bitwiseAND(F.lit(63)).cast("int")) == 1
    return (rows.join(F.broadcast(known), F.shiftright(slot, 6).cast("int") == F.col("at"), "left")
            .withColumn("marked", F.coalesce(hit, F.lit(False))).drop("at", "word"))


class HashFilter:
    """A bitmap of fixed size that tells which hashes are certainly absent from a set.

    It answers True for every hash in the set, and for others with a chance that grows with the
    set; a join must follow.  Its size does not depend on the data.
    """

    def __init__(self, bitmap: np.ndarray) -> None:
        self.bitmap, self.mask = bitmap, np.uint64(64 * len(bitmap) - 1)

    @classmethod
    def of(cls, hashes: DataFrame, column: str, bits: int = 24) -> HashFilter:
        """Filter of all values of a bigint column, combined on the executors into 2**bits bits."""
        parts = bitmap(hashes, column, bits).toArrow()
        words = np.zeros(1 << (bits - 6), np.int64)
        words[parts["at"].to_numpy()] = parts["word"].to_numpy()
        return cls(words.view(np.uint64))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes & self.mask
        return (self.bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
