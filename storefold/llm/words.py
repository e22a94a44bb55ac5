"""Words of many texts at once: numpy over the bytes of an Arrow column.

A word is a run of bytes outside ``[\\x20\\x09-\\x0D]``, and A-Z count as a-z.
Each word becomes a 64-bit hash, so corpus statistics never carry strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = 1 << 20
STEP = 0x9E3779B97F4A7C15
_U = np.uint64


class Words(NamedTuple):
    """``hashes`` of all words in order; text ``i`` has those from ``first[i]`` up to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@cache
def _letters(alphanumeric: bool) -> np.ndarray:
    """A random value for each byte of a word, 0 for bytes between words; equal for both cases of a letter."""
    values = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
    values[65:91] = values[97:123]
    between = np.zeros(256, bool)
    between[[9, 10, 11, 12, 13, 32]] = True
    if alphanumeric:
        between[:128] = [not chr(b).isalnum() for b in range(128)]
    values[between] = 0
    return values


_powers: dict[str, np.ndarray] = {}


def _power_table(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of STEP and of its inverse modulo 2**64, grown to ``length`` entries."""
    if not _powers or len(_powers["up"]) < length:
        for name, base in (("up", STEP), ("down", pow(STEP, -1, 2**64))):
            table = np.full(max(length, 2 * CHUNK), _U(base))
            table[0] = 1
            _powers[name] = np.cumprod(table)
    return _powers["up"], _powers["down"]


def small_batches(batches: Iterator[pa.RecordBatch], most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batches cut into some of at most ``most`` bytes of ``text`` each; a longer text is alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64))
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes end to end, and where each begins (one more entry than texts); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    begin = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[begin[0] : begin[-1]], begin - begin[0]


def words_of(column: pa.Array | pa.ChunkedArray, alphanumeric: bool = False) -> Words:
    """The words of each text. ``alphanumeric``: ASCII punctuation separates words, too."""
    data, begin = text_bytes(column)
    letters = _letters(alphanumeric)
    inside = (letters != 0)[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = begin[:-1][begin[:-1] < len(data)]
    starts[edges] = inside[edges]
    starts = np.flatnonzero(starts)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, np.searchsorted(starts, low + CHUNK))
        high = starts[to] if to < len(starts) else len(data)
        up, down = _power_table(high - low)
        own = starts[at:to] - low
        hashes[at:to] = np.add.reduceat(letters[data[low:high]] * up[: high - low], own) * down[own]
        at = to
    return Words(mix(hashes), np.searchsorted(starts, begin))
