"""Word and shingle hashes of whole Arrow string columns, computed with numpy.

A Spark task hands over its texts as one Arrow array.  Its UTF-8 buffer is
mapped through a 256-entry byte table (case folding, separators) and hashed
word by word without a Python loop over words.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20
SEPARATORS = bytes([0x20, *range(0x09, 0x0E)])
LINE_END = 0x0A

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_HASHED_BYTES = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _constants(n: int, seed: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return mix(np.arange(1, n + 1, dtype=np.uint64) * _BASE + np.uint64(seed)) | np.uint64(1)


_BYTE_VALUES = _constants(256, 11)
_POSITION_FACTORS = _constants(64, 23)


def byte_table(lower: bool = True, spaces: bytes = SEPARATORS, digits_alike: bool = False) -> np.ndarray:
    """Byte mapping: A-Z to lower case, ``spaces`` to blank, digits to ``0``."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    if digits_alike:
        table[48:58] = 48
    table[list(spaces)] = SPACE
    return table


PLAIN_WORDS = byte_table()
#: Also treats ASCII punctuation as blank, so that "end." and "end" are one word.
BARE_WORDS = byte_table(spaces=SEPARATORS + bytes(c for c in range(33, 127) if not chr(c).isalnum()))


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``max_bytes`` of text each, at least one row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        done = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, done + max_bytes, side="right")))
        yield batch.slice(at, end - at)
        at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets of each text in them."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(offsets) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the index of the first word at each offset.

    ``data`` has blanks for separators; no word crosses an offset.
    """
    inside = data != SPACE
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    first, last = inside.copy(), inside.copy()
    if len(data) > 1:
        first[1:] &= ~inside[:-1] | cut[1:-1]
        last[:-1] &= ~inside[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, _HASHED_BYTES)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(cls, name, np.multiply.accumulate(powers))
        return cls.up, cls.down


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; equal spans have equal hashes wherever they lie."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        origin = starts[at]
        end = max(at + 1, int(np.searchsorted(ends, origin + _HASHED_BYTES, side="right")))
        part = data[origin:ends[end - 1]]
        up, down = _Powers.get(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * up[:len(part)], out=sums[1:])
        s, e = starts[at:end] - origin, ends[at:end] - origin
        out[at:end] = (sums[e] - sums[s]) * down[s]
        at = end
    return mix(out)


def word_hashes(texts: pa.Array, table: np.ndarray = PLAIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts in order, and the word range of each text."""
    data, offsets = text_bytes(texts)
    data = table[data]
    starts, ends, bounds = word_spans(data, offsets)
    return span_hashes(data, starts, ends), bounds


def sequence_hashes(words: np.ndarray, positions: list[int]) -> np.ndarray:
    """Hash, for each start, of the words at the given distances from it."""
    n = max(0, len(words) - max(positions))
    total = np.zeros(n, np.uint64)
    for factor, p in zip(_POSITION_FACTORS, positions):
        total += words[p:p + n] * factor
    return mix(total)


def shingle_sets(texts: pa.Array, width: int, table: np.ndarray = PLAIN_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the word shingles of each text.

    A text with fewer words than ``width`` has its whole word sequence as its
    one shingle; a text without words has none.
    """
    words, bounds = word_hashes(texts, table)
    shingles = sequence_hashes(words, list(range(width)))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            yield np.unique(shingles[a:b - width + 1])
        elif b > a:
            short = words[a:b] * _POSITION_FACTORS[:b - a]
            yield mix(np.add.reduce(short, keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)


def list_array(parts: list[np.ndarray], dtype=np.int64) -> pa.ListArray:
    """Arrow list column of numpy arrays; unsigned 64-bit values keep their bits."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    values = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(dtype) if len(values) else values.astype(dtype)))
