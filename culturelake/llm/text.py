"""Words, hashes and Arrow batches of text columns.

The helpers work on whole batches with numpy: words are found by byte class,
hashed with a polynomial over their bytes, and windows of words are hashed with a
second polynomial over the word hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

#: Text bytes that a task holds as numpy arrays at once; a longer text is one slice.
SLICE_BYTES = 1 << 21

#: Words of letters and digits, lower-cased: any byte but ASCII digits, letters and non-ASCII separates.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Words between white space, unchanged.
PLAIN = bytes(32 if b == 32 or 9 <= b <= 13 else b for b in range(256))

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd ``base`` and of its inverse modulo 2**64, ``count`` at least."""
    if base not in _powers or len(_powers[base][0]) < count:
        size = max(count, 1 << 16)
        tables = []
        for factor in (base, pow(base, -1, 1 << 64)):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers[base] = tuple(tables)
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hashes of ``values[start:end]`` for ascending ranges."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """Words of several texts: text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def of_text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def joined(self, first: int, last: int) -> bytes:
        """Words ``first`` to ``last`` (exclusive) joined by one space."""
        return b" ".join([self.data[s:e] for s, e in zip(self.starts[first:last], self.ends[first:last])])


def hash_words(texts: Sequence[bytes], table: bytes) -> Words:
    """Split texts into words after translating their bytes; byte 32 separates words."""
    data = b" ".join([*texts, b""]).translate(table) if texts else b""
    raw = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(raw != 32, prepend=False))
    starts, ends = edges[0::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):  # a block of words at a time, as the hash takes eight bytes for each byte
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + SLICE_BYTES)))
        at = starts[first]
        block = raw[at : ends[last - 1]].astype(np.uint64)
        hashes[first:last] = range_hashes(block, starts[first:last] - at, ends[first:last] - at, _BYTE_BASE)
        first = last
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)]))
    return Words(data, starts, ends, hashes, bounds)


def window_hashes(words: Words, size: int, salt: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of every window of ``size`` words that lies in one text."""
    n = len(words.hashes)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    text_end = np.repeat(words.bounds[1:], np.diff(words.bounds))
    first = np.flatnonzero(np.arange(size, n + size) <= text_end)
    values = mix(words.hashes + np.uint64(salt)) if salt else words.hashes
    up, down = powers(_WORD_BASE, n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * up[:n], dtype=np.uint64, out=sums[1:])
    return first, mix((sums[first + size] - sums[first]) * down[first])


def text_slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut a batch into runs of rows with about ``size`` text bytes; null texts are empty."""
    texts = pc.fill_null(batch.column(column).cast(pa.binary()), b"")
    total = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        before = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, before + size, side="right")))
        yield batch.slice(first, last - first), texts.slice(first, last - first).to_pylist()
        first = last


def append_columns(
    df: DataFrame, text: str, fields: Sequence[StructField], start: Callable[[], Callable[[list[bytes]], list[pa.Array]]]
) -> DataFrame:
    """Append columns computed from a text column, a slice of rows at a time.

    ``start()`` runs once per task and returns the function from UTF-8 texts to one
    array per field.  Columns of ``df`` that have a new column's name are replaced.
    """
    kept = df.drop(*[f.name for f in fields if f.name.lower() != text.lower()])
    names = [*kept.columns, *[f.name for f in fields]]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part, texts in text_slices(batch, text):
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(texts)], names=names)

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *fields]))
