"""Vectorised helpers over Arrow text columns: byte views, words and rolling hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Bytes of text that array code handles at once; a longer document is handled alone.
SLICE_BYTES = 1 << 21

# Words for lexical matching: ASCII letters and digits, and every character beyond ASCII.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

# Words separated by white space only.
NON_SPACE_BYTES = np.ones(256, dtype=bool)
NON_SPACE_BYTES[[0x20, *range(0x09, 0x0E)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

# Rolling hash: sum of VALUE[byte] * BASE**position, modulo 2**64.
BASE = 0x9E3779B97F4A7C15
VALUE = np.random.default_rng(20).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def annotate(df: DataFrame, column: str, added: list[T.StructField], compute: Callable[[pa.Array], list]) -> DataFrame:
    """``df`` with more columns, computed from its text column ``column`` batch by batch.

    ``compute`` gets the Arrow column and returns one array per field of ``added``.
    """
    at = df.columns.index(column)
    types = [_arrow_type(f.dataType) for f in added]
    schema = T.StructType([*df.schema.fields, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [x if isinstance(x, pa.Array) else pa.array(x, type=t) for x, t in zip(compute(batch.column(at)), types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], names=schema.names)

    return df.mapInArrow(run, schema)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each text; a null text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in groups of about ``size`` bytes: first row, bytes, offsets."""
    data, offsets = text_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = min(max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1), rows)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of each text (one more at the end).

    ``kind`` marks the bytes that words consist of; no word crosses two texts.
    """
    inside = kind[data]
    n = len(inside)
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < n]
    starts[edges] = inside[edges]
    edges = offsets[1:][offsets[1:] > 0] - 1
    ends[edges] = inside[edges]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


class Rolling:
    """Hashes of any substrings of one byte or integer sequence."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        if len(Rolling.powers) <= len(values):
            size = max(1 << 16, 2 * len(values))
            for name, base in (("powers", BASE), ("inverses", pow(BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(Rolling, name, np.cumprod(steps))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * Rolling.powers[: len(values)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * Rolling.inverses[starts])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return Rolling(VALUE[data])(starts, ends)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... (``count`` numbers) for every pair, in one array."""
    total = int(counts.sum())
    if not total:
        return np.zeros(0, np.int64)
    first = np.cumsum(counts) - counts
    return np.arange(total) - np.repeat(first, counts) + np.repeat(starts, counts)


def counts_between(marks: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of ``marks`` between neighbouring ``edges``."""
    sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return sums[edges[1:]] - sums[edges[:-1]]
