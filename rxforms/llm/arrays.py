"""Texts as numpy arrays: words, their hashes and word shingles, batch by batch.

Functions that run inside Spark tasks work on slices of about a megabyte of
UTF-8, so a task's memory does not depend on the size of its partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 1 << 20
_SPACE_BYTES = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]
SEPARATOR = np.zeros(256, bool)
SEPARATOR[_SPACE_BYTES] = True
#: ASCII letters in lower case, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, _MASK, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


class Texts:
    """UTF-8 bytes of several texts with the offsets that separate them."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "") if column.null_count else column
        column = column.cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset)
        data = column.buffers()[2]
        self.bytes = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def runs(self, outside: np.ndarray, breaks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of bytes that ``outside`` does not mark; no run spans two texts."""
        inside = ~outside[self.bytes]
        cut = self.offsets if breaks is None else breaks
        cut = cut[(cut > 0) & (cut < len(inside))]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        first[cut] = inside[cut]
        last[cut - 1] = inside[cut - 1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def owners(self, starts: np.ndarray) -> np.ndarray:
        """Index of the text that holds each of the ascending positions."""
        return np.repeat(np.arange(len(self)), np.diff(np.searchsorted(starts, self.offsets)))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pack(numbers: np.ndarray) -> bytes:
    """Non-negative whole numbers as bytes: all lowest bytes, then all next ones, as far as the greatest number needs.

    High bytes are mostly zero then and stand together, so they take little room once compressed.
    """
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(numbers, "<u8").view(np.uint8).reshape(-1, 8).T[:width]
    return bytes([width]) + planes.tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The numbers that :func:`pack` was given."""
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, : data[0]] = planes.T
    return out.view("<u8").reshape(-1)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = max(n, 2 * SLICE_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, recode: np.ndarray | None = None) -> np.ndarray:
    """64-bit hash of each run of bytes, equal for equal bytes wherever they stand.

    A running sum of byte values times powers of a constant gives every run's
    polynomial at once. Runs are taken in slices, so only their hashes grow
    with the data.
    """
    values = _BYTE_VALUES if recode is None else _BYTE_VALUES[recode]
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(starts, low + SLICE_BYTES)))
        high = ends[j - 1]
        up, down = _power_tables(int(high - low) + 1)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * up[: high - low], out=total[1:])
        at = starts[i:j] - low
        out[i:j] = (total[ends[i:j] - low] - total[at]) * down[at]
        i = j
    return mix(out)


def shingles(words: np.ndarray, owners: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of one text, their texts and first word indexes.

    A text with fewer words, but at least one, has one shingle of all its words.
    """
    if not len(words):
        return words, owners, np.zeros(0, np.int64)
    factors = [np.uint64(pow(_BASE, 2 * k + 3, 1 << 64)) for k in range(size)]
    lengths = np.bincount(owners)
    ends = np.cumsum(lengths)
    total = words * factors[0]
    for k in range(1, min(size, len(words))):
        total[:-k] += words[k:] * factors[k]
    whole = np.ones(len(words), bool)
    for k in range(1, size):
        whole[ends[lengths >= k] - k] = False
    for short in np.flatnonzero((lengths > 0) & (lengths < size)):
        first = ends[short] - lengths[short]
        whole[first] = True
        total[first] = sum((words[first + k] * factors[k] for k in range(lengths[short])), np.uint64(0))
    at = np.flatnonzero(whole)
    return mix(total[at]), owners[at], at


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Pieces of a batch that hold about ``limit`` bytes of text, or one text if that is longer."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, before + limit, "right")))
        yield batch.slice(start, end - start)
        start = end


def with_text_columns(
    docs: DataFrame, text: str, compute: Callable[[pa.Array], dict[str, object]], fields: list[StructField]
) -> DataFrame:
    """``docs`` with columns that ``compute`` derives from the texts, in Arrow batches.

    Existing columns named like a new one, in any case, are replaced.
    """
    new = {f.name.lower() for f in fields}
    if text.lower() in new:
        raise ValueError(f"the text column {text!r} has the name of a computed column")
    kept = docs.select(*[f"`{c}`" for c in docs.columns if c.lower() not in new])
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                made = compute(part.column(text))
                columns = [c if isinstance(c := made[n], pa.Array) else pa.array(c) for n in names]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *names])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *fields]))
