"""Find benchmark items inside documents.

Each window of a document that is as long as an item gets a SimHash fingerprint
of its word shingles. If two 64-bit fingerprints differ in at most 15 bits, one
of their four 16-bit blocks differs in at most 3. Each item is therefore listed
under all values that close to its blocks, and an equality join on blocks finds
every window within the radius. The exact weighted similarity of the shingles
then decides.

Only windows with enough item shingles can be similar to an item. A bitmap of
fixed size tells them apart, so most texts need no fingerprint at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxforms.llm.arrays import LOWER, SEPARATOR, Texts, mix, run_hashes, shingles, slices
from rxforms.llm.lineage import settled

SHINGLE_WORDS = 5
BITMAP_BITS = 1 << 24
BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 4, 16, 3
#: Two fingerprints this close agree in a block but for ``BLOCK_RADIUS`` bits.
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
_NEAR = np.array([sum(1 << b for b in bits) for n in range(BLOCK_RADIUS + 1) for bits in combinations(range(BLOCK_BITS), n)])


def _text_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of each text in order, repeats included, their texts and first words among all; ASCII case is ignored."""
    texts = Texts(column)
    starts, ends = texts.runs(SEPARATOR)
    return shingles(run_hashes(texts.bytes, starts, ends, LOWER), texts.owners(starts), SHINGLE_WORDS)


def fingerprint(shingle_runs: np.ndarray) -> np.ndarray:
    """64-bit SimHash of each row of shingles: every bit is the majority of that bit over the row; a tie is 0."""
    out = np.zeros(len(shingle_runs), np.uint64)
    for bit in range(64):
        ones = ((shingle_runs >> np.uint64(bit)) & np.uint64(1)).sum(1)
        out |= (2 * ones > shingle_runs.shape[1]).astype(np.uint64) << np.uint64(bit)
    return out


def _bits(hashes: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Place in the bitmap of a shingle of items with ``length`` shingles; length 0 stands for any item."""
    return (mix(hashes + np.uint64(0x9FB21C651E98DF25) * np.asarray(length, np.uint64)) & np.uint64(BITMAP_BITS - 1)).view(np.int64)


def _marked(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bitmap[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values.view(np.int64)))


def _items(benchmark: DataFrame, key: str, text: str) -> DataFrame:
    """``(item, size, print, shingles, bits)`` of every item with a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, owner, _ = _text_shingles(part.column("text"))
                sizes = np.bincount(owner, minlength=part.num_rows)
                some = np.flatnonzero(sizes)
                prints = np.concatenate([fingerprint(x[None, :]) for x in np.split(hashes, np.cumsum(sizes[some])[:-1])]) if len(some) else hashes
                bits = np.column_stack([_bits(hashes, 0), _bits(hashes, sizes[owner])]).ravel()
                yield pa.RecordBatch.from_arrays(
                    [part.column("item").take(pa.array(some)), pa.array(sizes[some]), pa.array(prints.view(np.int64)), _lists(hashes, sizes[some]), _lists(bits, 2 * sizes[some])],
                    ["item", "size", "print", "shingles", "bits"],
                )

    rows = benchmark.select(F.col(key).alias("item"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["item"].dataType.simpleString()
    return rows.mapInArrow(run, f"item {kind}, size long, print long, shingles array<long>, bits array<long>")


def _bitmap(items: DataFrame) -> np.ndarray:
    """Which places hold a shingle of an item; always ``BITMAP_BITS / 8`` bytes, whatever the number of items."""
    bit = items.select(F.explode("bits").alias("place")).select((F.col("place") + 1).alias("bit"))
    parts = bit.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    out = np.zeros((BITMAP_BITS // 32768, 4096), np.uint8)
    for row in parts.toLocalIterator():
        out[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def _windows(hashes: np.ndarray, bitmap: np.ndarray, sizes: np.ndarray, threshold: float) -> Iterator[tuple[int, int]]:
    """``(start, end)`` of the windows of one text that may be similar to an item.

    Of windows that overlap, those with the most item shingles stand.
    """
    n = len(hashes)
    for size in sizes[sizes * threshold <= n]:
        width = min(int(size), n)
        total = np.concatenate([[0], np.cumsum(_marked(bitmap, _bits(hashes, size)))])
        held = total[width:] - total[:-width]
        enough = held >= threshold * (width + size) / (1 + threshold) - 1e-9
        around = np.concatenate([[0], held, [0]])
        for start in np.flatnonzero(enough & (held >= around[:-2]) & (held >= around[2:])):
            yield int(start), int(start) + width


def _document_windows(docs: DataFrame, bitmap: np.ndarray, sizes: np.ndarray, threshold: float) -> DataFrame:
    """``(id, start, content, print, shingles)``: windows worth comparing; ``content`` is a hash of the shingles."""
    least = threshold * sizes.min(initial=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, owner, word = _text_shingles(part.column("text"))
                hits = np.bincount(owner[_marked(bitmap, _bits(hashes, 0))], minlength=part.num_rows)
                found = []
                for i in np.flatnonzero((hits > 0) & (hits >= least)):
                    low, high = np.searchsorted(owner, [i, i + 1])
                    found += [(i, word[low + a] - word[low], hashes[low + a : low + b]) for a, b in _windows(hashes[low:high], bitmap, sizes, threshold)]
                if found:
                    runs = [f[2] for f in found]
                    order = [mix(r + np.arange(len(r), dtype=np.uint64)).sum(dtype=np.uint64) for r in runs]
                    prints = np.concatenate([fingerprint(r[None, :]) for r in runs])
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column("id").take(pa.array([f[0] for f in found])),
                            pa.array([int(f[1]) for f in found], pa.int64()),
                            pa.array(np.array(order, np.uint64).view(np.int64)),
                            pa.array(prints.view(np.int64)),
                            _lists(np.concatenate(runs), np.array([len(r) for r in runs])),
                        ],
                        ["id", "start", "content", "print", "shingles"],
                    )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, start long, content long, print long, shingles array<long>")


def _similar(pairs: DataFrame, threshold: float) -> DataFrame:
    """``(content, item, similarity)`` of the pairs whose shingle multisets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = []
            for a, b in zip(batch.column("shingles"), batch.column("others"), strict=True):
                (x, n), (y, m) = (np.unique(s.values.to_numpy(), return_counts=True) for s in (a, b))
                _, i, j = np.intersect1d(x, y, True, True)
                shared = np.minimum(n[i], m[j]).sum()
                values.append(shared / (n.sum() + m.sum() - shared))
            score = np.array(values, float)
            out = pa.RecordBatch.from_arrays([batch.column("content"), batch.column("item"), pa.array(score)], ["content", "item", "similarity"])
            yield out.filter(pa.array(score >= threshold))

    kind = pairs.schema["item"].dataType.simpleString()
    return pairs.select("content", "item", "shingles", "others").mapInArrow(run, f"content long, item {kind}, similarity double")


def _block(print_: str, k: int):
    return F.shiftrightunsigned(print_, k * BLOCK_BITS).bitwiseAND((1 << BLOCK_BITS) - 1)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    threshold: float = 0.8,
) -> DataFrame:
    """``(key, item_key, start_word, similarity)``: each item that a document holds, at its best place.

    A document holds an item if the five-word runs of one of its windows, as
    long as the item, have a weighted Jaccard similarity of ``threshold`` or
    more with the item's. Of equally good places the first counts. A document
    shorter than an item is one window. A text of one to four words is one run;
    null and empty texts hold nothing and are held by nothing.
    """
    items = settled(_items(benchmark, item_key, item_text))
    sizes = np.array(sorted(r["size"] for r in items.select("size").distinct().collect()), np.int64)
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    windows = settled(_document_windows(rows, _bitmap(items), sizes, threshold))

    distinct = windows.groupBy("content").agg(F.first("print").alias("print"), F.first("shingles").alias("shingles"))
    blocks = F.array(*[F.struct(F.lit(k).alias("k"), _block("print", k).alias("block")) for k in range(BLOCKS)])
    near = F.array(*[F.lit(int(x)).cast("long") for x in _NEAR])
    listed = items.select("item", F.col("print").alias("item_print"), F.inline(blocks))
    listed = listed.select("item", "item_print", "k", F.explode(near).alias("flip"), "block")
    listed = listed.select("item", "item_print", "k", F.col("block").bitwiseXOR(F.col("flip")).alias("block"))
    close = distinct.select("content", "print", F.inline(blocks)).join(listed, ["k", "block"])
    close = close.where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS).select("content", "item").distinct()
    pairs = close.join(distinct, "content").join(items.select("item", F.col("shingles").alias("others")), "item")
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best")
    held = windows.select("id", "start", "content").join(_similar(pairs, threshold), "content").groupBy("id", "item").agg(best)
    return held.select(
        F.col("id").alias(key), F.col("item").alias(item_key), (-F.col("best.before")).alias("start_word"), "best.similarity"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item. Rows without a key stay."""
    held = find_benchmark_items(docs, benchmark, key, text).select(key).distinct()
    return docs.join(held, key, "left_anti").select(*docs.columns)
