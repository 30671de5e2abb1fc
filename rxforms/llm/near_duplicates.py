"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

A document is the multiset of its runs of five words. Signatures come from
Poisson processes over time and weight, one per shingle and dyadic block of
weights: a signature component is the time of the first point below the
shingle's weight, so two documents agree in a component with a probability
equal to their weighted Jaccard similarity. Bands of components give candidate
pairs, which the texts themselves confirm.

Groups of copies may be huge. Equal texts are one candidate, and documents that
share a band are first compared with the most central of them only; the other
pairs are needed only between those that are not connected by then. These get
much longer sketches, which leave out most pairs that are not alike enough before
any text is read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxforms.llm.arrays import SEPARATOR, Texts, mix, run_hashes, shingles, slices
from rxforms.llm.hash_filter import shared_filter
from rxforms.llm.lineage import settled

SHINGLE_WORDS = 5
BANDS, ROWS = 24, 6
#: Components of a signature. The bands use some; four bits of each make up a sketch of ``SIZE / 16`` integers.
SIZE = 256
#: Components of the sketches of documents that are not connected by then, one bit each.
LONG_SIZE = 2048
#: So many texts get long sketches at a time: short ones take far more room as components than as text.
SKETCHED_TEXTS = 4096


def weighted_shingles(column: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, how often each occurs, and its text, in order of text and shingle."""
    texts = Texts(column)
    starts, ends = texts.runs(SEPARATOR)
    hashes, owners, _ = shingles(run_hashes(texts.bytes, starts, ends), texts.owners(starts), size)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    at = np.flatnonzero(first)
    return hashes[at], np.diff(np.append(at, len(hashes))), owners[at]


def signatures(elements: np.ndarray, weights: np.ndarray, owners: np.ndarray, n: int, size: int) -> np.ndarray:
    """Times of the first points in ``size`` components for each of ``n`` weighted sets; infinite for empty ones.

    A shingle of weight w has points in the blocks [0,1), [1,2), [2,4), ... up
    to w. Points of all components arrive in one stream whose marks name the
    component and the place in the block. A set's streams are followed until
    every component has a point.
    """
    out = np.full((n, size), np.inf)
    total = np.bincount(owners, weights, n)
    streams, width, low, limit, owner = [], [], [], [], []
    for block in range(int(weights.max(initial=0)).bit_length() + 1):
        start, length = (0, 1) if block == 0 else (1 << (block - 1), 1 << (block - 1))
        has = weights > start
        if not has.any():
            break
        streams.append(mix(elements[has] + np.uint64((0xA24BAED4963EE407 * (block + 1)) & (2**64 - 1))))
        width.append(np.full(has.sum(), length))
        low.append(np.full(has.sum(), start))
        limit.append(weights[has])
        owner.append(owners[has])
    if not streams:
        return out
    stream, width, low, limit, owner = map(np.concatenate, (streams, width, low, limit, owner))
    horizon = np.log(100.0 * size) / np.maximum(total, 1)
    flat = out.reshape(-1)
    open_sets = np.ones(n, bool)
    while len(stream):
        at, time, state = np.arange(len(stream)), np.zeros(len(stream)), stream
        while len(at):
            state = state + np.uint64(0x9E3779B97F4A7C15)
            drawn = mix(state)
            time = time - np.log((np.float64(1) + (drawn >> np.uint64(11))) * 2.0**-53) / (size * width[at])
            near = time <= horizon[owner[at]]
            at, time, state, drawn = at[near], time[near], state[near], mix(drawn[near])
            place = low[at] + (drawn >> np.uint64(32)) * 2.0**-32 * width[at]
            counts = place < limit[at]
            component = ((drawn & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
            np.minimum.at(flat, (owner[at] * size + component)[counts], time[counts])
        open_sets &= np.isinf(out).any(1)
        again = open_sets[owner]
        stream, width, low, limit, owner = (x[again] for x in (stream, width, low, limit, owner))
        horizon = horizon * 2
    return out


def _band_hashes(times: np.ndarray) -> np.ndarray:
    bits = np.ascontiguousarray(times[:, : BANDS * ROWS]).view(np.uint64).reshape(len(times), BANDS, ROWS)
    total = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :] * np.uint64(0xD6E8FEB86659FD93)
    for r in range(ROWS):
        total = mix(total + bits[:, :, r])
    return total.view(np.int64)


def _sketches(times: np.ndarray) -> np.ndarray:
    bits = mix(np.ascontiguousarray(times).view(np.uint64)).reshape(len(times), SIZE // 16, 16) & np.uint64(15)
    return np.bitwise_or.reduce(bits << np.arange(0, 64, 4, dtype=np.uint64), axis=2).view(np.int64)


def _differing(left: str, right: str) -> Column:
    """In how many components two sketches differ; one in 16 differences does not show in four bits."""
    total = F.lit(0)
    for i in range(SIZE // 16):
        x = F.get(left, F.lit(i)).bitwiseXOR(F.get(right, F.lit(i)))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        total = total + F.bit_count(x.bitwiseAND(0x1111111111111111))
    return total


def _with_bands(texts: DataFrame) -> DataFrame:
    """``(node, words, bands, sketch)`` for rows of ``(node, text)``; the bands of a text without a word are null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                elements, weights, owners = weighted_shingles(part.column("text"))
                total = np.bincount(owners, weights, part.num_rows).astype(np.int64)
                times = signatures(elements, weights, owners, part.num_rows, SIZE)
                offsets = pa.array(np.arange(len(total) + 1) * BANDS, pa.int32(), mask=np.append(total == 0, False))
                lists = pa.ListArray.from_arrays(offsets, pa.array(_band_hashes(times).ravel()))
                places = pa.array(np.arange(len(total) + 1) * (SIZE // 16), pa.int32())
                sketch = pa.ListArray.from_arrays(places, pa.array(_sketches(times).ravel()))
                columns = [part.column("node"), pa.array(total), lists, sketch]
                yield pa.RecordBatch.from_arrays(columns, ["node", "words", "bands", "sketch"])

    return texts.mapInArrow(run, "node binary, words long, bands array<long>, sketch array<long>")


def _crowded(signed: DataFrame) -> DataFrame:
    """``(node, band, n)`` for the bands that several nodes are in.

    Most bands have a single node. A filter drops these before anything but the
    bands themselves is shuffled.
    """
    counts = signed.select(F.explode("bands").alias("band")).groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    counts = settled(counts)
    crowded = shared_filter(counts, "band")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = batch.column("bands").flatten()
            at = np.flatnonzero(crowded.value.may_hold(bands.to_numpy().view(np.uint64)))
            yield pa.RecordBatch.from_arrays([batch.column("node").take(pa.array(at // BANDS)), bands.take(pa.array(at))], ["node", "band"])

    return signed.select("node", "bands").mapInArrow(run, "node binary, band long").join(counts, "band")


def _texts_of(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """``(node, text)`` once for each of the nodes. Few texts are wanted, and a filter drops most others unshuffled."""
    first_bytes = F.conv(F.hex(F.substring("id", 1, 8)), 16, -10).cast("long")
    wanted = shared_filter(nodes.select(first_bytes.alias("hash")), "hash")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.frombuffer(b"".join(n[:8] for n in batch.column("node").to_pylist()), ">u8").astype(np.uint64)
            yield batch.filter(pa.array(wanted.value.may_hold(starts)))

    near = rows.select("node", "text").mapInArrow(run, "node binary, text string")
    return near.join(nodes.withColumnRenamed("id", "node"), "node", "left_semi").dropDuplicates(["node"])


def _long_bits(column: pa.Array) -> np.ndarray:
    """One bit of each of ``LONG_SIZE`` components of each text, in rows of 64-bit numbers."""
    out = np.empty((len(column), LONG_SIZE // 64), np.int64)
    for start in range(0, len(column), SKETCHED_TEXTS):
        few = column.slice(start, SKETCHED_TEXTS)
        times = signatures(*weighted_shingles(few), len(few), LONG_SIZE)
        bits = mix(times.view(np.uint64)).astype(np.uint8) & 1
        out[start : start + len(few)] = np.packbits(bits, axis=1).view(np.int64)
    return out


def _long_sketches(texts: DataFrame) -> DataFrame:
    """``(node, long_sketch)`` of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                places = pa.array(np.arange(part.num_rows + 1) * (LONG_SIZE // 64), pa.int32())
                sketches = pa.ListArray.from_arrays(places, pa.array(_long_bits(part.column("text")).ravel()))
                yield pa.RecordBatch.from_arrays([part.column("node"), sketches], ["node", "long_sketch"])

    return texts.select("node", "text").mapInArrow(run, "node binary, long_sketch array<long>")


def _alike_at_length(left: str, right: str, threshold: float) -> Column:
    """Whether long sketches allow the similarity: they differ by three standard deviations too many at most."""
    differing = F.aggregate(F.zip_with(left, right, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    miss = (1 - threshold) / 2
    return differing <= LONG_SIZE * miss + 3 * (LONG_SIZE * miss * (1 - miss)) ** 0.5


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts; 0 where a text has no word."""
    n = len(left)
    sides = [weighted_shingles(column) for column in (left, right)]
    elements, weights, owners = (np.concatenate(x) for x in zip(*sides, strict=True))
    total = np.bincount(owners, weights, n)
    order = np.lexsort((elements, owners))
    elements, weights, owners = elements[order], weights[order], owners[order]
    twin = np.flatnonzero((elements[1:] == elements[:-1]) & (owners[1:] == owners[:-1]))
    shared = np.bincount(owners[twin], np.minimum(weights[twin], weights[twin + 1]), n)
    return shared / np.maximum(total - shared, 1)


def _confirmed(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` of nodes ``(a, b)``, with their other columns, whose texts are similar enough."""
    names = pairs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                close = similarities(part.column("text"), part.column("other")) >= threshold
                yield part.select(names).filter(pa.array(close))

    both = pairs.join(texts.select(F.col("node").alias("a"), "text"), "a")
    both = both.join(texts.select(F.col("node").alias("b"), F.col("text").alias("other")), "b")
    return both.select(*names, "text", "other").mapInArrow(run, ", ".join(f"{name} binary" for name in names))


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(id, class)`` for every node: the least id it is linked to, directly or not.

    Every round, a node takes the least class among its neighbours and then
    that class's own class, so chains shorten by half or more. Lineage is cut
    after each round.
    """
    both = settled(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    now = nodes.select("id", F.col("id").alias("class")).join(both.select(F.col("a").alias("id")).distinct(), "id", "left_semi")
    now = settled(now)
    while True:
        seen = both.join(now.select(F.col("id").alias("b"), "class"), "b").groupBy(F.col("a").alias("id")).agg(F.min("class").alias("least"))
        near = now.join(seen, "id").select("id", F.col("class").alias("old"), F.least("class", "least").alias("class"))
        jump = near.select(F.col("id").alias("class"), F.col("class").alias("next"))
        later = settled(near.join(jump, "class").select("id", "old", F.least("class", "next").alias("class")))
        changed = later.where("class <> old").limit(1).count()
        now = later.select("id", "class")
        if not changed:
            break
    return nodes.select("id").join(now, "id", "left").select("id", F.coalesce("class", "id").alias("class"))


def _may_be_similar(left: str, right: str, threshold: float) -> Column:
    """Whether lengths and sketches of two nodes allow the similarity.

    Sketches may differ by three standard deviations more than expected at the
    threshold.
    """
    miss = (1 - threshold) * 15 / 16
    most = SIZE * miss + 3 * (SIZE * miss * (1 - miss)) ** 0.5
    words = F.least(f"{left}.words", f"{right}.words") >= threshold * F.greatest(f"{left}.words", f"{right}.words")
    return words & (_differing(f"{left}.sketch", f"{right}.sketch") <= most)


def _central_pairs(shared: DataFrame, signed: DataFrame, threshold: float) -> DataFrame:
    """Each node with the most central node of every band that it is in.

    That is the one whose bands hold the most nodes in all. There are at most
    ``BANDS`` pairs for a node, however many share its bands.
    """
    central = shared.groupBy("node").agg(F.sum("n").alias("weight"))
    ranked = shared.join(central, "node").select("band", "node", F.struct("weight", "node").alias("rank"))
    top = ranked.groupBy("band").agg(F.max("rank").alias("top"))
    pairs = ranked.join(top, "band").where("top.node <> node")
    pairs = pairs.select(F.least("node", "top.node").alias("a"), F.greatest("node", "top.node").alias("b")).distinct()
    pairs = pairs.join(signed.alias("l"), F.col("a") == F.col("l.node")).join(signed.alias("r"), F.col("b") == F.col("r.node"))
    return pairs.where(_may_be_similar("l", "r", threshold)).select("a", "b")


def _parted_pairs(shared: DataFrame, classes: DataFrame, signed: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs of nodes that share a band but no class, with their classes, if lengths and sketches allow the similarity.

    Only nodes outside their band's largest class look for partners, so a band
    whose nodes are all connected makes no pair. A pair comes from the least
    band that it shares.
    """
    placed = shared.join(classes.withColumnRenamed("id", "node"), "node").select("band", "node", "class")
    sizes = placed.groupBy("band", "class").agg(F.count("*").alias("n"))
    main = sizes.groupBy("band").agg(F.max(F.struct("n", "class")).alias("main"), F.count("*").alias("classes"))
    placed = settled(placed.join(main.where("classes > 1").select("band", F.col("main.class").alias("main")), "band"))
    parted = settled(_long_sketches(texts.join(placed.select("node").distinct(), "node", "left_semi")).join(signed, "node"))
    placed = placed.join(parted, "node")
    left, right = placed.where("class <> main").alias("l"), placed.alias("r")
    pairs = left.join(
        right,
        (F.col("l.band") == F.col("r.band"))
        & (F.col("l.class") != F.col("r.class"))
        & ((F.col("r.class") == F.col("r.main")) | (F.col("l.node") < F.col("r.node")))
        & _may_be_similar("l", "r", threshold)
        & _alike_at_length("l.long_sketch", "r.long_sketch", threshold)
        & (F.array_min(F.array_intersect("l.bands", "r.bands")) == F.col("l.band")),
    )
    ordered = F.col("l.node") < F.col("r.node")
    sides = [(F.col("l.node"), F.col("l.class")), (F.col("r.node"), F.col("r.class"))]
    return pairs.select(
        *[F.when(ordered, x).otherwise(y).alias(name) for name, x, y in (
            ("a", sides[0][0], sides[1][0]), ("b", sides[1][0], sides[0][0]),
            ("class_a", sides[0][1], sides[1][1]), ("class_b", sides[1][1], sides[0][1]),
        )]
    ).distinct()


def _groups(docs: DataFrame, key: str, text: str, threshold: float) -> DataFrame:
    """``(id, node, group)`` for every row: its key, the digest of its text, and the node that names its class."""
    full = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("id"), _node(text).alias("node"), full.alias("text"))
    signed = _with_bands(rows.select("node", "text")).where("words > 0")
    signed = settled(signed.groupBy("node").agg(*[F.first(c).alias(c) for c in ("words", "bands", "sketch")]))
    shared = settled(_crowded(signed))
    nodes = settled(shared.select(F.col("node").alias("id")).distinct())
    texts = settled(_texts_of(nodes, rows))

    first = settled(_central_pairs(shared, signed, threshold))
    classes = settled(connected(nodes, _confirmed(first, texts, threshold)))
    others = _parted_pairs(shared, classes, signed, texts, threshold).join(first, ["a", "b"], "left_anti")
    # Of all links between two classes one is enough.
    links = _confirmed(others, texts, threshold).select(F.col("class_a").alias("a"), F.col("class_b").alias("b")).distinct()
    joined = connected(classes.select(F.col("class").alias("id")).distinct(), links).toDF("class", "group")
    groups = classes.join(joined, "class").select(F.col("id").alias("node"), "group")

    placed = rows.select("id", "node").join(groups, "node", "left")
    return placed.select("id", "node", F.coalesce("group", "node").alias("group"))


def _node(text: str) -> Column:
    """The digest that stands for a text; a null text is an empty one."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """``(key, class)`` for every row: documents linked by similar texts share a class.

    The class is the least key in it. Two texts are linked if their multisets
    of five-word runs have a weighted Jaccard similarity of ``threshold`` or
    more; equal texts always are. A text under five words is one run; null
    texts count as empty, and texts without a word are linked to equal texts
    only. A missing key stays missing, and its row still links others.
    """
    placed = _groups(docs, key, text, threshold)
    least = placed.groupBy("group").agg(F.min("id").alias("class"))
    return placed.join(least, "group").select(F.col("id").alias(key), "class")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document, that of the least key, of each near-duplicate class.

    Rows with one key and one text count as one document, rows with one key and
    different texts as several. Rows without a key stay.
    """
    placed = settled(_groups(docs, key, text, 0.8))
    kept = placed.where("id IS NOT NULL").groupBy("group").agg(F.min(F.struct("id", "node")).alias("kept"))
    copies = placed.join(kept, "group").where("struct(id, node) <> kept").select("id", "node").distinct()
    names = [f"column_{i}" for i in range(len(docs.columns))]
    own = dict(zip(docs.columns, names, strict=True))
    plain = docs.toDF(*names)
    marked = plain.select("*", F.col(own[key]).alias("id"), _node(own[text]).alias("node"))
    # A row without a key has a number of its own here, so that it equals no other.
    alone = F.when(F.col("id").isNull(), F.monotonically_increasing_id()).alias("alone")
    left = marked.join(copies, ["id", "node"], "left_anti").select("*", alone)
    return left.dropDuplicates(["id", "node", "alone"]).select(*names).toDF(*docs.columns)
