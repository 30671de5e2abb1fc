"""Find phrases whose words stand together more often than chance would have it.

Texts are cut into pieces at punctuation and line ends, and phrases of two to
five words are counted within pieces.

A frequent phrase holds no rare words, pairs or triples. So words are counted by
their hashes first, then pairs and triples of frequent words, then all phrases that
hold no rare ones. Counts travel packed, as gaps between ascending hashes, in a few
bytes each. Only then are the frequent phrases spelled out. Each is taken from one
text, or a few: those with the lowest draw, which depends on phrase and text alone.
So the rows with text follow the number of frequent phrases, not the number of tasks
that meet them. Where all occurrences of a phrase stand in one longer phrase, only the
longer one is kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxforms.llm.arrays import LOWER, Texts, mix, pack, run_hashes, slices, unpack
from rxforms.llm.hash_filter import HashFilter
from rxforms.llm.lineage import settled

LONGEST = 5
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, 0x09]] = True
_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = True
_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
SLICE_BYTES = 4 << 20
#: Hashes are counted by their first 32 bits, in ranges that share the first nine.
PLACE_BITS, RANGE_BITS = 32, 9
_RANGE = 1 << (PLACE_BITS - RANGE_BITS)
#: A task adds up its phrases until they take so much room.
HELD_BYTES = 32 << 20


class _Pieces:
    """The words of several texts, with a hash each and whether the next word stands in the same piece."""

    def __init__(self, batch: pa.RecordBatch):
        texts = Texts(batch.column("text"))
        outside = _SPACES | _BREAKS
        self.starts, self.ends = texts.runs(outside)
        languages = batch.column("lang").dictionary_encode()
        self.names = languages.dictionary
        seeds = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in self.names.to_pylist()]
        self.language = languages.indices.to_numpy(zero_copy_only=False)[texts.owners(self.starts)]
        seed = np.array(seeds, np.uint64)[self.language] if len(seeds) else np.zeros(0, np.uint64)
        self.words = run_hashes(texts.bytes, self.starts, self.ends, LOWER) + seed
        marks = np.flatnonzero(_BREAKS[texts.bytes])
        piece = np.searchsorted(marks, self.starts) + texts.owners(self.starts)
        self.joined = piece[1:] == piece[:-1]
        self.pairs = mix(self.words[:-1] * _FIRST + self.words[1:] * _SECOND)
        self.triples = mix(self.pairs[:-1] * _FIRST + self.words[2:] * _SECOND)
        self.bytes, self.outside = texts.bytes, outside
        # A text is told from others by the sum over its pairs of words, whatever texts stand around it.
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.pairs)])
        ends = np.searchsorted(self.starts, texts.offsets)
        self.origin = np.repeat(sums[ends[1:] - 1] - sums[np.minimum(ends[:-1], len(sums) - 1)], np.diff(ends))

    def text(self) -> pa.Array:
        """The words in lower case."""
        offsets = np.zeros(len(self.starts) + 1, np.int64)
        np.cumsum(self.ends - self.starts, out=offsets[1:])
        letters = LOWER[self.bytes[~self.outside[self.bytes]]]
        return pa.LargeStringArray.from_buffers(len(self.starts), pa.py_buffer(offsets), pa.py_buffer(letters))


def _by_range(hashes: np.ndarray, bits: int, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes], list[bytes]]:
    """Ascending hashes of so many bits and their counts, packed by range: the ranges, where they are cut, gaps and counts."""
    starts = np.arange(1 << RANGE_BITS, dtype=np.uint64) << np.uint64(bits - RANGE_BITS)
    cuts = np.append(np.searchsorted(hashes, starts), len(hashes))
    held = np.flatnonzero(np.diff(cuts))
    gaps = [pack(np.diff(hashes[cuts[r] : cuts[r + 1]], prepend=starts[r])) for r in held]
    return held, cuts, gaps, [pack(counts[cuts[r] : cuts[r + 1]]) for r in held]


def _hash_counts(frequent=None, groups=None) -> Callable:
    """Counts of words by their hashes; given the frequent ones, of pairs and triples of those.

    Given the frequent pairs too, counts of the words in them. A row has those of one slice of text in one range of hashes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                pieces = _Pieces(part)
                if frequent is None:
                    hashes = mix(pieces.words)
                elif groups is not None:
                    pairs = pieces.joined & groups.value.may_hold(pieces.pairs)
                    within = np.zeros(len(pieces.words), bool)
                    within[:-1] |= pairs
                    within[1:] |= pairs
                    hashes = mix(pieces.words[within])
                else:
                    often = frequent.value.may_hold(mix(pieces.words))
                    pairs = pieces.joined & often[1:] & often[:-1]
                    hashes = np.concatenate([pieces.pairs[pairs], pieces.triples[pairs[1:] & pairs[:-1]]])
                places, n = np.unique(hashes >> np.uint64(64 - PLACE_BITS), return_counts=True)
                held, _, gaps, counts = _by_range(places, PLACE_BITS, n)
                columns = [pa.array(held, pa.int32()), pa.array(gaps, pa.binary()), pa.array(counts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["range", "gaps", "counts"])

    return run


def _frequent_hashes(least: int) -> Callable:
    """The hashes counted ``least`` times or more, with zeros for the bits not counted by; rows come in order of range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for at, same in groupby(rows, itemgetter(0)):
            # Fresh zeros take no time or memory where nothing is counted.
            total, often = np.zeros(_RANGE, np.int64), []
            for _, gaps, counts in same:
                places, n = np.cumsum(unpack(gaps).astype(np.int64)), unpack(counts).astype(np.int64)
                before = total[places]
                total[places] = before + n
                often.append(places[(before < least) & (before + n >= least)])
            hashes = (np.concatenate(often) + at * _RANGE).astype(np.uint64) << np.uint64(64 - PLACE_BITS)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], ["hash"])

    return run


def _phrases(pieces: _Pieces, words: HashFilter, groups: HashFilter) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First words, hashes and draws of the phrases of one word, of two and so on that hold nothing rare."""
    pairs, triples = np.zeros(len(pieces.words), bool), np.zeros(len(pieces.words), bool)
    pairs[:-1] = pieces.joined & groups.may_hold(pieces.pairs)
    triples[:-2] = pairs[:-2] & pairs[1:-1] & groups.may_hold(pieces.triples)
    first = np.flatnonzero(words.may_hold(mix(pieces.words)))
    hashes = mix(pieces.words[first] * _FIRST)
    for k in range(1, LONGEST + 1):
        # The length in bits of a random number: half of the texts have the greatest, a quarter the next one.
        draws = np.frexp((mix(hashes ^ pieces.origin[first]) >> np.uint64(11)).astype(float))[1].astype(np.uint8)
        yield first, hashes, draws
        if k < LONGEST:
            going = pairs[first] if k == 1 else triples[first + k - 2]
            first = first[going]
            hashes = mix(hashes[going] + pieces.words[first + k] * _SECOND)


def _added(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ascending hashes with the sum of their counts and their lowest draw."""
    hashes, counts, draws = (np.concatenate(column) for column in zip(*parts, strict=True))
    order = np.argsort(hashes)
    hashes = hashes[order]
    at = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    return hashes[at], np.add.reduceat(counts[order], at), np.minimum.reduceat(draws[order], at)


def _count_phrases(frequent) -> Callable:
    """Counts and lowest draws of phrases by their hashes. A task adds up those of all its slices, as far as they fit into ``HELD_BYTES``."""

    def packed(hashes: np.ndarray, counts: np.ndarray, draws: np.ndarray) -> pa.RecordBatch:
        held, cuts, gaps, sums = _by_range(hashes, 64, counts)
        lowest = [draws[cuts[r] : cuts[r + 1]].tobytes() for r in held]
        columns = [pa.array(held, pa.int32()), *(pa.array(column, pa.binary()) for column in (gaps, sums, lowest))]
        return pa.RecordBatch.from_arrays(columns, ["range", "gaps", "counts", "draws"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                found = _phrases(_Pieces(part), *frequent.value)
                held = [_added([*held, *((hashes, np.ones(len(hashes), np.int64), draws) for _, hashes, draws in found)])]
                if sum(column.nbytes for column in held[0]) > HELD_BYTES:
                    yield packed(*held.pop())
        for sums in held:
            yield packed(*sums)

    return run


def _mark(hashes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    return mix(hashes + draws * _FIRST)


def _frequent_phrases(least: int) -> Callable:
    """Hash and count of the phrases counted ``least`` times or more, and a mark of their lowest draw; rows come in order of range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for at, same in groupby(rows, itemgetter(0)):
            start, parts = np.uint64(at << (64 - RANGE_BITS)), []
            for _, gaps, counts, draws in same:
                parts.append((np.cumsum(unpack(gaps)) + start, unpack(counts).astype(np.int64), np.frombuffer(draws, np.uint8)))
                if len(parts) > 1000:
                    parts = [_added(parts)]
            hashes, counts, draws = _added(parts)
            often = counts >= least
            columns = [hashes[often].view(np.int64), counts[often], _mark(hashes, draws)[often].view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["hash", "a", "mark"])

    return run


def _spell(frequent) -> Callable:
    """Texts of the phrases with a known mark, once for each task, and the number of all words of a language under the empty phrase."""
    names = ["lang", "phrase", "hash", "n"]

    def spelled(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words, groups, marks = frequent.value
        pieces = _Pieces(part)
        text, languages = pieces.text(), pieces.names.cast(pa.string())
        for k, (first, hashes, draws) in enumerate(_phrases(pieces, words, groups), 1):
            mark = _mark(hashes, draws)
            known = marks.may_hold(mark) & marks.may_hold(mark << np.uint64(32))
            hashes, at = np.unique(hashes[known], return_index=True)
            first = first[known][at]
            columns = [text.take(pa.array(first + i)) for i in range(k)]
            phrases = pc.binary_join_element_wise(*columns, pa.scalar(" ", pa.large_string())).cast(pa.string())
            language = languages.take(pa.array(pieces.language[first]))
            yield pa.RecordBatch.from_arrays([language, phrases, pa.array(hashes.view(np.int64)), pa.nulls(len(first), pa.int64())], names)
        total = pa.array(np.bincount(pieces.language, minlength=len(languages)))
        yield pa.RecordBatch.from_arrays([languages, pa.array([""] * len(languages), pa.string()), pa.nulls(len(languages), pa.int64()), total], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                rows = pa.Table.from_batches([*held, *spelled(part)]).group_by(names[:3], use_threads=False).aggregate([("n", "sum")])
                held = rows.select([*names[:3], "n_sum"]).rename_columns(names).to_batches()
                if rows.nbytes > HELD_BYTES:
                    yield from held
                    held = []
        yield from held

    return run


def phrase_counts(docs: DataFrame, least: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang``, ``phrase``, its number of words ``size`` and count ``a``, for all that occur ``least`` times or more.

    Single words are among them if they are part of a longer one; the empty phrase has the number of all words.
    """
    read = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    share = docs.sparkSession.sparkContext.broadcast

    def added(counts: DataFrame, add: Callable, columns: str) -> DataFrame:
        return counts.repartition("range").sortWithinPartitions("range").mapInArrow(add, columns)

    def frequent(*known) -> HashFilter:
        counts = read.mapInArrow(_hash_counts(*known), "range int, gaps binary, counts binary")
        return HashFilter(added(counts, _frequent_hashes(least), "hash long"), "hash")

    words = share(frequent())
    groups = share(frequent(words))
    # Most frequent words are in no frequent pair, so no phrase needs their counts.
    filters = frequent(words, groups), groups.value
    counts = read.mapInArrow(_count_phrases(share(filters)), "range int, gaps binary, counts binary, draws binary")
    counted = settled(added(counts, _frequent_phrases(least), "hash long, a long, mark long"))
    # Both halves of a mark are looked up, so that hardly any other passes.
    marks = HashFilter(counted.select(F.explode(F.array("mark", F.shiftleft("mark", 32))).alias("mark")), "mark")
    texts = read.mapInArrow(_spell(share((*filters, marks))), "lang string, phrase string, hash long, n long")
    spelled = texts.groupBy("lang", "phrase", "hash").agg(F.sum("n").alias("n")).join(counted, "hash", "left")
    size = F.length("phrase") - F.length(F.replace("phrase", F.lit(" "))) + 1
    return spelled.select("lang", "phrase", size.alias("size"), F.coalesce("a", "n").alias("a")).where("a IS NOT NULL")


def mine_collocations(docs: DataFrame, least: int = 100, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much oftener they occur than their parts suggest.

    For a phrase with ``a`` occurrences, cut into parts with ``l`` and ``r``, the score
    is ``1000 * a * n / (l * r)``, rounded down; ``n`` is the number of all words of
    the language. The cut with the lowest score counts, the first of equal ones. A
    phrase that never occurs outside a longer one (of five words at most) is left out.

    A missing language is ``und``, a missing text is empty, and an empty table gives
    no rows. Repeated texts count each time. Other columns are ignored.
    """
    counts = settled(phrase_counts(docs, least, text, lang))
    phrases = counts.where((F.col("size") > 1) & (F.col("phrase") != ""))
    head, tail = F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)")
    whole_flow = (
        phrases.where("size > 2")
        .select("lang", "a", F.explode(F.array(head, tail)).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    branching = phrases.join(whole_flow, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a").drop("longer")
    cuts = branching.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    sides = F.expr("array(struct(true AS first, substring_index(phrase, ' ', cut) AS part), struct(false AS first, substring_index(phrase, ' ', cut - size) AS part))")
    parts = cuts.select("lang", "phrase", "a", "cut", F.inline(sides))
    part_counts = counts.select("lang", F.col("phrase").alias("part"), F.col("a").alias("f"))
    both = (
        parts.join(part_counts, ["lang", "part"])
        .groupBy("lang", "phrase", "a", "cut")
        .agg(F.max(F.when(F.col("first"), F.col("f"))).alias("l"), F.max(F.when(~F.col("first"), F.col("f"))).alias("r"))
    )
    totals = counts.where("phrase = ''").select("lang", F.col("a").alias("n"))
    # Whole numbers of up to 38 digits: the products can pass 64 bits.
    score = F.expr("(CAST(a AS DECIMAL(17, 0)) * CAST(n AS DECIMAL(17, 0)) * 1000) DIV (CAST(l AS DECIMAL(17, 0)) * CAST(r AS DECIMAL(17, 0)))")
    lowest = (
        both.join(totals, "lang")
        .select("lang", "phrase", "a", "n", F.struct(score.alias("score"), "cut", "l", "r").alias("by_cut"))
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min("by_cut").alias("by_cut"))
        .select("lang", "phrase", "a", "by_cut.l", "by_cut.r", "n", "by_cut.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
