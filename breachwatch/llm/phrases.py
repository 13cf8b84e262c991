"""Phrases of two and three words that occur together more often than apart, best first.

A phrase is scored by ``a * a / (l * r)`` in millionths, where ``a`` counts the
phrase and ``l`` and ``r`` its two parts; of the two ways to cut three words
the lower score counts.  Scores are whole numbers, so ties are exact.

All words and word pairs are counted first.  Three words are never more frequent
than the pairs inside them, so a pair's count, divided by that of its first (or
last) word, bounds the score of every phrase that begins (or ends) with it.  Only
pairs whose bound reaches a language's current threshold are grown by a word.  The
threshold is the score that the best pairs of the language reach; if, after
growing, too few phrases at or above it are left, it is lowered and the language
takes another round.  A language is settled once it has as many phrases as
asked for, or all its pairs have been grown.

Words are known by 64-bit hashes that include the language, and pairs by those
of both their words.  Which pairs may grow is told to the workers by bitmaps of a
fixed size; where two pairs share a bit, a few phrases are counted in vain.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachwatch.llm.text_blocks import TextBlock, gather_runs, mix, span_hashes, text_blocks, texts_from_bytes
from breachwatch.sources.tables import load, materialize

#: Characters that separate words, and those that no phrase reaches across.
BLANKS, BREAKS = b" \t", b".,;:!?\n\v\f\r"
IS_BREAK = np.isin(np.arange(256), list(BREAKS))
IS_WORD = ~np.isin(np.arange(256), list(BLANKS + BREAKS))
UNIT = 1_000_000
#: Bits of a bitmap of pairs.
BITMAP_BITS = 1 << 24
#: Bits in one row of a bitmap, as Spark's bitmap functions cut it.
ROW_BITS = 1 << 15


def block_words(block: TextBlock, languages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, hash and piece of every word; words of one piece have no break between them."""
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = IS_WORD[block.data]
    cut = np.zeros(len(block.data) + 1, bool)
    cut[block.offsets] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    owner = block.owner(starts)
    breaks = np.flatnonzero(IS_BREAK[block.data])
    pieces = np.searchsorted(breaks, starts) + owner  # both only grow, so no two pieces have the same number
    return starts, ends, mix(span_hashes(block.data, starts, ends) ^ languages[owner]), pieces


def counted(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct row first occurs, and how often."""
    order = np.lexsort(columns)
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([c[order][1:] != c[order][:-1] for c in columns])
    firsts = np.flatnonzero(new)
    return order[firsts], np.diff(np.append(firsts, len(order)))


def lowered_blocks(batch: pa.RecordBatch) -> Iterator[tuple[TextBlock, np.ndarray, pa.Array]]:
    """Blocks of texts with A-Z in lower case, a hash of each text's language, and the languages."""
    coded = batch.column(1).dictionary_encode()
    hashes = np.array([zlib.crc32(name.encode()) << 32 | len(name) for name in coded.dictionary.to_pylist()], np.uint64)
    of_row, row = mix(hashes)[coded.indices.to_numpy()] if len(batch) else hashes, 0
    for block in text_blocks(batch.column(0)):
        yield block.lowered(), of_row[row:row + len(block)], batch.column(1).slice(row, len(block))
        row += len(block)


def corpus(docs: DataFrame) -> DataFrame:
    return docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))


def word_counts(docs: DataFrame) -> DataFrame:
    """``key``, ``lang``, ``word`` and count ``n`` of every word of every language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, languages, names in lowered_blocks(batch):
                starts, ends, keys, _ = block_words(block, languages)
                at, n = counted(keys)
                lengths = (ends - starts)[at]
                words = texts_from_bytes(block.data[gather_runs(starts[at], lengths)], np.concatenate(([0], np.cumsum(lengths))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[at].view(np.int64)), names.take(pa.array(block.owner(starts[at]))), words, pa.array(n)],
                    ["key", "lang", "word", "n"])

    found = corpus(docs).mapInArrow(count, "key long, lang string, word string, n long")
    return found.groupBy("key", "lang", "word").agg(F.sum("n").alias("n"))


def pair_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first ^ (second >> np.uint64(9))) & np.uint64(BITMAP_BITS - 1)


def pair_slot(first: Column, second: Column) -> Column:
    """The bit that stands for a pair of words, as :func:`pair_slots` finds it."""
    return first.bitwiseXOR(F.shiftrightunsigned(second, 9)).bitwiseAND(F.lit(BITMAP_BITS - 1))


def pair_counts(docs: DataFrame) -> DataFrame:
    """Count ``a`` of every pair of neighbouring words ``w1`` and ``w2``, by their keys."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, languages, _ in lowered_blocks(batch):
                _, _, keys, pieces = block_words(block, languages)
                here = np.flatnonzero(pieces[1:] == pieces[:-1])
                w1, w2 = keys[here], keys[here + 1]
                at, n = counted(w2, w1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(w1[at].view(np.int64)), pa.array(w2[at].view(np.int64)), pa.array(n)], ["w1", "w2", "a"])

    return corpus(docs).mapInArrow(count, "w1 long, w2 long, a long").groupBy("w1", "w2").agg(F.sum("a").alias("a"))


def triple_counts(docs: DataFrame, bitmaps: dict[str, np.ndarray]) -> DataFrame:
    """Count ``a`` of the three-word phrases ``w1``, ``w2``, ``w3`` that may matter.

    They begin with a pair in the bitmap ``begin`` and end with one in ``end``,
    or hold a pair in ``decide`` and have both pairs in ``frequent``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = lambda name, slots: bitmaps[name][slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1 > 0
        for batch in batches:
            for block, languages, _ in lowered_blocks(batch):
                _, _, keys, pieces = block_words(block, languages)
                here = np.flatnonzero(pieces[2:] == pieces[:-2])
                w1, w2, w3 = keys[here], keys[here + 1], keys[here + 2]
                head, tail = pair_slots(w1, w2), pair_slots(w2, w3)
                grown = marked("begin", head) & marked("end", tail)
                deciding = (marked("decide", head) | marked("decide", tail)) & marked("frequent", head) & marked("frequent", tail)
                w1, w2, w3 = (w[grown | deciding] for w in (w1, w2, w3))
                at, n = counted(w3, w2, w1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(w[at].view(np.int64)) for w in (w1, w2, w3)] + [pa.array(n)], ["w1", "w2", "w3", "a"])

    return (corpus(docs).mapInArrow(count, "w1 long, w2 long, w3 long, a long")
            .groupBy("w1", "w2", "w3").agg(F.sum("a").alias("a")))


def cut_score(a: Column, l: Column, r: Column) -> Column:
    """``a * a / (l * r)`` in millionths, rounded down, exact for counts up to 10**16."""
    wide = lambda c: c.cast("decimal(16,0)")
    return F.call_function("div", wide(a) * wide(a) * F.lit(UNIT).cast("decimal(7,0)"), wide(l) * wide(r))


def pair_bitmaps(pairs: DataFrame, marks: dict[str, Column]) -> dict[str, np.ndarray]:
    """For each named condition, a bitmap of the pairs that meet it; its size doesn't depend on their number."""
    slot = pair_slot(F.col("w1"), F.col("w2")) + 1
    named = F.explode(F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in marks.items()]), lambda m: m.isNotNull()))
    rows = (pairs.select(named.alias("name"), slot.alias("slot"))
            .groupBy("name", F.bitmap_bucket_number("slot").alias("row"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).toLocalIterator())
    bitmaps = {name: np.zeros((BITMAP_BITS // ROW_BITS, ROW_BITS // 8), np.uint8) for name in marks}
    for r in rows:
        bitmaps[r["name"]][r["row"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return {name: bits.ravel() for name, bits in bitmaps.items()}


def score_at_rank(scored: DataFrame, rank: int) -> DataFrame:
    """The score that each language's ``rank`` best rows reach; 0 where there are fewer.

    Scores are whole numbers of at most a million, which bounds the rows of a language.
    """
    levels = scored.groupBy("lang", "score").agg(F.count(F.lit(1)).alias("rows"))
    down = Window.partitionBy("lang").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (levels.withColumn("rows", F.sum("rows").over(down)).groupBy("lang")
            .agg(F.coalesce(F.max(F.when(F.col("rows") >= rank, F.col("score"))), F.lit(0)).alias("least")))


def phrases(docs: DataFrame, top: int = 2000, min_count: int = 10, cover_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of every language.

    ``docs`` has ``text`` and ``lang``; NULL texts are empty, a NULL language
    counts as ``und``, and a repeated row counts each time.  A phrase occurs at
    least ``min_count`` times.  A pair is dropped if a phrase of three words
    around it has at least ``cover_percent`` of its count.  Phrases go by score,
    then count, then text; ``l`` and ``r`` are the counts of the two parts and
    ``n`` that of all words of the language.  An empty table gives no rows.
    """
    every = materialize(word_counts(docs), "words")
    totals = every.groupBy("lang").agg(F.sum("n").alias("n"))
    words = every.where(F.col("n") >= min_count)
    first = words.select(F.col("key").alias("w1"), "lang", F.col("n").alias("l"))
    second = words.select(F.col("key").alias("w2"), F.col("n").alias("r"))
    pairs = materialize(pair_counts(docs).where(F.col("a") >= min_count).join(first, "w1").join(second, "w2")
                        .withColumn("score", cut_score(F.col("a"), F.col("l"), F.col("r"))), "pairs")
    settled, rank, open_ = [], top, pairs
    while True:
        least = materialize(score_at_rank(open_, rank), "thresholds")
        open_ = open_.drop("least").join(F.broadcast(least), "lang")
        # Half a millionth less than the threshold, so that rounding never rules out a phrase.
        reaches = lambda part: F.lit(float(UNIT)) * F.col("a") / F.col(part) >= F.col("least") - 0.5
        bitmaps = pair_bitmaps(open_, {"begin": reaches("l"), "end": reaches("r"), "decide": F.col("score") >= F.col("least"),
                                       "frequent": F.lit(True)})
        found = materialize(grown_phrases(open_, triple_counts(docs, bitmaps), min_count, cover_percent), "phrases")
        done = materialize(least.join(found.groupBy("lang").agg(F.count(F.lit(1)).alias("found")), "lang", "left")
                           .where((F.col("least") == 0) | (F.col("found") >= top)).select("lang"), "settled")
        settled.append(found.join(F.broadcast(done), "lang"))
        open_ = open_.join(F.broadcast(done), "lang", "left_anti")
        if open_.isEmpty():
            break
        rank *= 4
    chosen = settled[0]
    for part in settled[1:]:
        chosen = chosen.unionByName(part)
    return ranked_phrases(chosen, words, totals, top)


def grown_phrases(pairs: DataFrame, triples: DataFrame, min_count: int, cover_percent: int) -> DataFrame:
    """Phrases at or above their language's threshold ``least``, without the pairs that longer ones cover."""
    head = pairs.select("lang", "least", "w1", "w2", F.col("a").alias("a12"), F.col("l").alias("n1"))
    tail = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("a23"), F.col("r").alias("n3"))
    triples = materialize(triples.where(F.col("a") >= min_count).join(head, ["w1", "w2"]).join(tail, ["w2", "w3"]), "triples")
    cut = lambda l, r: F.struct(cut_score(F.col("a"), F.col(l), F.col(r)).alias("score"), F.col(l).alias("l"), F.col(r).alias("r"))
    early, late = cut("n1", "a23"), cut("a12", "n3")
    lower = F.when(late["score"] < early["score"], late).otherwise(early)
    long = (triples.withColumn("cut", lower).where(F.col("cut.score") >= F.col("least"))
            .select("lang", "w1", "w2", "w3", "a", "cut.l", "cut.r", "cut.score"))
    covers = lambda part: F.lit(100) * F.col("a") >= F.lit(cover_percent) * F.col(part)
    covered = (triples.where(covers("a12")).select("w1", "w2")
               .union(triples.where(covers("a23")).select("w2", "w3")).distinct())
    short = pairs.where(F.col("score") >= F.col("least")).join(covered, ["w1", "w2"], "left_anti")
    return long.unionByName(short.select("lang", "w1", "w2", F.lit(None).cast("long").alias("w3"), "a", "l", "r", "score"))


def ranked_phrases(found: DataFrame, words: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """The best phrases with their words and rank."""
    for part in ("w1", "w2", "w3"):
        found = found.join(words.select(F.col("key").alias(part), F.col("word").alias(f"{part}_text")), part, "left")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (found.withColumn("phrase", F.concat_ws(" ", "w1_text", "w2_text", "w3_text"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of every language of the corpus whose words belong together most."""
    return phrases(load(spark, tables_dir, "documents"))
