"""Spelling variants of words: pairs one edit apart, and the form each variant stands for.

Words are compared on a reduced alphabet first.  Every letter becomes one of
``SYMBOLS`` symbols, so a word has few possible neighbours one edit away: all of
them are generated and joined to the reduced vocabulary.  Two words one edit
apart are reduced to words at most one edit apart, so no pair is missed; pairs
that only look alike when reduced are ruled out on the original spellings.

An edit works both ways, so a pair of reduced words is generated once: the
longer one gives the shorter by a deletion (the other's insertion), and of two
equally long ones the greater gives the smaller by a replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachwatch.llm.text_blocks import TextBlock, gather_runs, text_blocks, texts_from_bytes
from breachwatch.sources.tables import materialize

#: Symbols of the reduced alphabet.  More symbols mean more neighbours a word and fewer chance candidates.
SYMBOLS = 8
#: Base of the polynomial that numbers reduced words modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def letter_runs(block: TextBlock, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of at least ``min_chars`` of the letters A-Z, a-z and U+00C0 to U+00FF."""
    data = block.data
    lead = data == 0xC3  # the first of the two bytes of every letter from U+00C0 to U+00FF
    letter = np.zeros(len(data) + 2, bool)
    letter[1:-1] = ((data | 32) >= 97) & ((data | 32) <= 122) | lead
    letter[2:-1] |= lead[:-1]
    cut = np.zeros(len(data) + 1, bool)
    cut[block.offsets] = True
    starts = np.flatnonzero(letter[1:] & (cut | ~letter[:-1]))
    ends = np.flatnonzero(letter[:-1] & (cut | ~letter[1:]))
    wide = np.flatnonzero(lead)
    chars = ends - starts - np.searchsorted(wide, ends) + np.searchsorted(wide, starts)
    return starts[chars >= min_chars], ends[chars >= min_chars]


def document_words(docs: DataFrame, min_chars: int = 7) -> DataFrame:
    """``doc_id`` and ``word`` for every run of at least ``min_chars`` letters, with A-Z in lower case.

    A NULL text has no words; a repeated row counts each time.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for block in text_blocks(batch.column(1)):
                starts, ends = letter_runs(block, min_chars)
                bytes_ = block.lowered().data[gather_runs(starts, ends - starts)]
                words = texts_from_bytes(bytes_, np.concatenate(([0], np.cumsum(ends - starts))))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + block.owner(starts))), words], ["doc_id", "word"])
                row += len(block)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {id_type}, word string")


def vocabulary(words: DataFrame, min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """Distinct words of at least ``min_chars`` characters and their number ``n`` of at least ``min_count``."""
    return (words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def neighbour_keys(words: pa.Array, symbols: int = SYMBOLS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the reduced words, and of what they generate with the index of the word it comes from.

    A word generates itself, what is left by one deletion, and what one
    replacement by a smaller symbol gives, each once.
    """
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(codes)) - starts[owner]
    symbol = (codes % symbols + 1).astype(np.uint64)
    powers = np.full(int(lengths.max(initial=0)) + 1, BASE, np.uint64)
    powers[0] = 1
    weight = np.cumprod(powers, dtype=np.uint64)[place]
    before = np.concatenate((np.zeros(1, np.uint64), np.cumsum(symbol * weight, dtype=np.uint64)))
    whole = before[starts + lengths] - before[starts]

    head = before[:-1] - before[starts[owner]]
    deleted = head + (whole[owner] - head - symbol * weight) * np.uint64(INVERSE)
    first = (place == 0) | (symbol != np.concatenate((symbol[:1], symbol[:-1])))  # one deletion of a run of equal symbols

    less = symbol.astype(np.int64) - 1
    at = np.repeat(np.arange(len(codes)), less)
    down = (np.arange(len(at)) - np.repeat(np.cumsum(less) - less, less) + 1).astype(np.uint64)
    replaced = whole[owner[at]] - down * weight[at]
    return (whole.view(np.int64), np.concatenate((whole, deleted[first], replaced)).view(np.int64),
            np.concatenate((np.arange(len(words)), owner[first], owner[at])))


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """Every pair of words one inserted, deleted or replaced character apart, once, as ``a``, ``a_n``, ``b``, ``b_n``.

    ``words`` has distinct non-empty words ``word`` with their counts ``n``.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("shape", pa.array(neighbour_keys(batch.column(0), symbols)[0]))

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes, keys, owners = neighbour_keys(batch.column(0), symbols)
            for first in range(0, len(keys), 1 << 16):
                own = owners[first:first + (1 << 16)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(own)), batch.column(1).take(pa.array(own)), pa.array(shapes[own]),
                     pa.array(keys[first:first + (1 << 16)])], ["a", "a_n", "a_shape", "shape"])

    words = words.select("word", "n").where("word <> ''")
    asked = words.mapInArrow(generate, "a string, a_n long, a_shape long, shape long")
    once = (F.col("shape") != F.col("a_shape")) | (F.col("word") < F.col("a"))
    return (asked.join(words.mapInArrow(number, "word string, n long, shape long"), "shape")
            .where(once & (F.levenshtein("a", "word", 1) == 1))
            .select("a", "a_n", F.col("word").alias("b"), F.col("n").alias("b_n")))


def spelling_forms(words: DataFrame, ratio: int = 10, symbols: int = SYMBOLS) -> DataFrame:
    """The form and root of every word, with its number of near words.

    ``words`` has distinct words ``word`` with their counts ``n``, as
    :func:`vocabulary` gives them.  A word's ``form`` is its most frequent near
    word (of equally frequent ones the smallest) if that is at least ``ratio``
    times as frequent as the word itself, else NULL.  Its ``root`` is where
    following forms ends; a word without form is its own root.  An empty table
    gives no rows.
    """
    words = materialize(words.select("word", "n"), "vocabulary")
    both = F.array(F.struct(F.col("a").alias("word"), (-F.col("b_n")).alias("less"), F.col("b").alias("other")),
                   F.struct(F.col("b").alias("word"), (-F.col("a_n")).alias("less"), F.col("a").alias("other")))
    best = (near_words(words, symbols).select(F.inline(both)).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct("less", "other")).alias("best")))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    forms = materialize(words.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.other")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n")), "forms")
    roots = final_forms(forms.where("form is not null").select("word", "form"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def final_forms(forms: DataFrame) -> DataFrame:
    """Where each ``word`` ends when ``form`` is followed on and on, as ``root``.

    Each round replaces every target by the target's own, so a chain of any
    length takes a number of rounds that is the logarithm of its length.
    Forms must not lead in a circle.
    """
    reached = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialize(reached.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached
