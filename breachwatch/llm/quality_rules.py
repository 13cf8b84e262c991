"""Quality rules, line first: bad lines go, then documents that lost too much of their text.

Every line is judged by rules on its punctuation, on signs of navigation and
on boilerplate phrases.  Lines that fail are removed, and a document is
rejected when the removed lines held more than a set share of its characters.
Two plain conditions on the whole document come first: it needs a minimum of
words, and at most half of them may lie in repeated word triples.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachwatch.llm.text_blocks import (
    TextBlock, join_hashes, mix, per_block, span_hashes, sums_between, texts_from_bytes)
from breachwatch.sources.tables import load

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
STOPS = np.isin(np.arange(256), list(b".,;:!?)\"'"))
UPPER = np.isin(np.arange(256), np.arange(65, 91))
LETTER = UPPER | np.isin(np.arange(256), np.arange(97, 123))

#: Phrases that mark a short line as page boilerplate (compared in lower case).
BOILERPLATE_PHRASES = (
    "all rights reserved", "cookie policy", "privacy policy", "terms of use", "terms of service",
    "use of cookies", "enable javascript", "lorem ipsum", "click here", "read more", "sign up", "log in",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the verdict on the document."""

    #: Words that a document needs.
    min_words: int = 50
    #: Greatest share of words inside repeated word triples.
    max_repeated: float = 0.5
    #: Greatest share of a document's word characters that removed lines may hold.
    max_removed: float = 0.5
    #: Greatest share of markup and currency signs among a line's characters.
    max_symbols: float = 0.1
    #: Greatest number of ``!`` and ``?`` for each word of a line.
    max_exclaimed: float = 0.5
    #: Greatest share of capitals among a line's ASCII letters, in lines of at least ``long_line`` words.
    max_capitals: float = 0.6
    #: Greatest share of ``|`` separators among a line's words.
    max_separators: float = 0.2
    #: Greatest share of words equal to one of the three before them, in lines of at least ``long_line`` words.
    max_echoes: float = 0.5
    #: Words from which a line counts as long; one without any punctuation is then a menu, not prose.
    long_line: int = 12
    #: Words up to which a boilerplate phrase condemns a line.
    short_line: int = 20


BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that occur more than once."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    marks = np.zeros(len(keys), bool)
    marks[order] = same[1:] | same[:-1]
    return marks


def _failed_lines(block: TextBlock, rules: LineRules) -> np.ndarray:
    """Marks the lines that break a rule."""
    data, (starts, ends, _) = block.data, block.line_spans
    count = lambda table: sums_between(np.take(table, data), starts, ends)
    word_starts, word_ends = block.word_spans
    first, last = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    words = last - first
    per_word = np.maximum(words, 1)
    bars = (data[word_starts] == 124) & (word_ends - word_starts == 1)
    echo = np.zeros(len(word_starts), bool)
    for back in (1, 2, 3):
        echo[back:] |= block.word_hashes[back:] == block.word_hashes[:-back]
    is_long = words >= rules.long_line
    failed = count(SYMBOLS) > rules.max_symbols * np.maximum(ends - starts, 1)
    failed |= sums_between(bars, first, last) > rules.max_separators * per_word
    exclaimed = sums_between((data == 33) | (data == 63), starts, ends)
    failed |= (exclaimed > rules.max_exclaimed * per_word) & (words > 2)
    failed |= is_long & (count(UPPER) > rules.max_capitals * np.maximum(count(LETTER), 1))
    failed |= is_long & (count(STOPS) == 0) & (data < 128)[starts]
    failed |= is_long & (sums_between(echo, first, last) > rules.max_echoes * per_word)
    lowered = block.lowered().data.tobytes()
    for phrase in BOILERPLATE_PHRASES:
        at = lowered.find(phrase.encode())
        while at >= 0:
            line = int(np.searchsorted(starts, at, side="right")) - 1
            failed[line] |= words[line] <= rules.short_line
            at = lowered.find(phrase.encode(), at + 1)
    return failed & (words > 0)


def judge(block: TextBlock, rules: LineRules, with_text: bool) -> dict[str, np.ndarray]:
    """Counts and verdict for each text of a block, and the cleaned texts if asked for."""
    data, texts = block.data, len(block)
    word_starts, word_ends = block.word_spans
    owner = block.word_owner
    n_words = np.bincount(owner, minlength=texts)
    #: Bytes that begin a code point.
    lead = (data & 0xC0) != 0x80
    word_chars = np.bincount(owner, sums_between(lead, word_starts, word_ends), minlength=texts).astype(np.int64)

    triples, at = join_hashes(block.word_hashes, owner, 3)
    repeated = at[_repeats(triples ^ mix(owner[at].astype(np.uint64)))]
    covered = np.zeros(len(word_starts), bool)
    for k in range(3):
        covered[repeated + k] = True
    n_repeat_words = np.bincount(owner[covered], minlength=texts)

    starts, ends, nexts = block.line_spans
    spoken = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    line_owner = block.owner(starts)
    keys = (span_hashes(data, starts, ends) ^ mix(line_owner.astype(np.uint64)))[spoken]
    _, firsts = np.unique(keys, return_index=True)
    n_dup_lines = (np.bincount(line_owner[spoken], minlength=texts)
                   - np.bincount(line_owner[spoken][firsts], minlength=texts))

    failed = _failed_lines(block, rules)
    line_chars = sums_between(lead & ~_spaces(data), starts, ends)
    removed = np.bincount(line_owner[failed], line_chars[failed], minlength=texts).astype(np.int64)
    base_failed = (n_words < rules.min_words) | (n_repeat_words > rules.max_repeated * n_words)
    out = {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": block.per_text(SYMBOLS[data]),
        "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat_words, "base_failed": base_failed,
        "kept": ~base_failed & (removed <= rules.max_removed * word_chars),
        "removed_lines": np.bincount(line_owner[failed], minlength=texts), "removed_chars": removed,
    }
    if with_text:
        stays = np.repeat(~failed, nexts - starts)
        kept_bytes = np.concatenate(([0], np.cumsum(stays)))
        out["clean_text"] = texts_from_bytes(data[stays], kept_bytes[block.offsets])
    return out


def _spaces(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def quality_verdict(text: Column | str, rules: LineRules = LineRules(), with_text: bool = False) -> Column:
    """Line-first quality verdict on a text column, as a struct.

    Fields: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in word triples that occur more than once),
    ``base_failed``, ``kept``, ``removed_lines``, ``removed_chars`` and, with
    ``with_text``, ``clean_text``: the text without its failed lines.  NULL and
    empty texts have no words, so they fail and their ``clean_text`` is empty.
    A text of any length is judged whole.
    """
    fields = [f"{name} long" for name in BASE_COUNTS]
    fields += ["base_failed boolean", "kept boolean", "removed_lines long", "removed_chars long"]
    fields += ["clean_text string"] * with_text
    return per_block(lambda block: judge(block, rules, with_text), ", ".join(fields))(text)


def keep_good_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Documents that pass, with their failed lines removed and ``n_chars`` brought up to date.

    ``docs`` has ``text`` and ``n_chars``; other columns pass through whatever
    their names, and equal rows stay equal rows.
    """
    judged = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                         quality_verdict("text", rules, with_text=True).alias("verdict"))
    changed = {"text": F.col("verdict.clean_text"), "n_chars": F.length("verdict.clean_text").cast("long")}
    return judged.where("verdict.kept").select(
        *[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict for every document of the corpus."""
    docs = load(spark, tables_dir, "documents")
    return docs.select("doc_id", quality_verdict("text").alias("verdict")).select("doc_id", "verdict.*")
