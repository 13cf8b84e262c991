"""Vectorised words, lines and hashes over columns of UTF-8 texts.

Arrow hands a task its texts as one byte array with offsets.  The helpers here
work on that array directly, block by block, so finding and hashing the words
of many documents costs a fixed number of NumPy passes and no Python object
per word.  A word is a run of characters other than the six ASCII white-space
characters (tab to carriage return, and space).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

#: Texts are taken in blocks of about this many bytes; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 19

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(20_111).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier and of its inverse modulo 2**64."""
    if not _powers or len(_powers["up"]) < size:
        size = max(size, BLOCK_BYTES + 1)
        for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans: equal spans have equal hashes wherever they lie."""
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(np.take(_BYTE_CODES, data) * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def join_hashes(hashes: np.ndarray, owners: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` neighbours with one owner, and where each run starts."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    joined = np.zeros(count, np.uint64)
    for k in range(width):
        joined = joined * np.uint64(_MULTIPLIER) + hashes[k:k + count]
    starts = np.flatnonzero(owners[:count] == owners[width - 1:])
    return mix(joined[starts]), starts


@dataclass
class TextBlock:
    """Consecutive texts: their bytes end to end, and where each begins."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> TextBlock:
        """The same texts with A-Z in lower case."""
        return TextBlock(ASCII_LOWER[self.data], self.offsets)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def same_texts(self, other: TextBlock) -> list[bool]:
        """Whether each text equals the one at its place in another block."""
        mine, theirs = self.data.tobytes(), other.data.tobytes()
        a, b = self.offsets.tolist(), other.offsets.tolist()
        return [mine[a[i]:a[i + 1]] == theirs[b[i]:b[i + 1]] for i in range(len(self))]

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Number of set flags (one a byte) in each text."""
        return sums_between(flags, self.offsets[:-1], self.offsets[1:])

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word; no word spans two texts."""
        size = len(self.data)
        inside = np.zeros(size + 2, bool)
        inside[1:-1] = ~SPACE[self.data]
        cut = np.zeros(size + 1, bool)
        cut[self.offsets] = True
        starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
        ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
        return starts, ends

    @cached_property
    def word_owner(self) -> np.ndarray:
        return self.owner(self.word_spans[0])

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return span_hashes(self.data, *self.word_spans)

    @cached_property
    def segment_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Spans that tile the texts, each a run of white space (if any) and the word after it."""
        size = len(self.data)
        space = SPACE[self.data]
        first = np.zeros(size + 1, bool)
        first[1:size] = space[1:] & ~space[:-1]
        first[self.offsets] = True
        starts = np.flatnonzero(first[:size])
        return starts, np.append(starts[1:], size)[:len(starts)]

    def with_leading_space(self) -> TextBlock:
        """The same texts, each but the empty ones led by one more space."""
        full = self.offsets[:-1][np.diff(self.offsets) > 0]
        grown = np.concatenate(([0], np.cumsum(np.diff(self.offsets) > 0)))
        return TextBlock(np.insert(self.data, full, 32), self.offsets + grown)

    @cached_property
    def line_spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and following start of every line; a closing newline opens no further line."""
        size = len(self.data)
        first = np.zeros(size + 1, bool)
        first[1:] = self.data == 10
        first[self.offsets] = True
        nexts = np.append(np.flatnonzero(first[:size]), size)
        starts, nexts = nexts[:-1], nexts[1:]
        return starts, nexts - (self.data[nexts - 1] == 10), nexts


class GrowingArray:
    """An array that is appended to; its room doubles when it runs out."""

    def __init__(self, dtype):
        self.held, self.size = np.zeros(1 << 12, dtype), 0

    def __len__(self) -> int:
        return self.size

    def extend(self, values) -> None:
        end = self.size + len(values)
        if end > len(self.held):
            self.held = np.concatenate((self.held, np.zeros(max(end, len(self.held)), self.held.dtype)))
        self.held[self.size:end] = values
        self.size = end

    def __getitem__(self, index):
        return self.held[index]


class SegmentCache:
    """Remembers what was worked out for distinct segments, between blocks and tasks of one worker.

    ``resolve`` returns, for every segment of a block, the slot of its distinct
    text; ``work`` is called once with the segments not met before.  The cache
    starts afresh when it holds ``limit`` segments, so its memory is bounded.
    """

    def __init__(self, limit: int = 1_500_000):
        self.limit = limit
        self.reset()

    def reset(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.slots = np.zeros(0, np.int64)

    def resolve(self, block: TextBlock, starts: np.ndarray, ends: np.ndarray,
                work: Callable[[list[bytes]], None]) -> np.ndarray:
        hashes = span_hashes(block.data, starts, ends)
        order = np.argsort(hashes)
        ranked = hashes[order]
        new = np.ones(len(ranked), bool)
        new[1:] = ranked[1:] != ranked[:-1]
        distinct, firsts = ranked[new], order[new]
        if len(self.keys) + len(distinct) > self.limit:
            self.reset()
        at = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), bool)
        known[at < len(self.keys)] = self.keys[at[at < len(self.keys)]] == distinct[at < len(self.keys)]
        missing = np.flatnonzero(~known)
        if len(missing):
            held, count = block.data.tobytes(), len(self.keys)
            work([held[a:b] for a, b in zip(starts[firsts[missing]].tolist(), ends[firsts[missing]].tolist())])
            self.keys = np.insert(self.keys, at[missing], distinct[missing])
            self.slots = np.insert(self.slots, at[missing], count + np.arange(len(missing)))
            at = np.searchsorted(self.keys, distinct)
        slots = np.empty(len(hashes), np.int64)
        slots[order] = self.slots[at][np.cumsum(new) - 1]
        return slots


def gather_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the runs that begin at ``starts``, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def sums_between(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each span."""
    if flags.dtype == bool and np.count_nonzero(flags) < len(flags) // 8:
        marked = np.flatnonzero(flags)
        return np.searchsorted(marked, ends) - np.searchsorted(marked, starts)
    total = np.zeros(len(flags) + 1, np.int32)
    np.cumsum(flags.astype(np.int32), out=total[1:])
    return (total[ends] - total[starts]).astype(np.int64)


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string array into blocks of whole texts; NULL counts as an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else []
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        yield TextBlock(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def texts_from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A string array over UTF-8 bytes and their offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data))).cast(pa.string())


def lists_from_values(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A list array whose lists take ``lengths`` values each, in order."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def per_block(work: Callable[..., dict], schema: str, seeded: bool = False):
    """An Arrow function of a text column: ``work`` gives one value per text for each field of ``schema``.

    With ``seeded``, the function takes a column of long seeds as well and
    ``work`` gets the seeds of its texts.
    """
    empty = TextBlock(np.zeros(0, np.uint8), np.zeros(1, np.int64))

    def answers(texts: pa.Array, seeds: np.ndarray | None) -> Iterator[pa.Array]:
        # Results leave block by block, so a task never holds those of a whole batch.
        row = 0
        for block in text_blocks(texts) if len(texts) else [empty]:
            own = () if seeds is None else (seeds[row:row + len(block)],)
            part = work(block, *own)
            yield pa.StructArray.from_arrays([as_array(values) for values in part.values()], list(part))
            row += len(block)

    def plain(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from answers(texts, None)

    def with_seeds(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, seeds in batches:
            yield from answers(texts, seeds.to_numpy(zero_copy_only=False).view(np.uint64))

    run = with_seeds if seeded else plain
    taken = tuple[pa.Array, pa.Array] if seeded else pa.Array
    run.__annotations__ = {"batches": Iterator[taken], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, schema)


def as_array(values: pa.Array | Iterable) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)
