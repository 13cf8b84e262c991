"""Best-fit packing of tokenized documents into sequences of fixed capacity.

Documents are cut only when they are longer than a sequence.  Packing runs in
synchronous rounds, longest documents first.  In a round all documents of the
largest size left look for their successor among the gaps, the smallest gap
that holds them; when several want the same gap, the n-th document takes the
n-th gap; the gaps shrink, and the next round starts.

A size is one of at most ``capacity`` numbers, so sorted documents and sorted
gaps are runs of equal sizes.  Spark counts and ranks the documents of each
size and applies the result to every document; the rounds themselves work on
runs, whose number depends on the capacity and not on the data.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachwatch.llm.text_blocks import (
    GrowingArray, SegmentCache, TextBlock, gather_runs, lists_from_values, text_blocks)
from breachwatch.sources.tables import load, materialize

CAPACITY = 2048
#: Id that closes every document.
END_ID = 0
#: How the byte-level vocabulary splits text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class SegmentTokenizer:
    """Byte-level BPE ids of whole texts, encoding every distinct segment once.

    The tokenizer never merges across the start of a run of white space, so a
    text's ids are those of its segments.  Texts with white space outside
    ASCII, which the tokenizer treats as such and the segments do not, are
    encoded whole.  So are texts that contain one of the ``added`` tokens, which
    has an id of its own wherever it stands.
    """

    def __init__(self, rank_lines: bytes, added: dict[str, int] | None = None):
        from tiktoken import Encoding

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        encoding = Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added or {})
        self.encode = encoding.encode_ordinary
        self.encode_whole = partial(encoding.encode, allowed_special="all")
        self.added = re.compile(b"|".join(re.escape(token.encode()) for token in added)) if added else None
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self.cache = SegmentCache(500_000)
        self.forget()

    def forget(self) -> None:
        self.cache.reset()
        self.ids = GrowingArray(np.uint32)
        self.starts, self.lengths = GrowingArray(np.int64), GrowingArray(np.int64)

    def _learn(self, segments: list[bytes]) -> None:
        # Segments that begin with white space and end without it stay apart when encoded in one go.
        apart = np.array([s[0] in b" \t\n\v\f\r" and s[-1] not in b" \t\n\v\f\r" for s in segments])
        together = np.array(self.encode(b"".join(s for s, a in zip(segments, apart) if a).decode()), np.int64)
        ends = np.cumsum([len(s) for s, a in zip(segments, apart) if a])
        ends = np.searchsorted(np.cumsum(self.token_bytes[together]), ends) + 1 if len(ends) else ends
        singles = [self.encode(s.decode()) for s, a in zip(segments, apart) if not a]
        lengths, starts = np.zeros(len(segments), np.int64), np.zeros(len(segments), np.int64)
        lengths[apart] = np.diff(ends, prepend=0)
        starts[apart] = ends - lengths[apart]
        lengths[~apart] = [len(ids) for ids in singles]
        starts[~apart] = len(together) + np.cumsum(lengths[~apart]) - lengths[~apart]
        self.starts.extend(len(self.ids) + starts)
        self.lengths.extend(lengths)
        self.ids.extend(together)
        self.ids.extend([i for ids in singles for i in ids])

    def block_ids(self, block: TextBlock) -> Iterator[np.ndarray]:
        """The ids of each text, without a closing id."""
        starts, ends = block.segment_spans
        if len(self.cache.keys) + len(starts) > self.cache.limit:
            self.forget()
        slots = self.cache.resolve(block, starts, ends, self._learn)
        lengths = self.lengths[slots]
        ids = self.ids[gather_runs(self.starts[slots], lengths)]
        bounds = np.concatenate(([0], np.cumsum(lengths)))[np.searchsorted(starts, block.offsets)]
        odd = set(block.owner(wide_spaces(block.data)).tolist())
        if self.added:
            odd.update(block.owner(np.array([m.start() for m in self.added.finditer(block.data)], np.int64)).tolist())
        for text in range(len(block)):
            if text in odd:
                whole = block.data[block.offsets[text]:block.offsets[text + 1]].tobytes().decode()
                yield np.array(self.encode_whole(whole), np.uint32)
            else:
                yield ids[bounds[text]:bounds[text + 1]]


def wide_spaces(data: np.ndarray) -> np.ndarray:
    """Positions of white space and separators outside tab to carriage return and space."""
    one, two, three = data, np.append(data[1:], 0), np.append(data[2:], [0, 0])[:len(data)]
    two = two[:len(data)]
    general = (one == 0xE2) & (two == 0x80) & (((three >= 0x80) & (three <= 0x8A)) | np.isin(three, [0xA8, 0xA9, 0xAF]))
    return np.flatnonzero(
        ((one >= 0x1C) & (one <= 0x1F)) | ((one == 0xC2) & ((two == 0x85) | (two == 0xA0)))
        | ((one == 0xE1) & (two == 0x9A) & (three == 0x80)) | general
        | ((one == 0xE2) & (two == 0x81) & (three == 0x9F)) | ((one == 0xE3) & (two == 0x80) & (three == 0x80)))


def added_tokens(tokenizer_file: str) -> dict[str, int]:
    """Tokens with an id of their own, from the vocabulary's JSON file beside its rank file."""
    with open(os.path.splitext(tokenizer_file)[0] + ".json", encoding="utf-8") as file:
        tokens = json.load(file)["added_tokens"]
    for token in tokens:
        if token["single_word"] or token["lstrip"] or token["rstrip"]:
            raise ValueError(f"added token {token['content']!r} depends on the text around it, which is not supported")
    return {token["content"]: token["id"] for token in tokens}


_tokenizers: dict[tuple, SegmentTokenizer] = {}


def tokenizer_for(rank_lines: bytes, added: dict[str, int]) -> SegmentTokenizer:
    """This worker's tokenizer for a vocabulary; the vocabulary stays in memory, segments last for a task."""
    key = zlib.crc32(rank_lines), *added.items()
    if key not in _tokenizers:
        _tokenizers[key] = SegmentTokenizer(rank_lines, added)
    return _tokenizers[key]


def document_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Token pieces of every document: whole documents, or runs of at most ``capacity`` ids of longer ones.

    ``docs`` has ``doc_id`` and ``text``.  A document is its ids and a closing
    id, so a NULL or empty text is one piece of one id.  Of a longer document
    only the first piece may be shorter than ``capacity``.  ``part`` and
    ``nth`` number the pieces of one length within a task.  ``with_ids`` adds
    the ids themselves as bytes, see :func:`id_format`.  The driver reads the
    tokenizer's files and sends their content to the workers.
    """
    with open(tokenizer_file, "rb") as file:
        rank_lines = file.read()
    added = added_tokens(tokenizer_file)
    id_type, held_as = docs.schema["doc_id"].dataType.simpleString(), id_format(tokenizer_file)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = tokenizer_for(rank_lines, added), TaskContext.get().partitionId()
        met = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            row = 0
            for block in text_blocks(batch.column(1)):
                rows, held = [], []
                for ids in tokenizer.block_ids(block):
                    ids = np.append(ids, np.uint32(END_ID))
                    start, piece = 0, 0
                    while start < len(ids):
                        length = (len(ids) - start) % capacity or capacity
                        own = ids[start:start + length].astype("<u4")
                        rows.append((row, piece, start, length, zlib.crc32(own), met[length]))
                        if with_ids:
                            held.append(own.astype(held_as).tobytes())
                        met[length] += 1
                        start, piece = start + length, piece + 1
                    row += 1
                of, piece, start, length, crc, nth = (np.array(c, np.int64) for c in zip(*rows))
                out = [batch.column(0).take(pa.array(of)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                       pa.array(crc), pa.array(np.full(len(of), part), pa.int32()), pa.array(nth)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
                if with_ids:
                    out.append(pa.array(held, pa.binary()))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(out, names)
        # The worker lives on and may serve other work next.
        tokenizer.forget()
        pa.default_memory_pool().release_unused()

    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, part int, nth long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema + ", ids binary" * with_ids)


def best_fit_rounds(sizes: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Place ``sizes[n]`` documents of each size ``n``; returns runs of placements.

    A run ``(size, low, high, sequence, offset)`` puts the documents of that
    size ranked ``low`` to ``high - 1`` at ``offset`` of as many sequences,
    numbered from ``sequence``.
    """
    gaps: dict[int, deque] = defaultdict(deque)  # runs (first sequence, count) by the room they have left
    opened, placed = 0, []
    for size in sorted(sizes, reverse=True):
        rank, left = 0, sizes[size]
        successors = sorted(g for g, runs in gaps.items() if runs and g >= size)
        while left:
            gap = successors.pop(0) if successors else capacity
            if gap == capacity and not gaps[gap]:
                fresh = -(-left // (capacity // size))
                gaps[gap].append((opened, fresh))
                opened += fresh
            runs = gaps[gap]
            while runs and left:
                sequence, count = runs.popleft()
                taken = min(count, left)
                placed.append((size, rank, rank + taken, sequence, capacity - gap))
                if gap > size:
                    gaps[gap - size].append((sequence, taken))
                if taken < count:
                    runs.appendleft((sequence + taken, count - taken))
                rank, left = rank + taken, left - taken
            if left and gap - size >= size and gap - size not in successors:
                successors = sorted({*successors, gap - size})
    return placed


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the written pieces of :func:`document_pieces`."""
    spark = pieces.sparkSession
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("count"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", "count", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    sizes = {r["length"]: r["count"] for r in counts.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    runs = spark.createDataFrame(best_fit_rounds(sizes, capacity),
                                 "length long, low long, high long, sequence long, offset long")
    rank = F.col("before") + F.col("nth")
    # The runs are bounded by the capacity, whatever the number of documents.
    return (pieces.join(before.drop("count"), ["part", "length"])
            .join(F.broadcast(runs), (pieces["length"] == runs["length"]) & (rank >= F.col("low")) & (rank < F.col("high")))
            .select(*[pieces[c] for c in pieces.columns if c not in ("part", "nth")],
                    (F.col("sequence") + rank - F.col("low")).alias("sequence_id"), "offset"))


def id_format(tokenizer_file: str) -> str:
    """How ids are held as bytes while they are shuffled: two bytes each if the vocabulary allows it, else four."""
    with open(tokenizer_file, "rb") as file:
        largest = max(int(line.split()[1]) for line in file if line.strip())
    return "<u2" if max(largest, *added_tokens(tokenizer_file).values(), 0) < 1 << 16 else "<u4"


def joined_ids(pieces: Column, held_as: str) -> Column:
    """One list of ids from a list of pieces held as bytes."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.slice(first, 512)
                lengths = [sum(map(len, row)) // np.dtype(held_as).itemsize for row in part.to_pylist()]
                ids = np.frombuffer(b"".join(part.flatten().to_pylist()), held_as)
                yield lists_from_values(ids.astype(np.int32), np.array(lengths, np.int64))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "array<int>")(pieces)


def packed_sequences(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Ready training sequences: ``input_ids`` with the ``doc_ids`` and ``starts`` of the pieces inside."""
    placed = pack(materialize(document_pieces(docs, tokenizer_file, capacity, with_ids=True), "pieces"), capacity)
    inside = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (placed.select("sequence_id", "offset", "doc_id", "ids").groupBy("sequence_id").agg(inside.alias("inside"))
            .select("sequence_id", joined_ids(F.col("inside.ids"), id_format(tokenizer_file)).alias("input_ids"),
                    F.col("inside.doc_id").alias("doc_ids"), F.col("inside.offset").alias("starts")))


def default_tokenizer() -> str:
    """The ranks of the byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document of the corpus lies in the packed sequences."""
    docs = load(spark, tables_dir, "documents")
    return pack(materialize(document_pieces(docs, default_tokenizer()), "pieces"))
