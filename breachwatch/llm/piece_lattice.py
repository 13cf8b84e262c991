"""Lattice of vocabulary pieces over words: sampled segmentations and token counts.

The vocabulary comes from a SentencePiece model file.  Its pieces are ranked
by frequency, so a piece's unigram probability is taken as proportional to
``1 / (rank + 1)`` (Zipf's law).  Every byte is also a piece of its own, with
a probability so small that it only serves text that no other piece covers;
any text can therefore be encoded and decoding gives back the exact text.
"""

from __future__ import annotations

import os
import zlib
from dataclasses import dataclass
from math import exp, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachwatch.llm.text_blocks import (
    GrowingArray, SegmentCache, TextBlock, gather_runs, lists_from_values, mix, per_block, texts_from_bytes)
from breachwatch.sources.tables import load

#: Log probability of a byte that stands for itself.
BYTE_SCORE = -25.0
#: Rows decoded at a time; each byte of their texts takes some 30 bytes of memory meanwhile.
DECODED_ROWS = 256


@dataclass
class Vocabulary:
    """Pieces as bytes by id, and the unigram log probability of those that occur in text."""

    pieces: list[bytes]
    scores: dict[bytes, tuple[int, float]]

    def matcher(self, sharpness: float = 1.0):
        """Finds all pieces in a word (its bytes read as Latin-1), by rising end: ``(end, (length, id, score))``."""
        from ahocorasick import Automaton

        automaton = Automaton()
        for piece, (number, score) in self.scores.items():
            automaton.add_word(piece.decode("latin-1"), (len(piece), number, sharpness * score))
        automaton.make_automaton()
        return automaton.iter


def read_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model; control pieces are left out, and the space mark becomes a space."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces, ordinary, single = [], [], {}
    for i in range(model.get_piece_size()):
        name = model.id_to_piece(i)
        if model.is_byte(i):
            pieces.append(bytes([int(name[3:5], 16)]))
            single[pieces[-1]] = i
        elif model.is_control(i) or model.is_unknown(i):
            pieces.append(b"")
        else:
            pieces.append(name.replace("▁", " ").encode())
            ordinary.append(i)
    total = np.log(np.sum(1.0 / np.arange(1, len(ordinary) + 1)))
    scores = {piece: (i, BYTE_SCORE) for piece, i in single.items()}
    scores |= {pieces[i]: (i, float(-np.log(rank) - total)) for rank, i in enumerate(ordinary, 1)}
    return Vocabulary(pieces, scores)


def shared_prefix(a: str, b: str) -> int:
    """Number of leading characters that two words share."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    low = 0
    while a[low] == b[low]:
        low += 1
    return low


class TokenCounter:
    """Number of pieces in the most probable segmentation of words.

    New words are sorted, which walks their trie depth first: the scores along
    the current path are kept, so every shared prefix is worked out once, and
    the count at a word's last node is stored for the word.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.matches = vocabulary.matcher()
        self.cache = SegmentCache(limit=2_500_000)
        self.counts = np.zeros(0, np.int64)

    def learn(self, words: list[bytes]) -> None:
        words = [word.decode("latin-1") for word in words]
        best, tokens, previous = [0.0], [0], ""
        counts = np.zeros(len(words), np.int64)
        for index in sorted(range(len(words)), key=words.__getitem__):
            word = words[index]
            depth = shared_prefix(previous, word)
            del best[depth + 1:], tokens[depth + 1:]
            for end, (length, _, score) in self.matches(word):
                if end >= depth:
                    score += best[end + 1 - length]
                    if end + 1 == len(best):
                        best.append(score)
                        tokens.append(tokens[end + 1 - length] + 1)
                    elif score > best[end + 1]:
                        best[end + 1] = score
                        tokens[end + 1] = tokens[end + 1 - length] + 1
            counts[index] = tokens[-1]
            previous = word
        self.counts = np.concatenate((self.counts, counts))

    def count(self, block: TextBlock) -> dict[str, np.ndarray]:
        texts = len(block)
        block = block.with_leading_space()
        starts, ends = block.segment_spans
        if len(self.cache.keys) + len(starts) > self.cache.limit:
            self.cache.reset()
            self.counts = self.counts[:0]
        slots = self.cache.resolve(block, starts, ends, self.learn)
        owner = block.owner(starts)
        return {"n_tokens": np.bincount(owner, self.counts[slots], minlength=texts).astype(np.int64),
                "n_segments": np.bincount(owner, minlength=texts)}


class PieceSampler:
    """Segmentations drawn in proportion to their probability.

    Forward filtering sums, at every byte of a word, the probability of all
    segmentations that end there.  Backward sampling starts at the word's end
    and draws each last piece in proportion to its share of that sum.  The
    draws of a whole block advance together.
    """

    def __init__(self, vocabulary: Vocabulary, sharpness: float):
        self.matches = vocabulary.matcher(sharpness)
        self.cache = SegmentCache(limit=600_000)
        self.forget()

    def forget(self) -> None:
        self.cache.reset()
        #: A node is a prefix of remembered words; its edges are the pieces that may end there,
        #: each with the summed share of the edges up to it.
        self.nodes = 1
        self.last_node = GrowingArray(np.int32)
        self.first_edge = GrowingArray(np.int32)
        self.first_edge.extend([0])
        self.edge_share = GrowingArray(np.float32)
        self.edge_piece = GrowingArray(np.int32)
        self.edge_from = GrowingArray(np.int32)

    def filter(self, words: list[bytes]) -> None:
        words = [word.decode("latin-1") for word in words]
        pieces, origins, weights, firsts = [], [], [], []
        last = np.zeros(len(words), np.int64)
        path, totals, previous, node = [0], [0.0], "", self.nodes - 1
        for index in sorted(range(len(words)), key=words.__getitem__):
            word = words[index]
            depth = shared_prefix(previous, word)
            del totals[depth + 1:], path[depth + 1:]
            for end, (length, piece, weight) in self.matches(word):
                if end >= depth:
                    weight += totals[end + 1 - length]
                    if end + 1 == len(totals):
                        node += 1
                        firsts.append(len(weights))
                        totals.append(weight)
                        path.append(node)
                    else:
                        total = totals[-1]
                        totals[-1] = max(total, weight) + log1p(exp(-abs(total - weight)))
                    pieces.append(piece)
                    origins.append(path[end + 1 - length])
                    weights.append(weight)
            last[index] = path[-1]
            previous = word
        firsts = np.array(firsts)
        degrees = np.diff(np.append(firsts, len(weights)))
        share = np.exp(np.array(weights) - np.repeat(np.logaddexp.reduceat(weights, firsts), degrees))
        share = np.cumsum(share)
        final = firsts + degrees - 1
        share -= np.repeat(np.concatenate(([0.0], share[final[:-1]])), degrees)
        share[final] = 1.0
        self.first_edge.extend(len(self.edge_share) + firsts)
        self.edge_share.extend(share)
        self.edge_piece.extend(pieces)
        self.edge_from.extend(origins)
        self.last_node.extend(last)
        self.nodes = node + 1

    def sample(self, block: TextBlock, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts end to end, and their number per text."""
        texts = len(block)
        block = block.with_leading_space()
        starts, ends = block.segment_spans
        if len(self.cache.keys) + len(starts) > self.cache.limit:
            self.forget()
        slots = self.cache.resolve(block, starts, ends, self.filter)
        node = self.last_node[slots]
        owner = block.owner(starts)
        seed = mix(seeds[owner] + mix((starts - block.offsets[owner]).astype(np.uint64)))
        active, drawn = np.arange(len(starts)), []
        while len(active):
            seed[active] = mix(seed[active] + np.uint64(0x9E3779B97F4A7C15))
            chance = (seed[active] >> np.uint64(11)) * 2.0 ** -53
            edge = self.first_edge[node[active]]
            beyond = np.flatnonzero(chance >= self.edge_share[edge])
            while len(beyond):
                edge[beyond] += 1
                beyond = beyond[chance[beyond] >= self.edge_share[edge[beyond]]]
            drawn.append((active, self.edge_piece[edge]))
            node[active] = self.edge_from[edge]
            active = active[node[active] > 0]
        counts = np.zeros(len(starts), np.int64)
        for segment, _ in drawn:
            counts[segment] += 1
        behind = np.cumsum(counts)
        ids = np.zeros(int(counts.sum()), np.int32)
        for back, (segment, piece) in enumerate(drawn, 1):
            ids[behind[segment] - back] = piece
        return ids, np.bincount(owner, counts, minlength=texts).astype(np.int64)


_workers: dict = {}


def per_worker(kind: type, vocabulary: Vocabulary, *settings):
    """One object of a kind for each worker process, so that its cache outlives the task."""
    key = (kind, settings, zlib.crc32(b"\0".join(vocabulary.pieces)))
    if key not in _workers:
        _workers[key] = kind(vocabulary, *settings)
    return _workers[key]


def token_counts(text: Column | str, vocabulary: Vocabulary) -> Column:
    """``n_tokens`` and ``n_segments`` (words with the white space before them) of a text; 0 if NULL or empty."""
    return per_block(lambda block: per_worker(TokenCounter, vocabulary).count(block),
                     "n_tokens long, n_segments long")(text)


class PieceTexts:
    """Turns piece ids back into the bytes that they stand for."""

    def __init__(self, vocabulary: Vocabulary):
        self.lengths = np.array([len(p) for p in vocabulary.pieces])
        self.held = np.frombuffer(b"".join(vocabulary.pieces), np.uint8)
        self.begins = np.cumsum(self.lengths) - self.lengths

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> TextBlock:
        """Texts of ``sizes`` pieces each; every text but the empty ones was led by one space, which goes."""
        lengths = self.lengths[ids]
        data = self.held[gather_runs(self.begins[ids], lengths)]
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(sizes)))]
        full = np.diff(ends) > 0
        return TextBlock(np.delete(data, ends[:-1][full]), ends - np.concatenate(([0], np.cumsum(full))))


def sampled_pieces(key: Column | str, text: Column | str, vocabulary: Vocabulary, sharpness: float = 1.0) -> Column:
    """A segmentation drawn for each row, the same one whenever key and text are the same.

    ``ids`` has its piece ids, and ``lossless`` says whether decoding them
    gave back the exact text.  ``sharpness`` is the power applied to the
    probabilities: 0 draws all segmentations alike, large values always take
    the most probable one.  A NULL key seeds like any other key; NULL and empty
    texts have no pieces.
    """
    def work(block: TextBlock, seeds: np.ndarray) -> dict[str, pa.Array | list[bool]]:
        ids, sizes = per_worker(PieceSampler, vocabulary, sharpness).sample(block, seeds)
        back = per_worker(PieceTexts, vocabulary).decode(ids, sizes)
        return {"ids": lists_from_values(ids, sizes), "lossless": block.same_texts(back)}

    return per_block(work, "ids array<int>, lossless boolean", seeded=True)(text, F.xxhash64(key))


def decoded_text(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """The exact text that piece ids stand for."""
    def decode(lists: pa.Array) -> pa.Array:
        texts = per_worker(PieceTexts, vocabulary)
        parts = [pa.array([], pa.string())]
        for first in range(0, len(lists), DECODED_ROWS):
            part = lists.slice(first, DECODED_ROWS)
            back = texts.decode(part.flatten().to_numpy(zero_copy_only=False),
                                part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            parts.append(texts_from_bytes(back.data, back.offsets))
        return pa.concat_arrays(parts)

    decode.__annotations__ = {"lists": pa.Array, "return": pa.Array}
    return F.arrow_udf(decode, "string")(ids)


def default_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document of the corpus."""
    counted = token_counts("text", read_vocabulary(default_model()))
    return load(spark, tables_dir, "documents").select("doc_id", counted.alias("c")).select("doc_id", "c.*")


def document_pieces_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and whether decoding it gives the text back."""
    drawn = sampled_pieces("doc_id", "text", read_vocabulary(default_model()))
    return (load(spark, tables_dir, "documents").select("doc_id", drawn.alias("s"))
            .select("doc_id", F.size("s.ids").cast("long").alias("n_pieces"), F.col("s.ids").alias("piece_ids"),
                    "s.lossless"))
