"""Quality classifier: a generalised additive model with pairwise interactions.

Shallow trees are boosted in turn, one feature after the other and round after
round, so each feature's trees add up to a lookup table over its bins.  Then
the most useful pairs of features get small tables of their own in the same
way.  Scoring a text is a sum of table entries.

The model is fitted on the driver on a bounded sample of labelled documents
(``Settings.sample_rows``); features and scores are computed by the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachwatch.llm.quality_rules import LETTER, STOPS, UPPER, LineRules, judge
from breachwatch.llm.text_blocks import TextBlock, lists_from_values, per_block
from breachwatch.sources.tables import load

FEATURES = ("log_words", "word_length", "symbols", "duplicate_lines", "repeated_words", "capitals", "punctuation",
            "exclamations", "separators", "digits", "words_per_line", "distinct_words", "echoed_words")


@dataclass(frozen=True)
class Settings:
    """Limits of the fit."""

    #: Most labelled documents to learn from, taken in the order of a hash of their ids.
    sample_rows: int = 20_000
    bins: int = 32
    pair_bins: int = 8
    pairs: int = 6
    rounds: int = 150
    rate: float = 0.1
    #: Weight that pulls every tree's values towards zero.
    shrinkage: float = 5.0


def text_features(block: TextBlock) -> np.ndarray:
    """One row of ``FEATURES`` for each text; all zero for a text without words."""
    texts, data, (starts, ends) = len(block), block.data, block.word_spans
    counts = judge(block, LineRules(), False)
    words = np.maximum(counts["n_words"], 1)
    chars = np.maximum(counts["word_chars"], 1)
    owner, hashes = block.word_owner, block.word_hashes
    order = np.lexsort((hashes, owner))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    echo = np.zeros(len(order), bool)
    echo[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    lines = np.bincount(block.owner(block.line_spans[0]), minlength=texts)
    letters = np.maximum(block.per_text(np.take(LETTER, data)), 1)
    return np.column_stack([
        np.log1p(counts["n_words"]), counts["word_chars"] / words, counts["n_symbols"] / chars,
        counts["n_dup_lines"] / np.maximum(lines, 1), counts["n_repeat_words"] / words,
        block.per_text(np.take(UPPER, data)) / letters, block.per_text(np.take(STOPS, data)) / words,
        block.per_text(data == 33) / words, block.per_text(data == 124) / words,
        block.per_text((data >= 48) & (data <= 57)) / chars, counts["n_words"] / np.maximum(lines, 1),
        np.bincount(owner[order][new], minlength=texts) / words, np.bincount(owner[echo], minlength=texts) / words])


def shallow_tree(slope: np.ndarray, weight: np.ndarray, depth: int, shrinkage: float) -> tuple[np.ndarray, float]:
    """Newton steps of the best tree of some depth over ordered bins, and its gain."""
    total, mass = slope.sum(), weight.sum() + shrinkage
    whole = total * total / mass
    if depth == 0 or len(slope) == 1:
        return np.full(len(slope), total / mass), whole
    left, left_mass = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1] + shrinkage
    gains = left ** 2 / left_mass + (total - left) ** 2 / (mass + shrinkage - left_mass)
    cut = int(np.argmax(gains)) + 1
    low, low_gain = shallow_tree(slope[:cut], weight[:cut], depth - 1, shrinkage)
    high, high_gain = shallow_tree(slope[cut:], weight[cut:], depth - 1, shrinkage)
    return np.concatenate((low, high)), low_gain + high_gain


def pair_tree(slope: np.ndarray, weight: np.ndarray, shrinkage: float) -> tuple[np.ndarray, float]:
    """Best tree that cuts the first feature once and the second once on either side."""
    best = (np.zeros_like(slope), -1.0)
    for cut in range(1, len(slope)):
        sides = [shallow_tree(slope[part].sum(0), weight[part].sum(0), 1, shrinkage)
                 for part in (slice(None, cut), slice(cut, None))]
        gain = sides[0][1] + sides[1][1]
        if gain > best[1]:
            best = (np.vstack([np.tile(sides[0][0], (cut, 1)), np.tile(sides[1][0], (len(slope) - cut, 1))]), gain)
    return best


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables of the fitted model."""

    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]
    base: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        total = np.full(len(features), self.base)
        for column, edges, table in zip(features.T, self.edges, self.tables):
            total += table[np.searchsorted(edges, column, side="right")]
        coarse = [np.searchsorted(e, c, side="right") for e, c in zip(self.pair_edges, features.T)]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def bin_edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.arange(1, bins) / bins))


def fit_additive(features: np.ndarray, labels: np.ndarray, settings: Settings = Settings()) -> AdditiveModel:
    """Fit the lookup tables by cyclic boosting of the logistic loss."""
    edges = [bin_edges(c, settings.bins) for c in features.T]
    pair_edges = [bin_edges(c, settings.pair_bins) for c in features.T]
    binned = [np.searchsorted(e, c, side="right") for e, c in zip(edges, features.T)]
    coarse = [np.searchsorted(e, c, side="right") for e, c in zip(pair_edges, features.T)]
    rate = np.clip(labels.mean(), 0.001, 0.999)
    base = float(np.log(rate / (1 - rate)))
    total = np.full(len(labels), base)

    def steps(bins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return (np.bincount(bins, labels - chance, minlength=size),
                np.bincount(bins, chance * (1 - chance), minlength=size))

    tables = [np.zeros(len(e) + 1) for e in edges]
    for _ in range(settings.rounds):
        for bins, table in zip(binned, tables):
            step = settings.rate * shallow_tree(*steps(bins, len(table)), 2, settings.shrinkage)[0]
            table += step
            total += step[bins]

    shapes = {p: (len(pair_edges[p[0]]) + 1, len(pair_edges[p[1]]) + 1) for p in combinations(range(len(edges)), 2)}
    flat = lambda p: coarse[p[0]] * shapes[p][1] + coarse[p[1]]
    grids = lambda p: [s.reshape(shapes[p]) for s in steps(flat(p), shapes[p][0] * shapes[p][1])]
    pairs = sorted(shapes, key=lambda p: -pair_tree(*grids(p), settings.shrinkage)[1])[:settings.pairs]
    pair_tables = [np.zeros(shapes[p]) for p in pairs]
    for _ in range(settings.rounds // 3):
        for pair, table in zip(pairs, pair_tables):
            step = settings.rate * pair_tree(*grids(pair), settings.shrinkage)[0]
            table += step
            total += step.ravel()[flat(pair)]
    return AdditiveModel(edges, pair_edges, tables, pairs, pair_tables, base)


def feature_column(text: Column | str) -> Column:
    def work(block: TextBlock) -> dict:
        rows = text_features(block)
        return {"values": lists_from_values(rows.ravel(), np.full(len(rows), rows.shape[1]))}

    return per_block(work, "values array<double>")(text)["values"]


def fit_quality_model(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> AdditiveModel:
    """Learn ``labels.quality`` from the texts of at most ``settings.sample_rows`` labelled documents.

    Rows with a NULL id or label are not learned from.
    """
    sample = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(settings.sample_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("doc_id", "quality", feature_column("text").alias("features")).orderBy("doc_id", "quality").toPandas())
    if rows.empty:
        raise ValueError("no labelled documents to learn from")
    return fit_additive(np.array(rows["features"].tolist()), rows["quality"].to_numpy(float), settings)


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Score between 0 and 1 of a text; NULL and empty texts get the score of a text without words."""
    return per_block(lambda block: {"score": model.score(text_features(block))}, "score double")(text)["score"]


def is_held_out(doc_id: Column | str, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that is kept for testing."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds == 0


def document_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, by a model that never saw the held-out fold's labels."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    labels = load(spark, tables_dir, "labels").where(~is_held_out("doc_id"))
    model = fit_quality_model(docs, labels)
    return (docs.select("doc_id", is_held_out("doc_id").alias("held_out"), quality_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
