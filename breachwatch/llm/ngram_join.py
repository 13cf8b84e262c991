"""Exact Jaccard join of documents on word n-grams, through token-combination prefixes.

A document is the set of its distinct word shingles.  All documents sort their
shingles in one common order, frequent ones last.  Two similar sets must then
meet in a short prefix of that order, which is what gets indexed:

* a rare shingle is a signature by itself;
* frequent shingles, which single-handed would bring together everything that
  quotes the same passage, are dealt into small classes, and only pairs within
  a class are signatures.  The first shingle of a class yields no signature, so
  the prefix is extended until enough signatures are covered.  Small sets are
  too short for pairs and use single shingles only; sets just above that size
  have both kinds, the single ones for small partners alone.

Every signature also carries how many of the document's shingles come before
it without a match, which bounds the size of a possible partner.  Documents
that share a signature are candidates.  Counts of their shingles per hash cell
rule most of the chance ones out, and intersecting the sets decides the rest.

Equal sets are merged first.  Candidates are first compared with one central
document per signature, and only documents that this leaves in different
components are compared with each other, so a large group of near copies costs
a number of comparisons close to its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachwatch.llm.components import connected_components
from breachwatch.llm.text_blocks import (
    TextBlock, join_hashes, lists_from_values, mix, per_block, text_blocks)
from breachwatch.sources.tables import load, materialize, only_result_kept

#: Counters of the frequency sketch; its size does not depend on the corpus.
SLOTS = 1 << 18
#: Cells over which a set's shingles are counted; two sets share at most the smaller count of every cell.
CELLS = 128
#: Spark's setting that deletes a query's shuffle files when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Columns that two documents with the same shingle set have in common.
SAME_SET = ["size", "set_a", "set_b"]
#: Sets below this size use single shingles only.
SMALL_SET = 32


@dataclass(frozen=True)
class JoinRule:
    """Words in a shingle, and the least similarity in percent."""

    width: int = 4
    percent: int = 85

    def least_size(self, size):
        """Smallest partner that a set of ``size`` shingles can be similar to."""
        return -(-self.percent * size // 100)

    def reach(self, size, unmatched):
        """Largest partner possible when ``unmatched`` of the set's shingles are missing in it."""
        return ((100 + self.percent) * (size - unmatched) - self.percent * size) // self.percent


def shingle_sets(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, and their number per text.

    Words are lower-cased (A-Z).  A text with fewer than ``width`` words has its
    whole word sequence as its only shingle; one without words has none.
    """
    block = block.lowered()
    words, owner = block.word_hashes, block.word_owner
    shingles, at = join_hashes(words, owner, width)
    owners = owner[at]
    n_words = np.bincount(owner, minlength=len(block))
    for few in range(1, width):
        short, at = join_hashes(words, owner, few)
        whole = n_words[owner[at]] == few
        shingles = np.concatenate((shingles, mix(short[whole] + np.uint64(few))))
        owners = np.concatenate((owners, owner[at][whole]))
    order = np.lexsort((shingles, owners))
    shingles, owners = shingles[order], owners[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    return shingles[new], np.bincount(owners[new], minlength=len(block))


def shingle_load(texts: DataFrame, rule: JoinRule) -> np.ndarray:
    """How many documents fall on each slot of a fixed-size sketch of the shingles.

    Every text is counted.  Each task adds up its own texts, so at most
    ``SLOTS`` rows leave a task and ``SLOTS`` numbers reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                total += np.bincount(slot_of(shingle_sets(block, rule.width)[0]), minlength=SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["slot", "docs"])

    counted = texts.mapInArrow(count, "slot int, docs long").groupBy("slot").agg(F.sum("docs").alias("docs")).toPandas()
    load_of = np.zeros(SLOTS, np.int64)
    load_of[counted["slot"].to_numpy(int)] = counted["docs"].to_numpy(np.int64)
    return load_of


def slot_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(46)).astype(np.int64)


def frequent_rank(load_of: np.ndarray) -> np.ndarray:
    """Order of the slots by load, shifted so that frequent ones are above 0.

    A slot is frequent when its load is far above what rare shingles alone put
    there.  Below that, the load still tells a shingle of a few dozen documents
    from one of a single document more often than not, which keeps prefixes
    free of shared shingles.
    """
    usual = float(np.median(load_of))
    return (load_of - int(usual + 6 * usual ** 0.5 + 20)).clip(-2**31, 2**31 - 1).astype(np.int32)


def combined_signatures(shingles: np.ndarray, rank: np.ndarray, band: int, rule: JoinRule
                        ) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of one ordered set whose prefix holds frequent shingles, and the reach of each."""
    size = len(shingles)
    classes = (1 << band) // 8
    prefix = min(size, size - rule.least_size(size) + 1 + classes)
    shingles, frequent = shingles[:prefix], rank[:prefix] > 0
    group = np.where(frequent, (mix(shingles) % np.uint64(classes)).astype(np.int64), -1 - np.arange(prefix))
    order = np.argsort(group, kind="stable")
    grouped = group[order]
    counts = np.ones(prefix, np.int64)
    first = np.ones(prefix, bool)
    first[1:] = grouped[1:] != grouped[:-1]
    counts[order[first]] = 0
    counts[~frequent] = 1
    unmatched = np.cumsum(counts) - counts
    keys, ends = [shingles[~frequent]], [np.flatnonzero(~frequent)]
    for step in range(1, prefix):
        pair = np.flatnonzero((grouped[step:] == grouped[:-step]) & (grouped[step:] >= 0))
        if not len(pair):
            break
        a, b = order[pair], order[pair + step]
        keys.append(mix(shingles[a] * np.uint64(3) + shingles[b] + np.uint64(band)))
        ends.append(b)
    keys, reach = np.concatenate(keys), rule.reach(size, unmatched[np.concatenate(ends)])
    near = reach >= rule.least_size(size)
    return keys[near], reach[near]


def signatures(block: TextBlock, rank_of: np.ndarray, rule: JoinRule) -> dict[str, pa.Array | np.ndarray]:
    """Size, identity and prefix signatures of each text's shingle set."""
    shingles, sizes = shingle_sets(block, rule.width)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.cumsum(sizes) - sizes
    full = np.flatnonzero(sizes)
    identity = np.zeros((2, len(sizes)), np.uint64)
    if len(full):
        identity[0, full] = np.add.reduceat(shingles, starts[full])
        identity[1, full] = np.add.reduceat(mix(shingles ^ np.uint64(0x5DEECE66D)), starts[full])
    cells = np.bincount(owner * CELLS + (shingles % np.uint64(CELLS)).astype(np.int64), minlength=len(sizes) * CELLS)
    rank = rank_of[slot_of(shingles)]
    order = np.lexsort((shingles, rank, owner))
    shingles, rank = shingles[order], rank[order]
    position = np.arange(len(shingles)) - starts[owner]
    size = sizes[owner]
    inside = position <= size - rule.least_size(size)
    combined = np.zeros(len(sizes), bool)
    combined[owner[inside & (rank > 0)]] = True
    combined &= sizes >= SMALL_SET
    plain = inside & ~combined[owner]
    # Small sets have no pairs, so larger sets that can be similar to one offer it their frequent shingles singly as well.
    beside = inside & combined[owner] & (rank > 0) & (rule.least_size(size) < SMALL_SET)
    owners, keys = [owner[plain], owner[beside]], [shingles[plain], shingles[beside]]
    reach = [rule.reach(size[plain], position[plain]),
             np.minimum(rule.reach(size[beside], position[beside]), SMALL_SET - 1)]
    for text in np.flatnonzero(combined):
        own = slice(starts[text], starts[text] + sizes[text])
        total = int(sizes[text])
        for band in range(int(rule.least_size(total)).bit_length() - 1, total.bit_length()):
            key, far = combined_signatures(shingles[own], rank[own], band, rule)
            owners.append(np.full(len(key), text))
            keys.append(key)
            reach.append(far)
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    lengths = np.bincount(owners, minlength=len(sizes))
    return {
        "size": sizes.astype(np.int64),
        "set_a": identity[0].view(np.int64), "set_b": identity[1].view(np.int64),
        "cells": pa.array([row.tobytes() for row in cells.astype("<u4").reshape(-1, CELLS)], pa.binary()),
        "keys": lists_from_values(np.concatenate(keys)[order].view(np.int64), lengths),
        "reach": lists_from_values(np.concatenate(reach)[order].astype(np.int32), lengths),
    }


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write a step's result, read it back and let Spark delete the shuffle files behind it at once.

    Every later step starts from the written table, so nothing reads those
    files again, and the join never holds the shuffles of all its steps.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def shingles_of(text: Column | str, width: int) -> Column:
    """The distinct shingle hashes of a text."""
    def work(block: TextBlock) -> dict[str, pa.Array]:
        shingles, sizes = shingle_sets(block, width)
        return {"shingles": lists_from_values(shingles.view(np.int64), sizes)}

    return per_block(work, "shingles array<long>")(text)["shingles"]


def most_common(a: pa.Array, b: pa.Array) -> pa.Array:
    """Upper bound of the shingles that two sets share, from their counts per cell."""
    counts = [np.frombuffer(b"".join(column.to_pylist()), "<u4").reshape(-1, CELLS) for column in (a, b)]
    return pa.array(np.minimum(*counts).sum(1, dtype=np.int64))


def possible(pairs: DataFrame, counted: DataFrame, rule: JoinRule) -> DataFrame:
    """The pairs ``a`` - ``b`` that the counts per cell do not rule out."""
    left = counted.select(F.col("doc_id").alias("a"), F.col("size").alias("size_a"), F.col("cells").alias("cells_a"))
    right = counted.select(F.col("doc_id").alias("b"), F.col("size").alias("size_b"), F.col("cells").alias("cells_b"))
    shared = F.arrow_udf(most_common, "long")("cells_a", "cells_b")
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "size_a", "size_b", shared.alias("shared"))
            .where((100 + rule.percent) * F.col("shared") >= rule.percent * (F.col("size_a") + F.col("size_b")))
            .select("a", "b"))


def verified(pairs: DataFrame, sets: DataFrame, rule: JoinRule) -> DataFrame:
    """The pairs ``a`` - ``b`` whose sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return pairs.join(left, "a").join(right, "b").where(100 * common >= rule.percent * union).select("a", "b")


def signature_members(entries: DataFrame) -> DataFrame:
    """The documents of every signature that may have a partner there, with the signature's central document."""
    shared = staged(entries, "shared")
    # The central document of a signature has the fewest unmatched shingles before it.
    centres = (shared.groupBy("keys")
               .agg(F.min("id").alias("low"), F.max("id").alias("high"), F.min("size").alias("least"),
                    F.max("reach").alias("furthest"),
                    F.max(F.struct((F.col("reach") / F.col("size")).alias("part"), (-F.col("id")).alias("minus"),
                                   "size", "reach")).alias("centre"))
               .where("low <> high"))
    return staged(
        shared.join(centres, "keys").where((F.col("reach") >= F.col("least")) & (F.col("size") <= F.col("furthest")))
        .select("keys", "id", "size", "reach", (-F.col("centre.minus")).alias("centre"),
                F.col("centre.size").alias("centre_size"), F.col("centre.reach").alias("centre_reach")), "members")


def component_of_sets(docs: DataFrame, signed: DataFrame, rule: JoinRule) -> DataFrame:
    """Class id and component of every distinct shingle set of the signed documents."""
    classes = signed.where("size > 0").groupBy(*SAME_SET).agg(F.min("doc_id").alias("id"))
    entries = signed.select(F.col("doc_id").alias("id"), "size", F.explode(F.arrays_zip("keys", "reach")).alias("e")
                            ).select("id", "size", "e.keys", "e.reach")
    # Most signatures occur once and go before anything else is done; then one document stands for each class.
    repeated = entries.groupBy("keys").agg(F.min("id").alias("l"), F.max("id").alias("h")).where("l <> h").select("keys")
    with only_result_kept(docs.sparkSession):
        members = signature_members(entries.join(repeated, "keys", "left_semi").join(classes.select("id"), "id", "left_semi"))
    to_centre = staged(
        members.where((F.col("id") != F.col("centre")) & (F.col("size") <= F.col("centre_reach"))
                      & (F.col("centre_size") <= F.col("reach")))
        .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct(), "pairs")
    counted = signed.select("doc_id", "size", "cells").join(
        members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    counted = staged(counted, "counted")
    close = staged(possible(to_centre, counted, rule), "pairs")
    # Sets are needed for these pairs, and for documents that may still be compared beside their centre.
    crowded = members.groupBy("keys").agg(F.count(F.lit(1)).alias("n")).where("n > 2").select("keys")
    wanted = (close.select(F.col("a").alias("doc_id")).union(close.select("b"))
              .union(members.join(crowded, "keys", "left_semi").select("id")).distinct())
    sets = staged(docs.join(wanted.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
                       .select(F.col("doc_id").alias("id"), shingles_of("text", rule.width).alias("shingles")), "sets")
    links = staged(verified(close, sets, rule), "links")
    labels = connected_components(links)
    # Candidates that the central documents left apart are compared with each other.
    named = (members.select("keys", "id", "size", "reach").join(labels, F.col("id") == F.col("node"), "left")
             .select("keys", "id", "size", "reach", F.coalesce("label", "id").alias("label")))
    split = named.groupBy("keys").agg(F.min("label").alias("l"), F.max("label").alias("h")).where("l <> h").select("keys")
    open_members = staged(named.join(split, "keys", "left_semi"), "members")
    x, y = open_members.alias("x"), open_members.alias("y")
    apart = (x.join(y, (F.col("x.keys") == F.col("y.keys")) & (F.col("x.id") < F.col("y.id"))
                    & (F.col("x.label") != F.col("y.label")) & (F.col("x.size") <= F.col("y.reach"))
                    & (F.col("y.size") <= F.col("x.reach")))
             .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
             .join(to_centre, ["a", "b"], "left_anti"))
    more = staged(verified(possible(apart, counted, rule), sets, rule), "links")
    if not more.isEmpty():
        labels = connected_components(links.union(more))
    return staged(classes.join(labels, F.col("id") == F.col("node"), "left")
                  .select(*SAME_SET, F.col("id").alias("class_id"), F.coalesce("label", "id").alias("component")), "classes")


def similar_documents(docs: DataFrame, rule: JoinRule = JoinRule()) -> DataFrame:
    """Similarity component of every document.

    ``docs`` has ``doc_id`` and ``text``.  The result has ``doc_id``,
    ``n_shingles``, ``class_id`` (smallest id among documents with the same
    set) and ``component_id`` (smallest id reachable over links, itself
    included).  Texts without words, NULL ones included, link with nothing.
    Repeated rows of one id count once each and share their component; a NULL
    id gives a NULL component.
    """
    with only_result_kept(docs.sparkSession):
        return staged(components_of_documents(docs.select("doc_id", "text"), rule), "components")


def components_of_documents(docs: DataFrame, rule: JoinRule) -> DataFrame:
    """The rows of :func:`similar_documents`, read from tables that the join still holds."""
    rank_of = frequent_rank(shingle_load(docs.select("text"), rule))
    sign = per_block(lambda block: signatures(block, rank_of, rule),
                     "size long, set_a long, set_b long, cells binary, keys array<long>, reach array<int>")
    signed = staged(docs.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*"), "signatures")
    class_of = component_of_sets(docs, signed, rule)
    # Both sides of a merge join come fresh from a shuffle, so Spark can split the partition of a set with many copies.
    return (signed.select("doc_id", *SAME_SET).join(class_of.hint("merge"), SAME_SET, "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, rule: JoinRule = JoinRule()) -> DataFrame:
    """The document with the smallest id of every similarity component, all its columns kept.

    Of several rows with that id one stays.  Rows without an id cannot be
    told apart by it, so all of them stay.
    """
    firsts = similar_documents(docs, rule).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(firsts.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null")).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document of the corpus."""
    return similar_documents(load(spark, tables_dir, "documents"))
