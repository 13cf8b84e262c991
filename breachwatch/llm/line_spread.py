"""Boilerplate lines, found by the number of distinct sites that carry them.

A HyperLogLog sketch of the sites is kept for every line; sketches of one line
merge while Spark aggregates, so a line found everywhere costs no more than any
other.  Lines whose estimate lies close to the threshold get an exact count.

Copies of a whole document spread its lines over sites as well.  Documents that
consist mostly of spread lines therefore count apart: a line is boilerplate if
it spreads among the others, or if it belongs to a notice, that is, to spread
lines that stand together in short pages whose remaining texts are different.
Edited copies of one document have remaining texts that are alike.  All steps
are built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachwatch.sources.tables import load, materialize, only_result_kept

#: Distinct sites from which a line counts as boilerplate.
MIN_SITES = 10
#: Characters a line needs to be judged unless the caller says otherwise; shorter ones repeat by chance.
MIN_CHARS = 15
#: Share of a document in spread lines above which it is a copy or carries a long notice.
MOSTLY_SPREAD = 0.5
#: Share above which it is a copy in any case: texts with 8/9 in common have a similarity of 0.8.
COPY_SHARE = 8 / 9
#: Parts over which the documents with one very common line are spread.
PARTS = 16
#: Relative error of the estimates at this sketch size, three standard deviations wide.
SKETCH_LOG_K, SKETCH_ERROR = 12, 0.04


def line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def text_outside(text: Column, keys: Column) -> Column:
    """The lines of ``text`` whose key is not among ``keys``."""
    return F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(keys, line_key(line)))


def notice_lines(docs: DataFrame, shares: DataFrame, min_sites: int) -> DataFrame:
    """``key`` of the lines of notices that make up most of short pages.

    ``shares`` has one row per document with spread lines: ``doc_id``, ``site``,
    ``share`` and ``keys``, the lines.  Pages with the same spread lines are one
    group.  The smallest hash of the words outside those lines tells different
    texts apart, while most edits of one text leave it as it is.  The lines are a
    notice if there are ``min_sites`` such hashes on as many sites, and at least
    one for every two pages.
    """
    pages = shares.where((F.col("share") > MOSTLY_SPREAD) & (F.col("share") <= COPY_SHARE)).alias("page")
    words = F.filter(F.split(F.array_join(text_outside(F.col("doc.text"), F.col("page.keys")), " "), r"\s+"), lambda w: w != "")
    rest = docs.select("doc_id", "text").alias("doc").join(pages, F.col("doc.doc_id") == F.col("page.doc_id")).select(
        "page.site", "page.keys", F.array_min(F.transform(words, lambda w: F.xxhash64(w))).alias("voice"))
    # Counted per voice and site first, so that a large group is reduced before it meets in one task.
    voices = (rest.where("voice is not null").groupBy("keys", "voice", "site").agg(F.count(F.lit(1)).alias("pages"))
              .groupBy("keys").agg(F.sum("pages").alias("pages"), F.countDistinct("voice").alias("voices"),
                                   F.countDistinct("site").alias("sites")))
    return voices.where((F.col("voices") >= min_sites) & (F.col("sites") >= min_sites)
                        & (2 * F.col("voices") >= F.col("pages"))).select(F.explode("keys").alias("key"))


def spread_lines(docs: DataFrame, min_sites: int, min_chars: int) -> DataFrame:
    """Each line that ``min_sites`` sites or more carry, once for every document that has it."""
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(line) >= min_chars)
    found = materialize(
        docs.where("doc_id is not null").select("doc_id", F.col("source").alias("site"), F.length("text").alias("size"),
                    F.explode(F.array_distinct(F.transform(
                        lines, lambda x: F.struct(line_key(x).alias("key"), F.length(x).alias("chars"))))).alias("line"))
        .select("doc_id", "site", "size", "line.key", "line.chars"), "lines")
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LOG_K)))
    margin = 1 + SKETCH_ERROR * min_sites
    spread = materialize(found.groupBy("key").agg(sites.alias("sites")).where(F.col("sites") >= min_sites - margin), "spread")
    near = spread.where(F.col("sites") <= min_sites + margin).select("key")
    exact = (found.join(near, "key").groupBy("key").agg(F.countDistinct("site").alias("sites"))
             .where(F.col("sites") >= min_sites).select("key"))
    certain = spread.where(F.col("sites") > min_sites + margin).select("key").union(exact)
    return materialize(found.join(certain, "key"), "hits")


def boilerplate_lines(docs: DataFrame, min_sites: int = MIN_SITES, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id`` and ``keys`` of the boilerplate lines in each document that has any."""
    with only_result_kept(docs.sparkSession):
        hits = spread_lines(docs, min_sites, min_chars)
    shares = materialize(hits.groupBy("doc_id").agg(
        F.max("site").alias("site"), (F.sum("chars") / F.max("size")).alias("share"),
        F.array_sort(F.collect_set("key")).alias("keys")).where(F.col("share") > MOSTLY_SPREAD), "mostly-spread")
    among_others = (hits.join(shares.select("doc_id"), "doc_id", "left_anti").groupBy("key")
                    .agg(F.countDistinct("site").alias("sites")).where(F.col("sites") >= min_sites).select("key"))
    boilerplate = among_others.union(notice_lines(docs, shares, min_sites)).distinct()
    # The short list of lines is repeated for every part, so that no line sends all its documents to one task.
    parts = boilerplate.select("key", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    removed = hits.withColumn("part", F.pmod(F.hash("doc_id"), F.lit(PARTS))).join(parts, ["key", "part"])
    return removed.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def without_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents with their boilerplate lines taken out, and ``removed_lines`` with their number.

    ``docs`` has ``doc_id``, ``text`` and ``source`` (the site); ``text`` and
    ``n_chars`` are replaced, other columns pass through, but for one named
    ``removed_lines``.  A NULL site counts as no site.  NULL texts and rows
    without an id stay as they are; rows that share an id share their
    boilerplate.  A text that was all boilerplate becomes empty.  Lines of fewer
    than ``min_chars`` characters always stay; 0 judges them all, blank ones too.
    """
    found = boilerplate_lines(docs, min_sites, min_chars).alias("found")
    # A merge join at every size: the list of affected documents has no bound, so it is never broadcast.
    joined = docs.alias("doc").join(found.hint("merge"), F.col("doc.doc_id") == F.col("found.doc_id"), "left")
    lines = F.split("doc.text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("found.keys", line_key(line)) | (F.length(line) < min_chars))
    text = F.when(F.col("found.keys").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    cleaned = joined.select(F.struct(*[F.col(f"doc.`{c}`") for c in docs.columns]).alias("doc"), text.alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    removed = F.size(F.split("doc.text", "\n")) - F.size(F.split("text", "\n"))
    return cleaned.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns if c != "removed_lines"],
                          F.when(F.col("text") == "", F.size(F.split("doc.text", "\n")))
                          .otherwise(removed).alias("removed_lines"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the corpus without the lines that many sites carry."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "source", "text", "n_chars")
    return without_boilerplate(docs).drop("source")
