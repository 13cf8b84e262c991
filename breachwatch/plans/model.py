"""The high-impact classifier: split, fill, encode, fit, evaluate, save, score.

A breach is high impact when it is a mega breach.  The classifier is an
L2-regularised logistic regression on three categorical features (industry,
breach type, ransomware flag) and three numeric pressure features, fitted on
a reproducible stratified 75% part and evaluated on the other 25%.

Distribution:

* the split ranks rows by an MD5 hash within their class; class quotas come
  from two counts, the boundary is found on a per-class histogram of hash
  prefixes, and only the boundary bucket is ranked row by row;
* fill values, category lists and coefficients are fitted statistics - they
  are the only things that reach the driver;
* fitting is Newton's method with one Spark aggregation per pass over the
  distinct (features, label) rows; scoring is a lazy ``transform``;
* AUC is exact: positives and negatives are counted per distinct score and
  the pairs below each score come from running sums over a score histogram.

Preprocessing (fills and one-hot slots) is a ``SQLTransformer`` stage, so the
saved ``PipelineModel`` is one artifact that scores raw training rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import math
import uuid
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachwatch.operators.windows import month_spine, top_k
from breachwatch.plans.marts import training_rows
from breachwatch.plans.reports import newest_rows
from breachwatch.plans.staging import stage_breaches, stage_kev
from breachwatch.session import DEFAULT_AS_OF, DEFAULT_NOW, checkpoint_root, concurrently
from breachwatch.sources.tables import STORED_TABLES, TableStore, load, materialize

log = logging.getLogger(__name__)

LABEL = "target_high_impact"
CATEGORICAL = ("industry", "breach_type", "ransomware_flag")
NUMERIC = ("kev_added_30d", "kev_added_90d", "avg_cvss_recent")
TEST_SIZE = 0.25
SEED = 42
THRESHOLD = 0.5
_HASH_BUCKET_HEX = 4  # split histogram buckets: first four hex digits, 65,536 per class


# --- split -----------------------------------------------------------------------------------


def class_quotas(counts: dict[bool, int], test_size: float = TEST_SIZE) -> dict[bool, int]:
    """Test rows per class: floor shares, remainder by largest fraction.

    Ties on the fraction go to the larger class, then to ``False``.
    """
    n = sum(counts.values())
    if n == 0:
        raise ValueError("the training set is empty")
    if len([c for c in counts.values() if c > 0]) < 2:
        raise ValueError("the training set has a single class")
    if any(c == 1 for c in counts.values()):
        raise ValueError("a class has a single row, too few to split")
    n_test = math.ceil(test_size * n)
    exact = {c: n_test * k / n for c, k in counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = n_test - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quota[c]), -counts[c], c))
    for c in order[:left]:
        quota[c] += 1
    return quota


def _hash_key(seed: int) -> F.Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("event_id")))


def stratified_split(training: DataFrame, test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """Every training row with ``in_test`` added (the 25% test part is true)."""
    counts = {bool(r[0]): int(r[1]) for r in training.groupBy(LABEL).count().collect() if r[0] is not None}
    for c in (False, True):
        counts.setdefault(c, 0)
    quota = class_quotas(counts, test_size)
    quotas = training.sparkSession.createDataFrame([(c, q) for c, q in quota.items()],
                                                   f"{LABEL} boolean, _quota long")
    cols = training.columns
    keyed = training.withColumn("_h", _hash_key(seed)).withColumn(
        "_b", F.conv(F.substring("_h", 1, _HASH_BUCKET_HEX), 16, 10).cast("int"))
    hist = keyed.groupBy(LABEL, "_b").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(LABEL).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walked = (hist.withColumn("_cum", F.sum("_n").over(running))
              .join(F.broadcast(quotas), LABEL))
    # Per class: the bucket holding the quota's last row and how many of its rows are needed.
    edges = {bool(r[LABEL]): (r["_edge"]["_b"], r["_edge"]["_need"]) for r in
             walked.where(F.col("_cum") >= F.col("_quota")).groupBy(LABEL).agg(
                 F.min_by(F.struct("_b", (F.col("_quota") - F.col("_cum") + F.col("_n")).alias("_need")),
                          F.col("_b")).alias("_edge")).collect()}
    edge_b = F.lit(None).cast("int")
    need = F.lit(None).cast("long")
    for cls, (b, k) in edges.items():
        edge_b = F.when(F.col(LABEL) == F.lit(cls), F.lit(b)).otherwise(edge_b)
        need = F.when(F.col(LABEL) == F.lit(cls), F.lit(k)).otherwise(need)
    rows = keyed.withColumn("_edge_b", edge_b).withColumn("_need", need)
    in_edge = rows.where(F.col("_b") == F.col("_edge_b"))
    ranked = in_edge.withColumn("_r", F.row_number().over(
        Window.partitionBy(LABEL, "_b").orderBy("_h", "event_id")))
    edge = ranked.select(*cols, (F.col("_r") <= F.col("_need")).alias("in_test"))
    rest = rows.where(F.col("_b") != F.col("_edge_b")).select(
        *cols, (F.col("_b") < F.col("_edge_b")).alias("in_test"))
    return rest.unionByName(edge)


# --- fills, encoding -------------------------------------------------------------------------


@dataclass
class Preprocessing:
    """Fitted fill values and category lists."""

    modes: dict[str, str | None]
    medians: dict[str, float]
    categories: dict[str, list[str]]

    @property
    def numeric(self) -> list[str]:
        return [c for c in NUMERIC if c in self.medians]

    def slot_names(self) -> list[str]:
        slots = [f"{c}={v}" for c in CATEGORICAL for v in self.categories[c]]
        return slots + self.numeric


def _as_text(c: str) -> F.Column:
    return F.col(c).cast("string") if c == "ransomware_flag" else F.col(c)


def fit_preprocessing(train: DataFrame, weight: str | None = None) -> Preprocessing:
    """Modes (ties to the smallest text), exact medians and sorted category lists.

    ``weight`` names a column that says how often a row counts.

    One aggregation counts every category value of the three categorical
    features (the counts are the fitted vocabulary, one row per category);
    the mode and the sorted slot list both come from it.  The numeric features take one value per spine month, so their exact
    medians aggregate over a handful of distinct values.
    """
    modes: dict[str, str | None] = {}
    categories: dict[str, list[str]] = {}
    times = F.col(weight) if weight else F.lit(1)
    values = train.select(times.alias("times"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), _as_text(c).alias("v")) for c in CATEGORICAL])).alias("x"))
    counts, row = concurrently(
        lambda: (values.where(F.col("x.v").isNotNull())
                 .groupBy(F.col("x.feature").alias("feature"), F.col("x.v").alias("v"))
                 .agg(F.sum("times").alias("n")).collect()),
        lambda: train.agg(*[F.percentile(c, 0.5, times).alias(c) for c in NUMERIC]).first())
    for c in CATEGORICAL:
        mine = [(r["v"], r["n"]) for r in counts if r["feature"] == c]
        categories[c] = sorted((v for v, _ in mine), key=lambda s: s.encode("utf-8"))
        best = min(mine, key=lambda vn: (-vn[1], vn[0].encode("utf-8")), default=None)
        modes[c] = best[0] if best else None
    medians = {c: float(row[c]) for c in NUMERIC if row[c] is not None}
    return Preprocessing(modes, medians, categories)


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def preprocessing_statement(prep: Preprocessing) -> tuple[str, list[str]]:
    """A ``SQLTransformer`` statement adding one double column per slot, and their names."""
    exprs, cols = [], []
    for c in CATEGORICAL:
        src = f"CAST({c} AS STRING)" if c == "ransomware_flag" else c
        filled = f"coalesce({src}, {_sql_text(prep.modes[c])})" if prep.modes[c] is not None else src
        for v in prep.categories[c]:
            cols.append(f"slot_{len(cols):05d}")
            exprs.append(f"CAST(coalesce({filled} = {_sql_text(v)}, false) AS DOUBLE) AS {cols[-1]}")
    for c in prep.numeric:
        cols.append(f"slot_{len(cols):05d}")
        exprs.append(f"CAST(coalesce(CAST({c} AS DOUBLE), {prep.medians[c]!r}) AS DOUBLE) AS {cols[-1]}")
    return "SELECT *, " + ", ".join(exprs) + " FROM __THIS__", cols


def encode(prep: Preprocessing, rows: DataFrame) -> DataFrame:
    """``event_id`` and the feature array of every row."""
    statement, cols = preprocessing_statement(prep)
    out = SQLTransformer(statement=statement).transform(rows)
    return out.select("event_id", F.array(*[F.col(c) for c in cols]).alias("features"))


# --- fit, score, evaluate --------------------------------------------------------------------


@dataclass
class FittedClassifier:
    """Fitted fills, encoding and coefficients, held as one ``PipelineModel``."""

    model: PipelineModel
    prep: Preprocessing
    n_train: int
    intercept: float
    weights: list[float]
    iterations: int

    def coefficients(self) -> list[tuple[str, float]]:
        return [("intercept", self.intercept), *zip(self.prep.slot_names(), self.weights)]


def scoring_statement(intercept: float, weights: list[float], cols: list[str]) -> str:
    """``SQLTransformer`` statement adding ``p_high_impact = 1 / (1 + exp(-(b + w.x)))``."""
    z = " + ".join([repr(float(intercept))] + [f"({float(w)!r} * {c})" for w, c in zip(weights, cols)])
    return f"SELECT *, 1.0 / (1.0 + exp(-({z}))) AS p_high_impact FROM __THIS__"


def _newton_pass(compact: DataFrame, w: list[float]) -> tuple[float, "object", "object"]:
    """Weighted log-loss, gradient and Hessian at ``w`` in one aggregation.

    Each row carries its non-zero features ``_nz`` (index 0 is the intercept),
    so it emits one gradient entry per non-zero and one Hessian entry per
    pair of non-zeros with ``i <= j`` (the Hessian is symmetric); the entries
    are summed by (i, j).
    """
    import numpy as np

    wl = F.array(*[F.lit(float(x)) for x in w])
    z = F.aggregate("_nz", F.lit(0.0), lambda acc, e: acc + F.element_at(wl, e["i"] + 1) * e["v"])
    sign = F.col("_label") * 2 - 1
    rows = compact.select("_nz", "_label", "_weight", z.alias("_z"))
    p = 1.0 / (1.0 + F.exp(-F.col("_z")))
    loss = F.col("_weight") * F.log1p(F.exp(-sign * F.col("_z")))
    g = F.col("_weight") * (p - F.col("_label"))
    h = F.col("_weight") * p * (1.0 - p)
    entries = F.concat(
        F.array(F.struct(F.lit(-1).alias("i"), F.lit(-1).alias("j"), loss.alias("x"))),
        F.transform("_nz", lambda a: F.struct(a["i"].alias("i"), F.lit(-1).alias("j"), (g * a["v"]).alias("x"))),
        F.flatten(F.transform("_nz", lambda a: F.transform(
            F.filter("_nz", lambda b: b["i"] >= a["i"]),
            lambda b: F.struct(a["i"].alias("i"), b["i"].alias("j"), (h * a["v"] * b["v"]).alias("x"))))))
    sums = rows.select(F.inline(entries)).groupBy("i", "j").agg(F.sum("x").alias("x")).toPandas()
    dim = len(w)
    grad, hess = np.zeros(dim), np.zeros((dim, dim))
    i, j, x = sums["i"].to_numpy(), sums["j"].to_numpy(), sums["x"].to_numpy()
    total = float(x[(i < 0)].sum())
    g = (i >= 0) & (j < 0)
    grad[i[g]] = x[g]
    h = (i >= 0) & (j >= 0)
    hess[i[h], j[h]] = x[h]
    hess[j[h], i[h]] = x[h]  # only the upper triangle is summed; the Hessian is symmetric
    return total, grad, hess


def fit_classifier(train: DataFrame, max_iter: int = 100, tol: float = 1e-6,
                   weight: str | None = None) -> FittedClassifier:
    """Fill, encode and fit ``min 0.5|w|^2 + C * sum(log(1 + exp(-s (w.x + b))))``, ``C = 1``.

    ``weight`` names a column that says how often a row counts.

    The intercept is not penalised and the features are not scaled.  The fit
    is Newton's method: every pass is one Spark aggregation of the loss,
    gradient and Hessian, solved on the driver (a square matrix of side
    "number of slots"), with step halving whenever the objective would rise.
    Convergence is quadratic: once a step is below ``tol`` (relative) the
    remaining error is of the order of its square, far inside 1e-4.

    The features take few distinct values (a handful of categories and one
    pressure row per spine month), so the passes run over the distinct
    (features, label) rows weighted by their count - the same objective, on a
    table whose size does not grow with the number of breaches.
    """
    import numpy as np

    raw = [*CATEGORICAL, *NUMERIC, LABEL]
    prep, grouped = concurrently(
        lambda: fit_preprocessing(train, weight),
        lambda: materialize(train.groupBy(*raw).agg(F.sum(weight or F.lit(1)).cast("double").alias("_weight"))
                            .withColumn("_label", F.col(LABEL).cast("double")), "weighted-rows"))
    statement, cols = preprocessing_statement(prep)
    encoded = SQLTransformer(statement=statement).transform(grouped)
    nz = F.filter(F.array(F.struct(F.lit(0).alias("i"), F.lit(1.0).alias("v")),
                          *[F.struct(F.lit(k + 1).alias("i"), F.col(c).alias("v")) for k, c in enumerate(cols)]),
                  lambda e: e["v"] != 0)
    compact = materialize(encoded.select(nz.alias("_nz"), "_label", "_weight"), "compact")
    totals = compact.agg(F.sum("_weight").alias("n"), F.count_distinct("_label").alias("classes"),
                         F.sum(F.col("_weight") * F.col("_label")).alias("positives")).first()
    n = int(totals["n"] or 0)
    if n == 0:
        raise ValueError("the training part is empty")
    if totals["classes"] < 2:
        raise ValueError("the training part has a single class")

    dim = len(cols) + 1
    ridge = np.eye(dim)
    ridge[0, 0] = 0.0
    w = np.zeros(dim)
    share = totals["positives"] / n
    w[0] = math.log(share / (1.0 - share))  # the intercept-only optimum
    loss, grad, hess = _newton_pass(compact, list(w))
    objective = loss + 0.5 * w @ ridge @ w
    iterations = 0
    for iterations in range(1, max_iter + 1):
        step = np.linalg.solve(hess + ridge, grad + ridge @ w)
        if np.max(np.abs(step)) <= tol * max(1.0, np.max(np.abs(w))):
            w = w - step  # quadratic convergence: the remaining error is of the order of step**2
            break
        scale = 1.0
        while True:
            cand = w - scale * step
            c_loss, c_grad, c_hess = _newton_pass(compact, list(cand))
            c_obj = c_loss + 0.5 * cand @ ridge @ cand
            if c_obj <= objective + 1e-10 * abs(objective):
                break
            scale /= 2
            if scale < 1e-6:
                raise RuntimeError("the logistic fit found no step that lowers its objective")
        w, loss, grad, hess, objective = cand, c_loss, c_grad, c_hess, c_obj
        log.debug("Newton pass %d: step %.3g, scale %.3g, objective %.12g", iterations,
                  float(np.max(np.abs(scale * step))), scale, objective)
    else:
        raise RuntimeError(f"the logistic fit did not converge in {max_iter} passes")
    model = Pipeline(stages=[SQLTransformer(statement=statement),
                             SQLTransformer(statement=scoring_statement(w[0], list(w[1:]), cols))]).fit(grouped)
    log.info("logistic fit: %d Newton passes, objective %.6f", iterations, objective)
    return FittedClassifier(model, prep, n, float(w[0]), [float(x) for x in w[1:]], iterations)


def score(model: PipelineModel, rows: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Rows with ``p_high_impact`` and the thresholded ``predicted`` (``p >= threshold``)."""
    scored = model.transform(rows)
    return (scored.select(*[F.col(c) for c in rows.columns], "p_high_impact")
            .withColumn("predicted", (F.col("p_high_impact") >= threshold).cast("int")))


def exact_auc(scores: DataFrame, label: str = LABEL, score_col: str = "p_high_impact",
              weight: str | None = None) -> DataFrame:
    """One row: exact ROC AUC (ties count one half), positives and negatives.

    ``weight`` names a column that says how often a row counts.

    Counts are taken per distinct score; the negatives below each score are a
    running sum over a 65,536-bucket histogram of scores plus a running sum
    inside the score's bucket, so no window holds the whole test set.
    """
    times = F.col(weight) if weight else F.lit(1)
    per_score = (scores.groupBy(F.col(score_col).alias("_s"))
                 .agg(F.sum(F.when(F.col(label), times).otherwise(0)).alias("_pos"),
                      F.sum(F.when(F.col(label), 0).otherwise(times)).alias("_neg"))
                 .withColumn("_b", F.floor(F.col("_s") * 65536).cast("long")))
    buckets = per_score.groupBy("_b").agg(F.sum("_neg").alias("_bneg"))
    below_bucket = buckets.select("_b", F.coalesce(F.sum("_bneg").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (per_score.join(below_bucket, "_b")
              .withColumn("_below", F.col("_before") + F.coalesce(F.sum("_neg").over(inside), F.lit(0))))
    totals = ranked.agg(
        F.sum(F.col("_pos") * (F.col("_below") + 0.5 * F.col("_neg"))).alias("_wins"),
        F.sum("_pos").cast("long").alias("positives"), F.sum("_neg").cast("long").alias("negatives"))
    return totals.select(
        F.try_divide(F.col("_wins"), F.col("positives").cast("double") * F.col("negatives")).alias("auc"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("long").alias("negatives"))


def classification_report(scores: DataFrame, label: str = LABEL) -> DataFrame:
    """Five rows: classes '0' and '1', accuracy, macro and weighted averages."""
    y = F.col(label).cast("int")
    p = F.col("predicted")
    c = scores.agg(F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
                   F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    f1_1, f1_0 = ratio(2 * p1 * r1, p1 + r1), ratio(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    total = s1 + s0

    def row(name, prec, rec, f1, sup):
        return F.struct(F.lit(name).alias("label"), prec.cast("double").alias("precision"),
                        rec.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        sup.cast("long").alias("support"))

    def wavg(a, b):
        return ratio(a * s0 + b * s1, total)

    rows = F.array(
        row("0", p0, r0, f1_0, s0), row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), ratio(tp + tn, total), total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f1_0, f1_1), total))
    return c.select(F.inline(rows))


# --- the training job ------------------------------------------------------------------------


@dataclass
class TrainingRun:
    fitted: FittedClassifier
    split: DataFrame
    test_scores: DataFrame
    metrics: dict


def train_high_impact(training: DataFrame, model_path: str | None = None, test_size: float = TEST_SIZE,
                      seed: int = SEED, threshold: float = THRESHOLD) -> TrainingRun:
    """Split, fit on the training part, evaluate on the test part and save that same fit."""
    split = stratified_split(training, test_size, seed)
    flagged = materialize(split, "split")
    train = flagged.where(~F.col("in_test")).drop("in_test")
    test = flagged.where(F.col("in_test")).drop("in_test")
    fitted = fit_classifier(train)
    test_scores = materialize(score(fitted.model, test, threshold), "test_scores")
    auc, report, _ = concurrently(lambda: exact_auc(test_scores).first(),
                                  lambda: classification_report(test_scores).collect(),
                                  lambda: save_classifier(fitted, model_path) if model_path else None)
    accuracy = next(r.f1 for r in report if r.label == "accuracy")
    metrics = {"n_train": fitted.n_train, "n_test": int(auc.positives + auc.negatives),
               "auc": float(auc.auc) if auc.auc is not None else None, "accuracy": float(accuracy),
               "report": [r.asDict() for r in report]}
    log.info("holdout AUC %.4f, accuracy %.4f", metrics["auc"] or float("nan"), metrics["accuracy"])
    for r in report:
        log.info("%-12s precision=%s recall=%s f1=%.4f support=%d", r.label, r.precision, r.recall, r.f1, r.support)
    return TrainingRun(fitted, split, test_scores, metrics)


def save_classifier(fitted: FittedClassifier, path: str) -> None:
    """Save preprocessing and model as one ``PipelineModel`` below ``path``.

    Every save has a folder of its own.  The table of slot names and
    coefficients (the intercept first) is published last and names that folder,
    so a save that was cut short is never loaded and leaves the one before it in
    use.
    """
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    pipeline = f"pipeline-{uuid.uuid4().hex}"
    fitted.model.save(f"{path}/{pipeline}")
    names = spark.createDataFrame([(pipeline, i, s, float(w)) for i, (s, w) in enumerate(fitted.coefficients())],
                                  "pipeline string, position int, slot string, coefficient double")
    TableStore(spark, path).publish(names, "slots", partitions=1)


def load_classifier(spark: SparkSession, path: str) -> PipelineModel:
    """The newest complete ``PipelineModel`` saved at ``path``; an error when there is none."""
    saves = TableStore(spark, path)
    if not saves.exists("slots"):
        raise FileNotFoundError(f"no saved classifier at {path}; run the training job first")
    return PipelineModel.load(f"{path}/{saves.read('slots').first().pipeline}")


def saved_coefficients(spark: SparkSession, path: str) -> list[tuple[str, float]]:
    """Terms of the newest complete save at ``path`` in order, the intercept first."""
    rows = TableStore(spark, path).read("slots").orderBy("position").collect()
    return [(r["slot"], r["coefficient"]) for r in rows]


def score_saved(spark: SparkSession, model_path: str, rows: DataFrame) -> DataFrame:
    """Score rows with the saved classifier."""
    return score(load_classifier(spark, model_path), rows)


# --- queries over the stored tables ----------------------------------------------------------


def training_table(spark: SparkSession, tables_dir: str, as_of: dt.date) -> DataFrame:
    """The training set, checkpointed once: the split, fills, fit and scoring all reread it."""
    return materialize(training_rows(stage_breaches(load(spark, tables_dir, "breach_store"), DEFAULT_NOW),
                                     stage_kev(load(spark, tables_dir, "kev_store"), DEFAULT_NOW),
                                     load(spark, tables_dir, "cve_store"), month_spine(spark, as_of)), "training")


def default_model_path(spark: SparkSession, tables_dir: str, as_of: dt.date) -> str:
    """Where the model trained on ``tables_dir`` at ``as_of`` is kept, below the checkpoint root.

    The name changes with the tables' files, so new data never meets a model
    of the old.  Only names, sizes and times of the files are read.
    """
    folder = tables_dir.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([f"{folder}/{name}.parquet" for name in STORED_TABLES]))
    state = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]
    tag = hashlib.sha1(f"{folder}|{as_of.isoformat()}|{state}".encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/breachwatch/models/high_impact-{tag}"


def _split_rows(spark, tables_dir, as_of):
    training = training_table(spark, tables_dir, as_of)
    flagged = materialize(stratified_split(training), "split")
    return flagged.where(~F.col("in_test")).drop("in_test"), flagged.where(F.col("in_test")).drop("in_test")


def stratified_split_query(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """75/25 split of the training set with class proportions kept."""
    return stratified_split(training_table(spark, tables_dir, as_of)).select("event_id", LABEL, "in_test")


def imputation_values(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Fill values fitted on the training part."""
    train, _ = _split_rows(spark, tables_dir, as_of)
    prep = fit_preprocessing(train)
    rows = [(c, "mode", prep.modes[c], None) for c in CATEGORICAL]
    rows += [(c, "median", None, prep.medians[c]) for c in prep.numeric]
    return spark.createDataFrame(rows, "feature string, kind string, text_value string, numeric_value double")


def feature_encoding(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The encoded feature vector of every training-set row."""
    train, _ = _split_rows(spark, tables_dir, as_of)
    return encode(fit_preprocessing(train), training_table(spark, tables_dir, as_of))


def logistic_fit(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Coefficients of the fitted classifier, one row per term."""
    train, _ = _split_rows(spark, tables_dir, as_of)
    return spark.createDataFrame(fit_classifier(train).coefficients(), "term string, coefficient double")


def holdout_scores(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                   threshold: float = THRESHOLD) -> DataFrame:
    """Probability and prediction for every test row."""
    train, test = _split_rows(spark, tables_dir, as_of)
    scored = score(fit_classifier(train).model, test, threshold)
    return scored.select("event_id", LABEL, "p_high_impact", "predicted")


def holdout_auc(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Exact ROC AUC on the test part."""
    return exact_auc(holdout_scores(spark, tables_dir, as_of))


def holdout_report(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per-class precision, recall, F1 and support on the test part."""
    return classification_report(holdout_scores(spark, tables_dir, as_of))


def high_impact_training(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                         model_path: str | None = None) -> DataFrame:
    """Train, evaluate and save; returns the part sizes, AUC and accuracy."""
    path = model_path or default_model_path(spark, tables_dir, as_of)
    run = train_high_impact(training_table(spark, tables_dir, as_of), path)
    m = run.metrics
    return spark.createDataFrame([(m["n_train"], m["n_test"], m["auc"], m["accuracy"])],
                                 "n_train bigint, n_test bigint, auc double, accuracy double")


def trained_model(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> str:
    """Where the model of these tables is saved; runs the training job first if it has not run on them yet."""
    path = default_model_path(spark, tables_dir, as_of)
    if not TableStore(spark, path).exists("slots"):
        log.info("no model of %s as of %s yet: training one", tables_dir, as_of)
        high_impact_training(spark, tables_dir, as_of, path)
    return path


def batch_risk_scoring(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                       model_path: str | None = None) -> DataFrame:
    """Probability of high impact for every training row, from the saved classifier."""
    path = model_path or trained_model(spark, tables_dir, as_of)
    return score_saved(spark, path, training_table(spark, tables_dir, as_of)).select("event_id", "p_high_impact")


RISK_COLUMNS = ("event_id", "event_date", "industry", "breach_type", "ransomware_flag", LABEL, "p_high_impact")


def rank_risks(scored: DataFrame, k: int | None = 25, rank_col: str | None = None) -> DataFrame:
    """The ``k`` highest probabilities, ties by event id."""
    return top_k(scored.select(*RISK_COLUMNS), k, [F.desc("p_high_impact"), F.asc("event_id")], rank_col)


def recent_risk_scoring(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                        n: int = 2000, k: int = 25, model_path: str | None = None) -> DataFrame:
    """The most likely high-impact events among the newest ``n``."""
    path = model_path or trained_model(spark, tables_dir, as_of)
    recent = newest_rows(training_table(spark, tables_dir, as_of), n)
    return rank_risks(score_saved(spark, path, recent), k)


def top_risks(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, k: int = 25,
              model_path: str | None = None) -> DataFrame:
    """The highest-probability events across the whole training set, ranked."""
    path = model_path or trained_model(spark, tables_dir, as_of)
    scored = score_saved(spark, path, training_table(spark, tables_dir, as_of))
    return rank_risks(scored, k, "rank")
