"""Classifier pieces: split quotas, fills, encoding, Newton fit, AUC, report, saved model."""

import random

import numpy as np
import pytest

from breachwatch.plans.model import (CATEGORICAL, classification_report, class_quotas, encode, exact_auc,
                                     fit_classifier, fit_preprocessing, load_classifier, save_classifier, score,
                                     stratified_split)

SCHEMA = ("event_id string, industry string, breach_type string, ransomware_flag boolean, kev_added_30d long, "
          "kev_added_90d long, avg_cvss_recent double, target_high_impact boolean")


def synthetic(spark, n=600, seed=1):
    """Invented training rows whose label depends on the features."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        ind = rng.choice(["energy", "finance", "healthcare", None])
        bt = rng.choice(["Theft", "Ransomware", "Hacking", None])
        flag = bt == "Ransomware"
        k30 = rng.choice([0, 3, 7, None])
        k90 = (k30 or 0) + rng.choice([0, 2, 9])
        cv = rng.choice([5.5, 7.25, None])
        z = -1.0 + 0.8 * (ind == "finance") + 1.2 * flag + 0.1 * (k30 or 0) - 0.05 * k90
        y = bool(rng.random() < 1 / (1 + np.exp(-z)))
        rows.append((f"BR-{i:06d}", ind, bt, flag, k30, k90, cv, y))
    return spark.createDataFrame(rows, SCHEMA)


def test_class_quotas():
    assert class_quotas({False: 6, True: 3}) == {False: 2, True: 1}
    assert class_quotas({False: 5, True: 5}) == {False: 2, True: 1} or class_quotas({False: 5, True: 5}) == {False: 1, True: 2}
    with pytest.raises(ValueError):
        class_quotas({False: 0, True: 4})
    with pytest.raises(ValueError):
        class_quotas({False: 1, True: 4})
    with pytest.raises(ValueError):
        class_quotas({False: 0, True: 0})


def test_split_sizes_and_reproducibility(spark):
    df = synthetic(spark)
    a = {r.event_id: r.in_test for r in stratified_split(df).collect()}
    b = {r.event_id: r.in_test for r in stratified_split(df.repartition(7)).collect()}
    assert a == b and len(a) == 600
    labels = {r.event_id: r.target_high_impact for r in df.collect()}
    counts = {c: sum(1 for v in labels.values() if v == c) for c in (False, True)}
    quota = class_quotas(counts)
    for c in (False, True):
        assert sum(1 for e, t in a.items() if t and labels[e] == c) == quota[c]


def test_mode_median_and_encoding(spark):
    rows = [("1", "b", "x", True, 1, 1, None, True), ("2", "a", "x", False, 2, 2, None, False),
            ("3", "b", None, None, 3, 3, None, True), ("4", "a", "y", False, 10, 10, None, False),
            ("5", None, "y", True, None, None, None, True)]
    df = spark.createDataFrame(rows, SCHEMA)
    prep = fit_preprocessing(df)
    assert prep.modes == {"industry": "a", "breach_type": "x", "ransomware_flag": "false"}
    assert prep.medians == {"kev_added_30d": 2.5, "kev_added_90d": 2.5}
    assert prep.categories["industry"] == ["a", "b"]
    unseen = spark.createDataFrame([("9", "z", "x", None, None, 4, 1.0, False)], SCHEMA)
    vec = encode(prep, unseen).first().features
    assert vec == [0.0, 0.0, 1.0, 0.0, 1.0, 0.0, 2.5, 4.0]


def test_newton_fit_matches_numpy(spark):
    df = synthetic(spark)
    fitted = fit_classifier(df)
    enc = encode(fitted.prep, df).join(df.select("event_id", "target_high_impact"), "event_id").collect()
    X = np.array([r.features for r in enc])
    y = np.array([1.0 if r.target_high_impact else 0.0 for r in enc])
    Xa = np.hstack([np.ones((len(X), 1)), X])
    w = np.zeros(Xa.shape[1])
    ridge = np.eye(Xa.shape[1])
    ridge[0, 0] = 0
    for _ in range(50):
        p = 1 / (1 + np.exp(-(Xa @ w)))
        step = np.linalg.solve(ridge + (Xa * (p * (1 - p))[:, None]).T @ Xa, ridge @ w + Xa.T @ (p - y))
        w -= step
    got = np.array([c for _, c in fitted.coefficients()])
    assert np.allclose(got, w, rtol=1e-6, atol=1e-8)
    scored = {r.event_id: r.p_high_impact for r in score(fitted.model, df).collect()}
    ids = [r.event_id for r in enc]
    assert np.allclose([scored[i] for i in ids], 1 / (1 + np.exp(-(Xa @ w))), atol=1e-9)


def test_single_class_is_refused(spark):
    df = spark.createDataFrame([("1", "a", "x", True, 1, 1, 1.0, True), ("2", "b", "y", False, 1, 1, 1.0, True)], SCHEMA)
    with pytest.raises(ValueError):
        fit_classifier(df)


def test_auc_and_report(spark):
    pos = [0.2, 0.4, 0.5, 0.8]
    neg = [0.1, 0.3, 0.4, 0.5]
    rows = [(f"p{i}", True, p, int(p >= 0.5)) for i, p in enumerate(pos)] + \
           [(f"n{i}", False, p, int(p >= 0.5)) for i, p in enumerate(neg)]
    scores = spark.createDataFrame(rows, "event_id string, target_high_impact boolean, p_high_impact double, predicted int")
    auc = exact_auc(scores).first()
    assert (auc.auc, auc.positives, auc.negatives) == (0.6875, 4, 4)
    report = {r.label: r for r in classification_report(scores).collect()}
    assert report["1"].precision == pytest.approx(2 / 3) and report["1"].recall == 0.5
    assert report["1"].f1 == pytest.approx(4 / 7)
    assert report["0"].precision == pytest.approx(3 / 5) and report["0"].recall == 0.75
    assert report["accuracy"].f1 == 5 / 8 and report["accuracy"].precision is None
    assert report["weighted avg"].support == 8


def test_saved_model_scores_the_same(spark, workspace):
    df = synthetic(spark, 200, seed=5)
    fitted = fit_classifier(df)
    path = f"{workspace}/model"
    with pytest.raises(FileNotFoundError):
        load_classifier(spark, path)
    save_classifier(fitted, path)
    before = {r.event_id: r.p_high_impact for r in score(fitted.model, df).collect()}
    after = {r.event_id: r.p_high_impact for r in score(load_classifier(spark, path), df).collect()}
    assert before == after
    assert CATEGORICAL[0] == "industry"


def test_a_save_cut_short_is_never_loaded(spark, workspace, monkeypatch):
    path = f"{workspace}/model"
    old, new = (fit_classifier(synthetic(spark, 200, seed=s)) for s in (5, 6))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the save was complete")  # simulated stop for the test

    save_classifier(old, path)
    with monkeypatch.context() as patched:
        patched.setattr("breachwatch.plans.model.TableStore.publish", stop)
        with pytest.raises(RuntimeError):
            save_classifier(new, path)
    rows = synthetic(spark, 50)
    scores = lambda model: sorted(r.p_high_impact for r in score(model, rows).collect())
    assert scores(load_classifier(spark, path)) == scores(old.model)
    save_classifier(new, path)
    assert scores(load_classifier(spark, path)) == scores(new.model)


def test_new_data_has_a_model_of_its_own(spark, workspace):
    from breachwatch.plans.model import default_model_path
    from breachwatch.session import DEFAULT_AS_OF

    for name in ("breach_store", "kev_store", "cve_store"):
        spark.range(3).write.parquet(f"{workspace}/{name}.parquet")
    first = default_model_path(spark, workspace, DEFAULT_AS_OF)
    assert default_model_path(spark, workspace, DEFAULT_AS_OF) == first
    spark.range(2).write.mode("append").parquet(f"{workspace}/kev_store.parquet")
    assert default_model_path(spark, workspace, DEFAULT_AS_OF) != first


def test_holdout_queries_agree_with_coefficients_and_pairs(spark):
    from breachwatch.plans import model as queries
    from tests_support import data_dir

    d = data_dir("sf0.001")
    terms = {r.term: r.coefficient for r in queries.logistic_fit(spark, d).collect()}
    names = [t for t in terms if t != "intercept"]
    features = {r.event_id: r.features for r in queries.feature_encoding(spark, d).collect()}
    split = {r.event_id: r.in_test for r in queries.stratified_split_query(spark, d).collect()}
    scores = queries.holdout_scores(spark, d).collect()
    assert {r.event_id for r in scores} == {e for e, t in split.items() if t}
    w = np.array([terms[n] for n in names])
    for r in scores:
        z = terms["intercept"] + float(np.dot(w, features[r.event_id]))
        assert r.p_high_impact == pytest.approx(1 / (1 + np.exp(-z)), abs=1e-12)
        assert r.predicted == int(r.p_high_impact >= 0.5)
    pos = [r.p_high_impact for r in scores if r.target_high_impact]
    neg = [r.p_high_impact for r in scores if not r.target_high_impact]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    auc = queries.holdout_auc(spark, d).first()
    assert (auc.positives, auc.negatives) == (len(pos), len(neg))
    assert auc.auc == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
    report = {r.label: r for r in queries.holdout_report(spark, d).collect()}
    correct = sum(r.predicted == int(r.target_high_impact) for r in scores)
    assert report["accuracy"].f1 == pytest.approx(correct / len(scores))


def test_top_risks_are_the_best_scored_rows(spark):
    from breachwatch.plans import model as queries
    from tests_support import data_dir

    d = data_dir("sf0.001")
    scored = sorted(((r.p_high_impact, r.event_id) for r in queries.batch_risk_scoring(spark, d).collect()),
                    key=lambda t: (-t[0], t[1]))
    top = sorted(queries.top_risks(spark, d).collect(), key=lambda r: r.rank)
    assert [r.rank for r in top] == list(range(1, 26))
    assert [(r.p_high_impact, r.event_id) for r in top] == scored[:25]


def test_recent_risks_come_from_the_newest_events(spark):
    from breachwatch.plans import model as queries
    from breachwatch.plans import reports
    from tests_support import data_dir

    d = data_dir("sf0.001")
    newest = {r.event_id for r in reports.recent_events(spark, d, n=200).collect()}
    scores = {r.event_id: r.p_high_impact for r in queries.batch_risk_scoring(spark, d).collect()}
    expected = sorted(((scores[e], e) for e in newest), key=lambda t: (-t[0], t[1]))[:10]
    got = queries.recent_risk_scoring(spark, d, n=200, k=10).collect()
    assert sorted(((r.p_high_impact, r.event_id) for r in got), key=lambda t: (-t[0], t[1])) == expected
