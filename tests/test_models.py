"""Churn split and models: split laws, quality bars, and metrics against brute-force versions."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.operators.curves import descending_rank, roc_auc, roc_points
from shoplens.operators.split import stratified_split
from shoplens.plans import churn, master, models, rfm
from shoplens.sources.tables import Tables


@pytest.fixture(scope="module")
def fitted(spark, sf01):
    scores = rfm.rfm_master_scores(master.delivered_rows(master.master_table(Tables(spark, sf01)))).checkpoint()
    labels = churn.churn_labels_master(scores)
    return models.ChurnModels.of(churn.with_churn_label(scores)), scores, labels


def brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def brute_roc(rows):
    pos = sum(1 for y, _ in rows if y == 1)
    neg = len(rows) - pos
    pts = [(None, 0, 0)]
    for t in sorted({s for _, s in rows}, reverse=True):
        pts.append((t, sum(1 for y, s in rows if y == 1 and s >= t), sum(1 for y, s in rows if y == 0 and s >= t)))
    keep = []
    for i, p in enumerate(pts):
        if i in (0, len(pts) - 1):
            keep.append(p)
            continue
        a, b, c = pts[i - 1], p, pts[i + 1]
        if (c[1] - b[1]) != (b[1] - a[1]) or (c[2] - b[2]) != (b[2] - a[2]):
            keep.append(p)
    return [(t, fp / neg, tp / pos) for t, tp, fp in keep]


def _random_scores(spark, n, seed, distinct=None):
    rnd = random.Random(seed)
    rows = [(f"p{i}", rnd.randrange(2), float(rnd.randrange(distinct)) / distinct if distinct else rnd.random())
            for i in range(n)]
    return rows, spark.createDataFrame(rows, "id string, y int, s double")


@pytest.mark.parametrize("n,distinct", [(12, 4), (200, 7), (300, None)])
def test_auc_and_roc_equal_brute_force(spark, n, distinct):
    rows, df = _random_scores(spark, n, n, distinct)
    pairs = [(y, s) for _, y, s in rows]
    got = roc_auc(df, "y", "s").first()
    assert math.isclose(got.auc, brute_auc(pairs), rel_tol=1e-12)
    pts = [(r.threshold, r.fpr, r.tpr) for r in roc_points(df, "y", "s").orderBy("idx").collect()]
    want = brute_roc(pairs)
    assert len(pts) == len(want)
    for a, b in zip(pts, want):
        assert a[0] == b[0] and math.isclose(a[1], b[1]) and math.isclose(a[2], b[2])


def test_descending_rank_shares_lowest_rank_on_ties(spark):
    rows, df = _random_scores(spark, 150, 3, 5)
    got = {r.id: r.rank for r in descending_rank(df, "s", "id").collect()}
    for pid, _, s in rows:
        assert got[pid] == 1 + sum(1 for _, _, t in rows if t > s)


def test_descending_rank_of_scores_that_span_slices(spark):
    scores = [0.5] * 300 + [None] * 40 + [0.9, 0.1, 0.1]
    df = spark.createDataFrame(list(enumerate(scores)), "id int, s double")
    got = {r.id: r.rank for r in descending_rank(df, "s", "id").collect()}
    first = {0.9: 1, 0.5: 2, 0.1: 302, None: 304}
    assert got == {i: first[s] for i, s in enumerate(scores)}
    assert descending_rank(df.filter("false"), "s", "id").count() == 0


@pytest.mark.parametrize("n0,n1", [(10, 1), (301, 2015), (5, 5), (1, 0)])
def test_stratified_split_counts(spark, n0, n1):
    rows = [(f"a{i}", 0) for i in range(n0)] + [(f"b{i}", 1) for i in range(n1)]
    df = spark.createDataFrame(rows, "id string, y int")
    split = stratified_split(df, "id", "y", 0.2, 42)
    test = Counter(r.y for r in split.filter("is_test").collect())
    n = n0 + n1
    assert sum(test.values()) == math.ceil(0.2 * n)
    for label, count in ((0, n0), (1, n1)):
        assert test.get(label, 0) in (math.floor(0.2 * count), math.ceil(0.2 * count))
    again = stratified_split(df, "id", "y", 0.2, 42)
    assert sorted(split.filter("is_test").select("id").collect()) == sorted(again.filter("is_test").select("id").collect())


def test_models_meet_quality_bars(fitted):
    m, _, _ = fitted
    auc = {r.model: r.auc for r in models.model_auc(m).collect()}
    assert auc[models.LR_NAME] >= 0.97 and auc[models.RF_NAME] >= 0.98
    for scored in (m.lr_scores, m.rf_scores):
        bad = scored.filter((F.col("probability") > 0.5).cast("int") != F.col("prediction")).count()
        assert bad == 0


def test_metrics_equal_brute_force(fitted):
    m, _, _ = fitted
    for name, scored in ((models.LR_NAME, m.lr_scores), (models.RF_NAME, m.rf_scores)):
        rows = [(r.churned, r.probability, r.prediction) for r in scored.collect()]
        auc = [r for r in models.model_auc(m).collect() if r.model == name][0]
        assert math.isclose(auc.auc, brute_auc([(y, s) for y, s, _ in rows]), rel_tol=1e-12)
        cells = Counter((y, p) for y, _, p in rows)
        cm = {(r.actual, r.predicted): r.n for r in models.confusion_matrix(m).collect() if r.model == name}
        assert cm == {(a, p): cells.get((a, p), 0) for a in (0, 1) for p in (0, 1)}
        report = {r["class"]: r for r in models.classification_report(m).collect() if r.model == name}
        tp, fp, fn = cells[(1, 1)], cells[(0, 1)], cells[(1, 0)]
        precision = tp / (tp + fp) if tp + fp else 0.0
        recall = tp / (tp + fn) if tp + fn else 0.0
        assert math.isclose(report["Churned"].precision, precision) and math.isclose(report["Churned"].recall, recall)
        assert report["accuracy"].support == len(rows)
        assert math.isclose(report["accuracy"].f1, (cells[(0, 0)] + tp) / len(rows))
        roc = [(r.threshold, r.fpr, r.tpr) for r in models.roc_points(m).collect() if r.model == name]
        assert len(roc) == len(brute_roc([(y, s) for y, s, _ in rows]))


def test_split_and_importances(fitted):
    m, scores, _ = fitted
    assert m.split.count() == scores.count()
    imp = models.feature_importance(m).collect()
    assert len(imp) == 6 and math.isclose(sum(r.importance for r in imp), 1.0)
    assert [r.importance for r in imp] == sorted(r.importance for r in imp)


def test_risk_scores_cover_every_person(fitted):
    m, scores, labels = fitted
    risk = models.churn_risk_scores(m, labels)
    assert risk.count() == scores.count()
    test_rows = [(r.churned, r.churn_probability) for r in risk.filter("is_test").collect()]
    assert brute_auc(test_rows) >= 0.98


def test_forest_gives_equal_rows_for_equal_splits(fitted):
    ready, scores, labels = fitted
    again = models.ChurnModels.of(churn.with_churn_label(scores.repartition(5)))
    assert sorted(again.rf_scores.collect()) == sorted(ready.rf_scores.collect())
    assert "lr" not in vars(again)  # only the model in use is fitted


def test_auc_of_no_rows(spark):
    empty = spark.createDataFrame([], "churned int, recency int")
    assert tuple(roc_auc(empty, "churned", "recency").first()) == (0, 0, None)
