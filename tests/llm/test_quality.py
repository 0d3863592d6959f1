"""Test the factorisation machine against its definition and check held-out accuracy."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from rangeloom.llm.corpus import read_corpus_table
from rangeloom.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    iter_minibatches,
)
from rangeloom.llm.quality import QualityModel, score_quality
from rangeloom.llm.queries import quality_scores
from tests.llm import plain_quality
from tests.llm.support import make_corpus_df, make_edge_case_rows, generate_text
from tests.support import make_df, values

LABELS_SCHEMA = "doc_id long, label int"


@pytest.mark.parametrize("n_rows", [1, 100, 500_000])
def test_minibatches_sample_all_rows_equally_often(n_rows):
    counts = np.bincount(
        np.concatenate(list(iter_minibatches(n_rows, np.random.default_rng(0))))
    )
    assert len(counts) == n_rows and counts.min() == counts.max() >= 5


def test_sum_of_squares_identity_matches_pairwise_interactions():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=(4, 9))
    features = [7, 0, 3, 4]
    feature_values = rng.normal(size=4)
    terms = [
        weights[:, feature] * value for feature, value in zip(features, feature_values)
    ]
    expected = sum(t[0] for t in terms) + sum(
        a[1:] @ b[1:] for a, b in combinations(terms, 2)
    )
    rows = SparseRows(
        np.array([2, *features]), np.append(1, feature_values), np.array([1, 4])
    )
    assert FactorizationMachine(weights).margins(rows) == pytest.approx(
        [weights[0, 2], expected]
    )


def test_learns_nonlinear_xor_interaction():
    pairs = np.random.default_rng(2).integers(0, 2, (400, 2))
    rows = SparseRows((pairs + [0, 2]).ravel(), np.ones(800), np.full(400, 2))
    labels = pairs[:, 0] ^ pairs[:, 1]
    assert (
        (FactorizationMachine.fit(rows, labels, 4, 4).margins(rows) > 0) == labels
    ).all()


def test_logistic_loss_gradients_match_finite_differences():
    rng, epsilon = np.random.default_rng(3), 1e-6
    weights = rng.normal(size=(3, 5))
    labels = np.array([1, 0])
    rows = SparseRows(np.arange(5), rng.normal(size=5), np.array([2, 3]))

    def loss(perturbed_weights):
        margins = FactorizationMachine(perturbed_weights).margins(rows)
        return (np.logaddexp(0, margins) - labels * margins).sum()

    steps = epsilon * np.eye(weights.size).reshape(-1, *weights.shape)
    expected = [
        (loss(weights + step) - loss(weights - step)) / (2 * epsilon) for step in steps
    ]
    gradients = FactorizationMachine(weights)._slopes(rows, labels)
    assert gradients.ravel() == pytest.approx(expected, abs=1e-6)


def test_features_and_scores_match_reference_implementation(spark):
    texts = [
        generate_text(n, 5 * n) if n % 2 else f"BUY {generate_text(n, 1)}!! (9$), " * n
        for n in range(24)
    ]
    rows = [*enumerate(texts, 100), *make_edge_case_rows(long_words=400)]
    docs = make_corpus_df(spark, rows)
    labels = make_df(spark, [(n, n % 2) for n in range(100, 124)], LABELS_SCHEMA)
    model = QualityModel.fit(docs, labels)
    train_features = np.array(
        [plain_quality.compute_text_features(text) for text in texts]
    )
    assert model.centre == pytest.approx(train_features.mean(axis=0))
    assert model.spread == pytest.approx(train_features.std(axis=0).clip(0.01))

    size_bucket = pmod(F.hash(lit(0), "id"), lit(plain_quality.FACT_BUCKETS))
    bucket_by_class = values(spark.range(32).select(size_bucket))
    expected = [
        plain_quality.score(
            model, text, [bucket_by_class[int(np.log2(len(text.encode()) + 1))]]
        )
        for text in (text or "" for _, text in rows)
    ]
    assert values(score_quality(docs, model).select("score")) == pytest.approx(
        expected, abs=1e-5
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (n, generate_text(n, 60) if n % 2 else f"{generate_text(n, 1)} $$$ " * 60)
        for n in range(10, 90)
    ]
    labels = [(n, n % 2) for n in range(10, 70)] + [
        (11, 1),
        (11, 0),
        (None, 1),
        (4, None),
        (-5, 0),
    ]
    docs = make_corpus_df(spark, rows + make_edge_case_rows())
    model = QualityModel.fit(docs, make_df(spark, labels, LABELS_SCHEMA))
    scores = score_quality(docs, model).collect()
    assert [row.doc_id for row in scores] == [
        doc_id for doc_id, _ in rows + make_edge_case_rows()
    ]
    assert all(0 <= row.score <= 1 for row in scores)
    assert all((row.score > 0.5) == row.doc_id % 2 for row in scores[60:80])
    assert dict(scores)[-5] == dict(scores)[1]
    assert score_quality(docs.limit(0), model).count() == 0
    untrained = QualityModel.fit(docs, make_df(spark, [], LABELS_SCHEMA))
    assert set(values(docs.select(untrained.score()))) == {0.5}


def test_metadata_features_are_opt_in(spark):
    rows = [
        (n, generate_text(n // 2, 30), "good" if n % 2 else None) for n in range(200)
    ]
    docs = make_df(spark, rows, "doc_id long, text string, site string")
    labels = make_df(spark, [(n, n % 2) for n in range(100)], LABELS_SCHEMA)
    metadata_scores = values(
        docs.select(QualityModel.fit(docs, labels, metadata=["site"]).score())
    )
    assert [score > 0.5 for score in metadata_scores] == [False, True] * 100
    text_only_scores = values(
        docs.select(QualityModel.fit(docs, labels, max_bytes=9000).score())
    )
    assert text_only_scores[0::2] == text_only_scores[1::2]


def test_held_out_accuracy(spark, large_dir):
    labels = read_corpus_table(spark, large_dir, "labels")
    held_out = (
        quality_scores(spark, large_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    for label in (0, 1):
        predicted = [row.predicted for row in held_out if row.quality == label]
        assert predicted.count(label) > 0.9 * len(predicted) > 50
