"""Tests for quality scoring. The low-quality texts defined here are synthetic."""

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_prose
from wakelens.llm import queries
from wakelens.llm.heuristics import ABSTAIN
from wakelens.llm.quality import (
    LabelModel,
    drop_low_quality,
    fit_quality,
    score_quality,
)


def generate_low_quality_text(seed: int) -> str:
    pattern = ["{0}$$$", "{1}!!", "{0} |", "{0} {0} {0}"][seed % 4]
    return " ".join(
        pattern.format(word, word.upper()) for word in generate_prose(seed).split()
    )


def test_expectation_maximisation_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.7, 0.6, 0.55])
    labels = rng.random((50_000, 1)) < 0.7
    votes = np.where(
        rng.random((50_000, 5)) < 0.2,
        ABSTAIN,
        labels == (rng.random((50_000, 5)) < accuracies),
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(
        accuracies, abs=0.015
    ) and model.good_share == pytest.approx(0.7, abs=0.02)
    majority_vote = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    assert ((model.posterior(votes) > 0.5) == labels[:, 0]).mean() > (
        majority_vote == labels[:, 0]
    ).mean() + 0.03


def test_query_agrees_with_held_out_labels(spark, corpus_dir):
    scores = queries.quality_scores(spark, corpus_dir)
    rows = scores.join(
        queries.read_corpus_table(spark, corpus_dir, "labels"), "doc_id", "left"
    ).toPandas()
    assert len(rows) == rows.doc_id.nunique() == 1000 and rows.score.between(0, 1).all()
    assert (
        rows.kept[rows.quality == 1].mean() >= 0.99
        and rows.kept[rows.quality == 0].mean() <= 0.05
    )


def test_model_fitted_on_sample_scores_all_documents_including_edge_cases(spark):
    rows = [
        (
            100 + n,
            generate_low_quality_text(n // 5) if n % 5 == 0 else generate_prose(n),
        )
        for n in range(500)
    ]
    docs = create_documents_df(spark, rows + EDGE_CASE_TEXTS)
    model = fit_quality(docs, sample_docs=200)
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert {
        row.doc_id for row in filtered_df.where("doc_id BETWEEN 100 AND 999").collect()
    } == {n for n, _ in rows if n % 5}
    scores = score_quality(docs, model).select("doc_id", "quality").collect()
    assert len(scores) == docs.count() and [
        dict(scores)[doc_id] for doc_id in (1, 2, 3)
    ] == [0, 0, 0]
    assert dict(scores)[2**63 - 1] > 0.9


def test_model_fitted_on_empty_table_returns_neutral_score(spark):
    model = fit_quality(create_documents_df(spark, []))
    assert (
        score_quality(create_documents_df(spark, [(1, "word")]), model).first().quality
        == 0.5
    )
