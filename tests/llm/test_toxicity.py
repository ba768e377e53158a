"""Toxicity scoring tests. All sentences and insults are synthetic test data."""

import math
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.building import create_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_prose
from wakelens.llm import queries
from wakelens.llm.subsequences import DECAY, Nystroem
from wakelens.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, score_toxicity

INSULTS = ["blockhead", "nitwit", "scoundrel", "dummkopf", "болван"]
EXAMPLE_SCHEMA = "text string, label int"


def reference_kernel(left: str, right: str) -> float:
    def vectorise(text: str) -> Counter:
        padded, weights = f"_{text}_", Counter()
        for indices in combinations(range(len(padded)), 3):
            weights[tuple(padded[index] for index in indices)] += DECAY ** (
                indices[2] - indices[0] - 2
            )
        return weights

    a, b = vectorise(left), vectorise(right)
    return (
        sum(a[key] * b[key] for key in a)
        / math.hypot(*a.values())
        / math.hypot(*b.values())
    )


@pytest.fixture(scope="module")
def model(spark):
    clean = [(generate_prose(n, 12), 0) for n in range(400)]
    toxic = [
        (f"{generate_prose(-n, 6)} {INSULTS[n % 5]} {generate_prose(1000 + n, 6)}", 1)
        for n in range(100)
    ]
    mislabelled = [(generate_prose(2000 + n, 12), 1) for n in range(3)] + [
        ("a nitwit", 0),
        (None, 0),
        ("what", None),
    ]
    near_duplicates = [(f"{generate_prose(3000, 80)} nitwit {n}", 1) for n in range(30)]
    return fit_toxicity(
        create_dataframe(
            spark, EXAMPLE_SCHEMA, clean + toxic + mislabelled + near_duplicates
        )
    )


def test_kernel_and_nystroem_features_match_reference():
    landmarks = ["banana", "a", "nitwit", "straße7"]
    others = ["bandana", "nitxwit", "aaaaaaaaaaaaaaaaaaaa", "q"]
    nystroem = Nystroem(pa.array(landmarks))
    strings = pa.array(landmarks + others)
    expected = np.array(
        [
            [reference_kernel(text, landmark) for landmark in landmarks]
            for text in landmarks + others
        ]
    )
    features = nystroem.features(strings)
    weights = np.array([1.0, -2.0, 0.5, 3.0])
    assert nystroem.kernel(strings) == pytest.approx(expected, abs=1e-5)
    assert features @ features[:4].T == pytest.approx(expected, abs=1e-5)
    assert nystroem.linear_function(weights)(strings) == pytest.approx(
        features @ weights, abs=1e-5
    )


@pytest.mark.parametrize(
    "insult",
    ["NITWIT!", "Болван", "blockxhead", "scounndrel", "dumm7kopf", "you,nitwit"]
    + [
        "n.i.t.w.i.t",
        "n i t w i t",
        "N I T W I T!",
        "n - i - t - w - i - t",
        "Nit wit.",
        "scoun\ndrel",
    ],
)
def test_detects_obfuscated_insults_in_long_texts(model, insult):
    assert (
        model.scores(
            pa.array([f"{generate_prose(5000, 3000)} {insult} {generate_prose(5001)}"])
        )[0].as_py()
        >= THRESHOLD
    )


def test_clean_texts_score_below_threshold(model):
    texts = [generate_prose(seed, 200) for seed in range(6000, 6200)] + [
        generate_prose(3000, 80),
        "n i t",
        "w i t",
    ]
    assert model.scores(pa.array(texts)).to_numpy().max() < THRESHOLD


def test_scores_edge_cases_and_drops_only_toxic_documents(spark, model, odd_docs):
    scores = [row.toxicity for row in score_toxicity(odd_docs, model).collect()]
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score < THRESHOLD for score in scores
    )
    filtered_df = drop_toxic(
        create_documents_df(spark, [*EDGE_CASE_TEXTS, (50, "what a scoundrel")]), model
    )
    assert Counter(filtered_df.collect()) == Counter(odd_docs.collect())


@pytest.mark.parametrize(
    "examples",
    [[], [("hi", 0)], [("nitwit", 1)], [("", 1), (None, 0)], [("a", 0), ("a", 1)]],
)
def test_predicts_non_toxic_without_usable_training_examples(spark, examples):
    assert (
        fit_toxicity(create_dataframe(spark, EXAMPLE_SCHEMA, examples))
        .scores(pa.array(["nitwit", ""]))
        .to_numpy()
        .max()
        < 0.1
    )


def test_query_meets_held_out_f1_target_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pandas()
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels.doc_id]
    )
    scores = queries.toxicity_scores(spark, corpus_dir).toArrow()
    rows = labels[held_out].merge(scores.to_pandas(), on="doc_id")
    assert (
        len(scores) == 1000
        and rows.held_out.all()
        and (rows.predicted == (rows.score >= 0.7)).all()
    )
    assert (
        2
        * (rows.toxic & rows.predicted).sum()
        / (rows.toxic.sum() + rows.predicted.sum())
        >= 0.85
    )

    labels.assign(toxic=labels.toxic ^ held_out).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), scores)
