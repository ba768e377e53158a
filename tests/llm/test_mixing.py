import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_prose
from wakelens.llm import queries
from wakelens.llm.mixing import MixtureConfig, mix_sources, plan_mix


def reference_targets(sizes: dict, weight_cycle=(5, 2, 1)) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_cycle[i % len(weight_cycle)] for i, source in enumerate(sources)
    }
    targets = {}
    while True:
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        if not (
            over_cap := [
                source
                for source, weight in weights.items()
                if rate * weight > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: rate * weight for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(plan: list, rows: list[tuple]) -> None:
    doc_sizes = [
        (doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")), source)
        for doc_id, text, source in rows
    ]
    assert Counter((row.doc_id, row.size, row.source) for row in plan) == Counter(
        doc_sizes
    )
    sizes = {
        source: sum(size for _, size, doc_source in doc_sizes if doc_source == source)
        for _, _, source in doc_sizes
    }
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size and row.copies <= 3
            for row in source_rows
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_query_meets_all_source_targets(spark, corpus_dir):
    rows = (
        queries.read_corpus_table(spark, corpus_dir, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_meets_targets(queries.source_mix(spark, corpus_dir).collect(), rows)


def test_redistributes_excess_budget_and_resamples_rows_as_planned(
    spark, many_partitions
):
    counts = {"Z": 2, "a": 14, "hot": 150, "～": 25, "😀": 9, None: 30, "": 1}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (100 + n, generate_prose(n, 20 + n % 30), source)
        for n, source in enumerate(sources)
    ]
    rows += [(*row, "odd") for row in EDGE_CASE_TEXTS[:-1]] + [(99, None, "wordless")]
    docs = create_documents_df(spark, rows)
    plan = plan_mix(docs, queries.MIXTURE).collect()
    assert_meets_targets(plan, rows)

    mixed_df = mix_sources(docs.repartition(5), queries.MIXTURE)
    assert mixed_df.columns == docs.columns and set(mixed_df.collect()) <= set(
        docs.collect()
    )
    assert_same_rows(
        mixed_df.select("doc_id"),
        [(row.doc_id,) for row in plan for _ in range(row.copies)],
    )


def test_samples_documents_in_proportion_to_quality(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'word' AS text", "if(id < 3000, 'unnamed', 'web') AS source"
    )
    quality = F.expr("array(1D, 4D, double('nan'))[int(doc_id % 3)]")
    sampled_rows = (
        plan_mix(docs, MixtureConfig({"web": 1}, budget=0.03), quality)
        .filter("taken > 0")
        .collect()
    )
    sample_counts = Counter(row.doc_id % 3 for row in sampled_rows)
    assert len(sampled_rows) == 900 and {row.source for row in sampled_rows} == {"web"}
    assert sample_counts[2] == 0 and sample_counts[1] / sample_counts[
        0
    ] == pytest.approx(4, rel=0.25)


@pytest.mark.parametrize("weights", [(), (1, -1), {"a": float("nan")}])
def test_rejects_invalid_weights(weights):
    pytest.raises(ValueError, MixtureConfig, weights)
