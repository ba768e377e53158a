"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the last return
documents with every input column preserved, regardless of its name. All stages treat null text as empty, process
texts of any length without truncation, and return an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakelens.llm.exact_dedup import drop_exact_duplicates
from wakelens.llm.mixing import mix_sources
from wakelens.llm.queries import (
    MIXTURE,
    build_packing_report,
    read_corpus_table,
    train_toxicity_model,
)
from wakelens.llm.simhash import drop_near_duplicates
from wakelens.llm.toxicity import drop_toxic
from wakelens.scratch import new_scratch_path
from wakelens.sources.dataset import repartition_if_needed


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the dataset's labels. Keep all if either class has no labels."""
    return drop_toxic(repartition_if_needed(docs), train_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts and repeated rows, keeping one row with the largest id (nulls last)."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts connected by SimHash distance <= 2 and keep one row each, with the smallest id (nulls last)."""
    return drop_near_duplicates(repartition_if_needed(docs), shingle_words=3, radius=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to meet its target. Repeated documents keep their id."""
    return mix_sources(docs, MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token chunks of every row, including duplicate rows, into 4096-token sequences."""
    return build_packing_report(repartition_if_needed(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet in shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
