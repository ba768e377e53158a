"""Predefined queries that run each corpus operator on a full table from a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakelens.llm import quality, toxicity
from wakelens.llm.exact_dedup import find_exact_duplicates
from wakelens.llm.extraction import extract_main_text
from wakelens.llm.mixing import MixtureConfig, plan_mix
from wakelens.llm.packing import pack_pieces
from wakelens.llm.personal_data import find_personal_data
from wakelens.llm.search import quantise, top_k
from wakelens.llm.simhash import find_near_duplicates
from wakelens.llm.tokens import tokenise_documents, tokenizer_path
from wakelens.llm.warc import read_archives, write_archives
from wakelens.scratch import new_scratch_path
from wakelens.sources.dataset import repartition_if_needed, table_location

MIXTURE = MixtureConfig(weights=(5, 2, 1), budget=1.0, max_epochs=3)
TOKENIZER = "word_bpe_49k.json"
END_ID = 1

_COUNTED_KINDS = ("email", "ip", "card", "phone")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_location(data_dir, table_name))


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth embedding by quantised inner product, excluding self-matches."""
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"), scale=256)
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(
        repartition_if_needed(read_corpus_table(spark, data_dir, "pages"))
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in each group as kept."""
    return find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"), keep="largest"
    ).drop("text_hash")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weakly supervised quality score and whether it passes the quality filter."""
    docs = _read_documents(spark, data_dir)
    scored = quality.score_quality(docs, quality.fit_quality(docs)).select(
        "doc_id", F.col("quality").alias("score")
    )
    return scored.withColumn("kept", F.col("score") >= quality.THRESHOLD)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of email, IP, card and phone spans, plus all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in _COUNTED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*_COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back and summarise each record.

    For revisit records, the payload size and digest come from the headers.
    """
    manifest = write_archives(
        read_corpus_table(spark, data_dir, "pages"), new_scratch_path(spark, "warc")
    )
    headers = F.col("headers")
    is_response = F.col("record_type") == "response"
    content_length = F.regexp_extract("http_head", r"Content-Length: (\d+)", 1).cast(
        "bigint"
    )
    header_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return read_archives(manifest).select(
        headers["page-id"].cast("bigint").alias("page_id"),
        F.when(is_response, F.octet_length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        F.when(is_response, F.sha1("payload"))
        .otherwise(header_digest)
        .alias("payload_digest"),
        "record_type",
        headers["refers-to-page-id"].cast("bigint").alias("refers_to"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mixture with source weights 5, 2, 1 in turn."""
    return plan_mix(_read_documents(spark, data_dir), MIXTURE)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 4096-token sequences."""
    return build_packing_report(_read_documents(spark, data_dir))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and near-duplicate group (Hamming distance <= 2)."""
    groups = find_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, radius=2
    )
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and whether it is in the one-third holdout set."""
    scored = toxicity.score_toxicity(
        _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    scores = scored.select(
        "doc_id", _is_held_out().alias("held_out"), F.col("toxicity").alias("score")
    )
    return scores.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, excluding the holdout set."""
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", "toxic")
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    return toxicity.fit_toxicity(
        toxicity.sample_labelled_documents(
            docs, labels.withColumnRenamed("toxic", "label")
        )
    )


def build_packing_report(docs: DataFrame) -> DataFrame:
    """Tokenise and pack ``docs``, replacing each chunk's token ids with a CRC32 checksum."""
    chunks = tokenise_documents(docs, tokenizer_path(TOKENIZER), END_ID)
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_corpus_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
