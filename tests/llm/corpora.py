"""Small synthetic corpora for tests."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import create_dataframe

# Column names that collide with those the operators use internally.
CLASHING_COLUMNS = (
    "row kept key size copies content text_hash own_hash judged_id fingerprint spans quality toxicity pieces label"
    " draw target number a.b"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an er in on".split()


def generate_prose(seed: int, n_words: int = 60) -> str:
    rng = Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, "two WORDS"),
    (6, generate_prose(6)),
    (6, generate_prose(6)),
    (7, generate_prose(6)),
    (None, generate_prose(6)),
    (None, generate_prose(8)),
    (9, "Ünḯcode İ 😀   a b \x1c\x85 ΟΔΟΣ <|endoftext|> it's ^ 2^8 \0"),
    (-(2**63), "x" * 30_000),
    (2**63 - 1, generate_prose(11, 200_000)),
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, adding ``CLASHING_COLUMNS``."""
    docs = create_dataframe(
        spark,
        "doc_id bigint, text string, source string",
        [(*row, None)[:3] for row in rows],
    )
    return docs.select("*", *(F.lit("theirs").alias(name) for name in CLASHING_COLUMNS))


def run_reference_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(statement).to_arrow_table()
