"""PII detection and redaction by anchor expansion.

A single Aho-Corasick pass finds all anchors in a text: at-signs, digit pairs, URI schemes and context keywords. A
parser for each identifier type then expands its anchors to the identifier boundaries and validates the match. Text
without anchors needs no further work, and no parser backtracks, so adversarial input cannot cause quadratic runtime.
"""

from __future__ import annotations

from collections import defaultdict
from functools import cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakelens.llm.identifiers import IDENTIFIER_TYPES
from wakelens.llm.texts import apply_text_udf

Span = tuple[str, int, int]

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the (``kind``, ``start``, ``end``) of each PII match in ``text``.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by kind, in ``identifiers.IDENTIFIER_TYPES``
    order, then by start. Only spans of different kinds can overlap. Null and empty texts have no spans, and long
    texts are not truncated. Rows are processed independently, so duplicate rows are preserved and empty input gives
    empty output. An existing ``spans`` column is overwritten.
    """
    spans = apply_text_udf(
        docs.sparkSession,
        _find_spans_batch,
        "array<struct<kind string, start bigint, end bigint>>",
    )
    return docs.withColumn("spans", spans)


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, which takes the kind of the earliest span (the longest on a
    tie). Null texts stay null.
    """
    return docs.withColumn(
        "text",
        F.when(
            F.col("text").isNotNull(),
            apply_text_udf(docs.sparkSession, _redact_batch, "string"),
        ),
    )


def find_spans(lowered_text: str) -> list[Span]:
    """Return the PII spans in a text. ASCII letters must already be lowercased."""
    resume_at, spans = [0] * len(IDENTIFIER_TYPES), []
    for last, (length, type_ids) in _build_anchor_automaton().iter(lowered_text):
        for type_id in type_ids:
            if last + 1 - length >= resume_at[type_id]:
                match = IDENTIFIER_TYPES[type_id].parse(
                    lowered_text, last + 1 - length, last + 1, resume_at[type_id]
                )
                if match:
                    resume_at[type_id] = match.end
                    if match.valid:
                        spans.append((type_id, match.start, match.end))
    return [
        (IDENTIFIER_TYPES[type_id].name, start, end)
        for type_id, start, end in sorted(spans)
    ]


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    type_ids_by_anchor = defaultdict(list)
    for type_id, identifier_type in enumerate(IDENTIFIER_TYPES):
        for anchor in identifier_type.anchors:
            type_ids_by_anchor[anchor].append(type_id)
    automaton = ahocorasick.Automaton()
    for anchor, type_ids in type_ids_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), type_ids))
    automaton.make_automaton()
    return automaton


def _find_spans_per_text(texts: pa.Array) -> list[list[Span]]:
    return [
        find_spans(lowered_text) for lowered_text in pc.ascii_lower(texts).to_pylist()
    ]


def _find_spans_batch(texts: pa.Array) -> pa.Array:
    return pa.array(_find_spans_per_text(texts), _SPANS_TYPE)


def _redact_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(_redact_spans, texts.to_pylist(), _find_spans_per_text(texts)), pa.string()
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
