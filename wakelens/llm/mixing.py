"""Mix sources to target weights using full epochs followed by a weighted sample (Efraimidis and Spirakis 2006).

Each document gets an exponentially distributed sampling key, divided by its quality. Within a source, the documents
with the smallest keys get one extra copy, until their total size covers the target remaining after the full epochs.
This yields one cut-off key per source, so a mix can be applied without shuffling the document text.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakelens.llm.texts import text_hash, text_or_empty
from wakelens.operators.joins import null_safe_join, broadcast_if_small
from wakelens.operators.ordering import (
    with_range_slices,
    with_global_row_number,
    with_running_sum,
)
from wakelens.scratch import materialise

MIN_QUALITY = 1e-6


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and size limits for a data mixture.

    ``weights`` is either a mapping from source to weight, where missing sources default to 0, or a sequence assigned
    cyclically to the sources in code point order, nulls last. The total target size is ``budget`` times the corpus
    size. Each source is capped at ``max_epochs`` times its own size, and any excess is redistributed to the other
    sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        values = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or not all(
            0 <= value < math.inf for value in (*values, self.budget, self.max_epochs)
        ):
            raise ValueError(
                "weights, budget and max_epochs must be given, finite and not negative"
            )


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def prose_ratio() -> Column:
    """Return the fraction of characters in ``text`` that are letters or whitespace, as a cheap quality weight."""
    return 1 - F.try_divide(
        F.length(F.regexp_replace(text_or_empty(), r"[\p{L}\s]+", "")),
        F.length(text_or_empty()),
    )


def plan_mix(
    docs: DataFrame,
    config: MixtureConfig,
    quality: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` (``doc_id``, ``text``, ``source``) to include in the mix.

    ``quality`` defaults to ``prose_ratio`` and ``size`` to ``word_count``. Returns one row per input row:
    ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (size times copies), ``source`` and ``copies``.
    Each source is within half a document of its target, and results are deterministic regardless of partitioning.

    A null source is treated as a separate source, and null text has size 0. Null, NaN or non-positive quality is
    replaced with ``MIN_QUALITY``. Duplicate rows all count towards the size, and are sampled together as one
    document. Other columns are ignored, and empty input returns an empty result.
    """
    keyed_df = _with_sampling_keys(docs, config, quality, size)
    plan_df = null_safe_join(
        keyed_df, _compute_source_quotas(keyed_df, config), ["source"]
    ).withColumn("copies", _copy_count())
    sampled_size = (F.col("size") * F.col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
    )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig,
    quality: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Return as many copies of each row of ``docs`` as ``plan_mix`` specifies, with all columns unchanged."""
    quotas = _compute_source_quotas(
        _with_sampling_keys(docs, config, quality, size), config
    )
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        F.col("source").cast("string"),
        _sampling_key(config, quality),
    )
    return null_safe_join(keyed_df, quotas, ["source"]).select(
        F.inline(F.array_repeat("row", _copy_count()))
    )


def _with_sampling_keys(
    docs: DataFrame, config: MixtureConfig, quality: Column | None, size: Column | None
) -> DataFrame:
    size = F.greatest(
        (word_count() if size is None else size).cast("bigint"), F.lit(0)
    ).alias("size")
    return materialise(
        docs.select(
            "doc_id",
            F.col("source").cast("string"),
            size,
            _sampling_key(config, quality),
        )
    )


def _sampling_key(config: MixtureConfig, quality: Column | None) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "doc_id", text_hash()), 12)
        + 0.5
    ) / 2.0**52
    quality = F.nanvl(
        (prose_ratio() if quality is None else quality).cast("double"), F.lit(0.0)
    )
    return (-F.log(uniform) / F.greatest(quality, F.lit(MIN_QUALITY))).alias("key")


def _copy_count() -> Column:
    return (
        F.col("epochs") + F.when(F.col("key") <= F.col("cut_off"), 1).otherwise(0)
    ).cast("int")


def _compute_source_quotas(keyed_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's size, target, number of full ``epochs`` and ``cut_off`` key for the final partial epoch.

    The prefix sums are range-partitioned by (source, key) to spread a large source over many tasks.
    """
    sources = keyed_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = broadcast_if_small(
        _with_targets(_with_weights(sources, config.weights), config).withColumn(
            "epochs", epochs
        )
    )

    sizes_by_key = keyed_df.groupBy("source", "key").agg(F.sum("size").alias("size"))
    cumulative_sizes = with_running_sum(
        with_range_slices(sizes_by_key, ["source"], ["key"]),
        ["source"],
        ["key"],
        "so_far",
        F.col("size"),
    )
    sampled_keys = null_safe_join(cumulative_sizes, targets, ["source"]).filter(
        "so_far - size / 2 < target - epochs * source_size"
    )
    cut_offs = sampled_keys.groupBy("source").agg(F.max("key").alias("cut_off"))
    return broadcast_if_small(null_safe_join(targets, cut_offs, ["source"], "left"))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        return null_safe_join(
            sources, F.broadcast(weights_df), ["source"], "left"
        ).fillna({"weight": 0.0})
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    ranked_sources = with_global_row_number(sources, [F.asc_nulls_last("source")])
    return ranked_sources.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), weight_index)
    )


def _with_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add target sizes by water-filling: raise the size per unit weight until uncapped sources use the remaining budget."""
    sources = materialise(sources)
    max_size = F.col("source_size") * config.max_epochs
    size_per_weight = 0.0
    prev_n_capped = -1
    while True:
        is_capped = F.col("weight") * size_per_weight >= max_size
        total_size, capped_size, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_size)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(is_capped),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(F.col("weight") * size_per_weight, max_size).alias("target"),
            )
        size_per_weight = (
            config.budget * total_size - (capped_size or 0)
        ) / uncapped_weight
        prev_n_capped = n_capped
