"""KL divergence between the full next-token distributions of n-gram models.

The distributions at a position depend only on the longest matching context across all models. Divergence is therefore
computed once per context, at a cost that scales with model size rather than vocabulary or corpus size. The sequences
are only used to count how often each context occurs.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    expr,
    greatest,
    inline,
    lit,
    log,
    min_by,
    posexplode,
    size,
    struct,
    when,
    zeroifnull,
)

from tunemill.functions.numbers import integer_divide
from tunemill.models.base import has_same_tokenization
from tunemill.models.ngram import NgramModel
from tunemill.models.ngram_layout import CONTEXT_COLUMNS, build_context
from tunemill.models.windows import NO_TOKEN
from tunemill.operators.tables import union_all
from tunemill.sources.storage import materialize

# Maps a comparison name to a (model, reference model) pair.
Comparisons = Mapping[str, tuple[NgramModel, NgramModel]]

# Divergences are summed as fixed-point integers in these units. Integer sums are order-independent, so identical
# sequences get identical means, and are much cheaper than decimal sums. Using two units avoids bigint overflow even
# with 2 ** 31 tokens.
_COARSE_UNIT = Decimal("1e-6")
_FINE_UNIT = Decimal("1e-14")


def sequence_divergences(
    sequences: DataFrame, comparisons: Comparisons, key: str = "example_id"
) -> DataFrame:
    """Return divergence metrics for each ``comparison`` and ``input_ids`` sequence. ``key`` must be unique.

    ``n_positions`` counts all tokens except the first. ``n_changed`` counts positions where the models' most likely
    tokens differ. ``mean_kl`` and ``max_kl`` are the mean and maximum Kullback-Leibler divergence of the first model
    from the second, and are null if there are no positions. All comparisons share one pass over the sequences.
    """
    divergences, (model, _) = materialize(context_divergences(comparisons)), next(
        iter(comparisons.values())
    )
    weights = divergences.select(
        "context", lit(NO_TOKEN).cast("bigint").alias("next_id"), lit(1).alias("weight")
    )
    context_model = model.with_weights("all contexts", weights)
    fixed_point_cols = (
        column
        for index in range(len(comparisons))
        for column in _to_fixed_point(f"kl{index}")
    )
    lookup = context_model.as_lookup(divergences.select("*", *fixed_point_cols))
    counts = context_model.partial_uses(
        sequences, first_pos=1, amount=1, by=[key]
    ).join(lookup, "context")
    n_uses = col("n_uses")

    def build_summary(index: int, name: str) -> Column:
        kl = col(f"kl{index}")
        is_changed = col(f"is_changed{index}")
        coarse, fine = (
            F.sum(col(f"kl{index}_{unit}") * n_uses) for unit in ("coarse", "fine")
        )
        return struct(
            lit(name).alias("comparison"),
            zeroifnull(F.sum(n_uses)).alias("n_positions"),
            zeroifnull(F.sum(when(is_changed, n_uses))).alias("n_changed"),
            (
                (coarse * _COARSE_UNIT + fine * _FINE_UNIT).cast("double")
                / F.sum(n_uses)
            ).alias("mean_kl"),
            F.max(kl).alias("max_kl"),
        )

    summaries = array(
        *(build_summary(*comparison) for comparison in enumerate(comparisons))
    ).alias("summaries")
    return (
        union_all([counts, sequences.select(key)])
        .groupBy(key)
        .agg(summaries)
        .select(key, inline("summaries"))
    )


def context_divergences(comparisons: Comparisons) -> DataFrame:
    """Return one row per ``context`` in any model, with ``kl{i}`` and ``is_changed{i}`` for each comparison ``i``.

    With weights ``w`` and ``v`` and smoothed totals ``P`` and ``Q``, the divergence is ``ln(Q / P)`` plus the sum over
    all tokens of ``((w + 1) ln(w + 1) - ln(v + 1) - w ln(v + 1)) / P``. Tokens with no weight in either model
    contribute zero, and only the last term (the cross term) depends on both models.
    """
    models = list(
        dict.fromkeys(model for pair in comparisons.values() for model in pair)
    )
    if not all(has_same_tokenization(model, models[0]) for model in models):
        raise ValueError(
            "only models with the same vocabulary and template can be compared"
        )
    weights = union_all(
        model.weights.withColumn("model", lit(model_id))
        for model_id, model in enumerate(models)
    )
    pair_structs = [
        expr(
            f"struct({index} AS place, own{models.index(p)} AS p, own{models.index(q)} AS q)"
        )
        for index, (p, q) in enumerate(comparisons.values())
    ]
    backoff_stats = _resolve_backoff_contexts(
        weights, len(models), models[0].tokenizer.size
    )
    pair_stats = materialize(
        backoff_stats.select("context", inline(array(*pair_structs)))
    )

    term_sum = col("p.own_term") - col("q.log_sum") - zeroifnull("cross_term")
    kl = greatest(
        log(col("q.mass") / col("p.mass")) + term_sum / col("p.mass"), lit(0.0)
    )
    metrics = {"kl": kl, "is_changed": col("p.favourite") != col("q.favourite")}
    metric_cols = [
        F.max(when(col("place") == index, value)).alias(f"{name}{index}")
        for index in range(len(comparisons))
        for name, value in metrics.items()
    ]
    pairs = pair_stats.withColumns({"p_key": col("p.key"), "q_key": col("q.key")})
    return (
        pairs.join(_cross_terms(pairs, weights), ["p_key", "q_key"], "left")
        .groupBy("context")
        .agg(*metric_cols)
    )


def _to_fixed_point(name: str) -> list[Column]:
    """Round a divergence to 14 decimal places and split it into coarse units and a remainder in fine units."""
    rounded = col(name).cast("decimal(17, 14)")
    return [
        integer_divide(rounded, lit(_COARSE_UNIT)).alias(f"{name}_coarse"),
        integer_divide(rounded % _COARSE_UNIT, lit(_FINE_UNIT)).alias(f"{name}_fine"),
    ]


def _resolve_backoff_contexts(
    weights: DataFrame, n_models: int, vocabulary_size: int
) -> DataFrame:
    """For each context in any model, return the statistics of its longest suffix in model ``i`` as ``own{i}``."""
    smoothed_weight = col("weight") + 1
    stats = struct(
        struct("model", "context").alias("key"),
        (F.sum("weight") + vocabulary_size).alias("mass"),
        F.sum(smoothed_weight * log(smoothed_weight)).alias("own_term"),
        F.sum(log(smoothed_weight)).alias("log_sum"),
        F.min(struct(-smoothed_weight, "next_id"))["next_id"].alias("favourite"),
    )
    context_stats = materialize(
        weights.groupBy("model", "context").agg(stats.alias("sums"))
    )
    tokens = [col("context")[name] for name in CONTEXT_COLUMNS]
    suffixes = array_distinct(
        array(*(build_context(*tokens[start:]) for start in range(len(tokens) + 1)))
    )
    longest = (
        min_by("sums", when(col("model") == i, col("rank"))).alias(f"own{i}")
        for i in range(n_models)
    )
    return (
        context_stats.select("context")
        .distinct()
        .select("context", posexplode(suffixes).alias("rank", "ending"))
        .join(context_stats.withColumnRenamed("context", "ending"), "ending")
        .groupBy("context")
        .agg(*longest)
    )


def _cross_terms(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """Sum ``w ln(v + 1)`` for each pair of contexts.

    The longer context determines the shorter one, so joining on it first visits each row once per comparison.
    """

    def context_length(key: str) -> Column:
        return size(array_remove(array(f"{key}.context.*"), NO_TOKEN))

    def select_by_length(if_p_longest: str, otherwise: str) -> Column:
        return when(
            context_length("p_key") >= context_length("q_key"), col(if_p_longest)
        ).otherwise(col(otherwise))

    def alias_weights(side: str) -> DataFrame:
        return weights.select(struct("model", "context"), "next_id", "weight").toDF(
            side, "next_id", f"{side}_weight"
        )

    w = select_by_length("longer_weight", "shorter_weight")
    v = select_by_length("shorter_weight", "longer_weight")
    return (
        pairs.select("p_key", "q_key")
        .distinct()
        .withColumns(
            {
                "longer": select_by_length("p_key", "q_key"),
                "shorter": select_by_length("q_key", "p_key"),
            }
        )
        .join(alias_weights("longer"), "longer")
        .join(alias_weights("shorter"), ["shorter", "next_id"])
        .groupBy("p_key", "q_key")
        .agg(F.sum(w * log(v + 1)).alias("cross_term"))
    )
