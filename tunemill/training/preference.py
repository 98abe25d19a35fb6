"""Full-batch direct preference optimization (DPO) of n-gram models.

Each row of the frozen reference model has a trainable parameter ``t``. Within a context, a listed token's
unnormalized probability is ``(weight + 1) * exp(t)`` and an unlisted token's is 1. A context's unlisted tokens
are represented by one extra row with ``t`` fixed at 0.

A pair's margin depends only on the difference in each row's usage count between the chosen and rejected sequences.
These net counts are computed once, and the shared prompt cancels out. Each pass joins them with the parameters,
then aggregates by pair for the margins and by row for the gradient.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    rint,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tunemill.defaults import DPO_BETA
from tunemill.functions.numbers import preference_loss, sigmoid
from tunemill.models.ngram import NgramModel, outer_join_entries
from tunemill.models.ngram_layout import ENTRY_KEYS
from tunemill.models.windows import NO_TOKEN
from tunemill.operators.inference import encode_preference_pairs
from tunemill.operators.pairs import usable_pairs
from tunemill.operators.tables import union_all
from tunemill.session import get_shuffle_partitions
from tunemill.sources.storage import cached, materialize

# Sentinel ``next_id`` for the row that represents a context's unlisted tokens.
UNLISTED_TOKEN = NO_TOKEN

# ``scaled_pass`` adds DAMPING to each row's curvature and clips each update to +/- MAX_UPDATE.
DAMPING = 0.2
MAX_UPDATE = 2.0

# Fraction of the estimated optimal step that ``scaled_pass`` applies.
DPO_LEARNING_RATE = 1.0


@dataclass(frozen=True)
class PreferenceObjective:
    """The pairwise DPO loss ``ln(1 + exp(-margin))`` as a function of a parameter table."""

    frozen: NgramModel
    beta: float = DPO_BETA

    def encode(self, pairs: DataFrame) -> DataFrame:
        """Tokenize the full chosen and rejected sequences of each valid pair."""
        return encode_preference_pairs(pairs, self.frozen, whole_sides=True)

    def net_uses(self, sequences: DataFrame) -> DataFrame:
        """Return the non-zero ``net`` count (chosen minus rejected) per pair and model row, partitioned by pair."""
        sign = when(col("is_chosen"), 1).otherwise(-1)
        next_id = (
            when(col("is_listed"), col("next_id"))
            .otherwise(UNLISTED_TOKEN)
            .alias("next_id")
        )
        return (
            self.frozen.partial_uses(
                sequences, first_pos=0, amount=sign, by=["example_id", "split"]
            )
            .filter(col("amount") != 0)
            .repartition(get_shuffle_partitions(sequences.sparkSession), "example_id")
            .groupBy("example_id", "split", "context", next_id)
            .agg(F.sum("amount").alias("net"))
            .filter(col("net") != 0)
        )

    def initial_parameters(self) -> DataFrame:
        """Materialize and return the reference model's rows with initial ``mass``, ``t``, ``share`` and ``log_ratio``.

        ``share`` is the row's probability given its context, and ``log_ratio`` is its log ratio to the reference.
        """
        context_window = Window.partitionBy("context")
        vocab_size = self.frozen.tokenizer.size
        weights_with_totals = self.frozen.weights.withColumns(
            {
                "total": F.sum("weight").over(context_window) + vocab_size,
                "n_unlisted": vocab_size - count("*").over(context_window),
                "is_first": col("next_id") == F.min("next_id").over(context_window),
            }
        )
        listed = struct("next_id", (col("weight") + 1).alias("mass"))
        unlisted = struct(
            lit(UNLISTED_TOKEN).alias("next_id"), col("n_unlisted").alias("mass")
        )
        entries = inline(
            when(col("is_first"), array(listed, unlisted)).otherwise(array(listed))
        )
        initial_values = {
            "t": lit(0.0),
            "share": col("mass") / col("total"),
            "log_ratio": lit(0.0),
        }
        return materialize(
            weights_with_totals.select("context", entries, "total")
            .withColumns(initial_values)
            .drop("total")
        )

    def gradient_pass(
        self, parameters: DataFrame, net_counts: DataFrame, step_size: float
    ) -> DataFrame:
        """Take one gradient descent step using the exact gradient of the loss summed over all pairs."""
        return _apply_update(
            self._slopes(parameters, net_counts), step_size * col("descent")
        )

    def scaled_pass(
        self, parameters: DataFrame, net_counts: DataFrame, learning_rate: float
    ) -> DataFrame:
        """Take one step preconditioned by each row's estimated curvature, so rare rows also converge quickly."""
        update = learning_rate * col("descent") / (col("curvature") + DAMPING)
        return _apply_update(
            self._slopes(parameters, net_counts),
            greatest(lit(-MAX_UPDATE), least(lit(MAX_UPDATE), update)),
        )

    def model(self, parameters: DataFrame, name: str) -> NgramModel:
        """Build a model from a parameter table, rounding weights to integers."""
        weight = greatest(rint(col("mass") * exp("t")) - 1, lit(1)).cast("bigint")
        listed = parameters.filter(col("next_id") != UNLISTED_TOKEN)
        return self.frozen.with_weights(name, listed.withColumn("weight", weight))

    def curve(
        self, history: list[DataFrame], pairs: DataFrame, net_counts: DataFrame
    ) -> DataFrame:
        """Return ``n_pairs``, ``mean_margin`` and ``mean_loss`` per ``split`` for each parameter table in ``history``.

        All tables are evaluated in a single join. Pairs with no net counts always have a margin of 0.
        """
        pass_cols = [f"pass{n_passes}" for n_passes in range(len(history))]
        history_df = union_all(
            df.select(*ENTRY_KEYS, col("log_ratio").alias(name))
            for df, name in zip(history, pass_cols)
        )
        log_ratios = history_df.groupBy(ENTRY_KEYS).agg(
            *(F.max(name).alias(name) for name in pass_cols)
        )
        margins = (
            net_counts.join(self.frozen.as_lookup(log_ratios), ENTRY_KEYS)
            .groupBy("example_id")
            .agg(
                *(
                    (self.beta * F.sum(col("net") * col(name))).alias(name)
                    for name in pass_cols
                )
            )
        )
        return (
            usable_pairs(pairs)
            .join(margins, "example_id", "left")
            .select(
                "split",
                posexplode(array(*map(zeroifnull, pass_cols))).alias(
                    "n_passes", "margin"
                ),
            )
            .groupBy("n_passes", "split")
            .agg(
                count("*").alias("n_pairs"),
                avg("margin").alias("mean_margin"),
                avg(preference_loss(col("margin"))).alias("mean_loss"),
            )
        )

    def _slopes(self, parameters: DataFrame, net_counts: DataFrame) -> DataFrame:
        """Add each row's negative gradient (``descent``) and approximate ``curvature``.

        ``doubt`` is the probability that a pair is misranked. ``pull`` and ``bend`` are the negative gradient and
        approximate curvature with respect to the row's own log-probability. The last step accounts for normalization:
        increasing one row's ``t`` lowers the other log-probabilities in its context in proportion to its ``share``.
        """
        pair_window = Window.partitionBy("example_id")
        context_window = Window.partitionBy("context")
        net, misrank_prob, logp_neg_grad, logp_curvature, prob = map(
            col, ("net", "doubt", "pull", "bend", "share")
        )
        derivatives = (
            net_counts.join(
                self.frozen.as_lookup(parameters.select(*ENTRY_KEYS, "log_ratio")),
                ENTRY_KEYS,
            )
            .select(
                *ENTRY_KEYS,
                net,
                sigmoid(
                    -self.beta * F.sum(net * col("log_ratio")).over(pair_window)
                ).alias("doubt"),
                # A pair's rows are all updated at once, so pairs with more rows need smaller per-row steps.
                sqrt(F.sum(F.abs(net)).over(pair_window)).alias("crowding"),
            )
            .groupBy(ENTRY_KEYS)
            .agg(
                F.sum(self.beta * misrank_prob * net).alias("pull"),
                F.sum(
                    self.beta**2
                    * misrank_prob
                    * (1 - misrank_prob)
                    * F.abs(net)
                    * col("crowding")
                ).alias("bend"),
            )
        )
        return outer_join_entries(
            parameters.drop("log_ratio"), derivatives
        ).withColumns(
            {
                "descent": logp_neg_grad
                - prob * F.sum(logp_neg_grad).over(context_window),
                "curvature": logp_curvature * (1 - prob)
                + prob * (F.sum(logp_curvature).over(context_window) - logp_curvature),
            }
        )


def train_dpo(
    model: NgramModel,
    pairs: DataFrame,
    name: str,
    beta: float = DPO_BETA,
    passes: int = 2,
    learning_rate: float = DPO_LEARNING_RATE,
) -> NgramModel:
    """Return ``model`` trained with DPO on ``pairs``, using a frozen copy of it as the reference model."""
    objective = PreferenceObjective(model, beta)
    parameters = objective.initial_parameters()
    with cached(objective.net_uses(objective.encode(pairs))) as net_counts:
        for _ in range(passes):
            parameters = materialize(
                objective.scaled_pass(parameters, net_counts, learning_rate)
            )
    return objective.model(parameters, name)


def _apply_update(parameters: DataFrame, update: Column) -> DataFrame:
    """Add ``update`` to ``t`` for listed tokens, then recompute ``share`` and ``log_ratio`` for all rows.

    The per-context maximum is subtracted from ``t`` so that ``exp`` cannot overflow.
    """
    context_window = Window.partitionBy("context")
    unnormalized_prob = col("mass") * exp("relative")
    normalizer = F.sum(unnormalized_prob).over(context_window)
    log_ratio = col("relative") - log(normalizer / F.sum("mass").over(context_window))
    return (
        parameters.withColumn(
            "t",
            when(col("next_id") == UNLISTED_TOKEN, 0.0).otherwise(col("t") + update),
        )
        .withColumn("relative", col("t") - F.max("t").over(context_window))
        .select(
            *ENTRY_KEYS,
            "mass",
            "t",
            (unnormalized_prob / normalizer).alias("share"),
            log_ratio.alias("log_ratio"),
        )
    )
