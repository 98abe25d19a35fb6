"""N-gram language models stored as tables of next-token weights for contexts of up to four tokens.

Prediction backs off to the longest context in the model that is a suffix of the text so far. Probabilities use
add-one smoothing, ``(w + 1) / (W + V)``: ``w`` is the token's weight, ``W`` the context's total weight and ``V``
the vocabulary size.

A model that fits in ``broadcast_bytes`` is broadcast. A larger model uses joins for scoring and shards for
generation, with each worker caching at most that many bytes. This is slower but gives identical results, including
sampled tokens.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import asdict, dataclass, replace
from functools import cache, cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    lit,
    struct,
    zeroifnull,
)

from tunemill.defaults import END_OF_TEXT
from tunemill.functions.numbers import array_sum
from tunemill.functions.templates import ChatTemplate
from tunemill.models.base import explode_scores, has_same_tokenization
from tunemill.models.ngram_broadcast import BroadcastWeights
from tunemill.models.ngram_joins import JoinedWeights, token_windows
from tunemill.models.ngram_layout import CONTEXT_COLUMNS, ENTRY_KEYS, build_context
from tunemill.models.ngram_shards import ShardedWeights
from tunemill.models.tokenizers import VocabularyTokenizer
from tunemill.sources.storage import exists, materialize, read_json, write_json
from tunemill.sources.tables import find_table, read_table, table_path
from tunemill.sources.versions import resolve_folder

# Per-worker memory budget for one model or one ``iter_model_groups`` group, and the estimated size of a model row.
BROADCAST_BYTES = 512 * 2**20
ROW_BYTES = 128

# Session config key that overrides BROADCAST_BYTES for the models a job loads.
BUDGET_CONFIG_KEY = "spark.tunemill.modelBytesPerWorker"

# Models with at most this many rows are collected without a separate count.
FETCH_UNCOUNTED_ROWS = 2**17

MAX_STORED_MODELS = 1_000

# Stores the chat template and EOS token of each model in a folder. Defaults apply if the file is missing.
SETTINGS_FILE = "model_settings.json"


@dataclass(frozen=True, eq=False)
class NgramModel:
    """A named n-gram model. ``weights`` has a ``context`` struct, a ``next_id`` and a positive ``weight``.

    When used as a context manager, the model releases its resources on exit.
    """

    name: str
    weights: DataFrame
    tokenizer: VocabularyTokenizer
    template: ChatTemplate | None = None
    broadcast_bytes: int = BROADCAST_BYTES

    @classmethod
    def load(cls, spark: SparkSession, folder: str, name: str) -> NgramModel:
        """Load a model from a folder containing the ``model_weights`` and ``tokenizer_vocab`` tables."""
        return load_models(spark, folder, [name])[0]

    def sibling(self, folder: str, name: str) -> NgramModel:
        return replace(
            self,
            name=name,
            weights=_read_weights(self.weights.sparkSession, folder, name),
        )

    def with_weights(self, name: str, weights: DataFrame) -> NgramModel:
        return replace(self, name=name, weights=weights.select(*ENTRY_KEYS, "weight"))

    def stored(self) -> NgramModel:
        """Return the model with its weights materialized to an intermediate table to avoid recomputation."""
        return replace(self, weights=materialize(self.weights))

    def save(self, folder: str) -> NgramModel:
        save_models([self], folder)
        return self.sibling(folder, self.name)

    @property
    def is_broadcast(self) -> bool:
        """Whether the model fits the per-worker budget. If not, using it writes files that remain until release."""
        return self._broadcast is not None

    def release(self) -> None:
        """Free the executors' copies of the model and delete its shards and context totals.

        Materialize any generation or scoring results first. The model can still be used afterwards.
        """
        for attr_name in ("_broadcast", "_shards", "_joined"):
            if backend := vars(self).pop(attr_name, None):
                backend.release()

    def __enter__(self) -> NgramModel:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def continue_tokens(
        self, prompts: DataFrame, max_new_tokens: int, seeds: Column | None
    ) -> DataFrame:
        return (self._broadcast or self._shards).continue_tokens(
            prompts, max_new_tokens, seeds
        )

    @staticmethod
    def score_tokens(
        sequences: DataFrame, models: Mapping[str, NgramModel], first_pos: Column
    ) -> DataFrame:
        if logps := _broadcast_logps(models, first_pos):
            return explode_scores(sequences, logps, first_pos)
        tokens = token_windows(sequences, first_pos)
        for column, model in models.items():
            tokens = model._joined.with_logp(tokens, column)
        return tokens.drop(*CONTEXT_COLUMNS).withColumnRenamed("next_id", "token_id")

    @staticmethod
    def partial_scores(
        sequences: DataFrame, models: Mapping[str, NgramModel], first_pos: Column
    ) -> DataFrame:
        if logps := _broadcast_logps(models, first_pos):
            return sequences.withColumns(
                {column: array_sum(expr) for column, expr in logps.items()}
            ).drop("input_ids")
        return NgramModel.score_tokens(sequences, models, first_pos).drop(
            "pos", "token_id"
        )

    def partial_uses(
        self,
        sequences: DataFrame,
        first_pos: Column | int,
        amount: Column | int,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Return partial counts of (matched context, next token) pairs in ``input_ids``, starting at ``first_pos``.

        Each row has the ``by`` columns, ``context``, ``next_id``, ``is_listed``, the count ``n_uses``, and the sum of
        the sequences' ``amount`` over those occurrences. Rows with the same key still need to be aggregated.
        """
        amount_col = lit(amount).cast("double").alias("amount")
        inputs = sequences.select(
            *by, "input_ids", lit(first_pos).alias("first_pos"), amount_col
        )
        return (self._broadcast or self._joined).uses(inputs, by)

    def uses(
        self, sequences: DataFrame, first_pos: Column | int, amount: Column | int = 1
    ) -> DataFrame:
        """Aggregate ``partial_uses`` over all sequences."""
        sums = (F.sum(name).alias(name) for name in ("n_uses", "amount"))
        return (
            self.partial_uses(sequences, first_pos, amount)
            .groupBy(*ENTRY_KEYS, "is_listed")
            .agg(*sums)
        )

    def as_lookup(self, df: DataFrame) -> DataFrame:
        """Broadcast a numeric lookup table if it is guaranteed to fit the budget, otherwise materialize it.

        The table may have at most one row per model entry plus one per context. Materializing lets adaptive query
        execution (AQE) split join partitions that are skewed by frequent contexts.
        """
        row_bytes = ROW_BYTES + 8 * len(df.columns)
        fits_budget = (
            self._broadcast
            and 2 * self._broadcast.n_rows * row_bytes <= self.broadcast_bytes
        )
        return broadcast(df) if fits_budget else materialize(df)

    @cached_property
    def _broadcast(self) -> BroadcastWeights | None:
        """The broadcast weights, or None if too large. Also validates the model, since every use reads this first."""
        max_rows = self.broadcast_bytes // ROW_BYTES
        flat = self.weights.select(
            "context.*",
            "next_id",
            "weight",
            (col("context") == build_context()).alias("empty"),
        )
        probe_limit = min(max_rows, FETCH_UNCOUNTED_ROWS)
        rows = flat.limit(probe_limit + 1).toArrow()
        n_rows = rows.num_rows
        has_empty_context = rows["empty"].to_numpy().any()
        if n_rows > probe_limit:
            n_rows, has_empty_context = flat.agg(count("*"), bool_or("empty")).first()
        if not has_empty_context:
            raise ValueError(
                f"model {self.name!r} is not stored or does not list the empty context"
            )
        if n_rows > max_rows:
            return None
        return BroadcastWeights(
            flat.sparkSession,
            rows if n_rows == rows.num_rows else flat.toArrow(),
            self.tokenizer,
        )

    @cached_property
    def _shards(self) -> ShardedWeights:
        return ShardedWeights(
            self.weights, self.tokenizer, cache_bytes=self.broadcast_bytes
        )

    @cached_property
    def _joined(self) -> JoinedWeights:
        return JoinedWeights(self.weights, self.tokenizer)


def model_paths(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of the weights, vocabulary and settings for the models in a folder."""
    tables = [
        find_table(spark, folder, name) for name in ("model_weights", "tokenizer_vocab")
    ]
    return [*tables, f"{resolve_folder(spark, folder)}/{SETTINGS_FILE}"]


def load_models(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> list[NgramModel]:
    """Load the named models from a folder, each with its own chat template and EOS token if configured."""
    budget = int(spark.conf.get(BUDGET_CONFIG_KEY, None) or BROADCAST_BYTES)
    settings_path = f"{resolve_folder(spark, folder)}/{SETTINGS_FILE}"
    settings = read_json(spark, settings_path) if exists(spark, settings_path) else {}

    @cache
    def load_tokenizer(eos_token: str) -> VocabularyTokenizer:
        return VocabularyTokenizer.load(spark, folder, eos_token)

    def load_model(
        name: str, template: dict | None = None, eos_token: str = END_OF_TEXT
    ) -> NgramModel:
        chat_template = template and ChatTemplate.from_dict(template)
        return NgramModel(
            name,
            _read_weights(spark, folder, name),
            load_tokenizer(eos_token),
            chat_template,
            budget,
        )

    return [load_model(name, **settings.get(name, {})) for name in names]


def save_models(models: Sequence[NgramModel], folder: str) -> None:
    """Write models that share a vocabulary to a new folder, with that vocabulary, their templates and EOS tokens."""
    dfs = (
        model.weights.select(
            lit(model.name).alias("model"), "context.*", "next_id", "weight"
        )
        for model in models
    )
    reduce(DataFrame.union, dfs).write.parquet(table_path(folder, "model_weights"))
    vocabulary = models[0].tokenizer.table
    vocabulary.write.parquet(table_path(folder, "tokenizer_vocab"))
    settings = {
        model.name: {
            "template": model.template and asdict(model.template),
            "eos_token": model.tokenizer.eos_token,
        }
        for model in models
    }
    write_json(vocabulary.sparkSession, f"{folder}/{SETTINGS_FILE}", settings)


def iter_model_groups(
    spark: SparkSession, folder: str, broadcast_bytes: int | None = None
) -> Iterator[list[NgramModel]]:
    """Yield all models in a folder in name order, in groups that share a tokenization and fit the budget together.

    Each group is released when the next is requested, so materialize its results before advancing. A model that
    exceeds the budget by itself gets its own group and is not broadcast.
    """
    sizes = dict(
        read_table(spark, folder, "model_weights")
        .groupBy("model")
        .count()
        .take(MAX_STORED_MODELS + 1)
    )
    if not 0 < len(sizes) <= MAX_STORED_MODELS:
        raise ValueError(f"{folder} must hold from 1 to {MAX_STORED_MODELS} models")
    groups: list[list[NgramModel]] = []
    for model in load_models(spark, folder, sorted(sizes)):
        candidates, broadcast_bytes = (
            [*groups[-1], model] if groups else []
        ), broadcast_bytes or model.broadcast_bytes
        fits_budget = (
            sum(sizes[candidate.name] for candidate in candidates) * ROW_BYTES
            <= broadcast_bytes
        )
        if (
            not candidates
            or not fits_budget
            or not has_same_tokenization(candidates[0], model)
        ):
            groups.append([])
        groups[-1].append(replace(model, broadcast_bytes=broadcast_bytes))
    for group in groups:
        try:
            yield group
        finally:
            for model in group:
                model.release()


def release_intermediate_policy(
    policy: NgramModel, initial_policy: NgramModel
) -> AbstractContextManager:
    """Return a context manager that releases ``policy`` unless it is ``initial_policy``, whose owner still needs it."""
    return nullcontext() if policy is initial_policy else policy


def outer_join_entries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer join two numeric tables on the entry keys, filling missing values with zero.

    The result is partitioned by context, so windows over a context need no further shuffle. A context has at
    most one entry per vocabulary token.
    """
    combined = left.unionByName(right, allowMissingColumns=True)
    sums = [
        zeroifnull(F.sum(name)).alias(name)
        for name in combined.columns
        if name not in ENTRY_KEYS
    ]
    return combined.repartition("context").groupBy(ENTRY_KEYS).agg(*sums)


def _broadcast_logps(
    models: Mapping[str, NgramModel], first_pos: Column
) -> dict[str, Column] | None:
    """Return a log-probability array column for each model, or None if any model is too large to broadcast."""
    backends = {column: model._broadcast for column, model in models.items()}
    return (
        {name: backend.logps(first_pos) for name, backend in backends.items()}
        if all(backends.values())
        else None
    )


def _read_weights(spark: SparkSession, folder: str, name: str) -> DataFrame:
    weights = read_table(spark, folder, "model_weights").filter(col("model") == name)
    return weights.select(
        struct(*CONTEXT_COLUMNS).alias("context"), "next_id", "weight"
    )
