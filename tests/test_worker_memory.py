"""A Python worker's memory does not follow the size of its batch. All texts and models here are made up."""

import functools
import importlib
import inspect
import itertools
import math
import tracemalloc
import uuid
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, lit

from tests import brute_force as brute
from tests.helpers import collect_rows, make_message, session_settings, write_table
from tunemill.models.ngram import NgramModel
from tunemill.models.tokenizers import SubwordTokenizer, VocabularyTokenizer
from tunemill.operators.inference import sample_rollouts
from tunemill.operators.tokens import tokenize
from tunemill.plans.generation import generate_answers
from tunemill.plans.training_sets import turns_to_training_steps
from tunemill.slicing import short_batches
from tunemill.sources.tables import read_table
from tunemill.training.preference import UNLISTED_TOKEN, PreferenceObjective

MB = 2**20
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_RECORDS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
WEIGHT = 10**15


@pytest.fixture
def large_batches(spark):
    with session_settings(
        spark, {MAX_BATCH_BYTES_KEY: str(64 * MB), "spark.sql.shuffle.partitions": "1"}
    ):
        yield


@pytest.fixture
def peak_bytes(spark, large_batches, tmp_path, monkeypatch):
    """Returns a function that gives the most that Python and NumPy allocated in any call of the named Python step."""
    notes = tmp_path / "peaks"
    frame_type = type(spark.range(0))
    arrow_udf = F.arrow_udf
    map_in_arrow = frame_type.mapInArrow
    notes.mkdir()

    def start_tracing():
        # Arrow imports pandas on first use, which has nothing to do with the batch.
        importlib.import_module("pandas")
        tracemalloc.start()

    def note_peak(step):
        (notes / f"{step.__name__}-{uuid.uuid4().hex}").write_text(
            str(tracemalloc.get_traced_memory()[1])
        )
        tracemalloc.stop()

    def watched_udf(step, result_type=None):
        if result_type is None:
            return functools.partial(watched_udf, result_type=step)
        if inspect.isgeneratorfunction(step):
            return arrow_udf(watched_stream(step), result_type)

        @functools.wraps(step)
        def watched(*columns):
            start_tracing()
            try:
                return step(*columns)
            finally:
                note_peak(step)

        return arrow_udf(watched, result_type)

    def watched_stream(step):
        @functools.wraps(step)
        def watched(batches):
            start_tracing()
            try:
                yield from step(batches)
            finally:
                note_peak(step)

        return watched

    def watched_map(frame, step, schema):
        return map_in_arrow(frame, watched_stream(step), schema)

    monkeypatch.setattr(F, "arrow_udf", watched_udf)
    monkeypatch.setattr(frame_type, "mapInArrow", watched_map)
    return lambda name: max(int(path.read_text()) for path in notes.glob(f"{name}-*"))


@pytest.fixture
def endless_dir(tmp_path):
    """Holds the model ``instruct``, which all but surely says token 2 whatever came before."""
    tokens = [
        (0, "<|endoftext|>", True),
        (1, "<|unk|>", True),
        (2, " a", False),
        (3, " b", False),
    ]
    write_table(tmp_path, "tokenizer_vocab", tokens)
    write_table(tmp_path, "model_weights", [("instruct", -1, -1, -1, -1, 2, WEIGHT)])
    return tmp_path


def test_long_conversations_are_tokenized_in_little_memory(spark, tmp_path, peak_bytes):
    texts = [
        f"topic{number} " + "so it goes on " * (700 + number) for number in range(8)
    ]
    write_table(
        tmp_path,
        "conversations",
        [(conv_id, 0, "user", texts[conv_id % 8]) for conv_id in range(2_000)],
    )
    lengths = [len(brute.subword_ids(f"User: {text}\n")) for text in texts]
    steps = collect_rows(turns_to_training_steps(spark, str(tmp_path)))
    assert [(step["n_tokens"], step["max_tokens"]) for step in steps] == [
        (sum(lengths), max(lengths))
    ] * 250
    assert peak_bytes("encode_texts") < 24 * MB


def test_tokens_are_right_with_more_distinct_words_than_a_task_remembers(spark):
    texts = [
        " ".join(f"wörd{number * 700 + place} and" for place in range(1_000))
        for number in range(200)
    ]
    texts = [None, *texts, "", None, *texts[:100], ""]
    frame = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(
        1
    )
    found = [
        row["input_ids"]
        for row in collect_rows(tokenize(frame, "text", SubwordTokenizer.load(spark)))
    ]
    assert found == [
        None if text is None else brute.subword_ids(text) for text in texts
    ]


def test_tokenizers_limit_batches_unless_the_session_does(spark):
    with session_settings(spark, {MAX_BATCH_BYTES_KEY: str(9 * MB)}):
        SubwordTokenizer.load(spark)
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == str(9 * MB)
        spark.conf.unset(MAX_BATCH_BYTES_KEY)
        SubwordTokenizer.load(spark)
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == str(4 * MB)


def test_long_sequences_are_scored_in_little_memory(spark, endless_dir, peak_bytes):
    ids = array_repeat(lit(3).cast("bigint"), 1_000).alias("input_ids")
    sequences = spark.range(2_000, numPartitions=1).select("id", ids)
    with NgramModel.load(spark, str(endless_dir), "instruct") as model:
        scores = collect_rows(
            model.partial_scores(sequences, {"logp": model}, col("id") % 7)
        )
    expected = [-(1_000 - number % 7) * math.log(WEIGHT + 4) for number in range(2_000)]
    assert [row["logp"] for row in scores] == pytest.approx(expected)
    assert peak_bytes("score_ids") < 48 * MB


def test_long_sequences_are_tallied_in_little_memory(spark, endless_dir, peak_bytes):
    ids = array_repeat(2 + col("id") % 2, 1_000).alias("input_ids")
    sequences = spark.range(2_000, numPartitions=1).select("id", ids)
    with NgramModel.load(spark, str(endless_dir), "instruct") as model:
        uses = (
            model.uses(sequences, first_pos=1, amount=col("id"))
            .drop("context")
            .collect()
        )
    assert sorted(map(tuple, uses)) == [
        (2, True, 999_000, 999 * sum(range(0, 2_000, 2))),
        (3, False, 999_000, 999 * sum(range(1, 2_000, 2))),
    ]
    assert peak_bytes("count_uses") < 32 * MB


@pytest.mark.parametrize("budget", [MB, 100], ids=["broadcast", "paged"])
def test_long_completions_are_sampled_in_little_more_memory_than_their_ids(
    spark, endless_dir, peak_bytes, budget
):
    prompts = spark.range(5_000, numPartitions=1).selectExpr(
        "id AS example_id", "array(2L) AS input_ids"
    )
    with replace(
        NgramModel.load(spark, str(endless_dir), "instruct"), broadcast_bytes=budget
    ) as model:
        counts = (
            sample_rollouts(prompts, model)
            .groupBy("gen_idx", "response")
            .count()
            .collect()
        )
    assert sorted(map(tuple, counts)) == [
        (gen_idx, " ".join("a" * 300), 5_000) for gen_idx in range(4)
    ]
    assert peak_bytes("generate_ids") < 5_000 * 4 * 300 * 8 + 16 * MB


def test_samples_do_not_depend_on_the_slice_that_a_prompt_falls_in(spark, endless_dir):
    write_table(endless_dir, "model_weights", [("instruct", -1, -1, -1, -1, 2, 5)])
    prompts = spark.range(2_000, numPartitions=1).selectExpr(
        "id AS example_id", "array(2L) AS input_ids"
    )
    with NgramModel.load(spark, str(endless_dir), "instruct") as model:
        sliced = collect_rows(sample_rollouts(prompts, model))
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
        ):
            assert sliced == collect_rows(sample_rollouts(prompts, model))
    assert len({row["response"] for row in sliced}) > 100


def test_shared_prompts_cancel_in_little_memory_though_sides_fall_in_different_slices(
    spark, endless_dir, peak_bytes
):
    chosen, rejected = (
        [make_message("user", " a" * 1_000), make_message("assistant", reply)]
        for reply in ("a a", "b")
    )
    write_table(
        endless_dir,
        "preference_pairs",
        [(number, "train", chosen, rejected) for number in range(1_000)],
    )
    with NgramModel.load(spark, str(endless_dir), "instruct") as model:
        objective = PreferenceObjective(model)
        uses = objective.net_uses(
            objective.encode(read_table(spark, str(endless_dir), "preference_pairs"))
        )
        found = sorted(
            map(tuple, uses.select("example_id", "next_id", "net").collect())
        )
    assert found == [
        (number, *use)
        for number in range(1_000)
        for use in [(UNLISTED_TOKEN, -1), (2, 2)]
    ]
    assert peak_bytes("count_uses") < 32 * MB


def test_long_answers_are_decoded_a_slice_at_a_time(
    spark, endless_dir, tmp_path, monkeypatch
):
    load = VocabularyTokenizer.load
    notes = tmp_path / "decoded"
    notes.mkdir()

    def load_watched(*arguments):
        tokenizer = load(*arguments)
        decode_batch = tokenizer.decode_batch

        def note_and_decode(id_lists):
            (notes / uuid.uuid4().hex).write_text(str(len(id_lists.flatten())))
            return decode_batch(id_lists)

        tokenizer.decode_batch = note_and_decode
        return tokenizer

    monkeypatch.setattr(VocabularyTokenizer, "load", load_watched)
    write_table(
        endless_dir,
        "chat_examples",
        [(number, "train", [make_message("user", "b")]) for number in range(12_000)],
    )
    settings = {
        "models": ["instruct"],
        "max_new_tokens": 500,
        "prompts_per_commit": 12_000,
    }
    counts = (
        generate_answers(spark, str(endless_dir), **settings)
        .groupBy("response", "ended")
        .count()
        .collect()
    )
    assert list(map(tuple, counts)) == [(" ".join("a" * 500), False, 12_000)]
    assert max(int(path.read_text()) for path in notes.iterdir()) < 600_000


@pytest.mark.parametrize(("n_prompts", "group_size"), [(10_000, 4), (1_000, 32)])
def test_a_worker_does_not_hold_the_samples_of_a_whole_batch(
    spark, endless_dir, peak_bytes, n_prompts, group_size
):
    prompts = spark.range(n_prompts, numPartitions=1).selectExpr(
        "id AS example_id", "array(2L) AS input_ids"
    )
    with NgramModel.load(spark, str(endless_dir), "instruct") as model:
        counts = (
            sample_rollouts(prompts, model, group_size)
            .groupBy("response")
            .count()
            .collect()
        )
    assert list(map(tuple, counts)) == [(" ".join("a" * 300), n_prompts * group_size)]
    assert MB < peak_bytes("generate_ids") < 24 * MB


def test_one_very_long_pair_is_tallied_in_little_memory(spark, endless_dir, peak_bytes):
    pairs = [
        (
            number,
            "train",
            *(
                [make_message("user", " a" * length), make_message("assistant", reply)]
                for reply in ("a a", "b")
            ),
        )
        for number, length in enumerate([3, 1_500_000, 5])
    ]
    write_table(endless_dir, "preference_pairs", pairs)
    with NgramModel.load(spark, str(endless_dir), "instruct") as model:
        objective = PreferenceObjective(model)
        uses = objective.net_uses(
            objective.encode(read_table(spark, str(endless_dir), "preference_pairs"))
        )
        found = sorted(
            map(tuple, uses.select("example_id", "next_id", "net").collect())
        )
    assert found == [
        (number, *use) for number in range(3) for use in [(UNLISTED_TOKEN, -1), (2, 2)]
    ]
    assert peak_bytes("count_uses") < 32 * MB


def test_tokens_keep_their_contexts_where_a_long_sequence_is_cut(spark, endless_dir):
    empty = (-1,) * 4
    contexts = list(itertools.product([2, 3], repeat=4))
    write_table(
        endless_dir,
        "model_weights",
        [("instruct", *context, 2, 1) for context in [empty, *contexts]],
    )
    tokens = [2 + place.bit_count() % 2 for place in range(300_000)]
    spans = [
        (0, 9),
        (0, 300_000),
        (0, 0),
        (1, 7),
        (2, 2**18 + 3),
        (140_000, 300_000),
        (200_000, 200_000),
    ]
    rows = [(number, first, tokens[:end]) for number, (first, end) in enumerate(spans)]
    sequences = spark.createDataFrame(
        rows, "id int, first int, input_ids array<bigint>"
    ).coalesce(1)
    with NgramModel.load(spark, str(endless_dir), "instruct") as model:
        uses = model.partial_uses(sequences, col("first"), amount=1, by=["id"])
        found = uses.groupBy("id", "context", "next_id").sum("n_uses").collect()
    assert {
        (number, tuple(context), token): count
        for number, context, token, count in found
    } == Counter(
        (
            number,
            tuple(tokens[place - 4 : place]) if place >= 4 else empty,
            tokens[place],
        )
        for number, span in enumerate(spans)
        for place in range(*span)
    )


@pytest.mark.parametrize(
    ("own_limit", "n_chats", "n_tokens"),
    [("10000", 10_000, 500), ("0", 10_000, 500), (None, 1_700, 3_000)],
)
def test_answers_take_little_memory_whatever_the_limits(
    spark, endless_dir, peak_bytes, own_limit, n_chats, n_tokens
):
    # With a file for each core the chats are not dealt out, and all of these files fit in one task.
    chats = spark.range(
        n_chats, numPartitions=spark.sparkContext.defaultParallelism
    ).toDF("example_id")
    chats.write.parquet(f"{endless_dir}/chat_examples.parquet")
    one_task = {"spark.sql.files.minPartitionNum": "1"}
    settings = {
        "models": ["instruct"],
        "max_new_tokens": n_tokens,
        "prompts_per_commit": n_chats,
    }
    with session_settings(
        spark, one_task | ({MAX_BATCH_RECORDS_KEY: own_limit} if own_limit else {})
    ):
        counts = (
            generate_answers(spark, str(endless_dir), **settings)
            .groupBy("response")
            .count()
            .collect()
        )
        assert spark.conf.get(MAX_BATCH_RECORDS_KEY, None) == own_limit
    assert list(map(tuple, counts)) == [(" ".join("a" * n_tokens), n_chats)]
    assert peak_bytes("generate_ids") < 16 * MB


def test_short_batches_keep_a_lower_limit_of_the_session(spark):
    with session_settings(spark, {MAX_BATCH_RECORDS_KEY: "100"}), short_batches(spark):
        assert spark.conf.get(MAX_BATCH_RECORDS_KEY) == "100"
