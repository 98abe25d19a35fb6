"""Test generation and scoring with saved models against a row-by-row reference implementation."""

import math
from collections import Counter, defaultdict
from dataclasses import replace
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests import brute_force as brute
from tests.helpers import (
    assert_same_rows,
    recorded_plans,
    collect_rows,
    session_settings,
    stopped_before_publishing,
    read_rows,
    write_table,
)
from tunemill.models.ngram import (
    BUDGET_CONFIG_KEY,
    ROW_BYTES,
    NgramModel,
    iter_model_groups,
    load_models,
)
from tunemill.models.ngram_divergence import context_divergences, sequence_divergences
from tunemill.operators import inference
from tunemill.operators.prompts import prepare_math_prompts
from tunemill.plans import generation, scoring
from tunemill.sources.tables import read_table
from tunemill.sources.versions import publish

also_on_empty_tables = pytest.mark.parametrize(
    "data_dir", ["sample_dir", "awkward_dir", "empty_dir"], indirect=True
)


def load_reference_models(data_dir) -> dict[str, brute.Model]:
    names = (
        pq.read_table(f"{data_dir}/model_weights.parquet")["model"].unique().to_pylist()
    )
    return {name: brute.Model(data_dir, name) for name in names}


def expected_replies(data_dir, limit: int) -> list[dict]:
    expected = []
    for name in ("base", "instruct"):
        model = brute.Model(data_dir, name)
        for chat in read_rows(data_dir, "chat_examples"):
            messages = chat["messages"] or []
            roles = [message and message["role"] for message in messages] + [
                "assistant"
            ]
            ids = model.greedy_ids(messages[: roles.index("assistant")], limit)
            reply = {"new_ids": ids, "response": model.vocabulary.decode(ids)}
            ends_with_eos = ids[-1] == model.vocabulary.eos
            expected.append(
                {"example_id": chat["example_id"], "model": name}
                | reply
                | {"ended": ends_with_eos}
            )
    return expected


@also_on_empty_tables
def test_generate_answers(spark, data_dir):
    assert_same_rows(
        generation.generate_answers(spark, data_dir), expected_replies(data_dir, 150)
    )


def test_generation_resumes_without_recomputing_or_duplicating_replies(
    spark, awkward_dir, tmp_path
):
    def run(**options):
        return generation.generate_answers(spark, awkward_dir, str(tmp_path), **options)

    with stopped_before_publishing("replies/000000002"):
        run(max_new_tokens=9)
    committed_mtimes = {
        path: path.stat().st_mtime_ns
        for path in tmp_path.glob("replies/00000000[01]/**/part-*")
    }
    assert committed_mtimes

    assert_same_rows(
        run(max_new_tokens=9, prompts_per_commit=20), expected_replies(awkward_dir, 9)
    )
    assert committed_mtimes == {
        path: path.stat().st_mtime_ns for path in committed_mtimes
    }
    files = set(tmp_path.rglob("*"))
    assert_same_rows(run(max_new_tokens=9), expected_replies(awkward_dir, 9))
    assert set(tmp_path.rglob("*")) == files
    with pytest.raises(ValueError, match="was begun with"):
        run(max_new_tokens=10)


def test_resume_rejects_different_chats_or_checkpoint(
    spark, empty_dir, awkward_dir, tmp_path
):
    checkpoint_dir = f"{tmp_path}/checkpoints"
    model = NgramModel.load(spark, awkward_dir, "base")

    def run(data_dir, model_dir):
        generation.generate_answers(
            spark, data_dir, f"{tmp_path}/replies", ["base"], model_dir
        )

    with publish(spark, checkpoint_dir) as version:
        model.save(version)
    run(empty_dir, checkpoint_dir)
    run(f"file://{empty_dir}/", checkpoint_dir)
    for data_dir, model_dir in [
        (awkward_dir, checkpoint_dir),
        (empty_dir, awkward_dir),
    ]:
        with pytest.raises(ValueError, match="was begun with"):
            run(data_dir, model_dir)
    with publish(spark, checkpoint_dir) as version:
        model.save(version)
    with pytest.raises(ValueError, match="was begun with"):
        run(empty_dir, checkpoint_dir)


@also_on_empty_tables
def test_probe_models(spark, data_dir):
    models = load_reference_models(data_dir)
    expected = []
    for stage, names, system_prompt, limit in [
        ("sft", ("base", "instruct"), None, 150),
        ("dpo", ("instruct", "dpo"), brute.PROBE_SYSTEM_PROMPT, 200),
    ]:
        for number, row in enumerate(
            read_rows(data_dir, "probe_questions", stage=stage), start=1
        ):
            before, after = (
                models[name].answer(brute.prompt(row["question"], system_prompt), limit)
                for name in names
            )
            question_fields = {
                "question_id": row["question_id"],
                "stage": stage,
                "number": number,
            }
            answers = {
                "answer_before": before,
                "answer_after": after,
                "changed": before != after,
            }
            expected.append(question_fields | {"question": row["question"]} | answers)
    assert_same_rows(generation.probe_models(spark, data_dir), expected)


@also_on_empty_tables
def test_evaluate_models(spark, data_dir, tmp_path):
    problems = read_rows(data_dir, "math_problems", split="test")
    expected = []
    responses = []
    for name, model in load_reference_models(data_dir).items():
        texts = [brute.generate_math_response(model, problem) for problem in problems]
        ground_truths = [
            brute.extract_ground_truth(problem["answer"]) for problem in problems
        ]
        responses += [
            {"question": row["question"], "response": text}
            for row, text in zip(problems, texts)
        ]
        expected.append(
            {
                "model": name,
                "n_total": len(problems),
                "n_correct": int(sum(map(brute.reward, texts, ground_truths))),
                "n_boxed": sum(bool(brute.boxes(text)) for text in texts),
                "n_no_truth": ground_truths.count(None),
                "accuracy": brute.mean_reward(model, problems),
            }
        )
    assert_same_rows(
        generation.evaluate_models(spark, data_dir, str(tmp_path)), expected
    )
    saved_results = pq.read_table(
        tmp_path / "v000001/results", columns=["question", "response"]
    )
    assert_same_rows(saved_results.to_pylist(), responses)


def test_samples_follow_model_distribution(spark, data_dir):
    model = brute.Model(data_dir, "instruct")
    problems = read_rows(data_dir, "math_problems", split="train")
    prompts = {
        row["example_id"]: model.tokens(
            brute.prompt(row["question"], brute.MATH_SYSTEM_PROMPT)
        )
        for row in problems
    }
    rows = generation.sample_rollouts(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (example_id, i) for example_id in prompts for i in range(4)
    ]

    counts_by_context = defaultdict(Counter)
    for row in rows:
        assert model.vocabulary.eos not in row.new_ids[:-1]
        assert len(row.new_ids) == 300 or (
            len(row.new_ids) < 300 and row.new_ids[-1] == model.vocabulary.eos
        )
        assert row.response == model.vocabulary.decode(row.new_ids)
        prompt = prompts[row.example_id]
        for context, token in model.steps(prompt + row.new_ids, len(prompt)):
            counts_by_context[context][token] += 1
    observed_unseen = expected_unseen = 0
    for context, counts in counts_by_context.items():
        next_token_weights = model.followers[context]
        for token in counts.keys() | next_token_weights.keys():
            expected = counts.total() * model.probability(context, token)
            assert abs(counts[token] - expected) <= 6 * math.sqrt(expected) + 6
        observed_unseen += sum(
            count for token, count in counts.items() if token not in next_token_weights
        )
        expected_unseen += counts.total() * (
            1 - sum(model.probability(context, token) for token in next_token_weights)
        )
    assert abs(observed_unseen - expected_unseen) <= 4 * math.sqrt(expected_unseen)


def test_samples_depend_on_seed_but_not_batch_size(spark, small_dir):
    rows = collect_rows(generation.sample_rollouts(spark, small_dir))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_same_rows(generation.sample_rollouts(spark, small_dir), rows)
    common_rows = [
        row
        for row in collect_rows(generation.sample_rollouts(spark, small_dir, seed=1))
        if row in rows
    ]
    assert len(common_rows) < len(rows) / 10


def test_non_broadcast_model_matches_broadcast_model(spark, awkward_dir):
    broadcast_model = NgramModel.load(spark, awkward_dir, "instruct")
    non_broadcast_model = replace(broadcast_model, broadcast_bytes=10 * ROW_BYTES)
    prompts = prepare_math_prompts(read_table(spark, awkward_dir, "math_problems"))
    chats = read_table(spark, awkward_dir, "chat_examples")
    operations = [
        lambda model: inference.generate(
            chats.withColumn("prompt", col("messages")), model, 4
        ),
        lambda model: inference.sample_rollouts(prompts, model, n=2, max_new_tokens=5),
        lambda model: inference.chat_logprobs(chats, {"logp": model}),
    ]
    for operation in operations:
        assert_same_rows(operation(non_broadcast_model), operation(broadcast_model))


def test_non_broadcast_query_count_is_independent_of_token_limit(spark, small_dir):
    broadcast_model = NgramModel.load(spark, small_dir, "base")
    prompts = prepare_math_prompts(read_table(spark, small_dir, "math_problems"))
    query_counts = []
    for limit in (3, 300):
        non_broadcast_model = replace(
            broadcast_model, broadcast_bytes=1_000 * ROW_BYTES
        )
        with recorded_plans(spark) as plans:
            rows = collect_rows(
                inference.sample_rollouts(
                    prompts, non_broadcast_model, max_new_tokens=limit
                )
            )
        query_counts.append(len(plans))
        assert max(len(row["new_ids"]) for row in rows) == limit
        assert_same_rows(
            rows,
            inference.sample_rollouts(prompts, broadcast_model, max_new_tokens=limit),
        )
    assert query_counts == [4, 4]
    assert_same_rows(
        inference.generate(prompts, non_broadcast_model, 300),
        inference.generate(prompts, broadcast_model, 300),
    )


@pytest.mark.parametrize("broadcast_bytes", [10 * ROW_BYTES, 10**8])
def test_rejects_model_without_empty_context_at_any_broadcast_threshold(
    spark, awkward_dir, broadcast_bytes
):
    model = NgramModel.load(spark, awkward_dir, "instruct")
    invalid_model = replace(
        model,
        weights=model.weights.filter("context.prev1_id >= 0"),
        broadcast_bytes=broadcast_bytes,
    )
    chats = read_table(spark, awkward_dir, "chat_examples")
    with pytest.raises(ValueError, match="does not list the empty context"):
        inference.generate(
            chats.withColumnRenamed("messages", "prompt"), invalid_model, 5
        )
    with pytest.raises(ValueError, match="does not list the empty context"):
        inference.chat_logprobs(chats, {"logp": invalid_model})


def test_evaluates_all_models_within_small_broadcast_budget(spark, small_dir):
    row_counts = Counter(
        pq.read_table(f"{small_dir}/model_weights.parquet")["model"].to_pylist()
    )
    max_rows = row_counts["base"] + row_counts["dpo"]
    groups = [
        [model.name for model in group]
        for group in iter_model_groups(spark, small_dir, max_rows * ROW_BYTES)
    ]
    assert groups[0] == ["base", "dpo"] and sum(groups, []) == sorted(row_counts)
    assert all(sum(row_counts[name] for name in group) <= max_rows for group in groups)
    for job in (generation.evaluate_models, scoring.model_perplexity):
        assert_same_rows(
            job(spark, small_dir, broadcast_bytes=max_rows * ROW_BYTES),
            job(spark, small_dir),
        )


def test_rejects_unknown_model(spark, awkward_dir):
    with pytest.raises(ValueError, match="'missing' is not stored"):
        scoring.token_logprobs(spark, awkward_dir, model="missing")
    with pytest.raises(ValueError, match="'missing' is not stored"):
        generation.sample_rollouts(spark, awkward_dir, model="missing")


@also_on_empty_tables
def test_token_logprobs(spark, data_dir):
    model = brute.Model(data_dir, "instruct")
    expected = []
    for chat in read_rows(data_dir, "chat_examples"):
        ids = model.tokens(chat["messages"])
        for pos, logp in enumerate(model.logps(ids, 1), start=1):
            expected.append(
                {
                    "example_id": chat["example_id"],
                    "pos": pos,
                    "token_id": ids[pos],
                    "logp": logp,
                }
            )
    assert_same_rows(scoring.token_logprobs(spark, data_dir), expected)


@also_on_empty_tables
def test_model_perplexity(spark, data_dir):
    expected = []
    for name, model in load_reference_models(data_dir).items():
        for split in {chat["split"] for chat in read_rows(data_dir, "chat_examples")}:
            chats = read_rows(data_dir, "chat_examples", split=split)
            n_tokens = sum(len(model.tokens(chat["messages"])[1:]) for chat in chats)
            loss = brute.token_loss(model, chats)
            counts = {
                "model": name,
                "split": split,
                "n_chats": len(chats),
                "n_tokens": n_tokens,
            }
            expected.append(
                counts | {"loss": loss, "perplexity": loss and math.exp(loss)}
            )
    assert_same_rows(scoring.model_perplexity(spark, data_dir), expected)


@also_on_empty_tables
def test_model_pair_margins(spark, data_dir):
    policy = brute.Model(data_dir, "dpo")
    reference = brute.Model(data_dir, "instruct")
    expected = []
    for pair in read_rows(data_dir, "preference_pairs"):
        if pair["chosen"] and pair["rejected"]:
            prompt, *completions = map(
                policy.tokens, brute.split_pair(pair["chosen"], pair["rejected"])
            )
            chosen, rejected = (
                0.2
                * (
                    sum(policy.logps(prompt + ids, len(prompt)))
                    - sum(reference.logps(prompt + ids, len(prompt)))
                )
                for ids in completions
            )
            rewards = {
                "example_id": pair["example_id"],
                "chosen_reward": chosen,
                "rejected_reward": rejected,
            }
            expected.append(
                rewards
                | {
                    "margin": chosen - rejected,
                    "loss": brute.pair_loss(chosen - rejected),
                }
            )
    assert_same_rows(scoring.model_pair_margins(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("data_dir", "choice", "budget"),
    [
        ("small_dir", "all", 10**9),
        ("awkward_dir", "sft", 1_000),
        ("empty_dir", "sft", 10**9),
    ],
    indirect=["data_dir"],
)
def test_checkpoint_divergence_sums_over_full_vocabulary(
    spark, data_dir, choice, budget
):
    models = load_reference_models(data_dir)
    expected = []
    token_ids = np.array(sorted(models["base"].vocabulary.ids.values()))

    def iter_distributions(model: brute.Model, ids: list[int]):
        for context, _ in model.steps(ids, 1):
            smoothed_counts = np.ones(len(token_ids))
            next_token_weights = model.followers[context]
            smoothed_counts[
                np.searchsorted(token_ids, list(next_token_weights))
            ] += list(next_token_weights.values())
            yield smoothed_counts / smoothed_counts.sum()

    for stage, *names in [
        ("sft", "instruct", "base"),
        ("dpo", "dpo", "instruct"),
        ("grpo", "grpo", "instruct"),
    ]:
        for chat in (
            read_rows(data_dir, "chat_examples") if choice in (stage, "all") else []
        ):
            ids = models["base"].tokens(chat["messages"])
            distributions = [iter_distributions(models[name], ids) for name in names]
            position_stats = [
                (float(p @ np.log(p / q)), int(p.argmax() != q.argmax()))
                for p, q in zip(*distributions)
            ]
            kls = [kl for kl, _ in position_stats]
            expected.append(
                {
                    "stage": stage,
                    "example_id": chat["example_id"],
                    "n_positions": len(position_stats),
                }
                | {"n_changed": sum(changed for _, changed in position_stats)}
                | {
                    "mean_kl": sum(kls) / len(kls) if kls else None,
                    "max_kl": max(kls, default=None),
                }
            )
    with session_settings(spark, {BUDGET_CONFIG_KEY: str(budget)}):
        assert_same_rows(
            scoring.checkpoint_divergence(spark, data_dir, choice), expected
        )


def test_mean_divergences_are_exact_for_long_or_empty_sequences_and_duplicate_ids(
    spark, tmp_path
):
    vocabulary = [
        (0, "<|endoftext|>", True),
        (1, "<|unk|>", True),
        (2, "a", False),
        (3, "b", False),
    ]
    weights = [
        ("p", -1, 2, 3),
        ("q", -1, 2, 5),
        ("p", 2, 2, 10**12),
        ("q", 2, 3, 10**12),
    ]
    write_table(tmp_path, "tokenizer_vocab", vocabulary)
    write_table(
        tmp_path,
        "model_weights",
        [(name, -1, -1, -1, *entry) for name, *entry in weights],
    )
    comparisons = {"tuned": tuple(load_models(spark, str(tmp_path), ["p", "q"]))}
    kl_by_prev_id = {
        row.context.prev1_id: row.kl0
        for row in context_divergences(comparisons).collect()
    }

    def compute_expected_stats(n_high_kl: int, n_low_kl: int) -> tuple:
        kls = [kl_by_prev_id[2]] * n_high_kl + [kl_by_prev_id[-1]] * n_low_kl
        total = sum(
            Decimal(repr(kl)).quantize(Decimal("1e-14"), ROUND_HALF_UP) for kl in kls
        )
        return (
            len(kls),
            n_high_kl,
            float(total) / len(kls) if kls else None,
            max(kls, default=None),
        )

    # The first sequence's total would overflow if accumulated in a single bigint in units of 1e-14.
    rows = [
        (1, [2, 2, 3] * 50_000),
        (2, []),
        (3, [2]),
        (4, [2, 3]),
        (4, [3, 3, 2]),
        (None, [3, 2]),
        (None, []),
    ]
    result_df = sequence_divergences(
        spark.createDataFrame(rows, "example_id bigint, input_ids array<bigint>"),
        comparisons,
    )
    assert {
        example_id: tuple(values) for example_id, _, *values in result_df.collect()
    } == {
        1: compute_expected_stats(100_000, 49_999),
        2: compute_expected_stats(0, 0),
        3: compute_expected_stats(0, 0),
        4: compute_expected_stats(1, 2),
        None: compute_expected_stats(0, 1),
    }


@also_on_empty_tables
def test_fit_next_token_model(spark, data_dir, tmp_path):
    vocabulary = brute.Vocabulary(data_dir)
    bigram_counts = defaultdict(Counter)
    expected = []
    for chat in read_rows(data_dir, "chat_examples", split="train"):
        ids = vocabulary.encode(brute.render(chat["messages"]))
        for prev_token, token in zip(ids, ids[1:]):
            bigram_counts[prev_token][token] += 1
    for prev_token, counts in bigram_counts.items():
        greedy_token = min(counts, key=lambda token: (-counts[token], token))
        for token, weight in counts.items():
            logp = math.log((weight + 1) / (counts.total() + len(vocabulary.ids)))
            row = {"prev_id": prev_token, "next_id": token, "weight": weight}
            expected.append(row | {"logp": logp, "is_greedy": token == greedy_token})

    assert_same_rows(
        scoring.fit_next_token_model(spark, data_dir, str(tmp_path)), expected
    )
    saved_model = brute.Model(tmp_path / "v000001", "bigram")
    for row in scoring.model_perplexity(
        spark, data_dir, model_dir=str(tmp_path)
    ).collect():
        chats = read_rows(data_dir, "chat_examples", split=row.split)
        assert row.loss == pytest.approx(brute.token_loss(saved_model, chats))
