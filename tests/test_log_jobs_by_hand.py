"""Tests for the log analysis jobs on small synthetic tables, with expected rows hand-computed from each job's spec."""

import math

import pytest

from tests.helpers import assert_same_rows, make_message, write_table
from tunemill.plans import eval_logs, probe_logs, token_logs

END, DEEP, NOVA, WORD = 0, 3, 4, 5
VOCABULARY = [
    (END, "<|endoftext|>", True),
    (1, "<|unk|>", True),
    (2, "<|sep|>", True),
    (DEEP, "Deep ", False),
    (NOVA, "Nova", False),
    (WORD, "nova", False),
]


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(
        job, columns: str, expected: list[tuple], **tables: list[tuple]
    ) -> None:
        for name, rows in tables.items():
            write_table(tmp_path, name, rows)
        assert_same_rows(
            job(spark, str(tmp_path)),
            [dict(zip(columns.split(), row, strict=True)) for row in expected],
        )

    return assert_job_output


def make_problems(*answers: str | None) -> list[tuple]:
    return [
        (example_id, "train", "?", answer)
        for example_id, answer in enumerate(answers, start=1)
    ]


def response(
    response_id: int, example_id: int, text: str | None, phase: str = "after"
) -> tuple:
    return response_id, 1, phase, example_id, text, None


def make_rollout(
    group_id: int,
    gen_idx: int,
    example_id: int,
    text: str | None,
    step: int = 0,
    run_id: int = 1,
) -> tuple:
    return (
        group_id,
        gen_idx,
        run_id,
        step,
        example_id,
        text and [make_message("assistant", text)],
        None,
    )


def token(
    stage,
    key,
    step=0,
    segment="reply",
    logp=None,
    old_logp=None,
    ref_logp=None,
    run_id=1,
) -> tuple:
    return *key, run_id, stage, step, 1, segment, logp, old_logp, ref_logp


def make_training_run(run_id: int, stage: str, beta: float | None = None) -> tuple:
    return run_id, stage, "model", None, None, 1, None, beta


def test_answer_failure_kinds(check):
    texts_by_kind = {
        "no_response": [None, ""],
        "correct": [r"\boxed{7} or \boxed{8}"],
        "box_format": ["\\boxed{ 7 }", r"\boxed{} then \boxed{7}"],
        "wrong_box": [r"\boxed{8} but 7"],
        "unboxed_right": ["8, no, 7.", "\\boxed{7\n}"],
        "unboxed_wrong": ["7, no, -7", " "],
    }
    all_texts = [text for texts in texts_by_kind.values() for text in texts]
    responses = [
        response(10 + n, n, text) for n, text in enumerate([None, *all_texts], start=1)
    ]
    superseded = response(1, 2, r"\boxed{7}")
    unmatched = response(2, 99, "")
    other_phase = response(3, 2, "", "before")
    check(
        eval_logs.answer_failure_kinds,
        "run_id phase kind n_responses share",
        [
            (1, "after", kind, len(texts), len(texts) / 11)
            for kind, texts in texts_by_kind.items()
        ]
        + [(1, "after", "no_truth", 1, 1 / 11), (1, "before", "no_response", 1, 1.0)],
        math_problems=make_problems("no marker", *["#### 7"] * 10),
        eval_responses=[*responses, responses[3], superseded, unmatched, other_phase],
    )


def test_accuracy_by_solution_length(check):
    right, wrong = r"\boxed{7}", r"\boxed{ 7}"
    attempts = [
        (1, right),
        (2, wrong),
        (2, right),
        (3, right),
        (3, None),
        (4, r"\boxed{}"),
        (5, right),
        (99, right),
    ]
    check(
        eval_logs.accuracy_by_solution_length,
        "run_id phase solution_lines n_total n_correct accuracy",
        [
            (1, "after", 0, 1, 1, 1.0),
            (1, "after", 2, 2, 1, 0.5),
            (1, "after", -1, 2, 0, 0.0),
        ],
        math_problems=make_problems(
            "####\n7\n", "a\nb\n#### 7", "#### x\r\n\n#### 7\n#### 8", None, "a\n7"
        ),
        eval_responses=[
            response(response_id, *attempt)
            for response_id, attempt in enumerate(attempts)
        ]
        * 2,
    )


def test_identity_shift(check):
    replies = [
        [DEEP, NOVA],
        [DEEP, 2, 999, None, NOVA],
        [DEEP, NOVA, NOVA],
        [WORD, NOVA, WORD],
        [DEEP, WORD],
        [NOVA],
    ]
    # Every prompt ends with the first word of the new name, which must not count toward a match.
    outputs = [
        (question_id, 1, "after", 1, [DEEP, *ids])
        for question_id, ids in enumerate(replies)
    ]
    check(
        probe_logs.identity_shift,
        "run_id phase n_answers n_new_name n_old_name new_name_share",
        [(1, "after", 6, 3, 3, 0.5), (1, "before", 1, 0, 0, 0.0)],
        probe_outputs=[
            *outputs,
            outputs[0],
            (0, 1, "before", 0, None),
            (0, 2, "after", 0, [NOVA]),
        ],
        training_runs=[make_training_run(1, "dpo"), make_training_run(2, "sft")],
        tokenizer_vocab=VOCABULARY,
    )


def test_generation_stop_reasons(check):
    replies = [[WORD, None, END, END], [WORD] * 150, [WORD] * 149, [WORD] * 200 + [END]]
    outputs = [
        (n, run_id, "after", 1, [END, *ids])
        for run_id in (1, 2, 3)
        for n, ids in enumerate(replies)
    ]
    check(
        probe_logs.generation_stop_reasons,
        "run_id phase n_outputs n_ended n_at_limit n_broken mean_new_tokens",
        [
            (1, "after", 4, 2, 1, 1, 125.25),
            (2, "after", 4, 2, 0, 2, 125.25),
            (2, "before", 3, 0, 1, 2, 200 / 3),
        ],
        probe_outputs=[
            *outputs * 2,
            (0, 2, "before", 0, None),
            (1, 2, "before", 5, [END]),
            (2, 2, "before", 0, [WORD] * 200),
        ],
        training_runs=[
            make_training_run(1, "sft"),
            make_training_run(2, "dpo"),
            make_training_run(3, "grpo"),
        ],
        tokenizer_vocab=VOCABULARY,
    )


def test_sft_step_log(check):
    tokens = [
        token("sft", (1, 0, 0), 0, "prompt"),
        token("sft", (1, 0, 1), 0, "prompt", -1.0),
        token("sft", (1, 0, 2), 0, "reply", -2.0),
        token("sft", (1, 0, 3), 0, "pad", -50.0),
        token("sft", (2, 0, 1), 1, "reply", -6.0),
        token("sft", (3, 0, 0), 2, "prompt"),
        token("sft", (4, 0, 1), 5, "reply", 0.0),
        token("sft", (5, 0, 1), 4, "reply", -1.0, run_id=2),
        token("dpo", (6, 0, 1), 0, "reply", -50.0),
    ]
    check(
        token_logs.sft_step_log,
        "run_id first_step n_sequences n_tokens loss perplexity tokens_so_far",
        [
            (1, 0, 2, 3, 3.0, math.exp(3), 3),
            (1, 4, 1, 1, 0.0, 1.0, 4),
            (2, 4, 1, 1, 1.0, math.e, 1),
        ],
        token_scores=[*tokens, tokens[4]],
    )


def test_dpo_step_log(check):
    def make_pair(
        group_id: int, run_id: int, step: int, *log_ratios: float
    ) -> list[tuple]:
        keys = ((group_id, gen_idx, 1) for gen_idx in range(3))
        return [
            token("dpo", key, step, "reply", x - 9, None, -9.0, run_id)
            for key, x in zip(keys, log_ratios)
        ]

    excluded = [
        token("dpo", (1, 0, 2), 0, "prompt", -1.0, None, -9.0),
        token("dpo", (1, 0, 3), 0, "reply", -1.0),
    ]
    winning = make_pair(1, 1, 0, 1.0, -1.0, 8.0)
    tied = make_pair(2, 1, 1, 2.0, 2.0)
    incomplete = make_pair(3, 1, 2, 5.0)
    default_beta = make_pair(4, 2, 3, 5.0, 0.0)
    diverged = make_pair(5, 3, 0, -10_000.0, 0.0)
    unit_margin_loss = math.log(1 + math.exp(-1))
    check(
        token_logs.dpo_step_log,
        "run_id first_step n_pairs mean_margin mean_loss win_rate",
        [
            (1, 0, 2, 0.5, (unit_margin_loss + math.log(2)) / 2, 0.5),
            (2, 2, 1, 1.0, unit_margin_loss, 1.0),
            (3, 0, 1, -2_000.0, 2_000.0, 0.0),
        ],
        token_scores=[
            *winning,
            winning[0],
            *tied,
            *incomplete,
            *default_beta,
            *diverged,
            *excluded,
        ],
        training_runs=[make_training_run(1, "dpo", 0.5), make_training_run(2, "dpo")],
    )


def test_policy_drift(check):
    def make_score(pos: int, step: int, ratio: float, ref_log_ratio: float) -> tuple:
        return token(
            "grpo",
            (step, 0, pos),
            step,
            "reply",
            -3.0,
            -3 - math.log(ratio),
            ref_log_ratio - 3,
        )

    included = [
        make_score(0, 0, 0.79, 0),
        make_score(1, 0, 0.81, 1),
        make_score(2, 1, 1.19, -1),
        make_score(3, 1, 1.21, 0),
    ]
    excluded = [
        token("grpo", (0, 0, 8), 0, "prompt", -1.0, -5.0, -9.0),
        token("grpo", (4, 0, 0), 4, "reply", -1.0),
    ]
    check(
        token_logs.policy_drift,
        "run_id first_step n_tokens mean_kl max_kl clip_share",
        [
            (1, 0, 4, (math.e - 2 + 1 / math.e) / 4, math.e - 2, 0.5),
            (1, 2, 1, 0.0, 0.0, 0.0),
        ],
        token_scores=[*included, included[0], make_score(0, 2, 1, 0), *excluded],
    )
