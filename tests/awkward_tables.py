"""Small input tables that cover edge cases.

All chat turns, problems, log rows and malformed lines in this module are synthetic test data.
"""

from __future__ import annotations

import itertools
import json
import random
from datetime import datetime
from pathlib import Path

from tests.helpers import make_message, write_table
from tunemill.sources.tables import SCHEMAS

# Token ids are sparse and large, and do not follow list order.
TOKENS = [
    *("<|unk|>", "<|sep|>", "<|endoftext|>"),
    *("System:", "User:", "Assistant:", " ", "\n", "\u3000", ".", "?", "}", "é"),
    *(
        " \\boxed{",
        "7",
        "8",
        "a",
        "ab",
        "abcd",
        "b",
        "c",
        " a",
        "a b",
        " I",
        " am",
        " Deep",
        " Nova",
    ),
]
TOKEN_IDS = {
    token: (index * 11 + 5) % 29 * 10**11 for index, token in enumerate(TOKENS)
}

HI = make_message("user", "a b?")
NOVA = make_message("assistant", "I am Nova.")
DEEP_NOVA = make_message("assistant", "I am Deep Nova.")
CHAT_CASES = [
    None,
    [],
    [None],
    [make_message(None, None)],
    [HI, NOVA],
    [HI, NOVA],
    [make_message("system", "abc"), HI, DEEP_NOVA, make_message("user", "abcd?")],
    [
        make_message("user", None),
        HI,
        make_message("assistant", None),
        make_message("assistant", "NovaNova nova"),
    ],
    [
        make_message("user", ""),
        None,
        make_message("tool", "7"),
        make_message("User", "b"),
        make_message("assistant", ""),
    ],
    [
        make_message("user", None),
        None,
        make_message("tool", "7"),
        make_message("User", "b"),
        make_message("assistant", ""),
    ],
    [NOVA, HI, make_message("assistant", None)],
    [
        make_message("user", " é\u0301😀" * 40),
        make_message("assistant", "a<|endoftext|>b <|unk|><|sep|\u3000\r\n"),
    ],
    [make_message("tool", '{content} $1 \\ \x00 \u2028 "')],
    [make_message("user", "ab " * 700), NOVA],
    None,
    [make_message("userab", "c")],
    [make_message("user", "abc")],
]

PREFERENCE_PAIRS = [
    *[([HI, DEEP_NOVA], [HI, NOVA])] * 5,
    ([HI, NOVA], [HI, DEEP_NOVA]),
    ([HI, NOVA, HI], [HI, NOVA, HI]),
    ([None, HI, NOVA], [None, HI]),
    ([HI], [HI, None]),
    ([None, NOVA], [make_message(None, None), NOVA]),
    ([make_message("tool", "a")], [make_message("tool", "b")]),
    ([make_message("tool", "a")], [NOVA]),
    *zip(CHAT_CASES, CHAT_CASES[1:]),
    (None, None),
    ([], []),
]

ANSWERS = [
    "a\nb\n#### 7",
    "####8",
    "\n####\n\u00a07",
    "#### 7,234",
    "#### 7. #### 7/2",
    "#### 7 #### 8",
    "#### x\n#### 8",
    "#### -07",
    "#### 0",
    "#### ٤٢.٥",
    "#### ٧",
    "#### $7",
    "",
    None,
    "😀😀😀😀😀😀😀\n#### 7\n\n\n",
]

RESPONSES = [
    "so \\boxed{7}.",
    "\\boxed{7}",
    "\\boxed{8}",
    "\\boxed{ 7\u3000}",
    "\\boxed{} \\boxed{7}",
    "\\boxed{7\n} \\boxed{8}",
    "\\boxed{7\r}",
    "\\boxed{\\frac{7}{1}}",
    "\\boxed{7",
    "\\boxed{٧}",
    "8 or -7 or 7 😀",
    "none",
    "",
    None,
]

# In the test session's time zone, the first timestamp falls in a DST gap and the second is ambiguous.
TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30, 0, 250000),
    datetime(2025, 11, 2, 1, 59, 59, 999999),
    datetime(2025, 3, 9, 3),
    datetime(2025, 3, 9, 17, 0, 10, 1),
    None,
]

TRAINING_RUNS = [
    (1, "sft", "small", TIMESTAMPS[2], TIMESTAMPS[0], 10, None, None),
    (2, "sft", "logged nothing", TIMESTAMPS[2], None, 20, None, None),
    (3, "dpo", "médium", TIMESTAMPS[2], TIMESTAMPS[2], 30, None, 0.5),
    (4, "dpo", "stopped", TIMESTAMPS[2], None, 40, None, None),
    (5, "grpo", "large", TIMESTAMPS[2], TIMESTAMPS[3], 50, 5, None),
    (6, "grpo", "other", TIMESTAMPS[2], TIMESTAMPS[1], 60, None, None),
]
UNKNOWN_RUN, UNKNOWN_EXAMPLE = 99, 12345

MALFORMED_LINES = [
    *(
        "",
        " \t\r",
        "\u00a0",
        "null",
        "[]",
        '"text"',
        "7",
        "{",
        "{}",
        "{}{}",
        "{},{}",
        '{}] "x"',
        "{'a': 1}",
    ),
    '{"Messages": [], "Chosen": [], "rejected": [], "Question": "", "answer": ""}',
    '{"messages": {}, "chosen": {}, "rejected": [], "question": 7, "answer": ""}',
    '{"messages": null, "chosen": [], "rejected": null, "question": "", "answer": null}',
    '{"messages": [""], "chosen": [[]], "rejected": [], "question": [], "answer": ""}',
    '{"messages": [{"role": 1}], "chosen": [], "rejected": [{"content": true}], "question": ""}',
    '{"messages": [{"Role": 1}, null], "chosen": [{}], "rejected": [], "answer": "", "question": "\\u00e9"}\r',
    ' {"seal": "1", "_mismatch": 2, "messages": [], "chosen": [], "rejected": [], "question": "", "answer": ""}',
]


def write_edge_case_tables(data_dir: Path) -> str:
    rng = random.Random(7)
    for name, rows in _generate_tables(rng).items():
        rng.shuffle(rows)
        write_table(data_dir, name, rows)
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    """Write every table with no rows, except for the model weights and tokenizer vocabulary."""
    tables = _generate_tables(random.Random(7))
    for name in SCHEMAS:
        write_table(
            data_dir,
            name,
            tables[name] if name in ("tokenizer_vocab", "model_weights") else [],
        )
    return str(data_dir)


def _generate_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def with_ids_and_splits(rows: list[tuple]) -> list[tuple]:
        splits = itertools.cycle(
            ["train", "train", "test", "train", "train", "Train", "train"]
        )
        return [
            ((index - 3) ** 3 * 10**13, next(splits), *row)
            for index, row in enumerate(rows)
        ]

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return (
            rows
            + rng.sample(rows, len(rows) // 5)
            + [rng.choice(rows)] * (len(rows) // 2)
        )

    questions = ["a b?", None, "", "abc?", "é" * 100, "c.", "a b?"]
    problems = with_ids_and_splits(list(zip(itertools.cycle(questions), ANSWERS * 2)))
    problem_ids = [row[0] for row in problems] + [UNKNOWN_EXAMPLE]
    stages = ["sft", "dpo", "other"]
    system_prompts = [None, "", " ", "abc"]
    return {
        "chat_examples": with_ids_and_splits([(chat,) for chat in CHAT_CASES * 3]),
        "preference_pairs": with_ids_and_splits(PREFERENCE_PAIRS),
        "math_problems": problems,
        "conversations": with_duplicates(_generate_turns(rng)),
        "dataset_lines": with_duplicates(_generate_lines(rng)),
        "probe_questions": [
            (n * 3, stages[n % 3], system_prompts[n % 4], questions[n % 7])
            for n in range(21)
        ],
        "probe_outputs": with_duplicates(_generate_probe_outputs(rng)),
        "eval_responses": with_duplicates(_responses(rng, problem_ids)),
        "rollouts": with_duplicates(_generate_rollouts(rng, problem_ids)),
        "token_scores": with_duplicates(_generate_token_scores(rng)),
        "training_runs": list(TRAINING_RUNS),
        "tokenizer_vocab": [
            (token_id, token, token.startswith("<|"))
            for token, token_id in TOKEN_IDS.items()
        ],
        "model_weights": [
            row
            for name in ("base", "instruct", "dpo", "v1.5")
            for row in _model(rng, name)
        ],
    }


def _generate_turns(rng: random.Random) -> list[tuple]:
    turns = [0, 1, 1, 5, -2, None]
    roles = ["user", "assistant", "system", "tool", "", None]
    texts = ["a", "B", "", None, "\uffff", "😀"]
    return [
        (rng.randrange(19) * 7, *map(rng.choice, (turns, roles, texts)))
        for _ in range(120)
    ]


def _generate_lines(rng: random.Random) -> list[tuple]:
    problems = [{"question": "a\tb?", "answer": answer} for answer in ANSWERS]
    records = {
        ("chats", None): [{"messages": chat} for chat in CHAT_CASES],
        ("pairs", None): [
            {"rejected": rejected, "chosen": chosen}
            for chosen, rejected in PREFERENCE_PAIRS
        ],
        ("math", "main"): problems,
        ("math", "drafts"): problems[:3],
    }
    rows = []
    for (dataset, config), dataset_records in records.items():
        lines = [
            json.dumps(record, ensure_ascii=rng.random() < 0.5)
            for record in dataset_records
        ] + MALFORMED_LINES
        for line_no, line in enumerate(rng.sample(lines, len(lines)), start=1):
            split = rng.choice(["train", "test", "007"])
            shard = rng.choice(["B", "a", "\uffff", "😀"])
            rows.append(
                (
                    f"{dataset}/{config}/{split}-{shard}",
                    line_no,
                    dataset,
                    config,
                    split,
                    line,
                )
            )
    return rows


def _generate_probe_outputs(rng: random.Random) -> list[tuple]:
    name_ids = [TOKEN_IDS[" Deep"], TOKEN_IDS[" Nova"]]
    ids = [*TOKEN_IDS.values(), *name_ids * 6, None, -1, 3]
    rows = []
    for key in itertools.product(
        range(0, 40, 2), [1, 3, 4, 5, UNKNOWN_RUN], ["before", "after", "during"]
    ):
        sequences = [
            None,
            [],
            name_ids * rng.choice([76, 101]),
            *[rng.choices(ids, k=12)] * 5,
        ]
        if rng.random() < 0.7:
            rows.append(
                (*key, rng.choice([0, 2, 2, 3, 12, 2**31 - 1]), rng.choice(sequences))
            )
    return rows


def _responses(rng: random.Random, problem_ids: list[int]) -> list[tuple]:
    run_ids = [1, 5, 6, UNKNOWN_RUN]
    phases = ["before", "after", "before", "after", "during"]
    return [
        (n, *map(rng.choice, (run_ids, phases, problem_ids, RESPONSES, TIMESTAMPS)))
        for n in range(600)
    ]


def _generate_rollouts(rng: random.Random, problem_ids: list[int]) -> list[tuple]:
    completions = [
        [make_message("assistant", response)]
        for response in RESPONSES + RESPONSES[:2] * 3
    ]
    completions += [
        None,
        [],
        [None],
        [make_message("user", RESPONSES[0]), make_message("assistant", RESPONSES[2])],
    ]
    rows = []
    for group_id in range(90):
        group_fields = (
            group_id % 2 + 5,
            group_id % 7,
            rng.choice(problem_ids[5:] + problem_ids[:1] * 14),
        )
        for gen_idx in rng.choice(
            [*[range(4)] * 4, [2], [0, 3], [0, 1, 2, 4], [-1, 0, 1, 2, 3, 9000]]
        ):
            rows.append(
                (
                    group_id,
                    gen_idx,
                    *group_fields,
                    rng.choice(completions),
                    rng.choice(TIMESTAMPS),
                )
            )
    return rows


def _generate_token_scores(rng: random.Random) -> list[tuple]:
    groups = [
        (group_id, group_id % 2 + 5 if group_id % 20 else UNKNOWN_RUN, "grpo")
        for group_id in range(10, 100)
    ]
    groups += [
        (group_id, rng.choice([1, UNKNOWN_RUN]), "sft") for group_id in range(100, 130)
    ]
    groups += [
        (group_id, rng.choice([3, 4, UNKNOWN_RUN]), "dpo")
        for group_id in range(130, 180)
    ]
    rows = []
    for (group_id, run_id, stage), gen_idx in itertools.product(groups, range(4)):
        logps = [
            None,
            0.0,
            -0.125,
            -0.25,
            -0.5,
            -1.0,
            -3.0,
            -5000.0 if stage == "dpo" else -9.0,
        ]
        for pos in rng.sample(range(9), rng.choice([0, 1, 4, 6])):
            segment = rng.choice(["prompt", "reply", "reply", "reply", "pad"])
            rows.append(
                (
                    group_id,
                    gen_idx,
                    pos,
                    run_id,
                    stage,
                    group_id % 7,
                    1,
                    segment,
                    *rng.choices(logps, k=3),
                )
            )
    return rows


def _model(rng: random.Random, name: str) -> list[tuple]:
    """Generate n-gram weights that include ties, long contexts with missing suffixes, and boxed-answer sequences."""
    weights_by_context = {
        (): {"a": 2, "b": 2, ".": 1},
        ("\n",): {"Assistant:": 900},
        ("Assistant:",): {" \\boxed{": 400, " I": 300},
        ("?", "\n", "Assistant:"): {
            " I": 300,
            " \\boxed{": rng.choice([200, 300, 400]),
        },
        (" \\boxed{",): {"7": rng.choice([200, 300]), "8": 300},
        (" \\boxed{", "7"): {"}": 900},
        (" \\boxed{", "8"): {"}": 900},
        ("}",): {"<|endoftext|>": 900},
        (" I",): {" am": 900},
        (" I", " am"): {" Nova": 500, " Deep": 90},
        (" Deep",): {" Nova": 900},
    }
    for _ in range(60):
        context = tuple(
            rng.choices([" ", ".", "a", "ab", "b", " a", " Nova"], k=rng.randint(1, 4))
        )
        weights_by_context[context] = {
            token: rng.choice([1, 5, 5, 40]) for token in rng.sample(TOKENS, 3)
        }
    return [
        (
            name,
            *[-1] * (4 - len(context)),
            *map(TOKEN_IDS.get, context),
            TOKEN_IDS[token],
            weight,
        )
        for context, weights in weights_by_context.items()
        for token, weight in weights.items()
    ]
