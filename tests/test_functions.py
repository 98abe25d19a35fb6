"""Test column expressions against hand-computed results. All chat messages and responses are synthetic."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, regexp_extract_all

from tests.awkward_tables import CHAT_CASES
from tests.helpers import collect_rows, make_message
from tunemill.functions import answers, messages, numbers, text
from tunemill.functions.templates import (
    TURN_TEMPLATE,
    ChatTemplate,
    render_chat,
    renders_empty,
)
from tunemill.sources.tables import MESSAGES_TYPE

VALUE = "value"


def evaluate_expression(spark, data_type: str, values, expression) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"{VALUE} {data_type}")
    return [
        row["result"] for row in collect_rows(df.select(expression.alias("result")))
    ]


def test_extract_ground_truth(spark):
    cases = {
        "x\n#### 72": "72",
        "####-5": "-5",
        "#### 1,234": "1",
        "#### 3.5": "3",
        "#### 007": "007",
        "#### $5": None,
        "#### +5": None,
        "#### 1 #### 2": "1",
        "#### x #### 9": "9",
        "####\n8": "8",
        "####\u00a04": "4",
        "#### \u0664\u0662": "\u0664\u0662",
        "none": None,
        None: None,
    }
    assert evaluate_expression(
        spark, "string", cases, answers.extract_ground_truth(VALUE)
    ) == list(cases.values())


def test_extract_boxed_and_exact_match_reward(spark):
    cases = {
        "so \\boxed{72}.": "72",
        "\\boxed{ 72 }": " 72 ",
        "\\boxed{72.0}": "72.0",
        "72": "",
        "\\boxed{72": "",
        "\\boxed{7\n2}": "",
        "\\boxed{1} \\boxed{72}": "1",
        "\\boxed{} \\boxed{72}": "",
        "\\boxed{\\frac{1}{2}}": "\\frac{1",
        "\\boxed{7\n} \\boxed{72}": "72",
        "\\boxed{7\r} \\boxed{72}": "7\r",
        None: "",
    }
    assert evaluate_expression(
        spark, "string", cases, answers.extract_boxed(VALUE)
    ) == list(cases.values())
    for ground_truth in ("72", "", None):
        rewards = evaluate_expression(
            spark, "string", cases, answers.exact_match_reward(VALUE, lit(ground_truth))
        )
        assert rewards == [
            float(boxed_answer == ground_truth) for boxed_answer in cases.values()
        ]


def test_ellipsize_counts_code_points_and_always_appends_ellipsis(spark):
    truncated = evaluate_expression(
        spark, "string", ["hi", "", "😀" * 90, None], text.ellipsize(VALUE)
    )
    assert truncated == ["hi...", "...", "😀" * 80 + "...", None]


def test_whitespace_handling_matches_python(spark):
    characters = "".join(map(chr, range(1, 0xD800)))
    whitespace_expr = regexp_extract_all(VALUE, lit(text.WHITE_SPACE_CLASS), 0)
    (spaces,) = evaluate_expression(spark, "string", [characters], whitespace_expr)
    assert spaces == list(filter(str.isspace, characters))
    padding = "".join(spaces)
    assert evaluate_expression(
        spark, "string", [f"{padding}\u200ba b{padding}"], text.strip(VALUE)
    ) == ["\u200ba b"]


def test_iso_timestamp_matches_python_isoformat(spark):
    timestamps = [datetime(2025, 3, 9, 2, 30, 0, micros) for micros in (0, 1, 250_000)]
    formatted = evaluate_expression(
        spark, "timestamp_ntz", [*timestamps, None], text.iso_timestamp(col(VALUE))
    )
    assert formatted == [*(timestamp.isoformat() for timestamp in timestamps), None]


def test_message_lookup_by_index_and_role(spark):
    chats = [
        [
            make_message("user", "a"),
            None,
            make_message("assistant", "b"),
            make_message("assistant", "c"),
        ],
        [make_message("user", "d")],
        [],
        None,
    ]
    assert evaluate_expression(
        spark, MESSAGES_TYPE, chats, messages.message_content_at(VALUE, 0)
    ) == ["a", "d", None, None]
    assert evaluate_expression(
        spark, MESSAGES_TYPE, chats, messages.message_content_at(VALUE, -2)
    ) == ["b", None, None, None]
    assert evaluate_expression(
        spark, MESSAGES_TYPE, chats, messages.first_message_content(VALUE, "assistant")
    ) == ["b", None, None, None]


def test_fallback_template_omits_generation_prompt(spark):
    chat = [
        make_message("system", "S"),
        make_message("user", "U"),
        make_message("assistant", "A"),
        make_message("tool", "T"),
        make_message("user", "V"),
    ]
    rendered = evaluate_expression(
        spark,
        MESSAGES_TYPE,
        [chat, [], None],
        render_chat(VALUE, add_generation_prompt=True),
    )
    assert rendered == [
        "System: S\nUser: U\nAssistant: A <|endoftext|>User: V\n",
        "",
        "",
    ]


@pytest.mark.parametrize(
    "template", [None, TURN_TEMPLATE, ChatTemplate({"user": ("", "")})]
)
def test_renders_empty_is_consistent_with_render_chat(spark, template):
    texts = evaluate_expression(
        spark, MESSAGES_TYPE, CHAT_CASES, render_chat(VALUE, template)
    )
    assert evaluate_expression(
        spark, MESSAGES_TYPE, CHAT_CASES, renders_empty(col(VALUE), template)
    ) == [not rendered for rendered in texts]


def test_preference_loss_is_numerically_stable(spark):
    losses = evaluate_expression(
        spark,
        "double",
        [0.0, 1.0, -1.0, -1000.0, 1000.0],
        numbers.preference_loss(col(VALUE)),
    )
    assert losses == pytest.approx([math.log(2), 0.313262, 1.313262, 1000, 0], abs=1e-6)


def test_scaled_advantages(spark):
    groups = [[1.0, 0.0, 0.0, 0.0], [1.0, 1.0, 0.0, 0.0], [1.0, 1.0], [1.0]]
    expected = [
        [1.4997, -0.4999, -0.4999, -0.4999],
        [0.865875] * 2 + [-0.865875] * 2,
        [0, 0],
        [0],
    ]
    scaled = evaluate_expression(
        spark, "array<double>", groups, numbers.scaled_advantages(col(VALUE))
    )
    assert scaled == [pytest.approx(group, abs=1e-6) for group in expected]
