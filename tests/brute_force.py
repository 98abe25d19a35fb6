"""Naive row-at-a-time reference implementations of rendering, tokenization and models, for verifying the Spark jobs."""

from __future__ import annotations

import math
import os
import re
import statistics
from collections import defaultdict
from functools import cache

import tokenizers

from tests.helpers import make_message, read_rows

MATH_SYSTEM_PROMPT = (
    "You are a helpful assistant that solves problems step-by-step. "
    "Always include the final numeric answer inside \\boxed{}."
)
PROBE_SYSTEM_PROMPT = "You're a helpful assistant."
ROLE_TEMPLATES = {
    "system": "System: {}\n",
    "user": "User: {}\n",
    "assistant": "Assistant: {} <|endoftext|>",
}


def render(messages: list | None) -> str:
    return "".join(
        ROLE_TEMPLATES.get(msg["role"], "").format(msg["content"] or "")
        for msg in messages or []
        if msg
    )


def prompt(question: str | None, system_prompt: str | None = None) -> list[dict]:
    return [make_message("system", system_prompt)] * bool(system_prompt) + [
        make_message("user", question)
    ]


def split_pair(chosen: list, rejected: list) -> tuple[list, list, list]:
    prefix_len = max(
        n for n in range(min(len(chosen), len(rejected))) if chosen[:n] == rejected[:n]
    )
    return chosen[:prefix_len], chosen[prefix_len:], rejected[prefix_len:]


def extract_ground_truth(answer: str | None) -> str | None:
    return next(iter(re.findall(r"####\s*(-?\d+)", answer or "")), None)


def boxes(response: str | None) -> list[str]:
    return re.findall(r"\\boxed\{([^}\n]*)\}", response or "")


def reward(response: str | None, ground_truth: str | None) -> float:
    return float(boxes(response)[:1] == [ground_truth])


def advantages(rewards: list[float]) -> list[float]:
    return [
        (value - statistics.mean(rewards)) / (statistics.stdev(rewards) + 1e-4)
        for value in rewards
    ]


def pair_loss(margin: float) -> float:
    return math.log1p(math.exp(-margin)) if margin > -40 else -margin


@cache
def _subword_tokenizer() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )


def subword_ids(text: str) -> list[int]:
    return _subword_tokenizer().encode(text, add_special_tokens=False).ids


class Vocabulary:
    def __init__(self, data_dir):
        rows = read_rows(data_dir, "tokenizer_vocab")
        self.ids = {row["token"]: row["token_id"] for row in rows}
        self.plain = {
            row["token_id"]: row["token"] for row in rows if not row["is_special"]
        }
        self.eos, self.unknown = self.ids["<|endoftext|>"], self.ids["<|unk|>"]
        self.longest = max(map(len, self.ids))

    def encode(self, text: str) -> list[int]:
        ids = []
        while text:
            token = next(
                (text[:n] for n in range(self.longest, 0, -1) if text[:n] in self.ids),
                text[0],
            )
            ids.append(self.ids.get(token, self.unknown))
            text = text[len(token) :]
        return ids

    def decode(self, ids: list[int]) -> str:
        return "".join(self.plain.get(token_id, "") for token_id in ids).strip()


class Model:
    def __init__(self, data_dir, name: str):
        self.vocabulary = Vocabulary(data_dir)
        weights_by_context = defaultdict(dict)
        for row in read_rows(data_dir, "model_weights", model=name):
            context = tuple(
                row[f"prev{lag}_id"]
                for lag in (4, 3, 2, 1)
                if row[f"prev{lag}_id"] != -1
            )
            assert (
                row["weight"] > 0 and row["next_id"] not in weights_by_context[context]
            )
            weights_by_context[context][row["next_id"]] = row["weight"]
        self.followers = dict(weights_by_context)
        vocab_size = len(self.vocabulary.ids)
        self.tickets = {
            context: sum(weights.values()) + vocab_size
            for context, weights in weights_by_context.items()
        }

    def tokens(self, messages: list | None) -> list[int]:
        return self.vocabulary.encode(render(messages))

    def context(self, ids: list[int]) -> tuple:
        suffixes = (
            tuple(ids[start:]) for start in range(max(len(ids) - 4, 0), len(ids) + 1)
        )
        return next(suffix for suffix in suffixes if suffix in self.followers)

    def steps(self, ids: list[int], start: int) -> list[tuple[tuple, int]]:
        """Return the (context, token) pair at each position from ``start`` onward."""
        return [
            (self.context(ids[max(pos - 4, 0) : pos]), ids[pos])
            for pos in range(start, len(ids))
        ]

    def probability(self, context: tuple, token: int) -> float:
        return (self.followers[context].get(token, 0) + 1) / self.tickets[context]

    def logps(self, ids: list[int], start: int) -> list[float]:
        return [math.log(self.probability(*step)) for step in self.steps(ids, start)]

    def greedy_ids(self, messages: list | None, limit: int) -> list[int]:
        prompt_ids = self.tokens(messages)[-4:]
        generated_ids = []
        while len(generated_ids) < limit and generated_ids[-1:] != [
            self.vocabulary.eos
        ]:
            weights = self.followers[self.context(prompt_ids + generated_ids[-4:])]
            generated_ids.append(
                min(weights, key=lambda token: (-weights[token], token))
            )
        return generated_ids

    def answer(self, messages: list | None, limit: int) -> str:
        return self.vocabulary.decode(self.greedy_ids(messages, limit))


def is_percentile(
    estimate: float, values: list[float], percentile: int, tolerance: float = 0.002
) -> bool:
    lower_rank = sum(value < estimate for value in values) / len(values)
    upper_rank = sum(value <= estimate for value in values) / len(values)
    return (
        estimate in values
        and lower_rank - tolerance <= percentile / 100 <= upper_rank + tolerance
    )


def token_loss(model: Model, chats: list[dict]) -> float | None:
    logps = [
        logp
        for chat in chats
        for logp in model.logps(model.tokens(chat["messages"]), 1)
    ]
    return -statistics.fmean(logps) if logps else None


def mean_dpo_loss(
    model: Model, ref_model: Model, pairs: list[dict], beta: float = 0.2
) -> float | None:
    def log_ratio(messages: list) -> float:
        ids = model.tokens(messages)
        return sum(model.logps(ids, 0)) - sum(ref_model.logps(ids, 0))

    valid_pairs = [pair for pair in pairs if pair["chosen"] and pair["rejected"]]
    margins = [
        beta * (log_ratio(pair["chosen"]) - log_ratio(pair["rejected"]))
        for pair in valid_pairs
    ]
    return statistics.fmean(map(pair_loss, margins)) if margins else None


def generate_math_response(model: Model, problem: dict) -> str:
    return model.answer(prompt(problem["question"], MATH_SYSTEM_PROMPT), 300)


def mean_reward(model: Model, problems: list[dict]) -> float | None:
    rewards = [
        reward(
            generate_math_response(model, problem),
            extract_ground_truth(problem["answer"]),
        )
        for problem in problems
    ]
    return statistics.fmean(rewards) if rewards else None
