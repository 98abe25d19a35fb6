"""Tests for shards exported to external trainers: contents, on-disk order and quarantined rows."""

import json
from collections import defaultdict
from itertools import batched
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from tests import brute_force as brute
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    session_settings,
    run_duckdb_query,
    read_rows,
)
from tunemill.functions.templates import TURN_TEMPLATE
from tunemill.plans import datasets, training_sets
from tunemill.plans.shaping_sql import ASSEMBLED_CHATS, TURN_TEMPLATE_TEXTS
from tunemill.session import get_shuffle_partitions
from tunemill.sources.shards import (
    export_training_set,
    list_splits,
    load_split,
    choose_shard_partition_count,
)
from tunemill.sources.tables import SCHEMAS, read_table


def read_shards(folder: Path) -> list[list[dict]]:
    """Return the rows of each shard, with shards sorted by file name."""
    return [
        (
            pq.ParquetFile(file).read().to_pylist()
            if file.suffix == ".parquet"
            else list(map(json.loads, file.read_bytes().splitlines()))
        )
        for file in sorted(folder.glob("part-*"))
    ]


def assert_ordered_shards(
    folder: Path, column: str, expected: list, max_rows: int
) -> None:
    shards = read_shards(folder)
    assert [row[column] for shard in shards for row in shard] == expected
    assert max(map(len, shards)) <= max_rows


def make_position_row(position: int, example: dict) -> dict:
    return {
        "example_id": example["example_id"],
        "position": position,
        "step": position // 8,
    }


def test_sft_training_set(spark, data_dir, tmp_path):
    chats = read_rows(data_dir, "chat_examples", split="train")
    valid_chats = [chat for chat in chats if brute.render(chat["messages"])]
    expected = []
    for position, chat in enumerate(valid_chats):
        text = brute.render(chat["messages"])
        ids = brute.subword_ids(text)
        expected.append(
            make_position_row(position, chat)
            | {"text": text, "input_ids": ids, "n_tokens": len(ids)}
        )

    assert_same_rows(
        training_sets.sft_training_set(
            spark, data_dir, str(tmp_path), rows_per_shard=30
        ),
        expected,
    )
    assert_ordered_shards(
        tmp_path / "v000001/shards", "position", list(range(len(valid_chats))), 30
    )
    quarantined = [
        chat | {"reason": "empty_text"}
        for chat in chats
        if not brute.render(chat["messages"])
    ]
    assert_same_rows(
        pq.read_table(tmp_path / "v000001/quarantine").to_pylist(), quarantined
    )
    counts = json.loads((tmp_path / "v000001/counts.json").read_text())
    assert counts == {
        "input": len(chats),
        "kept": len(valid_chats),
        "set_aside": len(quarantined),
    }


def test_dpo_training_set(spark, data_dir, tmp_path):
    pairs = read_rows(data_dir, "preference_pairs", split="train")
    valid_pairs = [pair for pair in pairs if pair["chosen"] and pair["rejected"]]
    expected = []
    for position, pair in enumerate(valid_pairs):
        ids = [
            brute.subword_ids(brute.render(part))
            for part in brute.split_pair(pair["chosen"], pair["rejected"])
        ]
        expected.append(
            make_position_row(position, pair)
            | dict(zip(["prompt_ids", "chosen_ids", "rejected_ids"], ids))
        )

    assert_same_rows(
        training_sets.dpo_training_set(
            spark, data_dir, str(tmp_path), rows_per_shard=30
        ),
        expected,
    )
    assert_ordered_shards(
        tmp_path / "v000001/shards", "position", list(range(len(valid_pairs))), 30
    )
    reasons = pq.read_table(tmp_path / "v000001/quarantine")["reason"].to_pylist()
    assert len(reasons) == len(pairs) - len(valid_pairs)
    assert set(reasons) <= {"empty_chosen", "empty_rejected"}


def test_sft_training_set_uses_model_chat_template(spark, awkward_dir):
    rendered = {
        row["example_id"]: row["training_text"]
        for row in run_duckdb_query(awkward_dir, TURN_TEMPLATE_TEXTS)
    }
    texts = [
        rendered[chat["example_id"]]
        for chat in read_rows(awkward_dir, "chat_examples", split="train")
    ]
    shards = training_sets.sft_training_set(spark, awkward_dir, template=TURN_TEMPLATE)
    assert [row.text for row in shards.orderBy("position").collect()] == list(
        filter(None, texts)
    )


def test_training_set_is_not_published_on_row_count_mismatch(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        training_sets, "tokenize", lambda df, *_: df.filter(col("position") > 0)
    )
    with pytest.raises(RuntimeError, match="do not add up"):
        training_sets.sft_training_set(spark, awkward_dir, str(tmp_path))
    assert not list(tmp_path.glob("*/_COMPLETE"))


def test_grpo_prompt_set_is_partitioned_by_split_and_sorted(
    spark, awkward_dir, tmp_path
):
    training_sets.build_grpo_prompt_set(
        spark, awkward_dir, str(tmp_path), rows_per_shard=2
    )
    sizes = pq.read_table(tmp_path / "v000001/split_sizes").to_pylist()
    assert {size["split"] for size in sizes} == {"train", "Train", "test"}
    for size in sizes:
        ids = [
            row["example_id"]
            for row in read_rows(awkward_dir, "math_problems", split=size["split"])
        ]
        assert size["n_examples"] == len(ids)
        assert_ordered_shards(
            tmp_path / f"v000001/shards/split={size['split']}", "example_id", ids, 2
        )


def test_turns_to_training_steps(spark, data_dir, tmp_path):
    chats = run_duckdb_query(data_dir, f"{ASSEMBLED_CHATS} ORDER BY example_id")
    expected = []
    for step, batch in enumerate(batched(chats, 8)):
        lengths = [
            len(brute.subword_ids(brute.render(chat["messages"]))) for chat in batch
        ]
        step_stats = {
            "n_chats": len(batch),
            "n_tokens": sum(lengths),
            "max_tokens": max(lengths),
        }
        expected.append(
            {"step": step, "first_conv_id": batch[0]["example_id"]} | step_stats
        )
    assert_same_rows(
        training_sets.turns_to_training_steps(spark, data_dir, str(tmp_path)), expected
    )
    assert_ordered_shards(
        tmp_path / "v000001/shards", "position", list(range(len(chats))), len(chats)
    )


def test_rollout_groups_are_scored_and_not_split_across_shards(
    spark, data_dir, tmp_path
):
    rows = collect_rows(
        training_sets.grpo_rollout_round(
            spark, data_dir, str(tmp_path), groups_per_shard=25
        )
    )
    responses = {(row["example_id"], row["gen_idx"]): row["response"] for row in rows}
    problems = read_rows(data_dir, "math_problems", split="train")
    expected = []
    for problem in problems:
        truth = brute.extract_ground_truth(problem["answer"])
        texts = [responses[problem["example_id"], gen_idx] for gen_idx in range(4)]
        rewards = [brute.reward(text, truth) for text in texts]
        for gen_idx, values in enumerate(
            zip(texts, rewards, brute.advantages(rewards))
        ):
            key = {
                "example_id": problem["example_id"],
                "gen_idx": gen_idx,
                "ground_truth": truth,
            }
            expected.append(
                key | dict(zip(["response", "reward", "advantage"], values))
            )

    assert_same_rows(rows, expected)
    assert any(row["advantage"] > 0 for row in rows)
    shards_dir = tmp_path / "v000001/shards"
    assert_ordered_shards(
        shards_dir, "example_id", [row["example_id"] for row in expected], 100
    )
    assert all(len(shard) % 4 == 0 for shard in read_shards(shards_dir))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            training_sets.grpo_rollout_round(spark, data_dir, str(tmp_path)), rows
        )


def test_exported_chats_round_trip_in_both_formats(spark, data_dir, tmp_path):
    exported_rows = collect_rows(
        datasets.export_ordered_shards(
            spark, data_dir, str(tmp_path), rows_per_shard=40
        )
    )
    by_folder = defaultdict(list)
    for row in exported_rows:
        by_folder[row.pop("format"), row["split"]].append(
            (row.pop("shard"), row["example_id"])
        )
    assert_same_rows(exported_rows, read_rows(data_dir, "chat_examples") * 2)
    for (file_format, split), shard_assignments in by_folder.items():
        ids = [
            row["example_id"]
            for row in read_rows(data_dir, "chat_examples", split=split)
        ]
        assert [example_id for _, example_id in sorted(shard_assignments)] == ids
        assert_ordered_shards(
            tmp_path / f"v000001/{file_format}/split={split}", "example_id", ids, 40
        )


def test_splits_are_loaded_by_name(spark, awkward_dir, tmp_path):
    split_col = (
        when(col("split") == "test", "a/b=1%")
        .when(col("split") == "Train", "")
        .otherwise(col("split"))
    )
    chats = read_table(spark, awkward_dir, "chat_examples").withColumn(
        "split", split_col
    )
    path = str(tmp_path / "shards")
    schema = SCHEMAS["chat_examples"]
    export_training_set(chats, path, "jsonl")

    assert sorted(list_splits(spark, path)) == ["", "a/b=1%", "train"]
    for name in ("", "a/b=1%"):
        loaded = load_split(spark, path, name, schema, "jsonl").select(chats.columns)
        assert_same_rows(loaded, chats.filter(col("split") == name))
    with pytest.raises(ValueError, match="unknown split"):
        load_split(spark, path, "validation", schema, "jsonl")
    with pytest.raises(ValueError, match="unknown format"):
        load_split(spark, path, "train", schema, "csv")
    with pytest.raises(ValueError, match="unknown format"):
        export_training_set(chats, path, "csv")


def test_partition_count_keeps_shard_names_sortable(spark):
    assert choose_shard_partition_count(spark, 10, 2_000) == get_shuffle_partitions(
        spark
    )
    assert 10**10 / choose_shard_partition_count(spark, 10**10, 2_000) / 2_000 < 1_000
    with pytest.raises(ValueError, match="larger shards"):
        choose_shard_partition_count(spark, 10**12, 2_000)


@pytest.mark.parametrize(
    "job",
    [
        training_sets.sft_training_set,
        training_sets.dpo_training_set,
        training_sets.grpo_rollout_round,
        training_sets.turns_to_training_steps,
        datasets.export_ordered_shards,
    ],
)
def test_empty_tables_produce_empty_shards(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
