"""Tests that sieve (pre-filtered) joins return the same rows as regular joins, even when the filter is saturated."""

import pytest

from tests.helpers import assert_same_rows
from tunemill.llm import sieve_joins

JOINS = {
    "inner": sieve_joins.sieve_join,
    "left": sieve_joins.sieve_left_join,
    "left_anti": sieve_joins.sieve_anti_join,
}


@pytest.mark.parametrize("how", JOINS)
@pytest.mark.parametrize("sieve_words", [1, sieve_joins.SIEVE_WORDS])
def test_handles_null_duplicate_and_mixed_width_keys_with_conflicting_columns(
    spark, monkeypatch, how, sieve_words
):
    monkeypatch.setattr(sieve_joins, "SIEVE_WORDS", sieve_words)
    left_df = spark.range(-300, 300).selectExpr(
        "nullif(int(id DIV 2), 7) AS key", "id AS word", "'mine' AS bits"
    )
    right_df = spark.range(-50, 400, 3).selectExpr(
        "nullif(id, 10) AS key", "id AS value"
    )
    assert_same_rows(
        JOINS[how](left_df, right_df, "key"), left_df.join(right_df, "key", how)
    )
