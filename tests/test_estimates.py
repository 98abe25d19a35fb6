"""Test that approximate results match exact results within their documented error bounds."""

import math
import statistics
from collections import defaultdict

import numpy as np
import pytest

from tests import brute_force as brute
from tests.helpers import run_duckdb_query
from tunemill.operators.evaluation import bootstrap_interval
from tunemill.plans.eval_logs import accuracy_gain_interval
from tunemill.plans.eval_logs_sql import RESPONSES_SIDE_BY_SIDE
from tunemill.plans.token_logs import log_ratio_quantiles


def exact_bootstrap_interval(differences: list[float]) -> list[float]:
    n, sum_pmf = len(differences), np.ones(1)
    for _ in range(n):
        sum_pmf = np.convolve(
            sum_pmf, [differences.count(value) / n for value in (-1, 0, 1)]
        )
    return [
        (np.searchsorted(np.cumsum(sum_pmf), quantile) - n) / n
        for quantile in (0.025, 0.975)
    ]


def test_accuracy_gain_interval_matches_exact_bootstrap(spark, data_dir):
    differences = defaultdict(list)
    for row in run_duckdb_query(
        data_dir, f"FROM ({RESPONSES_SIDE_BY_SIDE}) WHERE reward_delta IS NOT NULL"
    ):
        differences[row["run_id"]].append(row["reward_delta"])
    expected = [
        pytest.approx(
            (
                run_id,
                len(values),
                statistics.fmean(values),
                *exact_bootstrap_interval(values),
            )
        )
        for run_id, values in sorted(differences.items())
    ]
    assert (
        sorted(map(tuple, accuracy_gain_interval(spark, data_dir).collect()))
        == expected
    )


@pytest.mark.parametrize(
    "counts",
    [(1, 0, 0), (1, 1, 0), (2, 1, 1), (300, 0, 300), (900, 1, 0), (500, 260, 240)],
)
def test_bootstrap_interval_edge_cases(counts):
    n, n_improved, n_regressed = counts
    differences = (
        [1] * n_improved + [-1] * n_regressed + [0] * (n - n_improved - n_regressed)
    )
    assert bootstrap_interval(*counts, 0.95) == pytest.approx(
        exact_bootstrap_interval(differences)
    )


def test_bootstrap_interval_matches_normal_approximation_for_large_samples():
    margin_of_error = 1.959964 * math.sqrt((0.4 - 0.2**2) / 10**9)
    assert bootstrap_interval(10**9, 3 * 10**8, 10**8, 0.95) == pytest.approx(
        [0.2 - margin_of_error, 0.2 + margin_of_error], abs=1e-8
    )


def test_log_ratio_quantiles(spark, data_dir):
    query = """
        SELECT run_id, list(logp - ref_logp) AS ratios FROM (SELECT DISTINCT * FROM token_scores)
        WHERE segment = 'reply' AND logp - ref_logp IS NOT NULL GROUP BY run_id
    """
    ratios_by_run = {
        row["run_id"]: row["ratios"] for row in run_duckdb_query(data_dir, query)
    }
    rows = sorted(log_ratio_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (run_id, percentile)
        for run_id in sorted(ratios_by_run)
        for percentile in (1, 10, 50, 90, 99)
    ]
    for row in rows:
        assert row.n_tokens == len(ratios_by_run[row.run_id])
        assert brute.is_percentile(
            row.log_ratio, ratios_by_run[row.run_id], row.percentile
        )
