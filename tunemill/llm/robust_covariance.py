"""Minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

A group's estimate is the mean and covariance of the ``support`` fraction of its points with the smallest covariance
determinant. It is approximated with concentration steps (Rousseeuw and Van Driessen 1999), starting from the
coordinate-wise median: select the points nearest to the current estimate, then refit.

Each step is a single aggregation. Tasks sum the moments of the points by group and narrow distance bucket
(``shell``), and each group is refitted from a bounded number of buckets. A group's points are therefore never
collected or sorted, regardless of its size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, floor, lit, log2, median, rint

from tunemill.llm.batches import ddl_to_arrow_schema
from tunemill.session import ship_package
from tunemill.sources.storage import materialize, scratch_tables, new_work_path

SHELLS_PER_DOUBLING = 32
MAX_STEPS = 30

# A group has converged when a step reduces its log-determinant by less than this.
TOLERANCE = 0.02

_ESTIMATE_SCHEMA = "group string, n_points bigint, center array<double>, whitening array<double>, log_det double, is_final boolean"


def quantize(coordinate: Column) -> Column:
    """Round to a multiple of 1/256 so that sums are exact in any order and medians need little memory."""
    return rint(coordinate * 256) / 256


def squared_distance(n_dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point``, given an estimate's ``center`` and ``whitening``."""
    whitened_exprs = (
        " + ".join(
            f"whitening[{i * n_dimensions + j}] * (point[{j}] - center[{j}])"
            for j in range(i + 1)
        )
        for i in range(n_dimensions)
    )
    return F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))


def fit_mcd(
    points: DataFrame,
    min_stddevs: Sequence[float],
    support: float,
    min_points: Column | int,
) -> DataFrame:
    """Fit an MCD estimate for each ``group`` with at least ``min_points`` rows.

    Each ``point`` is an array of values rounded with ``quantize``. The squares of ``min_stddevs`` are added to the
    variances as regularization (Boudt et al. 2020), so the covariance stays nonsingular when a group is mostly
    constant in some coordinate or consists of duplicates.

    Returns ``group``, ``n_points``, ``center`` and ``whitening`` (the inverse Cholesky factor in row-major order).
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and less than 1")
    spark = points.sparkSession
    n_dimensions = len(min_stddevs)
    ship_package(spark)
    coordinates = [col("point")[i] for i in range(n_dimensions)]
    moments = array(
        *(
            F.sum(a * b)
            for a, b in combinations_with_replacement([lit(1.0), *coordinates], 2)
        )
    )
    bucket = floor(
        log2(1 + squared_distance(n_dimensions)) * SHELLS_PER_DOUBLING
    ).alias("shell")
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, n_dimensions), n_dimensions + 2
    )
    schema = ddl_to_arrow_schema(_ESTIMATE_SCHEMA)

    def refit(buckets: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [_concentration_step(buckets, min_stddevs, support, consistency_factor)],
            schema,
        )

    initial_estimates = points.groupBy("group").agg(
        count("*").alias("n_points"),
        array(*map(median, coordinates)).alias("center"),
        lit(np.diag(1 / np.asarray(min_stddevs)).ravel().tolist()).alias("whitening"),
        lit(math.inf).alias("log_det"),
    )
    with scratch_tables(spark):
        active, converged = (
            materialize(initial_estimates.filter(col("n_points") >= min_points)),
            [],
        )
        for _ in range(MAX_STEPS):
            buckets = (
                points.join(active, "group")
                .groupBy("group", "log_det", bucket)
                .agg(moments.alias("moments"))
            )
            estimates = materialize(
                buckets.groupBy("group").applyInArrow(refit, _ESTIMATE_SCHEMA)
            )
            converged.append(estimates.filter("is_final").drop("is_final"))
            active = estimates.filter("not is_final").drop("is_final")
            if active.isEmpty():
                break
        result = reduce(DataFrame.unionByName, converged, active).drop("log_det")
        return materialize(result.hint("rebalance"), new_work_path(spark, "estimates"))


def _concentration_step(
    buckets: pa.Table,
    min_stddevs: Sequence[float],
    support: float,
    consistency_factor: float,
) -> dict:
    """Refit from the nearest distance buckets, giving fractional weight to the bucket at the support cutoff."""
    bucket_moments = np.stack(buckets.sort_by("shell")["moments"].to_numpy())
    counts = bucket_moments[:, 0]
    weights = np.clip(
        (math.ceil(support * counts.sum()) - (np.cumsum(counts) - counts)) / counts,
        0,
        1,
    )
    sums = np.zeros((len(min_stddevs) + 1,) * 2)
    sums[np.triu_indices_from(sums)] = weights @ bucket_moments
    means = (sums + np.triu(sums, 1).T) / sums[0, 0]
    center = means[0, 1:]
    covariance = consistency_factor * (
        means[1:, 1:] - np.outer(center, center)
    ) + np.diag(np.square(min_stddevs))
    log_det = np.linalg.slogdet(covariance).logabsdet
    return {
        "group": buckets["group"][0].as_py(),
        "n_points": int(counts.sum()),
        "center": center,
        "whitening": np.linalg.inv(np.linalg.cholesky(covariance)).ravel(),
        "log_det": log_det,
        "is_final": bool(log_det > buckets["log_det"][0].as_py() - TOLERANCE),
    }


def chi_square_cdf(x: float, dof: int) -> float:
    """Compute the chi-square CDF by recurrence, starting from one or two degrees of freedom."""
    base_dof = 2 - dof % 2
    base_cdf = math.erf(math.sqrt(x / 2)) if base_dof == 1 else -math.expm1(-x / 2)
    terms = (
        (x / 2) ** (k / 2) * math.exp(-x / 2) / math.gamma(k / 2 + 1)
        for k in range(base_dof, dof, 2)
    )
    return base_cdf - sum(terms)


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high
