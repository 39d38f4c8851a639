"""Data drift metrics comparing a current population with a baseline.

The operators take *observations* in long format: one row per value, with grouping columns such as
the field name, the ``value``, and its ``side`` (0 for baseline, 1 for current). The per-period
operators take a period column instead of ``side``, with null marking the baseline. Values are
pre-aggregated into counts before any shuffle or sort, and the baseline is never replicated.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lead,
    lit,
    log,
    rint,
    signum,
    sinh,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from riskloom.concurrency import map_concurrently
from riskloom.frames import broadcast_if_small, melt, union_by_name
from riskloom.functions.names import quoted_col
from riskloom.functions.numeric import finite_or_null
from riskloom.operators.joins import null_safe_join
from riskloom.operators.ordering import count_values, running_totals

SIDE = "side"
WASSERSTEIN, PSI = "wasserstein", "psi"

# Minimum standard deviation for normalising distances, and the PSI substitute for zero proportions.
MIN_STDDEV = 0.001
PSI_EPSILON = 0.0001
_COUNT_COLUMNS = ("n0", "n1")


@dataclass(frozen=True)
class DriftThresholds:
    """Score thresholds for field drift, and the share of drifted fields for dataset drift."""

    wasserstein: float = 0.1
    psi: float = 0.2
    dataset_share: float = 0.5


def is_drifted(score: Column, threshold: Column | float) -> Column:
    """Return whether the score is at or above the threshold, or false if the score is null."""
    return coalesce(score >= threshold, lit(False))


def count_by_side(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count baseline (``n0``) and current (``n1``) rows per group and ``value``."""
    aggs = [
        count_if(col(SIDE) == side).alias(name)
        for side, name in enumerate(_COUNT_COLUMNS)
    ]
    return df.groupBy(*by, "value").agg(*aggs)


def _filter_finite(df: DataFrame) -> DataFrame:
    return df.filter(finite_or_null(col("value")).isNotNull())


def _compare_sides(
    counts_df: DataFrame, by: Sequence[str], *metrics: Column
) -> DataFrame:
    sample_sizes = F.sum("n0").alias("n_baseline"), F.sum("n1").alias("n_current")
    return counts_df.groupBy(*by).agg(*sample_sizes, *metrics)


def _area_between_cdfs() -> Column:
    baseline, current = (
        try_divide(f"running_{name}", f"total_{name}") for name in _COUNT_COLUMNS
    )
    return F.sum(
        F.abs(baseline - current) * zeroifnull(col("next_value") - col("value"))
    )


def wasserstein(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact Wasserstein distance between the finite baseline and current values.

    ``distance`` is the area between the two empirical CDFs, and ``score`` is that distance divided
    by the baseline standard deviation. Both are null if either side is empty.
    """
    counts_df = count_by_side(_filter_finite(df), by).withColumn(
        "mass", col("n0") * col("value")
    )
    cumulative_df = running_totals(
        counts_df, by, ["value"], [*_COUNT_COLUMNS, "mass"], lead="value"
    )
    deviation = col("value") - try_divide("total_mass", "total_n0")
    variance = try_divide(F.sum(col("n0") * deviation * deviation), F.sum("n0"))
    area = _area_between_cdfs()
    stddev = greatest(sqrt(variance), lit(MIN_STDDEV))
    return _compare_sides(
        cumulative_df, by, area.alias("distance"), (area / stddev).alias("score")
    )


def _standardise(df: DataFrame, by: Sequence[str], is_baseline: Column) -> DataFrame:
    """Convert values to z-scores using baseline statistics, or null if there is no baseline."""
    stats_df = (
        df.filter(is_baseline)
        .groupBy(*by)
        .agg(avg("value").alias("centre"), stddev_pop("value").alias("spread"))
    )
    z = (col("value") - col("centre")) / greatest("spread", lit(MIN_STDDEV))
    return null_safe_join(df, broadcast_if_small(stats_df), by, "left").withColumn(
        "value", z
    )


def wasserstein_by_period(df: DataFrame, by: Sequence[str], period: str) -> DataFrame:
    """Compute ``n_current`` and the :func:`wasserstein` ``score`` for each period.

    A value x covering cumulative probabilities a to b in its period contributes the integral of
    ``|Q(u) - x|`` from a to b, where Q is the baseline quantile function. ``Q(u) - x`` changes sign
    at the baseline CDF of x, so the integral of Q is only needed at three points. These come from
    running totals over the baseline, with all periods and the baseline sorted together.
    """
    value = col("value")
    n = col("n")
    is_baseline = col(period).isNull()
    counts_df = count_values(
        _standardise(_filter_finite(df), by, is_baseline), [*by, period]
    )
    intervals_df = running_totals(counts_df, [*by, period], ["value"], ["n"]).select(
        *counts_df.columns,
        ((col("running_n") - n) / col("total_n")).alias("low"),
        (col("running_n") / col("total_n")).alias("high"),
        when(is_baseline, n / col("total_n")).otherwise(0.0).alias("share"),
    )
    intervals_df = intervals_df.withColumn("mass", col("share") * value)
    crossings_df = running_totals(
        intervals_df, by, ["value", period], ["share", "mass"]
    )

    endpoints_df = crossings_df.selectExpr(
        *counts_df.columns,
        "running_share",
        "running_mass",
        "stack(2, low, -1, high, 1) AS (u, sign)",
    )
    slope = when(is_baseline, -col("sign") * value).otherwise(0.0)
    u = col("u")
    endpoints_df = endpoints_df.withColumns({"slope": slope, "offset": slope * u})
    endpoints_df = running_totals(endpoints_df, by, ["u", period], ["slope", "offset"])
    crossing_offset = u - col("running_share")
    integral = u * col("running_slope") - col("running_offset") - col("running_mass")
    area = col("sign") * signum(crossing_offset) * (integral - value * crossing_offset)
    n_current = F.sum(when(col("sign") > 0, n)).alias("n_current")
    grouped = endpoints_df.filter(~is_baseline).groupBy(*by, period)
    return grouped.agg(n_current, F.abs(F.sum(area)).alias("score"))


def approx_wasserstein(
    df: DataFrame, by: Sequence[str], tolerance: float = 0.005
) -> DataFrame:
    """Approximate the :func:`wasserstein` ``score`` without a large sort.

    The error is at most ``tolerance * (1 + score)``. Standardised values z are quantised to a grid
    that is uniform in asinh(z), with step s. This shifts a value by about s/2 * sqrt(1 + z^2) and
    the score by at most s/2 * (2.83 + score). The grid covers all doubles with a bounded number of
    bins, even for long-tailed distributions.
    """
    step, z = tolerance / 2, col("value")
    bin_index = signum(z) * rint(asinh(F.abs(z)) / step)
    binned_df = _standardise(_filter_finite(df), by, col(SIDE) == 0).withColumn(
        "value", bin_index
    )
    counts_df = count_by_side(binned_df, by).withColumn(
        "value", sinh(col("value") * step)
    )

    running_window = Window.partitionBy(*by).orderBy("value")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_df = counts_df.select(
        "*",
        lead("value").over(running_window).alias("next_value"),
        *[
            F.sum(name).over(running_window).alias(f"running_{name}")
            for name in _COUNT_COLUMNS
        ],
        *[
            F.sum(name).over(full_window).alias(f"total_{name}")
            for name in _COUNT_COLUMNS
        ],
    )
    return _compare_sides(cumulative_df, by, _area_between_cdfs().alias("score"))


def psi_term(baseline_share: Column, current_share: Column) -> Column:
    """Return one category's contribution to the PSI, or 0 if it is absent from both sides."""
    baseline, current = (
        when(share == 0, PSI_EPSILON).otherwise(share)
        for share in (baseline_share, current_share)
    )
    return (current - baseline) * log(current / baseline)


def with_side_shares(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the proportions ``share0`` and ``share1`` to the output of :func:`count_by_side`.

    The proportion is null for an empty side.
    """
    totals_df = counts_df.groupBy(*by).agg(
        *[F.sum(name).alias(f"total_{name}") for name in _COUNT_COLUMNS]
    )
    shares = [
        try_divide(f"n{side}", f"total_n{side}").alias(f"share{side}")
        for side in (0, 1)
    ]
    return null_safe_join(counts_df, broadcast_if_small(totals_df), by).select(
        *counts_df.columns, *shares
    )


def psi(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the population stability index (PSI) as ``score``; null if either side is empty."""
    score = F.sum(psi_term(col("share0"), col("share1"))).alias("score")
    return _compare_sides(with_side_shares(count_by_side(df, by), by), by, score)


def psi_by_period(df: DataFrame, by: Sequence[str], period: str) -> DataFrame:
    """Compute ``n_current`` and the :func:`psi` ``score`` for each period.

    Each period starts from the PSI it would have if every baseline category were absent. A
    correction is then added for each category present in the period.
    """
    group_cols = [*by, period]
    share = col("n") / col("size")
    zero_share = lit(0.0)
    counts_df = count_values(df, group_cols)
    totals_df = broadcast_if_small(
        counts_df.groupBy(group_cols).agg(F.sum("n").alias("size"))
    )
    shares_df = null_safe_join(counts_df, totals_df, group_cols)
    baseline_df = shares_df.filter(col(period).isNull()).select(
        *by, "value", share.alias("expected")
    )
    expected = zeroifnull("expected")
    initial_psi_df = baseline_df.groupBy(*by).agg(
        F.sum(psi_term(expected, zero_share)).alias("start")
    )
    current_df = null_safe_join(
        shares_df.filter(col(period).isNotNull()), baseline_df, [*by, "value"], "left"
    )
    corrections_df = current_df.groupBy(group_cols).agg(
        F.sum("n").alias("n_current"),
        F.sum(psi_term(expected, share) - psi_term(expected, zero_share)).alias(
            "correction"
        ),
    )
    score = F.abs(col("start") + col("correction")).alias("score")
    return null_safe_join(corrections_df, initial_psi_df, by, "left").select(
        *group_cols, "n_current", score
    )


def _detect_drift(
    df: DataFrame,
    side_col: str,
    groups_df: DataFrame,
    methods: dict[str, tuple[Sequence[str], Callable]],
    thresholds: DriftThresholds,
) -> DataFrame:
    """Return one drift result per group and field, using the method assigned to the field."""
    if overlap := sorted(set(methods[WASSERSTEIN][0]) & set(methods[PSI][0])):
        raise ValueError(f"declared both numeric and categorical: {overlap}")

    def compute_scores(method: str) -> DataFrame:
        (fields, score_fn), dtype = methods[method], (
            "string" if method == PSI else "double"
        )
        typed_df = df.select(
            side_col, *[quoted_col(name).try_cast(dtype).alias(name) for name in fields]
        )
        return score_fn(melt(typed_df, [side_col], fields), ["field"])

    active_methods = [method for method in methods if methods[method][0]]
    checks = [
        struct(lit(name), lit(method))
        for method in active_methods
        for name in methods[method][0]
    ]
    checks_df = groups_df.select("*", inline(array(*checks)).alias("field", "method"))
    scores_df = union_by_name(
        map_concurrently(df.sparkSession, compute_scores, active_methods)
    )
    threshold = when(col("method") == PSI, thresholds.psi).otherwise(
        thresholds.wasserstein
    )
    return checks_df.join(scores_df, [*groups_df.columns, "field"], "left").select(
        *checks_df.columns,
        zeroifnull("n_current").alias("n_values"),
        "score",
        is_drifted(col("score"), threshold).alias("drifted"),
    )


def detect_field_drift(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    thresholds: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Return one drift result per ``field``. The input must have a ``side`` column.

    Uses the Wasserstein distance for numeric fields and PSI for categorical fields. The output also
    includes ``method``, ``n_values`` (for the current side), ``score`` and ``drifted``.
    """
    methods = {WASSERSTEIN: (numeric_cols, wasserstein), PSI: (categorical_cols, psi)}
    return _detect_drift(
        df, SIDE, df.sparkSession.range(1).select(), methods, thresholds
    )


def detect_period_drift(
    df: DataFrame,
    period: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    thresholds: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Return :func:`detect_field_drift` results per period. Null-period rows are the baseline."""
    methods = {
        WASSERSTEIN: (numeric_cols, partial(wasserstein_by_period, period=period)),
        PSI: (categorical_cols, partial(psi_by_period, period=period)),
    }
    return _detect_drift(
        df, period, df.select(period).dropna().distinct(), methods, thresholds
    )


def with_dataset_drift(
    drift_df: DataFrame, thresholds: DriftThresholds = DriftThresholds()
) -> DataFrame:
    """Add the share of drifted fields and the dataset-level drift flag to every row."""
    drift_share = avg(col("drifted").cast("double")).over(Window.partitionBy())
    return drift_df.withColumn("drift_share", drift_share).withColumn(
        "dataset_drift", col("drift_share") >= thresholds.dataset_share
    )
