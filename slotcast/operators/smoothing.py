"""LOESS trend smoothing: local quadratic regression with tricube weights (Cleveland, 1979)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRID_POINTS = 80
SPAN = 0.75


def smooth_trend(
    points: DataFrame,
    x: Column | str,
    y: Column | str,
    group_by: Sequence[str] = (),
    span: float = SPAN,
    grid_points: int = GRID_POINTS,
) -> DataFrame:
    """Fit a LOESS curve for each group at evenly spaced ``grid_x`` values.

    Each local fit uses the nearest ``span`` fraction of the group's points. ``x`` is discrete, such
    as a day or an hour. Points are pre-aggregated by ``x``, so the fit scales with the number of
    distinct ``x`` values rather than the number of points. ``fitted`` is null where fewer than
    three values of ``x`` have non-zero weight.
    """
    if not 0 < span <= 1 or grid_points < 2:
        raise ValueError(
            "span must lie in (0, 1] and the grid needs two points or more"
        )
    valid_points = (
        points.select(*group_by, x, y)
        .toDF(*group_by, "x", "y")
        .dropna(subset=["x", "y"])
    )
    aggregated = valid_points.groupBy(*group_by, "x").agg(
        F.count("*").alias("n"), F.avg("y").alias("y")
    )
    fit_keys = [*group_by, "grid_index"]
    moments = (
        _with_tricube_weights(
            _expand_to_grid(aggregated, fit_keys, grid_points), fit_keys, span
        )
        .groupBy(*fit_keys, "grid_x")
        .agg(
            F.count("weight").alias("support"),
            F.first("centre").alias("centre"),
            *(
                _weighted_mean(F.pow("t", power)).alias(f"t{power}")
                for power in (2, 3, 4)
            ),
            *(
                _weighted_mean(F.pow("t", p) * F.col("y")).alias(f"t{p}y")
                for p in (0, 1, 2)
            ),
        )
    )
    fitted = F.when(F.col("support") >= 3, _quadratic_at(-F.col("centre")))
    return moments.select(*fit_keys, "grid_x", fitted.alias("fitted"))


def compute_trend_bands(
    points: DataFrame,
    group_by: Sequence[str],
    confidence: float = 0.95,
    span: float = SPAN,
    grid_points: int = GRID_POINTS,
) -> DataFrame:
    """Fit the same curves as ``smooth_trend``, adding ``std_error``, ``band_low`` and ``band_high``.

    ``points`` has one ``y`` per group and ``x``, such as a daily rate, so a curve's size is bounded
    by the date range and its smoother matrix fits in one task. The confidence band is null for the
    whole curve if the fit is undefined at any input point or no residual degrees of freedom remain.
    """
    if not 0 < confidence < 1:
        raise ValueError("confidence must lie between 0 and 1")
    steps = grid_points - 1

    # Nested functions are pickled by value, so executors do not need this package installed.
    def smoother_weights(offsets: np.ndarray) -> np.ndarray:
        """Return the weight of each point's y in the fitted value at offset 0."""
        bandwidth = np.sort(abs(offsets))[max(int(len(offsets) * span), 1) - 1]
        in_span = abs(offsets) < bandwidth
        weights = np.zeros(len(offsets))
        if in_span.sum() < 3:
            return weights + np.nan
        scaled = offsets[in_span] / bandwidth
        sqrt_tricube = (1 - abs(scaled) ** 3) ** 1.5
        weights[in_span] = (
            np.linalg.pinv(sqrt_tricube[:, None] * np.vander(scaled, 3))[-1]
            * sqrt_tricube
        )
        return weights

    def t_critical_value(dof: float) -> float:
        """Return the two-sided Student's t critical value by numerical integration.

        Substituting t = sqrt(dof) * tan(angle) makes the density a power of cos(angle).
        """
        angles = np.linspace(0, np.pi / 2, 100_001)
        cum_mass = np.cumsum(np.cos(angles[1:] - angles[1] / 2) ** (dof - 1))
        return np.sqrt(dof) * np.tan(
            np.interp(confidence * cum_mass[-1], cum_mass, angles[1:])
        )

    def fit_group(group: pa.Table) -> pa.Table:
        x, y = (group[name].to_numpy() for name in ("x", "y"))
        grid_offsets = (x.max() - x.min()) * np.arange(grid_points)
        grid_smoother = np.array(
            [
                smoother_weights((x - x.min()) * steps - offset)
                for offset in grid_offsets
            ]
        )
        residual_matrix = np.eye(len(x)) - np.array(
            [smoother_weights(x - x_i) for x_i in x]
        )
        residual_cov = residual_matrix @ residual_matrix.T
        fitted = grid_smoother @ y
        std_error = np.full(grid_points, np.nan)
        t_critical = np.nan
        if np.trace(residual_cov) >= 1e-9:
            residual_std = np.linalg.norm(residual_matrix @ y) / np.sqrt(
                np.trace(residual_cov)
            )
            std_error = residual_std * np.linalg.norm(grid_smoother, axis=1)
            t_critical = t_critical_value(
                np.trace(residual_cov) ** 2 / np.square(residual_cov).sum()
            )
        columns = {
            "grid_index": np.arange(grid_points, dtype=np.int32),
            "grid_x": x.min() + grid_offsets / steps,
            "fitted": fitted,
            "std_error": std_error,
            "band_low": fitted - t_critical * std_error,
            "band_high": fitted + t_critical * std_error,
        }
        result = group.select(list(group_by)).take([0] * grid_points)
        for name, values in columns.items():
            result = result.append_column(name, pa.array(values, from_pandas=True))
        return result

    numeric_points = points.select(
        *group_by, F.col("x").cast("double"), F.col("y").cast("double")
    )
    band_fields = "grid_x double, fitted double, std_error double, band_low double, band_high double"
    schema = f"{points.select(*group_by).schema.toNullable().toDDL()}, grid_index int, {band_fields}"
    return (
        numeric_points.dropna(subset=["x", "y"])
        .groupBy(*group_by)
        .applyInArrow(fit_group, schema)
    )


def _expand_to_grid(
    df: DataFrame, fit_keys: Sequence[str], grid_points: int
) -> DataFrame:
    """Replicate each x value per grid point, adding its signed ``offset`` from that point.

    Offsets are multiplied by the number of steps so that they stay integral and ties are exact.
    """
    steps = grid_points - 1
    exploded = df.withColumn(
        "grid_index", F.explode(F.sequence(F.lit(0), F.lit(steps)))
    )
    window = Window.partitionBy(*fit_keys)
    x = F.col("x").cast("double")
    with_bounds = exploded.withColumns(
        {"low": F.min(x).over(window), "high": F.max(x).over(window)}
    )
    grid_offset = (F.col("high") - F.col("low")) * F.col("grid_index")
    return with_bounds.withColumns(
        {
            "grid_x": F.col("low") + grid_offset / steps,
            "offset": (x - F.col("low")) * steps - grid_offset,
        }
    )


def _with_tricube_weights(
    grid: DataFrame, fit_keys: Sequence[str], span: float
) -> DataFrame:
    """Add the tricube ``weight`` (null if zero) and ``t``, x scaled and centred for stability."""
    window = Window.partitionBy(*fit_keys)
    distance = F.abs("offset")
    with_counts = grid.withColumns(
        {
            "nearer": F.sum("n").over(window.orderBy(distance)),
            "wanted": F.floor(F.sum("n").over(window) * span),
        }
    )
    bandwidth = F.min(F.when(F.col("nearer") >= F.col("wanted"), distance)).over(window)
    scaled = with_counts.withColumn("u", F.try_divide("offset", bandwidth))
    weight = F.when(F.abs("u") < 1, F.col("n") * F.pow(1 - F.pow(F.abs("u"), 3), 3))
    centre = F.try_divide(
        F.sum(weight * F.col("u")).over(window), F.sum(weight).over(window)
    )
    weighted = scaled.withColumns({"weight": weight, "centre": centre})
    return weighted.withColumn("t", F.col("u") - F.col("centre"))


def _weighted_mean(value: Column) -> Column:
    return F.try_divide(F.sum(F.col("weight") * value), F.sum("weight"))


def _quadratic_at(t: Column) -> Column:
    """Evaluate the least-squares quadratic at ``t`` as a sum of three orthogonal polynomials."""
    t2, t3, t4 = F.col("t2"), F.col("t3"), F.col("t4")
    mean_y = F.col("t0y")
    t1y = F.col("t1y")
    t2y = F.col("t2y")
    skew = F.try_divide(t3, t2)
    slope = F.try_divide(t1y, t2)
    quadratic_coef = F.try_divide(
        t2y - skew * t1y - t2 * mean_y, t4 - skew * t3 - t2 * t2
    )
    return mean_y + slope * t + quadratic_coef * (t * t - skew * t - t2)
