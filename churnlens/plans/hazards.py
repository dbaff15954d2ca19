"""How much each attribute raises or lowers the monthly risk of leaving.

A proportional-hazards regression: customers who left in some month of tenure are compared
with everybody who was still there in that month. Rows are folded to one per month and
combination of indicators before the first step, so each Newton step reads a small table,
and only one row of sums comes to the driver.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.metrics import churned_flag
from churnlens.sources.sinks import write_table

# The attribute values whose effect is measured, each against all other values.
INDICATORS = (
    ("contract", "One year"),
    ("contract", "Two year"),
    ("internet_service", "Fiber optic"),
    ("internet_service", "No"),
    ("payment_method", "Electronic check"),
    ("online_security", "Yes"),
    ("streaming_tv", "Yes"),
    ("streaming_movies", "Yes"),
    ("senior_citizen", "1"),
)

_STEPS = 50
_Z95 = 1.96


def risk_groups(clean: DataFrame, indicators: tuple[tuple[str, str], ...] = INDICATORS) -> DataFrame:
    """``m``, ``x0``, ``x1``, ..., ``n``, ``left``: rows and leavers per whole month and indicators."""
    flags = [F.coalesce((F.col(a).cast("string") == v).cast("int"), F.lit(0)).alias(f"x{i}")
             for i, (a, v) in enumerate(indicators)]
    rows = clean.where("tenure >= 0").select(F.floor("tenure").alias("m"), churned_flag().alias("c"), *flags)
    return (rows.groupBy("m", *[f"x{i}" for i in range(len(indicators))])
            .agg(F.count(F.lit(1)).alias("n"), F.count_if("c").alias("left")))


def _sums(groups: DataFrame, used: list[int], b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood at ``b``, its gradient, and its negated second derivatives."""
    x = [F.col(f"x{i}") for i in used]
    pairs = list(itertools.combinations_with_replacement(range(len(used)), 2))
    score = sum((F.lit(float(v)) * c for v, c in zip(b, x)), F.lit(0.0))
    rows = groups.withColumn("w", F.exp(score) * F.col("n"))
    months = rows.groupBy("m").agg(
        F.sum("w").alias("s"), F.sum("left").alias("d"), F.sum(F.col("left") * score).alias("own"),
        *[F.sum(F.col("w") * c).alias(f"s{i}") for i, c in enumerate(x)],
        *[F.sum(F.col("left") * c).alias(f"d{i}") for i, c in enumerate(x)],
        *[F.sum(F.col("w") * x[i] * x[j]).alias(f"s{i}_{j}") for i, j in pairs])
    # One row per month of tenure, so one task lays out who was still there.
    there = Window.orderBy(F.desc("m"))
    sums = ["s", *[f"s{i}" for i in range(len(x))], *[f"s{i}_{j}" for i, j in pairs]]
    months = months.withColumns({c: F.sum(c).over(there) for c in sums}).where("d > 0")
    mean = [F.col(f"s{i}") / F.col("s") for i in range(len(x))]
    row = months.agg(
        F.sum(F.col("own") - F.col("d") * F.log("s")),
        *[F.sum(F.col(f"d{i}") - F.col("d") * mean[i]) for i in range(len(x))],
        *[F.sum(F.col("d") * (F.col(f"s{i}_{j}") / F.col("s") - mean[i] * mean[j])) for i, j in pairs]).first()
    values = [float(v or 0) for v in row]
    curve = np.zeros((len(x), len(x)))
    for (i, j), v in zip(pairs, values[1 + len(x):]):
        curve[i, j] = curve[j, i] = v
    return values[0], np.array(values[1:1 + len(x)]), curve


def _fitted(groups: DataFrame, used: list[int]) -> tuple[np.ndarray, np.ndarray] | None:
    """Effects and standard errors; None without a single finite maximum."""
    b = np.zeros(len(used))
    value, slope, curve = _sums(groups, used, b)
    for _ in range(_STEPS):
        if np.linalg.matrix_rank(curve, tol=1e-9 * max(1.0, np.abs(curve).max())) < len(used):
            return None
        step = np.linalg.solve(curve, slope)
        if np.abs(step).max() < 1e-9:
            return b, np.sqrt(np.diag(np.linalg.inv(curve)))
        while True:
            found = _sums(groups, used, b + step)
            if found[0] >= value - 1e-9 * abs(value) or np.abs(step).max() < 1e-9:
                break
            step = step / 2
        b, (value, slope, curve) = b + step, found
        if np.abs(b).max() > 30:  # e^30: an effect without a limit
            return None
    return None


def churn_hazard_effects(clean: DataFrame, run_dir: str,
                         indicators: tuple[tuple[str, str], ...] = INDICATORS) -> DataFrame:
    """Hazard ratio of each indicator with its 95% limits, the other indicators held equal.

    An indicator equal in all rows has no effect to measure and gets NULL. So do all of them
    when the rows settle no single finite effect, for example when two always go together,
    when nobody with one of them left, or when there are no rows.
    """
    spark = clean.sparkSession
    folded = risk_groups(clean, indicators)
    groups = spark.read.schema(folded.schema).parquet(write_table(folded, f"{run_dir}/risk_groups"))
    columns = [f"x{i}" for i in range(len(indicators))]
    spread = groups.agg(*[(F.min(c) < F.max(c)).alias(c) for c in columns]).first()
    used = [i for i, c in enumerate(columns) if spread[c]]
    found = _fitted(groups, used) if used else None
    rows = []
    for i, (attribute, value) in enumerate(indicators):
        if found is None or i not in used:
            rows.append((attribute, value, None, None, None))
            continue
        b, error = (float(v[used.index(i)]) for v in found)
        rows.append((attribute, value, *(math.exp(b + z * error) for z in (0, -_Z95, _Z95))))
    return spark.createDataFrame(rows, "attribute string, value string, hazard_ratio double, ratio_low double, ratio_high double")
