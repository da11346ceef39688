"""Least squares with household-clustered standard errors.

Two distributed passes: the first sums X'X, X'y and y moments; the second sums
x * residual per cluster and then the outer products of those cluster sums.
Only k x k matrices reach the driver, where the pseudo-inverse is taken.

Covariance: c * B^-1 (sum_g s_g s_g') B^-1 with B = X'X, s_g = sum over the
rows of cluster g of x * residual, c = G/(G-1) * (N-1)/(N-K).  P-values are
two-sided normal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Z_975 = 1.959964

RESULT_SCHEMA = ("term string, coef double, se double, z double, p_value double, ci_low double, "
                 "ci_high double, significant boolean, n_obs bigint, r_squared double, n_clusters bigint")


def _pairs(k: int):
    return [(i, j) for i in range(k) for j in range(i, k)]


def ols_clustered(df: DataFrame, y: str, terms: Sequence[tuple[str, Column]], cluster: str) -> dict:
    """Fit y on the given (name, expression) terms; returns coefficients and clustered covariance."""
    names = [n for n, _ in terms]
    k = len(terms)
    data = df.select(F.col(y).cast("double").alias("_y"), F.col(cluster).alias("_g"),
                     *[e.cast("double").alias(f"_x{i}") for i, (_, e) in enumerate(terms)])
    data = data.dropna()
    xs = [F.col(f"_x{i}") for i in range(k)]
    pairs = _pairs(k)
    first = data.agg(F.count(F.lit(1)).alias("n"), F.sum("_y").alias("sy"),
                     F.sum(F.col("_y") * F.col("_y")).alias("syy"),
                     *[F.sum(xs[i] * xs[j]).alias(f"b{i}_{j}") for i, j in pairs],
                     *[F.sum(xs[i] * F.col("_y")).alias(f"v{i}") for i in range(k)]).collect()[0]
    n = int(first["n"] or 0)
    if n == 0:
        return {"names": names, "coef": [float("nan")] * k, "cov": np.full((k, k), np.nan), "n": 0,
                "r2": float("nan"), "clusters": 0, "condition": float("nan")}
    b = np.zeros((k, k))
    for i, j in pairs:
        b[i, j] = b[j, i] = first[f"b{i}_{j}"] or 0.0
    v = np.array([first[f"v{i}"] or 0.0 for i in range(k)])
    b_inv = np.linalg.pinv(b)
    beta = b_inv @ v
    fitted = sum(xs[i] * F.lit(float(beta[i])) for i in range(k))
    resid = (F.col("_y") - fitted)
    per_cluster = data.groupBy("_g").agg(*[F.sum(xs[i] * resid).alias(f"s{i}") for i in range(k)],
                                         F.sum(resid * resid).alias("rss"))
    second = per_cluster.agg(F.count(F.lit(1)).alias("g"), F.sum("rss").alias("rss"),
                             *[F.sum(F.col(f"s{i}") * F.col(f"s{j}")).alias(f"m{i}_{j}") for i, j in pairs]
                             ).collect()[0]
    g = int(second["g"])
    meat = np.zeros((k, k))
    for i, j in pairs:
        meat[i, j] = meat[j, i] = second[f"m{i}_{j}"] or 0.0
    c = (g / (g - 1)) * ((n - 1) / (n - k)) if g > 1 and n > k else float("nan")
    cov = c * (b_inv @ meat @ b_inv)
    tss = float(first["syy"]) - float(first["sy"]) ** 2 / n
    rss = float(second["rss"] or 0.0)
    r2 = 1 - rss / tss if tss > 0 else float("nan")
    return {"names": names, "coef": [float(x) for x in beta], "cov": cov, "n": n, "r2": r2, "clusters": g,
            "condition": math.sqrt(np.linalg.cond(b))}


def fit_table(spark: SparkSession, fit: dict) -> DataFrame:
    """One row per term: coefficient, clustered SE, z, p-value, 95% interval, significance."""
    rows = []
    for i, name in enumerate(fit["names"]):
        coef = fit["coef"][i]
        var = fit["cov"][i, i]
        se = math.sqrt(var) if var == var and var >= 0 else float("nan")
        z = coef / se if se and se == se else float("nan")
        p = math.erfc(abs(z) / math.sqrt(2)) if z == z else float("nan")
        rows.append((name, coef, se, z, p, coef - Z_975 * se, coef + Z_975 * se, bool(p < 0.05) if p == p else None,
                     int(fit["n"]), float(fit["r2"]), int(fit["clusters"])))
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def chi2_tail(x: float, df: int) -> float:
    """Probability that a chi-square variable with ``df`` degrees of freedom exceeds ``x``."""
    half = x / 2
    if df % 2:
        total, term, a = math.erfc(math.sqrt(half)), math.exp(-half) * math.sqrt(half) / math.gamma(1.5), 1.5
    else:
        total, term, a = 0.0, math.exp(-half), 1.0
    for i in range(df // 2):
        total += term
        term *= half / (a + i)
    return min(1.0, total)


def joint_test(fit: dict) -> tuple[float, int, float]:
    """(Wald statistic, degrees of freedom, p-value) for all terms but the intercept being zero.

    Uses the clustered covariance; terms that it leaves undetermined take no degree of freedom.
    """
    at = [i for i, name in enumerate(fit["names"]) if name != "intercept"]
    beta, cov = np.array(fit["coef"])[at], fit["cov"][np.ix_(at, at)]
    if not (np.isfinite(beta).all() and np.isfinite(cov).all()):
        return float("nan"), 0, float("nan")
    # scaled to correlations, so that terms of very different size count alike
    size = np.sqrt(np.clip(np.diag(cov), 0, None))
    size[size == 0] = 1.0
    scaled = cov / np.outer(size, size)
    df = int(np.linalg.matrix_rank(scaled, hermitian=True))
    wald = float((beta / size) @ np.linalg.pinv(scaled, hermitian=True) @ (beta / size))
    return wald, df, chi2_tail(max(wald, 0.0), df) if df else float("nan")


def f_tail(x: float, d1: int, d2: int) -> float:
    """Probability that a variable of the F distribution with d1 and d2 degrees of freedom exceeds ``x``."""
    if x <= 0:
        return 1.0
    a, b, z = d2 / 2, d1 / 2, d2 / (d2 + d1 * x)
    if z > (a + 1) / (a + b + 2):  # the fraction converges fast on the other side
        return 1.0 - _beta_fraction(b, a, 1 - z)
    return _beta_fraction(a, b, z)


def _beta_fraction(a: float, b: float, z: float) -> float:
    """The regularised incomplete beta function by its continued fraction (modified Lentz method)."""
    if z <= 0:
        return 0.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(z) + b * math.log1p(-z)) / a
    tiny = 1e-300
    value, c, d = 1.0, 1.0, 0.0
    for i in range(10_000):
        m = i // 2
        term = 1.0 if i == 0 else (m * (b - m) * z / ((a + 2 * m - 1) * (a + 2 * m)) if i % 2 == 0
                                   else -(a + m) * (a + b + m) * z / ((a + 2 * m) * (a + 2 * m + 1)))
        d = 1 / (1 + term * d or tiny)
        c = 1 + term / c or tiny
        value *= c * d
        if i and abs(1 - c * d) < 1e-15:
            break
    return front * (value - 1)


def f_test(fit: dict) -> tuple[float | None, float | None]:
    """(F statistic, p-value) of all terms but the intercept being zero, with the clustered covariance; None if undefined."""
    at = [i for i, name in enumerate(fit["names"]) if name != "intercept"]
    beta, cov, groups = np.array(fit["coef"])[at], fit["cov"][np.ix_(at, at)], fit["clusters"]
    size = np.sqrt(np.clip(np.diag(cov), 0, None))
    if groups < 2 or not np.isfinite(cov).all() or (size <= 0).any():
        return None, None
    scaled = cov / np.outer(size, size)  # terms differ much in size
    if np.linalg.matrix_rank(scaled, hermitian=True) < len(at):
        return None, None
    f = float((beta / size) @ np.linalg.solve(scaled, beta / size)) / len(at)
    return f, f_tail(f, len(at), groups - 1)


def triangular_factor(df: DataFrame, terms: Sequence[tuple[str, Column]]) -> np.ndarray:
    """R of the QR decomposition of the matrix of terms, over rows without NULL.

    Each task reduces its rows to at most as many as there are terms, and these
    are reduced again, so the driver gets a few small triangles.  Unlike sums of
    products, this does not square the condition of the terms.
    """
    names = [f"x{i}" for i in range(len(terms))]

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r = np.zeros((0, len(names)))
        for batch in batches:
            r = np.linalg.qr(np.vstack([r, batch.to_numpy(dtype=float)]), mode="r")
        yield pd.DataFrame(r, columns=names)

    schema = ", ".join(f"{n} double" for n in names)
    parts = df.select(*(e.cast("double").alias(n) for n, (_, e) in zip(names, terms))).dropna().mapInPandas(reduce, schema)
    return np.linalg.qr(parts.repartition(16).mapInPandas(reduce, schema).toPandas().to_numpy(dtype=float), mode="r")


def condition_number(r: np.ndarray) -> float | None:
    """Largest by smallest singular value of the terms; None where they depend on each other."""
    size = np.linalg.norm(r, axis=0)
    if r.shape[0] < r.shape[1] or (size == 0).any() or np.linalg.cond(r / size) > 1e10:
        return None
    return float(np.linalg.cond(r))


def variance_inflation(r: np.ndarray) -> list[float | None]:
    """1 / (1 - R squared) of each term after the intercept (the first column) against all others.

    None where a term is constant or follows from the others.
    """
    out: list[float | None] = []
    size = np.linalg.norm(r, axis=0)
    unit = r / np.where(size == 0, 1, size)

    def left(own: int, others: list[int]) -> float:
        fitted = unit[:, others] @ np.linalg.lstsq(unit[:, others], unit[:, own], rcond=1e-12)[0]
        return float(((unit[:, own] - fitted) ** 2).sum())

    for i in range(1, r.shape[1]):
        if not r.shape[0] or left(i, [0]) < 1e-20:
            out.append(None)
            continue
        total, rest = left(i, [0]), left(i, [j for j in range(r.shape[1]) if j != i])
        out.append(total / rest if rest > 1e-12 * total else None)
    return out


def fit_summary(spark: SparkSession, fits: dict[str, dict]) -> DataFrame:
    """One row per model: rows, clusters, R-squared, condition number of its terms, and the joint test."""
    rows = [(model, int(fit["n"]), int(fit["clusters"]), float(fit["r2"]), float(fit["condition"]), *joint_test(fit))
            for model, fit in fits.items()]
    return spark.createDataFrame(rows, "model string, n_obs bigint, n_clusters bigint, r_squared double, "
                                       "condition_number double, wald double, degrees int, p_value double")


def dummies(column: str, levels: Sequence[str], prefix: str) -> list[tuple[str, Column]]:
    return [(f"{prefix}{lv}", (F.col(column) == lv).cast("double")) for lv in levels]
