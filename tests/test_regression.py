"""Clustered least squares against a dense numpy computation."""

import math

import numpy as np
from pyspark.sql import functions as F

from cartwise.operators import regression as rg
from cartwise.operators.regression import chi2_tail, fit_summary, fit_table, joint_test, ols_clustered


def test_ols_clustered_matches_numpy(spark):
    rng = np.random.default_rng(11)
    n, groups = 300, 40
    g = rng.integers(0, groups, n)
    x1 = rng.normal(size=n)
    d = (rng.random(n) < 0.3).astype(float)
    y = 1.5 + 2.0 * x1 - 0.7 * d + rng.normal(size=n) + 0.3 * rng.normal(size=groups)[g]
    df = spark.createDataFrame([(int(a), float(b), float(c), float(e)) for a, b, c, e in zip(g, x1, d, y)],
                               "g long, x1 double, d double, y double")
    terms = [("intercept", F.lit(1.0)), ("x1", F.col("x1")), ("d", F.col("d"))]
    fit = ols_clustered(df, "y", terms, "g")
    X = np.column_stack([np.ones(n), x1, d])
    beta = np.linalg.pinv(X.T @ X) @ X.T @ y
    e = y - X @ beta
    meat = np.zeros((3, 3))
    for k in np.unique(g):
        s = X[g == k].T @ e[g == k]
        meat += np.outer(s, s)
    bread = np.linalg.pinv(X.T @ X)
    G = len(np.unique(g))
    c = G / (G - 1) * (n - 1) / (n - 3)
    cov = c * bread @ meat @ bread
    assert np.allclose(fit["coef"], beta, atol=1e-9)
    assert np.allclose(fit["cov"], cov, atol=1e-9)
    r2 = 1 - (e @ e) / ((y - y.mean()) @ (y - y.mean()))
    assert math.isclose(fit["r2"], r2, rel_tol=1e-9)
    table = {r["term"]: r for r in fit_table(spark, fit).collect()}
    se = math.sqrt(cov[1, 1])
    assert math.isclose(table["x1"]["se"], se, rel_tol=1e-9)
    assert math.isclose(table["x1"]["p_value"], math.erfc(abs(beta[1] / se) / math.sqrt(2)), rel_tol=1e-9)
    summary = fit_summary(spark, {"one": fit}).first()
    wald = beta[1:] @ np.linalg.inv(cov[1:, 1:]) @ beta[1:]
    assert math.isclose(summary["wald"], wald, rel_tol=1e-6) and summary["degrees"] == 2
    assert math.isclose(summary["p_value"], math.exp(-wald / 2), rel_tol=1e-4, abs_tol=1e-300)
    assert math.isclose(summary["condition_number"], np.linalg.cond(X), rel_tol=1e-6)


def test_chi_square_tail_at_its_five_percent_points():
    for degrees, point in ((1, 3.841459), (2, 5.991465), (3, 7.814728), (4, 9.487729), (5, 11.070498), (10, 18.307038)):
        assert math.isclose(chi2_tail(point, degrees), 0.05, rel_tol=1e-5)
        assert math.isclose(chi2_tail(0.0, degrees), 1.0)


def test_joint_test_leaves_out_terms_without_variance():
    fit = {"names": ["intercept", "a", "never"], "coef": [1.0, 2.0, 0.0], "cov": np.diag([1.0, 4.0, 0.0])}
    wald, degrees, p = joint_test(fit)
    assert math.isclose(wald, 1.0) and degrees == 1 and math.isclose(p, math.erfc(math.sqrt(0.5)))


def _clustered(X, y, g):
    bread = np.linalg.pinv(X.T @ X)
    beta = bread @ X.T @ y
    e = y - X @ beta
    meat = np.zeros((X.shape[1], X.shape[1]))
    for k in np.unique(g):
        s = X[g == k].T @ e[g == k]
        meat += np.outer(s, s)
    n, k_terms, G = X.shape[0], X.shape[1], len(np.unique(g))
    cov = G / (G - 1) * (n - 1) / (n - k_terms) * bread @ meat @ bread
    return beta, np.sqrt(np.diag(cov))


def test_trade_down_regression_matches_numpy(spark):
    from cartwise.plans import analysis_queries
    import oracle
    folder = oracle.data_dir("sf0.01")
    panel = analysis_queries.enriched_tier_panel(spark, folder).toPandas()
    got = {(r["model"], r["term"]): r for r in analysis_queries.trade_down_regression(spark, folder).collect()}
    low = (panel["income_group"] == "Low").to_numpy(float)
    high = (panel["income_group"] == "High").to_numpy(float)
    ppd = panel["ppd_index"].to_numpy(float)
    base = [np.ones(len(panel)), ppd, panel["week_trend"].to_numpy(float), low, high]
    names = ["intercept", "ppd_index", "week_trend", "income_Low", "income_High"]
    y = panel["budget_share"].to_numpy(float)
    g = panel["household_key"].to_numpy()
    for model, cols, terms in (("main", base, names),
                               ("interact", base + [ppd * low, ppd * high],
                                names + ["ppd_index:income_Low", "ppd_index:income_High"])):
        beta, se = _clustered(np.column_stack(cols), y, g)
        for t, b, s in zip(terms, beta, se):
            assert math.isclose(got[(model, t)]["coef"], b, rel_tol=1e-6, abs_tol=1e-9)
            assert math.isclose(got[(model, t)]["se"], s, rel_tol=1e-6, abs_tol=1e-9)
        assert got[(model, "intercept")]["n_obs"] == len(panel)


def test_uplift_regression_matches_numpy(spark):
    from cartwise.plans import model_queries
    import oracle
    folder = oracle.data_dir("sf0.01")
    run = model_queries.ModelRun(spark, folder)
    frame = model_queries.uplift_frame(run).toPandas()
    got = {r["term"]: r for r in model_queries.uplift_regression(spark, folder).collect()}
    cols, names = [np.ones(len(frame))], ["intercept"]
    for col, base, prefix in (("campaign_type", "TypeA", "type_"), ("rfm_segment", "Other", "rfm_"),
                              ("clv_segment", "Mid Value", "clv_")):
        for level in sorted(set(frame[col]) - {base}):
            cols.append((frame[col] == level).to_numpy(float))
            names.append(prefix + level)
    for c in model_queries.UPLIFT_CONTEXT_TERMS:
        cols.append(frame[c].to_numpy(float))
        names.append(c)
    beta, se = _clustered(np.column_stack(cols), frame["lift_w"].to_numpy(float), frame["household_key"].to_numpy())
    assert set(got) == set(names)
    for t, b, s in zip(names, beta, se):
        assert math.isclose(got[t]["coef"], b, rel_tol=1e-6, abs_tol=1e-7)
        assert math.isclose(got[t]["se"], s, rel_tol=1e-6, abs_tol=1e-7)


def test_f_tail_equals_simulated_and_known_values():
    # published critical values of the F distribution at 5 and 1 %
    for x, d1, d2, p in ((4.9646, 1, 10, 0.05), (2.7109, 5, 20, 0.05), (10.0443, 1, 10, 0.01), (3.8415, 1, 10**7, 0.05)):
        assert abs(rg.f_tail(x, d1, d2) - p) < 1e-5
    assert rg.f_tail(0.0, 3, 9) == 1.0 and abs(rg.f_tail(1.0, 7, 7) - 0.5) < 1e-12


def test_terms_are_judged_like_numpy_does(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(500, 4)) * [1, 100, 0.01, 1] + [0, 5, 0, 3]
    x[:, 3] += 0.01 * x[:, 1]
    df = spark.createDataFrame([(*map(float, r), float(r[0] * 2)) for r in x] + [(None, 1.0, 1.0, 1.0, 1.0)],
                               "a double, b double, c double, d double, twice double").repartition(7)
    terms = [("intercept", F.lit(1.0)), *((n, F.col(n)) for n in "abcd")]
    full = np.column_stack([np.ones(500), x])
    r = rg.triangular_factor(df, terms)
    assert np.isclose(rg.condition_number(r), np.linalg.cond(full))
    for i, found in enumerate(rg.variance_inflation(r)):
        others = np.delete(full, i + 1, axis=1)
        rest = x[:, i] - others @ np.linalg.lstsq(others, x[:, i], rcond=None)[0]
        assert np.isclose(found, x[:, i].var() / rest.var())
    dependent = rg.triangular_factor(df, [*terms, ("twice", F.col("twice")), ("constant", F.lit(3.0))])
    assert rg.condition_number(dependent) is None
    found = rg.variance_inflation(dependent)
    assert found[0] is found[4] is found[5] is None and found[1] > 1
    assert rg.variance_inflation(rg.triangular_factor(df.limit(0), terms)) == [None] * 4
