import math

import numpy as np
import pytest

from dockflow import schemas
from dockflow.operators import ranking, regression


def frame(spark, data):
    cols = schemas.FEATURE_COLUMNS
    rows = [tuple(None if v is None else (int(v) if c == "number" else float(v))
                  for c, v in zip(cols, r)) for r in data]
    return spark.createDataFrame(rows, schemas.FEATURES)


def test_one_predictor_textbook_values(spark):
    data = [(b, 1, y, 0, 0, 0, 0) for b, y in zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5])]
    rows = regression.complete_rows(frame(spark, data))
    stats = regression.cross_products(rows, ["bikes"], "mp15")
    fit = regression.solve(stats, ["bikes"])
    assert (fit.intercept, fit.coefficients[0]) == pytest.approx((2.2, 0.6))
    assert fit.rss == pytest.approx(2.4)
    assert math.sqrt(fit.sigma2) == pytest.approx(0.894427, rel=1e-6)
    assert 1 - fit.rss / fit.tss == pytest.approx(0.6)
    assert fit.aic == pytest.approx(0.330154, rel=1e-5)
    diag = regression.diagnostics(rows, fit).orderBy("bikes").collect()
    assert [r["residual"] for r in diag] == pytest.approx([-0.8, 0.6, 1.0, -0.6, -0.2])
    assert [r["leverage"] for r in diag] == pytest.approx([0.6, 0.3, 0.2, 0.3, 0.6])
    assert diag[0]["cooks_distance"] == pytest.approx(1.5)
    summary = regression.fit_summary(spark, rows, fit).first()
    assert summary["f_statistic"] == pytest.approx(4.5)
    assert summary["resid_median"] == pytest.approx(-0.2)
    assert summary["resid_q1"] == pytest.approx(-0.6)


def random_features(seed=3, n=400):
    rng = np.random.default_rng(seed)
    bikes = rng.integers(0, 30, n).astype(float)
    number = rng.integers(1, 90000, n).astype(float)
    mm30 = bikes + rng.normal(0, 2, n)
    hm1 = bikes + rng.normal(0, 3, n)
    hm24 = rng.integers(0, 30, n).astype(float)
    hm25 = hm24 + rng.normal(0, 1, n)
    mp15 = 0.5 * bikes + 0.3 * mm30 + 0.1 * hm24 + rng.normal(0, 1, n)
    return np.column_stack([bikes, number, mp15, mm30, hm1, hm24, hm25])


def test_matches_numpy_least_squares_and_every_move_lowers_aic(spark):
    data = random_features()
    # Made-up incomplete rows that must be dropped once.
    odd = [(1, 2, None, 3, 4, 5, 6), (float("nan"), 2, 1, 3, 4, 5, 6)]
    df = frame(spark, [tuple(r) for r in data] + odd + [tuple(data[0])])
    data = np.vstack([data, data[0]])
    fit, path, rows = regression.selected_fit(df)
    assert rows.count() == len(data)
    aics = [p["aic"] for p in path]
    assert all(b < a for a, b in zip(aics, aics[1:]))
    cols = schemas.FEATURE_COLUMNS
    X = np.column_stack([np.ones(len(data))] + [data[:, cols.index(c)] for c in fit.predictors])
    y = data[:, cols.index("mp15")]
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert [fit.intercept, *fit.coefficients] == pytest.approx(list(beta), rel=1e-8, abs=1e-10)
    table = {r["term"]: r for r in regression.coefficient_table(spark, fit).collect()}
    resid = y - X @ beta
    s2 = resid @ resid / (len(y) - X.shape[1])
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * s2)
    assert table["(Intercept)"]["std_error"] == pytest.approx(se[0], rel=1e-7)
    assert all(0 <= r["p_value"] <= 1 for r in table.values())
    diag = regression.diagnostics(rows, fit).toPandas()
    assert diag["leverage"].sum() == pytest.approx(fit.p, rel=1e-9)
    assert diag["residual"].sum() == pytest.approx(0, abs=1e-7)


def test_exact_sorted_values_and_quantiles_with_ties(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 50)
    monkeypatch.setattr(ranking, "BAND_ROWS", 40)
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.normal(size=300), np.full(200, 0.25)])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    ranked = ranking.exact_sorted_values(df, "v").orderBy("rank").toPandas()
    assert list(ranked["rank"]) == list(range(1, len(values) + 1))
    assert np.allclose(ranked["value"].values, np.sort(values))
    probs = [0, 0.1, 0.25, 0.5, 0.77, 1]
    assert ranking.exact_quantiles(df, "v", probs) == pytest.approx(list(np.quantile(values, probs)))


def test_approx_sorted_values_stay_in_band(spark):
    rng = np.random.default_rng(9)
    values = np.concatenate([rng.normal(size=5000), np.full(1000, 1.5)])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = ranking.approx_sorted_values(df, "v").orderBy("rank").toPandas()
    s = np.sort(values)
    n, tol = len(s), int(0.001 * len(s))
    assert list(got["rank"]) == list(range(1, n + 1))
    assert (np.diff(got["value"].values) >= 0).all()
    for i, v in enumerate(got["value"].values):
        assert s[max(0, i - tol)] <= v <= s[min(n - 1, i + tol)]


def test_normal_quantile_and_t_tail(spark):
    got = spark.range(1).select(regression.normal_quantile(F_lit(0.975)).alias("z"),
                                regression.student_t_two_sided(F_lit(2.0), F_lit(10.0)).alias("p")).first()
    assert got["z"] == pytest.approx(1.959963985, rel=1e-9)
    assert got["p"] == pytest.approx(0.07338803, rel=1e-6)


def F_lit(x):
    from pyspark.sql import functions as F
    return F.lit(x)


def test_exact_sorted_values_with_a_hot_value(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 100)
    rng = np.random.default_rng(11)
    values = np.concatenate([rng.normal(size=600), np.full(400, -0.5), [None] * 3])
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "v double")
    got = ranking.exact_sorted_values(df, "v").orderBy("rank").toPandas()
    finite = np.sort(np.array([v for v in values if v is not None], dtype=float))
    assert list(got["rank"]) == list(range(1, len(finite) + 1))
    assert np.allclose(got["value"].values, finite)


def test_same_coefficients_as_spark_ml_normal_equations(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    df = frame(spark, [tuple(r) for r in random_features(seed=21, n=300)])
    fit, rows = regression.full_fit(df)
    assembled = VectorAssembler(inputCols=schemas.FEATURE_PREDICTORS, outputCol="x").transform(rows)
    ml = LinearRegression(featuresCol="x", labelCol="mp15", solver="normal", regParam=0.0,
                          standardization=False).fit(assembled)
    assert [fit.intercept, *fit.coefficients] == pytest.approx(
        [ml.intercept, *ml.coefficients.toArray()], rel=1e-7, abs=1e-9)
    se = list(ml.summary.coefficientStandardErrors)  # intercept last
    se0, slopes = fit.standard_errors()
    assert [*slopes, se0] == pytest.approx(se, rel=1e-6)


def test_no_complete_rows_gives_undefined_statistics(spark):
    # Made-up table whose only row lacks a value.
    df = frame(spark, [(None, 1, 2.0, 3.0, 4.0, 5.0, 6.0)])
    fit, path, rows = regression.selected_fit(df)
    assert len(path) == 1 and math.isnan(path[0]["aic"])
    coef = regression.coefficient_table(spark, fit).collect()
    assert all(math.isnan(r["estimate"]) and r["p_value"] is None for r in coef)
    summary = regression.fit_summary(spark, rows, fit).first()
    assert summary["n"] == 0 and summary["resid_median"] is None
    assert regression.qq_points(regression.diagnostics(rows, fit)).count() == 0
