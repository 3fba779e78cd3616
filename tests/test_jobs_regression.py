"""The model jobs on the stored feature tables, against a NumPy brute force."""

import math
from statistics import NormalDist

import duckdb
import numpy as np
import pytest

from dockflow.plans import training

COLS = ["bikes", "number", "mp15", "mm30", "hm1", "hm24", "hm25"]
PREDICTORS = ["bikes", "number", "mm30", "hm1", "hm24", "hm25"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def complete(folder):
    df = duckdb.sql(f"SELECT {', '.join(COLS)} FROM '{folder}/feature_rows.parquet'").df().astype(float)
    return df[~df.isna().any(axis=1)]


def ols(df, predictors):
    X = np.column_stack([np.ones(len(df))] + [df[c].values for c in predictors])
    y = df["mp15"].values
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    return X, y, beta, y - X @ beta


def stepwise(df):
    def aic(ps):
        _, y, _, r = ols(df, ps)
        return len(y) * math.log(r @ r / len(y)) + 2 * (len(ps) + 1)
    current, score = list(PREDICTORS), aic(PREDICTORS)
    path = [("start", None, score)]
    while True:
        best = None
        for action, term in [("drop", c) for c in PREDICTORS if c in current] + \
                            [("add", c) for c in PREDICTORS if c not in current]:
            model = [c for c in current if c != term] if action == "drop" else \
                [c for c in PREDICTORS if c in current or c == term]
            s = aic(model)
            if best is None or s < best[0]:
                best = (s, action, term, model)
        if not best[0] < score:
            return current, path
        score, current = best[0], best[3]
        path.append((best[1], best[2], score))


def test_full_fit(spark, folder, complete):
    _, _, beta, _ = ols(complete, PREDICTORS)
    got = {r["term"]: r["estimate"] for r in training.fit_full_ols(spark, folder).collect()}
    want = dict(zip(["(Intercept)", *PREDICTORS], beta))
    assert got == pytest.approx(want, rel=1e-6, abs=1e-9)


def test_stepwise_and_selected_model(spark, folder, complete):
    model, path = stepwise(complete)
    got = training.fit_stepwise_model(spark, folder).orderBy("step").collect()
    assert [(r["action"], r["term"]) for r in got] == [(a, t) for a, t, _ in path]
    assert [r["aic"] for r in got] == pytest.approx([s for _, _, s in path], rel=1e-9)
    X, y, beta, resid = ols(complete, model)
    coef = {r["term"]: r for r in training.selected_model_coefficients(spark, folder).collect()}
    assert set(coef) == {"(Intercept)", *model}
    s2 = resid @ resid / (len(y) - X.shape[1])
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * s2)
    for term, b, e in zip(["(Intercept)", *model], beta, se):
        assert coef[term]["estimate"] == pytest.approx(b, rel=1e-6, abs=1e-9)
        assert coef[term]["std_error"] == pytest.approx(e, rel=1e-6)
    summary = training.fit_summary(spark, folder).first()
    assert summary["n"] == len(y) and summary["df"] == len(y) - X.shape[1]
    quartiles = np.quantile(resid, [0, 0.25, 0.5, 0.75, 1])
    assert [summary[c] for c in ("resid_min", "resid_q1", "resid_median", "resid_q3", "resid_max")] == \
        pytest.approx(list(quartiles), rel=1e-7, abs=1e-9)
    qq = training.residual_qq_points(spark, folder).orderBy("rank").toPandas()
    h = np.einsum("ij,jk,ik->i", X, np.linalg.inv(X.T @ X), X)
    std = np.sort(resid / np.sqrt(s2 * (1 - h)))
    assert np.allclose(qq["std_residual"].values, std, rtol=1e-6, atol=1e-9)
    n = len(std)
    a = 3 / 8 if n <= 10 else 0.5
    assert qq["theoretical"].values[0] == pytest.approx(NormalDist().inv_cdf((1 - a) / (n + 1 - 2 * a)))


def test_approx_quartiles_and_extremes(spark, folder, complete):
    model, _ = stepwise(complete)
    X, y, beta, resid = ols(complete, model)
    got = training.approx_residual_quartiles(spark, folder).first()
    n = len(resid)
    for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        lo, hi = np.quantile(resid, [max(0, q - 0.001), min(1, q + 0.001)])
        tol = 1e-6 * max(abs(lo), abs(hi))
        assert lo - tol <= got[name] <= hi + tol
    s2 = resid @ resid / (n - X.shape[1])
    h = np.einsum("ij,jk,ik->i", X, np.linalg.inv(X.T @ X), X)
    std = resid / np.sqrt(s2 * (1 - h))
    cooks = std ** 2 * h / (X.shape[1] * (1 - h))
    rows = training.extreme_observations(spark, folder).collect()
    for measure, values in (("residual", np.abs(resid)), ("std_residual", np.abs(std)),
                            ("cooks_distance", cooks)):
        top = sorted((r for r in rows if r["measure"] == measure), key=lambda r: r["rank"])
        assert [r["rank"] for r in top] == [1, 2, 3]
        assert [r["value"] for r in top] == pytest.approx(sorted(values)[::-1][:3], rel=1e-6)


def coefficients_of(spark_rows):
    return {r["term"]: r["estimate"] for r in spark_rows}


def brute_force_chain(features_df):
    df = features_df.astype(float)
    df = df[~df.isna().any(axis=1)]
    model, _ = stepwise(df)
    _, _, beta, _ = ols(df, model)
    return dict(zip(["(Intercept)", *model], beta))


@pytest.mark.parametrize("job,offsets_sql", [
    ("history_to_stepwise_model", "FEATURES_AS_WRITTEN_SQL"),
    ("history_to_forecast_model", "FEATURES_FORECAST_SQL"),
])
def test_history_chains(spark, folder, job, offsets_sql):
    from dockflow.plans import training_sql
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    con.sql(f"CREATE VIEW dock_history AS SELECT * FROM '{folder}/dock_history.parquet'")
    con.sql(f"CREATE TABLE series_export AS {training_sql.MINUTE_SERIES_SQL}")
    want = brute_force_chain(con.sql(getattr(training_sql, offsets_sql)).df()[COLS])
    got = coefficients_of(getattr(training, job)(spark, folder).collect())
    assert got == pytest.approx(want, rel=1e-6, abs=1e-9)


def test_forecast_direction_from_export(spark, folder):
    from dockflow.plans import training_sql
    con = duckdb.connect()
    con.sql(f"CREATE VIEW series_export AS SELECT * FROM '{folder}/series_export.parquet'")
    want = brute_force_chain(con.sql(training_sql.FEATURES_FORECAST_SQL).df()[COLS])
    got = coefficients_of(training.stepwise_model_forecast_direction(spark, folder).collect())
    assert got == pytest.approx(want, rel=1e-6, abs=1e-9)


def test_unweighted_reduce_profile(spark, folder):
    from collections import defaultdict

    from dockflow.plans import refresh
    rows = duckdb.sql(f"""SELECT number, hour(datetime AT TIME ZONE 'Europe/Paris'),
        CAST(datetime AT TIME ZONE 'UTC' AS DATE), available_bikes, bike_stands
        FROM '{folder}/dock_history.parquet'""").fetchall()
    batches = defaultdict(lambda: defaultdict(list))
    for number, hour, day, bikes, stands in rows:
        batches[(number, hour)][day].append((bikes, stands))

    def reduce(values):
        if len(values) == 1:
            return values[0]
        return sum(0.0 if v is None else v for v in values) / len(values)

    want = {}
    for key, days in batches.items():
        partial = [(reduce([b for b, _ in r]), reduce([s for _, s in r])) for r in days.values()]
        want[key] = (reduce([b for b, _ in partial]), reduce([s for _, s in partial]))
    got = {(r["number"], r["hour"]): (r["bikes"], r["stands"])
           for r in refresh.station_profile_unweighted_reduce(spark, folder).collect()}
    assert set(got) == set(want)
    for key, pair in want.items():
        for g, w in zip(got[key], pair):
            assert (g is None and w is None) or g == pytest.approx(w, rel=1e-9)
