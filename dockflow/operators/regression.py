"""Least-squares fits, stepwise AIC selection and residual diagnostics.

Everything that touches rows runs on Spark:

* one aggregation pass gathers the count, the means and the centred
  cross-products (``covar_pop``, a numerically stable mergeable statistic)
  of the label and every predictor;
* every candidate model of the stepwise search is then solved from that
  small matrix on the driver, so the search costs no further passes;
* per-row diagnostics are column expressions with the fitted coefficients
  and the inverse cross-product matrix inlined as literals.

Only the (k + 1) x (k + 1) matrix and a few scalars reach the driver.
p-values come from the regularised incomplete beta function of the Commons
Math library bundled with Spark, called JVM-side through ``reflect``.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from dockflow.operators import ranking
from dockflow.schemas import FEATURE_COLUMNS, FEATURE_LABEL, FEATURE_PREDICTORS

INTERCEPT = "(Intercept)"
_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"
#: Measures ranked by ``extreme_observations``, each by its absolute value.
EXTREME_MEASURES = ("residual", "std_residual", "cooks_distance")


def complete_rows(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with no null or NaN among ``columns`` (all model columns by default)."""
    columns = columns or FEATURE_COLUMNS
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return features.where(cond)


@dataclass
class CrossProducts:
    """Sufficient statistics of least squares over a fixed set of rows."""

    names: list[str]          # predictors, then the label last
    n: int
    means: np.ndarray
    centred: np.ndarray       # sum over rows of (x - mean)(x - mean)'

    @property
    def label(self) -> str:
        return self.names[-1]


def product_columns(names: list[str]) -> list[Column]:
    """Aggregates that make up the cross-products of ``names``: the count, the means
    and the centred products, all mergeable."""
    cols = [F.col(c).cast("double") for c in names]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    return [F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
            *[F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}") for i, j in pairs]]


def products_of(row, names: list[str]) -> CrossProducts:
    """The cross-products in a row of ``product_columns``."""
    n, k = int(row["n"]), len(names)
    means = np.array([row[f"m{i}"] or 0.0 for i in range(k)], dtype=float)
    centred = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            centred[i, j] = centred[j, i] = (row[f"c{i}_{j}"] or 0.0) * n
    return CrossProducts(names, n, means, centred)


def merged(a: CrossProducts, b: CrossProducts) -> CrossProducts:
    """The cross-products over the rows of both."""
    n = a.n + b.n
    apart = b.means - a.means
    return CrossProducts(a.names, n, a.means + apart * (b.n / n),
                         a.centred + b.centred + np.outer(apart, apart) * (a.n * b.n / n)) if n else a


def cross_products(rows: DataFrame, predictors: list[str], label: str) -> CrossProducts:
    """One distributed pass: count, means and centred cross-products."""
    names = [*predictors, label]
    return products_of(rows.agg(*product_columns(names)).first(), names)


def determined(stats: CrossProducts) -> bool:
    """Whether the rows determine every coefficient of the full model."""
    k = len(stats.names) - 1
    spread = np.sqrt(np.diag(stats.centred)[:k])
    if stats.n <= k or not (spread > 0).all():
        return False
    return bool(np.linalg.eigvalsh(stats.centred[:k, :k] / np.outer(spread, spread))[0] > 1e-10)


@dataclass
class LinearFit:
    """An ordinary least-squares fit with an intercept."""

    predictors: list[str]
    label: str
    n: int
    coefficients: np.ndarray      # slopes, in predictor order
    intercept: float
    rss: float
    tss: float
    means: np.ndarray             # predictor means
    inverse: np.ndarray           # inverse of the centred predictor cross-products

    @property
    def p(self) -> int:
        return len(self.predictors) + 1

    @property
    def df_resid(self) -> int:
        return self.n - self.p

    @property
    def sigma2(self) -> float:
        return self.rss / self.df_resid if self.df_resid > 0 else math.nan

    @property
    def aic(self) -> float:
        return aic(self.n, self.rss, self.p)

    def standard_errors(self) -> tuple[float, np.ndarray]:
        if self.n == 0 or self.df_resid <= 0:
            return math.nan, np.full(len(self.predictors), math.nan)
        s2 = self.sigma2
        slopes = np.sqrt(np.maximum(np.diag(self.inverse) * s2, 0.0)) if len(self.predictors) else np.array([])
        var_b0 = s2 * (1.0 / self.n + self.means @ self.inverse @ self.means) if len(self.predictors) else s2 / self.n
        return math.sqrt(max(var_b0, 0.0)), slopes


def aic(n: int, rss: float, p: int) -> float:
    """``n ln(RSS / n) + 2p``, p counting the intercept."""
    if n == 0:
        return math.nan
    if rss <= 0:
        return -math.inf
    return n * math.log(rss / n) + 2 * p


def solve(stats: CrossProducts, predictors: list[str]) -> LinearFit:
    """Fit ``label ~ predictors`` from the cross-products alone."""
    idx = [stats.names.index(c) for c in predictors]
    y = len(stats.names) - 1
    sxx = stats.centred[np.ix_(idx, idx)]
    sxy = stats.centred[idx, y]
    syy = stats.centred[y, y]
    if idx:
        # Unit diagonal: predictors of very different spread count alike.
        spread = np.sqrt(np.where(np.diag(sxx) > 0, np.diag(sxx), 1.0))
        scale = np.outer(spread, spread)
        inverse = np.linalg.pinv(sxx / scale) / scale
        beta = inverse @ sxy
        rss = float(syy - sxy @ beta)
    else:
        inverse = np.zeros((0, 0))
        beta = np.zeros(0)
        rss = float(syy)
    means = stats.means[idx]
    intercept = float(stats.means[y] - means @ beta)
    if stats.n == 0:
        # Nothing to fit: every estimate is undefined.
        beta, intercept = np.full(len(idx), math.nan), math.nan
    return LinearFit(list(predictors), stats.label, stats.n, beta, intercept,
                     max(rss, 0.0), float(syy), means, inverse)


def stepwise(stats: CrossProducts, start: list[str] | None = None,
             order: list[str] | None = None) -> list[dict]:
    """Stepwise AIC search in both directions from ``start`` (all predictors).

    Each step scores dropping every predictor in the model and re-adding
    every predictor out of it, and takes the lowest AIC if strictly lower
    than the current one, so the AIC falls at every step and the search ends. Ties go to the earlier predictor in ``order``,
    drops before adds. Returns one record per model visited.
    """
    order = order or stats.names[:-1]
    current = [c for c in order if c in (start or order)]
    fit = solve(stats, current)
    path = [{"step": 0, "action": "start", "term": None, "aic": fit.aic,
             "predictors": list(current)}]
    for step in itertools.count(1):
        best = None
        moves = [("drop", c) for c in order if c in current]
        moves += [("add", c) for c in order if c not in current]
        for action, term in moves:
            model = ([c for c in current if c != term] if action == "drop"
                     else [c for c in order if c in current or c == term])
            score = solve(stats, model).aic
            if best is None or score < best[0]:
                best = (score, action, term, model)
        if best is None or not best[0] < path[-1]["aic"]:
            break
        score, action, term, model = best
        current = model
        path.append({"step": step, "action": action, "term": term, "aic": score,
                     "predictors": list(model)})
    return path


def selected_fit(features: DataFrame, predictors: list[str] | None = None,
                 label: str = FEATURE_LABEL) -> tuple[LinearFit, list[dict], DataFrame]:
    """Complete rows, the stepwise path and the fit of the model it ends with."""
    predictors = predictors or FEATURE_PREDICTORS
    rows = complete_rows(features, [c for c in features.columns if c != "ts"])
    stats = cross_products(rows, predictors, label)
    path = stepwise(stats, order=predictors)
    fit = solve(stats, path[-1]["predictors"])
    return fit, path, rows


def full_fit(features: DataFrame, predictors: list[str] | None = None,
             label: str = FEATURE_LABEL) -> tuple[LinearFit, DataFrame]:
    predictors = predictors or FEATURE_PREDICTORS
    rows = complete_rows(features, [c for c in features.columns if c != "ts"])
    return solve(cross_products(rows, predictors, label), predictors), rows


# -- result tables ---------------------------------------------------------

def student_t_two_sided(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t: ``I_{df/(df+t²)}(df/2, 1/2)``."""
    x = df / (df + t * t)
    return F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), x, df / 2.0, F.lit(0.5)).cast("double")


def f_upper_tail(f: Column, d1: Column, d2: Column) -> Column:
    """Upper tail of the F distribution: ``I_{d2/(d2+d1 f)}(d2/2, d1/2)``."""
    x = d2 / (d2 + d1 * f)
    return F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), x, d2 / 2.0, d1 / 2.0).cast("double")


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile: ``sqrt(2) erfinv(2p - 1)``."""
    return F.reflect(F.lit(_ERF), F.lit("erfInv"), p * 2.0 - 1.0).cast("double") * math.sqrt(2.0)


def coefficient_table(spark: SparkSession, fit: LinearFit) -> DataFrame:
    """Estimate, standard error, t value and two-sided p-value of each term."""
    se0, se = fit.standard_errors()
    rows = [(INTERCEPT, float(fit.intercept), float(se0))]
    rows += [(c, float(b), float(s)) for c, b, s in zip(fit.predictors, fit.coefficients, se)]
    table = spark.createDataFrame(rows, "term string, estimate double, std_error double")
    t = F.try_divide(F.col("estimate"), F.col("std_error"))
    dfree = F.lit(float(fit.df_resid))
    return (table.withColumn("t_value", t)
            .withColumn("p_value", F.when(F.col("t_value").isNotNull() & (dfree > 0),
                                          student_t_two_sided(F.col("t_value"), dfree))))


def stepwise_table(spark: SparkSession, path: list[dict]) -> DataFrame:
    rows = [(r["step"], r["action"], r["term"], float(r["aic"]), ",".join(r["predictors"]))
            for r in path]
    return spark.createDataFrame(rows, "step int, action string, term string, aic double, predictors string")


def fitted_expr(fit: LinearFit) -> Column:
    expr = F.lit(float(fit.intercept))
    for c, b in zip(fit.predictors, fit.coefficients):
        expr = expr + F.col(c).cast("double") * float(b)
    return expr


def leverage_expr(fit: LinearFit) -> Column:
    """``x'(X'X)^-1 x`` with the intercept, as ``1/n + d' S^-1 d`` (d centred)."""
    if fit.n == 0:
        return F.lit(None).cast("double")
    expr = F.lit(1.0 / fit.n)
    d = [F.col(c).cast("double") - float(m) for c, m in zip(fit.predictors, fit.means)]
    k = len(d)
    for i in range(k):
        expr = expr + d[i] * d[i] * float(fit.inverse[i, i])
        for j in range(i + 1, k):
            expr = expr + d[i] * d[j] * float(2.0 * fit.inverse[i, j])
    return expr


def diagnostics(rows: DataFrame, fit: LinearFit) -> DataFrame:
    """Per-row fitted value, residual, leverage, standardised residual,
    its square-root magnitude and Cook's distance."""
    s = math.sqrt(fit.sigma2) if fit.df_resid > 0 else None
    resid = F.col(fit.label).cast("double") - F.col("fitted")
    std = F.try_divide(F.col("residual"), F.lit(s).cast("double") * F.sqrt(F.lit(1.0) - F.col("leverage")))
    cooks = F.try_divide(F.col("std_residual") * F.col("std_residual") * F.col("leverage"),
                         F.lit(float(fit.p)) * (F.lit(1.0) - F.col("leverage")))
    return (rows.select(*FEATURE_COLUMNS)
            .withColumn("fitted", fitted_expr(fit))
            .withColumn("residual", resid)
            .withColumn("leverage", leverage_expr(fit))
            .withColumn("std_residual", std)
            .withColumn("sqrt_abs_std_residual", F.sqrt(F.abs("std_residual")))
            .withColumn("cooks_distance", cooks))


def fit_summary(spark: SparkSession, rows: DataFrame, fit: LinearFit) -> DataFrame:
    """n, residual degrees of freedom, sigma, R², adjusted R², F test and
    exact residual quantiles (0, 1/4, 1/2, 3/4, 1)."""
    resid = rows.select((F.col(fit.label).cast("double") - fitted_expr(fit)).alias("e"))
    q = ranking.exact_quantiles(resid, "e", [0.0, 0.25, 0.5, 0.75, 1.0])
    dfr = fit.df_resid
    sigma = math.sqrt(fit.rss / dfr) if dfr > 0 else None
    r2 = 1.0 - fit.rss / fit.tss if fit.tss > 0 else None
    adj = 1.0 - (1.0 - r2) * (fit.n - 1) / dfr if (r2 is not None and dfr > 0) else None
    f_stat = (((fit.tss - fit.rss) / (fit.p - 1)) / (fit.rss / dfr)
              if fit.p > 1 and dfr > 0 and fit.rss > 0 else None)
    table = spark.createDataFrame(
        [(fit.n, dfr, sigma, r2, adj, f_stat, *q)],
        "n long, df long, sigma double, r_squared double, adj_r_squared double, "
        "f_statistic double, resid_min double, resid_q1 double, resid_median double, "
        "resid_q3 double, resid_max double")
    d1, d2 = F.lit(float(fit.p - 1)), F.lit(float(dfr))
    p = F.when(F.col("f_statistic").isNotNull(), f_upper_tail(F.col("f_statistic"), d1, d2))
    return table.select("n", "df", "sigma", "r_squared", "adj_r_squared", "f_statistic",
                        p.alias("f_p_value"), "resid_min", "resid_q1", "resid_median",
                        "resid_q3", "resid_max")


def qq_points(diag: DataFrame, exact: bool = True) -> DataFrame:
    """Normal Q-Q points of the standardised residuals: ``rank, std_residual,
    theoretical`` with the quantile at ``(i - a) / (n + 1 - 2a)``."""
    values = diag.select("std_residual").where(F.col("std_residual").isNotNull()
                                               & ~F.isnan("std_residual"))
    n = values.count()
    a = 3.0 / 8.0 if n <= 10 else 0.5
    if exact:
        ranked = (ranking.exact_sorted_values(values, "std_residual", n)
                  .select("rank", F.col("value").alias("std_residual")))
    else:
        ranked = (ranking.approx_sorted_values(values, "std_residual")
                  .select("rank", F.col("value").alias("std_residual")))
    prob = (F.col("rank").cast("double") - a) / (n + 1 - 2 * a)
    return ranked.withColumn("theoretical", normal_quantile(prob))


def approx_residual_quartiles(rows: DataFrame, fit: LinearFit) -> DataFrame:
    """Residual quartiles from one ``percentile_approx`` pass (rank error 1e-4),
    interpolated between the two rows next to each quartile."""
    e = F.col(fit.label).cast("double") - fitted_expr(fit)
    ranks = [(fit.n - 1) * part / 4 for part in (1, 2, 3)]  # from 0
    neighbours = [min(max((math.floor(r) + k + 0.5) / max(fit.n, 1), 0.0), 1.0) for r in ranks for k in (0, 1)]
    found = rows.agg(F.percentile_approx(e, neighbours, ranking.APPROX_ACCURACY).alias("q"))
    between = [F.col("q")[2 * k] + (F.col("q")[2 * k + 1] - F.col("q")[2 * k]) * (r - math.floor(r))
               for k, r in enumerate(ranks)]
    return found.select(*[c.alias(name) for c, name in zip(between, ("q1", "median", "q3"))])


def extreme_observations(diag: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` rows with the largest |residual|, |std_residual| and Cook's
    distance; each is a distributed top-k, never a full sort."""
    out = None
    for measure in EXTREME_MEASURES:
        value = F.abs(F.col(measure))
        top = (diag.where(F.col(measure).isNotNull() & ~F.isnan(measure))
               .select(value.alias("value"), *FEATURE_COLUMNS)
               .orderBy(F.col("value").desc())
               .limit(k))
        # At most k rows: numbering them in one task is free.
        top = top.select(F.lit(measure).alias("measure"),
                         F.row_number().over(Window.orderBy(F.col("value").desc())).cast("int").alias("rank"),
                         "value", *FEATURE_COLUMNS)
        out = top if out is None else out.unionByName(top)
    return out
