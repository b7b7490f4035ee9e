"""Unpenalised logistic regression, stepwise selection and scoring.

Fitting is Newton's method with the data staying distributed: each
iteration is one pass in which every task turns its rows into the
log-likelihood, gradient and Hessian of *all* models being fitted (numpy on
Arrow batches), Spark sums those partial results per model, and the driver
solves the small (terms x terms) Newton systems. Only those sums, bounded by
models x terms^2, ever reach the driver, so the data may have any number of
rows; a stepwise search fits all of its candidate models in the same passes.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"
# In log odds: a fit may end once a step has moved every row by less.
SETTLED = 0.1
# The share of a step's greatest move that rounding may turn against a label.
SEPARATED = 1e-7


@dataclass
class LogitFit:
    """A fitted model: terms (intercept first) and their statistics."""

    terms: list
    coef: np.ndarray
    std_error: np.ndarray
    log_likelihood: float
    converged: bool
    iterations: int
    rows: int = 0

    @property
    def z(self) -> np.ndarray:
        return self.coef / self.std_error

    @property
    def p_value(self) -> np.ndarray:
        return np.array([math.erfc(abs(z) / math.sqrt(2.0)) for z in self.z])

    @property
    def aic(self) -> float:
        return 2.0 * len(self.terms) - 2.0 * self.log_likelihood

    def p_of(self, term: str) -> float:
        return float(self.p_value[self.terms.index(term)])


def _partial_sums(design: DataFrame, predictors: list[str], label: str, models: dict) -> dict:
    """One distributed pass: per model, sum over rows of the log-likelihood,
    gradient and Hessian at the model's current coefficients, and how far its
    last step moved any row: against the row's label, and at all.

    ``models`` maps a name to (indices into ``predictors``, coefficient
    vector with the intercept first, the step that led to it or None).
    """
    plan = {name: (list(idx), np.asarray(beta, dtype=float), step) for name, (idx, beta, step) in models.items()}
    cols = list(predictors)

    def per_partition(batches):
        import pandas as pd
        acc, moved = {}, {}
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x_all = pdf[cols].to_numpy(dtype=float)
            y = pdf[label].to_numpy(dtype=float)
            ones = np.ones((len(pdf), 1))
            for name, (idx, beta, step) in plan.items():
                x = np.hstack([ones, x_all[:, idx]])
                eta = x @ beta
                p = np.exp(-np.logaddexp(0.0, -eta))
                w = p * (1.0 - p)
                ll = float(np.sum(y * eta - np.logaddexp(0.0, eta)))
                g = x.T @ (y - p)
                h = (x * w[:, None]).T @ x
                vec = np.concatenate([[ll, float(len(pdf))], g, h.ravel()])
                acc[name] = acc[name] + vec if name in acc else vec
                if step is not None:
                    with_label = (2.0 * y - 1.0) * (x @ step)
                    moved[name] = np.maximum(moved.get(name, -np.inf), [-with_label.min(), np.abs(with_label).max()])
        rows = [(name, slot, float(v)) for name, vec in acc.items() for slot, v in enumerate(vec)]
        # Slots below 0 hold maxima, the others sums.
        rows += [(name, slot - 2, float(v)) for name, vec in moved.items() for slot, v in enumerate(vec)]
        yield pd.DataFrame(rows, columns=["model", "slot", "value"]).astype(
            {"model": "object", "slot": "int32", "value": "float64"})

    sums = (design.select(*cols, label)
            .mapInPandas(per_partition, "model string, slot int, value double")
            .groupBy("model", "slot").agg(F.when(F.col("slot") < 0, F.max("value")).otherwise(F.sum("value"))
                                          .alias("value"))
            .collect())
    out = {}
    for name, (idx, _, _) in plan.items():
        k = len(idx) + 1
        out[name] = np.zeros(4 + k + k * k)  # the maxima come last
    for r in sums:
        out[r["model"]][r["slot"]] = r["value"]
    result = {}
    for name, (idx, _, _) in plan.items():
        k = len(idx) + 1
        vec = out[name]
        result[name] = (vec[0], int(round(vec[1])), vec[2:2 + k], vec[2 + k:-2].reshape(k, k), vec[-2], vec[-1])
    return result


def _solve(h: np.ndarray, g: np.ndarray, max_condition: float = 1e12):
    """Newton step and inverse Hessian with diagonal equilibration, so units
    do not matter; None when the (scaled) system is singular."""
    d = np.sqrt(np.clip(np.diag(h), 1e-300, None))
    hs = h / np.outer(d, d)
    try:
        if not np.all(np.isfinite(hs)) or np.linalg.cond(hs) > max_condition:
            return None
        inv_s = np.linalg.inv(hs)
    except np.linalg.LinAlgError:
        return None
    inv = inv_s / np.outer(d, d)
    return inv @ g, inv


def fit_many(design: DataFrame, predictors: list[str], label: str, models: dict,
             tol: float = 1e-10, start: LogitFit | None = None) -> dict:
    """Fit every model in ``models`` (name -> list of predictor names) by
    Newton's method, all in the same data passes. Returns name ->
    :class:`LogitFit`, or None for a model without a finite maximum (a
    singular design, or separated labels). Labels are separated, wholly or in
    part, where the coefficients can move for ever in one direction without
    lowering any row's likelihood. Newton's steps then tend to that direction
    and keep moving some rows by about 1, while near a maximum they vanish. A
    step that lowers the likelihood is halved until it does not, so every
    other model converges. ``start`` warm-starts
    every model from a fitted model's coefficients (new terms start at 0)."""
    index = {p: i for i, p in enumerate(predictors)}

    def initial(terms):
        beta = np.zeros(len(terms) + 1)
        if start is not None:
            known = dict(zip(start.terms, start.coef))
            beta[0] = known.get(INTERCEPT, 0.0)
            for i, t in enumerate(terms):
                beta[i + 1] = known.get(t, 0.0)
        return beta

    state = {name: ([index[t] for t in terms], initial(terms), None) for name, terms in models.items()}
    prev_ll = {name: None for name in models}
    results, it = {}, 0
    reached: dict = {}  # name -> (coefficients, step taken from them)
    while state:
        it += 1
        sums = _partial_sums(design, predictors, label, state)
        nxt = {}
        for name, (idx, beta, _) in state.items():
            ll, n, g, h, against, moved = sums[name]
            if prev_ll[name] is not None and ll < prev_ll[name] - tol * (abs(ll) + 1.0):
                origin, step = reached[name]
                reached[name] = (origin, step / 2.0)
                nxt[name] = (idx, origin + step / 2.0, step / 2.0)
                continue
            if moved > SETTLED and against <= SEPARATED * moved:
                results[name] = None
                continue
            solved = _solve(h, g)
            if solved is None:
                results[name] = None
                continue
            step, inv = solved
            se = np.sqrt(np.clip(np.diag(inv), 0.0, None))
            # Newton converges quadratically: once the step is negligible
            # next to the standard errors, the next one is smaller still.
            small = np.all(np.abs(step) <= tol * 1e3 * (se + np.abs(beta)))
            flat = prev_ll[name] is not None and abs(ll - prev_ll[name]) <= tol * (abs(ll) + 1.0)
            small |= flat and np.max(np.abs(step)) <= 1e-6 * (np.max(np.abs(beta)) + 1.0)
            if small and (moved <= SETTLED or not np.any(step)):
                terms = [INTERCEPT] + list(models[name])
                results[name] = LogitFit(terms, beta + step, se, ll, True, it, n)
                continue
            prev_ll[name], reached[name] = ll, (beta, step)
            nxt[name] = (idx, beta + step, step)
        state = nxt
    return results


def _intercept_only(n: int, positives: float) -> LogitFit | None:
    """The intercept-only model in closed form: the log odds of the label
    mean, with standard error 1 / sqrt(n p (1 - p))."""
    if n <= 0 or positives <= 0 or positives >= n:
        return None
    p = positives / n
    ll = positives * math.log(p) + (n - positives) * math.log(1.0 - p)
    return LogitFit([INTERCEPT], np.array([math.log(p / (1.0 - p))]),
                    np.array([1.0 / math.sqrt(n * p * (1.0 - p))]), ll, True, 0, n)


def usable_predictors(design: DataFrame, predictors: list[str], label: str,
                      tolerance: float = 1e-9, with_base: bool = False):
    """Predictors that are neither constant nor an exact linear combination
    of the intercept and earlier predictors, found by a pivoted Cholesky of
    the cross-product matrix (one data pass). With ``with_base`` also the
    intercept-only model, from the same pass."""
    _, n, g, h, *_ = _partial_sums(design, predictors, label, {
        "gram": (list(range(len(predictors))), np.zeros(len(predictors) + 1), None)})["gram"]
    gram = h * 4.0
    kept = [0]
    for j in range(1, len(predictors) + 1):
        k = np.array(kept)
        gkk = gram[np.ix_(k, k)]
        gkj = gram[k, j]
        try:
            resid = gram[j, j] - gkj @ np.linalg.solve(gkk, gkj)
        except np.linalg.LinAlgError:
            continue
        scale = gram[j, j] if gram[j, j] > 0 else 1.0
        if resid > tolerance * scale:
            kept.append(j)
    usable = [predictors[j - 1] for j in kept[1:]]
    if with_base:
        # At zero coefficients the gradient of the intercept is sum(y) - n / 2.
        return usable, _intercept_only(n, g[0] + n / 2.0)
    return usable


def fit_table(spark, fit: LogitFit | None, all_terms: list[str]) -> DataFrame:
    """One row per term of ``all_terms`` (intercept first); terms outside the
    fit get nulls. Log-likelihood and AIC repeat on every row."""
    rows = []
    for term in [INTERCEPT] + [t for t in all_terms if t != INTERCEPT]:
        if fit is not None and term in fit.terms:
            i = fit.terms.index(term)
            rows.append((term, float(fit.coef[i]), float(fit.std_error[i]), float(fit.z[i]),
                         float(fit.p_value[i]), float(fit.log_likelihood), float(fit.aic)))
        else:
            ll = float(fit.log_likelihood) if fit else None
            rows.append((term, None, None, None, None, ll, float(fit.aic) if fit else None))
    schema = ("term string, coef double, std_error double, z double, p_value double, "
              "log_likelihood double, aic double")
    return spark.createDataFrame(rows, schema)


def logistic_fit(design: DataFrame, predictors: list[str], label: str = "churn") -> tuple:
    """Fit churn on every usable predictor; returns (fit, coefficient table).
    Constant or collinear predictors get null rows and stay out of the fit."""
    cached = design.select(*predictors, label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        usable = usable_predictors(cached, predictors, label)
        fit = fit_many(cached, predictors, label, {"full": usable})["full"]
    finally:
        cached.unpersist()
    return fit, fit_table(design.sparkSession, fit, predictors)


def one_factor_fit(df: DataFrame, factor: str, label: str = "churn") -> DataFrame:
    """Closed-form logistic fit on one 0/1 factor: with a, b positives and
    negatives at factor 0 and c, d at factor 1, the intercept is ln(a/b)
    and the factor's coefficient ln(c/d) - ln(a/b), with standard errors
    from the cell counts. All null when a cell is empty."""
    y, x = F.col(label), F.col(factor)
    cells = df.agg(F.count_if((y == 1) & (x == 0)).alias("a"), F.count_if((y == 0) & (x == 0)).alias("b"),
                   F.count_if((y == 1) & (x == 1)).alias("c"), F.count_if((y == 0) & (x == 1)).alias("d"))
    a, b, c, d = (F.col(k).cast("double") for k in "abcd")
    ok = (a > 0) & (b > 0) & (c > 0) & (d > 0)
    b0 = F.log(a / b)
    se0 = F.sqrt(1 / a + 1 / b)
    b1 = F.log(c / d) - b0
    se1 = F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    terms = [F.struct(F.lit(INTERCEPT).alias("term"), F.when(ok, b0).alias("coef"), F.when(ok, se0).alias("std_error")),
             F.struct(F.lit(factor).alias("term"), F.when(ok, b1).alias("coef"), F.when(ok, se1).alias("std_error"))]
    rows = cells.select(F.inline(F.array(*terms))).withColumn("z", F.col("coef") / F.col("std_error"))
    # Two-sided normal tail through the complementary error function.
    p = F.reflect(F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"),
                  (F.abs(F.col("z")) / math.sqrt(2.0)).cast("double")).cast("double")
    return rows.withColumn("p_value", F.when(F.col("z").isNotNull(), p))


@dataclass
class StepwiseResult:
    terms: list
    fit: LogitFit | None
    trace: list = field(default_factory=list)


def stepwise_select(design: DataFrame, predictors: list[str], label: str = "churn", p_enter: float = 0.05,
                    p_stay: float = 0.05) -> StepwiseResult:
    """Bidirectional stepwise selection by Wald p-values and AIC.

    Start from the intercept. Each round fits every one-term extension
    (all in shared passes) and adds the most significant term if its p is
    below ``p_enter`` and lowers the AIC; then removes the term with the
    highest p while it exceeds ``p_stay``. Stops when a round changes
    nothing or a term set repeats. Constant, collinear, separating or
    non-converging candidates are skipped; ties break by name.
    """
    cached = design.select(*predictors, label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _stepwise(cached, predictors, label, p_enter, p_stay)
    finally:
        cached.unpersist()


def _strength(fit: LogitFit, term: str) -> float:
    """|z| of a term. It orders terms as their p-values do, but stays exact
    where those underflow to 0."""
    return abs(float(fit.z[fit.terms.index(term)]))


def _stepwise(design: DataFrame, predictors: list[str], label: str, p_enter: float,
              p_stay: float) -> StepwiseResult:
    pool, current = usable_predictors(design, predictors, label, with_base=True)
    selected: list = []
    seen = {tuple()}
    trace = []
    for step in itertools.count(1):
        changed = False
        remaining = [t for t in pool if t not in selected]
        if remaining:
            fits = fit_many(design, predictors, label, {t: selected + [t] for t in remaining}, start=current)
            ok = [(-_strength(f, t), t, f) for t, f in fits.items() if f is not None and np.isfinite(f.p_of(t))]
            if ok:
                _, term, f = min(ok, key=lambda r: r[:2])
                p = f.p_of(term)
                if p < p_enter and (current is None or f.aic < current.aic):
                    selected = selected + [term]
                    current = f
                    changed = True
                    trace.append((step, "add", term, float(p), float(f.aic)))
        while selected and current is not None:
            worst = max(selected, key=lambda t: (-_strength(current, t), t))
            worst_p = current.p_of(worst)
            if worst_p <= p_stay:
                break
            selected = [t for t in selected if t != worst]
            current = fit_many(design, predictors, label, {"m": selected}, start=current)["m"]
            changed = True
            trace.append((step, "remove", worst, float(worst_p), float(current.aic) if current else None))
        key = tuple(sorted(selected))
        if not changed or key in seen:
            break
        seen.add(key)
    return StepwiseResult(selected, current, trace)


def linear_predictor(fit: LogitFit) -> Column:
    """b0 + sum of b_j x_j as a native expression with literal coefficients."""
    expr = F.lit(float(fit.coef[0]))
    for term, b in zip(fit.terms[1:], fit.coef[1:]):
        expr = expr + F.lit(float(b)) * F.col(term).cast("double")
    return expr


def churn_probability(fit: LogitFit | None) -> Column:
    """1 / (1 + exp(-(b0 + sum b_j x_j))); null without a fitted model."""
    if fit is None:
        return F.lit(None).cast("double")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_predictor(fit)))


def feature_importance(coefficients: DataFrame) -> DataFrame:
    """|coefficient| of every fitted non-intercept term, ranked largest
    first (ties by name). The coefficient table has one row per term."""
    from pyspark.sql import Window
    rows = coefficients.where((F.col("term") != INTERCEPT) & F.col("coef").isNotNull())
    importance = F.abs(F.col("coef"))
    order = Window.orderBy(importance.desc(), F.col("term").asc())
    return rows.select("term", importance.alias("importance"), F.row_number().over(order).cast("int").alias("rank"))
