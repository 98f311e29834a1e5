"""Empirical-Bayes smoothing of campaign fraud shares.

The fake clicks of a campaign are modelled as beta-binomial: its share is
drawn from Beta(alpha, beta) and its fake clicks are binomial given that share.
alpha and beta are fitted by maximum likelihood over all campaigns, and each
campaign's share is shrunk to (fake + alpha) / (total + alpha + beta).

The fit runs on Spark: campaigns are reduced to distinct (fake, total) pairs
with a multiplicity. A coarse grid over (prior mean, prior strength) finds the
basin, then Newton steps in (log alpha, log beta) with a backtracking line
search finish the fit. Every evaluation of the log-likelihood, its gradient and
its Hessian at a batch of candidate points is one ``mapInPandas`` pass over the
pairs summed by one aggregate; only the candidates and five sums per candidate
travel between the driver and the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fallback prior strength when the likelihood keeps rising with alpha + beta.
FALLBACK_STRENGTH = 1e6
# Beyond this strength the likelihood is taken to be still rising.
RUNAWAY_STRENGTH = 1e9
GRID = 25
NEWTON_STEPS = 100
STEP_SIZES = (1.0, 0.5, 0.25, 0.125, 0.0625, 1 / 32, 1 / 128, 1 / 1024)
HALF_LOG_2PI = 0.5 * math.log(2 * math.pi)


def _shift_up(x: np.ndarray, below: float):
    """Shift arguments up to at least ``below``; returns shifted x and the
    list of (mask, value) recurrence terms applied."""
    z = np.array(x, dtype=np.float64, copy=True)
    steps = []
    while True:
        small = z < below
        if not small.any():
            return z, steps
        steps.append((small, np.where(small, z, 1.0)))
        z = np.where(small, z + 1.0, z)


def lgamma(x: np.ndarray) -> np.ndarray:
    """log Gamma(x) for x > 0: recurrence up to 10, then Stirling's series."""
    z, steps = _shift_up(x, 10.0)
    inv = 1.0 / z
    inv2 = inv * inv
    series = inv * (1 / 12 - inv2 * (1 / 360 - inv2 * (1 / 1260 - inv2 * (1 / 1680 - inv2 / 1188))))
    out = (z - 0.5) * np.log(z) - z + HALF_LOG_2PI + series
    for mask, value in steps:
        out = out - np.where(mask, np.log(value), 0.0)
    return out


def digamma(x: np.ndarray) -> np.ndarray:
    """The digamma function for x > 0."""
    z, steps = _shift_up(x, 10.0)
    inv = 1.0 / z
    inv2 = inv * inv
    out = np.log(z) - 0.5 * inv - inv2 * (1 / 12 - inv2 * (1 / 120 - inv2 * (1 / 252 - inv2 * (1 / 240 - inv2 / 132))))
    for mask, value in steps:
        out = out - np.where(mask, 1.0 / value, 0.0)
    return out


def trigamma(x: np.ndarray) -> np.ndarray:
    """The trigamma function for x > 0."""
    z, steps = _shift_up(x, 10.0)
    inv = 1.0 / z
    inv2 = inv * inv
    out = inv + 0.5 * inv2 + inv * inv2 * (1 / 6 - inv2 * (1 / 30 - inv2 * (1 / 42 - inv2 * (1 / 30 - inv2 * 5 / 66))))
    for mask, value in steps:
        out = out + np.where(mask, 1.0 / (value * value), 0.0)
    return out


def _stirling_tail(z: np.ndarray) -> np.ndarray:
    inv = 1.0 / z
    inv2 = inv * inv
    return inv * (1 / 12 - inv2 * (1 / 360 - inv2 * (1 / 1260 - inv2 * (1 / 1680 - inv2 / 1188))))


def log_rising(x: np.ndarray, m: np.ndarray) -> np.ndarray:
    """log Gamma(x + m) - log Gamma(x), without cancellation for large x.

    For x >= 10 the Stirling forms are subtracted analytically:
    (x - 1/2) log1p(m / x) + m log(x + m) - m plus the difference of the tails.
    """
    x = np.asarray(x, dtype=np.float64)
    m = np.asarray(m, dtype=np.float64)
    x, m = np.broadcast_arrays(x, m)
    big = x >= 10.0
    xs = np.where(big, x, 10.0)
    stable = (xs - 0.5) * np.log1p(m / xs) + m * np.log(xs + m) - m + _stirling_tail(xs + m) - _stirling_tail(xs)
    direct = lgamma(np.where(big, 1.0, x) + m) - lgamma(np.where(big, 1.0, x))
    return np.where(big, stable, direct)


def digamma_rising(x: np.ndarray, m: np.ndarray) -> np.ndarray:
    """digamma(x + m) - digamma(x), without cancellation for large x."""
    x = np.asarray(x, dtype=np.float64)
    m = np.asarray(m, dtype=np.float64)
    x, m = np.broadcast_arrays(x, m)
    big = x >= 10.0
    xs = np.where(big, x, 10.0)

    def tail(z):
        inv2 = 1.0 / (z * z)
        return inv2 * (1 / 12 - inv2 * (1 / 120 - inv2 * (1 / 252 - inv2 * (1 / 240 - inv2 / 132))))

    stable = np.log1p(m / xs) - 0.5 / (xs + m) + 0.5 / xs - (tail(xs + m) - tail(xs))
    xd = np.where(big, 1.0, x)
    direct = digamma(xd + m) - digamma(xd)
    return np.where(big, stable, direct)


def _sums(candidates: np.ndarray, chunk: int = 64):
    """A mapInPandas function: per candidate (alpha, beta), the partial sums of
    the log-likelihood, its gradient (2) and Hessian (3) over the pairs.
    Candidates are taken ``chunk`` at a time to bound the arrays' size."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros((len(candidates), 6))
        for pdf in batches:
            if pdf.empty:
                continue
            k = pdf["fake_clicks"].to_numpy(np.float64)[:, None]
            n = pdf["total_clicks"].to_numpy(np.float64)[:, None]
            w = pdf["weight"].to_numpy(np.float64)[:, None]
            for lo in range(0, len(candidates), chunk):
                a = candidates[lo:lo + chunk, 0][None, :]
                b = candidates[lo:lo + chunk, 1][None, :]
                ll = log_rising(a, k) + log_rising(b, n - k) - log_rising(a + b, n)
                t_ab, t_nab = trigamma(a + b), trigamma(n + a + b)
                ga = digamma_rising(a, k) - digamma_rising(a + b, n)
                gb = digamma_rising(b, n - k) - digamma_rising(a + b, n)
                haa = trigamma(k + a) - t_nab - trigamma(a) + t_ab
                hbb = trigamma(n - k + b) - t_nab - trigamma(b) + t_ab
                hab = t_ab - t_nab
                for j, term in enumerate((ll, ga, gb, haa, hbb, hab)):
                    acc[lo:lo + chunk, j] += (w * term).sum(axis=0)
        yield pd.DataFrame({"i": np.arange(len(candidates)), "ll": acc[:, 0], "ga": acc[:, 1], "gb": acc[:, 2],
                            "haa": acc[:, 3], "hbb": acc[:, 4], "hab": acc[:, 5]})

    return run


def _evaluate(pairs: DataFrame, candidates: np.ndarray) -> np.ndarray:
    """Rows (ll, ga, gb, haa, hbb, hab) per candidate, summed on Spark."""
    parts = pairs.mapInPandas(_sums(candidates), "i long, ll double, ga double, gb double, haa double, "
                                                 "hbb double, hab double")
    totals = parts.groupBy("i").agg(*[F.sum(c).alias(c) for c in ("ll", "ga", "gb", "haa", "hbb", "hab")])
    out = np.zeros((len(candidates), 6))
    for r in totals.collect():
        out[r["i"]] = [r["ll"], r["ga"], r["gb"], r["haa"], r["hbb"], r["hab"]]
    return out


def _newton_direction(alpha: float, beta: float, s: np.ndarray) -> np.ndarray:
    """Ascent direction in (log alpha, log beta) from sums at (alpha, beta)."""
    _ll, ga, gb, haa, hbb, hab = s
    g = np.array([alpha * ga, beta * gb])
    h = np.array([[alpha * alpha * haa + alpha * ga, alpha * beta * hab],
                  [alpha * beta * hab, beta * beta * hbb + beta * gb]])
    try:
        step = -np.linalg.solve(h, g)
        if float(step @ g) > 0:
            return step
    except np.linalg.LinAlgError:
        pass
    return g / max(1.0, float(np.linalg.norm(g)))


def fit_beta_prior(counts: DataFrame) -> tuple[float, float]:
    """Fit (alpha, beta) by maximum likelihood over campaign counts
    (``fake_clicks`` out of ``total_clicks``).

    If the fit runs off to ever larger alpha + beta, the likelihood keeps
    rising with the prior strength and the prior falls back to the pooled share
    with strength 1e6. Without any fake click (or with only fake clicks) the
    likelihood has no maximum with alpha, beta > 0; the prior is then a share of
    half a click more of each kind, with the same strength. A fit that has not
    converged after the last step raises.
    """
    pairs = (counts.groupBy("fake_clicks", "total_clicks").agg(F.count(F.lit(1)).alias("weight"))
             .select(F.col("fake_clicks").cast("double"), F.col("total_clicks").cast("double"),
                     F.col("weight").cast("double")))
    pairs = pairs.persist()
    try:
        fakes, clicks = pairs.agg(*(F.coalesce(F.sum(F.col(c) * F.col("weight")), F.lit(0.0))
                                    for c in ("fake_clicks", "total_clicks"))).first()
        one_kind = fakes in (0.0, clicks)
        pooled = (fakes + 0.5) / (clicks + 1) if one_kind else fakes / clicks
        fallback = (pooled * FALLBACK_STRENGTH, (1 - pooled) * FALLBACK_STRENGTH)
        if one_kind:
            return fallback
        centre = math.log(pooled / (1 - pooled))
        mus = 1 / (1 + np.exp(-np.linspace(centre - 6, centre + 6, GRID)))
        strengths = np.exp(np.linspace(math.log(1e-2), math.log(RUNAWAY_STRENGTH), GRID))
        grid = np.array([(m * s, (1 - m) * s) for m in mus for s in strengths])
        sums = _evaluate(pairs, grid)
        best = int(np.argmax(sums[:, 0]))
        alpha, beta = grid[best]
        current = sums[best]
        for _ in range(NEWTON_STEPS):
            step = _newton_direction(alpha, beta, current)
            tries = np.array([(alpha * math.exp(t * step[0]), beta * math.exp(t * step[1])) for t in STEP_SIZES])
            evaluated = _evaluate(pairs, tries)
            better = [i for i in range(len(tries)) if evaluated[i, 0] > current[0]]
            if not better:
                break
            i = better[0]
            gain = evaluated[i, 0] - current[0]
            alpha, beta = tries[i]
            current = evaluated[i]
            if alpha + beta > RUNAWAY_STRENGTH:
                return fallback
            if gain < 1e-11 * max(1.0, abs(current[0])):
                break
        else:
            raise RuntimeError(f"the prior has not converged after {NEWTON_STEPS} steps")
        # Still rising toward infinite strength: the likelihood at the runaway
        # strength, with the same prior mean, is at least as high.
        mean = alpha / (alpha + beta)
        far = _evaluate(pairs, np.array([(mean * RUNAWAY_STRENGTH, (1 - mean) * RUNAWAY_STRENGTH)]))[0, 0]
        if far >= current[0] - 1e-9 * max(1.0, abs(current[0])):
            return fallback
        return float(alpha), float(beta)
    finally:
        pairs.unpersist()


def smoothed_shares(counts: DataFrame, alpha: float, beta: float) -> DataFrame:
    """Counts plus the prior and the shrunk share."""
    return counts.select(
        "campaign", "total_clicks", "fake_clicks",
        F.lit(alpha).alias("alpha"), F.lit(beta).alias("beta"),
        ((F.col("fake_clicks") + F.lit(alpha)) / (F.col("total_clicks") + F.lit(alpha + beta))).alias("smoothed"),
    )
