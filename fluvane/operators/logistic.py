"""Fit independent logistic trends to a large number of short series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    exp,
    greatest,
    lit,
    log,
    log1p,
    raise_error,
    sequence,
    struct,
    try_divide,
    when,
)

from fluvane.functions.logic import bind

_MAX_ITERATIONS = 200

# Convergence is quadratic near the optimum, so the error after a step this small is negligible.
_TOLERANCE = 1e-7


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def fit_logistic_trend(points: Column, max_steps: int = _MAX_ITERATIONS) -> Column:
    """Return the maximum likelihood log-odds trend as a struct of `intercept` and `slope`.

    `points` is a short array of (`t`, `trials`, `successes`). At least two points with different
    `t` must have both successes and failures, which guarantees a unique solution.

    Newton's method runs independently per row, so the fit adds no shuffle or extra job. A step
    that would change the log-odds by up to d is damped by the factor ln(1 + d) / d, which never
    lowers the likelihood (Bach 2010, "Self-concordant analysis for logistic regression").
    A fit that has not converged after `max_steps` fails the job instead of being returned.
    """
    successes, trials = (
        aggregate(counts, lit(0.0), lambda total, count: total + count)
        for counts in (points.successes, points.trials)
    )
    initial_fit = _build_fit_state(
        log(try_divide(successes, trials - successes)), lit(0.0), lit(1.0)
    )
    convergence_error = raise_error(
        lit(f"a logistic trend has not converged in {max_steps} steps")
    )
    return aggregate(
        sequence(lit(1), lit(max_steps)),
        initial_fit,
        lambda fit, _: when(fit.moved < _TOLERANCE, fit).otherwise(
            _update_fit(fit, points)
        ),
        lambda fit: when(fit.moved < _TOLERANCE, fit).otherwise(convergence_error),
    )


def _build_fit_state(intercept: Column, slope: Column, step_size: Column) -> Column:
    return struct(
        intercept.alias("intercept"), slope.alias("slope"), step_size.alias("moved")
    )


def _update_fit(fit: Column, points: Column) -> Column:
    def apply_step(step: Column) -> Column:
        damping = coalesce(try_divide(log1p(step.moved), step.moved), lit(1.0))
        return _build_fit_state(
            fit.intercept + damping * step.intercept,
            fit.slope + damping * step.slope,
            step.moved,
        )

    return bind(_newton_step(fit, points), apply_step)


def _newton_step(fit: Column, points: Column) -> Column:
    """Sum the gradient (g0, g1) and the Hessian (h0, h1; h1, h2), and solve for the step."""
    names = ("g0", "g1", "h0", "h1", "h2")

    def add_point(sums: Column, point: Column) -> Column:
        def add_terms(probabilities: Column) -> Column:
            p_success = probabilities[0]
            p_failure = probabilities[1]
            residual = (
                point.successes * p_failure
                - (point.trials - point.successes) * p_success
            )
            weight = point.trials * p_success * p_failure
            t = point.t
            terms = (residual, residual * t, weight, weight * t, weight * t * t)
            return struct(
                *((sums[name] + term).alias(name) for name, term in zip(names, terms))
            )

        # Compute both probabilities directly: 1 - p would lose the precision needed to converge.
        log_odds = fit.intercept + fit.slope * point.t
        return bind(array(sigmoid(log_odds), sigmoid(-log_odds)), add_terms)

    def solve(sums: Column) -> Column:
        g0, g1, h0, h1, h2 = (sums[name] for name in names)
        slope = try_divide(h0 * g1 - h1 * g0, h0 * h2 - h1 * h1)
        intercept = try_divide(g0 - h1 * slope, h0)
        endpoints = (array_min(points.t), array_max(points.t))
        return _build_fit_state(
            intercept,
            slope,
            greatest(*(F.abs(intercept + slope * t) for t in endpoints)),
        )

    zeros = struct(*(lit(0.0).alias(name) for name in names))
    return aggregate(points, zeros, add_point, solve)
