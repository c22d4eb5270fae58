"""Bradley-Terry champion strengths: a beats b with probability s(a) / (s(a) + s(b)).

The sparse head-to-head win table and the ratings both stay in Spark. Each iteration (Newman 2023) joins them and
collects only aggregates whose size is independent of the number of champions. The iteration's statistics are observed
during the write, so each iteration takes two Spark actions.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
from numpy.polynomial import Chebyshev
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from matchmill.facts import (
    aggregate_champion_results,
    build_lineups,
    count_head_to_head_wins,
)
from matchmill.functions.columns import quoted
from matchmill.operators.joins import skew_join
from matchmill.sources.scratch import checkpoint_dataframe, staged
from matchmill.sources.tables import read_table

# A prior of half a win against every other champion keeps an undefeated champion's strength finite.
PRIOR_WINS = 0.5
TOLERANCE = 1e-10
HISTORY_SIZE = 20
MAX_CORRECTION = 2


class _FitState(NamedTuple):
    """Solver state after one iteration.

    The staged ``rows`` hold each champion's ``rating``, next ``step``, and recent rating and step deltas (``moves``
    and ``changes``). ``means`` and ``products`` are the means and covariances of the step deltas, followed by the step.
    ``ratings`` and ``steps`` are [min, max] ranges.
    """

    rows: DataFrame
    means: np.ndarray = np.zeros(0)
    products: np.ndarray = np.zeros((0, 0))
    centre: float = 0.0
    ratings: np.ndarray = np.zeros(2)
    steps: np.ndarray = np.zeros(2)

    @property
    def gap(self) -> float:
        """Convergence residual: the range of the steps, since a uniform rating shift changes no win probability."""
        return np.ptp(self.steps)


def champion_strength(participants: DataFrame) -> DataFrame:
    """Return each champion's game count and strength, with strengths normalised to a geometric mean of 1."""
    lineups = checkpoint_dataframe(build_lineups(participants))
    return fit_bradley_terry(
        staged(aggregate_champion_results(lineups).select("champion", "games")),
        staged(count_head_to_head_wins(lineups)),
    )


def fit_bradley_terry(champions: DataFrame, wins: DataFrame) -> DataFrame:
    """Add the fitted ``strength`` at which each ``champion``'s probability-weighted wins and losses balance.

    ``wins`` has columns ``winner, loser, matches``. A damped step applies half of each update and always converges.
    A full step with Anderson acceleration (Anderson 1965) is used instead whenever it reduces the residual.
    """
    count = champions.count()
    if count < 2:
        return champions.withColumn("strength", F.lit(1.0))
    null_step = F.lit(None).cast("double")
    empty_array = F.array().cast("array<double>")
    initial = champions.withColumns(
        {
            "rating": F.lit(0.0),
            "step": null_step,
            "moves": empty_array,
            "changes": empty_array,
        }
    )
    advance = partial(_advance_fit, wins, count)
    no_mixing = np.zeros(0)
    fit = advance(_FitState(initial), 1, no_mixing)
    while fit.gap > TOLERANCE:
        candidate = advance(
            fit, 2, _solve_mixing_weights(fit) if len(fit.means) > 1 else no_mixing
        )
        fit = candidate if candidate.gap < fit.gap else advance(fit, 1, no_mixing)
    return fit.rows.select(
        *champions.columns, F.exp(F.col("rating") - fit.centre).alias("strength")
    )


def _solve_mixing_weights(fit: _FitState) -> np.ndarray:
    """Return the Anderson mixing weights: the least-squares fit of the recent step deltas to the next step."""
    # The deltas shrink by orders of magnitude, so normalise them before solving.
    norms = np.sqrt(fit.products.diagonal()[:-1])
    norms[norms == 0] = 1
    correlations = fit.products[:-1, :-1] / np.outer(norms, norms)
    return (
        np.linalg.lstsq(correlations, fit.products[:-1, -1] / norms, rcond=1e-12)[0]
        / norms
    )


def _advance_fit(
    wins: DataFrame, count: int, fit: _FitState, stride: int, mix: np.ndarray
) -> _FitState:
    """Update ratings by ``stride`` times the step minus the Anderson correction. A null step leaves them unchanged."""

    def update_history_sql(history_col: str, latest_expr: str) -> str:
        return f"slice(array_compact(concat(array({latest_expr}), {history_col})), 1, {HISTORY_SIZE}) AS {history_col}"

    mean_step = float(fit.means[-1:].sum())
    mean_change = float(mix @ fit.means[: len(mix)])
    weighted_deltas = f"transform({_double_array_sql(mix)}, (share, at) -> share * (moves[at] + {stride} * changes[at]))"
    correction = (
        f"aggregate({weighted_deltas}, {-stride * mean_change!r}D, (a, b) -> a + b)"
    )
    rating_delta = f"{stride} * (step - {mean_step!r}D) - greatest(least({correction}, {MAX_CORRECTION}), -{MAX_CORRECTION})"
    passthrough_cols = [
        quoted(name)
        for name in fit.rows.columns
        if name not in ("rating", "step", "moves", "changes")
    ]
    ratings = fit.rows.selectExpr("*", f"{rating_delta} AS move").selectExpr(
        *passthrough_cols,
        "rating + nvl(move, 0D) AS rating",
        update_history_sql("moves", "move"),
        "step",
        "changes",
    )
    prior = _prior_loss_sql(
        ratings,
        fit.ratings
        + stride * (fit.steps - mean_step)
        + [-MAX_CORRECTION, MAX_CORRECTION],
    )
    prior_won, prior_lost = (
        f"{PRIOR_WINS}D * greatest({prob_sum}, 1e-16D)"
        for prob_sum in ("prior", f"{count - 1} - prior")
    )
    iteration_df = (
        ratings.join(
            _weighted_outcomes(wins, ratings.select("champion", "rating")).hint(
                "shuffle_hash"
            ),
            "champion",
            "left",
        )
        .selectExpr("*", f"{prior} AS prior")
        .selectExpr(
            "*",
            f"ln((nvl(won, 0D) + {prior_won}) / (nvl(lost, 0D) + {prior_lost})) / 2 AS next",
        )
        .selectExpr(
            *passthrough_cols,
            "rating",
            "next AS step",
            "moves",
            update_history_sql("changes", "next - step"),
        )
    )
    return _stage_iteration(iteration_df, fit)


def _stage_iteration(iteration_df: DataFrame, previous_fit: _FitState) -> _FitState:
    """Stage an iteration, computing covariances only for the latest delta and the next step and reusing the rest."""
    terms = [
        *(f"changes[{i}]" for i in range(min(len(previous_fit.means), HISTORY_SIZE))),
        "step",
    ]
    metrics = {
        "means": [f"avg({term})" for term in (*terms, "rating")],
        "products": [
            f"covar_pop({new_term}, {term})"
            for new_term in (terms[0], "step")
            for term in terms
        ],
        "ranges": [
            f"{agg_func}({name})"
            for name in ("rating", "step")
            for agg_func in ("min", "max")
        ],
    }
    observation = Observation()
    aggregates = [
        F.expr(f"array({', '.join(exprs)}) AS {name}")
        for name, exprs in metrics.items()
    ]
    staged_df = staged(iteration_df.observe(observation, *aggregates))
    means, new_covariances, ranges = (
        np.array(list(observation.get[name])) for name in metrics
    )
    covariances = np.zeros((len(terms), len(terms)))
    num_reused = max(len(terms) - 2, 0)
    covariances[1:-1, 1:-1] = previous_fit.products[:num_reused, :num_reused]
    covariances[[0, -1]] = covariances.T[[0, -1]] = new_covariances.reshape(2, -1)
    return _FitState(
        staged_df, means[:-1], covariances, float(means[-1]), *ranges.reshape(2, 2)
    )


def _weighted_outcomes(wins: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return ``champion, won, lost``: wins and losses, each weighted by the probability of the opposite outcome."""
    for side in ("winner", "loser"):
        wins = skew_join(wins, ratings.toDF(side, f"{side}_rating"), side)
    outcomes = wins.selectExpr(
        "*", "matches / (1 + exp(winner_rating - loser_rating)) AS surprise"
    ).selectExpr(
        "stack(2, winner, surprise, 0D, loser, 0D, surprise) AS (champion, won, lost)"
    )
    return outcomes.groupBy("champion").agg(
        F.sum("won").alias("won"), F.sum("lost").alias("lost")
    )


def _prior_loss_sql(ratings: DataFrame, bounds: np.ndarray) -> str:
    """Build SQL for a champion's loss probability summed over all opponents. All ratings must lie within ``bounds``.

    The sum is a smooth function of the champion's own rating, so it is evaluated at a few points and approximated by
    Chebyshev interpolation. The degree is high enough to keep the error at floating-point precision.
    """

    def sum_loss_probabilities(points: np.ndarray) -> np.ndarray:
        rating_points = ratings.selectExpr(
            "rating", f"posexplode({_double_array_sql(points)}) AS (at, point)"
        )
        return np.array(
            sorted(
                rating_points.groupBy("at")
                .agg(F.expr("sum(1 / (1 + exp(point - rating)))"))
                .collect()
            )
        )[:, 1]

    polynomial = Chebyshev.interpolate(
        sum_loss_probabilities, 30 + 6 * int(np.ptp(bounds)), bounds + [-1, 1]
    )
    shift, scale = map(float, polynomial.mapparms())
    term = f"coefficient * cos(degree * acos({shift!r}D + {scale!r}D * rating))"
    return f"aggregate(transform({_double_array_sql(polynomial.coef)}, (coefficient, degree) -> {term}), -0.5D, (a, b) -> a + b)"


def _double_array_sql(values: np.ndarray) -> str:
    return f"CAST(array({', '.join(f'{value!r}D' for value in values.tolist())}) AS array<double>)"


def run_champion_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate champions from head-to-head results, adjusting for opponent strength."""
    return champion_strength(read_table(spark, data_dir, "participants"))
