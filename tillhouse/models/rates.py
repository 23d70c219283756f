"""Poisson regression on categorical factors, shared by the demand and campaign models.

Each Newton step is one aggregation over pairs of co-occurring levels. Only those sums are collected
to the driver, so there is no limit on the number of levels, and counts are used unmodified.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    concat_ws,
    exp,
    explode,
    lit,
    sort_array,
    split,
)

from tillhouse.operators.joins import join_on_keys
from tillhouse.session import checkpointed

# Log-scale prior standard deviations for each level's multiplier and for one step of the trend.
# Both priors are weak, so they only determine parameters that the data cannot identify, such as
# collinear factors and levels with no counts.
LEVEL_PRIOR_STD = 3.0
STEP_PRIOR_STD = 0.5

# The fit has converged when a step's predicted log-likelihood gain falls below this value.
_TOLERANCE = 0.01
# Use a dense direct solver up to this many parameters, and conjugate gradients above it.
_MAX_DENSE_PARAMETERS = 2048
_OVERALL, _DRIFT = 0, 1


def factors(**levels: Column) -> Column:
    """Encode each row's factor levels as an array of ``name=level`` strings."""
    return array(
        *[
            concat_ws("=", lit(name), level.cast("string"))
            for name, level in levels.items()
        ]
    )


class _Matrix(NamedTuple):
    """A sparse symmetric positive definite matrix in COO format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def plus(self, other: "_Matrix") -> "_Matrix":
        return _Matrix(*map(np.concatenate, zip(self, other)))

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], len(vector))

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve the linear system with each row of ``rhs`` as the right-hand side."""
        size = rhs.shape[1]
        if size > _MAX_DENSE_PARAMETERS:
            return np.array([*map(self._conjugate_gradients, rhs)]).reshape(rhs.shape)
        dense = np.bincount(self.rows * size + self.columns, self.values, size * size)
        return np.linalg.solve(dense.reshape(size, size), rhs.T).T

    def _conjugate_gradients(self, residual: np.ndarray) -> np.ndarray:
        diagonal = np.bincount(self.rows, self.values * (self.rows == self.columns))
        solution = np.zeros(len(residual))
        direction = residual / diagonal
        initial_error = error = residual @ direction
        while error > 1e-18 * initial_error:
            matvec = self.times(direction)
            step_size = error / (direction @ matvec)
            solution = solution + step_size * direction
            residual = residual - step_size * matvec
            error, previous_error = residual @ (residual / diagonal), error
            direction = residual / diagonal + error / previous_error * direction
        return solution


class RateModel:
    """Models ``count`` as ``exposure`` times one fitted multiplier for each level in ``factors``.

    ``trend`` maps each period level to its time. The periods' log multipliers follow a random walk
    with drift, so a period without data is linearly interpolated from its neighbors.

    Rows with identical factors are aggregated before fitting. This leaves Poisson estimates
    unchanged, and lets each iteration scan the distinct level combinations instead of every row.
    """

    def __init__(
        self, observations: DataFrame, trend: Mapping[str, float] | None = None
    ):
        aggregated = checkpointed(
            observations.filter(col("exposure") > 0)
            .groupBy("factors")
            .agg(F.sum("count").alias("count"), F.sum("exposure").alias("exposure"))
        )
        self._mean_rate = aggregated.agg(F.sum("count") / F.sum("exposure")).first()[0]
        if not self._mean_rate:
            return
        observed_levels = (
            aggregated.select(explode("factors")).distinct().toArrow()[0].to_pylist()
        )
        periods = sorted(trend, key=trend.get) if trend else []
        self._names = [
            "overall",
            "drift",
            *periods,
            *sorted(set(observed_levels) - set(periods)),
        ]
        self._trend = _DRIFT + 1 + np.arange(len(periods))
        self._times = np.array([trend[period] for period in periods], float)
        self._fit(checkpointed(self._with_levels(aggregated)))

    def with_expected(self, df: DataFrame) -> DataFrame:
        """Add the ``expected`` count. Levels not seen in training get the average effect."""
        if not self._mean_rate:
            return df.withColumn("expected", lit(0.0))
        expected = self._usual() * exp(_sum_level_effects(self._effects))
        return self._with_levels(df).select(*df.columns, expected.alias("expected"))

    def variances(self, df: DataFrame, key: str, dispersion: float) -> DataFrame:
        """Return ``model_variance``, the estimation variance of total ``expected``, per ``key``.

        ``dispersion`` is the ratio of the counts' variance to the Poisson variance.
        """
        if not self._mean_rate:
            return df.select(key, lit(0.0).alias("model_variance")).distinct()
        by_level = self._with_levels(df).withColumn("level", explode("levels"))
        keys, levels, sums = _columns(by_level.groupBy(key, "level").sum("expected"))
        keys, key_indices = np.unique(keys, return_inverse=True)
        gradients = np.zeros((len(keys), len(self._names)))
        gradients[key_indices, levels] = sums
        fisher_info = self._curvature._replace(
            values=self._curvature.values / dispersion
        )
        solutions = fisher_info.plus(self._prior(self._fitted_step_spread())).solve(
            gradients
        )
        variances = pa.table(
            {key: keys, "model_variance": (gradients * solutions).sum(axis=1)}
        )
        return df.sparkSession.createDataFrame(variances)

    def _fit(self, aggregated: DataFrame) -> None:
        """Run Newton's method, damping large steps and halving any that do not reduce the loss."""
        prior = self._prior(STEP_PRIOR_STD)
        self._effects = step = np.zeros(len(self._names))
        best_loss = predicted_gain = np.inf
        while predicted_gain > _TOLERANCE:
            candidate = self._effects + step
            loss, neg_gradient, hessian = self._derivatives(aggregated, candidate)
            loss += candidate @ prior.times(candidate) / 2
            if not loss < best_loss:
                step = step / 2
                predicted_gain = predicted_gain / 2
                continue
            self._effects, self._curvature, best_loss = candidate, hessian, loss
            neg_gradient -= prior.times(candidate)
            (step,) = hessian.plus(prior).solve(neg_gradient[None])
            if (step_norm := np.abs(step).max()) > 2:
                step *= (2 + np.log(step_norm - 1)) / step_norm
            predicted_gain = neg_gradient @ step
        self._effects = self._effects + step

    def _derivatives(
        self, aggregated: DataFrame, effects: np.ndarray
    ) -> tuple[float, np.ndarray, _Matrix]:
        """Return the negative log-likelihood, its negative gradient and its Hessian."""
        count = col("count")
        expected = col("expected")
        log_rate = col("log_rate")
        rows, columns, hessian, neg_gradient, loss = _columns(
            aggregated.withColumn("log_rate", _sum_level_effects(effects))
            .withColumn("expected", self._usual() * exp(log_rate))
            .withColumn("row", explode("levels"))
            .withColumn("column", explode("levels"))
            .groupBy("row", "column")
            .agg(
                F.sum(expected),
                F.sum(count - expected),
                F.sum(expected - count * log_rate),
            )
        )
        is_diagonal = rows == columns
        neg_gradient = np.bincount(
            rows[is_diagonal], neg_gradient[is_diagonal], len(effects)
        )
        return (
            loss[is_diagonal & (rows == _OVERALL)].sum(),
            neg_gradient,
            _Matrix(rows, columns, hessian),
        )

    def _prior(self, step_std: float) -> _Matrix:
        """Build the prior precision matrix for level effects and drift-adjusted trend steps."""
        non_trend = np.setdiff1d(np.arange(len(self._names)), self._trend)
        later, earlier = self._trend[1:], self._trend[:-1]
        step_indices = np.stack([later, earlier, np.full_like(later, _DRIFT)], axis=1)
        weights = [
            np.outer([1, -1, -gap], [1, -1, -gap]) / gap for gap in np.diff(self._times)
        ]
        random_walk = _Matrix(
            step_indices.repeat(3),
            np.tile(step_indices, 3).ravel(),
            np.ravel(weights) / step_std**2,
        )
        return random_walk.plus(
            _Matrix(non_trend, non_trend, np.full(len(non_trend), LEVEL_PRIOR_STD**-2))
        )

    def _fitted_step_spread(self) -> float:
        """Estimate the standard deviation of one random walk step from the observed periods."""
        is_observed = np.isin(self._trend, self._curvature.rows)
        if len(gaps := np.diff(self._times[is_observed])) < 2:
            return STEP_PRIOR_STD
        residuals = (
            np.diff(self._effects[self._trend[is_observed]])
            - gaps * self._effects[_DRIFT]
        )
        return np.sqrt(np.sum(residuals**2 / gaps) / (len(gaps) - 1) + 1e-9)

    def _usual(self) -> Column:
        return col("exposure") * self._mean_rate

    def _with_levels(self, df: DataFrame) -> DataFrame:
        """Add ``levels``, the parameter indices of each row's known levels and the intercept."""
        level_lookup = pa.table(
            {"name": self._names, "level": np.arange(len(self._names))}
        )
        indices = sort_array(
            array_append(collect_list("level"), lit(_OVERALL).cast("long"))
        )
        levels = (
            df.select("factors")
            .distinct()
            .withColumn("name", explode("factors"))
            .join(df.sparkSession.createDataFrame(level_lookup), "name", "left")
            .groupBy("factors")
            .agg(indices.alias("levels"))
        )
        return join_on_keys(df, levels, ["factors"])


def _sum_level_effects(effects: np.ndarray) -> Column:
    # Pass the effects as one string, so they reach the JVM in one call and are constant-folded.
    effects_array = split(lit(" ".join(map(repr, effects.tolist()))), " ").cast(
        "array<double>"
    )
    return aggregate("levels", lit(0.0), lambda acc, level: acc + effects_array[level])


def _columns(df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in df.toArrow().columns]
