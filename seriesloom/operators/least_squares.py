"""Least squares regression from aggregates, so any number of models can be fitted in one lazy pass.

Variable 0 is the target and the others are predictors. Each group is reduced to its row count, means
and scatter matrix (the sums of products of deviations from those means). Scatter matrices can be summed
across groups that share slopes but have separate intercepts, such as the weekdays of a series. Centering
avoids catastrophic cancellation with large values such as epoch days.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, regr_sxy, try_divide, when

from seriesloom.functions.aggregates import nan_to_null

# A correlation matrix whose determinant is below this threshold is numerically singular.
SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LeastSquares:
    """Stages and intermediate columns of a least squares fit with ``predictor_count`` slopes."""

    predictor_count: int

    @property
    def predictors(self) -> range:
        """The indices of the predictor variables."""
        return range(1, self.predictor_count + 1)

    @staticmethod
    def variable(i: int) -> Column:
        return col(f"_variable_{i}")

    @staticmethod
    def mean(i: int) -> Column:
        return col(f"_mean_{i}")

    @staticmethod
    def scatter(i: int, j: int) -> Column:
        return col(f"_scatter_{min(i, j)}_{max(i, j)}")

    @staticmethod
    def slope(i: int) -> Column:
        return col(f"_cell_{i}_0")

    def with_variables(self, df: DataFrame, variables: Sequence[Column]) -> DataFrame:
        """Add the variables as double columns, setting all of them to null in rows where any is missing."""
        doubles = [variable.cast("double") for variable in variables]
        is_complete = nan_to_null(sum(doubles[1:], doubles[0])).isNotNull()
        return df.withColumn("_complete", is_complete).withColumns(
            {f"_variable_{i}": when(col("_complete"), x) for i, x in enumerate(doubles)}
        )

    def moments(self, window: WindowSpec | None = None) -> dict[str, Column]:
        """Return aggregate or window expressions for ``_rows``, the means and the scatter matrix."""

        def apply_window(aggregate: Column) -> Column:
            return aggregate if window is None else aggregate.over(window)

        variables = [self.variable(i) for i in (0, *self.predictors)]
        # Rounding can give a constant variable a tiny non-zero scatter, so compare its min and max instead.
        has_variance = [
            apply_window(F.min(x)) < apply_window(F.max(x)) for x in variables
        ]
        moments = {"_rows": apply_window(count(variables[0]))}
        moments |= {f"_mean_{i}": apply_window(avg(x)) for i, x in enumerate(variables)}
        for i, j in self._pairs():
            sum_of_products = apply_window(regr_sxy(variables[i], variables[j]))
            moments[f"_scatter_{i}_{j}"] = when(
                has_variance[i] & has_variance[j], sum_of_products
            ).otherwise(0.0)
        return moments

    def known_moments(
        self, means: Sequence[Column], scatter: Mapping[tuple[int, int], Column]
    ) -> dict[str, Column]:
        """Build the mean and scatter columns of :meth:`moments` from precomputed values.

        Entries missing from ``scatter`` are null.
        """
        null_double = lit(None).cast("double")
        moments = {f"_mean_{i}": mean for i, mean in enumerate(means)}
        return moments | {
            f"_scatter_{i}_{j}": scatter.get((i, j), null_double)
            for i, j in self._pairs()
        }

    def pooled_scatter(self) -> dict[str, Column]:
        """Return aggregate expressions that sum the scatter matrices of several groups."""
        return {
            f"_scatter_{i}_{j}": F.sum(self.scatter(i, j)) for i, j in self._pairs()
        }

    def solve(self, moments_df: DataFrame) -> DataFrame:
        """Add the slopes by solving each row's normal equations with Gauss-Jordan elimination.

        ``_determinant`` is the determinant of the predictors' correlation matrix. If it is null or
        near zero, the slopes are not identifiable and callers must discard them.
        """
        column_indices = (*self.predictors, 0)
        cells = {
            f"_cell_{i}_{j}": self.scatter(i, j)
            for i in self.predictors
            for j in column_indices
        }
        solved_df = moments_df.withColumns({**cells, "_determinant": lit(1.0)})
        for p in self.predictors:
            pivot = col(f"_cell_{p}_{p}")
            unexplained_fraction = try_divide(pivot, self.scatter(p, p))
            updates = {"_determinant": col("_determinant") * unexplained_fraction}
            for j in column_indices[p:]:
                ratio = try_divide(col(f"_cell_{p}_{j}"), pivot)
                for i in self.predictors:
                    cell = col(f"_cell_{i}_{j}")
                    factor = col(f"_cell_{i}_{p}")
                    updates[f"_cell_{i}_{j}"] = (
                        ratio if i == p else cell - factor * ratio
                    )
            solved_df = solved_df.withColumns(updates)
        return solved_df

    def _pairs(self) -> list[tuple[int, int]]:
        return list(combinations_with_replacement((0, *self.predictors), 2))
