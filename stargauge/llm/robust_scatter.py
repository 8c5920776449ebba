"""Regularised minimum covariance determinant (MCD) estimates for any number of groups.

A concentration step (C-step; Rousseeuw and Van Driessen, 1999) refits a group to the points nearest
to its previous estimate, which lowers the determinant. As in Boudt et al. (2020), the scatter is
shrunk towards a target, here the pooled estimate of all points. Shrinkage decreases as the group
grows, so one formula covers all group sizes. Matrix algebra runs per row, as column expressions.
"""

import math
import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from stargauge.llm import chi_square
from stargauge.operators.joins import Lookup
from stargauge.operators.ordering import sum_preceding_rows
from stargauge.sources.scratch import materialize, materialize_with_metrics, release

MAX_STEPS = 50
# A group has converged when a step lowers its log determinant by no more than this.
TOLERANCE = 0.001
# Distances are ranked in log-spaced bins, this many per factor of e. Distances in one bin tie.
BINS_PER_LOG_UNIT = 4096
# Interquartile range of the standard normal distribution.
NORMAL_IQR = 1.349


@dataclass(frozen=True)
class RobustScatter:
    """Robust centre and scatter, fit to the ``support`` fraction of each group's distinct points.

    A point is a row of ``group, x, noise``, where ``x`` has ``size`` dimensions and ``noise`` holds
    the measurement variance of each. A group's typical noise, ``floor``, is added to its scatter
    matrix to keep it non-singular when most points coincide. The pooled estimate acts as a prior
    worth ``prior_weight`` additional points.
    """

    size: int
    support: float = 0.75
    prior_weight: float = 100.0
    max_steps: int = MAX_STEPS

    def fit(self, points: DataFrame) -> DataFrame:
        """Return ``group, centre, scatter, floor, inverse, log_det, converged`` for each group.

        Matrices are flattened in row-major order.
        """
        points = materialize(points.select("group", "x", "noise").distinct())
        pooled = materialize(
            points.withColumn("group", F.lit(0).cast("long")).distinct()
        )
        pooled_estimate = self._converge(pooled, self._from_quartiles(pooled), 0.0)
        if (prior := pooled_estimate.first()) is None:
            return pooled_estimate
        estimates = self._converge(points, prior, self.prior_weight)
        release(points, pooled)
        return estimates.withColumn(
            "converged", F.col("converged") & F.lit(prior.converged)
        )

    def with_distance(self, df: DataFrame) -> DataFrame:
        """Add the ``squared`` Mahalanobis distance to points already joined to their estimates.

        If a point's noise exceeds its group's noise floor, the excess is added to the scatter.
        """

        def inflated_entry(i: int, j: int) -> str:
            excess = f" + greatest(noise[{i}] - floor[{i}], 0)" if i == j else ""
            return f"scatter[{i * self.size + j}]{excess}"

        inverted = self._inverted(self._matrix(inflated_entry))
        return self._with_squared(df.drop("inverse", "log_det").select("*", inverted))

    def _from_quartiles(self, points: DataFrame) -> Row:
        """Compute an initial ``centre, scatter`` from the medians and interquartile ranges."""

        def scatter_entry(i: int, j: int) -> str:
            variance = f"pow((q{i}[2] - q{i}[0]) / {NORMAL_IQR}, 2) + floor[{i}]"
            return f"coalesce({variance}, 1)" if i == j else "0D"

        # Rounding keeps cardinality low, so exact quartiles need little memory.
        quartiles = (
            "percentile(round(x[{0}], 3), array(0.25, 0.5, 0.75)) AS q{0}".format
        )
        centre = self._vector(lambda i: f"coalesce(q{i}[1], 0)")
        summary = points.selectExpr(self._floor(), *map(quartiles, range(self.size)))
        return (
            summary.selectExpr(centre, self._matrix(scatter_entry))
            .toDF("centre", "scatter")
            .first()
        )

    def _converge(
        self, points: DataFrame, prior: Row, prior_weight: float
    ) -> DataFrame:
        """Run C-steps on all groups, using ``prior`` as initial estimate and shrinkage target."""
        initial = (
            points.select("group")
            .distinct()
            .withColumn("scatter", F.lit(prior.scatter))
        )
        initial = initial.select(
            "*", F.lit(prior.centre).alias("centre"), self._inverted("scatter")
        )
        estimates, metrics = materialize_with_metrics(
            initial.withColumn("log_det", F.lit(math.inf)), n=F.count("*")
        )
        join_strategy = Lookup.choose(
            points.select("group"), metrics["n"] * 8 * (self.size + 2) ** 2
        )
        for _ in range(self.max_steps):
            distances = self._with_squared(
                join_strategy.join(points, estimates, "inner")
            )
            refitted, metrics = materialize_with_metrics(
                self._refit(self._weigh(distances, join_strategy), prior, prior_weight),
                moving=F.count_if(~F.col("converged")),
            )
            release(estimates)
            estimates = refitted
            if not metrics["moving"]:
                return estimates
        message = (
            f"{metrics['moving']} estimates did not converge in {self.max_steps} steps"
        )
        warnings.warn(message, RuntimeWarning, stacklevel=3)
        return estimates

    def _weigh(self, distances: DataFrame, join_strategy: Lookup) -> DataFrame:
        """Assign ``weight`` 1 to the nearest ``support`` fraction of each group's points.

        Points in the boundary bin get a fractional weight.
        """
        binned = distances.withColumn(
            "bin", F.floor(F.log1p("squared") * BINS_PER_LOG_UNIT)
        )
        support_size = self.support * F.sum("count").over(Window.partitionBy("group"))
        remaining = support_size - sum_preceding_rows(
            F.col("count"), ["group"], ["bin"]
        )
        boundary_bins = (
            binned.groupBy("group", "bin")
            .count()
            .select(
                "group",
                F.col("bin").alias("edge"),
                (remaining / F.col("count")).alias("share"),
            )
            .where("share > 0 AND share <= 1")
        )
        weight = F.expr(
            "CASE WHEN bin < edge THEN 1 WHEN bin = edge THEN share ELSE 0 END"
        )
        return join_strategy.join(binned, boundary_bins, "inner").withColumn(
            "weight", weight
        )

    def _refit(self, weighted: DataFrame, prior: Row, prior_weight: float) -> DataFrame:
        """Estimate each group's weighted centre and scatter, shrunk towards the prior."""
        offsets = [f"(x[{i}] - {mean!r}D)" for i, mean in enumerate(prior.centre)]
        terms = {f"m{i}": offset for i, offset in enumerate(offsets)}
        terms |= {f"m{i}_{j}": f"{offsets[i]} * {offsets[j]}" for i, j in self._pairs()}
        moments = weighted.groupBy("group").agg(
            F.max("log_det").alias("before"),
            (F.sum("weight") / (F.sum("weight") + prior_weight)).alias("own"),
            F.expr(self._floor()),
            *(
                F.expr(f"sum(weight * {term}) / sum(weight) AS {name}")
                for name, term in terms.items()
            ),
        )
        # Trimming normal data underestimates the covariance by this known factor.
        cutoff = chi_square.quantile(self.support, self.size)
        consistency_factor = self.support / chi_square.cdf(cutoff, self.size + 2)

        def scatter_entry(i: int, j: int) -> str:
            covariance = f"{consistency_factor!r}D * (m{min(i, j)}_{max(i, j)} - own * m{i} * m{j})"
            floor = f" + floor[{i}]" if i == j else ""
            return f"own * ({covariance}{floor}) + (1 - own) * {prior.scatter[i * self.size + j]!r}D"

        refitted = moments.selectExpr(
            "group",
            self._vector(lambda i: f"{prior.centre[i]!r}D + own * m{i}") + " AS centre",
            self._matrix(scatter_entry) + " AS scatter",
            "floor",
            "before",
        )
        converged = (F.col("before") - F.col("log_det") <= TOLERANCE).alias("converged")
        return (
            refitted.select("*", self._inverted("scatter"))
            .select("*", converged)
            .drop("before")
        )

    def _with_squared(self, df: DataFrame) -> DataFrame:
        offsets = (f"x[{i}] - centre[{i}] AS d{i}" for i in range(self.size))
        format_term = "{2} * inverse[{3}] * d{0} * d{1}".format
        terms = (
            format_term(i, j, 1 + (i < j), i * self.size + j) for i, j in self._pairs()
        )
        return df.selectExpr("*", *offsets).withColumn(
            "squared", F.expr(" + ".join(terms))
        )

    def _inverted(self, matrix: str) -> Column:
        """Compute the ``inverse, log_det`` of a positive definite matrix using Gauss-Jordan."""
        size = self.size

        def eliminate(state: Column, k: Column) -> Column:
            entries = state["inverse"]
            pivot = entries[k * (size + 1)]

            def update_entry(value: Column, index: Column) -> Column:
                row = (index / size).cast("int")
                column = index % size
                return (
                    F.when(row == k, F.when(column == k, 1).otherwise(value) / pivot)
                    .when(column == k, -value / pivot)
                    .otherwise(
                        value
                        - entries[row * size + k] * entries[k * size + column] / pivot
                    )
                )

            log_det = state["log_det"] + F.log(pivot)
            return F.struct(
                F.transform(entries, update_entry).alias("inverse"),
                log_det.alias("log_det"),
            )

        initial_state = F.expr(f"named_struct('inverse', {matrix}, 'log_det', 0D)")
        return F.inline(
            F.array(F.aggregate(F.lit(list(range(size))), initial_state, eliminate))
        )

    def _pairs(self) -> Iterator[tuple[int, int]]:
        return combinations_with_replacement(range(self.size), 2)

    def _floor(self) -> str:
        return self._vector(lambda i: f"exp(avg(ln(noise[{i}])))") + " AS floor"

    def _vector(self, entry: Callable[[int], str]) -> str:
        return f"array({', '.join(map(entry, range(self.size)))})"

    def _matrix(self, entry: Callable[[int, int], str]) -> str:
        return f"array({', '.join(entry(*divmod(idx, self.size)) for idx in range(self.size**2))})"
