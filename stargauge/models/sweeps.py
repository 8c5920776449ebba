"""Fit and score the bias model over a grid of regularization strengths in a fixed number of passes.

The first effect needs only one residual sum per key for all strengths. Later effects depend on the
regularized effects before them, so their tables hold an array with one sum per strength, computed
in a single aggregation. The number of passes therefore depends on the terms, not on the grid size.
Per-user arrays are larger than the ratings, so large sweeps compute them in the task that uses them.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stargauge.functions.numeric import sum_columns, double, map_lookup
from stargauge.models.bias import Term, Terms, centre, overall_mean, rating_totals
from stargauge.operators import residuals
from stargauge.operators.dealing import DEALT_ROWS_PER_TASK, lookup_and_repartition
from stargauge.operators.joins import lookup, stack
from stargauge.operators.skew import (
    SHUFFLE_ROWS_PER_TASK,
    can_shuffle_without_salting,
    gather,
)
from stargauge.sources.scratch import materialize, materialize_with_metrics
from stargauge.sources.sizing import compute_task_count

STRENGTH_GRID = tuple(step / 4 for step in range(41))


@dataclass(frozen=True)
class Scenarios:
    """Defines one model for each of a few ``values`` of a ``column``, such as folds or years.

    A row is scored by the model for its own value. It is used to train every model for which
    ``trains(row_value, model_value)`` is true.
    """

    column: str
    values: Sequence[int]
    trains: Callable[[Column, Column], Column]

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row for every model it trains, setting ``column`` to the model's value."""
        renamed = df.withColumnRenamed(self.column, "_own")
        exploded = renamed.select(
            "*", F.posexplode(self._in_order()).alias("_model", self.column)
        )
        return exploded.where(self.trains(F.col("_own"), F.col(self.column))).drop(
            "_own"
        )

    def pack(self, sums: DataFrame, term: Term) -> DataFrame:
        """Pack a term's sums into one array of per-model statistics per key, null where missing."""
        stat_columns = [
            name
            for name in sums.columns
            if name in (term.support, f"sum_{term.name}", "mu")
        ]
        keys = sums.drop(self.column, *stat_columns).columns
        known = F.col("known")

        def make_entry(model: Column, stats: Column) -> Column:
            return F.struct(model.alias("model"), stats.alias("figures"))

        missing_models = F.array_except(self._in_order(), known["model"])
        entries = F.concat(
            known,
            F.transform(missing_models, lambda model: make_entry(model, F.lit(None))),
        )
        return materialize(
            sums.groupBy(keys)
            .agg(
                F.collect_list(
                    make_entry(F.col(self.column), F.struct(*stat_columns))
                ).alias("known")
            )
            .select(*keys, F.sort_array(entries)["figures"].alias(f"of_{term.name}"))
        )

    def unpack(self, df: DataFrame, term: Term) -> DataFrame:
        """Extract each replicated row's model statistics from the array built by :meth:`pack`."""
        model_stats = F.get(f"of_{term.name}", "_model").alias("_figures")
        return df.select("*", model_stats).select("*", "_figures.*").drop("_figures")

    def _in_order(self) -> Column:
        return F.lit(sorted(self.values)).cast("array<int>")


@dataclass(frozen=True)
class _PartitionedRows:
    """Training ``rows`` joined to the first term, in ``tasks`` partitions by ``term.key``."""

    rows: DataFrame
    term: Term
    tasks: int


@dataclass(frozen=True)
class GridModel:
    """The bias model fitted at every strength of a grid, optionally for several scenarios at once.

    If ``gathered`` holds the training rows partitioned by a term's key, that term's sums are
    recomputed within those partitions on each use.
    """

    grid: tuple[float, ...]
    sums: Mapping[Term, DataFrame]
    scenarios: Scenarios | None = None
    gathered: _PartitionedRows | None = None
    first_totals: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        terms: Terms,
        grid: Sequence[float] = STRENGTH_GRID,
        attributes: DataFrame | None = None,
        scenarios: Scenarios | None = None,
        origin: DataFrame | None = None,
    ) -> "GridModel":
        """Fit like :meth:`BiasModel.fit`, for all strengths and scenarios."""
        if not grid or min(grid) < 0:
            raise ValueError(
                "the grid needs at least one strength, and none may be negative"
            )
        first, *later_terms = terms
        totals = _aggregate_first_term(ratings, first.key, attributes, scenarios)
        sums = _rename_for_term(first, totals.drop("total"))
        model = cls(
            tuple(map(float, grid)), {first: sums}, scenarios, first_totals=totals
        )
        if (
            later_terms
            and model._rows_are_narrower
            and can_shuffle_without_salting(ratings, later_terms[0].key, origin)
        ):
            model = replace(
                model, gathered=model._gather(ratings, later_terms, origin or ratings)
            )
        for term in later_terms:
            sums = model.residual_sums(ratings, term, origin or ratings)
            sums = sums if model._is_in_place(term) else materialize(sums)
            model = replace(
                model, sums={**model.sums, term: _rename_for_term(term, sums)}
            )
        return model

    @classmethod
    def errors(
        cls,
        train: DataFrame,
        held_out: DataFrame,
        terms: Terms,
        grid: Sequence[float] = STRENGTH_GRID,
        attributes: DataFrame | None = None,
        origin: DataFrame | None = None,
    ) -> list[Row]:
        """Fit and score, returning each grid slot, its row count and the RMSE per term prefix."""
        columns = {"rating", *(term.key for term in terms)}
        train_columns, held_out_columns = (
            sorted(columns & set(df.columns)) for df in (train, held_out)
        )
        if len(terms) in (2, 3) and train_columns == held_out_columns:
            combined = stack(
                {
                    False: train.select(train_columns),
                    True: held_out.select(train_columns),
                },
                "held_out",
            )
            if can_shuffle_without_salting(combined, terms[1].key, origin):
                model = cls.fit(train, terms[:1], grid, attributes)
                return model._errors_with(terms[1:], combined, origin).collect()
        model = cls.fit(train, terms, grid, attributes, origin=origin)
        rmse_exprs = (
            prediction_rmse(terms[:length]) for length in range(len(terms) + 1)
        )
        results = (
            model.score(held_out, origin)
            .groupBy("slot")
            .agg(F.count("*"), *rmse_exprs)
            .collect()
        )
        model.release()
        return results

    def _errors_with(
        self, later_terms: Terms, combined: DataFrame, origin: DataFrame | None
    ) -> DataFrame:
        """Fit one or two ``later_terms`` and score the ``held_out`` rows in a single pass.

        A third effect shifts every error in its group by the same amount, so the squared errors can
        be derived from the group's mean error and sum of squared deviations without retaining rows.
        """
        (first,), (second, *third), totals = self.sums, later_terms, self.first_totals
        group_key = third[0].key if third else "_all"
        df = combined if third else combined.withColumn(group_key, F.lit(True))
        lookup_table = totals.select(
            first.key, "n", "total", *({group_key} - set(df.columns))
        )
        n_partitions = compute_task_count(
            combined.sparkSession, combined.count(), DEALT_ROWS_PER_TASK
        )
        unused_columns = list({first.key} - {second.key, group_key})
        partitioned = lookup_and_repartition(
            df,
            lookup_table,
            first.key,
            second.key,
            n_partitions,
            first.null_is_group,
            origin,
            unused_columns,
        )
        mu = totals.agg(F.first("mu")).first()[0]
        grouping_kwargs = {
            "key": second.key,
            "null_is_group": second.null_is_group,
            "group": group_key,
        }
        totals_schema = StructType.fromDDL(residuals.GRID_TOTALS)
        partial_totals = partitioned.in_each_task(
            partial(residuals.grid_totals, mu=mu, grid=self.grid, **grouping_kwargs),
            StructType([StructType(partitioned.fields)[group_key], *totals_schema]),
        )
        mean_errors = [F.col("mean_error")]
        for term in third:
            window = Window.partitionBy(group_key, "slot")
            n = F.sum("n").over(window)
            strength = F.lit(list(self.grid))[F.col("slot")]
            effect = F.try_divide(F.sum("residual_sum").over(window), n + strength)
            is_known = (n > 0) & (F.isnotnull(group_key) | term.null_is_group)
            partial_totals = partial_totals.withColumns(
                {term.effect: effect, "_known": is_known}
            ).where("_known")
            mean_errors.append(F.col("mean_error") - F.col(term.effect))
        sse_exprs = [
            F.col("spread") + F.col("n_errors") * error * error for error in mean_errors
        ]
        n_scored = F.sum("n_scored")
        rmse_exprs = (
            F.sqrt(F.sum(sse) / n_scored)
            for sse in ("squares_0", "squares_1", *sse_exprs)
        )
        return (
            partial_totals.where(F.col("n_scored") > 0)
            .groupBy("slot")
            .agg(n_scored, *rmse_exprs)
        )

    def release(self) -> None:
        """Unpersist any cached training rows. The model still works, but has to recompute them."""
        if self.gathered:
            self.gathered.rows.unpersist()

    def score(self, df: DataFrame, origin: DataFrame | None = None) -> DataFrame:
        """Return rows whose keys are all known, with effects, once per ``slot`` and ``lambda``.

        Callers should aggregate the result: rows explode only after the last join, in one stage.
        """
        strengths = F.posexplode(F.expr(f"array({', '.join(map(_sql, self.grid))})"))
        effects = {
            term.effect: F.expr(self._effect(term, "slot", "lambda"))
            for term in self.sums
        }
        joined = self._attach(df, list(self.sums), "inner", origin or df)
        return joined.select("*", strengths.alias("slot", "lambda")).withColumns(
            effects
        )

    def residual_sums(
        self, ratings: DataFrame, term: Term, origin: DataFrame
    ) -> DataFrame:
        """Sum this model's training residuals at each strength, grouped by the key of ``term``.

        Ratings are replicated per scenario only after their last shuffle.
        """
        materialized_terms = [
            fitted_term
            for fitted_term in self.sums
            if not self._is_in_place(fitted_term)
        ]
        if self.gathered:
            df = self._attach_packed(self.gathered.rows, materialized_terms[1:], origin)
        else:
            df = self._attach_packed(ratings, materialized_terms, origin)
            df = gather(df, [term.key], origin) if self._rows_are_narrower else df
        if self.scenarios:
            df = reduce(
                self.scenarios.unpack, materialized_terms, self.scenarios.repeat(df)
            )
        for fitted_term in filter(self._is_in_place, self.sums):
            df = self._meet(df, fitted_term, "left")
        residual_exprs = (
            " - ".join(
                [
                    "rating - mu",
                    *(self._effect(t, slot, _sql(strength)) for t in self.sums),
                ]
            )
            for slot, strength in enumerate(self.grid)
        )
        sums = F.expr(
            f"array({', '.join(f'sum({residual})' for residual in residual_exprs)})"
        )
        by_key = df.groupBy(self._keys(term))
        return by_key.agg(F.count("*").alias("n"), sums.alias("residual_sum"))

    @property
    def _rows_are_narrower(self) -> bool:
        """Whether a training row is smaller than the next term's residual sums."""
        return len(self.sums) == 1 and bool(self.scenarios or len(self.grid) > 2)

    def _is_in_place(self, term: Term) -> bool:
        return self.gathered is not None and term == self.gathered.term

    def _gather(
        self, ratings: DataFrame, later_terms: list[Term], origin: DataFrame
    ) -> _PartitionedRows:
        n_rows = ratings.count() * (len(self.scenarios.values) if self.scenarios else 1)
        # Spark does not treat a single partition as hash-partitioned by a key.
        n_partitions = max(
            compute_task_count(ratings.sparkSession, n_rows, SHUFFLE_ROWS_PER_TASK), 2
        )
        joined = self._attach_packed(ratings, list(self.sums), origin)
        keys = [term.key for term in later_terms] + (
            [self.scenarios.column] if self.scenarios else []
        )
        unused_columns = set(ratings.columns) - {"rating", *keys}
        partitioned = joined.drop(*unused_columns).repartition(
            n_partitions, later_terms[0].key
        )
        if len(later_terms) > 1:
            # Spark only reuses a cached table's partitioning once the cache is materialized.
            partitioned.persist(StorageLevel.DISK_ONLY).count()
        return _PartitionedRows(partitioned, later_terms[0], n_partitions)

    def _attach_packed(
        self, df: DataFrame, terms: list[Term], origin: DataFrame
    ) -> DataFrame:
        for term in terms:
            sums = self.sums[term]
            lookup_table = self.scenarios.pack(sums, term) if self.scenarios else sums
            df = lookup(df, lookup_table, term.key, "left", term.null_is_group, origin)
        return df

    def _attach(
        self, df: DataFrame, terms: list[Term], how: str, origin: DataFrame
    ) -> DataFrame:
        for term in terms:
            if self._is_in_place(term):
                df = self._meet(
                    df.repartition(self.gathered.tasks, term.key), term, how
                )
            else:
                join_keys = self._keys(term)
                df = lookup(
                    df, self.sums[term], join_keys, how, term.null_is_group, origin
                )
        return df

    def _meet(self, df: DataFrame, term: Term, how: str) -> DataFrame:
        """Join rows co-partitioned with ``gathered`` to the term's sums without a shuffle."""
        aliases = {name: f"_fitted_{name}" for name in self._keys(term)}
        key = F.col(term.key)
        fitted_key = F.col(aliases[term.key])
        condition = (
            key.eqNullSafe(fitted_key) if term.null_is_group else key == fitted_key
        )
        if self.scenarios:
            # An equality predicate would become a second join key and reshuffle both sides.
            scenario = F.col(aliases[self.scenarios.column])
            condition &= F.col(self.scenarios.column).between(scenario, scenario)
        sums = self.sums[term].withColumnsRenamed(aliases).hint("merge")
        return df.join(sums, condition, how).drop(*aliases.values())

    def _keys(self, term: Term) -> list[str]:
        """Return the key columns, highest cardinality first, which Spark sorts much faster."""
        return [term.key, self.scenarios.column] if self.scenarios else [term.key]

    def _effect(self, term: Term, slot: int | str, strength: str) -> str:
        """Return a joined term's effect as SQL, which is faster to build in bulk than Columns."""
        index = "" if term == next(iter(self.sums)) else f"[{slot}]"
        return f"sum_{term.name}{index} / ({term.support} + {strength})"


def prediction_error(terms: Terms) -> Column:
    """Return the rating minus the mean and the given effects, for :meth:`GridModel.score` rows."""
    return F.col("rating") - sum_columns(
        [F.col("mu"), *(F.col(term.effect) for term in terms)]
    )


def prediction_rmse(terms: Terms) -> Column:
    """Return the RMSE aggregate of :func:`prediction_error`, which is never null in scored rows."""
    return F.sqrt(
        F.sum(prediction_error(terms) * prediction_error(terms)) / F.count("*")
    )


def _aggregate_first_term(
    ratings: DataFrame,
    key: str,
    attributes: DataFrame | None,
    scenarios: Scenarios | None,
) -> DataFrame:
    """Return each key's count, total, residual sum and attributes, with its model's mean ``mu``."""

    def with_attributes(totals: DataFrame) -> DataFrame:
        return totals if attributes is None else totals.join(attributes, key, "left")

    if scenarios:
        totals = (
            scenarios.repeat(rating_totals(ratings, key, scenarios.column))
            .groupBy(key, scenarios.column)
            .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        )
        materialized = materialize(with_attributes(totals))
        means = dict(
            materialized.groupBy(scenarios.column).agg(overall_mean()).collect()
        )
        mu = map_lookup(F.col(scenarios.column), means).cast("double")
    else:
        totals = rating_totals(ratings, key)
        materialized, metrics = materialize_with_metrics(
            with_attributes(totals), mu=overall_mean()
        )
        mu = double(metrics["mu"])
    return centre(materialized.withColumn("mu", mu), F.col("mu"))


def _rename_for_term(term: Term, sums: DataFrame) -> DataFrame:
    return sums.withColumnsRenamed(
        {"n": term.support, "residual_sum": f"sum_{term.name}"}
    )


def _sql(strength: float) -> str:
    return f"{strength!r}D"
