"""Additive bias model: a rating is the global mean plus one effect for each of its keys.

Effects are fitted once, sequentially. Each is the sum of the residuals of its key's ``n`` ratings,
after subtracting the mean and earlier effects, divided by ``n + strength``. A regularization
strength of zero gives plain means; higher values shrink the effects of sparse keys towards zero.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stargauge.functions.numeric import sum_columns, double
from stargauge.operators import residuals
from stargauge.operators.dealing import (
    DEALT_ROWS_PER_TASK,
    Dealt,
    lookup_and_repartition,
)
from stargauge.operators.joins import lookup, union_all
from stargauge.operators.skew import can_shuffle_without_salting
from stargauge.operators.totals import aggregate_by_each_key
from stargauge.session import run_concurrently, create_local_df
from stargauge.sources import files, snapshots
from stargauge.sources.schemas import PAIR
from stargauge.sources.scratch import materialize, materialize_with_metrics, release
from stargauge.sources.sizing import is_broadcastable, compute_task_count


@dataclass(frozen=True)
class Term:
    """A model term, defined by its key column and its output effect column."""

    name: str
    key: str
    effect: str
    null_is_group: bool = False

    @property
    def support(self) -> str:
        """Name of the column in scored rows that holds this effect's training row count."""
        return f"n_{self.name}"


Terms = tuple[Term, ...]

ITEM = Term("item", "item_id", "b_i")
USER = Term("user", "user_id", "b_u")
# The whole genre string is one category, and films without one form a category of their own.
GENRES = Term("genres", "genres", "b_g", null_is_group=True)

MEAN_MODEL: Terms = ()
ITEM_MODEL: Terms = (ITEM,)
ITEM_USER_MODEL: Terms = (ITEM, USER)
FULL_MODEL: Terms = (ITEM, USER, GENRES)
MODEL_NAMES = {
    MEAN_MODEL: "mean",
    ITEM_MODEL: "item",
    ITEM_USER_MODEL: "item_user",
    FULL_MODEL: "item_user_genre",
}

NO_REGULARIZATION = 0.0
DEFAULT_STRENGTH = 3.0

_METADATA_FILE = "model.json"


def rating_totals(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate ratings by key into a count ``n`` and a sum ``total``. Both are additive."""
    return ratings.groupBy(*keys).agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )


def overall_mean() -> Column:
    """Return an aggregate expression for the mean rating over :func:`rating_totals` rows."""
    return F.try_divide(F.sum("total"), F.sum("n"))


def centre(totals: DataFrame, mu: Column) -> DataFrame:
    """Add a ``residual_sum`` column: the sum of each key's ratings, centred on ``mu``."""
    return totals.withColumn("residual_sum", F.col("total") - F.col("n") * mu)


def with_shrunk_effect(sums: DataFrame, term: Term, strength: float) -> DataFrame:
    """Add the term's regularized effect to a table of ``n`` and ``residual_sum``."""
    if strength < 0:
        raise ValueError(f"the strength cannot be negative: {strength}")
    return sums.withColumn(
        term.effect, F.col("residual_sum") / (F.col("n") + float(strength))
    )


@dataclass(frozen=True)
class BiasModel:
    """A fitted model. Each effect table has the term's key, ``n``, ``residual_sum`` and effect."""

    mu: float | None
    strength: float
    effects: Mapping[Term, DataFrame]

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        terms: Sequence[Term],
        strength: float = DEFAULT_STRENGTH,
        attributes: DataFrame | None = None,
    ) -> "BiasModel":
        """Fit one or more terms to valid ratings, scanning them at most once per term.

        ``attributes`` has one row per key of the first term, such as each item's ``genres``. Its
        columns are stored in the first effect table to avoid a separate join to the ratings.
        """
        first_term, *later_terms = terms
        totals = rating_totals(ratings, first_term.key)
        if attributes is not None:
            totals = totals.join(attributes, first_term.key, "left")
        model = cls.from_totals(totals, first_term, strength)
        for term_batch in batched(later_terms, 2):
            term, *next_terms = term_batch
            model, sums = model.extend(ratings, term, [t.key for t in next_terms])
            for term in next_terms:
                model = model._with_sums(term, sums[term.key])
        return model

    @classmethod
    def from_totals(
        cls, totals: DataFrame, term: Term = ITEM, strength: float = DEFAULT_STRENGTH
    ) -> "BiasModel":
        """Build a single-term model from :func:`rating_totals` output, without the raw ratings."""
        totals_df, metrics = materialize_with_metrics(totals, mu=overall_mean())
        effects = with_shrunk_effect(
            centre(totals_df, double(metrics["mu"])), term, strength
        )
        return cls(metrics["mu"], float(strength), {term: effects})

    @property
    def spark(self) -> SparkSession:
        """The session that the effect tables belong to."""
        return next(iter(self.effects.values())).sparkSession

    def reduced_to(self, terms: Terms) -> "BiasModel":
        """Restrict the model to a prefix of its terms. Later effects never change earlier ones."""
        return replace(self, effects={term: self.effects[term] for term in terms})

    def residual_sums(self, ratings: DataFrame, term: Term) -> DataFrame:
        """Count the training ratings and sum this model's residuals by another term's key."""
        return (
            self.attach(ratings)
            .groupBy(term.key)
            .agg(F.count("*").alias("n"), F.sum(self.residual()).alias("residual_sum"))
        )

    def extend(
        self, ratings: DataFrame, term: Term, keys: Sequence[str]
    ) -> tuple["BiasModel", dict[str, DataFrame]]:
        """Fit another term to the training ratings and aggregate the new residuals by each key.

        Each key's table has the row count ``n``, the count ``n_scored`` of rows with every effect,
        and their ``residual_sum``. When cheaper, all sums share one shuffle on the term's key.
        """
        (_, first_df), *later_effects = self.effects.items()
        needs_shuffle = keys or not is_broadcastable(first_df)
        if (
            needs_shuffle
            and not later_effects
            and term.key not in keys
            and can_shuffle_without_salting(ratings, term.key)
        ):
            sums = self._gathered_sums(ratings, term, [term.key, *keys])
            return self._with_sums(term, sums.pop(term.key)), sums

        residual = self.residual((*self.effects, term))
        aggs = {
            "n": F.count("*"),
            "n_scored": F.count(residual),
            "residual_sum": F.sum(residual),
        }
        model = self._with_sums(term, materialize(self.residual_sums(ratings, term)))
        return model, (
            aggregate_by_each_key(model.attach(ratings), keys, **aggs) if keys else {}
        )

    def _gathered_sums(
        self, df: DataFrame, term: Term, keys: list[str]
    ) -> dict[str, DataFrame]:
        """Compute the sums to :meth:`extend` a single-term model. ``keys[0]`` is the term's key."""
        ((first_term, table),) = self.effects.items()
        df = df.select(
            *(c for c in df.columns if c in (first_term.key, "rating", *keys))
        )
        lookup_df = table.select(
            first_term.key, first_term.effect, *(c for c in keys if c not in df.columns)
        )
        num_tasks = compute_task_count(
            self.spark, self._n_ratings(), DEALT_ROWS_PER_TASK
        )
        unused_cols = list({first_term.key} - set(keys))
        partitioned = lookup_and_repartition(
            df,
            lookup_df,
            first_term.key,
            term.key,
            num_tasks,
            first_term.null_is_group,
            unused=unused_cols,
        )
        params = {"mu": self.mu, "effect": first_term.effect, "strength": self.strength}
        key_fields = [StructType(partitioned.fields)[key] for key in keys]
        totals = partitioned.in_each_task(
            partial(
                residuals.key_totals,
                **params,
                keys=keys,
                null_is_group=term.null_is_group,
            ),
            StructType([*key_fields, *StructType.fromDDL(residuals.KEY_TOTALS)]),
        )
        all_totals = materialize(totals) if keys[1:] else totals

        def materialize_key_totals(key: str) -> DataFrame:
            key_totals = all_totals.where(F.col("_by") == keys.index(key))
            if key == term.key:
                return materialize(key_totals.select(key, "n", "residual_sum"))
            aggs = (
                F.sum(name).alias(name) for name in ("n", "n_scored", "residual_sum")
            )
            return materialize(key_totals.groupBy(key).agg(*aggs))

        tables = run_concurrently(
            self.spark, *(partial(materialize_key_totals, key) for key in keys)
        )
        release(all_totals)
        return dict(zip(keys, tables, strict=True))

    def _with_sums(self, term: Term, sums: DataFrame) -> "BiasModel":
        effects = with_shrunk_effect(
            sums.select(term.key, "n", "residual_sum"), term, self.strength
        )
        return replace(self, effects={**self.effects, term: effects})

    def _n_ratings(self) -> int:
        return next(iter(self.effects.values())).agg(F.sum("n")).first()[0] or 0

    def next_effect(self, ratings: DataFrame, term: Term) -> DataFrame:
        """Compute the effect table that adding ``term`` to this model would produce."""
        return with_shrunk_effect(
            self.residual_sums(ratings, term), term, self.strength
        )

    def attach(
        self,
        df: DataFrame,
        how: str = "left",
        attributes: DataFrame | None = None,
        packed: bool = False,
    ) -> DataFrame:
        """Join every effect, its support count and any missing attribute columns onto ``df``.

        An unknown key yields nulls, or drops the row with ``how="inner"``. The model stores the
        attributes of its training items; pass ``attributes`` again to cover new items too.

        ``packed`` greatly reduces shuffle size. However, it prevents column pruning, and Spark is
        not aware that the output is partitioned by user.
        """
        joined_df = df
        if attributes is not None:
            joined_df = lookup(df, attributes, next(iter(self.effects)).key)
        lookups = {}
        excluded_cols = {"total", "residual_sum", *joined_df.columns}
        for term, table in self.effects.items():
            lookups[term] = table.withColumnRenamed("n", term.support).drop(
                *excluded_cols - {term.key}
            )
            excluded_cols.update(lookups[term].columns)
        if packed and how == "left" and self._packing_pays(df):
            joined_df, lookups = self._attach_packed(joined_df, lookups)
        for term, lookup_df in lookups.items():
            joined_df = lookup(
                joined_df, lookup_df, term.key, how, term.null_is_group, origin=df
            )
        return joined_df

    def _attach_packed(
        self, df: DataFrame, lookups: dict[Term, DataFrame]
    ) -> tuple[DataFrame, dict[Term, DataFrame]]:
        """Join the first two lookup tables, and return the result and the tables left to join.

        A large attribute effect table is pre-joined to the first table to avoid a shuffle.
        """
        (_, first_df), (_, second_df), *later_lookups = lookups.items()
        remaining, fallback_cols = {}, {}
        for term, lookup_df in later_lookups:
            if is_broadcastable(lookup_df) or term.key in df.columns:
                remaining[term] = lookup_df
                continue
            first_df = lookup(
                first_df, lookup_df, term.key, null_safe=term.null_is_group
            )
            # Rows unmatched in the first table have no attribute, so they belong to the null group.
            is_null = F.isnull(term.key) & term.null_is_group
            for null_group_row in lookup_df.where(is_null).drop(term.key).collect():
                for name, value in null_group_row.asDict().items():
                    fallback_cols[name] = F.when(is_null, value).otherwise(F.col(name))
        return (
            self._packed(df, first_df, second_df).rows().withColumns(fallback_cols),
            remaining,
        )

    def prediction(
        self, terms: Terms | None = None, unknown: float | None = None
    ) -> Column:
        """Sum the mean and some or all joined effects, unclipped. ``unknown`` fills null effects."""
        selected_terms = self.effects if terms is None else terms
        effects = (F.coalesce(term.effect, double(unknown)) for term in selected_terms)
        return sum_columns([double(self.mu), *effects])

    def residual(self, terms: Terms | None = None) -> Column:
        """Return the rating minus :meth:`prediction`."""
        return F.col("rating") - self.prediction(terms)

    def predict(
        self,
        df: DataFrame,
        attributes: DataFrame | None = None,
        unknown: float | None = None,
        packed: bool = False,
    ) -> DataFrame:
        """Add the effects and ``prediction`` to every row. Unknown keys yield null by default."""
        joined_df = self.attach(df, attributes=attributes, packed=packed)
        return joined_df.withColumn("prediction", self.prediction(unknown=unknown))

    def predict_known(self, df: DataFrame) -> DataFrame:
        """Like :meth:`predict`, but keep only rows whose keys were all seen in training."""
        return self.attach(df, "inner").withColumn("prediction", self.prediction())

    def pair_residuals(self, ratings: DataFrame) -> DataFrame:
        """Compute the mean residual ``e`` per user-item pair, used to train downstream models."""
        if len(self.effects) == 2 and self._packing_pays(ratings):
            tables = [
                table.select(term.key, term.effect)
                for term, table in self.effects.items()
            ]
            columns = dict.fromkeys(
                [*PAIR, "rating", *(term.key for term in self.effects)]
            )
            effect_cols = [term.effect for term in self.effects]
            compute_means = partial(
                residuals.pair_means, mu=self.mu, effects=effect_cols
            )
            schema = ratings.select(*PAIR, double(None).alias("e")).schema
            return self._packed(ratings.select(*columns), *tables).in_each_task(
                compute_means, schema
            )
        pairs = self.attach(ratings).groupBy("user_id", "item_id")
        return pairs.agg(F.avg(self.residual()).alias("e"))

    def _packing_pays(self, df: DataFrame) -> bool:
        """Return whether joining a second effect requires a shuffle and has no hot keys."""
        second_effect = list(self.effects.items())[1:2]
        return any(
            not is_broadcastable(table) and can_shuffle_without_salting(df, term.key)
            for term, table in second_effect
        )

    def _packed(
        self, df: DataFrame, first_df: DataFrame, second_df: DataFrame
    ) -> Dealt:
        """Join ``df`` to the first two terms' tables, repartitioning by the second term's key."""
        first_term, second_term, *_ = self.effects
        num_tasks = compute_task_count(
            self.spark, max(df.count(), self._n_ratings()), DEALT_ROWS_PER_TASK
        )
        partitioned = lookup_and_repartition(
            df,
            first_df,
            first_term.key,
            second_term.key,
            num_tasks,
            first_term.null_is_group,
        )
        return partitioned.join(second_df, second_term.null_is_group)

    def coefficients(self) -> DataFrame:
        """Return all coefficients as one table: ``term, label, n, effect, lambda``."""
        schema = "term string, label string, n bigint, effect double"
        mean_df = create_local_df(
            self.spark, [("mu", None, self._n_ratings(), self.mu)], schema
        )
        effect_dfs = (
            table.select(
                F.lit(term.name).alias("term"),
                F.col(term.key).cast("string").alias("label"),
                "n",
                F.col(term.effect).alias("effect"),
            )
            for term, table in self.effects.items()
        )
        return union_all([mean_df, *effect_dfs]).withColumn(
            "lambda", F.lit(self.strength)
        )

    def save(self, path: str) -> None:
        """Publish the model atomically, so an interrupted run leaves no loadable partial model."""
        with snapshots.new_version(self.spark, path) as version_dir:
            self.write(version_dir)

    def write(self, path: str) -> None:
        """Write the model to a new directory, for example as a component of a larger model."""
        snapshots.write_parts(
            {term.name: table for term, table in self.effects.items()}, path
        )
        terms = [asdict(term) for term in self.effects]
        metadata = json.dumps({"mu": self.mu, "lambda": self.strength, "terms": terms})
        files.write_text(self.spark, files.join_path(path, _METADATA_FILE), metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BiasModel":
        """Load the latest model version published to ``path`` by :meth:`save`."""
        return cls.read(spark, snapshots.get_current_version(spark, path))

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "BiasModel":
        """Read a model from a directory written by :meth:`write`."""
        metadata = json.loads(
            files.read_text(spark, files.join_path(path, _METADATA_FILE))
        )
        terms = [Term(**fields) for fields in metadata["terms"]]
        effects = {
            term: spark.read.parquet(files.join_path(path, term.name)) for term in terms
        }
        return cls(metadata["mu"], metadata["lambda"], effects)
