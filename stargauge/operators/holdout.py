"""Holdout splits in which a model fitted on the training set can score every held-out row."""

import operator
from collections.abc import Sequence
from fractions import Fraction
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.operators.joins import lookup, stack
from stargauge.operators.sampling import SampleSpec, flag_sampled, with_hash_buckets
from stargauge.sources.schemas import PAIR, RATING_COLUMNS
from stargauge.sources.scratch import materialize

VALIDATION_SAMPLE_SPEC = SampleSpec(seed=1, fraction=Fraction(1, 10))
TEST_SAMPLE_SPEC = SampleSpec(seed=1986, fraction=Fraction(1, 5))
SAMPLE_SPECS = (VALIDATION_SAMPLE_SPEC, TEST_SAMPLE_SPEC)

UNSEEN_FLAGS = {"user_id": "new_user", "item_id": "new_item", "genres": "new_genres"}


def find_unseen_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return key values that occur only in ``held_out`` rows, with flags identifying the key."""
    key_flags = [(F.grouping(key) == 0).alias(UNSEEN_FLAGS[key]) for key in keys]
    key_values = df.groupingSets([[key] for key in keys], *keys).agg(
        F.bool_and("held_out").alias("held_out"), *key_flags
    )
    return key_values.where(F.col("held_out")).drop("held_out")


def union_split_keys(
    held_out: DataFrame, training: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union the key columns of both splits, adding a ``held_out`` flag."""
    return stack(
        {True: held_out.select(*keys), False: training.select(*keys)}, "held_out"
    )


def flag_unseen(
    candidates: DataFrame,
    split_keys: DataFrame,
    keys: Sequence[str],
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add one flag per key, marking candidates whose value is absent from the training set.

    Unseen values are far fewer than known ones, so joining to them is cheap. Null is treated as a
    regular value.
    """
    unseen = materialize(find_unseen_values(split_keys, keys))
    flagged = candidates
    for key in keys:
        unseen_for_key = unseen.where(F.col(UNSEEN_FLAGS[key])).select(
            key, UNSEEN_FLAGS[key]
        )
        flagged = lookup(
            flagged, unseen_for_key, key, null_safe=True, origin=origin or candidates
        )
    return flagged.fillna(False, [UNSEEN_FLAGS[key] for key in keys])


def flag_unscorable(
    candidates: DataFrame, training: DataFrame, genres: DataFrame
) -> DataFrame:
    """Add each candidate's ``genres`` and the flags ``new_user``, ``new_item``, ``new_genres``."""
    candidate_items = (
        candidates.select("item_id").distinct().join(genres, "item_id", "left")
    )
    training_items = (
        training.select("item_id").distinct().join(genres, "item_id", "left")
    )
    flagged_items = materialize(
        flag_unseen(
            candidate_items,
            union_split_keys(candidate_items, training_items, ["genres"]),
            ["genres"],
        )
    )
    flagged = flag_unseen(
        candidates, union_split_keys(candidates, training, PAIR), PAIR
    )
    return lookup(flagged, flagged_items, "item_id", origin=candidates)


def is_cold(keys: Sequence[str] = tuple(UNSEEN_FLAGS)) -> Column:
    """Return a predicate for cold-start rows, where any of the keys is flagged as unseen."""
    return reduce(operator.or_, (F.col(UNSEEN_FLAGS[key]) for key in keys))


class Holdout:
    """A single holdout sample of hash-bucketed ratings.

    A sampled row is warm if its user and item also occur in the training set. If each item has one
    genre string, a warm row's genres always occur there too. List any key that can vary between an
    item's rows in ``more_keys``.
    """

    def __init__(
        self,
        bucketed: DataFrame,
        sample_spec: SampleSpec,
        origin: DataFrame | None = None,
        more_keys: Sequence[str] = (),
    ):
        self._origin = origin or bucketed
        self._keys = [*PAIR, *more_keys]
        self._sides = flag_sampled(bucketed, sample_spec, more_keys).withColumnRenamed(
            "drawn", "held_out"
        )
        self.drawn = self._sides.where(F.col("held_out")).select(*bucketed.columns)
        self.undrawn = self._sides.where(~F.col("held_out")).select(*bucketed.columns)

    @property
    def warm(self) -> DataFrame:
        """The sampled rows that a model fitted on the remaining rows can score."""
        return self._checked.where(~is_cold(self._keys)).select(*self.drawn.columns)

    @property
    def cold(self) -> DataFrame:
        """The sampled rows with a key value that is absent from the training set."""
        return self._checked.where(is_cold(self._keys)).select(*self.drawn.columns)

    @cached_property
    def _checked(self) -> DataFrame:
        return materialize(
            flag_unseen(self.drawn, self._sides, self._keys, self._origin)
        )


class Splits:
    """The two nested holdout splits of an analysis, each computed lazily.

    Ratings are split into ``dev`` and ``validation``, with cold-start rows moved back to ``dev`` so
    that none are lost. ``dev`` is split into ``train`` and ``test``, with cold-start rows going to
    ``dropped``. Every split has the rating columns and any ``more_keys`` (see :class:`Holdout`).
    """

    def __init__(
        self,
        ratings: DataFrame,
        validation_spec: SampleSpec = VALIDATION_SAMPLE_SPEC,
        test_spec: SampleSpec = TEST_SAMPLE_SPEC,
        more_keys: Sequence[str] = (),
    ):
        self._ratings = ratings
        self._validation_draw = validation_spec
        self._test_draw = test_spec
        self._more_keys = more_keys
        self._columns = [*RATING_COLUMNS, *more_keys]

    @cached_property
    def origin(self) -> DataFrame:
        """All ratings with hash buckets. The splits are random subsets with the same hot keys."""
        sample_specs = self._validation_draw, self._test_draw
        return with_hash_buckets(self._ratings, *sample_specs, keep=self._more_keys)

    @property
    def dev(self) -> DataFrame:
        """All ratings not in ``validation``, used to fit the final model."""
        return self._ticketed_dev.select(*self._columns)

    @property
    def never_drawn(self) -> DataFrame:
        """The rows of ``dev`` that were not sampled for validation."""
        return self._outer.undrawn.select(*self._columns)

    @property
    def returned(self) -> DataFrame:
        """The cold-start rows that were sampled for validation and moved back to ``dev``."""
        return self._outer.cold.select(*self._columns)

    @property
    def validation(self) -> DataFrame:
        """The ratings held out to evaluate the final model."""
        return self._outer.warm.select(*self._columns)

    @property
    def train(self) -> DataFrame:
        """The rows of ``dev`` on which candidate models are fitted."""
        return self._inner.undrawn.select(*self._columns)

    @property
    def test(self) -> DataFrame:
        """The rows of ``dev`` on which candidate models are compared."""
        return self._inner.warm.select(*self._columns)

    @property
    def dropped(self) -> DataFrame:
        """The cold-start rows that were sampled for ``test`` and excluded from it."""
        return self._inner.cold.select(*self._columns)

    @property
    def drawn_for_test(self) -> DataFrame:
        """``test`` and ``dropped`` combined. Saves a pass when scoring skips cold-start rows."""
        return self._inner.drawn.select(*self._columns)

    @property
    def _ticketed_dev(self) -> DataFrame:
        return self._outer.undrawn.unionByName(self._outer.cold)

    @cached_property
    def _outer(self) -> Holdout:
        return Holdout(self.origin, self._validation_draw, more_keys=self._more_keys)

    @cached_property
    def _inner(self) -> Holdout:
        return Holdout(
            self._ticketed_dev, self._test_draw, self.origin, self._more_keys
        )
