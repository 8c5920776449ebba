from fractions import Fraction

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stargauge.operators.holdout import Splits, flag_unscorable
from stargauge.operators.ordering import MAX_COLLECTED_ROWS
from stargauge.operators.sampling import SampleSpec, stratified_sample
from stargauge.session import create_local_df
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.made_up import NEW_YEAR, create_ratings_df

RATING_STRATEGY = st.tuples(
    st.integers(-2, 6),
    st.integers(0, 4),
    st.sampled_from([-1, 0.5, 3, 3.5, 5, 10]),
    st.sampled_from([None, NEW_YEAR]),
)


@given(
    st.lists(RATING_STRATEGY, min_size=20, max_size=90),
    st.fractions(0, 1, max_denominator=10),
)
@example([(1, 1, 4, None)] * 30, Fraction(1, 10))
@example([(1, 1, 1, None), (2, 2, 5, None)], Fraction(1, 5))
@example([(user, 1, user % 4, None) for user in range(40)], Fraction(1))
def test_stratified_sample_takes_first_rows_of_each_stratum(spark, rows, fraction):
    spec = SampleSpec(7, fraction)
    sample = stratified_sample(create_ratings_df(spark, rows), spec)
    assert_same_rows(sample, brute_force.sample(rows, spec))


def test_sampling_is_exact_with_continuous_ratings_and_many_duplicates(shuffling):
    distinct_rows = [
        (n % 997, n, n / 7919, None) for n in range(MAX_COLLECTED_ROWS + 100)
    ]
    rows = distinct_rows + [(4, 4, 2.0, NEW_YEAR)] * 25_000
    spec = SampleSpec(3, Fraction(1, 2))

    sample = stratified_sample(create_ratings_df(shuffling, rows).repartition(5), spec)
    assert_same_rows(sample, brute_force.sample(rows, spec))


def test_sample_spec_converts_fraction_exactly_and_validates_range():
    assert SampleSpec(1, 0.1).fraction * 30 == 3
    with pytest.raises(ValueError):
        SampleSpec(1, 1.5)


def test_splits_preserve_all_rows_and_hold_out_only_scorable_rows(tiny):
    splits = Splits(tiny.ratings.orderBy(F.desc("item_id")))

    assert_same_rows(splits.dev.union(splits.validation), tiny.ratings)
    assert_same_rows(splits.train.union(splits.test).union(splits.dropped), splits.dev)
    assert not splits.returned.isEmpty() and not splits.dropped.isEmpty()
    for holdout, training in [
        (splits.validation, splits.dev),
        (splits.test, splits.train),
    ]:
        holdout = holdout.toPandas()
        training = training.toPandas()
        assert set(holdout.user_id) <= set(training.user_id)
        assert set(holdout.item_id) <= set(training.item_id)


def test_flag_unscorable_checks_keys_independently_and_matches_null_genres(spark):
    training = create_ratings_df(spark, [(1, 10, 4), (2, 20, 3), (2, 99, 3)])
    genres = create_local_df(
        spark, [(10, "A"), (20, "B"), (30, "a")], "item_id bigint, genres string"
    )
    candidates = create_ratings_df(
        spark, [(1, 20, 1), (3, 98, 1), (3, 98, 1), (1, 30, 1)]
    )

    flagged = flag_unscorable(candidates, training, genres)
    assert_same_rows(
        flagged.select("item_id", "new_user", "new_item", "new_genres"),
        [
            (20, False, False, False),
            (30, False, True, True),
            *[(98, True, True, False)] * 2,
        ],
    )
