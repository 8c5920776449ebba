import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from stargauge.functions.dates import utc_date, week_start
from stargauge.functions.hashing import poisson_weight, uniform
from stargauge.functions.numeric import is_finite, power_of_two_floor, root_mean_square
from stargauge.functions.text import genre_labels, release_year
from stargauge.session import create_local_df


def evaluate(spark, expression, dtype, values):
    df = create_local_df(spark, zip(values), f"x {dtype}")
    return [row[0] for row in df.select(expression).collect()]


def test_is_finite_handles_nan_infinity_and_null(spark):
    values = [0.0, -1e300, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, is_finite("x"), "double", values) == [True] * 2 + [
        False
    ] * 3 + [None]


def test_power_of_two_floor_is_exact_at_boundaries(spark):
    counts = [1, 2, 3, 7, 8, 2**53 - 1, 2**53, 2**63 - 1]
    expected = [1, 2, 2, 4, 8, 2**52, 2**53, 2**62]
    assert evaluate(spark, power_of_two_floor("x"), "bigint", counts) == expected


def test_root_mean_square_is_null_if_any_value_is_null(spark):
    rms = root_mean_square(F.col("x"))
    assert evaluate(spark, rms, "double", [3.0, -3.0]) == [3.0]
    assert evaluate(spark, rms, "double", [3.0, None]) == [None]


def test_genre_labels_are_trimmed_lowercased_and_deduplicated(spark):
    genres = [" Drama |drama||Space Opera", "ÉPIC|\tX", "", None]
    expected = [["drama", "space opera"], ["Épic", "\tx"], [], []]
    assert evaluate(spark, genre_labels("x"), "string", genres) == expected


def test_release_year_is_parsed_only_from_title_suffix(spark):
    titles = [
        "A (1780) B (2013)  ",
        "(1999) A",
        "A (1999)\u2028",
        "A (１９９９)",
        "A (19999)",
        None,
    ]
    assert evaluate(spark, release_year("x"), "string", titles) == [2013] + [None] * 5


def test_dates_ignore_the_session_time_zone(shuffling):
    timestamps = [
        datetime(2024, 1, 7, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 12, tzinfo=UTC),
    ]
    days = evaluate(shuffling, utc_date("x"), "timestamp", timestamps)
    weeks = evaluate(shuffling, week_start(utc_date("x")), "timestamp", timestamps)
    assert days == [date(2024, 1, 7), date(1969, 12, 31)]
    assert weeks == [date(2024, 1, 1), date(1969, 12, 29)]


def test_poisson_weights_have_unit_mean_and_variance(spark):
    weight = poisson_weight(uniform("id"))
    moments = spark.range(100_000).agg(F.avg(weight), F.var_pop(weight)).first()
    assert tuple(moments) == pytest.approx((1, 1), abs=0.02)
