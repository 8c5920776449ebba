"""End-to-end tests for jobs that read text files or zip archives. All input is synthetic."""

import hashlib
import math
import random
from fractions import Fraction

import numpy as np
import pandas as pd

from stargauge import cli
from stargauge.models.bias import BiasModel
from stargauge.models.sweeps import STRENGTH_GRID
from stargauge.plans.report import get_error_curves, write_report_from_files
from stargauge.queries import jobs
from stargauge.sources.snapshots import read_table
from tests.comparison import assert_same_rows
from tests.made_up import zipped

KEYS = ["item", "user", "genres"]


def split_holdout(df, seed, share):
    """Return the sampled rows (excluding cold-start rows) and the unsampled rows."""
    boundaries = np.unique(np.quantile(df.rating, [0, 0.25, 0.5, 0.75, 1]))[1:-1]
    hash_keys = (f"{seed}:{row.user}:{row.item}".encode() for row in df.itertuples())
    sorted_df = df.assign(
        band=np.searchsorted(boundaries, df.rating),
        md5=[hashlib.md5(key).hexdigest() for key in hash_keys],
    ).sort_values(["md5", "rating", "time", "genres"])
    strata = sorted_df.groupby("band").rating
    is_sampled = strata.cumcount() < strata.transform(
        lambda stratum: math.ceil(share * len(stratum))
    )
    sampled = sorted_df[is_sampled]
    unsampled = sorted_df[~is_sampled]
    return (
        sampled[sampled[KEYS].isin(unsampled[KEYS].to_dict("list")).all(axis=1)],
        unsampled,
    )


def error(train, test, keys, strength):
    train_resid = train.rating - train.rating.mean()
    test_resid = test.rating - train.rating.mean()
    for key in keys:
        groups = train_resid.groupby(train[key])
        effects = groups.sum() / (groups.size() + strength)
        train_resid = train_resid - train[key].map(effects)
        test_resid = test_resid - test[key].map(effects)
    return math.sqrt(np.mean(test_resid.to_numpy() ** 2))


def analysis(rows):
    def tune_strength(training, holdout, keys):
        curve = [
            (strength, error(training, holdout, keys, strength))
            for strength in STRENGTH_GRID
        ]
        return min(curve, key=lambda point: round(point[1], 9))

    ratings = pd.DataFrame(rows, columns=["user", "item", "rating", "time", "genres"])
    validation, _ = split_holdout(ratings, 1, Fraction(1, 10))
    dev = ratings.drop(validation.index)
    test, train = split_holdout(dev, 1986, Fraction(1, 5))
    return [
        ("mean", None, error(train, test, [], 0)),
        ("item", 0, error(train, test, KEYS[:1], 0)),
        ("item_user", 0, error(train, test, KEYS[:2], 0)),
        ("item_user_tuned", *tune_strength(train, test, KEYS[:2])),
        ("item_user_genre_tuned", *tune_strength(train, test, KEYS)),
        ("final", *tune_strength(dev, validation, KEYS)),
    ]


def generate_ratings(rng, n):
    return [
        (rng.randrange(25), rng.randrange(40), rng.randint(1, 5), 0) for _ in range(n)
    ]


def to_delimited_text(rows):
    return "\n".join("::".join(map(str, row)) for row in rows)


def test_pool_keeps_per_archive_genres_and_picks_up_new_archive_on_rerun(
    spark, tmp_path
):
    rng, output = random.Random(3), f"{tmp_path}/out"
    (folder := tmp_path / "zips").mkdir()
    shared_ratings = generate_ratings(rng, 60)

    def write_archive(site):
        """Write a site's archive and return its ratings with genres ('' if not in the catalogue).

        Sites share ratings but have their own genres, many of which are rare.
        """
        ratings = shared_ratings + generate_ratings(rng, 20)
        genres = {
            item: rng.choice(["A", "B", f"Rare {site} {item}"])
            for item in range(site, 40)
        }
        movies = [(item, "Film", label) for item, label in genres.items()]
        members = {
            "r.dat": to_delimited_text([["junk"], *ratings]),
            "m.dat": to_delimited_text(movies),
        }
        (folder / f"{site}.zip").write_bytes(zipped(members))
        return [(*row, genres.get(row[1], "")) for row in ratings]

    (folder / "cut.zip").write_bytes(zipped({"r.dat": "1::1::1::1", "m.dat": ""})[:40])
    (folder / "half.zip").write_bytes(zipped({"r.dat": "1::1::1::1"}))
    rows = []
    for sites in (range(5), [5]):
        rows += [row for site in sites for row in write_archive(site)]
        cli.pool(spark, str(folder), output, "r.dat", "m.dat")
        assert_same_rows(read_table(spark, f"{output}/results"), analysis(rows))

    expected_skipped = [("cut.zip", "unreadable"), ("half.zip", "missing_member")]
    assert_same_rows(read_table(spark, f"{output}/skipped"), expected_skipped)
    expected_counts = [("ratings", 0, 480, 6), ("catalogue", 0, 225, 0)]
    assert_same_rows(read_table(spark, f"{output}/line_counts"), expected_counts)


def test_rmse_and_tuned_strength_are_null_without_archives(empty):
    untuned = [("mean", None, None), ("item", 0, None), ("item_user", 0, None)]
    tuned = [
        (name, None, None)
        for name in ("item_user_tuned", "item_user_genre_tuned", "final")
    ]
    assert_same_rows(jobs.analyse_archives(empty.spark, empty.folder), untuned + tuned)


def test_report_from_files_saves_tuned_model_and_reflects_input_changes(
    spark, tmp_path
):
    rows = generate_ratings(random.Random(2), 400)
    output = f"{tmp_path}/out"
    (tmp_path / "movies.dat").write_text(
        to_delimited_text((item, "Film", item % 3) for item in range(30))
    )

    for offset in (0, 4):
        shifted_rows = [
            (user, item, rating + offset, ts) for user, item, rating, ts in rows
        ]
        (tmp_path / "ratings.dat").write_text(
            to_delimited_text([["junk"], *shifted_rows])
        )
        report = write_report_from_files(
            spark, f"{tmp_path}/ratings.dat", f"{tmp_path}/movies.dat", output
        )

        model = BiasModel.load(spark, f"{output}/model")
        curves = get_error_curves(report)
        best = (
            curves.where("curve = 'item_user_genre'").orderBy("rmse", "lambda").first()
        )
        assert (curves.count(), model.strength, round(model.mu)) == (
            164,
            best["lambda"],
            3 + offset,
        )

    expected_counts = [("ratings", 0, 400, 1), ("catalogue", 0, 30, 0)]
    assert_same_rows(read_table(spark, f"{output}/line_counts"), expected_counts)
