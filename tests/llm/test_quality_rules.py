import random
from collections import Counter

import numpy as np
import pytest

from stargauge.llm import chi_square
from stargauge.llm.quality_rules import BASE_STATISTICS, FEATURES, evaluate_quality
from stargauge.llm.robust_scatter import RobustScatter
from stargauge.session import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text, split_words

POINTS_SCHEMA = "group bigint, x array<double>, noise array<double>"


def compute_base_statistics(text: str | None) -> tuple:
    """Compute the five base statistics and the base-rule failure flag in pure Python."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_indices = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    stats = len(words), len("".join(words)), n_symbols, len(lines) - len(set(lines))
    return (
        *stats,
        len(repeated_indices),
        len(words) < 10 or 5 * len(repeated_indices) > len(words),
    )


def compute_reference_estimate(
    x, noise, centre, scatter, prior_weight: float
) -> tuple[np.ndarray, ...]:
    """Return the centre, scatter and noise floor after 50 concentration steps using full sorts."""
    n_features = x.shape[1]
    noise_floor = np.exp(np.log(noise).mean(axis=0))
    prior = (centre, scatter)
    consistency_factor = 0.75 / chi_square.cdf(
        chi_square.quantile(0.75, n_features), n_features + 2
    )
    data_weight = 0.75 * len(x) / (0.75 * len(x) + prior_weight)
    for _ in range(50):
        squared_distances = ((x - centre) @ np.linalg.inv(scatter) * (x - centre)).sum(
            axis=1
        )
        weights = np.clip(0.75 * len(x) - squared_distances.argsort().argsort(), 0, 1)
        shift = np.average(x, axis=0, weights=weights) - prior[0]
        cov = np.cov(x.T, aweights=weights, bias=True) + (1 - data_weight) * np.outer(
            shift, shift
        )
        centre = prior[0] + data_weight * shift
        scatter = (
            data_weight * (consistency_factor * cov + np.diag(noise_floor))
            + (1 - data_weight) * prior[1]
        )
    return centre, scatter, noise_floor


def test_base_statistics_match_python_reference(spark):
    rng = random.Random(13)
    fragments = ["a ", "a ", "b\t", "\n", "\r\n", "#😀 ", "\u00a0", "A "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    boundary_text = f"a b c d e {generate_text(rng, 40)} a b c d e"
    texts += [
        boundary_text,
        generate_text(rng, 50_000, 3) + " x y z" * 9,
        "w " * 50_000,
        *EDGE_CASE_TEXTS,
    ]
    rows = [(doc_id or None, text, None, None) for doc_id, text in enumerate(texts)]

    actual_df = evaluate_quality(documents(spark, rows + rows[:5]))
    expected = [
        (doc_id, *compute_base_statistics(text)) for doc_id, text, *_ in rows + rows[:5]
    ]
    assert_same_rows(
        actual_df.select("doc_id", *BASE_STATISTICS, "base_failed"), expected
    )


def test_rejects_outliers_relative_to_their_group(shuffling):
    rng = random.Random(14)

    def make_texts(n: int, separator: str = " ") -> list[str]:
        return [
            generate_text(rng, rng.randint(20, 400)).replace(" ", separator)
            for _ in range(n)
        ]

    inliers = {
        "web": make_texts(400),
        "tables": make_texts(60, " | "),
        "tiny": make_texts(3),
        None: make_texts(1) * 60,
    }
    outliers = {
        "web": make_texts(40, " | ") + [*map(str.upper, make_texts(40))],
        "tiny": make_texts(3, "### "),
    }
    rows = [
        (int(subset is inliers), text, "en", source)
        for subset in (inliers, outliers)
        for source, source_texts in subset.items()
        for text in source_texts
    ]
    verdicts = evaluate_quality(documents(shuffling, rows)).groupBy(
        "doc_id", "base_failed", "kept"
    )
    assert_same_rows(verdicts.count(), [(1, False, True, 523), (0, False, False, 83)])


def test_fit_recovers_correlated_distribution_despite_outlier_cluster(spark):
    rng = np.random.default_rng(15)
    n_features = len(FEATURES)
    mixing_matrix = 10 * (np.eye(n_features) + 0.3)
    inliers = rng.normal(size=(6000, n_features)) @ mixing_matrix
    outliers = rng.normal(size=(600, n_features)) + 200 * np.eye(n_features)[0]
    rows = [(1, point, [1.0] * n_features) for point in inliers.tolist()]
    rows += [
        (2, point, [1.0] * n_features)
        for point in np.vstack([inliers, outliers]).tolist()
    ]

    points_df = create_local_df(spark, rows, POINTS_SCHEMA)
    clean_fit, contaminated_fit = (
        RobustScatter(n_features).fit(points_df).orderBy("group").collect()
    )
    precision = np.linalg.inv(np.reshape(clean_fit.scatter, (n_features, n_features)))
    assert (
        np.abs(mixing_matrix @ precision @ mixing_matrix - np.eye(n_features)).max()
        < 0.15
    )
    assert abs(clean_fit.log_det + np.linalg.slogdet(precision)[1]) < 1e-9
    assert np.abs(contaminated_fit.centre).max() < 1.5


def test_distances_match_reference_fit_across_group_sizes(spark):
    rng = np.random.default_rng(17)
    groups = np.repeat(range(4), [1, 6, 49, 90])
    x = rng.standard_t(4, (len(groups), 3)) @ rng.normal(size=(3, 3)) + groups[:, None]
    x, noise = (x * [100, 1, 0.1]).round(3), rng.uniform(0.001, 0.01, x.shape)
    q1, median, q3 = np.percentile(x, [25, 50, 75], axis=0)
    initial_scatter = np.diag(
        ((q3 - q1) / 1.349) ** 2 + np.exp(np.log(noise).mean(axis=0))
    )
    prior = compute_reference_estimate(x, noise, median, initial_scatter, 0)[:2]
    expected = []
    for group in range(4):
        group_data = x[groups == group], noise[groups == group]
        centre, scatter, noise_floor = compute_reference_estimate(
            *group_data, *prior, 20
        )
        for residual, variance in zip(
            group_data[0] - centre, group_data[1], strict=True
        ):
            inflated_scatter = scatter + np.diag(np.maximum(variance - noise_floor, 0))
            expected.append(
                (group, residual @ np.linalg.solve(inflated_scatter, residual), True)
            )

    points_df = create_local_df(
        spark, zip(groups, x.tolist(), noise.tolist(), strict=True), POINTS_SCHEMA
    )
    estimator = RobustScatter(3, prior_weight=20)
    actual_df = estimator.with_distance(
        points_df.join(estimator.fit(points_df), "group")
    )
    assert_same_rows(actual_df.select("group", "squared", "converged"), expected)


def test_similar_sized_groups_score_consistently_and_correlation_outliers_are_rejected(
    spark,
):
    rng = random.Random(18)
    table_texts = [
        generate_text(rng, rng.randint(100, 900), 12).replace(" ", " | ")
        for _ in range(50)
    ]
    word_counts = [round(rng.lognormvariate(6.2, 0.9)) for _ in range(400)]
    rows = [
        (0, generate_text(rng, n_words, rng.randint(9, 15)), "en", "web")
        for n_words in word_counts
    ]
    rows += [
        (0, text, "en", f"{n} tables") for n in (49, 50) for text in table_texts[:n]
    ]
    # These word counts and line counts are each typical; only their combination is anomalous.
    rows += [
        (1, generate_text(rng, 2000, 200), "en", "web"),
        (1, generate_text(rng, 130, 1), "en", "web"),
    ]
    rows += [
        (0, generate_text(rng, 2000, 12), "en", "web"),
        (0, generate_text(rng, 120, 12), "en", "web"),
    ]

    verdicts = evaluate_quality(
        documents(spark, [(doc_id, *row[1:]) for doc_id, row in enumerate(rows)])
    )
    verdicts = verdicts.orderBy("doc_id").toPandas()
    assert (
        list(verdicts.kept) == [not row[0] for row in rows] and verdicts.converged.all()
    )
    assert list(verdicts.distance[400:449]) == pytest.approx(
        list(verdicts.distance[449:498]), rel=0.1
    )


def test_keeps_single_document_and_reports_non_convergence(spark):
    docs = documents(
        spark, [(1, generate_text(random.Random(16), 10)), (2, "too short")]
    )
    with pytest.warns(RuntimeWarning, match="did not converge in 1 steps"):
        verdicts = evaluate_quality(docs, max_steps=1).select(
            "kept", "distance", "converged"
        )
    assert_same_rows(verdicts, [(True, 0.0, False), (False, None, None)])


def test_empty_input_returns_no_verdicts(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
