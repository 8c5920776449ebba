import random
from fractions import Fraction

import pytest

from stargauge.llm import chi_square, linking
from stargauge.llm.components import connected_components
from stargauge.session import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.made_up import find_connected_components


def test_components_match_union_find_on_chains_stars_and_edge_cases(shuffling):
    shuffled = random.Random(1).sample(range(100, 140), 40)
    edges = [*zip(shuffled, shuffled[1:]), *((n, n + 1) for n in range(40))]
    edges += [(999, leaf) for leaf in range(200, 900)] + [(7, 7), (5, 4), (-3, 2000)]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)

    edges_df = create_local_df(
        shuffling, [*edges, (None, 3), (3000, None)], "low bigint, high bigint"
    )
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_same_rows(connected_components(edges_df), expected)


def test_finds_all_matches_in_bucket_spanning_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_SETS", 7)
    duplicate_sets = [(set_id, [set_id // 2]) for set_id in range(60)]
    sets = create_local_df(spark, duplicate_sets, "id bigint, shingles array<bigint>")
    postings = sets.selectExpr("0L AS bucket", "id", "1L AS n", "1L AS position")

    roots = linking.SimilarityLinker(sets, Fraction(1, 2)).components(postings)
    assert_same_rows(roots, [(set_id, set_id - 1) for set_id in range(1, 60, 2)])


@pytest.mark.parametrize(
    ("chance", "degrees", "tabled"),
    [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.999, 7, 24.322)],
)
def test_chi_square_quantiles_match_reference_values(chance, degrees, tabled):
    assert chi_square.quantile(chance, degrees) == pytest.approx(tabled, abs=1e-3)
