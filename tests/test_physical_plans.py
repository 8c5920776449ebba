"""Tests for physical plan properties that affect performance at scale."""

import operator
import re

import pytest
from pyspark.sql import DataFrame

from stargauge.models.bias import FULL_MODEL
from stargauge.models.sweeps import GridModel, Scenarios
from stargauge.operators.holdout import Splits
from stargauge.operators.skew import Salt
from stargauge.queries import effects, loading, profiles, tuning


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_uses_predicate_pushdown_and_column_pruning(tiny):
    plan = get_physical_plan(profiles.item_mean(tiny.spark, tiny.folder))

    assert "GreaterThan(rating,-Infinity), LessThan(rating,Infinity)" in plan
    assert "ReadSchema: struct<item_id:bigint,rating:double>" in plan


def test_small_catalogue_is_broadcast_and_large_catalogue_is_salted(tiny, odd):
    small_catalogue_plan = get_physical_plan(
        loading.enrich_ratings(tiny.spark, tiny.folder)
    )
    large_catalogue_plan = get_physical_plan(
        loading.enrich_ratings(odd.spark, odd.folder)
    )

    assert (
        "BroadcastHashJoin" in small_catalogue_plan
        and "hashpartitioning" not in small_catalogue_plan
    )
    assert "Broadcast" not in large_catalogue_plan
    assert re.search(r"hashpartitioning\(item_id#\w+, _salt#", large_catalogue_plan)


def test_training_set_read_needs_no_shuffle_hash_or_timestamp(tiny):
    plan = get_physical_plan(Splits(tiny.ratings).train.select("item_id", "rating"))
    assert not re.search("Exchange|Window|md5|rated_at", plan)


def test_grid_search_explodes_rows_only_after_last_shuffle(odd):
    model = GridModel.fit(odd.ratings, FULL_MODEL, attributes=odd.genres)
    nodes_top_down = re.findall(
        "posexplode|Exchange", get_physical_plan(model.score(odd.ratings))
    )

    assert nodes_top_down[:2] == ["posexplode", "Exchange"]


@pytest.mark.parametrize("n_fitted", [1, 2])
def test_ratings_are_exploded_by_fold_only_after_last_shuffle(odd, n_fitted):
    ratings = odd.ratings.selectExpr(
        "*", "int(pmod(hash(user_id, item_id), 5)) AS fold"
    )
    folds = Scenarios("fold", range(5), operator.ne)
    model = GridModel.fit(ratings, FULL_MODEL[:n_fitted], [3], odd.genres, folds)
    plan = get_physical_plan(
        model.residual_sums(ratings, FULL_MODEL[n_fitted], ratings)
    )

    plan_fragment = plan[plan.index("partial_sum") : plan.index("explode([0,1,2,3,4])")]
    assert plan_fragment and "Exchange" not in plan_fragment


def test_final_validation_detects_hot_users_and_items_once(odd, monkeypatch):
    searched_cols, search = [], Salt.search
    monkeypatch.setattr(
        Salt, "search", lambda df: searched_cols.extend(df.columns) or search(df)
    )
    sc = odd.spark.sparkContext
    sc.setJobGroup("final validation", "")
    tuning.final_validation(odd.spark, odd.folder).collect()
    sc.setJobGroup("", "")

    assert searched_cols.count("user_id") == searched_cols.count("item_id") == 1
    assert len(sc.statusTracker().getJobIdsForGroup("final validation")) <= 92


def test_rankings_apply_limit_before_shuffle(tiny):
    overall = get_physical_plan(effects.extreme_items(tiny.spark, tiny.folder))
    per_group = get_physical_plan(effects.top_items_per_genre(tiny.spark, tiny.folder))

    assert "TakeOrderedAndProject" in overall and "rangepartitioning" not in overall
    assert re.search(
        r"Exchange hashpartitioning\(label.*\n.*WindowGroupLimit.*Partial", per_group
    )
