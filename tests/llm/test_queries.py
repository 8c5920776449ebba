"""Tests for the predefined queries against the generated corpus."""

import hashlib
import zlib
from functools import partial

import numpy as np
import pandas as pd
import pytest

from stargauge.llm import queries, queries_sql
from stargauge.session import run_concurrently, create_local_df
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.made_up import find_connected_components, get_shingles, split_words
from tests.llm.test_jaccard import brute_force_similar_pairs
from tests.llm.test_mixing import compute_expected_targets
from tests.llm.test_quality_rules import compute_base_statistics
from tests.llm.test_substrings import find_repeated_word_indices
from tests.llm.test_urls import plain_rule

SCORES_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
LEADING_COLUMNS = {
    queries.texts_without_repeats: "doc_id:bigint,text:string,n_removed_words:bigint",
    queries.near_copy_components: "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.document_tokens: "doc_id:bigint,token_ids:array<int>,n_tokens:bigint",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.toxicity_scores: SCORES_SCHEMA,
    queries.quality_scores: SCORES_SCHEMA,
    queries.personal_data_spans: "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,"
    "n_phone:bigint,base_sha256:string,spans:string",
    queries.quality_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
}


@pytest.fixture(scope="module")
def results(tiny) -> dict:
    tasks = (partial(query, tiny.spark, tiny.folder) for query in LEADING_COLUMNS)
    return dict(zip(LEADING_COLUMNS, run_concurrently(tiny.spark, *tasks), strict=True))


@pytest.fixture(scope="module")
def docs(tiny) -> pd.DataFrame:
    return pd.read_parquet(tiny.location("documents")).sort_values(
        "doc_id", ignore_index=True
    )


@pytest.mark.parametrize("query", LEADING_COLUMNS)
def test_query_has_expected_schema_and_row_count(query, results, tiny):
    table_by_query = {
        queries.nearest_embeddings: "embeddings",
        queries.url_verdicts: "pages",
    }
    input_pdf = pd.read_parquet(tiny.location(table_by_query.get(query, "documents")))

    assert (
        results[query]
        .schema.simpleString()
        .startswith(f"struct<{LEADING_COLUMNS[query]}")
    )
    assert results[query].toArrow().num_rows == len(input_pdf)


@pytest.mark.parametrize(
    "query", [queries.filter_interactions, queries.highest_products]
)
def test_query_matches_equivalent_sql(query, small):
    sql = getattr(queries_sql, query.__name__.upper())
    assert_matches_sql(query(small.spark, small.folder), sql, small.folder)


def test_removed_word_counts_match_brute_force(results, docs):
    expected = zip(
        docs.doc_id, map(len, find_repeated_word_indices(list(docs.text))), strict=True
    )
    actual_df = results[queries.texts_without_repeats]
    assert_same_rows(actual_df.select("doc_id", "n_removed_words"), expected)


def test_near_duplicate_components_match_brute_force(results, docs):
    roots = find_connected_components(
        docs.index, (pair[:2] for pair in brute_force_similar_pairs(docs.text, 3, 0.9))
    )
    shingle_counts = (len(get_shingles(text, 3)) for text in docs.text)
    expected = zip(
        docs.doc_id, shingle_counts, docs.doc_id[list(roots.values())], strict=True
    )
    assert_same_rows(
        results[queries.near_copy_components].drop("component_size"), expected
    )


def test_nearest_embeddings_match_brute_force(results, tiny):
    vectors = pd.read_parquet(tiny.location("embeddings"))
    matrix = np.stack(vectors.embedding).astype(np.float64)
    ids = vectors.vec_id.to_numpy()
    expected = []
    for query_idx in np.flatnonzero(ids % 20 == 0):
        scores = np.where(ids == ids[query_idx], -np.inf, matrix @ matrix[query_idx])
        top_k = enumerate(np.lexsort((ids, -scores))[:20], 1)
        expected += [(ids[query_idx], rank, ids[i], scores[i]) for rank, i in top_k]
    assert_same_rows(results[queries.nearest_embeddings], expected)


def test_url_verdicts_use_longest_matching_rule(results, tiny):
    pages = pd.read_parquet(tiny.location("pages"))
    matches = zip(pages.page_id, map(plain_rule, pages.url), strict=True)
    expected = [
        (page_id, *parts, queries.URL_RULES.get(parts[2], "allow"))
        for page_id, parts in matches
    ]
    assert_same_rows(results[queries.url_verdicts].drop("blocked_by", "url"), expected)


def test_quality_verdicts_match_reference_statistics_and_labels(results, docs, tiny):
    expected = [
        (row.doc_id, *compute_base_statistics(row.text)) for row in docs.itertuples()
    ]
    verdicts = results[queries.quality_verdicts]
    assert_same_rows(verdicts.drop("kept", "distance", "converged"), expected)

    labelled = verdicts.toPandas().merge(
        pd.read_parquet(tiny.location("labels")), on="doc_id"
    )
    assert not labelled.kept[labelled.base_failed].any()
    assert (labelled.kept == labelled.quality)[~labelled.base_failed].mean() > 0.95


def test_source_mix_has_exact_targets_and_samples_within_tolerance(results, docs):
    docs = docs.assign(words=[len(split_words(text)) for text in docs.text])
    sizes = docs.groupby("source").words.sum()
    targets = pd.Series(compute_expected_targets(dict(sizes)))
    expected = zip(
        docs.doc_id, docs.words, sizes[docs.source], targets[docs.source], strict=True
    )
    mix = results[queries.source_mix]
    assert_same_rows(mix.select("doc_id", "size", "source_size", "target"), expected)

    by_source = (mix := mix.toPandas()).groupby("source")
    assert (mix.taken <= 2 * mix["size"]).all()
    assert (
        (by_source.taken.sum() - targets).abs() <= by_source["size"].max() / 2
    ).all()


@pytest.mark.parametrize(
    ("query", "least"), [(queries.toxicity_scores, 0.3), (queries.quality_scores, 0.7)]
)
def test_each_classifier_uses_its_own_decision_threshold(
    query, least, tiny, monkeypatch
):
    scores = [0.0, 0.2999, 0.3, 0.5, 0.6999, 0.7, 1.0]
    scores_df = create_local_df(
        tiny.spark, enumerate(scores), "doc_id bigint, score double"
    )
    monkeypatch.setattr(queries.toxicity, "score_toxicity", lambda *_: scores_df)
    monkeypatch.setattr(queries.QualityClassifier, "score", lambda *_: scores_df)

    actual_df = query(tiny.spark, tiny.folder).select("score", "predicted")
    assert_same_rows(actual_df, [(score, int(score >= least)) for score in scores])


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_scores_are_independent_of_held_out_labels_language_and_source(
    query, results, tiny, tmp_path
):
    docs, labels = (
        pd.read_parquet(tiny.location(name)) for name in ("documents", "labels")
    )
    held_out_ids = {
        doc_id for doc_id in docs.doc_id if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    labels.loc[labels.doc_id.isin(held_out_ids), ["quality", "toxic"]] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    docs.assign(lang="xx", source="other").to_parquet(tmp_path / "documents.parquet")

    before, after = (
        df.orderBy("doc_id").toPandas()
        for df in (results[query], query(tiny.spark, str(tmp_path)))
    )
    assert set(before.doc_id[before.held_out]) == held_out_ids
    assert after.score.tolist() == pytest.approx(before.score.tolist(), abs=1e-6)
