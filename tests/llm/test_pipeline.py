"""Tests for the pipeline and predefined queries. The corpus and its email address are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stargauge.llm.pieces import PieceModel
from stargauge.session import create_local_df
from stargauge.sources.scratch import materialize
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)


def write_corpus(spark, corpus_dir, rows: list[tuple], labels: list[tuple]) -> str:
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = create_local_df(spark, labels, "doc_id bigint, quality int")
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def generate_labelled_texts() -> tuple[list[str], list[str], list[tuple]]:
    """Return clean texts, all texts (clean, duplicate, junk), and labels for every second text."""
    rng = random.Random(22)
    clean_texts = [generate_text(rng, rng.randint(100, 200), 40) for _ in range(60)]
    clean_texts[0] += " jo@mail.example"
    junk_texts = [
        generate_text(rng, 100).upper().replace(" ", "!! ") for _ in range(30)
    ]
    texts = [
        *clean_texts,
        clean_texts[1],
        replace_random_words(rng, clean_texts[2], 1),
        *junk_texts,
    ]
    return (
        clean_texts,
        texts,
        [(doc_id, int(text not in junk_texts)) for doc_id, text in enumerate(texts)][
            ::2
        ],
    )


def test_tokenized_output_reflects_every_stage(spark, tmp_path):
    clean_texts, texts, labels = generate_labelled_texts()
    original_conf = spark.conf.getAll
    tokens = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [*enumerate(texts)], labels)
    )

    rows = tokens.select("doc_id", PieceModel().decode(F.col("token_ids"))).collect()
    assert dict(rows) == dict(
        enumerate(text.replace("jo@mail.example", "[EMAIL]") for text in clean_texts)
    )
    n_words = sum(len(text.split()) for _, text in rows)
    assert n_words == pytest.approx(1.5 * len(" ".join(clean_texts).split()), abs=100)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, "long " * 50_000]], ids=["empty", "odd"]
)
def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path, texts):
    rows = [(doc_id or None, text, None, None) for doc_id, text in enumerate(texts)] * 2
    corpus_dir = write_corpus(spark, tmp_path, rows, [])
    docs = documents(spark, rows)

    results = [
        materialize(stage(spark, docs, corpus_dir))
        for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    n_filtered, n_deduplicated, n_redacted, n_mixed, n_encoded = (
        result.count() for result in results
    )
    assert n_filtered == n_redacted == n_encoded == len(rows)
    assert (n_deduplicated, n_mixed) == (
        (11, pytest.approx(15, abs=1)) if rows else (0, 0)
    )


def test_run_with_training_and_edge_case_rows_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    _, texts, labels = generate_labelled_texts()
    long_text = generate_text(random.Random(23), 30_000, 40)
    edge_cases = [
        (None, texts[3]),
        *((500 + i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    rows = [
        *enumerate(texts),
        (4, texts[4]),
        (400, long_text, None, "books"),
        *edge_cases,
        *edge_cases,
    ]
    labels += [(400, 1), (401, None), (None, 1), *((row[0], 1) for row in edge_cases)]
    corpus_dir = write_corpus(spark, tmp_path, rows, labels)
    work_dir = str(tmp_path / "work")
    stage_calls = []

    def wrap_stage(name, stage):
        def run_stage(*args):
            stage_calls.append(name)
            if len(stage_calls) in (3, 7):
                raise InterruptedError
            return stage(*args)

        return name, run_stage

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*entry) for entry in corpus_pipeline.STAGES],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, corpus_dir, work_dir)
    tokens = corpus_pipeline.run(spark, corpus_dir, work_dir).toPandas()
    assert (
        stage_calls == [*stage_names[:3], *stage_names[2:]] and tokens.round_trip.all()
    )
    assert set(tokens.doc_id) - {row[0] for row in edge_cases[1:]} == {*range(60), 400}

    create_local_df(spark, [], "doc_id bigint").write.parquet(
        f"{corpus_dir}/labels.parquet", "append"
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, corpus_dir, work_dir)
    assert stage_calls[-1] == stage_names[0]


def test_empty_tables_return_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()


def test_missing_tokenizer_fails_before_reading_input(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="Set TOKENIZER_DIR"):
        corpus_pipeline.run(spark, "nowhere")
