"""Pipeline from raw documents to training tokens: filter, deduplicate, redact, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All stages but the last preserve the input columns, so extra columns pass through regardless of
name. Texts are never truncated, and empty input produces empty output.
"""

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.llm import jaccard, mixing, personal_data, pieces
from stargauge.llm.corpus import Corpus
from stargauge.llm.quality_classifier import QualityClassifier, size_bucket
from stargauge.llm.queries import MIX_PARAMS
from stargauge.llm.text import SMALL_BATCH_CONF, use_small_batches
from stargauge.session import build_session
from stargauge.sources import files
from stargauge.sources.scratch import (
    is_materialized,
    materialize,
    release,
    scratch_scope,
)
from stargauge.sources.snapshots import is_published, read_table, write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the corpus labels and drop documents predicted to be low quality.

    Null text is scored as empty, long text is scored in full, and duplicate rows score the same.
    Rows with probability 0.5 are kept, so nothing is dropped when there are no labels. Extra
    columns pass through.
    """
    corpus = Corpus(spark, sf_dir)
    classifier = QualityClassifier.fit(
        corpus.documents, corpus.labels("quality"), [size_bucket()]
    )
    with use_small_batches(spark):
        return materialize(classifier.keep_good(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    Long texts are compared in full, and identical rows are deduplicated. Rows whose text is null or
    has no words are always kept. Extra columns pass through.
    """
    return jaccard.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``.

    No rows are dropped, and null text stays null. Long texts are scanned in full, and duplicate
    rows get the same tags. Extra columns pass through.
    """
    redacted = personal_data.extract_pii(docs).redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampled rows keep their ``doc_id``.

    A null source is treated as a separate source, and null text counts as zero words. Documents are
    never truncated, and duplicate rows are counted separately. Extra columns pass through.
    """
    return mixing.mix(docs, **MIX_PARAMS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids and verify that they decode to the original text.

    Null text yields null ids, empty text yields no ids, and long text is not truncated. Duplicate
    rows are each encoded. Extra columns are dropped.
    """
    with use_small_batches(spark):
        return materialize(pieces.PieceModel().tokenize(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet for the next stage.

    If ``work`` is set, results are checkpointed there and outlive the application. A later run with
    the same input files and tokenizer resumes after the last completed stage.
    """
    # Load the tokenizer first to fail fast if it is missing.
    tokenizer = pieces.PieceModel()
    checkpoint_dir = work and files.join_path(
        work, _run_fingerprint(spark, sf_dir, tokenizer)
    )
    docs = Corpus(spark, sf_dir).documents
    for name, stage in STAGES:
        if checkpoint_dir:
            if not is_published(
                spark, stage_path := files.join_path(checkpoint_dir, name)
            ):
                with scratch_scope(spark):
                    write_table(stage(spark, docs, sf_dir), stage_path)
            result = read_table(spark, stage_path)
        elif not is_materialized(result := stage(spark, docs, sf_dir)):
            result = materialize(result)
        release(docs)
        docs = result
    return docs


def main() -> None:
    """Run the pipeline on the directory given on the command line and write the token table."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "--data", required=True, help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument("--output", required=True, help="the location to write to")
    parser.add_argument(
        "--work", help="keeps each stage's result, so that a restart can resume"
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline", settings=SMALL_BATCH_CONF)
    write_table(run(spark, args.data, args.work), args.output)


def _run_fingerprint(
    spark: SparkSession, sf_dir: str, tokenizer: pieces.PieceModel
) -> str:
    """Return a hash of the tokenizer and each input file's name, size and modification time."""
    inputs = files.fingerprint(
        spark, files.join_path(sf_dir, "{documents,labels}.parquet")
    )
    return hashlib.sha256(f"{inputs}:{tokenizer.fingerprint}".encode()).hexdigest()[:16]


if __name__ == "__main__":
    main()
