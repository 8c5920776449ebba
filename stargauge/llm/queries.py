"""Predefined ``(spark, data_dir)`` queries, each running one operator on its full input table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.llm import (
    exact_search,
    filter_audit,
    jaccard,
    mixing,
    neighbours,
    personal_data,
    pieces,
    quality_rules,
    substrings,
    toxicity,
    urls,
)
from stargauge.llm.corpus import Corpus
from stargauge.llm.quality_classifier import QualityClassifier, size_bucket
from stargauge.llm.text import count_matches, sanitized_text, words

URL_RULES = {
    "org/": urls.ALLOW,
    "example.org/es/": urls.BLOCK,
    "example.org/en/1": urls.BLOCK,
    "com/fr/": urls.ALLOW,
    "com/de/": urls.BLOCK,
}
# Training mix: source weights cycle through 3, 1, 2, and the target size is 1.5x the corpus.
MIX_PARAMS = {"weights": (3, 1, 2), "scale": 1.5, "max_rate": 2}


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that duplicate those in earlier documents."""
    return substrings.deduplicate_passages(Corpus(spark, data_dir).documents)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding."""
    vectors = Corpus(spark, data_dir).embeddings
    return neighbours.nearest_neighbours(
        vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    return pieces.PieceModel().tokenize(Corpus(spark, data_dir).documents)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked, based on the rule matching its URL or an alias."""
    return urls.apply_url_rules(
        Corpus(spark, data_dir).pages, urls.create_rule_table(spark, URL_RULES)
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    docs = Corpus(spark, data_dir).documents
    return jaccard.similarity_components(docs, shingle_words=3, threshold=0.9)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity with 25% of the labels held out. Scores >= 0.3 are flagged."""
    corpus = Corpus(spark, data_dir)
    network = toxicity.fit_toxicity(
        corpus.documents, corpus.labels("toxic").where(~_is_held_out())
    )
    return _predictions(toxicity.score_toxicity(corpus.documents, network), 0.3)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII per document: counts by kind, a digest of the base spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    docs = Corpus(spark, data_dir).documents
    counts = {
        kind: F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in personal_data.KINDS
    }
    pii_spans = personal_data.extract_pii(docs).spans_of(docs)
    return pii_spans.select(
        "doc_id",
        *(counts[kind] for kind in personal_data.BASE_KINDS),
        F.sha2(serialize_spans(filter_spans(*personal_data.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
        counts[personal_data.IDENTIFIER],
        F.size("spans").cast("long").alias("n_spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rule and outlier checks."""
    return quality_rules.evaluate_quality(Corpus(spark, data_dir).documents)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with 25% of the labels held out. Scores >= 0.7 count as good."""
    corpus = Corpus(spark, data_dir)
    labels = corpus.labels("quality").where(~_is_held_out())
    classifier = QualityClassifier.fit(corpus.documents, labels, [size_bucket()])
    return _predictions(classifier.score(corpus.documents), 0.7)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the copies of each document needed to reach its source's target word count."""
    return mixing.plan_mix(Corpus(spark, data_dir).documents, **MIX_PARAMS).drop(
        "row_key"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents removed per language and step for all 120 orderings of five filters.

    A text fails if it is short (A), repetitive (B), uppercase-heavy (C), contains markup (D) or is
    a duplicate (E).
    """
    corpus = Corpus(spark, data_dir)
    text = sanitized_text()
    n_words = F.size(words(text)).cast("long")
    filters = {
        "A": n_words < 100,
        "B": 100 * F.size(F.array_distinct(words(text))).cast("long") < 80 * n_words,
        "C": 100 * count_matches(text, "[A-Z]") > 10 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
        "E": filter_audit.DuplicateFilter(text),
    }
    labels = {
        "good": corpus.labels("quality").where(F.col("label") == 1),
        "toxic": corpus.labels("toxic").where(F.col("label") == 1),
    }
    return filter_audit.audit_filters(corpus.documents, filters, "lang", labels)


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 20 neighbours of every 20th embedding, quantised in steps of 1/64."""
    vectors = Corpus(spark, data_dir).embeddings
    return exact_search.exact_top_k(
        vectors.where(F.col("vec_id") % 20 == 0), vectors, 20, 64
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    extra_columns = scored.drop("doc_id", "score").columns
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, *extra_columns
    )
