"""Quality rules: two fixed thresholds, followed by outlier detection per language and source.

Each text is represented as a short feature vector of transformed statistics. The minimum covariance
determinant estimator computes the location and scatter of each group's most concentrated documents,
so low-quality outliers cannot bias it. Documents whose Mahalanobis distance is too large are
rejected. All scales are estimated from the corpus. Implemented entirely with DataFrame operations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm import chi_square
from stargauge.llm.robust_scatter import MAX_STEPS, RobustScatter
from stargauge.llm.text import WORD, let_bind, count_matches, sanitized_text, words
from stargauge.operators.joins import lookup
from stargauge.sources.scratch import materialize, eager_shuffle_cleanup

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"

# Maps each feature expression to its sampling variance. For a Poisson count n, the variance of
# ln(n) is 1/n and that of sqrt(n) is 1/4. Repeated words are counted two n-grams at a time.
FEATURES = {
    "ln(n_words)": "1 / n_words",
    "ln(n_lines)": "1 / n_lines",
    "ln(word_chars / n_words)": "1 / word_chars",
    "sqrt(n_symbols / word_chars)": "1 / (4 * word_chars)",
    "sqrt(n_capitals / word_chars)": "1 / (4 * word_chars)",
    "sqrt(n_punctuation / word_chars)": "1 / (4 * word_chars)",
    "sqrt(n_dup_lines / n_lines)": "1 / (4 * n_lines)",
    "sqrt(n_repeat_words / n_words)": f"{2 * REPEAT_WINDOW} / (4 * n_words)",
}
BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def evaluate_quality(
    docs: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    support_fraction: float = 0.75,
    confidence: float = 0.9999,
    corpus_weight: float = 100.0,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Return ``doc_id``, base statistics and ``base_failed, kept, distance, converged`` per row.

    A text fails the base rules if it has fewer than 10 words or over 20% of its words are in
    repeated n-grams. It is then rejected, has a null distance and is excluded from fitting. Each
    group's estimate is fitted on ``support_fraction`` of its documents, and keeps those within the
    ``confidence`` region of a normal distribution. It is shrunk towards the corpus-wide estimate,
    which is weighted as ``corpus_weight`` additional documents. If it has not converged after
    ``max_steps``, a warning is issued and ``converged`` is false.

    Null text is treated as empty and therefore fails. Texts are never truncated. A null language
    or source is an ordinary group value. Duplicate texts and rows are each evaluated but are
    deduplicated for fitting, so that spam cannot dominate an estimate. Documents at equal distance
    are treated identically. Other columns are ignored, and empty input returns no rows.
    """
    estimator = RobustScatter(len(FEATURES), support_fraction, corpus_weight, max_steps)
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    vector_cols = {
        name: F.when(~base_failed, F.array(*map(F.expr, exprs)))
        for name, exprs in {"x": FEATURES.keys(), "noise": FEATURES.values()}.items()
    }
    group_key = F.xxhash64(F.to_json(F.struct(*group_cols)))
    with eager_shuffle_cleanup(docs.sparkSession):
        doc_features = materialize(
            docs.select(
                "doc_id",
                group_key.alias("group"),
                F.inline(F.array(text_statistics(sanitized_text()))),
            )
            .withColumn("base_failed", base_failed)
            .withColumns(vector_cols)
        )
        estimates = estimator.fit(doc_features.where(~F.col("base_failed")))
    is_inlier = F.col("squared") <= chi_square.quantile(confidence, len(FEATURES))
    return estimator.with_distance(lookup(doc_features, estimates, "group")).select(
        "doc_id",
        *BASE_STATISTICS,
        "base_failed",
        (~F.col("base_failed") & is_inlier).alias("kept"),
        F.sqrt("squared").alias("distance"),
        F.when(~F.col("base_failed"), F.col("converged")).alias("converged"),
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the full text, computed row by row."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_counts(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": count_matches(text, SYMBOLS),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": F.size(lines),
            "n_capitals": count_matches(text, r"\p{Lu}"),
            "n_punctuation": count_matches(text, r"\p{P}"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let_bind(
        words(text),
        lambda tokens: let_bind(lines, lambda lines: compute_counts(tokens, lines)),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    A cheap check on n-gram hashes rules out duplicates for most texts. For the rest, the n-grams
    themselves are sorted so that duplicates are adjacent.
    """
    starts = F.sequence(F.lit(0), F.size(tokens) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(REPEAT_WINDOW)]

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_ngrams, index + step)["window"] for step in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        positions = F.transform(
            F.filter(sorted_ngrams, is_duplicate),
            lambda entry: F.sequence(
                entry["start"], entry["start"] + REPEAT_WINDOW - 1
            ),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        ),
    )
    return (
        F.when(F.size(tokens) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) > F.size(tokens) - REPEAT_WINDOW, 0)
        .otherwise(let_bind(F.sort_array(ngrams), count_covered_words))
    )
