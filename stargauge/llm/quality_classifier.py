"""Quality scoring with a factorisation machine over hashed words, structure and metadata."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.kernels.factor_machine import FactorizationMachine
from stargauge.llm.samples import MAX_BYTES, MAX_TEXTS, collect_labelled_sample
from stargauge.llm.text import apply_text_kernel, sanitized_text


def size_bucket() -> Column:
    """Return the log2 bucket of ``n_chars`` (or the text length if null) as a metadata feature."""
    return F.floor(F.log2(F.coalesce("n_chars", F.length(sanitized_text())) + 1))


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    """A classifier that scores full texts without a shuffle.

    Null text is treated as empty, and empty text is scored like any other. Only the text and
    metadata columns are read. Duplicate rows get the same score, and empty input returns no rows.
    """

    machine: FactorizationMachine
    tags: Column

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column | str] = (),
        max_texts: int = MAX_TEXTS,
        max_bytes: int = MAX_BYTES,
        steps: int = 1_500,
    ) -> "QualityClassifier":
        """Train on up to ``max_texts`` untruncated labelled texts totalling at most ``max_bytes``.

        ``labels`` has columns ``doc_id, label``, where 1 means high quality. Null labels and ids
        are ignored. Unless both classes are present, the model learns nothing and predicts a
        constant score. Each value of a ``metadata`` column, including null, is a separate feature.
        """
        tag_cols = (
            F.concat_ws("=", F.lit(index), value)
            for index, value in enumerate(metadata)
        )
        tags = F.array(*tag_cols).cast("array<string>")
        sample = collect_labelled_sample(docs, labels, max_texts, max_bytes, tags)
        model = FactorizationMachine(sample.prior).fit(
            sample.texts, sample.tags, sample.labels, steps
        )
        return cls(model, tags)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score`` per row, where ``score`` is the probability of high quality."""
        return docs.select("doc_id", self._chance().alias("score"))

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``threshold``, keeping all columns."""
        return docs.where(self._chance() >= threshold)

    def _chance(self) -> Column:
        return apply_text_kernel(self.machine.score, "double", self.tags)
