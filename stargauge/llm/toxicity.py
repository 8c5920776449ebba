"""Toxicity scoring with a recurrent network over all overlapping windows of a text."""

from pyspark.sql import DataFrame

from stargauge.llm.kernels.recurrent import WindowNetwork
from stargauge.llm.samples import MAX_BYTES, MAX_TEXTS, collect_labelled_sample
from stargauge.llm.text import apply_text_kernel


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = MAX_TEXTS,
    max_bytes: int = MAX_BYTES,
    steps: int = 200,
) -> WindowNetwork:
    """Train on up to ``max_texts`` untruncated labelled texts totalling at most ``max_bytes``.

    ``labels`` has ``doc_id, label``, where 1 is toxic. Null labels and ids are ignored. Unless
    both classes are present, the network learns nothing and gives every text the same score.
    """
    sample = collect_labelled_sample(docs, labels, max_texts, max_bytes)
    return WindowNetwork(sample.prior).fit(sample.texts, sample.labels, steps)


def score_toxicity(docs: DataFrame, network: WindowNetwork) -> DataFrame:
    """Return ``doc_id, score, n_windows, worst_word`` for every row, without a shuffle.

    The score, from 0 to 1, is the maximum over the text's windows, regardless of text length.
    ``worst_word`` is the word offset of that window, the earliest if several tie. Null and empty
    texts are scored as one blank window. Other columns are ignored, duplicate rows are preserved,
    and empty input gives empty output.
    """
    scored = apply_text_kernel(
        network.score, "struct<score: double, n_windows: bigint, worst_word: bigint>"
    )
    return docs.select("doc_id", scored.alias("scored")).select("doc_id", "scored.*")
