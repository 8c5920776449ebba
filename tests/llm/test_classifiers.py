"""Tests for the toxicity and quality classifiers. All toxic and low-quality text is synthetic."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from stargauge.llm.kernels import factor_machine, ragged, recurrent
from stargauge.llm.quality_classifier import QualityClassifier, size_bucket
from stargauge.llm.samples import collect_labelled_sample
from stargauge.llm.toxicity import fit_toxicity, score_toxicity
from stargauge.session import create_local_df
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text


def create_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, label int")


def add_insult_words(rng: random.Random, text: str) -> str:
    """Replace three random words with random inflections of a synthetic toxic stem."""
    words = text.split()
    for index in rng.sample(range(len(words)), 3):
        words[index] = f"grzxk{generate_text(rng, 1)}"
    return " ".join(words)


def assert_gradient_matches_numerical(
    gradient: np.ndarray, values: np.ndarray, loss_fn
) -> None:
    direction = np.random.default_rng(0).normal(size=values.shape)
    original = values.copy()
    losses = []
    for step in (1e-6, -1e-6, 0):
        values[...] = original + step * direction
        losses.append(loss_fn())
    assert (gradient * direction).sum() == pytest.approx(
        (losses[0] - losses[1]) / 2e-6, rel=1e-4
    )


def cross_entropy(logits: np.ndarray, labels: np.ndarray) -> float:
    return np.mean(np.logaddexp(0, logits) - labels * logits)


def test_detects_toxicity_in_held_out_and_long_texts(spark):
    rng = random.Random(17)
    texts = [generate_text(rng, rng.randint(5, 120)) for _ in range(600)]
    texts = [
        text if doc_id % 4 else add_insult_words(rng, text)
        for doc_id, text in enumerate(texts)
    ]
    labels = create_labels_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    )
    network = fit_toxicity(documents(spark, enumerate(texts)), labels, steps=80)

    long_text = generate_text(rng, 60_000)
    texts += [
        long_text,
        f"{long_text} {add_insult_words(rng, 'a b c')} {long_text[:999]}",
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (None, texts[0]), (None, texts[0])]
    scored = score_toxicity(documents(spark, rows), network).toPandas()
    assert (
        np.mean((scored.score[400:600] >= 0.3) == (scored.doc_id[400:600] % 4 == 0))
        >= 0.98
    )
    assert scored.score[600] < 0.3 < scored.score[601]
    assert 60_000 - recurrent.WINDOW < scored.worst_word[601] < 60_003
    assert (
        scored.score[602:-2].between(0, 0.3).all()
        and scored.score[602] == scored.score[603]
    )
    assert scored.score[-2:].tolist() == pytest.approx([scored.score[0]] * 2)


@pytest.mark.parametrize("n_words", [0, 1, 32, 33, 56, 57, 500])
def test_windows_overlap_and_cover_every_word(n_words):
    windows = recurrent.Windows.of(
        pa.array([" ".join(f"w{n}" for n in range(n_words))])
    )

    assert set(windows.codes.ravel()) >= set(range(n_words))
    assert (np.diff(windows.places.values) < recurrent.WINDOW).all()


def test_text_score_matches_max_window_score_of_reference_gru():
    rng = np.random.default_rng(25)
    network = recurrent.WindowNetwork(prior=-0.5)
    weights = network.weights
    for name, values in weights.items():
        weights[name] = rng.normal(0, 0.5, values.shape)

    def embed_word(word: str) -> np.ndarray:
        return network.embed(recurrent.Windows.of(pa.array([word])), np.array([0]))[0]

    def run_gru(direction: str, inputs: list) -> list:
        w_reset, w_update, w_new = np.split(weights[f"{direction} input"], 3)
        u_reset, u_update, u_new = np.split(weights[f"{direction} state"], 3)
        states = [np.zeros(recurrent.HIDDEN)]
        for x in inputs:
            reset = 1 / (1 + np.exp(-w_reset @ x - u_reset @ states[-1]))
            update = 1 / (1 + np.exp(-w_update @ x - u_update @ states[-1]))
            candidate = np.tanh(w_new @ x + reset * (u_new @ states[-1]))
            states.append(update * states[-1] + (1 - update) * candidate)
        return states[1:]

    def compute_logit(inputs: list) -> float:
        states = np.hstack(
            [run_gru("forward", inputs), run_gru("backward", inputs[::-1])[::-1]]
        )
        attention = np.exp(states @ weights["attention"])
        return (
            attention @ states / attention.sum() @ weights["output"]
            + weights["bias"][0]
            - 0.5
        )

    words = [f"word{n % 23}" for n in range(70)]
    inputs = list(map(embed_word, words))
    max_logit, start = max((compute_logit(inputs[i : i + 32]), i) for i in (0, 24, 38))
    expected = {
        "score": 1 / (1 + np.exp(-max_logit)),
        "n_windows": 3,
        "worst_word": start,
    }
    assert network.score(pa.array([" ".join(words)]))[0].as_py() == pytest.approx(
        expected
    )


def test_factorization_machine_features_match_reference():
    texts = [
        "Ab ab ab, 12!\nx # é\nx # é",
        "one",
        generate_text(random.Random(26), 400, 7),
    ]
    actual = factor_machine.features(pa.array(texts), pa.array([["tag"]] * 3))

    def hash_word(word: str) -> int:
        return xxhash.xxh3_64_intdigest(word.encode()) % factor_machine.SLOTS

    for text, features in zip(texts, actual.lists(), strict=True):
        words, lines, encoded = text.split(), text.split("\n"), text.encode()
        n_words, counts = len(words), Counter(map(hash_word, words))
        ratios = [
            sum(map(text.count, chars)) / len(encoded)
            for chars in factor_machine.BYTE_CLASSES
        ]
        ratios += [
            sum(a == b for a, b in pairwise(words)) / n_words,
            1 - len(counts) / n_words,
        ]
        ratios += [1 - len(set(lines)) / len(lines)]
        lengths = [
            n_words / 300,
            (len(encoded) + 1) / n_words / 6,
            n_words / len(lines) / 40,
        ]
        dense_features = [*(3 * np.sqrt(ratios)), *np.tanh(np.log(lengths))]
        expected = [
            (slot, np.sqrt(count / n_words)) for slot, count in sorted(counts.items())
        ]
        expected += [
            *enumerate(dense_features, -len(dense_features)),
            (hash_word("tag"), 0.25),
        ]
        assert np.allclose(features.tolist(), expected, rtol=0, atol=1e-6)


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(18)
    network = recurrent.WindowNetwork()
    for name, values in network.weights.items():
        network.weights[name] = rng.normal(0, 0.5, values.shape)
    inputs = rng.normal(size=(6, 2 * recurrent.EMBEDDING + 1, 4))
    labels = np.array([0, 1, 1, 0])

    def compute_loss() -> float:
        return cross_entropy(network.forward(inputs)[0], labels)

    gradients, input_gradient = network.gradients(inputs, labels)
    assert_gradient_matches_numerical(input_gradient, inputs, compute_loss)
    for name in network.weights.keys() - {"words", "grams"}:
        assert_gradient_matches_numerical(
            gradients[name], network.weights[name], compute_loss
        )


def test_factorization_machine_logits_and_gradients_match_reference():
    model = factor_machine.FactorizationMachine()
    labels = np.array([1, 0])
    model.table = np.random.default_rng(19).normal(0, 0.3, model.table.shape)
    batch = factor_machine.features(
        pa.array(["a b b C!\nd", ""]), pa.array([["0=x"], []])
    )

    for logit, features in zip(model.logits(batch)[0], batch.lists(), strict=True):
        terms = model.table[features["slot"]] * features["value"][:, None]
        interactions = sum(
            left @ right for left, right in combinations(terms[:, 1:], 2)
        )
        assert logit == pytest.approx(terms[:, 0].sum() + interactions)
    gradient = np.zeros_like(model.table)
    np.add.at(gradient, batch.values["slot"], model.gradients(batch, labels)[1])
    assert_gradient_matches_numerical(
        gradient, model.table, lambda: cross_entropy(model.logits(batch)[0], labels)
    )


def test_quality_classifier_learns_feature_interactions(spark):
    rng, rows, labels = random.Random(20), [], []
    for doc_id in range(600):
        is_table = doc_id % 2 == 0
        source = rng.choice(["tables", None])
        text = generate_text(rng, rng.randint(20, 80)).replace(
            " ", " | " if is_table else " "
        )
        rows.append((doc_id, text, "en", source))
        labels.append((doc_id, int(is_table == (source == "tables"))))
    docs = documents(spark, rows)
    classifier = QualityClassifier.fit(
        docs, create_labels_df(spark, labels[:400]), ["source"]
    )

    filtered = classifier.keep_good(docs.where("doc_id >= 400"))
    assert filtered.columns == docs.columns
    misclassified = {row.doc_id for row in filtered.collect()} ^ {
        i for i, label in labels[400:] if label
    }
    assert len(misclassified) <= 4
    edge_cases = documents(
        spark,
        [(None, text) for text in [*EDGE_CASE_TEXTS, generate_text(rng, 60_000)] * 2],
    )
    scores = classifier.score(edge_cases).toPandas().score
    assert (
        scores.between(0, 1).all() and scores[0] == scores[1] and scores.nunique() <= 7
    )


def test_labelled_sample_is_bounded_untruncated_and_independent_of_ids(spark):
    texts = [f"text number {n:04d}" for n in range(300)]
    labels = [(n, n % 2) for n in range(290)] + [
        (290, None),
        (None, 1),
        (291, 7),
        (1, 1),
    ]
    docs, labels = documents(spark, enumerate(texts)), create_labels_df(spark, labels)

    sample = collect_labelled_sample(docs, labels, max_texts=40, max_bytes=16 * 30)
    assert sample.labels.tolist() == [
        texts.index(text) % 2 for text in sample.texts.to_pylist()
    ]
    assert len(sample.texts) == 30 and sample.labels.sum() == 15 and sample.prior == 0
    rekeyed = (
        df.withColumn("doc_id", -F.col("doc_id")).repartition(3)
        for df in (docs, labels)
    )
    assert collect_labelled_sample(*rekeyed, max_texts=30).texts == sample.texts


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "one label only")]], ids=["none", "few"]
)
def test_scores_are_constant_without_both_classes(spark, rows):
    docs = documents(spark, rows)
    labels = create_labels_df(spark, [(2, 1)])
    docs = docs.withColumn("n_chars", F.lit(None).cast("long"))
    for scored in (
        score_toxicity(docs, fit_toxicity(docs, labels)),
        QualityClassifier.fit(docs, labels, [size_bucket()]).score(docs),
    ):
        assert [row.score for row in scored.collect()] == pytest.approx(
            [2 / 3] * len(rows)
        )


def test_map_slices_preserves_text_boundaries_and_order(monkeypatch):
    monkeypatch.setattr(ragged, "SLICE_BYTES", 5)
    texts = pa.array(["skipped", "ab", "", "é" * 9, "c", "defg"])[1:]

    copied = ragged.map_slices(
        lambda chunk: ragged.to_binary_array(ragged.to_ragged_bytes(chunk)), texts
    )
    assert copied.cast(pa.string()) == texts
