import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, groupby

import pyarrow as pa
import pytest

from stargauge.llm.kernels.collisions import (
    find_collisions,
    list_by_document,
    pack_bands,
)
from stargauge.llm.kernels.passages import Banding, cut
from stargauge.llm.kernels.words import WordSpanHasher
from stargauge.llm.substrings import deduplicate_passages, tune_bands
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    split_lowercase_words,
    find_connected_components,
    generate_text,
    get_shingles,
    split_words,
)

BANDING = Banding(50, 5, Fraction(4, 5), 7, 2)


def extract_units(text: str | None) -> list[tuple]:
    """Return each unit's blocking key, shingles, and word indices to remove if duplicated."""
    words = split_lowercase_words(text)
    units = []
    start = 0
    for line in (text or "").split("\n"):
        if (length := len(split_words(line))) >= 50:
            units.append(
                ("paragraph", get_shingles(line, 5), range(start, start + length))
            )
        start += length
    hashes = (WordSpanHasher(pa.array([text or ""])).windows(5).values >> 32).tolist()
    for width, window_size, margin in ((27, 24, 2), (50, 45, 5)):
        windows = (
            range(i, i + window_size)
            for i in range(len(words) - width - window_size + 2)
        )
        for i in {min(window, key=hashes.__getitem__) for window in windows}:
            shingles = get_shingles(b" ".join(words[i : i + width]).decode(), 5)
            units.append(
                ((width, words[i : i + 5]), shingles, range(i, i + width - margin))
            )
    return units


def find_repeated_word_indices(texts: list, min_words: int = 50) -> list[set[int]]:
    """Return the word indices to remove from each text, using brute-force comparison."""
    duplicate_indices = [set() for _ in texts]
    first_seen = {}
    units_by_key = defaultdict(list)
    for doc_idx, text in enumerate(texts):
        words = split_lowercase_words(text)
        for pos in range(len(words) - min_words + 1):
            if first_seen.setdefault(words[pos : pos + min_words], doc_idx) < doc_idx:
                duplicate_indices[doc_idx].update(range(pos, pos + min_words))
        for blocking_key, shingles, word_indices in extract_units(text):
            units_by_key[blocking_key].append((doc_idx, shingles, word_indices))
    for units in units_by_key.values():
        pairs = combinations(enumerate(unit[1] for unit in units), 2)
        edges = [
            (i, j)
            for (i, a), (j, b) in pairs
            if 9 * len(a & b) >= 4 * (len(a) + len(b))
        ]
        for unit, root in find_connected_components(range(len(units)), edges).items():
            if units[root][0] < units[unit][0]:
                duplicate_indices[units[unit][0]].update(units[unit][2])
    removed = []
    for word_indices in duplicate_indices:
        ranked_indices = enumerate(sorted(word_indices))
        runs = [
            list(run)
            for _, run in groupby(ranked_indices, lambda pair: pair[1] - pair[0])
        ]
        removed.append({pos for run in runs if len(run) >= min_words for _, pos in run})
    return removed


def test_removed_words_match_brute_force(shuffling):
    rng = random.Random(5)
    paragraph = generate_text(rng, 160)
    long_text = generate_text(rng, 30_000, 400)
    repeated_line = generate_text(rng, 60)
    passages = [
        generate_text(rng, 49),
        generate_text(rng, 50),
        generate_text(rng, 51),
        generate_text(rng, 90, 20),
    ]
    texts = [
        f"{generate_text(rng, 10)}\n{replace_random_words(rng, paragraph, rng.randrange(7))}\r\n\n{generate_text(rng, 70)}"
        for _ in range(50)
    ]
    texts += [
        f" {generate_text(rng, 80)} {passage}\t{generate_text(rng, 60)}"
        for passage in passages * 3
    ]
    texts += [
        *passages * 2,
        long_text,
        long_text,
        f"{long_text[-2000:]} end",
        f"{repeated_line}\n{repeated_line}",
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    expected = find_repeated_word_indices(texts)

    rows = (
        deduplicate_passages(documents(shuffling, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    for row, text, removed in zip(rows, texts, expected, strict=True):
        assert {i for start, end in row.removed for i in range(start, end)} == removed
        assert row.n_removed_words == len(removed)
        assert split_words(row.text) == [
            w for i, w in enumerate(split_words(text)) if i not in removed
        ]
        assert removed or row.text == text


def test_edited_and_rewrapped_passage_is_removed_by_segment_matching(spark):
    rng = random.Random(7)
    words = generate_text(rng, 900).split()
    edited_words = [
        f"{word}q" if i % 50 == 25 else word for i, word in enumerate(words)
    ]
    rewrapped_text = "\n".join(
        " ".join(edited_words[i : i + 8]) for i in range(0, 900, 8)
    )
    original_text = " ".join([generate_text(rng, 300), *words])
    texts = [
        original_text,
        f"{generate_text(rng, 40)} {rewrapped_text} {generate_text(rng, 40)}",
    ]
    assert not get_shingles(texts[0], 50) & get_shingles(texts[1], 50)

    first, second = (
        deduplicate_passages(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    removed = {i for start, end in second.removed for i in range(start, end)}
    assert first.text == texts[0] and removed == find_repeated_word_indices(texts)[1]
    assert (
        removed <= set(range(40, 940)) and second.n_banded_words == len(removed) > 720
    )


def test_text_without_duplicate_units_is_unchanged():
    text = generate_text(random.Random(8), 200)
    null_list = pa.array([None], pa.list_(pa.int64()))
    assert (
        cut(pa.array([text]), null_list, null_list, BANDING)[0]["text"].as_py() == text
    )


def test_band_shared_by_many_documents_is_emitted_once():
    texts = [generate_text(random.Random(9), 80)] * 300
    batch = pa.record_batch({"text": texts, "doc_id": range(300)})
    first_packed, second_packed = pack_bands([batch, batch], 1, BANDING)
    partitions = {row["part"] < 0: row for row in first_packed.to_pylist()}

    assert len(set(partitions[False]["keys"])) == len(partitions[False]["keys"])
    assert (
        len(
            list_by_document(
                find_collisions(pa.Table.from_pylist([partitions[True]]), 1)
            )
        )
        == 300
    )
    assert max(second_packed["part"].to_pylist()) < 0


def test_single_repeated_word_produces_few_bands():
    (packed,) = pack_bands(
        [pa.record_batch({"text": ["w " * 50_000], "doc_id": [1]})], 1, BANDING
    )
    assert len(packed["keys"].flatten()) == 3 * BANDING.bands


def test_rows_with_null_or_equal_ids_are_not_deduplicated_against_each_other(spark):
    text = generate_text(random.Random(6), 60)
    rows = [(None, text), (1, text), (1, text), (1, f"a {text}"), (2, f"b\n{text}\nc")]
    rows += [(3, text)] * 2

    actual_df = deduplicate_passages(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(actual_df, [*rows[:4], (2, "b\nc"), (3, ""), (3, "")])


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_passages(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_tuned_bands_meet_target_recall_within_hash_budget(threshold):
    n_bands, rows_per_band = tune_bands(threshold, 0.999, 64)
    assert (
        n_bands * rows_per_band <= 64
        and 1 - (1 - threshold**rows_per_band) ** n_bands >= 0.999
    )


def test_rejects_recall_unreachable_within_hash_budget():
    with pytest.raises(ValueError, match="cannot give"):
        tune_bands(0.1, 0.999, 8)
