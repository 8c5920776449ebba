import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from stargauge.llm.pieces import DEFAULT_MODEL, SPACE_MARK, PieceModel
from stargauge.session import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def merge_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def unigram_file(merge_file, tmp_path_factory) -> Path:
    """Write a unigram model with the BPE model's vocabulary and random scores."""
    model = ModelProto.FromString(merge_file.read_bytes())
    rng = random.Random(10)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces:
        # These multiples of 0.25 sum exactly, even in SentencePiece's single precision.
        piece.score = -rng.randrange(8, 40) / 4
    path = tmp_path_factory.mktemp("unigram") / "unigram.model"
    path.write_bytes(model.SerializeToString())
    return path


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel()


@pytest.mark.parametrize("kind", ["merge_file", "unigram_file"])
def test_token_ids_match_sentencepiece_and_round_trip(spark, kind, request):
    path = request.getfixturevalue(kind)
    rng = random.Random(11)
    reference = SentencePieceProcessor(model_file=str(path))
    pieces = [
        reference.id_to_piece(i).replace(SPACE_MARK, " ")
        for i in range(259, len(reference))
    ]
    fillers = ["\n", "\x00", "𓀀", *(char * n for char in " =a" for n in range(40))]
    texts = ["".join(rng.choices(pieces + fillers * 100, k=12)) for _ in range(1500)]
    texts += [generate_text(rng, 20_000, 50), *EDGE_CASE_TEXTS[1:]]

    rows = (
        PieceModel(path)
        .tokenize(documents(spark, enumerate(texts)))
        .toArrow()
        .sort_by("doc_id")
    )
    assert rows["token_ids"].to_pylist() == reference.encode(texts, num_threads=1)
    assert all(rows["round_trip"].to_pylist())


def test_round_trip_preserves_nulls_duplicates_and_space_marker(spark, model):
    rows = [(None, None), (1, ""), (2, f"a{SPACE_MARK}b"), (2, f"a{SPACE_MARK}b")]
    actual = model.tokenize(documents(spark, rows)).collect()

    assert [tuple(row) for row in actual[:2]] == [
        (None, None, 0, True),
        (1, [], 0, True),
    ]
    assert actual[2] == actual[3] and actual[2].round_trip
    round_trip_col = model.decode(model.encode(F.col("text")))
    assert_same_rows(documents(spark, rows).select("doc_id", round_trip_col), rows)


def test_decode_handles_special_invalid_and_null_ids(spark, model):
    bos_id, lead_byte_id = 1, 3 + 0xC3
    ids = [[bos_id], [lead_byte_id], [-5, None, 10**6], None]
    ids_df = create_local_df(spark, zip(ids), "ids array<int>")

    decoded = [text for (text,) in ids_df.select(model.decode(F.col("ids"))).collect()]
    assert decoded == ["", "\ufffd", "⁇  ⁇  ⁇ ", None]


def test_empty_input_returns_no_tokens(spark, model):
    assert model.tokenize(documents(spark, [])).isEmpty()


def test_rejects_model_with_lossy_normalisation(merge_file, tmp_path):
    lossy_model = ModelProto.FromString(merge_file.read_bytes())
    lossy_model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "lossy.model").write_bytes(lossy_model.SerializeToString())
    with pytest.raises(ValueError, match="normalises"):
        PieceModel(tmp_path / "lossy.model")
