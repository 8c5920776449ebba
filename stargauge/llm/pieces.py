"""SentencePiece encoding (by batched Viterbi search) and decoding. Neither requires a shuffle.

For a unigram model, the best path maximises the sum of piece scores. In a BPE model the scores are
merge ranks, so their sum is meaningless. The encoding is instead the unique path on which every
adjacent pair of pieces would stay separate if encoded in isolation (Berglund and van der Merwe,
2023), so the search disallows all other transitions. In both cases the ids match those of the
SentencePiece library.
"""

import hashlib
import os
import sys
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from stargauge.llm.kernels.ragged import Ragged, map_slices, ranges, slices
from stargauge.llm.kernels.viterbi import (
    DIRECTORY_BITS,
    NO_PIECE,
    Segmenter,
    Vocabulary,
    character_hashes,
    join_pieces,
)
from stargauge.llm.kernels.words import GOLDEN_GAMMA

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10.0

_Piece = ModelProto.SentencePiece


class PieceModel:
    """A lossless SentencePiece model with byte fallback and no input normalisation.

    ``path`` is a model file on the driver and defaults to one in ``TOKENIZER_DIR``. The model's
    lookup tables (a few megabytes) are serialised with the tasks.
    """

    def __init__(self, path: str | Path | None = None):
        content = Path(path or _default_model_path()).read_bytes()
        self.fingerprint = hashlib.sha256(content).hexdigest()
        model = ModelProto.FromString(content)
        _check_supported(model)
        self._prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
        self._vocabulary = _vocabulary(model)
        piece_bytes = [_piece_to_bytes(piece, model) for piece in model.pieces]
        self._spellings = pa.array(
            [*piece_bytes, piece_bytes[self._vocabulary.unknown]]
        )

    def encode(self, text: Column) -> Column:
        """Encode the full text as piece ids. Empty text gives an empty array, and null gives null.

        A literal U+2581 is encoded as bytes, whereas the library treats it as a space and loses it.
        """
        vocabulary = self._vocabulary

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            segmenter = Segmenter(vocabulary)
            for texts in batches:
                yield map_slices(segmenter.encode, texts)

        ids = F.arrow_udf(encode_batches, "array<int>")(self._prefixed(text))
        return F.when(text.isNotNull(), ids)

    def decode(self, ids: Column) -> Column:
        """Decode an array of piece ids to text. A null array gives null.

        Control pieces are skipped, and null or out-of-range ids are treated as the unknown piece.
        Invalid UTF-8 bytes are replaced with U+FFFD.
        """
        piece_bytes = self._spellings

        def decode_batch(batch: pa.Array) -> pa.Array:
            return map_slices(partial(join_pieces, spellings=piece_bytes), batch)

        text = F.make_valid_utf8(
            F.arrow_udf(decode_batch, "binary")(ids).cast("string")
        )
        start = F.when(text.startswith(self._prefix), len(self._prefix) + 1).otherwise(
            1
        )
        return F.when(ids.isNotNull(), F.substr(text, start))

    def tokenize(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, token_ids, n_tokens, round_trip`` for every row, including duplicates.

        ``round_trip`` is true if decoding the ids reproduces the text. Null text has null ids and
        zero tokens. Other columns are ignored, and empty input returns no rows. Texts are never
        truncated. Encoding is only vectorised across words, so an unbroken run of 100,000 letters
        takes about five seconds, 50 times as long as prose of the same length.
        """
        vocabulary = self._vocabulary
        piece_bytes = self._spellings

        # Encode and decode in the same worker, yielding each slice before processing the next.
        def encode_and_check(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segmenter = Segmenter(vocabulary)
            for batch in batches:
                for texts, doc_ids, has_text in slices(*batch.columns):
                    ids = segmenter.encode(texts)
                    is_lossless = pc.equal(
                        join_pieces(ids, piece_bytes), texts.cast(pa.binary())
                    )
                    yield pa.record_batch(
                        [doc_ids, has_text, ids, is_lossless], names=schema.names
                    )

        text = F.col("text").cast("string")
        rows = docs.select(
            self._prefixed(text), "doc_id", text.isNotNull().alias("has_text")
        )
        schema = (
            rows.schema[1:]
            .add("ids", ArrayType(IntegerType()))
            .add("round_trip", "boolean")
        )
        return rows.mapInArrow(encode_and_check, schema).select(
            "doc_id",
            F.when(F.col("has_text"), F.col("ids")).alias("token_ids"),
            F.size("ids").cast("long").alias("n_tokens"),
            "round_trip",
        )

    def _prefixed(self, text: Column) -> Column:
        prefixed = F.concat(F.lit(self._prefix), F.make_valid_utf8(text))
        return F.when(text != "", prefixed).otherwise("").alias("text")


def _default_model_path() -> Path:
    tokenizer_dir = os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir or not Path(tokenizer_dir, DEFAULT_MODEL).is_file():
        raise FileNotFoundError(
            f"Set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}."
        )
    return Path(tokenizer_dir, DEFAULT_MODEL)


def _check_supported(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    checks = {
        "is neither unigram nor BPE": trainer.model_type > TrainerSpec.BPE,
        "has no byte fallback": not trainer.byte_fallback,
        "puts spaces last": trainer.treat_whitespace_as_suffix,
        "normalises text": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "has user-defined or unused pieces": any(
            piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED) for piece in model.pieces
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"the model {' and '.join(errors)}")


def _piece_to_bytes(piece: _Piece, model: ModelProto) -> bytes:
    if piece.type == _Piece.BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    special_text = {_Piece.CONTROL: "", _Piece.UNKNOWN: model.trainer_spec.unk_surface}
    return special_text.get(piece.type, piece.piece.replace(SPACE_MARK, " ")).encode()


def _vocabulary(model: ModelProto) -> Vocabulary:
    piece_types = np.array([piece.type for piece in model.pieces])
    scores = np.array([piece.score for piece in model.pieces])
    unknown_id = int(np.argmax(piece_types == _Piece.UNKNOWN))
    ids, byte_ids = (
        {
            _piece_to_bytes(model.pieces[i], model): i
            for i in np.flatnonzero(piece_types == piece_type).tolist()
        }
        for piece_type in (_Piece.NORMAL, _Piece.BYTE)
    )
    joinable_pairs = np.zeros((256, 256), dtype=bool)
    joinable_pairs[:, 0x80:0xC0] = True
    for pair in {pair for piece_bytes in ids for pair in pairwise(piece_bytes)}:
        joinable_pairs[pair] = True

    ids = {piece_bytes.decode(): piece_id for piece_bytes, piece_id in ids.items()}
    scores[unknown_id], ranks, merge_pairs = scores.min() - UNKNOWN_PENALTY, None, None
    if model.trainer_spec.model_type == TrainerSpec.BPE:
        ids, ranks, merge_pairs = _build_merge_table(ids, scores)
        scores = np.zeros_like(scores)

    suffixes = list({piece[start:] for piece in ids for start in range(len(piece))})
    positions = ranges(
        np.zeros(len(suffixes), dtype=int), np.array([*map(len, suffixes)])
    )
    char_hashes = character_hashes(np.array([*map(ord, "".join(suffixes))]))
    keys = Ragged(
        char_hashes * GOLDEN_GAMMA ** positions.values.astype(np.uint64),
        positions.offsets,
    ).reduce(np.add)
    key_pieces = np.array(
        [ids.get(suffix, NO_PIECE) for suffix in suffixes], dtype=np.int32
    )
    # Hash the unknown piece as an invalid code point so that it never takes part in a merge.
    hashes = character_hashes(np.full(len(piece_types), sys.maxunicode + 1))
    lengths = np.ones(len(piece_types), np.int32)
    is_piece = key_pieces != NO_PIECE
    order = np.argsort(keys)
    hashes[key_pieces[is_piece]], lengths[key_pieces[is_piece]] = (
        keys[is_piece],
        positions.lengths[is_piece],
    )
    keys = np.append(keys[order], np.iinfo(np.uint64).max)
    leading_bits = (
        np.arange(1 << DIRECTORY_BITS, dtype=np.uint64) << 64 - DIRECTORY_BITS
    )
    return Vocabulary(
        keys=keys,
        key_pieces=np.append(key_pieces[order], np.int32(NO_PIECE)),
        directory=np.searchsorted(keys, leading_bits).astype(np.int32),
        hashes=hashes,
        lengths=lengths,
        scores=scores,
        bridged=joinable_pairs.ravel(),
        byte_pieces=np.array(
            [byte_ids[bytes([byte])] for byte in range(256)], dtype=np.int32
        ),
        unknown=unknown_id,
        ranks=ranks,
        parts=merge_pairs,
    )


def _build_merge_table(
    ids: dict[str, int], scores: np.ndarray
) -> tuple[dict, np.ndarray, np.ndarray]:
    """Return the reachable BPE pieces, their ranks (-1 for single characters) and merge pairs."""
    score_ranks = np.unique(-scores, return_inverse=True)[1].tolist()
    reachable = {piece: piece_id for piece, piece_id in ids.items() if len(piece) == 1}
    ranks = np.full(len(scores), -1)
    merge_pairs = np.full((len(scores), 2), NO_PIECE, dtype=np.int32)
    for piece, piece_id in ids.items():
        symbols, max_rank = list(piece), -1
        while candidates := [
            (score_ranks[ids[left + right]], pos)
            for pos, (left, right) in enumerate(pairwise(symbols))
            if left + right in ids
        ]:
            rank, pos = min(candidates)
            if len(symbols) == 2:
                if rank < max_rank or not ids.keys() >= set(symbols):
                    raise ValueError(f"the model ranks {piece!r} before a part of it")
                reachable[piece], ranks[piece_id], merge_pairs[piece_id] = (
                    piece_id,
                    rank,
                    [ids[part] for part in symbols],
                )
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            max_rank = max(max_rank, rank)
    return reachable, ranks, merge_pairs
