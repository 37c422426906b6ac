import os
import random
import struct
from pathlib import Path

import pytest
import sentencepiece

from fxloom.llm.piece_model import PieceType, Piece, PieceModel
from fxloom.llm.tokenizer import PieceTokenizer, tokenize
from tests.llm.support import EDGE_CASE_TEXTS, TEXTS_SCHEMA, documents
from tests.support import make_df, collect_sorted

UNIGRAM, BPE, WORD = 1, 2, 3


@pytest.fixture(scope="module")
def public_file():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def public_model(public_file):
    return PieceModel.parse(public_file)


@pytest.fixture(scope="module")
def tokenizer(public_model):
    return PieceTokenizer(public_model)


def encode_proto_field(field_number: int, data: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(data)]) + data


def build_model_proto(
    pieces, model_type: int, *, squeeze: bool = False, prefix: bool = True
) -> bytes:
    entries = (
        encode_proto_field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([24, kind])
        for text, score, kind in pieces
    )
    has_bytes = any(piece.kind == PieceType.BYTE for piece in pieces)
    settings = encode_proto_field(
        2, bytes([24, model_type, 0x98, 2, has_bytes])
    ) + encode_proto_field(3, bytes([24, prefix, 32, squeeze]))
    return b"".join(encode_proto_field(1, entry) for entry in entries) + settings


def generate_random_texts(model: PieceModel, count: int) -> list[str]:
    rng = random.Random(1)
    fragments = [piece.text.replace("▁", " ") for piece in model.pieces] + list(
        "   \n😀𠀀\x00▁Ａﬁaet="
    ) * 400
    repeated_chars = [character * length for character in " a=" for length in range(40)]
    return [
        "".join(rng.choices(fragments, k=rng.randrange(10))) for _ in range(count)
    ] + repeated_chars


def assert_matches_sentencepiece(spark, model_proto: bytes, texts: list[str]):
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    piece_tokenizer = PieceTokenizer(PieceModel.parse(model_proto))
    encoded_df = documents(spark, texts).select(
        "doc_id", piece_tokenizer.encode("text").alias("ids")
    )
    expected = [
        (doc_id, ids, reference.decode(ids))
        for doc_id, ids in enumerate(reference.encode(texts))
    ]
    assert (
        collect_sorted(encoded_df.withColumn("text", piece_tokenizer.decode("ids")))
        == expected
    )


def test_bpe_encode_and_decode_match_sentencepiece(spark, public_file, public_model):
    assert_matches_sentencepiece(
        spark,
        public_file,
        generate_random_texts(public_model, 20_000)
        + EDGE_CASE_TEXTS[1:]
        + ["ab" * 3_000],
    )


@pytest.mark.parametrize(
    "model_type, byte_pieces, squeeze, prefix",
    [
        (UNIGRAM, True, False, True),
        (UNIGRAM, False, True, True),
        (BPE, False, True, False),
    ],
)
def test_model_variants_match_sentencepiece(
    spark, public_model, model_type, byte_pieces, squeeze, prefix
):
    # Reuse the public vocabulary with synthetic scores. Coarse scores keep sums exact and make ties frequent.
    rng = random.Random(2)
    filtered_pieces = [
        piece
        for piece in public_model.pieces
        if byte_pieces or piece.kind != PieceType.BYTE
    ]
    pieces = [
        piece._replace(score=-rng.randrange(4, 40) / 4) for piece in filtered_pieces
    ]
    model_proto = build_model_proto(pieces, model_type, squeeze=squeeze, prefix=prefix)
    assert_matches_sentencepiece(
        spark, model_proto, generate_random_texts(public_model, 5_000)
    )


def test_applies_normalization_character_map(spark, public_model):
    normalizer_proto = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc", escape_whitespaces=True
    ).serialized_model_proto()
    assert_matches_sentencepiece(
        spark,
        build_model_proto(public_model.pieces, BPE) + normalizer_proto,
        ["Ａﬁ ①\tx", ""],
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, public_file, tokenizer):
    rng = random.Random(3)
    reference = sentencepiece.SentencePieceProcessor(model_proto=public_file)
    space_id = reference.piece_to_id("▁")
    id_sequences = [
        [
            rng.choice([0, 1, space_id, rng.randrange(300), rng.randrange(32_000)])
            for _ in range(n % 6)
        ]
        for n in range(3_000)
    ]
    ids_df = make_df(
        spark,
        list(enumerate([*id_sequences, None, [None, -5, 32_000]])),
        "n int, ids array<int>",
    )
    expected = [
        *(reference.decode(ids) for ids in id_sequences),
        None,
        reference.decode([0, 0, 0]),
    ]
    assert collect_sorted(ids_df.select("n", tokenizer.decode("ids"))) == list(
        enumerate(expected)
    )


def test_tokenizes_edge_case_rows_and_checks_round_trip(spark, tokenizer, as_if_huge):
    docs_df = make_df(
        spark,
        [(None, "a"), (1, None), (2, ""), (3, "a▁b"), (4, "<s>"), (4, "<s>")],
        TEXTS_SCHEMA,
    )
    assert collect_sorted(
        tokenize(docs_df, tokenizer), "doc_id", "n_tokens", "round_trip"
    ) == [
        (None, 1, True),
        (1, 0, True),
        (2, 0, True),
        (3, 2, False),
        (4, 3, True),
        (4, 3, True),
    ]
    assert collect_sorted(
        docs_df.filter("doc_id = 1").select(tokenizer.encode("text"))
    ) == [(None,)]


def test_rejects_unsupported_models():
    pieces = [Piece("<unk>", 0, PieceType.UNKNOWN), Piece("a")]
    with pytest.raises(ValueError, match="word and character"):
        PieceModel.parse(build_model_proto(pieces, WORD))
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.parse(
            build_model_proto([*pieces, Piece("<x>", 0, PieceType.USER_DEFINED)], BPE)
        )
