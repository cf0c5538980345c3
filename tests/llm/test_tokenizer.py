import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tempoboard.llm import jobs
from tempoboard.llm.piece_model import Kind, PieceModel
from tempoboard.llm.tokenizer import DEFAULT_MODEL_NAME, Tokenizer
from tempoboard.llm.transducer import PieceTransducer
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import rows_of


def load_tokenizer_pair(model_bytes):
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
    return PieceTransducer(PieceModel.parse(model_bytes)), reference


def read_bpe_model():
    return (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL_NAME).read_bytes()


@pytest.fixture(scope="module")
def bpe():
    return load_tokenizer_pair(read_bpe_model())


def encode_piece_entry(text, score=0.0, kind=Kind.NORMAL):
    """Serialize one vocabulary piece in the SentencePiece model's protobuf format."""
    text_bytes = text.encode()
    body = (
        bytes([10, len(text_bytes)])
        + text_bytes
        + struct.pack("<BfBB", 21, score, 24, kind)
    )
    return bytes([10, len(body)]) + body


def test_shortest_path_encoding_matches_sentencepiece_bpe(bpe):
    transducer, reference = bpe
    rng = random.Random(0)
    pieces = [reference.id_to_piece(id).replace("▁", " ") for id in range(259, 32000)]
    pools = [pieces, pieces[:300], [" ", "  ", "\n", "-", "=", "a", "😀", "▁"]]
    texts = [
        "".join(rng.choice(rng.choice(pools)) for _ in range(n % 30))
        for n in range(5000)
    ]
    texts += ["a" * 700, " " * 300 + "x", "</s><s>", prose(1, 5000)]
    assert transducer.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text(st.characters(codec="utf-8", exclude_characters="▁")), max_size=4)
)
def test_encode_decode_round_trip_is_lossless(bpe, texts):
    transducer, _ = bpe
    assert (
        transducer.decode(transducer.encode(pa.array(texts, pa.string()))).to_pylist()
        == texts
    )


def test_bpe_does_not_split_user_defined_pieces():
    # Synthetic markers that overlap, nest, span words and partially overlap normal pieces.
    markers = ["<turn>", "<turn>>", "n><", "e▁q", "▁<go>", "😀😀", "hx"]
    marker_entries = b"".join(
        encode_piece_entry(marker, kind=Kind.USER_DEFINED) for marker in markers
    )
    transducer, reference = load_tokenizer_pair(read_bpe_model() + marker_entries)
    rng = random.Random(2)
    fragments = [*"<> qx😀", "<turn>", "turn", "<go>", "the", "th", " "]
    texts = ["".join(rng.choices(fragments, k=n % 20)) for n in range(3000)]
    ids = transducer.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert set(map(reference.piece_to_id, markers)) <= set(ids.flatten().to_pylist())
    assert transducer.decode(ids).to_pylist() == texts


@pytest.mark.parametrize("user_defined", [[], ["①Ａ", "ｂ", "bbbbb"]])
def test_unigram_model_with_normalization_matches_sentencepiece(user_defined):
    rng = random.Random(1)
    # Build a synthetic vocabulary with random scores.
    multi_char_pieces = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abfi", k=n % 3 + 2))
        for n in range(90)
    }
    entries = [
        encode_piece_entry(text, -rng.uniform(1, 9))
        for text in [*"▁abfi1", *sorted(multi_char_pieces)]
    ]
    entries += [
        encode_piece_entry(text, kind=Kind.USER_DEFINED) for text in user_defined
    ]
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    vocabulary = encode_piece_entry("<unk>", kind=Kind.UNKNOWN) + b"".join(entries)
    transducer, reference = load_tokenizer_pair(
        vocabulary + normalizer.serialized_model_proto()
    )
    texts = [
        "".join(rng.choices("aabbfi  \nﬁ①Ａｂé\u0301\u200b", k=n % 25))
        for n in range(2000)
    ]

    def decode_with_approx_score(ids):
        return reference.decode(ids), pytest.approx(
            sum(map(reference.get_score, ids)), abs=1e-3
        )

    for actual, expected in zip(
        transducer.encode(pa.array(texts)).to_pylist(), reference.encode(texts)
    ):
        assert (
            reference.decode(actual),
            sum(map(reference.get_score, actual)),
        ) == decode_with_approx_score(expected)


def test_path_ties_are_broken_by_longest_last_piece():
    pieces = ["▁", "a", "b", "c", "ab", "bc"]
    entries = [
        encode_piece_entry("<unk>", kind=Kind.UNKNOWN),
        *[encode_piece_entry(p, -1.0) for p in pieces],
    ]
    transducer, reference = load_tokenizer_pair(b"".join(entries))
    assert (
        transducer.encode(pa.array(["abc"]))[0].as_py()
        == reference.encode("abc")
        == [1, 2, 6]
    )


def test_encoded_documents_job_matches_sentencepiece_ids(spark, samples, bpe):
    data_dir = str(samples / "sf0.001")
    documents = rows_of(jobs.read_table(spark, data_dir, "documents"), "doc_id", "text")
    encoded = [(id, bpe[1].encode(text)) for id, text in documents]
    expected = [(id, ids, True, len(ids)) for id, ids in encoded]
    assert rows_of(jobs.encoded_documents(spark, data_dir)) == expected


def test_rejects_unsupported_models():
    with pytest.raises(ValueError, match="unused"):
        PieceModel.parse(encode_piece_entry("ab", kind=Kind.UNUSED))


def test_encodes_and_decodes_edge_case_rows_in_spark(spark, bpe):
    _, reference = bpe
    tokenizer = Tokenizer(spark)
    texts = [*EDGE_CASE_TEXTS, "one", "a▁b", prose(2, 500_000)]
    documents_df = make_documents_df(spark, texts, token_ids=["clash"] * len(texts))
    encoded_df = documents_df.withColumn(
        "token_ids", tokenizer.encode("text")
    ).withColumns(
        {
            "back": tokenizer.decode("token_ids"),
            "same": tokenizer.encode_checked("text").round_trip,
        }
    )
    assert rows_of(encoded_df, "doc_id", "token_ids", "back", "same") == [
        (id, reference.encode(text), text.replace("▁", " "), "▁" not in text)
        for id, text in enumerate(text or "" for text in texts)
    ]
    assert encoded_df.limit(0).collect() == []

    id_lists = [None, [], [1, *reference.encode("hi"), 2], [None], [10**6], [3 + 0xFF]]
    ids_df = spark.createDataFrame(list(enumerate(id_lists)), "n int, ids array<int>")
    decoded = [text for _, text in rows_of(ids_df, "n", tokenizer.decode("ids"))]
    assert decoded == ["", "", "hi", " ⁇ ", " ⁇ ", "�"]


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    tokenizer = Tokenizer(spark)
    # Deliberately corrupted: a stray continuation byte before "ok".
    invalid_df = spark.sql("SELECT string(X'806F6B') AS text")
    assert rows_of(invalid_df, tokenizer.decode(tokenizer.encode("text"))) == [("�ok",)]
