import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tests.llm.support import (
    keeps_clashing_columns,
    read,
    collect_records,
    table,
    with_conflicting_columns,
)
from tillwise.errors import ConfigurationError
from tillwise.llm import pieces
from tillwise.llm.queries import piece_ids
from tillwise.llm.viterbi import Segmenter, Vocabulary

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces  ",
    " " * 70 + "x",
    "tab\tand\r\nbreak\n\n",
    "<s> </s> <unk> <0x41>",
    "漢字とかな𠮷 😀👍🏽 e\u0301 \x00\ufeff",
    "a" * 1001,
    "-=" * 400,
    "supercalifragilistic" * 500,
]


@pytest.fixture(scope="module")
def model() -> bytes:
    return pieces.read_model()


def random_texts(alphabet: list[str], count: int = 400) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 90))) for _ in range(count)]


def build_unigram_model(*extra_pieces: str) -> bytes:
    """Build a small serialized unigram model with random scores and no byte fallback."""
    rng = random.Random(2)
    proto = sentencepiece_model_pb2.ModelProto()
    proto.pieces.add(piece="<unk>", type=proto.SentencePiece.UNKNOWN)
    random_pieces = {
        "".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(80)
    }
    for piece in sorted({*random_pieces, *"▁abc", "▁a", "▁bc", *extra_pieces}):
        proto.pieces.add(piece=piece, score=-rng.randint(1, 12))
    return proto.SerializeToString()


def test_bpe_ids_match_sentencepiece_and_round_trip(model):
    texts = EDGE_CASE_TEXTS + random_texts(
        [*"etaoinshr .,\nÉß1", "  ", "the", "ing", "漢"]
    )
    codec = pieces.Codec(model)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=model).encode(texts)
    assert codec.decode(ids).to_pylist() == texts


@pytest.mark.parametrize("extra_pieces", [(), ("a▁b", "c▁")])
def test_unigram_ids_match_sentencepiece(extra_pieces):
    model = build_unigram_model(*extra_pieces)
    texts = [*random_texts([*"aaabbcc  x"]), "a" * 999, "abc" * 300, "xx", "xx"]
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert pieces.Codec(model).encode(pa.array(texts)).to_pylist() == expected


def test_commits_pieces_as_soon_as_viterbi_paths_converge():
    scores = {"a": -3.0, "b": -3.0, "c": -3.0, "ab": -2.0, "bc": -1.0}
    segmenter = Segmenter(
        Vocabulary(dict.fromkeys(scores, 1), scores, (), 0, is_bpe=False)
    )
    assert list(segmenter.commits("ab", is_complete=False)) == []
    assert list(segmenter.commits("ab")) == [["ab"]]
    assert (
        list(segmenter.commits("abc" * 1000, is_complete=False)) == [["a", "bc"]] * 1000
    )


def test_edge_case_rows_round_trip(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "word " * 300_000]),
        (None, None),
        (1, " "),
        (1, " "),
    ]
    docs = with_conflicting_columns(table(spark, rows), "ids", "n_tokens")
    encoded = pieces.encode(docs, model, verify=True).withColumnRenamed(
        "text", "original"
    )
    decoded = collect_records(pieces.decode(encoded, model))
    assert len(decoded) == len(rows) and keeps_clashing_columns(decoded)
    for row in decoded:
        assert row["text"] == (row["original"] or "") and row["round_trip"]
        assert row["n_tokens"] == len(row["ids"])
    assert collect_records(pieces.encode(docs.limit(0), model)) == []


def test_literal_whitespace_marker_is_reported_as_lossy(spark, model):
    (row,) = collect_records(
        pieces.encode(table(spark, [(1, "a▁b")]), model, verify=True)
    )
    assert not row["round_trip"]


def test_invalid_and_special_ids_decode_to_fallback_text(model):
    bos_id, invalid_byte_id = 1, 3 + 0xFF
    ids = pa.array(
        [None, [], [bos_id], [None, -1, 10**6], [invalid_byte_id]], pa.list_(pa.int32())
    )
    assert pieces.Codec(model).decode(ids).to_pylist() == [
        "",
        "",
        "",
        "⁇  ⁇  ⁇ ",
        "\ufffd",
    ]


def test_rejects_unsupported_model_type(tmp_path):
    proto = sentencepiece_model_pb2.ModelProto.FromString(build_unigram_model())
    proto.trainer_spec.model_type = proto.trainer_spec.WORD
    (tmp_path / "words.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ConfigurationError, match="neither"):
        pieces.read_model(tmp_path / "words.model")


def test_query_encodes_every_document(spark, sample, model):
    processor = SentencePieceProcessor(model_proto=model)
    expected = {
        row["doc_id"]: processor.encode(row["text"])
        for row in read(sample, "documents")
    }
    actual = collect_records(piece_ids(spark, sample))
    assert {row["doc_id"]: row["ids"] for row in actual} == expected
    assert all(row["round_trip"] for row in actual)
