"""Test tokenizer encoding and decoding against the SentencePiece library."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from cellwake.llm import queries, tokenizer
from cellwake.llm.kernels import lattice, vocabulary
from tests.llm import corpus


@pytest.fixture(scope="module")
def tricky_texts(pieces):
    """Concatenate random vocabulary pieces so that merges compete across piece boundaries."""
    rng = random.Random(1)
    parts = [
        *map(pieces.text, pieces.searchable),
        *[" ", "   ", "🦖", "\n", "a", "="] * 2000,
    ]
    runs = [character * length for character in " a=." for length in range(1, 70)]
    return [
        "<s> </s>",
        "a▁b",
        *runs,
        *("".join(rng.choices(parts, k=8)) for _ in range(3000)),
    ]


def write_modified_model(model_path, output_dir, modify_fn):
    model = sentencepiece_model_pb2.ModelProto.FromString(Path(model_path).read_bytes())
    modify_fn(model)
    (output_dir / "altered.model").write_bytes(model.SerializeToString())
    return str(output_dir / "altered.model")


def test_bpe_ids_match_sentencepiece(pieces, model_path, tricky_texts, monkeypatch):
    monkeypatch.setattr(lattice, "LATTICE_BYTES", 30_000)
    actual = tokenizer.Codec(pieces).encode(pa.array(tricky_texts)).to_pylist()
    assert actual == SentencePieceProcessor(model_file=model_path).encode(tricky_texts)


def test_unigram_ids_match_sentencepiece(model_path, tricky_texts, tmp_path):
    def convert_to_unigram(model):
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        model.normalizer_spec.add_dummy_prefix = False
        for piece_id, piece in enumerate(model.pieces):
            piece.score = -4 - piece_id * 7 % 5

    path = write_modified_model(model_path, tmp_path, convert_to_unigram)
    actual = (
        tokenizer.Codec(vocabulary.load(path))
        .encode(pa.array(tricky_texts))
        .to_pylist()
    )
    assert actual == SentencePieceProcessor(model_file=path).encode(tricky_texts)


def test_rejects_model_without_byte_fallback(model_path, tmp_path):
    path = write_modified_model(
        model_path, tmp_path, lambda m: setattr(m.trainer_spec, "byte_fallback", False)
    )
    with pytest.raises(ValueError, match="no byte fallback"):
        vocabulary.load(path)


def test_edge_case_rows_round_trip(spark):
    rows = corpus.with_edge_case_rows(["  leading and trailing  "])
    encoded_df = tokenizer.encode(corpus.documents(spark, rows))
    assert all(
        row.round_trip and row.n_tokens == len(row.ids) for row in encoded_df.collect()
    )
    decoded_counts = Counter(map(tuple, tokenizer.decode(encoded_df).collect()))
    assert decoded_counts == Counter((doc_id, text or "") for doc_id, text in rows)


def test_literal_whitespace_marker_is_flagged_as_lossy(spark):
    assert (
        not tokenizer.encode(corpus.documents(spark, [(1, "a▁b")])).first().round_trip
    )


def test_decode_skips_null_control_and_out_of_range_ids(spark, model_path):
    processor = SentencePieceProcessor(model_file=model_path)
    hello_ids = processor.encode("hello")
    invalid_byte_id = processor.piece_to_id("<0xFF>")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [None, -5, 99_999, *hello_ids],
        [invalid_byte_id],
        [*hello_ids, 0],
    ]
    decoded_df = tokenizer.decode(
        corpus.table(spark, enumerate(id_lists), "doc_id long, ids array<int>")
    )
    expected = ["", "", "hello", "hello", "�", processor.decode(id_lists[-1])]
    assert [row.text for row in sorted(decoded_df.collect())] == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        tokenizer.decode(tokenizer.encode(corpus.documents(spark, []))).collect() == []
    )


def test_sample_corpus_ids_match_sentencepiece(spark, tables, model_path):
    processor = SentencePieceProcessor(model_file=model_path)
    docs = queries.read(spark, tables, "documents").collect()
    actual = {
        row.doc_id: row.ids for row in queries.document_tokens(spark, tables).collect()
    }
    assert actual == {row.doc_id: processor.encode(row.text) for row in docs}
