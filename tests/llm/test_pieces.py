"""Encoding into pieces must agree with the sentencepiece library, and the
pieces' spans must lead back to the original text."""

import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from cauce.llm.piece_encoding import Normalizer, PieceEncoder, decode_pieces, encode_pieces

PIECES = [" ", "  ", "   ", "\n", "\t", "▁", "\x00", "a", "the", "tion", "À", "é", "é", "ﬁ", "½", "１２", "ｶﾞ", "　", "\xa0",
          "​", "漢字", "한", "한", "😀", "\U0001F468‍\U0001F469", "7", "2024", "...", "<s>", "</s>", "<0x0A>", "�", "ﷺ"]


@pytest.fixture(scope="module")
def texts():
    """Random mixtures of awkward pieces, made up for the test."""
    rng = random.Random(3)
    return [None, "", " ", "   ", "▁", "x" * 5000, "漢字" * 500, *("".join(rng.choices(PIECES, k=rng.randrange(1, 30))) for _ in range(400))]


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    with open(f"{tokenizer_dir}/piece_bpe_32k.model", "rb") as file:
        return file.read()


@pytest.fixture(autouse=True)
def short_parts(monkeypatch):
    """Texts of the test are long enough to be encoded in parts."""
    monkeypatch.setattr("cauce.llm.piece_encoding.PART_CHARS", 20)


def test_rows_equal_the_library(table, texts, tokenizer_dir):
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    documents = table([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, PIECE_IDS string")
    rows = decode_pieces(encode_pieces(documents, path), path, text="decoded").orderBy("doc_id").collect()
    expected = [library.encode(t or "") for t in texts]
    assert [r.piece_ids for r in rows] == expected
    assert [r.decoded for r in rows] == [library.decode(i) if i else "" for i in expected]
    for r, t in zip(rows, texts):
        ends = [0, *r.byte_ends]
        assert ends == sorted(ends) and ends[-1] == len((t or "").encode())
    assert encode_pieces(table([], "doc_id long, text string"), path).count() == 0


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nmt_nfkc_cf", "identity"])
@pytest.mark.parametrize("squeeze", [True, False])
@pytest.mark.parametrize("prefix", [True, False])
def test_character_maps_and_spans(texts, model, rule, squeeze, prefix):
    """The same vocabulary behind other normalisation rules, span by span."""
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules = sentencepiece_model_pb2.ModelProto.FromString(sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
    spec.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    spec.normalizer_spec.remove_extra_whitespaces, spec.normalizer_spec.add_dummy_prefix = squeeze, prefix
    library = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
    changed = spec.SerializeToString()
    ids, ends = PieceEncoder(changed, Normalizer(changed)).encode(texts)
    for text, found, until in zip(texts, ids.to_pylist(), ends.to_pylist()):
        pieces = library.encode(text or "", return_type="proto").pieces
        assert found == [p.id for p in pieces]
        assert until == [p.end for p in pieces]
