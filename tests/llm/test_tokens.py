"""Counting, encoding and decoding must agree with the tokenizers library."""

import random

import pytest
from tokenizers import Tokenizer

from cauce.llm.chunk_encoding import decode_documents, encode_documents
from cauce.llm.token_counts import count_tokens

PIECES = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", chr(0x2003), chr(0x3000), "a", "B", "İ", "Σ", "ΑΣ", "é", "e" + chr(0x301),
          chr(0xFB01), "½", "٣", "12", "'s", "'T", "'ll", "<|endoftext|>", "<|startoftext|>", "<|endof", "!", "...", "😀",
          "漢字", chr(0x200B), "ß", "ẞ", "the", "tion", "\x00", "\r\n", chr(0xFEFF), "한"]


@pytest.fixture(scope="module")
def texts():
    """Random mixtures of awkward pieces, made up for the test, and passages that recur at other offsets."""
    rng = random.Random(5)
    mixed = ["".join(rng.choices(PIECES, k=rng.randrange(40))) for _ in range(300)]
    passage = " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randrange(1, 12))) for _ in range(2000))
    return [None, "", *mixed, *mixed[:5], "x" * 5000, passage, "Now: " + passage + " end", passage[777:] + passage[:999]]


@pytest.fixture(scope="module")
def documents(table, texts):
    return table([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, N_TOKENS string")


def expected(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)], tokenizer


def test_counts_equal_the_length_of_the_encoding(documents, texts, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    ids, _ = expected(path, texts)
    rows = count_tokens(documents, path, limit=1000).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [len(i) for i in ids]
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in texts]
    assert [r.over_limit for r in rows] == [len(i) > 1000 for i in ids]


def test_encoding_and_decoding_equal_the_library(documents, texts, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    ids, tokenizer = expected(path, texts)
    encoded = encode_documents(documents, path)
    rows = decode_documents(encoded, path, text="decoded").orderBy("doc_id").collect()
    assert [r.token_ids for r in rows] == ids
    assert [r.decoded for r in rows] == [tokenizer.decode(i, skip_special_tokens=False) for i in ids]


def test_empty_table(table, tokenizer_dir):
    none = table([], "doc_id long, text string")
    assert count_tokens(none, f"{tokenizer_dir}/word_bpe_49k.json").count() == 0
    assert encode_documents(none, f"{tokenizer_dir}/byte_bpe_50k.json").count() == 0
