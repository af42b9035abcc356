"""Encode and decode documents with a byte-level BPE vocabulary, reusing the
encodings of passages that documents share.

A rolling hash over a document's bytes cuts it into chunks. The cuts depend on
the bytes around them alone, so a passage that recurs, in any place of any
document, gives the same chunks. Each distinct chunk is encoded once per task
and remembered. A cut can fall inside a word, where the tokens of the two
chunks are not those of the whole text, so every join is repaired: the text
around it is encoded again, reaching out on both sides until both chunks have
a token boundary that no context can move. The result equals the encoding of
the whole text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cauce.llm.rows import add_columns
from cauce.llm.token_counts import byte_symbols

VOCABULARY_FILE = "byte_bpe_50k.json"
# Bytes the rolling hash looks at, and a chunk's mean length.
WINDOW_BYTES = 16
CHUNK_BYTES = 1024
# Bytes of chunk text remembered per task; the cache starts anew beyond them.
CACHED_BYTES = 32 << 20
# How the vocabulary's pre-tokenizer splits a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def cut_points(data: np.ndarray) -> np.ndarray:
    """Where the rolling hash of the last ``WINDOW_BYTES`` bytes cuts ``data``."""
    if len(data) <= WINDOW_BYTES:
        return np.zeros(0, np.int64)
    hashed, width = data.astype(np.uint64) + np.uint64(1), 1
    with np.errstate(over="ignore"):
        power = HASH_BASE
        while width < WINDOW_BYTES:  # the hash of a window from those of its halves
            hashed = hashed[width:] + hashed[:-width] * power
            power, width = power * power, 2 * width
        mixed = (hashed ^ (hashed >> np.uint64(29))) * HASH_BASE
    return np.flatnonzero((mixed >> np.uint64(40)) % np.uint64(CHUNK_BYTES) == 0) + WINDOW_BYTES


def fixed_boundaries(data: np.ndarray) -> np.ndarray:
    """Positions where every encoding starts a new token: a space after a
    visible ASCII character. No token of such a vocabulary spans them."""
    return np.flatnonzero((data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)) + 1


def spans(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """``data`` as alternating spans: the inside of a chunk, from its first to
    its last fixed boundary, then the join up to the next chunk's inside. A
    chunk without two fixed boundaries is part of the join around it."""
    cuts, fixed = cut_points(data), fixed_boundaries(data)
    first = np.searchsorted(fixed, np.concatenate([[0], cuts]))
    last = np.searchsorted(fixed, np.concatenate([cuts, [len(data)]])) - 1
    at = 0
    for a, b in zip(first.tolist(), last.tolist()):
        if b > a:
            start, end = int(fixed[a]), int(fixed[b])
            if start > at:
                yield at, start
            yield start, end
            at = end
    if at < len(data):
        yield at, len(data)


def token_bytes(vocabulary: str) -> dict[bytes, int]:
    """Ids of a ``tokenizers`` vocabulary file by the bytes they stand for,
    special tokens last."""
    spec = json.loads(vocabulary)
    byte_of = {s: b for b, s in enumerate(byte_symbols())}
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in sorted(ids.items(), key=lambda x: x[1])}


class ChunkEncoder:
    """Token ids of whole texts from remembered encodings of their spans."""

    def __init__(self, vocabulary: str):
        ids = token_bytes(vocabulary)
        special = {t["content"]: ids.pop(t["content"].encode()) for t in json.loads(vocabulary)["added_tokens"]}
        # In these vocabularies a token's id is also the rank of its merge.
        self.encoding = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ids, special_tokens=special)
        self.known: dict[bytes, np.ndarray] = {}
        self.size = 0

    def encode(self, texts: list[str | None]) -> pa.Array:
        documents = []
        for text in texts:
            raw = (text or "").encode()
            documents.append([raw[a:b] for a, b in spans(np.frombuffer(raw, np.uint8))] if raw else [])
        if self.size > CACHED_BYTES:
            self.known, self.size = {}, 0
        for span in {s for d in documents for s in d} - self.known.keys():
            self.known[span] = self.encoding.encode_to_numpy(span.decode(), allowed_special="all").astype(np.int32)
            self.size += 2 * len(span) + 200
        parts = [self.known[s] for d in documents for s in d]
        lengths = np.array([sum(len(self.known[s]) for s in d) for d in documents])
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int32)))


def _vocabulary(df: DataFrame, path: str):
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_documents(df: DataFrame, vocabulary_path: str, text: str = "text", ids: str = "token_ids",
                     keep: list[str] | None = None) -> DataFrame:
    """``df`` with the token ids of each whole text, no special tokens added.

    Strings of special tokens inside a text become those tokens, as the
    ``tokenizers`` library does by default. Null and empty texts give an empty
    array. Repeated rows stay repeated; a column named like ``ids`` is replaced.
    """
    vocabulary = _vocabulary(df, vocabulary_path)

    def make():
        encoder = ChunkEncoder(vocabulary.value)
        return lambda texts: [encoder.encode(texts)]

    return add_columns(df, [text], [T.StructField(ids, T.ArrayType(T.IntegerType()))], make, keep)


def decode_documents(df: DataFrame, vocabulary_path: str, ids: str = "token_ids", text: str = "text",
                     keep: list[str] | None = None) -> DataFrame:
    """``df`` with the text that its token ids stand for, special tokens
    included; bytes that aren't UTF-8 become U+FFFD. Null arrays give null."""
    vocabulary = _vocabulary(df, vocabulary_path)

    def make():
        table = {i: token for token, i in token_bytes(vocabulary.value).items()}
        return lambda lists: [[None if x is None else b"".join([table[i] for i in x]).decode("utf-8", "replace") for x in lists]]

    return add_columns(df, [ids], [T.StructField(text, T.StringType())], make, keep)


def encoded_document_digests(spark, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text
    decoded from them, to compare encodings between systems."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    encoded = encode_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), path, keep=["doc_id"])
    return decode_documents(encoded, path, text="decoded").select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
