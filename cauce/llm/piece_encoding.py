"""Encode documents with a SentencePiece model and tell which bytes of the
original text each piece covers.

A text is normalised first: at every position the longest key of the model's
compiled character map that matches is replaced, and each normalised character
remembers the original one it came from. The library then finds the pieces of
the normalised text. A piece's place there, looked up in the alignment, gives
its span of bytes in the original.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from cauce.llm.rows import add_columns

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # how a model writes a space
BYTE_PIECE, USER_PIECE = 6, 4  # piece types in a model file
# Longer texts than this many characters are encoded in parts.
PART_CHARS = 1_000_000


def character_map(compiled: bytes) -> dict[str, str]:
    """What a model's compiled character map replaces, by key.

    The map is a 32-bit size, a double-array trie of that many bytes and the
    replacements, each ended by a zero byte. A trie unit holds a label in its
    low byte, a leaf flag in bit 8 and the offset of its children from bit 10
    on, in steps of 256 if bit 9 is set.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64)
    replacements = compiled[4 + size:]
    children = lambda at: at ^ ((units[at] >> 10) << (8 if units[at] & 512 else 0))
    labels, found, open_nodes = np.arange(1, 256), {}, [(int(children(0)), b"")]
    while open_nodes:
        base, key = open_nodes.pop()
        places = base ^ labels
        inside = places < len(units)
        places = np.where(inside, places, 0)
        for label in labels[inside & ((units[places] & 0x800000FF) == labels)].tolist():
            at, longer = base ^ label, key + bytes([label])
            below = int(children(at))
            if units[at] & 256:
                start = int(units[below]) & 0x7FFFFFFF
                found[longer.decode("utf-8", "surrogateescape")] = replacements[start:replacements.index(b"\0", start)].decode()
            open_nodes.append((below, longer))
    return found


class Normalizer:
    """A model's normalisation, with the original character of each new one."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model).normalizer_spec
        self.map = character_map(spec.precompiled_charsmap)
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.longest = max(map(len, self.map), default=0)
        # Only these places can begin a key: a key of one character, or one
        # followed by the second character of a longer key.
        alone = {k for k in self.map if len(k) == 1}
        second = {k[1] for k in self.map if len(k) > 1}
        parts = ["[" + "".join(map(re.escape, sorted(alone))) + "]"] if alone else []
        parts += [".(?=[" + "".join(map(re.escape, sorted(second))) + "])"] if second else []
        self.candidates = re.compile("|".join(parts), re.DOTALL) if parts else None

    def replace(self, text: str) -> tuple[str, np.ndarray]:
        """``text`` with the longest keys replaced, left to right, and for each
        character the place of the original one."""
        made, sources, done, at = [], [], 0, 0
        while found := self.candidates.search(text, at):
            start = found.start()
            length = next((n for n in range(min(self.longest, len(text) - start), 0, -1) if text[start:start + n] in self.map), 0)
            at = start + max(length, 1)
            if length:
                new = self.map[text[start:at]]
                made += [text[done:start], new]
                sources += [np.arange(done, start), np.full(len(new), start)]
                done = at
        return "".join([*made, text[done:]]), np.concatenate([*sources, np.arange(done, len(text))])

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and the byte of ``text`` at which each of its
        characters begins; one more entry tells where the last one ends."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        starts = np.zeros(len(codes) + 1, np.int64)
        np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), out=starts[1:])
        if self.candidates:
            text, source = self.replace(text)
            starts = starts[np.append(source, len(codes))]
        if self.squeeze:
            blank = np.array([c == " " for c in text], bool)
            kept = ~(blank & np.concatenate([[True], blank[:-1]]))
            text = "".join(c for c, k in zip(text, kept.tolist()) if k)
            starts = starts[np.append(np.flatnonzero(kept), len(kept))]
        if not text:
            return "", starts[-1:]
        if self.prefix:
            text, starts = " " + text, np.concatenate([starts[:1], starts])
        text = text.replace(" ", SPACE)
        if self.squeeze:
            text = text.rstrip(SPACE)
        return text, starts[:len(text) + 1]


class PieceEncoder:
    """Piece ids of whole texts and the bytes that each piece covers."""

    def __init__(self, model: bytes, normalize: Normalizer):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        if any(p.type == USER_PIECE for p in spec.pieces):
            raise ValueError("models with user-defined symbols aren't supported")
        self.normalize = normalize
        self.unknown = spec.trainer_spec.unk_id
        byte_values = [int(p.piece[3:5], 16) if p.type == BYTE_PIECE else 0 for p in spec.pieces]
        self.lengths = np.array([1 if p.type == BYTE_PIECE else len(p.piece) for p in spec.pieces])
        self.continues = np.array([0x80 <= b < 0xC0 for b in byte_values])
        crossed = spec.trainer_spec.treat_whitespace_as_suffix or any(SPACE in p.piece.lstrip(SPACE) for p in spec.pieces)
        self.word_end = None if crossed else re.compile(f"[^{SPACE}](?={SPACE})")
        # The texts that the library gets are normalised already.
        for name in ("add_dummy_prefix", "remove_extra_whitespaces"):
            setattr(spec.normalizer_spec, name, False)
        spec.normalizer_spec.precompiled_charsmap = b""
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())

    def _parts(self, text: str) -> Iterator[str]:
        """A very long text in parts that end where a word does. No piece
        reaches over such a place, so the parts' pieces are the text's."""
        at = 0
        while self.word_end and (end := self.word_end.search(text, at + PART_CHARS)):
            yield text[at:end.end()]
            at = end.end()
        yield text[at:]

    def _pieces(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a normalised text, and the characters that each covers. Of
        the pieces that spell one character as bytes, the last one covers it."""
        ids = self.processor.encode(text, return_type="numpy").astype(np.int64)
        if self.unknown in ids:
            return ids, np.array([len(p.surface) for p in self.processor.encode(text, return_type="proto").pieces])
        lengths = self.lengths[ids]
        lengths[:-1][self.continues[ids[1:]]] = 0
        return ids, lengths

    def encode(self, texts: list[str | None]) -> tuple[pa.Array, pa.Array]:
        """Ids of each text, and where in its UTF-8 bytes each piece ends."""
        found, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for text in texts:
            normal, starts = self.normalize(text or "")
            ids, lengths = map(np.concatenate, zip(*map(self._pieces, self._parts(normal))))
            found.append(ids)
            ends.append(starts[np.cumsum(lengths)])
        offsets = pa.array(np.cumsum([len(f) for f in found]).astype(np.int32))
        return (pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found).astype(np.int32))),
                pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ends).astype(np.int32))))


def _model(df: DataFrame, path: str):
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_pieces(df: DataFrame, model_path: str, text: str = "text", ids: str = "piece_ids", ends: str = "byte_ends",
                  keep: list[str] | None = None) -> DataFrame:
    """``df`` with the piece ids of each whole text, as the ``sentencepiece``
    library gives them without begin and end, and ``ends``: the byte of the
    original text (UTF-8) at which each piece ends. A piece begins where the
    one before ends; pieces that stand for no original byte cover none.

    Null and empty texts give empty arrays. Repeated rows stay repeated;
    columns named like the new ones are replaced.
    """
    model = _model(df, model_path)
    normalize = df.sparkSession.sparkContext.broadcast(Normalizer(model.value))

    def make():
        return PieceEncoder(model.value, normalize.value).encode

    numbers = T.ArrayType(T.IntegerType())
    return add_columns(df, [text], [T.StructField(ids, numbers), T.StructField(ends, numbers)], make, keep)


def decode_pieces(df: DataFrame, model_path: str, ids: str = "piece_ids", text: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """``df`` with the text that its piece ids stand for; null arrays give null."""
    model = _model(df, model_path)

    def make():
        processor = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        return lambda lists: [[None if x is None else processor.decode(x) if x else "" for x in lists]]

    return add_columns(df, [ids], [T.StructField(text, T.StringType())], make, keep)


def piece_digests(spark, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece count of every document, with digests of its ids and of the text
    decoded from them, to compare encodings between systems. ``covered_bytes``
    tells how much of the original text the pieces' spans cover."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    encoded = encode_pieces(spark.read.parquet(f"{source_dir}/documents.parquet"), path, keep=["doc_id"])
    slim = encoded.select("doc_id", "piece_ids", F.coalesce(F.try_element_at("byte_ends", F.lit(-1)), F.lit(0)).alias("covered_bytes"))
    return decode_pieces(slim, path, text="decoded").select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("piece_ids", ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"), F.col("covered_bytes").cast("long"))
