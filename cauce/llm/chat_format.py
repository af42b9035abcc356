"""Format conversations as token sequences for training.

Each turn becomes ``<|turn|>`` role ``<|text|>`` text ``<|end|>``. Role and
text are encoded on their own and the three control tokens, whose ids lie past
the vocabulary, are put between them, so no text can form a control token.
Strings that steer this or other chat templates are escaped inside texts as
well, so that they stay plain text when the formatted text is encoded anew.
The loss mask covers what the assistant says.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from cauce.llm.rows import add_columns

VOCABULARY_FILE = "byte_bpe_50k.json"
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
# Control strings of this template and of common others.
CONTROLS = (TURN, TEXT, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|startoftext|>", "<s>", "</s>",
            "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]")
# A control string without or with backslashes after its first character.
_ESCAPABLE = re.compile("|".join(rf"(?<={re.escape(c[0])})\\*(?={re.escape(c[1:])})" for c in CONTROLS))


def escape(text: str) -> str:
    """``text`` with one more backslash inside every control string, also
    where there are some already, so that ``unescape`` gives it back."""
    return _ESCAPABLE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPABLE.sub(lambda m: m[0][1:], text)


def _tokenizer(vocabulary: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True  # their strings inside a text are text
    return tokenizer


def _vocabulary(df: DataFrame, path: str):
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def assemble(tokenizer: Tokenizer, roles: list[str], texts: list[str]) -> tuple[pa.Array, pa.Array]:
    """Token ids and loss mask of each turn."""
    turn, text, end = (tokenizer.get_vocab_size() + i for i in range(3))
    encoded = [np.array(e.ids, np.int32) for e in tokenizer.encode_batch_fast(
        [escape(s) for pair in zip(roles, texts) for s in pair], add_special_tokens=False)]
    controls = [np.array([c], np.int32) for c in (turn, text, end)]
    segments = [s for r, t in zip(encoded[::2], encoded[1::2]) for s in (controls[0], r, controls[1], t, controls[2])]
    # Where segments end, by prefix sums; the mask is the prefix sum of a step
    # up where a learned text begins and a step down where it ends.
    ends = np.cumsum([0, *map(len, segments)])
    learned = 5 * np.flatnonzero(np.array([r == LEARNED_ROLE for r in roles], bool)) + 3
    steps = np.zeros(ends[-1] + 1, np.int8)
    np.add.at(steps, ends[learned], 1)
    np.add.at(steps, ends[learned + 1], -1)
    offsets = pa.array(ends[::5].astype(np.int32))
    ids = np.concatenate(segments) if segments else np.zeros(0, np.int32)
    return (pa.ListArray.from_arrays(offsets, pa.array(ids)),
            pa.ListArray.from_arrays(offsets, pa.array(np.cumsum(steps[:-1], dtype=np.int8))))


def format_turns(turns: DataFrame, vocabulary_path: str, role: str = "role", text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """``turns`` (one row per turn) with ``token_ids`` and ``loss_mask`` (1 for
    tokens to learn), arrays of equal length. A conversation is its rows in
    order, so one of any length is spread over tasks.

    Null roles and texts are empty. Repeated rows stay repeated; columns named
    like the new ones are replaced.
    """
    vocabulary = _vocabulary(turns, vocabulary_path)

    def make():
        tokenizer = _tokenizer(vocabulary.value)
        return lambda roles, texts: assemble(tokenizer, [r or "" for r in roles], [t or "" for t in texts])

    outputs = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("loss_mask", T.ArrayType(T.ByteType()))]
    return add_columns(turns, [role, text], outputs, make, keep)


def read_turns(formatted: DataFrame, vocabulary_path: str, keep: list[str] | None = None) -> DataFrame:
    """``formatted`` turns with what their tokens say: ``role`` and ``text``
    unescaped, ``learned_text`` (the text under the loss mask, unescaped) and
    ``formatted_chars``, the length of the turn written out as text."""
    vocabulary = _vocabulary(formatted, vocabulary_path)

    def make():
        tokenizer = _tokenizer(vocabulary.value)
        first = tokenizer.get_vocab_size()
        controls = len(TURN) + len(TEXT) + len(END)

        def read(ids, masks):
            parts = []
            for tokens, mask in zip(ids, masks):
                middle = tokens.index(first + 1)
                parts += [tokens[1:middle], tokens[middle + 1:-1], [t for t, m in zip(tokens, mask) if m]]
            said = tokenizer.decode_batch(parts, skip_special_tokens=False)
            chars = [len(r) + len(t) + controls for r, t in zip(said[::3], said[1::3])]
            return [[unescape(s) for s in said[i::3]] for i in range(3)] + [chars]

        return read

    outputs = [T.StructField(c, T.StringType()) for c in ("role", "text", "learned_text")]
    return add_columns(formatted, ["token_ids", "loss_mask"], [*outputs, T.StructField("formatted_chars", T.LongType())], make, keep)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per ``conv_id`` the number of turns and digests of what ``read_turns``
    gives, in order of ``turn``, to verify an export. Digests advance turn by
    turn over sorted rows, so a conversation is never held in memory.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, said, learned, n, chars, size = None, None, None, 0, 0, 0
        for frame in frames:
            done = []
            for conv, role, text, loss, length in zip(*(frame[c] for c in ("conv_id", "role", "text", "learned_text", "formatted_chars"))):
                if said is None or conv != now:
                    if said is not None:
                        done.append((now, n, said.hexdigest(), chars, learned.hexdigest(), size))
                    now, said, learned, n, chars, size = conv, hashlib.sha256(), hashlib.sha256(), 0, 0, 0
                said.update(f"{role}\n{text}\n".encode())
                learned.update(loss.encode())
                n, chars, size = n + 1, chars + len(loss), size + length
            yield pd.DataFrame(done, columns=names)
        if said is not None:
            yield pd.DataFrame([(now, n, said.hexdigest(), chars, learned.hexdigest(), size)], columns=names)

    # As text, since pandas turns whole numbers beside nulls into rounded ones.
    return (turns.select(F.col("conv_id").cast("string"), "turn", "role", "text", "learned_text", "formatted_chars").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInPandas(run, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
            .withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType)))


def verified_chats(conversations: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format all conversations and read them back: a row per conversation
    with its size and digests of the turns and of the text to learn."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    formatted = format_turns(conversations, path, keep=["conv_id", "turn"])
    return conversation_digests(read_turns(formatted, path, keep=["conv_id", "turn"]))
