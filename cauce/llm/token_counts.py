"""Count a text's tokens under a byte-pair vocabulary without encoding it.

A word's count is its number of initial symbols minus the merges that apply.
The merges are found with a heap of adjacent pairs, lowest rank first, over a
linked list of symbols, so a word of n symbols takes n log n steps even when a
text is one very long word.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cauce.llm.rows import add_columns

VOCABULARY_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
# Words remembered per task; the cache starts anew beyond it.
CACHED_WORDS = 1_000_000

# The characters with the Unicode property White_Space.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Control characters that Python's str.split() also takes for white space.
SPLIT_TOO_FAR = regex.compile(r"[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself where printable, else the next from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordMerges:
    """Merge ranks of a vocabulary whose words end in a suffix symbol."""

    def __init__(self, merges: list[list[str]], word_end: str):
        self.symbol_of: dict[str, int] = {}
        self.pairs: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            self.pairs[self._symbol(left), self._symbol(right)] = (rank, self._symbol(left + right))
        signs = byte_symbols()
        self.inner = [self._symbol(s) for s in signs]
        self.last = [self._symbol(s + word_end) for s in signs]

    def _symbol(self, text: str) -> int:
        return self.symbol_of.setdefault(text, len(self.symbol_of))

    def count(self, word: bytes) -> int:
        """Tokens of one word: its bytes minus the merges that apply."""
        n = len(word)
        if n < 2:
            return n
        symbols = [self.inner[b] for b in word]
        symbols[-1] = self.last[word[-1]]
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        pairs = self.pairs
        heap = [(*found, i) for i in range(n - 1) if (found := pairs.get((symbols[i], symbols[i + 1])))]
        heapq.heapify(heap)
        merges = 0
        while heap:
            rank, merged, i = heapq.heappop(heap)
            j = after[i]
            # A pair is stale once a merge has replaced one of its symbols.
            if symbols[i] < 0 or j < 0 or pairs.get((symbols[i], symbols[j])) != (rank, merged):
                continue
            merges += 1
            symbols[i], symbols[j] = merged, -1
            k = after[i] = after[j]
            if k >= 0:
                before[k] = i
                if found := pairs.get((merged, symbols[k])):
                    heapq.heappush(heap, (*found, i))
            h = before[i]
            if h >= 0 and (found := pairs.get((symbols[h], merged))):
                heapq.heappush(heap, (*found, h))
        return n - merges


class TokenCounter(dict):
    """Tokens of each run of characters between white space, remembered."""

    def __init__(self, vocabulary: str):
        super().__init__()
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.merges = WordMerges([m.split(" ") if isinstance(m, str) else m for m in model["merges"]], model["end_of_word_suffix"])
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", WHITE_SPACE))
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]))
        self.spaces = regex.compile(f"[{WHITE_SPACE}]+")
        self.word_counts: dict[str, int] = {}

    def of_word(self, word: str) -> int:
        n = self.word_counts.get(word)
        if n is None:
            n = self.word_counts[word] = self.merges.count(word.encode())
        return n

    def __missing__(self, run: str) -> int:
        # A special token's string counts as that one token.
        parts = self.special.split(run)
        n = len(parts) - 1
        for part in parts:
            # Character by character, a capital sigma lowers to the plain small one.
            lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            n += sum(map(self.of_word, self.words.findall(lowered)))
        if len(self) >= CACHED_WORDS:
            self.clear()
            self.word_counts.clear()
        self[run] = n
        return n

    def of_text(self, text: str) -> int:
        runs = self.spaces.split(text) if SPLIT_TOO_FAR.search(text) else text.split()
        return sum(map(self.__getitem__, runs))


def count_tokens(df: DataFrame, vocabulary_path: str, text: str = "text", limit: int = CONTEXT_TOKENS,
                 keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens) of each whole text.

    The vocabulary is a ``tokenizers`` file of a byte-pair model with word
    ends. Null and empty texts have no bytes and no tokens. Repeated rows stay
    repeated; columns named like the new ones are replaced.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = df.sparkSession.sparkContext.broadcast(file.read())

    def make():
        counter = TokenCounter(vocabulary.value)
        return lambda texts: [[len(t.encode()) if t else 0 for t in texts], [counter.of_text(t) if t else 0 for t in texts]]

    counted = add_columns(df, [text], [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())], make, keep)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document and whether it exceeds the context length."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return count_tokens(documents, os.path.join(folder, VOCABULARY_FILE), keep=["doc_id"])
