"""Token counts of a byte-level BPE tokenizer, merging only where needed.

The tokenizer first cuts a text into pieces and then merges each piece's
bytes into tokens.  Most pieces are vocabulary entries that come out as one
token.  Which entries do is proved once, by encoding every vocabulary string
alone; such pieces are then counted by a look-up, and only the remaining
pieces go through the tokenizer's merges.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MAX_REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 100


def split_pattern(tokenizer: Tokenizer) -> str:
    """The pattern by which byte-level BPE cuts texts into pieces, for the standard library, which is twice as fast.

    Which characters are letters, numbers and white space differs between
    versions of Unicode, so the tokenizer is asked.  It cuts the sequence of all characters
    where their kind changes; one character of each piece then tells the kind, by
    whether it stays in one piece with a letter, a number or a sign before it.
    """
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    ranges: dict[str, str] = {"a": "", "1": "", "!": "", "": r"\ "}
    for codes in (range(0xD800), range(0xE000, 0x110000)):
        for _, (first, end) in split("".join(map(chr, codes))):
            last = chr(codes[end - 1])
            kind = next((before for before in "a1!" if len(split(before + last)) == 1), "")
            ranges[kind] += rf"\U{codes[first]:08x}-\U{codes[end - 1]:08x}"
    L, N, _, S = ranges.values()
    return rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"


def whole_tokens(tokenizer: Tokenizer, pattern: re.Pattern) -> list[str]:
    """The vocabulary strings that are one piece and encode alone as one token."""
    texts = {tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())}
    pieces = sorted(t for t in texts if "�" not in t and pattern.findall(t) == [t])
    return [t for t, e in zip(pieces, tokenizer.encode_batch(pieces, add_special_tokens=False))
            if len(e.ids) == 1]


class PieceCounts(dict):
    """Tokens per piece; pieces not seen yet are merged by the tokenizer."""

    def __init__(self, tokenizer: Tokenizer, pattern: str, whole: tuple[str, ...]):
        super().__init__(dict.fromkeys(whole, 1))
        self.tokenizer, self.pattern, self.whole = tokenizer, re.compile(pattern), whole

    def of_text(self, text: str) -> int:
        pieces = self.pattern.findall(text)
        if new := [p for p in set(pieces) if p not in self]:
            merged = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            self.update(zip(new, map(len, merged)))
        n = sum(map(self.__getitem__, pieces))
        for piece in new:
            if len(piece) > LONGEST_REMEMBERED:
                del self[piece]
        if len(self) > MAX_REMEMBERED:
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        return n


@lru_cache(maxsize=1)
def piece_counts(tokenizer_json: str, pattern: str, whole: tuple[str, ...]) -> PieceCounts:
    """The counts that a worker keeps from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks already use all cores
    return PieceCounts(Tokenizer.from_str(tokenizer_json), pattern, whole)


def check_supported(tokenizer_json: str) -> list[str]:
    """The added tokens of a tokenizer file, after checking that it is plain byte-level BPE."""
    spec = json.loads(tokenizer_json)
    split = spec["pre_tokenizer"] or {}
    plain = (split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
             and split.get("use_regex", True) and spec["normalizer"] is None
             and spec["model"]["type"] == "BPE")
    added = spec["added_tokens"]
    if not plain or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        raise ValueError("only byte-level BPE without normalisation or prefix space is supported")
    return [t["content"] for t in added]


def count_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``n_tokens`` (bigint), replacing one of that name.

    Counts equal those of the tokenizers library for ``tokenizer_file``
    without begin, end, truncation or padding.  Added tokens that occur in a
    text count as one token each, as the library does by default.  NULL and
    empty texts have 0 tokens.  The file is read where this is called and
    sent to the workers, so executors need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    added = check_supported(tokenizer_json)
    cut = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    pattern = split_pattern(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, pattern, tuple(whole_tokens(tokenizer, re.compile(pattern)))))

    @F.arrow_udf("bigint")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = piece_counts(*shared.value)
        for texts in batches:
            totals = []
            for text in texts:
                parts = cut.split(text.as_py() or "")
                totals.append(len(parts) - 1 + sum(map(counts.of_text, parts)))
            yield pa.array(totals, pa.int64())

    return docs.withColumn("n_tokens", counted(text_col))
