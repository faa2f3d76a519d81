"""Finding benchmark passages in documents with an Aho-Corasick automaton.

Benchmark questions and answers are cut into windows of consecutive words.
One automaton over all windows reads each document's normalised words once
and reports every window that occurs; word numbers are then mapped back to
character offsets of the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flyby.llm.storage import stored

# Words are runs of ASCII letters and digits and of all non-ASCII characters;
# A-Z are lower-cased.  Over UTF-8 bytes that is one translation table.
TO_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

# Items go into one automaton up to this many bytes of text.  Every word lies
# in up to 13 windows, so the automaton takes some hundred times the memory.
AUTOMATON_BYTES = 1 << 20

FOUND = ("struct<n_words:bigint, n_hit:bigint, "
         "spans:array<struct<first_word:bigint, last_word:bigint, start:bigint, end:bigint>>, "
         "items:array<string>>")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TO_WORD_BYTES).split()


def build_automaton(items: list[tuple[str | None, str | None]], window_words: int) -> ahocorasick.Automaton:
    """An automaton over the windows of ``items``, each with its length and item ids.

    An item with fewer words than a window is one window of its own; an item
    without words has none.
    """
    owners = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window_words + 1) if words else 0):
            window = words[i:i + window_words]
            owners[b" ".join(window).decode(), len(window)].add(item_id)
    automaton = ahocorasick.Automaton()
    for (window, n), ids in owners.items():
        automaton.add_word(f" {window} ", (n, ids))
    if owners:
        automaton.make_automaton()
    return automaton


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted word ranges without overlaps; ranges that touch are joined."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def search(automaton: ahocorasick.Automaton, text: str | None, before: dict | None) -> dict:
    """What ``automaton`` finds in a text, together with what was found ``before``."""
    words = words_of(text)
    spans = [(s["first_word"], s["last_word"]) for s in before["spans"]] if before else []
    items = set(before["items"]) if before else set()
    if words and len(automaton):
        line = f" {b' '.join(words).decode()} "
        seen, n_seen = 0, 0
        for end, (n, ids) in automaton.iter(line):
            n_seen += line.count(" ", seen, end)
            seen = end
            if not spans or spans[-1] != (n_seen - n, n_seen - 1):
                spans.append((n_seen - n, n_seen - 1))
            items |= ids
    spans = merged(spans)
    offsets = {}
    if spans:
        wanted = {w for span in spans for w in span}
        offsets = {i: m.span() for i, m in enumerate(WORD.finditer(text)) if i in wanted}
    return {"n_words": len(words), "n_hit": sum(b - a + 1 for a, b in spans),
            "spans": [{"first_word": a, "last_word": b, "start": offsets[a][0], "end": offsets[b][1]}
                      for a, b in spans],
            "items": sorted(items - {None})}


def searching(items: Broadcast, window_words: int) -> Callable[..., Column]:
    """A function of a text column and of what was found in it before."""
    @F.arrow_udf(FOUND)
    def searched(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = build_automaton(items.value, window_words)
        for texts, before in batches:
            yield pa.array([search(automaton, t.as_py(), b.as_py()) for t, b in zip(texts, before)], before.type)

    return searched.asNondeterministic()


def find_benchmark_passages(docs: DataFrame, items: DataFrame, text_col: str = "text",
                            item_id_col: str = "item_id", item_text_col: str = "text",
                            window_words: int = 13,
                            automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """``docs`` with a struct column ``found``, replacing one of that name.

    * ``n_words``: words of the text; ``n_hit``: words inside any occurrence of a window;
    * ``spans``: the ranges of hit words, by word number and by character offset in
      the original text (``end`` is exclusive);
    * ``items``: ids of the items with occurring windows, as sorted distinct strings.

    NULL and empty texts have no words.  Windows of an item with a NULL id
    count as hits but name no item; repeated items change nothing; without
    items nothing is found.

    The items are measured first.  Up to ``automaton_bytes`` of item text go to
    the workers as one automaton.  Larger sets are dealt into blocks of about
    that size, searched one after the other, with the findings so far kept in
    the shared folder.
    """
    known = items.select(F.col(item_id_col).cast("string"), F.col(item_text_col))
    size = known.agg(F.sum(F.octet_length(known[1]))).first()[0] or 0
    n_blocks = -(-size // automaton_bytes) or 1
    docs = docs.withColumn("found", F.lit(None).cast(FOUND))
    for block in range(n_blocks):
        part = known.where(F.pmod(F.xxhash64(known[1]), F.lit(n_blocks)) == block)
        shared = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in part.collect()])
        docs = docs.withColumn("found", searching(shared, window_words)(text_col, "found"))
        if n_blocks > 1:
            docs = stored(docs, "searched")
    return docs
