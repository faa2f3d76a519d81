"""Passages that repeat themselves: runs of a few words said over and over.

A run is a stretch of consecutive words with a smallest period q, that is,
every word equals the one q places before it, which no neighbouring word
extends.  Runs of at least ``MIN_TIMES`` periods and ``MIN_WORDS`` words count.

They are found with a suffix automaton.  Its suffix links form a tree in which
the path from a prefix of the text to the root holds all endings of that prefix.  Each
word in turn colours the path of its prefix with its place, as a link-cut
tree does: the path is cut out of those of earlier words, one segment for each
place at which endings last stood.  If a segment's longest ending is no shorter
than the distance to that place, it is a square, a passage said twice; as it
cannot be longer to the left, it is a run once the next word breaks the period.

Most texts repeat nothing, so the automaton is built only for stretches of words
in which every three words in a row stood shortly before (see ``suspects``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_TIMES = 4
MIN_WORDS = 6
# Words compared at once when looking for suspects; a longer text is compared alone.
WORDS_AT_ONCE = 500_000

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_links(words: list) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of some words: each state's link and longest length, and the state of each prefix.

    State 0 stands for nothing, state 1 for the empty text.
    """
    link, length, moves, prefixes = [0, 0], [0, 0], [{}, {}], []
    last = 1
    for word in words:
        new, state = len(link), last
        link.append(1)
        length.append(length[last] + 1)
        moves.append({})
        while state and word not in moves[state]:
            moves[state][word] = new
            state = link[state]
        if state:
            target = moves[state][word]
            if length[target] != length[state] + 1:
                copy = len(link)
                link.append(link[target])
                length.append(length[state] + 1)
                moves.append(moves[target].copy())
                link[target] = copy
                while state and moves[state].get(word) == target:
                    moves[state][word] = copy
                    state = link[state]
                target = copy
            link[new] = target
        prefixes.append(new)
        last = new
    return link, length, prefixes


class Paths:
    """Coloured paths of a tree that doesn't change, as splay trees ordered by depth (a link-cut tree).

    The nodes of a path share a colour, kept at the root of its splay tree.
    ``up`` is a node's parent in its splay tree or, for the root of one, the
    node that its path hangs from.
    """

    def __init__(self, link: list[int]):
        self.up = link.copy()
        self.left, self.right, self.colour = ([0] * len(link) for _ in range(3))

    def rotate(self, node: int) -> None:
        up, left, right = self.up, self.left, self.right
        parent = up[node]
        above = up[parent]
        if left[above] == parent:
            left[above] = node
        elif right[above] == parent:
            right[above] = node
        near, far = (left, right) if left[parent] == node else (right, left)
        child = near[parent] = far[node]
        if child:
            up[child] = parent
        far[node] = parent
        up[parent], up[node] = node, above

    def splay(self, node: int) -> None:
        """Make ``node`` the root of its splay tree."""
        up, left, right = self.up, self.left, self.right
        parent = up[node]
        while left[parent] == node or right[parent] == node:
            above = up[parent]
            if left[above] == parent or right[above] == parent:
                self.colour[node] = self.colour[above]
                self.rotate(parent if (left[above] == parent) == (left[parent] == node) else node)
            else:
                self.colour[node] = self.colour[parent]
            self.rotate(node)
            parent = up[node]

    def recolour(self, node: int, colour: int) -> Iterator[tuple[int, int]]:
        """Give the path from ``node`` to the root one colour; yield the deepest node and old colour of each segment."""
        up, right, colours = self.up, self.right, self.colour
        below, at = 0, node
        while at:
            self.splay(at)
            if colours[at]:
                yield at, colours[at]
            if right[at]:
                colours[right[at]] = colours[at]
            right[at] = below
            below, at = at, up[at]
        self.splay(node)
        colours[node] = colour


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run of some words."""
    link, length, prefixes = suffix_links(words)
    paths, found = Paths(link), []
    for end, prefix in enumerate(prefixes, 1):
        for state, earlier in paths.recolour(prefix, end):
            period = end - earlier
            size = length[state] + period
            if size >= max(MIN_WORDS, MIN_TIMES * period) and (end == len(words) or words[end] != words[end - period]):
                found.append((end - size, size, period))
    return found


def suspects(words: list, starts: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of words, as first place and end, that hold every run; few other words are in them.

    ``starts`` are the places at which texts start; no stretch crosses one.  In
    a run of q-word periods, three words in a row end at all but its first q + 2
    places that also stood q places before.  So these places are at least
    3 q - 2 in a row, and places whose three words stood further back than such a
    row allows are left out, until none is.
    """
    n_bits = np.uint64(len(words).bit_length())
    text = np.zeros(len(words), np.uint64)
    text[starts[starts < len(words)]] = 1
    text = np.cumsum(text, dtype=np.uint64)
    ends = np.flatnonzero(text[2:] == text[:-2]) + 2
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = text[ends]
    for back in range(3):
        mixed = (mixed ^ hashes[ends - back]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    # Equal words in a row come together in order of their places, which fill the lower bits.
    ordered = np.sort((mixed >> n_bits << n_bits) | ends.astype(np.uint64))
    again = np.flatnonzero(ordered[1:] >> n_bits == ordered[:-1] >> n_bits)
    places = (ordered & ((np.uint64(1) << n_bits) - np.uint64(1))).astype(np.int64)
    at, back = places[again + 1], places[again + 1] - places[again]
    rank = np.argsort(at)
    at, back = at[rank], back[rank]
    while len(at):
        row = np.cumsum(np.diff(at, prepend=at[0]) > 1)
        size = np.bincount(row)[row]
        near = (3 * back <= size + 2) & (size >= MIN_WORDS - 3)
        if near.all():
            break
        at, back = at[near], back[near]
    if not len(at):
        return []
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    ends = np.append(at[first[1:] - 1], at[-1]) + 1
    begins = at[first] - (ends - at[first] + 2) // 3 - 2
    begins = np.maximum(begins, starts[np.searchsorted(starts, at[first], "right") - 1])
    found: list[tuple[int, int]] = []
    for begin, end in zip(begins.tolist(), ends.tolist()):
        while found and found[-1][1] > begin:
            begin = min(begin, found.pop()[0])
        found.append((begin, end))
    return found


def runs_of_texts(texts: list[list]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as words, by start and then period."""
    starts = np.cumsum([0, *map(len, texts)])
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    words = [word for text in texts for word in text]
    for begin, end in suspects(words, starts[:-1]) if len(words) > MIN_WORDS - 1 else ():
        number = int(np.searchsorted(starts, begin, "right")) - 1
        found[number] += [(int(begin - starts[number]) + start, length, period)
                          for start, length, period in runs_of(words[begin:end])]
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, with only the first period of each run."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def groups_of(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of consecutive texts, about ``WORDS_AT_ONCE`` together."""
    group, n_words = [], 0
    for text in texts.cast(pa.binary()):
        group.append((text.as_py() or b"").split())
        n_words += len(group[-1])
        if n_words >= WORDS_AT_ONCE:
            yield group
            group, n_words = [], 0
    if group:
        yield group


def find_repetitions(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``repeated``, replacing one of that name.

    * ``runs``: ``start`` (number of the first word, from 0), ``length`` and ``period`` in words, by
      start and then period;
    * ``collapsed``: the text's words joined by single spaces, without the repeated periods.

    Words are separated by ASCII white space.  NULL and empty texts have no runs
    and an empty ``collapsed``.  A worker needs about 700 bytes for each word of the
    longest repetitive passage.
    """
    @F.arrow_udf("struct<runs:array<struct<start:bigint, length:bigint, period:bigint>>, collapsed:string>")
    def repeated(texts: pa.Array) -> pa.Array:
        runs, left = [], []
        for group in groups_of(texts):
            found = runs_of_texts(group)
            left += map(collapsed, group, found)
            runs += [[dict(zip(("start", "length", "period"), run)) for run in own] for own in found]
        return pa.StructArray.from_arrays([pa.array(runs, pa.list_(RUN)), pa.array(left, pa.binary()).cast(pa.string())],
                                          ["runs", "collapsed"])

    return docs.withColumn("repeated", repeated.asNondeterministic()(text_col))


def summarised(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per text of ``find_repetitions``: its most repetitive run, and digests of all runs and of what is left.

    The run is the one with the most periods, then the first, then the shortest period; a text without runs has NULLs.
    """
    runs = F.col("repeated.runs")
    nothing = F.lit(None).cast("struct<start:bigint, length:bigint, period:bigint>")
    most = F.aggregate(runs, nothing, lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform(runs, lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(id_col, F.size(runs).cast("bigint").alias("n_runs"), most.alias("_most"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                        F.sha2("repeated.collapsed", 256).alias("collapsed_sha256")).select(
        id_col, "n_runs", "_most.start", "_most.length", "_most.period",
        F.expr("1000 * _most.length div _most.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
