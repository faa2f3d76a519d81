"""The operators' results worked out row by row, to compare with."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import xxhash

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return WORD.findall(lower(text))


def groups(ids: list, pairs: list[tuple]) -> dict:
    """The smallest id that each id reaches."""
    near = defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    out: dict = {}
    for first in sorted(ids):
        todo = [first] if first not in out else []
        while todo:
            x = todo.pop()
            if x not in out:
                out[x] = first
                todo += near[x]
    return out


def simhash(text: str | None, size: int = 3) -> int:
    found = SPACED.findall(lower(text))
    if not found:
        return 0
    size = min(size, len(found))
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i:i + size]).encode(), 42) for i in range(len(found) - size + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def simhash_groups(docs: list[tuple[int, str | None]]) -> dict[int, tuple[str, int]]:
    prints = {i: simhash(text) for i, text in docs}
    by_print = defaultdict(list)
    for i, p in prints.items():
        by_print[p].append(i)
    pairs = [(ids[0], i) for ids in by_print.values() for i in ids]
    pairs += [(by_print[a][0], by_print[b][0]) for a, b in combinations(by_print, 2) if (a ^ b).bit_count() <= 2]
    found = groups(list(prints), pairs)
    return {i: (f"{p:016x}", found[i]) for i, p in prints.items()}


def vector_links(rows: list[tuple[int, list | None]], cosine: float = 0.95) -> dict[int, tuple[int, int]]:
    good = {i: np.array(v, float) for i, v in rows
            if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    pairs = []
    for a, b in combinations(good, 2):
        if len(good[a]) == len(good[b]):
            x, y = good[a], good[b]
            if x @ y / np.sqrt((x @ x) * (y @ y)) >= cosine:
                pairs.append((a, b))
    n = Counter(i for pair in pairs for i in pair)
    found = groups([i for i, _ in rows], pairs)
    return {i: (n[i], found[i]) for i, _ in rows}


def benchmark_hits(text: str | None, items: list[tuple], size: int = 13) -> tuple[int, int, list[str]]:
    """Words, hit words and ids of the items that occur."""
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        windows = {tuple(item[i:i + size]) for i in range(max(1, len(item) - size + 1))} if item else set()
        for window in windows:
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found.add(str(item_id))
    return len(own), len(hit), sorted(found - {"None"})


def mentions(text: str | None) -> list[tuple[int, str]]:
    """Where the counted licence phrases start, and their labels."""
    own = words(text)
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    return [(i, label) for i in range(len(own)) for phrase, label in phrases.items()
            if tuple(own[i:i + len(phrase)]) == phrase]
