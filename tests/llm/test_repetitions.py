"""Runs of repeated words compared with a search for every period."""

from __future__ import annotations

import random

import pytest

from flyby.llm import repetitions


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // repetitions.MIN_TIMES + 1):
        end = period
        while end < len(words):
            start = end
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            length = end - start + period
            if length >= max(repetitions.MIN_WORDS, repetitions.MIN_TIMES * period):
                # The smallest period of a stretch is found first.
                found.setdefault((start - period, length), period)
            end += 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def texts() -> list[list[int]]:
    """Made-up texts of few words, most of them with passages said several times."""
    pick, out = random.Random(5), []
    for i in range(1500):
        words = [pick.randrange(1 + i % 10) for _ in range(pick.randrange(30))]
        for _ in range(i % 4):
            part = [pick.randrange(8) for _ in range(pick.randint(1, 9))]
            words += part * pick.randint(2, 8) + part[:pick.randrange(9)] + words[:6]
        out.append(words)
    return out


def test_runs(texts):
    for words in texts:
        assert sorted(repetitions.runs_of(words), key=lambda r: (r[0], r[2])) == plain_runs(words)


def test_suspects_lose_no_run(texts):
    for i in range(0, len(texts), 50):
        assert repetitions.runs_of_texts(texts[i:i + 50]) == [*map(plain_runs, texts[i:i + 50])]


def test_documents(spark):
    long = " ".join(f"w{i % 50_000}" for i in range(250_000))
    rows = [(1, "a\tb a b a  b\na b c"), (2, None), (3, ""), (4, " x "), (5, "no no no no no no"), (5, "no no no no no no"), (6, long)]
    docs = spark.createDataFrame([(i, t, "?") for i, t in rows], "doc_id int, text string, repeated string")
    found = repetitions.find_repetitions(docs)
    runs = {r.doc_id: ([tuple(x) for x in r.repeated.runs], r.repeated.collapsed) for r in found.collect()}
    assert runs.pop(6) == ([(0, 250_000, 50_000)], " ".join(f"w{i}" for i in range(50_000)))
    assert runs == {1: ([(0, 8, 2)], "a b c"), 2: ([], ""), 3: ([], ""), 4: ([], "x"), 5: ([(0, 6, 1)], "no")}
    summary = {r.doc_id: r for r in repetitions.summarised(found).collect()}
    assert (summary[1].start, summary[1].exponent_milli, summary[2].n_runs, summary[2].start) == (0, 4000, 0, None)
    assert repetitions.find_repetitions(docs.limit(0)).isEmpty()
