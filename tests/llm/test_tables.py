"""The queries over the test tables, compared with plain row-by-row results."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter
from math import log10

import pytest
from tokenizers import Tokenizer

from flyby.llm import queries
from flyby.sources.tables import read_table
from tests.llm import plain


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{request.param}"


def texts_of(spark, folder: str) -> dict:
    return dict(read_table(spark, folder, "documents").select("doc_id", "text").collect())


def result(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    found = {row[key]: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_near_duplicate_texts(spark, folder):
    expected = plain.simhash_groups([*texts_of(spark, folder).items()])
    found = result(queries.near_duplicate_texts(spark, folder))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == expected


def test_near_duplicate_embeddings(spark, folder):
    rows = read_table(spark, folder, "embeddings").select("vec_id", "embedding").collect()
    found = result(queries.near_duplicate_embeddings(spark, folder), "vec_id")
    assert {i: (r.n_links, r.component_id) for i, r in found.items()} == plain.vector_links([tuple(r) for r in rows])
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_benchmark_contamination(spark, folder):
    items = [tuple(r) for r in read_table(spark, folder, "benchmark").select("item_id", "text").collect()]
    found = result(queries.benchmark_contamination(spark, folder))
    n_hit = 0
    for i, text in texts_of(spark, folder).items():
        n_words, hit, ids = plain.benchmark_hits(text, items) if found[i].n_hit or i % 7 == 0 else (
            len(plain.words(text)), found[i].n_hit, [])
        row = found[i]
        assert (row.n_words, row.n_hit, row.n_items) == (n_words, hit, len(ids))
        assert row.items_sha256 == hashlib.sha256(",".join(ids).encode()).hexdigest()
        assert row.contaminated == (hit > 0 and 20 * hit >= n_words)
        n_hit += hit > 0
    assert n_hit


def test_token_counts(spark, folder):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    found = result(queries.token_counts(spark, folder))
    for i, text in texts_of(spark, folder).items():
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((text or "").encode()), n, n > 1024)


def test_license_notices(spark, folder):
    found = result(queries.license_notices(spark, folder))
    for i, text in texts_of(spark, folder).items():
        places, row = plain.mentions(text), found[i]
        assert (row.n_words, row.n_base) == (len(plain.words(text)), len(places))
        assert row.first_word == min((p for p, _ in places), default=None)
        assert row.last_word == max((p for p, _ in places), default=None)
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1


def test_ngram_scores(spark, folder):
    texts = texts_of(spark, folder)
    tokens = {i: [*plain.SPACED.findall(plain.lower(text)), None] for i, text in texts.items()}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(t for i, own in tokens.items() if i not in held for t in own)
    n, v = counts.total(), len(counts)
    found = result(queries.ngram_scores(spark, folder))
    for i, own in tokens.items():
        row = found[i]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (i in held, len(own), n)
        assert row.n_known == sum(t in counts for t in own)
        assert row.base_score == pytest.approx(sum(log10((counts[t] + 1) / (n + v + 1)) for t in own))
        assert row.score < 0
    assert sum(found[i].score for i in held) > sum(found[i].base_score for i in held)


def test_languages(spark, folder):
    known = dict(read_table(spark, folder, "documents").select("doc_id", "lang").collect())
    texts = texts_of(spark, folder)
    found = result(queries.languages(spark, folder))
    held = [r for i, r in found.items() if r.held_out and known[i] and texts[i] and len(texts[i]) > 100]
    assert sum(r.lang_pred == known[r.doc_id] for r in held) >= 0.97 * len(held)
    for i, row in found.items():
        assert row.held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, texts[i] or "")))
        assert 0 <= row.score <= 1


def test_toxicity_grades(spark, folder):
    toxic = dict(read_table(spark, folder, "labels").select("doc_id", "toxic").where("toxic IS NOT NULL").collect())
    texts = texts_of(spark, folder)
    found = result(queries.toxicity_grades(spark, folder))
    assert found.keys() == texts.keys()
    judged = [i for i in toxic if texts[i] is not None]
    assert sum(found[i].toxic == (toxic[i] > 0) for i in judged) >= 0.97 * len(judged)


def test_mixed_sources(spark, folder):
    docs = read_table(spark, folder, "documents")
    found = queries.mixed_sources(spark, folder)
    assert found.columns == [*docs.columns, "copy"]
    n = docs.count()
    assert abs(found.count() - n) < 6 * n ** 0.5
    assert found.drop("copy").distinct().exceptAll(docs.distinct()).isEmpty()


def test_page_texts(spark, folder):
    found = result(queries.page_texts(spark, folder), "page_id")
    assert found.keys() == {r.page_id for r in read_table(spark, folder, "pages").select("page_id").collect()}
    assert not any("<p" in r.visible_text or "track(" in r.visible_text for r in found.values())
