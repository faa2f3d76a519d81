"""Small made-up rows: NULLs, empty and long texts, ties, repeats, empty tables and clashing names."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flyby.llm import (decontamination, embeddings, html_text, language, licenses, mixing, ngram_model, queries, simhash,
                       tokens, toxicity)
from flyby.llm.components import connected_components
from flyby.llm.hash_arrays import CountArrays, hash_of, write_counts
from tests.llm import plain

LONG = " ".join(f"word{i % 977}" for i in range(150_000))
# Made up for the tests; "blorg" and "zonk" stand for insults.
TEXTS = ["a calm text", None, "", "  \n ", "a calm text", "!!! 123", "You blorg, you ZONK!", "ünï çödé <|endoftext|> x", LONG]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with a repeated row and columns named like results."""
    rows = [(i, t, "s", -1, "x", "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, source string, n_tokens int, found string, "
                                 "detections string").repartition(3)


def test_components(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, i) for i in range(1001, 1200)]
    edges = spark.createDataFrame([*chain, *star, (5, 5), (5, 6)], "a long, b long")
    found = dict(connected_components(edges).collect())
    assert found == {**dict.fromkeys(range(301), 0), **dict.fromkeys(range(1000, 1200), 1000)}
    assert connected_components(edges.limit(0)).isEmpty()


def test_simhash(docs):
    rows = simhash.near_duplicates(docs).collect()
    expected = plain.simhash_groups([*enumerate(TEXTS)])
    assert len(rows) == len(TEXTS) + 1
    assert {r.doc_id: (f"{r.fingerprint % (1 << 64):016x}", r.component_id) for r in rows} == expected
    assert simhash.near_duplicates(docs.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        simhash.near_duplicates(docs, max_distance=3)


def test_vectors_at_a_cell_border():
    """Two near vectors whose first block is apart by all that its share of the distance allows share a cell there."""
    budget, dimensions = 0.1, 16
    width = embeddings.cell_width(budget, dimensions, 8)
    assert (width / 2) ** 2 > budget / 2 + embeddings.SLACK


def test_links_between_fingerprints(spark, monkeypatch):
    """Fingerprints at distances 1, 2 and 3, with a group linked only through a middle one."""
    prints = {1: 0b1, 2: 0b111, 3: 0b11111, 4: 0b11111111, 5: 1 << 63, 6: 0b1}
    signed = F.create_map(*(F.lit(x) for i, p in prints.items() for x in (i, p - (1 << 64) if p >> 63 else p)))
    monkeypatch.setattr(simhash, "fingerprint", lambda text, size: signed[F.col("doc_id")])
    docs = spark.createDataFrame([(i, "") for i in prints], "doc_id int, text string")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 1, 6: 1}


def test_tokens(docs):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    tokenizer = tokens.Tokenizer.from_file(path)
    rows = tokens.count_tokens(docs, path).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        assert row.n_tokens == len(tokenizer.encode(row.text or "", add_special_tokens=False).ids)
    assert tokens.count_tokens(docs.limit(0), path).isEmpty()


def test_tokens_of_every_character():
    """Every character stands after letters, numbers, signs, spaces and itself."""
    tokenizer = tokens.Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    counts = tokens.PieceCounts(tokenizer, tokens.split_pattern(tokenizer), ())
    texts = ["".join(f"a{chr(c)}1{chr(c)}{chr(c)}! {chr(c)}x" for c in range(start, start + 256))
             for start in range(0, 0x110000, 256) if not 0xD800 <= start < 0xE000]
    assert [*map(counts.of_text, texts)] == [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def test_benchmark_passages(spark, docs):
    items = [(1, "calm text"), (None, "you"), (2, None), (3, ""), (1, "calm text"), (4, LONG[200:400])]
    table = spark.createDataFrame(items, "item_id int, text string")
    for size in (1 << 20, 100):  # one automaton, then several
        rows = decontamination.find_benchmark_passages(docs, table, automaton_bytes=size).collect()
        assert len(rows) == len(TEXTS) + 1
        for row in rows:
            if row.text != LONG:
                n_words, n_hit, found = plain.benchmark_hits(row.text, items)
                assert (row.found.n_words, row.found.n_hit, row.found["items"]) == (n_words, n_hit, found)
            for span in row.found.spans:
                assert len(plain.words(row.text[span.start:span.end])) == span.last_word - span.first_word + 1
    nothing = decontamination.find_benchmark_passages(docs, table.limit(0)).agg(F.sum("found.n_hit")).first()[0]
    assert nothing == 0
    assert decontamination.find_benchmark_passages(docs.limit(0), table).isEmpty()


def plain_probabilities(texts: list[str | None], order: int) -> dict[tuple, dict]:
    """P(word | context) for every context of ``order - 1`` words in ``texts`` and every known word; None: unknown."""
    lines = [[*["<"] * (order - 1), *plain.SPACED.findall(plain.lower(t)), ">"] for t in texts]
    grams = Counter(tuple(line[i:i + order]) for line in lines for i in range(len(line) - order + 1))
    levels = [grams]
    for _ in range(order - 1):
        levels.insert(0, Counter(gram[1:] for gram in levels[0]))
    words = [*(gram[0] for gram in levels[0]), None]
    p = {(): dict.fromkeys(words, 1 / len(words))}
    for level in levels:
        discount = ngram_model.discounts_of([sum(n == i for n in level.values()) for i in range(1, 5)])
        after = defaultdict(dict)
        for gram, n in level.items():
            after[gram[:-1]][gram[-1]] = n
        p |= {context: {w: (own.get(w, 0) - discount[min(own.get(w, 0), 3)]
                            + sum(discount[min(n, 3)] for n in own.values()) * p[context[1:]][w]) / sum(own.values())
                        for w in words} for context, own in after.items()}
    return p


@pytest.mark.parametrize(("order", "common"), [(2, 1), (3, 1), (3, 1 << 20), (4, 3)])
def test_ngrams_match_a_plain_model(spark, order, common):
    texts = ["a b c a b d", "a b c", "b c a", None, "x y x y x y a b", "a b c a b d", "A B e", *["c c c"] * 300]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    model = ngram_model.fit_ngrams(rows, order=order, common=common)
    p = plain_probabilities(texts, order)
    for text in ["a b c a b d", "x y a", "c b a unknown", "unknown a b e", "", "c c c c"]:
        line = [*["<"] * (order - 1), *text.split(), ">"]
        expected = 0.0
        for i in range(order - 1, len(line)):
            context = tuple(w if w in p[()] or w == "<" else None for w in line[i - order + 1:i])
            while context not in p:
                context = context[1:]
            expected += log10(p[context][line[i] if line[i] in p[()] else None])
        found = ngram_model.score_texts(spark.createDataFrame([(text,)], "text string"), model).first().scored
        assert found.log10_probability == pytest.approx(expected)


def test_model_tokens():
    texts = ["", " a\tB\n", "\x1c\x85\u00a0 \u00c9A", "\n\n", "x" * 7_000_000, None, "a"]
    expected = [[*(w.encode() for w in plain.SPACED.findall(plain.lower(t))), ngram_model.END] for t in texts]
    groups = [*ngram_model.token_groups(pa.array(texts))]
    assert [n for _, lengths in groups for n in lengths] == [*map(len, expected)]
    assert [w for tokens, _ in groups for w in tokens.to_pylist()] == sum(expected, [])


def test_counts_in_few_bytes(tmp_path):
    """Large counts and all hashes come back; absent ones give 0."""
    hashes = np.unique(hash_of(np.arange(100_000)))
    counts = np.stack([np.arange(len(hashes)) % 700, np.arange(len(hashes))])
    for shard in (0, 2):
        write_counts(str(tmp_path), "t", shard, hashes, counts)
    write_counts(str(tmp_path), "t", 1, hashes[:0], counts[:, :0])
    table = CountArrays(str(tmp_path), "t", 2)
    assert (table.look_up(hashes[::-1], np.arange(len(hashes)) % 2 * 2) == counts[:, ::-1]).all()
    assert not table.look_up(hashes + np.uint64(1 << 20), np.full(len(hashes), 2)).any()
    assert not table.look_up(hashes, np.arange(len(hashes)) % 2 * 2 + 1).any()


def test_counts_of_crowded_hashes(tmp_path):
    """All places of a crowded bucket are found, and neither the gaps in it nor hashes beside it."""
    hashes = np.append(np.arange(1, 2001, 2, dtype=np.uint64) << np.uint64(33), np.uint64(2 ** 64 - 1))
    write_counts(str(tmp_path), "t", 0, hashes, np.arange(1, 1002)[None])
    table = CountArrays(str(tmp_path), "t", 1)
    assert table.look_up(hashes, np.zeros(1001, int))[0].tolist() == [*range(1, 1002)]
    assert not table.look_up(hashes - np.uint64(1 << 33), np.zeros(1001, int)).any()


def test_words_keep_their_numbers(spark):
    """Looking words up again, among others or repeated, leaves nothing behind in the worker."""
    vocabulary = ngram_model.Vocabulary(ngram_model.fit_ngrams(spark.createDataFrame([("a b a",), (None,)], "text string")))
    held = {name: repr(value) for name, value in vars(vocabulary).items()}
    numbers, counts = vocabulary.look_up(pa.array([b"a", b"b", b"new", ngram_model.END, b"a"], pa.binary()))
    assert counts.tolist() == [2, 1, 0, 2, 2] and numbers[2] == vocabulary.unknown
    again = vocabulary.look_up(pa.array([b"other", b"b", b"a"], pa.binary()))[0]
    assert again.tolist() == [vocabulary.unknown, numbers[1], numbers[0]]
    assert held == {name: repr(value) for name, value in vars(vocabulary).items()}


def test_ngrams(spark, docs):
    for order in (2, 3):
        model = ngram_model.fit_ngrams(docs, order=order)
        scored = ngram_model.score_texts(docs, model).collect()
        assert len(scored) == len(TEXTS) + 1
        assert all(r.scored.n_tokens == r.scored.n_known and r.scored.log10_probability < 0 for r in scored)
        # After any context, the chances of all words and the unknown one add up to 1.
        scorer = ngram_model.Scorer(model)
        known = sorted({w.encode() for text in TEXTS for w in plain.SPACED.findall(plain.lower(text))})
        numbers = scorer.vocabulary.look_up(pa.array([*known, ngram_model.END, b"never seen"], pa.binary()))[0]
        assert len(numbers) == scorer.vocabulary.n_words + 1
        for context in (scorer.vocabulary.begin, *numbers[:4], numbers[-1]):
            columns = np.stack([*(np.full(len(numbers), context) for _ in range(order - 1)), numbers])
            assert scorer.probabilities(columns).sum() == pytest.approx(1, abs=1e-5)
    empty = ngram_model.fit_ngrams(docs.limit(0))
    assert ngram_model.score_texts(docs, empty).agg(F.max("scored.n_known")).first()[0] == 0
    assert ngram_model.score_texts(docs.limit(0), model).isEmpty()


def test_scores_depend_on_two_words_before(spark, tmp_path):
    """Only the word before the last but one tells "c" from "d" in these made-up texts."""
    rows = [(i, "a b c" if i % 2 else "x b d") for i in range(60)] + [(100, "a b c"), (101, "a b d")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    score = {r.doc_id: r.score for r in queries.ngram_scores(spark, str(tmp_path)).collect()}
    assert score[100] > score[101] + 0.5


def test_long_parts_are_cut():
    matrix = np.stack([np.arange(300_000), np.arange(300_000) * 7 % 1000, np.arange(300_000)])
    rows = pa.Table.from_batches([ngram_model.sharded("grams", matrix, np.zeros(300_000, np.int64))])
    assert max(rows["size"].to_pylist()) <= ngram_model.MAX_KEYS
    assert (ngram_model.gathered(rows, "grams", 3) == matrix).all()


def test_languages(spark, docs):
    # Made-up languages that differ in their letters.
    rows = [(i, " ".join(w * (i % 3 + 1) for w in ws), lang) for i in range(60)
            for lang, ws in (("aa", ("baba", "gaba", "dag")), ("oo", ("lolo", "mol", "zolo")))]
    model = language.fit_languages(spark.createDataFrame([*rows, (99, None, "aa"), (98, "x", None)],
                                                         "doc_id int, text string, lang string"))
    texts = ["gaba baba", "zolo mol lolo", None, "", "12 !", "жщю ъыэ йцук фывап " * 20]
    found = [r.identified for r in language.identify_languages(
        spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), model).collect()]
    assert [r.language for r in found[:5]] == ["aa", "oo", "und", "und", "und"]
    assert [r.accepted for r in found] == [True, True, False, False, False, False]
    assert language.identify_languages(docs, model).count() == len(TEXTS) + 1
    unlearnt = language.fit_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert language.identify_languages(docs, unlearnt).where("identified.language != 'und'").isEmpty()


def test_severity_grades(spark, docs):
    """Four ordered grades, made up from how many of the stand-in insults a text has."""
    bad = ["blorg", "zonk", "fleeb"]
    rows = [(i, " ".join([f"plain{i % 17}", "text", *bad[:i % 4]]), i % 4) for i in range(400)]
    graded = spark.createDataFrame([*rows, (1000, None, 0), (1001, "x", None)], "doc_id int, text string, grade int")
    model = toxicity.fit_severity(graded, graded.select("doc_id", "grade"))
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    found = toxicity.grade_severity(graded, model).where("grade IS NOT NULL AND text IS NOT NULL").collect()
    assert all(abs(r.severity - r.grade) < 0.5 for r in found)
    assert toxicity.grade_severity(docs, model).where("toxic_probability > 0.5").count() == 1
    unlearnt = toxicity.fit_severity(graded.limit(0), graded.select("doc_id", "grade"))
    assert toxicity.grade_severity(docs, unlearnt).where("severity > 0.01").isEmpty()


def test_vectors(spark):
    rng = np.random.default_rng(5)
    near = rng.standard_normal(20)
    rows = [(i, (near + 0.12 * rng.standard_normal(20)).tolist()) for i in range(60)]
    rows += [(i, rng.standard_normal(20).tolist()) for i in range(60, 100)]
    rows += [(100, None), (101, [0.0] * 20), (102, [float("nan")] + [1.0] * 19), (103, [None] + [1.0] * 19), (104, []),
             (105, rows[70][1]), (106, rows[70][1]), (107, [2 * x for x in rows[70][1]]), (108, [1.0, 2.0]), (109, [2.0, 4.0]),
             (110, [float("inf")] * 20)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicate_vectors(table).collect()}
    assert found == plain.vector_links(rows)
    assert embeddings.near_duplicate_vectors(table.limit(0)).isEmpty()


def test_large_cells_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_ROWS", 20)
    test_vectors(spark)


def test_mixing(spark):
    rows = [(i, "big" if i < 3000 else "small" if i < 3010 else None) for i in range(3020)]
    docs = spark.createDataFrame(rows, "doc_id int, source string")
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), ("absent", 5.0), (None, 2.0)], "source string, weight double")
    found = mixing.mix_sources(docs, weights, total_rows=8000)
    n = {r.source: r["count"] for r in found.groupBy("source").count().collect()}
    assert {s: pytest.approx(m, abs=6 * m ** 0.5) for s, m in (("big", 2000), ("small", 2000), (None, 4000))} == n
    assert found.groupBy("doc_id", "copy").count().where("count > 1").isEmpty()
    assert sorted(found.collect()) == sorted(mixing.mix_sources(docs.repartition(7), weights, total_rows=8000).collect())
    zero = docs.where("source = 'big'").join(found, "doc_id", "left_anti").count() / 3000
    assert zero == pytest.approx(np.exp(-2 / 3), abs=0.05)
    assert mixing.mix_sources(docs.limit(0), weights).isEmpty()


def test_licenses(spark, docs):
    texts = {
        "Licensed under the Apache License, Version 2.0": ["apache-2.0"],
        "GNU General Public License version 3, or (at your option) nothing": ["gpl-3.0"],
        "SPDX-License-Identifier: MIT License. Released under the MIT License": ["mit", "mit"],
        "GNU Lesser General Public License": ["lgpl"], "CC BY-NC 4.0": ["cc-by-nc"], "no rights": [], "summit license": [],
    }
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r.text: [d.label for d in r.detections] for r in licenses.scan_licenses(table).collect()}
    assert found == texts
    for row in licenses.scan_licenses(docs).collect():
        assert row.n_words == len(plain.words(row.text)) and row.mentions == [] and row.detections == []
    assert licenses.scan_licenses(docs.limit(0)).isEmpty()
    many = spark.createDataFrame([("mit license " * 3000,)], "text string")
    assert licenses.scan_licenses(many).select(F.size("mentions"), F.size("detections")).first() == (3000, 3000)


def test_short_license_names(spark):
    header = "// SPDX-License-Identifier: "
    texts = {header + name: labels.split() for name, labels in {
        "MIT": "mit", "Apache-2.0": "apache-2.0", "GPL-3.0-or-later": "gpl-3.0-or-later", "GPL-2.0-only": "gpl-2.0",
        "LGPL-2.1-only": "lgpl-2.1", "LGPL-3.0-or-later": "lgpl-3.0", "AGPL-3.0-only": "agpl-3.0", "MPL-2.0": "mpl-2.0",
        "ISC": "isc", "BSD-3-Clause": "bsd-3-clause", "0BSD": "bsd-0-clause", "EPL-2.0": "epl-2.0", "BSL-1.0": "bsl-1.0",
        "Zlib": "zlib", "CC0-1.0": "cc0-1.0", "CC-BY-SA-4.0": "cc-by-sa", "MIT-0": "mit-0", "Unlicense": "unlicense",
        "OFL-1.1": "ofl-1.1", "Artistic-2.0": "artistic-2.0", "PostgreSQL": "postgresql", "BUSL-1.1": "busl-1.1",
        "(MIT OR Apache-2.0) AND ISC": "mit apache-2.0 isc", "GPL-2.0-only WITH Linux-syscall-note OR MIT": "gpl-2.0 mit",
    }.items()}
    texts |= {"Licensed under GPLv3": ["gpl-3.0"], "GNU GPL version 2": ["gpl-2.0"], "Released under the MIT.": ["mit"],
              "GPL v2 or any later version": ["gpl-2.0-or-later"], "Published under the MIT Press imprint": [],
              "a permit from MIT": [], "Apache 2.0.48 needs permission": []}
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: [d.label for d in r.detections] for r in licenses.scan_licenses(table).collect()} == texts


def test_license_gates():
    """No rule may match a text that the gates turn away."""
    for rule in licenses.rules():
        text = f"{rule['keyword']} {rule['pattern'].replace('licen[cs]e', 'license')}"
        assert any(gate in text for gate in licenses.GATES), rule
    assert len(licenses.rules()) > 200


def test_pages(spark):
    pages = {
        "<h1>T</h1><p>a  b<p>c<br>d<script>x</script>": "T\n\na b\n\nc\nd",
        "<ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul>": "- a\n- b\n  3. x\n  4. y",
        "<table><tr><th>Name<th>N<tr><td>Apple pie<td>3</table>": "Name       N\nApple pie  3",
        "a<i hidden>b</i><b style='display:none'>c</b><div style='visibility:hidden'>d<i style='visibility:visible'>e</i></div>": "a\ne",
        "<pre>\n a  b\n</pre>": " a  b", "1 &lt; 2 <!-- no": "1 < 2", "<" * 50_000: "<" * 50_000, "<a '" * 20_000: "",
        "<div>" * 5_000 + "deep": "deep", "": "", None: "",
    }
    table = spark.createDataFrame([(h, "old") for h in pages], "html string, visible_text string")
    assert {r.html: r.visible_text for r in html_text.render_pages(table).collect()} == pages
    assert html_text.render_pages(table.limit(0)).isEmpty()


@pytest.mark.parametrize(("html", "text"), [
    ("<head><title>T</title><p>Hello", "Hello"), ("<html><head><meta charset=utf-8>\n<title>T</title>\nHello <b>you</b>", "Hello you"),
    ("<head><template><p>no</p></template><style>p{}</style><link rel=x><h1>A</h1>b", "A\n\nb"),
    ("<head><title>T</title></head><p>Hello", "Hello"), ("<head><script>x</script><body>Hello", "Hello"),
])
def test_open_heads_end(html, text):
    assert html_text.visible_text(html) == text


@pytest.mark.parametrize(("html", "text"), [
    ('<p><svg class="i"/> Text</p>', "Text"), ("<body><svg/>a<p>b", "a\n\nb"), ("<svg width=1 />a", "a"),
    ('<svg><style/><path d="a=b"/></svg>a', "a"), ("<svg class=i/>no</svg>a", "a"), ("<math/>a<div/>b", "a\nb"),
    ("<svg><foreignObject><div/>no</div></foreignObject></svg>a", "a"),
    ("<svg><foreignObject width=90 height=20><div/>yes</div></foreignObject></svg>a", "yes\na"),
])
def test_text_after_closed_drawings(html, text):
    assert html_text.visible_text(html) == text


def test_pipeline(spark, tmp_path):
    """Odd rows pass through every stage; toxic, foreign, copied and leaked texts go."""
    clean = [" ".join(f"{a}{b}ly" for a in ("bri", "cal", "dor", "fen") for b in "aeiou"[i % 5:] + "xyz"[i % 3:]) + f" n{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}"
             for i in range(100)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(clean)]
    rows += [(200 + i, f"{clean[i]} blorg zonk", "en", "s0", 9) for i in range(40)]
    rows += [(300, None, None, None, None), (301, "", "en", "s1", 0), (302, "жщю ъыэ йцук " * 30, None, "s1", 1), rows[0]]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 0) for i in range(100)] + [(200 + i, 1) for i in range(30)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, clean[7])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert stage(spark, docs.drop("copy").limit(0), str(tmp_path)).isEmpty(), name
    toxic, lang, single, leaked, _ = kept
    assert toxic == {*range(100), 300, 301, 302}
    assert lang == {*range(100)}
    assert single == {i for i, (_, first) in plain.simhash_groups([*enumerate(clean)]).items() if i == first}
    assert 7 not in leaked and leaked <= single


def test_licence_expressions(spark):
    """Every licence that a header joins is found, and nothing that merely follows it."""
    ids = {"MIT": "mit", "Apache-2.0": "apache-2.0", "ISC": "isc", "Artistic-2.0": "artistic-2.0", "MPL-2.0": "mpl-2.0",
           "Ruby": "ruby", "Zlib": "zlib", "X11": "x11"}
    many = [*ids] * 4
    texts = {"# SPDX-License-Identifier: " + " OR ".join(many): [ids[i] for i in many],
             "SPDX-License-Identifier: (MIT AND ISC) or (Ruby)": ["mit", "isc", "ruby"],
             "SPDX-License-Identifier: MIT\nWritten in C and Ruby by J": ["mit"],
             "SPDX-License-Identifier: MIT for all, and Ruby": ["mit"]}
    rows = licenses.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: [d.label for d in sorted(r.detections)] for r in rows} == texts
    assert all(r.n_words == len(plain.words(r.text)) for r in rows)


@pytest.mark.parametrize("html, text", [
    ("<div>" * 250 + "a<script>var x=1</script><p hidden>no<p>b<i>c</i><div style='display:none'><div>no</div>no</div>d", "a\nbcd"),
    ("<table><tr><td rowspan=2>Apple<td>red<tr><td>round</table>", "Apple  red\n       round"),
    ("a<svg><title>no</title><defs><text>no</text></defs><g><text>in a drawing</text></g></svg>b", "a in a drawingb"),
    ("<ol><li>one<li value=7>seven<li>eight</ol>", "1. one\n7. seven\n8. eight"),
    ("<noframes>no</noframes>a<ruby>b<rp>(</rp><rt>c</rt><rp>)</rp></ruby><noembed>no</noembed>", "abc"),
])
def test_page_details(html, text):
    assert html_text.visible_text(html) == text
