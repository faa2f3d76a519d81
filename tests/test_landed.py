"""Reading landed files in both layouts gives the same records."""

from __future__ import annotations

import json

import pytest

from flyby.config import new_work_dir
from flyby.operators import feed, layers
from flyby.sources import landed

from tests import golden as g


def _write(spark, root, bodies):
    spark.createDataFrame([(b, i) for i, b in enumerate(bodies)], "body string, doc int") \
        .write.partitionBy("doc").text(root)


def _count(docs):
    return layers.to_bronze(feed.listings(docs, keep=())).count()


def test_both_layouts_give_the_same_records(spark):
    pretty = json.dumps(g.golden(), indent=2)
    one_line = json.dumps(g.golden())
    doc_root, line_root = new_work_dir(spark, "docs"), new_work_dir(spark, "lines")
    _write(spark, doc_root, [pretty])
    spark.createDataFrame([(one_line + "\n" + one_line, 0)], "body string, doc int") \
        .write.partitionBy("doc").text(line_root)
    docs, bad = landed.read_feed(spark, doc_root, "document")
    assert _count(docs) == 4 and bad.count() == 0
    docs, bad = landed.read_feed(spark, line_root, "lines")
    assert _count(docs) == 8 and bad.count() == 0


def test_wrong_layout_is_reported_not_silently_empty(spark):
    root = new_work_dir(spark, "docs")
    _write(spark, root, [json.dumps(g.golden(), indent=2), '{"near_earth_objects": {"d": "x"}}'])
    docs, bad = landed.read_feed(spark, root, "lines")
    assert _count(docs) == 0
    assert bad.count() > 0 and {r["reason"] for r in bad.collect()} >= {"not_json"}


def test_layout_must_be_named(spark):
    with pytest.raises(ValueError):
        landed.read_feed(spark, "/nowhere", "guess")


def test_one_pass_tells_the_same_without_reading_the_files_again(spark, tmp_path):
    """Two lines of one file and a file of no bytes are damaged on purpose."""
    def told(one_pass):
        docs, bad = landed.read_feed(spark, root, "lines", one_pass=one_pass)
        return docs, bad, _count(docs), sorted((str(r.doc), r.reason) for r in bad.select("doc", "reason").collect())

    root, line = str(tmp_path / "lines"), json.dumps(g.golden())
    _write(spark, root, [line, "{\n{\n" + line, '{"near_earth_objects": {}}'])
    docs, bad, *found = told(True)
    assert found == [8, [("1", "not_json"), ("1", "not_json")]] == [*told(False)[2:]]
    assert not [name for frame in (docs, bad) for name in frame.inputFiles() if root in name]
    (tmp_path / "lines" / "doc=0" / "empty.txt").touch()
    assert [*told(True)[2:]] == [8, [("1", "not_json"), ("1", "not_json"), ("None", "empty_file")]] == [*told(False)[2:]]
