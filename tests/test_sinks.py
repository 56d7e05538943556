"""Document delivery and keyed upserts: one document per id however often they run."""

import json

from compare import rows_spark
from wordtide.operators import upsert as up
from wordtide.plans import forum
from wordtide.sinks.documents import document_lines

SCHEMA = "k string, batch long, v string"


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_upsert_in_one_load_equals_loads_in_batch_order(spark, tmp_path):
    rows = [("a", 1, "a1"), ("b", 1, "b1"), ("a", 2, "a2"), ("c", 3, "c3"), ("b", 3, "b3"), ("a", 3, "a3")]
    one = str(tmp_path / "one")
    up.upsert(spark, one, table(spark, rows), "k", "batch", "first", ["v"])
    many = str(tmp_path / "many")
    for b in (1, 2, 3):
        up.upsert(spark, many, table(spark, [r for r in rows if r[1] == b]), "k", "batch", "first", ["v"])
    a = rows_spark(up.read_latest(spark, one).select("k", "v", "first"))
    b = rows_spark(up.read_latest(spark, many).select("k", "v", "first"))
    assert a == b
    assert sorted(a) == [("a", "a3", 1), ("b", "b3", 1), ("c", "c3", 3)]


def test_replayed_load_leaves_table_unchanged(spark, tmp_path):
    rows = [("a", 1, "x"), ("b", 2, "y")]
    path = str(tmp_path / "t")
    up.upsert(spark, path, table(spark, rows), "k", "batch", "first", ["v"])
    before = rows_spark(up.read_latest(spark, path))
    up.upsert(spark, path, table(spark, rows), "k", "batch", "first", ["v"])
    assert up.versions(spark, path) == [1, 2]
    assert rows_spark(up.read_latest(spark, path)) == before


def test_deleted_keys_leave_the_table_once(spark, tmp_path):
    path = str(tmp_path / "t")
    assert up.delete_keys(spark, path, table(spark, [("a", 1, "x")]), "k") == 0
    up.upsert(spark, path, table(spark, [("a", 1, "x"), ("b", 2, "y")]), "k", "batch", "first", ["v"])
    gone = table(spark, [("a", 9, "z"), ("a", 9, "z"), ("c", 9, "z")])
    assert [up.delete_keys(spark, path, gone, "k") for _ in range(2)] == [1, 0]
    assert up.versions(spark, path) == [1, 2] and [r.k for r in up.read_latest(spark, path).collect()] == ["b"]


def test_keyword_index_upsert_holds_each_document_once(spark, sf01):
    index = forum.keyword_index_upsert_query(spark, sf01)
    docs = forum.forum_keyword_documents_query(spark, sf01)
    assert index.groupBy("doc_id").count().where("count > 1").count() == 0
    assert rows_spark(index.select("doc_id", "body")) == rows_spark(docs.select("doc_id", "body"))


def test_document_lines_are_json(spark):
    docs = spark.createDataFrame([('a"b|1|x', '{"word":"x\\\\y"}')], "doc_id string, body string")
    line = document_lines(docs).collect()[0].value
    assert json.loads(line) == {"_id": 'a"b|1|x', "_source": {"word": "x\\y"}}
