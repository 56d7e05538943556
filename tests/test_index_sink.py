"""Bulk writes to a search index that is played by a folder of requests."""

import json
import pathlib
import sys
import uuid

import pytest
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from wordtide.sinks.index import BulkSender, SearchIndex, deliver, http_request

register_pickle_by_value(sys.modules[__name__])  # worker processes can't import the tests


def answering(folder):
    """An index that notes each request.  It is busy once for a body with "busy", and refuses one with "bad"."""
    def send(method, path, body):
        seen = any("busy" in f.read_text() for f in pathlib.Path(folder).glob("*"))
        (pathlib.Path(folder) / uuid.uuid4().hex).write_text(json.dumps([method, path, body]))
        if not path.endswith("_bulk"):
            return 200, "{}"
        lines = [json.loads(line) for line in body.splitlines()]
        status = {"bad": 400, "busy": 200 if seen else 429}
        return 200, json.dumps({"items": [{"index": {"_id": a["index"]["_id"], "status": status.get(b["word"], 201)}} for a, b in zip(lines[::2], lines[1::2])]})
    return send


def requests(folder):
    return [json.loads(f.read_text()) for f in sorted(folder.glob("*"), key=lambda f: f.stat().st_mtime_ns)]


def stored(folder, index):
    """Ids that the bulk requests have sent to an index, with repeats."""
    return sorted(json.loads(line)["index"]["_id"] for _, path, body in requests(folder) if path == f"{index}/_bulk" for line in body.splitlines()[::2])


@pytest.fixture
def index(spark, tmp_path):
    folder = tmp_path / "requests"
    folder.mkdir()

    class Stub(SearchIndex):
        def request(self):
            return answering(self.options["url"])

    spark.dataSource.register(Stub)
    return folder


def docs(spark, words, parts=3):
    rows = [(f"é|{i}", json.dumps({"word": w})) for i, w in enumerate(words)]
    return spark.createDataFrame(rows, "doc_id string, body string").repartition(parts)


def save(rows, folder, mode, **options):
    rows.write.format("search_index").mode(mode).options(url=str(folder), index="issues", backoff_s=0, **options).save()


def test_appends_in_bulk_and_again_what_was_refused(spark, index):
    save(docs(spark, ["a"] * 50 + ["busy"], 1), index, "append")
    ids = stored(index, "issues")
    assert len(set(ids)) == 51 and len(ids) == 52 and len(requests(index)) == 2
    save(docs(spark, ["a"] * 50, 1), index, "append", batch_bytes=100)
    assert len(requests(index)) > 12


def test_a_new_index_takes_over_when_all_is_sent(spark, index):
    save(docs(spark, ["a"] * 20), index, "overwrite")
    *bulk, (method, path, body) = requests(index)
    new = {p.removesuffix("/_bulk") for _, p, _ in bulk}
    assert len(new) == 1 and (method, path) == ("POST", "_aliases")
    assert json.loads(body)["actions"][1] == {"add": {"index": new.pop(), "alias": "issues"}}


def test_a_failed_run_leaves_the_old_index(spark, index):
    with pytest.raises(PySparkException):
        save(docs(spark, ["a"] * 20 + ["bad"]), index, "overwrite")
    assert requests(index)[-1][0] == "DELETE" and not any(path == "_aliases" for _, path, _ in requests(index))


def test_streams_and_accounting(spark, index, tmp_path):
    docs(spark, ["a"] * 5 + ["busy"]).write.parquet(f"{tmp_path}/docs")
    stream = spark.readStream.schema("doc_id string, body string").parquet(f"{tmp_path}/docs")
    query = (stream.writeStream.format("search_index").options(url=str(index), index="live", backoff_s=0)
             .option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    assert set(stored(index, "live")) == {f"é|{i}" for i in range(6)}
    folder = tmp_path / "more"
    folder.mkdir()
    done = deliver(docs(spark, ["a"] * 5 + ["busy"]), BulkSender(answering(str(folder)), "x", backoff_s=0)).agg(F.sum("sent"), F.sum("retried")).first()
    assert tuple(done) == (6, 1)


def test_gives_up_after_some_attempts():
    tried = []
    sender = BulkSender(lambda *request: tried.append(request) or (503, ""), "x", retries=2, backoff_s=0)
    with pytest.raises(RuntimeError, match="not taken"):
        sender([{"doc_id": "1", "body": "{}"}])
    assert len(tried) == 3


def test_no_server_counts_as_busy():
    assert http_request("http://127.0.0.1:9", 0.2)("GET", "x", "")[0] == 503  # nothing listens there
