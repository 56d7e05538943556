"""A search index as a Spark data source: documents are sent in bulk from the executors.

    spark.dataSource.register(SearchIndex)
    docs.write.format("search_index").mode("append").option("url", url).option("index", "issues").save()

Documents have a stable ``doc_id``, so one that is sent twice is stored once.  ``append``
and streams write to the index in place.  ``overwrite`` fills a new index, and gives it
the name only when every request has succeeded.  A failed run deletes what it had begun
and leaves the old index in place.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

#: Sends one request (method, path, body) and returns the status and the answer.
Request = Callable[[str, str, str], tuple[int, str]]
#: Answers after which the same request may succeed later.
_BUSY = (429, 502, 503, 504)


def http_request(url: str, timeout_s: float = 10.0) -> Request:
    """Requests over HTTP to the index server at ``url``."""
    def send(method: str, path: str, body: str) -> tuple[int, str]:
        kind = "application/x-ndjson" if path.endswith("_bulk") else "application/json"
        request = urllib.request.Request(f"{url.rstrip('/')}/{path}", body.encode(), {"Content-Type": kind}, method=method)
        try:
            with urllib.request.urlopen(request, timeout=timeout_s) as answer:
                return answer.status, answer.read().decode()
        except urllib.error.HTTPError as refused:
            return refused.code, refused.read().decode(errors="replace")
        except OSError as lost:  # no connection, or none in time
            return 503, str(lost)
    return send


@dataclass
class Sent(WriterCommitMessage):
    """What one task has sent."""

    documents: int
    retried: int


@dataclass
class BulkSender:
    """Sends documents in requests of about ``batch_bytes``, and again what the index was too busy to take."""

    request: Request
    index: str
    batch_bytes: int = 5_000_000
    retries: int = 5
    backoff_s: float = 0.5

    def __call__(self, rows: Iterable[Row | dict]) -> Sent:
        sent, batch, size = Sent(0, 0), [], 0
        for row in rows:
            lines = json.dumps({"index": {"_id": row["doc_id"]}}, ensure_ascii=False) + "\n" + row["body"] + "\n"
            batch.append(lines)
            size += len(lines)
            if size >= self.batch_bytes:
                self._deliver(batch, sent)
                batch, size = [], 0
        if batch:
            self._deliver(batch, sent)
        return sent

    def _deliver(self, batch: list[str], sent: Sent) -> None:
        left = batch
        for attempt in range(self.retries + 1):
            status, answer = self.request("POST", f"{urllib.parse.quote(self.index)}/_bulk", "".join(left))
            if status in _BUSY:
                refused = left
            elif status >= 300:
                raise RuntimeError(f"the index answered {status}: {answer[:500]}")
            else:
                results = [next(iter(item.values())) for item in json.loads(answer)["items"]]
                if wrong := next((r for r in results if r["status"] >= 300 and r["status"] not in _BUSY), None):
                    raise RuntimeError(f"the index refused document {wrong['_id']}: {wrong.get('error')}")
                refused = [doc for doc, r in zip(left, results, strict=True) if r["status"] in _BUSY]
            sent.documents += len(left) - len(refused)
            if not refused:
                return
            sent.retried += len(refused)
            left = refused
            time.sleep(self.backoff_s * 2**attempt)
        raise RuntimeError(f"{len(left)} documents were not taken after {self.retries} more attempts")


def deliver(docs: DataFrame, sender: BulkSender) -> DataFrame:
    """Send all documents, and return how many were ``sent`` and how many of these ``retried``, a row for each Arrow batch.

    Documents are sent when the result is used.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = sender(batch.to_pylist())
            yield pa.record_batch({"sent": pa.array([done.documents], pa.int64()), "retried": pa.array([done.retried], pa.int64())})

    return docs.select("doc_id", "body").mapInArrow(run, "sent bigint, retried bigint")


class _InPlace(DataSourceStreamWriter, DataSourceWriter):
    """Adds documents to an index.  Nothing is undone after a failure: the repeated attempt sends the same ids."""

    def __init__(self, sender: BulkSender) -> None:
        self.sender = sender

    def write(self, iterator: Iterator[Row]) -> Sent:
        return self.sender(iterator)

    def commit(self, messages: list[Sent], batchId: int | None = None) -> None:
        pass

    def abort(self, messages: list[Sent], batchId: int | None = None) -> None:
        pass


class _Replacing(DataSourceWriter):
    """Fills a new index, which takes over the name of the old one in the end."""

    def __init__(self, sender: BulkSender) -> None:
        self.name, self.sender = sender.index, sender
        sender.index = f"{sender.index}-{uuid.uuid4().hex[:12]}"

    def write(self, iterator: Iterator[Row]) -> Sent:
        return self.sender(iterator)

    def _ask(self, method: str, path: str, body: str) -> None:
        status, answer = self.sender.request(method, path, body)
        if status >= 300 and not (method == "DELETE" and status == 404):
            raise RuntimeError(f"the index answered {status}: {answer[:500]}")

    def commit(self, messages: list[Sent]) -> None:
        if not any(m.documents for m in messages if m):
            self._ask("PUT", self.sender.index, "{}")  # no document has created it
        self._ask("POST", "_aliases", json.dumps({"actions": [
            {"remove": {"index": f"{self.name}-*", "alias": self.name, "must_exist": False}},
            {"add": {"index": self.sender.index, "alias": self.name}}]}))

    def abort(self, messages: list[Sent]) -> None:
        self._ask("DELETE", self.sender.index, "")


class SearchIndex(DataSource):
    """Documents (``doc_id``, and ``body`` as JSON) to a search index.

    Options: ``url`` and ``index``, and if wanted ``timeout_s``, ``batch_bytes``,
    ``retries`` and ``backoff_s``.
    """

    @classmethod
    def name(cls) -> str:
        return "search_index"

    def request(self) -> Request:
        return http_request(self.options["url"], float(self.options.get("timeout_s", 10)))

    def _sender(self) -> BulkSender:
        given = {name: kind(self.options[name]) for name, kind in (("batch_bytes", int), ("retries", int), ("backoff_s", float)) if name in self.options}
        return BulkSender(self.request(), self.options["index"], **given)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        return _Replacing(self._sender()) if overwrite else _InPlace(self._sender())

    def streamWriter(self, schema: StructType, overwrite: bool) -> DataSourceStreamWriter:
        return _InPlace(self._sender())
