"""Documents as JSON lines.

Documents carry a stable ``doc_id``.  Writing a folder in overwrite mode makes a
repeated delivery idempotent: it ends with one document per id however often a batch is
replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def document_lines(docs: DataFrame) -> DataFrame:
    """One JSON line per document: ``{"_id": doc_id, "_source": body}``."""
    head = F.to_json(F.struct(F.col("doc_id").alias("_id")))
    line = F.concat(F.left(head, F.length(head) - 1), F.lit(',"_source":'), F.col("body"), F.lit("}"))
    return docs.select(line.alias("value"))


def write_documents(docs: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write documents as JSON lines to the folder ``path``."""
    document_lines(docs).write.mode(mode).text(path)
