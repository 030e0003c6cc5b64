"""Read exported JSON documents, each holding a schema and rows, back into a table."""

from __future__ import annotations

import io

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhub.model import FLAT_VALUE_TYPES
from tallyhub.session import get_shuffle_partitions
from tallyhub.sinks.files import open_file
from tallyhub.sources.decoding import decode_payloads
from tallyhub.sources.tables import columns_ddl

_DOCUMENT_SCHEMA = (
    "schema struct<fields array<struct<name string, type string>>>,"
    f" data array<struct<{columns_ddl(FLAT_VALUE_TYPES)}>>"
)


def _read_part_as_document(
    folder: str, part_name: str, first_name: str, is_last: bool
) -> list[tuple]:
    """Read a part file as standalone JSON, adding the document's header and footer where missing."""
    with open_file(folder, part_name) as stream:
        data = stream.read()
    if part_name != first_name:
        with open_file(folder, first_name) as stream:
            data = io.BufferedReader(stream).readline() + data.removeprefix(b",")
    return [(data.decode() + ("" if is_last else "]}"),)]


def read_flat_documents(part_index: DataFrame) -> DataFrame:
    """Return one row per record in the indexed documents, with ``item_no`` and ``field_names``."""
    file_window = Window.partitionBy("file_name").orderBy("part")
    line_offset = F.sum("n_lines").over(file_window) - F.col("n_lines")
    parts_with_offsets = part_index.withColumns(
        {
            "first_name": F.first("part_name").over(file_window),
            "is_last": F.lead("part_name").over(file_window).isNull(),
            "items_before": F.greatest(line_offset - 1, F.lit(0)),
        }
    )
    raw_documents = decode_payloads(
        parts_with_offsets.repartition(
            get_shuffle_partitions(part_index.sparkSession), "part_name"
        ),
        _read_part_as_document,
        ["folder", "part_name", "first_name", "is_last"],
        ["file_id", "items_before"],
        "text string",
    )
    documents = raw_documents.withColumn(
        "document", F.from_json("text", _DOCUMENT_SCHEMA, {"mode": "FAILFAST"})
    )
    items = documents.select(
        "file_id",
        "items_before",
        F.col("document.schema.fields.name").alias("field_names"),
        F.posexplode("document.data").alias("at", "item"),
    )
    item_no = (F.col("items_before") + F.col("at") + 1).alias("item_no")
    return items.select("file_id", item_no, "field_names", "item.*")
