"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhub.session import apply_defaults, materialize

# Tasks process this many bytes of text at a time, or a single row if it is larger.
SLICE_BYTES = 2 * 1024 * 1024

# At this row count, a table with a few fixed-width columns takes tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

_ROWS_PER_BATCH = 8192


class AliasedFrame:
    """A DataFrame with its columns aliased to avoid collisions with an operator's own columns."""

    def __init__(self, rows: DataFrame):
        self._names = rows.columns
        self.aliases = [f"_carried_{position}" for position in range(len(self._names))]
        self.rows = rows.toDF(*self.aliases)

    def __getitem__(self, name: str) -> Column:
        return F.col(self.alias_of(name))

    def alias_of(self, name: str) -> str:
        return self.aliases[self._names.index(name)]

    def restore(self, rows: DataFrame, *added_cols: str) -> DataFrame:
        """Select the aliased columns in ``rows`` under their original names, then ``added_cols``.

        An added column replaces an original column with the same name.
        """
        added_names = {name.lower() for name in added_cols}
        original_cols = [
            F.col(alias).alias(name)
            for alias, name in zip(self.aliases, self._names)
            if alias in rows.columns and name.lower() not in added_names
        ]
        return rows.select(*original_cols, *added_cols)


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def materialize_lookup_table(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count fixed-width rows, adding a broadcast hint only if the table is small."""
    materialized = materialize(rows)
    n_rows = materialized.count()
    return (
        F.broadcast(materialized) if n_rows <= MAX_BROADCAST_ROWS else materialized
    ), n_rows


def open_shared_file(uri: str) -> pa.NativeFile:
    """Open a file on the shared file system for random-access reads inside a task."""
    filesystem, path = FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
    return filesystem.open_input_file(path)


def slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that ``column`` holds about ``max_bytes`` in each batch."""
    buffer, remaining_bytes = [], max_bytes
    for batch in batches:
        # Add a fixed per-row overhead so that empty texts also count towards the limit.
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + np.int64(16)
        )
        start = consumed_bytes = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(end_offsets, consumed_bytes + remaining_bytes)) + 1,
                len(batch),
            )
            buffer.append(batch.slice(start, stop - start))
            remaining_bytes -= end_offsets[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = end_offsets[stop - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], max_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def annotate_texts(
    rows: DataFrame,
    text_col: str,
    annotator_factory: Callable[[], Callable[[pa.Array], Sequence]],
    output_ddl: str,
    keep_text: bool = True,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``output_ddl``, computed from the texts without a shuffle.

    Each task calls ``annotator_factory`` once to get a function that maps a batch of texts to
    those columns.
    """
    apply_defaults(rows.sparkSession)
    aliased = AliasedFrame(rows)
    text_alias = aliased.alias_of(text_col)
    passthrough_cols = [
        alias for alias in aliased.aliases if keep_text or alias != text_alias
    ]
    added_schema = StructType.fromDDL(output_ddl)
    arrow_types = to_arrow_schema(added_schema).types
    output_cols = passthrough_cols + added_schema.fieldNames()

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        annotate = None
        for batch in slices(batches, text_alias, max_bytes):
            annotate = annotate or annotator_factory()
            added_arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(annotate(batch[text_alias]), arrow_types)
            ]
            yield pa.record_batch(
                batch.select(passthrough_cols).columns + added_arrays, names=output_cols
            )

    schema = StructType(
        [aliased.rows.schema[alias] for alias in passthrough_cols] + added_schema.fields
    )
    return aliased.restore(
        aliased.rows.mapInArrow(add_columns, schema), *added_schema.fieldNames()
    )


def map_records(
    rows: DataFrame,
    convert: Callable[[Iterator[dict]], Iterable[dict]],
    output_ddl: str,
) -> DataFrame:
    """Stream each partition's rows through ``convert``, for operations that read or write files."""
    apply_defaults(rows.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            rows_per_slice = max(1, len(batch) * SLICE_BYTES // (batch.nbytes + 1))
            for start in range(0, len(batch), rows_per_slice):
                yield from batch.slice(start, rows_per_slice).to_pylist()

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for record in convert(iter_records(batches)):
            buffer.append(record)
            size += sum(
                len(value)
                for value in record.values()
                if isinstance(value, (bytes, str))
            )
            if size >= SLICE_BYTES or len(buffer) >= _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(convert_batches, schema)
