"""Decode payloads in Python when Spark has no native reader for their format."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Buffered records are flushed to Spark when they reach either the byte or the row threshold.
_FLUSH_BYTES = 32 * 1024 * 1024
_FLUSH_ROWS = 1024


def _to_arrow_array(values: Sequence, arrow_type: pa.DataType) -> pa.Array:
    """Build an Arrow array. Lists already in Arrow format are concatenated without conversion."""
    arrays = [value for value in values if isinstance(value, pa.Array)]
    if not arrays:
        return pa.array(values, arrow_type)
    offsets = [0, *accumulate(0 if value is None else len(value) for value in values)]
    null_mask = pa.array([value is None for value in values])
    return pa.ListArray.from_arrays(
        offsets, pa.concat_arrays(arrays), mask=null_mask
    ).cast(arrow_type)


def decode_payloads(
    df: DataFrame,
    decode: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    passthrough_cols: Sequence[str],
    output_ddl: str,
) -> DataFrame:
    """Apply ``decode`` to each row's ``input_cols`` and return one row per tuple it yields.

    ``output_ddl`` is the schema of the tuples. Their columns follow ``passthrough_cols``, which stay
    in Arrow format throughout.
    """
    decoded_schema = StructType.fromDDL(output_ddl)
    schema = StructType(
        [df.schema[name] for name in passthrough_cols] + decoded_schema.fields
    )
    field_names = schema.fieldNames()
    arrow_types = [to_arrow_type(field.dataType) for field in decoded_schema]

    def build_batch(
        batch: pa.RecordBatch, row_indices: list[int], records: list[tuple]
    ) -> pa.RecordBatch:
        passthrough_arrays = batch.select(passthrough_cols).take(row_indices).columns
        decoded_arrays = [
            _to_arrow_array(values, dtype)
            for values, dtype in zip(zip(*records), arrow_types)
        ]
        return pa.record_batch(passthrough_arrays + decoded_arrays, names=field_names)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, records, n_bytes = [], [], 0
            for row_index, values in enumerate(
                zip(*(batch[name].to_pylist() for name in input_cols))
            ):
                for record in decode(*values):
                    row_indices.append(row_index)
                    records.append(record)
                    n_bytes += sum(
                        len(value)
                        for value in record
                        if isinstance(value, (bytes, str))
                    )
                    n_bytes += sum(
                        value.nbytes for value in record if isinstance(value, pa.Array)
                    )
                    if n_bytes >= _FLUSH_BYTES or len(records) >= _FLUSH_ROWS:
                        yield build_batch(batch, row_indices, records)
                        row_indices, records, n_bytes = [], [], 0
            if records:
                yield build_batch(batch, row_indices, records)

    return df.select(*dict.fromkeys([*passthrough_cols, *input_cols])).mapInArrow(
        decode_batches, schema
    )
