"""Helpers for running NumPy code on size-bounded text batches and isolating caller columns from internal ones."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airside.llm.arrays import slice_by_budget

BatchFunction = Callable[[pa.RecordBatch], Mapping[str, "np.ndarray | pa.Array"]]

# Composite key that identifies a document in the output of ``to_keyed_documents``.
DOC_KEY = ["doc", "stamp"]

_SLICE_BYTES = 2 * 1024 * 1024
_BYTES_PER_ROW = 1024
_MAX_ID = 2**63 - 1


def column(name: str) -> Column:
    """Reference a column by its literal name, quoting it so that dots are not parsed as nested fields."""
    return col("`" + name.replace("`", "``") + "`")


def sanitise_text(name: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(coalesce(column(name), lit("")))


def with_computed_columns(
    df: DataFrame,
    fn_factory: Callable[[], BatchFunction],
    output_ddl: str,
    slice_bytes: int = _SLICE_BYTES,
    **inputs: Column,
) -> DataFrame:
    """Add or replace the columns in ``output_ddl`` using an Arrow UDF. Only ``inputs`` are sent to Python.

    Each task calls ``fn_factory`` once and applies the returned function to slices of about ``slice_bytes`` of text.
    """
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = fn_factory()
        for batch in batches:
            for chunk in slice_batch(
                pa.RecordBatch.from_struct_array(batch), slice_bytes
            ):
                yield pa.record_batch(
                    dict(batch_fn(chunk)), arrow_schema
                ).to_struct_array()

    # Mark the UDF as nondeterministic so the optimizer does not duplicate it into every filter on its result.
    udf = arrow_udf(compute_slices, schema).asNondeterministic()
    result_column = f"result_{uuid.uuid4().hex}"
    computed_df = df.withColumn(
        result_column,
        udf(struct(*[value.alias(name) for name, value in inputs.items()])),
    )
    return computed_df.withColumns(
        {name: col(result_column)[name] for name in schema.names}
    ).drop(result_column)


def flat_map_batches(
    df: DataFrame,
    batch_fn: BatchFunction,
    output_ddl: str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to each slice of about ``slice_bytes`` of text and return all output rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch, slice_bytes):
                yield pa.record_batch(dict(batch_fn(chunk)), arrow_schema)

    return df.mapInArrow(compute_slices, output_ddl)


def to_keyed_documents(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Project documents to ``DOC_KEY``, ``text`` and ``others``, a struct of all input columns except the text.

    The key is never null. It combines the integer id with a 64-bit hash of the text, so different texts get distinct
    keys even if their ids are duplicated or null.
    """
    return docs.select(
        coalesce(column(id_column).cast("bigint"), lit(_MAX_ID)).alias("doc"),
        xxhash64(column(text_column)).alias("stamp"),
        column(text_column).cast("string").alias("text"),
        struct(*[column(name) for name in docs.columns if name != text_column]).alias(
            "others"
        ),
    )


def restore_columns(
    docs: DataFrame, text_column: str, **new_columns: Column
) -> list[Column]:
    """Build a projection that restores ``docs`` from ``to_keyed_documents``, adding or replacing ``new_columns``."""
    retained_names = [name for name in docs.columns if name.lower() not in new_columns]
    originals = {
        name: col("text") if name == text_column else col("others")[name]
        for name in retained_names
    }
    return [value.alias(name) for name, value in (originals | new_columns).items()]


def slice_batch(
    batch: pa.RecordBatch, slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of about ``slice_bytes`` of text to bound memory usage during processing."""
    row_bytes = np.full(batch.num_rows, _BYTES_PER_ROW)
    for values in batch.columns:
        if values.type in (pa.string(), pa.large_string()):
            row_bytes += pc.binary_length(values).fill_null(0).to_numpy()
    for row_slice in slice_by_budget(row_bytes, slice_bytes):
        yield batch[row_slice]
    # Python workers are reused and would otherwise retain the peak memory allocated by each earlier workload.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
