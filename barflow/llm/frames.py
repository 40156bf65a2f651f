"""Apply batch functions to a DataFrame's text column and materialize results to shared storage."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    make_valid_utf8,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barflow.llm.arrays import slices_by_weight, byte_lengths
from barflow.sources.workspace import resolve_output_folder

# Target bytes of text per batch function call, chosen so that its arrays fit in the CPU cache.
BATCH_BYTES = 1 << 19
_ROW_BYTES = 64
_HEATS_PER_TASK = 256


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back.

    Unlike a checkpoint, the result is compressed and gives the optimizer size statistics.
    """
    path = resolve_output_folder(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def valid_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def text_slices(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield row slices that each contain about ``limit`` bytes of text."""
    return slices_by_weight(byte_lengths(texts) + _ROW_BYTES, limit)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a partition's rows into batches of about ``limit`` bytes of text."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for chunk in text_slices(batch["text"], min(limit, BATCH_BYTES)):
            buffer.append(batch[chunk])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= limit:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def annotate(
    docs: DataFrame,
    function: Callable[..., Sequence],
    schema: str,
    *extra_cols: Column | str,
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``function(texts, *extra_cols)`` on each batch.

    Only the function's input columns are serialized to Python, and no shuffle is required.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(*columns: pa.Array) -> pa.Array:
        outputs = (
            function(*(c[chunk] for c in columns))
            for chunk in text_slices(columns[0], limit)
        )
        return pa.concat_arrays(
            [
                _to_record_batch(output, arrow_schema).to_struct_array()
                for output in outputs
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    result = arrow_udf(apply, spark_schema).asNondeterministic()(
        valid_text(), *extra_cols
    )
    struct_col = temp_column_name()
    new_columns = {name: col(struct_col)[name] for name in spark_schema.names}
    return docs.withColumn(struct_col, result).withColumns(new_columns).drop(struct_col)


def map_texts(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Map ``function`` over batches with a ``text`` column. It may return columns of any length."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            yield from (
                function(batch[chunk]) for chunk in text_slices(batch["text"], limit)
            )

    return map_batches(rows.withColumn("text", valid_text()), apply, schema)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterable[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields its columns as arrays or lists."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, arrow_schema)
            for columns in function(batches)
            if columns
        )

    return rows.mapInArrow(apply, schema)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting them in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), 1024):
            columns = batch.slice(start, 1024).columns
            yield from zip(*(column.to_pylist() for column in columns), strict=True)


def to_column_batches(
    records: Iterable[Sequence], rows: int = 4096
) -> Iterator[list[tuple]]:
    """Transpose records into columnar batches of up to ``rows`` records each."""
    return (list(zip(*batch, strict=True)) for batch in batched(records, rows))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    spread_by: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key with a ``rank`` column, handling skewed keys.

    Spark pushes a window group limit below the shuffle only for small limits. Instead, each key is
    salted into buckets by the hash of ``spread_by`` and ranked in rounds, so each task merges the
    top rows of a bounded number of buckets.
    """
    n_buckets = get_shuffle_partitions(rows)
    while True:
        salted_window = Window.partitionBy(
            *keys, pmod(xxhash64(spread_by), n_buckets)
        ).orderBy(*order)
        rows = rows.withColumn("rank", row_number().over(salted_window)).where(
            col("rank") <= limit
        )
        if n_buckets == 1:
            return rows
        n_buckets = math.ceil(n_buckets / _HEATS_PER_TASK)


def elementwise_sum(column: str, width: int) -> Column:
    """Return an aggregate expression that sums arrays of length ``width`` element-wise."""
    return expr(
        f"array({', '.join(f'sum({column}[{i}])' for i in range(width))})"
    ).alias(column)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().int}"


def _to_record_batch(columns: Sequence, layout: pa.Schema) -> pa.RecordBatch:
    arrays = [
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
        for values, dtype in zip(columns, layout.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=layout)
