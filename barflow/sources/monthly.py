"""Parquet tables partitioned by month, so a date range can be read or overwritten on its own."""

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from barflow.columns import BAR_KEY
from barflow.functions.bars import in_date_range, month_start
from barflow.sources import files
from barflow.sources.lookup import KeyLookup, DateSpan
from barflow.sources.workspace import materialize
from barflow.sources.writers import read_with_schema_of, write_table, create_writer

MONTH = "month_start"


def write_by_month(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the whole table with ``rows``, partitioned by month, and return the table."""
    monthly_df = _with_month(rows)
    _partitioned_writer(monthly_df).mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(path)
    return read_with_schema_of(monthly_df, path).drop(MONTH)


def append_by_month(rows: DataFrame, path: str) -> None:
    """Append ``rows`` to the table, partitioned by the month of their date."""
    _partitioned_writer(_with_month(rows)).mode("append").parquet(path)


def replace_months(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the ``month_start`` partitions present in ``rows`` and return the table."""
    _partitioned_writer(rows).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)
    return read_with_schema_of(rows, path)


def overwrite_date_range(
    rows: DataFrame, path: str, start: dt.date, end: dt.date
) -> DataFrame:
    """Overwrite the date range ``[start, end)`` with the matching ``rows`` and return the table.

    Only partitions that overlap the range are read or written. To recover from a failure, retry
    the call.
    """
    new_df = _with_month(rows.filter(in_date_range(start, end)))
    with _preserve_out_of_range_rows(
        read_with_schema_of(new_df, path), path, start, end
    ) as preserved_df:
        merged_df = materialize(new_df.unionByName(preserved_df))
        replace_months(merged_df, path)

    # Dynamic overwrite skips partitions that receive no rows, so clear those explicitly.
    written_months = {
        month for (month,) in merged_df.select(MONTH).distinct().collect()
    }
    for month in list_month_partitions(rows.sparkSession, path):
        if start.replace(day=1) <= month < end and month not in written_months:
            rows.filter("false").write.parquet(f"{path}/{MONTH}={month}", "overwrite")
    return read_with_schema_of(new_df, path).drop(MONTH)


def read_matching_days(path: str, lookup_df: DataFrame) -> DataFrame:
    """Read the stored rows that match ``lookup_df`` on symbol and date, using its schema."""
    if not list_month_partitions(lookup_df.sparkSession, path):
        return lookup_df.filter("false")
    key_lookup = KeyLookup(lookup_df, *BAR_KEY)
    stored_df = read_with_schema_of(_with_month(lookup_df), path)
    return key_lookup.within(stored_df.filter(date_span_filter(key_lookup.span))).drop(
        MONTH
    )


def date_span_filter(span: DateSpan) -> Column:
    """Build a predicate for dates within ``span`` that allows partition pruning by month."""
    first_date, last_date = span
    partition_filter = col(MONTH).between(
        str(first_date.replace(day=1)), str(last_date)
    )
    return partition_filter & col("date").between(str(first_date), str(last_date))


def list_month_partitions(spark: SparkSession, path: str) -> list[dt.date]:
    """Return the start date of each month partition in the table."""
    prefix = f"{MONTH}="
    names = files.child_names(spark, path)
    return [
        dt.date.fromisoformat(n.removeprefix(prefix))
        for n in names
        if n.startswith(prefix)
    ]


@contextmanager
def _preserve_out_of_range_rows(
    table: DataFrame, path: str, start: dt.date, end: dt.date
) -> Iterator[DataFrame]:
    """Back up and yield the rows that share a partition with the date range but fall outside it.

    Spark deletes a partition before moving its replacement in, and these rows cannot be recomputed.
    If a previous overwrite did not finish, its backup is reused instead of the remaining table data.
    """
    if start.day == end.day == 1:
        yield table.filter("false")
        return
    spark = table.sparkSession
    backup_path = f"{path}/_neighbors/{start}-{end}"
    if files.exists(spark, f"{backup_path}/_SUCCESS") and not files.exists(
        spark, f"{backup_path}/_RESTORED"
    ):
        yield read_with_schema_of(table, backup_path)
    else:
        partition_filter = in_date_range(start.replace(day=1), end, MONTH)
        yield write_table(
            table.filter(partition_filter & ~in_date_range(start, end)), backup_path
        )
    files.write_text(spark, f"{backup_path}/_RESTORED", "")


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.select("*", month_start())


def _partitioned_writer(rows: DataFrame) -> DataFrameWriter:
    # Rebalancing writes a small partition as one file and splits a large one across many tasks.
    return create_writer(rows.hint("rebalance", MONTH)).partitionBy(MONTH)
