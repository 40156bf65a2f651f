"""Supported file formats and their reader options."""

from pyspark.sql import DataFrameReader, SparkSession

# "csv_lines" is CSV without multiline fields, so a file can be split across tasks.
FORMATS = ("parquet", "csv", "csv_lines")

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "FAILFAST",
    # Validate every file's header instead of assuming the same column order in all files.
    "enforceSchema": False,
    # With column pruning, rows with the wrong field count go undetected when few columns are read.
    "columnPruning": False,
    # Use a Unicode noncharacter as the null marker, so that an unquoted empty field is null
    # while a quoted empty string stays an empty string.
    "nullValue": chr(0xFFFF),
    "nanValue": "nan",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}


def validate_format(file_format: str) -> str:
    """Return ``file_format``, or raise ``ValueError`` if it is not supported."""
    if file_format not in FORMATS:
        raise ValueError(
            f"format must be one of {', '.join(FORMATS)}, not {file_format!r}"
        )
    return file_format


def create_reader(spark: SparkSession, file_format: str) -> DataFrameReader:
    """Create a ``DataFrameReader`` configured for ``file_format``."""
    if validate_format(file_format) == "parquet":
        return spark.read.format("parquet")
    return spark.read.format("csv").options(
        **_CSV_OPTIONS, multiLine=file_format == "csv"
    )
