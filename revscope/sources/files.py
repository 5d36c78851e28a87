"""File readers and writers for review inputs in their delivery formats.

Review records come as JSON Lines; the catalogue and the retailer feed come as
CSV whose fields may hold doubled quotes and line breaks.  Readers declare the
schema (JSON) or select fields by header name (CSV), so extra or reordered
columns in a file never shift values.  The CSV dialect keeps text exactly: no
white-space trimming, ``""`` for an empty string and an unquoted empty field
for null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revscope.schemas import REVIEW_SCHEMA

# A NUL character never occurs in delivered text, so reading with it as the
# null marker leaves a quoted empty field as the empty string, while an
# unquoted empty field still reads as null.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A file whose fields may hold line breaks is read by a single task, so files are kept short.
CSV_ROWS_PER_FILE = 50_000
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "mode": "PERMISSIVE",
}


def read_reviews_json(spark: SparkSession, path: str) -> DataFrame:
    """Review records from JSON Lines with the declared schema.

    Extra fields are ignored; a line that is not JSON becomes a row of nulls.
    """
    return spark.read.schema(REVIEW_SCHEMA).option("mode", "PERMISSIVE").json(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Every CSV column as text, named by the header row."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path)


def select_by_header(df: DataFrame, names: list[str]) -> DataFrame:
    """Columns by header name, as text; a name missing from the file is an error."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; file has {df.columns}")
    return df.select(*[F.col(f"`{n}`").cast("string").alias(n) for n in names])


def write_csv(df: DataFrame, path: str) -> None:
    """A CSV folder at the new path ``path``; every file has a header and at most ``CSV_ROWS_PER_FILE`` rows."""
    writer = df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS)
    writer.option("maxRecordsPerFile", CSV_ROWS_PER_FILE).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV folder written by ``write_csv``, read back with a declared schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """JSON Lines at the new path ``path``."""
    df.write.mode("errorifexists").json(path)


READERS = {".csv": "csv", ".json": "json", ".jsonl": "json", ".parquet": "parquet"}


def reader_for(path: str) -> str:
    """The reader a file suffix calls for."""
    for suffix, fmt in READERS.items():
        if path.lower().rstrip("/").endswith(suffix):
            return fmt
    raise ValueError(f"no reader for the suffix of {path}")


def scan_by_extension(spark: SparkSession, path: str) -> DataFrame:
    """Read a file with the reader its suffix names (CSV with header, JSON Lines, Parquet)."""
    fmt = reader_for(path)
    if fmt == "csv":
        return read_csv_text(spark, path)
    return spark.read.format(fmt).load(path)


def file_column_check(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Column names and count of each file, or the error that stopped its read.

    Only each file's schema is read (Parquet footers, the CSV header line, a
    JSON inference pass); one failing path never stops the others.
    """
    rows = []
    for path in paths:
        try:
            cols = scan_by_extension(spark, path).columns
            rows.append((path, len(cols), cols, None))
        except Exception as exc:
            message = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
            rows.append((path, None, None, f"{type(exc).__name__}: {message}"))
    schema = "file string, n_columns int, columns array<string>, error string"
    return spark.createDataFrame(rows, schema)


def infer_csv_schema(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Each CSV column's type inferred from its text, in file order."""
    inferred = (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("inferSchema", "true")
        .option("samplingRatio", str(sampling_ratio))
        .csv(path)
    )
    rows = [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(inferred.schema.fields)]
    return spark.createDataFrame(rows, "column_name string, position int, inferred_type string")
