"""Read and write UTF-8 CSV with headers, the exchange format for URL lists, feature tables and logs.

Tables are written as directories of part files, each with a header. Any text round-trips, including line breaks,
which limits reads to one task per file. Setting ``spark.lurescan.csv.splitFiles`` splits large files across tasks
instead, and rejects files that cannot be parsed as one row per line.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from lurescan.functions.features import FEATURE_NAMES, FEATURE_TYPES
from lurescan.functions.text import count_occurrences, quoted
from lurescan.sources import publishing
from lurescan.sources.folders import Location

log = logging.getLogger(__name__)

SPLIT_FILES_SETTING = "spark.lurescan.csv.splitFiles"

READ_OPTIONS = {
    "header": True,
    "escape": '"',
    # If unset, this defaults to NUL, which the parser then drops from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "enforceSchema": False,
}
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Alternative column names accepted on input, mapped to their canonical names.
HEADER_ALIASES = {"discovered_time": "discover_time"}

# Data types of the non-string columns, shared by all tables.
COLUMN_TYPES = {
    "row_id": "bigint",
    "append_no": "bigint",
    "source_id": "bigint",
    "snapshot_seq": "bigint",
    "pos": "int",
    "label": "int",
    **FEATURE_TYPES,
}


def build_string_schema(columns: Sequence[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(column, StringType()) for column in columns])


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return a CSV table's column names from one of its files, or an empty list if nothing has been written."""
    location = Location(spark, path)
    files = (
        f"{location.path}/{name}" if location.is_folder() else path
        for name in location.each_name()
    )
    return next(
        filter(
            None,
            (spark.read.options(**READ_OPTIONS).csv(file).columns for file in files),
        ),
        [],
    )


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns as strings. Empty fields become '', and values such as 'NA' or 'null' are preserved."""
    return read_typed_csv(spark, path, types={})


def read_typed_csv(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = (),
    types: Mapping[str, str] = COLUMN_TYPES,
) -> DataFrame:
    """Read a CSV table, casting the columns in ``types``. Other columns stay strings, with '' for empty fields."""
    df = _scan_csv(spark, path)
    if missing := [name for name in required if name not in df.columns]:
        raise ValueError(f"{path} lacks the columns {missing}")

    def build_column_expr(column: str) -> str:
        name = quoted(column)
        return (
            f"CAST({name} AS {types[column]}) AS {name}"
            if column in types
            else f"coalesce({name}, '') AS {name}"
        )

    return df.selectExpr(*map(build_column_expr, df.columns))


def _scan_csv(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.options(**READ_OPTIONS).csv(path)
    if spark.conf.get(SPLIT_FILES_SETTING, "false").lower() != "true":
        return df
    # Line-based parsing would split multiline fields, skip rows containing only spaces and control characters, and
    # strip a byte order mark from the start of any row.
    is_unsafe_line = (count_occurrences("value", '"') % 2 == 1) | col("value").rlike(
        r"^(?:[\x00-\x20]+\z|﻿)"
    )
    if not spark.read.text(path).filter(is_unsafe_line).isEmpty():
        raise ValueError(
            f"{path} has rows that cannot be read by line, so {SPLIT_FILES_SETTING} must be off"
        )
    return spark.read.options(**READ_OPTIONS).csv(path, df.schema, multiLine=False)


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed table containing ``url``, ``label`` and the 27 feature columns."""
    return read_typed_csv(spark, path, required=("url", "label", *FEATURE_NAMES))


def read_features_with_row_id(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table, generating a ``row_id`` column if it is missing."""
    features_df = read_feature_table(spark, path)
    row_id = (
        col("row_id")
        if "row_id" in features_df.columns
        else monotonically_increasing_id().alias("row_id")
    )
    return features_df.select(row_id, "url", "label", *FEATURE_NAMES)


def resolve_columns(
    df: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Select columns by name, ignoring case and padding. Raise if one is ambiguous or a required one is missing."""

    def normalize_header(header: str) -> str:
        name = header.strip().lower()
        return HEADER_ALIASES.get(name, name)

    resolved_columns = []
    for name in (*optional, *required):
        matches = [header for header in df.columns if normalize_header(header) == name]
        if name in matches:
            matches = [name]
        if len(matches) > 1 or (not matches and name in required):
            raise ValueError(f"expected one column '{name}' among {df.columns}")
        resolved_columns += [col(quoted(header)).alias(name) for header in matches]
    return df.select(*resolved_columns)


def align_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly ``columns``, in order, matching by name and filling missing columns with nulls."""

    def column_or_null(name: str) -> Column:
        return (
            col(quoted(name))
            if name in rows.columns
            else lit(None).cast("string").alias(name)
        )

    return (
        rows
        if list(columns) == rows.columns
        else rows.select(*map(column_or_null, columns))
    )


def write_csv(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as CSV with a header."""
    rows.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def append_csv(rows: DataFrame, path: str) -> int:
    """Append rows in the table's column order, creating the table if needed. Return the number of rows written."""
    observation = Observation()
    write_csv(
        _align_to_table(rows, path).observe(observation, count("*").alias("rows")),
        path,
        "append",
    )
    return observation.get["rows"]


def append_csv_idempotent(rows: DataFrame, path: str, idempotency_key: str) -> None:
    """Append rows like ``append_csv``, but only once per ``idempotency_key``, so replays add no duplicates."""
    publishing.append_idempotent(
        rows.sparkSession,
        path,
        idempotency_key,
        partial(write_csv, _align_to_table(rows, path)),
    )


def replace_csv(rows: DataFrame, path: str) -> None:
    """Replace a table and keep its previous contents as a backup. ``rows`` may be derived from the same table."""
    publishing.replace(
        rows.sparkSession, path, lambda staging_path: write_csv(rows, staging_path)
    )


def _align_to_table(rows: DataFrame, path: str) -> DataFrame:
    if Location(rows.sparkSession, path).is_file():
        raise NotADirectoryError(
            f"{path} is a single file; move it into a new folder and append to that folder"
        )
    target_columns = read_header(rows.sparkSession, path) or rows.columns
    if dropped_columns := [name for name in rows.columns if name not in target_columns]:
        log.warning(
            "%s has no columns %s, so these are not appended", path, dropped_columns
        )
    return align_columns(rows, target_columns)
