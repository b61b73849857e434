"""CSV and text exports that read back exactly.

Spark's CSV defaults lose information: records split at embedded newlines, leading and
trailing spaces are trimmed on write, and NULL and '' both become an empty field.  These
helpers fix the options on both sides so any string round-trips: quotes are escaped by
doubling, white space is kept, NULL is written as a marker and multi-line records are read
as one.  (Multi-line files cannot be split on read, so ``multiline`` is an argument.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_MARKER = "\\N"
# Texts that look like the marker are written with one more backslash.
LIKE_MARKER = r"^(\\+N)$"


def _texts(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Every text column with a pattern replaced."""
    return df.select(*(F.regexp_replace(F.col(f"`{c}`"), pattern, replacement).alias(c) if kind == "string"
                       else F.col(f"`{c}`") for c, kind in df.dtypes))


def csv_options(sep: str) -> dict:
    return {"sep": sep, "header": "true", "quote": '"', "escape": '"', "nullValue": NULL_MARKER,
            "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str, sep: str = ",", files: int | None = None,
              mode: str = "error") -> None:
    """Writes a UTF-8 CSV with a header; ``files`` repartitions at the sink only.

    By default the path must not exist yet; pass ``mode`` to append or replace on purpose.
    """
    out = _texts(df.repartition(files) if files else df, LIKE_MARKER, r"\\$1")
    (out.write.mode(mode)
     .options(**csv_options(sep), ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
              quoteAll="false", emptyValue='""')
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: str, sep: str = ";", multiline: bool = True) -> DataFrame:
    """Reads a CSV with a header and a declared schema (no inference)."""
    found = (spark.read.schema(schema)
             .options(**csv_options(sep), multiLine=str(multiline).lower(),
                      ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                      emptyValue="", mode="FAILFAST")
             .csv(path))
    return _texts(found, r"^\\" + LIKE_MARKER[1:], "$1")


def all_string_schema(columns: list[str]) -> str:
    return ", ".join(f"`{c}` STRING" for c in columns)


def write_text_records(df: DataFrame, col: str, path: str, order_by: list[str]) -> None:
    """Writes each value followed by a blank line, in the given order, as UTF-8 text.

    Spark keeps the global sort order across the output files (part-00000 first).
    """
    (df.orderBy(*order_by).select(F.col(col))
     .write.mode("error").option("lineSep", "\n\n").text(path))
