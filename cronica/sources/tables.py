"""Reading the stored tables.

Every table is Parquet, one dataset per name under a base folder.  Reads go through
``spark.read.parquet`` so that Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def small_values(df: DataFrame, columns: list[str], max_rows: int = 100_000) -> list[tuple]:
    """Rows of a fixed lookup list (lexicon, places, stop words) brought to the driver.

    Lookup lists are fixed-size inputs; the bound is checked so that a table that is
    not a lookup list fails loudly instead of being pulled through the driver.
    """
    rows = df.select(*columns).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"lookup list has more than {max_rows} rows, so it is no fixed list")
    return [tuple(r) for r in rows]
