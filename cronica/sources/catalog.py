"""Catalog tables: load a CSV export as a table of text columns, and read tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cronica.sources.csv_io import all_string_schema, read_csv

INCIDENT_EXPORT_COLUMNS = ["news_id", "titulo", "descripcion", "fecha_publicacion", "tipo_delito",
                           "distrito", "direccion", "fuente", "ingested_at"]


def save_table(df: DataFrame, name: str, mode: str = "error", partition_by: list[str] | None = None) -> None:
    """Saves a catalog table; by default fails when the table already exists."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def load_text_table(spark: SparkSession, path: str, name: str, columns: list[str] | None = None,
                    sep: str = ";", multiline: bool = True) -> DataFrame:
    """Reads a separated-values export with every column declared as text and saves it.

    The table is created with ``saveAsTable`` and the job fails if it already exists, so a
    load never silently replaces data.  Returns a scan of the saved table.
    """
    schema = all_string_schema(columns or INCIDENT_EXPORT_COLUMNS)
    save_table(read_csv(spark, path, schema, sep=sep, multiline=multiline), name, mode="error")
    return spark.table(name)


def describe(spark: SparkSession, name: str) -> DataFrame:
    """Columns of a catalog table with their Spark SQL type names and 1-based positions."""
    fields = spark.table(name).schema.fields
    rows = [(f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "col_name string, data_type string, ordinal int")
