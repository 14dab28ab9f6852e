"""Streaming sources: new Parquet files of a table, picked up in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.catalogue import SCHEMAS, table_path


def stored_table(base: str, name: str) -> str:
    """A pattern for the table ``name`` below ``base``, whether it is one file or a folder of part files.

    A plain path to a single file cannot be streamed; the braces make it a pattern, which can.
    """
    return table_path(base, f"{{{name}}}")


def table_stream(spark: SparkSession, folder: str, name: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` arriving in ``folder``.

    ``file_glob`` restricts which files of the folder belong to the table
    (for a folder holding several tables as single files); a folder holding
    only the table's part files needs none.  Each micro-batch takes at most
    ``max_files_per_trigger`` new files, oldest first.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
