"""Validated ingest of the six raw tables into clean tables and a quarantine.

Each table is read with its declared schema; an undeclared column or another
type in any part file fails the job before any row is written.  A row is
rejected when a column promised filled is NULL or a value breaks its
table's rule; kept rows are written unchanged.  Rejected rows of all tables
go to one quarantine table as JSON text tagged with their table name.
Every output is replaced on a rerun.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.session import new_work_dir
from marquee.sources.catalogue import FILLED, SCHEMAS, table_path

INGEST_TABLES = ("titles", "akas", "ratings", "people", "crew", "user_votes")


#: Rejected rows keep their NULLs and the microseconds of their timestamps.
_COMPLETE = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class SchemaMismatch(ValueError):
    """A raw table's columns or types differ from its declared schema."""


def check_schema(spark: SparkSession, base: str, name: str) -> None:
    """Compare the schema of all part files together with the declared one (names and types, in order).

    Spark merges the files' schemas on the executors, which shows undeclared columns and other
    types.  A declared column that some files lack reads as NULL there, so the files in which any
    column holds nothing else are looked at one by one.
    """
    try:
        found = spark.read.option("mergeSchema", "true").parquet(table_path(base, name)).schema
    except Exception as error:  # Spark passes this failure on as a plain Java error
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaMismatch(f"{name}: {error}") from error
    declared = SCHEMAS[name]
    want = _columns(declared)
    if _columns(found) != want:
        raise SchemaMismatch(f"{name}: expected {want}, found {_columns(found)}")
    for file in _files_with_bare_columns(spark.read.schema(declared).parquet(table_path(base, name))):
        if (got := _columns(spark.read.parquet(file).schema)) != want:
            raise SchemaMismatch(f"{name}: expected {want}, found {got} in {file}")


def _columns(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _files_with_bare_columns(table: DataFrame) -> list[str]:
    """Files of a table of several in which some column holds no value."""
    files = table.inputFiles()
    if len(files) < 2:
        return []
    least = F.array_min(F.array(*[F.count(F.col(c)) for c in table.columns]))
    filled = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(least.alias("least")).where("least > 0")
    return sorted(set(files) - {row.file for row in filled.select("file").collect()})


def row_is_valid(name: str) -> Column:
    """The acceptance rule of one table, never NULL."""
    rules = [F.col(c).isNotNull() for c in FILLED[name]]
    if name == "ratings":
        rules += [F.col("rating").between(1.0, 10.0), F.col("votes") >= 0]
    elif name == "titles":
        rules += [F.col("is_adult").isin(0, 1)]
    elif name == "user_votes":
        rules += [F.col("score").between(1, 10), F.col("received_at") >= F.col("voted_at")]
    return F.coalesce(reduce(lambda a, b: a & b, rules), F.lit(False))


def catalogue_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Validate and write the six tables; return rows read, kept and rejected per table.

    Clean tables land in ``<out>/clean/<table>`` and rejected rows in
    ``<out>/quarantine``.  ``rows_read`` counts the
    input and the others what was written, so a lost row shows.
    """
    out = out_dir or new_work_dir(spark, "catalogue_ingest")
    written, rejected = {}, []
    for name in INGEST_TABLES:
        df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
        ok = row_is_valid(name)
        written[f"clean/{name}"] = df.where(ok)
        rejected.append(df.where(~ok).select(F.lit(name).alias("table_name"),
                                             F.to_json(F.struct(*df.columns), _COMPLETE).alias("row")))
    written["quarantine"] = reduce(lambda a, b: a.unionByName(b), rejected)
    # The tables are independent: together they keep the cluster busy while the last tasks of one end.
    with ThreadPoolExecutor(len(written)) as pool:
        list(pool.map(lambda name: check_schema(spark, base, name), INGEST_TABLES))
        list(pool.map(lambda part: part[1].write.mode("overwrite").parquet(f"{out}/{part[0]}"), written.items()))
    quarantine = spark.read.parquet(f"{out}/quarantine").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows_rejected"))
    def count_rows(folders: dict[str, str], column: str) -> DataFrame:
        return reduce(lambda a, b: a.unionByName(b), [
            spark.read.schema(SCHEMAS[name]).parquet(path).agg(F.count(F.lit(1)).alias(column))
            .select(F.lit(name).alias("table_name"), column) for name, path in folders.items()])

    read = count_rows({name: table_path(base, name) for name in INGEST_TABLES}, "rows_read")
    kept = count_rows({name: f"{out}/clean/{name}" for name in INGEST_TABLES}, "rows_kept")
    return read.join(kept, "table_name").join(quarantine, "table_name", "left").select(
        "table_name", "rows_read", "rows_kept", F.coalesce(F.col("rows_rejected"), F.lit(0)).alias("rows_rejected"))


def valid_sql(name: str) -> str:
    rules = [f"{c} IS NOT NULL" for c in FILLED[name]]
    if name == "ratings":
        rules += ["rating BETWEEN 1.0 AND 10.0", "votes >= 0"]
    elif name == "titles":
        rules += ["is_adult IN (0, 1)"]
    elif name == "user_votes":
        rules += ["score BETWEEN 1 AND 10", "received_at >= voted_at"]
    return " AND ".join(rules)


CATALOGUE_INGEST_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE coalesce({valid_sql(t)}, false)) AS rows_kept,
       count(*) FILTER (WHERE NOT coalesce({valid_sql(t)}, false)) AS rows_rejected FROM {t}"""
    for t in INGEST_TABLES)
