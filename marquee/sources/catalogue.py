"""Declared schemas of the six raw tables and a reader that applies them.

Tables live below a base folder as ``<base>/<name>.parquet`` (a file or a
folder of part files).  Reading with the declared schema skips footer-based
schema inference over many files, and Catalyst still prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D, _TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared column names and types of the raw catalogue and vote tables.
SCHEMAS: dict[str, T.StructType] = {
    "titles": _schema(("title_id", _S), ("type", _S), ("primary_title", _S),
                      ("original_title", _S), ("is_adult", _L), ("premiered", _L),
                      ("ended", _L), ("runtime_minutes", _L), ("genres", _S)),
    "akas": _schema(("title_id", _S), ("title", _S), ("region", _S), ("language", _S),
                    ("types", _S), ("attributes", _S), ("is_original_title", _L)),
    "ratings": _schema(("title_id", _S), ("rating", _D), ("votes", _L)),
    "people": _schema(("person_id", _S), ("name", _S), ("born", _L), ("died", _L)),
    "crew": _schema(("title_id", _S), ("person_id", _S), ("category", _S),
                    ("job", _S), ("characters", _S)),
    "user_votes": _schema(("vote_id", _L), ("user_id", _L), ("title_id", _S),
                          ("score", _L), ("voted_at", _TS), ("received_at", _TS),
                          ("client", _S)),
}

# Columns each table promises never to hold NULL.
FILLED: dict[str, tuple[str, ...]] = {
    "titles": ("title_id", "primary_title", "is_adult"),
    "akas": ("title_id", "title"),
    "ratings": ("title_id", "rating", "votes"),
    "people": ("person_id", "name"),
    "crew": ("title_id", "person_id", "category"),
    "user_votes": ("vote_id", "user_id", "title_id", "voted_at", "received_at"),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one catalogue table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
