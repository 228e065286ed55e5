"""Schema-checked table readers.

Tables are Parquet folders or files named after the table inside a data
folder (``<folder>/<table>.parquet``), or catalog tables. Reading checks the
declared columns up front and casts them, so a renamed column fails loudly
instead of turning into a column of nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlens.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    """Location of ``table`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def conform_schema(
    df: DataFrame, schema: T.StructType, mapping: dict[str, str] | None = None
) -> DataFrame:
    """Select ``schema``'s columns from ``df``, renamed by ``mapping`` and cast.

    ``mapping`` maps a schema column to the source column that holds it, for
    feeds that use other names. Raises ``ValueError`` naming every missing
    column.
    """
    mapping = mapping or {}
    present = set(df.columns)
    missing = [f.name for f in schema.fields if mapping.get(f.name, f.name) not in present]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.select(
        *[F.col(mapping.get(f.name, f.name)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: list[str] | None = None,
    mapping: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` from ``data_dir`` with its declared schema.

    ``columns`` narrows the declared schema; only those columns must exist.
    Column pruning and filters applied later still reach the Parquet scan.
    """
    schema = TABLE_SCHEMAS[table]
    if columns is not None:
        schema = T.StructType([schema[c] for c in columns])
    raw = spark.read.parquet(table_path(data_dir, table))
    return conform_schema(raw, schema, mapping)


def read_catalog_table(spark: SparkSession, database: str, table: str, mapping: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` from the catalog database ``database`` with its declared schema."""
    return conform_schema(spark.table(f"{database}.{table}"), TABLE_SCHEMAS[table], mapping)


def scan_time_range(
    df: DataFrame, start=None, end=None, column: str = "timestamp"
) -> DataFrame:
    """Keep rows with ``start <= column < end``; a missing bound is open.

    Rows with a null time are dropped even when both bounds are open, so the
    result is the same set of rows whichever bounds are given. The predicate
    is a plain comparison, which Spark pushes into the Parquet scan.
    """
    cond: Column = F.col(column).isNotNull()
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col(column) < F.lit(end).cast("timestamp"))
    return df.filter(cond)
