"""Reading and cleaning the raw tables.

Every table is read with its explicit schema, so a scan never infers types
and only the columns a plan uses are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from spendlens.schemas import REQUIRED_COLUMNS, SCHEMAS


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else \
        f"{data_dir.rstrip('/')}/{name}"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet"
               ) -> DataFrame:
    """Read one raw table with its schema.

    ``parquet`` reads ``<data_dir>/<name>.parquet``; ``csv`` and ``json``
    read the folder ``<data_dir>/<name>`` (CSV as written by
    :mod:`spendlens.sources.sinks`, JSON one object per line).  Dates and
    timestamps are parsed by the schema, never inferred.
    """
    schema = SCHEMAS.get(name)
    path = table_path(data_dir, name, fmt)
    if fmt == "parquet":
        stored = spark.read.parquet(path)
        if schema is None:
            return stored
        # With a schema, a column that the file lacks would read as NULL.
        require_columns(stored, name)
        return spark.read.schema(schema).parquet(path)
    if schema is None:
        raise ValueError(f"no schema for table {name}")
    if fmt == "csv":
        from spendlens.sources.sinks import read_csv
        return read_csv(spark, path, schema)
    if fmt == "json":
        return (spark.read.schema(schema)
                .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(path))
    raise ValueError(f"unknown format {fmt}")


def require_columns(df: DataFrame, table: str,
                    required: tuple[str, ...] | None = None) -> DataFrame:
    """Fail when ``df`` lacks any required column of ``table``."""
    if required is None and table not in SCHEMAS:
        raise ValueError(f"unknown table {table}")
    needed = required if required is not None else REQUIRED_COLUMNS.get(table, ())
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"{table} is missing required columns: {', '.join(missing)}")
    return df


def clean(df: DataFrame) -> DataFrame:
    """Count exact repeated rows once, then turn NULL numbers into 0.

    The order matters: a row with a NULL and a copy of it with a 0 are
    different rows before the fill.  ``dropDuplicates`` aggregates map-side
    first, so many copies of one row collapse before the shuffle.
    """
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    out = df.dropDuplicates()
    return out.fillna(0, subset=numeric) if numeric else out


def validate_clean(df: DataFrame, table: str) -> DataFrame:
    """Check required columns, then clean (see :func:`clean`)."""
    return clean(require_columns(df, table))
