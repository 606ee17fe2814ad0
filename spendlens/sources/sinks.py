"""File sinks: CSV hand-off folders and the report files.

CSV options are chosen so a folder read back with the table's schema gives
the same rows: microsecond timestamps, no whitespace trimming, quotes
escaped by doubling, and NULL kept distinct from the empty string when read
with :func:`read_csv`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Files are standard CSV: NULL is an unquoted empty field, an empty string a
# quoted one ("").  Spark would read both as NULL, so the reader parses a
# quoted empty field as this marker and turns it back into "".
EMPTY_MARKER = "\u0000empty\u0000"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV files with a header row."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with its schema."""
    df = (spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", EMPTY_MARKER)
          .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
    return df.withColumns({
        f.name: F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name))
        for f in schema.fields if isinstance(f.dataType, StringType)})


def export_tables_csv(spark: SparkSession, tables: dict[str, DataFrame], base_path: str
                      ) -> DataFrame:
    """Write each table to ``<base_path>/<name>`` and count the rows while they are written."""
    rows = []
    for name, df in tables.items():
        path = f"{base_path.rstrip('/')}/{name}"
        written = Observation()
        write_csv(df.observe(written, F.count(F.lit(1)).alias("rows")), path)
        rows.append((name, written.get["rows"]))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")
