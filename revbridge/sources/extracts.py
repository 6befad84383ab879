"""CSV extracts: read them as typed raw tables, land them, or export tables as extracts.

Extracts have a header row and quoted fields; text may hold quotes, commas and
line breaks, and an empty unquoted field is NULL.  Whitespace at the edges of
text is data, so it is never trimmed.  Because quoted fields may span lines,
each extract file is parsed by one task; deliver large extracts as many files
so that the read is parallel.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revbridge.schemas import RAW_SCHEMAS
from revbridge.session import pin_table

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

# Rows of one exported file, so that no task reads more than that at once.
ROWS_PER_FILE = 200_000

WRITE_OPTIONS = dict(CSV_OPTIONS, quoteAll="false", escapeQuotes="true", emptyValue='""')


def _restore_empty_strings(df: DataFrame, marker: str) -> DataFrame:
    return df.select([
        F.when(F.col(f.name) == F.lit(marker), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def extract_path(folder: str, name: str) -> str:
    """Location of extract ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.csv"


def read_extract(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one CSV extract.

    With ``schema`` the columns take the declared types, and a header whose
    names or order differ from the declaration raises an error instead of
    silently binding columns by position.  Without it, every column's type is
    inferred from all of its values (two passes over the file).

    A quoted empty field ("") is an empty string, not NULL.  The CSV reader
    would take both for the NULL marker, so it first maps "" to a random text
    of its own for each read, which no extract contains.
    """
    marker = "\ue000" + uuid.uuid4().hex
    reader = spark.read.options(**CSV_OPTIONS).option("emptyValue", marker)
    if schema is not None:
        df = reader.schema(schema).option("enforceSchema", "false").option("mode", "FAILFAST").csv(path)
    else:
        df = (
            reader.option("inferSchema", "true").option("samplingRatio", "1.0")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
            .option("preferDate", "true").csv(path)
        )
    return _restore_empty_strings(df, marker)


def write_extract(df: DataFrame, path: str) -> None:
    """Export a table as a CSV extract folder of files of bounded size (header, quoted text, NULL as empty)."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def export_extracts(tables: dict[str, DataFrame], folder: str) -> None:
    """Export each table as ``<folder>/<name>.csv``."""
    for name, df in tables.items():
        write_extract(df, extract_path(folder, name))


def land_raw(spark: SparkSession, source_folder: str, destination: str,
             database: str | None = None) -> DataFrame:
    """Land the five CSV extracts as typed raw tables and report each row count.

    Each extract ``<source_folder>/<name>.csv`` is read with its declared
    schema into a fresh folder, counting its rows while they are written.  Only
    when all five have loaded do they replace the raw tables
    ``<destination>/<name>.parquet`` (or ``<database>.<name>`` in the catalog
    when ``database`` is given, creating the database if missing).  So a bad
    header or value leaves the old tables as they were.
    """
    staged, counts = {}, []
    for name, schema in RAW_SCHEMAS.items():
        seen = Observation(f"landed_{name}")
        df = read_extract(spark, extract_path(source_folder, name), schema).observe(
            seen, F.count(F.lit(1)).alias("rows"))
        staged[name] = pin_table(df, f"landed-{name}")
        counts.append((name, int(seen.get["rows"])))
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, df in staged.items():
        writer = df.write.mode("overwrite")
        if database:
            writer.saveAsTable(f"{database}.{name}")
        else:
            writer.parquet(f"{destination.rstrip('/')}/{name}.parquet")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def inferred_types(spark: SparkSession, source_folder: str) -> DataFrame:
    """Infer each extract column's type from all its values and compare with the declaration."""
    rows = []
    for name, declared in RAW_SCHEMAS.items():
        inferred = read_extract(spark, extract_path(source_folder, name)).schema
        declared_types = {f.name: f.dataType.simpleString() for f in declared.fields}
        for position, field in enumerate(inferred.fields, start=1):
            want = declared_types.get(field.name)
            rows.append((name, position, field.name, field.dataType.simpleString(), want,
                         want == field.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, inferred_type string, "
              "declared_type string, matches_declared boolean")
