"""Readers and writers for round-trippable JSON, CSV and XML exports. All use UTF-8."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.types import StructType

from letmill.functions.text import null_if_empty
from letmill.sources.partitions import replace_partitions
from letmill.workspace import setting, prepare_output_path

# Spark's default format would truncate timestamps to milliseconds.
TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# RFC 4180 quoting. An explicit line separator preserves line breaks inside values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **TIMESTAMP_OPTIONS,
}
_XML_OPTIONS = {
    "rootTag": "items",
    "rowTag": "item",
    "ignoreSurroundingSpaces": False,
    **TIMESTAMP_OPTIONS,
}
_INVALID_XML_CHARS = r"[^\t\n\r\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"

# On a local filesystem, Hadoop writes a checksum file per data file. For a small source, that doubles the write cost.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def _get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, sql_type in df.dtypes if sql_type == "string"]


def write_json(df: DataFrame, path: str, sources: DataFrame | None = None) -> None:
    """Write JSON Lines with explicit nulls, partitioned by source.

    Overwrites the partitions of the sources in `df`. Sources listed in `sources` that have no rows
    are truncated. All other partitions are left unchanged.
    """
    replace_partitions(
        df,
        path,
        "source",
        sources,
        "json",
        ignoreNullFields=False,
        **TIMESTAMP_OPTIONS,
        **_NO_CHECKSUM_OPTIONS,
    )


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a `write_json` export, restoring the empty `source` partition value that Spark reads as null."""
    # By default, partition discovery launches one task per directory.
    parallelism = str(spark.sparkContext.defaultParallelism)
    with setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    ):
        df = (
            spark.read.schema(schema)
            .options(mode="FAILFAST", **TIMESTAMP_OPTIONS)
            .json(path)
        )
    return df.select(schema.names).fillna({"source": ""})


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header in each file and columns in alphabetical order, overwriting any previous export."""
    df.select(sorted(df.columns)).write.options(**_CSV_OPTIONS).csv(
        prepare_output_path(df.sparkSession, path)
    )


def write_csv_by_source(
    df: DataFrame, path: str, sources: DataFrame | None = None
) -> None:
    """Write CSV in the `write_csv` format, partitioned by source with the overwrite semantics of `write_json`."""
    replace_partitions(
        df.select(sorted(df.columns)), path, "source", sources, "csv", **_CSV_OPTIONS
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a `write_csv` export. CSV does not distinguish empty strings from nulls; both are read as null."""
    file_schema = StructType(sorted(schema, key=lambda field: field.name))
    reader = spark.read.schema(file_schema).options(
        multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )
    return reader.csv(path).select(schema.names)


def write_xml(df: DataFrame, path: str) -> None:
    """Write one XML `item` per row, stripping characters invalid in XML 1.0 and overwriting any previous export."""
    sanitized_columns = {
        name: null_if_empty(regexp_replace(name, _INVALID_XML_CHARS, ""))
        for name in _get_string_columns(df)
    }
    df.withColumns(sanitized_columns).write.options(**_XML_OPTIONS).format("xml").save(
        prepare_output_path(df.sparkSession, path)
    )


def read_xml(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a `write_xml` export. Empty strings are read as null."""
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **_XML_OPTIONS)
        .format("xml")
        .load(path)
    )
