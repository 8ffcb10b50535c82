"""Read raw fetcher output: a JSON Lines response log, with some bodies stored in separate files.

Each log line has the columns of the `responses` table. Instead of an inline `body`, it may reference
a `body_file` in the bodies directory, along with that file's size, `body_bytes`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, octet_length, sha2, substring_index

from letmill.schemas import TABLE_SCHEMAS
from letmill.sources.partitions import read_or_empty
from letmill.workspace import materialize, prepare_output_path

LOG_LINE_SCHEMA = TABLE_SCHEMAS["responses"] + ", body_file string, body_bytes bigint"
REQUIRED_COLUMNS = ("response_id", "source", "crawl_id", "url", "kind", "fetched_at")

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_response_files(
    spark: SparkSession, log_dir: str, bodies_dir: str, quarantine_dir: str
) -> DataFrame:
    """Read fetcher output into a DataFrame with the `responses` schema.

    Malformed lines, and lines whose body file is missing or has the wrong size, are
    written to `quarantine_dir` instead. Duplicate log lines are preserved.
    """
    reader = spark.read.schema(LOG_LINE_SCHEMA + ", line string").option(
        "columnNameOfCorruptRecord", "line"
    )
    lines = materialize(reader.json(log_dir))
    is_valid_line = col("line").isNull() & expr(
        " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS)
    )
    has_body_file = col("body_file").isNotNull()

    body_files = read_or_empty(
        spark, bodies_dir, _BINARY_FILE_SCHEMA, "binaryFile"
    ).select(
        substring_index("path", "/", -1).alias("body_file"),
        col("content").cast("string").alias("body"),
    )
    # Spark skips zero-byte files, so only the logged size distinguishes an empty file from a missing one.
    with_bodies = (
        lines.filter(is_valid_line & has_body_file)
        .drop("body")
        .join(body_files, "body_file", "left")
        .fillna({"body": ""})
    )
    with_bodies = materialize(with_bodies)
    size_matches = octet_length("body").eqNullSafe(col("body_bytes"))

    rejects = lines.filter(~is_valid_line).withColumn("reason", lit("unreadable_line"))
    rejects = rejects.unionByName(
        with_bodies.filter(~size_matches).withColumn("reason", lit("damaged_body_file"))
    )
    rejects.write.json(prepare_output_path(spark, quarantine_dir))

    responses = lines.filter(is_valid_line & ~has_body_file).unionByName(
        with_bodies.filter(size_matches)
    )
    return responses.drop("body_file", "body_bytes", "line")


def compute_body_digests(responses: DataFrame) -> DataFrame:
    """Replace each response body with its byte length and SHA-256 digest, and drop duplicate rows."""
    digests = {
        "body_bytes": octet_length("body").cast("bigint"),
        "body_sha256": sha2(col("body").cast("binary"), 256),
    }
    return responses.withColumns(digests).drop("body").distinct()
