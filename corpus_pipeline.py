"""Turn raw documents into tokenised training text.

The stages filter by language confidence, remove boilerplate lines, remove near-duplicates, drop documents
that overlap a benchmark, and tokenise the rest. Each stage takes `(spark, docs, data_dir)`. Input columns
outside the `documents` schema are dropped, and empty input produces empty output.
Texts are never truncated on read, and null ids and sources pass through unchanged.
"""

from __future__ import annotations

import argparse
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size

from letmill.llm import byte_bpe
from letmill.llm.decontamination import find_contamination
from letmill.llm.documents import read_corpus_table, whole_text
from letmill.llm.language_id import identify_languages, train_language_model
from letmill.llm.line_templates import drop_recurring_lines
from letmill.llm.simhash import drop_near_duplicates
from letmill.session import build_session
from letmill.workspace import (
    exists,
    resolve_output_folder,
    ensure_min_parallelism,
    prepare_output_path,
)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents whose top language outscores all others combined, and fill null `lang` with the prediction.

    Null texts and texts without letters are dropped. If there are no `lang` labels to train on, all other rows
    are kept. A tie between two languages is not a majority, so the document is dropped. Duplicate rows are
    kept or dropped together.
    """
    docs = docs.select(COLUMNS)
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    confident_df = identify_languages(ensure_min_parallelism(docs), model).filter(
        col("score") > MIN_LANGUAGE_SCORE
    )
    return confident_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        COLUMNS
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate line templates across documents, and drop documents whose lines are all removed.

    Each template is kept in the document with the lowest id (nulls last, ties broken by text hash). Null and
    blank texts are unchanged. Duplicate rows count as one document and all retain the same lines.
    """
    cleaned_df = drop_recurring_lines(
        docs.select(COLUMNS).drop("n_chars"), keep_first=True
    )
    retained_df = cleaned_df.filter((col("n_dropped") == 0) | col("text").rlike(r"\S"))
    return retained_df.withColumn("n_chars", length("text").cast("bigint")).select(
        COLUMNS
    )


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the row with the lowest id in each SimHash group.

    Exact duplicates collapse to one row. Texts without words, including nulls, form a single group.
    If rows in a group tie on id, only one is kept.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a text window from the `benchmark` table. Null and empty texts never match.

    Rows are evaluated independently, so duplicates are kept or dropped together and no tie-breaking is needed.
    """
    flagged_df = find_contamination(
        docs.select(COLUMNS), read_corpus_table(spark, data_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each document as token `ids` and flag whether they decode back to the original text.

    Returns one row per input row, including duplicates. A null text has no tokens.
    Merges of equal rank are applied leftmost first.
    """
    decoded = byte_bpe.encode_and_decode(
        ensure_min_parallelism(docs.select(COLUMNS)), byte_bpe.Vocabulary.from_ranks()
    )
    n_tokens = size("ids").cast("bigint")
    round_trip = col("decoded") == whole_text()
    return decoded.select(
        "doc_id",
        "lang",
        "source",
        n_tokens.alias("n_tokens"),
        "ids",
        round_trip.alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_clear_languages),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, resume: bool = False
) -> DataFrame:
    """Run the pipeline on `documents`. Each stage writes Parquet to `<out_dir>/<name>` for the next stage to read.

    With `resume`, an interrupted run continues after its last completed stage; the input must not have
    changed since. Existing output of all other stages is moved aside first, so results of different runs never mix.
    """
    output_root = resolve_output_folder(spark, out_dir, "corpus")
    paths = [f"{output_root}/{name}" for name, _ in STAGES]
    completed_paths = list(
        takewhile(lambda path: resume and exists(spark, f"{path}/_SUCCESS"), paths)
    )
    for path in paths[len(completed_paths) :]:
        prepare_output_path(spark, path)

    docs = read_corpus_table(spark, data_dir, "documents")
    for path, (_, stage) in zip(paths, STAGES):
        if path not in completed_paths:
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    """Run the pipeline on the tables in a directory and print the document count after each stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--data-dir", required=True)
    parser.add_argument("--out-dir", required=True)
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that an earlier run completed",
    )
    options = parser.parse_args()
    spark = build_session()
    run(spark, options.data_dir, options.out_dir, options.resume)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{options.out_dir}/{name}").count())


if __name__ == "__main__":
    main()
