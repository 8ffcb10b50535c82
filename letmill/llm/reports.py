"""Reports that run each operator on a stored `documents` table and return one narrow row per document.

Large outputs, such as rewritten texts and token ids, are reported as SHA-256 digests so that runs
are cheap to compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    transform,
)

from letmill.llm import byte_bpe
from letmill.llm.decontamination import find_contamination
from letmill.llm.documents import read_corpus_table, whole_text, split_words
from letmill.llm.language_id import identify_languages, train_language_model
from letmill.llm.line_templates import drop_recurring_lines
from letmill.llm.mixing import mix_sources, assign_round_robin_weights
from letmill.llm.pseudo_likelihood import score_documents, train_masked_model
from letmill.llm.repeated_passages import remove_repeated_passages
from letmill.llm.secret_patterns import PATTERNS
from letmill.llm.secret_scan import find_secrets, train_secret_tagger
from letmill.llm.sharding import assign_shards, shard_for_key
from letmill.llm.simhash import near_duplicate_groups
from letmill.operators.rows import skew_join
from letmill.workspace import ensure_min_parallelism

ID_BYTES = 8
FOLDS = 5


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _digest(parts: Column | str, separator: str) -> Column:
    return sha2(array_join(parts, separator), 256)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text after dropping lines with recurring templates, plus total and dropped line counts."""
    return drop_recurring_lines(_read_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", "text"
    )


def shard_documents(
    spark: SparkSession, data_dir: str, num_shards: int = 24
) -> DataFrame:
    """Report each document's size, checksum, shard and slot, plus its shard if one more shard were added."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    size = length(text_bytes).cast("bigint") + ID_BYTES
    docs = _read_texts(spark, data_dir).select(
        "doc_id", size.alias("size"), crc32(text_bytes).alias("text_crc32")
    )
    sharded = assign_shards(docs.withColumn("law", lit("key")), num_shards)
    return sharded.withColumn("grown_shard", shard_for_key("doc_id", num_shards + 1))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Report each document's token count, digests of its token ids and decoded bytes, and last token's end offset."""
    decoded = byte_bpe.encode_and_decode(
        ensure_min_parallelism(_read_texts(spark, data_dir)),
        byte_bpe.Vocabulary.from_ranks(ranks_path),
    )
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        _digest(col("ids").cast("array<string>"), " ").alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
        coalesce(array_max("token_ends"), lit(0)).alias("last_token_end"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, how many words duplicate earlier documents, and a digest of the rest."""
    cleaned = remove_repeated_passages(_read_texts(spark, data_dir)).withColumn(
        "kept", split_words(whole_text())
    )
    n_words = (F.size("kept") + col("n_removed")).alias("n_words")
    return cleaned.select(
        "doc_id", n_words, "n_removed", _digest("kept", " ").alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex fingerprint and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(ensure_min_parallelism(_read_texts(spark, data_dir)))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and which items they match."""
    contamination = find_contamination(
        ensure_min_parallelism(_read_texts(spark, data_dir)),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_columns = F.size("item_ids").cast("bigint").alias("n_items"), _digest(
        "item_ids", ","
    ).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated"
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    docs = _read_texts(spark, data_dir)
    return score_documents(ensure_min_parallelism(docs), train_masked_model(docs)).drop(
        "text"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's regex findings, all secret `spans`, and the tagger's span count."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )

    docs = _read_texts(spark, data_dir)
    return find_secrets(ensure_min_parallelism(docs), train_secret_tagger(docs)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        _digest(format_spans(filter_by_kind(*PATTERNS)), ",").alias("base_sha256"),
        array_join(format_spans(col("secrets")), ",").alias("spans"),
        F.size("tagged").cast("bigint").alias("n_tagged"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The fifth of the documents marked `held_out` is excluded from training."""
    held_out = (
        (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0).alias("held_out")
    )
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out
    )
    predicted = identify_languages(
        ensure_min_parallelism(docs.drop("lang")),
        train_language_model(docs.filter("NOT held_out")),
    )
    return predicted.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.size("lang_spans").alias("n_lang_spans"),
    )


def source_mix(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Report the words taken per document for a corpus-sized mix, assigning `weights` to sources round-robin."""
    docs = read_corpus_table(spark, data_dir, "documents")
    mix = mix_sources(docs, assign_round_robin_weights(docs, weights))
    return skew_join(mix.documents, mix.sources, ["source"]).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
