"""Small synthetic corpora and helpers for testing the corpus operators."""

import hashlib
import random
import re

import pyarrow as pa
import xxhash

SYLLABLES = ["ka", "lo", "mi", "nu", "pe", "ra", "si", "tö", "ve", "zu", "bra", "ché"]


def prose(seed, num_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


# Null, empty and blank texts, special characters, a duplicate row, a duplicate ID, null IDs and a very long text.
EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "Ünï 😀 日本語 x y \x00\x1f <|endoftext|> İß"),
    (9005, prose("twice", 70)),
    (9005, prose("twice", 70)),
    (9005, prose("same id", 60)),
    (None, prose("no id", 60)),
    (None, None),
    (-(2**63), "one"),
    (2**63 - 1, prose("long", 120_000)),
    (9006, "x" * 50_000),
]


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from (doc_id, text) pairs."""
    doc_ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(doc_ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def spark_xxhash64(*values):
    """Reproduce Spark's `xxhash64` for string and bigint values."""
    digest = 42
    for value in (value for value in values if value is not None):
        data = (
            value.encode()
            if isinstance(value, str)
            else value.to_bytes(8, "little", signed=True)
        )
        digest = xxhash.xxh64_intdigest(data, digest)
    return digest - (digest >> 63 << 64)


def count_text_shuffles(df):
    """Execute `df` and count the hash-partitioned shuffles that include `text`. A reused exchange counts once."""

    def count_shuffles(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_shuffles(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_shuffles(node.plan())
        is_hash_exchange = (
            node.nodeName() == "Exchange"
            and node.outputPartitioning().toString().startswith("hashpartitioning")
        )
        child_shuffles = sum(
            count_shuffles(node.children().apply(i))
            for i in range(node.children().size())
        )
        return child_shuffles + (
            is_hash_exchange and "text" in node.schema().fieldNames()
        )

    df.collect()
    return count_shuffles(df._jdf.queryExecution().executedPlan())
