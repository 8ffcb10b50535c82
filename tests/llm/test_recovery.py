"""Tests that operators with a shuffle return the same rows after a simulated executor loss."""

import pytest

from letmill.llm.line_templates import drop_recurring_lines
from letmill.llm.manifest import build_manifest
from letmill.llm.mixing import mix_sources, assign_round_robin_weights
from letmill.llm.repeated_passages import remove_repeated_passages
from letmill.llm.sharding import assign_shards
from letmill.llm.simhash import drop_near_duplicates
from letmill.workspace import setting, materialize_as_parquet
from tests.llm.corpus import documents, prose


def with_sources(docs):
    return docs.selectExpr("*", "string(doc_id % 4) AS source")


OPERATORS = {
    "lines": drop_recurring_lines,
    "passages": remove_repeated_passages,
    "shards": lambda docs: assign_shards(docs, 3, piece_rows=10),
    "groups": drop_near_duplicates,
    "proofs": lambda docs: build_manifest(
        with_sources(docs), ["doc_id", "text"], "source"
    ).proofs(),
    "mix": lambda docs: mix_sources(
        with_sources(docs), assign_round_robin_weights(with_sources(docs), [1, 2])
    ).schedule,
}


def get_shuffle_statuses(spark):
    """Return statuses by shuffle ID. Copy the map in the JVM first, as ContextCleaner can remove entries at any time."""
    live_statuses = (
        spark.sparkContext._jsc.sc().env().mapOutputTracker().shuffleStatuses()
    )
    return dict(
        spark._jvm.java.util.HashMap(
            spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(live_statuses)
        )
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_recomputes_same_rows_after_losing_shuffle_files_and_cached_blocks(spark, name):
    rows = [
        (n if n % 3 else None, f"Page {n}\n{prose(n % 40, 70)}\n{prose(n % 100, 3)}")
        for n in range(240)
    ]
    docs = materialize_as_parquet(documents(spark, rows + rows[:20], 4))
    existing_statuses = get_shuffle_statuses(spark)
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        result = OPERATORS[name](docs)
        expected = result.collect()

        context = spark.sparkContext._jsc
        new_statuses = [
            status
            for shuffle_id, status in get_shuffle_statuses(spark).items()
            if shuffle_id not in existing_statuses
        ]
        for status in new_statuses:
            status.removeMapOutput(
                0, context.sc().env().blockManager().shuffleServerId()
            )
        for cached_rdd in context.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        remaining_outputs = sum(
            status.numAvailableMapOutputs() for status in new_statuses
        )

        assert sorted(result.collect(), key=repr) == sorted(expected, key=repr)
        assert (
            sum(status.numAvailableMapOutputs() for status in new_statuses)
            > remaining_outputs
        )
