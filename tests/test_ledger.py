"""Tests for selecting the sources an incremental job must reprocess."""

import pytest

from letmill.sources import ledger
from letmill.sources.tables import read_table
from tests.sites import make_response
from tests.support import collect_sorted_tuples, write_tables


def test_source_is_reprocessed_after_change_or_interruption(spark, tmp_path):
    def run_job(
        pages="('a', 1), ('b', 2)", domain="null", settings="1", interrupt=False
    ):
        sources_df = spark.sql(
            f"SELECT * FROM VALUES ('a', {domain}), ('b', 'b') AS sources(source, domain)"
        )
        input_dfs = [spark.sql(f"SELECT * FROM VALUES {pages} AS pages(source, page)")]
        with ledger.outdated_sources(
            ledger.compute_input_fingerprints(sources_df, input_dfs, settings),
            str(tmp_path),
        ) as outdated_df:
            if interrupt:
                raise InterruptedError
            return "".join(
                name for (name,) in collect_sorted_tuples(outdated_df, "source")
            )

    assert run_job() == "ab"
    assert run_job(pages="('b', 2), ('a', 1), ('a', 1), ('unknown', 3)") == ""
    assert run_job(pages="('a', 1)") == "b"
    assert run_job(pages="('a', 1)", domain="''") == "a"
    with pytest.raises(InterruptedError):
        run_job(settings="2", interrupt=True)
    assert run_job(pages="('a', 1)", domain="''") == "ab"
    assert run_job(settings=None) == run_job(settings=None) == "ab"


@pytest.mark.parametrize("named", [1, 2])
def test_filter_uses_pushdown_for_few_sources_and_join_for_many(
    spark, tmp_path, monkeypatch, named
):
    monkeypatch.setattr(ledger, "NAMED_SOURCES", named)
    data_dir = write_tables(
        tmp_path, responses=[make_response(name, "index", "", "") for name in "aabc"]
    )
    sources_df = spark.sql("SELECT explode(array('a', 'c')) AS source")
    (filtered_df,) = ledger.filter_by_sources(
        sources_df, read_table(spark, data_dir, "responses")
    )
    assert collect_sorted_tuples(filtered_df, "source") == [("a",), ("a",), ("c",)]
    assert (
        "In(source" in filtered_df._jdf.queryExecution().executedPlan().toString()
    ) == (named == 2)
