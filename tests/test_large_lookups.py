"""The paths taken when a lookup is too large to broadcast give the same answers."""

from __future__ import annotations

import os

import pytest

from mimeaccord.operators import delivery
from mimeaccord.plans import incremental, queries as q
from mimeaccord.plans import reference_sql as sql
from mimeaccord.sources.tables import ident_lines
from tests.compare import assert_same_bag, duckdb_rows, spark_rows


@pytest.fixture()
def nothing_fits(monkeypatch):
    for module in (q, delivery, incremental):
        monkeypatch.setattr(module, "sized_lookup", lambda lookup, *args, **kwargs: (lookup, False))


@pytest.mark.parametrize(
    "query,reference",
    [
        (q.agreement_counts_by_container, sql.AGREEMENT_COUNTS_BY_CONTAINER_SQL),
        (q.agreement_counts_by_collection, sql.AGREEMENT_COUNTS_BY_COLLECTION_SQL),
        (q.agreement_counts_by_format, sql.AGREEMENT_COUNTS_BY_FORMAT_SQL),
        (q.verdicts_enriched, sql.VERDICTS_ENRICHED_SQL),
        (q.container_completeness, sql.CONTAINER_COMPLETENESS_SQL),
        (incremental.withdraw_runs_job, sql.VERDICTS_WITHOUT_RERUNS_SQL),
    ],
    ids=["container", "collection", "format", "enriched", "completeness", "withdrawn"],
)
def test_shuffled_lookups_match(spark, odd_dir, nothing_fits, query, reference):
    plan = query(spark, odd_dir)
    assert_same_bag(spark_rows(plan), duckdb_rows(odd_dir, reference))


def test_incremental_store_without_broadcast(spark, tiny_dir, scratch, nothing_fits):
    lines = ident_lines(spark, tiny_dir)
    store = incremental.VerdictStore(spark, os.path.join(scratch, "store"))
    incremental.run_batches(store, lines, incremental.month_bounds(lines))
    assert_same_bag(spark_rows(store.counts()), duckdb_rows(tiny_dir, sql.AGREEMENT_COUNTS_SQL))
