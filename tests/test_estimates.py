"""Sampling and approximate queries, checked against exact answers computed by DuckDB."""

from __future__ import annotations

from collections import Counter

from mimeaccord.plans import queries as q
from mimeaccord.plans import reference_sql as sql
from tests.compare import duckdb_rows, spark_rows

PAIRS = {"droid-unixfile": (1, 2), "droid-tika": (1, 3), "unixfile-tika": (2, 3)}


def test_sample_is_a_bounded_reproducible_subset_of_judged_files(spark, odd_dir):
    verdicts = {row[0]: row for row in duckdb_rows(odd_dir, sql.PIVOT_VERDICTS_SQL)}
    candidates = Counter()
    for row in verdicts.values():
        for pair, (i, j) in PAIRS.items():
            if row[i] is not None and row[j] is not None:
                candidates[(pair, "agree" if row[i] == row[j] else "disagree")] += 1

    sample = spark_rows(q.sample_agreeing_files(spark, odd_dir, per_group=7))
    per_group = Counter((pair, status) for pair, status, *_ in sample)
    assert per_group == Counter({group: min(7, n) for group, n in candidates.items()})
    for pair, status, rank, path, result_a, result_b in sample:
        i, j = PAIRS[pair]
        assert (verdicts[path][i], verdicts[path][j]) == (result_a, result_b)
        assert (result_a == result_b) == (status == "agree")
        assert 1 <= rank <= 7
    again = spark_rows(q.sample_agreeing_files(spark, odd_dir, per_group=7))
    assert Counter(again) == Counter(sample)


def test_approximate_counts_are_within_their_bounds(spark, odd_dir):
    exact_files = duckdb_rows(odd_dir, "SELECT count(DISTINCT path) FROM (" + sql.RECORDS_SQL + ")")[0][0]
    estimate = spark_rows(q.approx_distinct_files(spark, odd_dir))[0][0]
    assert abs(estimate - exact_files) <= 0.02 * exact_files

    exact = dict(duckdb_rows(odd_dir, sql.AGREEMENT_COUNTS_SQL))
    approx = dict(spark_rows(q.approx_agreement_counts(spark, odd_dir)))
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.01 * exact[k] for k in exact)
