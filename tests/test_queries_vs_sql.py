"""Every batch query against its reference SQL, run by DuckDB over the same tables.

Runs on the smallest table set and on the set with nulls, copies and repeated keys.
"""

from __future__ import annotations

import pytest

from mimeaccord.plans import holdings as h
from mimeaccord.plans import queries as q
from mimeaccord.plans import reference_sql as sql
from tests.compare import assert_same_bag, duckdb_rows, spark_rows

CASES = [
    ("agreement_counts", q.agreement_counts, sql.AGREEMENT_COUNTS_SQL),
    ("parse_records", q.parse_records, sql.PARSE_RECORDS_SQL),
    ("filter_property", q.filter_property, sql.FILTER_PROPERTY_SQL),
    ("filter_tools", q.filter_tools, sql.FILTER_TOOLS_SQL),
    ("extract_key", q.extract_key, sql.EXTRACT_KEY_SQL),
    ("count_by_key", q.count_by_key, sql.COUNT_BY_KEY_SQL),
    ("latest_result", q.latest_result, sql.LATEST_RESULT_SQL),
    ("pivot_verdicts", q.pivot_verdicts, sql.PIVOT_VERDICTS_SQL),
    ("agree_droid_unixfile", q.agree_droid_unixfile, sql.AGREE_DROID_UNIXFILE_SQL),
    ("agree_droid_tika", q.agree_droid_tika, sql.AGREE_DROID_TIKA_SQL),
    ("agree_unixfile_tika", q.agree_unixfile_tika, sql.AGREE_UNIXFILE_TIKA_SQL),
    ("agreement_markers", q.agreement_markers, sql.AGREEMENT_MARKERS_SQL),
    ("agreement_rate_by_pair", q.agreement_rate_by_pair, sql.AGREEMENT_RATE_BY_PAIR_SQL),
    ("agreement_by_result", q.agreement_by_result, sql.AGREEMENT_BY_RESULT_SQL),
    ("disagreement_matrix", q.disagreement_matrix, sql.DISAGREEMENT_MATRIX_SQL),
    ("verdict_combinations", q.verdict_combinations, sql.VERDICT_COMBINATIONS_SQL),
    ("file_agreement_labels", q.file_agreement_labels, sql.FILE_AGREEMENT_LABELS_SQL),
    ("marker_count_histogram", q.marker_count_histogram, sql.MARKER_COUNT_HISTOGRAM_SQL),
    ("tool_result_distribution", q.tool_result_distribution, sql.TOOL_RESULT_DISTRIBUTION_SQL),
    ("top_results_per_tool", q.top_results_per_tool, sql.TOP_RESULTS_PER_TOOL_SQL),
    ("tool_coverage", q.tool_coverage, sql.TOOL_COVERAGE_SQL),
    ("files_missing_verdict", q.files_missing_verdict, sql.FILES_MISSING_VERDICT_SQL),
    ("disagreeing_files", q.disagreeing_files, sql.DISAGREEING_FILES_SQL),
    ("near_agreements", q.near_agreements, sql.NEAR_AGREEMENTS_SQL),
    ("conflicting_results", q.conflicting_results, sql.CONFLICTING_RESULTS_SQL),
    ("puid_mime_consistency", q.puid_mime_consistency, sql.PUID_MIME_CONSISTENCY_SQL),
    ("collection_disagreement_hotspots", q.collection_disagreement_hotspots, sql.COLLECTION_DISAGREEMENT_HOTSPOTS_SQL),
    ("latest_statements", q.latest_statements, sql.LATEST_STATEMENTS_SQL),
    ("verdicts_as_of", q.verdicts_as_of, sql.VERDICTS_AS_OF_SQL),
    ("agreement_counts_by_run", q.agreement_counts_by_run, sql.AGREEMENT_COUNTS_BY_RUN_SQL),
    ("agreement_counts_by_tool_versions", q.agreement_counts_by_tool_versions, sql.AGREEMENT_COUNTS_BY_TOOL_VERSIONS_SQL),
    ("agreement_counts_by_container", q.agreement_counts_by_container, sql.AGREEMENT_COUNTS_BY_CONTAINER_SQL),
    ("agreement_counts_by_collection", q.agreement_counts_by_collection, sql.AGREEMENT_COUNTS_BY_COLLECTION_SQL),
    ("agreement_counts_by_format", q.agreement_counts_by_format, sql.AGREEMENT_COUNTS_BY_FORMAT_SQL),
    ("verdicts_enriched", q.verdicts_enriched, sql.VERDICTS_ENRICHED_SQL),
    ("rerun_changes", q.rerun_changes, sql.RERUN_CHANGES_SQL),
    ("verdict_stability_by_collection", q.verdict_stability_by_collection, sql.VERDICT_STABILITY_BY_COLLECTION_SQL),
    ("agreement_drift_by_tool_version", q.agreement_drift_by_tool_version, sql.AGREEMENT_DRIFT_BY_TOOL_VERSION_SQL),
    ("duplicate_deliveries", q.duplicate_deliveries, sql.DUPLICATE_DELIVERIES_SQL),
    ("run_delivery_summary", q.run_delivery_summary, sql.RUN_DELIVERY_SUMMARY_SQL),
    ("unregistered_runs", q.unregistered_runs, sql.UNREGISTERED_RUNS_SQL),
    ("container_completeness", q.container_completeness, sql.CONTAINER_COMPLETENESS_SQL),
    ("property_inventory", q.property_inventory, sql.PROPERTY_INVENTORY_SQL),
    ("unregistered_tools", q.unregistered_tools, sql.UNREGISTERED_TOOLS_SQL),
    ("rejected_field_counts", q.rejected_field_counts, sql.REJECTED_FIELD_COUNTS_SQL),
    ("daily_agreement_counts", q.daily_agreement_counts, sql.DAILY_AGREEMENT_COUNTS_SQL),
    ("pairwise_agreement_any_tools", q.pairwise_agreement_any_tools, sql.PAIRWISE_AGREEMENT_ANY_TOOLS_SQL),
    ("puid_agreement", q.puid_agreement, sql.PUID_AGREEMENT_SQL),
    ("tool_version_mime_shift", q.tool_version_mime_shift, sql.TOOL_VERSION_MIME_SHIFT_SQL),
    ("tool_dissent_by_type", q.tool_dissent_by_type, sql.TOOL_DISSENT_BY_TYPE_SQL),
    ("faulty_run_check", q.faulty_run_check, sql.FAULTY_RUN_CHECK_SQL),
    ("disagreement_rules", q.disagreement_rules, sql.DISAGREEMENT_RULES_SQL),
    ("metadata_consolidation_job", h.metadata_consolidation_job, sql.METADATA_CONSOLIDATION_SQL),
    ("similar_archives", h.similar_archives, sql.SIMILAR_ARCHIVES_SQL),
    ("delivery_sessions", q.delivery_sessions, sql.DELIVERY_SESSIONS_SQL),
    ("distinct_files_by_month", q.distinct_files_by_month, sql.DISTINCT_FILES_BY_MONTH_SQL),
    ("extension_mismatches", q.extension_mismatches, sql.EXTENSION_MISMATCHES_SQL),
]


@pytest.mark.parametrize("name,query,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_query_matches_reference_sql(spark, request, which, name, query, reference):
    folder = request.getfixturevalue(which)
    assert_same_bag(spark_rows(query(spark, folder)), duckdb_rows(folder, reference))


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_sorted_report_is_in_key_byte_order(spark, request, which):
    folder = request.getfixturevalue(which)
    got = spark_rows(q.sorted_report(spark, folder))
    assert got == duckdb_rows(folder, sql.SORTED_REPORT_SQL)
    keys = [k.encode("utf-8") for k, _ in got]
    assert keys == sorted(keys)
