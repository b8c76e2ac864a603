"""Small hand-made inputs with known answers for parsing, verdicts, agreement and counting.

All lines here are made up for the tests. Each case is a list of lines delivered in
that order; the expected markers are compared as a multiset.
"""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

import pytest

from mimeaccord.operators.agreement import agreement_markers, count_by_key
from mimeaccord.operators.records import compared_records, extract_key
from mimeaccord.operators.verdicts import pivot_verdicts
from mimeaccord.functions.order import ORDER_COLUMNS

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)
SCHEMA = "run_id long, file_name string, line_no long, line string, received_at timestamp"

AGREEMENT_CASES = [
    ("short_line_and_other_property", [
        "letters.tar/1911/may.xml\tdroid\tmime\tapplication/xml",
        "letters.tar/1911/may.xml\ttika\tmime\tapplication/xml",
        "letters.tar/1911/may.xml\tunixfile\tsize\t1911",
        "letters.tar/1911/may.xml\tunixfile\tmime"], ["droid-tika"]),
    ("all_agree", ["a\tdroid\tmime\tx", "a\tunixfile\tmime\tx", "a\ttika\tmime\tx"],
     ["droid-unixfile", "droid-tika", "unixfile-tika"]),
    ("tika_differs", ["a\tdroid\tmime\tx", "a\tunixfile\tmime\tx", "a\ttika\tmime\ty"], ["droid-unixfile"]),
    ("unixfile_differs", ["a\tdroid\tmime\tx", "a\tunixfile\tmime\ty", "a\ttika\tmime\tx"], ["droid-tika"]),
    ("droid_differs", ["a\tdroid\tmime\ty", "a\tunixfile\tmime\tx", "a\ttika\tmime\tx"], ["unixfile-tika"]),
    ("all_differ", ["a\tdroid\tmime\tx", "a\tunixfile\tmime\ty", "a\ttika\tmime\tz"], []),
    ("two_missing", ["a\ttika\tmime\tx"], []),
    ("one_missing", ["a\ttika\tmime\tx", "a\tdroid\tmime\tx"], ["droid-tika"]),
    ("empty_results", ["a\tdroid\tmime\t", "a\ttika\tmime\t"], []),
    ("trailing_tabs", ["a\tdroid\tmime\tx\t\t", "a\ttika\tmime\tx"], ["droid-tika"]),
    ("five_fields", ["a\tdroid\tmime\tx\ty", "a\ttika\tmime\tx"], []),
    ("fifth_field_u2028", ["a\tdroid\tmime\tx\t\u2028", "a\ttika\tmime\tx\t\u2028"], []),
    ("junk_lines", ["", "\t\t\t", "a droid mime x", "a tika mime x"], []),
    ("empty_path", ["\tdroid\tmime\tx", "\ttika\tmime\tx"], ["droid-tika"]),
    ("quotes_are_data", ["a\tdroid\tmime\t\"x\"", "a\ttika\tmime\tx"], []),
    ("space_is_a_result", ["a\tdroid\tmime\t ", "a\ttika\tmime\t "], ["droid-tika"]),
    ("other_property", ["a\tdroid\tpuid\tx", "a\ttika\tpuid\tx", "a\tunixfile\tmime\tx"], []),
    ("name_case", ["a\tDroid\tmime\tx", "a\ttika\tMIME\tx", "a\tunixfile\tmime\tx"], []),
    ("unknown_tool", ["a\tdroid6\tmime\tx", "a\ttika\tmime\tx"], []),
    ("result_case_and_space", ["a\tdroid\tmime\tX", "a\tunixfile\tmime\tx ", "a\ttika\tmime\tx"], []),
    ("mime_parameters", ["a\tunixfile\tmime\ttext/plain; charset=utf-8", "a\ttika\tmime\ttext/plain"], []),
    ("fallback_type_agrees", ["a\tdroid\tmime\tapplication/octet-stream", "a\ttika\tmime\tapplication/octet-stream"],
     ["droid-tika"]),
    ("paths_are_opaque", ["/a\tdroid\tmime\tx", "a\ttika\tmime\tx"], []),
    ("repeats_count_once", ["a\tdroid\tmime\tx", "a\tdroid\tmime\tx", "a\ttika\tmime\tx", "a\ttika\tmime\tx"],
     ["droid-tika"]),
    ("empty_does_not_erase", ["a\tdroid\tmime\tx", "a\tdroid\tmime\t", "a\ttika\tmime\tx"], ["droid-tika"]),
    ("tilde_in_result", ["a\tdroid\tmime\tx~1", "a\tunixfile\tmime\tx~2", "a\ttika\tmime\tx~1"], ["droid-tika"]),
    ("conflict_last_wins", ["a\tdroid\tmime\ty", "a\tdroid\tmime\tx", "a\tunixfile\tmime\ty", "a\ttika\tmime\tx"],
     ["droid-tika"]),
    ("tilde_in_tool", ["a\tdroid~v6\tmime\tx", "a\ttika\tmime\tv6~x"], []),
    ("bom_and_crlf", ["\ufeffa\tdroid\tmime\tx\r", "a\ttika\tmime\tx\r"], ["droid-tika"]),
    ("only_one_cr_dropped", ["a\tdroid\tmime\tx\r\r", "a\ttika\tmime\tx\r"], []),
    ("no_input", [], []),
]

COUNT_CASES = [
    ("short_line_and_other_property", ["unixfile-tika\t1", "droid-unixfile\t1", "droid-tika\t1"],
     {"droid-tika": 1, "droid-unixfile": 1, "unixfile-tika": 1}),
    ("value_ignored", ["droid-tika\t5", "droid-tika\tjunk", "droid-tika"], {"droid-tika": 3}),
    ("any_key", ["a\ttika\tmime\tx", "a\tdroid\tmime\tx", "A\t1"], {"A": 1, "a": 2}),
    ("spaces_do_not_split", ["droid-tika  1"], {"droid-tika  1": 1}),
    ("empty_key", ["", "\t1"], {"": 2}),
    ("tabs_only", ["\t\t"], {"": 1}),
    ("no_input", [], {}),
]


def lines_frame(spark, lines):
    rows = [(1, "part-0", i + 1, line, T0) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("name,lines,pairs", AGREEMENT_CASES, ids=[c[0] for c in AGREEMENT_CASES])
def test_agreement_markers(spark, name, lines, pairs):
    records = compared_records(lines_frame(spark, lines), keep=ORDER_COLUMNS)
    markers = agreement_markers(pivot_verdicts(records))
    got = Counter(row["pair"] for row in markers.collect())
    assert got == Counter(pairs)
    assert all(row["n"] == 1 for row in markers.collect())


@pytest.mark.parametrize("name,lines,counts", COUNT_CASES, ids=[c[0] for c in COUNT_CASES])
def test_count_by_first_field(spark, name, lines, counts):
    got = {row["key"]: row["n"] for row in count_by_key(extract_key(lines_frame(spark, lines), keep=())).collect()}
    assert got == counts


def test_last_record_wins_across_runs_and_arrivals(spark):
    later = datetime(2024, 3, 2, tzinfo=timezone.utc)
    rows = [
        (2, "part-0", 1, "a\tdroid\tmime\tx", later),
        (1, "part-9", 5, "a\tdroid\tmime\ty", T0),
        (1, "part-1", 1, "a\ttika\tmime\tx", T0),
        (1, "part-1", 2, "a\ttika\tmime\tz", T0),
        (1, "part-2", 1, "a\tunixfile\tmime\ty", T0),
    ]
    verdicts = pivot_verdicts(compared_records(spark.createDataFrame(rows, SCHEMA), keep=ORDER_COLUMNS)).collect()
    assert [(r["droid"], r["unixfile"], r["tika"]) for r in verdicts] == [("x", "y", "z")]


def test_a_file_never_agrees_on_exactly_two_pairs(spark, tiny_dir):
    from mimeaccord.plans.queries import file_agreement_labels

    sizes = {len(row["pairs"]) for row in file_agreement_labels(spark, tiny_dir).collect()}
    assert sizes <= {0, 1, 3}
