"""Verdicts and agreement counts against a brute-force Python computation.

Hypothesis generates small line tables (all made up for the test): a few paths, one of
them (the empty path) far more frequent than the others, tools and properties with case
variants, results that differ only in case or spaces, lines with extra or missing
fields, trailing tabs and carriage returns, a byte-order mark, and exact copies of rows.
"""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mimeaccord.functions.order import ORDER_COLUMNS
from mimeaccord.operators.agreement import count_agreements
from mimeaccord.operators.records import compared_records
from mimeaccord.operators.verdicts import pivot_verdicts

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)
SCHEMA = "run_id long, file_name string, line_no long, line string, received_at timestamp"
TOOLS = ("droid", "unixfile", "tika")

paths = st.sampled_from(["", "", "", "", "a", "b", "c d"])
tools = st.sampled_from(["droid", "unixfile", "tika", "Droid", "fido"])
props = st.sampled_from(["mime", "mime", "mime", "MIME", "puid"])
results = st.sampled_from(["x", "y", "X", "x ", " ", ""])
tails = st.sampled_from(["", "", "", "\t", "\t\t", "\tz", "\r"])
line = st.builds(
    lambda bom, p, t, pr, r, tail, three: ("\ufeff" if bom else "")
    + (f"{p}\t{t}\t{pr}" if three else f"{p}\t{t}\t{pr}\t{r}")
    + tail,
    st.booleans(),
    paths,
    tools,
    props,
    results,
    tails,
    st.integers(0, 9).map(lambda i: i == 0),
)
row_key = st.tuples(st.integers(1, 2), st.sampled_from(["f1", "f2"]), st.integers(1, 40))
table = st.dictionaries(row_key, st.tuples(line, st.integers(0, 2)), min_size=0, max_size=60)
copies = st.lists(st.integers(0, 59), max_size=10)


def brute_force(rows):
    last = {}
    for run_id, file_name, line_no, text, received_at in rows:
        if text.startswith("\ufeff"):
            text = text[1:]
        if text.endswith("\r"):
            text = text[:-1]
        fields = text.rstrip("\t").split("\t")
        if len(fields) != 4:
            continue
        path, tool, prop, result = fields
        if prop != "mime" or tool not in TOOLS:
            continue
        stamp = (received_at, run_id, file_name.encode(), line_no)
        if (path, tool) not in last or stamp >= last[(path, tool)][0]:
            last[(path, tool)] = (stamp, result)
    verdicts = {}
    for (path, tool), (_, result) in last.items():
        verdicts.setdefault(path, {})[tool] = result
    counts = Counter()
    for by_tool in verdicts.values():
        for i, a in enumerate(TOOLS):
            for b in TOOLS[i + 1:]:
                if a in by_tool and b in by_tool and by_tool[a] == by_tool[b]:
                    counts[f"{a}-{b}"] += 1
    return verdicts, dict(counts)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(table=table, copies=copies)
def test_verdicts_and_counts_match_brute_force(spark, table, copies):
    rows = [(k[0], k[1], k[2], text, T0 + timedelta(days=day)) for k, (text, day) in table.items()]
    rows += [rows[i] for i in copies if i < len(rows)]
    expected_verdicts, expected_counts = brute_force(rows)

    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    verdicts = pivot_verdicts(compared_records(frame, keep=ORDER_COLUMNS))
    got_verdicts = {
        r["path"]: {t: r[t] for t in TOOLS if r[t] is not None} for r in verdicts.collect()
    }
    assert got_verdicts == expected_verdicts
    got_counts = {r["pair"]: r["n"] for r in count_agreements(verdicts).collect()}
    assert got_counts == expected_counts
