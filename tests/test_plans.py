"""Physical plan checks: shuffles, pushdown, rank limits and no Python in the batch path."""

from __future__ import annotations

import contextlib
import io
import os
import re

from mimeaccord.plans import queries as q
from mimeaccord.plans.jobs import folder_markers


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="extended")
    return buffer.getvalue().split("== Physical Plan ==")[-1]


def test_flagship_shuffles_twice_and_stays_in_the_jvm(spark, tiny_dir):
    plan = plan_text(q.agreement_counts(spark, tiny_dir))
    exchanges = re.findall(r"Exchange (\w+)", plan)
    assert sorted(exchanges) == ["SinglePartition", "hashpartitioning"]
    assert "hashpartitioning(path" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [IsNotNull(line), StringContains(line," in plan
    assert "ReadSchema: struct<run_id:bigint,file_name:string,line_no:bigint,line:string,received_at:timestamp>" in plan


def test_each_line_is_split_once(spark, tiny_dir):
    plan = plan_text(q.agreement_counts(spark, tiny_dir))
    assert plan.count("split(") == 1


def test_rank_limit_runs_before_the_shuffle(spark, tiny_dir):
    plan = plan_text(q.top_results_per_tool(spark, tiny_dir))
    assert "WindowGroupLimit" in plan and ", Partial" in plan


def test_snapshot_filter_reaches_the_scan(spark, tiny_dir):
    plan = plan_text(q.verdicts_as_of(spark, tiny_dir))
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(received_at,", plan)


def test_small_run_lookup_is_broadcast(spark, tiny_dir):
    plan = plan_text(q.agreement_counts_by_container(spark, tiny_dir))
    assert "BroadcastExchange" in plan


def test_text_folder_markers_shuffle_once_by_path(spark, scratch):
    # Made-up tool output for the test.
    with open(os.path.join(scratch, "a.tsv"), "w", encoding="utf-8") as out:
        out.write("a\tdroid\tmime\tx\na\ttika\tmime\tx\n")
    plan = plan_text(folder_markers(spark, scratch))
    assert re.findall(r"Exchange (\w+)", plan) == ["hashpartitioning"]
    assert "hashpartitioning(path" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("split(") == 1
