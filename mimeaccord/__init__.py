"""Spark jobs that measure how well file-format identification tools agree.

Identification tools write tab-separated lines ``path<TAB>tool<TAB>property<TAB>result``.
This package parses those lines, keeps the last verdict of each tool per file, compares
the tools pairwise and reports agreement, as composable DataFrame operators
(:mod:`mimeaccord.operators`), whole batch queries over the tables
(:mod:`mimeaccord.plans`), file-to-file jobs (:mod:`mimeaccord.plans.jobs`) and
Structured Streaming jobs (:mod:`mimeaccord.streaming`).
"""

from mimeaccord.settings import DEFAULT_TOOLS, MIME, pair_labels, tool_pairs

__all__ = ["DEFAULT_TOOLS", "MIME", "pair_labels", "tool_pairs"]
