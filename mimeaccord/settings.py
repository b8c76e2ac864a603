"""Defaults shared by every job: the compared tools, the compared property and pair labels."""

from __future__ import annotations

from itertools import combinations

# The tools compared by default, in comparison order; their pairs give the labels
# droid-unixfile, droid-tika and unixfile-tika.
DEFAULT_TOOLS: tuple[str, ...] = ("droid", "unixfile", "tika")

# The property whose results are compared by default.
MIME = "mime"


def tool_pairs(tools: tuple[str, ...] | list[str] = DEFAULT_TOOLS) -> list[tuple[str, str]]:
    """Every two tools ``(a, b)`` with ``a`` listed before ``b``."""
    if len(set(tools)) != len(tools):
        raise ValueError(f"tools must be distinct: {list(tools)}")
    return list(combinations(tools, 2))


def pair_labels(tools: tuple[str, ...] | list[str] = DEFAULT_TOOLS) -> list[str]:
    """Labels ``a-b`` of :func:`tool_pairs`, in the same order."""
    return [f"{a}-{b}" for a, b in tool_pairs(tools)]
