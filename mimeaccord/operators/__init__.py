"""DataFrame-to-DataFrame operators; they compose with ``DataFrame.transform``.

``records``: lines to records. ``verdicts``: records to the last verdict per file and
tool. ``agreement``: pairwise comparison and counts. ``profiles``, ``delivery``,
``history``, ``context`` and ``estimates``: reports built on those.
"""

from mimeaccord.operators.agreement import (
    agree,
    agreeing_pairs,
    agreement_markers,
    agreement_rates,
    count_agreements,
    count_by_key,
    sorted_report,
)
from mimeaccord.operators.records import (
    compared_records,
    extract_key,
    filter_property,
    filter_tools,
    parse_records,
    split_records,
)
from mimeaccord.operators.verdicts import latest_result, merge_stamped, pivot_verdicts, stamped_verdicts, unstamp

__all__ = [
    "agree",
    "agreeing_pairs",
    "agreement_markers",
    "agreement_rates",
    "compared_records",
    "count_agreements",
    "count_by_key",
    "extract_key",
    "filter_property",
    "filter_tools",
    "latest_result",
    "merge_stamped",
    "parse_records",
    "pivot_verdicts",
    "sorted_report",
    "split_records",
    "stamped_verdicts",
    "unstamp",
]
