"""What the forest adds to the rule that made its first labels. All secrets are made up for the tests."""

from __future__ import annotations

import base64
import hashlib

from mimeaccord.llm import secret_scan
from tests.llm.conftest import prose, table


def key(i: int) -> str:
    return base64.b64encode(hashlib.sha256(f"own {i}".encode()).digest()).decode().replace("+", "a").replace("/", "b")[: 20 + i % 12]


def test_the_forest_beats_the_rule_on_findings_it_has_not_seen(spark):
    """Lone keys and placeholders, which the rule gets wrong, beside plain cases."""
    forms = [
        ("we left {} in the notes", key, True), ('api_key = "{}"', key, True), ("password: {}", lambda i: ("changeme", "your_password", "xxxxxxxx")[i % 3], False),
        ("order {} came", lambda i: str(10**17 + i * 7919), False), ("commit {}", lambda i: hashlib.sha1(str(i).encode()).hexdigest(), False),
    ]
    rows, truth = [], {}
    for i in range(400):
        form, value, secret = forms[i % 5]
        rows.append((i, f"{prose(i, 9)} {form.format(value(i))} {prose(i, 5)}", "", "src/app"))
        truth[i] = secret
    docs = table(spark, rows)
    found = secret_scan.findings(docs)
    ruled = {r["doc_id"]: r["secret"] for r in found.select("doc_id", secret_scan.by_rule().alias("secret")).collect()}
    judged = {r["doc_id"]: r["is_secret"] for r in secret_scan.scan(docs).collect()}
    right = [sum(verdicts.get(i) == secret for i, secret in truth.items()) / 400 for verdicts in (ruled, judged)]
    assert set(judged) == set(truth) and right[0] < 0.7 and right[1] > 0.95
