"""Disguised addresses that are partly written plainly. All addresses and numbers are made up."""

from __future__ import annotations

import pytest

from mimeaccord.llm import personal_data


@pytest.mark.parametrize(
    ("text", "span"),
    [
        ("to \u0458\u0430ne@example.com now", "\u0458\u0430ne@example.com"),
        ("write jane AT example DOT co DOT nz today", "jane AT example DOT co DOT nz"),
        ("jane.doe at mail dot example dot studio", "jane.doe at mail dot example dot studio"),
    ],
)
def test_the_whole_address_is_found(text, span):
    base = personal_data.written_spans(text)
    found = personal_data.disguised_spans(text, base)
    assert [text[a:b] for a, b in found["email"]] == [span]


def test_written_spans_stay_and_are_not_repeated():
    text = "a@b.co, c@d.org and \u0435f@g.com; 127.0.0.1; 4111 1111 1111 1111"
    base = personal_data.written_spans(text)
    more = personal_data.disguised_spans(text, base)
    assert [text[a:b] for a, b in base["email"]] == ["a@b.co", "c@d.org", "f@g.com"]
    assert {k: [text[a:b] for a, b in spans] for k, spans in more.items()} == {"email": ["\u0435f@g.com"], "ip": [], "card": [], "phone": []}
