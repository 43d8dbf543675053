from __future__ import annotations

import pytest

from tidemark.llm.licenses import parse_expression, restriction, scan_licenses


@pytest.mark.parametrize(
    ("text", "names", "level"),
    [
        ("MIT", ["mit"], 0.1),
        ("MIT OR GPL-2.0-only", ["mit", "gpl-2.0-only"], 0.1),
        ("MIT AND GPL-2.0-only OR ISC", ["mit", "gpl-2.0-only", "isc"], 0.1),
        ("MIT AND (GPL-2.0-only OR ISC)", ["mit", "gpl-2.0-only", "isc"], 0.1),
        ("MPL-2.0 AND (GPL-2.0-only OR Apache-2.0) */", ["mpl-2.0", "gpl-2.0-only", "apache-2.0"], 0.4),
        ("GPL-2.0-only WITH Classpath-exception-2.0", ["gpl-2.0-only"], 0.49),
        ("Custom-1", ["custom-1"], 0.9),
        ("((MIT", ["mit"], 0.1),
        ("MIT AND", ["mit"], 0.1),
        ("AND OR )", [], None),
        ("", [], None),
    ],
)
def test_expressions(text, names, level):
    assert parse_expression(text) == (names, pytest.approx(level) if level is not None else None)


def test_longest_family_counts():
    assert restriction("cc-by-nc-4.0") == 0.9
    assert restriction("cc-by-4.0") == 0.2


def test_phrases_and_tags(documents):
    texts = [
        "Foo (CC-BY) cc by all rights", "reserved. ALL RIGHTS: reserved", None,
        "# SPDX-License-Identifier: MIT OR GPL-3.0-only\nGeneral Public License", "license identifier",
    ]
    rows = scan_licenses(documents(texts)).orderBy("doc_id").collect()
    found = [[(p.word, p.label) for p in row.phrases if p.base] for row in rows]
    assert found == [[(1, "cc-by"), (3, "cc-by")], [(1, "reserved")], [], [(9, "gpl")], []]
    assert [row.n_words for row in rows] == [7, 4, 0, 12, 2]
    assert [row.licenses for row in rows] == [[], [], [], ["gpl-3.0-only", "mit"], []]
    assert [row.restriction for row in rows] == [0.2, 1.0, 0.0, 0.7, 0.0]
