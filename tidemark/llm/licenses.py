"""Licence notices and licence expressions in documents.

One Aho-Corasick automaton finds all notice phrases, and the tag that announces
a licence expression, in a single pass over the words of a batch of texts. An
expression after a tag (``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``)
is read by a shunting-yard parser and evaluated to how much it restricts reuse.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from tidemark.llm.batches import map_texts
from tidemark.llm.words import Words

#: Phrases that always count, and their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Further notice phrases and their labels.
NOTICE_PHRASES = {
    "permission is hereby granted free of charge": "mit",
    "permission to use copy modify and or distribute this software": "isc",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under the apache license": "apache",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "dedicated to the public domain": "public-domain",
}
TAG = "spdx license identifier"

#: How much each licence family restricts reuse, from 0 (not at all) to 1.
RESTRICTION = {
    "public-domain": 0.0, "cc0": 0.0, "unlicense": 0.0, "0bsd": 0.0,
    "mit": 0.1, "isc": 0.1, "bsd": 0.1, "zlib": 0.1, "apache": 0.2, "cc-by": 0.2,
    "mpl": 0.4, "epl": 0.4, "lgpl": 0.5, "cc-by-sa": 0.6, "gpl": 0.7, "agpl": 0.8,
    "cc-by-nd": 0.8, "cc-by-nc": 0.9, "reserved": 1.0,
}
#: Licences that no family is known for.
UNKNOWN = 0.9
#: An exception takes this share of a licence's restriction away.
EXCEPTION = 0.3

_EXPRESSION = re.compile(rb"SPDX-License-Identifier:[ \t]*([^\r\n]+)", re.IGNORECASE)
_PART = re.compile(r"\(|\)|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_BINDS = {"or": 1, "and": 2, "with": 3}


def restriction(name: str) -> float:
    """How much the licence of this identifier restricts reuse, by the longest family name it begins with."""
    families = [family for family in RESTRICTION if name == family or name.startswith(family + "-")]
    return RESTRICTION[max(families, key=len)] if families else UNKNOWN


def parse_expression(text: str) -> tuple[list[str], float | None]:
    """The licences that an expression names, and how much it restricts as a whole.

    AND takes the stricter side, OR the freer one, as the user may choose; WITH
    adds an exception to the licence before it. The expression ends where it
    stops making sense, so a comment behind it does no harm. Without a licence
    there is no restriction to tell (``None``).
    """
    names: list[str] = []
    values: list[float] = []
    waiting: list[str] = []
    depth, operand = 0, True  # whether a licence may come next

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        values.append({"and": max, "or": min}.get(operator, lambda a, _: a * (1 - EXCEPTION))(left, right))

    parts = [part.lower() for part in _PART.findall(text)]
    for i, part in enumerate(parts):
        if operand:
            if part == "(":
                waiting.append(part)
                depth += 1
            elif part == ")" or part in _BINDS:
                break
            else:
                values.append(restriction(part))
                if not (waiting and waiting[-1] == "with"):
                    names.append(part)
                operand = False
        elif part == ")" and depth:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
            depth -= 1
        elif part in _BINDS and i + 1 < len(parts):
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[part]:
                apply()
            waiting.append(part)
            operand = True
        else:
            break
    if operand and waiting and waiting[-1] in _BINDS:
        waiting.pop()  # an operator with nothing behind it
    while waiting and values:
        if waiting[-1] == "(":
            waiting.pop()
        elif len(values) > 1:
            apply()
        else:
            break
    return names, values[0] if values else None


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {**BASE_PHRASES, **NOTICE_PHRASES, TAG: ""}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def find_licenses(texts: list[bytes | None]) -> dict[str, object]:
    """The phrases, expressions and restriction of each text."""
    words = Words(texts)
    # One character for each byte, so that places in the string are places in the array.
    plain = (b" " + words.plain.tobytes()).decode("latin-1")
    hits = [(end, phrase) for end, phrase in _automaton().iter(plain)]
    phrases: list[list[dict]] = [[] for _ in texts]
    tagged = set()
    if hits:
        # The pattern's last space stands one place further in ``plain`` than in the array.
        last = np.searchsorted(words.ends, [end - 1 for end, _ in hits])
        for at, (_, phrase) in zip(last.tolist(), hits):
            first = at - phrase.count(" ")
            text = int(words.text_of_word[at])
            if first < words.first[text]:
                continue  # it began in the text before
            if phrase == TAG:
                tagged.add(text)
                continue
            for base, labels in ((True, BASE_PHRASES), (False, NOTICE_PHRASES)):
                if phrase in labels:
                    phrases[text].append({"word": first - int(words.first[text]), "label": labels[phrase], "base": base})
    expressions, scores = [[] for _ in texts], []
    for i, found in enumerate(phrases):
        levels = [RESTRICTION[phrase["label"]] for phrase in found]
        for m in _EXPRESSION.finditer(texts[i]) if i in tagged else ():
            names, level = parse_expression(m[1].decode("utf-8", "replace"))
            if level is not None:
                expressions[i] += names
                levels.append(level)
        scores.append(max(levels, default=0.0))
    return {
        "n_words": words.counts,
        "phrases": phrases,
        "licenses": [sorted(set(found)) for found in expressions],
        "restriction": scores,
    }


def scan_licenses(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The key and, for every text, what it says about its licence.

    ``n_words``; ``phrases``, an array of (word, label, base) with the place of
    each notice phrase; ``licenses``, the identifiers in tagged expressions;
    ``restriction``, that of the strictest notice or expression from 0 (none) to
    1 (all rights reserved). Null and empty texts have no words and no licence.
    Repeated rows are scanned each, other columns are ignored, and an empty
    table gives an empty result.
    """
    fields = (
        "n_words long, phrases array<struct<word: long, label: string, base: boolean>>, "
        "licenses array<string>, restriction double"
    )
    return map_texts(df, find_licenses, fields, id_column, text_column)
