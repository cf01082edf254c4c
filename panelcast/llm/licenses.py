"""Recognise licences by the sentences they are made of.

Known licence sentences have identifiers. A text becomes the sequence of identifiers
of the known sentences in it, and ordered rules name a licence for sequences that
hold their identifiers in order. So notices count wherever they stand, and a long
licence counts only when its telling sentences follow each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Sentences of widely used licences and licence notices, by identifier. ``{}`` stands for any
# words, such as the name of an organisation.
SENTENCES = {
    "apache-notice": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License").',
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
        "in compliance with the License.",
    ],
    "apache-title": [
        "Apache License Version 2.0, January 2004",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "Apache License Version 2.0, January 2004 https://www.apache.org/licenses/",
    ],
    "apache-terms": ["Terms and conditions for use, reproduction, and distribution"],
    "mit-notice": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the MIT License.",
    ],
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, '
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions:",
    ],
    "mit-keep": [
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ],
    "isc-grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
        "in all copies.",
    ],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met:",
    ],
    "bsd-names": [
        "Neither the name of {} nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
        "The name of {} may not be used to endorse or promote products derived from this software without "
        "specific prior written permission.",
    ],
    "gpl2-or-later": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation; either version 2 of the "
        "License, or (at your option) any later version.",
    ],
    "gpl3-or-later": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version.",
    ],
    "gpl2-notice": ["This work is licensed under the GNU General Public License, version 2."],
    "gpl3-notice": ["This work is licensed under the GNU General Public License, version 3."],
    "lgpl21-or-later": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of "
        "the License, or (at your option) any later version.",
    ],
    "lgpl3-or-later": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation, either version 3 of "
        "the License, or (at your option) any later version.",
    ],
    "agpl3-or-later": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License as published by the Free Software Foundation, either version 3 of "
        "the License, or (at your option) any later version.",
    ],
    "mpl2-notice": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "cc0-notice": [
        "Licensed under CC0 1.0.",
        "To the extent possible under law, {} waived all copyright and related or neighboring rights to this work.",
    ],
    "cc-by-notice": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa-notice": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc-notice": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
}

# Licence named by each sequence of identifiers. An earlier rule's sentences are used up
# before a later rule looks, so the more telling rules come first.
RULES = [
    (("bsd-grant", "bsd-names"), "BSD-3-Clause"),
    (("bsd-grant",), "BSD-2-Clause"),
    (("mit-grant", "mit-keep"), "MIT"),
    (("mit-notice",), "MIT"),
    (("isc-grant",), "ISC"),
    (("apache-title", "apache-terms"), "Apache-2.0"),
    (("apache-notice",), "Apache-2.0"),
    (("agpl3-or-later",), "AGPL-3.0-or-later"),
    (("lgpl3-or-later",), "LGPL-3.0-or-later"),
    (("lgpl21-or-later",), "LGPL-2.1-or-later"),
    (("gpl3-or-later",), "GPL-3.0-or-later"),
    (("gpl2-or-later",), "GPL-2.0-or-later"),
    (("gpl3-notice",), "GPL-3.0-only"),
    (("gpl2-notice",), "GPL-2.0-only"),
    (("mpl2-notice",), "MPL-2.0"),
    (("cc0-notice",), "CC0-1.0"),
    (("cc-by-nc-notice",), "CC-BY-NC-4.0"),
    (("cc-by-sa-notice",), "CC-BY-SA-4.0"),
    (("cc-by-notice",), "CC-BY-4.0"),
]

# Texts are cut at stops before white space, but not after a company's "Inc.", and at blank
# lines. Known sentences are cut in the same way, so each is a sequence of pieces.
_ENDS = re.compile(r"(?<!\bInc\.)(?<!\bLtd\.)(?<!\bCorp\.)(?<!\bCo\.)(?<=[.:;!?])\s+|\n\s*\n")
_WORDS = re.compile(r"[^\W_]+")
# Letters that the words in the place of ``{}`` may have together.
_VARIABLE = 200


def normalise(sentence: str) -> str:
    return " ".join(_WORDS.findall(sentence.lower()))


def _pieces(sentence: str) -> tuple[str, ...]:
    """The normalised pieces of a known sentence, with ``{}`` kept."""
    return tuple("{}".join(f" {normalise(x)} " for x in p.split("{}")).strip() for p in _ENDS.split(sentence))


KNOWN = {_pieces(text): name for name, texts in SENTENCES.items() for text in texts}
_ALL_PIECES = {piece for pieces in KNOWN for piece in pieces}
_FIXED = {piece for piece in _ALL_PIECES if "{}" not in piece}
_OPEN = {
    piece: re.compile(re.escape(piece).replace(r"\{\}", f".{{1,{_VARIABLE}}}")) for piece in _ALL_PIECES - _FIXED
}
_LAST_WORDS = {piece.rsplit(" ", 1)[-1] for piece in _ALL_PIECES}
_FIRST_WORDS = {piece.split(" ", 1)[0] for piece in _ALL_PIECES}
_LONGEST = max(map(len, _ALL_PIECES)) + _VARIABLE
_LENGTHS = sorted({len(pieces) for pieces in KNOWN}, reverse=True)


def _known_piece(piece: str) -> tuple[str, int] | None:
    """The known piece that a stretch of text ends with, and where it starts there.

    Because the line before a notice may lack a stop, it may begin at any line.
    """
    last = _WORDS.findall(piece[-40:].lower())[-1:]
    if not last or last[0] not in _LAST_WORDS:
        return None
    lines = [0] + [m.end() for m in re.finditer("\n", piece)]
    for at in reversed(lines):
        if len(piece) - at > 4 * _LONGEST:
            break
        first = _WORDS.search(piece, at)
        if first is None or first[0].lower() not in _FIRST_WORDS:
            continue
        sentence = normalise(piece[at:])
        if sentence in _FIXED:
            return sentence, at
        for known, pattern in _OPEN.items():
            if pattern.fullmatch(sentence):
                return known, at
        if len(sentence) > _LONGEST:
            break
    return None


def sentence_ids(text: str | None) -> list[tuple[str, int, int]]:
    """``(identifier, start, end)`` of the known sentences of a text, in order.

    Line ends count as white space within a sentence.
    """
    text, pieces, start = text or "", [], 0
    for number, end in enumerate([*(m.span() for m in _ENDS.finditer(text)), (len(text), len(text))]):
        known = _known_piece(text[start : end[0]])
        if known:
            pieces.append((known[0], number, start + known[1], end[0]))
        start = end[1]
    found, at = [], 0
    while at < len(pieces):
        for length in _LENGTHS:
            run = pieces[at : at + length]
            name = KNOWN.get(tuple(x[0] for x in run))
            if name and len(run) == length and run[-1][1] - run[0][1] == length - 1:
                found.append((name, run[0][2], run[-1][3]))
                at += length
                break
        else:
            at += 1
    return found


def match_rules(ids: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """``(licence, start, end)`` for every rule that the sequence satisfies, by position."""
    left, found = list(ids), []
    for rule, licence in RULES:
        used: set[int] = set()
        run: list[int] = []
        for i, (name, _, _) in enumerate(left):
            if name == rule[len(run)]:
                run.append(i)
                if len(run) == len(rule):
                    found.append((licence, left[run[0]][1], left[run[-1]][2]))
                    used.update(run)
                    run = []
        left = [x for i, x in enumerate(left) if i not in used] if used else left
    return sorted(found, key=lambda x: x[1:])


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licences of every document.

    Returns per row ``doc_id``, ``licenses`` (distinct names by first position) and
    ``spans``, an array of ``(license, start, end)`` in code points. Null and empty
    texts have none, and repeated rows each get their own result.
    """
    span = pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [match_rules(sentence_ids(text)) for text in batch.column("text").to_pylist()]
            names = [list(dict.fromkeys(x[0] for x in spans)) for spans in found]
            spans = [[dict(zip(("license", "start", "end"), x)) for x in spans] for spans in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.list_(pa.string())), pa.array(spans, pa.list_(span))],
                names=["doc_id", "licenses", "spans"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        run,
        "doc_id long, licenses array<string>, spans array<struct<license: string, start: long, end: long>>",
    )
