"""Recognise licence notices in texts by conditional compression.

A notice that is a known template, or nearly, needs few bytes once the template is known. Each
candidate block is compressed alone and then with every template as a raw zstandard
dictionary; templates are ranked by how much smaller the block gets. The best ones are confirmed by
the exact differences in wording, so a block that merely shares phrases doesn't count.

Candidate blocks are the sentences and the lines that hold a cue such as "license" or "copyright",
wherever they stand. A sentence may run over several lines, also with comment signs at their
beginning; the long licences are found by the sentences that open them. Spark drops texts without a
cue before any Python runs.
"""

from __future__ import annotations

import difflib
import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUE = (
    r"(?i)licen[sc]e|copyright|all rights reserved|creative commons|\b(CC BY|L?GPL)\b|public domain|permission is hereby|redistribution and use"
    r"|redistribute it|endorse or promote products")
WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
#: Up to a mark that ends a sentence, or to a line without words.
SENTENCE = re.compile(r"(?:[^.:!?\n]|[.:!?](?!\s|\Z)|\n(?![ \t*#/;-]*(?:\n|\Z)))+[.:!?]?")
#: A name of two words gets a fifth smaller, since most of its bytes are the frame's.
MIN_REDUCTION = 0.15
MAX_CHANGED = 0.25
FOUND = "array<struct<license:string,start:bigint,end:bigint,reduction:double,missing:bigint,added:bigint>>"

#: What licences are called in short notices.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["2-Clause BSD License", "BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["3-Clause BSD License", "BSD 3-Clause License", "New BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "ISC": ["ISC License"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
}
#: How short notices use these names.
FORMS = ("{}", "The {}", "Released under the {}.", "Licensed under the {}.", "This work is licensed under the {}.", "This project is licensed under the terms of the {}.")
#: Sentences of the standard headers and of the licences themselves.
SENTENCES = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("MIT", "The MIT License (MIT)"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("reserved", "All rights reserved."),
]


def default_templates() -> list[tuple[str, str]]:
    """(licence, wording): every name in every form, machine-readable tags, and SENTENCES."""
    short = [(name, form.format(called)) for name, own in NAMES.items() for called in own for form in FORMS]
    # Nothing makes a block of fewer than ten bytes smaller.
    return [*(x for x in short if len(x[1]) >= 10), *((name, f"SPDX-License-Identifier: {name}") for name in NAMES), *SENTENCES]


def _words(text: str) -> list[str]:
    """Words in lower case, in one spelling of "license"."""
    return ["license" if x == "licence" else x for x in map(str.lower, WORD.findall(text))]


class Templates:
    """Templates ready for one task."""

    def __init__(self, templates: list[tuple[str, str]]):
        options = zstandard.ZstdCompressionParameters.from_level(
            19, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_checksum=False, write_dict_id=False)
        self.alone = zstandard.ZstdCompressor(compression_params=options)
        self.known = [
            (name, _words(text), zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=options))
            for name, text in templates]

    def blocks(self, text: str) -> list[tuple[int, int]]:
        """Sentences and lines with a cue, longer ones first."""
        found = {(m.start(), m.end()) for unit in (SENTENCE, re.compile("[^\n]+")) for m in unit.finditer(text) if re.search(CUE, m[0])}
        trimmed = set()
        for begin, end in found:
            own = text[begin:end]
            trimmed.add((end - len(own.lstrip()), begin + len(own.rstrip())))
        return sorted(trimmed, key=lambda x: (x[0] - x[1], x[0]))

    def best(self, block: str) -> tuple[str, float, int, int] | None:
        """The template whose dictionary shrinks the block most and whose wording it has.

        Numbers of a template, such as a version, must all be there.
        """
        data, words = block.encode("utf-8", "replace"), _words(block)
        size = len(self.alone.compress(data))
        ranked = sorted(((1 - len(known.compress(data)) / size, name, own) for name, own, known in self.known), key=lambda x: (-x[0], x[1]))
        found, present = [], set(words)
        for reduction, name, own in ranked:
            if reduction < max(MIN_REDUCTION, 0.7 * ranked[0][0]):
                break
            # The lengths alone may already tell that too much was added.
            if len(words) - len(own) > MAX_CHANGED * len(own) or not {x for x in own if x[0].isdigit()} <= present:
                continue
            same = sum(x.size for x in difflib.SequenceMatcher(None, own, words, autojunk=False).get_matching_blocks())
            missing, added = len(own) - same, len(words) - same
            if missing + added <= MAX_CHANGED * len(own):
                found.append((missing + added, -reduction, name, missing, added))
        if not found:
            return None
        _, reduction, name, missing, added = min(found)
        return name, -reduction, missing, added

    def find(self, text: str | None) -> list[dict]:
        out: list[dict] = []
        for begin, end in self.blocks(text or ""):
            if any(begin < x["end"] and x["start"] < end for x in out):
                continue
            if match := self.best(text[begin:end]):
                out.append(dict(zip(("license", "start", "end", "reduction", "missing", "added"), (match[0], begin, end, *match[1:]))))
        return sorted(out, key=lambda x: x["start"])


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Licence notices in the whole text of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``notices`` in order: the licence, the span of its block (code points),
    how much smaller the template made it (a share), and how many of the template's words are
    missing and how many were added. A null or empty text has none; repeated rows stay; other
    columns are ignored; no rows give no rows. ``templates`` are pairs of a licence and a wording of
    about a sentence; by default those of ``default_templates``.
    """
    known = templates or default_templates()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ready = Templates(known)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "notices": [ready.find(x) for x in batch["text"]]})

    # Only texts with a cue are sent to Python.
    text = F.when(F.col("text").rlike(CUE), F.col("text"))
    return docs.select("doc_id", text.alias("text")).mapInPandas(run, f"doc_id bigint, notices {FOUND}")
