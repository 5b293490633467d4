"""Finding license statements in texts by how well known wordings help to compress them.

A template may fit where most of its words stand around a license word. The block around
that word is compressed with each such template as a raw zstandard dictionary, and the
templates that save bytes are aligned with the block word by word, the best first. A
wording counts if it differs in at most a tenth of the template's words, and in none with
a digit, such as a version; the one that shares the most words names the license.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.llm.tables import read_table

_OPENINGS = ("licensed under", "released under", "distributed under", "available under", "terms of")


def _gnu(kind: str, version: str) -> list[str]:
    forms = {version, f"{version}.0" if "." not in version else version}
    return [f"the GNU {kind} License{mark}{form}" for form in sorted(forms) for mark in (", version ", " v", " ")]


def _creative_commons(short: str, long: str, version: str) -> list[str]:
    scope = "International" if version == "4.0" else "Unported"
    full = f"Creative Commons {long} {version}"
    return [f"CC {short} {version}", f"CC-{short}-{version}", f"a {full} {scope} License", f"the {full} {scope} License", f"the {full} License"]


#: How statements name a license, by SPDX identifier.
_NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "the Apache-2.0 License"],
    "MIT": ["the MIT License", "an MIT License"],
    "ISC": ["the ISC License"],
    "GPL-3.0": [*_gnu("General Public", "3"), "the GPLv3", "GPLv3"],
    "GPL-2.0": [*_gnu("General Public", "2"), "the GPLv2", "GPLv2"],
    "LGPL-3.0": [*_gnu("Lesser General Public", "3"), "the LGPLv3", "LGPLv3"],
    "LGPL-2.1": [*_gnu("Lesser General Public", "2.1"), "the LGPLv2.1", "LGPLv2.1"],
    "AGPL-3.0": [*_gnu("Affero General Public", "3"), "the AGPLv3", "AGPLv3"],
    "GFDL-1.3": _gnu("Free Documentation", "1.3"),
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License, v. 2.0", "the Mozilla Public License 2.0"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0", "the Eclipse Public License v2.0", "the Eclipse Public License 2.0"],
    "BSL-1.0": ["the Boost Software License, Version 1.0", "the Boost Software License 1.0"],
    "Zlib": ["the zlib License"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0", "CC0 1.0", "the CC0 1.0 Universal License", "the Creative Commons Zero v1.0 Universal License"],
} | {
    f"CC-{short}-{version}": _creative_commons(short, long, version)
    for version in ("4.0", "3.0")
    for short, long in {
        "BY": "Attribution",
        "BY-SA": "Attribution-ShareAlike",
        "BY-ND": "Attribution-NoDerivatives" if version == "4.0" else "Attribution-NoDerivs",
        "BY-NC": "Attribution-NonCommercial",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives" if version == "4.0" else "Attribution-NonCommercial-NoDerivs",
    }.items()
}
_GNU_NOTICE = (
    "redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation, "
    "either version {} of the License"
)
#: Opening or typical wording of license texts and notices.
_TEXTS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies",
    "GPL-3.0": _GNU_NOTICE.format("General Public", "3"),
    "GPL-2.0": _GNU_NOTICE.format("General Public", "2"),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser General Public", "3"),
    "LGPL-2.1": _GNU_NOTICE.format("Lesser General Public", "2.1"),
    "AGPL-3.0": _GNU_NOTICE.format("Affero General Public", "3"),
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
    "liable for any damages arising from the use of this software",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "LicenseRef-All-rights-reserved": "All rights reserved",
}


def _templates(name: str) -> list[str]:
    forms = _NAMES.get(name, [])
    ends = ("", "-only", "-or-later") if name.split("-")[0] in ("GPL", "LGPL", "AGPL", "GFDL") else ("",)
    tags = [f"SPDX-License-Identifier: {name}{end}" for end in ends] if forms else []
    return [f"{opening} {form}" for form in forms for opening in _OPENINGS] + tags + ([_TEXTS[name]] if name in _TEXTS else [])


#: Statements and texts to look for, by SPDX identifier.
TEMPLATES = {name: _templates(name) for name in _NAMES | _TEXTS}
_WORD = re.compile(r"[^\W_]+(?:[.\-][^\W_]+)*")
_NUMBER = re.compile(r"\d")


def allowed(wording: list[str]) -> int:
    """How many words of a statement may differ from the wording."""
    return len(wording) // 10


def cue_pattern(templates: dict[str, list[str]]) -> str:
    """A regular expression that matches inside every statement that can count, in lower case.

    Each wording holds more of its words than may differ. Words that are long and serve many
    wordings come first, since these are rare in other text.
    """
    open_ = [(wording, 1 + allowed(wording)) for texts in templates.values() for t in texts if (wording := _WORD.findall(t.lower()))]
    cues = []
    while open_:
        gain = Counter(word for wording, _ in open_ for word in set(wording) if not any(c in word for c in cues))
        cues.append(max(gain, key=lambda word: (gain[word] * len(word) ** 2, word)))
        open_ = [(wording, need) for wording, need in open_ if sum(any(c in word for c in cues) for word in wording) < need]
    return "|".join(re.escape(c) for c in cues if not any(c != other and other in c for other in cues))


class LicenseFinder:
    """Finds the templates' wordings in a text."""

    def __init__(self, templates: dict[str, list[str]]):
        self.cue = re.compile(cue_pattern(templates))
        self.templates = []
        #: Templates by each word that a statement may begin with when the words before it are missing.
        self.openings = defaultdict(set)
        for name, texts in templates.items():
            for text in texts:
                known = zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                packer = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False)
                wording = _WORD.findall(text.lower())
                for word in wording[: 1 + allowed(wording)]:
                    self.openings[word].add(len(self.templates))
                self.templates.append((name, wording, packer))
        self.plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self.longest = max(len(t[1]) + allowed(t[1]) for t in self.templates)
        self.reach = 2 * max(len(t) for texts in templates.values() for t in texts)

    def find(self, text: str) -> list[tuple[str, int, int, int]]:
        """``(license, start, end, differing words)`` of each statement, in the order of the text."""
        found, done = [], 0  # lower case keeps the length of all letters but "İ"
        for cue in self.cue.finditer(text.replace("İ", "I").lower()):
            if cue.start() < done:
                continue
            from_ = max(done, cue.start() - self.reach)
            if best := self._confirm(text[from_ : cue.end() + self.reach], cue.start() - from_):
                name, start, end, differing = best
                found.append((name, from_ + start, from_ + end, differing))
                done = from_ + end
        return found

    def _confirm(self, block: str, cue: int) -> tuple[str, int, int, int] | None:
        """The template that shares the most words with a statement around the cue.

        Templates are compared by wording in the order of the bytes that they save when the block
        is compressed with them as a dictionary; those that save nothing are not compared.
        """
        words = list(_WORD.finditer(block))
        folded = [w.group().lower() for w in words]
        near = next((i for i, w in enumerate(words) if w.end() > cue), 0)
        places = self._places(folded, near)
        if not places:
            return None
        body = block.lower().encode()
        size, best = len(self.plain.compress(body)), None
        saved = {k: size - len(self.templates[k][2].compress(body)) for k in places}
        for k in sorted((k for k in places if saved[k] > 0), key=lambda k: (-saved[k], k)):
            name, wording, _ = self.templates[k]
            if best and len(wording) < best[0][0]:  # too short to share more words
                continue
            for first in places[k]:
                part = folded[first : first + len(wording) + allowed(wording)]
                runs = [m for m in SequenceMatcher(None, wording, part, autojunk=False).get_matching_blocks() if m.size]
                same, last = sum(m.size for m in runs), runs[-1].b + runs[-1].size
                differing = max(len(wording), last) - same
                kept = [word for m in runs for word in wording[m.a : m.a + m.size]]
                versions_agree = list(filter(_NUMBER.search, kept)) == list(filter(_NUMBER.search, wording))
                if differing <= allowed(wording) and versions_agree and first + last > near and (best is None or (same, -differing) > best[0]):
                    best = (same, -differing), (name, words[first].start(), words[first + last - 1].end(), differing)
        return best and best[1]

    def _places(self, folded: list[str], near: int) -> dict[int, list[int]]:
        """For each template that may cover the word ``near``, where its wording may begin."""
        places = defaultdict(list)
        for first in range(max(0, near - self.longest), near + 1):
            for k in self.openings.get(folded[first], ()) if folded else ():
                wording = self.templates[k][1]
                part = set(folded[first : first + len(wording) + allowed(wording)])
                if sum(word in part for word in wording) >= len(wording) - allowed(wording):
                    places[k].append(first)
        return places


def find_licenses(documents: DataFrame, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """``doc_id, license, start, end, differing_words`` for each license statement of each text.

    Positions count characters. NULL and empty texts have no statements; repeated rows repeat
    theirs.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = LicenseFinder(templates)
        for batch in batches:
            hits = [(i, *hit) for i, text in enumerate(batch["text"]) for hit in finder.find(text.as_py())]
            which, *columns = zip(*hits, strict=True) if hits else ([], [], [], [], [])
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(which, pa.int64())), *map(pa.array, columns, kinds)],
                names=["doc_id", "license", "start", "end", "differing_words"],
            )

    kind = dict(documents.dtypes)["doc_id"]
    likely = documents.select("doc_id", "text").where(F.lower("text").rlike(cue_pattern(templates)))
    return likely.mapInArrow(scan, f"doc_id {kind}, license string, start bigint, end bigint, differing_words bigint")


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License statements of all documents."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
