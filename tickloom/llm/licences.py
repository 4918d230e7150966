"""Licence notices by their sentences.

Texts are cut into sentences, and each is normalised: lower case, words and
version numbers only. Sentences that licences are known for get an identifier,
with the version they name. A licence rule is an ordered sequence of
identifiers; rules are matched along a text's known sentences, longest first,
so a full licence text is reported once and not by each of its sentences. SPDX
lines name their licence themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrow import utf8_rows

_GNU = r"(?:.* )?is free software you can redistribute it and or modify it under the terms of (?:version (?P<w>[\d.]+) of )?the gnu "
_FSF = r"general public license(?:.*? version (?P<v>\d[\d.]*).*| .*|)"
_DATED = r"version (?P<v>[\d.]+)(?: \d+)? [a-z]+ \d{4}.*"
#: How people name licences.
NAMES = {
    "apache": r"(?:apache(?: software)?)",
    "mit": r"(?:mit|expat)",
    "bsd": r"(?:(?P<w>[234]) clause )?(?:new |revised |modified |simplified )?bsd",
    "gpl": r"(?:gnu )?(?:gpl|general public)",
    "lgpl": r"(?:gnu )?(?:lgpl|(?:lesser|library) general public)",
    "agpl": r"(?:gnu )?(?:agpl|affero general public)",
    "mpl": r"(?:mpl|mozilla public)",
    "epl": r"(?:epl|eclipse public)",
    "isc": r"isc",
    "cc-by": r"(?:a )?(?:cc by|creative commons attribution)",
    "cc-by-sa": r"(?:a )?(?:cc by sa|creative commons attribution share ?alike)",
    "cc-by-nc": r"(?:a )?(?:cc by nc|creative commons attribution non ?commercial)",
}
_UNDER = r"(?:.* )?(?:released|licensed|distributed|available|published|provided|covered|offered) under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?"
_VERSION = r"(?: licen[sc]e)?(?: (?:version |v )?(?P<v>\d+(?:\.\d+)*)(?: clause)?)?"
_NOTICES = {f"{name}-notice": rf"{_UNDER}{known}{_VERSION}(?: (?!by |sa |nc |nd |share|non).*)?" for name, known in NAMES.items()}
_FIELDS = {f"{name}-field": rf"(?:the )?licen[sc]e (?:is )?(?:the )?{known}{_VERSION}(?: licen[sc]e| only| or later)?" for name, known in NAMES.items()}
#: Identifiers of known sentences and patterns of their normalised text; groups named v and w are the version.
SENTENCES = _NOTICES | _FIELDS | {
    "mpl-exhibit": r"this source code form is subject to the terms of the mozilla public license v (?P<v>[\d.]+).*",
    "asf-notice": r"(?:the asf|.* foundation) licenses this file to you under the apache license version (?P<v>[\d.]+).*",
    "apache-title": rf"apache license {_DATED}",
    "apache-body": r"license shall mean the terms and conditions for use reproduction and distribution as defined by sections 1 through 9.*",
    "gpl-header": _GNU + _FSF,
    "gpl-title": rf"gnu general public license {_DATED}",
    "gpl-body": r"this license refers to version (?P<v>[\d.]+) of the gnu general public license",
    "gpl-2-body": r"(?:0 )?this license applies to any program or other work which contains a notice .* under the terms of this general public license",
    "lgpl-header": _GNU + "(?:lesser|library) " + _FSF,
    "lgpl-title": rf"gnu (?:lesser|library) general public license {_DATED}",
    "lgpl-body": r"(?:as used herein )?this license refers to version (?P<v>[\d.]+) of the gnu lesser general public license.*",
    "agpl-header": _GNU + "affero " + _FSF,
    "agpl-title": rf"gnu affero general public license {_DATED}",
    "agpl-body": r"this license refers to version (?P<v>[\d.]+) of the gnu affero general public license",
    "terms-end": r"end of terms and conditions.*",
    "mpl-title": r"mozilla public license version (?P<v>[\d.]+)",
    "mpl-body": r"(?:[\d.]+ )?covered software means source code form to which the initial contributor has attached the notice in exhibit a.*",
    "epl-exhibit": r"this program and the accompanying materials are made available under the terms of the eclipse public license (?:v |version )?(?P<v>[\d.]+).*",
    "epl-title": r"eclipse public license (?:v |version )?(?P<v>[\d.]+)",
    "epl-body": r"the accompanying program is provided under the terms of this eclipse public license.*",
    "isc-grant": r"(?:.* )?permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that .*",
    "cc0-notice": r"to the extent possible under law .* (?:waived|dedicated) all copyright and related (?:or|and) neighboring rights to .*",
    "cc0-title": r"(?:creative commons )?cc 0 (?P<v>[\d.]+) universal.*",
    "unlicense-start": r"this is free and unencumbered software released into the public domain",
    "unlicense-grant": r"anyone is free to copy modify publish use compile sell or distribute this software .*",
    "mit-grant": r"(?:.* )?permission is hereby granted free of charge to any person obtaining a copy of this software.*",
    "mit-condition": r"the above copyright notice and this permission notice shall be included in all copies.*",
    "no-warranty": r"the software is provided as is without warranty of any kind.*",
    "bsd-source": r".*redistributions of source code must retain the above copyright notice.*",
    "bsd-binary": r".*redistributions in binary form must reproduce the above copyright notice.*",
    "bsd-endorse": r".*neither the name of .* may be used to endorse or promote products.*",
}


def _parts(*names: str) -> list[tuple[str, ...]]:
    """Rules for a text of which any part can be missing."""
    return [rule for n in range(len(names), 0, -1) for rule in combinations(names, n) if rule != ("terms-end",)]


#: Licences and the sentences that make them up, in order.
RULES = {
    "MIT": [("mit-grant", "mit-condition", "no-warranty"), ("mit-grant", "mit-condition"), ("mit-grant", "no-warranty")],
    "BSD-3-Clause": [("bsd-source", "bsd-binary", "bsd-endorse")],
    "BSD-2-Clause": [("bsd-source", "bsd-binary")],
    "BSD": [],
    "Apache": [*_parts("apache-title", "apache-body", "terms-end", "apache-notice"), ("asf-notice",)],
    "GPL": [*_parts("gpl-title", "gpl-body", "terms-end", "gpl-header"), *_parts("gpl-title", "gpl-2-body", "terms-end", "gpl-header")],
    "LGPL": _parts("lgpl-title", "lgpl-body", "terms-end", "lgpl-header"),
    "AGPL": _parts("agpl-title", "agpl-body", "terms-end", "agpl-header"),
    "MPL": _parts("mpl-title", "mpl-body", "mpl-exhibit"),
    "EPL": [*_parts("epl-title", "epl-body"), ("epl-exhibit",)],
    "ISC": [("isc-grant", "no-warranty"), ("isc-grant",)],
    "CC0": _parts("cc0-title", "cc0-notice"),
    "Unlicense": _parts("unlicense-start", "unlicense-grant"),
    "CC-BY": [],
    "CC-BY-SA": [],
    "CC-BY-NC": [],
}
for _name in NAMES:
    RULES[{"apache": "Apache"}.get(_name, _name.upper())] += [(f"{_name}-notice",), (f"{_name}-field",)]

_PATTERNS = {name: re.compile(pattern) for name, pattern in SENTENCES.items()}
_ORDERED = sorted(((rule, licence) for licence, rules in RULES.items() for rule in rules), key=lambda r: -len(r[0]))
#: Words of which every known sentence has one.
_HINT = re.compile(r"licen[sc]|gpl|\bcc.by|creative commons|\bbsd\b|permission|redistribution|warranty|endorse|copyright|public domain|terms and conditions|anyone is free|cc0|covered software", re.IGNORECASE)
#: A sentence ends at a mark before white space, but not in "v. 2", or at a line without words; notices stand on lines of their own.
_SENTENCE = re.compile(r"(?:[^.!?\n]|[.!?](?!\s|$)|(?<=\bv)\.|\n(?![^\w\n]*\n))+[.!?]*")
#: How known sentences over several lines begin.
_OPENING = re.compile(
    r"(?:.* )?(?:is free software|permission (?:is hereby|to use)|licensed|(?:released|distributed|available|published|provided) under)|licen[sc]e |"
    r"this (?:\w+ (?:is|and the)|source code)|the asf|to the extent|redistrib|(?:gnu|apache|mozilla|eclipse) .*license"
)
_SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+:-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+:-]+\)*)*)", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+|\d+(?:\.\d+)*")


def normalised(text: str) -> str:
    """Words and version numbers in lower case."""
    return " ".join(_WORD.findall(text.lower()))


def sentence_id(sentence: str) -> tuple[str, str] | None:
    """The identifier and version of a known sentence."""
    words = normalised(sentence)
    for name, pattern in _PATTERNS.items():
        if found := pattern.fullmatch(words):
            groups = found.groupdict()
            version = groups.get("w") or groups.get("v") or ""
            return name, f"{version}-or-later" if version and "any later version" in words else version
    return None


def known_lines(text: str) -> list[tuple[str, str, int, int]]:
    """Known sentences that start on a line of their own among lines without full stops, and where they lie.

    Such a sentence ends before the next line that can begin one.
    """
    lines = text.split("\n")
    starts = [i for i, line in enumerate(lines) if _OPENING.match(normalised(line)) or sentence_id(line)]
    offsets = [0, *accumulate(len(line) + 1 for line in lines)]
    found = []
    for i, end in zip(starts, [*starts[1:], len(lines)]):
        part = "\n".join(lines[i:end])
        alone = sentence_id(lines[i])
        known = sentence_id(part) or alone
        if known == alone:  # the lines that follow add nothing
            part = lines[i]
        if known:
            found.append((*known, offsets[i] + len(part) - len(part.lstrip()), offsets[i] + len(part.rstrip())))
    return found


def find_licences(text: str) -> list[tuple[str, int, int]]:
    """Licences with their version, and where their notice starts and ends, in order."""
    if not _HINT.search(text):
        return []
    known = []
    for match in _SENTENCE.finditer(text):
        sentence, at = match.group(), match.start()
        if not _HINT.search(sentence):
            continue
        parts = known_lines(sentence) if "\n" in sentence.strip() else []
        if not parts and (found := sentence_id(sentence)):
            parts = [(*found, len(sentence) - len(sentence.lstrip()), len(sentence.rstrip()))]
        known += [(name, version, at + start, at + end) for name, version, start, end in parts]
    licences, i = [], 0
    while i < len(known):
        for rule, licence in _ORDERED:
            if tuple(k[0] for k in known[i : i + len(rule)]) == rule:
                version = next((k[1] for k in known[i : i + len(rule)] if k[1]), "")
                licences.append((f"{licence}-{version}" if version else licence, known[i][2], known[i + len(rule) - 1][3]))
                i += len(rule)
                break
        else:
            i += 1
    licences += [(" ".join(m[1].split()), m.start(), m.end()) for m in _SPDX.finditer(text)]
    return sorted(licences, key=lambda found: found[1:])


def scan_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence notices in every text: ``doc_id`` and ``licences``, an array of name, start and end.

    Positions count code points, the end is exclusive. Null, empty and
    notice-free texts give an empty array; repeated rows each give a row; other
    columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    kind = pa.list_(pa.struct([("name", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("name", "start", "end"), f, strict=True)) for f in find_licences(t.decode())] for t in utf8_rows(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "licences"])

    return rows.mapInArrow(scan, f"doc_id {id_type}, licences array<struct<name: string, start: long, end: long>>")
