"""Scan of documents for licence texts.

The words of each licence template are hashed in runs of three, and winnowing keeps the
smallest hash of every window, so that any five words in a row that a document
shares with a template share a kept hash. An inverted index of these hashes names
the templates and places where a document may match; an alignment of the words
in a band around such a place then says how much of the template is there, and where.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldcast.llm.texts import WORDS_AND_SIGNS, hash_ranges, shingle_hashes, spans, utf8, word_bounds
from yieldcast.session import ship_package

RUN, WINDOW = 3, 3
#: Words that may be missing or added before an alignment leaves its band.
BAND = 12
#: Letters and digits make words; punctuation is left out.
LETTERS = np.where(WORDS_AND_SIGNS == 1, 1, 0).astype(np.uint8)

DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. "
    "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
    "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
BSD_CLAUSES = [
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the organization.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
]


def _bsd(*clauses: int) -> str:
    return " ".join([BSD, *(f"{n}. {BSD_CLAUSES[c]}" for n, c in enumerate(clauses, 1)), DISCLAIMER])


def _gnu_notices() -> list[tuple[str, str]]:
    """The notices that the GNU licences ask for, and short ones, with and without later versions."""
    found = []
    for code, kind, versions in [("GPL", "General", ["2", "3"]), ("LGPL", "Library General", ["2"]), ("LGPL", "Lesser General", ["2.1", "3"]), ("AGPL", "Affero General", ["3"])]:
        for v in versions:
            name, work = f"{code}-{v if '.' in v else v + '.0'}", "library" if code == "LGPL" else "program"
            notice = f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the Free Software Foundation"
            found += [
                (name, f"{notice}, version {v} of the License."),
                (f"{name}-or-later", f"{notice}; either version {v} of the License, or (at your option) any later version."),
                (name, f"This work is licensed under the GNU {kind} Public License, version {v}."),
                (f"{name}-or-later", f"This work is licensed under the GNU {kind} Public License, version {v} or later."),
            ]
    return found


def _creative_commons_notices() -> list[tuple[str, str]]:
    kinds = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    scopes = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic"}
    return [
        (f"CC-{code}-{v}", text)
        for v, scope in scopes.items()
        for code, kind in kinds.items()
        for text in (f"Licensed under CC {code} {v}.", f"This work is licensed under a Creative Commons {kind} {v} {scope} License.")
    ]


#: Licence notices and short licences by SPDX identifier; BSD is the sentence that all its variants share.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("BSD", BSD),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-2-Clause", _bsd(0, 1)),
    ("BSD-3-Clause", _bsd(0, 1, 3)),
    ("BSD-4-Clause", _bsd(0, 1, 2, 3)),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "This work is licensed under CC0 1.0 Universal."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0 which is available at"),
]
_known = {" ".join(re.findall("[a-z0-9]+", text.lower())) for _, text in TEMPLATES}
TEMPLATES += [(name, text) for name, text in _gnu_notices() + _creative_commons_notices() if " ".join(re.findall("[a-z0-9]+", text.lower())) not in _known]

#: What tells versions and variants apart: a passage has the same ones of these as its template.
TELLING = [
    *(f"{v}" for v in ("1.0", "1.1", "2.0", "2.1", "2.5", "3.0", "4.0", "v1.0", "v2.0")), *(f"version {v}" for v in (1, 2, 3)), "or later", "any later version",
    "GNU General", "Library General", "Lesser General", "Affero General", "Apache License", "Mozilla Public", "Eclipse Public", "MIT License", "Boost Software",
    "CC BY", "NC", "SA", "ND", "NonCommercial", "ShareAlike", "NoDerivatives", "NoDerivs", "CC0", "advertising materials", "neither the name", "appear in all copies",
]


def winnowed(runs: np.ndarray) -> np.ndarray:
    """Positions of the smallest hash of each window of consecutive hashes."""
    if len(runs) <= WINDOW:
        return np.array([runs.argmin()]) if len(runs) else np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(runs, WINDOW)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def words_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A column's bytes, row bounds, and the starts, ends and hashes of its words."""
    raw, bounds = utf8(column)
    parts = []
    for at, end in spans(raw):
        starts, ends = word_bounds(raw, bounds, at, end, LETTERS)
        parts.append((starts, ends, hash_ranges(raw, at, end, starts, ends)))
    starts, ends, hashes = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    return raw, bounds, starts, ends, hashes


def align(words: np.ndarray, template: np.ndarray, shift: int) -> tuple[int, int, int]:
    """The passage of `words` with the most template words in order, word i standing near template word i - shift.

    Every other word in the passage counts against it, so a template word that also
    occurs further off does not stretch it. Returns the number of template words
    and the first and last of their places in `words`.
    """
    none = (0, 0, 0, 0)
    best = [none] * (2 * BAND + 3)  # by distance from the diagonal: matches less other words, matches, first, -last
    end = none
    for j in range(len(template)):
        row = [none] * len(best)
        for k in range(1, len(best) - 1):
            i = j + shift + k - BAND - 1
            found, left = best[k + 1], row[k - 1]
            if left[0] > 1:
                found = max(found, (left[0] - 1, *left[1:]))
            if 0 <= i < len(words) and words[i] == template[j]:
                score, n, first, _ = best[k]
                found = max(found, (score + 1, n + 1, first if n else i, -i))
                end = max(end, found)
            row[k] = found
        best = row
    _, n, first, last = end
    return n, first, -last


class TemplateIndex:
    def __init__(self, templates: list[tuple[str, str]], telling: list[str]):
        self.names = [name for name, _ in templates]
        self.words = self._split([t for _, t in templates])
        self.telling: dict[int, list[tuple[int, ...]]] = defaultdict(list)
        for phrase in self._split(telling):
            self.telling[int(phrase[0])].append(tuple(phrase.tolist()))
        self.told = [self._told(words) for words in self.words]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for t, words in enumerate(self.words):
            runs = shingle_hashes(words, RUN)
            for at in winnowed(runs).tolist():
                self.places[int(runs[at])].append((t, at))
        self.hashes = np.array(sorted(self.places), dtype=np.uint64)

    @staticmethod
    def _split(texts: list[str]) -> list[np.ndarray]:
        _, bounds, starts, _, hashes = words_of(pa.array(texts, pa.string()))
        edge = np.searchsorted(starts, bounds)
        return [hashes[a:b] for a, b in zip(edge[:-1], edge[1:])]

    def _told(self, words: np.ndarray) -> set[tuple[int, ...]]:
        """The telling phrases that occur in a passage."""
        w = words.tolist()
        return {p for i, word in enumerate(w) for p in self.telling.get(word, ()) if tuple(w[i : i + len(p)]) == p}

    def matches(self, words: np.ndarray, least: float) -> list[tuple[int, int, float, int, int]]:
        """Template, matched words, coverage, first and last word of every match, the best where some overlap."""
        runs = shingle_hashes(words, RUN)
        kept = winnowed(runs)
        kept = kept[np.isin(runs[kept], self.hashes)]
        if not len(kept):
            return []
        near = defaultdict(set)
        for at in kept.tolist():
            for t, place in self.places[int(runs[at])]:
                near[t].add((at - place) // BAND)
        found = set()
        for t, shifts in near.items():
            template = self.words[t]
            for shift in shifts:
                # what an alignment leaves on its two sides may hold further notices
                stretches = [(max(0, shift * BAND - BAND), min(len(words), shift * BAND + len(template) + 3 * BAND))]
                while stretches:
                    low, high = stretches.pop()
                    near_words = words[low:high]
                    if high - low < least * len(template) or np.isin(template, near_words).sum() < least * len(template):
                        continue
                    n, first, last = align(near_words, template, shift * BAND + BAND // 2 - low)
                    coverage = n / max(len(template), last - first + 1)
                    if not n or coverage < least:
                        continue
                    if self._told(near_words[first : last + 1]) == self.told[t]:
                        found.add((t, n, coverage, low + first, low + last))
                    stretches += [(low, low + first), (low + last + 1, high)]
        best: list[tuple[int, int, float, int, int]] = []
        taken = np.zeros(len(words), bool)
        for m in sorted(found, key=lambda m: (-m[1] * m[2], m[3], m[0])):
            if not taken[m[3] : m[4] + 1].any():
                taken[m[3] : m[4] + 1] = True
                best.append(m)
        return sorted(best, key=lambda m: m[3])


def _scan(templates: list[tuple[str, str]], telling: list[str], least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates, telling)
        names = ["doc_id", "licence", "template", "matched_words", "coverage", "start", "length", "span"]
        for batch in batches:
            raw, bounds, starts, ends, hashes = words_of(batch["text"])
            edge = np.searchsorted(starts, bounds).tolist()
            rows = []
            for doc, row, a, b in zip(batch["doc_id"].to_pylist(), bounds.tolist(), edge[:-1], edge[1:]):
                for t, n, coverage, first, last in index.matches(hashes[a:b], least):
                    span = raw[starts[a + first] : ends[a + last]].tobytes().decode()
                    start = len(raw[row : starts[a + first]].tobytes().decode())
                    rows.append((doc, index.names[t], t, n, coverage, start, len(span), span))
            columns = zip(*rows) if rows else [()] * len(names)
            kinds = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.float64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return run


def find_licences(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least_coverage: float = 0.8, id_col: str = "doc_id", text_col: str = "text", telling: list[str] = TELLING) -> DataFrame:
    """Every passage that is a licence template, whole or nearly.

    `templates` are pairs of a name and a text of five words or more. A match has the same
    phrases of `telling` as its template, so that no version passes for another. Only letters and digits
    count, with A-Z as a-z. Returns a row per match: doc_id, licence, template
    (its place in `templates`), matched_words, coverage (matched words as a share of the template
    or of the passage, whichever is longer), start and length in code points, and span, the
    passage itself. Where matches overlap, the one with more matched words counts. Documents
    without a match, null texts among them, give no row.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_scan(templates, telling, least_coverage), "doc_id long, licence string, template int, matched_words int, coverage double, start long, length long, span string")
