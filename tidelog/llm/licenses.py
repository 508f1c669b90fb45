"""License statements in documents: winnowed fingerprints find candidates, alignment confirms them."""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from importlib.resources import files
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.hashing import run_hashes

# How statements that only name a license begin.
OPENINGS = ("Licensed under", "Licensed under the", "Released under the", "This work is licensed under the", "This work is licensed under a")
NAMES = {
    "0BSD": ("0BSD", "BSD Zero Clause License"),
    "Apache-1.1": ("Apache License, Version 1.1", "Apache License 1.1", "Apache Software License, Version 1.1"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache Software License 2.0", "Apache License v2.0"),
    "BSD": ("BSD License", "BSD-style License"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD License", "FreeBSD License"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License", "Revised BSD License"),
    "BSD-4-Clause": ("BSD 4-Clause", "4-Clause BSD", "Original BSD License"),
    "BSL-1.0": ("Boost Software License", "Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "CC0-1.0": ("CC0", "CC0 1.0", "Creative Commons Zero", "Creative Commons CC0", "Creative Commons CC0 1.0 Universal"),
    "EPL-1.0": ("Eclipse Public License, Version 1.0", "Eclipse Public License v1.0", "Eclipse Public License 1.0", "EPL 1.0"),
    "EPL-2.0": ("Eclipse Public License, Version 2.0", "Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License 2.0", "EPL 2.0"),
    "ISC": ("ISC License", "ISC"),
    "MIT": ("MIT License", "MIT"),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "Unlicense": ("Unlicense", "Unlicense License"),
}
# A choice between two licenses, as projects often offer it.
CHOICE = ("Apache-2.0", "MIT")
# Family, short name, name and versions.
GNU = (
    ("GPL", "GNU General Public License", ("", "1", "2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("", "2.1", "3")),
    ("LGPL", "GNU Library General Public License", ("", "2")),
    ("AGPL", "GNU Affero General Public License", ("", "3")),
)
GNU_NOTICE = (
    "{opening} is free software: you can redistribute it and/or modify it under the terms of the {{{name}}} as published by the Free Software Foundation, "
    "{{{version}}} of the License{later}. {opening} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have received a copy of the {name} "
    "along with this program. If not, see <https://www.gnu.org/licenses/>."
)
# The parts of Creative Commons names, each with its spellings.
TERMS = {"": ("",), "NC": ("NonCommercial", "Non-Commercial"), "SA": ("ShareAlike", "Share Alike"), "ND": ("NoDerivatives", "NoDerivs", "No Derivatives")}
NOTICES = {
    "All rights reserved": ("{All rights reserved}.",),
    "Apache-2.0": (
        'Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
        "See the License for the specific language governing permissions and limitations under the License.",
    ),
    "BSL-1.0": ("Distributed under the {Boost Software License, Version 1.0}. (See accompanying file LICENSE_1_0.txt or copy at https://www.boost.org/LICENSE_1_0.txt)",),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the {Eclipse Public License 2.0} "
        "which is available at https://www.eclipse.org/legal/epl-2.0/",
    ),
    "Unlicense": (
        "This is {free and unencumbered software released into the public domain}. Anyone is free to copy, modify, publish, use, compile, sell, or distribute "
        "this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
        "This is {free and unencumbered software released into the public domain}.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL was not distributed with this file, "
        "You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
}
GRAM = 2
WINNOW = 2
BAND = 4
# Statements found are looked up by the stretches of so many words that they touch.
STRETCH = 64
MATCHES = "id long, license string, coverage double, start_char long, end_char long, matched string"


def _gnu() -> Iterator[tuple[str, str]]:
    """Names and notices of the GNU licenses."""
    for family, name, versions in GNU:
        for version in versions:
            license = f"{family}-{version}{'' if '.' in version else '.0'}" if version else family
            short = [name, f"GNU {family}", family]
            if version:
                short = [f"{x}{y}{version}" for x in short for y in (", version ", " v", " ", " v. ")] + [f"{family}v{version}", f"GNU {family}v{version}"]
                short += [f"{x}.0" for x in short if "." not in version]
                for number, later in ((f"version {version}", ""), (f"either version {version}", ", or (at your option) any later version")):
                    whole = GNU_NOTICE.format(opening="This program", name=name, version=number, later=later)
                    yield license, whole
                    yield license, whole[: whole.index(". This program") + 1]
            yield from ((license, f"{opening} {{{x}}}") for opening in OPENINGS for x in short)


def _creative_commons() -> Iterator[tuple[str, str]]:
    """Names of the Creative Commons licenses: every permitted set of terms, version and spelling."""
    for first, second in product(("", "NC"), ("", "SA", "ND")):
        terms = [x for x in (first, second) if x]
        for version in ("", "1.0", "2.0", "2.5", "3.0", "4.0"):
            license = "-".join(filter(None, ("CC-BY", *terms, version)))
            codes = {" ".join(("BY", *order)) for order in (terms, terms[::-1])}
            names = [f"{x} {code} {version}" for x in ("CC", "Creative Commons") for code in codes]
            for spelling in product(*(TERMS[x] for x in terms)):
                names += {f"Creative Commons Attribution {' '.join(order)} {version}" for order in (spelling, spelling[::-1])}
            yield from ((license, f"{opening} {{{name}}}") for opening in OPENINGS for name in names)
            if version:
                ending = "International" if version == "4.0" else "Unported"
                yield from ((license, f"{OPENINGS[-1]} {{{name}}} {ending} License") for name in names if "Attribution" in name)


def _choices() -> Iterator[tuple[str, str]]:
    """Names of both licenses of a choice, in either order."""
    for first, second in (CHOICE, CHOICE[::-1]):
        for opening in ("Licensed under", "Licensed under the", "Licensed under either of"):
            yield from ((" OR ".join(CHOICE), f"{opening} {{{a}}} or {{{b}}}") for a, b in product(NAMES[first], NAMES[second]))
        yield " OR ".join(CHOICE), f"{{SPDX-License-Identifier: {first} OR {second}}}"


@cache
def known_templates() -> dict[str, tuple[str, ...]]:
    """The wordings of each license: whole texts, notices for source files and statements of its name.

    A part in braces must occur word for word: it tells the license from others.
    """
    found: dict[str, list[str]] = {}
    for file in files("tidelog.llm").joinpath("license_texts").iterdir():
        found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text("utf-8"))
    named = ((license, f"{opening} {{{name}}}") for license, names in NAMES.items() for opening in OPENINGS for name in names)
    notices = ((license, text) for license, texts in NOTICES.items() for text in texts)
    for license, text in (*named, *notices, *_gnu(), *_creative_commons()):
        found.setdefault(license, []).append(text)
    for license, texts in found.items():
        if license != "All rights reserved":
            texts.append(f"{{SPDX-License-Identifier: {license}}}")
    for license, text in _choices():
        found.setdefault(license, []).append(text)
    return {license: tuple(texts) for license, texts in found.items()}


def _letters(text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Lower-case text with every run of letters and digits as a word: bytes, word starts, word ends."""
    data = text.encode("utf-8", "surrogatepass").lower()
    codes = np.frombuffer(data, np.uint8)
    word = np.concatenate(([False], (codes >= 97) & (codes <= 122) | (codes >= 48) & (codes <= 57) | (codes >= 128), [False]))
    edges = np.flatnonzero(word[1:] != word[:-1])
    return data, edges[::2], edges[1::2]


def _words(text: str) -> np.ndarray:
    return run_hashes(*_letters(text))


def winnow(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of a word sequence: the smallest hash of every window of ``WINNOW`` word pairs, and where it is."""
    if not len(words):
        return words, np.zeros(0, np.int64)
    count = max(1, len(words) - GRAM + 1)
    grams = words[:count] * np.uint64(3)
    for k in range(1, min(GRAM, len(words))):
        grams = (grams ^ words[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
    windows = np.lib.stride_tricks.sliding_window_view(grams, min(WINNOW, len(grams)))
    at = np.unique(np.arange(len(windows)) + windows.argmin(axis=1))
    return grams[at], at


def _in_order(template: Sequence[int], words: Sequence[int]) -> tuple[int, int]:
    """How many template words occur in order in ``words``, and the earliest place where so many are complete."""
    places: dict[int, list[int]] = {}
    for place in range(len(words) - 1, -1, -1):
        places.setdefault(words[place], []).append(place)
    # ends[k]: the earliest end of k + 1 words in order.
    ends: list[int] = []
    for word in template:
        for place in places.get(word, ()):
            at = bisect_left(ends, place)
            ends[at : at + 1] = [place]
    return len(ends), ends[-1] if ends else 0


def align(template: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Template words found in order in ``words``, with the first and last place used."""
    template, words = template.tolist(), words.tolist()
    count, last = _in_order(template, words)
    _, back = _in_order(template[::-1], words[last::-1])
    return count, last - back, last


class TemplateIndex:
    """An inverted index from fingerprint to template and place, and one from required words to templates."""

    def __init__(self, templates: Mapping[str, str | Sequence[str]]):
        self.templates: list[tuple[str, np.ndarray, list[tuple[int, ...]], int]] = []
        self.places: dict[int, list[tuple[int, int]]] = {}
        self.free: set[int] = set()
        self.required: dict[tuple[int, ...], list[int]] = {}
        for name, texts in templates.items():
            for text in [texts] if isinstance(texts, str) else texts:
                number, words = len(self.templates), _words(text)
                parts = [tuple(_words(x).tolist()) for x in re.findall(r"\{(.*?)\}", text, re.S)]
                grams, at = winnow(words)
                self.templates.append((name, words, parts, len(grams)))
                for gram, place in zip(grams.tolist(), at.tolist()):
                    self.places.setdefault(gram, []).append((number, place))
                for part in parts:
                    self.required.setdefault(part, []).append(number)
                if not parts:
                    self.free.add(number)
        self.lengths: dict[int, set[int]] = {}
        for part in self.required:
            self.lengths.setdefault(part[0], set()).add(len(part))
        self.grams = np.array(sorted(self.places), np.uint64)
        self.first = np.array(sorted(self.lengths), np.uint64)

    def _parts(self, words: np.ndarray) -> dict[tuple[int, ...], list[int]]:
        """Where each required part occurs."""
        found: dict[tuple[int, ...], list[int]] = {}
        for place in np.flatnonzero(_among(words, self.first)).tolist():
            for length in self.lengths[int(words[place])]:
                part = tuple(words[place : place + length].tolist())
                if part in self.required:
                    found.setdefault(part, []).append(place)
        return found

    def matches(self, text: str, coverage: float) -> list[tuple[str, float, int, int, str]]:
        """License, coverage, first and end character, and text of each statement; overlapping weaker ones are left out."""
        data, starts, ends = _letters(text)
        if not len(starts):
            return []
        words = run_hashes(data, starts, ends)
        parts = self._parts(words)
        possible = self.free | {number for part in parts for number in self.required[part] if all(x in parts for x in self.templates[number][2])}
        if not possible:
            return []
        grams, at = winnow(words)
        # Templates laid over the text where fingerprints agree; nearby places are the same candidate.
        candidates: dict[tuple[int, int], int] = {}
        for k in np.flatnonzero(_among(grams, self.grams)).tolist():
            for number, place in self.places[int(grams[k])]:
                if number in possible:
                    key = number, (int(at[k]) - place) // self._band(number)
                    candidates[key] = candidates.get(key, 0) + 1
        found = []
        # Statements found so far: first and end word, weight and template, under each stretch of the text that they touch.
        covered: dict[int, list[tuple[int, int, int, int]]] = {}
        # Long templates first: what lies within their statements cannot outweigh them.
        for (number, step), agreeing in sorted(candidates.items(), key=lambda x: (-len(self.templates[x[0][0]][1]), -x[1], x[0])):
            name, template, needed, prints = self.templates[number]
            band = self._band(number)
            # A long text agrees in many places, and chance agreement in a few of them is no candidate.
            if agreeing < prints // 8:
                continue
            begin = max(0, step * band)
            end = begin + len(template) + 2 * band
            if any(a <= begin and end <= b and len(template) <= weight for a, b, weight, _ in covered.get(begin // STRETCH, ())):
                continue
            # Most of a long template cannot fit in without the middle, so the same statement would be found again.
            middle = (begin + end) // 2
            if band > BAND and any(a <= middle < b and number == other for a, b, _, other in covered.get(middle // STRETCH, ())):
                continue
            if not all(_within(parts[part], begin, end - len(part)) for part in needed):
                continue
            count, first, last = align(template, words[begin:end])
            first, last = begin + first, begin + last
            if count >= coverage * len(template) and all(_within(parts[part], first, last + 1 - len(part)) for part in needed):
                # Words between those of the template count against it.
                weight = 2 * count - (last - first + 1)
                for stretch in range(first // STRETCH, last // STRETCH + 1):
                    covered.setdefault(stretch, []).append((first, last + 1, weight, number))
                found.append((weight, count / len(template), name, int(starts[first]), int(ends[last])))
        # Characters before each byte.
        before = np.append(0, np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))
        kept: list[tuple[int, int, str, float]] = []
        for _, share, name, start, end in sorted(found, key=lambda x: (-x[0], -x[1], x[3], x[2])):
            place = bisect_left(kept, (start,))
            if (not place or kept[place - 1][1] <= start) and (place == len(kept) or end <= kept[place][0]):
                insort(kept, (start, end, name, share))
        return [(name, share, int(before[start]), int(before[end]), text[before[start] : before[end]]) for start, end, name, share in kept]

    def _band(self, number: int) -> int:
        """How far words may shift within a statement."""
        return max(BAND, len(self.templates[number][1]) // 8)


def _within(places: list[int], first: int, last: int) -> bool:
    """Whether one of the rising ``places`` lies from ``first`` to ``last``."""
    at = bisect_left(places, first)
    return at < len(places) and places[at] <= last


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


@cache
def _known_index() -> TemplateIndex:
    return TemplateIndex(known_templates())


def license_statements(
    docs: DataFrame, templates: Mapping[str, str | Sequence[str]] | None = None, coverage: float = 0.8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per license statement: ``id, license, coverage, start_char, end_char, matched``.

    ``templates`` has one or more wordings per license, by default those of
    ``known_templates``. A statement covers at least the given share of a
    wording's words, in order, with few words between them, and has every part
    in braces word for word; of overlapping statements the one with most words,
    less those between them, counts. Documents without a statement, null and empty texts give no row.
    Case and punctuation do not matter.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = _known_index() if templates is None else TemplateIndex(templates)
        for batch in batches:
            rows = [(key, *match) for key, text in batch.itertuples(index=False) for match in index.matches(text, coverage)]
            yield pd.DataFrame(rows, columns=["id", "license", "coverage", "start_char", "end_char", "matched"])

    return docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")).mapInPandas(run, MATCHES)
