"""Licence texts and notices in documents, by Dice similarity over word pairs.

Texts and templates are compared as lower-case words without marks.  A template
can only match a run of words whose length lies within the bounds that the
similarity sets, and only where enough of its word pairs stand within such a run, in
any order; all other templates and places are pruned before any comparison.

Defined results: a null or empty text, or one without a licence, has an empty
list; a licence that occurs several times is listed at each place.  Where several
templates match, the one that explains most of the text is listed alone.
"""

from __future__ import annotations

import pkgutil
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockface.llm.common import WordCache, documents, with_fields

SIMILARITY = 0.8

WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
    "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. "
)
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met: 1. Redistributions of source code must retain the above copyright "
    "notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must "
    "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. "
)
GNU_HEADER = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General "
    "Public License as published by the Free Software Foundation, either version {2} of the License, or (at your "
    "option) any later version."
)
GNU_NOTICE = "This work is licensed under the GNU {}General Public License, version {}."
# Licences whose whole text is a file beside this module.
WHOLE = (
    "Apache-2.0", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0",
    "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0",
)
# The section in which the terms of AGPL-3.0 differ from those of GPL-3.0.
AGPL_SECTION = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must
prominently offer all users interacting with it remotely through a computer network (if your version supports such
interaction) an opportunity to receive the Corresponding Source of your version by providing access to the
Corresponding Source from a network server at no charge, through some standard or customary means of facilitating
copying of software. This Corresponding Source shall include the Corresponding Source for any work covered by
version 3 of the GNU General Public License that is incorporated pursuant to the following paragraph.
Notwithstanding any other provision of this License, you have permission to link or combine any covered work with a
work licensed under version 3 of the GNU General Public License into a single combined work, and to convey the
resulting work. The terms of this License will continue to apply to the part which is the covered work, but the work
with which it is combined will remain governed by version 3 of the GNU General Public License.
"""


def whole_texts() -> dict[str, str]:
    texts = {n: pkgutil.get_data(__package__, f"licence_texts/{n}.txt").decode() for n in WHOLE}
    terms = texts["GPL-3.0"][texts["GPL-3.0"].index("TERMS AND CONDITIONS") :]
    terms = terms[: terms.index("END OF TERMS AND CONDITIONS")]
    affero = terms.replace("version 3 of the GNU General", "version 3 of the GNU Affero General")
    start, end = affero.index("13. Use with the GNU Affero"), affero.index("14. Revised Versions")
    head, tail = affero[:start], affero[end:].replace("GNU General Public", "GNU Affero General Public")
    return texts | {"AGPL-3.0": head + AGPL_SECTION + tail}


# Licence name and form -> text.
TEMPLATES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including '
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
    "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
    "following conditions: The above copyright notice and this permission notice shall be included in all "
    "copies or substantial portions of the Software. " + WARRANTY + "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT "
    "HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE "
    "SOFTWARE.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "BSD-2-Clause": BSD_CONDITIONS,
    "BSD-3-Clause": BSD_CONDITIONS + "3. Neither the name of the copyright holder nor the names of its "
    "contributors may be used to endorse or promote products derived from this software without specific prior "
    "written permission.",
    "Apache-2.0 header": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
    "file except in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0",
    "GPL-2.0 header": GNU_HEADER.format("program", "", 2),
    "LGPL-2.1 header": GNU_HEADER.format("library", "Lesser ", 2.1),
    "LGPL-3.0 header": GNU_HEADER.format("library", "Lesser ", 3),
    "AGPL-3.0 header": GNU_HEADER.format("program", "Affero ", 3),
    "MPL-2.0 header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy "
    "of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "GPL-3.0 header": GNU_HEADER.format("program", "", 3),
    "Unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
    "modify, publish, use, compile, sell, or distribute this software, either in source code form or as a "
    "compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    "MIT notice": "Released under the MIT License.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "GPL-2.0 notice": GNU_NOTICE.format("", 2),
    "GPL-3.0 notice": GNU_NOTICE.format("", 3),
    "LGPL-2.1 notice": GNU_NOTICE.format("Lesser ", 2.1),
    "LGPL-3.0 notice": GNU_NOTICE.format("Lesser ", 3),
    "AGPL-3.0 notice": GNU_NOTICE.format("Affero ", 3),
    "MPL-2.0 notice": "Licensed under the Mozilla Public License, Version 2.0.",
    "BSD-2-Clause notice": "Licensed under the BSD 2-Clause License.",
    "BSD-3-Clause notice": "Licensed under the BSD 3-Clause License.",
    "CC-BY-SA-4.0 notice": "Licensed under CC BY-SA 4.0.",
    "CC-BY-ND-4.0 notice": "Licensed under CC BY-ND 4.0.",
    "CC-BY-NC-SA-4.0 notice": "Licensed under CC BY-NC-SA 4.0.",
    "CC-BY-NC-ND-4.0 notice": "Licensed under CC BY-NC-ND 4.0.",
    "CC0-1.0 notice": "Released under CC0 1.0.",
    "CC-BY-4.0 notice": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "Rights reserved notice": "All rights reserved.",
} | whole_texts()

FOUND = "array<struct<licence:string,first_word:int,words:int,similarity:double>>"
_MARKS = re.compile(r"[\W_]+")


def normal(word: str) -> str:
    return _MARKS.sub("", word.lower())


def apart(runs: list[tuple]) -> list[tuple]:
    """Those of ``runs`` (weight, first, last, ...) that do not overlap and weigh most together."""
    runs = sorted(runs, key=lambda r: (r[2], -r[1]))
    ends = [r[2] for r in runs]
    before = [bisect_left(ends, r[1]) for r in runs]
    total = [0.0]
    for run, k in zip(runs, before):
        total.append(max(total[-1], run[0] + total[k]))
    taken, k = [], len(runs)
    while k:
        if total[k] == total[k - 1]:
            k -= 1
        else:
            taken.append(runs[k - 1])
            k = before[k - 1]
    return taken


class Scanner:
    """Compares texts with licence templates."""

    def __init__(self, templates: dict[str, str] | None = None, similarity: float = SIMILARITY):
        self.similarity = similarity
        texts = {n: [w for w in map(normal, t.split()) if w] for n, t in (templates or TEMPLATES).items()}
        numbers: dict[str, int] = {}
        for word in (w for ws in texts.values() for w in ws):
            numbers.setdefault(word, len(numbers) + 1)
        self._base = len(numbers) + 1
        # -1: only marks, no word at all; 0: a word that no template holds.
        self._number = WordCache(lambda w: numbers.get(n, 0) if (n := normal(w)) else -1)
        self.pairs = {
            n: np.array([numbers[a] * self._base + numbers[b] for a, b in zip(ws, ws[1:])])
            for n, ws in texts.items()
            if len(ws) > 1
        }
        self._known = np.unique(np.concatenate(list(self.pairs.values())))
        # How often each template (column) has each known pair (row).
        self._times = np.zeros((len(self._known), len(self.pairs)), np.int32)
        for k, own in enumerate(self.pairs.values()):
            np.add.at(self._times[:, k], np.searchsorted(self._known, own), 1)
        self._held = self._times > 0
        self._names = list(self.pairs)
        self._sizes = np.array([len(own) for own in self.pairs.values()])
        self._least = np.ceil(similarity / (2 - similarity) * self._sizes - 1e-9)

    def _runs(self, places: np.ndarray, terms: np.ndarray, times: np.ndarray, size: int) -> list[tuple]:
        """Runs of word pairs like a template of ``size`` pairs: weight, first and last pair, similarity.

        The template's pairs stand at ``places``; ``times`` tells how often it has each of ``terms``.
        Of each possible beginning, the end that gives the greatest similarity is taken.
        """
        least = int(np.ceil(self.similarity / (2 - self.similarity) * size - 1e-9))
        most = int((2 - self.similarity) / self.similarity * size + 1e-9)
        if len(places) < least:
            return []
        # A pair counts in a run if fewer than ``times`` equal ones come before it there.
        order = np.argsort(terms, kind="stable")
        earlier = np.full(len(terms), -1)
        allowed = times[terms[order]]
        back = np.arange(len(terms)) - allowed
        same = (back >= 0) & (terms[order[np.maximum(back, 0)]] == terms[order])
        earlier[order[same]] = order[back[same]]
        begins = np.zeros(len(places), bool)
        begins[: len(places) - least + 1] = places[least - 1 :] - places[: len(places) - least + 1] < most
        # A run grows more alike by a pair right before it, unless that one is surplus.
        surplus = np.bincount(terms, minlength=len(times))[terms] > times[terms]
        begins[1:] &= (places[1:] != places[:-1] + 1) | surplus[:-1]
        found = []
        for i in np.flatnonzero(begins).tolist():
            end = int(np.searchsorted(places, places[i] + most))
            shared = np.cumsum(earlier[i:end] < i)
            alike = 2 * shared / (size + places[i:end] - places[i] + 1)
            j = int(np.argmax(alike))
            if alike[j] >= self.similarity - 1e-9:
                found.append((float(shared[j] * alike[j]), int(places[i]), int(places[i + j]), float(alike[j])))
        return found

    def __call__(self, text: str | None) -> list[tuple[str, int, int, float]]:
        raw = (text or "").split()
        numbers = np.fromiter(map(self._number.__getitem__, raw), dtype=np.int64, count=len(raw))
        places = np.flatnonzero(numbers >= 0)
        numbers = numbers[places]
        both = (numbers[:-1] > 0) & (numbers[1:] > 0)
        pairs = np.where(both, numbers[:-1] * self._base + numbers[1:], 0)
        hits = np.flatnonzero(both)
        terms = np.minimum(np.searchsorted(self._known, pairs[hits]), len(self._known) - 1)
        same = self._known[terms] == pairs[hits]
        hits, terms = hits[same], terms[same]
        found = []
        if not len(hits):
            return found
        held = self._held[terms].sum(0, dtype=np.int32)
        runs = []
        for k in np.flatnonzero(held >= self._least).tolist():
            mine = self._held[terms, k]
            own = self._runs(hits[mine], terms[mine], self._times[:, k], int(self._sizes[k]))
            runs += [(*run, self._names[k]) for run in own]
        for _, first, last, alike, name in apart(runs):
            found.append((name, int(places[first]), int(places[last + 1] - places[first] + 1), alike))
        return sorted(found, key=lambda f: (f[1], -f[2]))


def scan(docs: DataFrame, templates: dict[str, str] | None = None, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, plus the list ``licences`` (replacing a column so named)."""
    kept = [c for c in docs.columns if c not in (text, "licences")]
    source = docs.select(*kept, F.col(text).alias("_text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = Scanner(templates)
        keys = ("licence", "first_word", "words", "similarity")
        for batch in batches:
            found = [[dict(zip(keys, f)) for f in find(t)] for t in batch.pop("_text")]
            yield batch.assign(licences=found)

    return source.mapInPandas(run, with_fields(docs.select(*kept).schema, f"licences {FOUND}"))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences found in every document."""
    return scan(documents(spark, base_dir).select("doc_id", "text"))
