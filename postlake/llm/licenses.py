"""Finds licence notices in text by conditional compression and exact wording.

Around each mention of licence vocabulary, as much text as a template is long is
compressed plainly and with the template as a raw dictionary. Templates are ranked
by what they save, and confirmed in that order: the words are lined up with the
template, and few may be missing or added, none of them a name or a version.
"""

from __future__ import annotations

import functools
import re
from bisect import bisect
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from postlake.llm.common import documents, map_rows

# Licence notices as their publishers word them.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0/header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License."),
    "MIT": "Released under the MIT License.",
    "MIT/text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."),
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met:",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    **{f"{name}/header": (
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General "
        f"Public License as published by the Free Software Foundation, either version {version} of the License, or (at your "
        "option) any later version.")
       for name, work, kind, version in [("GPL-3.0", "program", "", "3"), ("GPL-2.0", "program", "", "2"),
                                         ("LGPL-3.0", "library", "Lesser ", "3"), ("LGPL-2.1", "library", "Lesser ", "2.1"),
                                         ("AGPL-3.0", "program", "Affero ", "3")]},
    "ISC/text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."),
    "CC-BY-3.0": "Licensed under CC BY 3.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring "
               "rights to this work. CC0 1.0 Universal, public domain dedication.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
# Lines that only name a licence by its identifier.
TEMPLATES |= {f"{name}/identifier{end}": f"SPDX-License-Identifier: {name}{end}"
              for name in [*dict.fromkeys(n.split("/")[0] for n in TEMPLATES), "ISC", "BSD-2-Clause"]
              for end in (["", "-only", "-or-later"] if "GPL" in name else [""])}
HINT = re.compile(r"(?i)licen[sc]e|redistribut|hereby\W+granted|copyright\W+and\W+related|public\W+domain|endorse\W+or\W+promote")
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
# Words that tell one licence from another. None may be added or missing.
DECIDING = re.compile(r"[0-9.]+|cc0?|by-.*|mit|isc|apache|mozilla|lesser|affero")
# Share of wording that may differ from the template, and bytes it must save.
MOST_DIFFERENT = 0.2
LEAST_SAVED = 4


@functools.lru_cache(maxsize=1)
def _compressors() -> dict:
    import zstandard as zstd

    raw = {name: zstd.ZstdCompressionDict(text.encode(), dict_type=zstd.DICT_TYPE_RAWCONTENT)
           for name, text in TEMPLATES.items()}
    return {None: zstd.ZstdCompressor(level=3), **{name: zstd.ZstdCompressor(level=3, dict_data=d) for name, d in raw.items()}}


@functools.lru_cache(maxsize=None)
def _template_words(name: str) -> list[str]:
    return [w.lower() for w in WORD.findall(TEMPLATES[name])]


def wordings(name: str, words: list[str]) -> list[tuple[int, int, list[str], list[str]]]:
    """Every place where ``words`` have the template's wording: first word and
    the one after the last, the template's words it lacks and those it adds."""
    known = _template_words(name)
    ids = {w: i for i, w in enumerate(known)}
    text = np.array([ids.get(w, -1) for w in words])
    at = np.arange(len(words) + 1)
    # Row i: fewest differences between the template's first i words and words that end at each place.
    rows = [np.zeros(len(words) + 1, np.int64)]
    for w in known:
        row = rows[-1] + 1
        row[1:] = np.where(text == ids[w], rows[-1][:-1], row[1:])
        rows.append(np.minimum.accumulate(row - at) + at)
    fits = np.flatnonzero(rows[-1] <= MOST_DIFFERENT * len(known))
    found = []
    for ends in np.split(fits, np.flatnonzero(np.diff(fits) > 1) + 1) if len(fits) else []:
        i, j = len(known), int(ends[np.argmin(rows[-1][ends])])
        end, missing, added = j, [], []
        while i:
            if j and words[j - 1] == known[i - 1]:
                i, j = i - 1, j - 1
            elif rows[i][j] == rows[i - 1][j] + 1:
                i -= 1
                missing.append(known[i])
            else:
                j -= 1
                added.append(words[j])
        found.append((j, end, missing[::-1], added[::-1]))
    return found


def ranked(text: str, places: np.ndarray, at: int) -> list[tuple[int, str, int, int]]:
    """What each template saves on the text around word ``at``, the most first:
    ``saved, template``, first word and the one after the last. Texts are cut to
    the template's reach, or a short notice would not stand out."""
    pack, found, plain = _compressors(), [], {}
    for name in TEMPLATES:
        reach = int((1 + MOST_DIFFERENT) * len(_template_words(name)))
        first, last = max(0, at - reach), min(len(places), at + reach + 1)
        if (first, last) not in plain:
            raw = text[places[first, 0]:places[last - 1, 1]].encode("utf-8", "surrogatepass")
            plain[first, last] = raw, len(pack[None].compress(raw))
        raw, size = plain[first, last]
        saved = size - len(pack[name].compress(raw))
        if saved >= LEAST_SAVED:
            found.append((saved, name, first, last))
    return sorted(found, reverse=True)


def confirmed(name: str, missing: list[str], added: list[str]) -> bool:
    """Whether the differences leave the licence beyond doubt."""
    named = "by" in missing and name.startswith("CC-")
    return not named and not any(DECIDING.fullmatch(w) for w in missing + added)


def notices(text: str) -> list[tuple]:
    """``start, end, license, saved, missing, added`` of all notices in a text.

    Where several templates are confirmed on the same words, the one that saves
    most wins; the full notice of a licence beats the line that opens it."""
    hints = [h.start() for h in HINT.finditer(text)]
    if not hints:
        return []
    places = np.fromiter((p for w in WORD.finditer(text) for p in w.span()), np.int64).reshape(-1, 2)
    found = set()
    for at in np.unique(np.maximum(np.searchsorted(places[:, 0], hints, "right") - 1, 0)).tolist():
        for saved, name, first, last in ranked(text, places, at):
            words = [text[a:b].lower() for a, b in places[first:last].tolist()]
            for begin, end, missing, added in wordings(name, words):
                if confirmed(name, missing, added):
                    start, stop = int(places[first + begin, 0]), int(places[first + end - 1, 1])
                    found.add((-saved, start, stop, name.split("/")[0], tuple(missing), tuple(added)))
    taken: list[tuple] = []
    for saved, start, stop, *rest in sorted(found):
        notice = (start, stop, rest[0], -saved, list(rest[1]), list(rest[2]))
        k = bisect(taken, notice)
        if (not k or taken[k - 1][1] <= start) and (k == len(taken) or stop <= taken[k][0]):
            taken.insert(k, notice)
    return taken


def scan(docs: DataFrame) -> DataFrame:
    """One row per licence notice in the whole text of each document:
    ``doc_id, start, end`` (code points, end exclusive), ``license``,
    ``saved_bytes`` and the ``missing`` and ``added`` words. Documents without
    a notice, with a null or an empty text give no row, nor does an empty table;
    repeated rows are reported each for itself."""
    def rows(batches: Iterator[dict]):
        for b in batches:
            out = []
            for doc_id, text in zip(b["doc_id"], b["text"], strict=True):
                out += [(doc_id, *notice) for notice in notices(text)]
            if out:
                yield tuple(zip(*out, strict=True))

    return map_rows(documents(docs), "doc_id long, start long, end long, license string, saved_bytes long, "
                                     "missing array<string>, added array<string>", rows)
