"""Licence notices found in texts by patience alignment.

A template and a stretch of text are aligned on the words that occur once in both: the
longest run of them that keeps the order anchors the alignment, and the gaps between
anchors are aligned the same way. Coverage is the share of the template's words that find
their counterpart.

Relatives such as the GPL and the LGPL differ in a word or two. The words that tell them
apart are marked in the template and must stand in the text unbroken, so they also lead to
the places worth aligning. In a template without marks, if at most a fifth of it may be
missing, one of any larger set of its words must be there; the longest words serve as that
set, since they are rare elsewhere.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from postflow.llm.text_runs import byte_set, code_of, find_words, text_slices, word_codes

MATCHES = "array<struct<license:string,coverage:double,start:int,end:int>>"
_WORD = byte_set(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))

#: Full texts of short licences, the openings of long ones and the notices put into files,
#: by SPDX identifier. What tells a licence from its relatives stands in braces.
_TEXTS = {
    "MIT": ["{Permission is hereby granted, free of charge, to any person obtaining a copy of this software} and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, {subject to the following conditions}:"],
    "MIT-0": ["{Permission is hereby granted, free of charge, to any person obtaining a copy of this software} and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished {to do so. THE SOFTWARE IS PROVIDED}"],
    "BSL-1.0": ["{Permission is hereby granted, free of charge, to any person or organization} obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software"],
    "ISC": ["{Permission to use, copy, modify, and/or distribute this software} for any purpose with or without fee is hereby granted, {provided that the above copyright notice} and this permission notice appear in all copies.", "{Permission to use, copy, modify, and distribute this software} for any purpose with or without fee is hereby granted, {provided that the above copyright notice} and this permission notice appear in all copies."],
    "0BSD": ["{Permission to use, copy, modify, and/or distribute this software} for any purpose with or without fee is {hereby granted. THE SOFTWARE IS PROVIDED}"],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. {In no event will the authors be held liable} for any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions"],
    "Unlicense": ["{This is free and unencumbered software released into the public domain}. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."],
    "Apache-2.0": [
        "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "{Apache License Version 2.0, January 2004} http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL was not distributed with this file, You can obtain one at",
        "{Mozilla Public License Version 2.0} 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software.",
    ],
    "MPL-1.1": ["The contents of this file are subject to the {Mozilla Public License Version 1.1} (the \"License\"); you may not use this file except in compliance with the License."],
    "CC0-1.0": ["{CC0 1.0 Universal}", "{creativecommons.org/publicdomain/zero/1.0}"],
}
_CONDITIONS = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
_CLAUSES = f"{_CONDITIONS} 1. {{Redistributions of source code must retain the}} above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the"
_TEXTS |= {
    "BSD-2-Clause": [f"{_CLAUSES} {{distribution. THIS SOFTWARE IS PROVIDED}}"],
    "BSD-3-Clause": [f"{_CLAUSES} distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to {{endorse or promote products}} derived from this software without specific prior written permission."],
    "BSD-4-Clause": [f"{_CLAUSES} distribution. 3. {{All advertising materials}} mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the organization. 4. Neither the name of the copyright holder nor the names of its contributors may be used to {{endorse or promote products}} derived from this software without specific prior written permission."],
    # The family, where the clauses are missing.
    "BSD": [_CONDITIONS.replace("Redistribution and use in source and binary forms", "{Redistribution and use in source and binary forms}")],
}
#: Names that a statement such as "released under ..." gives a licence.
_NAMES = {
    "MIT": ["MIT License"], "MIT-0": ["MIT No Attribution License", "MIT-0"], "ISC": ["ISC License"], "Zlib": ["zlib License"], "0BSD": ["Zero-Clause BSD License", "0BSD"],
    "BSL-1.0": ["Boost Software License"], "Unlicense": ["Unlicense"], "CC0-1.0": ["CC0", "CC0 1.0"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache-2.0"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License, version 1.1", "MPL 1.1"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License, version 2.0", "EPL 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, version 1.0", "EPL 1.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"], "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"],
    "BSD": ["BSD License"], "Artistic-2.0": ["Artistic License 2.0", "Artistic License, version 2.0"],
    "GFDL-1.2": ["GNU Free Documentation License, version 1.2"], "GFDL-1.3": ["GNU Free Documentation License, version 1.3"],
}
for _short, _kind, _versions in (("GPL", "", "1 2 3"), ("LGPL", "Lesser ", "2.1 3"), ("LGPL", "Library ", "2"), ("AGPL", "Affero ", "3")):
    _full = f"GNU {_kind}General Public License"
    # Without a version only the family is known.
    _NAMES.setdefault(_short, []).extend([_full, f"GNU {_short}", _short])
    for _version in _versions.split():
        _id = f"{_short}-{_version}" + ("" if "." in _version else ".0")
        _NAMES[_id] = [f"{between}{_version}" for between in (f"{_full}, version ", f"{_full} v", f"{_full} ", f"GNU {_short} version ", f"GNU {_short} v", f"GNU {_short}v", f"{_short} version ", f"{_short} v", f"{_short}v", f"{_short} ")]
        _TEXTS[_id] = [
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {{{_full}}} as published by the Free Software Foundation, either {{version {_version} of}} the License, or (at your option) any later version.",
            f"{{{_full} Version {_version}}}, Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.",
        ]
for _id, _full in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _long = [f"Creative Commons {x} {_version}" for x in {_full, _full.replace("Derivatives", "Derivs")}]
        _NAMES[f"CC-{_id}-{_version}"] = [f"CC {_id} {_version}", *_long, *(f"{x} {y} License" for x in _long for y in ("International", "Unported"))]
        _TEXTS[f"CC-{_id}-{_version}"] = [f"{{creativecommons.org/licenses/{_id}/{_version}}}"]
_STATEMENTS = ("under {%s}", "Released under the {%s}", "Licensed under the {%s}", "Licensed under {%s}", "This work is licensed under a {%s}", "This work is licensed under the {%s}", "under the terms of the {%s}")
#: Notices by which works name their licence, by SPDX identifier or family.
NOTICES = {
    name: [*_TEXTS.get(name, []), *(s % n for n in _NAMES.get(name, []) for s in _STATEMENTS), f"{{SPDX-License-Identifier: {name}}}"]
    for name in {**_TEXTS, **_NAMES}
}
#: Words in the names of many licences; a rarer word leads to a notice faster.
_COMMON = set("license version general public the of to and in this software is provided".split())


class Notice(NamedTuple):
    """A notice's words, and the ranges of them that must stand in the text unbroken."""

    license: str
    words: list[int]
    fixed: list[tuple[int, int]]


def align(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Pairs (text place, template place) of equal words, both rising."""
    found, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        places = {w: i for i, w in enumerate(text[a:b], a) if here[w] == 1 and there[w] == 1}
        anchors = [(places[w], j) for j, w in enumerate(template[c:d], c) if w in places]
        # Longest rising subsequence: ends[k] is the smallest end of one of length k + 1.
        ends: list[int] = []
        last: list[int] = []
        back: list[int] = []
        for n, (i, _) in enumerate(anchors):
            k = bisect_left(ends, i)
            back.append(last[k - 1] if k else -1)
            ends[k : k + 1] = [i]
            last[k : k + 1] = [n]
        chain, n = [], last[-1] if last else -1
        while n >= 0:
            chain.append(anchors[n])
            n = back[n]
        for i, j in chain:
            found.append((i, j))
            todo.append((i + 1, b, j + 1, d))
            b, d = i, j
        if chain:
            todo.append((a, b, c, d))
    return sorted(found)


def _index(notices: dict[str, list[str]], min_coverage: float) -> dict[int, list[tuple[Notice, int]]]:
    """Notices by the words that lead to them, with the word's place in the notice."""
    index: dict[int, list[tuple[Notice, int]]] = {}
    codes: dict[str, int] = {}
    for name, texts in notices.items():
        for text in texts:
            spelled, fixed = [], []
            for n, part in enumerate(re.split(r"[{}]", text)):
                more = re.findall(r"[^\W_]+", part.lower())
                if n % 2:
                    fixed.append((len(spelled), len(spelled) + len(more)))
                spelled += more
            words = [codes.get(w) or codes.setdefault(w, code_of(w)) for w in spelled]
            notice = Notice(name, words, fixed)
            if fixed:
                leads = [max(range(*fixed[0]), key=lambda n: (spelled[n] not in _COMMON, len(spelled[n])))]
            else:
                # More words than may be missing: a match holds one of them. Rare ones first.
                rest, key = int(len(words) * (1 - min_coverage) + 1e-9) + 1, set()
                for n in sorted(range(len(words)), key=lambda n: (-len(spelled[n]), n)):
                    key.add(words[n])
                    if sum(w in key for w in words) >= rest:
                        break
                leads = [n for n, w in enumerate(words) if w in key]
            for n in leads:
                index.setdefault(words[n], []).append((notice, n))
    return index


def find_licenses(text: Column | str, notices: dict[str, list[str]] | None = None, min_coverage: float = 0.8) -> Column:
    """The licences named in a text: `license`, `coverage` and where the notice stands,
    from `start` to `end` (exclusive) in code points. Per licence only the best-covered
    place is given, the first of equals; of notices that claim the same words, the one that
    finds most of its words there. Words of a notice in braces must all stand in the text, side by
    side. Case and punctuation do not count. A null or empty text names none.
    """
    index = _index(notices or NOTICES, min_coverage)
    wanted = np.sort(np.array(list(index), np.uint64))

    def best_matches(codes: list[int], hits: list[int]) -> dict[str, tuple[float, int, int]]:
        matches, done = set(), set()
        for hit in hits:
            for notice, at in index[codes[hit]]:
                name, words, fixed = notice
                begin = hit - at
                if fixed:
                    a, b = fixed[0]
                    if begin + a < 0 or codes[begin + a : begin + b] != words[a:b]:
                        continue
                elif (id(notice), begin) in done:
                    continue
                done.add((id(notice), begin))
                slack = len(words) // 4 + 1
                low, high = max(0, begin - slack), max(0, begin + len(words) + slack)
                if fixed:
                    pairs = [(low + i, j) for i, j in align(codes[low : begin + a], words[:a])]
                    pairs += [(begin + j, j) for j in range(a, b)]
                    pairs += [(begin + b + i, b + j) for i, j in align(codes[begin + b : high], words[b:])]
                else:
                    pairs = [(low + i, j) for i, j in align(codes[low:high], words)]
                if not pairs or len(pairs) < min_coverage * len(words) - 1e-9:
                    continue
                place = {j: i for i, j in pairs}
                if all(place.get(n, -1) == place.get(a, -1) + n - a >= 0 for a, b in fixed for n in range(a, b)):
                    matches.add((-len(pairs), -len(pairs) / len(words), pairs[0][0], pairs[-1][0], name))
        # Notices of relatives share many words: these belong to the one that explains most.
        taken: list[tuple[int, int, float, str]] = []
        for _, coverage, start, end, name in sorted(matches):
            n = bisect_left(taken, (start,))
            if (n == 0 or taken[n - 1][1] < start) and (n == len(taken) or taken[n][0] > end):
                taken.insert(n, (start, end, -coverage, name))
        best: dict[str, tuple[float, int, int]] = {}
        for start, end, coverage, name in taken:
            if name not in best or coverage > best[name][0]:
                best[name] = (coverage, start, end)
        return best

    @F.arrow_udf(MATCHES)
    def scan(column: pa.Array) -> pa.Array:
        out: list[list[dict]] = []
        for texts in text_slices(column):
            words = find_words(texts, _WORD)
            codes = word_codes(texts, words, lower=True)
            place = np.minimum(np.searchsorted(wanted, codes), len(wanted) - 1)
            hits = np.flatnonzero(wanted[place] == codes)
            first = np.searchsorted(hits, words.bounds)
            for d in range(len(texts.offsets) - 1):
                found = []
                if first[d] < first[d + 1]:
                    a, b = words.bounds[d], words.bounds[d + 1]
                    begin = texts.offsets[d]
                    for name, (coverage, i, j) in best_matches(codes[a:b].tolist(), (hits[first[d] : first[d + 1]] - a).tolist()).items():
                        start, end = (int(np.count_nonzero((texts.data[begin:x] & 0xC0) != 0x80)) for x in (words.starts[a + i], words.ends[a + j]))
                        found.append({"license": name, "coverage": coverage, "start": start, "end": end})
                out.append(found)
        kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array(out, kind)

    return scan(text)
