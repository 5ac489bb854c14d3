"""License notices in documents, found by MinHash and verified word by word.

Overlapping windows of every text get MinHash signatures over their pairs of
neighbouring words; windows that agree with a window of a known notice in any
band retrieve it.  With ten bands of two, a window that shares 80% of its pairs
is retrieved with a probability of 99.996%.  A notice is reported where the text
there holds enough of its word pairs, counted exactly.  Punctuation around words
and comment marks between them play no part.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import columns_of, in_tasks
from marquee.llm.words import Windows, mix, word_edges, word_hashes

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met")
_BSD_TERMS = _BSD + (
    ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the ")
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "

#: Notices by SPDX identifier: short forms, file headers and the beginnings of whole license texts.  What stands in
#: braces tells a license from its versions and variants: a text without it does not have the notice.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the {Apache License, Version 2.0}.",
        "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in "
        "compliance with the License.",
        "{Apache License Version 2.0, January 2004}",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    # The opening alone, which both licenses share, counts as the more common one.
    "BSD-3-Clause": [_BSD, _BSD_TERMS + "distribution. 3. {Neither the name} of", "Licensed under the {BSD 3-Clause} License."],
    "BSD-2-Clause": [_BSD_TERMS + "{distribution. THIS SOFTWARE} IS PROVIDED BY", "Licensed under the {BSD 2-Clause} License."],
    "ISC": [_ISC + "hereby {granted, provided that} the above copyright notice and this permission notice appear in all copies.",
            "Licensed under the {ISC License}."],
    "0BSD": [_ISC + "hereby {granted. THE SOFTWARE} IS PROVIDED \"AS IS\""],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software."],
    "BSL-1.0": ["Distributed under the {Boost Software License, Version 1.0}."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}.",
                "{Mozilla Public License Version 2.0} 1. Definitions"],
    "EPL-1.0": ["This program and the accompanying materials are made available under the terms of the {Eclipse Public License v1.0}",
                "{Eclipse Public License - v 1.0} THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the {Eclipse Public License " + v
                for v in ("2.0}", "v2.0}", "v. 2.0}")]
    + ["{Eclipse Public License - v 2.0} THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE"],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0."],
}
for _short, _long in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                      "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    NOTICES[f"CC-{_short}-4.0"] = [f"This work is licensed under a Creative {{Commons {_long} 4.0}} International License.",
                                   f"Licensed under {{CC {_short} 4.0}}."]
for _short, _kind, _version, _date in (
        ("GPL-2.0", "General", "2", "June 1991"), ("GPL-3.0", "General", "3", "29 June 2007"), ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
        ("LGPL-3.0", "Lesser General", "3", "29 June 2007"), ("AGPL-3.0", "Affero General", "3", "19 November 2007")):
    _terms = (f"free software: you can redistribute it and/or modify it under the terms of the {{GNU {_kind} Public License}} as published by "
              f"the Free Software Foundation, either {{version {_version} of the License")
    NOTICES[f"{_short}-only"] = [
        f"This work is licensed under the {{GNU {_kind} Public License, version {_version}}}.",
        f"under the terms of the {{GNU {_kind} Public License version {_version}}} as published by the Free Software Foundation",
        f"This program is {_terms}}}",
        f"{{GNU {_kind} Public License Version {_version}, {_date}}}",
    ]
    NOTICES[f"{_short}-or-later"] = [f"This program is {_terms}, or (at your option) any later version}}."]

BANDS, ROWS = 10, 2
#: Words of a window; a notice is retrieved by windows of the largest size that fits it.
SIZES = (12, 4)
_FUNCTIONS = (np.random.RandomState(11).randint(0, 2**62, BANDS * ROWS).astype(np.uint64) * np.uint64(2) + np.uint64(1))[:, None]


_BYTES = np.arange(256)
#: Bytes that are neither white space nor ASCII punctuation.
_SOLID = (_BYTES >= 128) | np.isin(_BYTES, list(range(48, 58)) + list(range(65, 91)) + list(range(97, 123))) | (_BYTES < 9) | ((_BYTES > 13) & (_BYTES < 32))


def _bare_pairs(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of neighbouring words without the punctuation at their edges, and each such word's place among all words."""
    data = np.frombuffer(text.replace(b"\xe2\x80\x9c", b'\"\"\"').replace(b"\xe2\x80\x9d", b'\"\"\"'), np.uint8)
    solid, (first, end) = np.flatnonzero(_SOLID[data]), word_edges(text)
    low, high = np.searchsorted(solid, first), np.searchsorted(solid, end)
    where = np.flatnonzero(high > low)
    border = np.zeros(len(data) + 1, np.int8)
    border[solid[low[where]]], border[solid[high[where] - 1] + 1] = 1, -1
    bare = np.where(np.cumsum(border[:-1], dtype=np.int8) > 0, data, np.uint8(32))
    return Windows(word_hashes(bare.tobytes(), fold_case=True)).runs(2), where


def band_keys(pairs: np.ndarray, size: int) -> np.ndarray:
    """Keys (bands x windows) of every window of `size` words, by running minima of doubling width."""
    least, width = (pairs * _FUNCTIONS) >> np.uint64(32), 1
    while width * 2 <= size - 1:
        least, width = np.minimum(least[:, :-width], least[:, width:]), width * 2
    if width < size - 1:
        rest = size - 1 - width
        least = np.minimum(least[:, :-rest], least[:, rest:])
    keys = least[::ROWS]
    for row in range(1, ROWS):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + least[row::ROWS]
    return mix(keys + np.arange(BANDS, dtype=np.uint64)[:, None])


class Templates:
    """Notices with the band keys of their windows."""

    def __init__(self, notices: dict[str, list[str]]):
        self.pairs = [(name, _bare_pairs(t.encode())[0]) for name, texts in notices.items() for t in texts]
        self.needed = [np.concatenate([np.empty(0, np.uint64), *[_bare_pairs(part.encode())[0] for part in re.findall("{(.*?)}", t)]])
                       for texts in notices.values() for t in texts]
        self.by_key: dict[int, dict[int, list[tuple[int, int]]]] = {s: defaultdict(list) for s in SIZES}
        for number, (_, pairs) in enumerate(self.pairs):
            size = next((s for s in SIZES if len(pairs) + 1 >= s), SIZES[-1])
            for (_, at), key in np.ndenumerate(band_keys(pairs, size)):
                self.by_key[size][int(key)].append((number, at))
        self.marked = {}
        for size, keys in self.by_key.items():
            self.marked[size] = np.zeros(1 << 20, bool)
            self.marked[size][[k >> 44 for k in keys]] = True

    def find(self, text: bytes, least: float) -> list[tuple[str, int, int, float]]:
        """(name, first word, words, share of the notice's word pairs there), that with most words in common where notices overlap."""
        (pairs, where), places = _bare_pairs(text), set()
        for size, by_key in self.by_key.items():
            if len(pairs) + 1 < size:
                continue
            keys = band_keys(pairs, size)
            band, at = np.nonzero(self.marked[size][keys >> np.uint64(44)])
            for key, place in zip(keys[band, at].tolist(), at.tolist()):
                places.update((number, max(0, place - offset)) for number, offset in by_key.get(key, ()))
        found = []
        present = set(pairs.tolist()) if places else set()
        possible = {number for number in {p[0] for p in places} if present.issuperset(self.needed[number].tolist())}
        for number, start in places:
            if number not in possible:
                continue
            name, wanted = self.pairs[number]
            share = float(np.isin(wanted, pairs[start:start + len(wanted)]).mean())
            # Words that a text adds, such as list numbers, can move the needed ones beyond the notice's length.
            if share >= least and np.isin(self.needed[number], pairs[start:start + len(wanted) + len(wanted) // 8]).all():
                last = min(start + len(wanted), len(where) - 1)
                found.append((name, int(where[start]), int(where[last] - where[start]) + 1, share))
        chosen: list[tuple[str, int, int, float]] = []
        for match in sorted(found, key=lambda m: (-m[3] * m[2], -m[3], m[1], m[0])):
            if all(match[1] + match[2] <= m[1] or m[1] + m[2] <= match[1] for m in chosen):
                chosen.append(match)
        return sorted(chosen, key=lambda m: m[1])


def scan_licenses(docs: DataFrame, *, least: float = 0.8, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per license notice in a document: doc_id, license, start, n_words, containment and the text found.

    `start` counts words from 0; `containment` is the share of the notice's word
    pairs that the text has there, at least `least`.  Documents without a
    notice, without text or with fewer words than any notice have no row.
    Repeated rows are reported once each.  `notices` has texts by license name;
    words in braces must be in a document's text as they are.
    """
    templates = Templates(notices or NOTICES)
    schema = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("start", pa.int64()), ("n_words", pa.int64()),
                        ("containment", pa.float64()), ("found", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(*columns_of(batch)):
                for name, start, words, share in templates.find(text, least):
                    first, end = word_edges(text)
                    last = min(start + words, len(first)) - 1
                    rows.append((doc, name, start, words, share, re.sub(r"\s+", " ", text[first[start]:end[last]].decode())))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 6, schema.types)], schema=schema)

    texts = docs.filter("text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return in_tasks(texts, run, "doc_id long, license string, start long, n_words long, containment double, found string")
