"""Find license notices in texts, also reworded or cut ones.

Winnowed word fingerprints of the notices form a small inverted index. A text's
fingerprints pick notices and the place where each would begin; a banded alignment of
the words around that place then measures how much of the notice is there. Notices too
short for that are looked up whole at every word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.llm.decontamination import winnow
from dimfold.llm.words import ALPHANUMERIC, hashed_words, sequences

# Notices by SPDX identifier (LicenseRef- where SPDX lists none), in the wording in which they usually
# stand in files. Words in brackets tell licenses of one family apart.
NOTICES = [
    ("MIT", "Released under the [MIT] License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
            "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("Apache-1.1", "Licensed under the [Apache] License, Version [1.1]."),
    ("Apache-2.0", "Licensed under the [Apache] License, Version [2.0]."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.[apache].org/licenses/[LICENSE-2.0]"),
    ("GPL-2.0", "This work is licensed under the [GNU General] Public License, version [2]."),
    ("GPL-3.0", "This work is licensed under the [GNU General] Public License, version [3]."),
    ("LGPL-3.0", "This work is licensed under the [GNU Lesser General] Public License, version [3]."),
    ("AGPL-3.0", "This work is licensed under the [GNU Affero General] Public License, version [3]."),
    ("GPL-2.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the [GNU General] Public License as published by "
                         "the Free Software Foundation, either version [2] of the License, or (at your option) any [later] version."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the [GNU General] Public License as published by "
                         "the Free Software Foundation, either version [3] of the License, or (at your option) any [later] version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2.0]."),
    ("CC-BY-4.0", "Licensed under [CC BY 4.0]."),
    ("CC-BY-SA-4.0", "Licensed under [CC BY-SA 4.0]."),
    ("CC-BY-NC-4.0", "Licensed under [CC BY-NC 4.0]."),
    ("CC-BY-3.0", "This work is licensed under a Creative Commons [Attribution 3.0] International License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons [Attribution 4.0] International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons [Attribution-ShareAlike 4.0] International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons [Attribution-NonCommercial 4.0] International License."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]
REQUIRED = re.compile(r"\[(.*?)\]")
GRAM, WINDOW = 3, 2
BAND = 6


def align(notice: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Words in common of the best alignment that shifts by at most BAND, with its first and
    last position in ``words``. ``words`` starts BAND places before the notice's expected start."""
    # best[s]: (matches, -first, last) with the notice's next word at offset s.
    best = [(0, 0, -1)] * (2 * BAND + 1)
    for i, word in enumerate(notice):
        row = []
        for s in range(2 * BAND + 1):
            here = best[s]
            if i + s < len(words) and words[i + s] == word:
                here = (here[0] + 1, here[1] if here[0] else -(i + s), i + s)
            # A word missing from the text, or one too many in it.
            skipped = (best[s + 1] if s < 2 * BAND else here, row[-1] if row else here)
            row.append(max(here, *skipped))
        best = row
    matches, first, last = max(best)
    return matches, -first, last


def _hashes(text: str) -> np.ndarray:
    return next(h for _, h, _ in hashed_words(pa.array([text.encode()], pa.binary()), ALPHANUMERIC))


def _stand_together(words: np.ndarray, group: np.ndarray) -> bool:
    """Whether the words of ``group`` follow each other directly somewhere in ``words``."""
    return any((words[i:i + len(group)] == group).all() for i in np.flatnonzero(words[:len(words) - len(group) + 1] == group[0]))


def license_spans(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, id_col: str = "doc_id", text_col: str = "text", min_coverage: float = 0.8) -> DataFrame:
    """Places where at least ``min_coverage`` of a notice's words stand in order.

    Returns (id_col, license, coverage, first_word, last_word), positions counted from 0,
    one row per place and notice. Texts that are null or without a notice give no row. Words
    are compared as runs of letters and digits with A-Z lower-cased. Words that a notice has
    in brackets must all be there, with nothing between them, since a name or version tells
    one license of a family from the next. A notice of fewer than
    four words is found where all of them follow each other. Other columns are ignored.
    """
    known = [_hashes(text) for _, text in notices]
    index: dict[int, list[tuple[int, int]]] = defaultdict(list)
    # Notices without a fingerprint, as (number, hash of all words) by their count of words.
    short: dict[int, list[tuple[int, np.uint64]]] = defaultdict(list)
    required = [[_hashes(group) for group in REQUIRED.findall(text)] for _, text in notices]
    for number, words in enumerate(known):
        if 0 < len(words) < GRAM + WINDOW - 1:
            short[len(words)].append((number, sequences(words, len(words))[0]))
        grams = sequences(words, GRAM)
        for at in winnow(grams, WINDOW):
            index[int(grams[at])].append((number, int(at)))
    prints = np.array(sorted(index), np.uint64)

    def places(words: np.ndarray) -> Iterator[tuple[str, float, int, int]]:
        for size, notices_of_size in short.items():
            runs = sequences(words, size)
            for number, whole in notices_of_size:
                end = 0
                for begin in np.flatnonzero(runs == whole).tolist():
                    if begin >= end:
                        end = begin + size
                        yield notices[number][0], 1.0, begin, end - 1
        grams = sequences(words, GRAM)
        at = winnow(grams, WINDOW)
        if not len(at) or not len(prints):
            return
        starts = defaultdict(set)
        for p in at[prints[np.minimum(np.searchsorted(prints, grams[at]), len(prints) - 1)] == grams[at]]:
            for number, offset in index[int(grams[p])]:
                starts[number].add(int(p) - offset)
        for number, begins in starts.items():
            notice, last_begin = known[number], None
            for begin in sorted(begins):
                if last_begin is None or begin - last_begin > BAND:
                    last_begin, low = begin, begin - BAND
                    around = words[max(0, low):begin + len(notice) + BAND]
                    around = np.r_[np.zeros(max(0, -low), np.uint64), around]
                    matches, first, last = align(notice, around)
                    found = around[first:last + 1]
                    if matches >= min_coverage * len(notice) and all(_stand_together(found, group) for group in required[number]):
                        yield notices[number][0], matches / len(notice), low + first, low + last

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, bounds in hashed_words(batch.column(1), ALPHANUMERIC):
                found = [(row + i, *place) for i in range(len(bounds) - 1) for place in places(hashes[bounds[i]:bounds[i + 1]])]
                columns = list(zip(*found, strict=True)) or [()] * 5
                kinds = (pa.string(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(columns[0], pa.int64())), *[pa.array(c, k) for c, k in zip(columns[1:], kinds, strict=True)]],
                                                 names=["row", "license", "coverage", "first_word", "last_word"])

    texts = docs.select(F.col(id_col).cast("long").alias("row"), F.col(text_col).cast("binary").alias("text")).filter("row IS NOT NULL")
    return texts.mapInArrow(run, "row long, license string, coverage double, first_word long, last_word long").withColumnRenamed("row", id_col)
