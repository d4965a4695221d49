"""Finding license notices in texts.

Texts are cut into overlapping windows of word shingles, long enough to hold a
whole notice. A MinHash band of one value per window retrieves the notices that
may lie in it. A notice fills at least a tenth of its window, so one of the 96
bands finds it with a probability above 99.9 %. Then the notice's shingles are
counted exactly: it matches where at least 80 % of them occur. Where notices of
several licenses match one stretch, the words that only one of them has decide.

Short and long notices use windows of different lengths, up to the longest notice
given; the minima of the long windows are taken from those of the short ones, so
each text is hashed once.

Defined results: null and empty texts hold no license. A notice that occurs
several times in a text is reported once, with the stretch from its first to its
last matching word in the first window that matches. Without notices nothing is
found. Repeated rows are scanned alike, an empty table gives no rows, and an input
column named ``licenses`` is replaced. Texts of any length are scanned whole.

Source files often carry a tag instead, such as ``SPDX-License-Identifier: MIT``. It
is too short for a window and is read as it stands; see ``license_tags``.
"""

from __future__ import annotations

from collections import defaultdict
from importlib import resources

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.shingles import SHINGLE_WORDS, mixed, shingle_hashes
from trialscope.llm.texts import with_text_results

CONTAINMENT = 0.8
BANDS = 96
# Most shingles of a notice in the first class, and in each class for one in the class before. Windows are twice as
# long and overlap by half.
SHORTEST_CLASS, CLASS_STEP = 4, 4
# Classes with so many windows that a table of likely values pays.
FILTERED_CLASSES = 4

# Notices as projects put them into their files, by SPDX identifier. The whole licenses are in the folder ``licenses``.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Distributed under the MIT License."),
    ("MIT", "Licensed under the terms of the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]
for _name, _title, _version in (
    ("GPL-1.0", "GNU General Public License", "1"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
):
    NOTICES += [
        (_name, f"licensed under the {_title}, version {_version}."),
        (_name, f"under the terms of the {_title} version {_version} as published by the Free Software Foundation"),
        (f"{_name}-or-later", f"under the terms of the {_title} as published by the Free Software Foundation, either "
                              f"version {_version} of the License, or (at your option) any later version"),
    ]


def whole_licenses() -> list[tuple[str, str]]:
    """``(name, text)`` of the licenses that come with this package."""
    files = sorted((resources.files("trialscope.llm") / "licenses").iterdir(), key=lambda file: file.name)
    return [(file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")) for file in files]


_FACTORS = mixed(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)


class Notices:
    """License notices, ready to be looked up by band value."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.names: list[str] = []
        self.shingles: list[np.ndarray] = []
        self.apart: dict[tuple[int, int], np.ndarray] = {}
        self.classes = [SHORTEST_CLASS]
        self.by_value: list[dict] = [defaultdict(list)]
        # Whether any notice of a class has a band value with these first 16 bits.
        self.likely = np.zeros((FILTERED_CLASSES, BANDS, 1 << 16), bool)
        for name, text in notices:
            shingles = np.unique(shingle_hashes([text])[0])
            if not len(shingles):
                continue
            while len(shingles) > self.classes[-1]:
                self.classes.append(self.classes[-1] * CLASS_STEP)
                self.by_value.append(defaultdict(list))
            kind = next(at for at, most in enumerate(self.classes) if len(shingles) <= most)
            for band, value in enumerate((shingles[:, None] * _FACTORS).min(0).tolist()):
                self.by_value[kind][band, value].append(len(self.names))
                if kind < FILTERED_CLASSES:
                    self.likely[kind, band, value >> 48] = True
            self.names.append(name)
            self.shingles.append(shingles)
        self.used = [kind for kind in range(len(self.classes)) if self.by_value[kind]]

    def _candidates(self, hashes: np.ndarray) -> set[tuple[int, int, int]]:
        """``notice, first, stop`` for windows that share a band value with a notice."""
        found = set()
        size = self.classes[-1]
        padded = np.full(-(-len(hashes) // size) * size, np.iinfo(np.uint64).max, np.uint64)
        for band in range(BANDS):
            padded[: len(hashes)] = hashes * _FACTORS[band]
            minima, width = padded, 1
            for kind in range(max(self.used) + 1):
                step = self.classes[kind] // width
                parts = [minima[at::step] for at in range(step)]
                while len(parts) > 1:
                    parts = [np.minimum(*parts[at : at + 2]) for at in range(0, len(parts), 2)]
                minima, width = parts[0], self.classes[kind]
                if kind not in self.used:
                    continue
                windows = range(len(minima))
                if kind < FILTERED_CLASSES:
                    windows = np.flatnonzero(self.likely[kind, band][minima >> np.uint64(48)]).tolist()
                for at in windows:
                    for notice in self.by_value[kind].get((band, int(minima[at])), ()):
                        # The smallest value of a window is that of one of its two halves.
                        found |= {(notice, max(0, at + shift) * width, (at + shift + 2) * width) for shift in (-1, 0)}
        return found

    def _tells(self, one: int, other: int, found: np.ndarray) -> float | None:
        """Share of the shingles that ``one`` has and ``other`` lacks which were found; None if there are none."""
        if (one, other) not in self.apart:
            self.apart[one, other] = np.setdiff1d(self.shingles[one], self.shingles[other])
        apart = self.apart[one, other]
        return float(np.isin(apart, found).mean()) if len(apart) else None

    def _loses(self, one: int, other: int, matches: dict[int, dict]) -> bool:
        """Whether the words that tell two matches of one stretch apart speak for ``other``, or not for ``one``."""
        a, b = matches[one], matches[other]
        if self.names[one] == self.names[other] or a["last"] < b["first"] or b["last"] < a["first"]:
            return False
        own, rival = self._tells(one, other, a["found"]), self._tells(other, one, b["found"])
        if own is None:
            return rival is not None and rival >= 0.5
        return own == 0 or own < min(0.5, 0.5 if rival is None else rival)

    def __call__(self, texts: list[str]) -> dict[str, list]:
        hashes, sizes = shingle_hashes(texts)
        matches: list[dict] = [{} for _ in texts]
        if self.used and len(hashes):
            ends = np.cumsum(sizes)
            for notice, first, stop in sorted(self._candidates(hashes)):
                wanted = self.shingles[notice]
                at = first + np.flatnonzero(np.isin(hashes[first:stop], wanted))
                owners = np.searchsorted(ends, at, "right")
                for owner in np.unique(owners).tolist():
                    own = at[owners == owner]
                    found = np.unique(hashes[own])
                    share = len(found) / len(wanted)
                    if share >= CONTAINMENT and share > matches[owner].get(notice, {"share": 0})["share"]:
                        start = int(ends[owner] - sizes[owner])
                        matches[owner][notice] = {
                            "share": share,
                            "found": found,
                            "first": int(own[0]) - start,
                            "last": int(own[-1]) - start + SHINGLE_WORDS - 1,
                        }
        return {"licenses": [self._reported(one) for one in matches]}

    def _reported(self, matches: dict[int, dict]) -> list[dict]:
        """The best match of each license, in order of name."""
        best: dict[str, dict] = {}
        for notice, match in matches.items():
            name = self.names[notice]
            if any(self._loses(notice, other, matches) for other in matches):
                continue
            if name not in best or (match["share"], len(match["found"])) > (best[name]["share"], len(best[name]["found"])):
                best[name] = match
        return [
            {"license": name, "containment": one["share"], "first_word": one["first"], "last_word": one["last"]}
            for name, one in sorted(best.items())
        ]


def license_tags(text: Column) -> Column:
    """The license expressions of all ``SPDX-License-Identifier`` tags in a text, each once, in order of name."""
    one = r"\(*[A-Za-z0-9.+-]*[A-Za-z0-9+]\)*"
    tag = rf"SPDX-License-Identifier:[ \t]*({one}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{one})*)"
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(tag), F.lit(1))))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, carry: list[str] | None = None) -> DataFrame:
    """Add ``licenses``, the notices found in each whole text (``text``), in order of name.

    ``notices`` lists ``(name, text)`` pairs, by default ``NOTICES`` and the whole
    licenses; several texts may share a name.
    """
    return with_text_results(
        docs,
        "licenses array<struct<license: string, containment: double, first_word: long, last_word: long>>",
        Notices(NOTICES + whole_licenses() if notices is None else notices),
        carry=carry,
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices and license tags in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", license_tags(F.col("text")).alias("tags"))
    return find_licenses(docs, carry=["doc_id", "tags"]).select(
        "doc_id", F.size("licenses").cast("long").alias("n_licenses"), "licenses", "tags"
    )
