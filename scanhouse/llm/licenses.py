"""Find the licence of every file: from its text, or from the nearest licence file above it.

An SPDX tag names a text's licence. Other texts are compared as wholes with the full
texts of licences, and then window by window with notices and short licences, by the
cosine of their TF-IDF vectors. Files without a notice inherit from the closest directory whose licence
file was recognised, by joining paths with the directories above them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanhouse.llm.words import SKIPPED, pieces, word_hashes
from scanhouse.session import checkpoint

#: SPDX identifiers and the notices that grant the licence.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
            " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies"
            " of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
                     " promote products derived from this software without specific prior written permission."),
    *[(f"{name}-{version}", f"This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU"
       f" {kind}General Public License as published by the Free Software Foundation; either version {version.removesuffix('.0')}"
       " of the License, or (at your option) any later version.")
      for name, what, kind, version in (
          ("GPL", "program", "", "2.0"), ("GPL", "program", "", "3.0"), ("LGPL", "library", "Library ", "2.0"),
          ("LGPL", "library", "Lesser ", "2.1"), ("LGPL", "library", "Lesser ", "3.0"), ("AGPL", "program", "Affero ", "3.0"))],
    ("GPL-1.0", "Licensed under the GNU General Public License, version 1."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not"
                " use this file except in compliance with the License."),
    *[(f"GFDL-{version}", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free"
       f" Documentation License, Version {version} or any later version published by the Free Software Foundation")
      for version in ("1.2", "1.3")],
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
)
MIN_SIMILARITY = 0.8
SPDX_NAME = rb"\(*[A-Za-z0-9](?:[A-Za-z0-9.:+-]*[A-Za-z0-9+])?\)*"
SPDX_TAG = re.compile(rb"SPDX-License-Identifier:[ \t]*(%b(?: +(?:AND|OR|WITH) +%b)*)" % (SPDX_NAME, SPDX_NAME))
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([-._].*)?$"


def full_texts() -> list[tuple[str, str]]:
    """SPDX identifiers and full texts of licences. The AGPL is told from the GPL, whose text it shares, by its name."""
    files = sorted(resources.files("scanhouse.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name)
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files if f.name.endswith(".txt")}
    texts["AGPL-3.0"] = re.sub("(?i)(GNU) (General)", r"\1 Affero \2", texts["GPL-3.0"])
    return list(texts.items())


def named_on_a_line(names: Sequence[str]) -> re.Pattern:
    """A line that says no more than ``License:`` and one of these names."""
    return re.compile(rb"(?m)^[^A-Za-z\n]*(?i:licen[sc]e):[ \t]*(%b)[^A-Za-z0-9\n]*$" % b"|".join(re.escape(n.encode()) for n in names))


def tagged(text: bytes | None, line: re.Pattern) -> str | None:
    """The licence expression of the first SPDX tag in a text, or else of its first ``line`` that names a licence."""
    tag = SPDX_TAG.search(text or b"") or line.search(text or b"")
    return tag and tag[1].decode()


def version_words(name: str) -> np.ndarray:
    """Hashes of the ways to write the version of a licence, such as 3 and 3.0."""
    version = re.search(r"-(\d[\d.]*)$", name)
    return word_hashes(f"{version[1]} {version[1].removesuffix('.0')} v{version[1]}".encode(), SKIPPED)[0] if version else np.zeros(0, np.uint64)


def _text_words(text: bytes | None, overlap: int) -> Iterator[np.ndarray]:
    """Word hashes of a text, piece by piece; each piece begins with the last words of the one before."""
    before = np.zeros(0, np.uint64)
    for piece in pieces(text):
        words = np.concatenate([before, word_hashes(piece, SKIPPED)[0]])
        yield words
        before = words[max(0, len(words) - overlap) :]


def _places(words: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Place of each word in the sorted vocabulary; its length for other words."""
    near = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return np.where(vocabulary[near] == words, near, len(vocabulary))


def inverse_frequencies(df: DataFrame, text_col: str, vocabulary: np.ndarray) -> np.ndarray:
    """Inverse document frequency over all of ``df`` for every template word, then one for all other words.

    Other words weigh as much as the average template word.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                held = np.zeros(len(texts), bool)
                for words in _text_words(text.as_py(), 0):
                    held[_places(words, vocabulary)] = True
                held[-1] = True
                texts += held
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(texts))), pa.array(texts)], ["place", "texts"])

    rows = df.select(F.col(text_col).cast("binary")).mapInArrow(counted, "place bigint, texts bigint")
    texts = np.zeros(len(vocabulary) + 1)
    for place, n in rows.groupBy("place").agg(F.sum("texts")).collect():
        texts[place] = n
    weights = 1 + np.log((1 + texts[-1]) / (1 + texts[:-1]))
    return np.append(weights, weights.mean())


def best_window(
    places: np.ndarray, template: np.ndarray, weights: np.ndarray, at_least: float, version: Sequence[int] = ()
) -> float:
    """Highest cosine of a template with any window of as many words, or 0 if none reaches ``at_least``.

    ``template`` counts the template's words by place. A window's length is at least
    that of distinct words alone, which rules out nearly all windows by running sums.
    The length of the others is carried on from each window to the next. A window must
    hold one of the words of ``version``, if there are any.
    """
    width, squares = min(int(template.sum()), len(places)), weights**2
    within = lambda by_place: (s := np.concatenate([[0], np.cumsum(by_place[places])]))[width:] - s[: len(s) - width]
    dots, lengths = within(template * squares), within(squares)
    norm = np.sqrt((template**2 * squares).sum())
    likely = dots >= (at_least - 1e-9) * norm * np.sqrt(lengths)
    if len(version):
        likely &= within(np.isin(np.arange(len(weights)), version).astype(np.int64)) > 0
    best, at, length, counts = 0.0, -2, 0.0, np.zeros(0)
    for i in np.flatnonzero(likely).tolist():
        if i == at + 1:
            out, new = places[at], places[at + width]
            length -= (2 * counts[out] - 1) * squares[out]
            counts[out] -= 1
            length += (2 * counts[new] + 1) * squares[new]
            counts[new] += 1
        else:
            counts = np.bincount(places[i : i + width], minlength=len(weights))
            length = (counts**2 * squares).sum()
        at, best = i, max(best, dots[i] / (norm * np.sqrt(length)))
    return min(best, 1.0) if best >= at_least - 1e-9 else 0.0


def notices(
    df: DataFrame, id_col: str, path_col: str, text_col: str,
    templates: Sequence[tuple[str, str]] = TEMPLATES, min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """(id, path, license, similarity): what an SPDX tag or a line ``License: <name>`` says, else the full
    text most like the whole text, else the licence whose notice or full text is most like some window of it.

    A notice that names a version only matches where that version is named.

    Whole texts are compared by the square roots of their word counts, so that frequent
    words don't outweigh the others. Ties go to the template listed first; texts
    without a notice have NULL in both columns.
    """
    full = [(name, word_hashes(text.encode(), SKIPPED)[0]) for name, text in full_texts()]
    sought = [(name, word_hashes(text.encode(), SKIPPED)[0]) for name, text in templates]
    sought += full
    line = named_on_a_line(sorted({name for name, _ in sought}, key=len, reverse=True))
    vocabulary = np.unique(np.concatenate([words for _, words in sought + full]))
    count = lambda words: np.bincount(_places(words, vocabulary), minlength=len(vocabulary) + 1)
    counts = [count(words) for _, words in sought]
    versions = [np.unique(_places(words[np.isin(words, version_words(name))], vocabulary)) for name, words in sought]
    weights = inverse_frequencies(df, text_col, vocabulary)
    names, overlap = [name for name, _ in sought], max(len(words) for _, words in sought) - 1
    parts = (np.array(counts) * weights) ** 2
    parts /= parts.sum(axis=1, keepdims=True)
    wholes = np.sqrt([count(words) for _, words in full]) * weights
    wholes /= np.sqrt((wholes**2).sum(axis=1, keepdims=True))

    def whole(text: bytes | None) -> tuple[str | None, float]:
        held = np.zeros(len(weights))
        for words in _text_words(text, 0):
            held += np.bincount(_places(words, vocabulary), minlength=len(weights))
        length = np.sqrt(held @ weights**2)
        held[-1] = 0  # words of no licence count for the length alone
        like = wholes @ (np.sqrt(held) * weights) / max(length, 1e-9)
        top = int(np.argmax(like))
        return (full[top][0], min(float(like[top]), 1.0)) if like[top] >= min_similarity else (None, 0.0)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            licenses, similarities = [], []
            for text in batch.column(2):
                name, similarity = (tag, 1.0) if (tag := tagged(text.as_py(), line)) else whole(text.as_py())
                if name:
                    licenses.append(name)
                    similarities.append(similarity)
                    continue
                best = np.zeros(len(names))
                for words in _text_words(text.as_py(), overlap):
                    places = _places(words, vocabulary)
                    held = np.zeros(len(weights), bool)
                    held[places] = True
                    # No window is more like a template than the template's own words that the text holds.
                    for t in np.flatnonzero(np.sqrt(parts @ held) >= min_similarity - 1e-9):
                        best[t] = max(best[t], best_window(places, counts[t], weights, min_similarity, versions[t]))
                # Rounded, so that windows that are equal but for their place tie.
                top = int(np.argmax(best.round(9)))
                licenses.append(names[top] if best[top] else None)
                similarities.append(float(best[top]) or None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(licenses, pa.string()), pa.array(similarities, pa.float64())],
                ["id", "path", "license", "similarity"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), F.col(text_col).cast("binary")).mapInArrow(
        found, f"id {kind}, path string, license string, similarity double")


def file_licenses(df: DataFrame, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text", **options) -> DataFrame:
    """The licence of every row of ``df``: (id, path, license, similarity, license_path).

    A notice in a file's own text comes first. Other files take the licence of the
    nearest directory at or above theirs that has a recognised licence file, named in
    ``license_path``; a licence file that matches no template is passed over. Of
    several such files in a directory, the one most like its template counts. Files
    with neither have NULL in the last three columns, as have rows with a NULL text and
    path. Repeated rows each get their own result, and an empty table gives an empty one.
    """
    own = checkpoint(notices(df, id_col, path_col, text_col, **options)).withColumn(
        "directory", F.when(F.col("path").isNotNull(), F.regexp_extract("path", r"(?s)^(.*)/", 1)))
    given = (
        own.filter(F.col("license").isNotNull() & F.regexp_extract("path", r"(?s)([^/]*)$", 1).rlike(LICENSE_FILE))
        .groupBy(F.col("directory").alias("above"))
        .agg(F.max(F.struct("similarity", "license", "path")).alias("given"))
    )
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (
        own.filter("license IS NULL AND path IS NOT NULL").select("directory").distinct()
        .select("directory", F.posexplode(above).alias("depth", "above"))
        .join(given, "above").groupBy("directory").agg(F.max_by("given", "depth").alias("given"))
    )
    return own.join(inherited, "directory", "left").select(
        "id", "path", F.coalesce("license", "given.license").alias("license"),
        F.coalesce("similarity", "given.similarity").alias("similarity"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("given.path")).alias("license_path"))
