"""Licence notices against a plain cosine over every window, and inheritance through directories."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from scanhouse.llm import licenses

FILES = "doc_id long, path string, text string, license string, directory string"


def cosine(a: Counter, b: Counter, weights) -> float:
    dot = sum(a[w] * b[w] * weights[w] ** 2 for w in a)
    return dot / math.prod(math.sqrt(sum((n * weights[w]) ** 2 for w, n in c.items())) for c in (a, b))


def test_best_window_is_the_best_of_all():
    rng = random.Random(5)
    for _ in range(200):
        weights = np.array([rng.uniform(1, 5) for _ in range(6)])
        template = [rng.randrange(5) for _ in range(rng.randrange(1, 8))]
        words = [rng.randrange(6) for _ in range(rng.randrange(1, 40))]
        width = min(len(template), len(words))
        best = max(cosine(Counter(words[i : i + width]), Counter(template), weights) for i in range(len(words) - width + 1))
        found = licenses.best_window(np.array(words), np.bincount(template, minlength=6), weights, 0.7)
        assert found == pytest.approx(best if best >= 0.7 else 0)


def test_notices_and_inheritance(spark):
    long = "word " * 300_000  # longer than the pieces that texts are read in
    rows = [
        (1, "LICENSE", "Released under the MIT License."),
        (2, "a/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
        (3, "a/b/LICENSE", "Ask us first."),
        (4, "a/b/own.py", "# Licensed under the Apache\n# License, Version 2.0\n" + "x = 1\n" * 50),
        (5, "a/b/c/plain.py", "x = 1"),
        (6, "ab/plain.py", None),
        (7, None, ""),
        (8, None, long + "licensed under CC BY-NC 4.0. " + long),
        (8, "a/empty.py", ""),
        (8, "a/empty.py", ""),
        (None, "plain.py", "the licence of this text is under review"),
    ]
    files = spark.createDataFrame([(*r, "x", "y") for r in rows], FILES)
    found = Counter((r.id, r.path, r.license, r.license_path) for r in licenses.file_licenses(files).collect())
    gpl, mit = ("GPL-3.0", "a/COPYING.txt"), ("MIT", "LICENSE")
    assert found == Counter([
        (1, "LICENSE", *mit), (2, "a/COPYING.txt", *gpl), (3, "a/b/LICENSE", *gpl),
        (4, "a/b/own.py", "Apache-2.0", "a/b/own.py"), (5, "a/b/c/plain.py", *gpl), (6, "ab/plain.py", *mit),
        (7, None, None, None), (8, None, "CC-BY-NC-4.0", None), *[(8, "a/empty.py", *gpl)] * 2, (None, "plain.py", *mit),
    ])
    assert licenses.file_licenses(files.limit(0)).count() == 0


def test_full_texts_headers_and_tags(spark):
    full = dict(licenses.full_texts())
    header = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public"
              " License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n")
    code = "".join(f"value{i} = {i}\n" for i in range(400))
    files = {f"{name}/LICENSE": (name, "Copyright (c) 2019 The Authors\n\n" + text) for name, text in full.items()}
    files |= {f"quoted/{name}.c": (name, f"/* {full[name]} */\n{code}") for name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT")}
    files |= {
        "a.py": ("GPL-3.0", header + code), "b.py": ("GPL-2.0", header.replace("version 3", "version 2") + code),
        "c.py": ("GPL-2.0-only OR MIT", "/* SPDX-License-Identifier: GPL-2.0-only OR MIT */\n" + code), "d.py": (None, code),
    }
    files |= {f"within/{name}.txt": (name, f"{text}\n{' '.join(f'word{i}' for i in range(3 * len(text.split())))}") for name, text in full.items()}
    files |= {
        "e.py": ("GPL-1.0", "Licensed under the GNU General Public License, version 1.\n" + code),
        "f.py": (None, "Licensed under the GNU Lesser General Public License, version 2.\n" + code),
        "g.py": ("MIT", "# License: MIT\n" + code), "h.py": (None, "# License: MITRE\n" + code),
    }
    rows = [(i, path, text) for i, (path, (_, text)) in enumerate(files.items())]
    found = licenses.notices(spark.createDataFrame(rows, "doc_id long, path string, text string"), "doc_id", "path", "text").collect()
    assert {r.path: r.license for r in found} == {path: name for path, (name, _) in files.items()}
