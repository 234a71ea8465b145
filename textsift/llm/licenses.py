"""Licences of source files, from their own notices or the nearest directory's licence file.

Whole licence files are compared with the standard licence texts, and every
line, paragraph and comment of every file with those texts, standard headers
and usual notices, by the cosine of their TF-IDF vectors. SPDX tags and titles
of licences are read as they stand. A file without a notice of its own inherits
the licence that a licence file declares for the closest directory above it.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from importlib.resources import files as resources
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.llm.common import stored

# Usual one-line notices by SPDX identifier.
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
GNU = {
    "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "AGPL-3.0": ("Affero General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"),
}
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} Public License"
    " as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.",
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied"
    " warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} Public License for more details."
    " You should have received a copy of the GNU {0} Public License along with this program. If not, see"
    " <https://www.gnu.org/licenses/>.",
)
APACHE_HEADER = (
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with"
    " the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an"
    " \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the"
    " specific language governing permissions and limitations under the License.",
)
# Titles that stand alone on a line; a GNU title without a version allows any.
TITLES = {
    "mit license": "MIT", "mit license mit": "MIT", "isc license": "ISC",
    "apache license": "Apache-2.0", "apache license version 2.0": "Apache-2.0", "apache license 2.0": "Apache-2.0",
    "bsd 2 clause license": "BSD-2-Clause", "bsd 3 clause license": "BSD-3-Clause",
    "mozilla public license version 2.0": "MPL-2.0", "mozilla public license 2.0": "MPL-2.0",
    "gnu general public license": "GPL-1.0-or-later", "gnu lesser general public license": "LGPL-2.1-or-later",
    "gnu affero general public license": "AGPL-3.0",
    "creative commons attribution noncommercial 4.0 international": "CC-BY-NC-4.0",
    "attribution noncommercial 4.0 international": "CC-BY-NC-4.0",
} | {f"gnu {kind.lower()} public license {v}{n}": name for name, (kind, n) in GNU.items() for v in ("version ", "v")}
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"
TAG = r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)"
WORD = r"[^\W_]+(?:\.\d+)*"
DATE = r"(?: \d+)? [a-z]+ \d{4}$"  # of a version, as in "Version 3, 29 June 2007"
COMMENT = r"\s*(?:#|//|\*|--|;|%)"
OPENINGS = {"/*": "*/", "<!--": "-->", '"""': '"""', "'''": "'''"}


def standard_templates() -> list[tuple[str, str]]:
    """Identifier and text of the standard licences and of the headers they ask for."""
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in resources("textsift.llm").joinpath("license_texts").iterdir()]
    headers = {name: tuple(x.format(*of) for x in GNU_HEADER) for name, of in GNU.items()} | {"Apache-2.0": APACHE_HEADER}
    permission = next(text for name, text in texts if name == "MIT").split("\n\n")[2]
    return [*texts, ("MIT", permission), *((n, t) for n, h in headers.items() for t in (h[0], " ".join(h)))]


class Templates:
    """TF-IDF vectors of licence texts, with logarithmic term frequencies."""

    def __init__(self, texts: list[tuple[str, str]], cosine: float):
        terms = [(name, Counter(re.findall(WORD, text.lower()))) for name, text in texts]
        seen = Counter(t for _, c in terms for t in c)
        self.cosine, self.rare = cosine, 1 + math.log(1 + len(terms))
        self.idf = {t: 1 + math.log((1 + len(terms)) / (1 + n)) for t, n in seen.items()}
        self.vectors = []
        # A text as close as ``cosine`` shares terms whose squared weights reach its square:
        # at least one of ``leads``, and at least ``least`` of them.
        self.leads, self.least = defaultdict(list), []
        for i, (name, c) in enumerate(terms):
            own = self._weights(c)
            norm = math.sqrt(sum(w * w for w in own.values()))
            self.vectors.append((name, {t: w / norm for t, w in own.items()}))
            heaviest = accumulate(sorted((w * w for w in self.vectors[-1][1].values()), reverse=True))
            self.least.append(1 + sum(x < cosine**2 - 1e-6 for x in heaviest))
            left = cosine**2 - 1e-6
            for t, w in sorted(self.vectors[-1][1].items(), key=lambda x: (-seen[x[0]], x[0])):
                left -= w * w
                if left <= 0:
                    self.leads[t].append(i)

    def _weights(self, counts: Counter) -> dict[str, float]:
        return {t: (1 + math.log(n)) * self.idf.get(t, self.rare) for t, n in counts.items()}

    def closest(self, words: list[str]) -> list[tuple[float, str]]:
        """Negative similarity and licence of every template close enough to a text of these words."""
        distinct = set(words)
        near = {i for t in distinct & self.leads.keys() for i in self.leads[t] if len(distinct) >= self.least[i]}
        if not near:
            return []
        own = self._weights(Counter(words))
        norm = math.sqrt(sum(w * w for w in own.values()))
        found = []
        for name, vector in (self.vectors[i] for i in near):
            similarity = round(sum(w * vector.get(t, 0.0) for t, w in own.items()) / norm, 6)
            if similarity >= self.cosine:
                found.append((-similarity, name))
        return found


def passages(text: str):
    """The words of every line, and of every paragraph and comment of more than one line."""
    find, marked = re.compile(WORD).findall, re.compile(COMMENT).match
    paragraph, comment, closing = [], [], None
    for line in [*re.split(r"\r\n?|\n", text), ""]:
        words = find(line.lower())
        if words:
            yield words
            paragraph.append(words)
        elif paragraph:
            if len(paragraph) > 1:
                yield [w for x in paragraph for w in x]
            paragraph = []
        inside = closing is not None
        if inside:
            closing = None if closing in line else closing
        else:
            for start, end in OPENINGS.items():
                if start in line and end not in line.split(start, 1)[1]:
                    inside, closing = True, end
                    break
        if inside or marked(line):
            comment.append(words)
        elif comment:
            if len(comment) > 1:
                yield [w for x in comment for w in x]
            comment = []
    if len(comment) > 1:
        yield [w for x in comment for w in x]


def notice_of(path: str | None, text: str, templates: Templates) -> tuple[int, float, str] | None:
    """Kind, negative similarity and licence of a file's best notice.

    A whole licence text comes before an SPDX tag, that before other notices, and a mere title last, above all one without a version.
    """
    if re.match(LICENSE_FILE, (path or "").rsplit("/", 1)[-1]):
        if whole := templates.closest(re.findall(WORD, text.lower())):
            return 0, *min(whole)
    if "SPDX-License-Identifier" in text and (tag := re.search(TAG, text)):
        return 1, -1.0, tag[1]
    best = None
    for words in passages(text):
        found = [(2, *x) for x in templates.closest(words)]
        if len(words) < 12 and (title := TITLES.get(re.sub(DATE, "", " ".join(words[words[0] == "the" :])))):
            found.append((4 if title.endswith("-or-later") else 3, -1.0, title))
        best = min([*found, best] if best else found, default=None)
    return best


def find_notices(files: DataFrame, templates: dict[str, str] = TEMPLATES, cosine: float = 0.7) -> DataFrame:
    """``path, license, similarity``: the best notice of each file that has one.

    ``templates`` are notices to look for besides the standard texts. Ties go
    to the first licence by name. Null and empty texts have no notice; rows of
    one path count as one file.
    """
    known = Templates([*templates.items(), *standard_templates()], cosine)

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            rows = []
            for path, text in zip(batch.column("path").to_pylist(), batch.column("text").to_pylist()):
                if text and (notice := notice_of(path, text, known)):
                    rows.append((path, *notice))
            types = [pa.string(), pa.int32(), pa.float64(), pa.string()]
            columns = zip(*rows) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["path", "kind", "back", "license"])

    found = files.select("path", "text").mapInArrow(run, "path STRING, kind INT, back DOUBLE, license STRING")
    found = found.groupBy("path").agg(F.min(F.struct("kind", "back", "license")).alias("best"))
    return found.select("path", "best.license", (-F.col("best.back")).alias("similarity"))


def scan_licenses(files: DataFrame, templates: dict[str, str] = TEMPLATES, cosine: float = 0.7) -> DataFrame:
    """``path, license, similarity, declared_in`` of every distinct path of ``path, text``.

    ``declared_in`` is the file's own path, or the directory whose licence
    file it inherits from; licence and place are null where there is none.
    Ancestors are looked up once per directory, not per file. A null path
    stays as one row without a licence from above.
    """
    own = stored(find_notices(files.select("path", "text"), templates, cosine), "licenses")
    directory = F.regexp_extract(F.coalesce("path", F.lit("")), r"^(.*)/[^/]*$", 1)
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    declared = own.where(name.rlike(LICENSE_FILE)).groupBy(directory.alias("above")).agg(F.min("license").alias("inherited"))
    paths = files.select("path", directory.alias("directory")).distinct()
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (
        paths.select("directory").distinct()
        .select("directory", F.explode(F.array_distinct(above)).alias("above"))
        .join(declared, "above")
        .groupBy("directory")
        .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "inherited")).alias("from"))
    )
    joined = paths.join(own, "path", "left").join(nearest, "directory", "left")
    return joined.select(
        "path",
        F.coalesce("license", "from.inherited").alias("license"),
        "similarity",
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("from.above")).alias("declared_in"),
    )
