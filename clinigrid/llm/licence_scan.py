"""Licence scan: which licence templates a document carries.

Any run of words in a document, over line breaks too, can be a licence passage. It
is compared with the templates by the Dice coefficient of their word bigrams, after
normalising both: lower case, letters and digits only. A passage that matches must
share most bigrams of a template, so most documents are searched for none. In the
others, a passage is tried from every shared bigram on, since one that begins or
ends with any other only gets more similar without it.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clinigrid.llm.arrow_text import chunks

#: Least Dice coefficient of a match.
SIMILARITY = 0.8

def _gnu_header(work: str, licence: str, version: str) -> str:
    """The notice that files under a GNU licence carry."""
    return (
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {licence} as "
        f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any later "
        f"version. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        f"implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {licence} for more details. "
        f"You should have received a copy of the GNU {licence} along with this {work}. If not, see https://www.gnu.org/licenses/."
    )


_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. "
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

#: Short notices and texts of common licences, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
        "for the specific language governing permissions and limitations under the License.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        "Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT "
        "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT "
        "SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION "
        "OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
        "DEALINGS IN THE SOFTWARE.",
    ],
    "GPL-3.0-only": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
    ],
    "GPL-2.0-only": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0-or-later": [_gnu_header("program", "General Public License", "3")],
    "GPL-2.0-or-later": [_gnu_header("program", "General Public License", "2")],
    "LGPL-3.0-or-later": [_gnu_header("library", "Lesser General Public License", "3")],
    "LGPL-2.1-or-later": [_gnu_header("library", "Lesser General Public License", "2.1")],
    "AGPL-3.0-or-later": [_gnu_header("program", "Affero General Public License", "3")],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "BSD-2-Clause": [_BSD_CONDITIONS + _BSD_DISCLAIMER],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER,
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
}

_WORD = re.compile(r"[^\W_]+")


def bigrams(words: list[str]) -> list[tuple[str, str]]:
    """Pairs of adjacent words; a single word has none."""
    return list(zip(words, words[1:]))


class LicenceMatcher:
    """Finds passages that are similar to a template."""

    def __init__(self, templates: dict[str, list[str]], similarity: float = SIMILARITY):
        self.similarity = similarity
        grams = [(name, frozenset(bigrams(_WORD.findall(text.lower())))) for name, texts in sorted(templates.items()) for text in texts]
        self.templates = [(name, template) for name, template in grams if template]

    def _passages(self, grams: list[tuple[str, str]], template: frozenset) -> Iterator[tuple[int, float, int, int]]:
        """The most similar passage from each shared bigram on, if similar enough: bigrams shared, Dice coefficient, first and last place."""
        # Bigrams that the template lacks, at most, in a passage that has all of the template's.
        spare = 2 * len(template) * (1 - self.similarity) / self.similarity + 1e-9
        for start in [i for i, gram in enumerate(grams) if gram in template]:
            seen, shared, best = set(), 0, None
            for end in range(start, len(grams)):
                gram = grams[end]
                if gram in seen:
                    if gram == grams[start]:
                        break  # The passage has the same bigrams without its first.
                    continue
                seen.add(gram)
                if gram in template:
                    shared += 1
                    dice = 2 * shared / (len(seen) + len(template))
                    if dice >= self.similarity and (best is None or dice > best[1]):
                        best = (shared, dice, start, end)
                elif len(seen) - shared > spare:
                    break
            if best:
                yield best

    def find(self, text: str) -> list[tuple[int, str, float]]:
        """Line (from 1) where a passage begins, its licence and Dice coefficient, in the order of the text.

        Where passages compete for the same words, the one that shares most
        bigrams with its template counts, then the most similar; ties go by name.
        """
        words, line_ends = [], []
        for line in text.lower().split("\n"):
            words += _WORD.findall(line)
            line_ends.append(len(words))
        grams = bigrams(words)
        present, passages = set(grams), []
        for name, template in self.templates:
            least = len(template) * self.similarity / (2 - self.similarity) - 1e-9
            if len(present & template) >= least:
                passages += [(-shared, -dice, name, a, b, template) for shared, dice, a, b in self._passages(grams, template)]
        explained, found = bytearray(len(grams)), []
        for _, dice, name, start, end, template in sorted(passages, key=lambda p: p[:5]):
            own = [i for i in range(start, end + 1) if grams[i] in template]
            if 2 * sum(explained[i] for i in own) < len(own):
                found.append((start, name, -dice))
                for i in own:
                    explained[i] = 1
        return [(bisect_right(line_ends, start) + 1, name, dice) for start, name, dice in sorted(found)]


def find_licences(
    docs: DataFrame, text: str = "text", key: str = "doc_id", templates: dict[str, list[str]] | None = None, similarity: float = SIMILARITY
) -> DataFrame:
    """One row for each passage that matches a licence: ``key``, ``line`` (where it begins, from 1), ``licence``, ``dice``.

    A null or empty text matches nothing; repeated rows give repeated results.
    """
    given = TEMPLATES if templates is None else templates
    key_type = docs.schema[key].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenceMatcher(given, similarity)
        for batch in chunks(batches, "text"):
            rows, lines, names, scores = [], [], [], []
            for row, own in enumerate(batch.column("text").to_pylist()):
                for line, name, dice in matcher.find(own or ""):
                    rows.append(row)
                    lines.append(line)
                    names.append(name)
                    scores.append(dice)
            keys = batch.column("key").take(pa.array(rows, pa.int64()))
            columns = [keys, pa.array(lines, pa.int32()), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "line", "licence", "dice"])

    rows = docs.selectExpr(f"`{key}` AS key", f"`{text}` AS text")
    return rows.mapInArrow(scan, f"`{key}` {key_type}, line int, licence string, dice double")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices anywhere in every document."""
    return find_licences(spark.read.parquet(f"{tables_dir}/documents.parquet"))
