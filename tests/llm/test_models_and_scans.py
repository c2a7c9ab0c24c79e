"""Classifier, mixing, neighbours, licences, line templates and surrogates on small rows made up for the tests."""

import random
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinigrid.llm.licence_scan import TEMPLATES, find_licences
from clinigrid.llm.line_templates import drop_recurring_lines
from clinigrid.llm.pii_surrogates import replace_personal_data
from clinigrid.llm.projection_forest import nearest_neighbours
from clinigrid.llm.quality_classifier import fit, keep_good_documents
from clinigrid.llm.source_mixing import fit_rates, mix_documents, rate, token_totals
from table_checks import data_dir

SCHEMA = "doc_id long, text string"


def _texts(n, seed=1):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeioustrn") for _ in range(rng.randrange(2, 8)))
    good = [" ".join(word() for _ in range(40)) for _ in range(n)]
    bad = [" ".join(word() + "###" for _ in range(40)) for _ in range(n)]
    return good, bad


def test_classifier_tells_held_out_texts_apart(spark):
    good, bad = _texts(60)
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(good + bad + [None, ""])], SCHEMA + ", score string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120) if i % 2] + [(None, 1), (0, None)], "doc_id long, quality int")
    kept = keep_good_documents(docs, labels)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and set(range(60)) <= ids and not ids & set(range(60, 120))
    assert fit([], []).bias == 0


def test_rates_meet_targets(spark):
    rows = [(float(5 + i % 7), [0.9, 0.1] if i % 4 else [0.2, 0.8]) for i in range(200)]
    members = spark.createDataFrame(rows, "tokens double, posteriors array<double>")
    totals = token_totals(members, 2, rate(fit_rates(members, [0.5, 0.5])))
    assert abs(totals[0] / sum(totals) - 0.5) < 1e-3 and fit_rates(members.limit(0), [0.5, 0.5]) == []


def test_mixing_keeps_rows_whole(spark):
    rows = [(i, f"the and of {i}" if i % 4 else f"der und das {i}", "en" if i % 4 else "de") for i in range(200)] + [(None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA + ", lang string")
    mixed = mix_documents(docs, "lang", {"en": 0.5, "de": 0.5}).collect()
    counts = {lang: sum(r.lang == lang for r in mixed) for lang in ("en", "de")}
    assert set(map(tuple, mixed)) <= set(rows) and all(85 <= n <= 115 for n in counts.values())
    assert mix_documents(docs.limit(0), "lang").collect() == []


def test_a_small_domain_costs_the_others_no_rows(spark):
    words = {"en": "the and of", "de": "der und das", "fr": "le et la"}
    rows = [(i, f"{words[lang]} {i}", lang) for i, lang in enumerate(["en"] * 300 + ["de"] * 300 + ["fr"] * 6)]
    docs = spark.createDataFrame(rows, SCHEMA + ", lang string")
    mixed = mix_documents(docs, "lang", {"en": 0.45, "de": 0.5, "fr": 0.05}).collect()
    counts = {lang: sum(r.lang == lang for r in mixed) for lang in words}
    assert {r.doc_id for r in mixed} >= set(range(300, 606))
    assert all(abs(counts[lang] - n) <= 15 for lang, n in {"en": 273, "de": 303, "fr": 30}.items())


def test_neighbours_reach_the_recall(spark):
    points = np.random.default_rng(2).normal(size=(1500, 16))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2100, rows[100][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(vectors, F.col("vec_id") % 100 == 0).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert found[100][1] == (2100, 0.0) and 2000 not in found
    hits = 0
    for q in range(0, 1500, 100):
        distance = np.linalg.norm(points - points[q], axis=1)
        hits += len(set(np.argsort(distance)[1:11]) & {v for v, _ in found[q].values()})
    assert hits / 150 >= 0.9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_neighbours_reach_the_recall_on_embeddings(spark, folder):
    vectors = spark.read.parquet(f"{data_dir()}/{folder}/embeddings.parquet")
    found = nearest_neighbours(vectors, F.col("vec_id") % 10 == 0).select("query_id", "vec_id").collect()
    usable = lambda v: v and None not in v and np.isfinite(v).all() and any(v)
    points = {r.vec_id: r.embedding for r in vectors.collect() if usable(r.embedding)}
    ids, matrix = np.array(list(points)), np.array(list(points.values()))
    true = set()
    for query in ids[ids % 10 == 0]:
        distances = np.linalg.norm(matrix - np.array(points[query]), axis=1)
        distances[ids == query] = np.inf
        true |= {(query, other) for other in ids[np.lexsort((ids, distances))[:10]]}
    assert len(true & set(map(tuple, found))) >= 0.9 * len(true)


def test_licences_are_found_in_any_case_and_punctuation(spark):
    texts = ["x\nRELEASED!! UNDER!! THE!! MIT!! LICENSE!!", "Licensed under CC BY-NC 4.0.", "the license of the land", None, ""]
    found = find_licences(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert {(r.doc_id, r.line, r.licence) for r in found} == {(0, 2, "MIT"), (1, 1, "CC-BY-NC-4.0")}


def test_licences_are_found_over_line_breaks_and_within_long_lines(spark):
    prose = " ".join(f"word{i} of the story" for i in range(300))
    mit, mpl = TEMPLATES["MIT"][-1], TEMPLATES["MPL-2.0"][0]
    wrapped = "\n".join(f" * {line}" for line in textwrap.wrap(mit, 70))
    gpl = "This work is licensed under the GNU General Public License,\nversion 3."
    texts = [f"{prose}\n{wrapped}\n{prose}", f"{prose} {mpl} {prose} Licensed under CC BY 4.0. {prose}", f"{prose}\n{gpl}\n{prose}", prose]
    found = find_licences(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert sorted((r.doc_id, r.line, r.licence) for r in found) == [(0, 2, "MIT"), (1, 1, "CC-BY-4.0"), (1, 1, "MPL-2.0"), (2, 2, "GPL-3.0-only")]


def test_recurring_lines_go_with_their_variable_fields(spark):
    rows = [(i, f"own {'abcdefghijklmnop'[i]} text\n\nPage {i} of 20 printed for user{i}") for i in range(15)] + [(20, None), (21, "")]
    got = {r.doc_id: (r.text, r.n_dropped) for r in drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[0] == (rows[0][1], 0) and got[20] == (None, 0) and got[21] == ("", 0)
    assert all(got[i] == (rows[i][1].rsplit("\n", 1)[0], 1) for i in range(1, 15))


def test_exact_repeats_go_from_the_second_document_on(spark):
    line = "The library opens at 9 on weekdays."
    texts = [f"first\n{line}\nYes.", f"{line}\n{line}\nYes.", f"{line[:-1]}!\n{' ' * 30}", f"\t{' ' * 30}\n{' ' * 30}"]
    got = drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert {r.doc_id: (r.text, r.n_dropped) for r in got} == {0: (texts[0], 0), 1: ("Yes.", 2), 2: (texts[2], 0), 3: (texts[3], 0)}


def test_surrogates_keep_format_and_identity(spark):
    text = "Write to ann.7@mail.example.com or +1 (017) 555-7713, 10.1.2.3; Frau Schmidt and Herr Schmidt, г-жа Иванова. 4929348385146306"
    rows = [(1, text), (2, "again ann.7@mail.example.com"), (3, None), (4, "no data"), (None, "10.1.2.3")]
    got = {r.doc_id: r for r in replace_personal_data(spark.createDataFrame(rows, SCHEMA), "key").collect()}
    new = got[1].text
    shape = r"Write to [a-z]{3}\.\d@[a-z]{4}\.[a-z]{7}\.com or \+1 \(\d{3}\) \d{3}-\d{4}, [\d.]+; Frau [A-Z]\w+ and Herr [A-Z]\w+, г-жа [А-Я][а-я]+ва\. \d{16}"
    assert re.fullmatch(shape, new) and got[1].n_entities == 7
    assert not any(v in new for v in ("ann.7", "555-7713", "10.1.2.3", "Schmidt", "Иванова", "4929348385146306"))
    assert got[2].text.split()[1] == new.split()[2] and got[3].text is None and got[4].text == "no data"
    assert "10.1.2.3" not in got[None].text


def test_surrogates_cover_national_formats_and_later_mentions(spark):
    private = ["(415) 555-2671", "415-555-2671", "+33 6 12 34 56 78", "030 1234567", "+4930123456", "GB29 NWBK 6016 1331 9268 19", "+1 (826) 555-4081 190.137.223.204"]
    text = "; ".join(private) + ". Dr Jane Roe met Mr John Smith. Smith said: Roe's smithy, not Smithson. John left."
    kept = "On 01-02-2020 at 10:05 we counted 1 000 000 items, 3.14159 and 2020-01-05 12:30."
    docs = spark.createDataFrame([(1, text), (2, kept)], SCHEMA)
    got = {r.doc_id: r for r in replace_personal_data(docs, "key").collect()}
    new = got[1].text
    assert not any(re.search(rf"(?<!\w){re.escape(p)}(?!\w)", new) for p in [*private, "Jane", "Roe", "John", "Smith"])
    shape = r"Dr \w+ (\w+) met Mr (\w+) (\w+)\. \3 said: \1's smithy, not Smithson\. \2 left\."
    assert re.search(shape, new) and "GB" in new and "+33 " in new and got[1].n_entities == 10
    assert got[2].text == kept and got[2].n_entities == 0


def test_file_headers_of_free_licences_are_found(spark):
    gpl = TEMPLATES["GPL-3.0-or-later"][0].replace("see https://www.gnu.org/licenses/", "write to the Free Software Foundation")
    texts = [gpl, TEMPLATES["LGPL-2.1-or-later"][0], TEMPLATES["BSD-2-Clause"][0], TEMPLATES["BSD-3-Clause"][1], TEMPLATES["GPL-2.0-or-later"][0]]
    found = find_licences(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    names = ["GPL-3.0-or-later", "LGPL-2.1-or-later", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-or-later"]
    assert sorted((r.doc_id, r.licence) for r in found) == list(enumerate(names))
