"""Every corpus operator against a plain computation on small tables with odd rows.

All texts, pages and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import sys
import tracemalloc
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidelog.llm import packing, quality
from tidelog.llm.exact_duplicates import exact_duplicates
from tidelog.llm.html_text import extract_text, main_text
from tidelog.llm.jobs import tokenizer_path
from tidelog.llm.licenses import TemplateIndex, known_templates, license_statements
from tidelog.llm.mixing import BLOCK, apportion, mix_sources
from tidelog.llm.near_duplicates import near_duplicates
from tidelog.llm.packing import pack_documents
from tidelog.llm.piecewise_hash import fingerprint, likeness
from tidelog.llm.quality import probabilities, text_quality
from tidelog.llm.url_filter import filter_urls
from tidelog.llm.warc import read_warc, write_warc
from tidelog.session import shared_folder

DOCUMENTS = "doc_id long, text string, source string, lang string, id string, n long, label string"


def _words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(count)]


@pytest.fixture(scope="module")
def rows():
    """Null, empty, white-space-only, one-word, repeated and very long texts; null sources and languages."""
    base = _words(1, 300)
    near = [*base[:150], "changed", *base[151:]]
    texts = [None, "", " \n\t ", "one", "One", "one", " ".join(base), " ".join(near), " ".join(base) + " ", " ".join(_words(2, 60_000)), " ".join(_words(3, 200)), "é ß 漢字"]
    return [(k, text, ("a", "b", None)[k % 3], ("en", None)[k % 2]) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With columns whose names the operators use inside."""
    return spark.createDataFrame([(*row, "x", 7, None) for row in rows], DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_exact_duplicates(docs, rows, nothing):
    groups: dict[str, list[int]] = {}
    for key, text, *_ in rows:
        groups.setdefault(text or "", []).append(key)
    expected = {(k, max(g), len(g), k == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for k in g}
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == expected
    assert exact_duplicates(nothing).count() == 0


def test_near_duplicates(docs, nothing):
    found = {r.id: r for r in near_duplicates(docs).collect()}
    assert {k: r.component for k, r in found.items()} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 3, 6: 6, 7: 6, 8: 6, 9: 9, 10: 10, 11: 11}
    assert [found[k].n_shingles for k in (0, 1, 2, 3, 6)] == [0, 0, 0, 1, 296]
    assert near_duplicates(nothing).count() == 0


def test_near_copies_of_one_text_are_one_group(spark):
    """More near copies than a short list holds, and as many texts that only share a passage."""
    base, passage = _words(5, 400), _words(6, 40)
    rows = [(k, " ".join([*base[:k], "edited", *base[k + 1 :]])) for k in range(120)]
    rows += [(k, " ".join(_words(k, 100) + passage)) for k in range(200, 300)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=4)
    assert Counter(r.component for r in found.collect()) == Counter({0: 120} | {k: 1 for k in range(200, 300)})


def test_groups_near_the_threshold_equal_all_pairs(spark):
    """Many versions of one text, some just above and some just below the threshold to each other."""
    rng, base = random.Random(9), _words(7, 200)
    versions = []
    for k in range(160):
        words = list(base)
        for at in rng.sample(range(200), rng.randint(2, 9)):
            words[at] = f"edit{k}x{at}"
        versions.append(words[: rng.choice([200, 200, 190, 165])])
    sets = [{tuple(words[i : i + 4]) for i in range(len(words) - 3)} for words in versions]
    component = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if x == high else x for x in component]
    assert 10 < len(set(component)) < 150
    found = near_duplicates(spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(versions)], "doc_id long, text string"), width=4)
    assert {r.id: r.component for r in found.collect()} == dict(enumerate(component))


def test_apportionment_equals_awarding_one_seat_at_a_time(spark):
    rng = random.Random(4)
    votes = {(group, party): float(rng.choice([0, 1, 3, 50, 1000, 99_999])) for group in "xy" for party in range(12)}
    seats = {"x": 7, "y": 301}
    table = spark.createDataFrame([(g, p, v, seats[g]) for (g, p), v in votes.items()], "g string, p int, v double, seats long")
    quota = {(r.g, r.p): r.quota for r in apportion(table, ["g"], "v", "seats", ["p"]).collect()}
    for group, count in seats.items():
        won = Counter()
        for _ in range(count):
            won[max((p for g, p in votes if g == group), key=lambda p: (votes[group, p] / (2 * won[p] + 1), -p))] += 1
        assert {p: quota[group, p] for g, p in votes if g == group} == {p: won[p] for g, p in votes if g == group}


def test_mix(docs, rows, nothing):
    found = {r.id: r for r in mix_sources(docs).collect()}
    assert {k: r.size for k, r in found.items()} == {k: len((text or "").replace(" ", "_").split()) for k, text, *_ in rows}
    assert all(r.taken <= 2 * r.size for r in found.values())
    for source in ("a", "b", None):
        mine = [r for r in found.values() if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 2 * BLOCK
    assert found == {r.id: r for r in mix_sources(docs.repartition(5)).collect()}
    assert mix_sources(nothing).count() == 0


def test_packing(docs, rows, nothing):
    pieces = pack_documents(docs, tokenizer_path()).collect()
    tokenizer, texts = Tokenizer.from_file(tokenizer_path()), {key: text or "" for key, text, *_ in rows}
    for key, text in texts.items():
        mine = sorted((p for p in pieces if p.id == key), key=lambda p: p.start)
        assert [p.start for p in mine] == list(np.cumsum([0, *(p.length for p in mine)])[:-1])
        assert np.frombuffer(b"".join(p.ids for p in mine), "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        assert [a for a, _ in sorted(parts)] == list(np.cumsum([0, *(n for _, n in sorted(parts))])[:-1])
        total = sum(n for _, n in parts)
        assert total <= 2048 and total & (total - 1) == 0
    assert pack_documents(nothing, tokenizer_path()).count() == 0


def test_fingerprints(rows):
    for _, text, *_ in rows:
        assert likeness(fingerprint(text), fingerprint(text)) == 1.0
    assert fingerprint(None) == fingerprint("")
    for seed, count in ((10, 20), (11, 400), (12, 9000)):
        text, other = " ".join(_words(seed, count)), " ".join(_words(seed + 50, count))
        edited = text[: len(text) * 3 // 4] + other[: len(text) // 4]
        assert likeness(fingerprint(text), fingerprint(edited)) > 0.6
        assert likeness(fingerprint(text), fingerprint(other)) < 0.1
    assert likeness(fingerprint("ab " * 5000), fingerprint("ab " * 4000 + " ".join(_words(13, 500)))) > 0.3


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body class="has-sidebar">
<header>Site</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>A&amp;B &lt;1&gt;</h1><p>First  <b>bold</b>
line, with text.<br>More.<p>Second &eacute; paragraph, unclosed.<form><p>Sign up</p></form><aside>Related</aside>
<ul><li>one<li>two</ul><div class="ad">Buy!</div><section id="comments"><p>Nice post!</p></section></article>
<div id="sidebar"><p>Side</p></div><footer>&copy; 2024</footer></body></html>"""


def test_page_text(spark):
    expected = "A&B <1>\nFirst bold line, with text. More.\nSecond é paragraph, unclosed.\none\ntwo"
    assert main_text(PAGE) == expected
    plain = "<html><body><div class=menu><a>x</a></div><div><h2>Head</h2><p>Long text, with commas, here.</p><p>And more text, as well.</p></div><p>"
    assert main_text(plain) == "Head\nLong text, with commas, here.\nAnd more text, as well."
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, PAGE, None), (4, "<p", "x"), (5, "just text", "x")], "page_id long, html string, text string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {1: "", 2: "", 3: expected, 4: main_text("<p"), 5: "just text"}


STORY = [f"Paragraph {k} tells, at some length, what happened next; it has commas, too. And then it ends." for k in range(6)]
BODY = "<h2>Head</h2>" + "".join(f"<p>{x}</p>" for x in STORY)
FOOTER = "<div class=footer><p>Some words, below, by the owner.</p></div>"


@pytest.mark.parametrize(
    "page",
    [
        f"<div class='elementor-widget-text-editor'>{BODY}</div>",
        f"<div class='content-sidebar-wrap'><main>{BODY}</main><div class=sidebar><p>{STORY[0]} {STORY[1]}</p></div></div>",
        f"<form id=aspnetForm><div class=menu><a href=/>Home</a></div><div>{BODY}</div></form>",
    ],
)
def test_page_text_in_elements_with_doubtful_names(page):
    assert main_text(f"<html><body>{page}{FOOTER}</body></html>").split("\n") == ["Head", *STORY]


def test_page_text_leaves_out_low_scores_without_a_listed_name():
    menu = "<div class=x1><ul>" + "".join(f"<li><a href=/{k}>Speisen {k}</a></li>" for k in range(8)) + "</ul></div>"
    remarks = "<div class=x2>" + "".join(f"<div><span>Gast {k}</span></div><div><i>Sehr gut</i></div>" for k in range(5)) + "</div>"
    legal = f"<table><tr><td>{STORY[0] * 3}</td></tr></table>"
    found = main_text(f"<html><body>{menu}<div class=x3>{BODY}</div>{remarks}{legal}</body></html>").split("\n")
    assert found[:7] == ["Head", *STORY]
    assert not [x for x in found if x.startswith(("Speisen", "Gast", "Sehr"))]


def test_urls(spark):
    hosts = [f"https://{a}{b}.{end}/{lang}/{k}" for k, (a, b) in enumerate(zip(_words(20, 60), _words(21, 60))) for end, lang in (("example.net", "en"), ("bad.net", "de"), ("example.org", "fr"))]
    odd = [None, "", "nothing", "HTTP://X.Example.COM/de/1?a#b", "http://example.com", "http://notexample.com/de/1", "http://a.net?x/"]
    pages = spark.createDataFrame([(k, url, "x") for k, url in enumerate(odd + hosts)], "page_id long, url string, host string")
    found = {r.id: r for r in filter_urls(pages, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]).collect()}
    assert [(found[k].host, found[k].path, found[k].rule) for k in range(7)] == [
        ("", "", None), ("", "", None), ("", "", None), ("x.example.com", "/de/1", "example.com/de/"), ("example.com", "", None), ("notexample.com", "/de/1", None), ("a.net", "", None),
    ]
    assert Counter((r.rule, r.verdict) for k, r in found.items() if k >= 7) == {("example.net/en/", "allow"): 60, ("net/", "block"): 60, ("org/fr/", "allow"): 60}
    unseen = spark.createDataFrame([(k, f"https://{a}.{'example.com/fr' if k % 2 else 'bad.com/de'}/{k}") for k, a in enumerate(_words(22, 40))], "page_id long, url string")
    judged = filter_urls(pages.select("page_id", "url").union(unseen.withColumn("page_id", F.col("page_id") + 1000)), ["net/"], ["example.net/en/", "org/fr/"])
    right = [r.verdict == ("allow" if "/fr/" in r.url else "block") for r in judged.where("id >= 1000").collect()]
    assert sum(right) >= 0.9 * len(right)
    assert filter_urls(pages.limit(0), ["net/"], []).count() == 0


def test_url_models_learn_from_all_decided_urls(spark):
    """The score of an undecided URL against a plain computation over thousands of URLs, all made up for the test."""
    urls = [f"http://{'a.net' if k % 2 else 'b.org/fr'}/{k * k:x}" for k in range(12000)]
    pages = spark.createDataFrame([(k, url) for k, url in enumerate([*urls, "http://c.com/fa1"])], "page_id long, url string")
    models = {"a.net": {}, "b.org": {}}
    for row in pages.where("page_id < 12000 and pmod(xxhash64(url, 1), 5) > 0").collect():
        url = row.url + "\n"
        for at, letter in enumerate(url):
            for start in range(max(0, at - 5), at + 1):
                models[url[7:12]].setdefault(url[start:at], Counter())[letter] += 1

    def chance(model, context, letter):
        shorter = chance(model, context[1:], letter) if context else 1 / 256
        seen = model.get(context, Counter())
        return (seen[letter] + len(seen) * shorter) / (seen.total() + len(seen)) if seen else shorter

    url = "http://c.com/fa1\n"
    accepted, rejected = (sum(math.log(chance(models[host], url[max(0, at - 5) : at], letter)) for at, letter in enumerate(url)) for host in ("b.org", "a.net"))
    found = filter_urls(pages, ["net/"], ["org/fr/"]).where("id = 12000").first()
    assert found.score == pytest.approx((accepted - rejected) / len(url), abs=1e-9)


def test_archives_come_back_whole(spark, tmp_path):
    trap = "before WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\nafter" + "x" * 2000
    long = "long " * 50_000
    payloads = [None, "", "short", "short", trap, trap, "é" * 600, "é" * 600, long, long + "WARC/1.1\r\n", "\r\n\r\nends\r\n\r\n"]
    pages = spark.createDataFrame([(k, None if k == 2 else f"http://a/{k}\r\nX: y", text, "x") for k, text in enumerate(payloads)], "page_id long, url string, html string, digest string")
    write_warc(pages.coalesce(2), f"{tmp_path}/w", date="2024-01-01T00:00:00Z")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        # Archives are cut in the middle of records.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
        records = read_warc(spark, f"{tmp_path}/w")
        # Whatever is read later would be cut elsewhere.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "17000")
        found = {int(r.record_id.rsplit(":")[-1]): r for r in records.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(found) == list(range(len(payloads)))
    first = {4: 5, 6: 7}
    for key, text in enumerate(payloads):
        assert found[key].type == ("revisit" if key in first else "response")
        assert found[key].refers_to == (f"urn:page:{first[key]}" if key in first else None)
        assert found[key].payload.decode() == ("" if key in first else text or "")


def test_license_statements(spark):
    texts = ["Intro text.\nReleased under the MIT License. More", "LICENSED UNDER the apache license version 2.0", "é Licensed under CC BY-NC 4.0.", None, "", "a license for nothing", "word " * 30_000 + "All rights reserved."]
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, license string")
    found = [(r.id, r.license, texts[r.id][r.start_char : r.end_char]) for r in license_statements(docs).orderBy("id").collect()]
    assert found == [
        (0, "MIT", "Released under the MIT License"),
        (1, "Apache-2.0", "LICENSED UNDER the apache license version 2.0"),
        (2, "CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
        (6, "All rights reserved", "All rights reserved"),
    ]


def test_licenses_are_told_apart():
    index = TemplateIndex(known_templates())
    named = {
        "Released under the BSD License": "BSD",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "Licensed under CC BY-NC-ND 3.0": "CC-BY-NC-ND-3.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
        "Licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "Licensed under the GNU Affero General Public License v3": "AGPL-3.0",
        "Released under the Mozilla Public License 2.0": "MPL-2.0",
        "Released under the ISC License": "ISC",
        "SPDX-License-Identifier: MIT": "MIT",
        "SPDX-License-Identifier: GPL-2.0": "GPL-2.0",
        "SPDX-License-Identifier: MIT OR Apache-2.0": "Apache-2.0 OR MIT",
        "licensed under MIT or Apache-2.0": "Apache-2.0 OR MIT",
        "Licensed under the Eclipse Public License 2.0": "EPL-2.0",
        "Released under the Boost Software License": "BSL-1.0",
        "This is free and unencumbered software released into the public domain": "Unlicense",
    }
    for text, license in named.items():
        assert index.matches(f"Some words that is all. {text}. More words", 0.8) == [(license, 1.0, 24, 24 + len(text), text)]
    assert index.matches("Released under the Village License.", 0.8) == []
    # Whole texts, with a few words changed.
    for license in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "Apache-2.0", "MPL-2.0"):
        text = known_templates()[license][0].replace("WARRANTIES", "PROMISES OF ANY KIND")
        assert [x[0] for x in index.matches(f"Made by me. {text}", 0.8)] == [license]


def test_many_statements_and_deep_pages():
    """Time grows with the length of a text or page, however many statements or open tags it has."""
    notices = ["SPDX-License-Identifier: MIT", "Released under the ISC License"] * 2000
    found = TemplateIndex(known_templates()).matches(" ; é, one two three four five six. ".join(notices), 0.8)
    assert [(x[0], x[4]) for x in found] == [(("MIT", "ISC")[k % 2], text) for k, text in enumerate(notices)]
    assert main_text("<div>" * 100_000 + "Some words, and more.") == "Some words, and more."
    assert main_text("<div><b>" * 20_000 + "</p>Words. " * 20_000) == "\n".join(["Words."] * 20_000)


def test_quality_model(spark, tmp_path):
    """Every probability equals that of a plain computation, also for n-grams that no text had."""
    rng = random.Random(4)
    learnt = Counter(tuple(rng.choices(range(1, 6), weights=(9, 5, 3, 2, 1), k=4)) for _ in range(600))
    grams = [*learnt, *((a, b, 7, d) for a in (1, 8) for b in (2, 9) for d in (1, 7))]
    orders = [{gram: learnt[gram] for gram in grams}]
    while len(orders) < 4:
        shorter = Counter({gram[1:]: 0 for gram in orders[0]})
        shorter.update(gram[1:] for gram, n in orders[0].items() if n)
        orders.insert(0, shorter)

    def discount(counts, n):
        seen = [sum(x == k for x in counts.values()) for k in range(1, 5)]
        if not all(seen):
            return (0, 0.5, 1, 1.5)[min(n, 3)]
        share, k = seen[0] / (seen[0] + 2 * seen[1]), min(n, 3)
        return min(max(k - (k + 1) * share * seen[k] / seen[k - 1], 0.1), k) if n else 0

    def chance(gram):
        if not gram:
            return 1 / 0x110000
        counts = orders[len(gram) - 1]
        same = [n for other, n in counts.items() if other[:-1] == gram[:-1]]
        if not sum(same):
            return chance(gram[1:])
        return (counts[gram] - discount(counts, counts[gram]) + sum(discount(counts, n) for n in same) * chance(gram[1:])) / sum(same)

    rows = [((a << 42) | (b << 21) | c, d, learnt[a, b, c, d]) for a, b, c, d in grams]
    found = {(r.context, r.last): r.p for r in probabilities(spark.createDataFrame(rows, "context long, last int, n long"), f"{tmp_path}/model").collect()}
    assert found == {(context, last): pytest.approx(chance(gram)) for (context, last, _), gram in zip(rows, grams)}


def test_quality_numbers_ngrams_in_parts(monkeypatch):
    """N-grams are numbered alike however many characters are read at once, and a piece of texts takes little memory."""
    texts = ["abcabcabd", "", "x", "漢字🙂abc", "abcabc" * 5]
    grams = [[tuple(map(ord, ("\0\0\0" + text)[k : k + 4])) for k in range(len(text))] for text in texts]
    distinct = sorted({gram for text in grams for gram in text})
    for size in (1, 7, 1 << 18):
        monkeypatch.setattr(quality, "AT_ONCE", size)
        numbers, sizes, context, last = quality._grams(texts)
        assert numbers.tolist() == [distinct.index(gram) for text in grams for gram in text]
        assert sizes.tolist() == [len(text) for text in texts]
        assert list(zip(context.tolist(), last.tolist())) == [((a << 42) | (b << 21) | c, d) for a, b, c, d in distinct]
    texts = [" ".join(_words(seed, 1000)) for seed in range(20)] * 60
    tracemalloc.start()
    quality._grams(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 * sum(map(len, texts))


def test_quality_keeps_no_texts(spark, docs):
    """What only the model needed is gone when the scores are there."""
    folder = Path(shared_folder(spark).removeprefix("file:")) / "tidelog"
    before = set(folder.glob("quality*/*"))
    databases = spark.catalog.listDatabases()
    text_quality(docs, docs.select("doc_id"))
    assert {path.name for path in set(folder.glob("quality*/*")) - before} == {"scores", "quartiles"}
    assert spark.catalog.listDatabases() == databases


def test_quality_of_languages(spark, data_dir):
    """Of labelled documents that the model has not seen, good ones stay in every language and poor ones go."""
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    judged = text_quality(docs, labels.where("quality = 1 and doc_id % 2 = 0").select("doc_id"))
    unseen = judged.join(labels.where("doc_id % 2 = 1"), judged.id == labels.doc_id)
    share = {(r.language, r.quality): r.share for r in unseen.groupBy("language", "quality").agg(F.avg(F.col("accepted").cast("int")).alias("share")).collect()}
    assert len(share) == 8 and all(accepted >= 0.95 if good else accepted <= 0.1 for (_, good), accepted in share.items())


def test_quality(spark, docs, nothing):
    rng = random.Random(8)
    syllables = ["ka", "lo", "mi", "ren", "tos", "ul"]
    good = [" ".join("".join(rng.choices(syllables, k=3)) for _ in range(rng.randint(50, 200))) for _ in range(120)]
    junk = ["".join(rng.choices("QXZ#%&$!7", k=400)) for _ in range(20)]
    rows = [(k, text, "en" if k % 2 else None) for k, text in enumerate([*good, *junk, None, ""])]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(k,) for k in range(60)] + [(None,), (5,)], "doc_id long")
    found = {r.id: r.accepted for r in text_quality(table, trusted).collect()}
    assert len(found) == len(rows) and found[140] and found[141]
    # Documents that the model has not seen: nearly all good ones stay, all junk goes.
    assert sum(found[k] for k in range(60, 120)) >= 54
    assert not any(found[k] for k in range(120, 140))
    # Equal rows, and rows without an id, come back once each.
    repeated = table.union(table.where("doc_id < 3")).union(table.where("doc_id < 2").withColumn("doc_id", F.lit(None).cast("long")))
    counts = {r.id: r["count"] for r in text_quality(repeated, trusted).groupBy("id").count().collect()}
    assert counts == {k: 2 if k is None or k < 3 else 1 for k in [*range(len(rows)), None]}
    assert text_quality(docs, trusted.limit(0)).where("accepted").count() == docs.count()
    assert text_quality(nothing, trusted).count() == 0


def test_packing_encodes_few_texts_at_once(monkeypatch):
    """A worker's memory does not grow with the rows of a batch, and every id is still packed."""
    seen, encode = [], packing.WordTokenizer.encode
    monkeypatch.setattr(packing.WordTokenizer, "encode", lambda self, texts, end: seen.append(len(texts)) or encode(self, texts, end))
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    batch = pd.DataFrame({"id": [str(k) for k in range(1000)], "text": [" ".join(_words(k, k % 7)) for k in range(1000)]})
    pieces = pd.concat(packing._packer(tokenizer_path(), 1)(iter([batch])))
    assert sum(seen) == 1000 and max(seen) <= packing.ENCODED_TEXTS
    assert pieces.groupby("id")["length"].sum().to_dict() == pieces.groupby("id")["doc_tokens"].first().to_dict()
    assert set(pieces["id"]) == set(range(1000))


def test_known_words_are_encoded_without_a_python_call_each():
    """Most words of a corpus are known already, so their cost decides how long packing takes."""
    texts, calls = [" ".join(_words(k, 500)) for k in range(20)], []
    tokenizer = packing.WordTokenizer(tokenizer_path())
    first = tokenizer.encode(texts, 1)
    sys.setprofile(lambda frame, event, arg: calls.append(event))
    try:
        again = tokenizer.encode(texts, 1)
    finally:
        sys.setprofile(None)
    assert len(tokenizer.places) > 5000 and len(calls) < 1000
    plain = Tokenizer.from_file(tokenizer_path())
    for text, *found in zip(texts, first, again):
        assert found[0].tolist() == found[1].tolist() == [*plain.encode(text, add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("mark", [packing.MARK, "w", "ab-cd"])
def test_words_encoded_together_have_the_ids_of_whole_texts(monkeypatch, mark):
    """Also where a word holds the mark that parts words, or where the mark is more than one id."""
    monkeypatch.setattr(packing, "MARK", mark)
    # Made up for the test: control characters, odd white space, combining marks, special tokens.
    odd = ["\x01", "a \x01 b\x01c", "w w. W", "ab-cd ab", "\t x\ty \u2028", "e\u0301 \u0301e ΣΑΣ", "it's 's 12.5 <|endoftext|>x", "\r\n \x00", ""]
    texts = [*odd, " ".join(_words(4, 1000)), *odd]
    plain = Tokenizer.from_file(tokenizer_path())
    found = packing.WordTokenizer(tokenizer_path()).encode(texts, 1)
    assert [ids.tolist() for ids in found] == [[*plain.encode(text, add_special_tokens=False).ids, 1] for text in texts]


def test_tokenizer_is_named_by_the_environment():
    assert tokenizer_path().startswith(os.environ["TOKENIZER_DIR"])
