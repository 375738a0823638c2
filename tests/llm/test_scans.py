"""Personal data, credentials, URLs and licenses, against plain Python rules."""

import random
import re
import textwrap

import brute
import pytest
from conftest import FILLER
from emberline.llm import credentials, jobs, licenses, personal_data, url_rules
from emberline.llm.text import matches
from pyspark.sql import functions as F

PIECES = ["a.b@c.de", "x@y", "@", "a@b.c_d@e.f", "1.2.3.4", "256.1.1.1", "1.2.3.4.5.6.7.8", "+1 (555) 555-0100", "+12",
          "4539578763621486", "4539 5787 6362 1486", "4539578763621487", "7" * 30, "1 2", "token = \"abcdef123\"",
          "PASSWORD:abc", "secret=token:abcdefgh", "api_key='k.e=y/12'", "AKIA" + "Z" * 16, "AKIAAKIA" + "Q1" * 9,
          "ab" * 12, "0123456789abcdef" * 2, "é", "🙂", "\n", " ", ".", "-", "_", "word", "=", "\""]


def odd_texts():
    rng = random.Random(5)
    return [None, "", " \n", "é@b.cd", "9" * 5000, "a@" * 3000, "1.1.1.1 " * 700, ("x" * 20000) + "a@b.cd",
            *["".join(rng.choices(PIECES, k=rng.randint(1, 25))) for _ in range(300)]]


def spans(rows, kinds):
    return [(r.kind, r.start, r.end) for r in rows if r.kind in kinds]


def test_personal_data_matches_plain_rules(documents):
    texts = odd_texts()
    found = {r.doc_id: r.personal_data for r in personal_data.find_personal_data(documents(texts)).collect()}
    for i, text in enumerate(texts):
        assert spans(found[i], ("email", "ip", "card", "phone")) == brute.personal_data(text), text


def test_checksums_and_context_decide(documents):
    texts = ["pay to GB82 WEST 1234 5698 7654 32 now", "pay to GB83 WEST 1234 5698 7654 32 now",
             "my card 378282246310005", "part 378282246310005"]
    found = personal_data.find_personal_data(documents(texts)).orderBy("doc_id").collect()
    assert [[s.kind for s in r.personal_data] for r in found] == [["iban"], [], ["account"], []]
    assert found[0].personal_data[0].text == "GB82 WEST 1234 5698 7654 32"


def test_context_reaches_past_other_numbers(documents):
    # A published sample card number.
    number = "378282246310005"
    texts = [f"my card (valid 12/25) {number}", f"{number} (12/25, 10 20) is my card", f"card 12/25 {'x' * 40} {number}",
             f"{'1/22/3/' * 5}{number} ok", f"card{'/12' * 11}/{number}", f"card{'/12' * 14}/{number}"]
    found = personal_data.find_personal_data(documents(texts)).orderBy("doc_id").collect()
    assert [[s.text for s in r.personal_data] for r in found] == [[number], [number], [], [], [number], []]


def test_context_is_the_text_on_both_sides(spark):
    texts = ["", "12", "a 12 bc 345-6 é 7 89 " * 5, "x" * 30 + "11 22" + "y" * 30, "1122 33"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", matches(F.col("text"), "[0-9]+", 12).alias("found")).collect()
    for text, found in rows:
        assert [tuple(m) for m in found] == [
            (m.start(), m.end(), m.group(), text[max(m.start() - 12, 0):m.start()], text[m.end():m.end() + 12])
            for m in re.finditer("[0-9]+", text)]


def test_account_numbers_end_where_their_country_says(documents):
    # Published sample numbers, of lengths that are and are not a multiple of four.
    numbers = ["ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "BE68539007547034",
               "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    texts = [f"{n} {after}" for n in numbers for after in ("BIC CAIXESBB", "EUR 20", "1500", "20 EUR", "now", numbers[0])]
    rows = personal_data.find_personal_data(documents(texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        found = [s.text for s in row.personal_data if s.kind == "iban"]
        assert found == [n for n in numbers if text.startswith(n)] + [numbers[0]] * text.endswith(f" {numbers[0]}"), text


def test_credentials_match_plain_rules(documents):
    texts = odd_texts()
    found = {r.repository: r.findings for r in credentials.scan_credentials(documents(texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert spans(found[i], ("assign", "access", "hex")) == brute.credentials(text), text


def test_widely_shared_values_are_examples(documents, clashing):
    example, live = "AKIA" + "EXAMPLE0" * 2, "AKIA" + "OWNED123" * 2
    texts = [(f"use {example} here", s) for s in ("a", "b", "c", None)] + [(f"key {live}, again {live}.", "a")] * 3
    texts += [(None, "a"), ("plain text", None)]
    docs = documents(texts, **clashing)
    cleaned = credentials.redact_live_credentials(docs)
    assert cleaned.columns == docs.columns
    out = {r.doc_id: r.text for r in cleaned.collect()}
    assert out == {i: (t if i not in (4, 5, 6) else "key <CREDENTIAL>, again <CREDENTIAL>.") for i, (t, _) in enumerate(texts)}
    finding = credentials.scan_credentials(docs).where("repository = 0").first().findings[0]
    assert (finding.owners, finding.repositories, finding.live) == (4, 4, False)


def test_values_copied_widely_within_one_source_are_examples(documents):
    # Made-up keys: one in very many documents of a source, one in a few.
    example, live = "AKIA" + "EXAMPLE0" * 2, "AKIA" + "OWNED123" * 2
    copies = credentials.EXAMPLE_REPOSITORIES
    texts = [f"use {example} in document {i}" for i in range(copies)] + [f"key {live} in document {i}" for i in range(5)]
    out = {r.doc_id: r.text for r in credentials.redact_live_credentials(documents(texts)).collect()}
    assert [out[i] for i in range(copies)] == texts[:copies]
    assert all(out[copies + i] == f"key <CREDENTIAL> in document {i}" for i in range(5))


def test_overlapping_credentials_are_cut_once(documents):
    out = credentials.redact_live_credentials(documents(["é token=" + "ab" * 14 + " end"])).first().text
    assert out == "é <CREDENTIAL> end"


def test_scans_of_no_documents(no_documents):
    assert personal_data.find_personal_data(no_documents).count() == 0
    assert credentials.scan_credentials(no_documents).count() == 0
    assert credentials.redact_live_credentials(no_documents).columns == no_documents.columns
    assert licenses.find_notices(no_documents).count() == 0


SITES = [url_rules.UrlRule(t, v) for t, v in (
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "allow"), ("com/de/", "block"))]


def plain_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = rest
    for c in "/?#":
        host = host.split(c)[0]
    path = rest[len(host):].split("?")[0].split("#")[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in SITES for site, _, start in [r.text.partition("/")]
            if ("." + host).endswith("." + site) and path.startswith("/" + start)]
    best = max(fits, key=lambda r: len(r.text), default=None)
    return host, path, best and best.text, best and best.verdict


def test_urls_match_plain_rules(spark):
    rng = random.Random(3)
    parts = ["http://", "://", "example.org", "www.", "Example.ORG", "my-example.org", "org", ".com", "/", "/es/", "/de/", "/en/1",
             "/en/", "12", "?", "#", "es", "x=1", "é", "İ"]
    urls = [None, "", "example.org/es/", "http://", "https://example.org", "a://b.org?/x", *[
        "http://" + "".join(rng.choices(parts, k=rng.randint(1, 6))) for _ in range(400)]]
    pages = spark.createDataFrame([(i % 380, u, "x", 1) for i, u in enumerate(urls)], "page_id long, url string, host string, token int")
    got = sorted((r.page_id, r.host, r.path, r.rule or "", r.verdict) for r in url_rules.judge_urls(pages, SITES).collect())
    assert got == sorted((i % 380, h, p, r or "", v or "allow") for i, u in enumerate(urls) for h, p, r, v in [plain_verdict(u)])


def test_patterns_decide_where_no_site_rule_does(spark):
    urls = ["http://x.net/a-casino.html", "http://x.net/casinos", "http://casino.org/", "http://free-bets.net", "http://free.net/bets"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, SITES).collect()}
    assert got == {0: (None, "block"), 1: (None, "allow"), 2: ("org/", "allow"), 3: (None, "block"), 4: (None, "allow")}
    with pytest.raises(ValueError):
        url_rules.judge_urls(pages, [url_rules.UrlRule("abc", "block")])
    assert url_rules.judge_urls(pages.where(F.lit(False)), SITES).count() == 0


def test_the_longest_site_rule_decides(spark, scratch):
    urls = ["http://www.example.org/en/12", "http://example.org/en/2", "http://example.org/es/1", "http://a.com/fr/", "http://a.com/de/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    got = {r.page_id: (r.rule, r.verdict) for r in jobs.url_verdicts(spark, scratch).collect()}
    assert got == {0: ("example.org/en/1", "block"), 1: ("org/", "allow"), 2: ("example.org/es/", "block"),
                   3: ("com/fr/", "allow"), 4: ("com/de/", "block")}


def test_license_notices_and_their_wording(documents):
    texts = [f"{FILLER}. {notice}. {FILLER}" for notice in licenses.TEMPLATES.values()]
    texts += ["Licensed under CC BY-ND 4.0", "a license to drive is needed", None, "", FILLER * 3000 + "\nReleased under the MIT License."]
    rows = licenses.find_notices(documents(texts)).orderBy("doc_id").collect()
    for i, (name, notice) in enumerate(licenses.TEMPLATES.items()):
        assert [n.license for n in rows[i].notices] == [name]
        assert texts[i][rows[i].notices[0].start:rows[i].notices[0].end] == notice
    assert [[n.license for n in r.notices] for r in rows[-5:]] == [[], [], [], [], ["MIT"]]


def test_every_notice_is_reported_at_its_own_place():
    finder = licenses.NoticeFinder(licenses.TEMPLATES)
    notices = list(licenses.TEMPLATES.values())
    # Made-up lines that list several licenses.
    for listed in (["Released under the MIT License", "Licensed under the Apache License, Version 2.0"], notices, notices[::-1]):
        text = ". ".join(listed) + "."
        assert [text[n["start"]:n["end"]] for n in finder.find(text)] == listed
    assert finder.find("This work is licensed under the GNU General Public License") == []


def test_licenses_are_known_in_all_their_wordings():
    finder = licenses.NoticeFinder(licenses.known_templates())
    # Made-up file headers around the licenses' own wording.
    for text, expected in {
            "Licensed under the MIT License": ["MIT"],
            "# SPDX-License-Identifier: Apache-2.0 OR MIT": ["Apache-2.0", "MIT"],
            "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General "
            "Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your "
            "option) any later version.": ["GPL-3.0"],
            "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser "
            "General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or "
            "(at your option) any later version.": ["LGPL-2.1"],
            "I lost my license. MIT is a school, as is Harvard or MIT": []}.items():
        assert [n["license"] for n in finder.find(text)] == expected, text
    for license, wordings in licenses.known_templates().items():
        wrapped = textwrap.fill(max(wordings, key=len), 80)
        assert [n["license"] for n in finder.find(f"{FILLER}\n{wrapped}\n{FILLER}")] == [license]
