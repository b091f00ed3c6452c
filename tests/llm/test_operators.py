"""Operators compared with direct, slow versions of the same rules on small made-up rows."""

import hashlib
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from contactflow.llm import queries
from contactflow.llm.contamination import PassageIndex, banded_distance, find_passages
from contactflow.llm.languages import fit_trigrams, identify_languages
from contactflow.llm.license_scan import detect, scan_licenses, signatures, spaces_before
from contactflow.llm.line_rules import judge_lines
from contactflow.llm.mixing import mix_sources, settle
from contactflow.llm.quotes import reply_order
from contactflow.llm.secret_scan import find_secrets
from contactflow.llm.sharding import balanced_bins, best_fit_decreasing, shard_documents
from contactflow.llm.trigrams import TrigramIndex, trigram_query
from contactflow.llm.url_rules import judge_urls, rule_table
from contactflow.llm.words import words_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made up for these tests; no real credentials.
TEXTS = [
    None, "", " ", "\n\n", "one", "Password: hunter22, Token='abc'", "api_key=0123456789abcdef0123456789abcdef éé",
    "x AKIA" + "A1" * 10 + " AKIA12 deadbeef" + "0" * 24, "token=secret=abcdefg TOKEN : \"zzzzzzz", "ſecret=abcdefgh apiKey=qwertyuiop",
    "Under the MIT license.\nApache License, Version 2.0! cc-by-nc CC BY NC by nc", "cc by nc cc by nc", "É under the mit license",
    "a b c d e f a b c d e g a b c d e", "a a a a a a a", "same line here\nsame line here\n\n \nsame line here \nlast | #1 * 2 < 3 > 4 & %$",
    " ".join(map(str, range(40))) + "\n" + " ".join(map(str, range(30))), "b " * 5000 + "c", "SPDX-License-Identifier: GPL-3.0 and released under the BSD 3-clause license",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A source folder with the made-up texts, an extra column and a row twice."""
    path = str(tmp_path_factory.mktemp("texts"))
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 4}") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "s3"), (None, "no id at all", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("size", F.lit("x"))
    docs.write.parquet(f"{path}/documents.parquet")
    return path


def _by_text(spark, folder, result):
    rows = {row.doc_id: row for row in result.collect()}
    assert len(rows) == len(TEXTS) + 1
    return [(text or "", rows[i]) for i, text in enumerate(TEXTS)]


def _repeated(words):
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}) if len(words) < 200 else None


def test_line_quality(spark, folder):
    for text, row in _by_text(spark, folder, queries.line_quality(spark, folder)):
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        repeated = _repeated(words)
        assert repeated is None or row.n_repeat_words == repeated
        assert row.base_failed == (len(words) < 10 or 100 * row.n_repeat_words > 20 * len(words))
        assert not (row.kept and row.base_failed)


def test_lines_are_cleaned_before_the_verdict(spark):
    prose = "\n".join(f"This is line {i}, with {i * 7} words about topic {i * i}." for i in range(12))
    rows = [(1, f"Home | News | Sport | Login\n{prose}\nRead more"), (2, "News | Sport | Home | More\n" * 5 + prose[:80]), (3, prose)]
    got = {r.doc_id: r.quality for r in judge_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got[1].clean_text == prose and got[1].kept
    assert not got[2].kept
    assert got[3].clean_text == prose and got[3].kept


def test_headings_bullets_and_words_that_hold_a_phrase_are_kept(spark):
    clean = ["## Related work", "* apples", "  * pears", "# Results", "The design upgrade was finished in May."] + [f"* fruit{i}" for i in range(12)]
    failing = ["* * * *", "####", "## $$$ ### %%%", "Sign up today!", "Please click here."]
    [row] = judge_lines(spark.createDataFrame([("\n".join(clean + failing),)], "text string")).collect()
    assert row.quality.clean_text.split("\n") == clean
    [row] = judge_lines(spark.createDataFrame([("\n".join(clean),)], "text string")).collect()
    assert row.quality.kept


def test_secrets(spark, folder):
    rules = [("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2), ("access", "AKIA[A-Z0-9]+", 20, 0), ("hex", "[0-9a-f]+", 24, 0)]
    for text, row in _by_text(spark, folder, queries.document_secrets(spark, folder)):
        spans = sorted((m.start(), k, m.end()) for k, (_, p, least, g) in enumerate(rules) for m in re.finditer(p, text, re.ASCII) if len(m[g]) >= least)
        listed = ",".join(f"{rules[k][0]}:{start}:{end}" for start, k, end in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(k == i for _, k, _ in spans) for i in range(3)]
        assert set(listed.split(",")) <= set(row.spans.split(",")) or not listed


@pytest.mark.parametrize("pattern", [r"ab+cde", r"(foo|bar)baz", r"x?yzzy[0-9]", r"(?i:Hello) w", r"[0-9a-f]+", r"(abc){2,}d", r"a.c(def|gh?i)*jkl", r"(?:ab|cd)(?:ef|gh)"])
def test_trigram_queries_miss_no_match(pattern):
    rng = random.Random(pattern)
    texts = ["".join(rng.choice("abcdefghijklxyz0foobarbaz Hw") for _ in range(12)) for _ in range(3000)]
    texts += ["abbcde", "foobaz", "barbaz", "yzzy1", "HELLO w", "abcabcd", "axcjkl", "axcdefghijkl", "cdgh"]
    held = TrigramIndex([trigram_query(pattern)]).candidates([t.encode() for t in texts])[0]
    assert all(held[i] for i, t in enumerate(texts) if re.search(pattern, t))


def test_licenses(spark, folder):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for text, row in _by_text(spark, folder, queries.document_licenses(spark, folder)):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = sorted((i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) or not places
        assert 0 <= row.score <= 1
    assert row.labels == "bsd-3-clause,gpl-3"


@pytest.mark.parametrize("notice, label", [
    ("under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License", "gpl-3"),
    ("the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License", "lgpl-2.1"),
    ("GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991", "gpl-2"),
    ("under version 2 of the GNU General Public License", "gpl-2"),
    ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that", "bsd"),
    ("Neither the name of the owner nor the names of its contributors may be used to endorse or promote products derived from this software", "bsd-3-clause"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("This code has a BSD license.", "bsd"),
    ("Licensed under the GPL.", "gpl"),
    ("licensed under the GPL, version 3", "gpl-3"),
    ("released under the GNU GPL version 3 license", "gpl-3"),
    ("This source is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2"),
    ("He was granted a licence to sell fish in general.", None),
])
def test_usual_license_notices(notice, label):
    joined = b" " + b" ".join(words_of(notice.encode())) + b" "
    assert {found for _, _, found, _ in detect(joined, signatures())} == ({label} if label else set())


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(2)
    say = lambda n: " ".join("".join(rng.choice("etaoinshr") for _ in range(rng.randint(2, 8))) for _ in range(n))
    items = [(i, say(rng.randint(6, 60))) for i in range(30)] + [(98, None), (99, "short")]
    docs, leaked = [], set()
    for i in range(120):
        text = say(rng.randint(0, 300))
        if i % 3 == 0:
            item, passage = items[i % 30]
            for _ in range(int(0.05 * len(passage)) if i % 2 else 0):
                at = rng.randrange(len(passage))
                passage = passage[:at] + rng.choice(["", "x"]) + passage[at + 1 :]
            text += " " + passage.upper() + ", " + say(20)
            leaked.add((i, item))
        docs.append((i, text))
    found = find_passages(spark.createDataFrame([*docs, (500, None)], "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == leaked
    assert find_passages(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame([], "item_id int, text string")).count() == 0


def test_part_of_a_benchmark_item_is_a_leak(spark):
    rng = random.Random(5)
    say = lambda n: " ".join("".join(rng.choice("etaoinshr") for _ in range(rng.randint(2, 8))) for _ in range(n))
    items = [(i, say(26 + i)) for i in range(20)] + [(20, "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(120)))]
    halves = [(i, text[: len(text) // 2] if i == 20 else " ".join(text.split()[(len(text.split()) // 2) * (i % 2) :][: len(text.split()) // 2])) for i, text in items]
    docs = [(i, f"{say(50)} {half}" + (f" {say(50)}" if i % 3 else "")) for i, half in halves] + [(100, say(400))]
    docs += [(200 + i, half[:30] + half[31:]) for i, half in halves[:20]]
    found = find_passages(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(21)] + [(200 + i, i) for i in range(20)]


def test_banded_distance():
    assert banded_distance(b"kitten", b"xxsitting", 5, 3) == 2
    assert banded_distance(b"abcdef", b"zabdefz", 3, 2) == 1
    assert banded_distance(b"abcdef", b"uvwxyzuvw", 3, 2) == 3


def test_shards(spark, folder):
    rows = shard_documents(spark.read.parquet(f"{folder}/documents.parquet"), 4).collect()
    assert len(rows) == len(TEXTS) + 2
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    for r in rows:
        text = (TEXTS[r.doc_id] if r.doc_id is not None else "no id at all") or ""
        assert (r.size, r.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(1)
    texts = [f"{i} " * rng.randint(1, 80) for i in range(1500)]
    rows = list(enumerate(texts + texts[:200] * 3 + ["the same big group " * 5] * 3000))
    got = shard_documents(spark.createDataFrame(rows, "doc_id int, text string"), 8).collect()
    totals = [sum(r["size"] for r in got if r.shard == s) for s in range(8)]
    assert max(totals) < 1.02 * min(totals)
    homes = {}
    for r in got:
        homes.setdefault(rows[r.doc_id][1], set()).add(r.shard)
    assert all(len(shards) == 1 for text, shards in homes.items() if "big group" not in text)


def test_best_fit_takes_the_tightest_bin():
    assert best_fit_decreasing({1: 6, 2: 5, 3: 4, 4: 5}, 10) == {1: 0, 2: 1, 4: 1, 3: 0}
    assert max(balanced_bins({i: i + 1 for i in range(100)}, 7).values()) == 6
    assert balanced_bins({}, 3) == {}


def test_mix_reaches_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.choice([0, 1, 5, 40, 300, 2000]), rng.choice(["a", "a", "a", "b", "b", "c", None])) for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mix_sources(docs).collect()
    again = {(r.doc_id, r.copies) for r in mix_sources(docs.repartition(5)).collect()}
    assert {(r.doc_id, r.copies) for r in got} == again
    assert sum({r.source_size: r.target for r in got}.values()) == pytest.approx(sum(r["size"] for r in got))
    for whole in {r.source_size for r in got}:
        part = [r for r in got if r.source_size == whole]
        assert sum(r.taken for r in part) == pytest.approx(part[0].target, abs=2000)
        assert all(r.taken == r.copies * r["size"] <= 3 * r["size"] for r in part)


def test_settling_is_fair_and_keeps_the_sum():
    sizes = np.array([9.0, 7, 5, 4, 4, 3, 1, 1])
    rounds = np.array([settle(sizes, np.full(8, 0.3), np.random.default_rng(i)) for i in range(3000)])
    assert np.allclose(rounds @ sizes, 0.3 * sizes.sum())
    assert ((rounds > 0) & (rounds < 1)).sum(axis=1).max() <= 1
    assert np.abs(np.array([settle(sizes, np.full(8, 0.3), np.random.default_rng(i)) for i in range(20_000)]).mean(axis=0) - 0.3).max() < 0.02


def test_odd_sources(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert mix_sources(docs).count() == len(TEXTS) + 2
    for operator in (mix_sources, shard_documents):
        assert operator(docs.limit(0)).count() == 0


def test_url_rules(spark):
    urls = [None, "", "no scheme/com/", "http://example.com", "http://EXAMPLE.com/en/x?y=/z/", "https://www.example.com/en/", "ftp://a.b.net/es/1#/", "x://net/fr", "x://q.net/fr/a", "http://notexample.com/en/", "http://www.example.org/en/://x.com/", "a://b.com/c://d.net/es/", "http://com?x/"]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls + urls[:5])], "page_id int, url string, rule string").withColumn("fit", F.lit(1))
    table = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]
    for row in judge_urls(pages, rule_table(spark, table)).collect():
        rest = row.url.split("://", 1)[1] if row.url and "://" in row.url else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = host.lower()
        fits = [(len(r), r, v) for r, v in table for h, p in [r.split("/", 1)] if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert tuple(row.url_rule) == (host, path, rule, verdict)


def test_replies_follow_their_quotes(spark):
    # Invented mail exchange.
    rows = [
        ("a", 1, "Shall we meet on Monday?"), ("a", 2, "> Shall we meet on monday\nYes, at ten."),
        ("a", 3, "> Yes, at ten.\n>> Shall we meet on Monday?\nFine."), ("a", 4, "> Shall we meet  on Monday?\nNot me."), ("a", 5, "> never written\nWhat?"),
        ("b", 1, "Shall we meet on Monday?"), ("b", 2, None), (None, 3, "x"),
    ]
    got = {(r.conv_id, r.turn): (r.reply_to, r.thread, r.depth, r.text) for r in reply_order(spark.createDataFrame(rows, "conv_id string, turn int, text string")).collect()}
    assert got == {
        ("a", 1): (None, 1, 0, "Shall we meet on Monday?"), ("a", 2): (1, 1, 1, "Yes, at ten."), ("a", 3): (2, 1, 2, "Fine."),
        ("a", 4): (1, 1, 1, "Not me."), ("a", 5): (None, 5, 0, "What?"), ("b", 1): (None, 1, 0, "Shall we meet on Monday?"),
        ("b", 2): (None, 2, 0, None), (None, 3): (None, 3, 0, "x"),
    }


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    parts = {"en": ["the", "ing", "and", "er"], "de": ["sch", "ung", "der", "ü"], "fr": ["eau", "les", "é", "oi"]}
    say = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))
    model = fit_trigrams(spark.createDataFrame([(lang, say(lang, 60)) for lang in parts for _ in range(20)] + [(None, "x"), ("en", None)], "lang string, text string"))
    rows = [(lang, say(lang, 15), None, f"{lang}.example.{lang}") for lang in parts for _ in range(30)] + [("de", "", "de-AT", None), ("fr", None, None, "fr.example.fr"), ("fr", None, "zz", "new.example.fr")]
    got = identify_languages(spark.createDataFrame(rows, "truth string, text string, declared string, host string"), model).collect()
    assert len(got) == len(rows)
    assert all(r.language == r.truth and 0 < r.confidence <= 1 for r in got)


def test_long_reply_chains_are_followed_to_their_start(spark):
    # made-up chat: every message quotes the one before it; a second chat has a single message
    chat = [("a", 0, "line 0")] + [("a", i, f"> line {i - 1}\nline {i}") for i in range(1, 21)] + [("b", 0, "alone")]
    found = reply_order(spark.createDataFrame(chat, "conv_id string, turn int, text string")).collect()
    assert sorted((r.conv_id, r.turn, r.thread, r.depth) for r in found) == [("a", i, 0, i) for i in range(21)] + [("b", 0, 0, 0)]


def test_a_quoted_line_comes_from_its_latest_writer(spark):
    # made-up chats: a short answer is given more than once; in the second, every message repeats and quotes it
    chat = [("a", 1, "Yes."), ("a", 2, "Is it late?"), ("a", 3, "Yes."), ("a", 4, "> Yes.\nThen go."), ("c", 1, "> Yes.\nWho said so?")]
    chat += [("b", i, "> Yes.\nYes.") for i in range(300)]
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        found = reply_order(spark.createDataFrame(chat, "conv_id string, turn int, text string")).collect()
    finally:
        spark.conf.unset(merging)
    got = {(r.conv_id, r.turn): (r.reply_to, r.thread, r.depth) for r in found}
    assert got[("a", 4)] == (3, 3, 1)
    assert got[("c", 1)] == (None, 1, 0)
    assert all(got[("b", i)] == (i - 1 if i else None, 0, i) for i in range(300))


def test_languages_without_labelled_texts_or_rows(spark):
    # One task of many has texts; then no text is labelled; then there is none.
    labelled = spark.createDataFrame([("en", "the words of a text")], "lang string, text string").repartition(8)
    rows = spark.createDataFrame([("the words", None, None)], "text string, declared string, host string")
    assert identify_languages(rows, fit_trigrams(labelled)).first().language == "en"
    for none in (labelled.limit(0), labelled.withColumn("lang", F.lit(None).cast("string"))):
        assert tuple(identify_languages(rows, fit_trigrams(none)).first())[-2:] == (None, None)
    assert identify_languages(rows.limit(0), fit_trigrams(labelled)).count() == 0


def test_a_phrase_of_many_items_is_no_leak(spark):
    # Made-up questions that begin alike; each goes on in its own words.
    rng = random.Random(6)
    say = lambda n: " ".join("".join(rng.choice("etaoinshr") for _ in range(rng.randint(3, 8))) for _ in range(n))
    phrase = "which of the following statements about the passage above is true"
    items = [(i, f"{phrase} {say(30)}") for i in range(400)]
    items.append((400, items[0][1].upper()))
    half = " ".join(items[7][1].split()[20:])
    docs = [(1, f"{say(9)} {phrase} {say(9)}"), (2, f"{phrase} " * 3000), (3, f"{say(20)} {half}"), (4, items[0][1])]
    found = find_passages(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(3, 7), (4, 0), (4, 400)]


def test_common_grams_lose_no_item():
    rng = random.Random(8)
    say = lambda n: " ".join("".join(rng.choice("etaoinshr") for _ in range(rng.randint(3, 8))) for _ in range(n)).encode()
    items = [(i, b"the usual opening words of it " + say(rng.randint(1, 40))) for i in range(600)]
    index = PassageIndex(items)
    assert len(index.grams) < sum(len(text) - 7 for _, text in items) - 5000
    for item, text in items[::20]:
        assert item in {found for found, *_ in index.search(say(30) + b" " + text + b" " + say(30))}
    started = time.perf_counter()
    index.search(b"the usual opening words of it " * 300)
    assert time.perf_counter() - started < 10


def test_wrapped_prose_keeps_its_lines(spark):
    prose = "Each spring the bell rang twice, and\nevery boy in the valley was expected to sign up\nfor the long walk, whatever the weather was.\nThose who came back were asked to read more books."
    [row] = judge_lines(spark.createDataFrame([(prose,)], "text string")).collect()
    assert row.quality.clean_text == prose and row.quality.kept


def test_many_license_notices_take_time_in_proportion():
    def seconds(count):
        joined = b" " + b" ".join(words_of(b'"license": "MIT", released under the mit license\n' * count)) + b" "
        started = time.perf_counter()
        found = detect(joined, signatures())
        assert len(spaces_before(joined, [start for start, *_ in found])) >= count
        return time.perf_counter() - started

    assert seconds(16_000) < 6 * max(seconds(4_000), 0.05)


def test_kinds_of_secrets_and_invalid_bytes(spark):
    # Made up for this test; no real credentials.
    made_up = {
        "cloud": ["ASIA" + "B2" * 8, "AIza" + "x-Y_9" * 7, "AccountKey=" + "Ab+/" * 21 + "Ab=="], "packages": ["npm_" + "aB3" * 12, "pypi-" + "Ab_-9" * 11],
        "code-host": ["glpat-" + "aB3-_" * 4], "database": ["postgres://user:pa%20ss@db.example/x", "mongodb+srv://u:p@h"], "mail": ["SG." + "a" * 22 + "." + "b" * 43],
    }
    for kind, texts in made_up.items():
        for text in texts:
            [row] = find_secrets(spark.createDataFrame([(f"é {text} z",)], "text string")).collect()
            assert (kind, 2) in {(s.kind, s.start) for s in row.secrets}, text
    [row] = find_secrets(spark.sql("select concat(cast(X'FF20' as string), 'password=abcdefgh') text")).collect()
    assert [(s.kind, s.start, s.end) for s in row.secrets] == [("assign", 2, 19)]


def test_messages_keep_their_words_and_columns(spark):
    # Made-up mails: quotes before, between and behind own words, with blank lines around them.
    mails = {
        "own": "own", "\n two lines \n\n": "\n two lines \n\n", "> q\n\nown": "own", "Hi,\n\n> q\n>> r\n\n  own\n\nend ": "Hi,\n  own\n\nend ",
        "own\n\n> q\n": "own", "> only": "", "> a\none\n> b\ntwo": "one\ntwo",
    }
    rows = [("c", i, "user", text, i) for i, text in enumerate(mails)]
    got = reply_order(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string, thread int")).orderBy("turn").collect()
    assert [r.text for r in got] == list(mails.values())
    assert {r.role for r in got} == {"user"}


@pytest.mark.parametrize("operator", [reply_order, judge_lines, find_secrets, scan_licenses])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], "conv_id string, turn int, text string")).count() == 0
