import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from contactflow.llm.importance import bucket_counts, importance_resample, runs_across_lines

# Made-up texts: repeated lines, lines without words, runs over several lines.
TEXTS = [
    None, "", " \n\t", "one two\nthree", "one two\nthree\n\n...\nfour", "Same line here\nSame line here\nother ünïcode", "a\nb\nc\nd e f g",
    "word " * 30, *(f"number {i} of the texts\nthat share this line\n" + "and more words " * (i % 9) for i in range(40)),
]
TARGET = ["share this line", "and more words", None, "target only"]


def _runs(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _direct(rows, target, longest, buckets):
    """The same scores from whole texts, without lines."""
    raw = Counter(crc32(r.encode()) % buckets for _, t in rows for r in _runs(t, longest)[1])
    wanted = Counter(crc32(r.encode()) % buckets for t in target for r in _runs(t, longest)[1])
    scored = []
    for doc_id, text in rows:
        words, runs = _runs(text, longest)
        found = [crc32(r.encode()) % buckets for r in runs]
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (raw.total() + buckets) / ((raw[b] + 1) * (wanted.total() + buckets)))) for b in found)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words) >= 20))
    able = sorted((row for row in scored if row[4]), key=lambda row: (-row[3], row[0]))
    rank = {row[0]: place for place, row in enumerate(able[: 30 * len(able) // 100], 1)}
    return sorted((*row[:4], rank.get(row[0])) for row in scored)


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 50)])
def test_draw_equals_direct_computation(spark, longest, buckets):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id bigint, text string, weight int")
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = importance_resample(docs, target, (30, 100), longest=longest, buckets=buckets).collect()
    assert sorted(map(tuple, got)) == _direct(rows, TARGET, longest, buckets)


def test_runs_over_line_ends_complete_the_count(spark):
    for text in TEXTS:
        lines = Counter(r for line in (text or "").split("\n") for r in _runs(line, 4)[1])
        across = Counter(r.decode() for r in runs_across_lines((text or "").encode(), 4))
        assert lines + across == Counter(_runs(text, 4)[1])


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "x " * 25), (1, "x " * 25), (1, "x " * 25), (2, None)], "doc_id bigint, text string")
    got = importance_resample(docs, docs.limit(0), (50, 100)).collect()
    assert sorted(r["rank"] or 0 for r in got) == [0, 0, 0, 1]
    assert {(r.n_features, r.weight) for r in got if r.doc_id == 2} == {(0, 0)}
    assert importance_resample(docs.limit(0), docs).count() == 0
    assert bucket_counts(docs.limit(0)).sum() == 0
