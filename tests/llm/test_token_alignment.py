import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from contactflow.llm.encoders import ByteLevelEncoder, PieceEncoder
from contactflow.llm.token_alignment import align_ends, align_tokens, merge_path

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    None, "", " ", "\n", "a", "Hello world", "Hello  world \n\n next\tline ", "naïve café ÉTÉ straße", "日本語のテキスト 🙂🙂", "<|endoftext|> <s> <0x41>", "mark ▁ in text",
    "x y 　 z", "aaaa " * 400, "no-spaces-" * 900, "\x00\x01 control", "it's we'll 12345 67,890.12 %%%", "Hello world", "ends in space ", " starts  wide",
]


def _direct(texts):
    """Each text encoded whole by the vocabularies' own libraries, and all pairs of tokens compared."""
    tokenizer, pieces = Tokenizer.from_file(PATHS[0]), PieceEncoder(PATHS[1])
    tokenizer.encode_special_tokens = True
    bytes_of = [ByteLevelEncoder(PATHS[0]).pieces, pieces.pieces]
    rows, held = [], Counter()
    for text in texts:
        ids = [tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode([text])[0]] if text else [[], []]
        if not text or any(b"".join(table[i] for i in side) != (" " + text).encode() for table, side in zip(bytes_of, ids)):
            rows.append((0, 0, 0, 0, "", Counter()))
            continue
        ends = [np.cumsum([len(table[i]) for i in side]).tolist() for table, side in zip(bytes_of, ids)]
        shared = sorted(set(ends[0]) & set(ends[1]))
        groups = [[[i for i, e in zip(side, end) if low < e <= high] for side, end in zip(ids, ends)] for low, high in zip([0, *shared], shared)]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        links, j = Counter(), 0
        for a, end_a, start_a in zip(ids[0], ends[0], [0, *ends[0]]):
            while ends[1][j] <= start_a:
                j += 1
            k = j
            while k < len(ids[1]) and (ends[1][k - 1] if k else 0) < end_a:
                links[a, ids[1][k]] += 1
                k += 1
        held.update(links.keys())
        rows.append((*map(len, ids), len(groups), links.total(), hashlib.sha256(written.encode()).hexdigest(), links))
    most = Counter()
    for (a, _), docs in held.items():
        most[a] = max(most[a], docs)
    return [
        (*row[:4], sum(n for p, n in row[5].items() if held[p] == most[p[0]]), sum(n * held[p] for p, n in row[5].items()), row[4]) for row in rows
    ]


def test_alignment_equals_direct_comparison(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("aeinrst é") for _ in range(rng.randint(1, 9))) for _ in range(60)]
    texts = TEXTS + [" ".join(rng.choices(words, k=rng.randint(1, 50))) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, a string").repartition(3)
    got = sorted(map(tuple, align_tokens(docs, *PATHS)[0].collect()))
    assert got == [(i, *row) for i, row in enumerate(_direct(texts))]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (1, "one two"), (1, "one two")], "doc_id bigint, text string")
    aligned, pairs = align_tokens(docs, *PATHS)
    assert [tuple(r)[1:7] for r in aligned.collect()] == [(2, 2, 2, 2, 2, 6)] * 3
    assert [(r.docs, r.best) for r in pairs.collect()] == [(3, True)] * 2
    assert align_tokens(docs.limit(0), *PATHS)[0].count() == 0
    broken = spark.sql("select 1L doc_id, cast(X'41FF42' as string) text")
    assert tuple(align_tokens(broken, *PATHS)[0].first()) == (1, 0, 0, 0, 0, 0, 0, "")


def test_long_runs_of_white_space_and_letters():
    encoder = ByteLevelEncoder(PATHS[0])
    text = " " * 1_000_000 + "b" + "a" * 100_000
    assert b"".join(encoder.pieces[i] for i in encoder.encode([text])[0]) == text.encode()


@pytest.mark.parametrize("piece", [1, 2, 7, 1000])
def test_pieces_of_the_merge_path_give_the_same_alignment(piece):
    rng = np.random.default_rng(piece)
    a, b = (np.unique(np.append(rng.integers(1, 400, 150), 400)) for _ in range(2))
    cuts = merge_path(a, b, piece)
    assert max(i + j - k - m for (k, m), (i, j) in zip(cuts, cuts[1:])) <= piece + 1
    for got, whole in zip(align_ends(a, b, piece), align_ends(a, b)):
        assert got.tolist() == whole.tolist()
    overlaps = {(i, j) for i in range(len(a)) for j in range(len(b)) if max(a[i - 1] if i else 0, b[j - 1] if j else 0) < min(a[i], b[j])}
    of_a, of_b, _, shared = align_ends(a, b, piece)
    assert set(zip(of_a.tolist(), of_b.tolist())) == overlaps and len(of_a) == len(overlaps)
    assert shared.tolist() == sorted(set(a.tolist()) & set(b.tolist()))
