import random
from itertools import combinations

import pytest

from contactflow.llm.near_duplicates import near_duplicate_components
from contactflow.llm.shingles import parity_sketch, shingle_set, sketch_distance


def _brute_force(rows):
    """Component by comparing every two shingle sets directly."""
    sets = []
    for _, text in rows:
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for space in "\t\n\x0b\x0c\r":
            words = words.replace(space, " ")
        words = [w for w in words.split(" ") if w]
        width = min(5, len(words))
        sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            root[find(i)] = find(j)
    groups = {}
    for i, (doc_id, _) in enumerate(rows):
        groups[find(i)] = min(groups.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), groups[find(i)]) for i, (doc_id, _) in enumerate(rows))


def _family(rng, words, copies, edits):
    """A made-up text and copies of it with some words replaced."""
    base = [f"w{rng.randrange(5000)}" for _ in range(words)]
    yield " ".join(base)
    for _ in range(copies):
        copy = list(base)
        for _ in range(rng.randint(0, edits)):
            copy[rng.randrange(words)] = f"x{rng.randrange(5000)}"
        yield " ".join(copy)


def test_components_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [t for words, copies, edits in [(150, 120, 6), (30, 40, 2), (8, 30, 2), (700, 25, 22), (4, 6, 1)] for t in _family(rng, words, copies, edits)]
    passage = " ".join(f"p{i}" for i in range(40))
    texts += [f"{passage} {' '.join(f'q{rng.randrange(10**6)}' for _ in range(rng.randint(3, 60)))}" for _ in range(60)]
    texts += [None, "", " \n\t", "one", "ONE", "OneÉ", "a b c d e", "A  b\tc d\ne", "a b c d e f"]
    rng.shuffle(texts)
    rows = list(enumerate(texts, 100))
    got = near_duplicate_components(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, got)) == _brute_force(rows)


def test_odd_rows(spark):
    rows = [(None, "a b c d e f", 1), (3, "a b c d e f", 2), (2, "A B c d e f", 3), (2, "A B c d e f", 3), (9, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, key int")
    got = sorted(map(tuple, near_duplicate_components(docs).collect()), key=str)
    assert got == sorted([(None, 2, None), (3, 2, 2), (2, 2, 2), (2, 2, 2), (9, 0, 9)], key=str)
    assert near_duplicate_components(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [3, 300, 5000])
def test_sketch_distance_is_a_lower_bound(size):
    one = shingle_set(" ".join(map(str, range(size))).encode())
    other = shingle_set(" ".join(map(str, range(size // 4, size + 40))).encode())
    differing = len(set(one.tolist()) ^ set(other.tolist()))
    assert 0 < sketch_distance(parity_sketch(one), parity_sketch(other)) <= differing
