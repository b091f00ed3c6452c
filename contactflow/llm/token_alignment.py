"""Align the tokens that two tokenizers cut the same texts into.

Both token sequences cover the same bytes, so aligning them is merging two sorted lists of token ends.

* **Merge path.** A diagonal of the merge grid holds all ways to have merged a given number of ends.
  A binary search finds the one that the merge passes through. Diagonals at equal distances cut the
  merge into pieces of equal work that need nothing from one another, however long a text is.
* **Overlaps.** Between two neighbouring ends lies one token of each side: one overlapping pair.
* **Groups.** Where tokens of both sides end, a group ends. A group may begin in one piece and end
  in a later one; counting shared ends over all pieces stitches it together.

No token of either side reaches over the gap between two words. Texts are therefore taken apart at
these gaps, and every distinct word is encoded and aligned once in a worker's time. How many documents hold a
pair of linked tokens is counted by Spark over the whole table.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.llm.encoders import ByteLevelEncoder, PieceEncoder
from contactflow.llm.storage import stored

# Token ends merged in one piece.
PIECE_ENDS = 1 << 16
# Before the spaces that lead to the next word.
_GAP = re.compile(r"(?<=\S)(?= +\S)")
# Characters of texts aligned together, and bytes of words that a worker remembers.
BLOCK_CHARS = 1 << 20
REMEMBERED_BYTES = 1 << 22
_NONE = np.empty(0, np.int64)


def merge_path(a: np.ndarray, b: np.ndarray, piece: int = PIECE_ENDS) -> list[tuple[int, int]]:
    """Cuts ``(i, j)`` of the merge of two sorted lists, ``piece`` steps apart; equal ends stay together."""
    cuts = []
    for diagonal in range(0, len(a) + len(b), piece):
        low, high = max(0, diagonal - len(b)), min(diagonal, len(a))
        while low < high:
            middle = (low + high) // 2
            if a[middle] <= b[diagonal - middle - 1]:
                low = middle + 1
            else:
                high = middle
        i, j = low, diagonal - low
        cuts.append((i, j + 1 if i and j < len(b) and a[i - 1] == b[j] else j))
    return [*cuts, (len(a), len(b))]


def align_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping pairs (positions in ``a`` and in ``b``), the end of each overlap, and the ends that both lists share."""
    cuts = merge_path(a, b, piece)
    pieces = [(_NONE,) * 4]
    for (i, j), (next_i, next_j) in zip(cuts, cuts[1:]):
        ends_a, ends_b = a[i:next_i], b[j:next_j]
        merged = np.concatenate([ends_a, ends_b])
        merged.sort(kind="stable")
        again = np.diff(merged, prepend=-1) == 0
        ends = merged[~again]
        # A token that ends in a later piece follows the last one that ends in this piece.
        pieces.append((i + np.searchsorted(ends_a, ends), j + np.searchsorted(ends_b, ends), ends, merged[again]))
    return tuple(map(np.concatenate, zip(*pieces)))


def _gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all entries of the runs that begin at ``starts``."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


class _Numbers(dict):
    """Numbers words in the order of their first appearance."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


class AlignedWords:
    """Words with their tokens of both sides, each aligned once."""

    def __init__(self, encoder_a, encoder_b):
        self.encoders = encoder_a, encoder_b
        self.widths = [np.array([len(p) for p in e.pieces], np.int64) for e in self.encoders]
        self.ids = max(map(len, self.widths))
        # Written ids: followed by more tokens of the side, by the other side, or by the next group.
        self.written = [f"{i}{mark}".encode() for mark in ",|;" for i in range(self.ids)]
        self.written_widths = np.array(list(map(len, self.written)), np.int64)
        self.forget()

    def forget(self) -> None:
        self.number = _Numbers()
        self.bytes = 0
        # For each word: tokens of both sides, groups, links; all -1 where the tokens don't spell it.
        self.counts = np.empty((0, 4), np.int64)
        self.link_starts = np.empty(0, np.int64)
        self.links = np.empty(0, np.int64)
        self.groups: list[bytes] = []

    def _write(self, ids: list[np.ndarray], ends: list[np.ndarray], shared: np.ndarray) -> tuple[bytes, np.ndarray]:
        """All groups as text, and where each one ends in it."""
        group = [np.searchsorted(shared, e) for e in ends]
        last = [np.searchsorted(e, shared, "right") for e in ends]
        closes = [shared[g] == e for g, e in zip(group, ends)]
        codes = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        codes[np.arange(len(ids[0])) + np.concatenate([[0], last[1]])[group[0]]] = ids[0] + closes[0] * self.ids
        codes[np.arange(len(ids[1])) + last[0][group[1]]] = ids[1] + 2 * closes[1] * self.ids
        return b"".join(map(self.written.__getitem__, codes.tolist())), np.cumsum(self.written_widths[codes])[last[0] + last[1] - 1]

    def learn(self, words: list[str]) -> None:
        """Encode and align new words. They are joined to one text, as its tokens keep the words apart."""
        text = "".join(words)
        ids = [np.array(e.encode([t])[0], np.int64) for e, t in zip(self.encoders, (text, text[1:]))]
        spelled = text.encode()
        if any(b"".join(map(e.pieces.__getitem__, side.tolist())) != spelled for e, side in zip(self.encoders, ids)):
            if len(words) > 1:
                self.learn(words[: len(words) // 2])
                self.learn(words[len(words) // 2 :])
                return
            counts, groups, links = np.full((1, 4), -1), [b""], _NONE
        else:
            ends = [np.cumsum(width[side]) for width, side in zip(self.widths, ids)]
            of_a, of_b, overlaps, shared = align_ends(*ends)
            written, written_ends = self._write(ids, ends, shared)
            word_ends = np.cumsum([len(w.encode()) for w in words])
            last = np.stack([np.searchsorted(e, word_ends, "right") for e in (*ends, shared, overlaps)], axis=1)
            counts = np.diff(last, axis=0, prepend=0)
            cuts = written_ends[last[:, 2] - 1].tolist()
            groups = [written[start : end - 1] for start, end in zip([0, *cuts], cuts)]
            links = ids[0][of_a] << 32 | ids[1][of_b]
        self.bytes += len(spelled)
        held = np.maximum(counts[:, 3], 0)
        self.link_starts = np.concatenate([self.link_starts, len(self.links) + np.cumsum(held) - held])
        self.links = np.concatenate([self.links, links])
        self.counts = np.concatenate([self.counts, counts])
        self.groups += groups

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Counts and digest of each text; then text number, token pair and occurrences of its distinct links."""
        if self.bytes > REMEMBERED_BYTES:
            self.forget()
        known = len(self.number)
        numbers = [list(map(self.number.__getitem__, _GAP.split(" " + text))) if text else [] for text in texts]
        new = list(islice(self.number, known, None))
        # White space at the end of a text would run into the word behind it.
        ends = [0, *(i for i, word in enumerate(new, 1) if word[-1].isspace()), len(new)]
        for start, end in zip(ends, ends[1:]):
            if start < end:
                self.learn(new[start:end])

        every = np.fromiter(chain.from_iterable(numbers), np.int64)
        key, times = np.unique(np.repeat(np.arange(len(texts)), list(map(len, numbers))) * len(self.number) + every, return_counts=True)
        text, word = np.divmod(key, max(len(self.number), 1))
        spelled = np.bincount(text, self.counts[word, 0] < 0, len(texts)) == 0
        text, word, times = (column[spelled[text]] for column in (text, word, times))
        counts = np.stack([np.bincount(text, times * self.counts[word, k], len(texts)).astype(np.int64) for k in range(4)], axis=1)
        groups = self.groups.__getitem__
        digests = [hashlib.sha256(b";".join(map(groups, own))).hexdigest() if own and ok else "" for own, ok in zip(numbers, spelled)]

        held = self.counts[word, 3]
        pairs, pair = np.unique(self.links[_gather(self.link_starts[word], held)], return_inverse=True)
        key, place = np.unique(np.repeat(text, held) * len(pairs) + pair, return_inverse=True)
        text, pair = np.divmod(key, max(len(pairs), 1))
        return counts, digests, text, pairs[pair], np.bincount(place, np.repeat(times, held), len(key)).astype(np.int64)


_FIELDS = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "a", "b", "times"]
_SCHEMA = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, a array<int>, b array<int>, times array<int>"


def _readable(text: bytes | None) -> str | None:
    """The text, or None if it is missing or not valid UTF-8."""
    try:
        return None if text is None else text.decode()
    except UnicodeDecodeError:
        return None


def _blocks(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Runs of texts of bounded length; a longer text stands alone."""
    block, chars = [], 0
    for text in texts:
        if block and chars + len(text or "") > BLOCK_CHARS:
            yield block
            block, chars = [], 0
        block.append(text)
        chars += len(text or "")
    if block:
        yield block


@lru_cache(maxsize=1)
def _aligned_words(path_a: str, path_b: str) -> AlignedWords:
    """The words that this Python worker has aligned, kept from task to task."""
    return AlignedWords(ByteLevelEncoder(path_a), PieceEncoder(path_b))


def _aligner(path_a: str, path_b: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _aligned_words(path_a, path_b)
        for batch in batches:
            ids, start = batch.column(0), 0
            for block in _blocks([_readable(t) for t in batch.column(1).cast(pa.binary()).to_pylist()]):
                counts, digests, text, pairs, times = known.align(block)
                offsets = pa.array(np.searchsorted(text, np.arange(len(block) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for values in (pairs >> 32, pairs & 0xFFFFFFFF, times)]
                columns = [ids.slice(start, len(block)), *map(pa.array, counts.T), pa.array(digests, pa.string()), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["id", *_FIELDS])
                start += len(block)

    return run


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, id_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Aligned documents, and the linked token pairs of the whole table.

    The first table has for every row of ``docs``: the id, the numbers of tokens of both sides, of
    groups and of links, ``groups_sha256`` over the groups in order, ``n_best`` (links to the token that
    most documents link with the same byte-level token) and ``count_sum`` (documents holding the pair,
    summed over links). The second has ``a, b, docs, best`` for each pair of token ids.

    A text that is null, empty, not valid UTF-8, or that one side's tokens don't spell, counts as having
    no tokens. Rows with a repeated or missing id count as documents of their own. The two files must
    be readable by every executor under the same path.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    aligned = rows.mapInArrow(_aligner(byte_level_path, piece_path), f"id {id_type}, {_SCHEMA}")
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-documents")

    links = F.inline(F.arrays_zip("a", "b", "times"))
    counted = stored(aligned.select(links).groupBy("a", "b").agg(F.count("*").alias("docs")), "linked-tokens")
    most = counted.groupBy("a").agg(F.max("docs").alias("most"))
    pairs = stored(counted.join(most, "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best")), "best-linked-tokens")

    scored = aligned.select("row", links).join(pairs, ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum")
    )
    n_best, count_sum = (F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum"))
    result = aligned.drop("a", "b", "times").join(scored, "row", "left").select(
        F.col("id").alias(id_column), "n_a", "n_b", "n_groups", "n_links", n_best, count_sum, "groups_sha256"
    )
    return result, pairs
