"""Benchmark passages inside documents, exact or slightly edited.

By the q-gram lemma, a passage of m characters that reappears with k edits shares at least
m + 1 - q - kq of its q-grams with the place where it stands, and all of them lie within k
diagonals of one another. Shared q-grams are counted in overlapping bands of diagonals; bands
that reach the bound are verified by a banded alignment.

A document may hold only part of an item. Items are therefore sought whole and in overlapping
parts, so short that any 13 words of an item in a row hold one of them.

Many items may hold the same phrase, such as the wording of a question. A part that shares most of its
words with another item says nothing about either, so only the others are sought.

Items are dealt into blocks of bounded size; each block's q-gram index is sent to the tasks, which
scan every document whole, and is released before the next one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.llm.storage import stored
from contactflow.llm.words import words_of
from contactflow.operators.graph import join_splitting

Q = 8
# Edits allowed per character of an item.
EDIT_SHARE = 0.08
# Words in a part of an item, and words from the start of one part to the next.
PART_WORDS, PART_STEP = 11, 3
# Longer words, as in scripts without spaces, count as several of at most 12 bytes.
_WORD = re.compile(rb"[^ ]{1,12}")
# Words in a row that make a part useless if another item has them too.
SHARED_WORDS = 9
# Bytes of items and parts in one block; a block is scanned against all documents.
BLOCK_BYTES = 4 << 20
# A q-gram in more items than this isn't looked up for items that have enough others.
COMMON_ITEMS = 256
# q-grams that such an item must still share with a place where it stands.
LEAST_SHARED = 8
# Looked-up q-grams that are counted together, which bounds the memory for long texts.
BLOCK_LOOKUPS = 1 << 21
_FILTER_BITS = 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
# Windows in which q-grams must lie densely before they are looked at one by one.
_WINDOW = 48


def normalised(text: bytes | None) -> bytes:
    """The words of a text joined by single spaces."""
    return b" ".join(words_of(text))


def edit_budget(length: int) -> int:
    """Edits allowed in an item, so few that at least one q-gram survives."""
    return max(0, min(int(EDIT_SHARE * length), (length - Q) // Q))


def with_parts(passage: bytes) -> list[tuple[bytes, list[int]]]:
    """A normalised passage, followed by its overlapping parts if it is longer than one.

    With each part come fingerprints of all its runs of ``SHARED_WORDS`` words.
    """
    words = [(word.start(), word.end()) for word in _WORD.finditer(passage)]
    if len(words) <= PART_WORDS:
        return [(passage, [])]
    runs = [xxhash.xxh3_64_intdigest(passage[words[i][0] : words[i + SHARED_WORDS - 1][1]]) - (1 << 63) for i in range(len(words) - SHARED_WORDS + 1)]
    firsts = range(0, len(words) - PART_WORDS + 1, PART_STEP)
    own = PART_WORDS - SHARED_WORDS + 1
    return [(passage, []), *((passage[words[i][0] : words[i + PART_WORDS - 1][1]], runs[i : i + own]) for i in firsts)]


def _grams(text: bytes) -> np.ndarray:
    """The q-gram that starts at each position."""
    count = len(text) - Q + 1
    return np.ndarray((max(count, 0),), "<u8", text, strides=(1,)).copy() if count > 0 else np.empty(0, np.uint64)


def _slots(grams: np.ndarray) -> np.ndarray:
    return ((grams * _SPREAD) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


def banded_distance(item: bytes, region: bytes, starts: int, most: int) -> int:
    """Fewest edits that turn ``item`` into a part of ``region`` that begins at one of its first
    ``starts`` positions, staying within as many diagonals; ``most + 1`` if over ``most``."""
    if item in region:
        return 0
    target = np.frombuffer(region.ljust(len(item) + starts, b"\0"), np.uint8)
    steps = np.arange(starts)
    row = np.zeros(starts, np.int64)
    for i, character in enumerate(item):
        changed = row + (target[i : i + starts] != character)
        changed[:-1] = np.minimum(changed[:-1], row[1:] + 1)
        row = np.minimum.accumulate(changed - steps) + steps
        if row.min() > most:
            return most + 1
    return int(row.min())


class PassageIndex:
    """Q-grams of a block of items, and the search for the items in one text."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.items = items = sorted((item, text) for item, text in items if len(text) >= Q)
        grams = [_grams(text) for _, text in items]
        lengths = [len(g) for g in grams]
        everything = np.concatenate([*grams, np.empty(0, np.uint64)])
        order = np.argsort(everything, kind="stable")
        self.grams = everything[order]
        self.item = np.repeat(np.arange(len(items)), lengths)[order]
        self.offset = np.concatenate([*(np.arange(n) for n in lengths), np.empty(0, np.int64)]).astype(np.int64)[order]
        self.length = np.array([len(text) for _, text in items], np.int64)
        self.budget = np.array([edit_budget(n) for n in self.length], np.int64)
        self.bound = self.length + 1 - Q - self.budget * Q
        self._leave_out_common_grams()
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[_slots(self.grams)] = True
        # Some window along a shared passage holds at least this many of its q-grams.
        windows = -(-(self.length + self.budget) // _WINDOW)
        self.least = int((-(-self.bound // np.maximum(windows, 1))).min(initial=_WINDOW))
        self.reach = int(self.length.max(initial=0) + 2 * self.budget.max(initial=0))

    def _leave_out_common_grams(self) -> None:
        """Drop q-grams that very many items share, and lower the bounds of the items by as many.

        An item whose bound would become too low keeps all of its q-grams, so nothing is missed.
        """
        if not len(self.grams):
            return
        owner = np.unique([item for item, _ in self.items], return_inverse=True)[1][self.item]
        first = np.diff(self.grams, prepend=self.grams[0] + np.uint64(1)) != 0
        # Places of equal q-grams are ordered by item, so each change brings a new one.
        holders = np.add.reduceat(first | (np.diff(owner, prepend=-1) != 0), np.flatnonzero(first))
        common = (holders > COMMON_ITEMS)[np.cumsum(first) - 1]
        held = np.bincount(self.item[common], minlength=len(self.items))
        spared = (held == 0) | (self.bound - held >= LEAST_SHARED)
        self.bound = np.where(spared, self.bound - held, self.bound)
        kept = ~common | ~spared[self.item]
        self.grams, self.item, self.offset = self.grams[kept], self.item[kept], self.offset[kept]

    def _dense(self, places: np.ndarray) -> np.ndarray:
        """Places near a window that holds q-grams as densely as a shared passage must somewhere."""
        least = max(1, self.least)
        if len(places) < least:
            return places[:0]
        tight = places[least - 1 :] - places[: len(places) - least + 1] < _WINDOW
        centres = places[: len(tight)][tight]
        if not len(centres):
            return centres
        after = np.searchsorted(centres, places - self.reach)
        near = after < len(centres)
        near[near] = centres[after[near]] <= places[near] + self.reach
        return places[near]

    def _lookup(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First entry and number of entries of each q-gram."""
        first = np.searchsorted(self.grams, grams, "left")
        return first, np.searchsorted(self.grams, grams, "right") - first

    def _stretches(self, grams: np.ndarray, places: np.ndarray) -> Iterator[np.ndarray]:
        """``places`` in stretches of bounded work, which overlap by more than any item can reach."""
        total = np.cumsum(self._lookup(grams[places])[1])
        start = 0
        while start < len(places):
            full = np.searchsorted(total, (total[start - 1] if start else 0) + BLOCK_LOOKUPS, "right")
            end = max(full, np.searchsorted(places, places[start] + 4 * self.reach, "right"))
            yield places[start:end]
            if end >= len(places):
                return
            start = int(np.searchsorted(places, places[end] - 2 * self.reach))

    def _full_bands(self, grams: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Bands (item and diagonals) in which ``places`` share as many q-grams with an item as its bound asks for."""
        first, count = self._lookup(grams[places])
        entry = np.repeat(first - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        place, item = np.repeat(places, count), self.item[entry]
        diagonal = place - self.offset[entry] + self.reach
        half = self.budget[item] + 1
        # Each diagonal lies in two bands of twice the budget, so any run of ``budget`` diagonals lies whole in one.
        band = np.concatenate([diagonal // half, diagonal // half - 1])
        keys, shared = np.unique(np.concatenate([item, item]) * (1 << 40) + band + 1, return_counts=True)
        return keys[shared >= self.bound[keys >> 40]]

    def search(self, text: bytes) -> list[tuple[int, int, int]]:
        """``(item, start, edits)`` for the items found in a normalised text, one place for each:
        that of the whole item or else of its longest part found."""
        grams = _grams(text)
        places = self._dense(np.flatnonzero(self.filter[_slots(grams)]))
        if not len(places):
            return []
        keys = np.unique(np.concatenate([self._full_bands(grams, some) for some in self._stretches(grams, places)]))
        best: dict[int, tuple[int, int, int]] = {}
        compared: dict[tuple[int, bytes], int] = {}
        for key in keys[np.argsort(-self.length[keys >> 40], kind="stable")].tolist():
            which, most = key >> 40, int(self.budget[key >> 40])
            (item_id, sought), length = self.items[which], int(self.length[which])
            if item_id in best and (best[item_id][0] > length or not best[item_id][2]):
                continue
            start, starts = ((key & ((1 << 40) - 1)) - 1) * (most + 1) - self.reach - most, 4 * most + 3
            # Padding leaves room for characters missing at the start of the text.
            region = b"\0" * -start + text[max(start, 0) : max(start + length + starts, 0)]
            # Texts that repeat themselves bring the same region again and again.
            if (which, region) not in compared:
                compared[which, region] = banded_distance(sought, region, starts, most)
            edits = compared[which, region]
            if edits <= most and (item_id not in best or edits < best[item_id][2]):
                best[item_id] = (length, max(start, 0), edits)
        return [(item_id, start, edits) for item_id, (_, start, edits) in best.items()]


def _normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passages = [normalised(text) for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(passages, pa.binary())], ["item", "passage"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, passage in zip(*(column.to_pylist() for column in batch.columns)):
            parts, runs = zip(*with_parts(passage))
            yield pa.RecordBatch.from_arrays(
                [pa.array([key] * len(parts)), pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary()), pa.array(runs, pa.list_(pa.int64()))],
                ["key", "place", "part", "runs"],
            )


def telling_parts(items: DataFrame) -> DataFrame:
    """``(key, part)``: each distinct passage of ``items`` whole, and its parts that no other passage shares."""
    passages = items.select(F.xxhash64("passage").alias("key"), "passage").dropDuplicates(["key"])
    parts = stored(passages.mapInArrow(_cut, "key bigint, place int, part binary, runs array<bigint>"), "benchmark-parts")
    runs = parts.select("key", "place", F.explode("runs").alias("run"))
    shared = runs.select("key", "run").distinct().groupBy("run").agg(F.count("*").alias("holders")).where("holders > 1")
    return parts.join(join_splitting(runs, shared.select("run"), "run", "left_semi"), ["key", "place"], "left_anti").select("key", "part")


def find_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``(id, item, start, n_edits)``: benchmark items found in documents, one row per pair.

    An item counts as found if 13 of its words in a row are that no other item has much of; ``start`` and
    ``n_edits`` are then those of the longest part found. Items with equal words are found together.
    Case, punctuation and white space don't count; ``start`` and ``n_edits`` refer to the UTF-8
    bytes of the normalised text. Null or empty texts, and items under 8 characters, match nothing.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    items = benchmark.select(F.col(item_column).cast("bigint").alias("item"), F.col(item_text_column).cast("binary").alias("text")).dropna()
    items = stored(items.mapInArrow(_normalise, "item bigint, passage binary").where(F.length("passage") >= Q), "benchmark-items")
    parts = stored(telling_parts(items), "benchmark-telling-parts")
    blocks = max(1, -(-(parts.agg(F.sum(F.length("part"))).first()[0] or 0) // BLOCK_BYTES))
    found = []
    for number in range(blocks):
        block = parts.where(F.pmod("key", F.lit(blocks)) == number).collect()
        sent = docs.sparkSession.sparkContext.broadcast([(row["key"], bytes(row["part"])) for row in block])
        found.append(stored(_scan(rows, sent, id_type), "benchmark-matches"))
        sent.destroy()
    matches = reduce(DataFrame.unionByName, found)
    named = matches.withColumnRenamed("item", "key").join(items.select("item", F.xxhash64("passage").alias("key")), "key")
    return named.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "start", "n_edits").distinct()


def _scan(rows: DataFrame, block, id_type: str) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PassageIndex(block.value)
        for batch in batches:
            at, found = [], []
            for i, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
                for match in index.search(normalised(text)) if text else []:
                    at.append(i)
                    found.append(match)
            columns = [pa.array([match[k] for match in found], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())), *columns], ["id", "item", "start", "n_edits"])

    return rows.mapInArrow(scan, f"id {id_type}, item bigint, start bigint, n_edits bigint")
