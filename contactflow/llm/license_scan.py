"""License notices in texts, found by ordered signature rules.

A signature is a regular expression over the words of a text, lower-cased and joined by single
spaces. Signatures are every known license name in every usual phrase around it. A signature runs
only on texts that hold its keyword. Further signatures know the wording of common license texts and
file headers, and names without a version, which get the label of the license family. Rules rank
by how definite their phrase is; a detection that lies within one of a better or equal rank is
suppressed, and so is a family where it overlaps one of its versions.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from contactflow.llm.words import words_of

# Phrases that always count, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# License names as they appear in normalised words, by label. Versions follow as separate words.
LICENSES = {
    "afl-3": "academic free license(?: version| v)? 3|afl 3",
    "agpl-3": "(?:gnu )?affero general public license(?: version| v)? 3|agpl(?: v| version)?(?: ?3)",
    "apache-1.1": "apache (?:software )?license(?: version| v)? 1 1|apache 1 1",
    "apache-2": "apache (?:software )?license(?: version| v)? 2|apache 2",
    "artistic-2": "artistic license(?: version| v)? 2|artistic 2",
    "bsd-2-clause": "(?:simplified|freebsd|2 clause|two clause) bsd|bsd 2 clause",
    "bsd-3-clause": "(?:new|modified|revised|3 clause|three clause) bsd|bsd 3 clause",
    "bsd-4-clause": "(?:original|4 clause|four clause) bsd|bsd 4 clause",
    "bsl-1": "boost software license(?: version)?(?: 1)?|bsl 1",
    "cc-by": "creative commons attribution(?: [0-9] [0-9])?(?= (?:international|unported|license|licence|generic))|cc by [0-9]",
    "cc-by-nc": "creative commons attribution non ?commercial|cc by nc",
    "cc-by-nc-nd": "creative commons attribution non ?commercial no ?deriv(?:ative)?s|cc by nc nd",
    "cc-by-nc-sa": "creative commons attribution non ?commercial share ?alike|cc by nc sa",
    "cc-by-nd": "creative commons attribution no ?deriv(?:ative)?s|cc by nd",
    "cc-by-sa": "creative commons attribution share ?alike|cc by sa",
    "cc0-1": "cc0(?: 1)?|creative commons zero",
    "cddl-1": "common development and distribution license|cddl",
    "cecill": "cecill(?: [abc])?",
    "cpl-1": "common public license|cpl 1",
    "ecl-2": "educational community license|ecl 2",
    "epl-1": "eclipse public license(?: version| v)? 1|epl 1",
    "epl-2": "eclipse public license(?: version| v)? 2|epl 2",
    "eupl-1": "european union public licen[cs]e|eupl",
    "gfdl-1": "(?:gnu )?free documentation license|gfdl",
    "gpl-2": "(?:gnu )?general public license(?: version| v)? 2|gpl(?: version)?(?: v?2)",
    "gpl-3": "(?:gnu )?general public license(?: version| v)? 3|gpl(?: version)?(?: v?3)",
    "isc": "isc",
    "lgpl-2.1": "(?:gnu )?(?:lesser|library) general public license(?: version| v)? 2|lgpl(?: version)?(?: v?2)",
    "lgpl-3": "(?:gnu )?lesser general public license(?: version| v)? 3|lgpl(?: version)?(?: v?3)",
    "mit": "mit|expat",
    "mpl-1.1": "mozilla public license(?: version| v)? 1|mpl 1",
    "mpl-2": "mozilla public license(?: version| v)? 2|mpl 2",
    "ms-pl": "microsoft public license|ms pl",
    "odbl-1": "open database license|odbl",
    "ofl-1.1": "(?:sil )?open font license|ofl 1",
    "osl-3": "open software license(?: version| v)? 3|osl 3",
    "php-3": "php license(?: version)? 3",
    "python-2": "python software foundation license|psf license",
    "unlicense": "unlicense",
    "wtfpl": "wtfpl",
    "zlib": "zlib(?: libpng)?",
    "zpl-2": "zope public license|zpl 2",
}

# Phrases around a license name: keyword that the text must hold, expression, confidence. Best first.
CONTEXTS = [
    ("spdx", "spdx license identifier (?:{name})", 1.0),
    ("licen", "licen[cs]ed under (?:the )?(?:terms of the )?(?:{name})", 0.95),
    ("under", "(?:released|distributed|available|published|covered|provided) under (?:the )?(?:terms of the )?(?:{name})(?: licen[cs]e)?", 0.9),
    ("licen", "(?:permitted|governed|used|use) (?:by|under) (?:the )?(?:{name}) licen[cs]e", 0.85),
    ("licen", "(?:{name}) licen[cs]e(?:d)?", 0.8),
    ("licen", "licen[cs]e (?:is )?(?:the )?(?:{name})", 0.7),
]

# Notices that name no license.
NOTICES = [
    ("rights", "all rights reserved", "all-rights-reserved", 0.6),
    ("public", "(?:dedicated to|released into|in) the public domain", "public-domain", 0.7),
]

# Names of license families as they stand in titles and file headers.
TITLES = {
    "agpl": "(?:gnu )?affero general public licen[cs]e",
    "apache": "apache (?:software )?licen[cs]e",
    "epl": "eclipse public licen[cs]e",
    "gpl": "(?:gnu )?(?<!affero )(?<!lesser )(?<!library )general public licen[cs]e",
    "lgpl": "(?:gnu )?(?:lesser|library) general public licen[cs]e",
    "mpl": "mozilla public licen[cs]e",
}

# Versions of the families: family, first number of the version, label.
VERSIONS = [
    ("agpl", 3, "agpl-3"), ("apache", 1, "apache-1.1"), ("apache", 2, "apache-2"), ("epl", 1, "epl-1"), ("epl", 2, "epl-2"),
    ("gpl", 2, "gpl-2"), ("gpl", 3, "gpl-3"), ("lgpl", 2, "lgpl-2.1"), ("lgpl", 3, "lgpl-3"), ("mpl", 1, "mpl-1.1"), ("mpl", 2, "mpl-2"),
]

# A title with its version behind or before it.
HEADERS = [
    "(?:{name})(?: as published by the free software foundation)?(?: either)?(?: version| v)? {version}",
    "version {version}(?: [0-9])? of the (?:{name})",
]

# Wording of license texts that need not give their name: keyword, expression, label.
TEXTS = [
    ("hereby granted", "permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    ("hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy", "bsl-1"),
    ("hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("redistribution and use", "redistribution and use in source and binary forms(?: with or without modification)?(?: are|is)? permitted", "bsd"),
    ("to endorse or promote", "may (?:not )?be used to endorse or promote products derived from this software", "bsd-3-clause"),
    ("advertising materials", "all advertising materials mentioning features or use of this software must display", "bsd-4-clause"),
    ("held liable", "in no event will the authors be held liable for any damages arising from the use of this software", "zlib"),
    ("unencumbered", "this is free and unencumbered software released into the public domain", "unlicense"),
    ("what the fuck", "do what the fuck you want to public licen[cs]e", "wtfpl"),
]

# Names without a version, as used in the phrases of CONTEXTS.
FAMILIES = {
    **TITLES,
    "agpl": TITLES["agpl"] + "|(?:gnu )?agpl",
    "apache": TITLES["apache"] + "|apache",
    "artistic": "artistic licen[cs]e",
    "bsd": "bsd(?: style)?",
    "cc": "creative commons",
    "epl": TITLES["epl"] + "|epl",
    "gpl": TITLES["gpl"] + "|(?:gnu )?gpl",
    "lgpl": TITLES["lgpl"] + "|(?:gnu )?lgpl",
    "mpl": TITLES["mpl"] + "|mpl",
    "php": "php licen[cs]e",
}

# Characters around a keyword within which its signatures lie whole.
REACH = 250


@dataclass(frozen=True)
class Signature:
    rank: int
    keyword: bytes
    pattern: re.Pattern
    label: str
    confidence: float


def signatures() -> list[Signature]:
    """All rules, best rank first."""
    phrased = [
        (rank, keyword, phrase.format(name=name), label, confidence)
        for rank, (keyword, phrase, confidence) in enumerate(CONTEXTS)
        for label, name in LICENSES.items()
    ]
    plain = [(len(CONTEXTS), *notice) for notice in NOTICES]
    after = len(CONTEXTS) + 1
    headed = [
        (after, "licen", header.format(name=TITLES[family], version=version), label, 0.65) for header in HEADERS for family, version, label in VERSIONS
    ]
    worded = [(after + 1, *text, 0.65) for text in TEXTS]
    families = [
        (after + 2 + rank, keyword, phrase.format(name=name), family, confidence / 2)
        for rank, (keyword, phrase, confidence) in enumerate(CONTEXTS)
        for family, name in FAMILIES.items()
    ]
    families += [(after + 2 + len(CONTEXTS), "licen", name, family, 0.3) for family, name in TITLES.items()]
    rules = phrased + plain + headed + worded + families
    return [Signature(r, k.encode(), re.compile(f"(?<= )(?:{p})(?= )".encode()), label, c) for r, k, p, label, c in rules]


def _excerpts(joined: bytes, keywords: set[bytes]) -> Iterator[tuple[int, bytes, set[bytes]]]:
    """Parts of the text around keywords, cut at spaces, with their start and their keywords."""
    places = sorted((m.start(), k) for k in keywords for m in re.finditer(re.escape(k), joined))
    at = 0
    while at < len(places):
        start, end, held = places[at][0] - REACH, places[at][0], set()
        while at < len(places) and places[at][0] <= end + REACH:
            end = places[at][0]
            held.add(places[at][1])
            at += 1
        start = joined.rfind(b" ", 0, max(start, 0) + 1)
        end = joined.find(b" ", end + REACH)
        yield start, joined[start : end + 1 if end >= 0 else None], held


def detect(joined: bytes, rules: list[Signature]) -> list[tuple[int, int, str, float]]:
    """Detections (start, end, label, confidence) in words joined by, and enclosed in, spaces."""
    found = [
        (rule.rank, m.start() - m.end(), at + m.start(), at + m.end(), rule.label, rule.confidence)
        for at, excerpt, held in _excerpts(joined, {rule.keyword for rule in rules})
        for rule in rules if rule.keyword in held
        for m in rule.pattern.finditer(excerpt)
    ]
    accepted: list[tuple[int, int, str, float]] = []
    longest = max((end - start for _, _, start, end, _, _ in found), default=0)
    for _, _, start, end, label, confidence in sorted(found):
        # Only findings that begin within the longest one's length before can reach this far.
        near = accepted[bisect_left(accepted, (start - longest,)) : bisect_left(accepted, (end,))]
        if not any(s <= start and end <= e or s < end and start < e and known.startswith(f"{label}-") for s, e, known, _ in near):
            insort(accepted, (start, end, label, confidence))
    return accepted


def spaces_before(joined: bytes, places: list[int]) -> list[int]:
    """How many spaces stand before each of the ordered ``places``, counted in one pass."""
    counts, at, count = [], 0, 0
    for place in places:
        count += joined.count(b" ", at, place)
        counts.append(count)
        at = place
    return counts


def phrase_places(joined: bytes) -> list[tuple[int, str]]:
    """Positions where the words of a known phrase stand, with the phrase's label."""
    places = []
    for phrase, label in PHRASES.items():
        sought = f" {phrase} ".encode()
        at = joined.find(sought)
        while at >= 0:
            places.append((at, label))
            at = joined.find(sought, at + 1)
    return sorted(places)


RESULT = (
    "n_words bigint, phrases array<struct<word:bigint,label:string>>, "
    "detections array<struct<word:bigint,label:string,confidence:double>>"
)


def scan_licenses(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the text replaced by ``n_words``, ``phrases`` and ``detections``.

    ``word`` counts from 0. A null or empty text has no words and no findings. Columns that
    already bear one of the new names give way.
    """
    added = ("n_words", "phrases", "detections")
    kept = [f for f in docs.schema.fields if f.name not in (text_column, *added)]
    names = [f.name for f in kept]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = signatures()
        place = pa.struct([("word", pa.int64()), ("label", pa.string())])
        detection = pa.struct([("word", pa.int64()), ("label", pa.string()), ("confidence", pa.float64())])
        for batch in batches:
            counts, phrases, detections = [], [], []
            for text in batch.column(text_column).cast(pa.binary()).to_pylist():
                words = words_of(text)
                joined = b" " + b" ".join(words) + b" "
                counts.append(len(words))
                placed = phrase_places(joined)
                numbers = spaces_before(joined, [at for at, _ in placed])
                phrases.append([{"word": word, "label": label} for word, (_, label) in zip(numbers, placed)])
                found = detect(joined, rules)
                numbers = spaces_before(joined, [start for start, *_ in found])
                detections.append([{"word": word - 1, "label": label, "confidence": c} for word, (_, _, label, c) in zip(numbers, found)])
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, names), pa.array(counts, pa.int64()), pa.array(phrases, pa.list_(place)), pa.array(detections, pa.list_(detection))],
                [*names, *added],
            )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
    return docs.select(*names, text_column).mapInArrow(scan, ", ".join([*fields, RESULT]))
