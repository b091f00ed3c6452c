"""Secrets in texts, found through a trigram index of each block of texts.

Every rule's regular expression gives a Boolean trigram query. The query narrows a block down
to candidate texts, which the expression then verifies; a rule without mandatory trigrams scans
all texts. Blocks are built inside the tasks, so an index never leaves its task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from contactflow.llm.trigrams import TrigramIndex, trigram_query

# UTF-8 bytes of text indexed at a time; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its expression, and how long a match, or the given group of it, must be."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


# In order: of spans that start together, the earlier kind comes first.
SECRET_RULES = [
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]+", 24),
    SecretRule("private-key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    SecretRule("code-host", r"gh[pousr]_[A-Za-z0-9]{36}"),
    SecretRule("chat-bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("payment", r"sk_live_[A-Za-z0-9]{24,}"),
    SecretRule("payment", r"rk_live_[A-Za-z0-9]{24,}"),
    SecretRule("cloud", r"ASIA[A-Z0-9]{16}"),
    SecretRule("cloud", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("cloud", r"AccountKey=[A-Za-z0-9+/]{86}=="),
    SecretRule("cloud", r"dop_v1_[0-9a-f]{64}"),
    SecretRule("code-host", r"github_pat_[A-Za-z0-9_]{60,}"),
    SecretRule("code-host", r"glpat-[A-Za-z0-9_-]{20}"),
    SecretRule("packages", r"npm_[A-Za-z0-9]{36}"),
    SecretRule("packages", r"pypi-[A-Za-z0-9_-]{50,}"),
    SecretRule("packages", r"dckr_pat_[A-Za-z0-9_-]{20,}"),
    SecretRule("models", r"hf_[A-Za-z]{34}"),
    SecretRule("mail", r"SG\.[A-Za-z0-9_-]{22}\.[A-Za-z0-9_-]{43}"),
    SecretRule("chat-bot", r"hooks\.slack\.com/services/[A-Za-z0-9/]{20,}"),
    SecretRule("database", r"(postgres|postgresql|mysql|mongodb|mongodb\+srv|redis|amqp)://[A-Za-z0-9_.%-]*:[A-Za-z0-9_.%!*+-]+@"),
    SecretRule("web-token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
]

SPANS = "array<struct<kind:string,start:int,end:int>>"


def _blocks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > BLOCK_BYTES:
            yield start, texts[start:i]
            start, size = i, 0
        size += len(text)
    if texts:
        yield start, texts[start:]


def find_secrets(docs: DataFrame, text_column: str = "text", rules: list[SecretRule] | None = None) -> DataFrame:
    """``docs`` with the text replaced by a column ``secrets``: spans (kind, start, end) by start, then by order of the rules.

    Positions count code points, the end is exclusive; a byte that is not UTF-8 counts as one. Matches of one rule are the leftmost ones
    and don't overlap; too short ones are dropped. A null or empty text has no spans. A column already named ``secrets`` gives way.
    """
    rules = SECRET_RULES if rules is None else rules
    kept = [f for f in docs.schema.fields if f.name not in (text_column, "secrets")]
    names = [f.name for f in kept]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex([trigram_query(rule.pattern) for rule in rules])
        # A run shorter than the least length can't count, so whole-match classes skip it at once.
        searched = [re.compile(_long_runs(rule), re.ASCII) for rule in rules]
        for batch in batches:
            texts = [t or b"" for t in batch.column(text_column).cast(pa.binary()).to_pylist()]
            found: list[list] = [[] for _ in texts]
            for start, block in _blocks(texts):
                decoded: dict[int, str] = {}
                for order, (rule, pattern, rows) in enumerate(zip(rules, searched, index.candidates(block))):
                    for i in rows.nonzero()[0].tolist():
                        text = decoded.get(i) or decoded.setdefault(i, block[i].decode(errors="replace"))
                        found[start + i] += [
                            (m.start(), order, m.end()) for m in pattern.finditer(text) if m.end(rule.group) - m.start(rule.group) >= rule.least
                        ]
            spans = [[{"kind": rules[k].kind, "start": s, "end": e} for s, k, e in sorted(spans)] for spans in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(spans, kind)], [*names, "secrets"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
    return docs.select(*names, text_column).mapInArrow(scan, ", ".join([*fields, f"secrets {SPANS}"]))


def _long_runs(rule: SecretRule) -> str:
    """The rule's expression; one that is a single repeated class asks for its least length at once."""
    single = re.fullmatch(r"(\[[^\]]+\])\+", rule.pattern)
    return f"(?<!{single[1]}){single[1]}{{{rule.least},}}" if single and rule.least else rule.pattern
