"""Name folding and similarity keys for fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contactflow.functions.text import as_column, trim_control

# Latin letters with diacritics and the plain letter each folds to, pairwise in order.
ACCENTED = "àáâãäåāăąçćčďđèéêëēėęěìíîïīįıĺľłñńňòóôõöøōőŕřśšşťţùúûüūůűųýÿźżž"
PLAIN = "aaaaaaaaacccddeeeeeeeeiiiiiiilllnnnoooooooorrsssttuuuuuuuuyyzzz"
# Letters folding to two letters.
LIGATURES = {"ß": "ss", "æ": "ae", "œ": "oe", "þ": "th"}


def fold(c: str | Column) -> Column:
    """Lower-case, strip diacritics, trim, and collapse inner white space to one space."""
    s = F.translate(F.lower(trim_control(as_column(c))), ACCENTED, PLAIN)
    for letter, plain in LIGATURES.items():
        s = F.replace(s, F.lit(letter), F.lit(plain))
    return F.regexp_replace(s, r"\s+", " ")


def full_name(first: str | Column, last: str | Column) -> Column:
    """Folded 'first last'; NULL when either part is missing or empty."""
    f, last_f = fold(first), fold(last)
    return F.when((F.length(f) > 0) & (F.length(last_f) > 0), F.concat_ws(" ", f, last_f))


def _one_deletion(n: Column) -> Column:
    return F.transform(
        F.sequence(F.lit(0), F.length(n)),
        lambda i: F.concat(F.substring(n, F.lit(1), i), F.substring(n, i + 2, F.length(n))),
    )


def deletion_keys(name: str | Column, depth: int = 1) -> Column:
    """The name and every string made by deleting up to ``depth`` characters from it.

    Two names within edit distance ``depth`` share at least one key (FastSS deletion
    neighbourhoods), so an equi-join on these keys finds all candidate pairs without
    comparing every name with every other.
    """
    keys = F.array_distinct(_one_deletion(as_column(name)))
    for _ in range(depth - 1):
        keys = F.array_distinct(F.flatten(F.transform(keys, _one_deletion)))
    return keys


def neighbours_swapped(one: str | Column, other: str | Column) -> Column:
    """Whether swapping two neighbouring characters of ``one`` gives ``other``."""
    name = as_column(one)
    swapped = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(name) - 1, F.lit(1))),
        lambda i: F.concat(
            F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.lit(1)), F.substring(name, i, F.lit(1)), F.substring(name, i + 2, F.length(name))
        ),
    )
    return F.array_contains(swapped, as_column(other))
