"""Match keys: e-mail, e-mail domain, phone digits and name keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contactflow.functions.text import as_column, trim_control

# Fewest digits a phone number must keep to be used for matching.
MIN_PHONE_DIGITS = 7


def email_key(c: str | Column) -> Column:
    """E-mail compared loosely: trimmed of code points 0-32, lower-cased, NULL when empty."""
    return F.nullif(F.lower(trim_control(as_column(c))), F.lit(""))


def email_domain(c: str | Column) -> Column:
    """Text after the last '@', trimmed and lower-cased; NULL without '@' or when empty."""
    c = as_column(c)
    domain = F.lower(trim_control(F.substring_index(c, "@", -1)))
    return F.when(F.instr(c, "@") > 0, F.nullif(domain, F.lit("")))


def only_digits(c: str | Column) -> Column:
    """The ASCII digits of a text in order."""
    return F.regexp_replace(as_column(c), "[^0-9]+", "")


def phone_digits(c: str | Column, min_digits: int = MIN_PHONE_DIGITS) -> Column:
    """Digits of a phone number in order; a leading '1' of an 11-digit string is dropped.

    NULL when fewer than ``min_digits`` digits remain, so such numbers never match.
    """
    return national_digits(only_digits(c), min_digits)


def national_digits(digits: str | Column, min_digits: int = MIN_PHONE_DIGITS) -> Column:
    """:func:`phone_digits` of a text that :func:`only_digits` has already cut down."""
    digits = as_column(digits)
    national = F.when(
        (F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)
    ).otherwise(digits)
    return F.when(F.length(national) >= min_digits, national)


def name_key(last: str | Column, first: str | Column) -> Column:
    """Trimmed, lower-cased last name plus the lower-cased first letter of the first name."""
    last_norm = F.lower(trim_control(as_column(last)))
    first_norm = F.lower(trim_control(as_column(first)))
    return F.concat(last_norm, F.substring(first_norm, 1, 1))
