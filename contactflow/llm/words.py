"""Words of UTF-8 texts for matching: letters, digits and everything beyond ASCII."""

from __future__ import annotations

# Capitals become small; ASCII letters and digits and all bytes beyond ASCII stay; the rest parts words.
_WORD_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased; none for null."""
    return (text or b"").translate(_WORD_BYTES).split()
