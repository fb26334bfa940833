"""Plain Python helpers that state results the text operators must equal."""

from __future__ import annotations

import re
import string

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORDS = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    """Runs of ASCII letters, digits and other characters, A-Z lower-cased."""
    return WORDS.findall((text or "").translate(LOWER))
