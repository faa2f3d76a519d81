"""Cutting texts into words of letters."""

from __future__ import annotations

import re

LETTERS = re.compile(r"[^\W\d_]+")


def letter_words(text: str | None) -> list[str]:
    """The runs of letters of a text, lower-cased."""
    return LETTERS.findall((text or "").lower())
