"""Aho-Corasick matching of weighted word lists."""

from __future__ import annotations

from collections.abc import Iterable

import ahocorasick


def build_automaton(words: Iterable[str]) -> ahocorasick.Automaton:
    """An automaton over whole words, and over word beginnings written ``stem*``."""
    automaton = ahocorasick.Automaton()
    for word in words:
        plain = word.removesuffix("*")
        automaton.add_word(plain, (*automaton.get(plain, ()), word))
    automaton.make_automaton()
    return automaton


def whole_words(automaton: ahocorasick.Automaton, text: str, original: str | None = None) -> list[tuple[int, int, str]]:
    """(start, end, word) of matches that begin, and but for stems end, at a word's border.

    ``original`` is the text before it was folded, character for character;
    borders are judged on it, so that a sign that folds to a letter can still
    end a word. Of matches with the same start only the longest is reported.
    """
    if not len(automaton):
        return []
    shown = text if original is None else original
    found: dict[int, tuple[int, int, str]] = {}
    for last, words in automaton.iter(text):
        end = last + 1
        closed = end == len(shown) or not shown[end].isalnum()
        for word in words:
            start = end - len(word.removesuffix("*"))
            if (closed or word[-1] == "*") and (start == 0 or not shown[start - 1].isalnum()):
                found[start] = (start, end, word)
    return list(found.values())
