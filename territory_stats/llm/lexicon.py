"""Aho-Corasick matching of a weighted lexicon against text normalised to undo obfuscation."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterable, Mapping

import ahocorasick
import numpy as np

from territory_stats.llm.batches import to_code_points

# Maps each lower-case Cyrillic or Greek letter to the Latin one that it or its capital resembles.
HOMOGLYPHS = dict(zip("авекмнорстухѕіјԁ", "abekmhopctyxsijd")) | dict(
    zip("αβεικμνορτυχ", "abeikmvoptux")
)
# Leetspeak digits. 1 can mean either i or l, so both letters are normalised to i.
DIGIT_SUBSTITUTIONS = dict(zip("0134578l", "oieastbi"))
# Symbols that stand for letters, but only inside a word or, for $, at its start.
SYMBOL_SUBSTITUTIONS = {
    re.compile(r"@(?<=\w@)(?=\w)"): "a",
    re.compile(r"\$(?=\$?\w)"): "s",
}

# General English insults with their weights, for use with little or no labelled data.
INSULTS = {
    "cretin": 0.8,
    "dumbass": 1.0,
    "idiot": 0.8,
    "idiots": 0.8,
    "imbecile": 0.8,
    "kill yourself": 1.0,
    "loser": 0.5,
    "moron": 0.8,
    "morons": 0.8,
    "scum": 0.7,
    "scumbag": 1.0,
    "shut up": 0.4,
    "stupid": 0.5,
}
# Allowlist of harmless phrases containing a word that is an insult in other contexts.
EXCEPTION_PHRASES = (
    "circus clown",
    "clown fish",
    "idiot light",
    "idiot proof",
    "keep it simple stupid",
    "loser bracket",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
    "trash collection",
)


def _build_folding_table() -> np.ndarray:
    """Map code points to normalised letters, separators to a space and invisible ones to 0."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for code_point in range(0x20000):
        letter = chr(code_point).lower()[0]
        category = unicodedata.category(chr(code_point))
        letter = HOMOGLYPHS.get(letter, letter)
        letter = (
            DIGIT_SUBSTITUTIONS.get(letter, letter) if category[0] in "LMN" else " "
        )
        table[code_point] = 0 if category == "Cf" else ord(letter)
    return table


FOLDING_TABLE = _build_folding_table()


def fold(text: str) -> str:
    """Normalise a text to lower-case, deobfuscated words separated by single spaces."""
    text = unicodedata.normalize("NFKC", text)
    for pattern, letter in SYMBOL_SUBSTITUTIONS.items():
        text = pattern.sub(letter, text)
    original = to_code_points(f" {text} ")
    letters = FOLDING_TABLE[original]
    original = original[letters > 0]
    letters = letters[letters > 0]
    is_space = letters == ord(" ")
    is_digit = (original >= ord("0")) & (original <= ord("9"))
    if is_digit.any():
        # An all-digit word is a number rather than leetspeak, so restore its digits.
        word_indices = np.cumsum(is_space)
        has_letter = np.bincount(word_indices, ~is_digit & ~is_space) > 0
        letters = np.where(is_digit & ~has_letter[word_indices], original, letters)
    return (
        letters[1:][~(is_space[1:] & is_space[:-1])]
        .tobytes()
        .decode("utf-32-le")
        .rstrip()
    )


class Lexicon:
    """Finds whole-word terms, except where they occur inside an exception phrase."""

    def __init__(
        self,
        weights: Mapping[str, float],
        exceptions: Iterable[str] = EXCEPTION_PHRASES,
    ):
        self.weights = {fold(term): weight for term, weight in weights.items()}
        self._automaton = ahocorasick.Automaton()
        for phrase, weight in (
            self.weights | dict.fromkeys(map(fold, exceptions))
        ).items():
            if phrase:
                self._automaton.add_word(f" {phrase} ", (phrase, weight))
        self._automaton.make_automaton()

    def find(self, text: str) -> tuple[list[str], int]:
        """Return the matched terms (normalised, one per occurrence) and the text's word count."""
        normalised = fold(text)
        matches = []
        if len(self._automaton):
            matches = [
                (end - len(phrase), weight is not None, end, phrase)
                for end, (phrase, weight) in self._automaton.iter(f" {normalised} ")
            ]
        terms, exception_end = [], -1
        for _, is_term, end, phrase in sorted(matches):
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                terms.append(phrase)
        return terms, normalised.count(" ") + bool(normalised)
