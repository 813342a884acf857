"""Normalise texts into word templates by replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillhouse.llm.text_blocks import CAPITALISED, DIGITS, UNIT_SIGN, tokenize

# Word roles in a template. The last three are placeholders whose values can differ in a rewritten question.
FIXED, PRONOUN, NUMBER, UNIT, NAME = range(5)

# English words with a predefined role. Digits, currency signs and capitalised words are recognised in any language.
_WORDS_BY_ROLE = {
    # Common sentence-initial words, which must not be tagged as names when capitalised.
    FIXED: """
        a after all also an and are as at because before both but by calculate can compute determine did do does
        during each every find for from given how however i if in is it its last let next now of on since so solve
        some suppose that the their then there these they this those to today was we were what when where which while
        who why will with would yesterday you
    """,
    # Pronouns change when a name is substituted, so they all map to the same token.
    PRONOUN: "he her hers herself him himself his she",
    NUMBER: """
        zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
        seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
        billion dozen
    """,
    UNIT: "cm ft g kg km kph kwh l lb lbs m mg min ml mm mph oz percent sec",
}
# Spelled-out units. Plurals are normalised to the singular because the form depends on the preceding number.
_COUNTED_UNITS = """
    acre cent centimeter centimetre cup day degree dollar euro foot gallon gram hectare hour inch joule kilogram
    kilometer kilometre liter litre meter metre mile milligram milliliter millilitre millimeter millimetre minute month
    ounce pint pound quart rupee second ton tonne volt watt week yard year yen
"""
_IRREGULAR_PLURALS = {"foot": "feet", "inch": "inches"}


class Words(NamedTuple):
    """Parallel arrays holding each word's text index, case-insensitive hash and role."""

    text: np.ndarray
    value: np.ndarray
    role: np.ndarray

    @property
    def template(self) -> np.ndarray:
        return np.where(self.role == FIXED, self.value, self.role)

    def without_names(self) -> Words:
        """Return a copy with ``NAME`` roles reset to ``FIXED``, as if the text were all one case."""
        return self._replace(role=self.role * (self.role != NAME))


class Canonicaliser:
    """Tag each word with its template role, dropping punctuation and whitespace."""

    def __init__(self) -> None:
        roles = {
            word: role
            for role, words in _WORDS_BY_ROLE.items()
            for word in words.split()
        }
        plural_to_singular = {
            _IRREGULAR_PLURALS.get(unit, f"{unit}s"): unit
            for unit in _COUNTED_UNITS.split()
        }
        roles |= dict.fromkeys(
            [*plural_to_singular, *plural_to_singular.values()], UNIT
        )
        self._listed, sort_order = np.unique(
            _hash_words(list(roles)), return_index=True
        )
        self._values = _hash_words(
            [plural_to_singular.get(word, word) for word in roles]
        )[sort_order]
        self._roles = np.array(list(roles.values()), np.uint8)[sort_order]

    def __call__(self, texts: Sequence[str]) -> Words:
        tokens = tokenize(texts)
        text_ids, hashes, forms = (
            column[tokens.form >= UNIT_SIGN] for column in tokens
        )
        form_roles = np.select(
            [forms == DIGITS, forms == UNIT_SIGN, forms == CAPITALISED],
            [NUMBER, UNIT, NAME],
            FIXED,
        )
        vocab_indices = np.searchsorted(self._listed, hashes) % len(self._listed)
        in_vocab = self._listed[vocab_indices] == hashes
        roles = np.where(in_vocab, self._roles[vocab_indices], form_roles).astype(
            np.uint8
        )
        return Words(
            text_ids, np.where(in_vocab, self._values[vocab_indices], hashes), roles
        )


def _hash_words(words: Sequence[str]) -> np.ndarray:
    tokens = tokenize(words)
    return tokens.value[tokens.form >= UNIT_SIGN]
