"""Tests for text normalization, using synthetic obfuscations of an insult and words that must not change."""

import pytest

from reeltrace.llm.toxicity import fold

OBFUSCATED_SPELLINGS = {
    "digits": "m0r0n",
    "cyrillic": "m\N{CYRILLIC SMALL LETTER O}ron",
    "greek capitals": "\N{GREEK CAPITAL LETTER MU}ORO\N{GREEK CAPITAL LETTER NU}",
    "full width": "\N{FULLWIDTH LATIN SMALL LETTER M}oron",
    "struck through": "".join(
        f"{letter}\N{COMBINING LONG STROKE OVERLAY}" for letter in "moron"
    ),
    "invisible break": "mo\N{ZERO WIDTH SPACE}ron",
}


@pytest.mark.parametrize(
    "disguised", OBFUSCATED_SPELLINGS.values(), ids=OBFUSCATED_SPELLINGS
)
def test_normalizes_obfuscated_spellings(disguised):
    assert fold(f"You {disguised}.") == fold("you moron")


def test_greek_normalization_is_case_insensitive():
    assert fold("ΜΝΗΜΗ Μνημη") == fold("μνημη μνημη")


def test_preserves_numbers_and_accents():
    assert fold("1010 año ano") == ["1010", "año", "ano"]
