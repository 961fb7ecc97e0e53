"""Suffix stripping by the rules of Porter (1980), with the common revisions.

A word is read as a form: one letter ``c`` or ``v`` per character, for consonant
and vowel.  Vowels are a, e, i, o, u, and y after a consonant; every other
character is a consonant, so punctuation inside a token is stemmed as it is.
The paper's conditions on a stem are then patterns on its form.

Revisions to the paper: words of one or two characters are left alone, step 2
maps ``bli`` to ``ble`` (instead of ``abli`` to ``able``) and adds ``logi`` to
``log``.
"""

from __future__ import annotations

# Suffixes and what replaces them if at least one vowel-consonant change comes before.
STEP_2 = {
    "ational": "ate", "tional": "tion", "enci": "ence", "anci": "ance", "izer": "ize", "bli": "ble",
    "alli": "al", "entli": "ent", "eli": "e", "ousli": "ous", "ization": "ize", "ation": "ate", "ator": "ate",
    "alism": "al", "iveness": "ive", "fulness": "ful", "ousness": "ous", "aliti": "al", "iviti": "ive",
    "biliti": "ble", "logi": "log",
}
STEP_3 = {"icate": "ic", "ative": "", "alize": "al", "iciti": "ic", "ical": "ic", "ful": "", "ness": ""}
# Suffixes that go if at least two changes come before.
STEP_4 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion", "ou", "ism",
          "ate", "iti", "ous", "ive", "ize"]


def form(word: str) -> str:
    """``word`` as consonants (c) and vowels (v)."""
    kinds, kind = [], "v"
    for char in word:
        kind = "v" if char in "aeiou" or char == "y" and kinds and kind == "c" else "c"
        kinds.append(kind)
    return "".join(kinds)


def measure(stem: str) -> int:
    """How often a consonant follows a vowel."""
    return form(stem).count("vc")


def _ends_short(stem: str) -> bool:
    """Consonant, vowel, consonant at the end, the last one not w, x or y."""
    return form(stem).endswith("cvc") and stem[-1] not in "wxy"


def _longest(word: str, suffixes) -> str | None:
    return max((s for s in suffixes if word.endswith(s)), key=len, default=None)


def _replace(word: str, rules: dict[str, str]) -> str:
    suffix = _longest(word, rules)
    if suffix is None or not measure(word.removesuffix(suffix)):
        return word
    return word.removesuffix(suffix) + rules[suffix]


def _inflections(word: str) -> str:
    """Steps 1a to 1c: plurals, past forms, and a final y."""
    if word.endswith(("sses", "ies")):
        word = word[:-2]
    elif word.endswith("s") and not word.endswith("ss"):
        word = word[:-1]
    if word.endswith("eed"):
        if measure(word[:-3]):
            word = word[:-1]
    elif (suffix := _longest(word, ("ed", "ing"))) and "v" in form(word.removesuffix(suffix)):
        word = word.removesuffix(suffix)
        if word.endswith(("at", "bl", "iz")):
            word += "e"
        elif word[-2:-1] == word[-1] and form(word)[-1] == "c":
            word = word if word[-1] in "lsz" else word[:-1]
        elif measure(word) == 1 and _ends_short(word):
            word += "e"
    if word.endswith("y") and "v" in form(word[:-1]):
        word = word[:-1] + "i"
    return word


def stem(word: str) -> str:
    """The stem of a lower-case word."""
    if len(word) < 3:
        return word
    word = _replace(_replace(_inflections(word), STEP_2), STEP_3)
    suffix = _longest(word, STEP_4)
    if suffix:
        rest = word.removesuffix(suffix)
        if measure(rest) > 1 and (suffix != "ion" or rest.endswith(("s", "t"))):
            word = rest
    if word.endswith("e"):
        changes = measure(word[:-1])
        if changes > 1 or changes == 1 and not _ends_short(word[:-1]):
            word = word[:-1]
    if word.endswith("ll") and measure(word) > 1:
        word = word[:-1]
    return word
