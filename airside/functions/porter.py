"""The Porter stemmer, as published in M. F. Porter, "An algorithm for suffix stripping" (1980)."""

from __future__ import annotations

# The paper's suffixes for steps 2, 3 and 4, with their replacements.
_STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)


def stem(word: str) -> str:
    """Return the stem of a lowercase word. Words of one or two characters are unchanged."""
    if len(word) <= 2:
        return word
    word = _strip_participle(_strip_plural(word))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    for suffixes, min_measure in ((_STEP_2, 1), (_STEP_3, 1), (_STEP_4, 2)):
        word = _replace_longest_suffix(word, suffixes, min_measure)
    if word.endswith("e") and _measure(word[:-1]) >= 1 and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _consonant_vowel_pattern(word: str) -> str:
    """Map vowels to ``v`` and all other characters to ``c``. A y after a consonant counts as a vowel."""
    pattern: list[str] = []
    for letter in word:
        pattern.append(
            "v"
            if letter in "aeiou" or (letter == "y" and pattern[-1:] == ["c"])
            else "c"
        )
    return "".join(pattern)


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _is_short(word: str) -> bool:
    return (
        _measure(word) == 1
        and _consonant_vowel_pattern(word).endswith("cvc")
        and word[-1] not in "wxy"
    )


def _strip_plural(word: str) -> str:
    if word.endswith(("sses", "ies")):
        return word[:-2]
    return word if word.endswith("ss") else word.removesuffix("s")


def _strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    base = word[:-2] if word.endswith("ed") else word.removesuffix("ing")
    if base == word or "v" not in _consonant_vowel_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base[-2:] == base[-1] * 2 and _consonant_vowel_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if _is_short(base) else base


def _replace_longest_suffix(
    word: str, suffixes: dict[str, str], min_measure: int
) -> str:
    """Replace the longest matching suffix. Shorter ones are not tried, even if the stem is below ``min_measure``."""
    suffix = max(filter(word.endswith, suffixes), key=len, default=None)
    if suffix is None:
        return word
    base = word.removesuffix(suffix)
    if _measure(base) < min_measure or (
        suffix == "ion" and not base.endswith(("s", "t"))
    ):
        return word
    return base + suffixes[suffix]
