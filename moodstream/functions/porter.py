"""Porter's suffix-stripping stemmer (M.F. Porter, 1980, steps 1a to 5b).

Written from the paper.  Any character other than a to z counts as a
consonant, and words of one or two characters are left as they are.  Tokens
are lower-cased (Unicode) before stemming.  ``stem_array`` applies it to
Arrow batches of token arrays inside Spark tasks, with a cache per batch,
since the same words recur across posts.
"""

from __future__ import annotations

import sys

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the tasks that use it, so Python workers need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VOWELS = frozenset("aeiou")


def _consonants(word: str) -> list[bool]:
    """Whether each character is a consonant; y is one at the start and after a vowel."""
    flags, last = [], False
    for ch in word:
        last = ch not in _VOWELS and (ch != "y" or not last)
        flags.append(last)
    return flags


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]: the number of vowel-consonant sequences."""
    flags = _consonants(stem)
    return sum(b and not a for a, b in zip(flags, flags[1:]))


def _has_vowel(stem: str) -> bool:
    return not all(_consonants(stem))


def _double_consonant(word: str) -> bool:
    return len(word) >= 2 and word[-1] == word[-2] and _consonants(word)[-1]


def _cvc(word: str) -> bool:
    """*o: ends consonant-vowel-consonant, the last not w, x or y."""
    return _consonants(word)[-3:] == [True, False, True] and word[-1] not in "wxy"


# Step 2 and step 3 suffix rules: (suffix, replacement), applied when m(stem) > 0.
_STEP2 = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
    ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
    ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"),
    ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
]
_STEP3 = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
    ("ful", ""), ("ness", ""),
]
# Step 4 suffixes removed when m(stem) > 1 ('ion' also needs the stem to end in s or t).
_STEP4 = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
    "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def _longest(word: str, suffixes) -> str | None:
    best = None
    for suffix in suffixes:
        if word.endswith(suffix) and (best is None or len(suffix) > len(best)):
            best = suffix
    return best


def _step1a(w: str) -> str:
    if w.endswith("sses"):
        return w[:-2]
    if w.endswith("ies"):
        return w[:-2]
    if w.endswith("ss"):
        return w
    if w.endswith("s"):
        return w[:-1]
    return w


def _step1b(w: str) -> str:
    if w.endswith("eed"):
        return w[:-1] if _measure(w[:-3]) > 0 else w
    for suffix in ("ed", "ing"):
        if w.endswith(suffix):
            stem = w[: -len(suffix)]
            if not _has_vowel(stem):
                return w
            if stem.endswith(("at", "bl", "iz")):
                return stem + "e"
            if _double_consonant(stem) and stem[-1] not in "lsz":
                return stem[:-1]
            if _measure(stem) == 1 and _cvc(stem):
                return stem + "e"
            return stem
    return w


def _step1c(w: str) -> str:
    if w.endswith("y") and _has_vowel(w[:-1]):
        return w[:-1] + "i"
    return w


def _replace_step(w: str, rules) -> str:
    suffix = _longest(w, [s for s, _ in rules])
    if suffix is None:
        return w
    stem = w[: -len(suffix)]
    if _measure(stem) > 0:
        return stem + dict(rules)[suffix]
    return w


def _step4(w: str) -> str:
    suffix = _longest(w, _STEP4)
    if suffix is None:
        return w
    stem = w[: -len(suffix)]
    if _measure(stem) <= 1:
        return w
    if suffix == "ion" and not stem.endswith(("s", "t")):
        return w
    return stem


def _step5(w: str) -> str:
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    if w.endswith("ll") and _measure(w) > 1:
        w = w[:-1]
    return w


def _stem(token: str) -> str:
    w = token.lower()
    if len(w) <= 2:
        return w
    w = _step1a(w)
    w = _step1b(w)
    w = _step1c(w)
    w = _replace_step(w, _STEP2)
    w = _replace_step(w, _STEP3)
    w = _step4(w)
    return _step5(w)


# Cached form for use on the Spark driver and in plain Python.
stem = lru_cache(maxsize=1 << 18)(_stem)
stem.__doc__ = "Lower-case one token and reduce it to its Porter stem."


def stem_series(tokens: pd.Series) -> pd.Series:
    """Stem every token of every array in a batch; NULL arrays stay NULL.

    Each batch keeps its own word-to-stem cache, since posts repeat words.
    """
    cache: dict[str, str] = {}

    def one(token: str) -> str:
        found = cache.get(token)
        if found is None:
            found = cache[token] = _stem(token)
        return found

    return tokens.map(lambda arr: None if arr is None else [one(t) for t in arr])


_stem_udf = F.pandas_udf(stem_series, T.ArrayType(T.StringType()))


def stem_array(tokens: Column | str) -> Column:
    """Porter stems of an array of tokens, order and repeats kept."""
    return _stem_udf(F.col(tokens) if isinstance(tokens, str) else tokens)


def stem_words(words: Column | str) -> Column:
    """Porter stem of a single word column."""
    return F.element_at(stem_array(F.array(F.col(words) if isinstance(words, str) else words)), 1)
