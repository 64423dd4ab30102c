"""Small tables that the tests build; all texts are made up."""

from __future__ import annotations

import random

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(seed: int, n: int) -> str:
    """``n`` made-up words with sentence ends and line breaks; equal seeds give equal texts."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        word = "".join(rng.choice(WORDS)[:3] for _ in range(2))
        out.append(word + ("." if i % 9 == 8 else "") + ("\n" if i % 36 == 35 else " "))
    return "".join(out).strip()


#: Odd texts: null, empty, blank, one word, repeats, symbols, other scripts and very long ones.
ODD_TEXTS = [None, "", " \t\n\x0b\f\r ", "one", "a b c d", "a b c d e", "a b c d e a b c d e f",
             "x x x x x x x x x x x x", "line\nline\n\nline \n \nother", "# $ % | < > && **",
             "ünï çödé 日本語 текст   nbsp", "tab\tsep\x0bvt\ffeed", "word " * 30_000, prose(1, 5_000)]


def documents(spark, texts, **extra):
    """A documents table with the given texts, ids 0.. and clashing extra columns."""
    rows = [(i, t, "en" if i % 3 else None, f"src{i % 3}" if i % 4 else None, len(t or ""), i, "x")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long,"
                                       " size long, words string")
