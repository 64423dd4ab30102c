"""Quality rules as a short-circuit cascade.

A rule rejects a document by an expression over its measures.  Rules are tried
one after another and the first that rejects ends the work on the document,
so their order decides the cost but never the verdict.  ``order_rules``
estimates each rule's cost and share of rejected documents on a sample and puts
the rules with the most rejections per cost first.

Everything is built-in column functions; there is no shuffle, and a document's
measures are computed within its row, however long its text is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.llm.text import let, words

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 5


def repeat_words(tokens: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words that lie in a ``window``-word run found at least twice in the text.

    Runs are compared by 64-bit hash.  Only texts with a repeated run pay for
    sorting them; equal runs are then neighbours, and the words covered are
    counted from the sorted start positions.
    """

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(p: Column) -> Column:
            last = F.size(p) - 1
            twice = F.filter(p, lambda x, k: (
                ((k > 0) & (F.get(p, k - 1)["h"] == x["h"])) | ((k < last) & (F.get(p, k + 1)["h"] == x["h"]))))
            return F.sort_array(F.transform(twice, lambda x: x["i"]))

        return let(let(pairs, starts), lambda s: F.aggregate(
            s, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, i: F.struct((a["n"] + window - F.greatest(a["end"] - i, F.lit(0))).alias("n"),
                                  (i + window).alias("end")), lambda a: a["n"]))

    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - window),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))

    def count(w: Column) -> Column:
        return F.when(F.size(w) <= window, F.lit(0)).otherwise(let(hashes(w), lambda h: F.when(
            F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))))

    return let(tokens, count).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \t-\r]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def with_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with the measures that the rules use.

    n_words, word_chars (code points in words), n_symbols (characters of
    ``#*$%&|<>``), n_dup_lines and n_repeat_words, all long; a null text
    counts as empty, so all are 0.
    """
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", text.alias("text"))
            .withColumn("words", words(F.col("text")))
            .select("doc_id", "text", F.size("words").cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, "")))
                    .cast("long").alias("n_symbols"),
                    duplicate_lines(F.col("text")).alias("n_dup_lines"),
                    repeat_words(F.col("words")).alias("n_repeat_words")))


@dataclass(frozen=True)
class Rule:
    """``rejects`` and ``work`` are built on demand; ``work`` is a row's cost in characters read."""

    name: str
    rejects: Callable[[], Column]
    work: Callable[[], Column] = lambda: F.lit(1)


def _share(part: str | Column, whole: str, limit: float) -> Column:
    return (F.col(part) if isinstance(part, str) else part) > F.col(whole) * limit


#: A document fails its base if it is shorter than ten words or repeats more than a fifth of them.
BASE_RULES = (
    Rule("too_few_words", lambda: F.col("n_words") < 10),
    Rule("repeated_words", lambda: 100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
)

QUALITY_RULES = (
    Rule("symbols", lambda: _share("n_symbols", "n_words", 0.3)),
    Rule("word_length", lambda: ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words"))),
    Rule("repeated_lines", lambda: 5 * F.col("n_dup_lines") > F.size(F.split("text", "\n")),
         lambda: F.length("text")),
    Rule("shouting", lambda: _share(F.regexp_count("text", F.lit(r"\p{Lu}")), "word_chars", 0.3),
         lambda: 4 * F.length("text")),
)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = QUALITY_RULES,
                sample_rows: int = 500) -> list[Rule]:
    """The rules by rejections per cost, estimated on at most ``sample_rows`` documents.

    Only the order depends on the sample.  Ties keep the given order.
    """
    rows = docs.select(F.col("doc_id").cast("string"), "text").head(sample_rows)
    if not rows:
        return list(rules)
    sample = with_measures(docs.sparkSession.createDataFrame(rows, "doc_id string, text string"))
    found = sample.agg(*[F.avg(F.coalesce(r.rejects(), F.lit(False)).cast("int")) / F.avg(1 + r.work())
                         for r in rules]).first()
    return [r for _, _, r in sorted((-share, i, r) for i, (share, r) in enumerate(zip(found, rules)))]


def first_failed(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects, or null; later rules are not evaluated."""
    verdict = F
    for r in rules:
        verdict = verdict.when(r.rejects(), F.lit(r.name))
    return verdict.otherwise(F.lit(None).cast("string")) if rules else F.lit(None).cast("string")


def apply_quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = QUALITY_RULES,
                        base: tuple[Rule, ...] = BASE_RULES, sample_rows: int = 500) -> DataFrame:
    """Per document its measures, ``base_failed``, ``failed_rule`` and ``kept``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and repeated
    rows stay.  Documents that fail the base are not looked at by the cascade.
    A null or empty text has no words and fails the base.
    """
    ordered = order_rules(docs, rules, sample_rows)
    base_failed = F.lit(False)
    for r in base:
        base_failed = base_failed | r.rejects()
    return (with_measures(docs).withColumn("base_failed", base_failed)
            .withColumn("failed_rule", F.when(F.col("base_failed"), F.lit("base")).otherwise(first_failed(ordered)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", F.col("failed_rule").isNull().alias("kept"), "failed_rule"))
