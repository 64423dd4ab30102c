"""Post text cleaning and tokenization as JVM-side column expressions.

Cleaning deletes three kinds of spans in a fixed order: @-handles, then
http(s) links, then www links.  The patterns are case-sensitive, nothing is
trimmed, and the order matters ('http://@bob x' becomes 'http:// x').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three deletion patterns, applied in this order.
MENTION_PATTERN = r"@[A-Za-z0-9_]+"
HTTP_LINK_PATTERN = r"https?://[^ ]+"
WWW_LINK_PATTERN = r"www.[^ ]+"

# Whitespace for tokenizing: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# Characters a normalized token keeps: Unicode letters and the plus sign.
NOT_LETTER_OR_PLUS = r"[^\p{L}+]"

# A word of a search is a run of these.
WORD_CHARACTER = r"[\p{L}\p{Nd}_]"

# Longest token the pattern tokenizer keeps.
MAX_TOKEN_LENGTH = 99_999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_mentions(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), MENTION_PATTERN, "")


def strip_http_links(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), HTTP_LINK_PATTERN, "")


def strip_www_links(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), WWW_LINK_PATTERN, "")


def clean_text(text: Column | str) -> Column:
    """Mentions, then http links, then www links; NULL stays NULL."""
    return strip_www_links(strip_http_links(strip_mentions(text)))


def sql_literal(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def tokenize_pattern_sql(column: str) -> str:
    """SQL for the pattern tokenizer (used as a saveable pipeline stage too)."""
    return (f"filter(split({column}, {sql_literal(WHITESPACE_CLASS + '+')}, -1), "
            f"t -> length(t) > 0 AND length(t) <= {MAX_TOKEN_LENGTH})")


def normalize_tokens_sql(column: str) -> str:
    """SQL for the token normalizer (used as a saveable pipeline stage too)."""
    return (f"filter(transform({column}, t -> regexp_replace(t, {sql_literal(NOT_LETTER_OR_PLUS)}, '')), "
            "t -> length(t) > 0)")


def tokenize_lower_sql(column: str) -> str:
    """SQL for the lower-casing whitespace tokenizer (see ``tokenize_lower``)."""
    ws = sql_literal(WHITESPACE_CLASS)
    # \z is the very end; Java's $ would also match before a final line terminator.
    trailing = sql_literal(WHITESPACE_CLASS + "+\\z")
    low = f"lower({column})"
    return (f"CASE WHEN {low} = '' THEN array('') "
            f"WHEN regexp_replace({low}, {trailing}, '') = '' THEN cast(array() AS array<string>) "
            f"ELSE split(regexp_replace({low}, {trailing}, ''), {ws}, -1) END")


def tokenize_pattern(document: str) -> Column:
    """Maximal runs of non-whitespace, case kept, over-long tokens dropped."""
    return F.expr(tokenize_pattern_sql(document))


def normalize_tokens(tokens: str) -> Column:
    """Delete every character that is neither a letter nor '+'; drop emptied tokens."""
    return F.expr(normalize_tokens_sql(tokens))


def tokenize_lower(text: str) -> Column:
    """Lower-case, then split at every single whitespace character.

    Inner and leading empty tokens stay and trailing ones are dropped; the
    empty text gives [''] and an all-whitespace text gives [].
    """
    return F.expr(tokenize_lower_sql(text))


def contains_word(text: Column | str, term: str) -> Column:
    """True when lower(text) holds ``term`` as a whole word.

    A word is a maximal run of Unicode letters, digits and underscores, so
    '#Zephyr' holds 'zephyr' and '@zephyr_fan' does not.
    """
    pattern = f"(?<!{WORD_CHARACTER})\\Q{term.lower()}\\E(?!{WORD_CHARACTER})"
    return F.lower(_col(text)).rlike(pattern)


def distinct_words(text: Column | str) -> Column:
    """The different words of lower(text), as ``contains_word`` finds them."""
    return F.array_distinct(F.regexp_extract_all(F.lower(_col(text)), F.lit(f"({WORD_CHARACTER}+)"), F.lit(1)))


def is_word(term: Column) -> Column:
    """True for a term that is exactly one word."""
    return term.rlike(f"^{WORD_CHARACTER}+\\z")
