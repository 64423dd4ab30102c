"""Topic messages: payload decoding, JSON parsing and encoding, feed formats."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodstream import schemas


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_value(value: Column | str) -> Column:
    """Payload bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def _with_message(value_text: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of the message fields, which are NULL unless the text is exactly one JSON object.

    The text is parsed once, as the first of two elements of an array.  The parser ignores what
    follows a complete array, so the second one, made from a hash of the text, proves that the
    text ended where the first element did.  The lambda keeps the result for ``body``.
    """
    mark = F.xxhash64(value_text).cast("string")
    elements = F.from_json(F.concat(F.lit("["), value_text, F.lit(',{"text":"'), mark, F.lit('"}]')),
                           T.ArrayType(schemas.MESSAGE), {"allowSingleQuotes": "false"})
    return F.transform(F.array(elements), lambda e: body(
        F.when((F.size(e) == 2) & (F.get(e, F.lit(1))["text"] == mark), F.get(e, F.lit(0)))))[0]


def parse_message(value_text: Column | str) -> Column:
    """The five message fields as a struct of strings.

    A numeric id keeps its exact digits, extra fields are ignored, and a
    value that is not exactly one JSON object gives NULL fields.
    """
    return _with_message(_col(value_text), lambda message: message)


def invalid_reason(value: Column | str) -> Column:
    """Why a record cannot be scored: 'empty', 'malformed', 'no_text', or NULL when valid."""
    raw = _col(value)
    parsed = _with_message(decode_value(raw), lambda message: F.when(message.isNull(), F.lit("malformed"))
                           .when(message["text"].isNull(), F.lit("no_text")))
    return F.when(raw.isNull() | (F.length(raw) == 0), F.lit("empty")).otherwise(parsed)


def utc_wall_clock(ts: Column | str) -> Column:
    """A timestamp written as its UTC wall-clock time, 'yyyy-MM-dd HH:mm:ss'.

    The instant is shifted onto a zone-free timestamp, so the session time
    zone never changes the text.
    """
    ntz = F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)),
                          F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.substring(ntz.cast("string"), 1, 19)


def utc_offset_text(ts: Column | str) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss+00:00', the message time format."""
    return F.concat(utc_wall_clock(ts), F.lit("+00:00"))


def encode_json(*cols: str) -> Column:
    """One JSON object of the named columns; NULL fields are written as null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def written_time(created_at: Column | str) -> Column:
    """The first 19 characters as 'yyyy-MM-dd HH:mm:ss' text, offset ignored; NULL when unreadable.

    As text it sorts by time in every session time zone.
    """
    head = F.substring(_col(created_at), 1, 19)
    spaced = F.regexp_replace(head, "T", " ")
    valid = head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z") & \
        F.try_to_timestamp(spaced, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return F.when(valid, spaced)


#: A time with its offset: date, space or T, time, up to six decimals, Z or hours and minutes.
INSTANT = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)"
           r"(Z|[+-](?:0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00)\z")


def written_instant(created_at: Column | str) -> Column:
    """The instant that a text with date, time and offset names; NULL for any other text or an impossible date."""
    c = _col(created_at)
    parts = F.concat(F.regexp_extract(c, INSTANT, 1), F.lit("T"), F.regexp_extract(c, INSTANT, 2), F.regexp_extract(c, INSTANT, 3))
    return F.when(c.rlike(INSTANT), parts.try_cast("timestamp"))


def format_feed_time(created_at: Column | str) -> Column:
    """'June 09, 07:05' from the first 19 characters, offset ignored; NULL when unreadable."""
    time = written_time(created_at)
    day = F.try_to_timestamp(F.substring(time, 1, 10), F.lit("yyyy-MM-dd"))
    return F.concat(F.date_format(day, "MMMM dd"), F.lit(", "), F.substring(time, 12, 5))


def sentiment_name(code: Column | str) -> Column:
    """Neutral, Positive or Negative for 0, 1, 2; NULL for anything else."""
    c = _col(code)
    expr = F.when(c == schemas.NEUTRAL, schemas.CLASS_NAMES[schemas.NEUTRAL])
    for value in (schemas.POSITIVE, schemas.NEGATIVE):
        expr = expr.when(c == value, schemas.CLASS_NAMES[value])
    return expr
