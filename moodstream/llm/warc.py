"""Derived WARC records: metadata and plain text for archived web responses.

Each response gives a ``metadata`` record with what was read from the page and
its HTTP headers, and, if it is text, a ``conversion`` record with the plain
text.  Both refer to the response by its identifier and carry its address,
date and payload digest on; the metadata record names the conversion.
Identifiers are derived from the response's, so a repeated run gives the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HIDDEN = re.compile(r"<(?:(script|style|noscript|template)\b|!--)", re.I)
_HIDDEN_END = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template")} | {"": re.compile("-->")}
_TITLE, _TITLE_END = re.compile(r"<title\b[^>]*>", re.I), re.compile(r"</title\s*>", re.I)
_BLOCK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|header|footer|nav|title|pre|blockquote)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-z!][^>]*>", re.I)
_CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.I)


def _shown(page: str) -> str:
    """A page without scripts, styles and comments.  What is opened and never closed stays.

    An end that is missing once is not looked for again, so the time grows with the page only.
    """
    out, at, start, endless = [], 0, 0, set()
    while opened := _HIDDEN.search(page, start):
        start, name = opened.end(), (opened[1] or "").lower()
        closed = None if name in endless else _HIDDEN_END[name].search(page, start)
        if closed:
            out += [page[at:opened.start()], " "]
            at = start = closed.end()
        else:
            endless.add(name)
    return "".join([*out, page[at:]])


def _title(page: str) -> str | None:
    opened = _TITLE.search(page, 0, page.rfind(">") + 1)
    closed = opened and _TITLE_END.search(page, opened.end())
    return " ".join(html.unescape(page[opened.end():closed.start()]).split()) if closed else None


def plain_text(page: str) -> str:
    """Visible text of an HTML page: one line per block, single spaces, entities resolved."""
    page = _shown(page)
    last = page.rfind(">") + 1
    page = _TAG.sub("", _BLOCK.sub("\n", page[:last])) + page[last:]
    lines = (" ".join(line.split()) for line in html.unescape(page).split("\n"))
    return "\n".join(line for line in lines if line)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def convert_response(block: bytes | None) -> dict:
    """HTTP headers, title and plain text of a raw response; ``text`` is None if it is not text.

    A block without an empty line is all headers.  An unknown character set is read as UTF-8.
    """
    head, _, body = (block or b"").partition(b"\r\n\r\n")
    lines = head.decode("latin-1").split("\r\n")
    headers = [(k.strip(), v.strip()) for k, colon, v in (x.partition(":") for x in lines[1:]) if colon]
    kind = next((v for k, v in headers if k.lower() == "content-type"), "text/html")
    found = {"status": lines[0], "headers": [{"name": k, "value": v} for k, v in headers],
             "payload_digest": digest(body), "title": None, "text": None, "text_digest": None}
    if kind.lower().startswith(("text/", "application/xhtml")):
        charset = _CHARSET.search(kind)
        try:
            page = body.decode(charset[1] if charset else "utf-8", "replace")
        except LookupError:
            page = body.decode("utf-8", "replace")
        markup = "plain" not in kind.lower()
        found["title"] = _title(page) if markup else None
        found["text"] = plain_text(page) if markup else page
        found["text_digest"] = digest(found["text"].encode())
    return found


_HEADERS = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))
_RESULT = pa.struct([("status", pa.string()), ("headers", _HEADERS), ("payload_digest", pa.string()),
                     ("title", pa.string()), ("text", pa.string()), ("text_digest", pa.string())])


def _converter() -> Callable[[str], Column]:
    @F.arrow_udf("struct<status:string,headers:array<struct<name:string,value:string>>,payload_digest:string,"
                 "title:string,text:string,text_digest:string>")
    def converted(blocks: pa.Array) -> pa.Array:
        return pa.array([convert_response(b.as_py()) for b in blocks], _RESULT)

    return converted


def derived_id(source: Column, kind: str) -> Column:
    """A record identifier that depends on the source record and the kind of derivative alone."""
    h = F.md5(F.concat(F.coalesce(source, F.lit("")), F.lit("#" + kind)))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"),
                    F.lit(">"))


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of WARC responses.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` and ``block`` (binary, the HTTP
    response) and may have ``payload_digest``, which is kept as recorded; where it is
    missing or null it is computed.  Other columns are carried on unless the
    result has one of their name.  Null blocks count as empty; repeated responses
    give repeated records.
    """
    own = ["warc_type", "record_id", "refers_to", "target_uri", "date", "content_type", "source_digest",
           "block_digest", "source_headers", "content"]
    rest = [c for c in responses.columns if c not in (*own, "block", "payload_digest", "_found")]
    recorded = F.col("payload_digest") if "payload_digest" in responses.columns else F.lit(None).cast("string")
    found = responses.select(*rest, "record_id", "target_uri", "date", recorded.alias("payload_digest"),
                             _converter()("block").alias("_found"))
    source_digest = F.coalesce("payload_digest", "_found.payload_digest")
    field = lambda name, value: F.concat(F.lit(name + ": "), F.regexp_replace(value, "[\r\n]+", " "))
    fields = F.concat(F.array_join(F.array_compact(F.array(
        field("title", F.col("_found.title")),
        F.when(F.col("_found.text").isNotNull(), field("conversion", derived_id(F.col("record_id"), "conversion"))),
        field("http-status", F.col("_found.status")),
        F.array_join(F.transform("_found.headers", lambda h: F.concat(F.lit("http-header-"), h["name"], F.lit(": "), h["value"])), "\r\n"))),
        "\r\n"), F.lit("\r\n"))

    def record(kind: str, content_type: str, content: Column, block_digest: Column) -> Column:
        return F.struct(F.lit(kind).alias("warc_type"), derived_id(F.col("record_id"), kind).alias("record_id"),
                        F.lit(content_type).alias("content_type"), block_digest.alias("block_digest"),
                        content.alias("content"))

    metadata = record("metadata", "application/warc-fields", fields,
                      F.concat(F.lit("sha256:"), F.sha2(fields, 256)))
    conversion = F.when(F.col("_found.text").isNotNull(),
                        record("conversion", "text/plain; charset=utf-8", F.col("_found.text"), F.col("_found.text_digest")))
    return (found.withColumn("_record", F.explode(F.array_compact(F.array(metadata, conversion))))
            .select(*rest, "_record.warc_type", "_record.record_id", F.col("record_id").alias("refers_to"),
                    "target_uri", "date", "_record.content_type", source_digest.alias("source_digest"),
                    "_record.block_digest", F.col("_found.headers").alias("source_headers"), "_record.content"))


def record_text(records: DataFrame) -> Column:
    """A derived record as it stands in a WARC file, headers included."""
    header = lambda name, value: F.concat(F.lit(name + ": "), value, F.lit("\r\n"))
    return F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", records["warc_type"]), header("WARC-Record-ID", records["record_id"]),
        header("WARC-Refers-To", records["refers_to"]),
        F.coalesce(header("WARC-Target-URI", records["target_uri"]), F.lit("")),
        F.coalesce(header("WARC-Date", records["date"]), F.lit("")),
        F.coalesce(header("WARC-Source-Digest", records["source_digest"]), F.lit("")),
        header("WARC-Block-Digest", records["block_digest"]), header("Content-Type", records["content_type"]),
        header("Content-Length", F.octet_length(records["content"]).cast("string")),
        F.lit("\r\n"), records["content"], F.lit("\r\n\r\n"))
