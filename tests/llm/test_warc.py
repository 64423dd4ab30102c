import hashlib
import time

from moodstream.llm.warc import convert_response, derive_records, plain_text, record_text

# Made-up web responses.
PAGE = ("<html><head><title>A &amp; B</title><style>p{}</style><script>var t='</p>';</script></head>"
        "<body><!-- note --><h1>Head</h1><p>One  <b>two</b>&nbsp;3 &lt; 4</p><p>café</body>")


def response(body, kind="text/html; charset=utf-8"):
    return f"HTTP/1.1 200 OK\r\nContent-Type: {kind}\r\nX-Test: a:b\r\n\r\n".encode() + body


def test_text_of_a_page():
    assert plain_text(PAGE) == "A & B\nHead\nOne two 3 < 4\ncafé"


def test_records_are_linked_and_can_be_read_back(spark):
    rows = [("<urn:a>", "http://a.example/", "2024-01-01T00:00:00Z", response(PAGE.encode()), "sha1:GIVEN", 1),
            ("<urn:b>", "http://b.example/", None, response(b"\x89PNG", "image/png"), None, 2)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary,"
                                            " payload_digest string, page_id long")
    records = derive_records(responses)
    got = {(r.page_id, r.warc_type): r for r in records.withColumn("written", record_text(records)).collect()}
    assert set(got) == {(1, "metadata"), (1, "conversion"), (2, "metadata")}
    text = got[1, "conversion"]
    assert (text.refers_to, text.source_digest, text.content) == ("<urn:a>", "sha1:GIVEN", plain_text(PAGE))
    assert [(h.name, h.value) for h in text.source_headers][1] == ("X-Test", "a:b")
    assert f"conversion: {text.record_id}" in got[1, "metadata"].content
    for r in got.values():
        head, _, rest = r.written.encode().partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert rest[:int(fields["Content-Length"])].decode() == r.content and fields["WARC-Refers-To"] == r.refers_to
        assert rest[int(fields["Content-Length"]):] == b"\r\n\r\n"
    assert got[1, "metadata"].block_digest == "sha256:" + hashlib.sha256(got[1, "metadata"].content.encode()).hexdigest()


def test_odd_responses(spark):
    assert convert_response(None)["text"] == ""
    assert convert_response(response(b"\xe9", "text/plain; charset=latin-1"))["text"] == "é"
    assert convert_response(response(b"x", "text/html; charset=nonsense"))["text"] == "x"
    rows = [(None, None, None, None, 5), ("<urn:a>", "u", "d", b"no headers", 5), ("<urn:a>", "u", "d", b"no headers", 5),
            ("<urn:c>", "u", "d", response(b"<p>word " * 100_000), 5)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary, content long")
    assert derive_records(responses).count() == 8
    assert derive_records(responses.limit(0)).count() == 0


def test_unclosed_tags_take_no_longer_and_lose_nothing():
    # Made-up broken pages, each of half a megabyte.
    for tag in ("<script ", "<!-- ", "<title>", "<p ", "<a "):
        start = time.monotonic()
        convert_response(b"HTTP/1.1 200 OK\r\n\r\n" + (tag.encode() * (500_000 // len(tag))) + b" end")
        assert time.monotonic() - start < 5
    assert plain_text("a<script>x</script>b<style>never closed<script>y</script >c<!-- d -->e") == "a bnever closed c e"
