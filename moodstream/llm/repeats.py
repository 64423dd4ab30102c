"""Passages that repeat across documents, and their removal.

Texts are cut into overlapping paragraphs of 24 words.  A paragraph starts where
the hash of a word run is the smallest among 26 neighbours, so equal passages
are cut alike wherever they stand: one of 49 words or more always has a whole
paragraph.  Two paragraphs are similar if they have 22 words in a row in common.
Unless a paragraph repeats itself, that is the same as a Jaccard similarity of 0.75 or
more on runs of five words: 18 of the 20 runs must be shared, and an edit further
inside breaks more than two.  Each paragraph has three stretches of 22 words, whose
hashes are its keys, so all similar paragraphs meet and no others do.  Of those that
meet, the document with the smallest id keeps the passage, so what is cut elsewhere
does stand there.  From the paragraphs on, each text is compared with the one that
keeps them, word by word in both directions, to find the whole passage.

Equal paragraphs are merged in the tasks that read them, before any shuffle, so a
passage in a third of all documents costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodstream.llm.arrow_text import PIECE, hash_words, mix, pieces, shingles, utf8, word_ranges
from moodstream.llm.text import set_aside
from moodstream.session import checkpoint_root

SHINGLE, PARAGRAPH, NEIGHBOURS = 5, 24, 26
COMMON = 22
EDIT = 8
#: An edit of a passage takes back so many matching words for each of its own.  A passage ends where matching words
#: have not made up for that, and for good when they are behind by more than ``BEHIND``.
EDIT_COST, BEHIND = 8, 64
PARTNERS = 64
MARKS = 1 << 24
NO_ID = -(1 << 63)

#: SQL of a number that tells one row of a document from others.
ROW_KEY = "xxhash64(doc_id, text) AS row_key"

_RUNS = PARAGRAPH - SHINGLE + 1


def _starts(runs: np.ndarray) -> np.ndarray:
    """Where paragraphs start, from the hashes of the word runs at which one could."""
    if len(runs) <= NEIGHBOURS:
        return np.array([runs.argmin()]) if len(runs) else np.zeros(0, np.int64)
    lowest = np.lib.stride_tricks.sliding_window_view(runs, NEIGHBOURS).argmin(1)
    flags = np.zeros(len(runs), bool)
    flags[np.arange(len(lowest)) + lowest] = True
    return np.flatnonzero(flags)


def _paragraphs(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Some texts at a time: of each paragraph its text's number, first word and hash, and its word runs."""
    ends = np.cumsum(np.diff(utf8(texts)[1])) // (8 * PIECE)
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        words, first = hash_words(*utf8(texts.slice(a, b - a)))
        runs = shingles(words, SHINGLE)
        found = [_starts(runs[s:max(s, e - PARAGRAPH + 1)]) for s, e in zip(first[:-1].tolist(), first[1:].tolist())]
        text = np.repeat(np.arange(len(found)), [len(x) for x in found])
        start = np.concatenate([np.zeros(0, np.int64), *found])
        at = first[text] + start
        number = np.zeros(len(at), np.uint64)
        for k in (0, 5, 10, 15, _RUNS - 1):
            number = mix(number * np.uint64(3) + runs[at + k]) if len(at) else number
        yield text + a, start, number, at, runs


def _marked(numbers: DataFrame) -> np.ndarray:
    """A table of fixed size that is true for these numbers, and for few others."""
    marks = np.zeros(MARKS, bool)
    places = numbers.select(F.pmod("number", F.lit(MARKS)).cast("int").alias("place")).distinct().toArrow()["place"]
    marks[places.to_numpy()] = True
    return np.packbits(marks)


def _is_marked(marks: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    place = (numbers & np.uint64(MARKS - 1)).astype(np.int64)
    return (marks[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key, paragraph, smallest document, its row and whether there are others; equal paragraphs merged."""
    for batch in batches:
        ids = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
        keys = batch.column("row_key").to_numpy()
        for text, _, number, at, runs in _paragraphs(batch.column("text")):
            order = np.lexsort((keys[text], ids[text], number))
            number, doc, row, at = number[order], ids[text][order], keys[text][order], at[order]
            first = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]])[:len(number)])
            if not len(first):
                continue
            last = np.append(first[1:], len(number)) - 1
            for skipped in range(PARAGRAPH - COMMON + 1):
                key = np.zeros(len(first), np.uint64)
                for k in (0, 5, 10, 15, COMMON - SHINGLE):
                    key = mix(key * np.uint64(5) + runs[at[first] + skipped + k])
                yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(number[first].view(np.int64)),
                                       pa.array(doc[first]), pa.array(row[first]), pa.array(doc[first] != doc[last])],
                                      ["key", "number", "doc", "row", "more"])


def repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """``number`` of each paragraph with similar ones in other documents, their ``first_doc`` and its row, ``home``.

    A paragraph whose three stretches stand first in different documents has a row for each.
    """
    checkpoint_root(docs.sparkSession)
    same = Window.partitionBy("key")
    return (docs.select(F.col("doc_id").cast("long"), F.expr(ROW_KEY), "text")
            .mapInArrow(_keyed, "key bigint, number bigint, doc bigint, row bigint, more boolean")
            .withColumns({"first": F.min(F.struct("doc", "row")).over(same), "last": F.max("doc").over(same),
                          "any_more": F.max("more").over(same)})
            .where("first.doc < last OR any_more")
            .select("number", F.nullif(F.col("first.doc"), F.lit(NO_ID)).alias("first_doc"), F.col("first.row").alias("home"))
            .distinct().checkpoint())


def _words(texts: pa.Array) -> Iterator[np.ndarray]:
    """The words of each text as numbers; 32 bits tell those of two texts apart."""
    ends = np.cumsum(np.diff(utf8(texts)[1])) // (8 * PIECE)
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        words, first = hash_words(*utf8(texts.slice(a, b - a)))
        short = (words >> np.uint64(32)).astype(np.uint32)
        yield from (short[s:e] for s, e in zip(first[:-1].tolist(), first[1:].tolist()))


def _reach(own: np.ndarray, home: np.ndarray) -> tuple[int, int]:
    """How far each text matches from the start on, across edits that enough matching words follow."""
    i = j = score = 0
    best = (0, 0, 0)
    while True:
        n = min(len(own) - i, len(home) - j, 1024)
        differ = own[i:i + n] != home[j:j + n]
        same = int(differ.argmax()) if differ.any() else n
        i, j, score = i + same, j + same, score + same
        best = max(best, (score, i, j))
        if same == n == 1024:
            continue
        x, y = own[i:i + EDIT + SHINGLE], home[j:j + EDIT + SHINGLE]
        p, q = len(x) - SHINGLE + 1, len(y) - SHINGLE + 1
        if min(p, q) < 1:
            return best[1:]
        equal = x[:, None] == y
        again = np.argwhere(np.logical_and.reduce([equal[k:k + p, k:k + q] for k in range(SHINGLE)]))
        if not len(again):
            return best[1:]
        skip = again[again.sum(1).argmin()]
        i, j, score = i + int(skip[0]), j + int(skip[1]), score - EDIT_COST * int(skip.max())
        if score < best[0] - BEHIND:
            return best[1:]


def _matches(own: np.ndarray, home: np.ndarray, seeds: list[int]) -> Iterator[tuple[bool, int, int, int]]:
    """What a text shares with the one that keeps its paragraphs: whether the words are counted there, place there, start, end."""
    runs, there = (shingles(x.astype(np.uint64), SHINGLE)[:max(0, len(x) - SHINGLE + 1)] for x in (own, home))
    order = np.argsort(there, kind="stable")
    there, done = there[order], 0
    for start in seeds:
        end = start + PARAGRAPH
        if end <= done:
            continue
        part = runs[start:start + _RUNS]
        low, high = np.searchsorted(there, part), np.searchsorted(there, part, "right")
        places = np.concatenate([order[x:y] for x, y in zip(low, high)])
        anchors = np.repeat(np.arange(start, start + _RUNS), high - low)
        # The paragraph may stand there more than once, each time at another shift.
        shifts, index, times = np.unique(places - anchors, return_index=True, return_counts=True)
        best = times == times.max(initial=0)
        shifts, anchors = shifts[best], anchors[index[best]]
        place = int(anchors[0] + shifts[0])
        while len(shifts):
            # In a text that repeats itself, the first and last place leave most room.
            for k in {0, len(shifts) - 1}:
                x, y = int(anchors[k]), int(anchors[k] + shifts[k])
                (left, left_there), (right, right_there) = _reach(own[:x][::-1], home[:y][::-1]), _reach(own[x:], home[y:])
                start, end = min(start, x - left), max(end, x + right)
                yield True, place, y - left_there, y + right_there
            shifts, anchors = shifts[1:-1], anchors[1:-1]
            before, after = start - 1 + shifts, end + shifts
            further = np.zeros(len(shifts), bool)
            if start > 0:
                further |= (before >= 0) & (home[before.clip(0, len(home) - 1)] == own[start - 1])
            if end < len(own):
                further |= (after < len(home)) & (home[after.clip(0, len(home) - 1)] == own[end])
            shifts, anchors = shifts[further], anchors[further]
        yield False, place, start, end
        done = end


def _extended(docs: DataFrame, at: DataFrame) -> DataFrame:
    """The paragraphs ``at``, drawn out as far as their text and the one that keeps them (``home``) match.

    A text that keeps a passage of many others is dealt over several tasks.
    """
    pairs = (at.where("row_key != home").groupBy("row_key", "home")
             .agg(F.first("doc_id").alias("doc_id"), F.first("first_doc").alias("first_doc"),
                  F.sort_array(F.collect_set("start")).alias("seeds")).checkpoint())
    wanted = docs.sparkSession.sparkContext.broadcast(
        _marked(pairs.select(F.explode(F.array("row_key", "home")).alias("number"))))

    @F.arrow_udf("binary")
    def words(keys: pa.Array, texts: pa.Array) -> pa.Array:
        own = np.flatnonzero(_is_marked(wanted.value, keys.to_numpy(zero_copy_only=False).view(np.uint64)))
        out = np.full(len(texts), None, object)
        for i, found in zip(own.tolist(), _words(texts.take(pa.array(own)))):
            out[i] = found.tobytes()
        return pa.array(out, pa.binary())

    @F.arrow_udf("array<struct<there:boolean,place:int,start:int,end:int>>")
    def matches(own: pa.Array, home: pa.Array, seeds: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("there", pa.bool_()), ("place", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([[dict(zip(("there", "place", "start", "end"), m)) for m in _matches(
            np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.uint32), s.as_py())]
            for x, y, s in zip(own, home, seeds)], kind)

    texts = (docs.select(F.expr(ROW_KEY), "text").select("row_key", words("row_key", "text").alias("words"))
             .where("words IS NOT NULL").dropDuplicates(["row_key"]))
    parts = pairs.groupBy("home").agg(F.floor(F.count(F.lit(1)) / PARTNERS).cast("int").alias("parts"))
    homes = (texts.select(F.col("row_key").alias("home"), F.col("words").alias("home_words")).join(parts, "home")
             .select("home", "home_words", F.explode(F.sequence(F.lit(0), "parts")).alias("part")))
    found = (pairs.join(parts, "home").withColumn("part", F.expr("CAST(pmod(row_key, parts + 1) AS int)"))
             .join(texts, "row_key").join(homes, ["home", "part"])
             .select("doc_id", "row_key", "home", "first_doc", F.explode(matches("words", "home_words", "seeds")).alias("m"))
             .select("doc_id", "row_key", "home", "first_doc", "m.*").checkpoint())
    columns = ["doc_id", "row_key", "home", "first_doc", "place", "start", "end"]
    kept = (found.where("there").groupBy("home", "first_doc", "start").agg(F.max("end").alias("end"))
            .withColumns({"row_key": F.col("home"), "doc_id": F.col("first_doc"), "place": F.col("start")}))
    own = at.where("row_key = home").withColumns({"place": F.col("start"), "end": F.col("start") + PARAGRAPH})
    return found.where("NOT there").select(columns).union(kept.select(columns)).union(own.select(columns)).checkpoint()


def _with_runs(spans: DataFrame, *keys: str) -> DataFrame:
    """``spans`` with a ``run`` that is the same for those of equal keys that overlap or touch."""
    rising = Window.partitionBy(*keys).orderBy("start", "end")
    ended = F.max("end").over(rising.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("new", F.coalesce(ended < F.col("start"), F.lit(True)).cast("int"))
            .withColumn("run", F.sum("new").over(rising.rowsBetween(Window.unboundedPreceding, 0))))


def find_repeats(docs: DataFrame) -> DataFrame:
    """One row per document with repeated passages: ``doc_id``, ``row_key``, ``n_repeats``, ``repeats``.

    ``repeats`` holds the first word, word after the last, passage group and first document
    of each repeated passage, in order.  A passage goes as far as the text matches that of the
    first document, across edits of up to 8 words if eight times as many match after them; passages with
    different first documents may overlap.  Documents of under 24 words, null texts and
    passages repeated only within a document are not reported.
    ``row_key`` tells rows with the same id and different texts apart; equal rows give one.
    """
    repeated = repeated_paragraphs(docs)
    marks = docs.sparkSession.sparkContext.broadcast(_marked(repeated))
    place = pa.struct([("number", pa.int64()), ("start", pa.int32())])

    @F.arrow_udf("array<struct<number:bigint,start:int>>")
    def places(texts: pa.Array) -> pa.Array:
        counts, numbers, starts = np.zeros(len(texts), np.int64), [], []
        for text, start, number, _, _ in _paragraphs(texts):
            own = _is_marked(marks.value, number)
            counts += np.bincount(text[own], minlength=len(texts))
            numbers.append(number[own].view(np.int64))
            starts.append(start[own].astype(np.int32))
        rows = pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *numbers])),
                                           pa.array(np.concatenate([np.zeros(0, np.int32), *starts]))], fields=list(place))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), rows)

    at = (docs.select("doc_id", F.expr(ROW_KEY), F.explode(places("text")).alias("at"))
          .select("doc_id", "row_key", "at.*").join(repeated, "number")
          .select("doc_id", "row_key", "home", "first_doc", "start").distinct().checkpoint())
    spans = _extended(docs, at)

    # What the first document has in one piece is one passage, in all documents.
    whole = (_with_runs(spans.where("row_key = home"), "home").groupBy("home", "run")
             .agg(F.min("start").alias("low"), F.max("end").alias("high"))
             .select("home", "low", "high", F.xxhash64("home", "low").alias("passage")))
    return (_with_runs(spans.join(whole, "home").where("low <= place AND place < high"), "row_key", "passage")
            .groupBy("row_key", "passage", "run")
            .agg(F.first("doc_id").alias("doc_id"), F.first("first_doc").alias("first_doc"),
                 F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("doc_id", "row_key").agg(F.sort_array(F.collect_set(F.struct(
                "start", "end", "passage", "first_doc"))).alias("repeats"))
            .select("doc_id", "row_key", F.size("repeats").alias("n_repeats"), "repeats"))


def _without(text: str, spans: list[dict]) -> str:
    """A text without the words of the spans and the space after them."""
    data = np.frombuffer(text.encode(), np.uint8)
    starts = np.concatenate([a + word_ranges(data[a:b], np.zeros(0, int))[0] for a, b in pieces(data)])
    edges = np.append(starts, len(data))
    keep = np.ones(len(data), bool)
    for s in spans:
        keep[edges[s["start"]]:edges[s["end"]]] = False
    return data[keep].tobytes().decode()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated passage left in one document only.

    All rows and columns stay, but for ``n_chars``, which follows the text if it is there.
    A document that was nothing but repeats is left with an empty text.
    """
    later = F.filter("repeats", lambda r: ~r["first_doc"].eqNullSafe(F.col("doc_id")))
    cuts = find_repeats(docs).select("row_key", later.alias("_cuts")).where(F.size("_cuts") > 0)

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([_without(t.as_py(), s.as_py()) if s.is_valid else t.as_py() for t, s in zip(texts, spans)], pa.string())

    held, back = set_aside(docs, "row_key", "_cuts")
    out = (held.withColumn("row_key", F.expr("xxhash64(doc_id, text)")).join(cuts, "row_key", "left")
           .withColumn("text", cut("text", "_cuts")).drop("row_key", "_cuts").withColumnsRenamed(back))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
