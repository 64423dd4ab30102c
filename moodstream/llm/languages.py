"""Language identification of mixed texts.

Each word gets a score per language from the three-byte runs in it.  The
script of its letters narrows the candidates: a language takes part only in
scripts that it was seen to use.  A Viterbi pass over the words with a
penalty for each switch then labels spans, so one odd word does not break a
span but a passage in another language does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.llm.arrow_text import LOWER, PIECE, SPACE, pieces, utf8, word_ranges

RUNS = 1 << 16

# First code point of each run of blocks, with the script that its letters belong to.
SCRIPTS = [(0x0, "Latin"), (0x370, "Greek"), (0x400, "Cyrillic"), (0x530, "Armenian"), (0x590, "Hebrew"),
           (0x600, "Arabic"), (0x900, "Devanagari"), (0x980, "Other Indic"), (0xE00, "Thai"), (0xE80, "Other Asian"),
           (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Other"), (0x1E00, "Latin"), (0x1F00, "Greek"),
           (0x2000, "Other"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"), (0xD7B0, "Other"),
           (0xF900, "Han"), (0xFB00, "Other"), (0x20000, "Han")]
NAMES = sorted({name for _, name in SCRIPTS})
_STARTS = np.array([start for start, _ in SCRIPTS])
_SCRIPT = np.array([NAMES.index(name) for _, name in SCRIPTS])


class _Letters:
    """Which code points are letters; made once per process."""

    table: np.ndarray | None = None

    @classmethod
    def get(cls) -> np.ndarray:
        if cls.table is None:
            cls.table = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
        return cls.table


def _letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position and script of every letter in UTF-8 bytes."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    code = data[at].astype(np.int64)
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int64)
    # Lead bytes of sequences of two, three and four bytes.
    for low, high, more in ((0xC0, 0xDF, 1), (0xE0, 0xEF, 2), (0xF0, 0xF7, 3)):
        own = np.flatnonzero((data[at] >= low) & (data[at] <= high))
        value = code[own] - low
        for k in range(1, more + 1):
            value = value << 6 | padded[at[own] + k] & 0x3F
        code[own] = value
    own = _Letters.get()[np.minimum(code, 0x10FFFF)]
    return at[own], _SCRIPT[np.searchsorted(_STARTS, code[own], "right") - 1]


def _runs(data: np.ndarray) -> np.ndarray:
    """Number of the three-byte run in the middle of which each byte stands; all spaces are alike."""
    t = np.full(len(data) + 2, 32, np.uint32)
    t[1:-1] = np.where(SPACE[data], 32, LOWER[data])
    return ((t[:-2] * 0x9E3779B1 + t[1:-1] * 0x85EBCA6B + t[2:] * 0xC2B2AE35) >> 13) & (RUNS - 1)


@dataclass(frozen=True)
class LanguageModel:
    """``runs``: log-frequency of each run by language; ``scripts``: which ones a language uses."""

    languages: list[str]
    runs: np.ndarray
    scripts: np.ndarray
    switch: float


def fit_language_model(docs: DataFrame, max_rows: int = 20_000, switch: float = 12.0) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``max_rows`` documents that have both.

    Of each language the documents with the smallest text hashes are taken: nine tenths of
    ``max_rows`` go by the languages' sizes, the rest in equal parts, so that rare
    languages are learnt too.  ``switch`` is the score that another language must gain before a span
    changes to it.  The number of languages is taken to be in the hundreds at most.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        raise ValueError("no document has both a text and a language to learn from")
    total = sum(sizes.values())
    shares = {lang: 1.0 if total <= max_rows else min(1.0, max_rows * (0.9 / total + 0.1 / len(sizes) / n))
              for lang, n in sizes.items()}
    limits = F.create_map(*[F.lit(x) for lang, share in shares.items() for x in (lang, int(share * 1_000_000) + 1)])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < limits[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, np.ndarray] = {}
        scripts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            data, offsets = utf8(batch.column("text"))
            for lang in set(langs):
                own = runs.setdefault(lang, np.zeros(RUNS, np.int64))
                seen = scripts.setdefault(lang, np.zeros(len(NAMES), np.int64))
                for i in np.flatnonzero(langs == lang):
                    text = data[offsets[i]:offsets[i + 1]]
                    for a, b in pieces(text):
                        own += np.bincount(_runs(text[a:b])[~SPACE[text[a:b]]], minlength=RUNS)
                        seen += np.bincount(_letters(text[a:b])[1], minlength=len(NAMES))
        yield pa.record_batch([pa.array(list(runs), pa.string()), pa.array([r.tobytes() for r in runs.values()], pa.binary()),
                               pa.array([x.tobytes() for x in scripts.values()], pa.binary())],
                              ["lang", "runs", "scripts"])

    # Eight tasks give eight count tables a language, whatever the number of input files.
    parts = sample.repartition(8).mapInArrow(count, "lang string, runs binary, scripts binary").toPandas()
    languages = sorted(set(parts["lang"]))
    total = {c: np.array([sum(np.frombuffer(x, np.int64) for x in parts.loc[parts["lang"] == lang, c])
                          for lang in languages]) for c in ("runs", "scripts")}
    runs = np.log((total["runs"] + 0.5) / (total["runs"].sum(1, keepdims=True) + 0.5 * RUNS))
    letters = total["scripts"].sum(1, keepdims=True)
    return LanguageModel(languages, runs.astype(np.float32).T.copy(), total["scripts"] > 0.01 * letters, switch)


def _word_scores(data: np.ndarray, offsets: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, ...]:
    """Of each word with a letter: start byte, end byte, number of letters, score by language."""
    found = []
    for a, b in pieces(data):
        part = data[a:b]
        lo, hi = np.searchsorted(offsets, (a, b))
        starts, ends = word_ranges(part, offsets[lo:hi] - a)
        at, script = _letters(part)
        first, last = np.searchsorted(at, starts), np.searchsorted(at, ends)
        own = last > first
        starts, ends, first, letters = starts[own], ends[own], first[own], (last - first)[own]
        if not len(starts):
            continue
        edges = np.stack([starts, ends], 1).ravel()
        runs = np.concatenate([_runs(part), [0]])
        scores = np.add.reduceat(model.runs[runs], edges, axis=0)[::2].astype(np.float64)
        usable = model.scripts[:, script[first]].T
        scores -= np.where(usable | ~usable.any(1, keepdims=True), 0, 1e3)
        found.append((starts + a, ends + a, letters, scores - scores.max(1, keepdims=True)))
    if not found:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty, np.zeros((0, len(model.languages)))
    return tuple(np.concatenate(x) for x in zip(*found))


def _switching(scores: np.ndarray, doc: np.ndarray, first: np.ndarray, best: np.ndarray, switch: float) -> np.ndarray:
    """Texts in which some stretch gains more than ``switch`` by leaving the text's best language.

    In all others staying with it is the best path: each stretch in another language
    costs at least one switch.  The gain of the best stretch is the running sum less
    its lowest value so far; a falling offset per text starts that anew.
    """
    gain = np.zeros(len(first))
    for k in range(scores.shape[1]):
        sums = np.cumsum(scores[:, k] - scores[np.arange(len(doc)), best[doc]])
        before = np.concatenate([[0.0], sums[:-1]])
        offset = doc * (np.ptp(sums) + np.abs(sums).max() + 1)
        lowest = np.minimum.accumulate(before - offset) + offset
        gain = np.maximum(gain, np.maximum.reduceat(sums - lowest, first))
    return gain > switch


def _viterbi(scores: np.ndarray, switch: float) -> np.ndarray:
    """The language of each word on the best path."""
    value, back = scores[0].tolist(), []
    for row in scores[1:].tolist():
        top = max(value)
        enter = top - switch
        best = value.index(top)
        back.append([k if v >= enter else best for k, v in enumerate(value)])
        value = [(v if v >= enter else enter) + s for v, s in zip(value, row)]
    path = [value.index(max(value))]
    for step in reversed(back):
        path.append(step[path[-1]])
    return np.array(path[::-1])


def _tag(column: pa.Array, model: LanguageModel) -> Iterator[tuple[str, float, list[dict]]]:
    data, offsets = utf8(column)
    starts, ends, letters, scores = _word_scores(data, offsets, model)
    # A word's number among the characters, not the bytes, of its text.
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
    doc = np.searchsorted(offsets, starts, "right") - 1
    present, first, number = np.unique(doc, return_index=True, return_inverse=True)
    if len(present):
        totals = np.add.reduceat(scores, first, axis=0)
        best = totals.argmax(1)
        mixed = _switching(scores, number, first, best, model.switch)
    bounds = np.append(first, len(doc))
    where = {d: k for k, d in enumerate(present)}
    for i in range(len(offsets) - 1):
        k = where.get(i)
        if k is None:
            yield "und", 0.0, []
            continue
        a, b = bounds[k], bounds[k + 1]
        path = _viterbi(scores[a:b], model.switch) if mixed[k] else np.full(b - a, best[k])
        cuts = np.flatnonzero(np.diff(path, prepend=-1))
        share = np.bincount(path, letters[a:b], len(model.languages)) / letters[a:b].sum()
        lang = int(share.argmax())
        own = scores[a:b][path == lang].sum(0)
        sure = 1 / np.exp(np.maximum(own - own[lang], -700)).sum()
        lasts = np.append(cuts[1:], b - a) - 1
        spans = [{"start": int(chars[starts[a + s]] - chars[offsets[i]]), "end": int(chars[ends[a + e]] - chars[offsets[i]]),
                  "lang": model.languages[path[s]]} for s, e in zip(cuts, lasts)]
        yield model.languages[lang], float(share[lang] * min(1.0, sure)), spans


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document ``lang_pred``, ``score`` and ``spans``.

    ``spans`` lists (start, end, lang) in characters, in order; ``lang_pred`` is the
    language of most letters and ``score`` its share of them times its certainty.  A
    text that is null or without letters is ``und`` with score 0 and no spans.  Columns
    other than ``doc_id`` and ``text`` are ignored; repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))

    result = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("spans", span)])

    @F.arrow_udf("struct<lang_pred:string,score:double,spans:array<struct<start:int,end:int,lang:string>>>")
    def tag(text: pa.Array) -> pa.Array:
        # Some texts at a time, by their bytes; a longer text is taken alone.
        group = np.cumsum(np.diff(utf8(text)[1])) // (8 * PIECE)
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(text)]
        rows = [row for a, b in zip(cuts, cuts[1:]) for row in _tag(text.slice(a, b - a), shared.value)]
        return pa.array([dict(zip(("lang_pred", "score", "spans"), row)) for row in rows], result)

    return docs.select("doc_id", tag("text").alias("tagged")).select("doc_id", "tagged.*")
