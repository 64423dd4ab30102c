"""Licence scan by recognised sentences.

Texts are cut into sentences, each is normalised (lower case, words only) and
looked up among known licence sentences.  The identifiers found, in order, are
matched against licence rules; a rule that matches uses up its sentences, so
more specific rules stand first.

Only texts with a word that every known sentence has one of are cut up at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.llm.text import let

# Known sentences of licence texts and notices, normalised, with an identifier each.
# A colon or semicolon ends a sentence too.
SENTENCES = {
    "licensed under the apache license version 2 0": "apache2_notice",
    "licensed under the apache license version 2 0 the license": "apache2_notice",
    "you may not use this file except in compliance with the license": "apache2_compliance",
    "released under the mit license": "mit_notice",
    "licensed under the mit license": "mit_notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit_grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit_condition",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "mit_warranty",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd_grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd_source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd_binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd_endorse",
    "this work is licensed under the gnu general public license version 3": "gpl3_notice",
    "licensed under the gnu general public license version 3": "gpl3_notice",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version": "gpl3_or_later",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version": "gpl3_or_later",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation version 3": "gpl3_notice",
    "licensed under cc by 4 0": "cc_by4",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc_by4",
    "licensed under cc by sa 4 0": "cc_by_sa4",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc_by_sa4",
    "licensed under cc by nc 4 0": "cc_by_nc4",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc_by_nc4",
    "all rights reserved": "reserved",
}

# Licences by the sentence identifiers that stand for them, in order; tried from the top.
RULES = (
    ("Apache-2.0", ("apache2_notice", "apache2_compliance")),
    ("Apache-2.0", ("apache2_notice",)),
    ("MIT", ("mit_grant", "mit_condition", "mit_warranty")),
    ("MIT", ("mit_grant", "mit_condition")),
    ("MIT", ("mit_notice",)),
    ("BSD-3-Clause", ("bsd_grant", "bsd_source", "bsd_binary", "bsd_endorse")),
    ("BSD-2-Clause", ("bsd_grant", "bsd_source", "bsd_binary")),
    ("GPL-3.0-or-later", ("gpl3_or_later",)),
    ("GPL-3.0-only", ("gpl3_notice",)),
    ("CC-BY-4.0", ("cc_by4",)),
    ("CC-BY-SA-4.0", ("cc_by_sa4",)),
    ("CC-BY-NC-4.0", ("cc_by_nc4",)),
    ("LicenseRef-All-Rights-Reserved", ("reserved",)),
)

# Every known sentence has at least one of these.
KEYWORDS = "licen[sc]ed?|copyright|rights reserved|software|redistribution"

SENTENCE_END = r"(?<=[.!?;:])\s+"


def _normalised(sentences: Column) -> Column:
    """Words only, in lower case; list marks such as ``1.`` or ``(a)`` leave pieces that match nothing."""
    return F.transform(sentences, lambda s: F.trim(F.regexp_replace(F.lower(s), "[^\\p{L}\\p{N}]+", " ")))


def _identifiers(sentences: Column) -> Column:
    known = F.create_map(*[F.lit(x) for pair in SENTENCES.items() for x in pair])
    return let(known, lambda m: F.filter(F.transform(sentences, lambda s: F.try_element_at(m, s)),
                                         lambda i: i.isNotNull()))


def _licences(identifiers: Column) -> Column:
    """Licences of an identifier sequence, by folding the rules over it."""
    rules = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit("," + ",".join(ids) + ",").alias("ids"))
                      for name, ids in RULES])
    # Each identifier has commas of its own, so that neighbours can be matched apart.
    start = F.struct(F.concat(F.lit(","), F.array_join(identifiers, ","), F.lit(",")).alias("left"),
                     F.array().cast("array<string>").alias("found"))
    return F.aggregate(rules, start, lambda a, r: F.when(F.contains(a["left"], r["ids"]), F.struct(
        F.replace(a["left"], r["ids"], F.lit(",,")).alias("left"),
        F.array_append(a["found"], r["licence"]).alias("found"))).otherwise(a),
        lambda a: F.array_distinct(a["found"]))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Per document ``licences``, ``sentence_ids`` and ``unknown``.

    ``licences`` holds SPDX-style names, sorted; ``unknown`` the normalised sentences
    that name a licence but are not known, for extending the table.  A sentence may
    stand on a line of its own or be wrapped over several lines; both readings are
    tried.  Null, empty and licence-free texts get empty arrays; repeated rows stay;
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    candidate = text.rlike("(?i)" + KEYWORDS)
    none = F.array().cast("array<string>")
    lines = F.when(candidate, _normalised(F.split(text, r"\n|" + SENTENCE_END))).otherwise(none)
    wrapped = F.when(candidate, _normalised(F.split(text, r"\n\s*\n|" + SENTENCE_END))).otherwise(none)

    def findings(by_line: Column, by_flow: Column) -> Column:
        return let(_identifiers(by_line), lambda a: let(_identifiers(by_flow), lambda b: F.struct(
            F.array_sort(F.array_union(_licences(a), _licences(b))).alias("licences"),
            F.when(F.size(b) > F.size(a), b).otherwise(a).alias("sentence_ids"))))

    known = F.array(*[F.lit(s) for s in SENTENCES])
    unknown = F.array_distinct(F.array_except(
        F.filter("lines", lambda s: s.rlike(r"\b(licen[sc]ed?|copyright)\b")), known))
    return (docs.select("doc_id", lines.alias("lines"), wrapped.alias("wrapped"))
            .withColumn("found", F.when(F.size("lines") > 0, let(
                F.col("lines"), lambda a: let(F.col("wrapped"), lambda b: findings(a, b)))))
            .select("doc_id", F.coalesce("found.licences", none).alias("licences"),
                    F.coalesce("found.sentence_ids", none).alias("sentence_ids"), unknown.alias("unknown")))
