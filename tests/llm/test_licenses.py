import re

from moodstream.llm.licenses import KEYWORDS, RULES, SENTENCES, scan_licences
from tests.llm.rows import ODD_TEXTS, documents, prose

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""

BSD_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""

GPL_3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, """

# The wording that each licence itself gives, as it stands in files.
ORIGINALS = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at"""),
    ("MIT", MIT),
    ("BSD-2-Clause", BSD_2),
    ("BSD-3-Clause", BSD_2 + """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""),
    ("GPL-3.0-or-later", GPL_3 + """either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""),
    ("GPL-3.0-only", GPL_3 + "version 3."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]


def test_original_texts_are_recognised(spark):
    assert {name for name, _ in ORIGINALS} == {name for name, _ in RULES}
    rows = scan_licences(documents(spark, [text for _, text in ORIGINALS])).collect()
    assert [r.licences for r in sorted(rows, key=lambda r: r.doc_id)] == [[name] for name, _ in ORIGINALS]


def test_licences_are_found(spark):
    cases = [
        (prose(1, 50) + "\nLicensed under the Apache License, Version 2.0.\n" + prose(2, 50), ["Apache-2.0"]),
        ("no full stop before\nReleased under the MIT License.", ["MIT"]),
        (prose(3, 40) + "\n\n" + MIT, ["MIT"]),
        ("All rights reserved.\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"]),
        ("Released under the MIT License.\n" * 3, ["MIT"]),
        ("We talk about a license and software here.", []),
        (prose(4, 80), []),
    ]
    got = {r.doc_id: r for r in scan_licences(documents(spark, [t for t, _ in cases])).collect()}
    assert [got[i].licences for i in range(len(cases))] == [want for _, want in cases]
    assert got[2].sentence_ids == ["mit_grant", "mit_condition", "mit_warranty"]
    assert got[5].unknown == ["we talk about a license and software here"]


def test_tables_fit_together():
    assert all(re.search(KEYWORDS, s) for s in SENTENCES)
    assert all(s == " ".join(re.findall(r"\w+", s.lower())) for s in SENTENCES)
    assert {i for _, ids in RULES for i in ids} == set(SENTENCES.values())


def test_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS)
    rows = scan_licences(docs.union(docs)).collect()
    assert len(rows) == 2 * len(ODD_TEXTS) and not any(r.licences for r in rows)
    assert scan_licences(docs.limit(0)).count() == 0
