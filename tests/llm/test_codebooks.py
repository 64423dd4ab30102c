import math
import random

import numpy as np

from moodstream.llm import codebooks
from moodstream.llm.jobs import code_errors


def brute_force(rows):
    """Codes, errors and codebooks by plain loops over all parts and entries."""
    rows = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(rows[0][1]) // 16
    parts = [[v[p * width:(p + 1) * width] for _, v, _ in rows] for p in range(16)]
    books = [part[:64] for part in parts]

    def nearest(part, book):
        return [min((sum((x - y) ** 2 for x, y in zip(v, e)), k) for k, e in enumerate(book)) for v in part]

    for _ in range(2):
        for part, book in zip(parts, books):
            found = [k for _, k in nearest(part, book)]
            for k in set(found):
                own = [v for v, f in zip(part, found) if f == k]
                book[k] = [sum(xs) // len(own) for xs in zip(*own)]
    final = [nearest(part, book) for part, book in zip(parts, books)]
    return {i: ("".join(f"{f[r][1]:02x}" for f in final), sum(f[r][0] for f in final))
            for r, (i, _, _) in enumerate(rows)}, books


def test_codes_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-0.5, 0.25, rng.gauss(0, 0.2)]) for _ in range(32)], i % 3 or None) for i in range(300)]
    rows += [(i + 300, rows[7][1], 1) for i in range(60)]
    rows += [(900, None, 1), (901, [0.1] * 31 + [float("nan")], 1), (902, [0.1] * 31 + [None], 2), (903, [math.inf] * 32, 2)]
    rng.shuffle(rows)
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows],
                                  "vec_id long, embedding array<float>, label int, code string, error int").repartition(5)
    want, books = brute_force([(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], l)
                               for i, v, l in rows])
    got = code_errors(frame).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want
    labels = {i: label for i, _, label in rows}
    assert all(r.label_error == sum(e for i, (_, e) in want.items() if labels[i] == labels[r.vec_id]) for r in got)
    usable = codebooks.usable_vectors(frame)
    fitted = codebooks.fit_codebooks(usable)
    assert fitted.tolist() == books and {r.codebooks_sha256 for r in got} == {codebooks.digest(fitted)}
    # A decoded vector is as far from the original as the error says.
    coded = codebooks.encode(usable.drop("code", "error"), fitted).withColumnRenamed("vector", "original")
    for r in codebooks.decode(coded, fitted).limit(20).collect():
        assert sum((math.floor(256 * x) - 256 * y) ** 2 for x, y in zip(r.original, r.vector)) == r.error


def test_few_and_no_vectors(spark):
    rows = [(1, [0.5] * 16, None), (1, [0.5] * 16, None), (2, [1e300] * 16, 1), (3, [0.5] * 32, 1), (4, [0.5] * 15, 1), (5, [], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = code_errors(frame).collect()
    assert sorted((r.vec_id, r.code[:2], r.error) for r in got) == [(1, "00", 0), (1, "00", 0), (2, "02", 0)]
    assert code_errors(frame.limit(0)).count() == 0
