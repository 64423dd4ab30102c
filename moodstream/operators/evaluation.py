"""Classifier evaluation from (label, prediction) pairs.

Pairs are reduced to a confusion table of at most nine cells with a
map-side aggregate; every metric is then arithmetic on that one small row,
with 0 wherever a ratio is undefined.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLASSES = (0, 1, 2)


def _ratio(n: Column, d: Column) -> Column:
    return F.coalesce(F.try_divide(n.cast("double"), d.cast("double")), F.lit(0.0))


def confusion_sums(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: per class the correct, predicted and labeled counts, and N."""
    lab, pred = F.col(label).cast("double"), F.col(prediction).cast("double")
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in CLASSES:
        aggs += [F.count_if((lab == c) & (pred == c)).alias(f"tp{c}"),
                 F.count_if(pred == c).alias(f"pred{c}"),
                 F.count_if(lab == c).alias(f"sup{c}")]
    return pairs.agg(*aggs)


def _per_class(c: int) -> tuple[Column, Column, Column, Column]:
    precision = _ratio(F.col(f"tp{c}"), F.col(f"pred{c}"))
    recall = _ratio(F.col(f"tp{c}"), F.col(f"sup{c}"))
    f1 = _ratio(2 * precision * recall, precision + recall)
    return precision, recall, f1, F.col(f"sup{c}")


def classification_report(pairs: DataFrame, label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1, support; then accuracy, macro and weighted rows."""
    sums = confusion_sums(pairs, label, prediction)
    per = {c: _per_class(c) for c in CLASSES}
    n = F.col("n")
    rows = [F.struct(F.lit(str(c)).alias("class"), p.alias("precision"), r.alias("recall"),
                     f.alias("f1"), s.cast("bigint").alias("support"))
            for c, (p, r, f, s) in per.items()]
    correct = sum((F.col(f"tp{c}") for c in CLASSES), F.lit(0))
    rows.append(F.struct(F.lit("accuracy").alias("class"),
                         F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"),
                         _ratio(correct, n).alias("f1"), n.cast("bigint").alias("support")))
    for name, weight in (("macro avg", None), ("weighted avg", True)):
        stats = []
        for k in range(3):
            if weight:
                total = sum((per[c][k] * per[c][3] for c in CLASSES), F.lit(0.0))
                stats.append(_ratio(total, n))
            else:
                stats.append(sum((per[c][k] for c in CLASSES), F.lit(0.0)) / len(CLASSES))
        rows.append(F.struct(F.lit(name).alias("class"), stats[0].alias("precision"),
                             stats[1].alias("recall"), stats[2].alias("f1"),
                             n.cast("bigint").alias("support")))
    return sums.select(F.inline(F.array(*rows)))


def weighted_f1(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Support-weighted mean of per-class F1; 0.0 for no pairs."""
    sums = confusion_sums(pairs, label, prediction)
    total = sum((_per_class(c)[2] * F.col(f"sup{c}") for c in CLASSES), F.lit(0.0))
    return sums.select(_ratio(total, F.col("n")).alias("f1"))


def _f1_of_cells(counts: np.ndarray, labels: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    """Weighted F1 for each row of ``counts``, which says how often each pair of label and prediction occurs."""
    total = np.zeros(len(counts))
    for c in CLASSES:
        support = counts[:, labels == c].sum(1)
        both = support + counts[:, predicted == c].sum(1)
        right = counts[:, (labels == c) & (predicted == c)].sum(1)
        total += support * np.divide(2 * right, both, out=np.zeros(len(counts)), where=both > 0)
    return total / np.maximum(counts.sum(1), 1)


def f1_intervals(compared: DataFrame, label: str, predictions: dict[str, str], resamples: int = 20_000,
                 seed: int = 42) -> list[tuple[str, float, float, float]]:
    """Name, weighted F1 and its 2.5th and 97.5th percentile over resamples, for two classifiers and their difference.

    ``predictions`` names the column of each classifier.  F1 depends only on how often each
    combination of label and predictions occurs, of which there are 27.  So Spark counts them, and to draw
    as many rows as there are, with replacement, is to draw these few numbers.
    """
    columns = [label, *predictions.values()]
    cells = np.array(sorted(tuple(map(float, r)) for r in compared.groupBy(*columns).count().collect()), float).reshape(-1, len(columns) + 1)
    counts = cells[:, -1].astype(np.int64)
    n = int(counts.sum())
    drawn = np.random.default_rng(seed).multinomial(n, counts / max(n, 1), resamples) if n else np.zeros((1, 0), np.int64)
    exact, random = ([_f1_of_cells(c, cells[:, 0], cells[:, k + 1]) for k in range(len(predictions))] for c in (counts[None], drawn))
    out = []
    for name, value, values in zip([*predictions, "difference"], [*exact, exact[0] - exact[1]], [*random, random[0] - random[1]]):
        low, high = np.percentile(values, [2.5, 97.5])
        out.append((name, float(value[0]), float(low), float(high)))
    return out
