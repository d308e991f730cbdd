"""Severity of insults in texts, by cumulative-link ordinal regression.

A text has sparse features: its distinct lower-cased words and the first letters of
longer ones, so that inflected and compounded forms count together.  One weight for each
feature serves all grades; ordered thresholds cut the weighted sum into grades::

    P(grade <= k) = 1 / (1 + exp(sum of weights - threshold k))

The result is the expected grade and the most likely one.

The model is fitted on a bounded sample: about ``docs_per_label`` labelled
documents of each label.  Where labels say only toxic or not, toxic documents with
at least the median number of marked words are grade 2, the others grade 1.

Rows: a null or wordless text has no features and gets the lowest grade that the
thresholds give; null labels and labels without a document don't train; repeated
ids are all scored; without labels, everything has grade 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from .common import read_table, small_side, staged

WORDS = re.compile(r"[^\W_]+")
STEMS = (4, 5, 6, 7, 8)
LEAST_LIFT = 4
CHECK_EVERY = 50
CACHED_WORDS = 300_000


def features_of(word: str) -> list[str]:
    """A word and its beginnings, which end in a hyphen."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) >= n)]


class SeverityModel:
    """Weights of features and the thresholds between grades."""

    def __init__(self, weights: dict[str, float], thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def grades(self, total: float) -> np.ndarray:
        """Probability of every grade at a weighted sum."""
        upto = 1 / (1 + np.exp(np.clip(total - self.thresholds, -500, 500)))
        return np.diff(np.concatenate([[0.0], upto, [1.0]]))

    def scorer(self):
        """A function from a text to its weighted sum; it remembers recent words."""
        weights, known = self.weights, {}

        def total(text: str | None) -> float:
            words = set(WORDS.findall(text.lower())) if text else set()
            if len(known) > CACHED_WORDS:
                known.clear()
            for word in words.difference(known):
                known[word] = sum(weights.get(f, 0.0) for f in features_of(word))
            return sum(map(known.__getitem__, words))

        return total


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray,
                n_features: int, rate: float = 0.1, shrink: float = 1e-4, tolerance: float = 1e-4):
    """Weights and ordered thresholds of a sparse matrix, by gradient steps (Adam).

    Later thresholds are the first plus positive gaps, which keeps them in order.  Steps
    end where CHECK_EVERY of them lower the loss by less than ``tolerance`` of it.
    """
    n, n_cuts = len(grades), max(1, int(grades.max(initial=0)))
    params = np.zeros(n_features + n_cuts)
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -500, 500)))
    loss = np.inf
    for step in count(1):
        weights, raw = params[:n_features], params[n_features:]
        cuts = np.cumsum(np.concatenate([raw[:1], np.exp(raw[1:])]))
        total = np.bincount(rows, values * weights[columns], n)
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        high, low = sigmoid(edges[grades + 1] - total), sigmoid(edges[grades] - total)
        chance = np.maximum(high - low, 1e-12)
        if step % CHECK_EVERY == 0:
            before, loss = loss, -np.log(chance).mean() + shrink / 2 * weights @ weights
            if before - loss < tolerance * loss:
                return weights, cuts
        by_high, by_low = high * (1 - high) / chance, low * (1 - low) / chance
        by_cut = (np.bincount(grades, -by_high, n_cuts + 1)[:n_cuts]
                  + np.bincount(grades, by_low, n_cuts + 1)[1:n_cuts + 1]) / n
        by_raw = np.cumsum(by_cut[::-1])[::-1]
        by_raw[1:] *= np.exp(raw[1:])
        by_weight = np.bincount(columns, values * (by_high - by_low)[rows], n_features) / n
        slope = np.concatenate([by_weight + shrink * weights, by_raw])
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope ** 2
        params -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)


def _marked_words(sample: DataFrame, least_docs: int) -> pd.DataFrame:
    """Features found in toxic documents at least LEAST_LIFT times as often as in others."""
    @pandas_udf("array<string>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted({f for w in set(WORDS.findall((t or "").lower()))
                                           for f in features_of(w)}))

    sizes = dict(sample.groupBy(F.col("grade") > 0).count().collect())
    ratio = (sizes.get(False, 0) + 1) / (sizes.get(True, 0) + 1)
    found = (sample.select("grade", F.explode(features("text")).alias("feature")).groupBy("feature")
             .agg(F.count_if(F.col("grade") > 0).alias("toxic"), F.count_if(F.col("grade") == 0).alias("clean")))
    lift = (F.col("toxic") / (F.col("clean") + 0.5)) * ratio
    return (found.where((F.col("toxic") >= least_docs) & (lift >= LEAST_LIFT))
            .orderBy("feature").toPandas())


def fit(docs: DataFrame, labels: DataFrame, docs_per_label: int = 4_000, least_docs: int = 4) -> SeverityModel:
    """Fit the model on the texts of ``docs`` with the grades of ``labels``; the grade 0 is harmless.

    About ``docs_per_label`` labels of each grade are drawn, and only their texts are read.
    """
    labels = labels.where("grade is not null and doc_id is not null").select("doc_id", F.col("grade").cast("int"))
    shares = labels.groupBy("grade").count().select(
        "grade", (F.lit(float(docs_per_label)) / F.col("count")).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 30)) / (1 << 30)
    drawn = staged(labels.join(F.broadcast(shares), "grade").where(draw < F.col("share")).drop("share"), "labels")
    sample = docs.select("doc_id", "text").join(small_side(drawn), "doc_id").persist()
    marked = _marked_words(sample, least_docs)
    place = {f: i for i, f in enumerate(marked["feature"])}

    @pandas_udf("array<int>")
    def marks(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [place[f] for w in set(WORDS.findall((t or "").lower()))
                                    for f in features_of(w) if f in place])

    rows = sample.select("grade", marks("text").alias("marks")).toPandas()
    sample.unpersist()
    grades = rows["grade"].to_numpy(dtype=np.int64)
    counts = rows["marks"].map(len).to_numpy(dtype=np.int64)
    if not len(rows) or not place:
        return SeverityModel({}, np.array([20.0]))
    if grades.max() == 1:
        grades = grades + grades * (counts >= np.median(counts[grades == 1]))
    columns = np.concatenate([np.asarray(x, dtype=np.int64) for x in rows["marks"]])
    weights, cuts = fit_ordinal(np.repeat(np.arange(len(rows)), counts), columns,
                                np.ones(len(columns)), grades, len(place))
    return SeverityModel(dict(zip(place, weights.tolist())), cuts)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """doc_id, expected severity, most likely grade, and the chance of any grade above 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("severity double, grade int, toxic_share double")
    def severity(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        total = shared.value.scorer()
        for texts in batches:
            chances = np.stack([shared.value.grades(total(t)) for t in texts])
            yield pd.DataFrame({"severity": chances @ np.arange(chances.shape[1]),
                                "grade": chances.argmax(axis=1).astype(np.int32),
                                "toxic_share": 1 - chances[:, 0]})

    return docs.select("doc_id", severity("text").alias("found")).select("doc_id", "found.*")


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Grade the insults of all documents with a model fitted on the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where("toxic is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("grade"))
    found = score_severity(docs, fit(docs, labels))
    return found.withColumn("toxic", F.col("toxic_share") > 0.5)
