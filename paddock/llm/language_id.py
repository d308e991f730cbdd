"""Language identification by words first, then by ever shorter character runs.

The model holds, for every language, the log frequency of its common words.  A
word that no language knows is scored by the mean log frequency of its runs of
``LONGEST_RUN`` characters; where none of those is known, by shorter runs, down to
single letters.  A text's score is the mean over its words, and the result is the
language's share among all, which grows surer with the number of words.

The model is fitted on a bounded sample of labelled documents: about
``docs_per_language`` of each language, taken evenly by a hash of their ids.

Rows: a null text and one without letters are ``und`` with score 0; rows with a
null language don't train; equal rows get equal results; without any labelled
row, everything is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from .common import read_table

# A letter, then letters and the marks that combine with them; Python and Java read it alike.
LETTER_RUN = r"\p{L}[\p{L}\p{M}]*"
LETTERS = regex.compile(LETTER_RUN)
LONGEST_RUN = 5
UNKNOWN = "und"
CACHED_WORDS = 100_000
WORDS_AT_ONCE = 1 << 16


class WordModel:
    """Log frequencies of words and character runs: rows of one table, a column for each language."""

    def __init__(self, counts: pd.DataFrame):
        """``counts`` has the columns lang, word and n."""
        self.languages = sorted(counts["lang"].unique())
        lang = counts["lang"].map({name: i for i, name in enumerate(self.languages)}).to_numpy(dtype=np.int64)
        n = counts["n"].to_numpy(dtype=np.float64)
        self.rows: list[dict[str, int]] = []
        self.table = np.zeros((0, len(self.languages)), dtype=np.float32)
        self._add([[word] for word in counts["word"]], lang, n)
        for length in range(LONGEST_RUN, 0, -1):
            self._add([self.runs_of(word, length) for word in counts["word"]], lang, n)

    def _add(self, keys: list[list[str]], lang: np.ndarray, n: np.ndarray) -> None:
        """Add rows for the keys of every word: half a sighting more each, so that none is zero."""
        rows, width = {}, len(self.languages)
        at = np.array([rows.setdefault(key, len(rows)) for some in keys for key in some], dtype=np.int64)
        times = np.array([len(some) for some in keys], dtype=np.int64)
        counts = np.bincount(at * width + np.repeat(lang, times), np.repeat(n, times), len(rows) * width)
        counts = counts.reshape(len(rows), width) + 0.5
        self.rows.append({key: row + len(self.table) for key, row in rows.items()})
        self.table = np.concatenate([self.table, np.log(counts / counts.sum(axis=0)).astype(np.float32)])

    @staticmethod
    def runs_of(word: str, length: int) -> list[str]:
        edged = f"<{word}>" if length > 1 else word
        return [edged[i:i + length] for i in range(len(edged) - length + 1)]

    def rows_of(self, word: str) -> tuple[int, ...]:
        """Rows whose mean scores a word: its own, or those of its longest known runs."""
        words, *runs = self.rows
        if (known := words.get(word)) is not None:
            return (known,)
        for length, known in zip(range(LONGEST_RUN, 0, -1), runs):
            if found := [known[run] for run in self.runs_of(word, length) if run in known]:
                return tuple(found)
        return ()


class Predictor(dict):
    """Tells a text's language and score; it remembers the rows of recent words."""

    def __init__(self, model: WordModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        return self.setdefault(word, self.model.rows_of(word))

    def predict(self, text: str | None) -> tuple[str, float]:
        words = LETTERS.findall(text.lower()) if text else []
        languages = self.model.languages
        if not words or not languages:
            return UNKNOWN, 0.0
        total = np.zeros(len(languages))
        for at in range(0, len(words), WORDS_AT_ONCE):
            rows = [self[word] for word in words[at:at + WORDS_AT_ONCE]]
            sizes = np.fromiter(map(len, rows), dtype=np.int64, count=len(rows))
            flat = np.fromiter(chain.from_iterable(rows), dtype=np.int64, count=int(sizes.sum()))
            total += np.repeat(1 / np.maximum(sizes, 1), sizes) @ self.model.table[flat]
        share = np.exp(total - total.max())
        best = int(share.argmax())
        return languages[best], float(share[best] / share.sum())


def fit(labelled: DataFrame, docs_per_language: int = 1_000) -> WordModel:
    """Fit the model on documents (doc_id, text, lang).

    ``docs_per_language`` bounds, on average, how many documents of each language are
    read; all their words are kept.
    """
    labelled = labelled.where("lang is not null").select("doc_id", "text", "lang")
    shares = labelled.groupBy("lang").count().select(
        "lang", (F.lit(float(docs_per_language)) / F.col("count")).alias("share"))
    draw = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(-1)), F.lit(7)), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.join(F.broadcast(shares), "lang").where(draw < F.col("share"))
    return WordModel(sample.select("lang", F.explode(F.regexp_extract_all(
        F.lower("text"), F.lit(LETTER_RUN), F.lit(0))).alias("word"))
        .groupBy("lang", "word").agg(F.count("*").alias("n")).toPandas())


def predict_language(model: WordModel, spark: SparkSession):
    """A column function: text to a struct of lang and score."""
    # A worker keeps what it was sent, and so the words that its earlier tasks looked up.
    shared = spark.sparkContext.broadcast(Predictor(model))

    @pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return predict


def held_out(doc_id: Column) -> Column:
    """A third of all documents by checksum of their id; the model never sees them."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model fitted on two thirds of them."""
    docs = read_table(spark, folder, "documents")
    predict = predict_language(fit(docs.where(~held_out(F.col("doc_id")))), spark)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       predict("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def known_languages(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Without documents that have no letters or whose language stays doubtful."""
    predict = predict_language(fit(docs), docs.sparkSession)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       predict(docs["text"]).alias("found"))
    return rows.where((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= least_score)).select("row.*")
