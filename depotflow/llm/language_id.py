"""Language of whole texts, word first, with backoff to character n-grams.

Training counts words and character n-grams per language. A known word scores its log
frequency in each language. An unseen word falls back to its longest known n-grams: from
each place in the word the longest n-gram that training met, down to single letters. The
text's language has the highest sum.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotflow.session import ship_package

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
LONGEST = 4


@dataclass(frozen=True)
class Limits:
    #: About so many labelled documents of each language are used for training; all are, if it has fewer.
    sample: int = 5_000
    #: So many words and so many n-grams are kept, each language's most frequent first.
    features: int = 60_000
    #: An unseen text of this many words has its full weight in the score.
    certain_words: int = 20
    #: So many unseen words are remembered with their scores; then a worker starts afresh.
    remembered: int = 100_000


def ngrams(word: str) -> list[str]:
    """All n-grams of a word between its borders, from 1 to ``LONGEST`` letters."""
    word = f"^{word}$"
    return [word[i:i + n] for n in range(1, LONGEST + 1) for i in range(len(word) - n + 1)]


class Model:
    """Log frequencies by language of words and of n-grams."""

    def __init__(self, words: dict[str, dict[str, int]], grams: dict[str, dict[str, int]], limits: Limits = Limits()):
        self.limits = limits
        self.languages = sorted({lang for by in grams.values() for lang in by})
        self._known = {w: i for i, w in enumerate(words)}
        self._known_scores = self._logs(words)
        self._grams = {g: i for i, g in enumerate(grams)}
        self._gram_scores = np.vstack([self._logs(grams), np.full((1, len(self.languages)), math.log(1e-7))])
        self._forget()

    def _logs(self, counts: dict[str, dict[str, int]]) -> np.ndarray:
        table = np.array([[by.get(lang, 0) for lang in self.languages] for by in counts.values()], float)
        table = table.reshape(len(counts), len(self.languages))
        return np.log((table + 0.1) / (table.sum(axis=0) + 0.1 * len(table)))

    def _forget(self) -> None:
        """Start with the known words; unseen words are added as texts bring them."""
        self._rows, self._scores = dict(self._known), self._known_scores

    def _longest_grams(self, word: str) -> list[int]:
        """From each place in the word, the longest n-gram that training met."""
        marked, grams, found = f"^{word}$", self._grams, []
        for i in range(len(marked)):
            for n in range(LONGEST, 0, -1):
                gram = grams.get(marked[i:i + n])
                if gram is not None:
                    found.append(gram)
                    break
        return found or [len(grams)]

    def _back_off(self, words: list[str]) -> None:
        """Score unseen words by the mean of their longest n-grams."""
        if len(self._rows) > self.limits.remembered + len(self._known):
            self._forget()
        found = [self._longest_grams(w) for w in words]
        sizes = np.array([len(f) for f in found])
        sums = np.add.reduceat(self._gram_scores[[g for f in found for g in f]], np.cumsum(sizes) - sizes)
        self._rows.update(zip(words, range(len(self._scores), len(self._scores) + len(words))))
        self._scores = np.vstack([self._scores, sums / sizes[:, None]])

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """For each text its language and that language's share of the evidence, 0 to 1.

        Ties go to the first language by name.
        """
        words = [LETTERS.findall((t or "").lower()) for t in texts]
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        new = list({w for found in words for w in found if w not in self._rows})
        if new:
            self._back_off(new)
            if missing := list({w for found in words for w in found if w not in self._rows}):
                self._back_off(missing)
        out = []
        for found in words:
            if not any(c.isalpha() for w in found for c in w):  # numerals such as ½ are no letters
                out.append((UNKNOWN, 0.0))
                continue
            total = self._scores[list(map(self._rows.__getitem__, found))].sum(axis=0)
            weight = total * min(1.0, self.limits.certain_words / len(found))
            shares = np.exp(weight - weight.max())
            out.append((self.languages[int(total.argmax())], float(1 / shares.sum())))
        return out


def train(labelled: DataFrame, limits: Limits = Limits()) -> Model:
    """Fit a model on ``labelled`` (doc_id, text, lang).

    Rows without text or language are left out. Of a language with more than ``limits.sample``
    documents a share is taken, chosen by a hash of doc_id and text, so what is learned of one
    language does not depend on how many documents the others have. Spark counts the features
    and ranks them by their share of each language; only the first ones reach the driver. Without any
    rows the model predicts ``und``.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("size"))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**40)) / F.lit(2.0**40)
    rows = rows.join(F.broadcast(sizes), "lang").where(place * F.col("size") < limits.sample)

    def counts(batches):
        for batch in batches:
            words = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words.setdefault(lang, Counter()).update(LETTERS.findall(text.lower()))
            for lang, found in words.items():
                grams = Counter()
                for word, n in found.items():
                    for gram in ngrams(word):
                        grams[gram] += n
                for is_word, by in ((True, found), (False, grams)):
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([lang] * len(by), pa.string()), "is_word": [is_word] * len(by),
                        "feature": pa.array(list(by), pa.string()), "n": pa.array(list(by.values()), pa.int64())})

    counted = (rows.select("text", "lang").repartition(spark.sparkContext.defaultParallelism)
               .mapInArrow(counts, "lang string, is_word boolean, feature string, n long")
               .groupBy("is_word", "feature", "lang").agg(F.sum("n").alias("n"))).persist()
    totals = counted.groupBy("is_word", "lang").agg(F.sum("n").alias("total"))
    # A feature ranks by its share of the language in which that is largest.
    features = (counted.join(F.broadcast(totals), ["is_word", "lang"])
                .groupBy("is_word", "feature").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by"),
                                                   F.sum("n").alias("n"), F.max(F.col("n") / F.col("total")).alias("share"))
                .where("n > 1"))
    kept = [{r.feature: r.by for r in features.where(F.col("is_word") == is_word)
             .orderBy(F.desc("share"), "feature").limit(limits.features).select("feature", "by").collect()} for is_word in (True, False)]
    counted.unpersist()
    return Model(*kept, limits)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with the columns lang_pred and lang_score added, or replaced if it has them.

    A text that is null or has no letter is ``und`` with score 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "lang_score")
    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())])
    text_at = docs.columns.index("text")

    def identified(batches):
        for batch in batches:
            for i in range(0, len(batch), 500):  # the words of so many texts are held at once
                part = batch.slice(i, 500)
                langs, scores = zip(*shared.value.predict(part.column(text_at).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())], schema.names)

    return docs.mapInArrow(identified, schema)


def known_language(docs: DataFrame, model: Model, min_score: float = 0.5) -> DataFrame:
    """The documents whose language is identified with at least ``min_score``, in their own columns."""
    return identify(docs, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= min_score)).select(*docs.columns)
