"""Severity of toxic language: cumulative-link ordinal regression on sparse text features.

Grades 0 < 1 < ... share one weight per term; ordered thresholds cut the score into grades:
``P(grade > k) = sigmoid(w . x - t_k)``.  The expected severity is the sum of these.
Terms are words and word beginnings, so that inflected and compound forms count as well.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.arrow import append_columns
from shoplens.llm.passage_search import words_of
from shoplens.llm.shingles import MinHash, shingle_hashes

#: Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 8000
BEGINNINGS = (4, 5, 6)


def terms_of(text: str | None) -> set[str]:
    """The distinct lower-case words of a text and their beginnings, these with a ``*``."""
    words = {w.decode() for w in set(words_of(text))}
    return words.union(*({w[:n] + "*" for w in words if len(w) >= n} for n in BEGINNINGS))


class OrdinalModel(NamedTuple):
    """Weights by term and the ordered thresholds between grades."""
    weights: dict[str, float]
    thresholds: np.ndarray

    def above(self, text: str | None) -> np.ndarray:
        """P(grade > k) for every k."""
        score = sum(self.weights.get(t, 0.0) for t in terms_of(text))
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -50, 50)))


def without_copies(texts: list[str | None]) -> list[int]:
    """Places of texts that aren't near copies of an earlier one.

    Many copies of one document would make all its words look typical of its grade.
    """
    minima, seen, kept = MinHash(4), set(), []
    for i, text in enumerate(texts):
        marks = set(enumerate(minima(shingle_hashes(words_of(text), 3)).tolist()))
        if not marks & seen:
            kept.append(i)
        seen |= marks
    return kept


def typical_terms(terms: list[set[str]], toxic: np.ndarray, least: int = 5,
                  deviation: float = 6.0) -> list[str]:
    """Terms whose share among toxic texts exceeds that among others beyond chance."""
    inside, everywhere = Counter(), Counter()
    for own, t in zip(terms, toxic):
        everywhere.update(own)
        if t:
            inside.update(own)
    share, found = toxic.mean(), []
    for term, n in inside.items():
        total = everywhere[term]
        if n >= least and n - total * share > deviation * np.sqrt(total * share * (1 - share)):
            found.append(term)
    return sorted(found)


def fit(texts: list[str | None], grades: np.ndarray, row_weights: np.ndarray, n_grades: int,
        steps: int = 400, rate: float = 0.1, decay: float = 1e-3) -> OrdinalModel:
    """Fit by gradient steps (Adam) on the weighted likelihood of all thresholds."""
    terms = [terms_of(t) for t in texts]
    names = typical_terms(terms, grades > 0)
    number = {t: i for i, t in enumerate(names)}
    pairs = [(i, number[t]) for i, own in enumerate(terms) for t in own if t in number]
    rows, columns = np.array(pairs, np.int64).reshape(-1, 2).T
    above = grades[:, None] > np.arange(n_grades - 1)
    row_weights = row_weights / row_weights.sum()
    # Thresholds are a first one plus positive steps, which keeps them in order.
    theta = np.concatenate([np.zeros(len(names)), [2.0], np.zeros(n_grades - 2)])
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights, first, gaps = theta[:len(names)], theta[len(names)], np.exp(theta[len(names) + 1:])
        thresholds = first + np.concatenate([[0], np.cumsum(gaps)])
        scores = np.bincount(rows, weights[columns], len(texts))
        error = (1 / (1 + np.exp(np.clip(thresholds - scores[:, None], -50, 50))) - above)
        error *= row_weights[:, None]
        by_row = error.sum(1)
        later = np.cumsum(error.sum(0)[::-1])[::-1]
        slope = np.concatenate([np.bincount(columns, by_row[rows], len(names)) + decay * weights / max(1, len(names)),
                                [-later[0]], -later[1:] * gaps])
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        theta = theta - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    gaps = np.exp(theta[len(names) + 1:])
    thresholds = theta[len(names)] + np.concatenate([[0], np.cumsum(gaps)])
    return OrdinalModel(dict(zip(names, theta[:len(names)].tolist())), thresholds)


def severity_grades(texts: list[str | None], toxic: np.ndarray, grades: int = 3) -> np.ndarray:
    """Grades 1 to ``grades`` for toxic texts by how many different typical words they hold.

    Labels often say only whether a text is toxic.  Equal numbers of texts get each grade;
    the others are 0.
    """
    terms = [terms_of(t) for t in texts]
    typical = {t for t in typical_terms(terms, toxic) if not t.endswith("*")}
    count = np.array([len(own & typical) for own in terms])
    result = np.zeros(len(texts), np.int64)
    if toxic.any():
        cuts = np.quantile(count[toxic], np.arange(1, grades) / grades)
        result[toxic] = 1 + np.searchsorted(cuts, count[toxic])
    return result


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                 id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> OrdinalModel:
    """A severity model from documents labelled toxic (1) or not (0).

    It is fitted on at most ``sample_rows`` documents, half of them toxic where there are
    enough, chosen by a hash of their id and weighted to stand for all labelled ones.
    Null labels and texts are left out.  Without any toxic label nothing is toxic.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("toxic")) \
        .where("toxic is not null and _id is not null")
    total = {r["toxic"] > 0: r["n"] for r in
             known.groupBy(F.when(F.col("toxic") > 0, 1).otherwise(0).alias("toxic"))
             .agg(F.count("*").alias("n")).collect()}
    half = sample_rows // 2
    chosen = None
    for condition in ("toxic > 0", "toxic <= 0"):
        part = known.where(condition).orderBy(F.xxhash64("_id"), "_id").limit(half)
        chosen = part if chosen is None else chosen.union(part)
    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "_id").where("text is not null")      # at most sample_rows
            .select("text", "toxic").limit(sample_rows).toPandas())
    kept = without_copies(rows["text"].tolist())
    texts = rows["text"].iloc[kept].tolist()
    toxic = (rows["toxic"].iloc[kept] > 0).to_numpy(bool)
    if not toxic.any():
        return OrdinalModel({}, np.full(3, 50.0))
    weights = np.where(toxic, total[True] / toxic.sum(), total.get(False, 0) / max(1, (~toxic).sum()))
    return fit(texts, severity_grades(texts, toxic), weights, 4)


RESULT = T.StructType([T.StructField("toxic", T.BooleanType()), T.StructField("severity", T.IntegerType()),
                       T.StructField("expected_severity", T.DoubleType())])


def grade_toxicity(docs: DataFrame, model: OrdinalModel, text_col: str = "text",
                   threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``toxic``, ``severity`` (0 to 3) and ``expected_severity``.

    A document is toxic when P(grade > 0) exceeds ``threshold``; its severity is the number
    of grades it exceeds with that probability.  Null and empty texts hold no terms and get
    the severity of an unremarkable text.  Columns of these names are replaced.
    """

    def start():
        def grade(text):
            above = model.above(text)
            n = int((above > threshold).sum())
            return n > 0, n, float(above.sum())

        return lambda batch: list(zip(*map(grade, batch.column(text_col).to_pylist()))) or [[]] * 3

    return append_columns(docs, RESULT, start)
