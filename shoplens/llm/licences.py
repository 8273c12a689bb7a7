"""Finding licences in texts: Dice similarity of word bigrams to licence templates.

A text is normalised to lower-case words without punctuation.  Its stretches are compared
with each template: twice the bigrams both have, counted with repeats, over the bigrams of
both.  From each start the most similar stretch counts, whatever its length.

Size bounds prune the comparisons: a stretch that reaches the least similarity ``s`` shares at
least ``s / (2 - s)`` of a template's bigrams and is at most ``(2 - s) / s`` times as long, so
a template is compared only where so many bigrams of it lie within that length.  Most texts
are left with no template at all.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoplens.llm.arrow import append_columns
from shoplens.llm.licence_templates import TEMPLATES

_WORD = re.compile(r"[^\W_]+")

MATCHES = T.StructType([
    T.StructField("licences", T.ArrayType(T.StructType([
        T.StructField("licence", T.StringType()), T.StructField("similarity", T.DoubleType()),
        T.StructField("first_word", T.LongType()), T.StructField("words", T.LongType())])))])


def normalised(text: str | None) -> list[str]:
    """The words of a text in lower case, without punctuation and comment marks."""
    return _WORD.findall((text or "").lower())


class LicenceFinder:
    """Compares texts with ``templates``, a list of (licence, text) of two words or more."""

    def __init__(self, templates: list[tuple[str, str]], least: float):
        self.least, self.numbers, self.templates = least, {}, []
        for licence, text in templates:
            words = normalised(text)
            counts = Counter(self.numbers.setdefault(b, len(self.numbers) + 1)
                             for b in zip(words, words[1:]))
            if not counts:
                raise ValueError(f"template of {licence} has fewer than two words")
            self.templates.append((licence, counts, counts.total()))
        self.has = np.zeros((len(self.templates), len(self.numbers) + 1), bool)
        for row, (_, counts, _) in zip(self.has, self.templates):
            row[list(counts)] = True

    def find(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(licence, similarity, first word, words) of each licence found, in text order.

        Of stretches that overlap, the most similar counts; of equals, that of the longer
        template, then the first.
        """
        words = normalised(text)
        number = self.numbers.get
        bigrams = np.fromiter((number(b, 0) for b in zip(words, words[1:])), np.int32,
                              max(0, len(words) - 1))
        known = np.flatnonzero(bigrams)
        found = [match for k in range(len(self.templates))
                 for match in self._matches(k, known[self.has[k, bigrams[known]]], bigrams)]
        taken, chosen = np.zeros(len(words), bool), []
        for similarity, size, start, length, licence in sorted(found, key=lambda m: (-m[0], -m[1], m[2])):
            if not taken[start:start + length].any():
                taken[start:start + length] = True
                chosen.append((licence, similarity, start, length))
        return sorted(chosen, key=lambda m: m[2])

    def _matches(self, k: int, places: np.ndarray, bigrams: np.ndarray):
        """Stretches similar enough to template ``k``, whose bigrams lie at ``places``."""
        licence, counts, size = self.templates[k]
        needed = ceil(self.least * size / (2 - self.least) - 1e-9)
        if len(places) < needed:
            return
        reach = int(size * (2 - self.least) / self.least + 1e-9)
        ends = np.searchsorted(places, places + reach)      # the last place within reach, plus one
        dense = np.flatnonzero(ends - np.arange(len(places)) >= needed)
        if not len(dense):
            return
        ids, ends = bigrams[places].tolist(), ends.tolist()
        # A place adds to what both have unless the stretch holds the template's number of
        # its bigram before it: unless it starts at or before that many occurrences back.
        seen, back = defaultdict(list), np.full(len(places), -1)
        for i, bigram in enumerate(ids):
            if len(seen[bigram]) >= counts[bigram]:
                back[i] = seen[bigram][-counts[bigram]]
            seen[bigram].append(i)
        inside, common, low, high = Counter(), 0, 0, 0
        for first in dense.tolist():
            if first >= high:
                inside, common, low, high = Counter(), 0, first, first
            while high < ends[first]:
                inside[ids[high]] += 1
                common += inside[ids[high]] <= counts[ids[high]]
                high += 1
            while low < first:
                common -= inside[ids[low]] <= counts[ids[low]]
                inside[ids[low]] -= 1
                low += 1
            if common < needed:
                continue
            lengths = places[first:high] - places[first] + 1
            similarities = 2 * np.cumsum(back[first:high] < first) / (lengths + size)
            best = similarities.argmax()
            if similarities[best] >= self.least:
                yield float(similarities[best]), size, int(places[first]), int(lengths[best]) + 1, licence


def find_licences(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                  least_similarity: float = 0.8) -> DataFrame:
    """``docs`` with ``licences``: what of ``templates`` its whole ``text`` contains.

    Each entry gives the licence, its similarity, and where its words lie; entries do not
    overlap.  A text that is null, empty or without licences gets an empty list.  Rows
    are judged one by one, so repeated rows repeat; an input column ``licences`` is replaced.
    """
    def start():
        finder = LicenceFinder(templates, least_similarity)
        return lambda batch: [[[dict(zip(("licence", "similarity", "first_word", "words"), match))
                                for match in finder.find(text)]
                               for text in batch.column("text").to_pylist()]]

    return append_columns(docs, MATCHES, start)
