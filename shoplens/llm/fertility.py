"""Quality rules from tokenizer fertility.

A public vocabulary splits ordinary prose of a language into tokens of much the same
length, spread and kind.  Text that it splits very differently - spam, tables, symbol
noise, one phrase over and over - is not prose of that language.

``measure`` appends to each document, over its whole text:

=================  ==========================================================
n_words            words, cut at ASCII white space
word_chars         characters (code points) in words
n_symbols          characters of ``#*$%&|<>``
n_dup_lines        lines holding a word that equal an earlier line
n_repeat_words     words inside three-word windows that occur at least twice
chars_per_token    word characters per token of the vocabulary
byte_share         share of tokens that are single bytes for unknown characters
token_entropy      entropy in bits of the text's own token distribution
window_entropy     the same within windows of 50 tokens, on average
=================  ==========================================================

Null and empty texts have no words: all counts are 0 and the token measures are null.
Repeated rows are judged alike.  ``judge`` rejects documents outside fixed bands for their
language, so what else a table holds never changes a verdict.
"""

from __future__ import annotations

import sentencepiece
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.arrow import append_columns, without

MEASURES = T.StructType([
    *[T.StructField(n, T.LongType()) for n in
      ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
    *[T.StructField(n, T.DoubleType()) for n in
      ("chars_per_token", "byte_share", "token_entropy", "window_entropy")]])

WINDOW = 50        # tokens; no text of the 50 words that the base rules ask for has fewer

#: What public prose measures with the vocabulary piece_bpe_32k: least and greatest characters
#: per token, greatest byte share and least window entropy of passages of about 80 words from
#: the GNU and GNOME programs' translated messages, by language code.
PROSE = {
    "cs": (1.46, 2.31, 0.08, 4.41), "da": (1.85, 2.69, 0.00, 4.25), "de": (2.06, 3.29, 0.05, 4.15),
    "en": (2.12, 4.56, 0.00, 3.83), "es": (1.84, 3.11, 0.01, 4.27), "fi": (1.37, 2.35, 0.03, 3.76),
    "fr": (1.90, 3.27, 0.11, 4.14), "hu": (1.64, 2.30, 0.03, 4.50), "it": (2.17, 3.21, 0.00, 4.57),
    "ja": (0.92, 2.17, 0.09, 4.58), "ko": (0.71, 2.14, 0.20, 4.28), "nl": (1.77, 2.92, 0.00, 4.27),
    "pl": (1.68, 2.46, 0.03, 4.59), "pt": (1.82, 3.20, 0.00, 4.53), "ro": (1.79, 2.84, 0.00, 4.64),
    "ru": (1.60, 3.12, 0.00, 4.25), "sv": (1.72, 2.79, 0.00, 4.18), "tr": (1.41, 2.19, 0.03, 4.48),
    "uk": (1.61, 2.37, 0.00, 4.73), "vi": (0.95, 2.26, 0.23, 4.40), "zh": (0.94, 2.14, 0.10, 4.55),
}

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\r\x0b\x0c"


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more in the text."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    codes = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    # Windows as one number each: first number the pairs, then the triples.
    _, pairs = np.unique(codes[:-1] * len(number) + codes[1:], return_inverse=True)
    _, triples, seen = np.unique(pairs[:-1] * len(number) + codes[2:],
                                 return_inverse=True, return_counts=True)
    repeated = seen[triples] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(repeated)] |= repeated
    return int(covered.sum())


def duplicate_lines(text: str) -> int:
    """Lines holding a word that equal an earlier line of the text."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def window_entropy(tokens: np.ndarray) -> float:
    """Mean entropy in bits of windows that cover all tokens; the last one ends with the text.

    Unlike the entropy of a whole text, it doesn't grow with the text's length.
    """
    size = min(WINDOW, len(tokens))
    starts = np.minimum(np.arange(0, len(tokens), size), len(tokens) - size)
    rows = np.sort(tokens[starts[:, None] + np.arange(size)], axis=1)
    first = np.ones(rows.shape, bool)
    first[:, 1:] = rows[:, 1:] != rows[:, :-1]
    counts = np.diff(np.append(np.flatnonzero(first), rows.size))
    return float(np.log2(size) - (counts * np.log2(counts)).sum() / rows.size)


class FertilityMeter:
    """Measures texts with a SentencePiece vocabulary; remembers words already split."""

    def __init__(self, vocabulary: str, max_words: int = 250_000):
        self.model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.vocab_size())])
        self.ids: dict[bytes, bytes] = {}
        self.max_words = max_words

    def _word_ids(self, word: bytes) -> bytes:
        ids = self.ids.get(word)
        if ids is None:
            ids = self.ids[word] = np.array(self.model.encode(word.decode()), "<u4").tobytes()
        return ids

    def measures(self, text: str | None) -> tuple:
        text = text or ""
        words = text.encode().split()
        chars = len(text) - sum(map(text.count, BLANKS))
        base = (len(words), chars, sum(map(text.count, SYMBOLS)), duplicate_lines(text),
                repeated_words(words))
        if not words:
            return *base, None, None, None, None
        if len(self.ids) > self.max_words:
            self.ids.clear()
        tokens = np.frombuffer(b"".join(map(self._word_ids, words)), "<u4")
        _, counts = np.unique(tokens, return_counts=True)
        shares = counts / len(tokens)
        return (*base, chars / len(tokens), float(self.is_byte[tokens].mean()),
                float(-(shares * np.log2(shares)).sum()), window_entropy(tokens))


def measure(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the measures above; ``vocabulary`` is a SentencePiece model's path."""

    def start():
        meter = FertilityMeter(vocabulary)
        return lambda batch: list(zip(*map(meter.measures, batch.column(text_col).to_pylist()))) \
            or [[]] * len(MEASURES)

    return append_columns(docs, MEASURES, start)


def base_failed() -> Column:
    """Too short to judge, or more than half of its words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge(measured: DataFrame, lang_col: str = "lang", length_band: float = 1.5,
          byte_band: float = 0.1, entropy_band: float = 0.3,
          prose: dict[str, tuple[float, float, float, float]] = PROSE) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    A document is kept when it passes the base rules and, against the figures of ``prose``
    for its language,

    * its characters per token are within a factor ``length_band`` of their range,
    * its byte share exceeds the greatest by at most ``byte_band``, and
    * its window entropy is at most ``entropy_band`` bits below the least.

    A document without a language, or in one without figures, is judged by the base rules
    alone.  The figures belong to a vocabulary: give others for another one.
    """
    bands = F.create_map(*[c for lang, figures in prose.items()
                           for c in (F.lit(lang), F.array(*map(F.lit, figures)))])
    least, most, byte_share, entropy = (bands[F.col(lang_col)][i] for i in range(4))
    inside = (F.col("chars_per_token").between(least / length_band, most * length_band)
              & (F.col("byte_share") <= byte_share + byte_band)
              & (F.col("window_entropy") >= entropy - entropy_band))
    df = without(measured, ["base_failed", "kept"]).withColumn("base_failed", base_failed())
    return df.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))
