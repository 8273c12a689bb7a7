"""Finding benchmark passages in documents: Wu-Manber search for many strings at once.

Both sides are reduced to lower-case words.  Every run of 13 words of a benchmark item is
a search string (a shorter item is one string).  For strings of similar length, a table
over 8-byte blocks says how far a search position may jump without missing a string;
where it says "not at all", the strings that share the block there are compared directly.
A batch of documents is searched from thousands of positions at once, one vector step
after the other.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.arrow import append_columns, without
from shoplens.llm.files import stored

WINDOW_WORDS = 13
#: Bytes of benchmark text searched for in one pass over the documents.
PASS_BYTES = 32_000_000

HITS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hits", T.ArrayType(T.StructType([
        T.StructField("first_word", T.LongType()), T.StructField("n_words", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType()))])

# Letters a-z, digits and all bytes beyond ASCII stay, A-Z is lower-cased, the rest parts words.
_WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words: runs of a-z, 0-9 and characters beyond ASCII."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def search_strings(items: list[tuple[str, str | None]], width: int) -> dict[bytes, set[str]]:
    """Each search string, with a space at both ends, and the items that hold it."""
    strings = defaultdict(set)
    for item, text in items:
        words = words_of(text)
        for k in range(max(1, len(words) - width + 1) if words else 0):
            strings[b" %s " % b" ".join(words[k:k + width])].add(item)
    return strings


class StringGroup:
    """Shift table and suffix buckets for strings of ``least`` bytes or more."""

    TABLE_BITS = 20

    def __init__(self, strings: list[bytes]):
        self.least = least = min(map(len, strings))
        self.block = min(8, least)
        self.shift = np.full(1 << self.TABLE_BITS, least - self.block + 1, np.int32)
        self.buckets = defaultdict(list)
        for start in range(0, len(strings), 10_000):
            part = strings[start:start + 10_000]
            heads = np.frombuffer(b"".join(b"\0" * 8 + s[:least] for s in part), np.uint8)
            heads = heads.reshape(len(part), least + 8)
            for end in range(self.block, least + 1):
                rows = np.ascontiguousarray(heads[:, end:end + 8]).view("<u8")[:, 0]
                slots = self._slots(rows)
                self.shift[slots] = np.minimum(self.shift[slots], least - end)
            for string, slot in zip(part, slots.tolist()):
                self.buckets[slot].append(string)

    def _slots(self, last_bytes: np.ndarray) -> np.ndarray:
        block = last_bytes >> np.uint64(8 * (8 - self.block))
        return (block * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.TABLE_BITS)

    def search(self, data: bytes, stretch: int = 2048) -> list[tuple[int, bytes]]:
        """All (start, string) in ``data``, whose first 8 bytes are padding."""
        last_eight = sliding_window_view(np.frombuffer(data, np.uint8), 8)
        # Position p: the strings' first ``least`` bytes would end before byte p.
        at = np.arange(8 + self.block, len(data) + 1, stretch)
        stop = np.minimum(at + stretch, len(data) + 1)
        found = []
        while len(at):
            slots = self._slots(np.ascontiguousarray(last_eight[at - 8]).view("<u8")[:, 0])
            jump = self.shift[slots]
            for p, slot in zip(at[jump == 0].tolist(), slots[jump == 0].tolist()):
                start = p - self.least
                found += [(start, s) for s in self.buckets[slot] if data.startswith(s, start)]
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        return found


class PassageSearch:
    """Searches batches of texts for the passages of benchmark items."""

    def __init__(self, items: list[tuple[str, str | None]], width: int):
        self.items = search_strings(items, width)
        by_length = defaultdict(list)
        for s in self.items:
            by_length[len(s).bit_length()].append(s)
        self.groups = [StringGroup(strings) for strings in by_length.values()]

    def __call__(self, texts: list[str | None]) -> list[tuple[int, np.ndarray, set[str]]]:
        """Per text its number of words, which of them are hit, and the items found."""
        padded = [b"\n %s " % b" ".join(words_of(t)) for t in texts]
        data = b"\0" * 8 + b"".join(padded)
        spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)   # one before each word
        first_byte = 8 + np.cumsum([0, *map(len, padded)])
        first_slot = np.searchsorted(spaces, first_byte)
        edges = np.zeros(len(spaces) + 1, np.int64)
        items = defaultdict(set)
        matches = [m for group in self.groups for m in group.search(data)]
        if matches:
            starts = np.array([start for start, _ in matches])
            ends = starts + [len(s) - 1 for _, s in matches]
            np.add.at(edges, np.searchsorted(spaces, starts), 1)
            np.add.at(edges, np.searchsorted(spaces, ends), -1)
            owners = np.searchsorted(first_byte, starts, side="right") - 1
            for k, s in set(zip(owners.tolist(), (s for _, s in matches))):
                items[k] |= self.items[s]
        hit = np.cumsum(edges) > 0
        # The last space of a text follows its last word; "no words" leaves two spaces.
        return [(0, hit[:0], set()) if text == b"\n  " else (b - a - 1, hit[a:b - 1], items[k])
                for k, (text, a, b) in enumerate(zip(padded, first_slot, first_slot[1:]))]


def runs(mask: np.ndarray) -> list[tuple[int, int]]:
    """(first, length) of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.view(np.int8), [0]])))
    return [(int(a), int(b - a)) for a, b in zip(edges[::2], edges[1::2])]


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS,
                  text_col: str = "text", id_col: str = "item_id", item_text_col: str = "text",
                  pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` and ``items``; every row stays, in no shuffle.

    ``hits`` are the runs of words that lie inside an occurrence of a search string, as
    (first_word, n_words); ``items`` the ids of the items found, as sorted strings.
    Null and empty texts have no words and no hits, and as items they find nothing; a
    repeated item counts once.  An item without an id hits words like any other, but isn't
    named in ``items``.  The benchmark goes to the workers in parts of about ``pass_bytes``
    of text, one pass over the documents for each part; each pass is stored before the next,
    so only one part is in memory at a time.
    """
    items = benchmark.select(F.col(id_col).cast("string").alias("id"),
                             F.col(item_text_col).alias("text")).dropna(subset="text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // pass_bytes + 1
    found = without(docs, [*HITS.names, "_hits", "_items"])
    for part in range(parts):
        own = [tuple(r) for r in
               items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()]
        if part:
            found = stored(found.drop("_hits", "_items"), "passages") \
                .withColumnsRenamed({"hits": "_hits", "items": "_items"})
        found = append_columns(found, HITS, _searcher(own, width, text_col, part > 0))
    return found.drop("_hits", "_items")


def _searcher(items, width, text_col, merge):
    def start():
        search = PassageSearch(items, width)

        def compute(batch):
            found = search(batch.column(text_col).to_pylist())
            if merge:      # the parts of the benchmark searched for earlier
                before = zip(batch.column("_hits").to_pylist(), batch.column("_items").to_pylist())
                for k, (hits, names) in enumerate(before):
                    found[k][2].update(names)
                    for h in hits:
                        found[k][1][h["first_word"]:h["first_word"] + h["n_words"]] = True
            return [[n for n, _, _ in found], [runs(h) for _, h, _ in found],
                    [sorted(names - {None}) for _, _, names in found]]

        return compute

    return start


def hit_words(hits: str = "hits"):
    """The number of words inside ``hits``."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda total, h: total + h["n_words"])
