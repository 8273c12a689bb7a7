"""Linking texts whose word shingles overlap: a Jaccard join on signature trees.

1. Texts with equal shingle sets form one class; only one text per class goes on.
2. Classes that agree in a band of min-hashes are possible partners; their connected
   groups are *families*.  Bands are so many that a linked pair is missed with a
   probability below ``MISS``.
3. Each family is searched with a signature tree.  A node holds the union of its members'
   token bitmaps and their range of sizes.  Two trees are walked together, and a pair of
   nodes is dropped when even the greatest overlap that bitmaps and sizes allow is too
   small.  What remains is compared exactly; pairs already connected are skipped.

A family of any size is dealt out in blocks that share one common member.  Where that
leaves it in several pieces, all members outside the largest piece are compared with the
whole family, block by block, so no link is lost and no group meets in one task.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.arrow import append_columns, portable, record_batch
from shoplens.llm.components import components
from shoplens.llm.files import stored
from shoplens.llm.shingles import MinHash, shingle_hashes, words_of

MISS = 1e-9
BAND_ROWS = 6
BLOCK = 400             # members of a family compared in one group,
BLOCK_SHINGLES = 400_000        # fewer if their texts are long
LEAF = 8                # members of a leaf of the tree
BROADCAST_ROWS = 1_000_000

SIGNATURE = T.StructType([T.StructField("n_shingles", T.LongType()),
                          T.StructField("set_digest", T.BinaryType()),
                          T.StructField("bands", T.ArrayType(T.LongType()))])


def band_count(percent: int) -> int:
    """Bands needed for pairs of that similarity to be missed less often than ``MISS``."""
    agree = (percent / 100) ** BAND_ROWS
    return math.ceil(math.log(MISS) / math.log(1 - agree)) if agree < 1 else 1


def digest(hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


class SignatureTree:
    """A binary tree over sets; node ``k`` has the children ``2k`` and ``2k + 1``."""

    def __init__(self, sets: list[np.ndarray], numbers: list[int], bits: int):
        # Copies with small changes mostly share their least hash, so they become neighbours.
        self.order = sorted(numbers, key=lambda i: (sets[i][0], len(sets[i])))
        sizes = np.array([len(sets[i]) for i in self.order])
        packed, marks = np.zeros((len(sizes), bits // 64), np.uint64), np.zeros(bits, bool)
        for row, i in zip(packed, self.order):
            marks[:] = False
            marks[(sets[i] & np.uint64(bits - 1)).astype(np.int64)] = True
            row[:] = np.packbits(marks).view(np.uint64)
        # Shingles that share a bit with another.
        extra = sizes - np.bitwise_count(packed).sum(1, dtype=np.int64)
        self.nodes = {}
        stack = [(1, 0, len(sizes))]
        while stack:
            k, a, b = stack.pop()
            self.nodes[k] = (a, b, np.bitwise_or.reduce(packed[a:b]), int(sizes[a:b].min()),
                             int(sizes[a:b].max()), int(extra[a:b].max()))
            if b - a > LEAF:
                middle = (a + b) // 2
                stack += [(2 * k, a, middle), (2 * k + 1, middle, b)]
        self.packed, self.sizes, self.extra = packed, sizes, extra

    def is_leaf(self, k: int) -> bool:
        return 2 * k not in self.nodes


def find(parent: list[int], i: int) -> int:
    while parent[i] != i:
        parent[i] = i = parent[parent[i]]
    return i


def link(sets: list[np.ndarray], left: list[int], right: list[int], parent: list[int],
         percent: int) -> list[tuple[int, int]]:
    """Links (i, j) that connect all sets of ``left`` and ``right`` that are connected by
    pairs of the two sides with ``100 * |i and j| >= percent * |i or j|``.

    ``parent`` holds what is connected already, as a union-find forest.
    """
    bits = 1 << max(9, (4 * max(map(len, sets))).bit_length())
    bits = min(bits, 1 << 18)
    one = SignatureTree(sets, left, bits)
    two = one if right is left else SignatureTree(sets, right, bits)
    needed = percent / (100 + percent)         # of both sizes together, to be shared
    found, stack = [], [(1, 1)]
    while stack:
        x, y = stack.pop()
        a, b, map_x, low_x, high_x, extra_x = one.nodes[x]
        c, d, map_y, low_y, high_y, extra_y = two.nodes[y]
        if one is two and a > c:
            continue                           # met as (y, x)
        if 100 * high_x < percent * low_y or 100 * high_y < percent * low_x:
            continue
        most = int(np.bitwise_count(map_x & map_y).sum()) + min(extra_x, extra_y)
        if most < needed * (low_x + low_y) - 1e-6:
            continue
        if not (one.is_leaf(x) and two.is_leaf(y)):
            xs = [x] if one.is_leaf(x) else [2 * x, 2 * x + 1]
            ys = [y] if two.is_leaf(y) else [2 * y, 2 * y + 1]
            stack += [(p, q) for p in xs for q in ys]
            continue
        shared = np.bitwise_count(one.packed[a:b, None] & two.packed[None, c:d]).sum(2, dtype=np.int64)
        most = shared + np.minimum(one.extra[a:b, None], two.extra[None, c:d])
        possible = most >= needed * (one.sizes[a:b, None] + two.sizes[None, c:d]) - 1e-6
        for p, q in np.argwhere(possible).tolist():
            i, j = one.order[a + p], two.order[c + q]
            root_i, root_j = find(parent, i), find(parent, j)
            if root_i != root_j:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                    parent[root_i] = root_j
                    found.append((i, j))
    return found


def _linker(schema: T.StructType, width: int, percent: int):
    """Links within a group of texts: all with all, or its first side with its second."""

    def run(group: pa.Table) -> pa.Table:
        keys, texts, digests, sides, pieces = (group.column(c).to_pylist() for c in
                                               ("key", "text", "set_digest", "side", "piece"))
        sets = [shingle_hashes(words_of(t), width) for t in texts]
        # A repeated key may bring another text along; it is not the one meant.
        own = [i for i, s in enumerate(sets) if len(s) and digest(s) == digests[i]]
        first, parent = {}, list(range(len(sets)))
        for i in own:
            parent[i] = first.setdefault(("piece", pieces[i]) if pieces[i] is not None
                                         else ("key", keys[i]), i)
        one, two = ([i for i in own if sides[i] == s] for s in (0, 1))
        links = link(sets, one, two or one, parent, percent) if one else []
        return pa.Table.from_batches([record_batch(schema, [[keys[i] for i, _ in links],
                                                            [keys[j] for _, j in links]])])

    return portable(run)


def link_similar(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                 text_col: str = "text", block: int = BLOCK) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Two texts link when their sets of ``width``-word shingles share at least ``percent``
    in a hundred of all shingles in either; a component is all that links connect, named
    by its least id.  Null and empty texts have no shingles and are linked with nothing.
    Repeated rows are equal texts.  Documents without an id get no component.
    """
    bands = band_count(percent)
    id_type = docs.schema[id_col].dataType

    def start():
        minima = MinHash(bands * BAND_ROWS)
        mixers = np.random.default_rng(11).integers(0, 2**63, (bands, BAND_ROWS), dtype=np.uint64) | 1

        def signature(text):
            hashes = shingle_hashes(words_of(text), width)
            if not len(hashes):
                return 0, None, []
            rows = minima(hashes).reshape(bands, BAND_ROWS).astype(np.uint64) + np.uint64(1)
            return len(hashes), digest(hashes), (rows * mixers).sum(1).view(np.int64)

        return lambda batch: list(zip(*map(signature, batch.column("text").to_pylist()))) or [[]] * 3

    texts = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    signed = stored(append_columns(texts, SIGNATURE, start).drop("text"), "signatures")
    classes = stored(signed.where("key is not null and n_shingles > 0").groupBy("set_digest")
                     .agg(F.min("key").alias("key"), F.first("bands").alias("bands"),
                          F.first("n_shingles").alias("size")), "classes")

    # Possible partners: every class with the least class of each band it shares.
    banded = classes.select("key", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.min("key").alias("least"), F.count("*").alias("n"))
                    .where("n > 1").select("band", "least"), "bands")
    families = components(banded.join(shared, "band")
                          .select(F.col("key").alias("a"), F.col("least").alias("b")))
    members = stored(families.select(F.col("node").alias("key"), F.col("component").alias("family"))
                     .join(classes.select("key", "set_digest", "size"), "key"), "families")
    few = members.count() <= BROADCAST_ROWS
    with_text = texts.join(F.broadcast(members) if few else members, "key")

    edge = T.StructType([T.StructField(n, id_type) for n in "ab"])
    group_columns = ["family", "one", "two", "key", "text", "set_digest", "side", "piece"]
    sizes = members.groupBy("family").agg(F.ceil(F.greatest(
        F.count("*") / block, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = members.drop("size")
    place = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    # The family's least member joins every block.
    dealt = (with_text.join(sizes, "family")
             .withColumn("one", F.explode(F.when(F.col("key") == F.col("family"),
                                                 F.sequence(F.lit(0), F.col("blocks") - 1))
                                          .otherwise(F.array(place))))
             .withColumns({"two": F.lit(0), "side": F.lit(0), "piece": F.lit(None).cast(id_type)}))
    links = stored(dealt.select(*group_columns).groupBy("family", "one", "two")
                   .applyInArrow(_linker(edge, width, percent), edge), "links")
    pieces = components(links)

    # Families dealt out in blocks may be in several pieces: compare what is outside the
    # largest piece with everything.
    split = sizes.where("blocks > 1").join(members, "family")
    split = stored(split.join(pieces.withColumnRenamed("node", "key"), "key", "left")
                   .withColumn("piece", F.coalesce("component", "key")).drop("component"), "split")
    largest = (split.groupBy("family", "piece").count().groupBy("family")
               .agg(F.max(F.struct("count", "piece"))["piece"].alias("largest"),
                    F.sum("count").alias("n"), F.max("count").alias("most"))
               .where("n > most")
               .withColumn("outer", F.ceil((F.col("n") - F.col("most")) / block).cast("int")))
    largest = stored(largest, "largest")
    if not largest.isEmpty():
        rest = split.join(largest, "family")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        outside = (rest.where("piece <> largest").withColumn("side", F.lit(0))
                   .withColumn("one", F.pmod(F.xxhash64("key"), F.col("outer")).cast("int"))
                   .withColumn("two", every("blocks")))
        whole = (rest.withColumn("side", F.lit(1)).withColumn("two", place)
                 .withColumn("one", every("outer")))
        columns = [c for c in group_columns if c != "text"]
        sides = stored(outside.select(*columns).union(whole.select(*columns)), "sides")
        few = sides.count() <= BROADCAST_ROWS
        more = (texts.join(F.broadcast(sides) if few else sides, "key").select(*group_columns)
                .groupBy("family", "one", "two").applyInArrow(_linker(edge, width, percent), edge))
        pieces = components(links.union(more))

    named = stored(classes.join(pieces.withColumnRenamed("node", "key"), "key", "left")
                   .select("set_digest", F.coalesce("component", "key").alias("component_id")), "named")
    return (signed.join(named, "set_digest", "left")
            .select(F.col("key").alias(id_col), "n_shingles",
                    F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key"))
                    .alias("component_id")))


def one_per_component(docs: DataFrame, linked: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` with only the least id of every component of ``linked``, a stored table.

    Of rows repeated with the same id and text one stays.  Documents without an id stay.
    """
    others = linked.where(F.col("component_id") != F.col(id_col)).select(id_col).distinct()
    repeated = linked.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1")

    def sized(ids):
        return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids

    kept = docs.join(sized(others), id_col, "left_anti")
    if repeated.isEmpty():
        return kept.select(*docs.columns)
    repeated = sized(repeated.select(id_col))
    return (kept.join(repeated, id_col, "left_anti")
            .unionByName(kept.join(repeated, id_col, "left_semi").dropDuplicates([id_col, text_col]))
            .select(*docs.columns))
