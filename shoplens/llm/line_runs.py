"""Dropping lines that many documents repeat, with levelled sorted runs of line hashes.

Documents come in batches.  What a batch holds of each line - how many documents, and the
greatest of their ids - is one *run*: a table sorted by line hash and cut into buckets.  A
new batch is first merge-anti-joined with the runs: a line that they already settle (often
enough repeated, by a document with a greater id) needs no further entry.  The rest is the
batch's own run.  ``FAN_IN`` runs of a level are compacted into one of the next, so a
store of any age holds few runs, and every line is rewritten once per level.

Batches go from the greatest ids to the least, so most repeated lines are settled early.
"""

from __future__ import annotations

import hashlib
import os
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.arrow import append_columns, portable, without
from shoplens.llm.files import stored
from shoplens.session import job_dir

FAN_IN = 4
SPACE = b" \t\n\v\f\r"
RESULT = T.StructType([T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType()),
                       T.StructField("kept_text", T.StringType())])


def line_key(line: bytes, least_chars: int) -> bytes | None:
    """Hash of a line without outer white space and with A-Z lower-cased; none if it is short."""
    line = line.strip(SPACE).lower()
    if len(line) < least_chars or (len(line) < 4 * least_chars        # a character takes up to 4 bytes
                                   and len(line.decode(errors="replace")) < least_chars):
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


class LineRuns:
    """The runs of one store: (line, documents, holder), the holder being the greatest id."""

    def __init__(self, spark: SparkSession, least_documents: int):
        self.spark, self.least = spark, least_documents
        self.folder = job_dir(spark, "line_runs")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []
        self.written: list[str] = []

    def _write(self, run: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (run.repartition(self.buckets, "line").write.format("parquet")
         .bucketBy(self.buckets, "line").sortBy("line")
         .option("path", os.path.join(self.folder, name)).saveAsTable(name))
        self.written.append(name)
        return name

    def _merged(self, names: list[str]) -> DataFrame:
        # Spark groups a union of bucketed tables by bucket and table, so plain files are read.
        files = [os.path.join(self.folder, name) for name in names]
        schema = self.spark.table(names[0]).schema        # an empty run has no files to tell it
        return (self.spark.read.schema(schema).parquet(*files).groupBy("line")
                .agg(F.sum("documents").alias("documents"), F.max("holder").alias("holder")))

    def add(self, batch: DataFrame) -> None:
        """Take in a batch of (doc_id, line), each line once per document."""
        own = batch.groupBy("line").agg(F.count("*").alias("documents"), F.max("doc_id").alias("holder"))
        for name in sum(self.levels, []):
            settled = (self.spark.table(name).where(F.col("documents") >= self.least)
                       .select(F.col("line").alias("known"), F.col("holder").alias("by")))
            own = own.join(settled.hint("merge"),
                           (F.col("line") == F.col("known")) & (F.col("by") > F.col("holder")), "left_anti")
        names, level = [self._write(own)], 0
        while names:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level] += names
            names = []
            if len(self.levels[level]) == FAN_IN:
                names = [self._write(self._merged(self.levels[level]))]
                self.levels[level] = []
            level += 1

    def repeated(self) -> DataFrame:
        """(line, holder) of all lines found in at least ``least_documents`` documents."""
        return (self._merged(sum(self.levels, [])).where(F.col("documents") >= self.least)
                .select("line", "holder"))

    def forget(self) -> None:
        """Take the runs out of the session's catalog; their files stay."""
        for name in self.written:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        least_documents: int = 3, least_chars: int = 20, batches: int = 5) -> DataFrame:
    """``docs`` with ``n_lines`` (before), ``n_dropped`` and ``kept_text``.

    A line of at least ``least_chars`` characters that ``least_documents`` documents hold
    stays only in the one with the greatest id, where all its lines stay.  Lines are equal
    if they differ only in outer white space and the case of A-Z.  Null and empty texts are
    one empty line.  Repeated rows count as documents of their own but are treated alike,
    by their id.  Documents without an id count for others and keep all their lines.  Input
    columns named like results are replaced.
    """
    spark, id_type = docs.sparkSession, docs.schema[id_col].dataType
    docs = without(docs, RESULT.names)
    keys = T.StructType([T.StructField("doc_id", id_type), T.StructField("line", T.BinaryType())])

    def split(record_batches):
        for batch in record_batches:
            found = [{k for line in (text or b"").split(b"\n") if (k := line_key(line, least_chars))}
                     for text in batch.column(1).to_pylist()]
            owners = [i for i, lines in enumerate(found) for _ in lines]
            lines = pa.array([k for lines in found for k in lines], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners, pa.int32())), lines],
                                             keys.names)

    lines = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
             .mapInArrow(portable(split), keys))
    # Batches are ranges of ids, the greatest first; rows without an id are in the last.
    lines = stored(lines, "lines")
    share = [i / batches for i in range(batches - 1, 0, -1)]
    cuts = lines.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, share)), 1000)).first()[0] \
        if share else None
    runs, rest = LineRuns(spark, least_documents), F.lit(True)
    for cut in dict.fromkeys(cuts or []):
        runs.add(lines.where(rest & (F.col("doc_id") > cut)))
        rest = F.coalesce(F.col("doc_id") <= cut, F.lit(True))
    runs.add(lines.where(rest))

    repeated = stored(runs.repeated(), "repeated_lines")
    runs.forget()
    dropped = stored(lines.join(repeated, "line").where("doc_id <> holder").groupBy("doc_id")
                     .agg(F.collect_set("line").alias("_dropped")), "dropped_lines")

    def start():
        def compute(batch):
            texts, drops = batch.column("_text").to_pylist(), batch.column("_dropped").to_pylist()
            out = []
            for text, drop in zip(texts, drops):
                every = kept = (text or b"").split(b"\n")
                if drop:
                    drop = set(drop)
                    kept = [line for line in every if line_key(line, least_chars) not in drop]
                out.append((len(every), len(every) - len(kept), b"\n".join(kept).decode(errors="replace")))
            return list(zip(*out)) or [[]] * 3

        return compute

    marked = docs.join(dropped.withColumnRenamed("doc_id", "_of"), F.col(id_col) == F.col("_of"), "left")
    return (append_columns(marked.drop("_of").withColumn("_text", F.col(text_col).cast("binary")), RESULT, start)
            .drop("_text", "_dropped"))
