"""Turning raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir) and returns what it keeps; its result is stored
before the next stage reads it.  All stages but the last keep the columns of ``docs``, whatever
their names.  Run it with ``run(spark, data_dir)``.

Documents with null or empty text are too short and go in the first stage.  Repeated rows
are judged alike until near copies go.  Documents without an id or language stay.  An
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import fertility, packing, passage_search, severity, similar_texts
from shoplens.llm.files import stored
from shoplens.llm.jobs import (BYTE_VOCABULARY, PIECE_VOCABULARY, contaminated, labelled_model, table)
from shoplens.llm.tokens import vocabulary_path


def set_aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with columns that no operator reads under names that no result has, and the
    columns that bring the old names back."""
    names = {c: c if c in ("doc_id", "text", "lang") else f"column {i}" for i, c in enumerate(docs.columns)}
    return (docs.select(*[F.col(f"`{old}`").alias(new) for old, new in names.items()]),
            [F.col(f"`{new}`").alias(old) for old, new in names.items()])


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and whose tokens look like prose of their language."""
    docs, own = set_aside(docs)
    measured = fertility.measure(docs, vocabulary_path(PIECE_VOCABULARY))
    return fertility.judge(measured).where("kept").select(*own)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without toxic language."""
    docs, own = set_aside(docs)
    graded = severity.grade_toxicity(docs, labelled_model(spark, docs, data_dir))
    return graded.where("not toxic").select(*own)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    linked = stored(similar_texts.link_similar(docs, width=5, percent=80), "linked")
    return similar_texts.one_per_component(docs, linked)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark passages."""
    docs, own = set_aside(docs)
    found = passage_search.find_passages(docs, table(spark, data_dir, "benchmark"))
    found = found.withColumn("n_hit", passage_search.hit_words())
    return found.where(~contaminated("n_hit", "n_words")).select(*own)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their token ids, placed in sequences of 1,024 tokens."""
    # Workers still hold memory from the stages before, so they remember fewer words.
    return packing.pack_examples(docs, vocabulary_path(BYTE_VOCABULARY), max_pieces=300_000)


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is stored and read again."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
