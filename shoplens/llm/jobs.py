"""The operators applied to the tables of a data folder.

Each job is a function (spark, data_dir) over whole tables.  Vocabulary files come from
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (attention_lm, fertility, licences, line_runs, merkle, packing, passage_search,
                          severity, similar_texts, token_files, url_rules, warc, whitening)
from shoplens.llm.tokens import vocabulary_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

#: (host, path, verdict) rules for the pages table.
PAGE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
              ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back: what each page's record says."""
    archives = warc.write_archives(table(spark, data_dir, "pages"))
    page = r"^<urn:page:(.*)>$"
    return warc.read_archives(archives, with_payload=False).select(
        F.regexp_extract("record_id", page, 1).cast("long").alias("page_id"),
        "payload_bytes", "payload_digest", "record_type",
        F.regexp_extract("refers_to", page, 1).cast("long").alias("refers_to"))


def labelled_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> severity.OrdinalModel:
    """The toxicity model fitted on labelled documents of ``docs``."""
    return severity.fit_toxicity(docs, table(spark, data_dir, "labels"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document is toxic, its severity grade and its expected severity."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return severity.grade_toxicity(docs, labelled_model(spark, docs, data_dir)).drop("text")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names or quotes; ``licence`` is the most similar one."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = licences.find_licences(docs)
    best = F.sort_array(F.transform("licences", lambda m: F.struct(
        (-m["similarity"]).alias("distance"), m["licence"].alias("licence"))))
    return found.select("doc_id", F.get(best, F.lit(0))["licence"].alias("licence"),
                        F.array_max(F.col("licences.similarity")).alias("similarity"), "licences")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a model trained on nine tenths of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = attention_lm.fit(docs.where(~attention_lm.held_out()), vocabulary_path(BYTE_VOCABULARY))
    return attention_lm.score(docs, model).select(
        "doc_id", attention_lm.held_out().alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of each document; links share 85 in 100 of their four-word shingles."""
    return similar_texts.link_similar(table(spark, data_dir, "documents"), width=4, percent=85)


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_rules.apply_url_rules(table(spark, data_dir, "pages").select("page_id", "url"), rules)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens."""
    pieces = packing.pack_examples(table(spark, data_dir, "documents"),
                                   vocabulary_path(BYTE_VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to files, read them back: place and checksum of each."""
    files = token_files.write_token_files(table(spark, data_dir, "documents"),
                                          vocabulary_path(WORD_VOCABULARY), end_id=2)
    return token_files.read_token_files(files).select(
        "doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat benchmark passages, and of which items.

    A document is contaminated when at least a twentieth of its words are hit.
    """
    found = passage_search.find_passages(table(spark, data_dir, "documents").select("doc_id", "text"),
                                         table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", passage_search.hit_words().alias("n_hit"), "items") \
        .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                contaminated("n_hit", "n_words").alias("contaminated"))


def contaminated(n_hit: str, n_words: str):
    """At least one word, and at least a twentieth of all words, lie in benchmark passages."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, tokenizer fertility and the keep-or-reject verdict of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return fertility.judge(fertility.measure(docs, vocabulary_path(PIECE_VOCABULARY))).drop("text", "lang")


CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hash tree over all documents by source, and each one's proof.

    To show what a check finds, a fifth of the documents (by checksum of their id) are
    checked with their text in small letters.
    """
    docs = table(spark, data_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = merkle.row_hash(*fields, F.col("text"))
    altered = merkle.row_hash(*fields, F.translate("text", CAPITALS, SMALL))
    is_altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    rows = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(is_altered, altered).alias("altered"))
    path = F.col("path")
    return merkle.prove(rows, "leaf", "source", ["doc_id"]).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.path_text(path), 256).alias("proof_sha256"),
        merkle.fold(F.coalesce("altered", "leaf"), path).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document, how many go because others repeat them, and what is left."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return line_runs.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four components of most variance, whitened."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors, "embedding")
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    return (whitening.whiten(vectors, "embedding", model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("at")).cast("double").alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
