"""The corpus operators applied to whole tables; every job is a function ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termsight.llm import (cross_polytope, decontamination, infilling, line_runs, ngram_model, periodic_runs, piece_sampling,
                           simhash, token_packing, toxicity, warc_archive)
from termsight.llm.chat_format import format_conversations, read_conversations, text_part
from termsight.session import job_dir, write_and_read


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A public vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: str | Column) -> Column:
    """Marks the fifth of all documents whose labels no model may learn from."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % 5 == 0


def chat_summary(turns: DataFrame) -> DataFrame:
    """Per conversation: number of turns, digests of its turns and of the text under the loss mask, all read back from the formatted text."""
    parts = turns.select("conv_id", "turn", "role", "text").withColumn("parts", text_part("text"))
    formatted = write_and_read(format_conversations(parts), job_dir(turns.sparkSession, "formatted_conversations"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = read_conversations(formatted.select("conv_id", "formatted", "loss_spans"), carry=["formatted"])
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain passages of benchmark items, with the item and where it starts."""
    return decontamination.leaked_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of documents that are not held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out("doc_id")))
    scored = toxicity.score_toxicity(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return cross_polytope.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def packed_token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of 4,096 token ids."""
    return token_packing.pack_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document id among its near-duplicates."""
    found = simhash.near_duplicate_groups(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as a record read back from compressed web archives, repeated pages as references."""
    folder = job_dir(spark, "page_archives")
    warc_archive.write_archives(table(spark, data_dir, "pages"), folder)
    return warc_archive.read_archives(spark, folder).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "problem")


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled subword segmentation of every document, and whether it decodes to exactly the same text."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = piece_sampling.sample_pieces(table(spark, data_dir, "documents").select("doc_id", "text"), model)
    decoded = piece_sampling.decode_pieces(encoded, model)
    return decoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"),
                          (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("lossless"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and digest of every document after lines that many documents share are dropped."""
    kept = line_runs.drop_repeated_lines(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, with digests of the output and of the text restored from it."""
    arranged = infilling.to_infilling(table(spark, data_dir, "documents").select("doc_id", "text"),
                                      keep=["doc_id"])
    return infilling.from_infilling(arranged).select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: its number of periodic runs, the one with the most repeats, and digests of all runs and of the collapsed text.

    Repeats are compared as exact fractions; of equal ones the earliest run counts, then the shorter period.
    """
    more_repeats = """array_sort(runs, (a, b) -> CASE
        WHEN a.length * b.period != b.length * a.period THEN IF(a.length * b.period > b.length * a.period, -1, 1)
        WHEN a.start != b.start THEN IF(a.start < b.start, -1, 1)
        WHEN a.period != b.period THEN IF(a.period < b.period, -1, 1) ELSE 0 END)"""
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs.collapse_runs(docs, keep=["doc_id"]).withColumn("most", F.expr(f"get({more_repeats}, 0)"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("most.start").alias("start"),
        F.col("most.length").alias("length"), F.col("most.period").alias("period"),
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str, order: int = 2) -> DataFrame:
    """How likely every document is under an n-gram model of the six sevenths of them that are not held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = ngram_model.fit_ngram_model(docs.where(~unseen), job_dir(spark, "ngram_model"), order=order)
    return ngram_model.score_texts(docs, model, keep=["doc_id"]).select(
        "doc_id", unseen.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).alias("train_tokens"), "base_score", "score")
