"""Clean a document corpus for training: each stage reads what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsight.llm.decontamination import leaked_passages
from termsight.llm.line_runs import drop_repeated_lines
from termsight.llm.piece_sampling import sample_pieces
from termsight.llm.queries import held_out, table, tokenizer_file
from termsight.llm.simhash import near_duplicate_groups
from termsight.llm.toxicity import fit_toxicity, score_toxicity
from termsight.session import job_dir, write_and_read


def set_aside(docs: DataFrame, used: tuple[str, ...]) -> DataFrame:
    """The columns ``used`` and all others inside one column ``_others``, where no stage replaces them by results of the same name."""
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *(c for c in docs.columns if c not in used)).alias("_others"))


def put_back(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The original ``columns`` after ``set_aside``."""
    others = rows.schema["_others"].dataType.names
    return rows.select(*(F.col("_others")[c].alias(c) if c in others else c for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier scores below one half."""
    model = fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out("doc_id")))
    return put_back(score_toxicity(set_aside(docs, ("text",)), model).where("score < 0.5"), docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that at least three of them share, except in the last one."""
    kept = put_back(drop_repeated_lines(set_aside(docs, ("doc_id", "text")), keep=["_others"]), docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def with_row_numbers(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a stored number ``_row``, which tells rows apart even if their ids are null or repeated."""
    return write_and_read(docs.withColumn("_row", F.monotonically_increasing_id()), job_dir(spark, "corpus_pipeline"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates; rows without an id come last."""
    rows = with_row_numbers(spark, docs)
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("smallest")
    first = (near_duplicate_groups(rows, "_row").join(rows.select("_row", "doc_id"), "_row")
             .groupBy("component_id").agg(smallest).select("smallest._row"))
    others = rows.select("_row").join(first, "_row", "left_anti")
    return rows.join(others, "_row", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    rows = with_row_numbers(spark, docs)
    leaks = leaked_passages(rows, table(spark, data_dir, "benchmark"), "_row").select("_row")
    return rows.join(leaks, "_row", "left_anti").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with a sampled subword segmentation each."""
    return sample_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; each result is written to the shared folder and read again."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, data_dir), job_dir(spark, "corpus_pipeline"))
    return docs
