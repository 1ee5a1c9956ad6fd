"""From raw documents to packed training sequences.

Each stage works on all that the one before kept.  ``run`` writes every stage's
result to the shared checkpoint folder, so that a lost executor never sends the
work back to the raw documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.contamination import contaminated_documents
from sensorlake.llm.line_dedup import drop_repeated_lines
from sensorlake.llm.near_duplicates import group_near_duplicates
from sensorlake.llm.packing import pack_documents
from sensorlake.llm.queries import BYTE_BPE, LIKELY, read, tokenizer_file
from sensorlake.llm.toxicity import score_toxicity
from sensorlake.session import stage_table


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among ``rejected``; those without an id stay."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that insult nobody, as far as the labelled ones tell."""
    return without(docs, score_toxicity(docs, read(spark, tables_dir, "labels")).filter(F.col("score") >= LIKELY))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that others repeat; those left without text go."""
    kept = drop_repeated_lines(docs)
    emptied = (F.col("n_dropped") > 0) & ~F.col("text").rlike(r"[^\x09-\x0D\x20]")
    kept = kept.filter(~emptied).select(docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(kept.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without(docs, group_near_duplicates(docs).filter("not kept"))


def drop_leaked_tests(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no passage of the benchmark."""
    return without(docs, contaminated_documents(docs, read(spark, tables_dir, "benchmark")).filter("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of the documents' tokens."""
    return pack_documents(docs, tokenizer_file(BYTE_BPE))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_leaked_tests),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
