"""Each operator over a corpus: functions of the session and the folder of its tables.

The folder holds one Parquet table each: documents (doc_id, text), benchmark
(item_id, text), labels (doc_id, quality, toxic) and embeddings (vec_id,
embedding).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.contamination import contaminated_documents
from sensorlake.llm.language_model import score_texts
from sensorlake.llm.line_dedup import drop_repeated_lines
from sensorlake.llm.near_duplicates import group_near_duplicates
from sensorlake.llm.packing import pack_documents
from sensorlake.llm.pattern_packing import pack_whole
from sensorlake.llm.quality import score_quality
from sensorlake.llm.sharding import shard_documents
from sensorlake.llm.source_divergence import audit_sources
from sensorlake.llm.token_counts import BLANK, count_tokens, word_pieces
from sensorlake.llm.toxicity import score_toxicity
from sensorlake.llm.vector_search import search_nearest

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
# From this score on, a document is taken to have what the score stands for.
LIKELY = 0.3


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of each document in word-piece tokens, to plan training budgets."""
    return count_tokens(read(spark, tables_dir, "documents"), word_pieces(tokenizer_file(PIECES)), BLANK)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses to others, and the digest of what stays."""
    kept = drop_repeated_lines(read(spark, tables_dir, "documents"))
    digest = F.sha2(F.col("text").cast("binary"), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens: which part of which document lies where."""
    pieces = pack_documents(read(spark, tables_dir, "documents"), tokenizer_file(BYTE_BPE))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def whole_document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As few training sequences of at most 4096 tokens as possible, with only longer documents cut."""
    pieces = pack_whole(read(spark, tables_dir, "documents"), tokenizer_file(WORD_BPE))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def source_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words typical of each."""
    return audit_sources(read(spark, tables_dir, "documents"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty shards of nearly equal bytes, with each document's place in its shard."""
    rows = shard_documents(read(spark, tables_dir, "documents"), shards=40)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return rows.select("doc_id", "size", "text_crc32", law, F.col("shard").cast("int").alias("shard"), "slot", grown)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain ten consecutive words of a benchmark item."""
    found = contaminated_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    digest = F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256)
    n_items = F.size("item_ids").cast("long")
    return found.select("doc_id", "n_words", "n_hit", n_items.alias("n_items"), digest.alias("items_sha256"), "contaminated")


def corpus_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each text under models of the corpus, to find odd and trivial ones.

    A seventh of the documents, by a checksum of their ids, is held out from training.
    """
    docs = read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = score_texts(docs, docs.filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one, by inner product."""
    vectors = read(spark, tables_dir, "embeddings")
    return search_nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and the one of each group to keep."""
    return group_near_duplicates(read(spark, tables_dir, "documents"))


def scored(spark: SparkSession, tables_dir: str, score: Callable[[DataFrame, DataFrame], DataFrame], held_out: Column) -> DataFrame:
    """Scores of all documents, learned from the labels of those not held out."""
    scores = score(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels").filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LIKELY).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to insult someone; a quarter of the labels is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return scored(spark, tables_dir, score_toxicity, held_out)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is worth training on; a fifth of the labels is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return scored(spark, tables_dir, score_quality, held_out)
