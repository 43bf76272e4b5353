"""Jobs over a folder of corpus tables: (spark, data_dir, parameters) -> DataFrame.

The folder holds ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``benchmark`` (item_id, text) as Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import decontamination, grammar, lines, packing, passages, quality, rules, shards, simhash, tokens, warc
from orderflow.llm.tables import read_table, written
from orderflow.session import new_run_dir

END_ID = 2
CONTEXT_TOKENS = 2048


def vocabulary_path() -> str:
    """The vocabulary file that jobs use unless told otherwise, in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _held_out(doc_id: str) -> Column:
    """One document in five, by a hash of its id, is never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def archived_pages(spark: SparkSession, data_dir: str, revisit_bytes: int = 0) -> DataFrame:
    """Archive all pages as WARC files and list what the archives hold, payload sizes and digests as read back."""
    path = f"{new_run_dir(spark, 'archives')}/warc"
    warc.write_archives(read_table(spark, data_dir, "pages"), path, revisit_bytes)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact"
    )


def quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score every document's quality with a model that never saw the held-out ones."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    model = quality.fit_quality(docs, labels.where(~_held_out("doc_id")))
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by fixed rules and by how unusual its counts are."""
    counts = written(rules.rule_counts(read_table(spark, data_dir, "documents")), "rule-counts")
    return rules.apply_rules(counts, rules.fit_rules(counts, read_table(spark, data_dir, "labels")))


def sharded_documents(spark: SparkSession, data_dir: str, count: int = 40, seed: int = 0) -> DataFrame:
    """Shuffle all documents into shards of equal row counts and list what the written shards hold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    placed = shards.write_shards(docs, f"{new_run_dir(spark, 'shards')}/shards", count, seed)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return placed.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def unrepeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut passages of 13 or more words that an earlier document has; list what is left of each document."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose fingerprints differ in three bits or less."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of several lines that occur earlier in the corpus."""
    return lines.drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which documents hold ten or more consecutive words of a benchmark item."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_text(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Count every document's tokens and mark those longer than a model's context."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = tokens.count_tokens(docs, tokens.read_vocabulary(vocabulary or vocabulary_path()))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def packed_sequences(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; list the pieces with a checksum of their ids."""
    encoder = tokens.read_vocabulary(vocabulary or vocabulary_path())
    pieces = packing.pack(read_table(spark, data_dir, "documents"), encoder, END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_files(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents' token ids as compressed token files; list each document's place and a checksum of its ids as read back."""
    path = f"{new_run_dir(spark, 'token-files')}/tokens"
    grammar.write_tokens(read_table(spark, data_dir, "documents"), tokens.read_vocabulary(vocabulary or vocabulary_path()), END_ID, path)
    return grammar.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
