"""Queries that run each corpus operator on its full table and summarize large outputs as counts and checksums."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from launchcast.llm.conversations import repair_conversations
from launchcast.llm.corpus import read_corpus_table
from launchcast.llm.decontamination import decontaminate
from launchcast.llm.embedding_dedup import near_duplicate_vectors
from launchcast.llm.filter_audit import audit_filter_orders, failure_combinations
from launchcast.llm.language import LanguageModel, identify_language
from launchcast.llm.line_dedup import remove_duplicate_lines
from launchcast.llm.packing import pack_sequences
from launchcast.llm.quality import QualityModel, score_quality
from launchcast.llm.simhash import find_near_duplicate_groups
from launchcast.llm.style_tree import extract_main_text
from launchcast.llm.suffix_dedup import remove_duplicate_substrings
from launchcast.llm.token_files import read_token_files, write_token_files
from launchcast.llm.tokens import Vocabulary, tokenize, widen_ids
from launchcast.sources.storage import resolve_output_folder

FILE_END_ID = 0
PACKING_END_ID = 1


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the heuristic rules and a classifier trained on ``labels``."""
    docs = _read_documents(spark, data_dir)
    scored_df = score_quality(
        docs, QualityModel.fit(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_df.select(
        "doc_id", *stat_columns, "base_failed", "kept", "quality_score"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of them are ``held_out`` from training to measure accuracy."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = _read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = LanguageModel.fit(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with ``benchmark``, a summary of the matched items and a contamination flag."""
    overlap_df = decontaminate(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_columns = [
        _size(col("items")).alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
    ]
    return overlap_df.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text, with its length."""
    texts_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def token_file_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read back each document's offset, length and checksum."""
    folder = resolve_output_folder(spark, out_dir, "token_files")
    write_token_files(
        _read_documents(spark, data_dir), folder, Vocabulary.load(FILE_END_ID)
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and the checksum of its token ids."""
    return training_pieces(_read_documents(spark, data_dir)).drop("ids")


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, returning each piece's position, checksum and ids."""
    vocabulary = Vocabulary.load(PACKING_END_ID)
    id_type = vocabulary.narrow_type()
    pieces_df = widen_ids(
        pack_sequences(tokenize(docs, vocabulary, id_type), id_type=id_type), id_type
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``text`` without previously seen runs of lines, with counts of removed lines and runs."""
    deduped_df = remove_duplicate_lines(_read_documents(spark, data_dir))
    n_runs = _size(col("spans")).alias("n_runs")
    return deduped_df.select(
        "doc_id", "n_lines", "n_removed", n_runs, col("clean_text").alias("text")
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by previously seen 100-byte substrings, and hash the remaining bytes."""
    deduped_df = remove_duplicate_substrings(_read_documents(spark, data_dir))
    summary_columns = [
        _size(col("spans")).alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    ]
    return deduped_df.select("doc_id", "n_bytes", "n_removed", *summary_columns)


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's messages after the minimum-cost repair, with the faults found and edits applied."""
    return repair_conversations(read_corpus_table(spark, data_dir, "conversations"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, its group's minimum id and whether it is kept."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of the five filters removes per language, at each step of every possible filter order."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return audit_filter_orders(
        failure_combinations(_read_documents(spark, data_dir), labels)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _size(elements: Column) -> Column:
    return size(elements).cast("bigint")
