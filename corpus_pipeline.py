"""Five-stage pipeline from raw documents to packed training sequences, with intermediate results stored as Parquet.

Every stage takes a DataFrame with the ``documents`` columns, and all but the last return only those columns; extra
columns are dropped. Empty input produces empty output, nulls in ``lang``, ``source`` and ``n_chars`` pass through, and
``n_chars`` is recomputed when a stage changes the text. Where order matters, a null ``doc_id`` sorts last. Texts are
processed in full, regardless of length.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from launchcast.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table, store
from launchcast.llm.decontamination import decontaminate
from launchcast.llm.line_dedup import remove_duplicate_lines
from launchcast.llm.quality import QualityModel, score_quality
from launchcast.llm.queries import training_pieces
from launchcast.llm.simhash import drop_near_duplicates
from launchcast.sources.storage import temporarily_stored
from launchcast.sources.tables import table_path
from launchcast.sources.workspace import Workspace

INPUT_TABLES = ("documents", "labels", "benchmark")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Rows are evaluated independently.

    The classifier is trained on the ``documents`` and ``labels`` tables in ``sf_dir``.
    """
    model = QualityModel.fit(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return score_quality(docs, model).filter("kept").select(*DOCUMENT_COLUMNS)


def delete_repeated_runs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents that become blank as a result.

    Null and empty texts pass through unchanged, as do rows with identical id and text.
    """
    cleaned = remove_duplicate_lines(docs)
    return _with_clean_text(
        cleaned.filter((col("n_removed") == 0) | col("clean_text").rlike(r"\S"))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest id. Texts without words form a single group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove passages matching the ``benchmark`` table in ``sf_dir`` from the rest.

    Rows are evaluated independently. Null and empty texts pass through unchanged.
    """
    flagged = decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return _with_clean_text(flagged.filter(~col("contaminated")))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of at most 2,048 tokens. A null or empty text contributes only its end token."""
    return training_pieces(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", delete_repeated_runs),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", remove_benchmark_text),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    With ``out_dir``, outputs are checkpointed there by stage name, and a later run resumes from the first incomplete
    stage, or restarts if the input tables have changed. Otherwise, outputs go to shared storage, where each is deleted
    once the next stage completes.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    if out_dir:
        return _resume_from_checkpoint(Workspace(spark, out_dir), docs, sf_dir)
    *filter_stages, (last_name, last_stage) = STAGES
    with ExitStack() as stack:
        for name, stage in filter_stages:
            with stack.pop_all():
                docs = stack.enter_context(
                    temporarily_stored(stage(spark, docs, sf_dir), name)
                )
        return store(last_stage(spark, docs, sf_dir), last_name)


def _resume_from_checkpoint(
    workspace: Workspace, docs: DataFrame, sf_dir: str
) -> DataFrame:
    sources = [table_path(sf_dir, name) for name in INPUT_TABLES]
    for name, stage in STAGES:
        if workspace.changed_sources(name, sources):
            with workspace.making(name, sources):
                workspace.write(name, stage(workspace.spark, docs, sf_dir))
        docs = workspace.read(name)
        sources = [workspace.path(name)]
    return docs


def _with_clean_text(docs: DataFrame) -> DataFrame:
    clean_text = col("clean_text")
    n_chars = when(clean_text != col("text"), length(clean_text)).otherwise(
        col("n_chars")
    )
    return docs.withColumns({"text": clean_text, "n_chars": n_chars}).select(
        *DOCUMENT_COLUMNS
    )
