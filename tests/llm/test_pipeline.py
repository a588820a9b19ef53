"""Tests for individual stages, the full pipeline, and operator handling of empty tables and column name conflicts."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import concat, lit

import corpus_pipeline
from launchcast.llm import queries
from launchcast.llm.corpus import SCHEMAS, read_corpus_table
from launchcast.sources.tables import create_local_df
from tests.llm.corpora import row_multiset, random_text, read_sample_rows
from tests.support import assert_same_rows
from tests.test_lost_executors import lose_shuffle_files_and_caches

STAGES = dict(corpus_pipeline.STAGES)
CONFLICTING_COLUMNS = "_doc _version _goes spans KEPT n_words hits items clean_text fingerprint row ids score label start a.b"


def make_documents_df(spark, rows: list[tuple]):
    return create_local_df(
        spark,
        [(doc_id, text, "xx", None, None) for doc_id, text in rows],
        SCHEMAS["documents"],
    )


def test_line_dedup_shortens_texts_and_drops_only_emptied_documents(spark, tiny_dir):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc\n"), (3, "é\na\nb\nc"), (4, None), (5, "")]
    result_df = STAGES["line_dedup"](spark, make_documents_df(spark, rows), tiny_dir)
    expected = [(1, "a\nb\nc", None), (3, "é", 1), (4, None, None), (5, "", None)]
    assert row_multiset(result_df, "doc_id", "text", "n_chars") == Counter(expected)


def test_pipeline_drops_injected_bad_documents_and_packs_clean_ones(
    spark, small_dir, tmp_path
):
    benchmark_text = read_sample_rows(small_dir, "benchmark", ("text",))[0][0]
    words = sorted(
        {
            word
            for _, text in read_sample_rows(small_dir)[:10]
            for word in text.split()
            if word.isalpha()
        }
    )

    def make_clean_text(seed: int, n_words: int) -> str:
        return " ".join(
            words[int(part) % len(words)]
            for part in random_text(seed, n_words, "0123456789").split()
        )

    valid_rows = [
        (10_001, make_clean_text(1, 5000)),
        (10_002, make_clean_text(2, 200)),
        (10_003, f"{make_clean_text(3, 3000)} {benchmark_text}"),
    ]
    rejected_rows = [
        (10_004, make_clean_text(2, 200)),
        (10_005, make_clean_text(1, 4999)),
        (10_006, f"{make_clean_text(4, 100)} {benchmark_text}"),
        (10_007, make_clean_text(5, 200).upper().replace(" ", "!! ")),
        (10_008, make_clean_text(6, 49)),
    ]
    for name in ("documents", "labels", "benchmark"):
        read_corpus_table(spark, small_dir, name).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    make_documents_df(spark, valid_rows + rejected_rows).write.parquet(
        f"{tmp_path}/documents.parquet", mode="append"
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path)).filter("doc_id > 10000")
    assert set(row_multiset(packed_df, "doc_id")) == {
        (doc_id,) for doc_id, _ in valid_rows
    }


def test_interrupted_run_resumes_and_run_without_out_dir_deletes_intermediate_outputs(
    spark, tmp_path, monkeypatch
):
    stage_inputs, pending_failures = [], ["c"]

    def make_stub_stage(name: str):
        def stage(spark, docs, data_dir):
            if name in pending_failures:
                raise InterruptedError(pending_failures.pop())
            stage_inputs.append(
                (name, Path(docs.inputFiles()[0].removeprefix("file://")))
            )
            return docs.withColumn("text", concat("text", lit(name)))

        return name, stage

    def run_pipeline(*out_dir: str) -> tuple[str, str]:
        stage_inputs.clear()
        return corpus_pipeline.run(
            spark, str(tmp_path), *out_dir
        ).first().text, "".join(name for name, _ in stage_inputs)

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stub_stage, "abcd")))
    make_documents_df(spark, [(1, "old ")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with pytest.raises(InterruptedError):
        run_pipeline(out_dir := f"{tmp_path}/out")
    assert [run_pipeline(out_dir), run_pipeline(out_dir)] == [
        ("old abcd", "cd"),
        ("old abcd", ""),
    ]
    make_documents_df(spark, [(1, "new ")]).write.parquet(
        f"{tmp_path}/documents.parquet", mode="overwrite"
    )
    assert run_pipeline(out_dir) == run_pipeline() == ("new abcd", "abcd")
    assert [path.exists() for _, path in stage_inputs] == [True, False, False, False]


def test_line_dedup_keeps_only_changed_lines_of_near_duplicate(spark, tiny_dir):
    lines = [random_text(seed, 400) for seed in range(9)]
    edited_lines = [*lines[:4], f"{lines[4]} extra", *lines[5:]]
    docs = make_documents_df(
        spark, [(1, "\n".join(lines)), (2, "\n".join(edited_lines))]
    )
    assert row_multiset(
        STAGES["simhash_near_dedup"](spark, docs, tiny_dir), "doc_id"
    ) == {(1,): 1}
    result_df = STAGES["simhash_near_dedup"](
        spark, STAGES["line_dedup"](spark, docs, tiny_dir), tiny_dir
    )
    assert row_multiset(result_df, "doc_id", "text") == Counter(
        [(1, "\n".join(lines)), (2, edited_lines[4])]
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "query", [queries.packed_pieces, queries.simhash_groups, queries.repeated_strings]
)
def test_results_are_unchanged_after_losing_shuffle_files_and_caches(
    spark, tiny_dir, query
):
    result_df = query(spark, tiny_dir)
    expected = result_df.toArrow()
    lose_shuffle_files_and_caches(spark)
    assert_same_rows(result_df, expected)
