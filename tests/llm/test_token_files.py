import json
import os
import zlib
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from launchcast.llm.huffman import (
    CHECKPOINT_INTERVAL,
    HuffmanCode,
    limited_code_lengths,
)
from launchcast.llm.queries import token_file_index
from launchcast.llm.token_files import read_token_files, write_token_files
from launchcast.llm.tokens import CachingEncoder, Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    random_text,
    read_sample_rows,
)

TEXT_FRAGMENTS = [*"  \n\n\t\r\x85 　 aB1.é漢я🎮", "'s", "'", "<|endoftext|>", "<"]


def reference_token_ids(vocabulary: Vocabulary, texts: list[str | None]) -> list[bytes]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, vocabulary.end_id], "<u4").tobytes()
        for encoding in encodings
    ]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(file):
    vocabulary = Vocabulary.load(7, os.path.join(os.environ["TOKENIZER_DIR"], file))
    rng = np.random.default_rng(0)
    texts = [
        "".join(rng.choice(TEXT_FRAGMENTS, rng.integers(12))) for _ in range(20_000)
    ]
    ids, offsets = CachingEncoder(vocabulary).encode(pa.array(texts))
    assert [
        token_ids.tobytes() for token_ids in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(vocabulary, texts)


@pytest.mark.parametrize(
    "change", ["a merge with the separator", "a mark on the end of words"]
)
def test_words_are_not_concatenated_when_tokenization_would_change(change):
    definition = json.loads(Vocabulary.load(0).definition)
    model = definition["model"]
    if change == "a merge with the separator":
        model["vocab"]["eÿ"] = 60_000
        model["merges"].insert(
            0, "e ÿ" if isinstance(model["merges"][0], str) else ["e", "ÿ"]
        )
    else:
        model["end_of_word_suffix"] = "s"
    vocabulary = Vocabulary(json.dumps(definition), 0)
    texts = ["the little one\nwill come home"]
    assert [
        CachingEncoder(vocabulary).encode(pa.array(texts))[0].tobytes()
    ] == reference_token_ids(vocabulary, texts)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.integers(0, 12).map(lambda power: 2**power + power), min_size=1, max_size=6
    ),
    st.integers(3, 4),
)
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = limited_code_lengths(np.array(counts), max_bits)
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    assert lengths.max() <= max_bits and (0.5**lengths).sum() <= 1
    assert (
        lengths @ counts
        == (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    )


def test_code_words_are_canonical():
    code = HuffmanCode(np.array([9, 4, 7, 2]), np.array([3, 1, 2, 3]))
    assert code.encode(np.array([4, 7, 2, 9]))[0] == int(
        "0" + "10" + "110" + "111" + "0" * 7, 2
    ).to_bytes(2)


@pytest.mark.parametrize("n_ids", [1, 255, 256, 257, 5000])
def test_decoding_restores_ids_from_any_checkpoint(n_ids):
    code = HuffmanCode.from_counts(np.arange(40) * 3, 2 ** np.arange(40), 24)
    ids = np.random.default_rng(n_ids).integers(40, size=n_ids) * 3
    bits, checkpoints = code.encode(ids)
    assert code.lengths.max() == 24
    for start in range(len(checkpoints)):
        remaining_ids = ids[start * CHECKPOINT_INTERVAL :]
        assert np.array_equal(
            code.decode(bits, checkpoints[start:], len(remaining_ids)), remaining_ids
        )


@pytest.mark.usefixtures("both_join_paths")
def test_token_files_round_trip_in_order_and_reject_overwrite(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *((i * 37 % 101, random_text(i, i)) for i in range(101))]
    vocabulary = Vocabulary.load(0)
    docs = documents(spark, rows).selectExpr(
        "*", *[f"'x' AS {name}" for name in ("ids", "n_tokens", "start", "bits")]
    )
    write_token_files(docs, str(tmp_path), vocabulary, block_tokens=700)

    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = zip(
        [doc_id for doc_id, _ in rows],
        reference_token_ids(vocabulary, [text for _, text in rows]),
        strict=True,
    )
    assert Counter((row.doc_id, row.ids) for row in actual) == Counter(expected)
    assert [row.doc_id for row in actual] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda id: (id is None, id)
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) // 4 for row in actual[:-1]),
    ]
    assert sum(map(len, pq.read_table(tmp_path / "blocks")["bits"].to_pylist())) < sum(
        row.n_tokens for row in actual
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, rows[:1]), str(tmp_path), vocabulary)


def test_query_matches_reference_tokenizer(spark, tiny_dir):
    doc_ids, texts = zip(*sorted(read_sample_rows(tiny_dir)), strict=True)
    ids = reference_token_ids(Vocabulary.load(0), texts)
    lengths = [len(token_bytes) // 4 for token_bytes in ids]
    expected = zip(
        doc_ids,
        accumulate(lengths[:-1], initial=0),
        lengths,
        map(zlib.crc32, ids),
        strict=True,
    )
    assert row_multiset(token_file_index(spark, tiny_dir)) == Counter(expected)
