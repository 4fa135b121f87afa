import itertools
import random
import shutil
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetlens.llm import queries
from fleetlens.llm.token_files import TokenFile, read_documents, write_token_files
from fleetlens.llm.tokenization import WordEncoder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    read_document_texts,
    table,
)

TEXTS = EDGE_CASE_TEXTS + [
    "# # #x",
    *(generate_text(random.Random(n), n) for n in range(40)),
]
SMALL_BATCH_OPTIONS = {"end_id": 2, "sequence_length": 16, "batch_sequences": 3}


def reference_token_ids(tokenizer_file, texts):
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def starts(token_ids_per_doc):
    return itertools.accumulate(map(len, token_ids_per_doc), initial=0)


def read_token_rows(spark, token_dir):
    rows = read_documents(spark, token_dir).orderBy("start").collect()
    return [
        (row.doc_id, row.start, np.frombuffer(row.token_bytes, "<u4").tolist())
        for row in rows
    ]


def test_word_encoder_matches_reference_tokenizer(tokenizer_file):
    rng = random.Random(4)
    fragments = [*"  \n.,.'satIJΣé\u0301\u030c\u00a0\u0958漢7", "word", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    encoded = WordEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))(
        pa.array(texts)
    )
    assert [[*ids, 2] for ids in encoded.to_pylist()] == reference_token_ids(
        tokenizer_file, texts
    )


@pytest.mark.parametrize("by_word", [False, True])
def test_documents_round_trip_in_order_with_reference_token_ids(
    spark, scattered, tokenizer_file, out, by_word
):
    write_token_files(
        table(spark, reversed(list(enumerate(TEXTS)))),
        out,
        tokenizer_file,
        by_word=by_word,
        **SMALL_BATCH_OPTIONS,
    )
    expected = reference_token_ids(tokenizer_file, TEXTS)
    assert read_token_rows(spark, out) == list(
        zip(itertools.count(), starts(expected), expected)
    )


def test_sequences_support_zero_copy_random_access(spark, tokenizer_file, out):
    manifest = write_token_files(
        documents(spark, TEXTS), out, tokenizer_file, **SMALL_BATCH_OPTIONS
    ).collect()
    token_stream = sum(reference_token_ids(tokenizer_file, TEXTS), [])
    assert sum(entry.n_tokens for entry in manifest) == len(token_stream)
    for entry in manifest:
        file_tokens = token_stream[entry.first_token :][: entry.n_tokens]
        with TokenFile(f"{out}/{entry.file}") as file:
            assert len(file) == entry.n_sequences
            baseline_bytes = pa.total_allocated_bytes()
            for index in random.Random(3).sample(range(len(file)), len(file)):
                (ids, mask), unpadded_ids = file[index], file_tokens[16 * index :][:16]
                assert (
                    pa.total_allocated_bytes() <= baseline_bytes
                    and not ids.flags.owndata
                )
                assert ids.tolist() == unpadded_ids + [0] * (16 - len(unpadded_ids))
                assert mask.to_pylist() == [
                    position < len(unpadded_ids) for position in range(16)
                ]


def test_writes_all_rows_with_null_or_duplicate_doc_ids(spark, tokenizer_file, out):
    docs = table(spark, [(5, "b"), (None, "c"), (5, "a"), (5, "a")]).selectExpr(
        "*", "1 AS part", "2 AS start"
    )
    write_token_files(docs, out, tokenizer_file, end_id=70_000)
    expected_ids = [
        [ids[0], 70_000] for ids in reference_token_ids(tokenizer_file, "caab")
    ]
    assert read_token_rows(spark, out) == list(
        zip([None, 5, 5, 5], [0, 2, 4, 6], expected_ids)
    )


def test_skewed_doc_id_is_split_across_files(spark, tokenizer_file, out):
    texts = sorted(filter(None, TEXTS))
    manifest = write_token_files(
        table(spark, [(None, text) for text in texts[::-1]]),
        out,
        tokenizer_file,
        **SMALL_BATCH_OPTIONS,
    )
    assert manifest.count() > 1
    assert [ids for *_, ids in read_token_rows(spark, out)] == reference_token_ids(
        tokenizer_file, texts
    )


def test_ignores_orphan_file_from_failed_task_attempt(spark, tokenizer_file, out):
    entry = write_token_files(documents(spark, ["one"]), out, tokenizer_file, 2).first()
    shutil.copy(f"{out}/{entry.file}", f"{out}/part-000000-lost.arrow")
    assert len(read_token_rows(spark, out)) == 1


def test_empty_input_writes_no_token_files_and_output_dir_cannot_be_reused(
    spark, tokenizer_file, out
):
    assert write_token_files(documents(spark, []), out, tokenizer_file, 2).isEmpty()
    assert read_token_rows(spark, out) == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), out, tokenizer_file, 2)


def test_by_word_rejects_whitespace_preserving_tokenizer(spark, tokenizer_file, out):
    with pytest.raises(ValueError, match="white space"):
        write_token_files(
            documents(spark, []),
            out,
            queries.tokenizer_path("byte_bpe_50k.json"),
            2,
            by_word=True,
        )


def test_token_export_on_sample_corpus(spark, sample_corpus, tokenizer_file):
    expected = reference_token_ids(tokenizer_file, read_document_texts(sample_corpus))
    assert [row[1:] for row in by_id(queries.token_export(spark, sample_corpus))] == [
        (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for start, ids in zip(starts(expected), expected)
    ]
