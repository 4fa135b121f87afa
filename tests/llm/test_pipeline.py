import random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from fleetlens.llm import bpe, queries
from fleetlens.sources.staging import stage
from tests.llm.samples import EDGE_CASE_TEXTS, by_id, edited, generate_text, table

pytestmark = pytest.mark.usefixtures("ranks_file")


def write_tables(spark, data_dir, docs, labels=(), benchmark_items=()):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(
        list(benchmark_items), "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_processes_previous_stage_output(spark, out, vocabulary):
    rng = random.Random(1)
    clean = {n: generate_text(rng, 200) for n in range(20)}
    low_quality = {
        n: generate_text(rng, 200).replace(" ", "$$ ") for n in range(20, 30)
    }
    footer = "\n".join(generate_text(rng, 9) for _ in range(3))
    benchmark_text = generate_text(rng, 25)
    body = generate_text(rng, 40)
    injected = {
        30: footer,
        31: f"{body}\n{footer}",
        32: footer,
        33: edited(rng, clean[0], 2),
    }
    injected |= {34: f"{benchmark_text}, {body}", 35: benchmark_text}
    rows = [
        *(clean | low_quality | injected).items(),
        (1, clean[1]),
        (None, clean[2]),
        *enumerate(EDGE_CASE_TEXTS, 40),
    ]
    extra_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("bigint"),
        "kept": lit("mine"),
    }
    labels = [(n, int(n in clean)) for n in range(28)]
    write_tables(
        spark,
        out,
        table(spark, rows).withColumns(extra_columns | {"clean_text": lit(1)}),
        labels,
        [(1, benchmark_text)],
    )

    input_df = docs = queries.read_table(spark, out)
    ids_by_stage = []
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(apply_stage(spark, docs, out))
        assert docs.dtypes == input_df.dtypes
        ids_by_stage.append([row.doc_id for row in by_id(docs)])
    raw_ids = [None, *sorted([*clean, 1])]
    deduped_ids = [None, *clean]
    assert ids_by_stage == [
        [*raw_ids, *injected],
        [*raw_ids, 30, 31, 33, 34, 35],
        [*deduped_ids, 30, 31, 34, 35],
        [*deduped_ids, 30, 31, 34],
    ]
    assert all(
        (row.n_chars, row.kept, row.clean_text) == (len(row.text), "mine", 1)
        for row in docs.collect()
    )

    result = by_id(
        corpus_pipeline.run(spark, out).withColumn(
            "decoded", bpe.decode("token_ids", vocabulary)
        )
    )
    assert [row.decoded.decode() for row in result] == [
        clean[2],
        *clean.values(),
        footer,
        body,
        f", {body}",
    ]
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in result)


@pytest.mark.parametrize("number", range(1, 5))
def test_downstream_stages_handle_edge_case_rows(spark, out, number):
    docs = table(spark, [*enumerate(EDGE_CASE_TEXTS), (None, None)])
    write_tables(spark, out, docs)
    assert (
        corpus_pipeline.STAGES[number][1](spark, docs, out).count()
        == len(EDGE_CASE_TEXTS) + 1
    )


def test_empty_input_returns_empty_result(spark, out):
    write_tables(spark, out, table(spark, []))
    corpus_pipeline.main(["--data", out, "--save", f"{out}/tokens"])
    assert spark.read.parquet(f"{out}/tokens").collect() == []
