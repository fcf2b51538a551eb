"""Test that each pipeline stage removes exactly the content it targets.

All texts, including the insults, are synthetic test data.
"""

import random

from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from changeloom.llm.chunks import resolve_tokenizer_path
from changeloom.llm.queries import BYTE_TOKENIZER
from changeloom.llm.scratch import keep, read_table
from tests.llm.corpora import documents, prose
from tests.support.compare import assert_same_rows, collect_rows


def write_data_dir(spark, path, rows, labels, benchmark_items):
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    benchmark_df = spark.createDataFrame(benchmark_items, "item_id long, text string")
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_transforms_previous_stage_output(spark, out):
    rng = random.Random(1)
    passage = prose(rng, 60)
    benchmark_text = prose(rng, 12)
    clean = [(n, prose(rng, 150)) for n in range(150)]
    clean += [(150, None), (151, ""), (152, prose(rng, 30_000)), (None, prose(rng, 50))]
    toxic = [(n, f"{prose(rng, 30)} nitwit {prose(rng, 30)}") for n in range(200, 230)]
    duplicates = [(300, clean[0][1]), (301, f"{clean[1][1]} lo mi"), clean[2]]
    contexts = [
        (400 + n, f"{prose(rng, 99)}{n}", f"{n}{prose(rng, 99)}") for n in range(2)
    ]
    with_repeats = [
        (n, f"{prefix} {passage} {suffix}") for n, prefix, suffix in contexts
    ]
    trimmed = [(n, prefix + suffix) for n, prefix, suffix in contexts]
    contaminated = [(500, f"{prose(rng, 40)} {benchmark_text}")]
    labels = [(n, 0) for n in range(120)] + [(n, 1) for n in range(200, 220)]
    rows = clean + toxic + duplicates + with_repeats + contaminated
    data_dir = write_data_dir(spark, out, rows, labels, [(1, benchmark_text)])

    docs_df = read_table(spark, data_dir, "documents")
    input_dtypes, (*filters, (_, encode)) = docs_df.dtypes, corpus_pipeline.STAGES
    remaining_by_stage = (
        duplicates + with_repeats + contaminated,
        with_repeats + contaminated,
        trimmed + contaminated,
        trimmed,
    )
    for (_, stage), remaining in zip(filters, remaining_by_stage, strict=True):
        docs_df = keep(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        expected_docs = [
            (n, text, None if text is None else len(text))
            for n, text in clean + remaining
        ]
        columns = ("doc_id", "text", "n_chars")
        assert_same_rows(
            collect_rows(docs_df), [dict(zip(columns, row)) for row in expected_docs]
        )
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_TOKENIZER)))
    expected = [
        {"doc_id": n, "ids": tokenizer.encode(t or "").ids} for n, t in clean + trimmed
    ]
    assert_same_rows(collect_rows(encode(spark, docs_df, data_dir)), expected)


def test_empty_input_returns_no_rows(spark, out):
    result_df = corpus_pipeline.run(spark, write_data_dir(spark, out, [], [], []))
    assert result_df.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"]
    assert result_df.count() == 0
