"""Queries that run each operator on a full table in a data directory and return a compact report.

A data directory holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as
``<name>.parquet``.
"""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
)

from changeloom.llm import bpe
from changeloom.llm.chunks import resolve_tokenizer_path
from changeloom.llm.decontamination import find_contamination
from changeloom.llm.katz import train_and_score
from changeloom.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from changeloom.llm.pivot_search import quantize, top_inner_products
from changeloom.llm.repeats import find_repeated_spans
from changeloom.llm.scratch import read_table
from changeloom.llm.sharding import assign_shards
from changeloom.llm.token_files import write_token_files
from changeloom.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from changeloom.llm.url_reputation import Rule, classify_urls, parse_url_parts
from changeloom.operators.reuse import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding a third of them out of training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _assign_fold(3) == 1
    model = train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors of every twentieth embedding by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to host reputation.

    Pages are joined to document labels on the document id at the end of the URL path. A page is
    labeled bad if its document is toxic or low quality. Unmatched pages have no label.
    """
    path = parse_url_parts(col("url"))["path"]
    doc_id = regexp_extract(path, r"/(\d+)(?:/|\.html)?$", 1).try_cast("long")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    labels = read_table(spark, data_dir, "labels")
    outcomes = labels.select("doc_id", expr("toxic = 1 OR quality = 0").alias("bad"))
    labeled = pages.filter("doc_id IS NOT NULL").join(outcomes, "doc_id", "left")
    pages = labeled.unionByName(
        pages.filter("doc_id IS NULL"), allowMissingColumns=True
    )
    return classify_urls(pages, URL_RULES)


def language_model_scores(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Score every document with a trigram model, holding a seventh of them out of training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(7) == 2
    scores = train_and_score(
        documents, ~held_out, destination or new_scratch_path(spark)
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files and read back each document's location."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    files = write_token_files(
        documents, destination or new_scratch_path(spark), tokenizer, end_id=1
    )
    return files.index(ids_crc32=_crc32_of_ids(col("ids")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated words and matching benchmark items by 10-gram overlap."""
    documents, benchmark = (
        read_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into eight shards with equal row counts."""
    text = coalesce("text", lit("")).cast("binary")
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(documents, shards=8).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics and a digest after removing repeated 200-byte substrings."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return find_repeated_spans(documents, length=200).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that share 85% of their three-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(documents, SimilarityConfig(words=3, percent=85))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return bpe.encode(documents, tokenizer, with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _assign_fold(n_folds: int) -> Column:
    """Assign each document to one of ``n_folds`` folds, reproducibly across engines."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def _crc32_of_ids(ids: Column) -> Column:
    @arrow_udf("long")
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        offsets = id_lists.offsets
        checksums = [
            zlib.crc32(values[start:stop])
            for start, stop in pairwise(offsets.to_numpy())
        ]
        return pa.array(checksums, pa.int64())

    return compute_checksums(ids)
