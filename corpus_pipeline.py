"""Corpus preprocessing: toxicity filtering, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``labels`` and ``benchmark`` tables. Every stage but the last preserves the input columns, including
any extra ones. Rows with null or empty text pass through every stage and produce no token IDs.
Duplicate rows are reduced to one, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from changeloom.llm import bpe
from changeloom.llm.chunks import resolve_tokenizer_path
from changeloom.llm.decontamination import drop_contaminated
from changeloom.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from changeloom.llm.queries import BYTE_TOKENIZER
from changeloom.llm.repeats import remove_repeats
from changeloom.llm.scratch import ScratchSpace, keep, read_table
from changeloom.llm.toxicity import drop_toxic, train_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop any document it flags."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every duplicated 200-byte substring and drop documents that become empty."""
    return remove_repeats(docs, length=200, if_cut={"n_chars": length})


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``n_tokens``, ``ids`` and the decoded text's SHA-256."""
    encoded_df = bpe.encode(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), with_decoded=True
    )
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", n_tokens, "ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeats),
    ("decontamination", without_benchmark),
    ("bpe", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in filter_stages:
            previous_docs, docs = docs, scratch.table(stage(spark, docs, sf_dir))
            scratch.release(previous_docs)
        return keep(final_stage(spark, docs, sf_dir))
