"""Detect benchmark contamination using a positional index of the corpus."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from changeloom.functions.arrays import empty_if_null
from changeloom.llm.expressions import broadcast_if_small, lower_ascii
from changeloom.llm.phrase_index import (
    PhraseIndex,
    build_postings,
    row_identity,
    extract_words,
)
from changeloom.llm.scratch import ScratchSpace, keep


def build_benchmark_windows(benchmark_df: DataFrame, window: int) -> DataFrame:
    """Return each ``item_id`` with every distinct ``window``-word ``phrase`` in its ``text``.

    Items shorter than the window yield a single phrase, and items with no words yield none.
    """
    items_df = benchmark_df.select(
        "item_id", extract_words(lower_ascii(col("text"))).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    exploded_df = items_df.filter(size("words") > 0).withColumn(
        "start", explode(starts)
    )
    phrase = array_join(F.slice("words", col("start"), window), " ")
    return exploded_df.select("item_id", phrase.alias("phrase")).distinct()


def find_contamination(
    documents_df: DataFrame, benchmark_df: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Report each document row's n-gram overlap with the benchmark.

    Returns ``doc_id``, ``n_words``, the ``matches`` from ``PhraseIndex``, ``n_hit`` (the number of
    words covered by any match) and ``items`` (the matched item ids as sorted strings). Null and
    empty texts have no words. Rows with duplicate or null ids are each evaluated on their own text.
    Items with a null id are matched but not listed, and an empty benchmark produces no matches.
    """
    windows_df = keep(build_benchmark_windows(benchmark_df, window))
    matches_df = _search_windows(documents_df, windows_df, slop)
    phrases_df = matches_df.select("row", explode("matches.phrase").alias("phrase"))
    items_by_row = phrases_df.join(broadcast_if_small(windows_df), "phrase").groupBy(
        "row"
    )
    items_by_row = items_by_row.agg(
        sort_array(collect_set(col("item_id").cast("string"))).alias("items")
    )

    n_words = size(extract_words(col("text"))).cast("long").alias("n_words")
    matches = empty_if_null(col("matches"))
    hit_positions = transform(
        matches, lambda m: sequence(m["start"], m["start"] + m["length"] - 1)
    )
    word_counts_df = documents_df.select(row_identity(), n_words)
    return word_counts_df.join(
        matches_df.join(items_by_row, "row"), "row", "left"
    ).select(
        "row.doc_id",
        "n_words",
        matches.alias("matches"),
        size(array_distinct(flatten(hit_positions))).cast("long").alias("n_hit"),
        empty_if_null(col("items")).alias("items"),
    )


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents in which ``find_contamination`` finds a match, preserving all columns."""
    matches_df = _search_windows(
        documents_df, build_benchmark_windows(benchmark_df, window), slop
    )
    join_key = f"row_{uuid.uuid4().hex}"
    contaminated_df = broadcast_if_small(matches_df.select(col("row").alias(join_key)))
    return documents_df.join(
        contaminated_df, row_identity() == col(join_key), "left_anti"
    )


def _search_windows(
    documents_df: DataFrame, windows_df: DataFrame, slop: int
) -> DataFrame:
    with ScratchSpace(documents_df.sparkSession) as scratch:
        return PhraseIndex(
            scratch.table(build_postings(documents_df)), documents_df
        ).search(windows_df, slop)
