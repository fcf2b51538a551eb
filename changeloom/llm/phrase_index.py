"""A positional inverted index with phrase and proximity search, using only built-in functions.

The index has one posting per word occurrence. A phrase search intersects the posting lists of the
two rarest words, offset by their distance in the phrase, so the long posting lists of common words
are never shuffled. The few remaining candidate positions are then verified word by word.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from changeloom.functions.arrays import evaluate_once
from changeloom.llm.expressions import broadcast_if_small, lower_ascii
from changeloom.llm.scratch import ScratchSpace, keep, write_table
from changeloom.llm.tasks import repartition_if_few_files
from changeloom.llm.words import NOT_ALPHANUMERIC

# Non-alphanumeric ASCII. Java regex uses a lookup for listed characters but tests ranges one by one.
_SEPARATOR_PATTERN = "[" + "".join(f"\\x{byte:02x}" for byte in NOT_ALPHANUMERIC) + "]+"


def extract_words(text: Column) -> Column:
    """Split text into words, preserving case. Null text yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), _SEPARATOR_PATTERN), "")


def row_identity() -> Column:
    """Return a struct of ``doc_id`` and text hash to distinguish rows with duplicate or null ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row")


def build_postings(documents: DataFrame) -> DataFrame:
    """Return each word's ``term``, ``document`` and ``position``, sorted by term within partitions.

    Each partition indexes its own documents, so no term can become a hot key. A term is the hash
    of the ASCII-lowercased word.
    """
    words = posexplode(extract_words(col("text"))).alias("position", "word")
    tokens = repartition_if_few_files(documents.select("doc_id", "text")).select(
        _document_key(), words
    )
    term = xxhash64(lower_ascii(col("word"))).alias("term")
    return tokens.select(term, "document", "position").sortWithinPartitions("term")


@dataclass(frozen=True)
class PhraseIndex:
    """Persisted postings and their source documents."""

    postings: DataFrame
    documents: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, path: str) -> Self:
        """Index all documents and write the postings to a new directory."""
        return cls(write_table(build_postings(documents), path), documents)

    @classmethod
    def open(cls, spark: SparkSession, path: str, documents: DataFrame) -> Self:
        """Load an index previously built from these documents."""
        return cls(spark.read.parquet(path), documents)

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Search for each ``phrase``, given as lowercase words separated by single spaces.

        A match contains the phrase's words in order, with at most ``slop`` intervening words.
        Returns the ``row_identity`` and sorted ``matches`` of each distinct matching document row:
        the ``start``, ``length`` and ``phrase`` of the shortest match at each start position.
        """
        with ScratchSpace(self.postings.sparkSession) as scratch:
            candidates = self._places(
                phrases.select("phrase").distinct(), slop, scratch
            )
            sorted_candidates = sort_array(collect_set(struct("start", "phrase")))
            candidates = scratch.table(
                candidates.groupBy("document").agg(sorted_candidates.alias("places"))
            )
            texts = self.documents.select("doc_id", "text", _document_key())
            candidate_keys = broadcast_if_small(candidates.select("document"))
            texts = texts.join(candidate_keys, "document", "left_semi")
            words = evaluate_once(extract_words(col("text"))).alias("words")
            tokenized = texts.join(candidates, "document").select(
                row_identity(), "places", words
            )
            with_lengths = transform(
                "places", lambda x: _with_match_length(x, col("words"), slop)
            )
            matches = evaluate_once(
                F.filter(with_lengths, lambda match: match["length"].isNotNull())
            )
            results = tokenized.select("row", matches.alias("matches")).filter(
                size("matches") > 0
            )
            return keep(results.distinct())

    def _places(
        self, phrases: DataFrame, slop: int, scratch: ScratchSpace
    ) -> DataFrame:
        """Return each candidate ``document`` and ``start`` matching a phrase's two rarest words."""
        probes = scratch.table(self._probes(phrases, scratch))
        probe_terms = probes.select(explode(array("rarest", "second")).alias("term"))
        postings = scratch.table(
            self.postings.join(broadcast_if_small(probe_terms), "term", "left_semi")
        )

        pair_keys = ["rarest", "second", "gap"]
        slop_offset = explode(sequence(lit(0), lit(slop)))
        pairs = broadcast_if_small(scratch.table(probes.select(pair_keys).distinct()))
        anchors = postings.toDF("rarest", "document", "anchor").join(pairs, "rarest")
        expected = anchors.withColumn("extra", slop_offset).withColumn(
            "position", expr("anchor + gap + int(sign(gap)) * extra")
        )
        second_postings = postings.toDF("second", "document", "position")
        matched = expected.join(
            second_postings, second_postings.columns, "left_semi"
        ).drop("extra")
        starts = matched.join(broadcast_if_small(probes), pair_keys).withColumn(
            "extra", slop_offset
        )
        start = expr("anchor - offset - extra").alias("start")
        return starts.select("document", start, "phrase").filter("start >= 0")

    def _probes(self, phrases: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return each phrase's two rarest terms, the rarest's ``offset`` and their signed ``gap``."""
        exploded_words = posexplode(split("phrase", " ")).alias("offset", "word")
        words = phrases.select("phrase", exploded_words)
        terms = scratch.table(
            words.select("phrase", "offset", xxhash64("word").alias("term"))
        )
        postings = self.postings.join(
            broadcast_if_small(terms.select("term")), "term", "left_semi"
        )
        term_counts = terms.join(postings.groupBy("term").count(), "term", "left")
        # A term without postings has a null count and sorts first.
        by_frequency = sort_array(collect_list(struct("count", "term", "offset")))
        rarest = by_frequency[0]
        second = coalesce(get(by_frequency, 1), by_frequency[0])
        return term_counts.groupBy("phrase").agg(
            rarest["term"].alias("rarest"),
            rarest["offset"].alias("offset"),
            second["term"].alias("second"),
            (second["offset"] - rarest["offset"]).alias("gap"),
        )


def _document_key() -> Column:
    return coalesce(col("doc_id").cast("long"), xxhash64("text")).alias("document")


def _with_match_length(candidate: Column, words: Column, slop: int) -> Column:
    """Add the match ``length`` to a candidate position. The length is null if it does not match."""

    def consume_word(acc: Column, word: Column) -> Column:
        missing, length = acc["missing"], acc["length"]
        remaining = when(get(missing, 0) == word, F.slice(missing, 2, size(missing)))
        updated = struct(
            remaining.otherwise(missing).alias("missing"), (length + 1).alias("length")
        )
        return when(size(missing) > 0, updated).otherwise(acc)

    phrase_words = split(candidate["phrase"], " ")
    window = transform(
        F.slice(words, candidate["start"] + 1, size(phrase_words) + slop), lower_ascii
    )
    if slop:
        initial = struct(phrase_words.alias("missing"), lit(0).alias("length"))
        length = aggregate(
            window,
            initial,
            consume_word,
            lambda acc: when(size(acc["missing"]) == 0, acc["length"]),
        )
        length = when(get(window, 0) == phrase_words[0], length)
    else:
        length = when(window == phrase_words, size(phrase_words))
    return struct(
        candidate["start"].alias("start"),
        length.alias("length"),
        candidate["phrase"].alias("phrase"),
    )
