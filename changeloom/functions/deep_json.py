"""Work around the nesting depth limit of Spark's JSON parser.

The parser can skip a value of any depth, but cannot return one as raw JSON if it is nested more
than 1,000 levels deep. Such values are therefore encoded as JSON string literals before parsing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    exists,
    flatten,
    get,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from changeloom.functions.arrays import bind
from changeloom.functions.json_text import json_string

# A value with fewer brackets than this cannot exceed the depth limit.
_MAX_BRACKETS = 1990
# Matches through the next bracket outside a string literal, or to the end of the input.
_SEGMENT_PATTERN = r'(?s)(?:"(?:[^"\\]++|\\.)*+"|[^"{}\[\]]++)*+[{}\[\]]|.+'


def quote_large_objects(text: Column, level: int) -> Column:
    """Encode each large object at ``level``, or in an array at ``level``, as a string literal.

    The outermost value is at level 1.
    """

    def quote_objects(segments: Column) -> Column:
        def quote_span(acc: Column, span: Column) -> Column:
            first, last = span["first"], span["last"]
            quoted = json_string(array_join(F.slice(acc, first + 2, last - first), ""))
            prefix = regexp_replace(acc[first], r"\{\z", '"{')
            joined = array(concat(prefix, substring(quoted, 2, 2**31 - 1)))
            return concat(
                F.slice(acc, 1, first), joined, F.slice(acc, last + 2, size(acc))
            )

        spans_desc = sort_array(_find_large_objects(segments, level), asc=False)
        return array_join(aggregate(spans_desc, segments, quote_span), "")

    def quote_if_large(payload: Column) -> Column:
        is_large = (octet_length(payload) >= _MAX_BRACKETS) & (
            regexp_count(payload, lit(r"[{\[]")) >= _MAX_BRACKETS // 2
        )
        segments = regexp_extract_all(payload, lit(_SEGMENT_PATTERN), 0)
        return when(is_large, bind(segments, quote_objects)).otherwise(payload)

    return bind(text, quote_if_large)


def _find_large_objects(segments: Column, level: int) -> Column:
    """Return the ``first`` and ``last`` segment indices of each object that needs quoting.

    If the k-th opening bracket has index i among all brackets, it opens level 2k - i + 1. If the
    k-th closing bracket has index i, it closes level i - 2k. Both i and k are zero-based.
    """

    def is_opening(index: Column) -> Column:
        return segments[index].endswith("{") | segments[index].endswith("[")

    def find_spans(target_level: Column, brackets: Column) -> Column:
        starts = F.filter(
            brackets["opening"], lambda i, k: 2 * k - i + 1 == target_level
        )
        ends = F.filter(brackets["closing"], lambda i, k: i - 2 * k == target_level)
        spans = zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("first"), end.alias("last")),
        )
        return F.filter(
            spans,
            lambda span: (span["last"] - span["first"] >= _MAX_BRACKETS)
            & get(segments, span["first"]).endswith("{"),
        )

    def drop_nested_spans(spans: Column) -> Column:
        def is_nested(span: Column) -> Column:
            first, last = span["first"], span["last"]
            return exists(
                spans, lambda other: (other["first"] < first) & (other["last"] > last)
            )

        return F.filter(spans, lambda span: ~is_nested(span))

    indices = sequence(lit(0), size(segments) - 1)
    levels = lit([level, level + 1])
    brackets = struct(
        F.filter(indices, is_opening).alias("opening"),
        F.filter(indices, lambda index: ~is_opening(index)).alias("closing"),
    )
    spans = bind(
        brackets,
        lambda bound: flatten(transform(levels, lambda n: find_spans(n, bound))),
    )
    return bind(spans, drop_nested_spans)
