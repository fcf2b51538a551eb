"""Small test corpora. All text is synthetic."""

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "two words",
    "Été ÉTÉ été İstanbul ΟΔΟΣ straße",
    "no\u00a0break\u2003and 日本語 😀 e\u0301 \u0301x",
    "nul\x00byte\x0bvertical\x1cseparator",
    "it's they'RE 'quoted' 3.14, a_b; x--y?!",
]
# Column names that the operators use internally.
CLASHING_NAMES = (
    "anchor",
    "block",
    "count",
    "digest",
    "document",
    "home",
    "ids",
    "kept",
    "node",
    "owner",
    "part",
    "runs",
    "score",
    "size",
    "spans",
    "text_hash",
    "training",
    "words",
    "_salt",
    "a.b",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(rng: random.Random, words: int, vocabulary: int = 5000) -> str:
    """Generate synthetic text with Zipf-like word frequencies, as in natural language."""
    return " ".join(
        synthetic_word(int(vocabulary ** rng.random())) for _ in range(words)
    )


def synthetic_word(word_id: int) -> str:
    syllables = ("ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "wi", "zu")
    return "".join(syllables[int(digit)] for digit in str(word_id))


def documents(spark, rows, add_clashing_cols=True):
    """Build a (doc_id, text) DataFrame, optionally with extra columns to expose name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    df = spark.createDataFrame(table).coalesce(3)
    return (
        df.withColumns({name: lit("x") for name in CLASHING_NAMES})
        if add_clashing_cols
        else df
    )


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def split_alphanumeric(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def run_reference_sql(query, data_dir):
    """Run a query in DuckDB against the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "embeddings"):
            conn.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(name)
        return conn.sql(query).to_arrow_table().to_pylist()
