"""Synthetic documents for testing the corpus operators."""

import random
from collections import Counter

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = (
    "document place places line lines line_hash site n_lines result token_ids n_tokens decoded "
    "n_words slot shard node group weight signature sketch kept dropped component_id content key "
    "bucket keep_id score threshold rejected language label domain posterior rate n_copies row"
).split()

SYLLABLES = "an be ci do er fu ga hi in jo ka le mo nu or pa".split()


def generate_text(n_words, seed, syllables=SYLLABLES):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def create_documents_df(spark, rows):
    """Create a DataFrame from `(doc_id, text)` tuples, optionally followed by lang and source."""
    rows_with_defaults = [
        (*row, *("en", "site")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return spark.createDataFrame(rows_with_defaults, SCHEMA)


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in [*CONFLICTING_COLUMNS, "dotted.name", "PLACES_"]
        }
    )


def collect_multiset(df, *columns):
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's  Ünïcode: 中文字符 👩‍👩‍👧 ΟΔΟΣ é ́x \x00\x1c\x85   we'll  \n\n  see 12345!!",
    "tabs\tand\r\nline ends  \n",
    "a text with <|endoftext|> inside",
    "b" + "a" * 5_000,
    " " * 3_000 + "x",
    generate_text(600, "run").replace(" ", ""),
    generate_text(400_000, "long"),
]

EDGE_CASE_ROWS = [
    *((10 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    (-5, generate_text(40, "repeated"), None, None),
    (-5, generate_text(40, "repeated"), None, None),
    (None, generate_text(30, "no id")),
    (None, None, None, None),
    (2**62, generate_text(20, "large id")),
]
