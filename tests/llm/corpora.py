"""Small test corpora. All text, including insults and threats, is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from tests.helpers import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "A\x00b \x1fC",
    "Éa\xa0É naïve 漢字かな 🙂🙂",
    "w" * 3000,
    "a  b\n\n c \n",
]
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "label block bucket digest leaf turn count share document serial start _fields _overlap _TURN _leaf _epoch "
    "_share _document _gone"
).split()


def generate_text(seed, n_words, vocab_size=3000):
    """Generate random text with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        _number_to_word(int(vocab_size ** rng.random())) for _ in range(n_words)
    )


def _number_to_word(number):
    return "".join(
        "bdfgklmnpr"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(number)
    )


def apply_random_edits(text, n_edits, seed):
    """Return the text with random word insertions, deletions and substitutions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[position : position + n_deleted] = [
            f"new{rng.randrange(10**6)}"
        ] * n_inserted
    return " ".join(words)


def words_of(text, pattern=r"[^\x20\x09-\x0D]+", fold_case=True):
    text = text or ""
    return re.findall(pattern, text.encode().lower().decode() if fold_case else text)


def to_string_array(texts):
    return pa.array(texts, pa.string())


def create_documents_df(spark, rows, n_partitions=3):
    """Create a DataFrame from (doc_id, text) tuples or plain texts, which get their index as doc_id."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_df(spark, "doc_id long, text string", rows).coalesce(n_partitions)


def with_conflicting_columns(docs):
    return docs.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    ).withColumn("odd.name", F.lit("mine"))


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == "mine"
        for row in rows
        for name in (*CONFLICTING_COLUMNS, "odd.name")
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
