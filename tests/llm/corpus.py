"""Helpers for testing the operators on small corpora. All texts, names and numbers in these tests are synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
EXTRA_COLUMNS = (
    "row",
    "doc",
    "text_hash",
    "key",
    "range",
    "hash",
    "first",
    "rank",
    "limits",
    "_salt",
    "a.b c",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, sentence_words=8):
    """Generate sentences of random words, distinct for each seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioulmnrst", k=rng.randint(3, 7)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[i : i + sentence_words]) + "."
        for i in range(0, num_words, sentence_words)
    )


def documents(spark, rows, *extra_columns):
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, filling each extra column with its name."""
    padded = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return (
        spark.createDataFrame(padded, SCHEMA)
        .coalesce(3)
        .withColumns({name: lit(name) for name in extra_columns})
    )


def assert_extra_columns_preserved(rows, extra_columns=EXTRA_COLUMNS):
    assert rows and all(row[name] == name for row in rows for name in extra_columns)


def read_supplied_table(folder, table_name="documents"):
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
