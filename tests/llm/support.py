"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
from hashlib import sha256
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}

# Nulls, blank strings, unusual whitespace and duplicate IDs.
EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "no\u00a0break\u2003and\x1cother \x00 marks 😀 İß"),
    (None, "a text without an id"),
    (None, None),
    (904, "twice the same row"),
    (904, "twice the same row"),
    (904, "the same id with another text"),
]

# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "row id body start spans size serial found words lane a.b".split()


def documents(spark, rows):
    return make_df(spark, "doc_id long, text string", rows)


def write_corpus(data_dir, **tables):
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir, statement):
    """Run DuckDB SQL over the corpus tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def with_conflicting_columns(df, *extra_columns):
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def assert_conflicting_columns_preserved(rows):
    assert rows
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}


def prose(seed, num_words, vocab_size=100_000):
    """Generate a reproducible list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def digest(text):
    return sha256(text.encode()).hexdigest()


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Arrow|Pandas", plan))
