"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chatmere.llm.corpus import TABLE_COLUMNS

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "id kept digest text_key row group length lot label place score n_tokens host pii notices a.b".split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate a text of random words that are very unlikely to repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "123 !?",
    "one",
    "  Two  Words ",
    "nul\0inside\x1cand\x85other spaces too",
    "ÀÉ İstanbul ΣΑΣ é ﬁn 漢字 😂 ▁ <s> <|endoftext|> it's",
    "x" * 5000,
    generate_text(30_000, seed=0),
]


def make_documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build documents from (doc_id, text) tuples or auto-numbered texts, adding `CONFLICTING_COLUMNS`."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    docs = spark.createDataFrame(pairs, "doc_id bigint, text string").coalesce(2)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs")))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents from the edge-case texts, plus a duplicate row and a row with a null ID."""
    return make_documents(spark, [*EDGE_CASE_TEXTS, (4, "one"), (None, "no id")])


def table_rows(corpus_dir: str, name: str) -> list[dict]:
    """Read the rows of a corpus table without Spark."""
    return pq.read_table(Path(corpus_dir) / f"{name}.parquet").to_pylist()


def write_corpus(spark: SparkSession, corpus_dir: Path, **tables: list[tuple]) -> str:
    """Write the given rows to a corpus directory and return its path. Unspecified tables are written empty."""
    for name, schema in TABLE_COLUMNS.items():
        df = spark.createDataFrame(tables.get(name, []), schema).coalesce(1)
        pq.write_table(df.toArrow(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def query_duckdb(sql: str, corpus_dir: str) -> list[tuple]:
    """Run a DuckDB query over the corpus tables and return its rows."""
    connection = duckdb.connect()
    for name in TABLE_COLUMNS:
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql).fetchall()
