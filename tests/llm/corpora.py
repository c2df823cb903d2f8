"""Synthetic test documents and pure Python reference implementations of several operators."""

from __future__ import annotations

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.corpus import SCHEMAS
from tests.helpers import read_rows

SYLLABLES = "ba ko mi ren tal su ve dor li na qui zé ßo pu gha el".split()

# Names that collide with the operators' internal columns.
CLASHING_NAMES = "bundle row value size count score shard slot kind family weight version copy block toxic".split()


def prose(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def edited(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows(
    first_id: int = 1_000_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with null, blank, tiny, huge and unspaced text, plus a duplicate, the minimum int64 ID and a null ID."""
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "\0\0 🙂  é",
        "a" * 70_000,
        prose(60_000, seed=99),
        "twice the same row",
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (-(2**63), "the least id there is"),
        (None, "a row that has no id"),
    ]


def make_docs_df(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    """Build a multi-partition DataFrame with `doc_id`, `text`, any extra string columns and `CLASHING_NAMES`."""
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            *((name, pa.string()) for name in ("text", *extra_columns)),
        ]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .selectExpr("*", *(f"'mine' AS `{n}`" for n in CLASHING_NAMES))
    )


def texts_by_id(rows: list[tuple]) -> dict[int, str]:
    return {row[0]: row[1] or "" for row in rows if row[0] is not None}


def read_document_texts(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or "" for row in read_rows(data_dir, "documents")
    }


def run_corpus_sql(data_dir: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).fetchall()


def reference_tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def ngrams(tokens: list[str], n: int) -> set[tuple[str, ...]]:
    return set(zip(*(tokens[offset:] for offset in range(n))))
