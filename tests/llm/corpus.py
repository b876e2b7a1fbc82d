"""Small test corpora. All words and malformed texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table
from tests.comparing import SPARK_TYPES, assert_same_rows

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "score label group row length size end number word bits path features matches ids shard".split()


def random_words(
    n: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n)]


def random_text(n: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz") -> str:
    return " ".join(random_words(n, seed, alphabet))


def edited(words: list[str], n_edits: int, seed: int) -> str:
    rng = random.Random(seed)
    edited_words = list(words)
    for index, word in zip(
        rng.sample(range(len(edited_words)), n_edits),
        random_words(n_edits, seed + 10**6),
    ):
        edited_words[index] = word
    return " ".join(edited_words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One",
    "12 345 !?",
    "a\x00b \x1f c\x85 d\xa0 e\u2003 f\u3000  g \n h  ",
    "Ünï çödé ΟΔΟΣ. 漢字 かな 🐙 e\u0301 \u0301x İi",
    "it's <|endoftext|>  <|endoftext|> we'LL \"go\", (now)!",
    "x" * 5000,
    random_text(30_000, seed=99),
    random_text(12, seed=98),
    random_text(12, seed=98),
]
# Includes a duplicate row, a duplicate ID with different text, and a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (11, EDGE_CASE_TEXTS[11]),
    (3, "quite another text of seven plain words"),
    (None, "one"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus columns whose names conflict with internal ones."""
    return with_conflicting_columns(table(spark, rows, "doc_id bigint, text string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for the query on a corpus directory."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(query)
        assert result_df.dtypes == [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_same_rows(result_df.collect(), expected.fetchall())
