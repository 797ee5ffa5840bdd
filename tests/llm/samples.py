"""Sample data and helpers for the corpus tests. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import get_query_plan
from tillroll.sources.tables import create_summary_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that the operators use for temporary columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "row key id hash found secrets text_key size epoch lot weight queue label group task place"
    " kernel_result copy_no row_no _range _salt count dotted.name back`tick"
).split()

_SYLLABLES = "ba ce di fo gu ha ji ka le mi no pu ra se ti vo".split()


def prose(seed: int, words: int, syllables: Sequence[str] = _SYLLABLES) -> str:
    rng = random.Random(seed)
    word_syllables = (rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(words))
    return " ".join(map("".join, word_syllables))


# Nulls in every column, texts without words, one very long text, duplicate rows and duplicate ids.
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n\v\f\r", "en", "a"),
    (4, "Word", "en", None),
    (5, "İß ǅ 李 مريم 🍕\0nul\xa0gap it's 12", "en", "é"),
    (6, prose(6, 60_000), "en", "b"),
    (7, prose(7, 80), "en", "a"),
    (7, prose(7, 80), "en", "a"),
    (7, prose(8, 80), "de", "b"),
    (None, prose(9, 80), None, "b"),
    (None, None, None, None),
    (-(2**63), "x" * 5000, "en", ""),
    (2**63 - 1, "?!", "en", "B"),
]


def create_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create documents from (id, text, language, source) rows, padding short rows with nulls."""
    padded_rows = ((*row, None, None)[:4] for row in rows)
    return create_summary_df(
        spark,
        ((*row, row[1] and len(row[1]) or 0) for row in padded_rows),
        DOCUMENT_SCHEMA,
    )


def documents_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create documents with sequential ids starting at 0."""
    return create_documents(spark, enumerate(texts))


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return ``EDGE_CASE_ROWS`` with ``CONFLICTING_COLUMNS`` added, each set to its own name."""
    return create_documents(spark, EDGE_CASE_ROWS).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_keeps_extra_columns(
    df: DataFrame, replaced_columns: Sequence[str] = ()
) -> None:
    preserved_columns = [
        name for name in CONFLICTING_COLUMNS if name not in replaced_columns
    ]
    assert all(row[name] == name for row in df.collect() for name in preserved_columns)
    assert len(set(df.columns)) == len(df.columns)


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Pandas")
        if keyword in get_query_plan(df)
    ]


def load_rows(data_dir: Path, table: str) -> list[dict]:
    """Read a table's rows without Spark."""
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()


def collect_holdout_predictions(
    scores_df: DataFrame, data_dir: Path, label_column: str
) -> list[tuple[int, int]]:
    """Return a (label, prediction) pair for each labelled holdout document."""
    labels_by_id = {
        row["doc_id"]: row[label_column] for row in load_rows(data_dir, "labels")
    }
    rows = scores_df.where("held_out").collect()
    return [
        (labels_by_id[row.doc_id], row.predicted)
        for row in rows
        if row.doc_id in labels_by_id
    ]
