"""Encode sets of small integers as bitsets, so each is shuffled and merged as one compact row.

Each row stores one ``page`` of a set: 256 possible members in four 64-bit columns. Sets with larger
members span additional rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_or, expr, posexplode

_WORD_BITS = 64
_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
_PAGE_BITS = _WORD_BITS * len(_WORD_COLUMNS)


def to_singleton_bitsets(df: DataFrame, member_col: str) -> DataFrame:
    """Replace the non-negative integer in ``member_col`` with a bitset of just that value."""
    word_index = f"{member_col} % {_PAGE_BITS} div {_WORD_BITS}"
    mask = f"shiftleft(1L, int({member_col} % {_WORD_BITS}))"
    words = [
        f"if({word_index} = {i}, {mask}, 0) AS {word}"
        for i, word in enumerate(_WORD_COLUMNS)
    ]
    return df.selectExpr("*", f"{member_col} div {_PAGE_BITS} AS page", *words).drop(
        member_col
    )


def union_by(bitsets_df: DataFrame, *group_cols: str) -> DataFrame:
    """Union the bitsets within each group."""
    return bitsets_df.groupBy(*group_cols, "page").agg(
        *(bit_or(word).alias(word) for word in _WORD_COLUMNS)
    )


def count_members(bitsets_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count the bitsets containing each ``member`` per group, omitting zero counts."""
    exploded_words = posexplode(array(*_WORD_COLUMNS)).alias("word_no", "word")
    bit_sums = ", ".join(f"sum(bit_get(word, {bit}))" for bit in range(_WORD_BITS))
    return (
        bitsets_df.select(*group_cols, "page", exploded_words)
        .filter("word != 0")
        .groupBy(*group_cols, "page", "word_no")
        .agg(expr(f"array({bit_sums})").alias("counts"))
        .select("*", posexplode("counts").alias("bit", "sets"))
        .filter("sets > 0")
        .selectExpr(
            *group_cols,
            f"page * {_PAGE_BITS} + word_no * {_WORD_BITS} + bit AS member",
            "sets",
        )
    )
