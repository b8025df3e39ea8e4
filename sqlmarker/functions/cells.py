"""Rendering result rows as text cells, so results of any schema can be compared.

A result becomes rows of `cells array<string>`: every column cast to text in
label order, NULL kept as a NULL element.  Integers print as digits, decimals
with their full scale (18.0200), timestamps as yyyy-MM-dd HH:mm:ss with a
fraction only when it is not zero.  Columns are renamed by position first, as
result labels may repeat.  Text with a non-default collation is cast back to
plain text so it compares by its bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cells_column(df: DataFrame) -> Column:
    positional = [f"_c{i}" for i in range(len(df.columns))]
    return F.array(*[F.col(name).cast("string") for name in positional])


def stringify_rows(df: DataFrame) -> DataFrame:
    """One `cells` column holding each row's values as text, in label order."""
    renamed = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return renamed.select(cells_column(renamed).alias("cells"))
