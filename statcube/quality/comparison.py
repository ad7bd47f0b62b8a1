"""Checks that compare two relations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from statcube.functions.columns import ColumnOrName, as_column, quoted
from statcube.operators.relations import column_names, union_all_by_name


class Comparison:
    """Compare two relations stored in a single DataFrame with a left/right flag on each row.

    Every check is a single aggregation instead of a join. This allows partial aggregation before
    the shuffle, treats nulls as equal, and scans a table only once when both sides come from it.
    """

    def __init__(self, rows: DataFrame, is_left: ColumnOrName) -> None:
        self._rows = rows
        self._is_left = as_column(is_left)

    @classmethod
    def of(cls, left_df: DataFrame, right_df: DataFrame) -> Comparison:
        """Create a comparison from two DataFrames, matching their columns by name."""
        left_df = left_df.withColumn("_is_left", F.lit(True))
        return cls(
            union_all_by_name([left_df, right_df.withColumn("_is_left", F.lit(False))]),
            "_is_left",
        )

    def counts(self, group_by: Sequence[ColumnOrName] = ()) -> DataFrame:
        """Return the `left_rows` and `right_rows` counts for each group present on either side."""
        return self._rows.groupBy(*group_by).agg(
            F.count_if(self._is_left).alias("left_rows"),
            F.count_if(~self._is_left).alias("right_rows"),
        )

    def equal_rowcount(self, group_by: Sequence[ColumnOrName] = ()) -> DataFrame:
        """Return groups whose left and right row counts differ."""
        return self.counts(group_by).filter(F.col("left_rows") != F.col("right_rows"))

    def equal_cardinality(self, column: ColumnOrName) -> DataFrame:
        """Return column values whose frequency differs between the two sides."""
        return self.equal_rowcount([column])

    def fewer_rows(self, group_by: Sequence[ColumnOrName] = ()) -> DataFrame:
        """Return groups where the left row count is not strictly less than the right."""
        return self.counts(group_by).filter(F.col("left_rows") >= F.col("right_rows"))

    def equality(
        self,
        columns: Sequence[str] | None = None,
        exclude: Sequence[str] = (),
        precision: int | None = None,
        count_repeats: bool = False,
    ) -> DataFrame:
        """Return distinct rows found on only one side, or with unequal counts if `count_repeats`.

        Compares `columns` if given, otherwise all columns except `exclude`. Fractional columns
        are first rounded to `precision` decimal places.
        """
        if columns is not None and exclude:
            raise ValueError("give either columns or exclude, not both")
        compare_cols = columns or column_names(self._rows, [*exclude, "_is_left"])
        compare_exprs = [self._rounded(name, precision) for name in compare_cols]
        if count_repeats:
            return self.equal_rowcount(compare_exprs)
        return self.counts(compare_exprs).filter(
            F.least("left_rows", "right_rows") == 0
        )

    def _rounded(self, name: str, precision: int | None) -> Column:
        column = F.col(quoted(name))
        if precision is None or not isinstance(
            self._rows.schema[name].dataType, FractionalType
        ):
            return column
        return F.round(column, precision).alias(name)


def compare_column_sets(actual_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Return the differences between two column listings, labelled `missing` or `unexpected`.

    Rows are compared on the columns of `expected_df`.
    """
    diff_df = Comparison.of(actual_df, expected_df).equality(expected_df.columns)
    problem = F.when(F.col("left_rows") == 0, "missing").otherwise("unexpected")
    return diff_df.select(*expected_df.columns, problem.alias("problem"))
