"""Workbook cells as a table.

A workbook arrives as cells ``(src_file, sheet, row_no, col_no, cell)`` holding each cell's
display text. Rows are rebuilt by grouping on (src_file, sheet, row_no); a row's cells are
few, so the per-row groups stay tiny however many workbooks there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.sources.tables import ASSIGNMENT_FIELDS

ROW = ["src_file", "sheet", "row_no"]


def rows_by_column(
    cells: DataFrame, names: Sequence[str] = ASSIGNMENT_FIELDS, header_row: int = 0
) -> DataFrame:
    """One row per sheet row below the header, cells bound by column number.

    Column ``i`` binds to ``names[i]``; an absent cell is ``''``. Text is kept exactly, and
    empty cells do not shift later columns. Sheets never overwrite each other.
    """
    body = cells.where(F.col("row_no") != header_row)
    picks = [
        F.coalesce(F.max(F.when(F.col("col_no") == i, F.col("cell"))), F.lit("")).alias(n)
        for i, n in enumerate(names)
    ]
    return body.groupBy(*ROW).agg(*picks)


def row_lines(cells: DataFrame) -> DataFrame:
    """Each sheet row as one text line: its non-empty cells in column order, each followed
    by one space. A row whose cells are all empty gives ``''``.
    """
    grouped = cells.groupBy(*ROW).agg(
        F.array_sort(
            F.collect_list(F.when(F.col("cell") != "", F.struct("col_no", "cell")))
        ).alias("__cells")
    )
    line = F.array_join(F.transform("__cells", lambda c: F.concat(c["cell"], F.lit(" "))), "")
    return grouped.select(*ROW, line.alias("line"))
