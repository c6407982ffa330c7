"""Equi-join that splits hot keys instead of sending each to one task.

A hash join makes all pairs of a key in one task. When one key makes a large share of
them (a wholesale customer, a bot reviewer), that task becomes the whole job. So the
pairs of every key are counted first, which map-side combining keeps cheap, and a key
with more pairs than one task should make is dealt over a grid of cells: each left row
belongs to one row of the grid and each right row to one column, and every pair meets in
exactly one cell. Rows are dealt by their content and their input partition, so that equal rows part
and a retried task deals the same way. Keys never matched are dealt over cells as well.

Only the heaviest keys get a grid, so the list of them is small and both sides look it up without
a shuffle. Any other key makes at most one in ``MOST_GRIDS`` of all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_GRIDS = 10_000
_KEY = "__join_key"
_ROWS, _COLUMNS = "__grid_rows", "__grid_columns"
_ROW, _COLUMN = "__grid_row", "__grid_column"
_FOUND, _PART = "__right_present", "__input_partition"


def key_grids(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column,
              pairs_per_task: int) -> DataFrame:
    """Grid size (``__grid_rows`` x ``__grid_columns``) of every key that needs more than one cell.

    The sides share the split in proportion to their rows, which copies the fewest rows.
    """
    def counts(df: DataFrame, key: Column, name: str) -> DataFrame:
        keys = df.select(key.alias(_KEY)).where(F.col(_KEY).isNotNull())
        return keys.groupBy(_KEY).agg(F.count(F.lit(1)).cast("double").alias(name))

    n_left, n_right, cells = F.coalesce("n_left", F.lit(0.0)), F.coalesce("n_right", F.lit(0.0)), F.col("cells")
    rows = (F.when(n_right == 0, cells).when(n_left == 0, 1)
            .otherwise(F.least(cells, F.greatest(F.lit(1), F.round(F.sqrt(cells * n_left / n_right))))))
    return (counts(left, left_key, "n_left").join(counts(right, right_key, "n_right"), _KEY, "full")
            .withColumn("cells", F.ceil(F.greatest(n_left * n_right, n_left, n_right) / pairs_per_task))
            .where(cells > 1).orderBy(F.desc("cells")).limit(MOST_GRIDS)
            .withColumn(_ROWS, rows.cast("int"))
            .select(_KEY, _ROWS, F.ceil(cells / F.col(_ROWS)).cast("int").alias(_COLUMNS)))


def _dealt(df: DataFrame, key: Column, grids: DataFrame, own: tuple[str, str],
           other: tuple[str, str]) -> DataFrame:
    """Rows with their key and cells: one place on the side's own axis, every place on the other."""
    (size, place), (other_size, other_place) = own, other
    keyed = df.select("*", key.alias(_KEY), F.spark_partition_id().alias(_PART)).join(F.broadcast(grids), _KEY, "left")
    # Rows without a key match nothing, so they may go anywhere.
    mine = (F.when(F.col(_KEY).isNull(), F.col(_PART))
            .when(F.col(size) > 1, F.pmod(F.xxhash64(_PART, *[df[c] for c in df.columns]), size)).otherwise(0))
    places = F.when(F.col(other_size) > 1, F.sequence(F.lit(0), F.col(other_size) - 1)).otherwise(F.array(F.lit(0)))
    return keyed.withColumn(place, mine).withColumn(other_place, F.explode(places)).drop(_PART, size)


def skew_safe_join(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column,
                   how: str = "inner", pairs_per_task: int = 2_000_000) -> DataFrame:
    """Equi-join ``left`` and ``right`` on ``left_key == right_key`` (``inner`` or ``left``).

    NULL keys never match. Output columns: all of ``left``, then all of ``right``.
    The result equals a plain join row for row; only the task layout differs.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    shared = set(left.columns) & set(right.columns)
    if shared:
        raise ValueError(f"both sides carry columns {sorted(shared)}; rename one side first")
    grids = key_grids(left, right, left_key, right_key, pairs_per_task)
    rows, columns = (_ROWS, _ROW), (_COLUMNS, _COLUMN)
    dealt_left = _dealt(left, left_key, grids, rows, columns)
    dealt_right = _dealt(right, right_key, grids, columns, rows).drop(_ROWS).withColumn(_FOUND, F.lit(True))
    names = (_KEY, _ROW, _COLUMN)
    for name in names:
        dealt_right = dealt_right.withColumnRenamed(name, f"{name}_right")
    same_cell = [F.col(name) == F.col(f"{name}_right") for name in names]
    joined = dealt_left.join(dealt_right, same_cell, how)
    if how == "left":
        # Only keys with matches have several columns; a copy whose cell holds none is no unmatched row.
        joined = joined.where((F.coalesce(_COLUMNS, F.lit(1)) == 1) | F.col(_FOUND).isNotNull())
    return joined.select(*left.columns, *right.columns)
