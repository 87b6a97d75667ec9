"""Exact cumulative and rolling aggregates over ordered groups of any size.

A standard window sorts each group in one task, which becomes a straggler when one player or season
holds a third of the table. Here, skewed groups are split into slices (see ``slicing``). Each slice is
windowed independently and then combined with a carry: a one-row aggregate of the preceding slices.
There are at most about ``MAX_SLICES`` carries, so they are broadcast and the rows are shuffled only
once. Without skewed groups, the plan is a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    greatest,
    lit,
    reverse,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
)

from moundline.operators.slicing import SLICE, GroupSizes, Slicing


def _add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by keys and ordered within each group. Methods add columns and can be chained.

    Values are expressions over the columns passed to ``of``. Null keys form their own group.

    >>> OrderedGroups.of(pitches, ["batter"], ["game_date", "pitch_id"]).numbered("nth").rows
    """

    _keys: tuple[str, ...]
    _order: tuple[Column, ...]
    _rows: DataFrame
    _hot_rows: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str | Column],
        base_df: DataFrame | None = None,
    ) -> OrderedGroups:
        """Group ``df`` by ``keys``. ``order_by`` sorts ascending with nulls first and must be unique within a group.

        Sampling and computing the carries rescan a few input columns. If ``df`` is a materialized table
        plus columns added by earlier groupings, pass that table as ``base_df`` to scan it instead.
        """
        order_by = tuple(
            col(column) if isinstance(column, str) else column for column in order_by
        )
        base_df = df if base_df is None else base_df
        sizes = GroupSizes.estimate(base_df, keys)
        slicing = Slicing.find(base_df, keys, order_by, sizes)
        if slicing is None:
            return cls(
                tuple(keys),
                order_by,
                sizes.spread(df, keys) if sizes.n_tasks else df,
                None,
            )
        # Without the explicit shuffle, input that is already partitioned by key would stay that way.
        repartitioned = sizes.spread(slicing.add_slice(df), [*keys, SLICE])
        return cls(
            tuple(keys),
            order_by,
            repartitioned,
            slicing.add_slice(base_df.filter(slicing.is_hot)),
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows with all columns added so far."""
        return self._rows.drop(SLICE)

    def numbered(self, name: str) -> OrderedGroups:
        """Add a 1-based row number within each group, as a bigint."""
        return self.running_sums({name: lit(1)})

    def running_sums(
        self, values: Mapping[str, Column], include_current: bool = True
    ) -> OrderedGroups:
        """Add the cumulative sum of each value within its group; null until the first non-null value."""
        return self._running(values, F.sum, _add, include_current)

    def running_maxima(
        self, values: Mapping[str, Column], include_current: bool = True
    ) -> OrderedGroups:
        """Add the cumulative maximum of each value within its group; null until the first non-null value."""
        return self._running(values, F.max, greatest, include_current)

    def trailing_sums(
        self, values: Mapping[str, Column], span: int, include_current: bool = True
    ) -> OrderedGroups:
        """Add the rolling sum of each non-null integer value over the group's last ``span`` rows; 0 for an empty frame.

        It is computed as the difference of two cumulative sums, so the cost does not depend on ``span``.
        """
        end = 0 if include_current else -1

        def sum_up_to(value: Column, offset: int) -> Column:
            return coalesce(F.sum(value).over(self._frame(offset)), lit(0))

        sums = {
            name: sum_up_to(value, end) - sum_up_to(value, end - span)
            for name, value in values.items()
        }
        if self._hot_rows is None:
            return replace(self, _rows=self._rows.withColumns(sums))

        def get_carry(name: str) -> Column:
            return coalesce(get(col("_carry")[name], col("_lacking") - 1), lit(0))

        n_missing_rows = greatest(span - sum_up_to(lit(1), end), lit(0)).cast("int")
        df = self._rows.withColumns({**sums, "_lacking": n_missing_rows})
        df = self._with_carry(df, self._trailing_carries(values, span))
        df = df.withColumns({name: col(name) + get_carry(name) for name in values})
        return replace(self, _rows=df.drop("_carry", "_lacking"))

    def _frame(self, end: int) -> WindowSpec:
        partition_cols = self._keys if self._hot_rows is None else (*self._keys, SLICE)
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*self._order)
            .rowsBetween(Window.unboundedPreceding, end)
        )

    def _earlier_slices(self, start: int = Window.unboundedPreceding) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy(SLICE).rowsBetween(start, -1)

    def _with_carry(self, df: DataFrame, carries: DataFrame) -> DataFrame:
        aliases = {name: f"_carry_{name}" for name in (SLICE, *self._keys)}
        carries = carries.select(*aliases, "_carry").withColumnsRenamed(aliases)
        join_condition = [
            col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
        ]
        return df.join(broadcast(carries), join_condition, "left").drop(
            *aliases.values()
        )

    def _running(
        self,
        values: Mapping[str, Column],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        include_current: bool,
    ) -> OrderedGroups:
        frame = self._frame(0 if include_current else -1)
        df = self._rows.withColumns(
            {name: aggregate(value).over(frame) for name, value in values.items()}
        )
        if self._hot_rows is None:
            return replace(self, _rows=df)

        slice_aggregates = self._hot_rows.groupBy(*self._keys, SLICE).agg(
            *(aggregate(value).alias(name) for name, value in values.items())
        )
        carry = struct(
            *(
                aggregate(col(name)).over(self._earlier_slices()).alias(name)
                for name in values
            )
        )
        df = self._with_carry(df, slice_aggregates.withColumn("_carry", carry))
        df = df.withColumns(
            {name: combine(col(name), col("_carry")[name]) for name in values}
        )
        return replace(self, _rows=df.drop("_carry"))

    def _trailing_carries(self, values: Mapping[str, Column], span: int) -> DataFrame:
        """Build an array per slice and value whose k-th entry is the sum over the k rows preceding the slice."""
        desc_window = Window.partitionBy(*self._keys, SLICE).orderBy(
            *(column.desc() for column in self._order)
        )
        slice_tails = (
            self._hot_rows.withColumn("_age", row_number().over(desc_window))
            .filter(col("_age") <= span)
            .withColumns(dict(values))
            .groupBy(*self._keys, SLICE)
            .agg(sort_array(collect_list(struct("_age", *values))).alias("_tail"))
        )
        # Slices are never empty, so the last ``span`` slices contain the last ``span`` rows.
        preceding_rows = flatten(
            reverse(collect_list("_tail").over(self._earlier_slices(-span)))
        )

        def build_prefix_sums(name: str) -> Column:
            def sum_latest(k: Column) -> Column:
                return F.aggregate(
                    F.slice("_before", 1, k),
                    lit(0).cast("bigint"),
                    lambda acc, row: acc + row[name],
                )

            return transform(sequence(lit(1), lit(span)), sum_latest).alias(name)

        lookback_df = slice_tails.withColumn(
            "_before", F.slice(preceding_rows, 1, span)
        )
        return lookback_df.withColumn("_carry", struct(*map(build_prefix_sums, values)))
