"""Ordered computations within groups of any size.

A window puts each group into one task. That is the fastest plan while groups are short, and a bottleneck
once one track, trip or user holds much of the data. ``Sequences`` measures the groups first. Short ones get
a plain window. Long ones are cut into pieces along their order, each piece gets its own window, and one
summary row per piece carries values and totals across the cuts. Both ways give the same result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tracklore.operators.picks import keep_first
from tracklore.session import get_max_group_rows
from tracklore.sources.scratch import materialize

# Up to this many long groups are named in a filter that reaches the scan. More are joined from a table.
MAX_NAMED_GROUPS = 5_000

_CHUNK_COLUMN = "_piece"


def oversized_group_condition(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """A condition that holds at least for the groups too large for one task; ``None`` if there are none."""
    long = (
        rows.groupBy(*keys)
        .count()
        .filter(F.col("count") > get_max_group_rows(rows.sparkSession))
    )
    found = long.take(MAX_NAMED_GROUPS + 1)
    if not found:
        return None
    if len(found) > MAX_NAMED_GROUPS:
        # As neither side can be null, the condition and its negation become plain semi and anti joins.
        hashes = materialize(long.select(F.xxhash64(*keys).alias("hash")))
        return F.xxhash64(*keys).isin(hashes.select(F.coalesce("hash", F.lit(0))))
    return reduce(
        and_, (F.col(key).isin([group[key] for group in found]) for key in keys)
    )


@dataclass(frozen=True, eq=False)
class Sequences:
    """Rows grouped by ``keys``, which are never null, and totally ordered by ``order``.

    ``piece`` says where long groups are cut; it must never decrease along the order. One measurement serves
    every table derived from the measured one that has no more rows per group.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    piece: Column
    is_long: Column | None
    backwards: bool = False

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str], piece: Column
    ) -> "Sequences":
        """Measure the groups of ``rows``, which takes one scan of the key columns."""
        return cls(
            tuple(keys), tuple(order), piece, oversized_group_condition(rows, keys)
        )

    def reversed(self) -> "Sequences":
        """The same groups from last row to first, so that ``look_back`` looks ahead."""
        return replace(self, backwards=not self.backwards)

    def gather(self, rows: DataFrame, tasks: int) -> DataFrame:
        """Deal the short groups over so many tasks, where they stay for all following steps."""
        short = self._short(rows).repartition(tasks, *self.keys)
        return short if self.is_long is None else self._reunite(short, rows)

    def drop_repeats(self, rows: DataFrame, tie_break: str) -> DataFrame:
        """Make a single order column total: of equal values keep the lowest ``tie_break``, and of nulls none.

        Short groups are sorted once for this and all following steps. In a long group the repeats themselves
        may be the bulk, so there they are thinned out before they are shuffled.
        """
        (order,) = self.order
        before = F.lag(order).over(
            Window.partitionBy(*self.keys).orderBy(order, tie_break)
        )
        flagged = self._short(rows).withColumn(
            "_repeats", before.eqNullSafe(F.col(order))
        )
        short = flagged.filter("NOT _repeats").drop("_repeats")
        if self.is_long is None:
            return short
        long = keep_first(
            rows.filter(F.isnotnull(order)), [*self.keys, order], [tie_break]
        )
        return self._reunite(short, long)

    def look_back(
        self,
        rows: DataFrame,
        previous: Mapping[str, Column] | None = None,
        totals: Mapping[str, Column] | None = None,
        position: str | None = None,
    ) -> DataFrame:
        """Add columns that describe the earlier rows of each row's group.

        ``previous`` gives the last non-null value of each expression, ``totals`` its sum (0 on the first
        row), and ``position`` names a column that counts the earlier rows.
        """
        previous, totals = dict(previous or {}), dict(totals or {})
        whole_group = self._window(self.keys, self.order)
        short = self._short(rows).withColumns(
            _preceding_row_columns(whole_group, previous, totals, position)
        )
        if self.is_long is None:
            return short

        pieces = [*self.keys, _CHUNK_COLUMN]
        cut = materialize(
            rows.filter(self.is_long).withColumn(_CHUNK_COLUMN, self.piece)
        )
        within = cut.withColumns(
            _preceding_row_columns(
                self._window(pieces, self.order), previous, totals, position
            )
        )
        if position:
            totals[position] = F.lit(1)
        combined = {
            name: F.coalesce(name, _carry_column_name(name)) for name in previous
        }
        combined |= {
            name: F.col(name) + F.coalesce(_carry_column_name(name), F.lit(0))
            for name in totals
        }
        long = within.join(
            self._carry(cut, previous, totals), pieces, "left"
        ).withColumns(combined)
        return self._reunite(short, long.select(short.columns))

    def number_runs(self, rows: DataFrame, starts_run: Column, name: str) -> DataFrame:
        """Add a column that counts the rows so far, this one included, for which ``starts_run`` holds."""
        flagged = rows.withColumn("_starts_run", F.when(starts_run, 1).otherwise(0))
        counted = self.look_back(flagged, totals={name: F.col("_starts_run")})
        return counted.withColumn(name, F.col(name) + F.col("_starts_run")).drop(
            "_starts_run"
        )

    def to_lists(
        self, rows: DataFrame, value: Column, name: str, keep: Sequence[str] = ()
    ) -> DataFrame:
        """One row per group with its values in order, for results that are themselves lists.

        ``keep`` names further columns that are constant within a group. Long groups are sorted piece by
        piece, so that their last task only strings the pieces together.
        """
        keys = [*self.keys, *keep]
        values = collect_ordered_list(value, self.order).alias(name)
        if self.is_long is None:
            return rows.groupBy(keys).agg(values)
        pieces = (
            rows.withColumn(_CHUNK_COLUMN, F.when(self.is_long, self.piece))
            .groupBy(*keys, _CHUNK_COLUMN)
            .agg(values)
        )
        return pieces.groupBy(keys).agg(
            F.flatten(collect_ordered_list(F.col(name), [_CHUNK_COLUMN])).alias(name)
        )

    def _short(self, rows: DataFrame) -> DataFrame:
        return rows if self.is_long is None else rows.filter(~self.is_long)

    def _reunite(self, short: DataFrame, long: DataFrame) -> DataFrame:
        """Each side states its condition, so the next split drops the other side and keeps the partitioning."""
        return short.filter(~self.is_long).unionByName(long.filter(self.is_long))

    def _window(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(
            *map(F.desc if self.backwards else F.asc, order)
        )

    def _carry(
        self, cut: DataFrame, previous: dict[str, Column], totals: dict[str, Column]
    ) -> DataFrame:
        """Per piece, the last values and the totals of all pieces before it."""
        last = F.min_by if self.backwards else F.max_by
        order = F.struct(*self.order)
        summaries = cut.groupBy(*self.keys, _CHUNK_COLUMN).agg(
            *(
                last(value, F.when(value.isNotNull(), order)).alias(name)
                for name, value in previous.items()
            ),
            *(F.sum(value).alias(name) for name, value in totals.items()),
        )
        earlier = _preceding_row_columns(
            self._window(self.keys, [_CHUNK_COLUMN]),
            {_carry_column_name(name): F.col(name) for name in previous},
            {_carry_column_name(name): F.col(name) for name in totals},
        )
        return summaries.withColumns(earlier).select(
            *self.keys, _CHUNK_COLUMN, *earlier
        )


def collect_ordered_list(value: Column, order: Sequence[str]) -> Column:
    """Aggregate a group's values into a list sorted by the ``order`` columns."""
    return F.sort_array(F.collect_list(F.struct(*order, value.alias("_value"))))[
        "_value"
    ]


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _preceding_row_columns(
    window: WindowSpec,
    previous: dict[str, Column],
    totals: dict[str, Column],
    position: str | None = None,
) -> dict[str, Column]:
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    columns = {
        name: F.last(value, ignorenulls=True).over(before)
        for name, value in previous.items()
    }
    columns |= {
        name: F.coalesce(F.sum(value).over(before), F.lit(0))
        for name, value in totals.items()
    }
    if position:
        columns[position] = F.count(F.lit(1)).over(before)
    return columns
