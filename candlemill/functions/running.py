"""Running aggregates with mergeable partial results, as required by sliced windows."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    first,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)


@dataclass(frozen=True)
class RunningAggregate(ABC):
    """A cumulative aggregate of ``value`` from the start of a series, or from its end if ``backward`` is set.

    Nulls are skipped.
    """

    value: Column
    backward: bool = False

    @staticmethod
    @abstractmethod
    def aggregate(value: Column) -> Column:
        """Aggregate a group of values."""

    @staticmethod
    @abstractmethod
    def merge(left: Column, right: Column) -> Column:
        """Merge two partial aggregates, either of which may be empty."""

    def over(self, window: WindowSpec) -> Column:
        """Aggregate the values over a window."""
        return self.aggregate(self.value).over(window)

    def pooled(self, partial_agg: Column, window: WindowSpec) -> Column:
        """Merge the partial aggregates over a window whose frame starts at the first row of its partition."""
        return self.aggregate(partial_agg).over(window)


class RunningSum(RunningAggregate):
    aggregate = staticmethod(F.sum)

    @staticmethod
    def merge(left: Column, right: Column) -> Column:
        return coalesce(left + right, left, right)


class RunningMax(RunningAggregate):
    aggregate = staticmethod(F.max)
    merge = staticmethod(greatest)


class RunningMin(RunningAggregate):
    aggregate = staticmethod(F.min)
    merge = staticmethod(least)


_MOMENTS = {
    "count": F.count,
    "mean": avg,
    "variance": var_pop,
    "low": F.min,
    "high": F.max,
}


class RunningMoments(RunningAggregate):
    """A struct of the values' ``count``, ``mean``, population ``variance``, ``low`` and ``high``.

    Partial aggregates are merged using the differences between their means (Chan, Golub and LeVeque, 1979) rather
    than raw sums of squares, so the variance stays numerically stable for large prices that vary little.
    """

    @staticmethod
    def aggregate(value: Column) -> Column:
        return _build_moments_struct(
            *(agg_func(value) for agg_func in _MOMENTS.values())
        )

    @staticmethod
    def merge(left: Column, right: Column) -> Column:
        count = left["count"] + right["count"]
        delta = right["mean"] - left["mean"]
        right_weight = try_divide(right["count"], count)
        merged = _build_moments_struct(
            count,
            left["mean"] + right_weight * delta,
            (1 - right_weight) * (left["variance"] + right_weight * delta * delta)
            + right_weight * right["variance"],
            least(left["low"], right["low"]),
            greatest(left["high"], right["high"]),
        )
        return (
            when(left["mean"].isNull(), right)
            .when(right["mean"].isNull(), left)
            .otherwise(merged)
        )

    def over(self, window: WindowSpec) -> Column:
        return _build_moments_struct(
            *(agg_func(self.value).over(window) for agg_func in _MOMENTS.values())
        )

    def pooled(self, partial_agg: Column, window: WindowSpec) -> Column:
        count = F.sum(partial_agg["count"]).over(window)

        def weighted_mean(value: Column) -> Column:
            return try_divide(F.sum(partial_agg["count"] * value).over(window), count)

        reference_mean = first(partial_agg["mean"], ignorenulls=True).over(window)
        delta = partial_agg["mean"] - reference_mean
        mean_delta = weighted_mean(delta)
        variance = greatest(
            weighted_mean(partial_agg["variance"] + delta * delta)
            - mean_delta * mean_delta,
            lit(0.0),
        )
        low = F.min(partial_agg["low"]).over(window)
        high = F.max(partial_agg["high"]).over(window)
        return _build_moments_struct(
            count, reference_mean + mean_delta, variance, low, high
        )


def _build_moments_struct(*values: Column) -> Column:
    return struct(
        *(value.alias(name) for name, value in zip(_MOMENTS, values, strict=True))
    )
