"""Per-group quantiles computed without collecting a group's values into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.ordered import WindowFrame, window_sum, with_window_aggregates

# An estimate's rank error is at most the group size divided by this value.
SKETCH_ACCURACY = 2_000


def approximate_quantiles(value: Column | str, **probabilities: float) -> list[Column]:
    """Return one quantile aggregate per named probability, all computed from a single sketch.

    Each estimate is an actual value from the group, with no interpolation.
    """
    estimates = F.percentile_approx(
        value, list(probabilities.values()), SKETCH_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def exact_median(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute the exact ``median`` per key from a histogram, plus any ``extra_aggs`` over its rows.

    ``histogram_df`` has one row per key and ``value_col``, with its frequency in ``weight_col``.
    Null values are ignored. For an even count, the median is the mean of the two middle values.
    """
    frequency = F.when(F.isnotnull(value_col), F.col(weight_col)).otherwise(0)
    cumulative_df = with_window_aggregates(
        histogram_df,
        keys,
        [value_col],
        below=window_sum(frequency),
        size=window_sum(frequency, WindowFrame.ALL),
    )
    count_below, total = F.col("below"), F.col("size")
    is_median_bin = (
        (frequency > 0)
        & (2 * count_below <= total)
        & (total <= 2 * (count_below + frequency))
    )
    return cumulative_df.groupBy(*keys).agg(
        *extra_aggs, F.avg(F.when(is_median_bin, F.col(value_col))).alias("median")
    )
