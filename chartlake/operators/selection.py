"""Filter wide rows by id without shuffling the rows themselves."""

from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, percentile_approx

from chartlake.workspace import materialize

MAX_BROADCAST_IDS = 4_000_000


def filter_by_id_chunks(rows: DataFrame, kept: DataFrame) -> list[DataFrame]:
    """Return the rows whose integer id is in ``kept``, split into disjoint chunks.

    ``kept`` must be a materialized single-column table. Each chunk filters one id range with a
    broadcast join of bounded size, so the chunks must be computed sequentially. If it takes fewer
    chunks, the excluded ids are broadcast and anti-joined instead.
    """
    (key,) = kept.columns
    ids_df, id_count, join_type = kept, kept.count(), "left_semi"
    if id_count > MAX_BROADCAST_IDS:
        excluded_ids_df = materialize(rows.select(key).join(kept, key, "left_anti"))
        if (excluded_count := excluded_ids_df.count()) < id_count:
            ids_df, id_count, join_type = excluded_ids_df, excluded_count, "left_anti"

    split_points, num_chunks = [], ceil(id_count / MAX_BROADCAST_IDS)
    if num_chunks > 1:
        quantiles = [index / num_chunks for index in range(1, num_chunks)]
        (split_points,) = ids_df.agg(
            percentile_approx(key, quantiles, 100 * num_chunks)
        ).first()

    def build_range_filter(low: int | None, high: int | None) -> Column:
        is_above_low = lit(True) if low is None else col(key) > low
        return is_above_low if high is None else is_above_low & (col(key) <= high)

    range_filters = [
        build_range_filter(*bounds) for bounds in pairwise([None, *split_points, None])
    ]
    return [
        rows.where(in_range)
        .join(broadcast(ids_df.where(in_range)), key, join_type)
        .select(*rows.columns)
        for in_range in range_filters
    ]
