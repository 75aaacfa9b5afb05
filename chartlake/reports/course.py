"""Longitudinal reports on conditions.

The reports count cases and patients rather than rows, so reloading a bundle does not affect them.
Window functions run over rows pre-aggregated by day or month, so window partition size is bounded
by the date range regardless of how many rows a patient or code has.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    dayofmonth,
    explode,
    greatest,
    isnull,
    lead,
    least,
    lit,
    percentile,
    sequence,
    sort_array,
    stack,
    struct,
    when,
    zeroifnull,
)

from chartlake.functions.dates import month_number, month_start
from chartlake.models.conditions import deduplicate_cases, first_onsets


def _cases_with_onset(conditions: DataFrame) -> DataFrame:
    return deduplicate_cases(conditions).where(col("onset").isNotNull())


def duration_stats(conditions: DataFrame) -> DataFrame:
    """Return the mean, exact median, p90 and maximum duration in days of closed cases per code."""
    duration_days = datediff("abatement", "onset")
    histogram = (
        _cases_with_onset(conditions)
        .groupBy("condition_cd", when(duration_days >= 0, duration_days).alias("days"))
        .count()
    )
    days, count = col("days"), col("count")
    closed_cases = F.sum(when(days.isNotNull(), count))
    percentiles = percentile(days, [0.5, 0.9], count)
    return histogram.groupBy("condition_cd").agg(
        F.sum(count).alias("cases"),
        zeroifnull(closed_cases).alias("closed_cases"),
        (F.sum(days * count) / closed_cases).alias("mean_days"),
        percentiles[0].alias("median_days"),
        percentiles[1].alias("p90_days"),
        F.max(days).alias("max_days"),
    )


def monthly_new_patients(conditions: DataFrame) -> DataFrame:
    """Count newly affected patients per code and month, with running and trailing 12-month sums."""
    monthly_counts = (
        first_onsets(conditions.where(col("onset_dttm").isNotNull()))
        .groupBy("condition_cd", month_number("first_onset").alias("month"))
        .agg(F.count("*").alias("new_patients"))
    )
    code_window = Window.partitionBy("condition_cd").orderBy("month")
    return monthly_counts.select(
        "condition_cd",
        month_start(col("month")).alias("onset_month"),
        "new_patients",
        F.sum("new_patients").over(code_window).alias("running_patients"),
        F.sum("new_patients")
        .over(code_window.rangeBetween(-11, 0))
        .alias("trailing_12_months"),
    )


def active_by_month(
    conditions: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count active cases and patients per code on the first day of each month in a period.

    To avoid exploding each case into one row per month, a case emits a +1 delta at its start and
    a -1 delta at its end. Running sums of the deltas, per patient and then per code, give the counts.
    """

    def ceil_to_month(date_column: str) -> Column:
        return month_number(date_column) + (dayofmonth(date_column) > 1).cast("int")

    start = greatest(ceil_to_month("onset"), month_number(lit(first_month)))
    stop = least(ceil_to_month("abatement"), month_number(lit(last_month)) + 1)
    deltas = stack(lit(2), start, lit(1), stop, lit(-1)).alias("month", "step")
    patient_deltas = (
        _cases_with_onset(conditions)
        .where(start < stop)
        .select("condition_cd", "patient_id", deltas)
        .groupBy("condition_cd", "patient_id", "month")
        .agg(F.sum("step").alias("step"))
    )

    open_cases = F.sum("step").over(
        Window.partitionBy("condition_cd", "patient_id").orderBy("month")
    )
    prev_open_cases = open_cases - col("step")
    code_deltas = (
        patient_deltas.withColumn(
            "turn", (open_cases > 0).cast("int") - (prev_open_cases > 0).cast("int")
        )
        .groupBy("condition_cd", "month")
        .agg(F.sum("step").alias("step"), F.sum("turn").alias("turn"))
    )

    code_window = Window.partitionBy("condition_cd").orderBy("month")
    active_counts = code_deltas.withColumns(
        {
            "active_cases": F.sum("step").over(code_window),
            "active_patients": F.sum("turn").over(code_window),
            "until": lead("month").over(code_window) - 1,
        }
    )
    return (
        active_counts.where(col("active_cases") > 0)
        .withColumn("report_month", explode(sequence("month", "until")))
        .select(
            month_start(col("report_month")).alias("report_day"),
            "condition_cd",
            "active_cases",
            "active_patients",
        )
    )


def episodes(conditions: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Merge cases at most ``max_gap_days`` apart into episodes, per patient and code."""
    keys = ["patient_id", "condition_cd"]
    daily_cases = (
        _cases_with_onset(conditions)
        .groupBy(*keys, "onset")
        .agg(
            F.max(greatest("onset", "abatement")).alias("end"),
            F.count("*").alias("cases"),
        )
    )
    onset_window = Window.partitionBy(*keys).orderBy("onset")
    prev_max_end = F.max("end").over(
        onset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_episode = datediff("onset", prev_max_end) <= max_gap_days
    return (
        daily_cases.withColumn("opens", when(continues_episode, 0).otherwise(1))
        .withColumn("episode_no", F.sum("opens").over(onset_window).cast("int"))
        .groupBy(*keys, "episode_no")
        .agg(
            F.min("onset").alias("episode_start"),
            F.max("end").alias("episode_end"),
            F.sum("cases").alias("cases"),
        )
    )


def timelines(conditions: DataFrame) -> DataFrame:
    """Build an array per patient with one element per code, sorted by first onset, nulls last."""
    per_code = (
        deduplicate_cases(conditions)
        .groupBy("patient_id", "condition_cd")
        .agg(
            F.min("onset").alias("first_onset"),
            F.max("onset").alias("last_onset"),
            F.count("*").alias("cases"),
        )
    )
    element = struct("condition_cd", "first_onset", "last_onset", "cases").alias(
        "element"
    )
    sortable_entry = struct(isnull("first_onset"), "first_onset", element)
    sorted_entries = sort_array(collect_list(sortable_entry))
    return per_code.groupBy("patient_id").agg(
        F.count("*").cast("int").alias("code_count"),
        sorted_entries["element"].alias("timeline"),
    )
