"""Approximate reports built from fixed-size, mergeable sketches to avoid shuffling raw rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    datediff,
    expr,
    flatten,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
    year,
)

from chartlake.functions.dates import utc_day
from chartlake.functions.projection import JsonNode
from chartlake.models.bundles import bundle_rows, is_condition, is_patient
from chartlake.models.conditions import condition_entries, first_onsets, explode_codings
from chartlake.models.patient_fields import SCALAR_FIELDS
from chartlake.operators.flatten import explode_array

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# Top-k sketches are partially merged in this many tasks before a single task combines the results.
_MERGE_FAN_IN = 256


def build_yearly_patient_sketches(bronze: DataFrame) -> DataFrame:
    """Return the exact row count and a patient HyperLogLog ``sketch`` by code and UTC load year."""
    codings = explode_codings(condition_entries(bronze, ["condition_cd"]))
    return (
        codings.dropna(subset=["patient_id", "condition_cd"])
        .groupBy("condition_cd", year(utc_day("loaded_at")).alias("load_year"))
        .agg(
            count("*").alias("condition_rows"),
            hll_sketch_agg(xxhash64("patient_id"), _HLL_PRECISION).alias("sketch"),
        )
    )


def estimate_patient_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct patients per code and year, and per code (null year)."""
    code_col, year_col = "condition_cd", "load_year"
    return sketches.groupingSets(
        [(code_col, year_col), (code_col,)], code_col, year_col
    ).agg(
        F.sum("condition_rows").alias("condition_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_patients"),
    )


def estimate_onset_age_quartiles(
    records: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Estimate the quartiles of patient age at first onset, in days, for each code."""
    birth_dates = records.groupBy("patient_id").agg(
        F.min("patient_birth_dt").alias("birth")
    )
    age_days = datediff("first_onset", "birth")
    quartiles = percentile_approx(age_days, [0.25, 0.5, 0.75], _QUANTILE_ACCURACY)
    return (
        first_onsets(conditions)
        .join(birth_dates, "patient_id")
        .where(age_days >= 0)
        .groupBy("condition_cd")
        .agg(
            count("*").alias("patients"),
            quartiles[0].alias("p25_days"),
            quartiles[1].alias("p50_days"),
            quartiles[2].alias("p75_days"),
        )
    )


def common_city_conditions(bronze: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Return the (city, description) pairs with an estimated frequency of at least ``1 / one_in``.

    The city comes from each bundle's first Patient entry, which avoids a join. The sketch never
    undercounts, and overcounts by less than half the threshold: every pair that meets the
    threshold is returned, and no pair below half of it is.
    """

    def extract_descriptions(entries: JsonNode) -> Column:
        entry_descriptions = entries.where(is_condition).map(
            lambda entry: entry["resource"]["code"]["coding"].map(
                lambda coding: coding["display"].upper()
            )
        )
        return flatten(array_compact(entry_descriptions))

    fields = {
        "city": lambda entries: SCALAR_FIELDS["patient_city"](
            entries.where(is_patient)[0]
        ),
        "descriptions": extract_descriptions,
    }
    exploded_df = explode_array(
        bundle_rows(bronze, fields), "descriptions", "row_pos", "description"
    )
    max_items_tracked = 10 * one_in
    pair_expr = "to_json(array(city, description))"
    sketch_df = (
        exploded_df.dropna(subset=["city", "description"])
        .groupBy(spark_partition_id() % _MERGE_FAN_IN)
        .agg(
            expr(f"approx_top_k_accumulate({pair_expr}, {max_items_tracked})").alias(
                "summary"
            ),
            count("*").alias("rows"),
        )
        # The combine fails on empty input; grouping by a constant key skips it in that case.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(summary, {max_items_tracked})").alias(
                "summary"
            ),
            F.sum("rows").alias("total_rows"),
        )
    )
    parsed_pair = from_json("item", "array<string>")
    return (
        sketch_df.selectExpr(
            f"inline(approx_top_k_estimate(summary, {2 * one_in}))", "total_rows"
        )
        .where(col("count") * one_in >= col("total_rows"))
        .select(
            parsed_pair[0].alias("patient_city"),
            parsed_pair[1].alias("condition_desc"),
            col("count").alias("approx_count"),
            "total_rows",
        )
    )
