"""Test approximations against exact results, and ML models against held-out data or a baseline."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, replace, when

from chartlake.analytics import sketches
from chartlake.analytics.features import build_code_features
from chartlake.plans import analytics
from chartlake.sources.catalog import read_bundles
from tests.builders import (
    address,
    bronze_from_texts,
    bundle,
    bundle_row,
    condition,
    day,
    patient,
    write_tables,
)
from tests.compare import assert_same_rows, run_query, to_tuples


def test_patient_estimates_are_within_error_bound(spark, data_dir):
    exact = run_query(
        """
        SELECT condition_cd, year(make_timestamp(epoch_us(loaded_at))) AS load_year,
            count(*), count(DISTINCT patient_id)
        FROM codings
        WHERE patient_id IS NOT NULL AND condition_cd IS NOT NULL
        GROUP BY condition_cd, ROLLUP (load_year)
        """,
        data_dir,
    )
    rows = to_tuples(analytics.approx_patients_per_condition(spark, data_dir))
    assert_same_rows([row[:3] for row in rows], [row[:3] for row in exact])
    estimates = {row[:2]: row[3] for row in rows}
    assert all(
        abs(estimates[row[:2]] - row[3]) <= max(2, 0.05 * row[3]) for row in exact
    )


def test_patient_estimates_are_accurate_when_cardinality_exceeds_sketch_size(spark):
    text = replace(lit(bundle(condition("ID", "1"))), lit("ID"), col("id") % 60_000)
    timestamp = when(col("id") < 50_000, day(0)).otherwise(day(400))
    bronze = spark.range(90_000).withColumns(
        {
            "bundle_id": col("id"),
            "modified_at": timestamp,
            "loaded_at": timestamp,
            "json_string": text,
        }
    )
    rows = sketches.estimate_patient_counts(
        sketches.build_yearly_patient_sketches(bronze)
    ).collect()
    estimates = {row.load_year: row.approx_patients for row in rows}
    assert estimates == pytest.approx(
        {2024: 50_000, 2025: 40_000, None: 60_000}, rel=0.03
    )


def test_sketches_from_separate_loads_are_mergeable(spark, odd_dir):
    bronze = read_bundles(spark, odd_dir)
    even_sketches, odd_sketches = (
        sketches.build_yearly_patient_sketches(
            bronze.where(col("bundle_id") % 2 == parity)
        )
        for parity in (0, 1)
    )
    assert_same_rows(
        sketches.estimate_patient_counts(even_sketches.union(odd_sketches)),
        sketches.estimate_patient_counts(
            sketches.build_yearly_patient_sketches(bronze)
        ),
    )


def test_onset_age_quartiles_are_within_rank_error(spark, data_dir):
    query = """
        SELECT condition_cd, list_sort(list(first_onset - birth))
        FROM patient_codes
        JOIN (SELECT patient_id, min(birth) AS birth FROM records GROUP BY ALL) USING (patient_id)
        WHERE first_onset >= birth
        GROUP BY ALL
    """
    ages = dict(run_query(query, data_dir))
    rows = to_tuples(analytics.approx_onset_age_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in rows], [(code, len(ages[code])) for code in ages]
    )
    for code, count, *quartiles in rows:
        assert quartiles == sorted(quartiles)
        for quantile, age in zip((0.25, 0.5, 0.75), quartiles):
            ranks = range(
                bisect_left(ages[code], age) + 1, bisect_right(ages[code], age) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def assert_frequent_pairs_within_tolerance(
    result, exact: Counter, inverse_support: int
):
    rows, total = to_tuples(result), exact.total()
    counts = {(city, description): count for city, description, count, _ in rows}
    assert len(counts) == len(rows) and {row[3] for row in rows} == {total}
    assert all(
        pair in counts for pair in exact if exact[pair] * inverse_support >= total
    )
    for pair, count in counts.items():
        assert abs(count - exact[pair]) <= total / (2 * inverse_support) <= exact[pair]


def test_frequent_pairs_in_source_tables_are_within_tolerance(spark, data_dir):
    query = """
        SELECT city, condition_desc
        FROM codings JOIN (
            SELECT DISTINCT ON (bundle_id) bundle_id,
                upper(resource ->> '$.address[0].city') AS city
            FROM entries WHERE is_patient ORDER BY entry_pos
        ) USING (bundle_id)
        WHERE city IS NOT NULL AND condition_desc IS NOT NULL
    """
    result = analytics.approx_common_conditions_by_city(spark, data_dir)
    assert_frequent_pairs_within_tolerance(
        result, Counter(run_query(query, data_dir)), 1000
    )


def test_frequent_pairs_are_within_tolerance_beyond_sketch_capacity(like_a_cluster):
    rng = random.Random(4)
    code_lists = [
        [str(int(rng.paretovariate(0.15))) for _ in range(100)] for _ in range(200)
    ]
    texts = [
        bundle(patient("p", address=[address("A")]), condition("c", *codes))
        for codes in code_lists
    ]
    exact = Counter(("A", f"ACHE {code}") for codes in code_lists for code in codes)
    assert len(exact) > 5000
    bronze = bronze_from_texts(like_a_cluster, *texts).repartition(5)
    assert_frequent_pairs_within_tolerance(
        sketches.common_city_conditions(bronze, one_in=100), exact, 100
    )


def test_each_code_has_unique_feature_index(spark):
    pairs = spark.range(20_000).selectExpr("string(id % 2)", "string(id)")
    vectors, num_codes = build_code_features(pairs.toDF("patient_id", "condition_cd"))
    assert sorted(index for row in vectors.collect() for index in row.slots) == list(
        range(num_codes)
    )


@pytest.mark.parametrize(
    ("tables", "least"), [("sample_dir", 0.75), ("large_dir", 0.85)]
)
def test_mortality_model_exceeds_min_auc_on_held_out_patients(
    spark, request, tables, least
):
    source_dir = request.getfixturevalue(tables)
    rows = to_tuples(analytics.mortality_risk_model(spark, source_dir))
    query = """
        SELECT patient_id, count(death) > 0 FROM records
        WHERE patient_id[-1] IN ('0', '1', '2', '3') GROUP BY ALL
    """
    assert_same_rows([row[:2] for row in rows], run_query(query, source_dir))
    died, risk = (np.array([row[column] for row in rows]) for column in (1, 2))
    assert ((0 <= risk) & (risk <= 1)).all()
    roc_auc = (np.sign(risk[died][:, None] - risk[~died]).mean() + 1) / 2
    assert roc_auc > least


def test_held_out_labels_do_not_leak_into_risk_scores(spark, tmp_path_factory):
    def predict_risks(training, held_out_death):
        held_out = [
            bundle(
                patient("a0", deceasedDateTime=held_out_death), condition("c", "grave")
            ),
            bundle(patient("b1", birthDate="?", gender=None), condition("c", "unseen")),
            bundle(patient("c2")),
        ]
        rows = [
            bundle_row(bundle_id, text)
            for bundle_id, text in enumerate(training + held_out)
        ]
        source_dir = write_tables(tmp_path_factory.mktemp("mortality"), bundles=rows)
        return (
            analytics.mortality_risk_model(spark, source_dir)
            .orderBy("patient_id")
            .select("risk")
        )

    training = [
        bundle(patient(f"{index}-{code}", deceasedDateTime=death), condition("c", code))
        for index in range(10)
        for code, death in (("grave", "2020-01-01"), ("mild", None))
    ]
    risks_if_alive, risks_if_dead = (
        np.ravel(to_tuples(predict_risks(training, death)))
        for death in (None, "2020-01-01")
    )
    assert (
        np.allclose(risks_if_alive, risks_if_dead, atol=1e-6)
        and risks_if_alive[0] > risks_if_alive[1] > 0
    )
    assert to_tuples(predict_risks([], None)) == [(0.5,)] * 3


@pytest.mark.parametrize("data_dir", ["sample", "odd", "large"], indirect=True)
def test_segmentation_cost_is_below_single_cluster_baseline(spark, data_dir):
    query = "SELECT patient_id, list_sort(list(condition_cd)) FROM patient_codes GROUP BY ALL"
    codes = {
        patient_id: tuple(values) for patient_id, values in run_query(query, data_dir)
    }
    rows = to_tuples(analytics.patient_condition_segments(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in rows],
        [(patient_id, len(codes[patient_id])) for patient_id in codes],
    )

    segments = defaultdict(list)
    for patient_id, _, segment in rows:
        segments[segment].append(codes[patient_id])
    assert set(segments) <= set(range(8))
    assert sum(len(set(code_sets)) for code_sets in segments.values()) == len(
        set(codes.values())
    )

    def compute_inertia(code_sets) -> float:
        feature_sums = Counter()
        for code_set in code_sets:
            feature_sums.update(dict.fromkeys(code_set, len(code_set) ** -0.5))
        return len(code_sets) - sum(
            total**2 for total in feature_sums.values()
        ) / len(code_sets)

    assert sum(map(compute_inertia, segments.values())) <= 0.85 * compute_inertia(
        codes.values()
    )
