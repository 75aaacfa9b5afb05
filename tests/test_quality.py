"""Test side effects and edge cases of the data quality jobs."""

import json

import pytest
from pyspark.sql.functions import coalesce, col, to_json, try_variant_get, when

from chartlake.models.entries import resource_entries
from chartlake.plans import quality
from chartlake.quality.dates import InvalidDates
from chartlake.quality.shapes import infer_schemas, path_census
from chartlake.sources.catalog import read_bundles
from chartlake.sources.tables import Table
from tests.builders import bronze_from_texts, bundle
from tests.compare import assert_same_rows, run_query, run_job_sql


def test_strict_date_validation_raises_after_quarantining(
    spark, odd_dir, empty_dir, tmp_path
):
    with pytest.raises(InvalidDates):
        quality.date_cast_failures(spark, odd_dir, str(tmp_path), strict=True)
    assert_same_rows(
        Table(spark, str(tmp_path)).read(), run_job_sql("date_cast_failures", odd_dir)
    )
    assert quality.date_cast_failures(spark, empty_dir, strict=True).isEmpty()


def test_orphan_condition_rows_are_quarantined(spark, odd_dir, tmp_path):
    quality.relationship_check(spark, odd_dir, str(tmp_path))
    expected = run_query(
        "SELECT bundle_id, entry_pos, coding_pos FROM codings ANTI JOIN records USING (patient_id)",
        odd_dir,
    )
    orphans_df = Table(spark, str(tmp_path)).read()
    assert expected
    assert_same_rows(
        orphans_df.select("bundle_id", "entry_pos", "coding_pos"), expected
    )


def test_path_census_handles_deeply_nested_json(spark):
    resource = json.loads('{"a":[' * 150 + "1, 2.5" + "]}" * 150)
    path_stats_df = path_census(
        bronze_from_texts(spark, bundle({"resource": resource}))
    )
    assert path_stats_df.count() == 300
    assert_same_rows(
        path_stats_df.where("kind = 'number'").select(
            "path", "occurrences", "bundle_count"
        ),
        [(".".join(["a[]"] * 150), 2, 1)],
    )


def test_path_census_handles_unpaired_surrogate_in_key(spark):
    path_stats_df = path_census(
        bronze_from_texts(spark, '{"entry": [{"resource": {"a\\ud800": 1}}]}')
    )
    assert_same_rows(path_stats_df.select("path", "kind"), [("a?", "number")])


def test_schemas_merge_and_fall_back_to_variant(spark):
    resources = [
        {
            "resourceType": "X",
            "n": 1,
            "mixed": [1],
            "none": None,
            "OBJECT<VOID>": {"a": True},
        },
        {"resourceType": "x", "n": 1e300, "mixed": {}, "VOID": []},
        "no object",
    ]
    bronze_df = bronze_from_texts(
        spark, bundle(*({"resource": resource} for resource in resources))
    )
    expected = (
        "STRUCT<`OBJECT<VOID>`: STRUCT<a: BOOLEAN>, VOID: ARRAY<VARIANT>, mixed: VARIANT, "
        "n: DOUBLE, none: VARIANT, resourceType: STRING>"
    )
    assert_same_rows(infer_schemas(resource_entries(bronze_df)), [("X", 2, expected)])


def test_cast_to_inferred_schema_is_lossless(spark, data_dir):
    def parse_without_nulls(text):
        return json.loads(
            text,
            object_pairs_hook=lambda fields: {k: v for k, v in fields if v is not None},
        )

    schemas = quality.bundle_schema_inference(spark, data_dir).collect()
    projections = [
        when(
            col("resource_type").eqNullSafe(row.resource_type),
            to_json(try_variant_get("resource", "$", row.schema_ddl)),
        )
        for row in schemas
    ]
    entries_df = resource_entries(read_bundles(spark, data_dir))
    pairs = entries_df.select(
        to_json("resource").alias("a"), coalesce(*projections).alias("b")
    )
    pairs = pairs.where(col("a").startswith("{")).collect()
    assert len(pairs) == sum(row.resources for row in schemas)
    assert all(
        parse_without_nulls(original) == parse_without_nulls(typed)
        for original, typed in pairs
    )


@pytest.mark.parametrize("levels", [500, 990])
def test_schema_falls_back_to_variant_beyond_max_depth(spark, levels):
    nested_json = (
        '{"entry": [{"resource": ' + '{"a": ' * levels + '"}"' + "}" * levels + "}]}"
    )
    bronze_df = bronze_from_texts(spark, nested_json, bundle({"resource": {"b": 1}}))
    (row,) = infer_schemas(resource_entries(bronze_df)).collect()
    assert row.resources == 2
    assert row.schema_ddl == "STRUCT<a: " * 64 + "VARIANT" + ">" * 63 + ", b: BIGINT>"


def test_number_overflowing_double_is_extracted_as_null(spark):
    bronze_df = bronze_from_texts(
        spark, '{"entry": [{"fullUrl": 1e400}, {"fullUrl": 1e3}]}'
    )
    assert_same_rows(
        resource_entries(bronze_df).select("full_url"), [(None,), ("1000",)]
    )
