"""Tests for building silver models from handcrafted bundles and publishing them."""

import json
import os

import pytest
from pyspark.sql.functions import lit, to_json

from chartlake.models.conditions import conditions
from chartlake.models.entries import resource_entries, write_entry_table
from chartlake.models.patient_fields import STU3_URLS
from chartlake.models.patients import patients
from chartlake.models.runner import run_models
from chartlake.quality.shapes import path_census
from chartlake.sources.bronze import BronzeTable
from chartlake.sources.catalog import Sources, publish_table, read_bundles
from tests.builders import (
    address,
    bronze_from_texts,
    bundle,
    condition,
    extension,
    identifier,
    patient,
)
from tests.compare import assert_same_rows, run_job_sql


def test_pivoted_columns_use_minimum_and_others_come_from_one_record(spark):
    def make_bundle(mrn, years, birthplace, **fields):
        extensions = [
            extension("quality-adjusted-life-years", valueDecimal=years),
            extension("birthPlace", valueAddress={"city": birthplace}),
        ]
        identifiers = [identifier("Medical Record Number", mrn)]
        return bundle(
            patient("p", identifier=identifiers, extension=extensions, **fields)
        )

    bronze_df = bronze_from_texts(
        spark,
        make_bundle(
            "b", 9.5, "alby", address=[address("Straße"), address("Other")], gender=None
        ),
        make_bundle("a", 10.0, "Zed", address=[address("Later")]),
    )
    (row,) = patients(bronze_df).collect()
    assert len(row) == 33
    assert (row.patient_mrn, row.patient_quality_adjusted_life_years) == ("a", "10")
    assert (row.patient_birth_city, row.patient_birth_sex) == ("ZED", "UNKNOWN")
    assert (row.patient_city, row.patient_sex) == ("STRASSE", None)


def test_only_first_two_geolocation_extensions_are_read(spark):
    slots = [("longitude", 2), ("height", 3), ("latitude", 1)]
    row = patients(
        bronze_from_texts(spark, bundle(patient("p", address=[address(slots=slots)])))
    ).first()
    assert (row.patient_latitude, row.patient_longitude) == (None, 2.0)


def test_reloading_duplicates_conditions_but_not_patients(spark):
    text = bundle(patient("p"), condition("c", "1", "2"))
    single_df = bronze_from_texts(spark, text)
    duplicated_df = bronze_from_texts(spark, text, text)
    assert_same_rows(patients(duplicated_df), patients(single_df))
    assert_same_rows(conditions(duplicated_df), conditions(single_df).collect() * 2)


def test_extension_urls_are_configurable(spark):
    birth_sex = {"url": STU3_URLS.birth_sex, "valueCode": "M"}
    bronze_df = bronze_from_texts(spark, bundle(patient("p", extension=[birth_sex])))
    assert_same_rows(
        patients(bronze_df, ["patient_birth_sex"], STU3_URLS), [("p", "MALE")]
    )
    assert_same_rows(patients(bronze_df, ["patient_birth_sex"]), [("p", "UNKNOWN")])


def test_conditions_can_link_by_subject_reference(spark):
    bronze_df = bronze_from_texts(
        spark, bundle(patient("p"), condition("c", "1", subject={"reference": "q"}))
    )
    assert_same_rows(conditions(bronze_df, ["condition_id"]), [("c", "p")])
    assert_same_rows(
        conditions(bronze_df, ["condition_id"], link="subject"), [("c", "q")]
    )
    with pytest.raises(ValueError, match="link"):
        conditions(bronze_df, link="name")


@pytest.mark.parametrize("model", [patients, conditions, path_census])
def test_variant_and_string_inputs_produce_same_rows(spark, odd_dir, tmp_path, model):
    string_df = read_bundles(spark, odd_dir)
    BronzeTable(spark, str(tmp_path)).adopt(string_df)
    variant_df = Sources(spark, locations={"bundles": str(tmp_path)}).read("bundles")
    assert dict(variant_df.dtypes)["json_string"] == "variant"
    assert_same_rows(model(variant_df), model(string_df))


def test_entry_table_is_partitioned_by_type_and_preserves_resources(spark, tmp_path):
    entries = [
        patient("p"),
        condition("c", "1", note=None),
        {"resource": {"resourceType": "a/b"}},
    ]
    stored_df = write_entry_table(
        bronze_from_texts(spark, bundle(*entries)), str(tmp_path)
    )
    partitions = {
        path.name.split("=")[1] for path in tmp_path.glob("*/*/type_folder=*")
    }
    assert partitions == {"PATIENT", "CONDITION", "OTHER"}
    resources = stored_df.orderBy("entry_pos").select(to_json("resource")).collect()
    assert [json.loads(text) for (text,) in resources] == [
        entry["resource"] for entry in entries
    ]


def test_both_models_can_share_the_entry_table(spark, odd_dir, tmp_path):
    entries_df = write_entry_table(read_bundles(spark, odd_dir), str(tmp_path))
    patient_entries_df = entries_df.where("type_folder = 'PATIENT'")
    assert_same_rows(
        patients(patient_entries_df), run_job_sql("silver_patients", odd_dir)
    )
    assert_same_rows(conditions(entries_df), run_job_sql("silver_conditions", odd_dir))


def test_malformed_entries_each_produce_a_row(spark):
    entries_df = resource_entries(
        bronze_from_texts(spark, bundle(None, 7, [], {"resource": "text"}))
    )
    assert_same_rows(
        entries_df.select("entry_pos", "resource_type"), [(n, None) for n in range(4)]
    )


def test_models_materialize_as_tables_and_rerun_overwrites_them(
    spark, odd_dir, empty_dir, tmp_path
):
    def get_expected_summary(source_dir):
        return [
            (row[0], "table", *row[2:])
            for row in run_job_sql("silver_model_run", source_dir)
        ]

    for source_dir in (empty_dir, odd_dir):
        summary_df = run_models(
            Sources(spark, source_dir), ["conditions", "patients"], str(tmp_path)
        )
        assert_same_rows(summary_df, get_expected_summary(source_dir))
    assert not spark.catalog.getTable("patients").isTemporary
    assert sorted(os.listdir(tmp_path)) == ["conditions", "patients"]


def test_publish_updates_schema_but_does_not_overwrite_managed_tables(spark, tmp_path):
    publish_table(spark.range(1), "numbers", str(tmp_path))
    evolved_df = publish_table(
        spark.range(1).withColumn("one", lit(1)), "numbers", str(tmp_path)
    )
    assert_same_rows(evolved_df, [(0, 1)])
    spark.range(2).write.saveAsTable("managed_numbers")
    with pytest.raises(ValueError, match="managed"):
        publish_table(spark.range(1), "managed_numbers", str(tmp_path))
    assert spark.table("managed_numbers").count() == 2


def test_single_model_runs_from_catalog_source(spark):
    bronze_from_texts(spark, bundle(patient("p"))).createOrReplaceTempView(
        "raw_documents"
    )
    summary_df = run_models(
        Sources(spark, locations={"bundles": "raw_documents"}), ["patients"]
    )
    assert_same_rows(summary_df, [("patients", "view", 33, 1, 1, 0)])
    assert spark.sql("SELECT patient_id FROM patients").first().patient_id == "p"


def test_unknown_models_and_sources_are_rejected(spark, odd_dir):
    with pytest.raises(ValueError, match="the models are"):
        run_models(Sources(spark, odd_dir), ["patients", "visits"])
    with pytest.raises(ValueError, match="unknown source"):
        Sources(spark, odd_dir).read("visits")
    with pytest.raises(ValueError, match="no location"):
        Sources(spark).read("bundles")
