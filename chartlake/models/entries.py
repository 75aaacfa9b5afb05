"""Tables at entry grain or finer, for queries the patient and condition models do not cover."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, upper, when

from chartlake.functions.projection import JsonNode
from chartlake.functions.variants import (
    array_length,
    as_text,
    json_kind,
    key_count,
    text_at,
)
from chartlake.models.bundles import entry_rows, is_patient, is_record
from chartlake.models.patient_fields import ADDRESS_FIELDS
from chartlake.operators.flatten import flatten, explode_array, explode_structs
from chartlake.sources.tables import Table


def resource_entries(bronze: DataFrame) -> DataFrame:
    """Return every bundle entry with its full ``resource`` and upper-cased ``resource_type``."""
    readers = {
        "full_url": lambda entry: entry["fullUrl"].text(),
        "request_url": lambda entry: entry["request"]["url"].text(),
        "resource": lambda entry: entry["resource"].value(),
    }
    resource = col("resource")
    return entry_rows(bronze, readers).withColumns(
        {
            "resource_type": upper(text_at(resource, "$.resourceType")),
            "first_code": text_at(resource, "$.code.coding[0].code"),
        }
    )


def write_entry_table(bronze: DataFrame, path: str) -> DataFrame:
    """Write ``resource_entries`` partitioned by resource type to enable partition pruning.

    The patient and condition models accept the result in place of bronze.
    Types that are not 1-64 ASCII letters (a safe directory name) go to ``type_folder=OTHER``.
    """
    resource_type = col("resource_type")
    partition = when(resource_type.rlike(r"^[A-Z]{1,64}\z"), resource_type).otherwise(
        "OTHER"
    )
    table = Table(bronze.sparkSession, path, partition_by=["type_folder"])
    return table.replace(resource_entries(bronze).withColumn("type_folder", partition))


def patient_field_values(entries_df: DataFrame) -> DataFrame:
    """Return one row per top-level key of each Patient in ``resource_entries``, known or not."""
    value, kind = col("value"), col("kind")
    patients_df = entries_df.where(col("resource_type") == "PATIENT")
    fields_df = flatten(
        patients_df.select("bundle_id", "entry_pos", "resource"), "resource"
    )
    size = when(kind == "array", array_length(value)).when(
        kind == "object", key_count(value)
    )
    return fields_df.withColumn("kind", json_kind(value)).select(
        "bundle_id",
        "entry_pos",
        col("key").alias("field"),
        "kind",
        when(~kind.isin("object", "array"), as_text(value)).alias("value"),
        size.alias("size"),
    )


def patient_addresses(bronze: DataFrame) -> DataFrame:
    """Return one row per address of each Patient entry; the patient model keeps only the first."""

    def read_address(address: JsonNode) -> Column:
        return struct(
            *(reader(address).alias(name) for name, reader in ADDRESS_FIELDS.items())
        )

    readers = {
        "addresses": lambda entry: entry["resource"]["address"].map(read_address)
    }
    df = explode_structs(
        entry_rows(bronze, readers, is_patient), "addresses", "address_pos"
    )
    return df.select(
        "bundle_id", "entry_pos", "address_pos", "patient_id", *ADDRESS_FIELDS
    )


def sibling_combinations(bronze: DataFrame) -> DataFrame:
    """Return the Cartesian product of each record's identifiers, extensions and addresses.

    Each element is projected to a single string before the arrays are exploded. The patient model
    produces the same values as an aggregate over these rows, without building the product.
    """
    readers = {
        "identifiers": lambda entry: entry["resource"]["identifier"].map(
            lambda identifier: identifier["type"]["text"].text()
        ),
        "extensions": lambda entry: entry["resource"]["extension"].map(
            lambda extension: extension["url"].text()
        ),
        "addresses": lambda entry: entry["resource"]["address"].map(
            lambda address: address["city"].text()
        ),
    }
    df = entry_rows(bronze, readers, is_record)
    df = explode_array(df, "identifiers", "identifier_pos", "identifier_type")
    df = explode_array(df, "extensions", "extension_pos", "extension_url")
    df = explode_array(df, "addresses", "address_pos", "city")
    position_columns = ["entry_pos", "identifier_pos", "extension_pos", "address_pos"]
    return df.select(
        "bundle_id",
        *position_columns,
        "patient_id",
        "identifier_type",
        "extension_url",
        "city"
    )
