"""The patient model: one row per patient id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from chartlake.functions.projection import Reader
from chartlake.models.bundles import entry_rows, is_record, load_order
from chartlake.models.patient_fields import (
    PIVOTED_COLUMNS,
    SCALAR_FIELDS,
    ExtensionUrls,
    get_configured_urls,
    pivoted_fields,
    format_pivoted_value,
)

# The model's columns after `patient_id`, in their published order.
PATIENT_COLUMNS = (
    "patient_mrn",
    "patient_ssn",
    "patient_drivers_license_num",
    "patient_passport_num",
    "patient_last_nm",
    "patient_first_nm",
    "patient_nm_prefix",
    "patient_sex",
    "patient_birth_sex",
    "patient_core_race",
    "patient_core_ethnicity",
    "patient_marital_status",
    "patient_birth_dt",
    "patient_multiple_birth_ind",
    "patient_birth_city",
    "patient_birth_country",
    "patient_birth_state",
    "patient_death_dt",
    "patient_deceased_ind",
    "patient_mothers_maiden_name",
    "patient_addr_line1",
    "patient_addr_line2",
    "patient_addr_line3",
    "patient_city",
    "patient_state",
    "patient_country",
    "patient_postal_cd",
    "patient_latitude",
    "patient_longitude",
    "patient_disability_adjusted_life_years",
    "patient_quality_adjusted_life_years",
    "patient_cnt",
)


def get_record_readers(
    columns: Sequence[str], urls: ExtensionUrls
) -> dict[str, Reader]:
    """Return the readers that extract ``columns`` from a patient record."""
    readers = SCALAR_FIELDS | pivoted_fields(urls)
    return {name: readers[name] for name in columns}


def patient_records(
    bronze: DataFrame,
    columns: Sequence[str] = PATIENT_COLUMNS,
    urls: ExtensionUrls | None = None,
) -> DataFrame:
    """Return one row per patient record, before merging by patient id."""
    readers = get_record_readers(
        columns, urls or get_configured_urls(bronze.sparkSession)
    )
    return entry_rows(bronze, readers, is_record)


def merge_records(records_df: DataFrame) -> DataFrame:
    """Merge records into one row per patient id (including null), keeping their model columns.

    Identifier and extension columns take the minimum across all records. All other columns come
    from the first record loaded, so a row never mixes the name or address of two records.
    """
    columns = [name for name in records_df.columns if name in PATIENT_COLUMNS]
    first_record = min_by(
        struct(*(name for name in columns if name in SCALAR_FIELDS)), load_order()
    )
    aggregates = [
        (
            format_pivoted_value(name, F.min(name))
            if name in PIVOTED_COLUMNS
            else first_record[name]
        ).alias(name)
        for name in columns
    ]
    if not aggregates:
        return records_df.select("patient_id").distinct()
    return records_df.groupBy("patient_id").agg(*aggregates)


def patients(
    bronze: DataFrame,
    columns: Sequence[str] = PATIENT_COLUMNS,
    urls: ExtensionUrls | None = None,
) -> DataFrame:
    """Build the patient model. Requesting fewer ``columns`` reads less of each document."""
    return merge_records(patient_records(bronze, columns, urls))


def filter_non_null_patient_ids(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null patient id."""
    return df.where(col("patient_id").isNotNull())
