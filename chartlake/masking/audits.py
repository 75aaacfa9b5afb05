"""Audit unmasked columns for data leaks and re-identification risk."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    count,
    exists,
    flatten,
    upper,
    year,
)

from chartlake.functions.codes import decode
from chartlake.functions.projection import JsonNode, Reader
from chartlake.models.bundles import entry_rows, is_record
from chartlake.models.patient_fields import (
    ADDRESS_FIELDS,
    BIRTH_SEXES,
    IDENTIFIER_TYPES,
    SCALAR_FIELDS,
    ExtensionUrls,
    get_configured_urls,
    extension_values,
    identifier_values,
)
from chartlake.models.patients import filter_non_null_patient_ids
from chartlake.operators.flatten import unpivot_columns

QUASI_IDENTIFIERS = ("patient_sex", "patient_birth_dt", "patient_postal_cd")


def value_leaks(bronze: DataFrame) -> DataFrame:
    """Count the records where an unmasked field exposes a masked one, by patient and leak type."""

    def any_match(
        masked: str, unmasked: str, match: Callable[[Column, Column], Column]
    ) -> Column:
        return exists(
            masked,
            lambda pii: (pii != "") & exists(unmasked, lambda value: match(value, pii)),
        )

    def contains(text: Column, substring: Column) -> Column:
        return text.contains(substring)

    leak_checks = {
        "SSN_IN_IDENTIFIER": any_match("ssns", "other_identifiers", contains),
        "SSN_IN_ADDRESS": any_match("ssns", "address_lines", contains),
        "BIRTH_CITY_IS_CITY": any_match(
            "birth_cities", "cities", lambda city, birth_city: city == upper(birth_city)
        ),
        "BIRTH_SEX_IS_SEX": exists(
            "birth_sexes", lambda code: decode(code, BIRTH_SEXES) == col("sex")
        ),
    }
    fields = _compared_fields(get_configured_urls(bronze.sparkSession))
    return (
        filter_non_null_patient_ids(entry_rows(bronze, fields, is_record))
        .select("patient_id", unpivot_columns(leak_checks, "leak", "occurs"))
        .where("occurs")
        .groupBy("patient_id", "leak")
        .agg(count("*").alias("records"))
    )


def _compared_fields(urls: ExtensionUrls) -> dict[str, Reader]:
    ssn_type = IDENTIFIER_TYPES["patient_ssn"]

    def extract_non_ssn_identifiers(entry: JsonNode) -> Column:
        non_ssn_types = [
            id_type for id_type in IDENTIFIER_TYPES.values() if id_type != ssn_type
        ]
        return concat(*(identifier_values(entry, id_type) for id_type in non_ssn_types))

    def extract_address_lines(entry: JsonNode) -> Column:
        lines = entry["resource"]["address"].map(
            lambda address: address["line"].map(JsonNode.text)
        )
        return flatten(array_compact(lines))

    return {
        "ssns": lambda entry: identifier_values(entry, ssn_type),
        "other_identifiers": extract_non_ssn_identifiers,
        "address_lines": extract_address_lines,
        "birth_cities": lambda entry: extension_values(
            entry, urls.birth_place, "valueAddress", "city"
        ),
        "cities": lambda entry: entry["resource"]["address"].map(
            ADDRESS_FIELDS["city"]
        ),
        "birth_sexes": lambda entry: extension_values(
            entry, urls.birth_sex, "valueCode"
        ),
        "sex": SCALAR_FIELDS["patient_sex"],
    }


def find_k_anonymity_violations(
    patients: DataFrame, min_group_size: int = 5
) -> DataFrame:
    """Return (sex, birth year, postal area) groups with fewer than ``min_group_size`` patients."""
    return (
        filter_non_null_patient_ids(patients)
        .groupBy(
            "patient_sex",
            year("patient_birth_dt").alias("birth_year"),
            F.substring("patient_postal_cd", 1, 3).alias("postal_area"),
        )
        .agg(
            count("*").alias("patients"), F.min("patient_id").alias("first_patient_id")
        )
        .where(col("patients") < min_group_size)
    )
