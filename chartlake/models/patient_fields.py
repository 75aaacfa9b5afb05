"""Mappings from Patient resource fields to patient model columns."""

from dataclasses import dataclass
from functools import reduce
from operator import getitem

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array_min, coalesce, lit, upper, when

from chartlake.functions.codes import decode
from chartlake.functions.projection import JsonNode, Reader

# The `type.text` value of each identifier type.
IDENTIFIER_TYPES = {
    "patient_mrn": "Medical Record Number",
    "patient_ssn": "Social Security Number",
    "patient_drivers_license_num": "Driver's License",
    "patient_passport_num": "Passport Number",
}

# Labels for the birth sex and marital status codes.
BIRTH_SEXES = {"M": "MALE", "F": "FEMALE"}
MARITAL_STATUSES = {"M": "MARRIED", "S": "SINGLE"}
UNKNOWN = "UNKNOWN"


@dataclass(frozen=True)
class ExtensionUrls:
    """The URLs that identify each patient extension in a feed."""

    birth_sex: str
    race: str
    ethnicity: str
    birth_place: str
    mothers_maiden_name: str
    disability_adjusted_life_years: str
    quality_adjusted_life_years: str


# Extension URLs used by the sample feed.
_SAMPLE_BASE = "http://fhir.example/StructureDefinition/"
SAMPLE_URLS = ExtensionUrls(
    birth_sex=_SAMPLE_BASE + "us-core-birthsex",
    race=_SAMPLE_BASE + "us-core-race",
    ethnicity=_SAMPLE_BASE + "us-core-ethnicity",
    birth_place=_SAMPLE_BASE + "birthPlace",
    mothers_maiden_name=_SAMPLE_BASE + "patient-mothersMaidenName",
    disability_adjusted_life_years=_SAMPLE_BASE + "disability-adjusted-life-years",
    quality_adjusted_life_years=_SAMPLE_BASE + "quality-adjusted-life-years",
)

# Extension URLs used by public FHIR STU3 exports.
STU3_URLS = ExtensionUrls(
    birth_sex="http://hl7.org/fhir/us/core/StructureDefinition/us-core-birthsex",
    race="http://hl7.org/fhir/us/core/StructureDefinition/us-core-race",
    ethnicity="http://hl7.org/fhir/us/core/StructureDefinition/us-core-ethnicity",
    birth_place="http://hl7.org/fhir/StructureDefinition/birthPlace",
    mothers_maiden_name="http://hl7.org/fhir/StructureDefinition/patient-mothersMaidenName",
    disability_adjusted_life_years=(
        "http://synthetichealth.github.io/synthea/disability-adjusted-life-years"
    ),
    quality_adjusted_life_years=(
        "http://synthetichealth.github.io/synthea/quality-adjusted-life-years"
    ),
)

URLS_SETTING = "spark.chartlake.extensionUrls"
NAMED_URLS = {"sample": SAMPLE_URLS, "stu3": STU3_URLS}


def get_configured_url_set_name(spark: SparkSession) -> str:
    """Return the ``NAMED_URLS`` key set in the session config."""
    name = spark.conf.get(URLS_SETTING, "sample")
    if name not in NAMED_URLS:
        raise ValueError(f"{URLS_SETTING} must be one of {tuple(NAMED_URLS)}: {name!r}")
    return name


def get_configured_urls(spark: SparkSession) -> ExtensionUrls:
    """Return the session's configured extension URLs, used by default when none are passed."""
    return NAMED_URLS[get_configured_url_set_name(spark)]


def identifier_values(entry: JsonNode, type_text: str) -> Column:
    """Return the patient's identifier values of the given type, with nulls for other types."""
    return entry["resource"]["identifier"].map(
        lambda item: when(item["type"]["text"].equals(type_text), item["value"].text())
    )


def extension_values(entry: JsonNode, url: str, *path: str | int) -> Column:
    """Return the string at ``path`` in each extension matching ``url``, with nulls for the rest."""
    return entry["resource"]["extension"].map(
        lambda item: when(item["url"].equals(url), reduce(getitem, path, item).text())
    )


def _coordinate(address: JsonNode, axis: str) -> Column:
    """Return the first ``axis`` value in the two geolocation sub-extensions, in either order."""
    extensions = [address["extension"][0]["extension"][index] for index in (0, 1)]
    return coalesce(
        *(
            when(item["url"].equals(axis), item["valueDecimal"].number())
            for item in extensions
        )
    )


ADDRESS_FIELDS: dict[str, Reader] = {
    "line1": lambda address: address["line"][0].upper(),
    "line2": lambda address: address["line"][1].upper(),
    "line3": lambda address: address["line"][2].upper(),
    "city": lambda address: address["city"].upper(),
    "state": lambda address: address["state"].upper(),
    "country": lambda address: address["country"].upper(),
    "postal_cd": lambda address: address["postalCode"].text(),
    "latitude": lambda address: _coordinate(address, "latitude"),
    "longitude": lambda address: _coordinate(address, "longitude"),
}


def first_address_reader(field_name: str) -> Reader:
    """Return a reader for one of the ``ADDRESS_FIELDS`` of a record's first address."""
    return lambda entry: ADDRESS_FIELDS[field_name](entry["resource"]["address"][0])


def _marital_status(entry: JsonNode) -> Column:
    status = entry["resource"]["maritalStatus"]["text"].text()
    return decode(status, MARITAL_STATUSES, upper(status))


def _multiple_birth(entry: JsonNode) -> Column:
    return coalesce(entry["resource"]["multipleBirthBoolean"].upper(), lit(UNKNOWN))


def _deceased(entry: JsonNode) -> Column:
    """Return TRUE if the patient has a date of death, otherwise UNKNOWN.

    Never returns FALSE: a missing date of death does not prove that the patient is alive.
    """
    has_death_date = entry["resource"]["deceasedDateTime"].date().isNotNull()
    return when(has_death_date, "TRUE").otherwise(UNKNOWN)


# Single-valued fields. The model takes all of them from a patient's first record.
SCALAR_FIELDS: dict[str, Reader] = {
    "patient_last_nm": lambda entry: entry["resource"]["name"][0]["family"].upper(),
    "patient_first_nm": lambda entry: entry["resource"]["name"][0]["given"][0].upper(),
    "patient_nm_prefix": lambda entry: entry["resource"]["name"][0]["prefix"][
        0
    ].upper(),
    "patient_sex": lambda entry: entry["resource"]["gender"].upper(),
    "patient_marital_status": _marital_status,
    "patient_birth_dt": lambda entry: entry["resource"]["birthDate"].date(),
    "patient_multiple_birth_ind": _multiple_birth,
    "patient_death_dt": lambda entry: entry["resource"]["deceasedDateTime"].date(),
    "patient_deceased_ind": _deceased,
    "patient_addr_line1": first_address_reader("line1"),
    "patient_addr_line2": first_address_reader("line2"),
    "patient_addr_line3": first_address_reader("line3"),
    "patient_city": first_address_reader("city"),
    "patient_state": first_address_reader("state"),
    "patient_country": first_address_reader("country"),
    "patient_postal_cd": first_address_reader("postal_cd"),
    "patient_latitude": first_address_reader("latitude"),
    "patient_longitude": first_address_reader("longitude"),
    "patient_cnt": lambda entry: lit(1),
    "record_url": lambda entry: entry["fullUrl"].text(),
}


def pivoted_fields(urls: ExtensionUrls) -> dict[str, Reader]:
    """Return readers that pivot identifiers and extensions, taking the minimum raw string."""

    def make_identifier_reader(type_text: str) -> Reader:
        return lambda entry: array_min(identifier_values(entry, type_text))

    def make_extension_reader(url: str, *path: str | int) -> Reader:
        return lambda entry: array_min(extension_values(entry, url, *path))

    category_path = ("extension", 0, "valueCoding", "display")
    return {
        **{
            name: make_identifier_reader(type_text)
            for name, type_text in IDENTIFIER_TYPES.items()
        },
        "patient_birth_sex": make_extension_reader(urls.birth_sex, "valueCode"),
        "patient_core_race": make_extension_reader(urls.race, *category_path),
        "patient_core_ethnicity": make_extension_reader(urls.ethnicity, *category_path),
        "patient_birth_city": make_extension_reader(
            urls.birth_place, "valueAddress", "city"
        ),
        "patient_birth_country": make_extension_reader(
            urls.birth_place, "valueAddress", "country"
        ),
        "patient_birth_state": make_extension_reader(
            urls.birth_place, "valueAddress", "state"
        ),
        "patient_mothers_maiden_name": make_extension_reader(
            urls.mothers_maiden_name, "valueString"
        ),
        "patient_disability_adjusted_life_years": make_extension_reader(
            urls.disability_adjusted_life_years, "valueDecimal"
        ),
        "patient_quality_adjusted_life_years": make_extension_reader(
            urls.quality_adjusted_life_years, "valueDecimal"
        ),
    }


PIVOTED_COLUMNS = tuple(pivoted_fields(SAMPLE_URLS))


def format_pivoted_value(name: str, min_value: Column) -> Column:
    """Format a pivoted value for output, after taking the minimum across all records."""
    if name == "patient_birth_sex":
        return decode(min_value, BIRTH_SEXES, UNKNOWN)
    return min_value if name in IDENTIFIER_TYPES else upper(min_value)
