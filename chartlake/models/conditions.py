"""The condition model (one row per coding of a condition entry) and its derived views."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from chartlake.functions.projection import JsonNode, Reader
from chartlake.models.bundles import entry_rows, is_condition
from chartlake.operators.flatten import explode_structs

# The model's columns before `patient_id`, in their published order.
CONDITION_COLUMNS = (
    "condition_id",
    "condition_cd",
    "condition_desc",
    "condition_txt",
    "asserted_dttm",
    "onset_dttm",
    "abatement_dttm",
    "verification_status",
    "clinical_status",
    "condition_cnt",
)
CASE_COLUMNS = ("condition_id", "condition_cd", "onset_dttm", "abatement_dttm")

# The source column for `patient_id` in each condition-to-patient link mode.
LINKS = {"bundle": "patient_id", "subject": "subject_id"}

_ENTRY_FIELDS: dict[str, Reader] = {
    "condition_id": lambda entry: entry["fullUrl"].text(),
    "condition_txt": lambda entry: entry["resource"]["code"]["text"].upper(),
    "asserted_dttm": lambda entry: entry["resource"]["assertedDate"].date(),
    "onset_dttm": lambda entry: entry["resource"]["onsetDateTime"].date(),
    "abatement_dttm": lambda entry: entry["resource"]["abatementDateTime"].date(),
    "verification_status": lambda entry: entry["resource"][
        "verificationStatus"
    ].upper(),
    "clinical_status": lambda entry: entry["resource"]["clinicalStatus"].upper(),
    "subject_id": lambda entry: entry["resource"]["subject"]["reference"].text(),
    "first_code": lambda entry: entry["resource"]["code"]["coding"][0]["code"].text(),
}
_CODING_FIELDS: dict[str, Reader] = {
    "condition_cd": lambda coding: coding["code"].text(),
    "condition_desc": lambda coding: coding["display"].upper(),
    "condition_cnt": lambda coding: lit(1),
}


def condition_fields(columns: Sequence[str]) -> dict[str, Reader]:
    """Return the readers for ``columns``, nesting coding-level columns in a ``codings`` array."""
    coding_columns = [name for name in columns if name in _CODING_FIELDS]

    def read_coding(coding: JsonNode) -> Column:
        return struct(
            *(_CODING_FIELDS[name](coding).alias(name) for name in coding_columns)
        )

    readers = {
        name: _ENTRY_FIELDS[name] for name in columns if name not in coding_columns
    }
    if coding_columns:
        readers["codings"] = lambda entry: entry["resource"]["code"]["coding"].map(
            read_coding
        )
    return readers


def condition_entries(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per condition entry, including entries without codings."""
    return entry_rows(bronze, condition_fields(columns), is_condition)


def explode_codings(entries_df: DataFrame, keep_uncoded: bool = False) -> DataFrame:
    """Explode condition entries into one row per coding."""
    return explode_structs(entries_df, "codings", "coding_pos", outer=keep_uncoded)


def conditions(
    bronze: DataFrame, columns: Sequence[str] = CONDITION_COLUMNS, link: str = "bundle"
) -> DataFrame:
    """Build the condition model with the requested ``columns``. Rows are not deduplicated.

    ``patient_id`` comes from the bundle, or from the condition's subject when ``link="subject"``.
    """
    if link not in LINKS:
        raise ValueError(f"link must be one of {tuple(LINKS)}: {link!r}")
    required_columns = [
        *columns,
        "condition_cnt",
        *(["subject_id"] if link == "subject" else []),
    ]
    codings_df = explode_codings(
        condition_entries(bronze, list(dict.fromkeys(required_columns)))
    )
    return codings_df.select(*columns, col(LINKS[link]).alias("patient_id"))


def labelled_codings(bronze: DataFrame) -> DataFrame:
    """Return one row per coding or uncoded condition, labelled by display or else free text."""
    columns = ["condition_id", "condition_txt", "condition_cd", "condition_desc"]
    return explode_codings(
        condition_entries(bronze, columns), keep_uncoded=True
    ).select(
        "bundle_id",
        "entry_pos",
        "coding_pos",
        "patient_id",
        "condition_id",
        "condition_cd",
        coalesce("condition_desc", "condition_txt").alias("condition_label"),
    )


def patient_codes(conditions_df: DataFrame) -> DataFrame:
    """Return the distinct non-null (patient id, code) pairs."""
    return conditions_df.select("patient_id", "condition_cd").dropna().distinct()


def first_onsets(conditions_df: DataFrame) -> DataFrame:
    """Return the earliest onset per patient and code as the nullable column ``first_onset``."""
    keys = ["patient_id", "condition_cd"]
    coded_df = conditions_df.dropna(subset=keys)
    return coded_df.groupBy(*keys).agg(F.min("onset_dttm").alias("first_onset"))


def deduplicate_cases(conditions_df: DataFrame) -> DataFrame:
    """Deduplicate by patient, condition and code, keeping earliest onset and latest abatement."""
    keys = ["patient_id", "condition_id", "condition_cd"]
    return (
        conditions_df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.min("onset_dttm").alias("onset"),
            F.max("abatement_dttm").alias("abatement"),
        )
    )
