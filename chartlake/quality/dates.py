"""Date validation for patient and condition entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when

from chartlake.functions.dates import date_problem
from chartlake.functions.projection import Reader
from chartlake.models.bundles import entry_rows, is_condition, is_patient
from chartlake.operators.flatten import unpivot_columns
from chartlake.operators.skew import salted_join

# Maps each field that the models parse as a date to a predicate selecting its source entries.
DATE_FIELDS: dict[str, Reader] = {
    "birthDate": is_patient,
    "deceasedDateTime": is_patient,
    "assertedDate": is_condition,
    "onsetDateTime": is_condition,
    "abatementDateTime": is_condition,
}


class InvalidDates(Exception):
    """Raised in strict mode when a value is not a valid date."""


def date_failures(bronze: DataFrame) -> DataFrame:
    """Return the values that the models parse to a null date, with the reason in ``problem``."""

    def raw_value_reader(field: str) -> Reader:
        return lambda entry: when(
            DATE_FIELDS[field](entry), entry["resource"][field].text()
        )

    unpivoted = unpivot_columns(
        {field: col(field) for field in DATE_FIELDS}, "field", "raw_value"
    )
    return (
        entry_rows(bronze, {field: raw_value_reader(field) for field in DATE_FIELDS})
        .select("bundle_id", "entry_pos", unpivoted)
        .withColumn("problem", date_problem(col("raw_value")))
        .where(col("problem").isNotNull())
    )


def require_valid_dates(failures: DataFrame) -> None:
    """Raise ``InvalidDates`` on any failure, reporting its location but not its value."""
    if failure := failures.first():
        raise InvalidDates(
            f"{failure.field} of entry {failure.entry_pos} in bundle {failure.bundle_id} "
            f"is {failure.problem}"
        )


def find_date_violations(records: DataFrame, condition_entries: DataFrame) -> DataFrame:
    """Find conditions with abatement before onset, or onset before birth or after death."""
    keys = ["patient_id", "condition_id"]
    condition_dates = (
        condition_entries.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.min("onset_dttm").alias("onset"),
            F.max("abatement_dttm").alias("abatement"),
        )
    )
    patient_dates = records.groupBy("patient_id").agg(
        F.min("patient_birth_dt").alias("birth"),
        F.max("patient_death_dt").alias("death"),
    )
    day_diffs_by_rule = {
        "ABATED_BEFORE_ONSET": datediff("onset", "abatement"),
        "ONSET_BEFORE_BIRTH": datediff("birth", "onset"),
        "ONSET_AFTER_DEATH": datediff("onset", "death"),
    }
    return (
        salted_join(
            condition_dates, patient_dates, ["patient_id"], "condition_id", "left"
        )
        .select(*keys, unpivot_columns(day_diffs_by_rule, "rule", "days_off"))
        .where(col("days_off") > 0)
    )
