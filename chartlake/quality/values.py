"""Profile the models' source values for completeness, cardinality and consistency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    grouping,
    isnull,
    lit,
    map_from_arrays,
    trim,
    when,
    zeroifnull,
)

from chartlake.functions.projection import Reader
from chartlake.models.bundles import entry_rows, is_patient, is_record
from chartlake.models.patient_fields import ADDRESS_FIELDS, SCALAR_FIELDS
from chartlake.models.patients import filter_non_null_patient_ids
from chartlake.operators.choose import most_frequent
from chartlake.operators.flatten import unpivot_columns

PROFILED_FIELDS: dict[str, Reader] = {
    "gender": lambda entry: entry["resource"]["gender"].text(),
    "birthDate": lambda entry: entry["resource"]["birthDate"].text(),
    "deceasedDateTime": lambda entry: entry["resource"]["deceasedDateTime"].text(),
    "multipleBirthBoolean": lambda entry: entry["resource"][
        "multipleBirthBoolean"
    ].text(),
    "maritalStatus.text": lambda entry: entry["resource"]["maritalStatus"][
        "text"
    ].text(),
    "name[0].family": lambda entry: entry["resource"]["name"][0]["family"].text(),
    "address[0].city": lambda entry: entry["resource"]["address"][0]["city"].text(),
    "address[0].state": lambda entry: entry["resource"]["address"][0]["state"].text(),
    "address[0].postalCode": lambda entry: entry["resource"]["address"][0][
        "postalCode"
    ].text(),
}


def profile_fields(bronze: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts and the most frequent value per raw Patient field."""
    fields = {
        "texts": lambda entry: array(
            *(reader(entry) for reader in PROFILED_FIELDS.values())
        )
    }
    field_names = lit(list(PROFILED_FIELDS))
    frequencies = (
        entry_rows(bronze, fields, is_patient)
        .select(explode(map_from_arrays(field_names, "texts")).alias("field", "value"))
        .groupBy("field", "value")
        .count()
    )
    # Add a zero-count row per field so every field appears even when there are no patients.
    zero_counts = bronze.sparkSession.range(1).select(
        explode(field_names).alias("field"), lit(0).alias("count")
    )
    value, count = col("value"), col("count")

    def count_entries_where(predicate: Column) -> Column:
        return zeroifnull(F.sum(when(predicate, count)))

    return (
        frequencies.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            F.sum(count).alias("entries"),
            count_entries_where(value.isNull()).alias("null_count"),
            count_entries_where(trim(value) == "").alias("blank_count"),
            F.count(value).alias("distinct_count"),
            most_frequent("value", "count").alias("top_value"),
            zeroifnull(F.max(when(value.isNotNull(), count))).alias("top_count"),
        )
    )


def value_conflicts(bronze: DataFrame) -> DataFrame:
    """Find fields that conflict across a patient's records or addresses; null counts as a value."""

    def wrap_in_array(reader: Reader) -> Reader:
        return lambda entry: array(reader(entry))

    def address_values_reader(field: str) -> Reader:
        return lambda entry: entry["resource"]["address"].map(ADDRESS_FIELDS[field])

    fields = {
        "last_nm": wrap_in_array(SCALAR_FIELDS["patient_last_nm"]),
        "sex": wrap_in_array(SCALAR_FIELDS["patient_sex"]),
        "marital_status": wrap_in_array(
            lambda entry: entry["resource"]["maritalStatus"]["text"].upper()
        ),
        "birth_dt": wrap_in_array(PROFILED_FIELDS["birthDate"]),
        "city": address_values_reader("city"),
        "postal_cd": address_values_reader("postal_cd"),
    }
    return (
        filter_non_null_patient_ids(entry_rows(bronze, fields, is_record))
        .select(
            "patient_id",
            unpivot_columns({name: col(name) for name in fields}, "field", "texts"),
        )
        .select("patient_id", "field", explode("texts").alias("value"))
        .distinct()
        .groupBy("patient_id", "field")
        .agg(
            F.count("*").alias("variants"),
            F.max(isnull("value")).alias("has_null"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where(col("variants") > 1)
    )


def build_code_dictionary(conditions: DataFrame) -> DataFrame:
    """Return each code's most frequent description and the number of rows that differ from it."""
    code_col = "condition_cd"
    is_by_patient = col("is_by_patient")
    # Use grouping sets to count by description and by patient in a single pass.
    grouped_counts = (
        conditions.where(col(code_col).isNotNull())
        .groupingSets(
            [(code_col, "condition_desc"), (code_col, "patient_id")],
            code_col,
            "condition_desc",
            "patient_id",
        )
        .agg(
            F.count("*").alias("rows"),
            (grouping("patient_id") == 0).alias("is_by_patient"),
        )
    )
    total_rows = F.sum(when(~is_by_patient, col("rows")))
    top_desc_rows = F.max(when(col("condition_desc").isNotNull(), col("rows")))
    return grouped_counts.groupBy(code_col).agg(
        most_frequent("condition_desc", "rows").alias("condition_desc"),
        F.count("condition_desc").alias("desc_variants"),
        total_rows.alias("condition_rows"),
        (total_rows - zeroifnull(top_desc_rows)).alias("other_desc_rows"),
        F.count("patient_id").alias("patients"),
    )
