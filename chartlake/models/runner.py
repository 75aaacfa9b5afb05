"""Build and publish silver models by name."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when, zeroifnull

from chartlake.models.conditions import conditions
from chartlake.models.events import clinical_events
from chartlake.models.patients import patients
from chartlake.quality.extensions import warn_if_no_urls_match
from chartlake.sources.catalog import SCHEMAS, Sources, publish_table, publish_view

MODELS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "patients": patients,
    "conditions": conditions,
    "clinical_events": clinical_events,
}
CORE_MODELS = ("patients", "conditions")


def get_model_dtypes(spark: SparkSession, name: str) -> list[tuple[str, str]]:
    """Return a model's published column names and types without reading any documents."""
    return MODELS[name](spark.createDataFrame([], SCHEMAS["bundles"])).dtypes


def publish_model(
    catalog: Sources, name: str, tables_at: str | None = None
) -> DataFrame:
    """Publish a model built from ``bundles`` as a view, or as a table under ``tables_at``."""
    bronze = catalog.read("bundles")
    if name == "patients":
        warn_if_no_urls_match(bronze)
    model_df = MODELS[name](bronze)
    if tables_at:
        return publish_table(model_df, name, f"{tables_at}/{name}")
    return publish_view(model_df, name)


def run_models(
    catalog: Sources, names: Sequence[str] = CORE_MODELS, tables_at: str | None = None
) -> DataFrame:
    """Publish the named models, overwriting earlier runs, and return summary counts for each."""
    if not names or set(names) - set(MODELS):
        raise ValueError(f"cannot run {list(names)}; the models are {list(MODELS)}")

    def publish_and_summarize(name: str) -> DataFrame:
        published_df = publish_model(catalog, name, tables_at)
        row_count = col("count")
        return (
            published_df.groupBy("patient_id")
            .count()
            .select(
                lit(name).alias("model"),
                lit("table" if tables_at else "view").alias("materialized"),
                lit(len(published_df.columns)).alias("column_count"),
                zeroifnull(F.sum(row_count)).alias("row_count"),
                count("patient_id").alias("patient_ids"),
                zeroifnull(F.sum(when(isnull("patient_id"), row_count))).alias(
                    "null_id_rows"
                ),
            )
        )

    return reduce(
        DataFrame.unionByName, map(publish_and_summarize, dict.fromkeys(names))
    )
