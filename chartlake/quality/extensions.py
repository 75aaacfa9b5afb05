"""Check whether a feed's patient extensions use the URLs that the patient model expects.

Nine columns come from extensions. If the URLs differ, they silently become null or UNKNOWN.
"""

import warnings
from dataclasses import astuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    col,
    explode,
    lit,
    substring_index,
    upper,
    when,
    zeroifnull,
)

from chartlake.functions.codes import decode
from chartlake.functions.projection import JsonNode
from chartlake.models.bundles import entry_rows, is_patient
from chartlake.models.patient_fields import URLS_SETTING, get_configured_urls
from chartlake.workspace import materialize

_URL = "extension_url"


def url_coverage(bronze: DataFrame) -> DataFrame:
    """Return one row per observed or expected Patient extension URL, counting null as one URL.

    An expected URL is MATCHED or ABSENT. Any other URL is a NEAR_MISS if its last path segment
    matches that of an expected URL case-insensitively, and UNUSED otherwise. ``coverage`` is the
    fraction of Patient entries that contain the URL.
    """
    spark = bronze.sparkSession
    expected_urls = list(astuple(get_configured_urls(spark)))
    # Most entries share a few URL lists, so later steps read only these materialized counts.
    url_list_counts = materialize(_extract_url_lists(bronze).groupBy("urls").count())
    (total_entries,) = url_list_counts.agg(F.sum("count")).first()

    occurrences = url_list_counts.select(
        explode("urls").alias(_URL), col("count").alias("occurrences")
    )
    entry_counts = url_list_counts.select(
        explode(array_distinct("urls")).alias(_URL),
        col("count").alias("patient_entries"),
    )
    count_cols = ["occurrences", "patient_entries"]
    url_counts = (
        occurrences.unionByName(entry_counts, allowMissingColumns=True)
        .unionByName(
            spark.tvf.explode(lit(expected_urls)).toDF(_URL), allowMissingColumns=True
        )
        .groupBy(_URL)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_cols))
    )

    extension_names = [url.rpartition("/")[2] for url in expected_urls]
    last_segment = upper(substring_index(_URL, "/", -1))
    expected_name = decode(
        last_segment, {name.upper(): name for name in extension_names}
    )
    is_expected = col(_URL).isin(expected_urls)
    status = (
        when(is_expected & (col("occurrences") > 0), "MATCHED")
        .when(is_expected, "ABSENT")
        .when(expected_name.isNotNull(), "NEAR_MISS")
        .otherwise("UNUSED")
    )
    return url_counts.select(
        _URL,
        status.alias("status"),
        expected_name.alias("expected_name"),
        *count_cols,
        (col("patient_entries") / (total_entries or 1)).alias("coverage"),
    )


def warn_if_no_urls_match(bronze: DataFrame) -> None:
    """Warn if Patient entries exist but none has an expected URL. Stop scanning on a match."""
    url_lists = _extract_url_lists(bronze)
    expected_urls = list(astuple(get_configured_urls(bronze.sparkSession)))
    # `take` scans one partition first and more only as needed; `isEmpty` opens every partition.
    if not url_lists.where(arrays_overlap("urls", lit(expected_urls))).take(
        1
    ) and url_lists.take(1):
        hint = f"name the feed's urls with --urls or {URLS_SETTING}"
        warnings.warn(f"no patient extension has a known url; {hint}", stacklevel=2)


def _extract_url_lists(bronze: DataFrame) -> DataFrame:
    def extract_urls(entry: JsonNode) -> Column:
        return entry["resource"]["extension"].map(
            lambda extension: extension["url"].text()
        )

    return entry_rows(bronze, {"urls": extract_urls}, is_patient).select("urls")
