"""Extract the account identifiers needed by upload clients from account endpoint allowlists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, replace

from chartlake.functions.variants import text_at
from chartlake.operators.flatten import flatten, with_parsed_json


def extract_account_identifiers(
    allowlists: DataFrame,
    endpoint_type: str = "DEPLOYMENT_REGIONLESS",
    domain: str = ".warehouse.example",
) -> DataFrame:
    """Return one identifier per endpoint of ``endpoint_type``: its host with ``domain`` removed."""
    parsed = with_parsed_json(allowlists, "allowlist", "endpoints")
    endpoint = col("value")
    identifier = replace(text_at(endpoint, "$.host"), lit(domain))
    return (
        flatten(parsed, "endpoints")
        .where(text_at(endpoint, "$.type") == endpoint_type)
        .select("account_id", "fetched_at", identifier.alias("account_identifier"))
    )
