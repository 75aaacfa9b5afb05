"""Builders for small test inputs. All people and identifiers are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chartlake.sources.catalog import SCHEMAS

URL_BASE = "http://fhir.example/StructureDefinition/"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def day(offset: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def identifier(type_text, value) -> dict:
    return {"type": {"text": type_text}, "value": value}


def extension(name, **values) -> dict:
    return {"url": URL_BASE + name, **values}


def address(
    city="Alby", slots=(("latitude", 1.5), ("longitude", -2.25)), **fields
) -> dict:
    location = [{"url": url, "valueDecimal": degrees} for url, degrees in slots]
    return {
        "line": ["1 Mill Row"],
        "city": city,
        "extension": [{"extension": location}],
        **fields,
    }


def patient(url, **fields) -> dict:
    resource = {
        "resourceType": "Patient",
        "identifier": [identifier("Social Security Number", f"ssn-of-{url}")],
        "extension": [extension("us-core-birthsex", valueCode="F")],
        "address": [address()],
        "name": [{"family": "Vale", "given": ["Ria"]}],
        "gender": "female",
        "birthDate": "1980-02-29",
    }
    return {
        "fullUrl": url,
        "resource": resource | fields,
        "request": {"url": "Patient"},
    }


def condition(url, *codes, **fields) -> dict:
    resource = {
        "resourceType": "Condition",
        "code": {
            "coding": [{"code": code, "display": f"Ache {code}"} for code in codes]
        },
        "clinicalStatus": "active",
        "onsetDateTime": "2021-03-04T23:30:00-05:00",
    }
    return {
        "fullUrl": url,
        "resource": resource | fields,
        "request": {"url": "Condition"},
    }


def bundle(*entries) -> str:
    return json.dumps({"resourceType": "Bundle", "entry": entries}, ensure_ascii=False)


def bundle_row(bundle_id, text, modified=0.0, loaded=None, name=None) -> tuple:
    loaded = modified if loaded is None else loaded
    return bundle_id, name or f"{bundle_id}.json", day(modified), day(loaded), text


def file_row(
    upload_id, content, name=None, modified=0.0, stage="internal", uploaded=400
) -> tuple:
    content = content.encode() if isinstance(content, str) else content
    return (
        upload_id,
        stage,
        name or f"{upload_id}.json",
        day(modified),
        day(uploaded),
        content,
    )


def bronze_from_texts(spark, *texts):
    return make_bundles_df(
        spark, [bundle_row(bundle_id, text) for bundle_id, text in enumerate(texts)]
    )


def make_bundles_df(spark, rows):
    return spark.createDataFrame(arrow_table("bundles", rows))


def make_files_df(spark, rows):
    return spark.createDataFrame(arrow_table("landing_files", rows))


def arrow_table(name: str, rows) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(data_dir: Path, **rows) -> str:
    """Write every source table to ``data_dir``; tables not in ``rows`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
