"""Small source tables of edge-case rows. All data is synthetic and deliberately corrupted."""

import gzip
import json
import random

from chartlake.models.patient_fields import IDENTIFIER_TYPES
from tests.builders import (
    address,
    bundle,
    bundle_row,
    condition,
    day,
    extension,
    file_row,
    identifier,
    patient,
)

VALID_BUNDLE = bundle(patient("p-file"), condition("c-file", "007", note=None))
VALID_BUNDLE_BYTES = VALID_BUNDLE.encode()

# File name, content, and rejection reason under the strict format (None if accepted).
EDGE_CASE_FILES = [
    ("plain.json", VALID_BUNDLE_BYTES, None),
    (
        "pretty.json",
        json.dumps(json.loads(VALID_BUNDLE), indent=1).replace("\n", "\r\n").encode(),
        None,
    ),
    ("packed.json.gz", gzip.compress(VALID_BUNDLE_BYTES), None),
    (
        "members.json.gz",
        gzip.compress(VALID_BUNDLE_BYTES[:9]) + gzip.compress(VALID_BUNDLE_BYTES[9:]),
        None,
    ),
    ("UPPER.JSON", VALID_BUNDLE_BYTES, None),
    (
        "array.json",
        f'[{VALID_BUNDLE}, null, 1, [{VALID_BUNDLE}], {{"a": null}}]'.encode(),
        None,
    ),
    ("no-elements.json", b" [ ] ", None),
    ("null.json", b"null", None),
    ("scalar.json", b' "null" ', None),
    (
        "cased-keys.json",
        b'{"a": 1, "A": null, "": {"": null}, "entry": {"0": 1}}',
        None,
    ),
    (
        "quoted-null.json",
        rb'{"a": "\",\"b\":null", "c\\": null, "d": "{\"e\": null}"}',
        None,
    ),
    ("replacement.json", '{"a": "\N{REPLACEMENT CHARACTER}"}'.encode(), None),
    ("missing.json", None, "UNREADABLE"),
    ("cut.json.gz", gzip.compress(VALID_BUNDLE_BYTES)[:-5], "UNREADABLE"),
    ("unpacked.json.gz", VALID_BUNDLE_BYTES, "UNREADABLE"),
    ("packed.json", gzip.compress(VALID_BUNDLE_BYTES), "BAD_UTF8"),
    (
        "bad.json",
        VALID_BUNDLE_BYTES.replace(b"Vale", b"\xe9V\xe2\x82a\xf0\x9f\x98l\xc0\xafe"),
        "BAD_UTF8",
    ),
    (
        "surrogate.json",
        VALID_BUNDLE_BYTES.replace(b"Vale", b"V\xed\xa0\x80e"),
        "BAD_UTF8",
    ),
    ("both.json", b'{"a": "\xff", "a": 2}', "BAD_UTF8"),
    ("empty.json", b"", "EMPTY"),
    ("blank.json.gz", gzip.compress(b" \t\r\n"), "EMPTY"),
    ("cut.json", VALID_BUNDLE_BYTES[:-1], "MALFORMED"),
    ("zeros.json", b'{"a": 007}', "MALFORMED"),
    ("trailing.json", VALID_BUNDLE_BYTES + b" junk", "MALFORMED"),
    ("bracket.json", VALID_BUNDLE_BYTES + b"]", "MALFORMED"),
    ("comma.json", b'{"a": 1},{"a": 2}', "MALFORMED"),
    ("last-comma.json", b"[1,]", "MALFORMED"),
    ("nan.json", b'{"a": NaN, "a": 1}', "MALFORMED"),
    ("quotes.json", b"{'a': 1}", "MALFORMED"),
    ("comment.json", b"{} // note", "MALFORMED"),
    ("tab.json", b'{"a": "\t"}', "MALFORMED"),
    ("form-feed.json", b"\x0c", "MALFORMED"),
    ("mark.json", b"\xef\xbb\xbf{}", "MALFORMED"),
    ("table.csv", b"file,rows\nexport,12\n", "MALFORMED"),
    (
        "lines.json",
        f'{VALID_BUNDLE}\r\n \t\n[1, {{"a": null}}]\n{VALID_BUNDLE}\n'.encode(),
        "MALFORMED",
    ),
    ("bad-line.json", f"{VALID_BUNDLE}\n{{bad\n".encode(), "MALFORMED"),
    ("twice-in-line.json", b'{"a": 1}\n{"a": 1, "a": null}', "MALFORMED"),
    ("twice-and-cut.json", b'{"a": 1, "a": 2', "MALFORMED"),
    (
        "twice.json",
        VALID_BUNDLE_BYTES.replace(b'"female"', b'"female", "gender": 1.50'),
        "DUPLICATE_KEY",
    ),
    ("twice-escaped.json", b'[{"a": [1.10], "\\u0061": {"b": 2}}]', "DUPLICATE_KEY"),
]

_MISMATCHED_VALUES = [
    None,
    "",
    "  ",
    "text",
    7,
    True,
    [],
    [None],
    ["text"],
    {},
    {"a.b": 1},
]
_DATES = [
    "2019",
    "2019-04",
    "2019-02-30",
    "04/07/2019",
    "unknown",
    "",
    " 2020-01-01",
    "2020-1-1",
]
_DATES += 3 * [
    "1900-01-01",
    "2000-02-29",
    "2020-01-01",
    "2020-01-31",
    "2020-03-02T23:59:00-08:00",
]
_DATES += 3 * [
    "2010-02-28",
    "2010-03-01",
    "2020-04-01",
    "2024-12-01",
    "2024-12-02",
    "2031-01-01",
]
_CITIES = ["Alby", "alby", " Alby", "Ålby", "Ålbyn", "Ｚed", "𝐙ed"]
_FAMILIES = ["Vale", "Vales", "Vålé", "Avle", "Dalesman", "", "V"]
_IDS = [f"p{index}" for index in range(40)]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return deterministic rows for every source table, keyed by table name."""
    rng = random.Random(7)
    bundles = _make_bundles(rng)
    return {
        "bundles": bundles + _make_event_bundles(len(bundles)),
        "landing_files": _make_landing_files(rng, bundles),
        "session_statements": _make_session_statements(rng),
        "account_allowlists": _make_allowlists(),
        "policy_statements": [
            (2, day(1), "Open", "replace", [], "?"),
            (3, day(1), "OPEN", "replace", ["b", None, "ANALYST", "b"], "?"),
            (1, day(2), "open", "if_not_exists", None, "late"),
            (
                4,
                day(3),
                "Quoted",
                "if_not_exists",
                ["analyst", "it's"],
                "it's \\ ${user.name}",
            ),
            (5, day(4), "quoted", "create", ["ANALYST"], "-"),
            (6, day(4), "Unused", "replace", None, None),
        ],
        "policy_bindings": [
            (1, day(1), "patients", "patient_mrn", "open"),
            (3, day(2), "PATIENTS", "Patient_SSN", "quoted"),
            (2, day(2), "patients", "patient_ssn", "open"),
            (4, day(1), "patients", "patient_drivers_license_num", "quoted"),
            (5, day(2), "patients", "patient_drivers_license_num", None),
            (6, day(1), "patients", "patient_passport_num", "retired"),
            (7, day(1), "elsewhere", "patient_mrn", "quoted"),
        ],
    }


def make_mutated_files(count: int) -> list[tuple]:
    """Generate fuzzed files by mutating a few bytes of valid JSON, mostly with syntax characters."""
    rng = random.Random(11)
    valid_json = rb'{"a": [-10.5e2, 0, true, null, {"a": null}], "b": "x\"\\:", "c": null, "ab": {}}'
    tokens = [
        bytes([byte]) for byte in b"{}[]\",:\\ \t\r\n\x00\x0b\x7f-+.01abe/'\xc3\xff"
    ]
    tokens += [
        b"",
        b"",
        b"null",
        b',"a":null',
        b"\\u0041",
        "\N{NO-BREAK SPACE}".encode(),
    ]
    rows = []
    for upload_id in range(count):
        content = valid_json
        for _ in range(rng.randrange(1, 3)):
            offset = rng.randrange(len(content) + 1)
            content = (
                content[:offset]
                + rng.choice(tokens)
                + content[offset + rng.randrange(2) :]
            )
        rows.append(file_row(upload_id, content))
    return rows


def _make_bundles(rng: random.Random) -> list[tuple]:
    texts = [_random_bundle(rng) for _ in range(220)]
    texts += [
        None,
        None,
        "",
        "{bad",
        "null",
        "7",
        "{}",
        f"[{VALID_BUNDLE}]",
        VALID_BUNDLE + "]",
        VALID_BUNDLE + VALID_BUNDLE,
    ]
    texts += [
        VALID_BUNDLE.replace('"gender"', '"gender": 1, "gender"'),
        bundle(),
        '{"entry": {"a": {}}}',
    ]
    texts += [
        bundle(patient("p-both") | {"request": {"url": "CONDITION"}}),
        bundle(None, 7),
    ]
    texts += [
        bundle(condition("c-orphan", "007")),
        bundle(patient("p-lost", address=[])),
    ]
    rows = []
    for bundle_id, text in enumerate(texts + rng.sample(texts, 20)):
        modified_day = rng.randrange(0, 360, 20) + rng.choice([0, 0.99])
        loaded_day = modified_day + rng.choice([0, 1, 1.01, 150])
        rows.append(
            bundle_row(
                bundle_id, text, modified_day, loaded_day, f"{rng.randrange(2)}.json"
            )
        )
    rng.shuffle(rows)
    return rows


def _make_event_bundles(first_id: int) -> list[tuple]:
    """Build bundles whose events have every event type's fields, to catch incorrect JSON paths."""
    rng = random.Random(13)
    types = [
        "Encounter",
        "observation",
        "PROCEDURE",
        "Immunization",
        "AllergyIntolerance",
        "Goal",
    ]

    def random_event(url: str) -> dict:
        date_fields = ["effectiveDateTime", "performedDateTime", "date", "assertedDate"]
        resource = {
            "resourceType": rng.choice(types),
            "class": {"code": "amb", "display": "Hôpital"},
            "code": {
                "coding": [{"code": "007", "display": "Pulse "}, {"code": "second"}]
            },
            "vaccineCode": {"coding": [{"code": 8, "display": "Jab"}]},
            "period": {"start": rng.choice(_DATES)},
            **{name: rng.choice(_DATES) for name in date_fields},
            "status": "final",
            "clinicalStatus": "active",
            "valueQuantity": {
                "value": rng.choice([7, -0.25, 1e30, "7", True]),
                "unit": "mmHg",
            },
        }
        return _corrupt_value(rng, {"fullUrl": url, "resource": resource})

    texts = [
        bundle(*(random_event(f"e{index}") for index in range(20))) for _ in range(8)
    ]
    return [
        bundle_row(bundle_id, text) for bundle_id, text in enumerate(texts, first_id)
    ]


def _random_bundle(rng: random.Random) -> str:
    patient_id = _IDS[0] if rng.random() < 1 / 3 else rng.choice(_IDS)
    entries = [_random_patient(rng, patient_id)]
    if rng.random() < 0.1:
        entries.append(_random_patient(rng, rng.choice(_IDS)))
    for _ in range(rng.randrange(5)):
        entry = condition(
            f"c{rng.randrange(6)}",
            *rng.choices(
                ["007", "7", "A", "a", "Ｚ", "𝐙", "10"], k=rng.choice([0, 1, 1, 1, 2])
            ),
            clinicalStatus=rng.choice(["active", "Active", "resolved", "active "]),
            onsetDateTime=rng.choice(_DATES),
            abatementDateTime=rng.choice(_DATES + [None] * 20),
            assertedDate=rng.choice(_DATES),
            subject={
                "reference": rng.choice([patient_id, patient_id, "p1", "Patient/p1"])
            },
        )
        entry["resource"]["code"]["text"] = rng.choice(["Free text", ""])
        for coding in entry["resource"]["code"]["coding"]:
            coding["display"] = (
                rng.choice(["Chronic ", "chronic ", ""]) + coding["display"]
            )
        entry["request"]["url"] = rng.choice(
            ["Condition"] * 6 + ["condition", "Condition/1"]
        )
        entries.append(entry)
    return bundle(*(_corrupt_value(rng, entry) for entry in entries))


def _random_patient(rng: random.Random, url: str) -> dict:
    def random_id_value() -> str:
        patient_value = f"{url}-9"
        return rng.choice(
            [
                "000",
                "",
                patient_value,
                patient_value,
                f"x{patient_value}",
                f"n{rng.randrange(300)}",
            ]
        )

    def random_address() -> dict:
        axes = rng.sample(
            ["latitude", "longitude", rng.choice(["height", "latitude"])], 3
        )
        coordinates = [
            (axis, rng.choice([-0.1, 0.25, 0.3, 90, 90.5, "1.25"])) for axis in axes
        ]
        return address(
            rng.choice(_CITIES),
            coordinates,
            state=rng.choice(["North", "South"]),
            postalCode=rng.choice(["00123", "ab", 5124]),
            line=[
                rng.choice(["1 Mill Row", random_id_value()])
                for _ in range(rng.randrange(4))
            ],
        )

    categories = [{"valueCoding": {"display": rng.choice(["b", "C"])}}]
    extensions = [
        extension("us-core-birthsex", valueCode=rng.choice(["M", "F", "f", "UNK"])),
        extension("us-core-race", extension=categories),
        extension("us-core-ethnicity", extension=categories),
        extension(
            "birthPlace", valueAddress={"city": rng.choice(_CITIES), "state": "east"}
        ),
        extension("BIRTHPLACE", valueAddress={"city": "AAA"}),
        extension("patient-mothersMaidenName", valueString=rng.choice(_FAMILIES)),
        extension(
            "quality-adjusted-life-years", valueDecimal=rng.choice([9.5, 10.0, 100])
        ),
        extension(
            "disability-adjusted-life-years", valueDecimal=rng.choice([0.25, 2, "n/a"])
        ),
    ]
    id_types = rng.choices(
        [*IDENTIFIER_TYPES.values(), "passport number"], k=rng.randrange(6)
    )
    return patient(
        url,
        resourceType=rng.choice(["Patient"] * 8 + ["PATIENT", "Organization"]),
        identifier=[identifier(type_text, random_id_value()) for type_text in id_types],
        extension=rng.choices(extensions, k=rng.randrange(7)),
        address=[random_address() for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 3]))],
        name=[{"family": rng.choice(_FAMILIES), "given": ["Ria"], "prefix": ["Dr."]}],
        gender=rng.choice(["female", "Female", "male"]),
        birthDate=rng.choice(
            ["2000-02-29", "2000-02-29", "1900-01-01", rng.choice(_DATES)]
        ),
        deceasedDateTime=rng.choice([None] * 100 + _DATES),
        maritalStatus={"text": rng.choice(["M", "S", "m", "Widowed"])},
        multipleBirthBoolean=rng.choice([True, False, None]),
    )


def _corrupt_value(rng: random.Random, value):
    """Return ``value`` with a few keys dropped or values replaced by ones of a mismatched type."""
    if rng.random() < 0.02:
        return rng.choice(_MISMATCHED_VALUES)
    if isinstance(value, dict):
        return {
            key: _corrupt_value(rng, item)
            for key, item in value.items()
            if rng.random() > 0.015
        }
    return (
        [_corrupt_value(rng, item) for item in value]
        if isinstance(value, list)
        else value
    )


def _make_landing_files(rng: random.Random, bundles: list[tuple]) -> list[tuple]:
    files = [(name, content) for name, content, _ in EDGE_CASE_FILES]
    files += rng.sample(files, 12)
    rows = [
        file_row(upload_id, content, name)
        for upload_id, (name, content) in enumerate(files)
    ]
    for upload_id in range(len(rows), len(rows) + 80):
        content = rng.choice(
            [_random_bundle(rng)] * 3 + ["{bad", rng.choice(bundles)[-1]]
        )
        name, modified_day = (
            f"{rng.randrange(3)}.json",
            rng.randrange(280, 400, 20) + 0.99,
        )
        stage = rng.choice(["internal", "external"])
        rows.append(
            file_row(
                upload_id, content, name, modified_day, stage, rng.choice([400, 401])
            )
        )
    rng.shuffle(rows)
    return rows


def _make_session_statements(rng: random.Random) -> list[tuple]:
    roles = ["SYSADMIN", "SYSADMIN", "sysadmin", "SYSADMIN ", "ANALYST", None]
    rows = [
        (
            statement_id,
            rng.choice([1, 1, rng.randrange(20)]),
            day(rng.randrange(5)),
            rng.choice(["read", "read", "read", "use_role", "other"]),
            rng.choice(roles),
            rng.choice([None, "nobody", _IDS[0], rng.choice(_IDS)]),
        )
        for statement_id in range(200)
    ]
    return rng.sample(rows, 200) + rows[:20]


def _make_allowlists() -> list[tuple]:
    hosts = [
        "a.warehouse.example",
        "b.warehouse.example.warehouse.example",
        "cXwarehouseXexample",
    ]
    items = [
        {"type": "DEPLOYMENT_REGIONLESS", "host": host} for host in [*hosts, None, 7]
    ]
    items += [
        items[0],
        {"type": "deployment_regionless", "host": hosts[0]},
        None,
        3,
        [items[0]],
    ]
    items_json = json.dumps(items)
    texts = [
        items_json,
        items_json,
        json.dumps({"one": items[1]}),
        json.dumps(items[0]),
        items_json + "]",
    ]
    return [
        (1, day(0), text) for text in [*texts, items_json[:-1], "[]", "7", "", None]
    ]
