"""Pure-Python reference loader that parses one file at a time, used to verify the Spark loader."""

import gzip
import json
import zlib

from tests.compare import read_source_rows


class FileRejectedError(Exception):
    """Raised when a file is rejected. The message is the rejection reason."""


def decompress_file(file: dict) -> bytes:
    if file["content"] is None:
        raise FileRejectedError("UNREADABLE")
    if not file["file_name"].endswith(".gz"):
        return file["content"]
    try:
        return gzip.decompress(file["content"])
    except (OSError, EOFError, zlib.error):
        raise FileRejectedError("UNREADABLE") from None


def decode_file(file: dict, errors: str = "strict") -> str:
    try:
        return decompress_file(file).decode("utf-8", errors)
    except UnicodeDecodeError:
        raise FileRejectedError("BAD_UTF8") from None


def parse_json(text: str, allow_repeats: bool = False):
    def reject_constant(name):
        raise ValueError(name)

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise FileRejectedError("DUPLICATE_KEY")

    if not text.strip(" \t\r\n"):
        raise FileRejectedError("EMPTY")
    try:
        document = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        raise FileRejectedError("MALFORMED") from None
    if not allow_repeats:
        json.loads(text, object_pairs_hook=reject_duplicate_keys)
    return document


def strict_document(file: dict):
    return parse_json(decode_file(file))


def get_rejection_reason(file: dict, reader=strict_document) -> str | None:
    try:
        reader(file)
    except FileRejectedError as error:
        return str(error)
    return None


def read_valid_files(data_dir: str, reader=strict_document) -> list[tuple]:
    """Return a (file, parsed result) pair for each landing file that ``reader`` accepts."""
    files = read_source_rows(data_dir, "landing_files")
    return [
        (file, reader(file))
        for file in files
        if get_rejection_reason(file, reader) is None
    ]


def load_bundle_rows(data_dir: str) -> list[tuple]:
    """Return the valid files as rows of the bundles table, using upload IDs as bundle IDs."""
    return [
        (
            file["upload_id"],
            "",
            file["modified_at"],
            file["uploaded_at"],
            json.dumps(document),
        )
        for file, document in read_valid_files(data_dir)
    ]


def get_json_value(value, *path):
    for segment in path:
        if isinstance(segment, str):
            value = value.get(segment) if isinstance(value, dict) else None
        else:
            value = (
                value[segment]
                if isinstance(value, list) and segment < len(value)
                else None
            )
    return value


def get_json_text(value, *path) -> str | None:
    value = get_json_value(value, *path)
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), sort_keys=True, ensure_ascii=False)


def get_root_type(document) -> str:
    return {dict: "object", list: "array"}.get(type(document), "scalar")


def patient_id(document) -> str | None:
    return get_json_text(document, "entry", 0, "fullUrl")


def count_entries(document) -> int:
    entries = get_json_value(document, "entry")
    return len(entries) if isinstance(entries, list) else 0
