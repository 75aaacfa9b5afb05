"""Files that tasks write themselves, in a folder that all executors share."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa

from chartlake.sources.paths import resolve_arrow_path


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file that gets its name only when it is complete.

    A lost task leaves a hidden draft at most, and its retry writes the same name.
    """
    system, root = resolve_arrow_path(folder)
    system.create_dir(root)
    draft = f"{root}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as sink:
        yield sink
    system.move(draft, f"{root}/{name}")
