"""Files that Spark tasks write and read in the shared folder."""

from __future__ import annotations

import uuid

import pyarrow.fs


def _open_store(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    return pyarrow.fs.FileSystem.from_uri(path)


def write_file(path: str, *parts: bytes) -> str:
    """Write a file under a temporary name of its own, then move it to ``path``.

    Readers never see half a file.  The name must follow from the content or be
    fresh, so a repeated task finds its file in place or writes another one.
    """
    store, name = _open_store(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    temporary = f"{name}.{uuid.uuid4().hex[:12]}.tmp"
    with store.open_output_stream(temporary, compression=None) as out:
        for part in parts:
            out.write(part)
    if store.get_file_info(name).type == pyarrow.fs.FileType.NotFound:
        store.move(temporary, name)
    else:
        store.delete_file(temporary)
    return path


def read_file(path: str) -> bytes:
    store, name = _open_store(path)
    with store.open_input_stream(name, compression=None) as source:
        return source.read()


def fresh_name(prefix: str, suffix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:16]}{suffix}"
