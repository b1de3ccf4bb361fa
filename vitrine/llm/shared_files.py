"""Arrays in files that every machine of a cluster can read."""

from __future__ import annotations

import re
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def write_array(path: str, values: np.ndarray) -> None:
    """Write raw values under ``path`` at once: a task that runs twice leaves one whole file."""
    store, name = _located(path)
    store.create_dir(name.rpartition("/")[0])
    with store.open_output_stream(part := f"{name}.{uuid.uuid4().hex}") as out:
        out.write(np.ascontiguousarray(values).data)
    store.move(part, name)


def map_array(path: str, kind: type) -> np.ndarray:
    """Memory-map an array; from a remote store through an unnamed local copy."""
    store, name = _located(path)
    if not store.get_file_info(name).size:
        return np.zeros(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(name, kind, "r")
    with tempfile.TemporaryFile() as copy, store.open_input_stream(name) as source:
        while chunk := source.read(1 << 24):
            copy.write(chunk)
        copy.flush()
        return np.memmap(copy, kind, "r")
