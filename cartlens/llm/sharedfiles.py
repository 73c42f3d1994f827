"""Files that executors write or read themselves, in folders that the whole cluster shares."""

from __future__ import annotations

import tempfile

import numpy as np
from pyarrow import fs


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder named by a path or URI, and its path there."""
    if folder.startswith("file:") or "://" not in folder:
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def mapped(folder: str, name: str) -> np.ndarray:
    """The bytes of a file, mapped into memory, so that only the pages in use are read."""
    files, root = opened(folder)
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(f"{root}/{name}", np.uint8, "r")
    # A copy without a name, which goes when the process ends.
    with tempfile.TemporaryFile() as copy, files.open_input_stream(f"{root}/{name}", compression=None) as source:
        while chunk := source.read(1 << 22):
            copy.write(chunk)
        copy.flush()
        return np.memmap(copy, np.uint8, "r")
