"""Binary files that tasks write to and read from storage that all executors share."""

from __future__ import annotations

import re

from pyarrow import fs


def open_fs(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
