"""Files that tasks write to and read from the cluster's shared storage.

Tasks reach the storage through Arrow's file systems, so a folder may be a
local path, ``file:``, ``hdfs:``, ``s3:`` or ``gs:``. A file is written under a
name that only its task attempt uses and renamed once it is complete. An
attempt that is lost, or that runs twice, therefore never leaves a partial
file under a final name.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyarrow import fs


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


@contextmanager
def committed_file(folder: str, name: str) -> Iterator[Callable[[bytes], int]]:
    """Gives a function that writes bytes; the file takes its name when the block ends without an error."""
    store, root = open_store(folder)
    store.create_dir(root, recursive=True)
    temporary = f"{root}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(temporary, compression=None) as out:
        yield out.write
    store.move(temporary, f"{root}/{name}")
