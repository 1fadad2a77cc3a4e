"""Files that tasks write and read themselves, on any store that pyarrow opens."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs


def _store(url: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", url))


def open_input(url: str) -> BinaryIO:
    store, path = _store(url)
    return store.open_input_file(path)


@contextmanager
def output_file(url: str) -> Iterator[BinaryIO]:
    """A file that appears under its name only once it is whole, replacing an earlier one."""
    store, path = _store(url)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    passing = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(passing) as out:
        yield out
    store.move(passing, path)
