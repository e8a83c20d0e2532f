"""Flat files that tasks write and read in a store that all executors share."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

import pyarrow.fs as fs


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or an absolute path, and the path in it."""
    return fs.FileSystem.from_uri(uri)


def new_name(folder: str, ending: str) -> str:
    """A file name that no other attempt of any task has."""
    return f"{folder}/{uuid.uuid4().hex}{ending}"


@contextmanager
def new_file(uri: str):
    """A stream to a new file.

    A failed attempt may leave its file behind. Readers go by the list of files that the successful
    attempts return, so such a file is never read.
    """
    store, path = located(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(path, compression=None) as out:
        yield out


@contextmanager
def opened(uri: str):
    """A file that can be read from any position."""
    store, path = located(uri)
    with store.open_input_file(path) as source:
        yield source
