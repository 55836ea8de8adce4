"""Files in shared storage: a mounted folder, or a store that is named by a link such as s3a:// or hdfs://."""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs

CHUNK_BYTES = 8 * 1024 * 1024


def located(place: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or link, and the path as it takes it."""
    return fs.FileSystem.from_uri(place.replace("s3a://", "s3://", 1)) if "://" in place else (fs.LocalFileSystem(), place.removeprefix("file:"))


@contextmanager
def published(target: str, incoming: str | None = None) -> Iterator:
    """A stream whose content appears under ``target`` all at once when the block ends well, and not at all when it fails.

    Until then it lies under a name of its own, in the folder ``incoming`` (of the same storage) or else beside the target.
    """
    store, path = located(target)
    folder = located(incoming)[1] if incoming else posixpath.dirname(path)
    own = posixpath.join(folder, f"{posixpath.basename(path)}.tmp-{uuid.uuid4().hex}")
    for place in {folder, posixpath.dirname(path)}:
        store.create_dir(place, recursive=True)
    try:
        with store.open_output_stream(own) as out:
            yield out
        store.move(own, path)
    except BaseException:
        if store.get_file_info(own).type != fs.FileType.NotFound:
            store.delete_file(own)
        raise


def digest(place: str) -> tuple[int, str] | None:
    """Size and MD5 of a stored file, read in pieces; None if there is none."""
    store, path = located(place)
    if store.get_file_info(path).type != fs.FileType.File:
        return None
    size, md5 = 0, hashlib.md5()
    with store.open_input_stream(path) as stream:
        while part := stream.read(CHUNK_BYTES):
            size += len(part)
            md5.update(part)
    return size, md5.hexdigest()


def copy(source: str, target: str) -> None:
    """Copy a stored file in pieces; it appears under ``target`` only when it is whole."""
    store, path = located(source)
    with store.open_input_stream(path) as stream, published(target) as out:
        while part := stream.read(CHUNK_BYTES):
            out.write(part)


def read(place: str) -> bytes:
    """The content of a small stored file."""
    store, path = located(place)
    with store.open_input_stream(path) as stream:
        return stream.read()
