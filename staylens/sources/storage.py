"""Single files on any storage that every executor reaches: a mounted folder, HDFS or an object store."""

from __future__ import annotations

from urllib.parse import quote

from pyarrow import NativeFile, fs


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if uri.startswith("/") else quote(uri, safe=":/?&=@%"))


def create_file(uri: str) -> NativeFile:
    """Open a new file for writing as it is, with its folder."""
    store, path = _resolve(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path, compression=None)


def open_file(uri: str) -> NativeFile:
    store, path = _resolve(uri)
    return store.open_input_file(path)
