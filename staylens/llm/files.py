"""Files that tasks write to and read from the shared folder, on any storage pyarrow reaches."""

from __future__ import annotations

from pyarrow import NativeFile, fs


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def create(uri: str) -> NativeFile:
    """Open a new file for writing, with its folder.

    Callers name files after the task attempt and list only those of attempts that succeeded, so a
    repeated task never touches a file that another one wrote.
    """
    store, path = _resolve(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path, compression=None)


def open_file(uri: str) -> NativeFile:
    store, path = _resolve(uri)
    return store.open_input_file(path)
