"""File I/O for executor tasks, using the same fully qualified paths as Spark."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def exists(path: str) -> bool:
    filesystem, fs_path = _locate(path)
    return filesystem.get_file_info(fs_path).is_file


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = _locate(path)
    return filesystem.open_input_file(fs_path)


@dataclass(frozen=True)
class PendingFile:
    """A hidden, randomly named temporary file next to ``path``, renamed to ``path`` only once fully written."""

    path: str
    token: str = field(default_factory=lambda: uuid4().hex)

    def open(self) -> pa.NativeFile:
        filesystem, temp_path, _ = self._places()
        filesystem.create_dir(posixpath.dirname(temp_path))
        return filesystem.open_output_stream(temp_path, compression=None)

    def finish(self) -> None:
        filesystem, temp_path, target_path = self._places()
        filesystem.move(temp_path, target_path)

    def abandon(self) -> None:
        """Delete the temporary file on a best-effort basis. ``path`` is never modified."""
        filesystem, temp_path, _ = self._places()
        with suppress(OSError):
            filesystem.delete_file(temp_path)

    def _places(self) -> tuple[fs.FileSystem, str, str]:
        filesystem, target_path = _locate(self.path)
        return (
            filesystem,
            f"{posixpath.dirname(target_path)}/.unfinished-{self.token}",
            target_path,
        )


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write through a :class:`PendingFile`, so that a failed task never leaves a partial file at ``path``."""
    pending_file = PendingFile(path)
    try:
        with pending_file.open() as stream:
            yield stream
        pending_file.finish()
    except BaseException:
        pending_file.abandon()
        raise
