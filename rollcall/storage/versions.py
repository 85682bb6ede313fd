"""Replace stored results atomically, without deleting earlier versions.

Every write goes to a new ``version=N`` folder and becomes visible only once its marker is in ``_committed``.
A job that fails mid-write therefore leaves the previous result intact and readable.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from rollcall.storage import folders

FULL_TAG = "full"


class Version(NamedTuple):
    """A single write. A committed ``FULL_TAG`` version supersedes all earlier ones; any other is incremental."""

    number: int
    tag: str
    path: str


def get_live_versions(versions: Sequence[Version]) -> list[Version]:
    """Filter committed versions to the latest full version and all later ones. Keep all if none is full."""
    base_number = max(
        (version.number for version in versions if version.tag == FULL_TAG), default=0
    )
    return [version for version in versions if version.number >= base_number]


class VersionedFolder:
    """A folder of numbered versions. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @contextmanager
    def new_version(self, tag: str = FULL_TAG) -> Iterator[str]:
        """Yield the path of a new version, and commit it if the block exits without an exception."""
        version = self.next_version(tag)
        yield version.path
        self.commit(version)

    def next_version(self, tag: str = FULL_TAG) -> Version:
        """Return the next unused version. Its number is not reserved until something is written to its path."""
        used_numbers = [
            *self.written_numbers(),
            *(version.number for version in self.committed()),
        ]
        return self.version(max(used_numbers, default=0) + 1, tag)

    def version(self, number: int, tag: str = FULL_TAG) -> Version:
        return Version(number, tag, f"{self.root}/version={number}")

    def commit(self, version: Version) -> None:
        """Create the commit marker that makes a written version visible to readers. Idempotent."""
        if not folders.exists(self.spark, self._marker(version)):
            folders.create_marker(self.spark, self._marker(version))

    def committed(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        markers = (
            name.partition(".")
            for name in folders.list_names(self.spark, f"{self.root}/_committed")
        )
        return sorted(
            self.version(int(number), tag)
            for number, _, tag in markers
            if number.isdigit()
        )

    def live(self) -> list[Version]:
        return get_live_versions(self.committed())

    def current(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.committed()
        if not versions:
            raise FileNotFoundError(f"Nothing has been committed in {self.root}")
        return versions[-1].path

    def superseded(self) -> list[str]:
        """Return the data and marker paths of superseded versions, for the caller's retention policy to expire."""
        oldest_live = min((version.number for version in self.live()), default=0)
        data_paths = [
            self.version(number).path
            for number in self.written_numbers()
            if number < oldest_live
        ]
        return data_paths + [
            self._marker(version)
            for version in self.committed()
            if version.number < oldest_live
        ]

    def written_numbers(self) -> list[int]:
        """Return the numbers of all version folders, committed or not, in ascending order."""
        return sorted(
            map(int, folders.list_partition_values(self.spark, self.root, "version"))
        )

    def _marker(self, version: Version) -> str:
        return f"{self.root}/_committed/{version.number}.{version.tag}"
