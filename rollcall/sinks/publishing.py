"""Publish staged files to the output and the archive, committing each branch as soon as its files are in place.

Each copy of each file is first written independently as a pending file. A per-branch commit step then only renames
those files and writes a commit record. A branch that fails to write is reported without affecting the others.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, explode, lit, struct

from rollcall.sinks.branch_files import (
    FILE_FIELDS,
    FILES_SCHEMA,
    concatenate_parts,
    file_path,
    group_parts_by_file,
)
from rollcall.sinks.task_files import PendingFile, create_file
from rollcall.sinks.task_rows import map_rows, repartition_across_cores
from rollcall.storage.folders import qualify_path

# ``attempt`` identifies the run attempt that committed the branch.
COMMIT_RECORD_SCHEMA = (
    "branch_id bigint, attempt int, "
    f"files array<struct<{FILE_FIELDS}, position int, archive_key string, archive_path string>>"
)

_PENDING_FILE_SCHEMA = (
    f"{FILES_SCHEMA}, is_archived boolean, position int, token string, error string"
)


def get_commit_records_path(archive: str) -> str:
    """Return an archived run's folder with one ``<branch id>.json`` (``COMMIT_RECORD_SCHEMA``) per committed branch."""
    return f"{archive}/_index/branches"


def publish_branches(
    parts: DataFrame,
    archive_keys: Mapping[int, Sequence[str]],
    output: str,
    archive: str,
    attempt: int,
) -> DataFrame:
    """Lazily publish the branches, returning the ``branch_id`` and ``cause`` of each failure.

    ``parts`` must also include ``position``, each file's index in its branch's ``archive_keys``.
    """
    output, archive = (
        qualify_path(parts.sparkSession, folder) for folder in (output, archive)
    )

    def write_pending_file(file: dict) -> list[dict]:
        pending_file = PendingFile(
            file_path(archive if file["is_archived"] else output, file)
        )
        file |= {"path": pending_file.path, "token": pending_file.token}
        try:
            with pending_file.open() as output_stream:
                return [
                    file | {"segments": concatenate_parts(file["parts"], output_stream)}
                ]
        except OSError as error:
            return [file | {"error": _format_error(error)}]

    def commit_branch(branch: dict) -> list[dict]:
        copies = sorted(
            branch["copies"], key=lambda copy: (copy["is_archived"], copy["position"])
        )
        pending_files = [PendingFile(copy["path"], copy["token"]) for copy in copies]
        cause = next((copy["error"] for copy in copies if copy["error"]), None)
        if cause is None:
            try:
                for pending_file in pending_files:
                    pending_file.finish()
                with create_file(
                    f"{get_commit_records_path(archive)}/{branch['branch_id']}.json"
                ) as file:
                    file.write(
                        _build_commit_record(
                            branch["branch_id"],
                            attempt,
                            copies,
                            archive_keys[branch["branch_id"]],
                        )
                    )
                return []
            except OSError as error:
                cause = _format_error(error)
        for pending_file in pending_files:
            pending_file.abandon()
        return [branch | {"cause": cause}]

    files = group_parts_by_file(
        parts.withColumn("is_archived", explode(lit([False, True]))),
        "is_archived",
        "position",
    )
    write_results = repartition_across_cores(
        map_rows(files, write_pending_file, _PENDING_FILE_SCHEMA), "branch_id"
    )
    branches = write_results.groupBy("branch_id").agg(
        collect_list(struct(*write_results.columns)).alias("copies")
    )
    return map_rows(branches, commit_branch, "branch_id bigint, cause string")


def _build_commit_record(
    branch_id: int, attempt: int, copies: list[dict], keys: Sequence[str]
) -> bytes:
    """Build a JSON commit record. ``copies`` must list the output files in order, followed by the archive files."""
    files = [
        {
            name: output_copy[name]
            for name in ("file_name", "path", "segments", "position")
        }
        | {"archive_key": key, "archive_path": archive_copy["path"]}
        for output_copy, archive_copy, key in zip(
            copies[: len(keys)], copies[len(keys) :], keys, strict=True
        )
    ]
    return json.dumps(
        {"branch_id": branch_id, "attempt": attempt, "files": files}
    ).encode()


def _format_error(error: OSError) -> str:
    return f"{type(error).__name__}: {error}"
