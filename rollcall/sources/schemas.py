"""Declared schemas for all source tables.

Columns ending in ``_epoch`` are Unix timestamps in seconds. The first column of ``members`` and of each
lookup table is its primary key. All other columns are nullable, and referential integrity is not guaranteed.
"""

from pyspark.sql.types import StructType

SCHEMAS = {
    "activity": "user_id bigint, track_id bigint, event_epoch bigint, lesson_id bigint, logged_epoch bigint",
    "members": (
        "user_id bigint, first_name string, last_name string, email string, joined_epoch bigint, branch_id bigint"
    ),
    "role_assignments": "user_id bigint, role_id bigint, modified_epoch bigint",
    "lessons": "lesson_id bigint, lesson_no int",
    "tracks": "track_id bigint, name_id bigint, category int, track_type int",
    "track_names": "name_id bigint, track string",
    "branches": "branch_id bigint, branch_name string, type_id bigint, active int",
    "branch_types": "type_id bigint, type_name string",
    "role_names": "role_id bigint, role_name string",
    "branch_directory": "id bigint, branch_name string, branch_email string, branch_type bigint",
    "directory_responses": "fetched_epoch bigint, body string",
}

# The mailing list is stored separately from the school's database.
DIRECTORY_TABLES = ("branch_directory", "directory_responses")
DATABASE_TABLES = tuple(name for name in SCHEMAS if name not in DIRECTORY_TABLES)


class SchemaMismatchError(ValueError):
    """Raised when a source table does not match the expected schema."""


def declared_schema(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


def check_schema(table: str, actual_schema: StructType) -> None:
    """Validate that ``actual_schema`` has exactly the table's declared columns and types, in any order."""
    declared = _column_types(declared_schema(table))
    actual = _column_types(actual_schema)
    mismatches = [
        f"{column}: declared {declared.get(column, 'absent')}, found {actual.get(column, 'absent')}"
        for column in declared | actual
        if declared.get(column) != actual.get(column)
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"Table {table} differs from its declaration ({'; '.join(mismatches)})"
        )


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
