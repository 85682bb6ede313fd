"""Read the branch directory, a mailing list supplied as a JSON array separately from the database."""

import logging
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    regexp_replace,
    schema_of_variant,
    sha2,
    size,
    when,
)

from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School

logger = logging.getLogger(__name__)

ENTRY_COLUMNS = ("id", "branch_name", "branch_email", "branch_type")

# Parsing fields as strings preserves values of any JSON type, so one malformed code cannot invalidate a document.
_STRING_ENTRIES_SCHEMA = "array<struct<id string, branch_name string, branch_email string, branch_type string>>"
_VARIANT_CODES_SCHEMA = "array<struct<id variant, branch_type variant>>"
_STRING_OR_NUMBER_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def directory_json_load(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse all directory responses into typed entries with status ``kept``, ``excluded_type`` or ``incomplete``.

    A body that is not a valid JSON array of objects is logged and produces one row with status ``unreadable``.
    """
    entries = parse_directory(School(spark, source).table("directory_responses"))
    is_unreadable = col("entry_idx").isNull()
    for response in (
        entries.filter(is_unreadable).select("fetched_epoch").toLocalIterator()
    ):
        logger.warning(
            "The directory fetched at %s is unreadable", response.fetched_epoch
        )
    status = when(is_unreadable, "unreadable").otherwise(entry_status(settings))
    return entries.select(
        "fetched_epoch", "entry_idx", *ENTRY_COLUMNS, status.alias("status")
    )


def scan_directory(
    spark: SparkSession, location: str, timeout_seconds: float = 60
) -> DataFrame:
    """Read the ``branch_directory`` table from JSON files or an HTTP(S) URL. Raises if a document is malformed."""
    if location.startswith(("http://", "https://")):
        with urlopen(location, timeout=timeout_seconds) as response:
            documents = spark.createDataFrame(
                pa.table({"body": [response.read().decode("utf-8-sig")]})
            )
    else:
        documents = spark.read.text(location, wholetext=True).toDF("body")
    entries = parse_directory(documents)
    if not entries.filter(col("entry_idx").isNull()).isEmpty():
        raise ValueError("The branch directory is not a JSON array of objects")
    return entries.select(*ENTRY_COLUMNS)


def entry_status(settings: Settings) -> Column:
    """Return the reason an entry receives no report, or ``kept``. A null branch type does not exclude an entry."""
    is_incomplete = (
        col("id").isNull() | col("branch_name").isNull() | col("branch_email").isNull()
    )
    is_excluded = col("branch_type").isin(*settings.unmailed_branch_types)
    return (
        when(is_excluded, "excluded_type")
        .when(is_incomplete, "incomplete")
        .otherwise("kept")
    )


def filter_directory(directory: DataFrame, settings: Settings) -> DataFrame:
    """Return the entries eligible to receive a report."""
    return directory.filter(entry_status(settings) == "kept")


def parse_directory(documents: DataFrame) -> DataFrame:
    """Parse and explode ``body`` into one row per entry. A malformed body yields one row with a null ``entry_idx``."""
    body, entry = col("body"), col("entry")
    typed_entry = get("typed", col("entry_idx"))
    # Parsing would normalize a number such as 1.50, so names and addresses come from a copy with numbers quoted.
    quoted_entries = from_json(
        regexp_replace(body, _STRING_OR_NUMBER_PATTERN, '"$1$2"'),
        _STRING_ENTRIES_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )

    def extract_string_field(name: str) -> Column:
        is_number = entry[name].rlike(r'\A"?-?([0-9]|Infinity)')
        return (
            when(is_number, get("quoted", col("entry_idx"))[name])
            .otherwise(entry[name])
            .alias(name)
        )

    return (
        documents.withColumn("entries", _parse_strict_json_array(body))
        .filter(col("entries").isNull() | (size("entries") > 0))
        .withColumns(
            {
                "typed": from_json(body, _VARIANT_CODES_SCHEMA, _STRICT_JSON_OPTIONS),
                "quoted": quoted_entries,
            }
        )
        .select("*", posexplode_outer("entries").alias("entry_idx", "entry"))
        .select(
            *(name for name in documents.columns if name != "body"),
            "entry_idx",
            _parse_integer_code(entry["id"], typed_entry["id"]).alias("id"),
            extract_string_field("branch_name"),
            extract_string_field("branch_email"),
            _parse_integer_code(entry["branch_type"], typed_entry["branch_type"]).alias(
                "branch_type"
            ),
        )
    )


def _parse_strict_json_array(body: Column) -> Column:
    """Parse ``body`` as exactly one JSON array of objects, returning null for anything else.

    ``from_json`` accepts a single object and ignores trailing text. To reject both, the body is parsed as the
    first of two arrays. The second is a sentinel containing the body's hash, which the body cannot forge.
    """
    body_hash = sha2(body, 256)
    wrapped_json = concat(lit("["), body, lit(',[{"id":"'), body_hash, lit('"}]]'))
    arrays = from_json(
        wrapped_json, f"array<{_STRING_ENTRIES_SCHEMA}>", _STRICT_JSON_OPTIONS
    )
    entries = get(arrays, 0)
    sentinel = get(get(arrays, 1), 0)
    return when((sentinel["id"] == body_hash) & forall(entries, isnotnull), entries)


def _parse_integer_code(text: Column, typed: Column) -> Column:
    """Parse a JSON integer or an unsigned digit string as a bigint. Returns null on invalid input or overflow."""
    is_negative_integer = text.rlike(r"\A-[0-9]+\z") & (
        schema_of_variant(typed) != "STRING"
    )
    return when(
        text.rlike(r"\A[0-9]+\z") | is_negative_integer, text.try_cast("bigint")
    )
