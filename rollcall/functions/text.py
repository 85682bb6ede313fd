"""String expressions for formatting names, normalizing comparison keys and building CSV rows."""

from collections.abc import Iterable
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    substr,
    substring,
    transform,
    trim,
    upper,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

# Matches a run of cased letters or a run of any other characters.
_LETTER_RUNS = r"[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+"


def title_case(text: Column) -> Column:
    """Capitalize each run of letters, e.g. ``d'aru-BEL`` becomes ``D'Aru-Bel``.

    ``initcap`` treats only spaces as word boundaries. Most names are a single ASCII word and skip the split.
    """
    runs = regexp_extract_all(text, lit(_LETTER_RUNS), 0)
    capitalized_runs = array_join(transform(runs, _capitalize), "")
    return when(text.rlike(r"\A[A-Za-z]+\z"), _capitalize(text)).otherwise(
        capitalized_runs
    )


def _capitalize(run: Column) -> Column:
    """Capitalize a run. An ASCII first letter uses upper case, which equals title case and is much faster."""
    ascii_capitalized = concat(upper(substring(run, 1, 1)), substr(lower(run), lit(2)))
    return when(F.ascii(run) < 128, ascii_capitalized).otherwise(initcap(run))


def full_name(first_name: Column, last_name: Column) -> Column:
    """Join the title-cased first and last names with a space. Returns null if either is null."""
    return concat(title_case(first_name), lit(" "), title_case(last_name))


def normalize_for_comparison(text: Column) -> Column:
    """Trim and lowercase text. Empty strings become null so that they never match."""
    return lower(nullif(trim(text), lit("")))


def yes_no(condition: Column) -> Column:
    """Return ``Yes`` if the condition is true, otherwise ``No``."""
    return when(condition, "Yes").otherwise("No")


def fill_template(template: str, **values: Column) -> Column:
    """Substitute columns for the ``{name}`` placeholders in a template. Use ``{{`` and ``}}`` for literal braces."""
    parts = [lit("")]
    for literal, field, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if field is None:
            continue
        if field not in values:
            raise ValueError(
                f"Template field {{{field}}} is not one of {sorted(values)}"
            )
        parts.append(values[field])
    return concat(*parts)


def escape_csv_field(text: Column) -> Column:
    """Quote and escape a CSV field if it contains a comma, double quote or line break."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[",\r\n]'), quoted).otherwise(text)


def format_csv_row(fields: Iterable[Column]) -> Column:
    """Join fields with commas, leaving nulls empty. Free text must be escaped with :func:`escape_csv_field` first."""
    return array_join(array(*(field.cast("string") for field in fields)), ",", "")
