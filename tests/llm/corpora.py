"""Small test corpora. All languages, texts and data quality issues are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollcall.storage.scratch import materialize

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "ka lo mi ren tus va ne sor il da".split(),
    "bb": "zür ach wie dö pfe ung schl ei ko na".split(),
    "cc": "ло ми ра ско не ват ий за ду пре".split(),
}


def generate_text(seed: int, num_words: int = 80, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(num_words)
        )
        + "."
    )


LONG_TEXT = generate_text(0, 200_000)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "two words",
    "no\xa0break wide\x1cfile\x85next \x00nul",
    "🌱 é İSTANBUL ß 中文没有空格",
    "12 345 #*$%&|<> !!",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "x" * 70_000,
    LONG_TEXT,
]

# Covers nulls in every column, a duplicate row, and a duplicate ID with different texts.
EDGE_CASE_DOCUMENTS = [
    *((1000 + index, text, "aa", "web") for index, text in enumerate(EDGE_CASE_TEXTS)),
    *[(1100, generate_text(1100), None, None)] * 2,
    (1101, generate_text(1101), "aa", "web"),
    (1101, generate_text(1102), "aa", "web"),
    (None, generate_text(1103), "aa", "web"),
    (None, None, None, None),
]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a materialized DataFrame, padding short rows with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return materialize(spark.createDataFrame(arrow_table))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    names = (
        "base_failed block calibrates carried cell check component_id count cut decoded document fingerprint host ids "
        "input_0 input_1 kept key lang_pred length level luck n_bytes n_links n_tokens n_words node offset page path "
        "perplexity place places position rule run salt score secrets size slice slot target vector verdict weight"
    )
    return df.withColumns(
        {name: lit("clutter") for name in [*names.split(), "listed", "with.dot"]}
    )


def sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, rows), key=lambda row: [(cell is not None, cell) for cell in row]
    )


def connected_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each node's connected component. ``edges`` are index pairs into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
