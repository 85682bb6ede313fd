"""Render each branch's chart as an image with track bars, a labelled total line and a dashed trend line."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    ceil,
    col,
    concat,
    concat_ws,
    count_if,
    dense_rank,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    length,
    lit,
    log10,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from rollcall.functions.stats import sum_if
from rollcall.plans.delivery.manifest import get_directory_recipients
from rollcall.plans.reports.trend import chart_series
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sinks.branch_files import write_by_branch
from rollcall.sinks.png import GLYPH_HEIGHT, GLYPH_WIDTH, rasterize_images
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School
from rollcall.storage.scratch import create_scratch_path

CHART_IMAGE_FILE = "chart.png"

# Layout dimensions, in pixels.
_LEFT = 130
_TOP = 50
_BOTTOM = 690
_MIN_HEIGHT = 760
_WEEK_WIDTH, _WEEK_PADDING = 144, 12
_LEGEND_WIDTH, _LEGEND_ROW = 520, 26
_GRID_STEPS = 5

# Word-wrap legend text at 36 characters, splitting any word longer than that.
_LEGEND_WRAP_PATTERN = r"(?s).{1,36}(?:\s|\z)|.{36}"

_PAPER = 0xFFFFFF
_GRID = 0xE2E2DF
_INK = 0x333333
_RED = 0xD1242F
_BAR_COLOURS = [
    0x2A6FBB,
    0xE08A1E,
    0x2E9A5B,
    0x8257B8,
    0x8A5A44,
    0xD66BAE,
    0x6B6B6B,
    0xA3A321,
    0x1FA9B8,
    0x1B2F6B,
    0x9CC3EB,
    0xF5C583,
    0x9AD6A9,
    0xC5B0E0,
    0xC9A595,
    0xF2B9DB,
    0xB9B9B9,
    0xD6D67E,
    0x93DCE3,
    0x14563A,
]


def branch_chart_images(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Write each recipient branch's chart to ``branch_id=<id>/chart.png`` and return the file names and sizes."""
    recipients = get_directory_recipients(School(spark, source), settings)
    points = chart_series(spark, source, settings).join(
        recipients, "branch_id", "left_semi"
    )
    files = write_by_branch(
        render_chart_images(points, settings),
        folder or create_scratch_path(spark, "charts"),
    )
    return files.select(
        "branch_id", "file_name", col("segments")[0]["size"].alias("image_bytes")
    )


def render_chart_images(points: DataFrame, settings: Settings) -> DataFrame:
    """Render chart data to one image per branch, each as a single record for :func:`write_by_branch`."""
    return rasterize_images(
        build_chart_shapes(points, settings.period.week_count)
    ).select(
        "branch_id",
        lit(CHART_IMAGE_FILE).alias("file_name"),
        lit(0).cast("bigint").alias("record_no"),
        "content",
    )


def build_chart_shapes(points: DataFrame, weeks: int) -> DataFrame:
    """Convert chart data to shapes. Each point emits its own marks; week 0 points also emit the legend and axes."""
    right = _LEFT + weeks * _WEEK_WIDTH
    is_first_week = col("week_idx") == 0
    shapes = array(
        _data_marks(),
        when(is_first_week, _legend_entry(right + 30)),
        when(is_first_week & (col("kind") == "total"), _chart_frame(right)),
    )
    return _add_layout_columns(points).select(
        "branch_id", inline(flatten(array_compact(shapes)))
    )


def _add_layout_columns(points: DataFrame) -> DataFrame:
    """Add point coordinates, the branch's axis scale, and each series' legend caption and row position.

    Track captions are prefixed with their summary row number, which also identifies names the font cannot render.
    The y-axis has ``_GRID_STEPS`` steps above zero, and as many below as the trend line needs.
    """
    branch_window = Window.partitionBy("branch_id")
    series_window = branch_window.orderBy("kind", "series")
    point_window = branch_window.orderBy("kind", "series", "week_idx")
    raw_step = greatest(F.max("value").over(branch_window) / _GRID_STEPS, lit(1.0))
    magnitude = F.pow(10, floor(log10(raw_step)))
    lowest_step = least(
        floor(F.min("value").over(branch_window) / col("grid_step")), lit(0)
    )
    caption = when(
        col("kind") == "bar", concat_ws(". ", "series_no", "series")
    ).otherwise(col("series"))
    caption_rows = sum_if(col("week_idx") == 0, size("caption"))
    return (
        points.filter(col("value").isNotNull())
        .withColumn(
            "grid_step", (ceil(raw_step / magnitude) * magnitude).cast("bigint")
        )
        .withColumn("lowest_step", lowest_step)
        .withColumn("series_no", dense_rank().over(series_window))
        .withColumn("x", _LEFT + (col("week_idx") + 0.5) * _WEEK_WIDTH)
        .withColumn("y", _grid_steps_to_y(col("value") / col("grid_step")))
        .withColumn(
            "caption", regexp_extract_all(caption, lit(_LEGEND_WRAP_PATTERN), 0)
        )
        .withColumns(
            {
                "last_y": when(
                    col("week_idx") > 0, lag("y").over(point_window)
                ).otherwise(col("y")),
                "legend_row": caption_rows.over(point_window) - size("caption"),
                "legend_rows": caption_rows.over(branch_window),
                "bar_count": count_if(
                    (col("kind") == "bar") & (col("week_idx") == 0)
                ).over(branch_window),
            }
        )
    )


def _grid_steps_to_y(steps: Column | int) -> Column:
    """Convert a number of grid steps above zero to a pixel y-coordinate."""
    lowest_step = col("lowest_step")
    return _BOTTOM - (steps - lowest_step) * (_BOTTOM - _TOP) / (
        _GRID_STEPS - lowest_step
    )


def _data_marks() -> Column:
    x, y, kind = col("x"), col("y"), col("kind")
    last_x = when(col("week_idx") > 0, x - _WEEK_WIDTH).otherwise(x)
    bar_width = (_WEEK_WIDTH - 2 * _WEEK_PADDING) / greatest("bar_count", lit(1))
    bar_right = x - _WEEK_WIDTH / 2 + _WEEK_PADDING + bar_width * col("series_no")
    dates = split("week_label", "-")
    bar = array(
        _shape(
            2,
            "box",
            _bar_colour(),
            bar_right - bar_width,
            y,
            bar_right,
            _grid_steps_to_y(0),
        )
    )
    trend = array(_shape(3, "dashes", _RED, last_x, col("last_y"), x, y))
    # After a steep drop the line enters from above, so place the value label below the point if there is room.
    label_below = (y - col("last_y") > 3 * GLYPH_HEIGHT) & (
        y < _BOTTOM - 2 * GLYPH_HEIGHT
    )
    total = array(
        _shape(3, "line", _RED, last_x, col("last_y"), x, y),
        _label(
            col("value").cast("bigint"),
            x,
            y + when(label_below, 8).otherwise(-GLYPH_HEIGHT - 8),
            anchor=0.5,
        ),
        _label(dates[0], x, _BOTTOM + 12, anchor=0.5),
        _label(dates[1], x, _BOTTOM + 18 + GLYPH_HEIGHT, anchor=0.5),
    )
    return when(kind == "bar", bar).when(kind == "trend", trend).otherwise(total)


def _legend_entry(left: int) -> Column:
    kind = col("kind")
    top = _TOP + col("legend_row") * _LEGEND_ROW
    middle = top + GLYPH_HEIGHT / 2
    swatch = _shape(2, "box", _bar_colour(), left, top, left + 36, top + GLYPH_HEIGHT)
    stroke = _shape(
        3,
        when(kind == "trend", "dashes").otherwise("line"),
        _RED,
        left,
        middle,
        left + 36,
        middle,
    )
    caption = transform(
        "caption",
        lambda line, line_idx: _label(line, left + 46, top + line_idx * _LEGEND_ROW),
    )
    return array_append(caption, when(kind == "bar", swatch).otherwise(stroke))


def _chart_frame(right: int) -> Column:
    height = greatest(lit(_MIN_HEIGHT), 2 * _TOP + col("legend_rows") * _LEGEND_ROW)
    background = _shape(0, "box", _PAPER, 0, 0, right + _LEGEND_WIDTH, height)

    def build_grid_line(step: Column) -> Column:
        y = _grid_steps_to_y(step)
        tick_label = _label(
            col("grid_step") * step, _LEFT - 10, y - GLYPH_HEIGHT / 2, anchor=1
        )
        return array(_shape(1, "box", _GRID, _LEFT, y, right, y + 1), tick_label)

    grid = flatten(
        transform(sequence("lowest_step", lit(_GRID_STEPS)), build_grid_line)
    )
    return concat(
        array(background, _label(lit("Active members per week"), _LEFT, 10)), grid
    )


def _bar_colour() -> Column:
    return get(lit(_BAR_COLOURS), (col("series_no") - 1) % len(_BAR_COLOURS))


def _label(
    value: Column, x: Column | float, y: Column | float, anchor: float = 0
) -> Column:
    """Build a text shape that is left-, centre- or right-aligned at ``x`` for an ``anchor`` of 0, 0.5 or 1."""
    text = value.cast("string")
    return _shape(
        4, "text", _INK, x - length(text) * GLYPH_WIDTH * anchor, y, 0, 0, text=text
    )


def _shape(
    layer: int,
    kind: Column | str,
    colour: Column | int,
    *coords: Column | float,
    text: Column | str = ""
) -> Column:
    coord_fields = (
        lit(value).cast("int").alias(name)
        for name, value in zip(("x0", "y0", "x1", "y1"), coords)
    )
    style = {"layer": layer, "kind": kind, "colour": colour, "text": text}
    return struct(
        *coord_fields, *(lit(value).alias(name) for name, value in style.items())
    )
