"""Rasterize shapes laid out in Spark into one PNG image per branch."""

import struct
import unicodedata
import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array

from rollcall.sinks.task_rows import map_rows, repartition_across_cores

GLYPH_SCALE = 2
GLYPH_WIDTH = 6 * GLYPH_SCALE
GLYPH_HEIGHT = 7 * GLYPH_SCALE

_DASH_PIXELS = 12

# A 5x7 bitmap font: seven rows from top to bottom, each a hex byte whose low five bits are the pixels.
_GLYPHS = {
    " ": "00000000000000",
    '"': "0a0a0a00000000",
    "'": "04040800000000",
    "(": "02040808080402",
    ")": "08040202020408",
    "+": "0004041f040400",
    ",": "000000000c0408",
    "-": "0000001f000000",
    ".": "00000000000c0c",
    "/": "00010204081000",
    "0": "0e11131519110e",
    "1": "040c040404040e",
    "2": "0e11010204081f",
    "3": "1f02040201110e",
    "4": "02060a121f0202",
    "5": "1f101e0101110e",
    "6": "0608101e11110e",
    "7": "1f010204080808",
    "8": "0e11110e11110e",
    "9": "0e11110f01020c",
    ":": "000c0c000c0c00",
    "?": "0e110102040004",
    "A": "0e11111f111111",
    "B": "1e11111e11111e",
    "C": "0e11101010110e",
    "D": "1c12111111121c",
    "E": "1f10101e10101f",
    "F": "1f10101e101010",
    "G": "0e11101711110f",
    "H": "1111111f111111",
    "I": "0e04040404040e",
    "J": "0702020202120c",
    "K": "11121418141211",
    "L": "1010101010101f",
    "M": "111b1515111111",
    "N": "11111915131111",
    "O": "0e11111111110e",
    "P": "1e11111e101010",
    "Q": "0e11111115120d",
    "R": "1e11111e141211",
    "S": "0f10100e01011e",
    "T": "1f040404040404",
    "U": "1111111111110e",
    "V": "11111111110a04",
    "W": "1111111515150a",
    "X": "11110a040a1111",
    "Y": "1111110a040404",
    "Z": "1f01020408101f",
    "_": "0000000000001f",
}


def rasterize_images(shapes: DataFrame) -> DataFrame:
    """Render ``branch_id, layer, kind, x0, y0, x1, y1, colour, text`` rows to ``branch_id, content`` PNGs.

    ``kind`` is ``box``, ``line``, ``dashes`` or ``text``, and ``colour`` is ``0xRRGGBB``. Lower layers
    are drawn first. The lowest must be a single background box, which determines the image size.
    """
    shape = F.struct("layer", "kind", "x0", "y0", "x1", "y1", "colour", "text")
    images = (
        repartition_across_cores(shapes, "branch_id")
        .groupBy("branch_id")
        .agg(sort_array(collect_list(shape)).alias("shapes"))
    )
    return map_rows(images, _rasterize_image, "branch_id bigint, content binary")


def _rasterize_image(image: dict) -> list[dict]:
    background = image["shapes"][0]
    palette = sorted({shape["colour"] for shape in image["shapes"]})
    canvas = np.zeros((background["y1"], background["x1"]), np.uint8)
    for shape in image["shapes"]:
        palette_index = palette.index(shape["colour"])
        if shape["kind"] == "box":
            canvas[shape["y0"] : shape["y1"], shape["x0"] : shape["x1"]] = palette_index
            continue
        ys, xs = (
            _rasterize_text(shape)
            if shape["kind"] == "text"
            else _rasterize_line(shape)
        )
        in_bounds = (
            (ys >= 0) & (ys < canvas.shape[0]) & (xs >= 0) & (xs < canvas.shape[1])
        )
        canvas[ys[in_bounds], xs[in_bounds]] = palette_index
    return [{"branch_id": image["branch_id"], "content": _encode_png(canvas, palette)}]


def _rasterize_line(line: dict) -> tuple[np.ndarray, np.ndarray]:
    start = np.array([line["y0"], line["x0"]])
    end = np.array([line["y1"], line["x1"]])
    centres = np.linspace(start, end, np.abs(end - start).max() + 1).round().astype(int)
    if line["kind"] == "dashes":
        centres = centres[centres[:, 1] // _DASH_PIXELS % 2 == 0]
    stroke_offsets = np.argwhere(np.ones((3, 3))) - 1
    ys, xs = (centres[:, None] + stroke_offsets).reshape(-1, 2).T
    return ys, xs


def _rasterize_text(label: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return a label's pixel coordinates. Accents are stripped and unsupported characters render as ``?``."""
    chars = [
        c
        for c in unicodedata.normalize("NFKD", label["text"].upper())
        if not unicodedata.combining(c)
    ]
    glyph_rows = np.frombuffer(
        bytes.fromhex("".join(_GLYPHS.get(c, _GLYPHS["?"]) for c in chars)), np.uint8
    )
    bitmap = (
        np.unpackbits(glyph_rows.reshape(-1, 7, 1), axis=2)[:, :, 2:]
        .transpose(1, 0, 2)
        .reshape(7, 6 * len(chars))
    )
    ys, xs = np.nonzero(bitmap.repeat(GLYPH_SCALE, axis=0).repeat(GLYPH_SCALE, axis=1))
    return ys + label["y0"], xs + label["x0"]


def _encode_png(canvas: np.ndarray, palette: list[int]) -> bytes:
    """Encode the canvas as an 8-bit indexed PNG with unfiltered scanlines."""
    height, width = canvas.shape
    chunks = {
        b"IHDR": struct.pack(">IIBBBBB", width, height, 8, 3, 0, 0, 0),
        b"PLTE": b"".join(colour.to_bytes(3, "big") for colour in palette),
        b"IDAT": zlib.compress(np.pad(canvas, ((0, 0), (1, 0))).tobytes()),
        b"IEND": b"",
    }
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
        for chunk_type, data in chunks.items()
    )
