"""Product archives: their grids, and the pixels of their band members, block by block, patch by patch or window by window.

An archive is the binary content of a ZIP file, or the path of one on storage that all executors see. Members are
read as streams, a strip of rows at a time, so a task holds an archive and one strip of each band, never whole rasters.
Whatever is wrong with an archive becomes a row that says so, and the others go on.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake.functions.raster import DEFAULT_INVALID_CLASSES

#: Resolution in metres at which each band is read, and the optical bands' numbers in the calibration lists.
RESOLUTION = {"B04": 10, "B08": 10, "B11": 20, "B12": 20, "SCL": 20}
BAND_IDS = {"B04": "3", "B08": "7", "B11": "11", "B12": "12"}
BLOCK_METRES = 240

GRID = "epsg int, origin_x double, origin_y double"
PIXELS = ", ".join(f"{b.lower()} array<float>" for b in BAND_IDS)


class Unusable(Exception):
    """What keeps an archive, or one of its bands, from being used."""


@contextmanager
def _reading(what: str):
    """Every error that damaged content can cause, as Unusable."""
    try:
        yield
    except (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, ValueError, TypeError, KeyError, EOFError, OSError, NotImplementedError, RuntimeError) as e:
        raise Unusable(f"{what}: {str(e) or type(e).__name__}") from e


class Member:
    """A band member of an archive, read from top to bottom."""

    def __init__(self, archive: zipfile.ZipFile, name: str):
        self.stream = archive.open(name)
        version = np.lib.format.read_magic(self.stream)
        read_header = np.lib.format.read_array_header_1_0 if version == (1, 0) else np.lib.format.read_array_header_2_0
        self.shape, by_column, self.kind = read_header(self.stream)
        if len(self.shape) != 2 or by_column or self.kind.hasobject:
            raise ValueError("not a raster of rows")
        self.row = 0

    def rows(self, top: int, bottom: int) -> np.ndarray:
        """Rows ``top`` to ``bottom`` (end exclusive); none above those that were read before."""
        size = self.shape[1] * self.kind.itemsize
        to_skip = (top - self.row) * size
        while to_skip:
            to_skip -= len(self.stream.read(min(to_skip, 1 << 20))) or self._cut_short()
        data = self.stream.read((bottom - top) * size)
        if len(data) < (bottom - top) * size:
            self._cut_short()
        self.row = bottom
        return np.frombuffer(data, self.kind).reshape(-1, self.shape[1])

    def _cut_short(self):
        raise EOFError("the member ends early")


class Archive:
    """One product's archive; ``Unusable`` is raised where it can't be read."""

    def __init__(self, source: bytes | str | None):
        with _reading("archive"):
            self.zip = zipfile.ZipFile(io.BytesIO(source or b"") if not isinstance(source, str) else source)
            self.names = self.zip.namelist()

    def _document(self, name: str) -> ElementTree.Element:
        with _reading(name):
            found = [n for n in self.names if n.rsplit("/", 1)[-1] == name]
            if not found:
                raise KeyError("missing")
            return ElementTree.fromstring(self.zip.read(found[0]))

    def grid(self) -> dict:
        """Coordinate system and upper-left corner, and (rows, columns) by resolution."""
        root = self._document("MTD_TL.xml")
        with _reading("MTD_TL.xml"):
            sizes = {int(s.get("resolution", 0)): (int(s.findtext("NROWS", "")), int(s.findtext("NCOLS", ""))) for s in root.iter("Size")}
            corner = next((g for g in root.iter("Geoposition") if g.get("resolution") == "10"), None)
            if corner is None or 10 not in sizes:
                raise KeyError("no 10 m grid")
            return {"epsg": int(root.findtext(".//HORIZONTAL_CS_CODE", "").rsplit(":", 1)[-1]),
                    "origin_x": float(corner.findtext("ULX", "")), "origin_y": float(corner.findtext("ULY", "")), "sizes": sizes}

    def calibration(self) -> Callable[[str, np.ndarray], np.ndarray]:
        """A function of band and digital numbers that gives reflectance, NaN for no data and saturated pixels."""
        root = self._document("MTD_MSIL2A.xml")
        with _reading("MTD_MSIL2A.xml"):
            divisor = float(root.findtext(".//BOA_QUANTIFICATION_VALUE", ""))
            special = {v.findtext("SPECIAL_VALUE_TEXT", "").strip(): int(v.findtext("SPECIAL_VALUE_INDEX", "")) for v in root.iter("Special_Values")}
            offsets = {v.get("band_id", "").strip(): int(v.text) for v in root.iter("BOA_ADD_OFFSET")}
        missing = [special[k] for k in ("NODATA", "SATURATED") if k in special]

        def reflectance(band: str, numbers: np.ndarray) -> np.ndarray:
            values = (numbers.astype(np.float64) + offsets.get(BAND_IDS[band], 0)) / divisor
            values[np.isin(numbers, missing)] = np.nan
            return values

        return reflectance

    def band(self, band: str, sizes: dict) -> Member:
        """The member of ``band`` at its resolution, from the start; it must have the size that the grid says."""
        with _reading(band):
            ending = re.compile(rf"(^|[/_]){band}_{RESOLUTION[band]}m\.npy$")
            found = [n for n in self.names if ending.search(n)]
            if not found:
                raise KeyError("missing")
            member = Member(self.zip, found[0])
            if member.shape != sizes.get(RESOLUTION[band]):
                raise ValueError(f"{member.shape} pixels, not those of the grid")
            return member

    def check(self, band: str, sizes: dict) -> None:
        """Read the whole member: only its end tells whether the checksum fits."""
        member = self.band(band, sizes)
        with _reading(band):
            size = member.shape[0] * member.shape[1] * member.kind.itemsize
            while part := member.stream.read(1 << 20):
                size -= len(part)
            if size:
                raise EOFError("the member has another length than its header says")


def fine_rows(member: Member, band: str, top: int, bottom: int) -> np.ndarray:
    """Rows of the 10 m grid; a 20 m pixel becomes 2 x 2 equal ones."""
    if RESOLUTION[band] == 10:
        return member.rows(top, bottom)
    coarse = member.rows(top // 2, (bottom + 1) // 2)
    return coarse.repeat(2, axis=0).repeat(2, axis=1)[top % 2:top % 2 + bottom - top]


def _arrays(rows: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """Rasters as lists in row order, NaN as null."""
    flat = np.concatenate([r.ravel() for r in rows]) if rows else np.empty(0)
    ends = np.cumsum([0, *(r.size for r in rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.astype(kind.to_pandas_dtype()), kind, mask=np.isnan(flat) if flat.dtype.kind == "f" else None))


def _column(values: list, kind: pa.DataType) -> pa.Array:
    if not pa.types.is_list(kind) or not any(isinstance(v, np.ndarray) for v in values):
        return pa.array(values, kind)
    if all(isinstance(v, np.ndarray) for v in values):
        return _arrays(values, kind.value_type)
    return pa.concat_arrays([_arrays([v], kind.value_type) if isinstance(v, np.ndarray) else pa.nulls(1, kind) for v in values])


def _each(archives: DataFrame, extra: list[str], schema: str, read: Callable[..., Iterator[dict]], held: int = 16) -> DataFrame:
    """The rows that ``read(archive, row)`` gives for each archive; a row with ``problem`` if it is unusable."""
    spark = archives.sparkSession
    kinds = {f.name: _arrow(f.dataType) for f in spark.createDataFrame([], schema).schema}

    def batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([_column([r.get(c) for r in rows], k) for c, k in kinds.items()], names=list(kinds))

    def fn(batches):
        rows = []
        for part in batches:
            for k in range(len(part)):
                row = part.slice(k, 1).to_pylist()[0]
                try:
                    for found in read(row):
                        rows.append({"product_name": row["product_name"], **found})
                        if len(rows) >= held:
                            yield batch(rows)
                            rows = []
                except Unusable as e:
                    rows.append({"product_name": row["product_name"], "problem": str(e)[:500]})
        if rows:
            yield batch(rows)

    return archives.select("product_name", "archive", *extra).mapInArrow(fn, schema)


def _arrow(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return pa.list_(_arrow(kind.elementType)) if kind.typeName() == "array" else to_arrow_type(kind)


def read_grids(archives: DataFrame) -> DataFrame:
    """Each archive's 10 m grid, from its small metadata alone: epsg, origin_x, origin_y, height, width; else ``problem``.

    ``archives`` has product_name and archive (content or path), here as everywhere in this module.
    """
    def read(row):
        grid = Archive(row["archive"]).grid()
        yield {**grid, "height": grid["sizes"][10][0], "width": grid["sizes"][10][1]}

    return _each(archives, [], f"product_name string, problem string, {GRID}, height int, width int", read, held=1000)


def read_blocks(archives: DataFrame) -> DataFrame:
    """Each band as blocks of 240 m with its grid: band, res_m, block_row, block_col, height, width and dn.

    A band that can't be read gives one row with ``problem`` and no pixels, and the others are returned; an archive that can't
    be opened or has no grid gives one row without a band.
    """
    def read(row):
        archive = Archive(row["archive"])
        grid = archive.grid()
        for band, metres in RESOLUTION.items():
            try:
                archive.check(band, grid["sizes"])
            except Unusable as e:
                yield {**grid, "band": band, "res_m": metres, "problem": str(e)[:500]}
                continue
            member, step = archive.band(band, grid["sizes"]), BLOCK_METRES // metres
            for top in range(0, member.shape[0], step):
                strip = member.rows(top, min(top + step, member.shape[0])).astype(np.int32)
                for left in range(0, member.shape[1], step):
                    block = strip[:, left:left + step]
                    yield {**grid, "band": band, "res_m": metres, "block_row": top // step, "block_col": left // step,
                           "height": block.shape[0], "width": block.shape[1], "dn": block}

    return _each(archives, [], f"product_name string, problem string, {GRID}, band string, res_m int, block_row int, block_col int, height int, width int, dn array<int>", read, held=2000)


def _opened(row: dict) -> tuple[Archive, dict, Callable]:
    """The archive, its grid and calibration, once all of its bands are known to be whole."""
    archive = Archive(row["archive"])
    grid, reflectance = archive.grid(), archive.calibration()
    for band in RESOLUTION:
        archive.check(band, grid["sizes"])
    return archive, grid, reflectance


def read_patches(archives: DataFrame, size: int = 256, max_invalid: float = 0.2, invalid_classes=DEFAULT_INVALID_CLASSES) -> DataFrame:
    """Square patches of ``size`` 10 m pixels, side by side from the grid's corner, of which at most ``max_invalid`` are invalid.

    Returns epsg, origin_x and origin_y of the grid, patch_row, patch_col, n_invalid (pixels of ``invalid_classes``), reflectance
    of the four bands and their means, and scl. If any band, the grid or the calibration can't be read, the archive gives one row
    with ``problem`` and no patch. Partial patches don't exist.
    """
    invalid = sorted(invalid_classes)

    def read(row):
        archive, grid, reflectance = _opened(row)
        members = {band: archive.band(band, grid["sizes"]) for band in RESOLUTION}
        rows, columns = grid["sizes"][10]
        for top in range(0, rows - size + 1, size):
            strips = {band: fine_rows(member, band, top, top + size) for band, member in members.items()}
            flags = np.isin(strips["SCL"], invalid)
            for left in range(0, columns - size + 1, size):
                n_invalid = int(flags[:, left:left + size].sum())
                if n_invalid > max_invalid * size * size:
                    continue
                found = {**grid, "patch_row": top // size, "patch_col": left // size, "n_invalid": n_invalid, "scl": strips["SCL"][:, left:left + size]}
                for band in BAND_IDS:
                    values = reflectance(band, strips[band][:, left:left + size])
                    found[band.lower()] = values
                    found[f"mean_{band.lower()}"] = None if np.isnan(values).all() else float(np.nanmean(values))
                yield found

    means = ", ".join(f"mean_{b.lower()} double" for b in BAND_IDS)
    return _each(archives, [], f"product_name string, problem string, {GRID}, patch_row int, patch_col int, n_invalid bigint, {PIXELS}, scl array<tinyint>, {means}", read)


def read_windows(archives: DataFrame, invalid_classes=DEFAULT_INVALID_CLASSES) -> DataFrame:
    """The pixels of each window: reflectance of the four bands at 10 m, and ``invalid``, true where the class is one of ``invalid_classes``.

    ``archives`` also has windows, an array of (aoi_id, row0, col0, height_px, width_px), all inside the 10 m grid. Returns a row per
    window, in order; where the archive can't be used, with ``problem`` and no pixels.
    """
    invalid = sorted(invalid_classes)

    def read(row):
        try:
            archive, grid, reflectance = _opened(row)
        except Unusable as e:
            yield from ({**window, "problem": str(e)[:500]} for window in row["windows"])
            return
        for window in row["windows"]:
            cut = {band: fine_rows(archive.band(band, grid["sizes"]), band, window["row0"], window["row0"] + window["height_px"])
                   [:, window["col0"]:window["col0"] + window["width_px"]] for band in RESOLUTION}
            yield {**window, **{b.lower(): reflectance(b, cut[b]) for b in BAND_IDS}, "invalid": np.isin(cut["SCL"], invalid)}

    return _each(archives.where(F.size("windows") > 0), ["windows"],
                 f"product_name string, problem string, aoi_id string, row0 int, col0 int, height_px int, width_px int, {PIXELS}, invalid array<boolean>", read)
