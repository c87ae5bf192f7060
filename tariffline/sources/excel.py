"""Distributed reading of ``.xlsx`` broker workbooks.

Workbooks come as a table of files with their bytes, from Spark's binary file
source or from a stored table, and are decoded on the executors inside
``mapInArrow``. A workbook is a zip archive and cannot be split, so parallelism
is per file, and a sheet is bounded by the format's 1,048,576 rows. The header
row is matched against the allow-list after trimming, so files with missing,
extra, reordered or space-padded headers line up; an absent origin-country
column becomes ``''``.

The decoder reads the first worksheet in tab order, shared and inline strings
and plain values. Cells are returned as text and typed afterwards with Spark
casts; a date cell is turned into ``yyyy/M/d`` text. A file that cannot be read
as a workbook gives one row that names the ``problem``, so a damaged file
neither stops the job nor goes unnoticed.
"""

from __future__ import annotations

import io
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffline import rules, schemas

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
_NUMBER = re.compile(r"^[0-9]+(\.[0-9]+)?$")

# Target types of the shipment fields after decoding (the others stay text).
_LONG_FIELDS = ("HS_Code", "Quantity", "Total_Dollar_Amount", "USD_Unit_Price", "Total_Rupees_Amount",
                "Rupees_Unit_Price")
_DOUBLE_FIELDS = ("Trans_Amount_Foreign_Currency", "Trans_Unit_Price_Foreign_Currency")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    names = set(z.namelist())
    try:
        book = ET.fromstring(z.read("xl/workbook.xml"))
        first = book.find(f"{_MAIN}sheets/{_MAIN}sheet")
        rid = first.get(f"{_REL}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(f"{_PKG_REL}Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                path = target if target.startswith("xl/") else f"xl/{target}"
                if path in names:
                    return path
    except (KeyError, AttributeError, ET.ParseError):
        pass
    return "xl/worksheets/sheet1.xml"


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.iter(f"{_MAIN}si")]


def _text(string: ET.Element) -> str:
    """The text of a string, plain or in formatted runs, without its phonetic guide."""
    parts = [*string.findall(f"{_MAIN}t"), *string.findall(f"{_MAIN}r/{_MAIN}t")]
    return "".join(t.text or "" for t in parts)


def _days_before_1900(z: zipfile.ZipFile) -> int:
    """Days to add to date cells of a workbook that counts from 1904."""
    if "xl/workbook.xml" not in z.namelist():
        return 0
    properties = ET.fromstring(z.read("xl/workbook.xml")).find(f"{_MAIN}workbookPr")
    return 1462 if properties is not None and properties.get("date1904") in ("1", "true") else 0


def sheet_rows(data: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """(1-based row number, cell texts by column) of the first worksheet, streamed."""
    z = zipfile.ZipFile(io.BytesIO(data))
    shared = _shared_strings(z)
    with z.open(_first_sheet_path(z)) as fh:
        for _, elem in ET.iterparse(fh, events=("end",)):
            if elem.tag != f"{_MAIN}row":
                continue
            cells: dict[int, str | None] = {}
            for c in elem.iter(f"{_MAIN}c"):
                m = _CELL_REF.match(c.get("r", ""))
                col = _column_index(m.group(1)) if m else len(cells)
                kind = c.get("t")
                v = c.find(f"{_MAIN}v")
                if kind == "s" and v is not None and v.text is not None:
                    cells[col] = shared[int(v.text)]
                elif kind == "inlineStr":
                    string = c.find(f"{_MAIN}is")
                    cells[col] = _text(string) if string is not None else None
                elif kind == "d" and v is not None and v.text:
                    cells[col] = v.text[:10].replace("-", "/")
                else:
                    cells[col] = v.text if v is not None else None
            row = [cells.get(i) for i in range(max(cells) + 1)] if cells else []
            yield int(elem.get("r", 0)), row
            elem.clear()


#: What reading a damaged or foreign file can raise.
_DAMAGE = (zipfile.BadZipFile, zlib.error, struct.error, ET.ParseError, EOFError, LookupError, ValueError, RuntimeError)
_CHUNK_ROWS = 10_000


def _sheet_columns(content: bytes, header_row: int | None, names: Sequence[str], origin: str) -> Iterator[dict[str, list]]:
    """The lines below the header as columns, in chunks; the first chunk also has the header cells."""
    headers, positions, chunk = None, {}, {h: [] for h in names}
    date = next(h for h, name in rules.HEADER_TRANSLATIONS.items() if name == "Date")
    shift = _days_before_1900(zipfile.ZipFile(io.BytesIO(content)))
    for number, row in sheet_rows(content):
        if headers is None:
            trimmed = [(h or "").strip() for h in row]
            if number == header_row or (header_row is None and sum(h in trimmed for h in names) >= 3):
                headers = [h or "" for h in row]
                positions = {h: trimmed.index(h) for h in names if h in trimmed}
                if not positions:
                    raise ValueError("the header row names no known column")
            continue
        if not any(v not in (None, "") for v in row):
            continue
        for h in names:
            i = positions.get(h)
            value = (row[i] or None) if i is not None and i < len(row) else None
            if shift and h == date and value and _NUMBER.fullmatch(value):
                value = str(float(value) + shift)
            chunk[h].append(value if i is not None or h != origin else "")
        if len(chunk[names[0]]) == _CHUNK_ROWS:
            yield {"headers": headers, **chunk}
            chunk = {h: [] for h in names}
    if headers is None:
        raise ValueError("there is no header row")
    yield {"headers": headers, **chunk}


def _decoder(header_row: int | None, names: Sequence[str], schema: pa.Schema):
    def lines(path: str, landed: object, chunk: dict[str, list]) -> pa.RecordBatch:
        n = len(chunk[names[0]])
        # the header cells travel once per chunk, on its first row
        columns = {"source_file": [path] * n, "loaded_at": [landed] * n, "problem": [None] * n,
                   "headers": [chunk["headers"], *[None] * (n - 1)][:n], **{h: chunk[h] for h in names}}
        return pa.RecordBatch.from_pydict(columns, schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, landed, content in zip(*(batch.column(i) for i in range(3))):
                path, landed = path.as_py(), landed.as_py()
                try:  # a file counts as a whole: damage found late takes its earlier lines along
                    chunks = _sheet_columns(content.as_py() or b"", header_row, names, rules.ORIGIN_COUNTRY_HEADER)
                    found = [lines(path, landed, chunk) for chunk in chunks]
                except _DAMAGE as problem:
                    text = f"{type(problem).__name__}: {problem}"
                    found = [pa.RecordBatch.from_pylist([{"source_file": path, "loaded_at": landed, "problem": text}], schema)]
                yield from (b for b in found if len(b))

    return decode


def decode_workbooks(files: DataFrame, header_row: int | None = 8, allowed: Sequence[str] = rules.ALLOWED_HEADERS,
                     translations: dict[str, str] = rules.HEADER_TRANSLATIONS) -> DataFrame:
    """Decode (path, landing time, bytes) rows into shipment lines with English column names and typed values.

    Returns ``source_file``, ``loaded_at``, the seventeen shipment fields (``Date`` still as text),
    ``headers`` (the header cells as written, on some rows of each workbook) and ``problem``. A file that is
    no readable workbook gives a single row with only its name, time and problem. ``header_row`` is the
    1-based sheet row of the header; with ``None`` the first row naming at least three allow-listed headers
    is used. Empty cells are null. Keep the result before reading it twice, or every file is decoded twice.
    """
    schema = pa.schema([("source_file", pa.string()), ("loaded_at", pa.timestamp("us")), ("problem", pa.string()),
                        ("headers", pa.list_(pa.string())), *((h, pa.string()) for h in allowed)])
    fields = ", ".join(f"`{h}` string" for h in allowed)
    path, landed, content = files.columns[:3]
    decoded = files.select(path, F.col(landed).cast("timestamp_ntz").alias(landed), content).mapInArrow(
        _decoder(header_row, list(allowed), schema),
        f"source_file string, loaded_at timestamp_ntz, problem string, headers array<string>, {fields}")
    named = decoded.withColumnsRenamed({h: translations[h] for h in allowed})
    typed = []
    for name in schemas.SHIPMENT_FIELDS:
        c = F.trim(F.col(name))
        if name in _LONG_FIELDS:
            typed.append(c.try_cast("double").cast("long").alias(name))
        elif name in _DOUBLE_FIELDS:
            typed.append(c.try_cast("double").alias(name))
        elif name == "Date":
            # a date stored as a spreadsheet serial number (days since 1899-12-30) becomes y/M/d text
            serial = F.date_add(F.lit("1899-12-30").cast("date"), F.floor(c.try_cast("double")).cast("int"))
            typed.append(F.when(c.rlike(_NUMBER.pattern), F.date_format(serial, "yyyy/M/d"))
                         .otherwise(F.col(name)).alias(name))
        else:
            typed.append(F.col(name))
    return named.select("source_file", "loaded_at", *typed, "headers", "problem")


def read_workbooks(spark: SparkSession, paths: str | Sequence[str], header_row: int | None = 8) -> DataFrame:
    """``decode_workbooks`` of the files at ``paths``, named ``FOLDER/NAME``; ``loaded_at`` is the file time."""
    files = spark.read.format("binaryFile").load(paths if isinstance(paths, str) else list(paths))
    return decode_workbooks(files.select(F.regexp_extract("path", r"([^/]+/[^/]+)$", 1), "modificationTime", "content"),
                            header_row)


def workbook_files_of(workbooks: DataFrame) -> DataFrame:
    """One row per decoded workbook in the form of the workbook table (path, folder, headers, rows)."""
    return (workbooks.where("problem is null").groupBy("source_file")
            .agg(F.first("headers", ignorenulls=True).alias("headers"), F.count(F.lit(1)).alias("n_rows"),
                 F.max("loaded_at").alias("modified_at"))
            .select(F.col("source_file").alias("file_path"),
                    F.regexp_extract("source_file", r"^(.*)/[^/]*$", 1).alias("year_folder"),
                    "headers", "n_rows", "modified_at"))
