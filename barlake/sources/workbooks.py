"""Named tables from spreadsheet workbooks (.xlsx).

Workbooks are read with the ``binaryFile`` source and parsed on the
executors with ``zipfile`` and ``xml.etree`` inside ``mapInPandas``; each
workbook is parsed independently, so many workbooks spread across tasks.
Sheets are parsed row by row and rows leave in pieces, so that memory does not
grow with the length of a table.
The first row of the named table is its header; every later row becomes a
map from header to cell text.  A broken workbook gives an error row.
"""

from __future__ import annotations

import io
from collections import deque
from collections.abc import Iterator
from itertools import islice
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
PIECE_ROWS = 10_000
ROWS_SCHEMA = "path string, row_no int, cells map<string,string>, error string"


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _row_index(ref: str) -> int:
    return int(re.search(r"[0-9]+", ref).group(0))


def _rels(z: zipfile.ZipFile, part: str) -> dict:
    d, f = posixpath.split(part)
    rel_path = posixpath.join(d, "_rels", f + ".rels")
    if rel_path not in z.namelist():
        return {}
    root = ET.fromstring(z.read(rel_path))
    return {r.get("Id"): posixpath.normpath(posixpath.join(d, r.get("Target")))
            for r in root.findall("rel:Relationship", NS)}


def _elements(z: zipfile.ZipFile, part: str, name: str) -> Iterator[ET.Element]:
    """The elements of one name in a part; they and all sheet rows are let go
    once they have been passed."""
    wanted, row, above = f"{{{NS['m']}}}{name}", f"{{{NS['m']}}}row", []
    with z.open(part) as xml:
        for event, element in ET.iterparse(xml, ("start", "end")):
            if event == "start":
                above.append(element)
                continue
            above.pop()
            if element.tag == wanted:
                yield element
            if above and element.tag in (wanted, row):
                above[-1].remove(element)


def _text(element: ET.Element) -> str:
    return "".join(t.text or "" for t in element.iter(f"{{{NS['m']}}}t"))


def _cell_rows(z: zipfile.ZipFile, sheet: str, ref: str, shared: list) -> Iterator[dict]:
    """Rows of the range ``ref`` below its header row; rows that the sheet leaves
    out are empty."""
    first, last = ref.split(":")
    c0, c1, r0, r1 = _col_index(first), _col_index(last), _row_index(first), _row_index(last)
    columns, header, done = range(c0, c1 + 1), None, r0 - 1
    named = lambda cells: [cells.get(ci) or f"column_{ci - c0 + 1}" for ci in columns]
    for row in _elements(z, sheet, "row"):
        cells, ri = {}, None
        for c in row.iter(f"{{{NS['m']}}}c"):
            ci, ri = _col_index(c.get("r")), _row_index(c.get("r"))
            if not (c0 <= ci <= c1 and r0 <= ri <= r1):
                continue
            kind = c.get("t")
            if kind == "inlineStr":
                val = _text(c)
            else:
                v = c.find("m:v", NS)
                val = v.text if v is not None else None
                if kind == "s" and val is not None:
                    val = shared[int(val)]
            cells[ci] = val
        if not cells:
            continue
        if ri <= done:
            raise ValueError(f"row {ri} comes after row {done}")
        if ri == r0:
            header, done = named(cells), r0
            continue
        header = header or named({})
        yield from ({h: None for h in header} for _ in range(max(done, r0) + 1, ri))
        yield {h: cells.get(ci) for h, ci in zip(header, columns)}
        done = ri
    header = header or named({})
    yield from ({h: None for h in header} for _ in range(max(done, r0) + 1, r1 + 1))


def table_rows(data: bytes, table_name: str) -> Iterator[dict]:
    """Rows (header -> text) of the named table in one workbook.

    All rows are read once before the first one is given, so a broken workbook
    raises its error and gives none."""
    z = zipfile.ZipFile(io.BytesIO(data))
    shared = [_text(si) for si in _elements(z, "xl/sharedStrings.xml", "si")] if "xl/sharedStrings.xml" in z.namelist() else []
    for sheet in [n for n in z.namelist() if re.match(r"xl/worksheets/sheet[0-9]+\.xml$", n)]:
        rels = _rels(z, sheet)
        for part in [tp.get(f"{{{NS['r']}}}id") for tp in _elements(z, sheet, "tablePart")]:
            if part not in rels:
                continue
            table = ET.fromstring(z.read(rels[part]))
            if table_name in (table.get("name"), table.get("displayName")):
                deque(_cell_rows(z, sheet, table.get("ref"), shared), maxlen=0)
                yield from _cell_rows(z, sheet, table.get("ref"), shared)
                return


def read_named_table(data: bytes, table_name: str) -> list:
    """All rows of ``table_rows``, for small workbooks."""
    return list(table_rows(data, table_name))


def _scan(table_name: str):
    columns = ["path", "row_no", "cells", "error"]

    def run(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    rows = enumerate(table_rows(content, table_name), start=1)
                    while piece := [(path, i, row, None) for i, row in islice(rows, PIECE_ROWS)]:
                        yield pd.DataFrame(piece, columns=columns)
                except Exception as e:
                    yield pd.DataFrame([(path, None, None, f"{type(e).__name__}: {e}")], columns=columns)
    return run


def scan_workbook_tables(spark: SparkSession, folder: str, table_name: str, glob: str = "*.xlsx") -> DataFrame:
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    return files.mapInPandas(_scan(table_name), ROWS_SCHEMA)
