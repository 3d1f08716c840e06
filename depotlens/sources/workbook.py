"""Uploaded Excel workbooks as a long cell table: (file, sheet_idx, sheet, row_idx, col_idx, value).

Files are read with the binaryFile source and decoded on executors, one file per task, with the
standard library's zipfile and XML parser (values only: shared and inline strings, numbers,
Booleans and cached formula results).  Everything after the cell table is DataFrame code.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package

CELL_SCHEMA = "file string, sheet_idx int, sheet string, row_idx int, col_idx int, value string"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def decode_workbook(name: str, content: bytes) -> list[tuple]:
    """Non-empty cells of every sheet of one .xlsx file, in sheet order."""
    rows = []
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", _NS)}
        for idx, sheet in enumerate(book.findall("m:sheets/m:sheet", _NS)):
            target = targets[sheet.get(f"{{{_NS['r']}}}id")]
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            root = ElementTree.fromstring(z.read(path))
            for c in root.iter(f"{{{_NS['m']}}}c"):
                m = _REF.match(c.get("r", ""))
                if not m:
                    continue
                kind = c.get("t", "n")
                v = c.find("m:v", _NS)
                if kind == "inlineStr":
                    is_ = c.find("m:is", _NS)
                    value = _text(is_) if is_ is not None else None
                elif v is None or v.text is None:
                    value = None
                elif kind == "s":
                    value = shared[int(v.text)]
                elif kind == "b":
                    value = "TRUE" if v.text == "1" else "FALSE"
                else:
                    value = v.text
                if value is None or value == "":
                    continue
                rows.append((name, idx, sheet.get("name"), int(m.group(2)) - 1, _col_index(m.group(1)), value))
    return rows


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["file", "sheet_idx", "sheet", "row_idx", "col_idx", "value"]
    for pdf in batches:
        out = []
        for name, content in zip(pdf["file"], pdf["content"]):
            out.extend(decode_workbook(name, bytes(content)))
        yield pd.DataFrame(out, columns=cols).astype({"sheet_idx": "int32", "row_idx": "int32", "col_idx": "int32"})


def read_workbook_cells(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Decode every workbook under `folder` (recursively) into the cell table.

    A file is named by its path relative to `folder`.  An unreadable file fails the job."""
    ship_package(spark)
    root = folder.rstrip("/")
    raw = (spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
           .load(root))
    rel = F.regexp_replace(F.col("path"), r"^.*?" + re.escape(root.split(":", 1)[-1]) + "/", "")
    files = raw.select(rel.alias("file"), "content").repartition(F.col("file"))
    return files.mapInPandas(_decode_batches, CELL_SCHEMA)
