"""Reports as single files with the names that their readers expect.

Spark's own writers name files after tasks. ``ReportFiles`` is a data source (``df.write.format("report_file")``)
whose rows carry the name of their file. Each file is written by one task under a hidden name and gets its real
one when all tasks are done, so a lost task leaves no part of a report under a report's name.

A name that ends in ``.xlsx`` gives a workbook, any other a CSV file. Both have a header row. A null is an
empty cell; in CSV an empty text is ``""``.
"""

from __future__ import annotations

import re
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from io import TextIOWrapper
from itertools import chain, groupby
from typing import IO
from xml.sax.saxutils import escape

from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from shelfsync.sources import snapshots

_FILE = "_file"
# A sheet holds so many rows, its header included; more go on in another sheet.
SHEET_ROWS = 1_048_576
_CONTROL = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f]")
_XML = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_KIND = "application/vnd.openxmlformats-officedocument.spreadsheetml"


def _text(value: object) -> str:
    return str(value).lower() if isinstance(value, bool) else str(value)


def _csv_value(value: object) -> str:
    if value is None:
        return ""
    text = _text(value)
    return '"' + text.replace('"', '""') + '"' if not text or re.search('[",\r\n]', text) else text


def write_csv(out: IO[bytes], headers: Sequence[str], rows: Iterator[tuple]) -> None:
    with TextIOWrapper(out, encoding="utf-8", newline="") as text:
        for row in chain([headers], rows):
            text.write(",".join(map(_csv_value, row)) + "\n")


def _cell(value: object) -> str:
    if value is None:
        return "<c/>"
    # Numbers of more digits than a cell keeps are texts.
    if isinstance(value, (int, float)) and not isinstance(value, bool) and len(str(value)) <= 15:
        return f"<c><v>{value}</v></c>"
    text = _CONTROL.sub(lambda c: f"_x{ord(c[0]):04X}_", escape(_text(value)))
    return f'<c t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def write_workbook(out: IO[bytes], headers: Sequence[str], rows: Iterator[tuple]) -> None:
    """A workbook of plain sheets, written row by row."""
    sheets, row = 0, next(rows, None)
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as package:
        while row is not None or not sheets:
            sheets += 1
            with package.open(f"xl/worksheets/sheet{sheets}.xml", "w", force_zip64=True) as sheet:
                sheet.write(f'{_XML}<worksheet xmlns="{_MAIN}"><sheetData><row>{"".join(map(_cell, headers))}</row>'.encode())
                for _ in range(SHEET_ROWS - 1):
                    if row is None:
                        break
                    sheet.write(f"<row>{''.join(map(_cell, row))}</row>".encode())
                    row = next(rows, None)
                sheet.write(b"</sheetData></worksheet>")
        numbers = range(1, sheets + 1)
        listed = "".join(f'<sheet name="Sheet{i}" sheetId="{i}" r:id="rId{i}"/>' for i in numbers)
        links = "".join(f'<Relationship Id="rId{i}" Type="{_LINKS}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i in numbers)
        kinds = "".join(f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{_KIND}.worksheet+xml"/>' for i in numbers)
        package.writestr("xl/workbook.xml", f'{_XML}<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}"><sheets>{listed}</sheets></workbook>')
        package.writestr("xl/_rels/workbook.xml.rels", f'{_XML}<Relationships xmlns="{_PACKAGE}/relationships">{links}</Relationships>')
        package.writestr("_rels/.rels", f'{_XML}<Relationships xmlns="{_PACKAGE}/relationships"><Relationship Id="rId1" Type="{_LINKS}/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        package.writestr(
            "[Content_Types].xml",
            f'{_XML}<Types xmlns="{_PACKAGE}/content-types"><Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{_KIND}.sheet.main+xml"/>{kinds}</Types>',
        )


@dataclass
class _Written(WriterCommitMessage):
    """The hidden names of a task's files and their real ones."""

    files: list[tuple[str, str]]


class _ReportWriter(DataSourceWriter):
    def __init__(self, folder: str, headers: list[str]):
        self.folder, self.headers = folder, headers

    def _place(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.folder)

    def write(self, iterator: Iterator) -> _Written:
        files, root = self._place()
        written: list[tuple[str, str]] = []
        try:
            for name, rows in groupby(iterator, key=lambda row: row[-1]):
                place, _, last = f"{root}/{name}".rpartition("/")
                files.create_dir(place)
                written.append((f"{place}/.{last}.{uuid.uuid4().hex}", f"{place}/{last}"))
                write: Callable = write_workbook if last.lower().endswith(".xlsx") else write_csv
                with files.open_output_stream(written[-1][0]) as out:
                    write(out, self.headers, (tuple(row)[:-1] for row in rows))
        except BaseException:
            self._drop(written)
            raise
        return _Written(written)

    def commit(self, messages: list[_Written | None]) -> None:
        files, _ = self._place()
        for message in messages:
            for hidden, name in message.files if message else []:
                files.move(hidden, name)

    def abort(self, messages: list[_Written | None]) -> None:
        for message in messages:
            self._drop(message.files if message else [])

    def _drop(self, written: list[tuple[str, str]]) -> None:
        """Remove hidden files that this write has made."""
        files, _ = self._place()
        for hidden, _ in written:
            if files.get_file_info(hidden).type == fs.FileType.File:
                files.delete_file(hidden)


class ReportFiles(DataSource):
    """Writes rows to the files that their last column names, below the folder ``path``."""

    @classmethod
    def name(cls) -> str:
        return "report_file"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        return _ReportWriter(self.options["path"], schema.names[:-1])


def write_files(df: DataFrame, root: str, columns: Sequence[str], name: str | Column, headers: Sequence[str] | None = None) -> str:
    """Write ``columns`` to one file per distinct ``name`` (a text, or a column with a path) below a new version of
    ``root``, under their ``headers``. Rows are sorted by the columns in order. Returns the version's folder.

    A fixed name gives its file even without rows.
    """
    folder = f"{root.rstrip('/')}/{snapshots.VERSION_PREFIX}{snapshots.new_version()}"
    df.sparkSession.dataSource.register(ReportFiles)
    file = F.lit(name) if isinstance(name, str) else name
    named = df.select(*[F.col(c).alias(h) for c, h in zip(columns, headers or columns)], file.alias(_FILE))
    own = [f"`{h}`" for h in headers or columns]
    # All rows of a file come to one task, which writes one file after the other.
    dealt = named.coalesce(1).sortWithinPartitions(*own) if isinstance(name, str) else named.repartition(_FILE).sortWithinPartitions(_FILE, *own)
    if isinstance(name, str) and named.isEmpty():
        files, place = fs.FileSystem.from_uri(folder)
        files.create_dir(place)
        with files.open_output_stream(f"{place}/{name}") as out:
            (write_workbook if name.lower().endswith(".xlsx") else write_csv)(out, list(headers or columns), iter(()))
        return folder
    dealt.write.format("report_file").mode("append").option("path", folder).save()
    return folder
