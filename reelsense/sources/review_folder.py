"""Spark data source over raw review folders: one row per file, empty files included.

``spark.read.format("review_folder").load(root)`` reads the files that lie directly in the
corpus folders below ``root``. Planning names only folders and slices; every task lists one
folder and reads the files of its own slice, so no list of files passes through the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from reelsense.session import file_system

FOLDERS = ("train/pos", "train/neg", "test")
SCHEMA = "path string, body string, size_bytes long, modified_at timestamp"
BATCH_BYTES = 4 << 20


@dataclass
class FolderSlice(InputPartition):
    """The files of a folder whose name falls into slice ``number`` of ``slices``."""

    folder: str
    number: int
    slices: int


class ReviewFolder(DataSource):
    """Options: ``path``, the fully qualified root folder; ``slices``, the tasks per corpus folder."""

    @classmethod
    def name(cls) -> str:
        return "review_folder"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FolderReader(self.options["path"], int(self.options.get("slices", 8)))


class FolderReader(DataSourceReader):
    def __init__(self, root: str, slices: int) -> None:
        self.root, self.slices = root, slices

    def partitions(self) -> list[FolderSlice]:
        from pyarrow.fs import FileType

        fs, base = file_system(self.root)
        if fs.get_file_info(base).type != FileType.Directory:
            raise FileNotFoundError(f"no review folder at {self.root}")
        return [FolderSlice(folder, i, self.slices) for folder in FOLDERS for i in range(self.slices)]

    def read(self, partition: FolderSlice) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSelector

        fs, base = file_system(self.root)
        rows, size = [], 0
        for info in fs.get_file_info(FileSelector(f"{base.rstrip('/')}/{partition.folder}", allow_not_found=True)):
            if not info.is_file or zlib.crc32(info.base_name.encode()) % partition.slices != partition.number:
                continue
            with fs.open_input_stream(info.path) as f:
                data = f.read()
            rows.append((f"{partition.folder}/{info.base_name}", data.decode("utf-8", "replace"), len(data), info.mtime))
            size += len(data)
            if size >= BATCH_BYTES:
                yield _batch(rows)
                rows, size = [], 0
        if rows:
            yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.string(), pa.string(), pa.int64(), pa.timestamp("us", "UTC"))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                      names=["path", "body", "size_bytes", "modified_at"])
