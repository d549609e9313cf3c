"""A durable journal of model calls, so that reruns reuse earlier answers.

Tasks that call a paid or slow model record each answer in a small Parquet
file under a shared folder before using it. A rerun of the task (after an
executor loss, a retry or a restart) reads the journal first and calls the
model only for requests without an answer. Files are written under a
temporary name and moved into place, so a crash never leaves a partial
answer behind. A task that makes many calls merges its files as it goes.
"""

from __future__ import annotations

import re
import uuid

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as pafs

# How often a reader lists a group whose files are being merged.
LISTINGS = 10


def _resolve(root: str):
    # PyArrow knows object stores by the plain name of their scheme.
    root = re.sub(r"^s3[an]://", "s3://", root)
    if root.startswith("file:") and not root.startswith("file://"):
        root = "file://" + root[len("file:") :]
    return pafs.FileSystem.from_uri(root)


class CallJournal:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def read(self, group: str) -> pd.DataFrame:
        """All records of a group; some may occur twice after a crash during a merge."""
        for _ in range(LISTINGS):
            try:
                return self._read(group)
            except FileNotFoundError:
                # Another attempt of the task merged its files in the meantime; list them again.
                continue
        return self._read(group)

    def _read(self, group: str) -> pd.DataFrame:
        fs, base = _resolve(f"{self.root}/{group}")
        info = fs.get_file_info(base)
        if info.type == pafs.FileType.NotFound:
            return pd.DataFrame()
        files = [
            f.path
            for f in fs.get_file_info(pafs.FileSelector(base, recursive=False))
            if f.type == pafs.FileType.File and not f.base_name.startswith("_")
        ]
        if not files:
            return pd.DataFrame()
        return pd.concat([pq.read_table(p, filesystem=fs).to_pandas() for p in sorted(files)], ignore_index=True)

    def merge(self, group: str, written: dict[str, pd.DataFrame]) -> None:
        """Put the records of files that the caller has just written into one file, then delete those files."""
        self.write(group, pd.concat(written.values(), ignore_index=True))
        fs, base = _resolve(f"{self.root}/{group}")
        for name in written:
            fs.delete_file(f"{base}/{name}")

    def write(self, group: str, records: pd.DataFrame) -> str:
        """Write records as a file of their own and return its name."""
        fs, base = _resolve(f"{self.root}/{group}")
        fs.create_dir(base, recursive=True)
        name = uuid.uuid4().hex
        tmp = f"{base}/_tmp-{name}"
        pq.write_table(pa.Table.from_pandas(records, preserve_index=False), tmp, filesystem=fs)
        fs.move(tmp, f"{base}/{name}.parquet")
        return f"{name}.parquet"
