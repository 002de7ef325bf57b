"""A table replaced atomically: immutable version folders plus publish markers.

Each write goes to a new version folder. Only after it is complete is an
empty marker file created under ``_published``; readers take the newest
marker. Creating a file is atomic, so readers see the old table or the new
one, never a mix, and a run stopped before its marker leaves the old version
current. Old versions are left in place. A version may carry a note, stored beside
its data before it is published.
"""

from __future__ import annotations

import json
import posixpath
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from revlens.sources.tables import qualified_path

MARKERS = "_published"
NOTE = "_note.json"


def _fs(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(qualified_path(SparkSession.active(), path))


def current_version(root: str) -> str | None:
    """Folder of the newest published version, or None when nothing is published."""
    from pyarrow import fs

    filesystem, base = _fs(root)
    selector = fs.FileSelector(posixpath.join(base, MARKERS), allow_not_found=True)
    names = sorted(info.base_name for info in filesystem.get_file_info(selector) if info.is_file)
    if not names:
        return None
    return posixpath.join(root, "versions", names[-1])


def read_current(spark: SparkSession, root: str) -> DataFrame:
    version = current_version(root)
    if version is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(version)


def read_table_or_version(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a versioned table, or a plain Parquet table."""
    version = current_version(path)
    return spark.read.parquet(version or path)


def publish(df: DataFrame, root: str, n_files: int | None = None,
            note: Callable[[DataFrame], object] | None = None) -> str:
    """Write ``df`` as a new version and make it current; returns its folder.

    ``note`` makes the version's note, anything that JSON can hold, from the table as written.
    """
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    folder = posixpath.join(root, "versions", name)
    out = df.repartition(n_files) if n_files else df
    out.write.mode("errorifexists").option("compression", "zstd").parquet(folder)
    filesystem, base = _fs(root)
    if note is not None:
        text = json.dumps(note(df.sparkSession.read.parquet(folder)))
        with filesystem.open_output_stream(posixpath.join(base, "versions", name, NOTE)) as out_file:
            out_file.write(text.encode())
    filesystem.create_dir(posixpath.join(base, MARKERS), recursive=True)
    with filesystem.open_output_stream(posixpath.join(base, MARKERS, name)):
        pass
    return folder


def current_note(root: str) -> object | None:
    """The note of the current version, or None if it has none."""
    from pyarrow import fs

    version = current_version(root)
    if version is None:
        return None
    filesystem, path = _fs(posixpath.join(version, NOTE))
    if filesystem.get_file_info(path).type == fs.FileType.NotFound:
        return None
    with filesystem.open_input_stream(path) as note:
        return json.loads(note.read())


def withdraw(folder: str) -> None:
    """Remove an old version that the same run published: first its marker, then its data."""
    filesystem, path = _fs(folder)
    base, name = posixpath.dirname(posixpath.dirname(path)), posixpath.basename(path)
    filesystem.delete_file(posixpath.join(base, MARKERS, name))
    filesystem.delete_dir(path)
