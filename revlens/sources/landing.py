"""Landing delivered raw files unchanged in shared storage."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.sources.tables import qualified_path, reusable


def file_manifest(lines: DataFrame) -> DataFrame:
    """One row per delivered file: arrival time, line count and characters.

    ``chars`` counts Unicode code points over the file's lines, line breaks
    excluded. Every line counts, including empty and malformed ones.
    """
    return lines.groupBy("file_name").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.length("line")).cast("bigint").alias("chars"),
    )


def _existing(target: str):
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(target)
        for batch in batches:
            paths = [posixpath.join(root, name) for name in batch["file_name"]]
            infos = filesystem.get_file_info(paths)
            found = [name for name, info in zip(batch["file_name"], infos) if info.type != fs.FileType.NotFound]
            yield pd.DataFrame({"file_name": found}, dtype=object)

    return check


def _writer(target: str, run: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(target)
        folder = posixpath.join(root, f"_landing-{run}", str(TaskContext.get().taskAttemptId()))
        current, stream, done = None, None, []
        for batch in batches:
            for name, lines in batch.groupby("file_name", sort=False)["line"]:
                if name != current:
                    if stream is not None:
                        stream.close()
                    path = posixpath.join(folder, name)
                    filesystem.create_dir(posixpath.dirname(path), recursive=True)
                    stream, current = filesystem.open_output_stream(path), name
                    done.append((name, path))
                stream.write(("\n".join(lines) + "\n").encode("utf-8"))
        if stream is not None:
            stream.close()
        yield pd.DataFrame(done, columns=["file_name", "written"], dtype=object)

    return write


def _mover(target: str):
    def move(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(target)
        for batch in batches:
            for name, written in zip(batch["file_name"], batch["written"]):
                # After a retry the file may be in place already.
                if filesystem.get_file_info(written).type != fs.FileType.NotFound:
                    path = posixpath.join(root, name)
                    filesystem.create_dir(posixpath.dirname(path), recursive=True)
                    filesystem.move(written, path)
            yield batch[["file_name"]]

    return move


def land_files(lines: DataFrame, target: str) -> DataFrame:
    """Write each delivered file's lines, in ``line_no`` order, under ``target``.

    The target folder is created when missing. Before anything is written, a
    distributed check looks for every target file; if any exists the call
    fails and writes nothing. Each file is then written whole, by one task as
    a stream, into a folder of that task attempt, and moved to its place once
    all files are written. So a run that stops while writing leaves no target file
    and can be run again, and two attempts never share a file. Returns the
    per-file manifest.
    """
    spark = lines.sparkSession
    target = qualified_path(spark, target)
    names = lines.select("file_name").distinct()
    clashes = names.mapInPandas(_existing(target), "file_name string").limit(5).collect()
    if clashes:
        raise FileExistsError(f"target files already exist under {target}: {[r.file_name for r in clashes]}")
    ordered = (
        lines.select("file_name", "line_no", "line")
        .repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
    )
    written = reusable(ordered.mapInPandas(_writer(target, uuid.uuid4().hex), "file_name string, written string"))
    written.mapInPandas(_mover(target), "file_name string").count()
    return file_manifest(lines)
