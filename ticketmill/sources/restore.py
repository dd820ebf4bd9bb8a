"""Write lines to explicitly named landing files, and restore a landing zone from an archive table."""

from __future__ import annotations

import gzip
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame

from ticketmill.sources.landing import CONTINUATION_MARKER, LandingZone
from ticketmill.sources.tickets import PAGE_SIZE
from ticketmill.workers import pickle_module_by_value


def restore_files(
    lines: DataFrame, landing: LandingZone, lines_per_file: int = PAGE_SIZE
) -> int:
    """Restore files from rows of ``file_path``, ``line_no`` and ``line_text``, and return the file count.

    Gzip is not splittable, so a single task must write and later read each file. Lines beyond ``lines_per_file``
    therefore go to continuation files, which the landing zone reports under the original path.
    """
    part_expr = f"(line_no - 1) DIV {lines_per_file:d}"
    path_expr = f"IF({part_expr} > 0, concat(file_path, '{CONTINUATION_MARKER}', {part_expr}, '.gz'), file_path) AS file_path"
    parts = lines.selectExpr(path_expr, "line_no", "line_text")
    ordered = parts.repartition("file_path").sortWithinPartitions(
        "file_path", "line_no"
    )
    return write_files(ordered.select("file_path", "line_text"), landing)


def write_files(ordered: DataFrame, landing: LandingZone) -> int:
    """Write (path, line) rows to files and return the file count. Each file's rows must be contiguous.

    Spark's writers generate their own file names, so the executors write these files directly,
    streaming the lines in order. Existing files are skipped, which makes task retries and repeated
    calls idempotent.
    """
    pickle_module_by_value(__name__)
    writer = partial(_write_files, root=landing.folder.path)
    return (
        ordered.toDF("file_path", "line_text")
        .mapInArrow(writer, "file_path string")
        .count()
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    fs, base_path = FileSystem.from_uri(
        quote(root.replace("s3a://", "s3://", 1), safe=":/@")
    )
    for path, chunks in groupby(_iter_file_chunks(batches), key=itemgetter(0)):
        if posixpath.isabs(path) or ".." in path.split("/"):
            raise ValueError(f"the archived path {path!r} leaves the landing folder")
        if fs.get_file_info(f"{base_path}/{path}").type == FileType.NotFound:
            _write_file(fs, f"{base_path}/{path}", map(itemgetter(1), chunks))
        yield pa.record_batch({"file_path": [path]})


def _iter_file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield (path, encoded lines) for each run of consecutive rows with the same path in a batch."""
    for batch in batches:
        runs, start = pc.run_end_encode(batch["file_path"]), 0
        for path, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield path, "".join(
                f"{line}\n" for line in batch["line_text"][start:end].to_pylist()
            ).encode()
            start = end


def _write_file(fs: FileSystem, path: str, chunks: Iterable[bytes]) -> None:
    """Write to a hidden temporary file and rename it, so readers never see a partial file."""
    parent_dir = posixpath.dirname(path)
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        for chunk in chunks:
            stream.write(
                gzip.compress(chunk, compresslevel=1) if path.endswith(".gz") else chunk
            )
    fs.move(temp_path, path)
