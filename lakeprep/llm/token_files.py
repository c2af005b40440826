"""Token ids as flat binary files that a training job maps into memory.

A file pair holds the documents of one range of doc_ids, in order:

* ``<name>.ids``: unsigned little-endian integers, 2 bytes each where the
  vocabulary fits, else 4;
* ``<name>.docs``: little-endian signed 64-bit pairs, a document's id and
  the position in ``.ids`` where it ends.

The Parquet table ``manifest`` beside them names the files of successful
tasks only, so a task that runs again leaves nothing that a reader sees.
A document's place in the whole corpus is its file's base, a prefix sum over
the manifest, plus its place in the file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyarrow import fs as pafs

from lakeprep.llm.shared import in_batches
from lakeprep.llm.tokens import tokenizer_text, word_tokenizer
from lakeprep.sinks.objects import filesystem_for

END_ID = 0
MANIFEST = "part int, name string, width int, n_docs long, n_tokens long"
NO_DOC_ID = -(2**63)


def write_token_files(docs: DataFrame, folder: str, tokenizer_folder: str | None = None, end_id: int = END_ID) -> None:
    """Encode whole texts, end each with ``end_id`` and write them to ``folder`` in ascending doc_id order.

    A null text is the end id alone.  Rows with the same doc_id follow each
    other, ordered by text; rows without one come first.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer_folder))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition.value)
        width = 2 if max(tokenizer.tokenizer.get_vocab_size(), end_id + 1) <= 2**16 else 4
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        filesystem, base = filesystem_for(folder)
        n_docs = n_tokens = 0
        ids_file = docs_file = None
        for batch in batches:
            if ids_file is None:
                filesystem.create_dir(base, recursive=True)
                ids_file = filesystem.open_output_stream(f"{base}/{name}.ids")
                docs_file = filesystem.open_output_stream(f"{base}/{name}.docs")
            doc_ids = np.array([NO_DOC_ID if d is None else d for d in batch.column(0).to_pylist()], dtype="<i8")
            for at in range(0, batch.num_rows, 1024):
                found = tokenizer.encode(batch.column(1).slice(at, 1024))
                lengths = np.array([len(x) // 4 + 1 for x in found], dtype="<i8")
                tokens = np.full(lengths.sum(), end_id, dtype=f"<u{width}")
                inside = np.ones(len(tokens), dtype=bool)
                inside[np.cumsum(lengths) - 1] = False
                tokens[inside] = np.frombuffer(b"".join(found), dtype="<u4")
                ids_file.write(tokens.tobytes())
                ends = n_tokens + np.cumsum(lengths)
                docs_file.write(np.column_stack([doc_ids[at : at + 1024], ends]).astype("<i8").tobytes())
                n_docs += len(found)
                n_tokens = int(ends[-1])
        if ids_file is not None:
            ids_file.close()
            docs_file.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([name]), pa.array([width], pa.int32()), pa.array([n_docs]), pa.array([n_tokens])],
                ["part", "name", "width", "n_docs", "n_tokens"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    in_batches(rows, write, MANIFEST).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder``: doc_id, start in the whole corpus, n_tokens, ids (unsigned 32-bit)."""
    manifest = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    schema = "doc_id long, start long, n_tokens long, ids binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = filesystem_for(folder)

        def opened(path: str) -> pa.NativeFile:
            local = isinstance(filesystem, pafs.LocalFileSystem)
            return pa.memory_map(path) if local else filesystem.open_input_file(path)

        for batch in batches:
            for row in batch.to_pylist():
                with opened(f"{root}/{row['name']}.docs") as docs_file, opened(f"{root}/{row['name']}.ids") as ids_file:
                    last = 0
                    while len(block := docs_file.read(16 * 4096)):
                        doc_ids, ends = np.frombuffer(block, dtype="<i8").reshape(-1, 2).T
                        starts = np.r_[last, ends[:-1]]
                        tokens = np.frombuffer(ids_file.read((ends[-1] - last) * row["width"]), dtype=f"<u{row['width']}").astype("<u4").tobytes()
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(doc_ids, mask=doc_ids == NO_DOC_ID),
                                pa.array(starts + row["base"]),
                                pa.array(ends - starts),
                                pa.array([tokens[4 * (s - last) : 4 * (e - last)] for s, e in zip(starts, ends)], pa.binary()),
                            ],
                            ["doc_id", "start", "n_tokens", "ids"],
                        )
                        last = int(ends[-1])

    return in_batches(files.repartition(max(1, manifest.count())), read, schema)
