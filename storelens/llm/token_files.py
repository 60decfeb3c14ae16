"""Token files for training: flat unsigned integers, 64-bit document offsets, memory-mapped readers.

Documents are written in ascending id order, as numbered parts. ``part-N.tokens`` holds nothing but token
ids (unsigned 16-bit integers when the vocabulary allows, else 32-bit). ``part-N.index`` holds, for n documents,
n + 1 unsigned 64-bit offsets into it, n signed 64-bit document ids, and n bytes that mark null ids. The manifest has a
row per part with the number of tokens in all parts before it, a prefix sum, so that any document's place in
the whole corpus is its part's base plus its own offset.

Null and empty texts become a document with the end token alone. Null ids come first. Repeated ids are kept, in order of
their texts' hash. An empty table makes no parts. Other columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

import os

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.workers import WordEncoder, read_tokenizer
from storelens.sources.tables import TableStore, read_table


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write the token files of all documents to ``folder``, which executors share, and return the manifest.

    The manifest's columns: part, path (without extension), n_docs, n_tokens, base. Each part is written under a name of
    its own attempt and then renamed, so a lost executor's repeated task replaces its part by the same bytes.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def write_part(batches):
        import numpy as np
        import pandas as pd

        encoder = WordEncoder.of_worker(shared.value)
        width = np.dtype("<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        end = np.array([end_id], dtype="<u4").tobytes()
        task = TaskContext.get()
        path = f"{folder}/part-{task.partitionId():06d}"
        own = f"{path}.{task.taskAttemptId()}"
        lengths, ids, nulls = [np.zeros(1, "<u8")], [], []
        fs, _ = shared_file(folder)
        out = None
        for batch in batches:
            if out is None:
                out = fs.open_output_stream(shared_file(f"{own}.tokens")[1])
            found = encoder.encode(batch["text"].tolist())
            lengths.append(np.array([len(x) // 4 + 1 for x in found], dtype="<u8"))
            ids.append(batch["id"].fillna(0).to_numpy("<i8"))
            nulls.append(batch["id"].isna().to_numpy("u1"))
            for x in found:
                out.write(np.frombuffer(x + end, "<u4").astype(width).tobytes())
        if out is None:
            return
        out.close()
        offsets = np.cumsum(np.concatenate(lengths), dtype="<u8")
        with fs.open_output_stream(shared_file(f"{own}.index")[1]) as index:
            for array in (offsets, *ids, *nulls):
                index.write(array.tobytes())
        for kind in ("tokens", "index"):
            fs.move(shared_file(f"{own}.{kind}")[1], shared_file(f"{path}.{kind}")[1])
        yield pd.DataFrame({
            "part": [task.partitionId()], "path": [path], "width": [width.itemsize],
            "n_docs": [len(offsets) - 1], "n_tokens": [int(offsets[-1])],
        })

    fs, path = shared_file(folder)
    fs.create_dir(path, recursive=True)
    text = F.coalesce(F.col(text_col), F.lit(""))
    ordered = (
        docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("tie"))
        .repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")
    )
    parts = ordered.mapInPandas(write_part, "part int, path string, width int, n_docs long, n_tokens long")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file, not per document
    manifest = TableStore(spark).write(parts, "token_file_parts")
    return manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0).cast("long")))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document in the files: doc_id, start (tokens before it in the corpus), n_tokens, ids (little-endian
    unsigned 32-bit integers). Parts on a file system of the machine are memory-mapped."""

    def read_parts(batches):
        import numpy as np
        import pandas as pd

        for batch in batches:
            for part in batch.itertuples():
                index = mapped(f"{part.path}.index", np.dtype("u1"))
                n = part.n_docs
                offsets = index[: 8 * n + 8].view("<u8")
                ids, nulls = index[8 * n + 8 : 16 * n + 8].view("<i8"), index[16 * n + 8 :]
                tokens = mapped(f"{part.path}.tokens", np.dtype(f"<u{part.width}"))
                for low in range(0, n, 1000):
                    at = offsets[low : low + 1001].astype("i8")
                    yield pd.DataFrame({
                        "doc_id": pd.array(ids[low : low + 1000], dtype="Int64").copy() if not nulls[low : low + 1000].any()
                        else pd.Series(ids[low : low + 1000]).astype("Int64").mask(nulls[low : low + 1000] > 0),
                        "start": at[:-1] + part.base,
                        "n_tokens": np.diff(at),
                        "ids": [tokens[a:b].astype("<u4").tobytes() for a, b in zip(at[:-1], at[1:])],
                    })

    # A task per part: a hash of the part number would put several parts into one task.
    spread = manifest.repartition(max(1, manifest.count()))
    return spread.mapInPandas(read_parts, "doc_id long, start long, n_tokens long, ids binary")


def shared_file(path: str):
    """The file system that a path or URI names, and the path on it."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(path if "://" in path or path.startswith("file:") else os.path.abspath(path))


def mapped(path: str, dtype):
    """A file's content as an array: mapped into memory where the machine can, else read."""
    import numpy as np
    from pyarrow.fs import LocalFileSystem

    fs, local = shared_file(path)
    if isinstance(fs, LocalFileSystem):
        return np.memmap(local, dtype=dtype, mode="r")
    with fs.open_input_file(local) as f:
        return np.frombuffer(f.read(), dtype=dtype)


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``documents`` as token files, read them back, and return each document's place and checksum."""
    folder = TableStore(spark).new_folder("token_files")
    manifest = write_token_files(read_table(spark, data_dir, "documents"), folder, read_tokenizer())
    return read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
