"""Read and write the knowledge base's Markdown files, and select documents from their version history."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, min_by, substring_index, url_decode

from fxloom.operators.partitioning import coalesce_small_files
from fxloom.sources.folders import Folder

# Characters that make Spark skip a file (a leading underscore), break Hadoop parsing (a colon) or are unsafe in paths.
_UNSAFE_FILENAME_PATTERN = re.compile(r"\A_|[%+:/\\\x00-\x1f]")


def _is_knowledge_file(source: Column) -> Column:
    return source.endswith(".md") & ~source.contains("/") & ~source.startswith(".")


def _to_arrow_uri(folder: Folder) -> str:
    return folder.uri.replace("s3a://", "s3://", 1)


def select_document_versions(
    versions: DataFrame, *, earliest: bool = False
) -> DataFrame:
    """Return the latest (or earliest) ``text`` of each non-hidden, top-level Markdown ``source``; null if deleted."""
    agg_func = min_by if earliest else max_by
    markdown_versions = versions.filter(_is_knowledge_file(col("source")))
    return markdown_versions.groupBy("source").agg(
        agg_func("text", "saved_at").alias("text")
    )


def write_documents(documents: DataFrame, path: str) -> None:
    """Write each non-null ``text`` from the executors as a UTF-8 file named after its ``source``.

    Unsafe filename characters are percent-encoded. Task retries are idempotent.
    """
    target = Folder(documents.sparkSession, path)
    target.create()
    uri = _to_arrow_uri(target)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for source, text in zip(batch["source"].to_pylist(), batch["text"]):
                name = _UNSAFE_FILENAME_PATTERN.sub(
                    lambda match: f"%{ord(match.group()):02X}", source
                )
                with filesystem.open_output_stream(
                    f"{root}/{name}", compression=None
                ) as stream:
                    stream.write(text.as_buffer())
            yield batch.select(["source"])

    non_null_documents = documents.filter("text is not null").select("source", "text")
    non_null_documents.mapInArrow(write_partition, "source string").write.format(
        "noop"
    ).mode("append").save()


def read_documents(
    spark: SparkSession, path: str, *, escaped_names: bool = False
) -> DataFrame:
    """Read each top-level ``*.md`` file in a folder as one row of ``source`` (the filename) and ``text``.

    Dotfiles are skipped. Set ``escaped_names`` for a folder written by ``write_documents``.
    """
    files = coalesce_small_files(
        spark.read.format("binaryFile").option("pathGlobFilter", "*.md").load(path)
    )
    files = files.select(substring_index("path", "/", -1).alias("name"), "content")
    folder = Folder(spark, path)
    if underscore_names := folder.matching("_*.md"):
        files = files.union(_read_underscore_files(spark, folder, underscore_names))
    source = url_decode("name") if escaped_names else col("name")
    return files.select(
        source.alias("source"), col("content").cast("string").alias("text")
    )


def _read_underscore_files(
    spark: SparkSession, folder: Folder, names: list[str]
) -> DataFrame:
    """Read underscore-prefixed files directly on the executors, since Spark's built-in readers skip them."""
    uri = _to_arrow_uri(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            if filesystem.get_file_info(f"{root}/{name}").is_file:
                with filesystem.open_input_file(f"{root}/{name}") as stream:
                    yield pa.record_batch({"name": [name], "content": [stream.read()]})

    return spark.createDataFrame(pa.table({"name": names})).mapInArrow(
        read_partition, "name string, content binary"
    )
