"""Scaled MinHash (FracMinHash) sketches, which keep every shingle hash below a fixed fraction of the hash range.

All documents sample the same part of the hash range, so a sketch grows with its text, the sketch of a union is
the union of the sketches, and texts of very different lengths can be compared. A fixed-size sketch of a long
document would retain almost no hashes from a short passage within it.

A text may be too short to have any hash below the threshold. Its minimum hash is kept instead, so that short
texts do not all get the same empty sketch.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    conv,
    count,
    explode_outer,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    try_divide,
)

from fxloom.functions.arrays import let
from fxloom.llm.arrays import Ragged, apply_in_slices, sanitize_text
from fxloom.llm.shingles import SHINGLE_WORDS, shingle_hashes, word_hashes
from fxloom.operators.partitioning import lookup_join

_MAX_HASH = (1 << 63) - 1


@dataclass(frozen=True)
class ScaledSketch:
    """Sketches that sample one in ``scale`` distinct ``width``-word shingles. Comparable only if settings match."""

    scale: int = 8
    width: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if self.scale < 1:
            raise ValueError("the scale is at least 1")

    @property
    def threshold(self) -> int:
        return _MAX_HASH // self.scale

    def of(self, text: Column | str) -> Column:
        """Compute a text's sketch as a sorted array of hashes, which is empty if the text is null or has no words."""
        return apply_in_slices(self._sketches, sanitize_text(text), "array<bigint>")

    def _sketches(self, texts: pa.Array) -> pa.Array:
        shingles = shingle_hashes(word_hashes(texts), self.width)
        hashes = (shingles.values >> 1).view(np.int64)
        non_empty = shingles.lengths > 0
        thresholds = np.full(len(shingles), self.threshold)
        thresholds[non_empty] = np.maximum(
            np.minimum.reduceat(hashes, shingles.offsets[:-1][non_empty]),
            self.threshold,
        )
        return (
            Ragged(hashes, shingles.offsets)
            .keep(hashes <= shingles.spread(thresholds))
            .as_sets()
            .to_arrow()
        )

    def sampled(self, sketch: Column | str) -> Column:
        """Return the hashes at or below the threshold, which are a uniform sample of the shingles."""
        return F.filter(sketch, lambda value: value <= self.threshold)

    def merge(self, left: Column | str, right: Column | str) -> Column:
        """Merge two sketches into the sketch of the union of their shingles."""
        union = sort_array(array_union(left, right))
        return F.filter(
            union, lambda value, index: (value <= self.threshold) | (index == 0)
        )

    def containment(self, query: Column | str, target: Column | str) -> Column:
        """Estimate the fraction of ``query``'s shingles found in ``target``; null if it has no sampled hashes."""
        return let(
            self.sampled(query),
            lambda q: try_divide(size(array_intersect(q, target)), size(q)),
        )

    def collection(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Build the merged sketch of all documents, with one row per distinct ``hash``."""
        return (
            docs.select(explode_outer(self.sampled(self.of(text_column))).alias("hash"))
            .dropna()
            .distinct()
        )

    def contained_in(
        self,
        docs: DataFrame,
        collection: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return the sampled hash count (``n_sampled``) and ``containment`` in a stored ``collection`` for each id.

        This estimates how much of a new document already exists in a corpus. Rows that share an id are aggregated.
        """
        sampled_hash = explode_outer(self.sampled(self.of(text_column)))
        hashes = docs.select(col(id_column).alias("id"), sampled_hash.alias("hash"))
        joined = lookup_join(
            hashes, collection.select("hash", lit(1).alias("found")), ["hash"], "left"
        )
        containment = try_divide(count("found"), count("hash"))
        totals = joined.groupBy("id").agg(
            count("hash").alias("n_sampled"), containment.alias("containment")
        )
        return totals.withColumnRenamed("id", id_column)


def resemblance(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity, from 0 to 1, of two texts from their sketches. Two empty sketches score 1."""
    n_shared = size(array_intersect(left, right))
    return let(
        n_shared,
        lambda n: coalesce(try_divide(n, size(left) + size(right) - n), lit(1.0)),
    )


def sketch_to_hex(sketch: Column | str) -> Column:
    """Encode a sketch as a string of 16 lowercase hex digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def sketch_from_hex(fingerprint: Column | str) -> Column:
    hex_hashes = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, 10).cast("bigint"))
