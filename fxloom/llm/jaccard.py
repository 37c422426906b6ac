"""Exact Jaccard similarity self-join of documents on word shingles, using PartEnum signatures.

1. Documents with identical shingle sets are deduplicated to the one with the smallest id, their *original*.
2. Signatures are computed for all documents. Only originals that share enough signatures with other documents become
   candidates, and only their sets are materialized. Candidates with too many unique shingles are also pruned.
3. Each set skips as many of its most frequent signatures as it can without missing a match. For each remaining shared
   signature it becomes a *follower* of one set with that signature, the *leader*, and is compared only with that set.
4. Followers left outside their leader's main component are compared with the other followers, unless their counts
   rule out a match (see ``outsiders``). Each pass covers twice as many followers and drops those now connected.

No step produces false negatives, and the cost of a near-duplicate cluster is linear in its size rather than quadratic.
Only texts just below the similarity threshold for a large cluster must be compared with all of its members. Shingles
are compared by their 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    nvl2,
    posexplode_outer,
    row_number,
    size,
    struct,
)

from fxloom.llm.arrays import Ragged, apply_in_slices, sanitize_text, to_struct_array
from fxloom.llm.components import connected_components
from fxloom.llm.lookups import Narrow, exclude_ids
from fxloom.llm.outsiders import (
    find_candidate_outliers,
    meets_jaccard_threshold,
    find_edges_in_tiles,
    build_tile_grid,
    with_component,
)
from fxloom.llm.partenum import PartEnum
from fxloom.llm.shared_tokens import count_shared_tokens
from fxloom.llm.shingles import SHINGLE_WORDS, shingle_sets
from fxloom.operators.partitioning import lookup_join
from fxloom.runtime import materialize, materialize_with_metric

DEFAULT_SIMILARITY_THRESHOLD = 0.8

# When salting skewed keys, a row containing a shingle set counts as this many ordinary rows.
_ROWS_PER_SET = 100
_BANDS_SCHEMA = "array<struct<needed: bigint, signatures: array<bigint>>>"


class JaccardJoinResult(NamedTuple):
    """The result of a Jaccard self-join.

    ``documents`` has one row per input row: ``id``, ``n_shingles``, ``original_id`` (the smallest id with an identical
    set) and ``component_id`` (the smallest id in its connected component). ``links`` has the edges between similar
    originals: ``id_a < id_b`` and their ``similarity``.
    """

    documents: DataFrame
    links: DataFrame


def _decode_shingle_sets(lists: pa.ListArray) -> Ragged:
    sets = Ragged.from_arrow(lists)
    return Ragged(sets.values.view(np.uint64), sets.offsets)


@dataclass(frozen=True)
class _SignatureGenerator:
    """Computes shingle sets, document profiles and signatures on the executors."""

    scheme: PartEnum
    width: int

    def sets(self, texts: pa.Array) -> pa.ListArray:
        return shingle_sets(texts, self.width).to_arrow()

    def profile(self, texts: pa.Array) -> pa.StructArray:
        sets = shingle_sets(texts, self.width)
        band_signatures = self.scheme.sign(sets)
        min_matches = np.full(len(sets), np.iinfo(np.int64).max)
        np.minimum.at(min_matches, band_signatures.sets, band_signatures.needed)
        digests = pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            pa.binary(),
            mask=sets.lengths == 0,
        )
        return to_struct_array(size=sets.lengths, digest=digests, needed=min_matches)

    def signatures(self, texts: pa.Array) -> Ragged:
        band_signatures = self.scheme.sign(shingle_sets(texts, self.width))
        return band_signatures.signatures.joined(
            np.searchsorted(band_signatures.sets, np.arange(len(texts) + 1))
        )

    def signatures_by_band(self, lists: pa.ListArray) -> pa.ListArray:
        band_signatures = self.scheme.sign(_decode_shingle_sets(lists))
        bands = to_struct_array(
            needed=band_signatures.needed,
            signatures=band_signatures.signatures.to_arrow(),
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(band_signatures.sets, np.arange(len(lists) + 1)), bands
        )


class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``."""

    def __init__(
        self,
        threshold: float = DEFAULT_SIMILARITY_THRESHOLD,
        width: int = SHINGLE_WORDS,
    ) -> None:
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._signer = _SignatureGenerator(PartEnum(self.threshold), width)

    def run(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        *,
        every_link: bool = False,
    ) -> JaccardJoinResult:
        """Self-join documents with integer ids. The edges span each component; set ``every_link`` to get all edges.

        A text that is null or has no words has an empty set and matches nothing. Rows that share an id must be
        exact duplicates. A row with a null id matches nothing and has no original or component.
        """
        texts = docs.select(
            col(id_column).cast("bigint").alias("id"),
            sanitize_text(text_column).alias("value"),
        )
        profile = apply_in_slices(
            self._signer.profile,
            "value",
            "struct<size: bigint, digest: binary, needed: bigint>",
        )
        profiles = texts.select("id", profile.alias("profile")).select(
            "id", "profile.*"
        )
        profiles, n_shingles = materialize_with_metric(profiles, F.sum("size"))
        profiles = materialize(self._with_originals(profiles))

        sets, sizes = self._sets_worth_comparing(
            texts.dropna(subset="id"), profiles, n_shingles or 0
        )
        followers, n_pairs = materialize_with_metric(
            self._compared(self._followers(sets, sizes), sets), count("*")
        )
        edges = followers.filter(
            meets_jaccard_threshold(
                *map(col, ("overlap", "size", "leader_size")), self.threshold
            )
        ).select(
            least("leader", "id").alias("id_a"),
            greatest("leader", "id").alias("id_b"),
            expr("overlap / (size + leader_size - overlap) as similarity"),
        )
        edges, components = self._completed(edges, n_pairs or 0, followers, every_link)
        clustered = with_component(profiles, components, "original_id", "component_id")
        return JaccardJoinResult(
            clustered.selectExpr(
                "id", "size as n_shingles", "original_id", "component_id"
            ),
            edges.distinct(),
        )

    def keep_one_per_component(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Deduplicate to one row per component, keeping the smallest id and the input columns. Null ids are dropped."""
        members = (
            self.run(docs, id_column, text_column)
            .documents.dropna()
            .groupBy("id", "component_id")
            .count()
        )
        duplicates = materialize(members.filter("id != component_id or count > 1"))
        unique_docs = exclude_ids(docs, duplicates.select("id"), id_column)
        repeated_ids = Narrow.store(
            duplicates.filter("id = component_id").select(col("id").alias(id_column))
        )
        if not repeated_ids.n_rows:
            return unique_docs
        return unique_docs.unionByName(
            docs.join(repeated_ids.lookup, id_column, "left_semi").dropDuplicates(
                [id_column]
            )
        )

    @staticmethod
    def _with_originals(profiles: DataFrame) -> DataFrame:
        groups = (
            profiles.dropna()
            .groupBy("digest")
            .agg(F.min("id").alias("first"), count("*").alias("count"))
        )
        duplicate_groups = materialize(groups.filter("count > 1"))
        joined = lookup_join(
            profiles,
            duplicate_groups.drop("count"),
            ["digest"],
            "left",
            counts=duplicate_groups,
        )
        return joined.select(
            "id",
            "size",
            "needed",
            nvl2("id", coalesce("first", "id"), "id").alias("original_id"),
        )

    def _sets_worth_comparing(
        self, texts: DataFrame, profiles: DataFrame, n_shingles: int
    ) -> tuple[DataFrame, Narrow]:
        """Return the materialized sets, plus the ``size`` and ``common`` shingle count of those that may match."""
        originals = profiles.filter("id = original_id")
        shared_counts = originals.join(
            count_shared_tokens(texts, self._signer.signatures, n_shingles), "id"
        )
        candidates = Narrow.store(
            shared_counts.filter("shared >= needed").select("id", "size").distinct()
        )
        shingles = apply_in_slices(self._signer.sets, "value", "array<bigint>")
        candidate_texts = texts.join(
            candidates.lookup, "id", "left_semi"
        ).dropDuplicates(["id"])
        sets, n_stored = materialize_with_metric(
            candidate_texts.select("id", shingles.alias("value")), F.sum(size("value"))
        )
        sizes = candidates.rows.join(
            count_shared_tokens(sets, _decode_shingle_sets, n_stored or 0), "id"
        )
        can_match = (
            col("shared") * self.threshold.denominator
            >= col("size") * self.threshold.numerator
        )
        return sets, Narrow.store(
            sizes.filter(can_match).withColumnRenamed("shared", "common")
        )

    def _followers(self, sets: DataFrame, sizes: Narrow) -> Narrow:
        """Return (``leader``, follower ``id``) pairs. A signature's leader has the fewest unique (``own``) shingles."""
        bands = apply_in_slices(self._signer.signatures_by_band, "value", _BANDS_SCHEMA)
        n_unique = (col("size") - col("common")).alias("own")
        banded = sets.join(sizes.lookup, "id").select(
            "id", n_unique, posexplode_outer(bands).alias("band", "signed")
        )
        signatures = banded.select(
            "id",
            "own",
            "band",
            "signed.needed",
            explode("signed.signatures").alias("signature"),
        )
        leader = F.min(struct("own", "id"))["id"].alias("leader")
        shared = materialize(
            signatures.groupBy("signature")
            .agg(count("*").alias("count"), leader)
            .filter("count > 1")
        )
        frequency_window = Window.partitionBy("id", "band").orderBy(
            desc("count"), "signature"
        )
        ranked = lookup_join(
            signatures, shared, ["signature"], counts=shared
        ).withColumn("place", row_number().over(frequency_window))
        return Narrow.store(
            ranked.filter("place >= needed and id != leader")
            .select("leader", "id", "own")
            .distinct()
        )

    @staticmethod
    def _compared(pairs: Narrow, sets: DataFrame) -> DataFrame:
        """Compare each pair and return the follower rows described in ``outsiders``, plus ``leader_size``."""
        # Look up each leader's set once. Joining it directly to the pairs would shuffle a large cluster to one task.
        leader_weights = Narrow.store(
            pairs.rows.groupBy("leader").agg(
                (count("*") * _ROWS_PER_SET).alias("count")
            )
        )
        leaders = materialize(
            sets.toDF("leader", "leader_set").join(
                leader_weights.lookup, "leader", "left_semi"
            )
        )
        joined = lookup_join(
            sets.join(pairs.lookup, "id"),
            leaders,
            ["leader"],
            counts=leader_weights.rows,
        )
        size_exprs = [
            "bigint(size(value)) as size",
            "bigint(size(leader_set)) as leader_size",
            "size(value) - own as common",
        ]
        symmetric_diff = concat(
            array_except("value", "leader_set"), array_except("leader_set", "value")
        )
        comparisons = joined.select(
            "leader", "id", *map(expr, size_exprs), symmetric_diff.alias("difference")
        )
        return comparisons.withColumn(
            "overlap", expr("(size + leader_size - size(difference)) div 2")
        )

    def _completed(
        self, edges: DataFrame, n_edges: int, followers: DataFrame, every_link: bool
    ) -> tuple[DataFrame, Narrow]:
        """Add the edges between followers to the leader edges, and return all edges with their connected components."""
        components = connected_components(edges.select("id_a", "id_b"), n_edges)
        if every_link:
            followers = followers.withColumn("component", col("id"))
        else:
            followers = materialize(
                with_component(followers, components, "id", "component")
            )
        outliers = find_candidate_outliers(followers, self.threshold)
        tiles = range(1)
        while True:
            outliers = materialize(outliers)
            grid, n_tiles = build_tile_grid(outliers, followers)
            if tiles.start < n_tiles:
                new_edges = Narrow.store(
                    find_edges_in_tiles(
                        outliers, followers, grid, tiles, self.threshold, every_link
                    )
                )
                if new_edges.n_rows:
                    edges = edges.union(new_edges.rows)
                    n_edges = n_edges + new_edges.n_rows
                    components = connected_components(
                        edges.select("id_a", "id_b"), n_edges
                    )
            if tiles.stop >= n_tiles:
                return edges, components
            tiles = range(tiles.stop, 2 * tiles.stop + 1)
            if not every_link:
                relabelled = with_component(
                    with_component(outliers, components, "id", "own"),
                    components,
                    "main",
                    "main",
                )
                outliers = relabelled.filter("own != main").drop("own")
