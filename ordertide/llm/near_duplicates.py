"""Near-duplicate document clustering with Order MinHash and banded alignment.

Documents with identical words are deduplicated first. The rest are bucketed by sketch, and each
bucket member is compared with a few central members, the pivots. This resolves small buckets, and
large buckets that hold a single cluster, in a linear number of comparisons.

Buckets that still span several clusters mostly hold unrelated documents with a common passage.
To avoid dropping any matches, their documents are rebucketed by their rarest shingles. This prefix
filtering separates unrelated documents without losing a similar pair (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008). Pivot comparisons then repeat until no bucket
can produce another match.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil, floor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm import arrays
from ordertide.llm.alignment import banded_edit_distance
from ordertide.llm.documents import (
    join_doc_metadata,
    deduplicate_by_key,
    select_unique_texts,
)
from ordertide.llm.order_minhash import (
    hash_shingles_with_occurrence,
    compute_order_sketches,
)
from ordertide.llm.tasks import Batches, ChunkedFunction, make_arrow_udf, map_batches
from ordertide.llm.words import Sequences, split_words
from ordertide.llm.workspace import Workspace, checkpoint_to_storage
from ordertide.operators.components import find_component_roots
from ordertide.operators.joins import lookup
from ordertide.operators.ranking import get_top_n_per_group

_SUMMARY_SCHEMA = "struct<fingerprint: binary, size: long, sketches: array<long>>"
_LINKS_PER_TASK = 500_000
_MAX_PIVOTS_PER_PASS = 1024
# Prevents floating-point rounding from rejecting a pair that is exactly on a threshold.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityCriteria:
    """Matching criteria and candidate search parameters for near-duplicate texts.

    Two texts match if their shingle multisets have a Jaccard similarity of at least ``threshold``
    and their words align with at most ``1 - threshold`` edits per word of the longer text. Case and
    punctuation are ignored. For a pair whose shared shingles are in the same order, the false
    negative rate is about ``(1 - jaccard ** depth) ** sketches``: one in 100,000 at the default
    threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketches: int = 16
    depth: int = 3
    pivots: int = 4

    def could_match(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether texts of these sizes meet the threshold given ``overlap`` shingles."""
        return (
            overlap * (1 + self.threshold) + _ROUNDING_TOLERANCE
            >= (size + other_size) * self.threshold
        )

    def summarise(self, texts: pa.Array) -> pa.Array:
        """Compute each text's fingerprint, shingle count and sketches.

        The fingerprint is a hash of the words, or of the raw text if it has no words.
        """
        words = split_words(texts)
        contents = (
            words.row(row).tobytes() or texts[row].as_py() for row in range(len(texts))
        )
        fingerprints = pa.array(
            [xxhash.xxh3_128_digest(content) for content in contents], pa.binary()
        )
        shingles = hash_shingles_with_occurrence(words, self.shingle_words)
        sketches, offsets = compute_order_sketches(shingles, self.sketches, self.depth)
        fields = [
            fingerprints,
            np.diff(shingles.offsets),
            arrays.list_array(sketches.view(np.int64), offsets),
        ]
        return pa.StructArray.from_arrays(fields, ["fingerprint", "size", "sketches"])

    def shingle_lists(self, packed_words: pa.Array) -> pa.Array:
        shingles, offsets = hash_shingles_with_occurrence(
            _unpack_words(packed_words), self.shingle_words
        )
        return arrays.list_array(shingles.view(np.int64), offsets)

    def verify(self, packed_left: pa.Array, packed_right: pa.Array) -> pa.Array:
        is_match = []
        for chunk in arrays.text_slices(packed_left):
            left, right = _unpack_words(packed_left[chunk]), _unpack_words(
                packed_right[chunk]
            )
            left_shingles, right_shingles = (
                hash_shingles_with_occurrence(side, self.shingle_words)
                for side in (left, right)
            )
            for row in range(chunk.stop - chunk.start):
                passes_jaccard = self._overlap(
                    left_shingles.row(row), right_shingles.row(row)
                )
                is_match.append(
                    passes_jaccard and self._align(left.row(row), right.row(row))
                )
        return pa.array(is_match, pa.bool_())

    def _overlap(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap + _ROUNDING_TOLERANCE >= self.threshold * (
            len(left) + len(right) - overlap
        )

    def _align(self, left: np.ndarray, right: np.ndarray) -> bool:
        max_edits = floor(
            (1 - self.threshold) * max(len(left), len(right)) + _ROUNDING_TOLERANCE
        )
        return banded_edit_distance(left, right, max_edits) is not None


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityCriteria = SimilarityCriteria()
) -> DataFrame:
    """Map each ``doc_id`` to a ``class_id``, the smallest id in its near-duplicate cluster.

    Clusters are the connected components of matching pairs. A text shorter than one shingle matches
    only texts with the same words. A text without words matches only identical texts, with null
    treated as empty. Rows with a null id are ignored, and rows that share an id count as one
    document. Long texts are compared in full, other columns are ignored, and empty input returns
    no rows.
    """
    texts = select_unique_texts(docs)
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        summary = make_arrow_udf(
            ChunkedFunction(similarity.summarise, 2**18), _SUMMARY_SCHEMA
        )("text")
        summaries = workspace.store(
            texts.select("doc_id", summary.alias("of")).select("doc_id", "of.*")
        )
        representatives = workspace.store(
            summaries.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
        )
        members = _build_lsh_buckets(
            summaries.join(representatives, "doc_id", "left_semi"), workspace
        )
        merger = _ClusterMerger(texts, members, similarity, workspace)

        unresolved = merger.compare(members, central=similarity.pivots)
        if not unresolved.isEmpty():
            members = merger.unsettled(merger.rare_shingle_buckets(unresolved))
            num_minority_pivots = 16 * similarity.pivots
            while not members.isEmpty():
                members = merger.compare(
                    members, central=1, outsiders=num_minority_pivots
                )
                num_minority_pivots = min(4 * num_minority_pivots, _MAX_PIVOTS_PER_PASS)

        class_id = F.coalesce("class_id", "doc_id").alias("class_id")
        clusters = representatives.join(merger.classes, "doc_id", "left").select(
            "fingerprint", class_id
        )
        fingerprints = summaries.select("doc_id", "fingerprint")
        return checkpoint_to_storage(
            fingerprints.join(clusters, "fingerprint").drop("fingerprint")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityCriteria = SimilarityCriteria()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns."""
    docs = deduplicate_by_key(docs)
    duplicates = cluster_near_duplicates(docs, similarity).filter("doc_id != class_id")
    return join_doc_metadata(docs, duplicates, "left_anti")


def _build_lsh_buckets(summaries: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the members of all LSH buckets with at least two documents.

    A document's ``centrality`` is the total size of those buckets that contain it.
    """
    entries = summaries.select("doc_id", "size", F.explode("sketches").alias("bucket"))
    collisions = workspace.store(
        lookup(entries, entries.groupBy("bucket").count().filter("count > 1"), "bucket")
    )
    centrality = collisions.groupBy("doc_id").agg(F.sum("count").alias("centrality"))
    members = collisions.join(centrality, "doc_id").drop("count")
    return workspace.store(
        members.selectExpr("*", "size as reach", "doc_id as class_id"), collisions
    )


class _ClusterMerger:
    """Tracks cluster assignments in ``classes`` and merges clusters as matches are verified.

    Each bucket member has a ``doc_id``, a ``class_id``, a ``size`` in shingles and a
    ``centrality``. Its ``reach`` is an upper bound on its shingle overlap with any candidate that
    is not also found through another bucket.
    """

    def __init__(
        self,
        texts: DataFrame,
        members: DataFrame,
        similarity: SimilarityCriteria,
        workspace: Workspace,
    ):
        self._similarity = similarity
        self._work = workspace
        candidates = members.select("doc_id").distinct()
        words = make_arrow_udf(ChunkedFunction(_pack_words), "binary")("text").alias(
            "words"
        )
        self._words = workspace.store(
            join_doc_metadata(texts, candidates).select("doc_id", words)
        )
        self.classes = self._words.select("doc_id", F.col("doc_id").alias("class_id"))

    def compare(
        self, members: DataFrame, central: int, outsiders: int = 0
    ) -> DataFrame:
        """Compare members with their bucket's pivots and return the unresolved non-pivot members.

        Each bucket takes up to ``central`` pivots by highest centrality, since these tend to match
        the rest. It also takes up to ``outsiders`` pivots from its smallest clusters, since
        removing these tends to leave a single cluster.
        """
        order_by = [F.desc("centrality"), "doc_id"]
        pivot_rows = get_top_n_per_group(members, "bucket", order_by, central).select(
            members.columns
        )
        if outsiders:
            with_cluster_size = lookup(
                members, self.classes.groupBy("class_id").count(), "class_id"
            )
            largest_cluster = F.max_by("class_id", F.struct("count", "class_id")).alias(
                "largest"
            )
            minority_members = lookup(
                with_cluster_size,
                with_cluster_size.groupBy("bucket").agg(largest_cluster),
                "bucket",
            )
            minority_members = minority_members.filter("class_id != largest")
            minority_pivots = get_top_n_per_group(
                minority_members, "bucket", ["count", *order_by], outsiders
            )
            pivot_rows = pivot_rows.union(minority_pivots.select(members.columns))
        pivots = F.collect_set(F.struct("doc_id", "class_id", "size", "reach")).alias(
            "pivots"
        )
        with_pivots = self._work.store(
            lookup(members, pivot_rows.groupBy("bucket").agg(pivots), "bucket"), members
        )

        def is_candidate(pivot: Column) -> Column:
            max_overlap = F.least("reach", pivot.reach)
            in_other_cluster = F.col("class_id") != pivot.class_id
            return in_other_cluster & self._similarity.could_match(
                max_overlap, F.col("size"), pivot.size
            )

        # Near duplicates share many buckets, so deduplicate candidates per document before pairing.
        candidates = F.transform(
            F.filter("pivots", is_candidate),
            lambda pivot: pivot.dropFields("size", "reach"),
        )
        candidate = F.explode(
            F.array_distinct(F.flatten(F.collect_list(candidates)))
        ).alias("partner")
        pairs = with_pivots.groupBy("doc_id", "class_id").agg(candidate)
        endpoints = F.struct("doc_id", "class_id"), F.col("partner")
        pairs = pairs.select(
            F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high")
        )
        self._link(
            pairs.select("low.*", "high.*").toDF(
                "low", "low_class", "high", "high_class"
            )
        )
        non_pivots = with_pivots.filter(
            ~F.array_contains("pivots.doc_id", F.col("doc_id"))
        )
        return self.unsettled(
            non_pivots.drop("pivots", "class_id"), replacing=with_pivots
        )

    def unsettled(
        self, members: DataFrame, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Return the members, with ``class_id``, of buckets whose clusters could still merge."""
        with_cluster = members.join(self.classes, "doc_id")
        could_match = self._similarity.could_match
        max_overlap = F.col("reach")
        size = F.col("size")
        bucket_stats = with_cluster.groupBy("bucket").agg(
            (F.min("class_id") < F.max("class_id")).alias("mixed"),
            F.min("size").alias("smallest"),
            # In any matching pair, the smaller text could also match a text of its own size.
            F.bool_or(could_match(max_overlap, size, size)).alias("viable"),
        )
        could_match_smallest = could_match(max_overlap, size, F.col("smallest"))
        candidates = lookup(
            with_cluster, bucket_stats.filter("mixed and viable"), "bucket"
        ).filter(could_match_smallest)
        candidates = self._work.store(
            candidates.select(with_cluster.columns), replacing
        )
        remaining_buckets = candidates.groupBy("bucket").agg(
            (F.min("class_id") < F.max("class_id")).alias("mixed")
        )
        return self._work.store(
            lookup(
                candidates, remaining_buckets.filter("mixed"), "bucket", "left_semi"
            ),
            candidates,
        )

    def rare_shingle_buckets(self, members: DataFrame) -> DataFrame:
        """Bucket documents by each shingle that could be the rarest one a matching pair shares."""
        shingles = make_arrow_udf(
            ChunkedFunction(self._similarity.shingle_lists), "array<long>"
        )("words")
        member_words = self._words.join(
            members.select("doc_id", "size").distinct(), "doc_id"
        )
        doc_shingles = self._work.store(
            member_words.select("doc_id", "size", shingles.alias("shingles"))
        )
        postings = doc_shingles.select(
            "doc_id", "size", F.explode("shingles").alias("bucket")
        )
        shared_postings = lookup(
            postings, postings.groupBy("bucket").count().filter("count > 1"), "bucket"
        )
        by_frequency_desc = F.sort_array(
            F.collect_list(F.struct("count", "bucket")), asc=False
        )
        sorted_shingles = shared_postings.groupBy("doc_id", "size").agg(
            by_frequency_desc["bucket"].alias("buckets")
        )
        min_overlap = F.ceil(
            F.col("size") * self._similarity.threshold - _ROUNDING_TOLERANCE
        ).cast("int")
        rare_shingles = F.slice("buckets", min_overlap, F.size("buckets"))
        max_overlap = F.col("place") + min_overlap
        entries = sorted_shingles.select(
            "doc_id", "size", F.posexplode(rare_shingles).alias("place", "bucket")
        )
        entries = entries.withColumns(
            {"reach": max_overlap, "centrality": max_overlap / F.col("size")}
        )
        return self._work.store(entries.drop("place"), replacing=doc_shingles)

    def _link(self, pairs: DataFrame) -> None:
        candidate_pairs = pairs.distinct()
        for side in ("low", "high"):
            candidate_pairs = candidate_pairs.join(
                self._words.toDF(side, f"{side}_words").hint("shuffle_hash"), side
            )
        verify = partial(_verify_candidate_pairs, self._similarity)
        edges = self._work.store(
            map_batches(candidate_pairs, verify, "low_class long, high_class long")
        )
        if num_edges := edges.count():
            coalesced_edges = edges.coalesce(ceil(num_edges / _LINKS_PER_TASK))
            roots = find_component_roots(
                map_batches(
                    coalesced_edges, _contract_to_stars, "node long, parent long"
                )
            )
            with_roots = self.classes.join(
                roots.withColumnRenamed("node", "class_id"), "class_id", "left"
            )
            merged = with_roots.select(
                "doc_id", F.coalesce("parent", "class_id").alias("class_id")
            )
            self.classes = self._work.store(merged, replacing=self.classes)


def _verify_candidate_pairs(
    similarity: SimilarityCriteria, batches: Batches
) -> Batches:
    for batch in batches:
        is_match = similarity.verify(batch["low_words"], batch["high_words"])
        yield batch.select(["low_class", "high_class"]).filter(is_match)


def _pack_words(texts: pa.Array) -> pa.Array:
    words, offsets = split_words(texts)
    return arrays.binary_array(words.astype(np.uint32), offsets)


def _unpack_words(packed_words: pa.Array) -> Sequences:
    data, offsets = arrays.flatten_bytes(packed_words)
    return Sequences(data.view(np.uint32), offsets >> 2)


def _contract_to_stars(batches: Batches) -> Batches:
    """Contract one partition's edges to star graphs using union-find.

    This reduces the number of iterations in the distributed connected components step.
    """
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    for batch in batches:
        for edge in zip(*batch.to_pydict().values()):
            low, high = sorted(map(find_root, edge))
            if low != high:
                parents[high] = low
    nodes = list(parents)
    columns = [
        pa.array(ids, pa.int64())
        for ids in (nodes, [find_root(node) for node in nodes])
    ]
    yield pa.record_batch(columns, ["node", "parent"])
