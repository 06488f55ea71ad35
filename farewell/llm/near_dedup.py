"""Near-duplicate detection using an inverted index on MinHash coordinates, verified on full shingle sets.

1. Documents with identical shingle sets are collapsed into one node with a MinHash signature.
2. Each (coordinate, value) pair defines a posting list. If all nodes sort their lists in the same order, shortest
   first, any pair that matches on ``min_collisions`` coordinates must share a list in both prefixes. Only those
   prefixes are merged (prefix filtering). The remaining long lists are probed only for pairs found this way, by
   comparing signatures.
3. Pairs that reach ``min_collisions`` form candidate clusters, within which exact Jaccard similarity decides the edges.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substr,
    transform,
    xxhash64,
)

from farewell.llm.batches import lengths_to_offsets, split_words, with_computed_columns
from farewell.llm.components import PairPredicate, components_within_groups
from farewell.llm.corpus import filter_by_verdicts, row_key, text_digest
from farewell.operators.skew import (
    KeyFilter,
    MaterializedLookup,
    skew_aware_join,
    get_num_salts,
)
from farewell.session import checkpoint, compact_checkpoint

# Block sizes for pairwise comparison. A task compares two blocks at a time.
BLOCK_NODES = 512
BLOCK_SHINGLES = 250_000
# 40 bits per coordinate avoid posting list collisions between unrelated documents, up to about 10^11 documents.
VALUE_BYTES = 5
COORDINATE_BITS = 10
# Postings are pre-aggregated per chunk of nodes, then summed per bucket of posting lists.
CHUNK_POSTINGS = 1 << 19
BUCKET_POSTINGS = 1 << 19
# Posting lists up to this length are all merged in the first pass, along with only a few of each node's longer lists.
SHORT_LIST_NODES = 16
MAX_PROBED_LISTS = 2

_SHINGLE_BATCH_SIZE = 256
_POOLED_NODES = 64
_DIGEST_CHARACTERS = 64
# Posting list summary: list key, node count, and sum of node hashes.
_SUMMARY_DTYPE = np.dtype([("list", "<i8"), ("length", "<i8"), ("group", "<i8")])


@dataclass(frozen=True)
class Similarity:
    """Configuration for near-duplicate matching.

    Two documents match if the Jaccard similarity of their sets of ``words``-word shingles is at least ``percent``.
    The false negative rate is at most ``miss_probability`` at that threshold, and far lower for more similar pairs.
    """

    words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_probability: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if (
            self.words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.coordinates <= 1 << COORDINATE_BITS
        ):
            raise ValueError(f"{self} is out of range")
        if self.min_collisions < 1:
            raise ValueError(
                f"{self} needs more coordinates to reach its miss probability"
            )

    @cached_property
    def min_collisions(self) -> int:
        """Minimum matching coordinates for a candidate pair, from the binomial CDF at the similarity threshold."""
        n = self.coordinates
        p = self.percent / 100
        cdf = 0.0
        for collisions in range(n):
            cdf += (
                math.comb(n, collisions) * p**collisions * (1 - p) ** (n - collisions)
            )
            if cdf > self.miss_probability:
                return collisions
        return n

    @property
    def prefix_length(self) -> int:
        return self.coordinates - self.min_collisions + 1


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_sha256`` for each input row.

    Each connected component of matching documents is identified by its smallest id, and that document is kept.
    Matching is ASCII case-insensitive. A text shorter than the shingle width forms a single shingle. Text that is null
    or has no words has no shingles and forms a singleton component. Duplicate rows get the same result. A row with a
    null id is matched as usual, but kept only if every id in its component is null. Other columns are ignored.
    """
    signatures = with_computed_columns(
        docs.select("doc_id", "text", text_digest().alias("text_sha256")),
        "text",
        partial(_compute_signatures, similarity),
        "n_shingles long, fingerprint binary, signature binary",
    )
    signatures = checkpoint(signatures.drop("text"))
    non_empty_docs = signatures.filter("n_shingles > 0")
    nodes = _checkpoint_and_clean_shuffle(
        non_empty_docs.groupBy("fingerprint", "n_shingles")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min(row_key(col("text_sha256"))).alias("row"),
            any_value("signature").alias("signature"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    prefixes = _checkpoint_and_clean_shuffle(_build_prefixes(nodes, similarity))
    clusters = _find_candidate_clusters(prefixes, similarity)
    components = _verify_candidates(docs, prefixes.join(clusters, "node"), similarity)

    node_roots = compact_checkpoint(
        nodes.select("node", "fingerprint", "first_id").join(components, "node", "left")
    )
    matched_nodes = node_roots.filter("root IS NOT NULL")
    component_ids = MaterializedLookup(
        matched_nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    assignments = component_ids.join(matched_nodes, "root").select(
        "fingerprint", "component_id"
    )
    assignments = assignments.union(
        node_roots.filter("root IS NULL").select("fingerprint", "first_id")
    )
    empty_docs = signatures.filter("n_shingles = 0").withColumn(
        "component_id", col("doc_id")
    )
    return (
        skew_aware_join(non_empty_docs.drop("signature"), assignments, "fingerprint")
        .unionByName(empty_docs.drop("signature"))
        .selectExpr(
            "doc_id",
            "n_shingles",
            "component_id",
            "doc_id <=> component_id AS kept",
            "text_sha256",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, with all their columns and duplicate rows removed."""
    return filter_by_verdicts(docs, find_near_duplicates(docs, similarity))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes."""
    words = split_words(pc.ascii_lower(texts))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.vocabulary), np.uint64)[
        words.codes
    ]
    for start, end in zip(words.offsets, words.offsets[1:]):
        span = max(1, min(width, end - start))
        shingles = hashes[start : end - span + 1]
        for step in range(1, span):
            shingles = (
                _splitmix64(shingles) + hashes[start + step : end - span + 1 + step]
            )
        shingles = np.sort(_splitmix64(shingles))
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def _checkpoint_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Checkpoint and delete upstream shuffle files immediately instead of waiting for garbage collection."""
    checkpointed = checkpoint(rows)
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _compute_signatures(similarity: Similarity, texts: pa.Array) -> dict[str, pa.Array]:
    """Compute each text's shingle count, fingerprint and MinHash signature.

    Signatures are stored as byte planes: the first byte of every coordinate, then the second, and so on.
    """
    permutations = np.random.default_rng(similarity.seed).integers(
        2**64, size=(similarity.coordinates, 1), dtype="u8"
    )
    permutations |= 1
    sizes, fingerprints = [], []
    minhashes = np.full((len(texts), similarity.coordinates), 2**64 - 1, np.uint64)
    for minhash, shingles in zip(minhashes, shingle_sets(texts, similarity.words)):
        sizes.append(len(shingles))
        fingerprints.append(xxhash.xxh3_128_digest(shingles))
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            np.minimum(
                minhash,
                (permutations * shingles[start : start + _SHINGLE_BATCH_SIZE]).min(
                    axis=1
                ),
                out=minhash,
            )
    planes = (
        _splitmix64(minhashes)
        .astype("<u8")
        .view(np.uint8)
        .reshape(len(texts), -1, 8)[:, :, :VALUE_BYTES]
    )
    return {
        "n_shingles": pa.array(sizes, pa.int64()),
        "fingerprint": pa.array(fingerprints, pa.binary()),
        "signature": pa.array(
            [signature.T.tobytes() for signature in planes], pa.binary()
        ),
    }


def _to_byte_matrix(values: pa.Array) -> np.ndarray:
    """Convert equal-length byte strings to a matrix with one row per string."""
    return np.frombuffer(
        b"".join(values.to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(len(values), -1)


def _posting_list_keys(signatures: np.ndarray) -> np.ndarray:
    """Return the posting list key for each node and coordinate: the value, with the coordinate in the low bits."""
    planes = signatures.reshape(len(signatures), VALUE_BYTES, -1)
    list_keys = np.arange(planes.shape[2])
    for byte in range(VALUE_BYTES):
        list_keys = list_keys | planes[:, byte].astype(np.int64) << (
            COORDINATE_BITS + 8 * byte
        )
    return list_keys


def _sum_by_position(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    sums = np.zeros(positions.max() + 1, np.int64)
    np.add.at(sums, positions, values)
    return sums


def _pack_summaries(
    summaries: np.ndarray, key: str, key_values: np.ndarray
) -> dict[str, pa.Array]:
    """Serialize each run of consecutive summaries with the same key value into one row."""
    starts = np.flatnonzero(np.diff(key_values, prepend=-1))
    runs = [run.tobytes() for run in np.split(summaries, starts)[1:]]
    return {key: pa.array(key_values[starts]), "summaries": pa.array(runs, pa.binary())}


def _unpack_summaries(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows["summaries"].to_pylist()), _SUMMARY_DTYPE)


def _count_postings(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial posting list summaries per chunk. Keys are uniformly distributed, so they are bucketed by range."""
    bucket_width = (1 << (COORDINATE_BITS + 8 * VALUE_BYTES)) // buckets + 1
    for batch in batches:
        for chunk, start, size in zip(
            *np.unique(batch["chunk"].to_numpy(), return_index=True, return_counts=True)
        ):
            nodes = batch.slice(start, size)
            postings = _posting_list_keys(_to_byte_matrix(nodes["signature"]))
            list_keys, positions, lengths = np.unique(
                postings.ravel(), return_inverse=True, return_counts=True
            )
            hashes = (
                _splitmix64(~nodes["node"].to_numpy().view(np.uint64))
                .view(np.int64)
                .repeat(postings.shape[1])
            )
            summaries = np.column_stack(
                [list_keys, lengths, _sum_by_position(hashes, positions)]
            )
            rows = _pack_summaries(summaries, "bucket", list_keys // bucket_width)
            yield pa.record_batch(
                {"chunk": np.full(len(rows["bucket"]), chunk), **rows}
            )


def _find_shared_posting_lists(bucket: pa.Table) -> pa.Table:
    """Merge a bucket's partial summaries and return, per chunk, the totals of its lists with at least two nodes."""
    summaries = _unpack_summaries(bucket).copy()
    positions = pa.array(summaries["list"]).dictionary_encode().indices.to_numpy()
    for name in ("length", "group"):
        summaries[name] = _sum_by_position(summaries[name], positions)[positions]
    chunks = (
        bucket["chunk"]
        .to_numpy()
        .repeat(
            pc.binary_length(bucket["summaries"]).to_numpy() // _SUMMARY_DTYPE.itemsize
        )
    )
    shared_indices = np.flatnonzero(summaries["length"] > 1)
    return pa.table(
        _pack_summaries(summaries.take(shared_indices), "chunk", chunks[shared_indices])
    )


def _choose_prefixes(
    similarity: Similarity, nodes: pa.Table, shared_lists: pa.Table
) -> pa.Table:
    """Select the prefix of each node in a chunk. Singleton lists sort first and use up prefix slots, but are omitted."""
    summaries = np.append(_unpack_summaries(shared_lists), np.zeros(1, _SUMMARY_DTYPE))
    signatures = _to_byte_matrix(nodes["signature"].combine_chunks())
    summary_indices = pc.index_in(
        pa.array(_posting_list_keys(signatures).ravel()),
        pa.array(summaries["list"][:-1]),
    )
    summary_indices = summary_indices.fill_null(-1).to_numpy().reshape(len(nodes), -1)
    eligible = np.flatnonzero(
        (summary_indices >= 0).sum(axis=1) >= similarity.min_collisions
    )
    lengths = summaries["length"][summary_indices[eligible]]
    groups = summaries["group"][summary_indices[eligible]]
    order = np.lexsort([groups, lengths])[:, : similarity.prefix_length]
    lengths = np.take_along_axis(lengths, order, 1)
    groups = np.take_along_axis(groups, order, 1)
    merge_mask = lengths > 1
    merge_mask[:, 1:] &= groups[:, 1:] != groups[:, :-1]
    posting_lists = pa.StructArray.from_arrays(
        [lengths[merge_mask], groups[merge_mask]], ["length", "group"]
    )
    prefixes = pa.ListArray.from_arrays(
        lengths_to_offsets(merge_mask.sum(axis=1)).astype(np.int32), posting_lists
    )
    sketches = pa.array(
        [sketch.tobytes() for sketch in signatures[eligible, : similarity.coordinates]],
        pa.binary(),
    )
    eligible_nodes = nodes.select(["node", "row", "n_shingles"]).take(eligible)
    return eligible_nodes.append_column("sketch", sketches).append_column(
        "prefix", prefixes
    )


def _build_prefixes(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the nodes that can reach ``min_collisions``, each with the shared posting lists in its prefix.

    Near duplicates share dozens of lists with identical members, and only one of those needs merging. A list is
    therefore identified by its ``length`` and a hash of its nodes, ``group``. Postings are pre-aggregated per chunk and
    packed many to a row for the shuffle, so even a list containing every node sends only one summary per chunk.
    """
    chunks = nodes.withColumn(
        "chunk", expr(f"node DIV {CHUNK_POSTINGS // similarity.coordinates}")
    )
    buckets = max(
        get_num_salts(nodes), nodes.count() * similarity.coordinates // BUCKET_POSTINGS
    )
    shared_lists = (
        chunks.select("chunk", "node", "signature")
        .mapInArrow(
            partial(_count_postings, buckets),
            "chunk long, bucket long, summaries binary",
        )
        .groupBy("bucket")
        .applyInArrow(_find_shared_posting_lists, "chunk long, summaries binary")
    )
    nodes_by_chunk = chunks.select(
        "chunk", "node", "row", "n_shingles", "signature"
    ).groupBy("chunk")
    return nodes_by_chunk.cogroup(shared_lists.groupBy("chunk")).applyInArrow(
        lambda chunk, posting_lists: _choose_prefixes(similarity, chunk, posting_lists),
        "node long, row string, n_shingles long, sketch binary, prefix array<struct<length: long, group: long>>",
    )


def _find_candidate_clusters(prefixes: DataFrame, similarity: Similarity) -> DataFrame:
    """Cluster nodes that share a prefix posting list and reach ``min_collisions``.

    A large cluster of near duplicates shares dozens of long lists. A few are enough to connect it, so the rest are
    deferred and only add missing edges.
    """

    def explode_postings(posting_lists: Column) -> DataFrame:
        postings = prefixes.select(
            "node", "n_shingles", "sketch", inline(posting_lists)
        )
        sizes = {
            "blocks": ceil(col("length") / BLOCK_NODES),
            "load": lit(1 / BLOCK_NODES),
        }
        return postings.withColumns(sizes).drop("length")

    short_lists = F.filter("prefix", lambda entry: entry["length"] <= SHORT_LIST_NODES)
    long_lists = F.filter("prefix", lambda entry: entry["length"] > SHORT_LIST_NODES)
    # Sort by hash so similar nodes probe the same lists. Each probe is a separate group from the full, deferred list.
    hashed_lists = sort_array(
        transform(
            long_lists, lambda entry: array(xxhash64(entry["group"]), entry["length"])
        )
    )
    probed_lists = transform(
        F.slice(hashed_lists, 1, MAX_PROBED_LISTS),
        lambda entry: struct(entry[1].alias("length"), entry[0].alias("group")),
    )
    return components_within_groups(
        explode_postings(concat(short_lists, probed_lists)),
        partial(_build_collision_predicate, similarity),
        deferred=explode_postings(long_lists),
        pooled_rows=_POOLED_NODES,
    )


def _build_collision_predicate(
    similarity: Similarity, tile: pa.RecordBatch
) -> PairPredicate:
    """Build a predicate that filters pairs by MinHash collision count and shingle set size.

    Comparing one byte per coordinate can only overcount collisions, so it introduces no false negatives.
    """
    sketches = _to_byte_matrix(tile["sketch"])
    sizes = tile["n_shingles"].to_numpy()

    def is_candidate(left: int | np.ndarray, right: np.ndarray) -> np.ndarray:
        collisions = (sketches[right] == sketches[left]).sum(axis=1, dtype=np.uint16)
        smaller = np.minimum(sizes[right], sizes[left])
        larger = np.maximum(sizes[right], sizes[left])
        return (collisions >= similarity.min_collisions) & (
            100 * smaller >= similarity.percent * larger
        )

    return is_candidate


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute connected components within each candidate cluster using exact Jaccard similarity."""

    def with_block_counts(members: DataFrame) -> DataFrame:
        return MaterializedLookup(
            members.groupBy("group").agg(ceil(F.sum("load")).alias("blocks"))
        ).join(members, "group")

    load = least(
        greatest(lit(1 / BLOCK_NODES), col("n_shingles") / BLOCK_SHINGLES), lit(1.0)
    )
    clustered = candidates.select(
        "node", "row", "prefix", col("root").alias("group"), load.alias("load")
    )
    members = with_block_counts(compact_checkpoint(clustered))
    large_clusters = members.filter(col("blocks") > similarity.prefix_length).drop(
        "blocks"
    )
    if not large_clusters.isEmpty():
        postings = large_clusters.withColumn("list", explode("prefix.group")).drop(
            "prefix"
        )
        sparse_clusters = MaterializedLookup(
            _find_sparse_clusters(large_clusters, postings)
        )
        split_members = sparse_clusters.join(postings, "group", "left_semi").withColumn(
            "group", xxhash64("group", "list")
        )
        unsplit_members = sparse_clusters.join(
            members.drop("prefix"), "group", "left_anti"
        )
        members = unsplit_members.unionByName(
            with_block_counts(split_members.drop("list"))
        )
    membership = struct("group", "blocks", "load")
    memberships = MaterializedLookup(
        members.groupBy("row", "node").agg(collect_list(membership).alias("places"))
    )
    # A row key is the text digest followed by the id. Filtering on id drops most texts before hashing or shuffling.
    id_filter = KeyFilter(memberships.rows, substr("row", lit(_DIGEST_CHARACTERS + 1)))
    texts = id_filter.keep(docs.select("doc_id", "text"), row_key(lit("")))
    texts = texts.select(row_key(text_digest()).alias("row"), "text")
    texts = checkpoint(
        memberships.join(texts, "row", "inner").dropDuplicates(["row"]).drop("row")
    )
    return components_within_groups(
        texts.select("node", "text", inline("places")),
        partial(_build_jaccard_predicate, similarity),
    )


def _find_sparse_clusters(members: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the clusters that need fewer tiles when split by posting list.

    Splitting helps sparse, chain-like clusters. Dense clusters would repeat the same comparisons in every list.
    """
    num_tiles = greatest(F.sum("load"), F.sum("load") ** 2)
    unsplit_costs = members.groupBy("group").agg(num_tiles.alias("whole"))
    list_costs = postings.groupBy("group", "list").agg(num_tiles.alias("tiles"))
    split_costs = list_costs.groupBy("group").agg(F.sum("tiles").alias("by_list"))
    return (
        unsplit_costs.join(split_costs, "group")
        .filter("by_list < whole")
        .select("group")
    )


def _build_jaccard_predicate(
    similarity: Similarity, tile: pa.RecordBatch
) -> PairPredicate:
    """Build an exact Jaccard predicate using bitsets, with one bit per shingle shared by multiple texts in the tile."""
    sets = list(shingle_sets(tile["text"], similarity.words))
    sizes = np.array([len(shingles) for shingles in sets])
    _, shingle_ids, doc_frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_frequencies[shingle_ids] > 1
    rows = np.arange(len(sets)).repeat(sizes)[is_shared]
    columns = np.cumsum(doc_frequencies > 1)[shingle_ids[is_shared]]
    bitsets = np.zeros((len(sets), columns.max(initial=0) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (rows, columns // 64), 1 << (columns % 64).astype(np.uint64)
    )

    def is_match(left: int | np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection_size = np.bitwise_count(bitsets[right] & bitsets[left]).sum(
            axis=1, dtype=np.int64
        )
        return 100 * intersection_size >= similarity.percent * (
            sizes[right] + sizes[left] - intersection_size
        )

    return is_match
