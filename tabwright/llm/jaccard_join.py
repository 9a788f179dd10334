"""Exact Jaccard similarity self-join on document word shingles, using prefix trees.

1. Deduplicate identical texts, keeping one representative for each.
2. Count shingle frequencies across the corpus and sort every set in the same global order, rarest first. Two sets can
   only be similar if their short prefixes in that order overlap, so prefix filtering prunes most documents up front.
3. Partition the remaining sets into bounded-size tiles by a prefix token. Each set is routed to every tile whose
   prefixes overlap its own, where it probes a trie of the tile's sets (``prefix_tree``).
4. Each task emits a link count per set and one edge per set that preserves connectivity. Matching pairs are never
   materialized, and connected components produces the final clusters.

A large cluster of near-duplicates is split across many tiles, giving many small tasks instead of one skewed task.
Counting its links requires comparing every pair of those tiles. When only the components are needed, a linear first
pass connects the cluster, and its members then search only for matches outside it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    min_by,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tabwright.functions.columns import column
from tabwright.llm.arrays import (
    ValueGroups,
    lists,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    run_start_mask,
)
from tabwright.llm.census import (
    MESSAGE_SCHEMA,
    ShardExchange,
    build_shard_exchange,
    read_exchange_metadata,
    read_totals,
)
from tabwright.llm.components import find_connected_components
from tabwright.llm.frames import has_duplicates, text_digest, make_temp_column_name
from tabwright.llm.prefix_tree import OrderedSets, PrefixTree
from tabwright.llm.words import (
    WHITESPACE_CASEFOLD_RULE,
    TokenizedTexts,
    window_fingerprints,
)
from tabwright.operators.joins import LookupTable
from tabwright.runtime import checkpoint

# Approximate limits on the number of sets and tokens per tile; whichever is reached first applies.
TILE_SETS = 512
TOKENS_PER_TILE = 500_000
# In the first pass, a set is assigned to one tile for each of up to this many frequent tokens. Two makes tiles overlap.
FIRST_TILES = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked when their ``words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, and ASCII letters are case-insensitive. A text with fewer than ``words`` words
    forms a single shingle, and a text with no words has no links. Shingles are compared by fingerprint, and the
    threshold is evaluated in exact arithmetic.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word at least, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_similar_documents(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """Cluster similar documents and return one row per integer id.

    The columns are ``doc_id``, ``n_shingles``, ``component_id`` and, if ``count_links`` is set, ``n_links``.
    ``component_id`` is the smallest id in the document's connected component, and ``n_links`` is the number of other
    documents directly linked to it. Counting links is quadratic in the size of a near-duplicate cluster; computing
    only the components is linear.

    Null and blank texts have no shingles and no links. All other texts are compared in full, regardless of length.
    Rows with a null id are dropped. Rows that share an id are treated as one document, using the text with the
    smallest digest if they differ. Other columns are ignored, and an empty input returns no rows.
    """
    joined = _run_similarity_join(
        _prepare_texts(documents, id_col, text_col),
        similarity,
        _find_all_edges if count_links else _find_spanning_edges,
    )
    return joined.drop("n_rows", "digest", *([] if count_links else ["n_links"]))


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_similar_documents`` component, unmodified.

    Rows with a null id or no words match nothing and are kept. At most one row is kept per non-null id.
    """
    joined = _run_similarity_join(
        _prepare_texts(documents, id_col, text_col), similarity, _find_spanning_edges
    )
    key_col, selection_col, row_col = (
        make_temp_column_name(documents, purpose)
        for purpose in ("key", "chosen", "row")
    )
    is_first = col("doc_id") == col("component_id")
    selection = struct(is_first.alias("is_first"), "digest").alias(selection_col)
    duplicates = joined.filter(~is_first | (col("n_rows") > 1)).select(
        col("doc_id").alias(key_col), selection
    )
    rows = documents.select(
        column(id_col).cast("long").alias(key_col), struct("*").alias(row_col)
    )
    rows = LookupTable.of(duplicates).attach(rows, [key_col])
    unique_rows = rows.filter(col(selection_col).isNull()).select(f"{row_col}.*")
    if joined.filter(col("n_rows") > 1).isEmpty():
        return unique_rows
    has_selected_text = text_digest(col(row_col)[text_col]).eqNullSafe(
        col(selection_col)["digest"]
    )
    return unique_rows.union(
        rows.filter(col(selection_col)["is_first"] & has_selected_text)
        .dropDuplicates([key_col])
        .select(f"{row_col}.*")
    )


def _prepare_texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    texts = documents.select(
        column(id_col).cast("long").alias("doc_id"),
        column(text_col).cast("string").alias("text"),
    )
    return texts.filter(col("doc_id").isNotNull()).withColumn(
        "digest", text_digest(col("text"))
    )


def _run_similarity_join(
    texts: DataFrame,
    similarity: SimilarityConfig,
    find_edges: Callable[[DataFrame, Fraction], DataFrame],
) -> DataFrame:
    aggregations = (
        F.min("digest").alias("digest"),
        count("*").alias("n_rows"),
        F.max("n_bytes").alias("n_bytes"),
    )
    row_stats = texts.select("doc_id", "digest", octet_length("text").alias("n_bytes"))
    doc_stats = checkpoint(row_stats.groupBy("doc_id").agg(*aggregations))
    originals = checkpoint(
        doc_stats.groupBy("digest").agg(
            F.min("doc_id").alias("id"), count("*").alias("copies")
        )
    )
    if has_duplicates(texts, "doc_id"):
        texts = texts.groupBy("doc_id").agg(min_by("text", "digest").alias("text"))
    sets = checkpoint(
        _ordered_sets(
            texts,
            originals,
            build_shard_exchange(doc_stats, col("n_bytes")),
            similarity,
        )
    )

    edges = find_edges(sets.filter(col("prefix") > 0), similarity.ratio)
    roots = find_connected_components(edges.filter(col("parent") < col("node")))

    null_long = lit(None).cast("long")
    set_stats = (
        sets.select("id", "size", null_long.alias("root"), null_long.alias("n_links"))
        .union(roots.select("node", null_long, "parent", null_long))
        .union(edges.select("node", null_long, null_long, "n_links"))
        .groupBy("id")
        .agg(
            F.max("size").alias("size"),
            F.min("root").alias("root"),
            zeroifnull(F.sum("n_links")).alias("n_links"),
        )
    )
    has_words = col("size") > 0
    return (
        LookupTable.of(originals.join(set_stats, "id"))
        .attach(doc_stats, ["digest"])
        .select(
            "doc_id",
            col("size").alias("n_shingles"),
            when(has_words, coalesce("root", "id"))
            .otherwise(col("doc_id"))
            .alias("component_id"),
            when(has_words, col("n_links") + col("copies") - 1)
            .otherwise(0)
            .alias("n_links"),
            "n_rows",
            "digest",
        )
    )


def _ordered_sets(
    texts: DataFrame,
    originals: DataFrame,
    census: ShardExchange,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return each distinct text's ``size`` and, if it can have a match, its shared ``tokens`` and ``prefix`` length."""
    ratio = similarity.ratio

    def count_shingles(
        key: tuple, shard: pa.Table, shard_originals: pa.Table
    ) -> pa.Table:
        shard_originals = shard_originals.sort_by("id")
        ids = shard_originals["id"].to_numpy()
        copies = shard_originals["copies"].to_numpy()
        keys = np.sort(
            census.shortened(_compute_shingles(shard, ids, similarity.words)[0])
        )
        run_starts = np.flatnonzero(run_start_mask(keys))
        return census.ask(
            key[0].as_py(),
            keys[run_starts],
            np.diff(run_starts, append=len(keys)),
            np.append(ids, copies),
        )

    def build_sets(shard: pa.Table, responses: pa.Table) -> pa.Table:
        ids, copies = read_exchange_metadata(responses).reshape(2, -1)
        shingles, owners = _compute_shingles(shard, ids, similarity.words)
        frequencies = ValueGroups(census.shortened(shingles)).spread(
            read_totals(responses)
        )
        sizes = np.bincount(owners, minlength=len(ids))
        min_overlaps = -(-sizes * ratio.numerator // ratio.denominator)
        n_shared = np.bincount(owners[frequencies > 1], minlength=len(ids))
        prefix_lengths = np.where(sizes > 0, n_shared - min_overlaps + 1, 0)
        shared_indices = np.flatnonzero(
            (frequencies > 1) & (prefix_lengths > 0)[owners]
        )
        # Pack the frequency bucket into the high bits and the fingerprint into the rest, so tokens sort rarest first.
        frequency_buckets = np.minimum(
            np.frexp(frequencies[shared_indices].astype(float) ** 2)[1], 63
        ).astype(np.int64)
        tokens = frequency_buckets << 57 | (
            shingles[shared_indices] >> np.uint64(7)
        ).view(np.int64)
        _sort_within_groups(tokens, owners[shared_indices])
        tokens = lists(owners[shared_indices], pa.array(tokens), len(ids))
        return pa.table(
            {
                "id": ids,
                "copies": copies,
                "size": sizes,
                "prefix": prefix_lengths,
                "tokens": tokens,
            }
        )

    shards = texts.select("doc_id", "text", census.shard_of(col("doc_id"))).groupBy(
        "shard"
    )
    originals_by_shard = originals.select(
        "id", "copies", census.shard_of(col("id"))
    ).groupBy("shard")
    requests = shards.cogroup(originals_by_shard).applyInArrow(
        lambda key, rows, ids: release_memory(count_shingles(key, rows, ids)),
        MESSAGE_SCHEMA,
    )
    responses = census.answer(requests, np.add).groupBy("shard")
    schema = "id long, copies long, size long, prefix long, tokens array<long>"
    return shards.cogroup(responses).applyInArrow(
        lambda rows, totals: release_memory(build_sets(rows, totals)), schema
    )


def _compute_shingles(
    shard: pa.Table, ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each document in ``ids`` and, for each shingle, its document's index in ``ids``."""
    sort_indices = pc.sort_indices(shard["doc_id"]).to_numpy()
    words = TokenizedTexts(
        shard["text"].take(
            sort_indices[shard["doc_id"].to_numpy()[sort_indices].searchsorted(ids)]
        ),
        WHITESPACE_CASEFOLD_RULE,
    )
    # Pad texts shorter than the shingle length so that they produce exactly one shingle.
    padding = np.where(words.counts > 0, np.maximum(length - words.counts, 0), 0)
    padded = np.insert(words.fingerprints(), np.repeat(words.first[1:], padding), 0)
    counts = np.maximum(words.counts + padding - length + 1, 0)
    shingles = window_fingerprints(padded, length)[
        concat_ranges(lengths_to_offsets(words.counts + padding)[:-1], counts)
    ]
    owners = np.repeat(np.arange(len(ids)), counts)
    _sort_within_groups(shingles, owners)
    is_first_occurrence = run_start_mask(shingles) | run_start_mask(owners)
    return shingles[is_first_occurrence], owners[is_first_occurrence]


def _sort_within_groups(values: np.ndarray, owners: np.ndarray) -> None:
    for group in np.split(values, np.flatnonzero(run_start_mask(owners))):
        group.sort()


def _find_all_edges(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return ``node``-to-``parent`` edges that connect all similar sets, with ``n_links`` counting each link once."""
    postings = _build_postings(_assign_tiles(_assign_anchors(sets))).withColumn(
        "is_settled", lit(None).cast("boolean")
    )
    return _search(_route_to_candidate_tiles(sets, postings, ratio), ratio)


def _find_spanning_edges(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return edges with the same connected components as ``_find_all_edges``.

    Links within an already connected group are skipped, so the link counts are incomplete.
    """
    anchored = _assign_anchors(sets)
    tile_assignments = _assign_tiles(
        anchored.select("id", "size", explode("popular").alias("anchor"))
    )
    first_pass_tiles = LookupTable.of(tile_assignments.select("id", "tile"))
    first_pass_edges = _search(
        first_pass_tiles.attach(sets, ["id"], "inner").withColumn("host", col("tile")),
        ratio,
    )
    component_edges = find_connected_components(
        first_pass_edges.filter(col("parent") < col("node"))
    )
    groups = component_edges.select(
        explode(array("node", "parent")).alias("id"), col("parent").alias("group")
    ).distinct()

    postings = _build_postings(
        LookupTable.of(groups).attach(_assign_tiles(anchored), ["id"])
    )
    group_sizes = (
        postings.filter(col("group").isNotNull()).groupBy("token", "group").count()
    )
    largest_groups = LookupTable.of(
        group_sizes.groupBy("token").agg(max_by("group", "count").alias("largest"))
    )
    is_settled = when(
        col("largest").isNotNull(), col("group").eqNullSafe(col("largest"))
    )
    postings = largest_groups.attach(postings, ["token"]).withColumn(
        "is_settled", is_settled
    )
    return _search(_route_to_candidate_tiles(sets, postings, ratio), ratio).unionByName(
        component_edges, allowMissingColumns=True
    )


def _assign_anchors(sets: DataFrame) -> DataFrame:
    """Return each set's ``shared`` prefix tokens, its ``anchor`` token and its ``popular`` tokens.

    ``popular`` holds up to ``FIRST_TILES`` prefix tokens that occur in too many sets to fit in one tile.
    """
    postings = sets.select(
        "id",
        "size",
        explode(F.slice("tokens", 1, col("prefix").cast("int"))).alias("token"),
    )
    token_counts = LookupTable.of(
        postings.groupBy("token").count().filter(col("count") > 1)
    )
    # Near-duplicates share their most frequent prefix token, so anchoring on it co-locates them in a few tiles.
    rank = struct(-floor(log2("count")), "token")
    frequent_tokens = F.slice(
        sort_array(collect_list(when(col("count") > TILE_SETS, rank))), 1, FIRST_TILES
    )
    return checkpoint(
        token_counts.attach(postings, ["token"], "inner")
        .groupBy("id", "size")
        .agg(
            F.min(rank)["token"].alias("anchor"),
            collect_list("token").alias("shared"),
            frequent_tokens["token"].alias("popular"),
        )
    )


def _assign_tiles(anchored: DataFrame) -> DataFrame:
    """Hash-partition each anchor's sets into as many tiles as the tile size limits require."""
    n_tiles = ceil(greatest(count("*") / TILE_SETS, F.sum("size") / TOKENS_PER_TILE))
    skewed_anchors = LookupTable.of(
        anchored.groupBy("anchor")
        .agg(n_tiles.alias("n_tiles"))
        .filter(col("n_tiles") > 1)
    )
    tile = xxhash64(
        "anchor", pmod(xxhash64("id", "anchor"), coalesce("n_tiles", lit(1)))
    )
    return skewed_anchors.attach(anchored, ["anchor"]).withColumn("tile", tile)


def _build_postings(tiled_sets: DataFrame) -> DataFrame:
    return tiled_sets.withColumn("token", explode("shared"))


def _route_to_candidate_tiles(
    sets: DataFrame, postings: DataFrame, ratio: Fraction
) -> DataFrame:
    """Replicate each set to every ``host`` tile that may contain a match.

    Any two sets are compared in at most one tile pair.

    ``is_settled`` indicates whether a posting's set is in its token's largest known group, and is null if the token
    has no such group. Settled postings need not be compared with each other, so their join key is the token's bitwise
    complement, which indexes only the unsettled postings.
    """
    token = col("token")
    complement = bitwise_not("token")
    is_settled = col("is_settled")
    join_keys = when(~is_settled, array(token, complement)).otherwise(array(token))
    tile_index = postings.withColumn("key", explode(join_keys)).groupBy(
        "key", col("tile").alias("host")
    )
    tile_index = LookupTable.of(
        tile_index.agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))
    )
    probes = postings.select(
        "id", "size", "tile", when(is_settled, complement).otherwise(token).alias("key")
    )
    passes_size_filter = (
        col("size") * ratio.denominator >= col("smallest") * ratio.numerator
    ) & (col("largest") * ratio.denominator >= col("size") * ratio.numerator)
    routes = (
        tile_index.attach(probes, ["key"], "inner")
        .filter(passes_size_filter)
        .groupBy("id", "tile")
    )
    return sets.join(routes.agg(collect_set("host").alias("hosts")), "id").withColumn(
        "host", explode("hosts")
    )


def _search(visits: DataFrame, ratio: Fraction) -> DataFrame:
    """Find edges between similar sets that are routed to each other's tiles, processing each tile pair separately."""
    tile_pairs = visits.select(
        least("tile", "host").alias("low_tile"),
        greatest("tile", "host").alias("high_tile"),
        (col("tile") <= col("host")).alias("is_stored"),
        (col("tile") >= col("host")).alias("is_probe"),
        *("id", "copies", "size", "tokens"),
    ).groupBy("low_tile", "high_tile")
    schema = "node long, parent long, n_links long"
    return checkpoint(
        tile_pairs.applyInArrow(
            lambda tile_pair: release_memory(_join_tile_pair(tile_pair, ratio)), schema
        )
    )


def _join_tile_pair(tile_pair: pa.Table, ratio: Fraction) -> pa.Table:
    """Return each linked set's smallest reachable id and link count within one tile pair."""
    tile_pair = tile_pair.sort_by("id")
    ids = tile_pair["id"].to_numpy()
    copies = tile_pair["copies"].to_numpy()
    sets = OrderedSets(
        list(tile_pair["tokens"].to_numpy()), tile_pair["size"].to_numpy()
    )
    build_indices = np.flatnonzero(tile_pair["is_stored"].to_numpy())
    probe_indices = np.flatnonzero(tile_pair["is_probe"].to_numpy())
    roots = np.arange(len(ids))
    n_links = np.zeros(len(ids), np.int64)
    is_self_join = len(build_indices) == len(probe_indices) == len(ids)
    matches = (
        PrefixTree(sets.take(build_indices)).matches(sets.take(probe_indices), ratio)
        if len(build_indices) and len(probe_indices)
        else ()
    )
    for node, neighbors in matches:
        node = build_indices[node]
        neighbors = probe_indices[neighbors]
        if is_self_join:
            neighbors = neighbors[neighbors > node]
        n_links[node] += copies[neighbors].sum()
        n_links[neighbors] += copies[node]
        is_merged = np.zeros(len(ids), bool)
        is_merged[roots[neighbors]] = is_merged[roots[node]] = True
        roots[is_merged[roots]] = is_merged.argmax()
    is_linked = n_links > 0
    return pa.table(
        {
            "node": ids[is_linked],
            "parent": ids[roots[is_linked]],
            "n_links": n_links[is_linked],
        }
    )
