"""Near-duplicate grouping by an exact Jaccard self-join of shingle sets, using prefix trees.

1. Shingles are sorted in a global order, rarest first, and identical sets collapse into one node.
2. Each node is assigned to one block of bounded size, together with its likely near-duplicates.
   Each block's sets are indexed in a prefix tree.
3. Similar sets must share a shingle in their prefixes. Each node therefore probes its own block's
   tree and is routed once to every other block with such a shingle at a compatible position.
4. Each task emits the connected components of its nodes rather than the matching pairs.

Grouping can skip comparisons between nodes already known to be connected. Each block first probes
one anchor block, which connects a large cluster of near-duplicates in linear time. Only components
that remain disconnected are then searched exhaustively, so no link between groups is missed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_size,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sidewise.llm.components import connected_components, find_component_roots
from sidewise.llm.documents import ID
from sidewise.llm.shingles import BLOCK_BYTES, build_ordered_sets
from sidewise.llm.skew import join_salted, anti_join_keys
from sidewise.llm.trie import PrefixTree
from sidewise.session import materialize

# Approximate fixed overhead of processing one set, measured in tokens.
_TOKENS_PER_SET = 500

_LINKS_SCHEMA = pa.schema(dict.fromkeys(["node", "parent", "links"], pa.int64()))


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Shingles are ``words`` words long; a shorter text forms a single shingle. Text that is null or
    has no words yields an empty set and never matches. Rows with a null ID never match and get a
    null component. Duplicate rows are treated like any other copies. Sets with the same minimum ID
    are placed in the same group.

    ``tree_tokens`` and ``block_bytes`` limit the work per task and do not affect the result.
    """

    words: int = 5
    percent: int = 80
    tree_tokens: int = 100_000
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be 1 to 100 percent"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (minimum group ID)."""
        sets = build_ordered_sets(docs, self.words, self.percent, self.block_bytes)
        nodes = self._nodes(sets)
        parents = connected_components(
            self._traverse(nodes, _route_to_anchor_blocks(nodes), at_home=True)
        )
        remaining_routes = self._to_other_groups(nodes, parents)
        new_edges = materialize(self._traverse(nodes, remaining_routes, at_home=False))
        if new_edges.count():
            parents = connected_components(parents.union(new_edges.drop("links")))
        return _join_to_documents(sets, nodes.join(parents, "node", "left")).drop(
            "copies"
        )

    def groups_with_link_counts(self, docs: DataFrame) -> DataFrame:
        """Return the ``groups`` columns plus ``n_links``, each row's count of other similar rows.

        Counting requires comparing all candidate pairs, so the cost is quadratic in the size of a
        cluster of distinct near-duplicates, although task size stays bounded. Identical sets are
        still processed only once.
        """
        sets = build_ordered_sets(docs, self.words, self.percent, self.block_bytes)
        nodes = self._nodes(sets)
        labelled = self._labelled(nodes, col("node"))
        candidates = _find_candidate_cells(
            self._postings(labelled), self._contested_cells(labelled)
        )
        ordered_pairs = candidates.where(col("block") < col("cell.block"))
        routes = ordered_pairs.select(
            col("label").alias("node"), "size", "cell.block"
        ).distinct()
        edges = materialize(self._traverse(nodes, routes, at_home=True))

        counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        node_results = nodes.join(connected_components(edges), "node", "left").join(
            counts, "node", "left"
        )
        n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))
        doc_groups = _join_to_documents(sets, node_results, "links")
        return doc_groups.withColumn("n_links", n_links).drop("copies", "links")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping rows whose ID is null or the minimum in their group."""
        duplicates = self.groups(docs).where(col(ID) != col("component_id"))
        return anti_join_keys(docs, col(ID), duplicates.select(ID))

    def _nodes(self, sets: DataFrame) -> DataFrame:
        """Build one node per distinct linkable set, keyed by minimum ID and assigned to a block."""
        distinct_sets = (
            sets.dropna(subset=[ID, "digest"])
            .groupBy("digest")
            .agg(
                F.min(ID).alias("node"),
                count("*").alias("copies"),
                *(
                    any_value(name).alias(name)
                    for name in ("size", "anchors", "tokens")
                ),
            )
        )
        anchor = col("anchors")[0]
        nodes = self._in_pieces(distinct_sets, anchor).withColumn(
            "block", xxhash64(anchor, "piece")
        )
        return materialize(nodes.drop("piece"))

    def _in_pieces(self, sets: DataFrame, key: Column) -> DataFrame:
        """Add a salt column, ``piece``, that splits even hot keys into buckets of bounded size.

        Uses as few buckets as possible, because a set may have to probe every one of them.
        """
        keyed = materialize(sets.withColumn("key", key))
        cost = F.sum(least(col("size") + _TOKENS_PER_SET, lit(self.tree_tokens)))
        bucket_counts = keyed.groupBy("key").agg(
            ceil(cost / self.tree_tokens).alias("pieces")
        )
        joined = join_salted(keyed, bucket_counts, ["key"], spread_by="node")
        salt = pmod(xxhash64("node", "key"), "pieces")
        return joined.withColumn("piece", salt).drop("key", "pieces")

    def _labelled(self, nodes: DataFrame, label: Column) -> DataFrame:
        """Label each node and add its ``prefix``, the tokens that any similar set must overlap."""
        n_shared = array_size("tokens")
        min_overlap = ceil(col("size") * self.percent / 100)
        prefix = F.slice("tokens", 1, (n_shared - min_overlap + 1).cast("int"))
        columns = {"label": label, "shared": n_shared.cast("long"), "prefix": prefix}
        return materialize(
            nodes.withColumns(columns).select("node", "size", "block", *columns)
        )

    def _postings(self, labelled: DataFrame) -> DataFrame:
        """Aggregate the set ``count`` and minimum ``size`` by prefix token, block and label.

        ``reach`` is the maximum size of a set that can still match one of the posting's sets,
        assuming this token is the first they share.
        """
        remaining_tokens = col("shared") - col("position")
        max_match_size = floor(
            remaining_tokens * (100 + self.percent) / self.percent
        ) - col("size")
        return (
            labelled.repartition("block")
            .select("*", posexplode("prefix").alias("position", "token"))
            .groupBy("token", "block", "label")
            .agg(
                count("*").alias("count"),
                F.min("size").alias("size"),
                F.max(max_match_size).alias("reach"),
            )
        )

    def _contested_cells(self, labelled: DataFrame) -> DataFrame:
        """Return one row per (token, block) cell, for tokens spanning multiple blocks and labels.

        Pre-aggregation limits a hot token's window partition to one row per block. ``leader`` is
        the label of the token's largest posting.
        """
        cells = (
            self._postings(labelled)
            .groupBy("token", "block")
            .agg(
                F.max("count").alias("count"),
                max_by("label", "count").alias("label"),
                count("*").alias("labels"),
                F.min("size").alias("size"),
                F.max("reach").alias("reach"),
            )
        )
        token_window = Window.partitionBy("token")

        def has_multiple_values(col_name: str) -> Column:
            return F.min(col_name).over(token_window) < F.max(col_name).over(
                token_window
            )

        leader = F.max(struct("count", "label")).over(token_window).label
        is_contested = has_multiple_values("block") & (
            has_multiple_values("label") | (F.max("labels").over(token_window) > 1)
        )
        flagged_cells = cells.withColumns(
            {"leader": leader, "is_contested": is_contested}
        )
        return materialize(flagged_cells.where("is_contested"))

    def _to_other_groups(self, nodes: DataFrame, parents: DataFrame) -> DataFrame:
        """Route nodes to every block that may contain a similar set from a different component.

        For each token, sets in its ``leader`` component are not routed, since all others probe them.
        """
        labelled = self._labelled(
            nodes.join(parents, "node", "left"), coalesce("parent", "node")
        )
        cells = self._contested_cells(labelled)
        leaders = cells.select("token", "block", "leader")
        postings = self._postings(labelled).join(leaders, ["token", "block"])
        candidates = _find_candidate_cells(
            postings.where(col("label") != col("leader")), cells
        )
        block_routes = candidates.select(
            "block", "label", col("cell.block").alias("target")
        ).distinct()
        routes = labelled.join(block_routes, ["block", "label"])
        return routes.select("node", "size", col("target").alias("block"))

    def _traverse(
        self, nodes: DataFrame, routes: DataFrame, at_home: bool
    ) -> DataFrame:
        """Probe the prefix tree of each route's ``block`` with that route's ``node``.

        A block is replicated for each salt bucket of its probe nodes. If ``at_home`` is true, each
        block is also self-joined.
        """
        probe_side = materialize(self._in_pieces(routes, col("block")).drop("size"))
        node_blocks = nodes.select("node", "block")
        build_side = node_blocks.join(
            probe_side.select("block", "piece").distinct(), "block"
        )
        if at_home:
            build_side = build_side.unionByName(node_blocks, allowMissingColumns=True)
        assignments = build_side.withColumn("is_host", lit(True))
        assignments = assignments.unionByName(
            probe_side.withColumn("is_host", lit(False))
        )
        percent = self.percent

        def find_links(tile: pa.Table) -> pa.Table:
            return _link_tile(tile, percent)

        return (
            assignments.join(nodes.select("node", "size", "copies", "tokens"), "node")
            .groupBy("block", "piece")
            .applyInArrow(find_links, from_arrow_schema(_LINKS_SCHEMA))
        )


def _route_to_anchor_blocks(nodes: DataFrame) -> DataFrame:
    """Route each block's nodes to the block with the most sets sharing one of its anchors."""
    cells = nodes.select("block", explode("anchors").alias("anchor")).groupBy(
        "anchor", "block"
    )
    largest_cell = F.max(struct("count", "block")).over(Window.partitionBy("anchor"))
    block_routes = (
        cells.count()
        .select("block", largest_cell.alias("largest"))
        .groupBy("block")
        .agg(F.max("largest").block.alias("target"))
        .where(col("target") != col("block"))
    )
    return nodes.join(block_routes, "block").select(
        "node", "size", col("target").alias("block")
    )


def _find_candidate_cells(postings: DataFrame, cells: DataFrame) -> DataFrame:
    """Join postings to each ``cell`` in another block that may hold a match with a different label.

    A posting is ``late`` if ``reach`` is less than ``size``, meaning the token occurs late in its
    sets. Two late postings can never match, and such pairs dominate for boilerplate tokens, so the
    flag is part of the join key to avoid generating them.
    """
    is_late = col("reach") < col("size")
    cell = col("cell")
    allowed_late_flags = when(is_late, array(lit(False))).otherwise(
        array(lit(False), lit(True))
    )
    targets = cells.select(
        "token", explode(allowed_late_flags).alias("late"), struct("*").alias("cell")
    )
    return (
        postings.withColumn("late", is_late)
        .join(targets, ["token", "late"])
        .where((cell.size <= col("reach")) & (col("size") <= cell.reach))
        .where(cell.block != col("block"))
        .where((cell.labels > 1) | (cell.label != col("label")))
    )


def _link_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return each linked node in a tile with its local component's minimum node and its link count.

    Build-side rows (``is_host``) are indexed in a prefix tree, which the other rows probe. If there
    are no probe-side rows, the build side is self-joined.
    """
    if len(tile) == 1:
        return _LINKS_SCHEMA.empty_table()
    tile = tile.sort_by("node")
    node, size, copies, is_build_side = map(
        np.array, tile.select(["node", "size", "copies", "is_host"])
    )
    build_rows = np.flatnonzero(is_build_side)
    probe_rows = np.flatnonzero(~is_build_side | is_build_side.all())
    sets = [tokens.values.to_numpy() for tokens in tile["tokens"]]
    tree = PrefixTree([sets[n] for n in build_rows], size[build_rows])
    pairs = [np.empty((2, 0), int)]
    for set_idx, matches in tree.similar(
        [sets[n] for n in probe_rows], size[probe_rows], percent
    ):
        pairs.append(
            np.stack([np.full(len(matches), build_rows[set_idx]), probe_rows[matches]])
        )
    build_idx, probe_idx = np.concatenate(pairs, axis=1)
    dedup_mask = ~is_build_side[probe_idx] | (build_idx < probe_idx)
    build_idx, probe_idx = build_idx[dedup_mask], probe_idx[dedup_mask]

    link_counts = sum(
        np.bincount(a, copies[b], len(tile))
        for a, b in [(build_idx, probe_idx), (probe_idx, build_idx)]
    )
    parent = node[find_component_roots(len(tile), build_idx, probe_idx)]
    return pa.table(
        {"node": node, "parent": parent, "links": link_counts.astype(int)}
    ).filter(link_counts > 0)


def _join_to_documents(
    sets: DataFrame, node_results: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join each node's results back to all documents with the same shingle set."""
    docs = sets.select(ID, col("size").alias("n_shingles"), "digest")
    is_linkable = col(ID).isNotNull() & col("digest").isNotNull()
    lookup = node_results.select(
        "digest", coalesce("parent", "node").alias("least"), "copies", *extra_cols
    )
    return (
        join_salted(docs.where(is_linkable), lookup, ["digest"], spread_by=ID)
        .unionByName(docs.where(~is_linkable), allowMissingColumns=True)
        .select(
            ID,
            "n_shingles",
            coalesce("least", ID).alias("component_id"),
            "copies",
            *extra_cols,
        )
    )
