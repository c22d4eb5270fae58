"""Prefix trie of conversations, built by van Emde Boas recursion.

Turn sequences are split at half the trie's height, and the prefix above each split is identified by a hash. The upper
halves form the upper trie, and the lower halves form a forest rooted at those hashes. Both are the same problem at half
the height, so one table holds all their segments and one job processes them together. Duplicate segments are merged at
each step, so a shared prefix is split only once. At height 1 the segments are the nodes. As the recursion unwinds, the
totals of each lower forest are propagated to the path that leads to its split point.

The number of steps is logarithmic in the length of the longest conversation. Only hashes and lengths are shuffled, and
neither a conversation nor the members of a node are ever collected in one place.

A *segment* is a row with ``top`` (its parent's depth), ``parent`` (its parent's node id), its ``turns``, and the
minimum id and count of its conversations. ``node`` is the id of its last node, set once that becomes a split point.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmill.functions.columns import get_unique_column_name
from matchmill.llm.frames import stage, stage_with_row_ids
from matchmill.operators.joins import skew_join
from matchmill.operators.sequences import (
    sum_per_key,
    running_count,
    with_running_measures,
)
from matchmill.operators.sieve import with_bloom_filter_flag, split_by_bloom_filter
from matchmill.operators.unions import union_by_name
from matchmill.sources.scratch import AppendOnlyStagingTable

ROOT = ""
# Longer segments are stored across multiple rows.
TURNS_PER_ROW = 1024
_NODE_ID_LENGTH = 32
_SEGMENT_KEY_COLUMNS = ("top", "parent", "node", "turns")
_TOTAL_COLUMNS = ("n_leaves", "saved_tokens")


class PrefixTrie(NamedTuple):
    """The distinct prefixes of a set of conversations, and the terminal node of each conversation.

    ``nodes`` has the ids ``node`` and ``parent``, the ``depth``, the ``tokens`` of the last turn, and

    * ``conv_id, n_convs``: the minimum id and count of the conversations with this prefix (the node's members);
    * ``parent_conv_id, n_children``;
    * ``n_leaves, saved_tokens``: totals over the node and its descendants of the leaves, and of the tokens that need
      not be stored or computed again because every member after the first can reuse them.

    ``ends`` has ``conv_id, node`` for each conversation.
    """

    nodes: DataFrame
    ends: DataFrame


class _Forest:
    """Trie nodes and the partial sums of their `_TOTAL_COLUMNS`, covering the subtrees combined so far."""

    def __init__(self, single_turns: DataFrame):
        child_counts = single_turns.groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("n_children")
        )
        nodes = single_turns.withColumn("tokens", F.col("turns")[0]["tokens"]).drop(
            "turns"
        )
        self.nodes = stage(
            nodes.join(child_counts, "node", "left").fillna({"n_children": 0})
        )
        initial_totals = [
            "bigint(n_children = 0) AS n_leaves",
            "(n_convs - 1) * tokens AS saved_tokens",
        ]
        self._own = self.nodes.selectExpr(
            "top", "parent", "node", "conv_id", *initial_totals
        )
        self._grafts = AppendOnlyStagingTable(
            nodes.sparkSession, self._own.schema.toNullable().toDDL()
        )

    def shares(self) -> DataFrame:
        """Return the partial totals, each with ``top, parent, node`` and the ``conv_id`` of one member."""
        return self._own.unionByName(self._grafts.read())

    def below_cuts(self, half_height: int) -> DataFrame:
        """Return each lower forest's totals, with its parent ``node``, split depth ``cut`` and one ``conv_id``."""
        root_totals = self.shares().filter(F.col("top") == _split_depth(half_height))
        return root_totals.groupBy(
            F.col("parent").alias("node"), F.col("top").alias("cut")
        ).agg(F.min("conv_id").alias("conv_id"), *_sum_totals())

    def graft(self, paths: DataFrame, height: int) -> None:
        """Propagate the totals of each segment of the given height to every node on that segment."""
        paths = paths.select("turns", *self._own.columns)
        while height := height // 2:
            paths = _split_segments(paths, height)
        self._grafts.add(paths.drop("turns"))


def build_prefix_trie(
    conversations: DataFrame,
    conv_ids: DataFrame | None = None,
    tokens: Column | None = None,
    turns_per_row: int = TURNS_PER_ROW,
) -> PrefixTrie:
    """Build a prefix trie from ``conv_id, turn, role, text`` rows. Turns are equal if their role and text match.

    ``turn`` may be any sortable type. ``tokens`` computes the size of a turn from its role and text, and defaults to
    the text length in code points. ``conv_ids`` optionally lists conversations to include even if they have no turns;
    those end at the root, which has depth 0, the id `ROOT` and no parent.

    Null turns sort first, and ties are broken by role, then text. A null role or text is treated as empty, and long
    texts are not truncated. Duplicate rows count as repeated turns. Rows with a null ``conv_id`` are dropped. Other
    columns are ignored, regardless of name. With no conversations, the trie has no nodes, not even the root.
    """
    if turns_per_row < 2 or turns_per_row.bit_count() > 1:
        raise ValueError("turns_per_row must be a power of two, and at least 2")
    sequences = stage(
        _build_sequences(
            conversations, F.length("text") if tokens is None else tokens, turns_per_row
        )
    )
    max_depth = sequences.agg(F.max("length")).first()[0] or 0
    height = min(2 ** max(max_depth, 1).bit_length(), turns_per_row)
    row_aligned_heights = [
        2**power for power in range(max_depth.bit_length()) if 2**power >= height
    ]

    for half_height in reversed(row_aligned_heights):
        sequences = _split_at_row_boundary(sequences, half_height)
    forest = _build_forest(
        [], sequences.withColumn("n_convs", F.lit(1)), height, max_depth
    )
    for half_height in row_aligned_heights:
        lower_totals = forest.below_cuts(half_height).drop("node")
        forest.graft(
            skew_join(
                _get_upper_segments(sequences, half_height),
                lower_totals,
                ["conv_id", "cut"],
            ),
            height,
        )

    terminal_nodes = _find_terminal_nodes(sequences, height)
    if conv_ids is not None:
        distinct_ids = (
            conv_ids.select(F.col("conv_id").cast("long")).dropna().distinct()
        )
        empty_conversations = distinct_ids.join(
            sequences.filter(F.col("top") == 0), "conv_id", "left_anti"
        )
        terminal_nodes = terminal_nodes.unionByName(
            empty_conversations.withColumn("node", F.lit(ROOT))
        )
    terminal_nodes = stage(terminal_nodes)
    return PrefixTrie(
        _with_node_statistics(forest.nodes, forest.shares(), terminal_nodes),
        terminal_nodes,
    )


def with_last_turns(nodes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Add the last turn's ``role`` and ``text`` to any subset of the `PrefixTrie.nodes` built from ``conversations``.

    The full set of nodes with their turns, plus `PrefixTrie.ends`, represents every conversation with shared prefixes
    stored once. Only texts that the given nodes may need are shuffled, so filter the nodes first to read just the most
    common prefixes.

    Nulls, ties and duplicates are handled as in `build_prefix_trie`. The root gets nulls. Existing ``role`` and
    ``text`` columns in ``nodes`` are replaced, and all others are preserved.
    """
    hash_col = get_unique_column_name(nodes, "symbol")
    turns = _select_turns(conversations)
    turn_hashes = _with_turn_positions(turns, F.lit(0)).select(
        "conv_id", "depth", F.col("symbol").alias(hash_col)
    )
    keyed_nodes = stage(
        nodes.drop("role", "text").join(turn_hashes, ["conv_id", "depth"], "left")
    )
    candidate_turns = split_by_bloom_filter(
        turns.select(_turn_hash().alias(hash_col), "role", "text"),
        keyed_nodes,
        [hash_col],
    )[0]
    return skew_join(keyed_nodes, candidate_turns.distinct(), hash_col, "left").drop(
        hash_col
    )


def _select_turns(conversations: DataFrame) -> DataFrame:
    content_cols = {
        name: F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in ("role", "text")
    }
    turns = conversations.select(
        F.col("conv_id").cast("long"), "turn", *content_cols
    ).withColumns(content_cols)
    return turns.filter(F.isnotnull("conv_id"))


def _turn_hash() -> Column:
    return F.expr(_name("sha2(role, 256)", "text"))


def _with_turn_positions(turns: DataFrame, tokens: Column) -> DataFrame:
    """Add each turn's ``symbol, tokens, depth`` and its conversation's ``length``. Text is kept only to break ties."""
    duplicate_keys = turns.groupBy("conv_id", "turn").count().filter(F.col("count") > 1)
    hashed_turns = with_bloom_filter_flag(
        turns, duplicate_keys, ["conv_id", "turn"], "may_tie"
    ).select(
        "conv_id",
        "turn",
        F.when(F.col("may_tie"), F.struct("role", "text")).alias("tie"),
        _turn_hash().alias("symbol"),
        F.zeroifnull(tokens).cast("long").alias("tokens"),
    )
    return with_running_measures(
        stage_with_row_ids(hashed_turns),
        ["conv_id"],
        ["turn", "tie", "row"],
        depth=running_count(),
        length=sum_per_key(F.lit(1)),
    )


def _build_sequences(
    conversations: DataFrame, tokens: Column, turns_per_row: int
) -> DataFrame:
    """Convert each conversation to a single segment under the root, with its ``length``."""
    positioned_turns = _with_turn_positions(_select_turns(conversations), tokens)
    start_depth = F.expr(f"(depth - 1) div {turns_per_row} * {turns_per_row}").alias(
        "top"
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("depth", F.struct("symbol", "tokens").alias("turn")))
    )["turn"]
    return (
        positioned_turns.groupBy("conv_id", "length", start_depth)
        .agg(sorted_turns.alias("turns"))
        .withColumns({"parent": F.lit(ROOT), "node": F.lit(None).cast("string")})
    )


def _build_forest(
    segments: list[DataFrame], unsplit: DataFrame, height: int, max_depth: int
) -> _Forest:
    """Recursively build tries from segments that start at multiples of ``height`` and have at most that many turns.

    ``unsplit`` conversations are deferred until they reach a split point, so one long conversation adds no work for
    the short ones.
    """
    half_height = height // 2
    reaches_split = F.col("length") >= half_height
    halves = stage(
        _merge_duplicate_segments(
            _split_segments(
                union_by_name([*segments, unsplit.filter(reaches_split)]), half_height
            ).filter(F.size("turns") > 0)
        )
    )
    forest = (
        _build_forest([halves], unsplit.filter(~reaches_split), half_height, max_depth)
        if half_height > 1
        else _Forest(halves)
    )
    if max_depth > half_height:
        forest.graft(
            _get_upper_segments(halves, half_height).join(
                forest.below_cuts(half_height).select("node", *_TOTAL_COLUMNS), "node"
            ),
            half_height,
        )
    return forest


def _split_segments(segments: DataFrame, half_height: int) -> DataFrame:
    """Split each segment after ``half_height`` turns, making the prefix hash the parent of the remainder.

    Other columns are copied to both halves.
    """
    upper, lower = (
        f"slice(turns, {start}, {half_height})" for start in (1, half_height + 1)
    )
    hashed = segments.selectExpr(
        "*",
        f"if(size(turns) < {half_height}, NULL, {_name('parent', f'{upper}.symbol')}) AS name",
    )
    stack_expr = f"stack(2, top, parent, name, {upper}, top + {half_height}, name, node, {lower}) AS ({', '.join(_SEGMENT_KEY_COLUMNS)})"
    return hashed.selectExpr(
        stack_expr,
        *[name for name in segments.columns if name not in _SEGMENT_KEY_COLUMNS],
    )


def _split_at_row_boundary(sequences: DataFrame, half_height: int) -> DataFrame:
    """Split like `_split_segments` when halves span whole rows, combining upper-row hashes without collecting them."""
    reaches_split = F.col("length") >= _split_depth(half_height)
    start_depth = F.col("top")
    split_depth = F.col("cut")
    hash_exprs = [f"string(bit_xor(xxhash64({seed}, top, turns)))" for seed in range(2)]
    prefix_id = F.expr(_name("parent", *hash_exprs)).alias("name")
    prefix_ids = (
        _get_upper_segments(sequences.filter(reaches_split), half_height)
        .groupBy("conv_id", "cut", "parent")
        .agg(prefix_id)
        .drop("parent")
    )
    joined = skew_join(
        sequences.filter(reaches_split).withColumn("cut", _split_depth(half_height)),
        prefix_ids,
        ["conv_id", "cut"],
    )
    parent = F.when(start_depth >= split_depth, F.col("name")).otherwise(
        F.col("parent")
    )
    node = F.when(
        start_depth + F.size("turns") == split_depth, F.col("name")
    ).otherwise(F.col("node"))
    updated = joined.withColumns({"parent": parent, "node": node}).drop("cut", "name")
    return stage(updated).unionByName(sequences.filter(~reaches_split))


def _merge_duplicate_segments(segments: DataFrame) -> DataFrame:
    return segments.groupBy(*_SEGMENT_KEY_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")
    )


def _split_depth(half_height: int) -> Column:
    return F.col("top") - F.col("top") % (2 * half_height) + half_height


def _get_upper_segments(segments: DataFrame, half_height: int) -> DataFrame:
    """Return the segments of the upper tries, with the depth of the split below them as ``cut``."""
    return segments.withColumn("cut", _split_depth(half_height)).filter(
        F.col("top") < F.col("cut")
    )


def _find_terminal_nodes(sequences: DataFrame, height: int) -> DataFrame:
    """Return ``conv_id, node``. Each conversation's last row is split once per set bit of its size, highest first."""
    half_heights = ", ".join(
        str(height >> shift) for shift in range(1, height.bit_length())
    )
    upper = "slice(turns, size(turns) - size(turns) % (2 * half) + 1, half).symbol"
    merge_expr = (
        f"(above, half) -> if(size(turns) & half = 0, above, {_name('above', upper)})"
    )
    last_rows = sequences.filter(F.col("top") + F.size("turns") == F.col("length"))
    return last_rows.selectExpr(
        "conv_id",
        f"nvl(node, aggregate(array({half_heights}), parent, {merge_expr})) AS node",
    )


def _with_node_statistics(
    nodes: DataFrame, partial_totals: DataFrame, terminal_nodes: DataFrame
) -> DataFrame:
    """Build `PrefixTrie.nodes` by adding subtree totals, ``parent_conv_id`` and the root node."""
    is_root_child = F.col("top") == 0
    root_members = terminal_nodes.select("conv_id", F.lit(1).alias("n_convs"))
    root = (
        union_by_name(
            [
                root_members,
                nodes.filter(is_root_child).select(F.lit(1).alias("n_children")),
                partial_totals.filter(is_root_child),
            ]
        )
        .groupBy(F.lit(ROOT).alias("node"))
        .agg(F.min("conv_id").alias("conv_id"), *_sum_totals("n_convs", "n_children"))
        .fillna({"n_children": 0, "n_leaves": 1, "saved_tokens": 0})
        .withColumns({"depth": F.lit(0), "tokens": F.lit(0)})
    )
    internal_nodes = nodes.filter(F.col("n_children") > 0).select("node", "conv_id")
    parents = internal_nodes.union(
        terminal_nodes.select(F.lit(ROOT), F.min("conv_id"))
    ).toDF("parent", "parent_conv_id")
    nodes_with_totals = nodes.join(
        partial_totals.groupBy("node").agg(*_sum_totals()), "node"
    ).withColumn("depth", F.col("top") + 1)
    return union_by_name(
        [skew_join(nodes_with_totals, parents, "parent"), root]
    ).select(
        "node",
        "parent",
        "depth",
        "tokens",
        "conv_id",
        "parent_conv_id",
        "n_convs",
        "n_children",
        *_TOTAL_COLUMNS,
    )


def _sum_totals(*extra_cols: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in (*extra_cols, *_TOTAL_COLUMNS)]


def _name(*parts: str) -> str:
    return f"left(sha2(concat_ws(' ', {', '.join(parts)}), 256), {_NODE_ID_LENGTH})"
