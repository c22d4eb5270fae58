import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matchmill.llm import digests
from matchmill.llm.digests import compute_id_list_digests
from matchmill.llm.prefix_trie import ROOT, build_prefix_trie
from matchmill.llm.queries import build_trie_report
from tests.compare import simulate_cluster, settings
from tests.llm.corpus import (
    sort_rows,
    make_dataframe,
    generate_text,
    measure_shuffle_bytes,
)

INTERNAL_COLUMN_NAMES = "top parent node turns depth length symbol tokens tie may_tie row name cut count".split()
# Synthetic turns: nulls, ties, duplicates, gaps in turn numbers, and role/text pairs that collide when concatenated.
EDGE_CASE_TURNS = [
    *[
        (1, None, None, None),
        (1, 0, "user", "Hi"),
        (1, 0, "user", "Hi"),
        (1, 7, "assistant", "é😀"),
    ],
    *[(2, -3, "", ""), (2, 5, "user", "Hi"), (2, 9, "user", "Hi")],
    *[
        (3, 0, "user", "b"),
        (3, 0, "user", "a"),
        (3, 0, "assistant", "c"),
        (3, None, "x", "y"),
    ],
    *[
        (10, 0, "x", "y"),
        (10, 1, "assistant", "c"),
        (10, 2, "user", "a"),
        (10, 3, "user", "b"),
    ],
    *[
        (-4, 0, "ab", "c"),
        (5, 0, "a", "bc"),
        (6, 0, "a b", "c"),
        (7, 0, "a", "b c"),
        (None, 0, "user", "lost"),
    ],
    *[
        (conv_id, 0, "user", generate_text(1, 100_000) + suffix)
        for conv_id, suffix in [(8, "."), (9, "."), (11, "!")]
    ],
]


def table(spark, rows):
    types = {
        "conv_id": pa.int64(),
        "turn": pa.int32(),
        "role": pa.string(),
        "text": pa.string(),
    }
    return make_dataframe(
        spark,
        [(*row, *INTERNAL_COLUMN_NAMES) for row in rows],
        **types,
        **dict.fromkeys(INTERNAL_COLUMN_NAMES, pa.string()),
    )


def generate_branching_conversations(seed, count, max_turns):
    """Generate turn rows for conversations that each share a random-length prefix with an earlier one."""
    rng, conversations = random.Random(seed), [[]]
    for length in [max_turns, *(rng.randint(1, max_turns) for _ in range(count - 1))]:
        prefix = rng.choice(conversations)[: rng.randint(0, length)]
        conversations.append(
            prefix
            + [
                (rng.choice("ua"), "x" * rng.randint(0, 2))
                for _ in range(length - len(prefix))
            ]
        )
    ids = rng.sample(range(10**4), count)
    return [
        (conv_id, i, *turn)
        for conv_id, turns in zip(ids, conversations[1:])
        for i, turn in enumerate(turns)
    ]


def listed(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def brute_force_trie(rows, conv_ids=()):
    turns_by_conv = defaultdict(list, {conv_id: [] for conv_id in conv_ids})
    ids_by_prefix = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    paths = {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
        if conv_id is not None
    }
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    parents = [path[:-1] for path in ids_by_prefix if path]
    for path, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(path)] == path]
        yield (
            min(ids),
            len(path),
            min(ids_by_prefix[path[:-1]]) if path else None,
            len(ids),
            parents.count(path),
            len(set(subtree) - set(parents)),
            sum(
                (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
                for other in subtree
                if other
            ),
            listed(conv_id for conv_id in ids if paths[conv_id] == path),
        )


@pytest.mark.parametrize(
    ("longest", "turns_per_row"),
    [(1, 1024), (8, 1024), (21, 1024), (3, 2), (8, 2), (21, 4)],
)
def test_nodes_match_brute_force_regardless_of_turns_per_row(
    spark, longest, turns_per_row
):
    rows = generate_branching_conversations(longest, 60, longest)
    actual = build_trie_report(
        build_prefix_trie(table(spark, rows), turns_per_row=turns_per_row)
    )
    assert sort_rows(actual.collect()) == sort_rows(brute_force_trie(rows))


def test_handles_edge_case_rows_and_empty_conversations(spark):
    conv_ids = [-9, 1, 77, 77, None]
    with simulate_cluster(spark):
        actual = build_trie_report(
            build_prefix_trie(
                table(spark, EDGE_CASE_TURNS),
                make_dataframe(spark, list(zip(conv_ids)), conv_id=pa.int32()),
            )
        )
        assert sort_rows(actual.collect()) == sort_rows(
            brute_force_trie(EDGE_CASE_TURNS, conv_ids)
        )
    assert {dtype for _, dtype in actual.dtypes[:-1]} == {"bigint"}


@pytest.mark.parametrize("conv_ids", [[], [4, 2]], ids=["nothing", "only the root"])
def test_no_turns(spark, conv_ids):
    trie = build_prefix_trie(
        table(spark, []), make_dataframe(spark, list(zip(conv_ids)), conv_id=pa.int64())
    )
    assert (
        sort_rows(build_trie_report(trie).collect())
        == [(2, 0, None, 2, 0, 1, 0, listed(conv_ids))][: len(conv_ids)]
    )


def test_terminal_nodes_link_to_root_with_custom_token_counts(spark):
    rows = [
        (1, 0, "user", "a b c"),
        (1, 1, "assistant", "d e"),
        (2, 0, "user", "a b c"),
        (3, 0, "user", "f"),
    ]
    nodes, terminal_nodes = build_prefix_trie(
        table(spark, rows), tokens=F.size(F.split("text", " "))
    )
    nodes_by_id = {row.node: row for row in nodes.collect()}

    def get_token_counts(node_id):
        return (
            []
            if node_id == ROOT
            else [
                *get_token_counts(nodes_by_id[node_id].parent),
                nodes_by_id[node_id].tokens,
            ]
        )

    assert {
        conv_id: get_token_counts(node) for conv_id, node in terminal_nodes.collect()
    } == {1: [3, 2], 2: [3], 3: [1]}
    assert (nodes_by_id[ROOT].parent, nodes_by_id[ROOT].saved_tokens) == (None, 3)


def test_two_conversations_diverging_after_long_shared_prefix(spark):
    length, prefix_length = 3_000, 2_500
    turns = spark.range(2 * length).selectExpr(
        "id % 2 AS conv_id", "id div 2 AS turn", "'user' AS role"
    )
    nodes = build_prefix_trie(
        turns.withColumn(
            "text", F.expr(f"if(turn = {prefix_length}, string(conv_id), 'ab')")
        )
    ).nodes
    expected = [
        (depth, 2, 2, 2 * (prefix_length - max(depth, 1) + 1))
        for depth in range(prefix_length + 1)
    ]
    expected += [(depth, 1, 1, 0) for depth in range(prefix_length + 1, length + 1)] * 2
    assert sort_rows(
        nodes.select("depth", "n_convs", "n_leaves", "saved_tokens").collect()
    ) == sort_rows(expected)


def test_texts_are_not_shuffled(spark, tmp_path):
    rows = [(n // 2, n % 2, "user", generate_text(n, 5_000)) for n in range(100)]
    table(spark, rows).write.parquet(str(tmp_path / "turns"))
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: build_prefix_trie(spark.read.parquet(str(tmp_path / "turns"))).nodes,
    )
    assert shuffle_bytes < 0.05 * sum(len(row[3]) for row in rows)


def test_long_id_list_digest_is_correct_across_runs_and_batches(spark, monkeypatch):
    monkeypatch.setattr(digests, "RUN_BITS", 3)
    ids_by_key = {
        "hot": range(-500, 2_000),
        "sparse": [-(2**63), 9, 10, 2**63 - 1],
        "": [5],
    }
    rows = [
        (key, member_id)
        for key, ids in ids_by_key.items()
        for member_id in [*ids, ids[0], None]
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = compute_id_list_digests(
            make_dataframe(spark, rows, run=pa.string(), key=pa.int64()), "run", "key"
        ).collect()
    assert sort_rows(actual) == sort_rows(
        (key, listed(ids)) for key, ids in ids_by_key.items()
    )
