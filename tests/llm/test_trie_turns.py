"""Test that every conversation can be reconstructed from the prefix trie and each node's last turn."""

from matchmill.llm.prefix_trie import ROOT, build_prefix_trie, with_last_turns

TURNS_SCHEMA = "conv_id long, turn int, role string, text string"
# These chat turns are synthetic test data.
TURNS = [
    *[(conv_id, 0, "system", "Be brief.") for conv_id in (1, 2, 3)],
    *[(conv_id, 5, "user", "é" * 200_000) for conv_id in (2, 3)],
    *[(3, 7, "assistant", "Again?")] * 2,
    *[(4, 1, "user", text) for text in ("tie b", "tie a", "Be brief.")],
    (4, None, None, None),
    (None, 0, "user", "in no conversation"),
]


def test_conversations_round_trip_through_trie(spark):
    conversations_df = spark.createDataFrame(TURNS, TURNS_SCHEMA).selectExpr(
        "*", "'x' AS symbol", "9 AS depth"
    )
    trie = build_prefix_trie(conversations_df)
    nodes = {
        row.node: row for row in with_last_turns(trie.nodes, conversations_df).collect()
    }

    def reconstruct_turns(node_id):
        return (
            []
            if node_id == ROOT
            else [
                *reconstruct_turns(nodes[node_id].parent),
                (nodes[node_id].role, nodes[node_id].text),
            ]
        )

    def get_expected_turns(conv_id):
        turns = [
            (-1 if turn is None else turn, role or "", text or "")
            for c, turn, role, text in TURNS
            if c == conv_id
        ]
        return [row[1:] for row in sorted(turns)]

    assert {
        end.conv_id: reconstruct_turns(end.node) for end in trie.ends.collect()
    } == {n: get_expected_turns(n) for n in (1, 2, 3, 4)}
    assert len(nodes) == 9 and (nodes[ROOT].role, nodes[ROOT].text) == (None, None)

    shared_prefix_df = trie.nodes.filter("n_convs = 3").selectExpr(
        "*", "'own' AS symbol", "'stale' AS text"
    )
    assert with_last_turns(shared_prefix_df, conversations_df).select(
        "symbol", "text"
    ).collect() == [("own", "Be brief.")]
    assert with_last_turns(trie.nodes.limit(0), conversations_df.limit(0)).isEmpty()
