"""Python kernels for the few steps that need them. Each processes an Arrow batch or a matrix of bounded size.

The module is pickled by value and imports nothing else from this package, so executors need not have it installed.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SWEEPS_TO_LARGER = (True, False) * 3
MAX_INFLOW = 1 / 8
MIN_GAIN_PER_LEVEL = 0.01


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until each has about ``target_rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= target_rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.concat_batches(buffer)


def local_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the lowest-priority node of its connected component within a batch of edges."""
    encoded = pa.concat_arrays([edges["node"], edges["neighbour"]]).dictionary_encode()
    nodes = encoded.dictionary
    codes = encoded.indices.to_numpy()
    priority = np.empty(len(nodes), np.int64)
    priority[codes] = np.concatenate(
        [edges["node_priority"], edges["neighbour_priority"]]
    )
    by_priority = np.argsort(priority, kind="stable")
    endpoints = np.argsort(by_priority)[codes].reshape(2, -1)

    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    return pa.record_batch(
        {"node": nodes.take(by_priority), "root": nodes.take(by_priority[root])}
    )


def communities_of_component(edges: pa.Table) -> pa.Table:
    """Run the remaining levels of `modularity_communities` on one connected component.

    The ``before`` column holds the modularity of the previous level.
    """
    node_ids = pc.unique(edges["node"]).sort()
    node, neighbour = (
        pc.index_in(edges[col], node_ids).to_numpy().astype(np.int64)
        for col in ("node", "neighbour")
    )
    weight = edges["weight"].to_numpy()
    prev_modularity = edges["before"][0].as_py()
    labels = np.arange(len(node_ids))
    while True:
        degree, loop_weight = (
            np.bincount(node, w, len(node_ids))
            for w in (weight, weight * (node == neighbour))
        )
        modularity = (
            loop_weight.sum() - (degree * degree).sum() / weight.sum()
        ) / weight.sum()
        if (2 * loop_weight > degree)[node].all() and (
            prev_modularity is None or modularity - prev_modularity < MIN_GAIN_PER_LEVEL
        ):
            return pa.table({"node": node_ids, "label": node_ids.take(labels)})
        label = np.arange(len(node_ids))
        for to_larger in SWEEPS_TO_LARGER:
            label = _sweep_labels(
                label, (node, neighbour, weight), degree, loop_weight, to_larger
            )
        node, neighbour, labels, prev_modularity = (
            label[node],
            label[neighbour],
            label[labels],
            modularity,
        )


def _sweep_labels(
    label: np.ndarray,
    edges: tuple,
    degree: np.ndarray,
    loop_weight: np.ndarray,
    to_larger: bool,
) -> np.ndarray:
    (node, neighbour, weight), num_nodes = edges, len(label)
    volume = np.bincount(label, degree, num_nodes)
    degree_share = degree / weight.sum()
    pair_keys, pair_idx = np.unique(
        node * num_nodes + label[neighbour], return_inverse=True
    )
    (candidate, target), link_weight = np.divmod(pair_keys, num_nodes), np.bincount(
        pair_idx, weight * (node != neighbour)
    )
    external = target != label[candidate]
    stay_gain = np.bincount(
        candidate, link_weight * ~external, num_nodes
    ) - degree_share * (volume[label] - degree)
    candidate, target, gain = (
        candidate[external],
        target[external],
        (link_weight - degree_share[candidate] * volume[target])[external],
    )

    ranked = np.lexsort((target, volume[target], gain, candidate))[::-1]
    best = ranked[np.unique(candidate[ranked], return_index=True)[1]]
    candidate, target, gain, source = (
        candidate[best],
        target[best],
        gain[best],
        label[candidate[best]],
    )
    must_move = (volume[source] == degree[candidate]) & (2 * loop_weight <= degree)[
        candidate
    ]
    is_larger = np.where(
        volume[target] == volume[source],
        target > source,
        volume[target] > volume[source],
    )
    proposed = (is_larger == to_larger) & (must_move | (gain > stay_gain[candidate]))
    candidate, target, source, gain = (
        candidate[proposed],
        target[proposed],
        source[proposed],
        (gain - stay_gain[candidate])[proposed],
    )

    inflow = np.bincount(target, degree[candidate], num_nodes)
    top_gain = np.full(num_nodes, -np.inf)
    np.maximum.at(top_gain, target, gain)
    target_accepts = (inflow[target] <= MAX_INFLOW * weight.sum()) | (
        gain == top_gain[target]
    )
    should_move = target_accepts & (
        (gain >= top_gain[source]) | (volume[source] > degree[candidate])
    )
    new_label = label.copy()
    new_label[candidate[should_move]] = target[should_move]
    return new_label


def find_edges_in_tile(tile: pa.Table, min_matches: int, aggregate: bool) -> pa.Table:
    """Return ``node, neighbour, weight, partners`` edges for one or two slices of an oversized team.

    Each node is an equivalence class of players with identical teams. A pair of classes occurs in every team they
    share, but is counted only in the last. If ``aggregate`` is set, each class gets one row with its total partner
    count, pointing to the representative of its connected component within the tile.
    """
    row_idx, teams = (
        kernel(tile["teams"].combine_chunks())
        for kernel in (pc.list_parent_indices, pc.list_flatten)
    )
    row_idx = row_idx.to_numpy()
    team_position = tile["place"].to_numpy()
    match = (
        teams.field("match_id").dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    team = 2 * match + teams.field("win").to_numpy(zero_copy_only=False)
    is_later = (
        np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx)
        > team_position[row_idx]
    )
    # Conflicting rows can put a player on both sides of a match; count that match only once.
    is_second_side = np.append(False, (np.diff(row_idx) == 0) & (np.diff(match) == 0))
    shared = _count_overlaps(row_idx, team, len(tile)) - _count_overlaps(
        row_idx[is_second_side], match[is_second_side], len(tile)
    )
    adjacency = (shared >= min_matches) & (
        _count_overlaps(row_idx[is_later], team[is_later], len(tile)) == 0
    )
    slice_ids = tile["slice"].to_numpy()
    members = tile["members"].to_numpy()
    adjacency &= slice_ids[:, None] == tile["other_slice"].to_numpy()
    partners = adjacency * (members - np.eye(len(tile), dtype=np.int64))
    if aggregate:
        node = np.flatnonzero(partners.any(axis=1))
        edge_arrays = (
            node,
            _component_roots(adjacency)[node],
            np.zeros(len(node)),
            partners.sum(axis=1)[node],
        )
    else:
        edge_arrays = (
            *np.nonzero(partners),
            shared[partners > 0],
            partners[partners > 0],
        )
    columns = [
        *map(tile["puuid"].take, edge_arrays[:2]),
        *(values.astype(np.int64) for values in edge_arrays[2:]),
    ]
    return pa.table(columns, ["node", "neighbour", "weight", "partners"])


def _count_overlaps(
    row_idx: np.ndarray, item_idx: np.ndarray, num_rows: int
) -> np.ndarray:
    """Count the items shared by each pair of rows, processing the items in blocks of 1,000."""
    counts, (block, column) = np.zeros((num_rows, num_rows), np.float32), np.divmod(
        item_idx, 1_000
    )
    for block_id in np.unique(block):
        incidence = np.zeros(
            (num_rows, column[block == block_id].max() + 1), np.float32
        )
        incidence[row_idx[block == block_id], column[block == block_id]] = 1
        counts += incidence @ incidence.T
    return counts


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def steps_within_piece(seats: pa.Table) -> pa.Table:
    """Run a breadth-first search over connected matches from the players marked ``start``.

    Returns the distance, in matches, to every other reachable player.
    """
    matches_by_player = defaultdict(list)
    players_by_match = defaultdict(list)
    for puuid, match_id in zip(
        seats["puuid"].to_pylist(), seats["match_id"].to_pylist()
    ):
        matches_by_player[puuid].append(match_id)
        players_by_match[match_id].append(puuid)
    frontier, depth, distances = (
        set(seats["puuid"].filter(seats["start"]).to_pylist()),
        0,
        {},
    )
    while frontier:
        depth += 1
        rosters = [
            players_by_match.pop(match_id, ())
            for puuid in frontier
            for match_id in matches_by_player[puuid]
        ]
        frontier = set().union(*rosters) - frontier
        distances.update(dict.fromkeys(frontier, depth))
    return pa.table(
        {
            "puuid": pa.array(list(distances), pa.string()),
            "steps": pa.array(list(distances.values()), pa.int32()),
        }
    )


def top_unplayed_champions(
    batches: Iterable[pa.RecordBatch], affinities: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` unplayed champions by affinity to each ``champions`` pool. Ties go to the lowest index."""
    for pools in (
        batch.slice(offset, 500)
        for batch in batches
        for offset in range(0, len(batch), 500)
    ):
        entries = pools["champions"].flatten()
        weights = np.zeros((len(pools), len(affinities)))
        row_idx = np.repeat(
            np.arange(len(pools)), pools["champions"].value_lengths().to_numpy()
        )
        np.add.at(
            weights,
            (row_idx, entries.field("feature").to_numpy()),
            entries.field("weight").to_numpy(),
        )
        raw_scores = weights @ affinities
        # Round so that ties are broken by popularity rather than by floating-point summation order.
        scores = np.select(
            [weights > 0, raw_scores > 0], [-np.inf, np.rint(raw_scores * 1e9)], -1
        )
        rows, ranks, features = top_k_columns(scores, k)
        columns = [pools["puuid"].take(rows), ranks, features.astype(np.int32)]
        yield pa.record_batch(columns, ["puuid", "suggestion_rank", "feature"])


def to_dense_matrix(profiles: pa.ListArray, dtype: type = np.float64) -> np.ndarray:
    """Convert lists of (feature, weight) to a dense matrix with one column per distinct feature."""
    entries = profiles.flatten()
    features = entries.field("feature").dictionary_encode()
    matrix = np.zeros((len(profiles), len(features.dictionary)), dtype)
    row_idx = np.repeat(np.arange(len(profiles)), profiles.value_lengths().to_numpy())
    matrix[row_idx, features.indices.to_numpy()] = entries.field("weight").to_numpy()
    return matrix


def top_k_columns(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, 1-based rank and column of each row's top ``k`` finite scores. Ties go to the first column."""
    remaining = scores.copy()
    row_idx = np.arange(len(scores))
    top_columns = np.empty((len(scores), min(k, scores.shape[1])), np.int64)
    is_finite = np.empty(top_columns.shape, bool)
    for rank in range(top_columns.shape[1]):
        top_columns[:, rank] = columns = remaining.argmax(axis=1)
        is_finite[:, rank], remaining[row_idx, columns] = (
            np.isfinite(remaining[row_idx, columns]),
            -np.inf,
        )
    rows, ranks = np.nonzero(is_finite)
    return rows, (ranks + 1).astype(np.int32), top_columns[rows, ranks]


def nearest_in_block(block: pa.Table, k: int) -> pa.Table:
    """Find each row's ``k`` nearest neighbours in a block. Cosines are computed in chunks to bound memory."""
    profiles = block["profile"].combine_chunks()
    results = []
    row_idx = np.repeat(np.arange(len(profiles)), profiles.value_lengths().to_numpy())
    sq_norms = np.bincount(
        row_idx,
        profiles.flatten().field("weight").to_numpy().astype(float) ** 2,
        len(profiles),
    )
    # Dot products are integers bounded by the largest squared norm, and float32 is exact for integers below 2**24.
    by_feature = to_dense_matrix(
        profiles, np.float32 if sq_norms.max() < 2**24 else np.float64
    ).T.copy()
    for start in range(0, len(profiles), 64):
        chunk = slice(start, start + 64)
        active_features = by_feature[by_feature[:, chunk].any(axis=1)]
        cosines = np.outer(sq_norms[chunk], sq_norms)
        np.divide(
            active_features[:, chunk].T @ active_features,
            np.sqrt(cosines, out=cosines),
            out=cosines,
        )
        np.fill_diagonal(cosines[:, chunk], -np.inf)
        rows, _, cols = top_k_columns(cosines, k)
        results.append((start + rows, cols, cosines[rows, cols]))
    rows, cols, similarity = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "id": block["id"].take(rows),
            "neighbour": block["id"].take(cols),
            "similarity": similarity,
        }
    )


def count_block_doublings(
    sample: pa.Table, batches: Iterable[pa.RecordBatch], k: int, max_doublings: int
) -> Iterator[pa.RecordBatch]:
    """Yield each sampled row's true neighbours per ordering, with the block size doublings needed to share a block.

    A true neighbour meets the sampled row's similarity threshold, ``bar``. Only the ``k`` that need the fewest
    doublings are kept from each chunk.
    """
    orderings = sample["ordering"].to_numpy()
    blocks = sample["block"].to_numpy()
    for chunk in (
        batch.slice(offset, 2_000)
        for batch in batches
        for offset in range(0, len(batch), 2_000)
    ):
        chunk_orderings = chunk["ordering"].to_numpy()
        chunk_blocks = chunk["block"].to_numpy()
        in_range = np.isin(orderings, chunk_orderings) & np.isin(
            blocks >> max_doublings, chunk_blocks >> max_doublings
        )
        if not in_range.any():
            continue
        ids, profiles, thresholds = (
            sample[name].filter(in_range).combine_chunks()
            for name in ("id", "profile", "bar")
        )
        matrix = to_dense_matrix(
            pa.concat_arrays([profiles, chunk["profile"].cast(profiles.type)])
        )
        norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
        cosines = (
            matrix[: len(ids)]
            @ matrix[len(ids) :].T
            / np.outer(norms[: len(ids)], norms[len(ids) :])
        )
        is_neighbour = (cosines >= thresholds.to_numpy()[:, None] - 1e-12) & (
            ids.to_numpy()[:, None] != chunk["id"].to_numpy()
        )
        # Two blocks merge once the highest bit in which their IDs differ is shifted out.
        doublings = np.frexp(blocks[in_range, None] ^ chunk_blocks)[1]
        is_reachable = (
            is_neighbour
            & (orderings[in_range, None] == chunk_orderings)
            & (doublings <= max_doublings)
        )
        sample_idx, _, neighbour_idx = top_k_columns(
            np.where(is_reachable, -doublings, -np.inf), k
        )
        columns = [
            ids.take(sample_idx),
            chunk["id"].take(neighbour_idx),
            doublings[sample_idx, neighbour_idx],
        ]
        yield pa.record_batch(columns, ["id", "neighbour", "doublings"])


def top_k_cosines(
    sample: pa.Table, batches: Iterable[pa.RecordBatch], k: int, block_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` cosine similarities across all batches for each row of a small sample, excluding itself."""
    ids = sample["id"].combine_chunks()
    profiles = sample["profile"].combine_chunks()
    top_cosines = np.full((len(ids), k), -np.inf)
    for block in (
        batch.slice(offset, block_size)
        for batch in batches
        for offset in range(0, len(batch), block_size)
    ):
        matrix = to_dense_matrix(
            pa.concat_arrays([profiles, block["profile"].cast(profiles.type)])
        )
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        cosines = matrix[: len(ids)] @ matrix[len(ids) :].T
        cosines[
            np.arange(len(ids))[:, None]
            == pc.index_in(block["id"], ids).fill_null(-1).to_numpy()
        ] = -np.inf
        top_cosines = np.partition(np.hstack([top_cosines, cosines]), -k, axis=1)[
            :, -k:
        ]
    rows, ranks = np.nonzero(np.isfinite(top_cosines))
    yield pa.record_batch(
        {"id": ids.take(rows), "similarity": top_cosines[rows, ranks]}
    )
