"""One round of Louvain message passing: every node sends its community to all its neighbours.

Every iteration sends one message (an "offer") per edge, so messages dominate the shuffle volume.
Each task therefore pre-aggregates its messages and sends one compressed payload per target task.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BEST_MOVE_SCHEMA = """
    node bigint, degree bigint, best bigint, gain double, stays boolean,
    own bigint, inside bigint, own_volume bigint
"""


def find_best_moves(
    adjacency: DataFrame, total_weight: int, hubs: Mapping[int, int], num_tasks: int
) -> DataFrame:
    """Return each ``node`` with its ``degree``, ``best`` community and current community (``own``).

    ``inside`` is the weight of the node's edges into its current community, whose volume is
    ``own_volume``. Ties go to the current community, then to the smallest id. ``adjacency`` has one
    or more rows per ``node``, with its ``community``, that community's ``volume``, and the
    ``weights`` of its edges to ``others``. ``total_weight`` is the sum of all edge weights.
    ``hubs`` maps nodes that receive too many messages for one task to their degrees.
    """

    def send_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := [batch for batch in batches if batch.num_rows]:
            yield _build_message_batches(
                pa.Table.from_batches(batches), hubs, num_tasks
            )

    def select_moves(payloads: pa.Table) -> pa.Table:
        return _select_local_best_moves(payloads, total_weight, hubs, num_tasks)

    moves = (
        adjacency.select("node", "community", "volume", "others", "weights")
        .mapInArrow(send_messages, "task int, offers int, parcel binary")
        .repartitionById(num_tasks, "task")
        .groupBy("task")
        .applyInArrow(select_moves, _BEST_MOVE_SCHEMA)
    )
    if not hubs:
        return moves.drop("gain", "stays")
    return moves.groupBy("node", "degree").agg(
        F.expr("max_by(best, (gain, stays, -best)) AS best"),
        *[F.max(name).alias(name) for name in ("own", "inside", "own_volume")],
    )


def _build_message_batches(
    adjacency: pa.Table, hubs: Mapping[int, int], num_tasks: int
) -> pa.RecordBatch:
    """Batch messages by task. A zero-weight message gives each node its community and degree."""
    senders, communities, volumes = (
        column.to_numpy() for column in adjacency.columns[:3]
    )
    neighbours, weights = (
        pc.list_flatten(column).to_numpy() for column in adjacency.columns[3:]
    )
    lengths = pc.list_value_length(adjacency["others"]).to_numpy()
    row_indices = np.arange(len(adjacency))
    sender_indices = np.r_[np.repeat(row_indices, lengths), row_indices]
    node = np.r_[neighbours, senders]
    community = communities[sender_indices]
    weight = np.r_[weights, np.zeros_like(senders)] * (node != senders[sender_indices])
    degree = np.r_[
        np.zeros_like(neighbours),
        np.add.reduceat(weights, np.cumsum(lengths) - lengths),
    ]

    # Address each node by its owner task and local index. Spread a hub's messages over all tasks.
    local_index = node // num_tasks
    owner_task = (node + _hash_ids(local_index)) % num_tasks
    task = np.where(
        np.isin(node, list(hubs)), _hash_ids(community) % num_tasks, owner_task
    )
    order, starts = _sort_and_group(task, community, node)
    first_indices = order[starts]
    offers = np.stack(
        [
            values[first_indices]
            for values in (community, volumes[sender_indices], local_index, owner_task)
        ]
        + [np.add.reduceat(values[order], starts) for values in (weight, degree)]
    )
    task_starts = _find_group_starts(task[first_indices])
    batches = np.split(offers, task_starts[1:], axis=1)
    return pa.record_batch(
        {
            "task": pa.array(task[first_indices[task_starts]], pa.int32()),
            "offers": pa.array([batch.shape[1] for batch in batches], pa.int32()),
            "parcel": pa.array(map(_packed, batches), pa.binary()),
        }
    )


def _select_local_best_moves(
    payloads: pa.Table, total_weight: int, hubs: Mapping[int, int], num_tasks: int
) -> pa.Table:
    """Select each node's best move within this task.

    ``own``, ``inside`` and ``own_volume`` are 0 for a hub whose self-message went to another task.
    """
    decoded = map(
        _decode_messages, payloads["parcel"].to_pylist(), payloads["offers"].to_pylist()
    )
    community, volume, local_index, owner_task, weight, degree = np.concatenate(
        list(decoded), axis=1
    )
    node = local_index * num_tasks + (owner_task - _hash_ids(local_index)) % num_tasks
    order, starts = _sort_and_group(node, community)
    node, community, volume = (
        values[order[starts]] for values in (node, community, volume)
    )
    weight, degree = (
        np.add.reduceat(values[order], starts) for values in (weight, degree)
    )

    is_current, starts = degree > 0, _find_group_starts(node)
    nodes = node[starts]
    degrees = np.maximum.reduceat(degree, starts)
    is_hub = np.isin(nodes, list(hubs))
    degrees[is_hub] = [hubs[hub] for hub in nodes[is_hub]]
    lengths = np.diff(starts, append=len(node))
    gain = weight - np.repeat(degrees, lengths) / total_weight * (volume - degree)
    is_max_gain = gain == np.repeat(np.maximum.reduceat(gain, starts), lengths)
    stays = np.logical_or.reduceat(is_max_gain & is_current, starts)
    candidate_indices = np.flatnonzero(
        is_max_gain & (is_current == np.repeat(stays, lengths))
    )
    best_indices = candidate_indices[_find_group_starts(node[candidate_indices])]
    current_columns = {"own": community, "inside": weight, "own_volume": volume}
    return pa.table(
        {
            "node": nodes,
            "degree": degrees,
            "best": community[best_indices],
            "gain": gain[best_indices],
        }
        | {"stays": stays}
        | {
            name: np.add.reduceat(values * is_current, starts)
            for name, values in current_columns.items()
        }
    )


def _sort_and_group(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort by ``keys`` and each group's start offset in that order."""
    order = np.lexsort(keys[::-1])
    return order, _find_group_starts(*(key[order] for key in keys))


def _find_group_starts(*keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.r_[True, np.any([key[1:] != key[:-1] for key in keys], axis=0)]
    )


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    """Hash ids so that evenly spaced values are not all assigned to the same task."""
    return (ids * np.int64(0x61C8864680B583EB)) >> 32


def _packed(offers: np.ndarray) -> bytes:
    """Serialize messages with delta and zigzag encoding, byte shuffling and zstd.

    Sorted messages have small deltas, which compress well when split into byte planes.
    """
    deltas = np.vstack([np.diff(offers[:4], prepend=0), offers[4:]])
    zigzag = np.ascontiguousarray((deltas << 1) ^ (deltas >> 63), "<i8")
    byte_planes = zigzag.view(np.uint8).reshape(len(offers), -1, 8).transpose(0, 2, 1)
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _decode_messages(parcel: bytes, count: int) -> np.ndarray:
    byte_planes = np.frombuffer(pa.decompress(parcel, 6 * 8 * count, "zstd"), np.uint8)
    zigzag = (
        byte_planes.reshape(6, 8, count).transpose(0, 2, 1).copy().view("<i8")[:, :, 0]
    )
    deltas = (zigzag >> 1) ^ -(zigzag & 1)
    return np.vstack([np.cumsum(deltas[:4], axis=1), deltas[4:]])
