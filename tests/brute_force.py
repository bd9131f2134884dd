"""Brute-force Python reference implementations for the mining jobs and estimates."""

from collections import Counter, defaultdict, namedtuple
from collections.abc import Iterable
from itertools import combinations, groupby, pairwise

import numpy as np
import pyarrow.parquet as pq

from eventmart import schemas

Event = namedtuple("Event", schemas.DWD.names)


def read_events(data_dir: str) -> list[Event]:
    return [
        Event(**row)
        for row in pq.read_table(f"{data_dir}/detail_archive.parquet").to_pylist()
    ]


def group_by_key(pairs: Iterable[tuple]) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def filter_views(events: list[Event]) -> list[Event]:
    return [e for e in events if e.event_type == "view"]


def filter_purchases(events: list[Event]) -> list[Event]:
    return [e for e in events if e.event_type == "purchase"]


def get_viewers_by_key(events: list[Event], key_field: str) -> dict[object, set]:
    viewers = group_by_key(
        (getattr(e, key_field), e.user_id) for e in filter_views(events)
    )
    return {key: set(users) for key, users in viewers.items() if key not in (None, "")}


def get_session_paths(events: list[Event], node_field: str) -> dict[tuple, list]:
    """Return each session's time-ordered view path, collapsing consecutive duplicates."""
    sessions = group_by_key(
        ((e.user_id, e.user_session), (e.event_ts, getattr(e, node_field)))
        for e in filter_views(events)
        if e.user_session and e.event_ts and getattr(e, node_field) is not None
    )
    return {
        session: [node for node, _ in groupby(node for _, node in sorted(views))]
        for session, views in sessions.items()
    }


def compute_pagerank(events: list[Event]) -> dict[int, tuple[int, float]]:
    paths = get_session_paths(events, "product_id").values()
    index = {
        product: i for i, product in enumerate({p for path in paths for p in path})
    }
    transition_counts = np.zeros((len(index), len(index)))
    for source, target in (edge for path in paths for edge in pairwise(path)):
        transition_counts[index[source], index[target]] += 1
    out_weights = transition_counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, transition_counts / np.maximum(out_weights, 1), 1 / len(index)
    )
    scores = np.full(len(index), 1 / len(index))
    for _ in range(300):
        scores = 0.15 / len(index) + 0.85 * scores @ transition_matrix
    return {product: (out_weights[i, 0], scores[i]) for product, i in index.items()}


def compute_markov_attribution(
    events: list[Event],
) -> dict[int, tuple[int, float, float]]:
    """Compute each category's removal effect by re-solving the Markov chain without it."""
    converted_sessions = {(e.user_id, e.user_session) for e in filter_purchases(events)}
    paths = get_session_paths(events, "category_id")
    session_counts = Counter(
        category for path in paths.values() for category in set(path)
    )
    index = {
        state: i for i, state in enumerate(["start", "bought", "left", *session_counts])
    }
    transition_counts = np.zeros((len(index), len(index)))
    transition_counts[1, 1] = transition_counts[2, 2] = 1
    for session, path in paths.items():
        for source, target in pairwise(
            ["start", *path, "bought" if session in converted_sessions else "left"]
        ):
            transition_counts[index[source], index[target]] += 1

    def compute_conversion_probs(removed_state) -> np.ndarray:
        transition_matrix = transition_counts / transition_counts.sum(
            axis=1, keepdims=True
        )
        transition_matrix[index[removed_state]] = 0
        return np.linalg.matrix_power(transition_matrix, 1 << 16)[:, index["bought"]]

    baseline = compute_conversion_probs("left")
    return {
        category: (
            count,
            baseline[index[category]],
            1 - compute_conversion_probs(category)[0] / baseline[0],
        )
        for category, count in session_counts.items()
    }


def find_similar_products(
    events: list[Event], threshold: float = 0.25, min_users: int = 10
) -> set:
    viewers = get_viewers_by_key(events, "product_id")
    eligible = {
        product: users for product, users in viewers.items() if len(users) >= min_users
    }
    pairs = (
        (
            a,
            b,
            len(users_a),
            len(users_b),
            len(users_a & users_b),
            len(users_a & users_b) / len(users_a | users_b),
        )
        for (a, users_a), (b, users_b) in combinations(sorted(eligible.items()), 2)
    )
    return {pair for pair in pairs if pair[-1] >= threshold}


def area_under_roc(scores: Iterable[float], labels: Iterable[bool]) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def compute_modularity(edges: list[tuple], communities: dict) -> float:
    """Compute modularity from (source, target, weight) edges listed in both directions."""
    volumes, internal_weight = Counter(), 0
    for source, target, weight in edges:
        volumes[communities[source]] += weight
        internal_weight += weight * (communities[source] == communities[target])
    total_weight = volumes.total()
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )


def find_louvain_communities(edges: list[tuple]) -> dict:
    """Return each node's community, moving one node at a time until modularity stops improving."""
    adjacency = group_by_key(
        (source, (target, weight)) for source, target, weight in edges
    )
    degrees = {
        node: sum(weight for _, weight in neighbors)
        for node, neighbors in adjacency.items()
    }
    labels = {node: node for node in adjacency}
    volumes = dict(degrees)
    total_weight = sum(degrees.values())
    previous_labels = None
    while labels != previous_labels:
        previous_labels = dict(labels)
        for node, neighbors in adjacency.items():
            volumes[labels[node]] -= degrees[node]
            weights = Counter({labels[node]: 1e-9})
            for neighbor, weight in neighbors:
                weights[labels[neighbor]] += weight * (neighbor != node)
            labels[node] = max(
                weights,
                key=lambda label: weights[label]
                - degrees[node] * volumes[label] / total_weight,
            )
            volumes[labels[node]] += degrees[node]
    if len(set(labels.values())) == len(labels):
        return labels
    parent_labels = find_louvain_communities(
        [(labels[source], labels[target], weight) for source, target, weight in edges]
    )
    return {node: parent_labels[label] for node, label in labels.items()}
