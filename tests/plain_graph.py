"""Reference graph algorithms on adjacency dicts, used to validate the distributed implementations."""

from collections import Counter, defaultdict

import numpy as np


def build_graph(edges):
    graph = defaultdict(dict)
    for a, b, weight in edges:
        graph[a][b] = graph[b][a] = weight
    return dict(sorted(graph.items()))


def to_adjacency_matrix(graph):
    index = {node: i for i, node in enumerate(graph)}
    weights = np.zeros((len(graph), len(graph)))
    for node, neighbours in graph.items():
        weights[index[node], [index[neighbour] for neighbour in neighbours]] = list(
            neighbours.values()
        )
    return weights


def shortest_paths(graph):
    """Return the all-pairs matrices of distances (-1 if unreachable) and shortest-path counts."""
    adjacency = np.sign(to_adjacency_matrix(graph))
    counts = frontier = np.eye(len(graph))
    distances = np.eye(len(graph), dtype=int) - 1
    while frontier.any():
        frontier = (frontier @ adjacency) * (distances < 0)
        distances[frontier > 0] = distances.max() + 1
        counts = counts + frontier
    return distances, counts


def betweenness(graph):
    (distances, counts), adjacency, n = (
        shortest_paths(graph),
        np.sign(to_adjacency_matrix(graph)),
        len(graph),
    )
    dependency = np.zeros((n, n))
    for distance in range(distances.max(initial=0), 1, -1):
        coefficients = (
            (distances == distance) * (1 + dependency) / np.maximum(counts, 1)
        )
        dependency += (distances == distance - 1) * counts * (coefficients @ adjacency)
    return dict(zip(graph, dependency.sum(axis=0) / max((n - 1) * (n - 2), 1)))


def closeness(graph):
    """Return each node's count of other reachable nodes, total distance, eccentricity and closeness."""
    result = {}
    for node, row in zip(graph, shortest_paths(graph)[0]):
        dists = row[row > 0]
        result[node] = (
            len(dists),
            dists.sum(),
            dists.max(),
            len(dists) / dists.sum() * len(dists) / (len(graph) - 1),
        )
    return result


def components(graph):
    result = {}
    for node in graph:
        if node not in result:
            visited, stack = {node}, [node]
            while stack:
                unvisited = graph[stack.pop()].keys() - visited
                visited |= unvisited
                stack += unvisited
            result |= dict.fromkeys(visited, (min(visited), len(visited)))
    return result


def eigenvector(graph):
    shifted_adjacency, x = to_adjacency_matrix(graph) + np.eye(len(graph)), np.full(
        len(graph), 1 / len(graph)
    )
    for iteration in range(1, 1001):
        previous, x = x, shifted_adjacency @ x / np.linalg.norm(shifted_adjacency @ x)
        if np.abs(x - previous).sum() < len(graph) * 1e-6:
            return [(node, value, iteration, True) for node, value in zip(graph, x)]
    return [(node, value, 1000, False) for node, value in zip(graph, x)]


def k_core(graph, k):
    core = set(graph)
    while low_degree_nodes := {
        node for node in core if len(graph[node].keys() & core) < k
    }:
        core -= low_degree_nodes
    return [(node, len(graph[node].keys() & core), len(graph[node])) for node in core]


def core_numbers(graph):
    """Return each node's degree and core number by repeatedly removing a minimum-degree node."""
    remaining_degrees = {node: len(neighbours) for node, neighbours in graph.items()}
    k = 0
    result = []
    while remaining_degrees:
        node = min(remaining_degrees, key=remaining_degrees.get)
        k = max(k, remaining_degrees.pop(node))
        result.append((node, len(graph[node]), k))
        for neighbour in graph[node].keys() & remaining_degrees.keys():
            remaining_degrees[neighbour] -= 1
    return result


def compute_component_stats(graph):
    """Yield each connected component's ID, size, radius, diameter and periphery."""
    eccentricities = defaultdict(dict)
    for (node, component), row in zip(
        sorted(components(graph).items()), shortest_paths(graph)[0]
    ):
        eccentricities[component[0]][node] = row.max()
    for component, ecc in eccentricities.items():
        radius, diameter = min(ecc.values()), max(ecc.values())
        yield component, len(ecc), radius, diameter, [
            node for node in ecc if ecc[node] == diameter
        ]


def maximal_cliques(graph, clique, candidates, excluded):
    if not candidates | excluded:
        yield sorted(clique)
        return
    pivot = max(
        candidates | excluded, key=lambda node: len(graph[node].keys() & candidates)
    )
    for node in candidates - graph[pivot].keys():
        neighbours = graph[node].keys()
        yield from maximal_cliques(
            graph, clique | {node}, candidates & neighbours, excluded & neighbours
        )
        candidates, excluded = candidates - {node}, excluded | {node}


def maximum_clique(graph):
    return min(
        maximal_cliques(graph, set(), set(graph), set()),
        key=lambda clique: (-len(clique), clique),
    )


def modularity(graph, labels):
    volume, internal_weight = Counter(), 0
    for node, neighbours in graph.items():
        volume[labels[node]] += sum(neighbours.values())
        internal_weight += sum(
            weight
            for neighbour, weight in neighbours.items()
            if labels[neighbour] == labels[node]
        )
    return internal_weight / volume.total() - sum(
        (value / volume.total()) ** 2 for value in volume.values()
    )


def louvain_modularity(graph):
    """Return the modularity achieved by the sequential Louvain method."""
    strength = {node: sum(neighbours.values()) for node, neighbours in graph.items()}
    labels = {node: node for node in graph}
    volume = dict(strength)
    total = sum(strength.values())
    moved = True
    while moved:
        moved = False
        for node, neighbours in graph.items():
            volume[labels[node]] -= strength[node]
            link_weights = Counter({labels[node]: 1e-9})
            for neighbour, weight in neighbours.items():
                link_weights[labels[neighbour]] += weight * (neighbour != node)
            best = max(
                link_weights,
                key=lambda target: link_weights[target]
                - strength[node] * volume[target] / total,
            )
            moved |= best != labels[node]
            labels[node] = best
            volume[best] += strength[node]
    if len(set(labels.values())) == len(graph):
        return modularity(graph, labels)
    community_graph = defaultdict(Counter)
    for node, neighbours in graph.items():
        for neighbour, weight in neighbours.items():
            community_graph[labels[node]][labels[neighbour]] += weight
    return louvain_modularity(community_graph)
