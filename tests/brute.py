"""Plain-Python versions of the iterative graph jobs, for checking small inputs."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np


def bfs(edges, start):
    adj = defaultdict(set)
    for s, d in edges:
        adj[s].add(d)
    depth = {start: 0}
    queue = deque([start])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in depth:
                depth[v] = depth[u] + 1
                queue.append(v)
    return depth


def pagerank(nodes, weighted_edges, d=0.85, rounds=1000):
    index = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(index)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for (s, t), w in weighted_edges.items():
        m[index[t], index[s]] += w
        out[index[s]] += w
    cols = out > 0
    m[:, cols] /= out[cols]
    r = np.full(n, 1.0 / n)
    for _ in range(rounds):
        dangling = r[~cols].sum()
        nxt = (1 - d) / n + d * (m @ r + dangling / n)
        if np.abs(nxt - r).sum() < 1e-15:
            r = nxt
            break
        r = nxt
    return {node: r[i] for node, i in index.items()}


def components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return {x: min(members) for members in groups.values() for x in members}


def strong_components(edges):
    """{node: smallest node of its group} for groups of two or more that can reach each other."""
    ahead, behind = defaultdict(set), defaultdict(set)
    for s, d in edges:
        ahead[s].add(d)
        behind[d].add(s)

    def walk(node, links, seen):
        """Nodes newly reached from ``node``, each after all that follow it."""
        out, stack = [], [(node, iter(links[node]))]
        seen.add(node)
        while stack:
            at, rest = stack[-1]
            new = next((x for x in rest if x not in seen), None)
            if new is None:
                out.append(stack.pop()[0])
            else:
                seen.add(new)
                stack.append((new, iter(links[new])))
        return out

    seen, order, done, out = set(), [], set(), {}
    for node in {x for edge in edges for x in edge}:
        if node not in seen:
            order += walk(node, ahead, seen)
    for node in reversed(order):
        if node not in done:
            group = walk(node, behind, done)
            out |= {n: min(group) for n in group if len(group) > 1}
    return out


def cores(edges):
    """Core number of each node of an undirected graph: take away the node of fewest partners first."""
    partners = {}
    for a, b in edges:
        partners.setdefault(a, set()).add(b)
        partners.setdefault(b, set()).add(a)
    out, depth = {}, 0
    while partners:
        node = min(partners, key=lambda n: len(partners[n]))
        depth = max(depth, len(partners[node]))
        out[node] = depth
        for other in partners.pop(node):
            partners[other].discard(node)
    return out
