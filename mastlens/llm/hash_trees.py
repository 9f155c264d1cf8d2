"""Persistent Merkle trees (Driscoll et al., 1989). Nodes are immutable; updates use path copying."""

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Node(NamedTuple):
    """A digest and its child nodes. A node without children is a leaf or a placeholder for pruned nodes."""

    digest: str
    children: tuple = ()


class PathStep(NamedTuple):
    """A leaf's ancestor, the index of the child on the path, and the concatenated left and right sibling digests."""

    node: Node
    place: int
    before: str
    after: str


def build_parent(children: Sequence[Node]) -> Node:
    """Build a node whose digest is the SHA-256 of its children's concatenated hex digests."""
    return Node(
        hashlib.sha256(_concat_digests(children).encode()).hexdigest(), tuple(children)
    )


def tree_height(num_leaves: int, arity: int) -> int:
    """Return the number of levels needed to reduce ``num_leaves`` leaves to a single root."""
    return 0 if num_leaves <= 1 else 1 + tree_height(-(-num_leaves // arity), arity)


def build(digests: Sequence[str], arity: int, levels: int) -> Node:
    """Hash chunks of ``arity`` nodes ``levels`` times, which must leave one root. Partial chunks are hashed too."""
    nodes = list(map(Node, digests))
    for _ in range(levels):
        nodes = [
            build_parent(nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
    (root,) = nodes
    return root


def path_from_proof(
    node: Node, proof: Sequence[tuple[str, str]]
) -> tuple[PathStep, ...]:
    """Rebuild the path from a node up to the root, given the left and right sibling digests at each level."""
    path = []
    for before, after in proof:
        node = build_parent([Node(before), node, Node(after)])
        path.append(PathStep(node, 1, before, after))
    return tuple(path)


def iter_leaf_paths(
    node: Node, ancestors: tuple[PathStep, ...] = ()
) -> Iterator[tuple[Node, tuple[PathStep, ...]]]:
    """Yield each leaf under ``node`` in order, with its bottom-up path extended by ``ancestors``."""
    if not node.children:
        yield node, ancestors
    for index, child in enumerate(node.children):
        step = PathStep(
            node,
            index,
            _concat_digests(node.children[:index]),
            _concat_digests(node.children[index + 1 :]),
        )
        yield from iter_leaf_paths(child, (step, *ancestors))


def replace_leaf(path: Sequence[PathStep], leaf: str) -> list[Node]:
    """Replace the leaf of ``path`` and return the new nodes from leaf to root. All other nodes are shared."""
    new_nodes = [Node(leaf)]
    for node, index, *_ in path:
        new_nodes.append(
            build_parent(
                [*node.children[:index], new_nodes[-1], *node.children[index + 1 :]]
            )
        )
    return new_nodes


def _concat_digests(nodes: Sequence[Node]) -> str:
    return "".join([node.digest for node in nodes])
