"""Decision trees of fitted Spark models, as plain data and as column expressions."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Node:
    """A leaf has only a value; others send values up to ``threshold`` to ``low``."""

    value: float
    feature: int = -1
    threshold: float = 0.0
    low: Node | None = None
    high: Node | None = None


def tree_of(model) -> Node:
    """The tree of a fitted tree model whose features are all numeric."""

    def walk(node) -> Node:
        if node.subtreeDepth() == 0:
            return Node(node.prediction())
        split = node.split()
        return Node(node.prediction(), split.featureIndex(), split.threshold(), walk(node.leftChild()), walk(node.rightChild()))

    return walk(model._call_java("rootNode"))


def paths(tree: Node) -> list[tuple[tuple[int, str, float], ...]]:
    """The conditions (feature, ``<=`` or ``>``, threshold) that lead to each node but the root."""
    found = []

    def walk(node: Node, so_far: tuple) -> None:
        if so_far:
            found.append(so_far)
        if node.low is not None:
            walk(node.low, (*so_far, (node.feature, "<=", node.threshold)))
            walk(node.high, (*so_far, (node.feature, ">", node.threshold)))

    walk(tree, ())
    return found


def value_at(tree: Node, features: list[float]) -> float:
    while tree.low is not None:
        tree = tree.low if features[tree.feature] <= tree.threshold else tree.high
    return tree.value
