"""Python reference implementations of the text computations, applied to one text at a time."""

import math
import re
import unicodedata
from collections import Counter
from itertools import pairwise

import numpy as np


def normalize(text: str) -> str:
    decomposed = unicodedata.normalize("NFKD", text.lower())
    return "".join(
        character for character in decomposed if not unicodedata.combining(character)
    )


def words(text: str) -> list[str]:
    return re.findall(r"\w{2,}", text.lower())


def tokens(text: str) -> list[str]:
    return re.findall(r"\w{2,}", normalize(text))


def bigrams(text: str) -> list[str]:
    return [" ".join(pair) for pair in pairwise(tokens(text))]


def weights(text: str, idf: dict[str, float]) -> dict[str, float]:
    counts = Counter(tokens(text) + bigrams(text))
    tfidf = {
        term: (1 + math.log(count)) * idf[term]
        for term, count in counts.items()
        if term in idf
    }
    return {
        term: weight / math.hypot(*tfidf.values()) for term, weight in tfidf.items()
    }


def embedding(text: str, vectors: dict[str, list[float]]) -> np.ndarray:
    total = np.zeros(len(next(iter(vectors.values()))))
    for token in tokens(text):
        total += vectors.get(token, 0.0)
    return total / (np.linalg.norm(total) or 1.0)


def margin(nodes: list[dict], get_feature_value) -> float:
    """Traverse every tree, splitting on `get_feature_value(node)`, and sum the leaf values."""
    nodes_by_id = {node["node_id"]: node for node in nodes}
    total = 0.0
    for node in (node for node in nodes if node["is_root"]):
        while not node["is_leaf"]:
            node = nodes_by_id[
                (
                    node["below_id"]
                    if get_feature_value(node) < node["cut"]
                    else node["above_id"]
                )
            ]
        total += node["leaf"]
    return total


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def fit_logistic_regression(
    x: np.ndarray, y: np.ndarray, sample_weights: np.ndarray, c: float = 1.0
) -> np.ndarray:
    """Minimize L2-penalized log loss by Newton's method. Return the coefficients, then the unpenalized intercept."""
    design = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([1 / c] * x.shape[1] + [0.0])
    beta = np.zeros(design.shape[1])
    for _ in range(30):
        p = sigmoid(design @ beta)
        hessian = (
            design.T @ (design * (sample_weights * p * (1 - p))[:, None]) + penalty
        )
        beta -= np.linalg.solve(
            hessian, design.T @ (sample_weights * (p - y)) + penalty @ beta
        )
    return beta
