"""Nearest neighbours: pieces of bounded size, and exact scores within a leaf."""

import numpy as np
import pandas as pd

from shelfledger.llm.neighbours import SENT, KMeansTree, _best, _with_visits


def _vectors(n, name="vec_id"):
    values = np.random.default_rng(3).integers(1, 4, (n, 3)).astype("float32")
    return pd.DataFrame({name: np.arange(n)[::-1], "embedding": list(values)})


def test_queries_with_many_leaves_are_sent_in_small_pieces():
    tree, queries = KMeansTree(np.random.default_rng(1).normal(size=(2000, 3))), _vectors(500, "query_id")
    pieces = list(_with_visits(tree, 30, iter([queries])))
    assert max(map(len, pieces)) <= SENT * 30
    assert sum(map(len, pieces)) == 500 * 30


def test_the_nearest_of_a_leaf_equal_a_full_sort_with_ties_by_smaller_id():
    vectors, queries = _vectors(300), _vectors(40, "query_id")
    found = _best(queries, vectors, 6)
    unit = {row.vec_id: row.embedding / np.linalg.norm(row.embedding.astype(float)) for row in vectors.itertuples()}
    for query_id, vector in zip(queries["query_id"], queries["embedding"], strict=True):
        scores = {i: round(float(vector / np.linalg.norm(vector.astype(float)) @ other), 12) for i, other in unit.items()}
        expected = sorted(scores, key=lambda i: (-scores[i], i))[:6]
        assert found.loc[found["query_id"] == query_id, "vec_id"].tolist() == expected
