"""Links and components of embeddings against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from quire.llm import embeddings


def _all_pairs(rows: list[tuple], threshold: float) -> dict[int, tuple[int, int]]:
    """Links and smallest reachable id of every row, by comparing each with each."""

    def unit(vector):
        if vector is None or None in vector or not np.isfinite(vector).all() or not np.any(vector):
            return None
        return np.array(vector, float) / np.linalg.norm(vector)

    units = [unit(r[1]) for r in rows]
    near = {r[0]: set() for r in rows}
    for i, (a, _, label) in enumerate(rows):
        for j, (b, _, other) in enumerate(rows):
            if i != j and label is not None and label == other and units[i] is not None and units[j] is not None:
                if len(units[i]) == len(units[j]) and units[i] @ units[j] >= threshold:
                    near[a].add(b)
    found = {}
    for start in near:
        seen, left = {start}, [start]
        while left:
            left = [n for node in left for n in near[node] - seen]
            seen |= set(left)
        found[start] = (len(near[start]), min(seen))
    return found


@pytest.mark.parametrize(("tile", "threshold"), [(1024, 0.98), (8, 0.98), (16, 0.9)])
def test_equals_all_pairs(spark, tile, threshold):
    rng, rows = np.random.default_rng(tile), []
    for center in rng.normal(size=(12, 24)):  # chains that lead away from a center
        for step in range(12):
            center = center + rng.normal(size=24) * rng.choice([0.0, 0.08, 0.2])
            rows.append((len(rows) * 7 % 144, center.astype(np.float32).tolist(), int(rng.integers(2))))
    rows += [(200, None, 1), (201, [0.0] * 24, 1), (202, [1.0, None], 1), (203, [float("nan")] * 24, 1), (204, rows[0][1], None)]
    rows += [(205, [1.0, 2.0], 1), (206, [2.0, 4.0], 1), (207, [], 1), (208, [1.0, float("inf")], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = embeddings.near_duplicates(table, threshold, tile).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == _all_pairs(rows, threshold)
    assert len(got) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_error_bounds_lose_no_pair():
    rng = np.random.default_rng(3)
    units = rng.normal(size=(300, 2000))  # longer than one exact product of codes
    units[150:] = units[:150] + rng.normal(size=(150, 2000)) * rng.uniform(0, 0.4, size=(150, 1))
    units /= np.linalg.norm(units, axis=1)[:, None]
    for threshold in (0.93, 0.98, 0.999):
        assert (embeddings.close_pairs(units, units, threshold) == (units @ units.T >= threshold)).mean() == 1


def test_repeated_rows_and_empty_table(spark):
    table = spark.createDataFrame([(5, [1.0, 0.0], 1, "x")] * 3 + [(None, [1.0, 0.01], 1, "y")], "vec_id long, embedding array<double>, label int, root string")
    got = [(r.vec_id, r.n_links, r.component_id) for r in embeddings.near_duplicates(table).collect()]
    assert sorted(got, key=str) == [(5, 3, 5)] * 3 + [(None, 3, 5)]
    assert embeddings.near_duplicates(table.limit(0)).collect() == []
