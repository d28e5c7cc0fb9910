import itertools

import numpy as np

from feedlens.operators import communities

RUNS = "run_date string, user_id long, cluster int"


def test_matching_is_the_best_of_all():
    rng = np.random.default_rng(3)
    for shape in [(1, 1), (3, 5), (5, 3), (5, 5), (4, 6)] * 20:
        common = rng.integers(0, 6, shape) * rng.integers(0, 2, shape)
        pairs = communities.best_matching(common)
        small, large = sorted(shape)
        wide = common if shape[0] == small else common.T
        best = max(sum(wide[i, j] for i, j in enumerate(p)) for p in itertools.permutations(range(large), small))
        assert sum(common[i, j] for i, j in pairs) == best and all(common[i, j] for i, j in pairs)
        assert len({i for i, _ in pairs}) == len({j for _, j in pairs}) == len(pairs)


def test_communities_last_through_renumbering(spark, tmp_path):
    # Authors 1 to 4 stay together and lose one; 5 to 7 stay; 8 and 9 leave, and 10 and 11 come.
    runs = {"a": {0: [5, 6, 7], 1: [1, 2, 3, 4], 2: [8, 9]}, "b": {0: [1, 2, 3], 1: [4, 5, 6, 7], 2: [10, 11]}, "c": {0: [10, 11], 1: [2, 3]}}

    def history(number, name):
        rows = [(d, u, number(d, c)) for d, clusters in runs.items() for c, users in clusters.items() for u in users]
        found = communities.community_history(spark.createDataFrame(rows + rows[:3], RUNS), str(tmp_path / name)).collect()
        return {(r.run_date, r.cluster): tuple(r)[2:] for r in found}

    got = history(lambda d, c: c, "as given")
    assert got == {("a", 1): (0, 4, None, 0), ("a", 0): (1, 3, None, 0), ("a", 2): (2, 2, None, 0),
                   ("b", 0): (0, 3, 1, 3), ("b", 1): (1, 4, 0, 3), ("b", 2): (3, 2, None, 0),
                   ("c", 0): (3, 2, 2, 2), ("c", 1): (0, 2, 0, 2)}
    turned = history(lambda d, c: 9 - c if d == "b" else c, "turned")
    assert {(d, 9 - c if d == "b" else c): v[0] for (d, c), v in turned.items()} == {k: v[0] for k, v in got.items()}
    assert communities.community_history(spark.createDataFrame([], RUNS), str(tmp_path / "none")).count() == 0
