import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tempoboard.operators.best_matches import TopKAccumulator

MIN_SCORES = [-(2**63), 0, 2]
CANDIDATE_STRATEGY = st.tuples(
    st.integers(0, 2), st.sampled_from([-1, 0, 1, 2**63 - 1]), st.integers(-3, 3)
)


@settings(deadline=None)
@given(st.lists(st.lists(CANDIDATE_STRATEGY, max_size=12), max_size=4))
def test_top_k_matches_full_sort_of_candidates(batches):
    accumulator = TopKAccumulator(np.array(MIN_SCORES), 3)
    for batch in batches:
        accumulator.offer(*np.array(batch, np.int64).reshape(-1, 3).T)
    candidates = sorted(
        sum(batches, []), key=lambda candidate: (-candidate[2], candidate[1])
    )
    expected = [
        [
            candidate
            for candidate in candidates
            if candidate[0] == query_index and candidate[2] >= min_score
        ][:3]
        for query_index, min_score in enumerate(MIN_SCORES)
    ]
    assert list(zip(*accumulator.found())) == sum(expected, [])
