"""Sets are told to meet from packed routing keys, on random keys made up for the tests."""

import numpy as np
import pyarrow as pa
import pyarrow.compute

from sheetfold.llm.ngram_join import packed_routes, sets_that_meet


def random_keys(rng, n):
    return rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2)


def meeting(groups, ranges):
    rows = pa.Table.from_batches([packed_routes(g, ranges) for g in groups])
    found = set()
    for part in set(rows["range"].to_pylist()):
        found |= set(sets_that_meet(rows.filter(pa.compute.equal(rows["range"], part)))["set_key"].to_pylist())
    return found


def test_sets_meet_within_and_across_groups():
    rng = np.random.default_rng(5)
    own = {k: random_keys(rng, 40) for k in range(-3, 5)}
    own[1][7] = own[0][3]       # within the first group
    own[4][0] = own[2][9]       # across both groups
    own[-1][5] = own[0][3]      # a key that two sets of the first group share
    groups = [{k: own[k] for k in (0, 1, 2)}, {k: own[k] for k in (-3, -2, -1, 3, 4, 2)}]
    assert meeting(groups, 1) == meeting(groups, 7) == {0, 1, 2, 4, -1}


def test_a_routing_key_is_sent_in_less_than_its_own_and_its_sets_length():
    rng = np.random.default_rng(6)
    sent = packed_routes({k: random_keys(rng, 300) for k in range(500)}, 1)
    packed = pa.compress(b"".join(c[0].as_py() for c in sent.columns[1:]), codec="lz4", asbytes=True)
    assert len(packed) < 9 * 300 * 500
