"""Merkle manifests against a plain in-memory tree, on rows made up here."""

import hashlib

import pytest

from sheetfold.llm.merkle import build_manifest, check_rows
from sheetfold.session import fresh_path

COLUMNS = ["doc_id", "source", "text"]
DOCS = "doc_id long, source string, text string, node string, tree long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def folded(nodes, at=None, changed=None):
    """The top of the tree over ``nodes``, the siblings of node ``at``, and the top if that node is ``changed``."""
    siblings = []
    while len(nodes) > 1:
        if at is not None:
            first = at - at % 16
            run = nodes[first:first + 16]
            siblings += run[:at - first] + run[at - first + 1:]
            changed = sha("".join(run[:at - first] + [changed] + run[at - first + 1:]))
            at //= 16
        nodes = [sha("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0], siblings, changed


@pytest.fixture(scope="module")
def rows():
    """A source of 600 documents, two of one, one of 17, and one without a name."""
    sizes = {"hot": 600, "ä": 1, "-": 1, "b": 17, None: 3}
    out = [(7 * k + n, source, None if k % 5 == 1 else "Text é " * (k % 4), "x", 1)
           for n, (source, size) in enumerate(sizes.items()) for k in range(size)]
    return out[::-1]


def test_proofs_equal_those_of_a_plain_tree(spark, rows):
    path = fresh_path(spark, "manifest")
    build_manifest(spark.createDataFrame(rows, DOCS).repartition(5), path, COLUMNS, "doc_id", "source")
    # Changed, missing and added rows in the copy.
    copy = [(r[0], r[1], "Other", "y", 2) if r[0] % 10 == 3 else r for r in rows if r[0] % 11] + [(-1, "b", "new", "", 0)]
    got = check_rows(spark.createDataFrame(copy, DOCS), path).collect()

    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = {s: sorted(r for r in rows if r[1] == s) if s != "hot" else sorted((r for r in rows if r[1] == s), key=lambda r: r[0])
              for s in sources}
    leaves = {s: [leaf(r) for r in g] for s, g in groups.items()}
    tops = [folded(leaves[s])[0] for s in sources]
    root = folded(tops)[0]
    claimed = {(r[0], r[1]): leaf(r) for r in copy}
    expected = set()
    for n, s in enumerate(sources):
        for k, r in enumerate(groups[s]):
            own = claimed.get((r[0], s))
            _, low, top = folded(leaves[s], k, own or "")
            _, high, result = folded(tops, n, top)
            expected.add((r[0], leaves[s][k], tops[n], root, "".join(low + high), result if own else None,
                          own == leaves[s][k]))
    assert {(r.key, r.leaf, r.subroot, r.root, "".join(p.siblings for p in r.proof), r.folded_root, r.verified)
            for r in got} == expected
    assert len(got) == len(rows)


def test_repeated_and_missing_keys(spark):
    repeated = [(1, "s", "a", "", 0), (1, "s", "b", "", 0), (1, "s", "b", "", 0), (None, "s", "c", "", 0)]
    path = fresh_path(spark, "manifest")
    docs = spark.createDataFrame(repeated, DOCS)
    build_manifest(docs, path, COLUMNS, "doc_id", "source")
    got = check_rows(docs, path).collect()
    assert len(got) == 4 and all(r.verified for r in got)
    assert [r.key for r in check_rows(docs.where("text <> 'a'"), path).where("not verified").collect()] == [1]


def test_a_table_without_rows_has_no_root(spark):
    path = fresh_path(spark, "manifest")
    docs = spark.createDataFrame([], DOCS)
    build_manifest(docs, path, COLUMNS, "doc_id", "source")
    assert check_rows(docs, path).collect() == []
