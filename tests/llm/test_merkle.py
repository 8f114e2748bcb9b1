"""Hash trees against a plain version that builds each level as a list."""

import hashlib

import pytest
from pyspark.sql import functions as F

from martkit.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes, fanout):
    """The root, and each leaf's siblings left and right of it per level."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            run, slot = nodes[at[i] // fanout * fanout:][:fanout], at[i] % fanout
            path.append(("".join(run[:slot]), "".join(run[slot + 1:])))
        nodes = [digest(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        at = [a // fanout for a in at]
    return nodes[0], paths


@pytest.mark.parametrize(("fanout", "block"), [(2, 8), (2, 1024), (3, 9)])
def test_manifest_matches_a_plain_tree(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(merkle, "BLOCK", block)
    sizes = {None: 1, "a": 130, "b": 2, "é": 27, "z": 1, "": 9}
    rows = [(g, None if i == 3 else i // 2 * 2, f"x{i // 2}") for g, n in sizes.items() for i in range(n)]  # repeated rows too
    df = spark.createDataFrame(rows, "g string, k long, Root string").withColumn("leaf", merkle.record_digest("g", "k", "Root"))
    groups = {}
    for g, k, x in rows:
        groups.setdefault(g, []).append((k is not None, k or 0, digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (g, k, x)])))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf for *_, leaf in sorted(groups[g])], fanout) for g in order]
    root, above = plain_tree([top for top, _ in trees], fanout)
    expected = sorted((g or "", leaf, top, root, path + up) for g, (top, paths), up in zip(order, trees, above, strict=True)
                      for (*_, leaf), path in zip(sorted(groups[g]), paths, strict=True))

    found = merkle.build_manifest(df, "g", "k", fanout=fanout)
    assert found.columns == ["g", "k", "leaf", "path", "subroot", "root"]
    checked = found.withColumns({"folded": merkle.fold("leaf"), "other": merkle.fold(F.sha2("leaf", 256)),
                                 "proof": merkle.proof_digest()}).collect()
    assert sorted((r.g or "", r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) for r in checked) == expected
    assert all(r.folded == r.root != r.other and r.proof == digest(*[a + b for a, b in r.path]) for r in checked)


def test_a_lone_leaf_is_the_root_and_an_empty_table_stays_empty(spark):
    df = spark.createDataFrame([(None, 1, "abc")], "g string, k long, leaf string")
    row = merkle.build_manifest(df, "g", "k").first()
    assert (row.root, row.subroot, row.path) == ("abc", "abc", [])
    assert merkle.build_manifest(df.where("false"), "g", "k").count() == 0
