"""Manifest proofs against a plain Merkle tree, on small rows made up for the test."""

import hashlib

import pytest

from eyeledger.llm.manifest import verify

SCHEMA = "doc_id long, lang string, n long, text string, now long, tree string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes):
    """The root, and for each leaf the siblings as (is on the left, digest)."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places):
            path.append((at % 2 == 1, "".join(nodes[(at ^ 1) : (at ^ 1) + 1])))
        nodes, places = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], [p // 2 for p in places]
    return nodes[0], paths


def fold(node, path):
    for left, sibling in path:
        node = h(sibling, node) if left else h(node, sibling)
    return node


def plain_proofs(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    built = {}
    for group in order:
        own = sorted(groups[group], key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:4])))
        built[group] = (own, *plain_tree([leaf(*r[:4]) for r in own]))
    root, tops = plain_tree([built[g][1] for g in order])
    found = []
    for group, top in zip(order, tops):
        own, subroot, paths = built[group]
        for row, path in zip(own, paths):
            present = (*row[:2], row[4], row[3])
            folded = fold(leaf(*present), path + top)
            found.append((row[0], leaf(*row[:4]), subroot, root, h(*[s for _, s in path + top]), folded, folded == root))
    return found


def proofs(rows):
    found = verify(rows, "doc_id", "lang", ["doc_id", "lang", "n", "text"], {"n": "now"})
    return sorted((tuple(r) for r in found.drop("copied_nodes").collect()), key=str)


@pytest.mark.parametrize("count", [1, 2, 1025, 2500])
def test_proofs_equal_those_of_a_plain_tree(spark, count):
    languages = [None, "é", "a", "b", "a", "a"]
    rows = [(7 * i - 40, languages[i % 6], i if i % 5 else None, (None, "", "żó\n", "x" * i)[i % 4], None, "clash") for i in range(count)]
    rows = [(*r[:4], r[2] and r[2] + (r[0] % 3 == 0), r[5]) for r in rows]
    if count > 2:
        rows += [rows[3], (None, "a", 1, "no key", 1, None)]
    assert proofs(spark.createDataFrame(rows, SCHEMA).repartition(5)) == sorted(plain_proofs(rows), key=str)


def test_a_version_copies_the_changed_path_alone(spark):
    rows = [(i, "a", i, "t", i + (i == 9), None) for i in range(64)]
    found = {r["doc_id"]: r for r in verify(spark.createDataFrame(rows, SCHEMA), "doc_id", "lang", ["doc_id", "n"], {"n": "now"}).collect()}
    assert len(found[9]["copied_nodes"]) == 7 and not found[9]["verified"]
    assert all(r["verified"] for key, r in found.items() if key != 9)


def test_an_empty_table_has_no_proofs(spark):
    assert proofs(spark.createDataFrame([], SCHEMA)) == []
