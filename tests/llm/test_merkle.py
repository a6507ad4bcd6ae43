"""The manifest against a plain version that hashes whole trees."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from shelfwise.llm import merkle


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree, and for each node the siblings left and right of it, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, at):
            run = place // 8 * 8
            path.append(("".join(nodes[run:place]), "".join(nodes[place + 1 : run + 8])))
        at = [place // 8 for place in at]
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def plain_proofs(rows: list[tuple]) -> Counter:
    trees = defaultdict(list)
    for tree, key, leaf, replacement in rows:
        trees[tree].append((key is not None, key or 0, leaf, replacement))
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    built = [(sorted(trees[name]), *plain_tree([r[2] for r in sorted(trees[name])])) for name in names]
    root, tops = plain_tree([top for _, top, _ in built])
    out = Counter()
    for name, (leaves, top, paths), above in zip(names, built, tops):
        for (known, key, leaf, replacement), path in zip(leaves, paths):
            folded = replacement
            for left, right in path + above:
                folded = digest(left + folded + right)
            proof = digest("".join(a + b for a, b in path + above))
            out[(name, key if known else None, leaf, replacement, top, root, proof, folded)] += 1
    return out


def test_proofs_match_whole_trees(spark):
    """Trees of one leaf, of one block and of several blocks, the last of them with one leaf."""
    sizes = {"é": 1, "z": 9, None: 70, "en": 2 * merkle.BLOCK + 1, "": 8}
    rows = [(t, i, digest(f"{t}{i}"), digest(f"{t}{i // 2}")) for t, n in sizes.items() for i in range(n)]
    rows += [("z", None, digest("no key"), digest("x")), ("z", 3, digest("z3"), digest("z3"))]
    leaves = spark.createDataFrame(rows, "tree string, key long, digest string, replacement string")
    assert Counter(map(tuple, merkle.prove(leaves).collect())) == plain_proofs(rows)
    assert merkle.prove(leaves.limit(0)).count() == 0


def test_leaves_tell_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("a", "b"), ("ab", ""), ("ab", None), (None, "ab"), ("é", "-")], "x string, y string")
    leaves = [r[0] for r in rows.select(merkle.leaf([F.col("x"), F.col("y")])).collect()]
    assert leaves == list(map(digest, ["1:a1:b", "2:ab0:", "2:ab-", "-2:ab", "2:é1:-"]))
