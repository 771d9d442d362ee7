"""Merkle manifests against a tree built in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

import pandas as pd
import pytest
from pyspark.sql import functions as F

from redeemscope.llm import merkle


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def sized(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each leaf what stands left and right of it on every level."""
    proofs, level, places = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for proof, place in zip(proofs, places, strict=True):
            first = place - place % 3
            proof.append(("".join(level[first:place]), "".join(level[place + 1 : first + 3])))
        level = [digest(*level[i : i + 3]) for i in range(0, len(level), 3)]
        places = [place // 3 for place in places]
    return level[0], proofs


@pytest.fixture
def rows():
    """A large group, small ones, one without a name, null and repeated keys and
    repeated rows; one column is named like a result."""
    rng = random.Random(7)
    found = [(i, "big" if rng.random() < 0.6 else f"s{rng.randrange(12)}", f"té{i}", "x") for i in range(400)]
    found += [(5000, None, None, "x"), (5001, None, "", None), (None, "big", "no key", "x"), (7, "big", "again", "x")]
    return [*found, found[3], found[3], found[3]]


def test_proofs_match_a_plain_tree(spark, rows):
    df = spark.createDataFrame(rows, "id long, grp string, text string, leaf string").repartition(7)
    leaf = merkle.row_digest(F.col("id"), F.col("grp"), F.col("text"))
    changed = F.when(F.col("id") % 2 == 0, F.lit("changed")).otherwise(F.col("text"))
    claimed = merkle.row_digest(F.col("id"), F.col("grp"), changed)
    # Small blocks, so that several rounds are exchanged.
    got = merkle.prove_rows(df, "id", "grp", leaf, claimed, block_levels=2).collect()

    groups: dict = {}
    for key, group, text, _ in rows:
        claimed = "changed" if key is not None and key % 2 == 0 else text
        entry = (key, digest(*map(sized, (key, group, text))), digest(*map(sized, (key, group, claimed))))
        groups.setdefault(group, []).append(entry)
    order = sorted(groups, key=lambda name: (name is not None, name or ""))
    trees = {}
    for name in order:
        groups[name].sort(key=lambda entry: (entry[0] is not None, entry[0] or 0, entry[1]))
        trees[name] = plain_tree([entry[1] for entry in groups[name]])
    root, tops = plain_tree([trees[name][0] for name in order])
    want = []
    for name, top in zip(order, tops, strict=True):
        subroot, proofs = trees[name]
        for (key, own, folded), proof in zip(groups[name], proofs, strict=True):
            for left, right in (*proof, *top):
                folded = digest(left, folded, right)
            proof_digest = digest(*(left + right for left, right in (*proof, *top)))
            want.append((key, own, subroot, root, proof_digest, folded, folded == root))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert not all(row["verified"] for row in got)


def test_unchanged_rows_are_folded_too():
    """An unchanged row does not lead to the root if its proof is wrong."""
    leaves = [digest(name) for name in "abc"]
    rows = pd.DataFrame({"key": [1, 2, 3], "leaf": leaves, "claimed": leaves, "position": [0, 1, 2], "total": 3})
    subroot, beside = digest(*leaves), digest("beside")
    root = digest(subroot, beside)
    for right, verified in ((beside, True), (digest("other"), False)):
        way = pd.DataFrame({"subroot": [subroot], "root": [root], "proof": [[{"left": "", "right": right}]]})
        found = merkle._prove_block(rows, way, 1)
        assert found["folded_root"].tolist() == [digest(subroot, right)] * 3
        assert (found["folded_root"] == found["root"]).tolist() == [verified] * 3


def test_single_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "a")], "id long, grp string")
    leaf = merkle.row_digest(F.col("id"))
    row = merkle.prove_rows(df, "id", "grp", leaf).first()
    assert row["leaf"] == row["subroot"] == row["root"] == digest("1:1")
    assert row["proof_sha256"] == digest("") and row["verified"]
    assert merkle.prove_rows(df.limit(0), "id", "grp", leaf).count() == 0


def test_field_borders_count():
    assert sized("1") + sized("23") != sized("12") + sized("3")
