"""Trees, proofs and folded roots equal those of a plain tree over sorted rows."""

import hashlib
import zlib

import pytest

from sparkbooks.llm import merkle


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str], fanout: int = 2) -> list[list[str]]:
    """All levels, from the leaves to the root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha(*below[i : i + fanout]) for i in range(0, len(below), fanout)])
    return levels


def plain_path(levels: list[list[str]], i: int, fanout: int = 2) -> list[tuple[list[str], list[str]]]:
    """Left and right siblings per level."""
    path = []
    for nodes in levels[:-1]:
        start = i - i % fanout
        path.append((nodes[start:i], nodes[i + 1 : start + fanout]))
        i //= fanout
    return path


def plain_proofs(rows: list[tuple], fanout: int = 2) -> set[tuple]:
    """Expected rows for (group, id, leaf, changed)."""
    groups = sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([r[2] for r in sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))], fanout) for g in groups}
    over = plain_tree([trees[g][-1][0] for g in groups], fanout)
    out = set()
    for g, group in enumerate(groups):
        mine = sorted((r for r in rows if r[0] == group), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        for i, (_, doc_id, leaf, changed) in enumerate(mine):
            path = plain_path(trees[group], i, fanout) + plain_path(over, g, fanout)
            value = changed or leaf
            for left, right in path:
                value = sha(*left, value, *right)
            proof = sha(*(s for left, right in path for s in left + right))
            out.add((doc_id, leaf, trees[group][-1][0], over[-1][0], proof, value))
    return out


@pytest.mark.parametrize("fanout, levels", [(2, 12), (2, 1), (2, 2), (3, 1)])
def test_equals_a_plain_tree(spark, fanout, levels):
    sizes = {"en": 21, "de": 8, None: 5, "": 1, "é": 2, "z": 3}
    rows = [(g, i * 3, sha(str((g, i))), sha("new", str(i)) if i % 4 == 0 else None) for g, n in sizes.items() for i in range(n)]
    rows += [("de", None, sha("no id"), None)]
    table = spark.createDataFrame(rows, "lang string, doc_id long, leaf string, changed string").repartition(3)
    got = merkle.prove(spark, table, fanout=fanout, levels=levels).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == plain_proofs(rows, fanout)


def test_repeated_rows_and_empty_table(spark):
    schema = "lang string, doc_id long, leaf string, changed string"
    rows = [("en", 1, sha("a"), None)] * 5
    got = merkle.prove(spark, spark.createDataFrame(rows, schema), levels=1).collect()
    assert len(got) == 5 and {r.folded_root for r in got} == {r.root for r in got}
    assert merkle.prove(spark, spark.createDataFrame([], schema)).count() == 0


def test_documents(spark, tmp_path):
    #: Odd documents made up for the test.
    rows = [(i, None if i % 5 == 0 else f"té xt {i}" * (i % 3), ["en", "de", None][i % 3], "web" if i % 2 else None, None if i % 4 == 0 else i) for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")

    def leaf(*values):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    leaves = [
        (lang, i, leaf(i, source, lang, n, text), leaf(i, source, lang, None if n is None else n + 1, text) if zlib.crc32(str(i).encode()) % 7 == 0 else None)
        for i, text, lang, source, n in rows
    ]
    got = merkle.document_proofs(spark, str(tmp_path)).collect()
    assert {tuple(r)[:-1] for r in got} == plain_proofs(leaves)
    assert all(r.verified == (r.folded_root == r.root) for r in got) and {r.verified for r in got} == {True, False}
