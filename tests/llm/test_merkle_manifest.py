"""The manifest against a plain recursive hash tree built anew for every altered row."""

from __future__ import annotations

import hashlib
import zlib

from tramline.llm import merkle_manifest as mm

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string"


def _h(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    parts = []
    for value in row:
        raw = None if value is None else str(value)
        parts.append("-" if raw is None else f"{len(raw.encode())}:{raw}")
    return _h(parts)


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_h(nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def _siblings(nodes, at):
    found = []
    while len(nodes) > 1:
        pair = nodes[at // 2 * 2:at // 2 * 2 + 2]
        found += [pair[1 - at % 2]] if len(pair) == 2 else []
        nodes, at = [_h(nodes[i:i + 2]) for i in range(0, len(nodes), 2)], at // 2
    return found


def brute_force(rows):
    """doc_id -> the columns of the manifest; rows are (doc_id, text, lang, source, n_chars)."""
    fields = {r[0]: (r[0], r[3], r[2], r[4], r[1]) for r in rows}
    groups = {}
    for r in sorted(rows):
        groups.setdefault("" if r[2] is None else "=" + r[2], []).append(r[0])
    order = sorted(groups, key=str.encode)
    leaves = {k: _leaf(v) for k, v in fields.items()}

    def tops(changed):
        return [_root([changed.get(k, leaves[k]) for k in groups[g]]) for g in order]

    out = {}
    for g in order:
        for i, k in enumerate(groups[g]):
            proof = _siblings([leaves[x] for x in groups[g]], i) + _siblings(tops({}), order.index(g))
            doc_id, source, lang, n_chars, text = fields[k]
            longer = None if n_chars is None else n_chars + 1
            hit = zlib.crc32(str(k).encode()) % 7 == 0
            version = _root(tops({k: _leaf((doc_id, source, lang, longer, text))} if hit else {}))
            out[k] = (leaves[k], tops({})[order.index(g)], _root(tops({})), _h(proof), version,
                      version == _root(tops({})))
    return out


def test_versions_share_untouched_nodes():
    hashes = [_h([str(i)]) for i in range(19)]
    for n in range(1, 20):
        tree = mm.PersistentTree(hashes[:n])
        assert tree.digests[tree.root] == _root(hashes[:n])
        for i in range(n):
            nodes = len(tree.digests)
            assert tree.digests[tree.replaced(i, "00")] == _root(hashes[:i] + ["00"] + hashes[i + 1:n])
            assert len(tree.digests) - nodes == tree.height + 1
            assert mm.climb(hashes[i], tree.siblings(i)) == tree.digests[tree.root]


def test_equals_trees_built_anew(spark, tmp_path):
    rows = [(i * 3, f"text {i}", "en", f"src{i % 4}", i) for i in range(45)]
    rows += [(1, "", "de", None, None), (4, None, None, "s", 0), (5, "è\n", None, "s", 2), (7, "x" * 200_000, "èn", "", 1)]
    rows += [(2 ** 60 + i, "same", "fr", "s", 4) for i in range(17)]
    (spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(5)
     .write.parquet(f"{tmp_path}/documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in mm.document_manifest(spark, str(tmp_path)).collect()}
    assert got == brute_force(rows)


def test_trees_of_many_blocks(spark, tmp_path):
    rows = [(i, str(i), "en" if i % 50 else "de", "s", 1) for i in range(2500)]
    spark.createDataFrame([(*r, "") for r in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = mm.document_manifest(spark, str(tmp_path)).collect()
    groups = {g: [_leaf((r[0], r[3], r[2], r[4], r[1])) for r in rows if r[2] == g] for g in ("de", "en")}
    tops = [_root(groups["de"]), _root(groups["en"])]
    assert len(got) == 2500 and {r.root for r in got} == {_root(tops)}
    for r in got:
        if r.doc_id in (0, 1, 1024, 1400, 2499):
            g = "en" if r.doc_id % 50 else "de"
            at = groups[g].index(r.leaf)
            assert r.proof_sha256 == _h(_siblings(groups[g], at) + _siblings(tops, g == "en"))
        assert r.verified == (zlib.crc32(str(r.doc_id).encode()) % 7 != 0)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert mm.document_manifest(spark, str(tmp_path)).collect() == []
