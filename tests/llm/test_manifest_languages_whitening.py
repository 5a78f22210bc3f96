"""Whitening, Merkle proofs and language mixtures against plain versions.

All rows are made up for the tests.
"""

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from routegrid.llm import language_mix, merkle_manifest, whitening

VECTORS = "vec_id long, embedding array<float>, label int"
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, root string"


def _plain_whitening(vectors, count):
    x = np.floor(1024 * np.array(vectors, dtype=np.float64)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    return ((n * x - sums) ** 2).sum(axis=1), centred @ directions[:, :count] / np.sqrt(values[:count]), values[:count] / values.sum()


@pytest.mark.parametrize(("size", "spread"), [(40, 0.0), (40, 1.0), (5, 1.0)])
def test_whitening_matches_a_full_eigendecomposition(spark, size, spread):
    random = np.random.default_rng(size)
    scales = 1 + spread * random.random(size)
    vectors = (random.standard_normal((300, size)) * scales).astype(np.float32)
    odd = [(900, None, 1), (901, [float("nan")] * size, 1), (902, [None] * size, 1), (903, [1.0], 1), (904, [float("inf")] * size, 1)]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + odd + [(None, vectors[0].tolist(), 0)]
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS)).toPandas()
    count = min(size, whitening.COMPONENTS)
    deviation, white, explained = _plain_whitening([*vectors, vectors[0]], count)
    assert len(got) == 301 * count and got.vec_id.isna().sum() == count and (got.n == 301).all()
    assert got.identity_error.max() < 1e-9
    got = got.dropna(subset="vec_id").sort_values(["vec_id", "component"])
    assert got.deviation.tolist() == np.repeat(deviation[:-1], count).tolist()
    found = got.whitened.to_numpy().reshape(-1, count)
    signs = np.sign((found * white[:-1]).sum(axis=0))
    assert np.allclose(found, white[:-1] * signs, atol=1e-8)
    assert np.allclose(got.explained.to_numpy().reshape(-1, count), explained, rtol=1e-9)


def test_whitening_without_differences_or_vectors(spark):
    for rows in ([], [(1, None, 0)], [(1, [], 0)], [(1, [1.0, 2.0], 0)], [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)]):
        assert whitening.whiten(spark.createDataFrame(rows, VECTORS)).count() == 0
    line = [(i, [float(i), 2.0 * i, 0.0], 0) for i in range(6)]
    assert {r.component for r in whitening.whiten(spark.createDataFrame(line, VECTORS)).collect()} == {1}


def test_whitening_keeps_deviations_exact_or_null(spark):
    far = [(1, [3e38, 0.0], 0), (2, [-3e38, 1.0], 0), (3, [0.0, 1.0], 0), (4, [1e5, 1.0], 0)]
    got = whitening.whiten(spark.createDataFrame(far, VECTORS)).where("component = 1").collect()
    assert {r.vec_id: r.deviation is None for r in got} == {1: True, 2: True, 3: False, 4: False}


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _plain_path(nodes, at):
    siblings = []
    while len(nodes) > 1:
        first = at // 8 * 8
        siblings.append((nodes[first:at], nodes[at + 1 : first + 8]))
        nodes = [_digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        at //= 8
    return nodes[0], siblings


def _plain_proofs(docs):
    def leaf(doc, text):
        doc_id, _, lang, source, n_chars, _ = doc
        return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])

    def lower(text):
        return text and "".join(c.lower() if c.isascii() else c for c in text)

    langs = sorted({d[2] for d in docs}, key=lambda v: (v is not None, (v or "").encode()))
    trees = [sorted((d for d in docs if d[2] == v), key=lambda d: (d[0] is not None, d[0] or 0, leaf(d, d[1]))) for v in langs]
    leaves = [[leaf(d, d[1]) for d in tree] for tree in trees]
    subroots = [_plain_path(tree, 0)[0] for tree in leaves]
    for t, tree in enumerate(trees):
        for i, doc in enumerate(tree):
            root, upper = _plain_path(subroots, t)
            path = _plain_path(leaves[t], i)[1] + upper
            tampered = doc[0] is not None and zlib.crc32(str(doc[0]).encode()) % 3 == 0
            node = leaf(doc, lower(doc[1])) if tampered else leaves[t][i]
            for before, after in path:
                node = _digest(*before, node, *after)
            proof = _digest(*[s for before, after in path for s in before + after])
            yield doc[0], leaves[t][i], subroots[t], root, proof, node, node == root


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 9, "": 8, "é": 1, "z": 3}, {"en": 1100, "de": 513, None: 64}, {f"l{i}": 1 for i in range(70)}])
def test_proofs_match_a_plain_tree(spark, sizes):
    random.seed(len(sizes))
    docs = [
        (len(sizes) * i + k, random.choice([None, "", "Ä b C", "tout en minuscules", f"Text {i}"]), lang, random.choice([None, "s"]), i, "x")
        for k, (lang, n) in enumerate(sizes.items())
        for i in range(n)
    ]
    docs += [docs[0], (None, "No Id", docs[0][2], None, None, None)]
    random.shuffle(docs)
    got = merkle_manifest.verify_documents(spark.createDataFrame(docs, DOCUMENTS)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, _plain_proofs(docs)))


def test_versions_copy_ancestors_only(spark):
    docs = spark.createDataFrame([(i, f"Text {i}", "en", "s", i, None) for i in range(600)], DOCUMENTS)
    made = merkle_manifest.build_manifest(docs, F.col("doc_id") == 5, {"text": F.lit("changed")}).collect()
    for r in made:
        assert len(r.version) == 5  # the leaf, three levels of its block, and one above
        assert (r.version[-1] == r.root) == (r.doc_id != 5)


def test_no_documents_no_proofs(spark):
    assert merkle_manifest.verify_documents(spark.createDataFrame([], DOCUMENTS)).count() == 0


#: Syllables of three invented languages.
SYLLABLES = {"aa": ["ba", "lo", "mi", "ren", "ta"], "bb": ["schu", "krü", "eng", "ört"], "cc": ["дом", "ли", "вет", "на"]}


def _sentence(lang, words):
    return " ".join("".join(random.choices(SYLLABLES[lang], k=random.randint(1, 4))) for _ in range(words)).capitalize() + "."


def test_languages_of_held_out_and_mixed_texts(spark):
    random.seed(2)
    rows = [(i, _sentence(lang, random.randint(8, 60)), lang) for i, lang in enumerate(random.choices(list(SYLLABLES), k=400))]
    mixed = {1000: ("aa", "bb"), 1001: ("cc", "aa"), 1002: ("bb", "cc")}
    rows += [(i, f"{_sentence(a, 90)} {_sentence(b, 30)}", None) for i, (a, b) in mixed.items()]
    rows += [(2000, None, "aa"), (2001, "", "aa"), (2002, "12 !? €", "bb"), (None, _sentence("aa", 30), "aa"), (2003, "ไทย", None)]
    got = language_mix.languages_by_document(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: r for r in got}
    for doc_id, _, lang in rows[:400]:
        assert found[doc_id].held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert found[doc_id].lang_pred == lang
    for doc_id, langs in mixed.items():
        shares = {s.lang: s.share for s in found[doc_id].languages}
        assert set(shares) == set(langs) and abs(shares[langs[0]] - 0.75) < 0.1
        assert found[doc_id].score == max(shares.values())
    for doc_id in (2000, 2001, 2002):
        assert (found[doc_id].lang_pred, found[doc_id].score, found[doc_id].languages) == ("und", 0.0, [])
    assert found[None].lang_pred == "aa" and not found[None].held_out and found[2003].lang_pred in SYLLABLES


def test_languages_without_anything_to_learn(spark):
    docs = "doc_id long, text string, lang string"
    assert language_mix.languages_by_document(spark.createDataFrame([], docs)).count() == 0
    assert language_mix.languages_by_document(spark.createDataFrame([(1, "word", None)], docs)).first().lang_pred == "und"


def test_long_texts_are_counted_in_pieces(monkeypatch):
    random.seed(4)
    text = " " + " ".join(_sentence(random.choice(list(SYLLABLES)), 20) for _ in range(30)) + " "
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    offsets = np.array([0, len(data)])
    _, bucket, count = language_mix.trigram_counts(data, offsets)
    for size in (7, 50, 1000, len(text) - 2, len(text) - 1):
        monkeypatch.setattr(language_mix, "CHUNK_BYTES", size)
        _, again, counted = language_mix.trigram_counts(data, offsets)
        assert again.tolist() == bucket.tolist() and counted.tolist() == count.tolist()
