"""Embedding and tokenizer operators against plain versions of what they compute."""

import collections
import hashlib
import os

import numpy as np
import pytest

from meshpulse.llm import token_alignment, vector_duplicates, whitening

VECTORS = "vec_id long, embedding array<float>, label int, n_links string, row_key string"


def vector_rows(vectors, labels):
    return [(i, None if v is None else [None if x is None else float(x) for x in v], label, "n", "k") for i, (v, label) in enumerate(zip(vectors, labels))]


def near_vectors(seed, groups=30, size=12, width=24):
    """Groups of vectors around the threshold of 0.98, and one group of many close ones."""
    chance = np.random.default_rng(seed)
    centres = chance.normal(size=(groups, width))
    near = [c + chance.normal(size=width) * chance.choice([0.05, 0.12, 0.16]) for c in centres for _ in range(size)]
    return near + [centres[0] + chance.normal(size=width) * 0.02 for _ in range(80)]


def plain_links(vectors, labels):
    """Partners of each usable vector, and the smallest position it is connected with."""
    usable = [v is not None and label is not None and None not in v and np.isfinite(np.array(v, float)).all() and np.any(v) for v, label in zip(vectors, labels)]
    partners, first = [0] * len(vectors), list(range(len(vectors)))
    pairs = []
    for i in range(len(vectors)):
        for j in range(i):
            if usable[i] and usable[j] and labels[i] == labels[j] and len(vectors[i]) == len(vectors[j]):
                a, b = (np.float32(vectors[k]).astype(float) for k in (i, j))
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98:
                    pairs.append((i, j))
                    partners[i] += 1
                    partners[j] += 1
    changed = True
    while changed:
        changed = False
        for i, j in pairs:
            low = min(first[i], first[j])
            changed |= first[i] != first[j]
            first[i] = first[j] = low
    return partners, first


@pytest.mark.parametrize("block", [2_000, 30])
def test_near_duplicate_vectors_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK", block)
    vectors = near_vectors(block)
    labels = [i % 7 % 2 for i in range(len(vectors))]
    odd = [None, [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [0.0] * 23, [], vectors[0], vectors[0], vectors[0], [2.0, 2.0], [1.0, 1.0], [7.0], [1.0]]
    vectors, labels = vectors + odd, labels + [0] * 8 + [None] + [0] * 4
    found = vector_duplicates.near_duplicate_vectors(spark.createDataFrame(vector_rows(vectors, labels), VECTORS)).collect()
    partners, first = plain_links(vectors, labels)
    assert {tuple(r) for r in found} == {(i, n, c, i == c) for i, (n, c) in enumerate(zip(partners, first))}


def test_repeated_and_missing_vector_ids(spark):
    rows = [(5, [1.0, 0.0], 1), (5, [1.0, 0.0], 1), (None, [1.0, 0.01], 1), (None, [0.0, 1.0], 1), (5, [-1.0, 0.0], 1)]
    found = vector_duplicates.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    expected = [(5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False), (None, 0, None, True), (5, 0, 5, True)]
    assert collections.Counter(map(tuple, found.collect())) == collections.Counter(expected)
    assert vector_duplicates.near_duplicate_vectors(found.selectExpr("vec_id", "array(1.0) embedding", "1 label").limit(0)).count() == 0


@pytest.mark.parametrize("spectrum", [[9, 4, 1, 0], [5, 5, 2, 2, 2], [1] * 6, [1e6, 1, 1e-3], np.linspace(1, 2, 40)])
def test_principal_components_are_eigenvectors(spectrum):
    n = len(spectrum)
    turned, _ = np.linalg.qr(np.random.default_rng(n).normal(size=(n, n)))
    matrix = turned @ np.diag(np.array(spectrum, float)) @ turned.T
    values, vectors = whitening.principal_components((matrix + matrix.T) / 2, 4)
    assert np.allclose(values, [v for v in sorted(spectrum, reverse=True)[:4] if v > 0], rtol=1e-9)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * max(spectrum))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitening_matches_direct_computation(spark):
    chance = np.random.default_rng(3)
    good = np.float32(chance.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1] + 0.3)
    vectors = [*good, *good[:40], None, [None] * 6, [float("nan")] * 6, [1.0, 2.0], []]
    found = whitening.whiten(spark.createDataFrame(vector_rows(vectors, [None] * len(vectors)), VECTORS)).toPandas()
    x = np.floor(256 * good.astype(float)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    apart = (distinct - total / n)
    values, turned = np.linalg.eigh(apart.T @ apart / n)
    assert len(found) == 4 * 340 and set(found.n) == {n} and found.identity_error.max() < 1e-9
    for component, part in found.groupby("component"):
        part = part.sort_values("vec_id")
        rows = np.concatenate([x, x[:40]])
        direct = (rows - total / n) @ turned[:, -component] / np.sqrt(values[-component])
        assert min(np.abs(part.whitened - direct).max(), np.abs(part.whitened + direct).max()) < 1e-9
        assert part.deviation.tolist() == ((n * rows - total) ** 2).sum(axis=1).tolist()
        assert np.allclose(part.explained, values[-component] / values.sum(), rtol=1e-9)


def test_whitening_without_variance(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(one).count() == 0
    assert whitening.whiten(one.limit(0)).count() == 0


TEXTS = [
    None, "", " ", "\n", "one", "one two", " two  spaces\n\n  and lines ", "don't we'll 12345 x=y;", "é ▁ under", "é 😀 \U0010ffff naïve Übergröße", "<|endoftext|> <s> </s>",
    "tab\tand\x1cseparators \x85 here", "中文 文本 и русский текст", "x" * 5_000, "many words here " * 3_000, "a\n b", "a \n\n  b", "one two",
]


def plain_alignment(text, a_tokenizer, b_tokenizer, a_bytes, b_bytes):
    """Token counts, groups and links from two lists of ends."""
    if not text:
        return None
    a, b = a_tokenizer.encode(" " + text, add_special_tokens=False).ids, b_tokenizer.encode(text)
    if not b"".join(a_bytes[i] for i in a) == (" " + text).encode() == b"".join(b_bytes[i] for i in b):
        return None
    spans = []
    for ids, names in ((a, a_bytes), (b, b_bytes)):
        ends = np.cumsum([len(names[i]) for i in ids]).tolist()
        spans.append(list(zip([0, *ends], ends, ids)))
    cuts = sorted({end for _, end, _ in spans[0]} & {end for _, end, _ in spans[1]})
    links, groups, at = [], [[[], []] for _ in cuts], [0, 0]
    for nth, cut in enumerate(cuts):
        for side in (0, 1):
            while at[side] < len(spans[side]) and spans[side][at[side]][1] <= cut:
                groups[nth][side].append(spans[side][at[side]])
                at[side] += 1
        links += [(x[2], y[2]) for x in groups[nth][0] for y in groups[nth][1] if x[0] < y[1] and y[0] < x[1]]
    written = ";".join("|".join(",".join(str(t[2]) for t in side) for side in group) for group in groups)
    return len(a), len(b), len(groups), links, hashlib.sha256(written.encode()).hexdigest()


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT, 40])
def test_alignment_matches_spans(spark, monkeypatch, frequent):
    import sentencepiece
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a_tokenizer, b_tokenizer, words = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1]), token_alignment.TokenPairs(*files)
    a_tokenizer.encode_special_tokens = True
    plain = [plain_alignment(t, a_tokenizer, b_tokenizer, words.a_bytes, words.b_bytes) for t in TEXTS]
    counts = collections.Counter(link for p in plain if p for link in p[3])
    highest = collections.defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    expected = [
        (i, *p[:3], len(p[3]), sum(counts[l] == highest[l[1]] for l in p[3]), sum(counts[l] for l in p[3]), p[4]) if p else (i, 0, 0, 0, 0, 0, 0, "")
        for i, p in enumerate(plain)
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row_key string")
    found = token_alignment.alignment_report(docs, *files)
    assert sorted(map(tuple, found.collect())) == expected
    assert sum(p is None for p in plain) >= 3
    repeated = docs.selectExpr("CAST(NULL AS LONG) doc_id", "text")
    assert token_alignment.alignment_report(repeated, *files).where("doc_id IS NULL").count() == len(TEXTS)
    assert token_alignment.alignment_report(docs.limit(0), *files).count() == 0
