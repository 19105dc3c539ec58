"""Operators that run Python on Arrow batches, against plain versions of what they compute."""

import collections
import math
import os
import random
import re
import subprocess
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest

from meshpulse.llm import language_model, near_duplicates, packing, pieces, pii
from meshpulse.llm.components import components

DOCS = "doc_id long, text string, set_id string, row int"
ODD_TEXTS = [None, "", " \n", "one", "ONE", "one two", "two one", "a  b\tc\n", "é ▁ 😀 \U0010ffff <|endoftext|>", "x" * 30_000, "long words " * 9_000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """NULLs, repeated ids, empty and very long texts, and columns named like results."""
    rows = [(i, text, "s", i) for i, text in enumerate(ODD_TEXTS)] + [(None, "one", None, None), (3, "three other words", None, 1), (3, "one", None, 1)]
    return spark.createDataFrame(rows, DOCS)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shingles(text, n):
    words = [w.lower() if w.isascii() else w for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def near_copies(seed, groups=12, size=6):
    """Texts of which some are edited versions of each other, around the threshold."""
    chance = random.Random(seed)
    texts = []
    for _ in range(groups):
        words = [f"w{chance.randrange(5000)}" for _ in range(chance.choice([6, 40, 200]))]
        texts.append(" ".join(words))
        for _ in range(size):
            edited = list(words)
            for _ in range(chance.randrange(1 + len(words) // 40 + 1)):
                edited[chance.randrange(len(words))] = f"e{chance.randrange(5000)}"
            texts.append(" ".join(edited))
            words = edited if chance.random() < 0.3 else words
    return texts


@pytest.mark.parametrize("n, percent, block", [(4, 85, 1_000_000), (5, 80, 1_000_000), (4, 85, 300)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, n, percent, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    texts = near_copies(n * percent + block) + [None, "", "one two", "One TWO"]
    sets = [shingles(t, n) for t in texts]
    smallest = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]):
                a, b = sorted((smallest[i], smallest[j]))
                smallest = [a if s == b else s for s in smallest]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(df, n, percent / 100).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == smallest
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_dropping_near_duplicates_keeps_one_of_each_group(odd_docs):
    kept = near_duplicates.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = collections.Counter(r["text"] for r in kept.collect() if r["doc_id"] is not None)
    assert texts["ONE"] == 0 and texts[None] == texts[""] == texts[" \n"] == 1


def test_near_copies_under_repeated_and_missing_ids(spark):
    a, near_a, b = ("the same words over and over again " * 30 + end for end in ("", "x", "and now " * 40))
    rows = [(1, a), (5, a), (5, b), (5, b), (7, near_a), (None, near_a), (8, None), (8, None)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert collections.Counter(map(tuple, kept.collect())) == collections.Counter([(1, a), (5, b), (8, None), (8, None)])
    # Made-up texts without ids: each is near to one other.
    texts = [" ".join(f"w{i}x{j}" for j in range(40)) + end for i in range(150) for end in ("", " z")]
    unnamed = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    assert near_duplicates.near_duplicates(unnamed).count() == 300
    left = [r["text"].removesuffix(" z") for r in near_duplicates.drop_near_duplicates(unnamed).collect()]
    assert sorted(left) == sorted(texts[::2])


def test_components_match_union(spark):
    chance = random.Random(3)
    links = [(chance.randrange(300), chance.randrange(300)) for _ in range(200)] + [(500, i) for i in range(501, 560)] + [(7, 7), (999, 999)]
    links += [(i, i + 1) for i in range(600, 640)]
    label = {node: node for link in links for node in link}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    df = spark.createDataFrame(links + [(None, 1)], "a long, b long")
    assert {r["node"]: r["component"] for r in components(df).collect()} == label


def rounded(n):
    """The largest number up to ``n`` in 1, 2, 3, 4, 6, 8, 12, ..."""
    steps = [0, 1] + sorted([2**k for k in range(1, 30)] + [3 * 2**k for k in range(30)])
    return max(step for step in steps if step <= n)


@pytest.mark.parametrize("part_bytes", [language_model.PART_BYTES, 700_000])
def test_language_model_counts_and_scores(spark, part_bytes):
    words = [f"w{int(random.Random(i).paretovariate(1))}" for i in range(6000)]
    texts = [" ".join(words[i : i + 30]) + (" The end" if i % 60 else "") for i in range(0, 6000, 30)] + ODD_TEXTS
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = language_model.score_documents(df, df["doc_id"] % 5 == 1, part_bytes).collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)) + [""] for t in texts]
    counts = collections.Counter(w for i, listed in enumerate(tokens) if i % 5 != 1 for w in listed)
    together = collections.Counter(p for i, listed in enumerate(tokens) if i % 5 != 1 for p in zip(["", *listed], listed))
    total = sum(counts.values())
    assert len(rows) == len(texts)
    misread = 0
    for row in rows:
        listed = tokens[row["doc_id"]]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in listed)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(listed), sum(w in counts for w in listed), total)
        score = sum(
            math.log10((rounded(together[a, w]) + 200 * (counts[w] + 1) / (total + len(counts) + 1)) / (counts[a] + 200))
            for a, w in zip(["", *listed], listed)
        )
        # A filter may take an unseen pair for a seen one, which can only raise the score.
        assert score - 1e-6 <= row["score"] < 0
        misread += row["score"] > score + 1e-6
    assert misread < len(rows) / 4


def test_tokens_are_words_and_an_end(monkeypatch):
    hashed, digest = [], language_model.xxhash.xxh64_digest
    monkeypatch.setattr(language_model.xxhash, "xxh64_digest", lambda word: hashed.append(word) or digest(word))
    texts = [*ODD_TEXTS, " a\x0bB\x1cb\u00a0c É \r\n", "\t", "The the THE the"]
    words = [re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode()) for text in texts]
    expected = [digest(word) for listed in words for word in [*(w.lower() for w in listed), b""]]
    tokens, sizes = language_model.token_hashes(pa.array(["left out", *texts]).slice(1))
    assert tokens.tobytes() == b"".join(expected) and sizes.tolist() == [len(listed) + 1 for listed in words]
    assert len(hashed) == len(set(hashed))
    assert [part.tolist() for part in language_model.token_hashes(pa.array([], pa.string()))] == [[], []]


def test_word_pairs_help_on_held_out_texts(spark):
    chance = random.Random(1)
    phrases = [" ".join(f"w{chance.randrange(400)}" for _ in range(4)) for _ in range(100)]
    texts = [" ".join(chance.choice(phrases) for _ in range(20)) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = language_model.score_documents(df, df["doc_id"] % 5 == 1).where("held_out").agg({"score": "sum", "base_score": "sum"}).first()
    assert held["sum(score)"] > 0.7 * held["sum(base_score)"]


@pytest.mark.parametrize("part_bytes", [language_model.PART_BYTES, 700_000])
def test_filter_returns_the_rounded_count(spark, part_bytes):
    grams = [(int(g), 1 + int(g) % 100) for g in np.random.default_rng(0).integers(-(1 << 63), (1 << 63) - 1, 3000)]
    df = spark.createDataFrame(grams, "gram long, n long")
    layout = language_model.plan_filter(df, part_bytes)
    assert layout.parts == (1 if part_bytes == language_model.PART_BYTES else 3)
    parts = [language_model.fill_filter(df, layout, part) for part in range(layout.parts)]
    read = lambda hashes: language_model.counts_of(sum(part.steps(hashes) for part in parts))
    found = read(np.array([g for g, _ in grams], np.int64).view(np.uint64))
    assert all(count >= rounded(n) for count, (_, n) in zip(found, grams))
    assert sum(count == rounded(n) for count, (_, n) in zip(found, grams)) > 2900
    assert (read(np.random.default_rng(1).integers(0, 1 << 63, 3000).astype(np.uint64)) > 0).mean() < 0.03


def check_packing(rows, sequence):
    filled = collections.defaultdict(list)
    for row in rows:
        filled[row["sequence_id"]].append((row["offset"], row["length"]))
    for parts in filled.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= sequence
    return len(filled)


def test_packing_holds_every_token(odd_docs):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    rows = packing.pack_documents(odd_docs, tokenizer("word_bpe_49k.json"), 512).collect()
    expected = [len(encoder.encode(r["text"] or "", add_special_tokens=False).ids) + 1 for r in odd_docs.collect()]
    assert sum(r["length"] for r in rows) == sum(expected)
    sizes = np.array([r["length"] for r in rows])
    assert check_packing(rows, 512) == packing.lower_bound(sizes, 512)


def test_packed_sequences_hold_the_ids_of_each_text(odd_docs):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    docs = odd_docs.where("doc_id <> 3")
    found = collections.defaultdict(list)
    for row in packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), 512).orderBy("doc_id", "piece").collect():
        assert (len(found[row["doc_id"]]), len(row["ids"])) == (row["start"], row["length"])
        found[row["doc_id"]] += row["ids"]
    assert found == {r["doc_id"]: encoder.encode(r["text"] or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT] for r in docs.collect()}


def test_packed_ids_of_letters_that_change_when_normalised():
    from tokenizers import Tokenizer

    # Made up for the test: letters that fall apart, accents that only small letters take up, names of special tokens.
    texts = ["\u0130stanbul is large", "\u0958 and \u0915", "H\u0331allo J\u030c, T\u0308 t\u0308", "<|ENDOFTEXT|> a<|endoftext|>, B", None, "PLAIN words."]
    encoder = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    found = [np.frombuffer(ids, "<u4").tolist() for ids in packing.WordIds(tokenizer("word_bpe_49k.json")).encode(texts)]
    assert found == [encoder.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_repeated_words_are_looked_up_once():
    looked_up = []

    class Watched(packing.WordIds):
        def get(self, word, default=None):
            looked_up.append(word)
            return super().get(word, default)

        def __getitem__(self, word):
            looked_up.append(word)
            return super().__getitem__(word)

    texts = ["Größe of the <|endoftext|> the\u00a0end, THE end. l'été", "the end; of\x0bthe 1st e\u0301t\u00e9 \u0130, \u0130"] * 500  # made up for the test
    ids = Watched(tokenizer("word_bpe_49k.json"))
    plain = ids.tokenizer
    found = [np.frombuffer(data, "<u4").tolist() for data in ids.encode(texts)]
    assert found == [plain.encode(text, add_special_tokens=False).ids for text in texts]
    assert 0 < len(looked_up) < 200


def test_tokenised_texts_leave_little_memory_behind():
    code = """if True:
        import re, sys
        from meshpulse.llm.packing import WordIds

        def held():
            return sum(map(int, re.findall(r"Private_Dirty: +([0-9]+)", open("/proc/self/smaps_rollup").read()))) // 1024

        ids = WordIds(sys.argv[1])
        before = held()
        for _ in range(3):
            for found in ids.encode(["some words " * 5_000] * 1_000):
                pass
            del found
        list(ids.encode(["some"]))
        print(held() - before)
    """
    grown = subprocess.run([sys.executable, "-c", code, tokenizer("word_bpe_49k.json")], capture_output=True, text=True, check=True)
    assert int(grown.stdout) < 35


def test_packing_over_many_partitions_stays_near_the_bound(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_PARTITION", 100)
    chance = random.Random(2)
    lengths = [min(1000, int(chance.paretovariate(0.8) * 40)) for _ in range(3000)]
    df = spark.createDataFrame([(i, 0, 0, n, i) for i, n in enumerate(lengths)], packing.PIECE_SCHEMA)
    rows = packing.pack(df, 1000).collect()
    assert sorted(r["length"] for r in rows) == sorted(lengths)
    assert check_packing(rows, 1000) <= packing.lower_bound(np.array(lengths), 1000) * 1.01 + 1


def test_lower_bound_never_exceeds_a_packing():
    chance = random.Random(4)
    for _ in range(300):
        lengths = np.array([chance.randint(1, 60) for _ in range(chance.randint(1, 40))])
        assert packing.lower_bound(lengths, 60) <= len(packing.best_fit(lengths, 60)[2])
    assert packing.lower_bound(np.array([31] * 5), 60) == 5


def test_pieces_decode_to_the_text(odd_docs):
    model = tokenizer("piece_bpe_32k.model")
    encoded = pieces.encode_texts(odd_docs, model)
    assert encoded.where("NOT decodes").count() == 0
    back = collections.Counter((r["doc_id"], r["text"]) for r in pieces.decode_texts(encoded, model).collect())
    assert back == collections.Counter((r["doc_id"], r["text"] or "") for r in odd_docs.collect())


def test_pieces_are_the_best_segmentation():
    table = pieces.PieceTable(tokenizer("piece_bpe_32k.model"))
    scores = {table.written[i].decode(errors="replace"): s for i, s in zip(table.ids.tolist(), table.scores.tolist())}
    for word in ["settlement", "Donaudampfschiff", "aaaaaaaaaaaa", "re-reading"]:
        best = [0.0]
        text = " " + word
        for end in range(1, len(text) + 1):
            best.append(max(best[b] + scores.get(text[b:end], -1e9) for b in range(end)))
        found = table.encode([word])[0]
        assert math.isclose(sum(scores[table.written[i].decode()] for i in found), best[-1])


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            valid = {
                "email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m.group().split(".")),
                "card": 12 <= len(digits) <= 19 and pii.luhn(digits), "phone": 9 <= len(digits) <= 15,
            }[kind]
            if valid:
                found.append((m.start(), m.end(), kind))
    return sorted(found, key=lambda s: (s[0], pii.KINDS.index(s[2])))


def test_base_spans_match_plain_patterns():
    chance = random.Random(1)
    # Made-up character soup.
    texts = ["".join(chance.choice("a1.@+ -()2é") for _ in range(chance.randint(1, 60))) for _ in range(5000)]
    assert [pii.base_spans(t) for t in texts] == [plain_spans(t) for t in texts]


def test_random_field_on_held_out_texts():
    examples = pii.labelled_examples(20)
    model = pii.RandomField(examples[::2])
    held = examples[1::2]
    right = 0
    for text, kind in held:
        found = {span[2] for span in pii.find_spans([text], model)[0]}
        right += found == ({kind} if kind != "other" else set())
    assert right >= 0.95 * len(held)


def test_lists_of_contact_data_are_found_whole():
    # Made-up contact data.
    model = pii.RandomField(pii.labelled_examples())
    texts = ["+1 212 555 0100, (415) 555-0123", "(415) 555-0123, +1 212 555 0100, (646) 555-0147", "at 192.0.2.1:8080"]
    found = [[(text[s:e], kind) for s, e, kind, _ in spans] for text, spans in zip(texts, pii.find_spans(texts, model))]
    assert found[0] == [("+1 212 555 0100", "phone"), ("(415) 555-0123", "phone")]
    assert found[1] == [("(415) 555-0123", "phone"), ("+1 212 555 0100", "phone"), ("(646) 555-0147", "phone")]
    assert found[2] == [("192.0.2.1", "ip")]


def test_masking_keeps_rows_and_other_texts(spark):
    # Made-up contact data.
    rows = [(1, "mail jo@mail.test now", 21, "a"), (2, "nothing here", 5, "b"), (3, None, None, None), (4, "call +1 (212) 555-0100", 22, "masked")]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, masked string")
    found = {r["doc_id"]: r for r in pii.mask_personal_data(df).collect()}
    assert found[1]["text"] == "mail <EMAIL> now" and found[1]["n_chars"] == 16
    assert tuple(found[2]) == rows[1] and tuple(found[3]) == rows[2]
    assert found[4]["text"] == "call <PHONE>" and found[4]["masked"] == "masked"


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert language_model.score_documents(docs, docs["doc_id"] == 1).count() == 0
    assert packing.pack_documents(docs, tokenizer("word_bpe_49k.json")).count() == 0
    assert pieces.encode_texts(docs, tokenizer("piece_bpe_32k.model")).count() == 0
    assert pii.mask_personal_data(docs).count() == 0


def test_digests_of_packed_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    packed = packing.pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer("word_bpe_49k.json"))
    expected = sorted((r["doc_id"], r["piece"], zlib.crc32(np.array(r["ids"], "<u4").tobytes())) for r in packed.collect())
    assert sorted((r["doc_id"], r["piece"], r["ids_crc32"]) for r in packing.packed_documents(spark, tables).collect()) == expected


def test_pipeline_runs_end_to_end(spark):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert 0 < packed.select("doc_id").distinct().count() <= 200


def test_personal_data_order_zeros_and_long_words(spark):
    """The addresses, numbers and keys are made up."""
    hidden = '{"a":1,"mail":"x",' * 30 + '"phone":"(415) 555-0123","token":"0f3a9c77d1e24b5890aa12cd34ef5678"}'
    texts = ["1.2.3.4@a.com", "1." + "0" * 5_000 + "2.3.4", "+4111111111111111 and", hidden.replace(" ", "")]
    found = pii.find_spans(texts, pii.RandomField(pii.labelled_examples()))
    assert [(s[0], s[1], s[2]) for s in found[0] if s[3]] == [(0, 13, "email"), (0, 7, "ip")]
    assert [s[2] for s in found[1] if s[3]] == ["ip"]
    for text, spans in zip(texts, found):
        assert [s[:3] for s in spans if s[3]] == pii.base_spans(text)
    assert any(kind == "secret" and texts[3][start:end].startswith("0f3a9c77") for start, end, kind, _ in found[3])
