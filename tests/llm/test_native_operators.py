"""Operators written with DataFrame functions alone, on small tables built here."""

import collections
import hashlib
import itertools
import os
import zlib

import pytest

from meshpulse.llm import chat_format, exact_dedup, quality_rules, sharding, url_filter

DOCS = "doc_id long, text string, kept string, `count` int"
LONG_TEXT = "word " * 40_000


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Copies, ties, NULLs, an empty and a very long text, and columns named like results."""
    rows = [(i, f"text {i % 7}", "x", i) for i in range(40)]
    rows += [(3, "text 3", "y", None), (3, "text 3", "y", None), (None, "text 1", None, 1), (None, None, None, 2)]
    rows += [(100, None, "z", 1), (101, "", "z", 1), (102, LONG_TEXT, "z", 1), (103, "alone", None, None)]
    return spark.createDataFrame(rows, DOCS)


def test_copies_match_grouping_by_text(odd_docs):
    marked = exact_dedup.mark_copies(odd_docs).collect()
    groups = collections.defaultdict(list)
    for row in odd_docs.collect():
        groups[row["text"] or ""].append(row["doc_id"])
    assert len(marked) == odd_docs.count()
    for row in marked:
        ids = groups[row["text"] or ""]
        assert row["group_size"] == len(ids)
        assert row["keep_id"] == max((i for i in ids if i is not None), default=None)
        assert row["text_sha256"] == hashlib.sha256((row["text"] or "").encode()).hexdigest()
    assert collections.Counter(r["text"] or "" for r in marked if r["kept"]) == dict.fromkeys(groups, 1)


def test_a_full_filter_stays_exact(odd_docs):
    small, large = (exact_dedup.mark_copies(odd_docs.select("doc_id", "text"), bits) for bits in (64, 1 << 20))
    assert sorted(map(str, small.collect())) == sorted(map(str, large.collect()))


def test_dropping_copies_keeps_columns(odd_docs):
    kept = exact_dedup.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len({r["text"] or "" for r in odd_docs.collect()})


@pytest.mark.parametrize("shards", [1, 5, 24])
def test_shards_are_even_and_numbered(odd_docs, shards):
    rows = sharding.shard_documents(odd_docs, shards).collect()
    slots = collections.defaultdict(list)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
    sizes = [len(slots[s]) for s in range(shards)]
    assert sum(sizes) == odd_docs.count() and max(sizes) - min(sizes) <= 1
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


def test_shards_hold_the_whole_rows(odd_docs):
    sharded = sharding.shard_documents(odd_docs, 5)
    assert sharded.columns == [*odd_docs.columns, "shard", "slot"]
    assert collections.Counter(tuple(r)[:-2] for r in sharded.collect()) == collections.Counter(map(tuple, odd_docs.collect()))


def test_digests_of_sharded_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = [(r["doc_id"], (r["text"] or "").encode()) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    found = sharding.balanced_shards(spark, tables).select("doc_id", "size", "text_crc32").collect()
    assert sorted(map(tuple, found)) == sorted((i, len(text) + 8, zlib.crc32(text)) for i, text in texts)


def test_copies_share_a_shard_where_they_fit(spark):
    texts = [f"copied {i % 150}" for i in range(450)] + [f"single {i}" for i in range(550)] + ["hot"] * 500
    rows = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 10).collect()
    shards = collections.defaultdict(set)
    for row in rows:
        shards[texts[row["doc_id"]]].add(row["shard"])
        assert row["text"] == texts[row["doc_id"]]
    assert sum(len(s) > 1 for t, s in shards.items() if t.startswith("copied")) <= 7
    assert len(shards["hot"]) < 10


def least_cut(groups, shards, capacity):
    """The fewest pairs of copies that any even sharding separates, by trying every split of every group."""
    best = {(0,) * shards: 0}
    for size in groups:
        splits = [s for s in itertools.product(range(size + 1), repeat=shards) if sum(s) == size]
        found = {}
        for used, cut in best.items():
            for split in splits:
                total = tuple(map(sum, zip(used, split)))
                if max(total) <= capacity:
                    pairs = cut + (size**2 - sum(part**2 for part in split)) // 2
                    found[total] = min(pairs, found.get(total, pairs))
        best = found
    return min(best.values())


@pytest.mark.parametrize("groups", [(7, 6, 5, 2, 2), (4, 4, 4, 3, 3, 2), (13, 3, 3), (5, 5, 5, 5)])
def test_few_links_are_cut(spark, groups):
    texts = [f"group {g}" for g, size in enumerate(groups) for _ in range(size)]
    texts += [f"single {i}" for i in range(30 - len(texts))]
    rows = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3).collect()
    together = collections.Counter((r["text"], r["shard"]) for r in rows)
    cut = sum(size**2 - sum(together[f"group {g}", s] ** 2 for s in range(3)) for g, size in enumerate(groups)) // 2
    assert cut <= 1.5 * least_cut(groups, 3, 10)


def test_every_group_that_fits_is_in_one_shard(spark):
    texts = ["hot"] * 1600 + [f"copied {i % 900}" for i in range(2700)] + [f"single {i}" for i in range(500)]
    rows = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8).collect()
    shards = collections.defaultdict(set)
    for row in rows:
        shards[texts[row["doc_id"]]].add(row["shard"])
    assert [t for t, s in shards.items() if t.startswith("copied") and len(s) > 1] == []
    assert len(shards["hot"]) <= 6


def test_chat_examples_read_back(spark):
    # Made-up turns; some hold the template's own control strings.
    turns = [
        (1, 0, "user", "hi <|end|> <\\|x"), (1, 1, "assistant", "<|turn|>assistant<|text|>"), (1, 2, "user", "a\nb"),
        (1, 3, "assistant", "reply<"), (1, 4, "user", "left over"), (2, 0, "assistant", ""), (2, None, None, None), (3, 0, "user", "| only"),
        (None, 1, "assistant", "no id"), (4, 1, "assistant", "same"), (4, 1, "assistant", "same"),
    ]
    df = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id long, turn long, role string, text string, formatted string")
    found = {r["conv_id"]: r for r in chat_format.format_digest(df).collect()}
    conversations = collections.defaultdict(list)
    for conv, turn, role, text in turns:
        conversations[conv].append((turn is not None, turn or 0, role or "", text or ""))
    assert found.keys() == conversations.keys()
    for conv, listed in conversations.items():
        whole = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(listed))
        loss = "".join(text for *_, role, text in sorted(listed) if role == "assistant")
        assert found[conv]["n_turns"] == len(listed)
        assert found[conv]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert (found[conv]["loss_chars"], found[conv]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_each_reply_has_its_own_example(spark):
    # Made-up turns.
    df = spark.createDataFrame([(1, i, "user" if i % 2 == 0 else "assistant", f"t{i}") for i in range(6)], "conv_id long, turn long, role string, text string")
    examples = sorted(chat_format.training_examples(df).collect(), key=lambda r: r["position"])
    assert [e["formatted"][e["loss_start"] : e["loss_start"] + e["loss_chars"]] for e in examples] == ["t1", "t3", "t5"]
    assert [e["formatted"].count("<|turn|>") for e in examples] == [2, 4, 6]


def test_text_statistics_match_counting(spark):
    texts = [None, "", " \n\t", "a b c a b c", "x x x x x", "one two\n\none two\n \none two", "é|ü <b> #", LONG_TEXT, "A b\x0bC d"]
    df = spark.createDataFrame([(i, t, "t") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    rows = {r["doc_id"]: r for r in quality_rules.add_statistics(df.drop("n_words"), df["text"]).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if line.strip()]
        assert rows[i]["n_words"] == len(words)
        assert rows[i]["word_chars"] == sum(map(len, words))
        assert rows[i]["n_symbols"] == sum((text or "").count(c) for c in "#*$%&|<>")
        assert rows[i]["n_dup_lines"] == len(lines) - len(set(lines))
        assert rows[i]["n_repeat_words"] == len(covered)


def test_quality_drops_junk_and_keeps_prose(spark):
    def prose(i, n=80):
        return " ".join("abcdefgh"[(i * j) % 7 :][:5] + str(i * j % 97) for j in range(1, n))

    rows = [(i, prose(i), True) for i in range(1, 80)]
    rows += [(100 + i, " | ".join(prose(i).split()).replace("a", "#$%"), False) for i in range(1, 6)]
    rows += [(200 + i, "again and again " * 40, False) for i in range(5)] + [(300, None, False)]
    df = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    kept = quality_rules.keep_good(df)
    assert kept.columns == df.columns
    assert {r["doc_id"] for r in kept.collect()} == {r[0] for r in rows if r[2]}


def test_url_rules_and_learnt_verdicts(spark):
    urls = {
        "http://A.org/x?y": ("a.org", "/x", "org/", "allow"),
        "https://m.example.org/es/1#z": ("m.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/123": ("example.org", "/en/123", "example.org/en/1", "block"),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "http://b.com/de/": ("b.com", "/de/", "com/de/", "block"),
        "http://b.com/en/": ("b.com", "/en/", None, None),
        "b.org/x": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
        "http://org": ("org", "", None, None), "x://c.org/://d/": ("c.org", "/://d/", "org/", "allow"),
    }
    df = spark.createDataFrame([(u, "mine", "kept") for u in urls] * 2, "url string, verdict string, html string")
    rows = url_filter.judge_urls(df).collect()
    assert len(rows) == 2 * len(urls)
    for row in rows:
        host, path, rule, verdict = urls[row["url"]]
        assert (row["host"], row["path"], row["rule"], row["html"]) == (host, path, rule, "kept")
        assert row["verdict"] == verdict if rule else row["verdict"] in ("allow", "block")


def test_url_trees_find_blocked_kinds(spark):
    """Held-out accuracy: sites without a rule that look like blocked or allowed ones."""
    rules = [url_filter.UrlRule("block", "bad.test", "/"), url_filter.UrlRule("allow", "good.test", "/")]
    junk = lambda i, host: f"http://win{i * 7919 % 9973}-{i}.{host}/a/b/{i * 31}/{i * 17}?id={i}&x={i}&y=1"
    fine = lambda i, host: f"http://news.{host}/{'abcdefghij'[i % 10]}-story"
    rows = [(junk(i, "bad.test"),) for i in range(200)] + [(fine(i, "good.test"),) for i in range(200)]
    rows += [(junk(i, "new.test"),) for i in range(1000, 1050)] + [(fine(i, "new.test"),) for i in range(1000, 1050)]
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "url string"), rules).where("rule IS NULL").collect()
    assert sum((r["verdict"] == "block") == ("win" in r["url"]) for r in judged) >= 95


def test_url_trees_know_suffixes_outside_the_sample(spark):
    suffixes = {f"{a}{b}": "block" if (i + j) % 2 else "allow" for i, a in enumerate("abcdef") for j, b in enumerate("uvwxyz")}
    rules = [url_filter.UrlRule(verdict, f"known.{suffix}", "/") for suffix, verdict in suffixes.items()]
    rows = [(f"http://known.{suffix}/{i}",) for suffix in suffixes for i in range(100, 150)] + [(f"http://other.{suffix}/100",) for suffix in suffixes]
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "url string"), rules, training_urls=40).where("rule IS NULL").collect()
    assert {r["host"][-2:]: "block" if r["block_probability"] > 0.5 else "allow" for r in judged} == suffixes


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert exact_dedup.mark_copies(docs).count() == 0
    assert sharding.shard_documents(docs).count() == 0
    assert quality_rules.keep_good(docs).count() == 0
    assert chat_format.format_digest(turns).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "url string")).count() == 0
