"""Personal data in texts: fixed patterns, and a conditional random field over word shapes.

The patterns give the base spans. The random field tags the words of a text
that hold a digit or an at sign; other words are never part of an identifier,
so each run of such words is a chain of its own. Chains of equal length are
decoded together by Viterbi. Its spans are added where no base span is; one
that overlaps base spans is kept in the parts between them.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from meshpulse.llm.frames import boxed, documents, give_back_memory, unboxed

KINDS = ("email", "ip", "card", "phone")
#: What the random field tags; a secret is a key or token that follows its name.
TAGS = ("other", "email", "ip", "card", "phone", "secret")
FEATURES = 4096
SPANS = "array<struct<start:long,end:long,kind:string,base:boolean>>"

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IDENTIFYING_WORD = re.compile(r"(?<!\S)\S*[0-9@]\S*")
#: Longer words, such as data without spaces, are tagged in parts between these marks.
LONG_WORD = 200
PART = re.compile(r"[^\s\"'`<>(){}\[\],;:=&?/|\\]+")


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(d - 9 if d > 9 else d for d in doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of what the patterns find, in code points, leftmost and non-overlapping per kind."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL_PART.match(text, start - 1):
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            found.append((start, domain.end(), "email"))
            done = domain.end()
        else:
            done = at
        at = text.find("@", max(at + 1, done))
    for m in IP.finditer(text):
        if all(len(part) < 4 and int(part or 0) <= 255 for part in (part.lstrip("0") for part in m.group().split("."))):
            found.append((m.start(), m.end(), "ip"))
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), m.end(), "card"))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdecimal() for c in m.group()) <= 15:
                found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def labelled_examples(copies: int = 12) -> list[tuple[str, str]]:
    """A small training table of ``text, kind``, all made up: every identifier of a text is of that kind.

    ``#`` stands for any digit, ``~`` for any hexadecimal digit.
    """
    patterns = {
        "email": ["write to jo.##@mail#.test now", "mail: anna_k@post.test", "from max##@a-b.test."],
        "ip": ["host ##.#.##.### is up", "ip: ###.##.#.##, port", "seen at 1##.1##.##.1##"],
        "card": ["card ################ paid", "no. #### #### #### #### valid", "with ####-####-####-#### today", "the ################, and"],
        "phone": ["call +# (###) ###-#### now", "tel: +## ### #######", "(###) ###-#### or mail", "fax +##-###-###-####."],
        "secret": ['token = "~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~" here', "api_key: ~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~", 'password = "a~~#~x#~~k#~"'],
        "other": [
            "version #.# of it", "in 19## and 20##", "costs ##.## euros", "on 20##-0#-1# at 1#:##", "about ### people", "page ## of ###", "(see 20##)",
            "order #####", "CC BY-NC #.#", "id ##### in row ##", "section #.#.#", "###### units, ##% more", "room #b, floor #", "a ##x## grid", "@ noon",
            "sha ~~~~~~~ is built", "code a#~~# of it",
        ],
    }
    chance = random.Random(5)
    fill = lambda text: re.sub("[#~]", lambda m: chance.choice("0123456789" if m.group() == "#" else "0123456789abcdef"), text)
    return [(fill(text), kind) for kind, texts in patterns.items() for text in texts for _ in range(copies)]


def _shape(word: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", word)))


def word_features(word: str, before: str) -> list[int]:
    """Hashed features of a word: its shape, parts and lengths, and the word in front of it."""
    core = word.strip("\"'([{<>}]).,;:!?#*$%&|")
    shape, digits = _shape(core), sum(c.isdigit() for c in core)
    hexadecimal = len(core) >= 12 and digits > 0 and re.fullmatch("[0-9a-fA-F]+", core) is not None and digits < len(core)
    names = [
        "shape " + re.sub(r"(.)\1+", r"\1", shape)[:12], "runs " + shape[:12], f"digits {digits}", f"length {min(len(core), 40) // 4}",
        f"dots {core.count('.')}", f"at {'@' in core}", f"plus {word[:1] == '+'}", f"round {word[:1] == '('}", f"hex {hexadecimal}",
        f"letters {any(c.isalpha() for c in core)}", "before " + _shape(before)[-3:], f"named {bool(re.search('[=:]$', before))} {hexadecimal}", "bias",
    ]
    return [hash_name(name) for name in names]


@lru_cache(maxsize=100_000)
def hash_name(name: str) -> int:
    value = 0
    for byte in name.encode():
        value = (value * 31 + byte) % 2147483647
    return value % FEATURES


def identifying_words(text: str) -> Iterator[re.Match]:
    """Words that hold a digit or an at sign; of long ones, the parts that do."""
    for word in IDENTIFYING_WORD.finditer(text):
        if word.end() - word.start() <= LONG_WORD:
            yield word
        else:
            yield from (part for part in PART.finditer(text, word.start(), word.end()) if re.search("[0-9@]", part.group()))


def chains(text: str) -> list[list[tuple[int, int, str]]]:
    """Runs of neighbouring identifying words: ``start, end, word before`` for each."""
    runs, last = [], -1
    for m in identifying_words(text):
        gap = text[max(last, m.start() - 40, 0) : m.start()]
        before = gap.split()
        if last < 0 or before:
            runs.append([])
        runs[-1].append((m.start(), m.end(), before[-1] if before else ""))
        last = m.end()
    return runs


class RandomField:
    """A linear-chain conditional random field with one weight per feature and tag, and one per pair of tags."""

    def __init__(self, examples: list[tuple[str, str]], steps: int = 150, rate: float = 0.5, decay: float = 1e-3) -> None:
        self.weights, self.steps = np.zeros((FEATURES, len(TAGS))), np.zeros((len(TAGS), len(TAGS)))
        batches = defaultdict(lambda: ([], []))
        for text, kind in examples:
            for chain in chains(text):
                features, tags = batches[len(chain)]
                features.append([word_features(text[s:e], before) for s, e, before in chain])
                tags.append([TAGS.index(kind)] * len(chain))
        batches = {n: (np.array(f), np.array(t)) for n, (f, t) in batches.items()}
        total = sum(len(t) for _, t in batches.values())
        squares = [np.full(self.weights.shape, 1e-8), np.full(self.steps.shape, 1e-8)]
        for _ in range(steps):
            slopes = [-decay * self.weights, -decay * self.steps]
            for features, tags in batches.values():
                self._add_slopes(features, tags, slopes, total)
            for value, slope, square in zip((self.weights, self.steps), slopes, squares):
                square += slope**2
                value += rate * slope / np.sqrt(square)

    def emissions(self, features: np.ndarray) -> np.ndarray:
        return self.weights[features].sum(axis=2)

    def _add_slopes(self, features: np.ndarray, tags: np.ndarray, slopes: list[np.ndarray], total: int) -> None:
        """Observed minus expected counts, by forward and backward sums over a batch of equal chains."""
        scores, n = self.emissions(features), tags.shape[1]
        summed = lambda x, axis: np.log(np.exp(x - x.max(axis, keepdims=True)).sum(axis)) + x.max(axis)
        forward, backward = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
        for i in range(1, n):
            forward.append(summed(forward[-1][:, :, None] + self.steps, 1) + scores[:, i])
            backward.insert(0, summed(self.steps + (scores[:, n - i] + backward[0])[:, None, :], 2))
        norm = summed(forward[-1], 1)
        for i in range(n):
            gap = -np.exp(forward[i] + backward[i] - norm[:, None])
            gap[np.arange(len(tags)), tags[:, i]] += 1
            for column in features[:, i].T:
                np.add.at(slopes[0], column, gap / total)
            if i:
                both = forward[i - 1][:, :, None] + self.steps + (scores[:, i] + backward[i])[:, None, :] - norm[:, None, None]
                slopes[1] -= np.exp(both).sum(axis=0) / total
                np.add.at(slopes[1], (tags[:, i - 1], tags[:, i]), 1 / total)

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The best tags of each chain in a batch of equally long ones (Viterbi)."""
        scores = self.emissions(features)
        best, back = scores[:, 0], []
        for i in range(1, scores.shape[1]):
            reached = best[:, :, None] + self.steps
            back.append(reached.argmax(axis=1))
            best = reached.max(axis=1) + scores[:, i]
        tags = [best.argmax(axis=1)]
        for pointers in reversed(back):
            tags.insert(0, pointers[np.arange(len(pointers)), tags[0]])
        return np.stack(tags, axis=1)


def _between(start: int, end: int, spans: list[tuple[int, int, str, bool]]) -> Iterator[tuple[int, int]]:
    """The parts of ``start, end`` that no base span covers."""
    for s, e, _, base in sorted(spans):
        if base and s < end and start < e:
            if start < s:
                yield start, s
            start = e
    if start < end:
        yield start, end


def find_spans(texts: list[str | None], model: RandomField) -> list[list[tuple[int, int, str, bool]]]:
    """``start, end, kind, base`` of every span in each text."""
    found = [[(*span, True) for span in base_spans(text or "")] for text in texts]
    equal = defaultdict(list)
    for nth, text in enumerate(texts):
        for chain in chains(text or ""):
            equal[len(chain)].append((nth, chain))
    for listed in equal.values():
        features = np.array([[word_features(texts[nth][s:e][:200], before) for s, e, before in chain] for nth, chain in listed])
        for (nth, chain), tags in zip(listed, model.decode(features).tolist()):
            position = 0
            while position < len(tags):
                first = position
                while position < len(tags) and tags[position] == tags[first]:
                    position += 1
                if not tags[first]:
                    continue
                text, words = texts[nth], chain[first:position]
                for start, end in list(_between(words[0][0], words[-1][1], found[nth])):
                    inner = re.search(r"[\w+(](?:.*\w)?", text[start:end], re.S)
                    if not inner or not re.search("[0-9@]", inner.group()):
                        continue
                    # The rest of a word that a base span cuts, such as a port, has to be tagged on its own.
                    whole = any(start <= s and e <= end for s, e, _ in words)
                    if whole or model.decode(np.array([[word_features(inner.group(), "")]]))[0, 0]:
                        found[nth].append((start + inner.start(), start + inner.end(), TAGS[tags[first]], False))
    return [sorted(spans, key=lambda s: (s[0], TAGS.index(s[2]), s[1])) for spans in found]


def pii_spans(text: Column, examples: list[tuple[str, str]] | None = None) -> Column:
    """The spans in a text column, in code points; ``base`` marks those of the fixed patterns."""
    model = RandomField(examples or labelled_examples())

    @pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        names = ("start", "end", "kind", "base")
        return pd.Series([[dict(zip(names, span)) for span in found] for found in find_spans(texts.tolist(), model)], dtype=object)

    return spans(text)


def _masked(text: str | None, spans: list) -> str | None:
    parts, done = [], 0
    for span in spans:
        if span["start"] >= done:
            parts += [text[done : span["start"]], f"<{span['kind'].upper()}>"]
        done = max(done, span["end"])
    return "".join(parts) + text[done:] if parts else text


def mask_personal_data(docs: DataFrame, examples: list[tuple[str, str]] | None = None) -> DataFrame:
    """``docs`` with every span of ``text`` replaced by its kind, such as ``<EMAIL>``.

    All rows and other columns stay; ``n_chars``, if there, is counted anew
    where the text changes. A NULL text stays NULL.
    """
    model = RandomField(examples or labelled_examples())

    @pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        give_back_memory()
        names = ("start", "end", "kind", "base")
        listed = texts.tolist()
        return pd.Series([_masked(t, [dict(zip(names, s)) for s in found]) for t, found in zip(listed, find_spans(listed, model))], dtype=object)

    rows = boxed(docs).withColumn("masked", masked("row.text"))
    changed = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        same = F.col("masked").eqNullSafe(F.col("row.text"))
        changed["n_chars"] = F.when(same, F.col("row.n_chars")).otherwise(F.length("masked").cast(docs.schema["n_chars"].dataType))
    return unboxed(rows, docs.columns, changed).select(*docs.columns)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the base spans, and all spans."""
    found = documents(spark, tables_dir, "doc_id", "text").select("doc_id", pii_spans(F.col("text")).alias("spans"))
    base = F.filter("spans", lambda s: s["base"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans"),
    )
