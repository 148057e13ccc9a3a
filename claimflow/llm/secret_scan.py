"""Secrets in texts: candidate strings, and a random forest that drops false positives.

A candidate is any value assigned to the name of a credential, the body of any
private key, and any long run of letters, digits and key characters that has a
digit.  Most of the runs are harmless: card and phone numbers, hashes in paths, numbered words.  A random forest judges each one by its length, how often characters
change kind, how much of it a dictionary covers, whether it is part of a
path, and the words next to it.  It learns from labelled findings.  Whether a
name of a credential stands beside a value is no feature, for that is where
most labels come from: the forest also has to tell secrets without a name.

The forest and the dictionary are fitted on at most ``sample_findings``
different findings of each label, chosen by hash, so their size does not
follow the corpus.  Without a forest, the values assigned to a credential's
name count as secrets.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.text import bound_batches
from claimflow.sources.tables import stored

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=.-])(?=[A-Za-z+/_=.-]*[0-9])[A-Za-z0-9+/_=.-]{12,}")
NEIGHBOUR = re.compile(r"[^\W\d_]+")
CONTEXT_CHARS = 40
#: Names that values of credentials are assigned to, in small letters and without "_" and "-".
CREDENTIAL_NAMES = (
    *("token", "secret", "password", "passwd", "passphrase", "pwd", "auth", "authorization", "credential", "credentials", "bearer"),
    *("apikey", "accesskey", "privatekey", "secretkey"),
)
_NAME = "(?:" + "|".join(n.replace("key", "[_-]?key") for n in CREDENTIAL_NAMES) + ")"
_ASSIGNED = re.compile(rf"(?i)(?:{_NAME}[\"']?\s*(?:=|:|=>)\s*|\bbearer\s+)[\"']?$")
_KEY_BLOCK = re.compile(
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----\s*"
    r"(?:(?P<whole>(?:(?!-----).)+?)\s*-----END|(?P<cut>(?:[A-Za-z0-9+/=]{16,}+(?:\s|\\[nr])*+|[A-Za-z0-9+/=]+\Z)++))",
    re.DOTALL,
)
_IN_ADDRESS = re.compile(r"(?:://|\bwww\.)[^\s?#:@\"'<>]*$")
_WORD = re.compile(r"[A-Z]?[a-z]{2,}")
#: A name and its "=" at the start of a run: NAME=value.
_NAME_PART = re.compile(r"[A-Za-z_.-][A-Za-z0-9_./-]*=+(?=[^=])")
#: A value on the line of its credential's name: what stands in quotes, or else all up to a blank, a tag or the next name.
_VALUE = re.compile(
    rf"""(?ix) {_NAME} \\?["'`]? \]? [ \t]*
    (?: : [ \t]* [\w.\[\]|]+ [ \t]+ = (?=[ \t]) | => | := | =+ | : ) [ \t]*
    (?: (?:bearer|basic|token) [ \t]+ )?
    (?:
        [bfru]{{0,2}} (?P<quote> \\?(?:\"{{3}}|'{{3}}|["'`]) ) (?: (?:bearer|basic|token) [ \t]+ )? (?P<quoted> (?: (?!(?P=quote)) (?: \\. | [^\n\\] ) )+ ) (?P=quote)
      | (?P<bare> (?!["'`]) (?: (?! ["'`.,;)\]}}&]{{0,16}} (?:\s|$) | ["'`] [,;:)\]}}<&+] | [,;&] ["']? [\w.%-]+ ["']? \s* [=:] | </?[a-z] ) \S )+ )
    )"""
)
REPLACEMENT = "[SECRET]"

FEATURES = (
    "length",
    "digit_share",
    "capital_share",
    "kind_changes",
    "entropy",
    "dictionary_share",
    "path_marks",
    "after_path",
    "quoted",
    "neighbour_in_dictionary",
)


def _kind(char: str) -> int:
    return 0 if char.isdigit() else 1 if char.islower() else 2 if char.isupper() else 3


def _dictionary_share(parts: Iterable[str], length: float, dictionary: frozenset[str]) -> float:
    return sum(len(p) for p in parts if p in dictionary) / length


def _features(found: str, parts: list[str], before: str, after: str, words: list[str], dictionary: frozenset[str]) -> list[float]:
    n = len(found)
    kinds = [_kind(c) for c in found]
    entropy = -sum(k / n * math.log2(k / n) for k in Counter(found).values())
    return [
        n,
        kinds.count(0) / n,
        kinds.count(2) / n,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        entropy,
        _dictionary_share(parts, n, dictionary),
        found.count("/") + found.count("."),
        float(before.endswith(("/", "\\", "@", "://"))),
        float(before.endswith(('"', "'")) and after.startswith(('"', "'"))),
        sum(w in dictionary for w in words) / max(1, len(words)),
    ]


def _is_harmless(found: str, before: str, after: str) -> bool:
    """Whether the form alone shows a number, an address, or a path of several words."""
    if not any(c.isalpha() for c in found):
        return True
    if after.startswith("@"):
        # The name in a mail address; between "://" or ":" and "@" stands what logs a client in.
        return not before.endswith(("/", ":"))
    if before.endswith("@") or _IN_ADDRESS.search(before + found):
        return True
    words = [part for part in re.split("[/._-]", found) if _WORD.fullmatch(part)]
    return "/" in found and len(words) > 1 and 2 * sum(map(len, words)) >= len(found)


def _places(text: str) -> list[tuple[int, int, bool]]:
    """Start and end of every candidate in order, and whether it is assigned to a credential's name."""
    plain, named = text.lower().replace("_", "").replace("-", ""), []
    if any(name in plain for name in CREDENTIAL_NAMES):
        named = [(*m.span("quoted" if m["quoted"] else "bare"), True) for m in _VALUE.finditer(text)]
    if "PRIVATE KEY" in text:
        keys = [(*m.span("whole" if m["whole"] else "cut"), True) for m in _KEY_BLOCK.finditer(text)]
        # A value that holds a key or lies in one gives way to it.
        named = sorted([n for n in named if all(n[1] <= k[0] or k[1] <= n[0] for k in keys)] + keys)
    places, i = [], 0
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        while i < len(named) and named[i][1] <= start:
            places.append(named[i])
            i += 1
        if i < len(named) and named[i][0] < end:
            continue
        if name := _NAME_PART.match(text, start, end):
            start = name.end()
        places.append((start, end, bool(_ASSIGNED.search(text, max(0, start - CONTEXT_CHARS), start))))
    return places + named[i:]


def candidates(text: str, dictionary: frozenset[str] = frozenset()) -> list[dict]:
    """Every candidate of a text with its place, its neighbouring words, the words in it and its features."""
    out = []
    for start, end, assigned in _places(text):
        before, after = text[max(0, start - CONTEXT_CHARS) : start], text[end : end + CONTEXT_CHARS]
        words = [w.lower() for w in NEIGHBOUR.findall(before)[-2:] + NEIGHBOUR.findall(after)[:2]]
        parts = [p for p in NEIGHBOUR.findall(text[start:end].lower()) if len(p) > 2]
        out.append(
            {
                "start": start,
                "length": end - start,
                "assigned": assigned,
                "harmless": not assigned and _is_harmless(text[start:end], before, after),
                "words": words,
                "parts": parts,
                "features": _features(text[start:end], parts, before, after, words, dictionary),
            }
        )
    return out


@dataclass(frozen=True)
class Forest:
    """Random decision trees as arrays; a leaf has column -1 and the share of secrets as value."""

    column: np.ndarray
    value: np.ndarray
    dictionary: frozenset[str] = frozenset()

    @staticmethod
    def fit(rows: np.ndarray, secret: np.ndarray, dictionary: frozenset[str], trees: int = 30, depth: int = 6, seed: int = 5) -> Forest:
        rng = np.random.default_rng(seed)
        size = 2 ** (depth + 1) - 1
        column, value = np.full((trees, size), -1), np.zeros((trees, size), np.float32)
        tried = max(1, round(math.sqrt(rows.shape[1])))
        for t in range(trees):
            drawn = rng.integers(0, len(rows), len(rows))
            todo = [(0, 0, drawn)]
            while todo:
                node, level, own = todo.pop()
                share = secret[own].mean()
                value[t, node] = share
                if level == depth or share in (0, 1):
                    continue
                best = (share * (1 - share) - 1e-9, -1, 0.0)
                for c in rng.permutation(rows.shape[1])[: tried + 2]:
                    for cut in np.unique(np.quantile(rows[own, c], np.linspace(0.05, 0.95, 15))):
                        right = rows[own, c] > cut
                        part = right.mean()
                        if 0 < part < 1:
                            a, b = secret[own[~right]].mean(), secret[own[right]].mean()
                            best = min(best, ((1 - part) * a * (1 - a) + part * b * (1 - b), c, cut))
                if best[1] >= 0:
                    column[t, node], value[t, node] = best[1], best[2]
                    right = rows[own, best[1]] > np.float32(best[2])
                    todo += [(2 * node + 1, level + 1, own[~right]), (2 * node + 2, level + 1, own[right])]
        return Forest(column, value, dictionary)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Share of secrets that the trees expect among findings like each row."""
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for column, value in zip(self.column, self.value):
            node = np.zeros(len(rows), np.int64)
            while (inner := column[node] >= 0).any():
                node = np.where(inner, 2 * node + 1 + (rows[each, np.maximum(column[node], 0)] > value[node]), node)
            total += value[node]
        return total / len(self.column)


def _scored(texts: Iterable[str | None], forest: Forest | None) -> list[list[dict]]:
    found = [candidates(t, forest.dictionary if forest else frozenset()) if t else [] for t in texts]
    flat = [c for own in found for c in own]
    if not forest:
        for c in flat:
            c["score"] = float(c["assigned"])
    elif flat:
        for c, score in zip(flat, forest.scores(np.array([c["features"] for c in flat], np.float32))):
            c["score"] = float(score)
    return found


def labelled_findings(docs: DataFrame) -> DataFrame:
    """Findings of a corpus with a label that their own text gives away.

    A value assigned to the name of a credential, a bearer token and a private
    key are secrets; a number such as that of a card, an address, and a path of
    words are not.  The rest stay without a label, for keys hold "." and "/"
    too.  Use this where no reviewed findings exist.  The features that need a
    dictionary are left to ``fit_forest``, which makes one from the findings.
    """

    bound_batches(docs.sparkSession)

    def find(texts: pa.Array) -> pa.Array:
        rows = [
            [{**{k: c[k] for k in ("words", "parts", "features")}, "secret": int(c["assigned"])} for c in candidates(t) if c["assigned"] or c["harmless"]]
            if t
            else []
            for t in texts.to_pylist()
        ]
        texts_kind = pa.list_(pa.string())
        finding = pa.struct([("words", texts_kind), ("parts", texts_kind), ("features", pa.list_(pa.float32())), ("secret", pa.int32())])
        return pa.array(rows, pa.list_(finding))

    kind = "array<struct<words: array<string>, parts: array<string>, features: array<float>, secret: int>>"
    return docs.select(F.explode(F.arrow_udf(find, kind).asNondeterministic()("text")).alias("f")).select("f.*")


def fit_forest(findings: DataFrame, sample_findings: int = 20_000, dictionary_words: int = 5_000) -> Forest | None:
    """The forest from labelled findings (words, features, secret), or None without both labels.

    ``parts``, the words in a finding, tell how much of it the dictionary covers; without that column nothing is.
    Equal findings are one row, so that no often repeated one fills the sample.
    The dictionary is the commonest neighbouring words of harmless findings.
    """
    if "parts" not in findings.columns:
        findings = findings.withColumn("parts", F.array().cast("array<string>"))
    different = stored(findings.groupBy("words", "parts", "features", "secret").agg(F.count("*").alias("times")), "labelled-findings")
    harmless, secrets = (
        different.filter(F.col("secret") == label).orderBy(F.xxhash64("features", "words"), "words", "features", "parts").limit(sample_findings)
        for label in (0, 1)
    )
    rows = harmless.unionAll(secrets).toPandas()
    secret = rows["secret"].to_numpy(np.float64)
    if not len(rows) or secret.min() == secret.max():
        return None
    near = Counter()
    for words, times in zip(rows["words"][secret == 0], rows["times"][secret == 0]):
        for w in words:
            if w not in CREDENTIAL_NAMES:
                near[w] += times
    dictionary = frozenset(w for w, _ in sorted(near.items(), key=lambda x: (-x[1], x[0]))[:dictionary_words])
    seen = np.array(rows["features"].tolist(), np.float32)
    seen[:, FEATURES.index("neighbour_in_dictionary")] = [sum(w in dictionary for w in words) / max(1, len(words)) for words in rows["words"]]
    seen[:, FEATURES.index("dictionary_share")] = [
        _dictionary_share(parts, length, dictionary) for parts, length in zip(rows["parts"], seen[:, FEATURES.index("length")])
    ]
    return Forest.fit(seen, secret, dictionary)


def secret_findings(docs: DataFrame, forest: Forest | None, least_score: float = 0.5) -> DataFrame:
    """Every candidate: doc_id, start (characters), length, score and is_secret.

    Without a forest the values assigned to a credential's name are the secrets.
    NULL and empty texts have no candidates; repeated rows repeat theirs.
    """

    def find(texts: pa.Array) -> pa.Array:
        found = _scored(texts.to_pylist(), forest)
        rows = [[{k: c[k] for k in ("start", "length", "score")} for c in own] for own in found]
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("score", pa.float64())])))

    found = F.arrow_udf(find, "array<struct<start: int, length: int, score: double>>").asNondeterministic()("text")
    return docs.select("doc_id", F.explode(found).alias("f")).select(
        "doc_id", "f.*", (F.col("f.score") >= least_score).alias("is_secret")
    )


def without_secrets(text: str, forest: Forest | None, least_score: float = 0.5) -> Column:
    """The text with each secret replaced by ``REPLACEMENT``; NULL stays NULL."""

    def redact(texts: pa.Array) -> pa.Array:
        out = texts.to_pylist()
        for i, own in enumerate(_scored(out, forest)):
            for c in reversed(own):
                if c["score"] >= least_score:
                    out[i] = out[i][: c["start"]] + REPLACEMENT + out[i][c["start"] + c["length"] :]
        return pa.array(out, pa.string())

    return F.arrow_udf(redact, "string").asNondeterministic()(text)
