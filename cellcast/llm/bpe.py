"""Byte-pair encoding of whole texts with a given vocabulary.

Merging pairs one by one is slow, so tokens are guessed first: the longest
vocabulary entry at each place of a word.  The guess is the true encoding
exactly when every two neighbours would also be split at that place if they
stood alone, which is looked up for all neighbours at once.  Only words with
a neighbour that fails are merged, first around that neighbour alone.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from cellcast.executors import ship_by_value

ship_by_value(__name__)

#: Distinct words, and distinct pairs of tokens, that a task remembers.
REMEMBERED = 400_000


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for
    characters from U+0100 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in plain else next(others)) for b in range(256)}


class WordEncoder:
    """Encodes texts by the rules in a tokenizer file with word-end marks."""

    def __init__(self, settings: str) -> None:
        settings = json.loads(settings)
        model = settings["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"]
        self.names = {i: t for t, i in self.ids.items()} | {t["id"]: t["content"] for t in settings["added_tokens"]}
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): r for r, m in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.longest = max(map(len, self.ids))
        self.letters = byte_letters()
        self.reach: dict[str, int] = {}
        for token in self.ids:
            self.reach[token[:2]] = max(self.reach.get(token[:2], 1), len(token))
        split = next(p for p in settings["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.find_words = regex.compile(split["pattern"]["Regex"]).findall
        self.find_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.words: dict[str, tuple[int, ...]] = {}
        self.tails: dict[str, list[str]] = {}
        self.pairs: dict[tuple[str, str], list[str]] = {}

    def merge(self, symbols: list[str]) -> list[str]:
        """Join the leftmost neighbours of the lowest rank, again and again."""
        rank, after = self.ranks.get, list(range(1, len(symbols) + 1))
        waiting = [(r, i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (r := rank(pair)) is not None]
        heapify(waiting)
        before = list(range(-1, len(symbols) - 1))
        while waiting:
            _, i, one, two = heappop(waiting)
            j = after[i]
            # Neighbours that were joined with others meanwhile no longer read the same.
            if symbols[i] != one or j == len(symbols) or symbols[j] != two:
                continue
            symbols[i], symbols[j], after[i] = one + two, "", after[j]
            if after[j] < len(symbols):
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(symbols) and (r := rank((symbols[left], symbols[right]))) is not None:
                    heappush(waiting, (r, left, symbols[left], symbols[right]))
        return [s for s in symbols if s]

    def symbols(self, text: str) -> list[str]:
        """The single characters of a stretch of a word; the end mark belongs to the last."""
        if text.endswith(self.end) and len(text) > len(self.end):
            body = text[:-len(self.end)]
            return [*body[:-1], body[-1] + self.end]
        return list(text)

    def guess(self, word: str) -> list[str] | None:
        """The longest vocabulary entry at each place; None if a place has none."""
        found, starts, at, stop, ids, tails = [], [], 0, len(word), self.ids, self.tails
        # The end mark is never cut: a piece ends before the last character or takes all.
        last = stop - len(self.end) - 1
        while at < stop:
            if stop - at <= self.longest:
                rest = word[at:]
                if rest in ids:
                    found.append(rest)
                    break
                if rest in tails:
                    found += tails[rest]
                    break
            for to in range(min(at + self.reach.get(word[at:at + 2], 1), last), at, -1):
                if word[at:to] in ids:
                    break
            else:
                return None
            found.append(word[at:to])
            starts.append(at)
            at = to
        # Many words end alike, so what follows their first piece is looked up from now on.
        for i, start in enumerate(starts[1:], 1):
            if stop - start <= self.longest:
                tails[word[start:]] = found[i:]
        return found

    def pair(self, one: str, two: str) -> list[str]:
        """The encoding of two tokens' text on its own, remembered."""
        known = self.pairs.get((one, two))
        if known is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            known = self.pairs[one, two] = self.merge(self.symbols(one + two))
        return known

    def incompatible(self, guesses: list[list[str]]) -> np.ndarray:
        """Which guesses have neighbours that would be encoded otherwise if they stood alone."""
        number = self.ids
        size = np.array([len(g) for g in guesses])
        flat = np.array([number[t] for g in guesses for t in g], dtype=np.int64)
        inner = np.ones(len(flat), dtype=bool)
        inner[np.cumsum(size) - 1] = False
        left = np.flatnonzero(inner)
        code, of = np.unique(flat[left] << 32 | flat[left + 1], return_inverse=True)
        names = self.names
        tokens = [[names[a], names[b]] for a, b in zip((code >> 32).tolist(), (code & 0xFFFFFFFF).tolist())]
        wrong = np.array([self.pair(*t) != t for t in tokens], dtype=bool)
        return np.bincount(np.repeat(np.arange(len(size)), size)[left], weights=wrong[of], minlength=len(size)) > 0

    def correct(self, tokens: list[str]) -> list[str]:
        """The encoding of a word whose guess failed.

        Wrong neighbours are encoded anew until all agree with theirs; a word
        that doesn't settle soon is merged as a whole.
        """
        at, tries = 0, 4 * len(tokens)
        while at + 1 < len(tokens):
            right = self.pair(tokens[at], tokens[at + 1])
            if right == tokens[at:at + 2]:
                at += 1
                continue
            tokens[at:at + 2] = right
            at, tries = max(at - 1, 0), tries - 1
            if not tries:
                return self.merge(self.symbols("".join(tokens)))
        return tokens

    def encode_words(self, words: Iterable[str]) -> None:
        """Remember the ids of distinct words."""
        letters, ids, guessed, guesses = self.letters, self.ids, [], []
        for word in words:
            written = word.encode("utf-8").decode("latin-1").translate(letters) + self.end
            tokens = self.guess(written)
            if tokens is None:
                self.words[word] = tuple([ids[t] for t in self.merge(self.symbols(written)) if t in ids])
            else:
                guessed.append(word)
                guesses.append(tokens)
        if guesses:
            for word, tokens, wrong in zip(guessed, guesses, self.incompatible(guesses).tolist()):
                self.words[word] = tuple([ids[t] for t in (self.correct(tokens) if wrong else tokens)])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; none for a null text."""
        special = [bool(t) and any(s in t for s in self.special) for t in texts]
        plain = [normal(t) if t and not s else "" for t, s in zip(texts, special)]
        stretches = pc.ascii_split_whitespace(pa.array(plain, type=pa.large_string()))
        coded = stretches.flatten().dictionary_encode()
        known = self.known_stretches(coded.dictionary.to_pylist())
        size = np.fromiter(map(len, known), dtype=np.int64, count=len(known))
        flat = np.fromiter(chain.from_iterable(known), dtype="<u4", count=size.sum())
        index = coded.indices.to_numpy()
        ends = np.concatenate([np.zeros(1, dtype=np.int64), np.cumsum(size[index])])
        place = np.arange(ends[-1]) + np.repeat((np.cumsum(size) - size)[index] - ends[:-1], size[index])
        bounds = ends[stretches.offsets.to_numpy()]
        found = np.split(flat[place], bounds[1:-1])
        return [self.with_special(t) if s else ids for t, s, ids in zip(texts, special, found)]

    def known_stretches(self, stretches: list[str]) -> list[tuple[int, ...]]:
        """Ids of distinct stretches between blanks; most are a word, others hold several."""
        for cache in (self.words, self.tails):
            if len(cache) > REMEMBERED:
                cache.clear()
        known = self.words
        fresh = [w for w in stretches if w not in known]
        mixed = {w: self.find_words(w) for w in fresh if not w.isalpha()}
        self.encode_words({w for w in fresh if w not in mixed}.union(*mixed.values()).difference(known))
        mixed = {w: tuple([i for word in words for i in known[word]]) for w, words in mixed.items()}
        return [mixed[w] if w in mixed else known[w] for w in stretches]

    def with_special(self, text: str) -> np.ndarray:
        """Ids of a text in which special tokens are written out."""
        parts, at = [], 0
        for found in self.find_special.finditer(text):
            parts += [*self.encode([text[at:found.start()]]), np.array([self.special[found.group()]], dtype="<u4")]
            at = found.end()
        return np.concatenate(parts + self.encode([text[at:]]))

    def decode(self, ids: np.ndarray) -> str:
        """Tokens as the vocabulary writes them, separated by blanks."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


def normal(text: str) -> str:
    """Composed characters, in lower case letter by letter."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text)
        if "Σ" in text:  # str.lower() has another form of this letter at a word's end
            text = text.replace("Σ", "σ")
    return text.lower()


def load_tokenizer(spark: SparkSession, path: str) -> str:
    """Settings of a tokenizer file, from any store that Spark reads or a local path."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, text: str, settings: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with ``ids`` (token ids of the whole text) and ``decoded``.

    A null or blank text has no ids and decodes to an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"settings": settings})
    return _with_tokens(docs, text, shared, keep, "ids array<int>, decoded string",
                        lambda coder, ids: (ids.astype(np.int32), coder.decode(ids)))


def token_digests(docs: DataFrame, text: str, settings: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with ``n_tokens``, and SHA-256 of the ids and of the decoded text.

    The ids are hashed as little-endian unsigned 32-bit integers.  This tells
    whether two encodings agree without storing them.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"settings": settings})
    return _with_tokens(docs, text, shared, keep, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                        lambda coder, ids: (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                                            hashlib.sha256(coder.decode(ids).encode("utf-8")).hexdigest()))


def _with_tokens(docs: DataFrame, text: str, shared, keep: list[str], columns: str, describe) -> DataFrame:
    rows = docs.select(*[f"`{c}`" for c in keep], f"`{text}`")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]] + [columns])
    names = [*keep, *[c.split()[0] for c in columns.split(", ")]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker process keeps the broadcast dictionary, and with it what earlier tasks learned.
        known = shared.value
        coder = known["coder"] = known.get("coder") or WordEncoder(known["settings"])
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [describe(coder, ids) for ids in coder.encode(part.column(part.num_columns - 1).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *[pa.array(list(x)) for x in zip(*found)]], names=names)
    return rows.mapInArrow(run, schema)
