"""Byte-pair encoding and decoding with a vocabulary that has word ends.

Encoding runs left to right over a word's symbols.  Every prefix of a word has
exactly one last token: the vocabulary entry that ends there and that merging
leaves apart from the last token of what precedes it.  A suffix automaton of
the vocabulary lists the entries that end at a place, a memoised test tells
whether two tokens stay apart, and the stored tokens are followed back from the
word's end.  The ids equal those of merging pairs by rank.
"""

from __future__ import annotations

import json
import math
import re
import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, pre_tokenizers

BLANK = re.compile(r"[\x20\x09-\x0D]")
CHUNK = re.compile(r"[^\x20\x09-\x0D]+")
# Latin characters, which every version of the character tables treats alike
# and normalising leaves alone; and chunks with others.
PLAIN = r"\x21-\x7E\xA1-\u024F"
HARD = re.compile(rf"[^\x09-\x0D\x20{PLAIN}]")
HARD_CHUNK = re.compile(rf"(?<![^\x20\x09-\x0D])[{PLAIN}]*+[^\x09-\x0D\x20{PLAIN}][^\x20\x09-\x0D]*")
BYTES = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
MAPPED = "\n"  # begins words whose characters already stand for bytes
KEPT_WORDS = 500_000  # encodings that a worker remembers
KEPT_PAIRS = 1_000_000
KEPT_CHARS = 64  # longer words are rare and not remembered
BATCH_CHARS = 4_000_000
BATCH_ROWS = 1000

_codecs: dict[int, Codec] = {}


class Recent(dict):
    """Remembers values for texts, and forgets the longest unused ones."""

    def __init__(self, size: int):
        self.size, self.older = size, {}

    def __missing__(self, text: str):
        """A value from before the last clearing, or None."""
        value = self.older.get(text)
        return value if value is None else self.keep(text, value)

    def keep(self, text: str, value):
        if len(text) <= KEPT_CHARS:
            if 2 * len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[text] = value
        return value


class SuffixAutomaton:
    """Finds, for every prefix of a sequence, the entries that are its suffix.

    A state stands for parts of entries that occur at the same places.  An
    entry is the longest part of its state, as nothing precedes it there.
    """

    def __init__(self, entries: dict[tuple[str, ...], int]):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.entry = [-1]
        for symbols, entry in entries.items():
            state = 0
            for symbol in symbols:
                state = self._extend(state, symbol)
            self.entry[state] = entry
        # The entries that end where a state's longest part does, and where only
        # a shorter one matched: (entry, length), from the longest.
        self.ending: list[tuple[tuple[int, int], ...]] = [()] * len(self.link)
        self.shorter = self.ending[:]
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.shorter[state] = self.ending[self.link[state]]
            own = ((self.entry[state], self.length[state]),) if self.entry[state] >= 0 else ()
            self.ending[state] = own + self.shorter[state] if own else self.shorter[state]

    def _add(self, length: int, follow: dict[str, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        self.entry.append(-1)
        return len(self.next) - 1

    def _split(self, state: int, symbol: str) -> int:
        """The state of exactly ``state``'s longest part plus ``symbol``."""
        target = self.next[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, symbol: str) -> int:
        if symbol in self.next[last]:
            return self._split(last, symbol)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and symbol not in self.next[last]:
            self.next[last][symbol] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, symbol)
        return new


def _names(definition: dict) -> pa.Array:
    """The names of all tokens, by id."""
    names = {i: t for t, i in definition["model"]["vocab"].items()} | {t["id"]: t["content"] for t in definition["added_tokens"]}
    return pa.array([names.get(i) for i in range(max(names) + 1)], pa.string())


def _plain_words(definition: dict) -> regex.Pattern | None:
    """The word pattern, if plain characters need only it and lower case."""
    rules = (definition["normalizer"] or {}).get("normalizers", [])
    steps = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    harmless = [r["type"] in ("NFC", "Lowercase") or r.get("pattern") == {"Regex": "\\s+"} for r in rules]
    if not all(harmless) or {"type": "Lowercase"} not in rules or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
        return None
    split, level = steps
    if not split["invert"] or split["behavior"] != "Removed" or level["add_prefix_space"] or level["use_regex"]:
        return None
    return regex.compile(split["pattern"]["Regex"])


class Codec:
    """A tokenizer file, read for encoding and decoding.

    Of the file's library only the character rules are used (normalising text
    and splitting it into words); they must drop white space.
    """

    def __init__(self, definition: str):
        whole = json.loads(definition)
        model, added = whole["model"], whole["added_tokens"]
        # The library gets no vocabulary, which would only take memory.
        rules = Tokenizer.from_str(json.dumps({**whole, "added_tokens": [], "model": {**model, "vocab": {}, "merges": []}}))
        unsupported = [k for k in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges") if model.get(k)]
        if model["type"] != "BPE" or unsupported or rules.decoder is not None:
            raise ValueError(f"not a plain byte-pair vocabulary: {model['type']} {unsupported}")
        self.rules, self.plain = rules, _plain_words(whole)
        if self._words(" \n") or len(self._words("a b")) != 2:
            raise ValueError("the tokenizer keeps white space")
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens must match text exactly")
        self.added = {t["content"]: t["id"] for t in added}
        self.split_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if added else None

        self.end = model["end_of_word_suffix"] or ""
        merges = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.rank = {pair: rank for rank, pair in enumerate(merges)}
        self.names = _names(whole)
        self.histories: dict[int, list[tuple[float, str, str]]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.known_ids, self.known_words = Recent(KEPT_WORDS), Recent(KEPT_WORDS)
        self.automaton = SuffixAutomaton({tuple(map(sys.intern, self._symbols(t))): i for t, i in model["vocab"].items()})

    def _words(self, text: str) -> list[str]:
        """The words of a text by the library's rules."""
        text = self.rules.normalizer.normalize_str(text) if self.rules.normalizer else text
        return [MAPPED + word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(text)]

    def words(self, text: str) -> list[str]:
        """The words of a text; added tokens are words of their own."""
        words = []
        for part in self.split_added.split(text) if self.split_added else [text]:
            if part in self.added:
                words.append(part)
            elif self.plain and not HARD.search(part):
                words += self.plain.findall(part.lower())
            else:
                at = 0
                for match in (HARD_CHUNK if self.plain else CHUNK).finditer(part):
                    if self.plain:
                        words += self.plain.findall(part[at : match.start()].lower())
                        at = match.end()
                    chunk = match.group()
                    words += self.known_words[chunk] or self.known_words.keep(chunk, self._words(chunk))
                if self.plain:
                    words += self.plain.findall(part[at:].lower())
        return words

    def _symbols(self, name: str) -> list[str]:
        """Single characters; a word's last one carries the word end."""
        if self.end and name.endswith(self.end) and name != self.end:
            body = name[: -len(self.end)]
            return [*body[:-1], body[-1] + self.end]
        return list(name)

    def _history(self, token: int) -> list[tuple[float, str, str]]:
        """The merges that build a token from its characters: rank of the
        next merge, and the first and last part before it."""
        if token not in self.histories:
            parts, steps = self._symbols(self.names[token].as_py()), []
            while True:
                rank, at = min(((self.rank.get(p, math.inf), k) for k, p in enumerate(zip(parts, parts[1:]))), default=(math.inf, 0))
                steps.append((rank, parts[0], parts[-1]))
                if rank == math.inf:
                    break
                whole = parts[at] + parts[at + 1]
                parts[at : at + 2] = [whole]
            self.histories[token] = steps if len(parts) == 1 else []
        return self.histories[token]

    def apart(self, one: int, two: int) -> bool:
        """Whether merging the text of two tokens gives just these two; with
        -1 as the first, whether the second is a result of merges at all.

        Both sides merge by themselves, in order of rank and then of place,
        unless the parts that meet at the border form a pair that comes first.
        """
        left, right = self._history(one) if one >= 0 else [(math.inf, "", "")], self._history(two)
        apart = bool(left and right)
        i = j = 0
        while apart:
            before, _, last = left[i]
            after, first, _ = right[j]
            across = self.rank.get((last, first), math.inf)
            apart = not (across < before and across <= after)
            if before == after == math.inf:
                break
            if before <= after:
                i += 1
            else:
                j += 1
        if len(self.pairs) >= KEPT_PAIRS:
            self.pairs.clear()
        self.pairs[one, two] = apart
        return apart

    def _mapped(self, word: str) -> str:
        """The characters that stand for a word's bytes."""
        if word[0] == MAPPED:
            return word[1:]
        return word if word.isascii() else BYTES.pre_tokenize_str(word)[0][0]

    def encode_words(self, words: list[str]) -> dict[str, list[int]]:
        """Ids of each word.  In sorted order a word goes on from what is
        stored for the beginning that it shares with the one before."""
        encoded = {}
        automaton, pairs = self.automaton, self.pairs
        follow, link, length = automaton.next, automaton.link, automaton.length
        # Of every prefix: its last token, that token's length, and the state
        # and length of its longest suffix that is part of an entry.
        last, sizes, states, matches = prefixes = [-1], [0], [0], [0]
        stored = ""
        for mapped, word in sorted((self._mapped(word), word) for word in words):
            at = 0
            for one, two in zip(stored, mapped[:-1]):
                if one != two:
                    break
                at += 1
            for column in prefixes:
                del column[at + 1 :]
            state, matched = states[at], matches[at]
            # A word's last character carries the word end.
            for symbol in [*mapped[at:-1], mapped[-1] + self.end]:
                at += 1
                target = follow[state].get(symbol)
                while target is None and state:
                    state = link[state]
                    matched = length[state]
                    target = follow[state].get(symbol)
                state, matched = (0, 0) if target is None else (target, matched + 1)
                # Of all entries that end here just one fits what precedes it.
                for token, size in automaton.ending[state] if length[state] == matched else automaton.shorter[state]:
                    pair = last[at - size], token
                    fits = pairs.get(pair)
                    if self.apart(*pair) if fits is None else fits:
                        break
                else:
                    raise ValueError(f"the vocabulary lacks a character of {word[:50]!r}")
                last.append(token)
                sizes.append(size)
                states.append(state)
                matches.append(matched)
            stored = mapped[:-1]
            ids = []
            while at:
                ids.append(last[at])
                at -= sizes[at]
            encoded[word] = ids[::-1]
        return encoded

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of short texts one after another, and the number of each."""
        words, ends = [], [0]
        for text in texts:
            words += self.words(text)
            ends.append(len(words))
        coded = pa.array(words, pa.string()).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        each = [(self.added[word],) if word in self.added else self.known_ids[word] for word in distinct]
        new = self.encode_words([word for word, ids in zip(distinct, each) if ids is None])
        each = [self.known_ids.keep(word, new[word]) if ids is None else ids for word, ids in zip(distinct, each)]
        sizes = np.fromiter(map(len, each), np.int64, len(each))
        flat = np.fromiter(chain.from_iterable(each), np.int32, sizes.sum())
        at = coded.indices.to_numpy()
        stops = np.concatenate([[0], np.cumsum(sizes[at])])
        places = np.repeat((np.cumsum(sizes) - sizes)[at] - stops[:-1], sizes[at]) + np.arange(stops[-1])
        return flat[places], np.diff(stops[ends])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts of any length, and the number of each; giant texts
        are cut between words to bound memory."""
        ids, counts = [np.empty(0, np.int32)], np.zeros(len(texts), np.int64)
        waiting: list[tuple[int, str]] = []
        size = 0
        for number, text in enumerate(texts):
            start = 0
            while start < len(text):
                blank = BLANK.search(text, start + BATCH_CHARS)
                stop = blank.start() if blank else len(text)
                waiting.append((number, text[start:stop]))
                size, start = size + stop - start, stop
                if size >= BATCH_CHARS:
                    self._flush(waiting, ids, counts)
                    size = 0
        self._flush(waiting, ids, counts)
        return np.concatenate(ids), counts

    def _flush(self, waiting: list[tuple[int, str]], ids: list[np.ndarray], counts: np.ndarray) -> None:
        if waiting:
            found, sizes = self._encode([text for _, text in waiting])
            ids.append(found)
            np.add.at(counts, [number for number, _ in waiting], sizes)
            waiting.clear()


def _codec(definition: str) -> Codec:
    """The worker's codec for a tokenizer file, built once."""
    key = hash(definition)
    if key not in _codecs:
        _codecs[key] = Codec(definition)
    return _codecs[key]


def _lists(values: pa.Array, counts: np.ndarray, like: pa.Array) -> pa.ListArray:
    """Lists of ``counts`` values each, NULL where ``like`` is."""
    ends = np.concatenate([[0], np.cumsum(counts)])
    missing = np.append(like.is_null().to_numpy(zero_copy_only=False), False)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32(), mask=missing), values)


def encode_documents(documents: DataFrame, definition: str) -> DataFrame:
    """``doc_id`` and ``ids`` (the token ids of the whole text) of every row.

    ``definition`` is the content of a tokenizer's JSON file.  Strings of its
    special tokens in a text become these tokens.  A NULL text has NULL ids; an
    empty or blank one has none.  Rows that repeat a doc_id are encoded each
    for itself; other columns are not read.
    """
    _codec(definition)  # refuse an unsuitable file before any task runs

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _codec(definition)
        for batch in (whole.slice(at, BATCH_ROWS) for whole in batches for at in range(0, whole.num_rows, BATCH_ROWS)):
            texts = batch.column("text")
            ids, counts = own.encode(pc.fill_null(texts, "").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(pa.array(ids), counts, texts)], ["doc_id", "ids"])

    schema = T.StructType([documents.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return documents.select("doc_id", "text").mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """Add ``text`` to rows with ``ids``: their tokens' names with a space in
    between, as such vocabularies decode (word ends stay visible).

    NULL ids give a NULL text.  A column called ``text`` is replaced.
    """
    # No name holds white space, and Spark splits the constant once.
    names = F.split(F.lit("\n".join(name or "" for name in _names(json.loads(definition)).to_pylist())), "\n", -1)
    return encoded.withColumn("text", F.array_join(F.transform("ids", lambda token: F.get(names, token)), " "))
