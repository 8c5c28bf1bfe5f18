"""Token counts of every prefix of a text, so that cutting a text needs no second encoding.

Byte-pair encoding has a property that makes prefixes cheap: the tokens of a
word's first ``i`` symbols are the tokens of its first ``j`` symbols and one
more, for exactly one ``j``.  A dynamic programme over the symbols finds that
last token from the entries before it, so one pass over a word gives the count
of each of its prefixes.  Words are split by white space and counted once per
process; a text's counts are those of its words, added up.

This holds for tokenizer files whose tokens mark the end of a word
(``end_of_word_suffix``) and whose text is brought to its composed form and
lower case first.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# How these tokenizer files cut a text into words: endings after an apostrophe, letters, single digits, the rest.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
ENDINGS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
ASCII_WORDS = re.compile("|".join([*ENDINGS, "[a-z]+", "[0-9]", "[^a-z0-9]+"]))
SPACES = str.maketrans("\t\n\v\f\r", "     ")
CACHED_RUNS = 300_000
CACHED_LENGTH = 64
TAIL = 65  # symbols; no token is longer
CACHED_PREFIXES = 1_000_000
BATCH_CHARACTERS = 4_000_000

# Of the first symbols of a word: their tokens if the word goes on, the last of these tokens, their tokens if it ends.
Entry = tuple[int, str, int]
NOTHING: Entry = (0, "", 0)


class Vocabulary:
    """Tokens and merges of a tokenizer file, and which tokens may follow each other."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        model = parts["model"]
        patterns = [p["pattern"]["Regex"] for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        if not model.get("end_of_word_suffix") or patterns != [WORD_PATTERN]:
            raise ValueError(f"{path}: only vocabularies with word ends and the usual word pattern are supported")
        self.end = model["end_of_word_suffix"]
        self.tokens = set(model["vocab"])
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.made = {"".join(pair): (rank, pair) for pair, rank in self.ranks.items()}
        self.longest = max(len(t.removesuffix(self.end)) for t in self.tokens)
        if self.longest > TAIL:
            raise ValueError(f"{path}: a token of {self.longest} symbols is too long")
        own = {t.removesuffix(self.end) for t in self.tokens} - {""}
        self.endings: dict[str, tuple | None] = dict.fromkeys(t[i:] for t in own for i in range(len(t)))
        self.marks = [t["content"] for t in parts["added_tokens"]]
        self.split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self.kinds: dict[str, str] = {}
        self.symbols_of: dict[str, str] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        self.entries: dict[str, Entry] = {}

    def kind(self, character: str) -> str:
        """``letter``, ``digit``, ``space`` or ``other``, as the library's own splitting shows."""
        found = self.kinds.get(character)
        if found is None:
            if not self.split(character):
                found = "space"
            elif len(self.split("a" + character)) == 1:
                found = "letter"
            else:
                found = "other" if len(self.split("!" + character)) == 1 else "digit"
            self.kinds[character] = found
        return found

    def symbols(self, character: str) -> str:
        """One printable symbol per UTF-8 byte of ``character``."""
        found = self.symbols_of.get(character)
        if found is None:
            found = self.symbols_of[character] = "".join(piece for piece, _ in self.split(character))
        return found

    def encode(self, symbols: list[str]) -> list[str]:
        """Merge ``symbols`` pair by pair, always the pair of the lowest rank that stands first."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2:]]
        return symbols

    def follows(self, before: str, token: str) -> bool:
        """Whether the two tokens stay apart when they are encoded together (``before`` may be empty)."""
        found = self.fits.get((before, token))
        if found is None:
            if before:
                found = self.follows("", token) and self._stay_apart(before, token)
            else:
                own = list(token.removesuffix(self.end))
                if len(own) < len(token):
                    own[-1] += self.end
                found = self.encode(own) == [token]
            self.fits[before, token] = found
        return found

    def _stay_apart(self, left: str, right: str) -> bool:
        """Undo the merges behind both tokens, latest first, and look for an earlier one across their border.

        Of equal merges the one further left comes first.
        """
        before = len(self.ranks)
        while self.ranks.get((left, right), before) >= before:
            made, own = self.made.get(left), self.made.get(right)
            if made is None and own is None:
                return True
            if own is None or (made is not None and made[0] > own[0]):
                before, left = made[0], made[1][1]
            else:
                before, right = own[0] + 1, own[1][0]
        return False

    def entry(self, before: list[Entry], tail: str) -> Entry:
        """The entry of a word's symbols from those of its shorter prefixes.

        ``tail`` holds the last :data:`TAIL` symbols; a shorter one is the whole word, which is remembered.
        """
        known = self.entries.get(tail)
        if known is not None:
            return known
        found = tail[-1]
        for length in range(2, len(tail) + 1):
            if tail[-length:] not in self.endings:
                break
            found = tail[-length:]
        candidates = self.endings[found] or self._candidates(found)
        inner, last = self._last(before, candidates[0])
        known = (inner, last, self._last(before, candidates[1])[0])
        if len(tail) < TAIL:
            if len(self.entries) >= CACHED_PREFIXES:
                self.entries.clear()
            self.entries[tail] = known
        return known

    def _candidates(self, symbols: str) -> tuple[list[tuple[int, str]], list[tuple[int, str]]]:
        """Tokens that ``symbols`` end with, longest first: those within a word and those at its end."""
        parts = [(n, symbols[-n:]) for n in range(len(symbols), 0, -1)]
        found = self.endings[symbols] = ([(n, t) for n, t in parts if t in self.tokens],
                                         [(n, t + self.end) for n, t in parts if t + self.end in self.tokens])
        return found

    def _last(self, before: list[Entry], candidates: list[tuple[int, str]]) -> tuple[int, str]:
        """Tokens up to and with the one candidate that stays apart from the token before it."""
        for length, token in candidates:
            count, own, _ = before[-length]
            fits = self.fits.get((own, token))
            if fits or (fits is None and self.follows(own, token)):
                return count + 1, token
        raise ValueError(f"no token fits at the end of {candidates}")

    def read(self, entries: list[Entry], tail: str, character: str) -> str:
        """Add the entries of one more character of a word; returns its new tail."""
        for symbol in self.symbols_of.get(character) or self.symbols(character):
            tail = (tail + symbol)[-TAIL:]
            entries.append(self.entry(entries, tail))
        return tail


class Prefixes:
    """Counts of all prefixes of one growing run of characters, which may also be cut back."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.characters: list[str] = []
        self.starts: list[int] = []  # per character: where its word starts
        self.closed: list[bool] = []  # per character: whether its word ends here in any case
        self.totals = [0]  # tokens of the first i characters
        self.tail = ""  # last symbols of the last word
        self.entries = [NOTHING]  # of its first 0, 1, ... symbols

    def cut(self, length: int) -> None:
        """Keep the first ``length`` characters."""
        gone = self.characters[length:]
        same = length and self.starts[-1] == self.starts[length - 1]
        del self.characters[length:], self.starts[length:], self.closed[length:], self.totals[length + 1:]
        if same:
            if gone:
                del self.entries[-sum(len(self.vocabulary.symbols(c)) for c in gone):]
            at = max(self.starts[-1], length - TAIL)
            self.tail = "".join(map(self.vocabulary.symbols, self.characters[at:]))[-TAIL:]
        else:
            self._start()
            for c in self.characters[self.starts[-1]:] if length else ():
                self.tail = self.vocabulary.read(self.entries, self.tail, c)

    def append(self, character: str) -> None:
        known, n = self.vocabulary, len(self.characters)
        kind = known.kind(character)
        for ending in ENDINGS:
            at = n + 1 - len(ending)
            if (character == ending[-1] and at >= 0 and self.starts[at:at + 1] == [at] and not self.closed[at]
                    and "".join(self.characters[at:]) + character == ending):
                self.cut(at)
                self._start()
                for c in ending:
                    self._grow(c, at)
                self.closed[-1] = True
                return
        if n and not self.closed[-1] and kind in ("letter", "other") and known.kind(self.characters[-1]) == kind:
            self._grow(character, self.starts[-1])
        elif kind == "space":
            self._start()
            self._put(character, n, True, self.totals[-1])
        else:
            self._start()
            self._grow(character, n)
            self.closed[-1] = kind == "digit"

    def _start(self) -> None:
        self.tail, self.entries = "", [NOTHING]

    def _put(self, character: str, start: int, closed: bool, total: int) -> None:
        self.characters.append(character)
        self.starts.append(start)
        self.closed.append(closed)
        self.totals.append(total)

    def _grow(self, character: str, start: int) -> None:
        self.tail = self.vocabulary.read(self.entries, self.tail, character)
        self._put(character, start, False, self.totals[start] + self.entries[-1][2])


class Runs(dict):
    """Counts by run of characters without ASCII white space, as bytes of 32-bit numbers.

    One number for each character, and the last once more, for the space after it.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.words: dict[str, np.ndarray] = {}

    def __missing__(self, run: str) -> bytes:
        lower = run.lower()
        counts: list[int] = []
        if run.isascii():
            words = ASCII_WORDS.findall(lower)
        elif "'" not in run and "\u03a3" not in run and len(lower) == len(run) and unicodedata.is_normalized("NFC", run):
            words = self._words(lower)
        else:
            words, counts = [], self._composed(run)
        base = 0
        for word in words:  # each counts by itself, whatever stands around it
            own = self.words.get(word) or self._word(word)
            counts += [n + base for n in own] if base else own
            base = counts[-1]
        found = array("I", [*counts, counts[-1] if counts else 0]).tobytes()
        if len(run) <= CACHED_LENGTH:
            if len(self) >= CACHED_RUNS:
                self.clear()
            self[run] = found
        return found

    def _words(self, run: str) -> Iterator[str]:
        for kind, characters in groupby(run, self.vocabulary.kind):
            if kind in ("letter", "other"):
                yield "".join(characters)
            else:
                yield from characters

    def _word(self, word: str) -> list[int]:
        if word in ENDINGS or self.vocabulary.kind(word[0]) == "space":
            prefixes = Prefixes(self.vocabulary)
            for character in word:
                prefixes.append(character)
            counts = prefixes.totals[1:]
        else:
            known, entries, tail = self.vocabulary, [NOTHING], ""
            symbols = "".join(map(known.symbols, word))
            if len(symbols) < TAIL:
                held = known.entries.get
                for i in range(1, len(symbols) + 1):
                    entries.append(held(symbols[:i]) or known.entry(entries, symbols[:i]))
            else:
                for character in word:
                    tail = known.read(entries, tail, character)
            counts = [e[2] for e in entries[1:]]
            if len(symbols) > len(word):
                counts = [counts[i - 1] for i in accumulate(len(known.symbols(c)) for c in word)]
        if len(word) <= CACHED_LENGTH:
            if len(self.words) >= CACHED_RUNS:
                self.words.clear()
            self.words[word] = counts
        return counts

    def _composed(self, run: str) -> list[int]:
        """Counts of a run with characters that may change when they are composed or put in lower case."""
        prefixes, counts = Prefixes(self.vocabulary), []
        cluster, at = "", 0  # characters that may still be composed with the next one, and where they lie
        for character in run:
            if cluster and _composes(cluster, character):
                cluster += character
                prefixes.cut(at)
            else:
                cluster, at = character, len(prefixes.characters)
            for composed in unicodedata.normalize("NFC", cluster):
                for lower in composed.lower():
                    prefixes.append(lower)
            counts.append(prefixes.totals[-1])
        return counts

    def count(self, text: str) -> np.ndarray:
        """Tokens of the first 1, 2, ... characters of ``text``."""
        parts, marked = [], re.split("(" + "|".join(map(re.escape, self.vocabulary.marks)) + ")", text) if "<|" in text else [text]
        base = 0
        for i in range(0, len(marked), 2):  # texts between special tokens, each followed by the token
            mark = marked[i + 1] if i + 1 < len(marked) else ""
            counts = self._plain(marked[i] + mark[:-1])
            if mark:
                own = counts[len(marked[i]) - 1] if marked[i] else 0
                counts = np.r_[counts, own + 1]
            parts.append(counts + base)
            base = int(parts[-1][-1]) if len(parts[-1]) else base
        return np.concatenate(parts)

    def _plain(self, text: str) -> np.ndarray:
        held = [self[run] for run in text.translate(SPACES).split(" ")]
        counts = np.frombuffer(b"".join(held), np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, held), np.int64, len(held)) // 4
        totals = counts[np.cumsum(lengths) - 1]
        counts += np.repeat(np.cumsum(totals) - totals, lengths)
        return counts[:-1]


def _composes(cluster: str, character: str) -> bool:
    """Whether ``character`` belongs to the characters before it when they are composed."""
    normal = lambda s: unicodedata.normalize("NFC", s)
    return not character.isascii() and (unicodedata.combining(character) != 0 or normal(cluster + character) != normal(cluster) + normal(character))


@lru_cache(maxsize=2)
def load(path: str) -> Runs:
    """The counts of a tokenizer file, kept for the whole process."""
    return Runs(Vocabulary(path))


def prefix_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every prefix of every text.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8) and
    ``counts``, an array with the number of tokens of the text's first 1, 2,
    ... characters (code points), each counted as the tokenizer would count
    that prefix by itself, without tokens added at the ends.  Special tokens
    written out in a text count as one.  :func:`tokens_of_prefix` and
    :func:`longest_prefix` read the array.  A null or empty text has an empty
    array.  Ids may be null or repeat; other columns are not read.  The
    tokenizer file must lie at ``tokenizer_path`` on every executor.
    """

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load(tokenizer_path)
        for part in parts:
            begin, held, size = 0, [], 0
            for i, text in enumerate(part.column(2), 1):
                held.append(known.count(text.as_py()))
                size += len(held[-1])
                if size >= BATCH_CHARACTERS or i == part.num_rows:
                    ends = np.cumsum([0, *map(len, held)]).astype(np.int32)
                    counts = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(held).astype(np.int32)))
                    yield pa.RecordBatch.from_arrays([part.column(0)[begin:i], part.column(1)[begin:i], counts], ["doc_id", "n_bytes", "counts"])
                    begin, held, size = i, [], 0

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, counts array<int>")


def tokens_of_prefix(counts: Column, characters: Column | int) -> Column:
    """Tokens of a text's first ``characters`` characters (of the whole text, if it is shorter)."""
    last = F.least(F.lit(characters) if isinstance(characters, int) else characters, F.size(counts))
    return F.coalesce(F.get(counts, last - 1), F.lit(0)).cast("long")


def longest_prefix(counts: Column, tokens: Column | int) -> Column:
    """Characters of the longest prefix that has at most ``tokens`` tokens.

    A longer prefix may have fewer tokens than a shorter one, so the last that
    fits is taken, not the first that does not.
    """
    limit = F.lit(tokens) if isinstance(tokens, int) else tokens
    behind = F.array_position(F.reverse(F.transform(counts, lambda n: n <= limit)), F.lit(True))
    return F.when(behind > 0, F.size(counts) - behind + 1).otherwise(0).cast("long")
