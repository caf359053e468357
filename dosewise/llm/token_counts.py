"""Token counts of a byte-level pair-merging tokenizer, without building the tokens.

Texts are cut into pre-tokens as the tokenizer does. All pre-tokens not met before are
merged together: they lie end to end in one array, and each round merges, in every
pre-token at once, all occurrences of the pair that ranks lowest there. What is left of a
pre-token is its number of tokens, which is remembered.

A merged symbol only takes part in pairs that rank after the one that made it, so merging
by rounds gives the same symbols as merging pair by pair.

Defined results: null and empty texts have no tokens; a special string inside a text is
one token, as the tokenizer reads it by default; repeated rows count alike; very long
texts and very long words are merged whole; an empty table gives no rows; other columns
stay as they are.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_KNOWN_STRETCHES = 400_000
_NO_PAIR = np.int64(1) << 62

# The split rule of the tokenizer family: contractions, letters, numbers, other signs, white space.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
UNASSIGNED = regex.compile(r"\p{Cn}")
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# White space and what follows it: no pre-token reaches over the end of such a stretch.
STRETCHES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: printable ones for themselves, the others from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class PairMerger:
    """Counts what is left of byte strings when pairs are merged in the order of their ranks."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        self.byte_ids = np.array([vocabulary[letter] for letter in byte_letters()], np.int64)
        pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = np.append(keys[order], _NO_PAIR), np.append(order, _NO_PAIR)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], _NO_PAIR)

    def counts(self, words: list[bytes]) -> np.ndarray:
        """The number of symbols that each of the non-empty ``words`` ends up with."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        result, names = lengths.copy(), np.arange(len(words))
        ids = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        # rank[i] belongs to the pair of symbols i and i + 1; the last symbol of a word has none.
        rank = np.append(self._rank(ids[:-1], ids[1:]), _NO_PAIR)[:len(ids)]
        rank[np.cumsum(lengths) - 1] = _NO_PAIR
        while len(names):
            lowest = np.minimum.reduceat(rank, np.cumsum(lengths) - lengths)
            going_on = lowest < _NO_PAIR
            if not going_on.all():
                result[names[~going_on]] = lengths[~going_on]
                stays = np.repeat(going_on, lengths)
                ids, rank = ids[stays], rank[stays]
                names, lengths, lowest = names[going_on], lengths[going_on], lowest[going_on]
                if not len(names):
                    break
            word = np.repeat(np.arange(len(names)), lengths)
            at = np.flatnonzero(rank == lowest[word])
            # In a run of one repeated symbol, pairs overlap: every second one is merged, from the left.
            fresh = np.concatenate(([True], np.diff(at) > 1))
            run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            ids[at] = self.merged[rank[at]]
            lengths = lengths - np.bincount(word[at], minlength=len(names))
            stays = np.ones(len(ids), bool)
            stays[at + 1] = False
            ids, rank = ids[stays], rank[stays]
            changed = at - np.arange(len(at))
            changed = np.concatenate([changed, np.maximum(changed - 1, 0)])
            rank[changed] = self._rank(ids[changed], ids[np.minimum(changed + 1, len(ids) - 1)])
            rank[np.cumsum(lengths) - 1] = _NO_PAIR
        return result


class TokenCounter:
    """Counts the tokens of texts and remembers the counts of stretches already met, up to a bounded number."""

    def __init__(self, tokenizer_file: str):
        described = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        self.merger = PairMerger(described["model"]["vocab"], described["model"]["merges"])
        special = sorted((token["content"] for token in described["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.file, self.library = tokenizer_file, None
        self.known: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> list[int]:
        parts = [self.special.split(text or "") if self.special else [text or ""] for text in texts]
        stretches = [[s for part in text for s in STRETCHES.findall(part)] for text in parts]
        if len(self.known) > MOST_KNOWN_STRETCHES:
            self.known.clear()
        new = set().union(*stretches) - self.known.keys()
        if new:
            self._learn(list(new))
        return [sum(map(self.known.__getitem__, found)) + len(text) - 1 for found, text in zip(stretches, parts)]

    def _learn(self, stretches: list[str]) -> None:
        words = [self._pre_tokens(stretch) for stretch in stretches]
        distinct = {word: i for i, word in enumerate(dict.fromkeys(w for found in words for w in found))}
        counts = self.merger.counts([word.encode("utf-8") for word in distinct]).tolist()
        self.known.update((stretch, sum(counts[distinct[w]] for w in found)) for stretch, found in zip(stretches, words))

    def _pre_tokens(self, stretch: str) -> list[str]:
        if not UNASSIGNED.search(stretch):
            return PRE_TOKENS.findall(stretch)
        # Unicode versions differ in which signs they know, so the tokenizer itself has to say what it takes for a letter.
        if self.library is None:
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_file(self.file).pre_tokenizer
        return [stretch[start:end] for _, (start, end) in self.library.pre_tokenize_str(stretch)]


def with_token_counts(documents: DataFrame, tokenizer_file: str, text_column: str = "text",
                      bytes_column: str = "n_bytes", tokens_column: str = "n_tokens") -> DataFrame:
    """``documents`` with the UTF-8 length and the number of tokens of each whole text.

    ``tokenizer_file`` must be readable by every executor. Result columns replace columns of the same name.
    """
    state: list[TokenCounter] = []

    def count(texts: pa.Array) -> pa.Array:
        if not state:
            state.append(TokenCounter(tokenizer_file))
        found: list[int] = []
        for start in range(0, len(texts), 256):
            found += state[0].count(texts.slice(start, 256).to_pylist())
        return pa.array(found, pa.int64())

    text = F.col(text_column)
    return documents.withColumns({bytes_column: F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
                                  tokens_column: F.arrow_udf(count, "long")(text)})
