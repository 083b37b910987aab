"""Token ids of words, for tokenizers that cut texts into parts before they merge characters.

Tokens never cross white space, nor the places where such a tokenizer cuts a word into parts. So
the ids of each distinct word are found once for the life of a worker process, from its parts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tourlake.llm import words

#: Distinct words that a worker process remembers; it starts anew beyond that.
REMEMBERED_WORDS = 1_000_000

#: Parts that the tokenizer gets as one line, and lines that it gets at once.
_LINE = 500
_LINES = 20


def read_definition(path: str | None) -> str:
    """A tokenizer definition; by default ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=1)
def part_tokenizer(definition: str, remembered: int = REMEMBERED_WORDS) -> PartTokenizer:
    """The worker process's tokenizer, with all that it remembers from earlier tasks."""
    return PartTokenizer(definition, remembered)


class PartTokenizer:
    """Cuts words into parts and encodes parts."""

    def __init__(self, definition: str, remembered: int = REMEMBERED_WORDS):
        import regex
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.tokenizer, self.remembered = Tokenizer.from_str(definition), remembered
        parsed = json.loads(definition)
        self.special = [t["content"] for t in parsed.get("added_tokens", ())]
        steps = (parsed.get("pre_tokenizer") or {}).get("pretokenizers", ())
        cuts = [s["pattern"]["Regex"] for s in steps if s["type"] == "Split"]
        self._cut = regex.compile(cuts[0]).findall if cuts else lambda word: [word]
        self._ending = parsed["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self._is_last = np.zeros(1 + max(vocabulary.values()), bool)
        if self._ending:
            self._is_last[[i for token, i in vocabulary.items() if token.endswith(self._ending)]] = True
        self.forget()

    def forget(self) -> None:
        self._place: dict[str, int] = {}
        self._ids, self._starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def last_tokens(self) -> list[str]:
        """Texts of the tokens that can end a part, without those that are no valid text."""
        from tokenizers.decoders import ByteLevel

        decode, ending = ByteLevel().decode, self._ending
        texts = {decode([t.removesuffix(ending)]) for t in self.tokenizer.get_vocab() if t.endswith(ending)} if ending else set()
        return sorted(t for t in texts if t and "�" not in t)

    def has_special(self, word: str) -> bool:
        """Whether a word holds a special token, which is found before a text is cut."""
        return any(s in word for s in self.special)

    def parts(self, word: str) -> list[str]:
        """The parts of a word without special tokens, as the vocabulary spells them."""
        return self._cut(word.lower() if word.isascii() else self.tokenizer.normalizer.normalize_str(word))

    def encode_whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode_parts(self, parts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts in a row, and the number of each part's."""
        ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for begin in range(0, len(parts), _LINE * _LINES):
            some = parts[begin : begin + _LINE * _LINES]
            lines = [some[i : i + _LINE] for i in range(0, len(some), _LINE)]
            encoded = self.tokenizer.encode_batch_fast([" ".join(x) for x in lines], add_special_tokens=False)
            for line, tokens in zip(lines, encoded, strict=True):
                found = np.array(tokens.ids, np.uint32)
                ends = np.flatnonzero(self._is_last[found])
                if len(ends) == len(line):
                    ids.append(found)
                    lengths.append(np.diff(ends, prepend=-1))
                else:  # not every part ends with a last token, so they are told apart one by one
                    each = [self.encode_whole(p) for p in line]
                    ids += each
                    lengths.append(np.array([len(x) for x in each], np.int64))
        return np.concatenate(ids), np.concatenate(lengths)

    def _encode_words(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of each word's."""
        parts: list[str] = []
        ends = np.zeros(len(new) + 1, np.int64)
        for i, word in enumerate(new):
            parts += self.parts(word)
            ends[i + 1] = len(parts)
        ids, lengths = self.encode_parts(parts)
        return ids, np.diff(np.concatenate([[0], np.cumsum(lengths)])[ends])

    def _places(self, vocabulary: list[str]) -> np.ndarray:
        """Where the ids of each distinct word are remembered."""
        if len(self._place) > self.remembered:
            self.forget()
        new = [w for w in vocabulary if w not in self._place]
        if new:
            special = [w for w in new if self.has_special(w)]
            whole = [self.encode_whole(w) for w in special]
            plain = [w for w in new if not self.has_special(w)] if special else new
            ids, lengths = self._encode_words(plain)
            self._place.update(zip([*plain, *special], range(len(self._place), len(self._place) + len(new)), strict=True))
            self._ids = np.concatenate([self._ids, ids, *whole])
            lengths = np.concatenate([lengths, np.array([len(x) for x in whole], np.int64)])
            self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(lengths)])
        return np.fromiter(map(self._place.__getitem__, vocabulary), np.int64, len(vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin (one entry more than texts)."""
        found = words.split_words(texts)
        place = self._places(found.vocabulary.to_pylist())[found.codes]
        lengths = self._starts[place + 1] - self._starts[place]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        at = np.arange(total) + np.repeat(self._starts[place] - (ends - lengths), lengths)
        return self._ids[at], np.concatenate([[0], ends])[found.starts]
