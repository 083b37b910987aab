"""Count the tokens of texts without merging the words that are a token as a whole.

Most words of a text are entries of the tokenizer's vocabulary. An entry counts as one token only
if the tokenizer proves it: merges can also lead to other tokens that win over the entry. The proof
runs once, on the driver, over the whole vocabulary; words are then cut into parts, proven parts
are counted directly, and only the rest is merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tourlake.llm import words
from tourlake.llm.token_parts import REMEMBERED_WORDS, PartTokenizer, part_tokenizer, read_definition

#: Text bytes counted at once: the more, the fewer distinct words are looked up again.
SLICE_BYTES = 4 << 20


def whole_tokens(tokenizer: PartTokenizer) -> frozenset[str]:
    """Vocabulary strings that texts can hold as one part and that encode alone as one token."""
    candidates = [t for t in tokenizer.last_tokens() if not tokenizer.has_special(t) and tokenizer.parts(t) == [t]]
    _, lengths = tokenizer.encode_parts(candidates)
    return frozenset(t for t, n in zip(candidates, lengths.tolist(), strict=True) if n == 1)


class TokenCounter:
    """Token counts of texts; the counts of distinct words are remembered."""

    def __init__(self, tokenizer: PartTokenizer, whole: frozenset[str]):
        self.tokenizer, self.whole = tokenizer, whole
        self.known: dict[str, int] = {}

    def _learn(self, new: list[str]) -> None:
        """Count words not met before: proven parts directly, the other parts by merging them."""
        rest, owners = [], []
        for word in new:
            if self.tokenizer.has_special(word):
                self.known[word] = len(self.tokenizer.encode_whole(word))
                continue
            parts = self.tokenizer.parts(word)
            merged = [p for p in parts if p not in self.whole]
            self.known[word] = len(parts) - len(merged)
            rest += merged
            owners += [word] * len(merged)
        for word, n in zip(owners, self.tokenizer.encode_parts(rest)[1].tolist(), strict=True):
            self.known[word] += n

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        found = words.split_words(texts)
        vocabulary = found.vocabulary.to_pylist()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self._learn([w for w in vocabulary if w not in self.known])
        per_word = np.fromiter(map(self.known.__getitem__, vocabulary), np.int64, len(vocabulary))[found.codes]
        return np.diff(np.concatenate([[0], np.cumsum(per_word)])[found.starts])


# The counter of this worker process, for the tokenizer that it was last asked for.
_counter: list[TokenCounter] = []


def _counter_for(definition: str, whole: frozenset[str]) -> TokenCounter:
    tokenizer = part_tokenizer(definition)
    if not _counter or _counter[0].tokenizer is not tokenizer:
        _counter[:] = [TokenCounter(tokenizer, whole)]
    return _counter[0]


def token_count(text: Column | str, spark: SparkSession, tokenizer: str | None = None) -> Column:
    """Number of tokens of each whole text, as the tokenizer's own library gives it without added tokens.

    ``tokenizer`` is the path of a tokenizer definition (default: ``word_bpe_49k.json`` in
    ``TOKENIZER_DIR``). Null and empty texts have none. Special tokens inside a text count as the
    library reads them, as one token each. Every row is counted on its own, so repeated rows count alike.
    """
    words.prepare_python(spark)
    definition = read_definition(tokenizer)
    shared = spark.sparkContext.broadcast((definition, whole_tokens(part_tokenizer(definition))))

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        counter = _counter_for(*shared.value)
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        counts = [counter.count(words.text_column(s, "text")) for s in words.slices([batch], "text", SLICE_BYTES)]
        return pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64))

    return run(text)
