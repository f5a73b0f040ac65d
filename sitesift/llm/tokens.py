"""Token ids of whole texts with a given tokenizer file, and token counts per document."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose ids a worker remembers before it forgets the older half.
REMEMBERED = 700_000
#: Text that is split into words at once. The more, the fewer words are looked up again.
SLAB_BYTES = 16_000_000
#: Marks that may follow a word. An apostrophe is not among them: it may belong to a short form.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text; it is small, and is sent to the executors with the task."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _parts(word: str) -> tuple[str, str]:
    """A word's letters and the marks after them, which a lower-casing tokenizer encodes on their own."""
    core = word.rstrip(MARKS)
    # Lower-casing may turn a letter into several characters, not all of them letters (İ).
    if core.isalpha() and (core.isascii() or core.lower().isalpha()):
        return core, word[len(core):]
    return word, ""


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The worker's encoder, shared by the tasks that it runs one after another."""
    return Encoder(definition)


class Encoder:
    """Encodes texts word by word and remembers words.

    For tokenizers that lower-case texts, drop white space and keep letters apart from
    marks, so that a word's ids do not depend on its neighbours.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: pa.Array | list[str | None]) -> Iterator[np.ndarray]:
        """Yield each text's ids; a null text has none."""
        texts = pc.fill_null(pa.array(texts, pa.large_string()), "")
        slab = np.cumsum(pc.binary_length(texts).to_numpy()) // SLAB_BYTES
        start = 0
        for end in (np.flatnonzero(np.diff(slab, append=-1)) + 1).tolist():
            yield from self._encode(texts.slice(start, end - start))
            start = end

    def _encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = pc.split_pattern(pc.replace_substring(pc.ascii_lower(texts), "\n", " "), " ")
        # Python sees each different word once; its ids are then copied to all its places.
        places = words.flatten().dictionary_encode()
        ids = pa.array(self._ids_of(places.dictionary.to_pylist()), pa.large_binary()).take(places.indices)
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[words.offsets.to_numpy()] // 4
        data = np.frombuffer(data, "<u4", count=ends[-1])
        for start, end in pairwise(ends.tolist()):
            yield data[start:end]

    def _ids_of(self, words: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known = dict(islice(self.known.items(), REMEMBERED // 2))
        parts = [_parts(word) for word in words]
        unseen = set(chain.from_iterable(parts)).difference(self.known)
        self._learn_letters([part for part in unseen if part.isalpha()])
        rest = list(unseen.difference(self.known))
        for part, got in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[part] = np.array(got.ids, dtype="<u4").tobytes()
        known = self.known
        return [known[core] + known[marks] for core, marks in parts]

    def _learn_letters(self, words: list[str]) -> None:
        """Encode words in letters as one text; each ends with a token that ends a word."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
        if len(ends) == len(words):
            data, start = ids.tobytes(), 0
            for word, end in zip(words, ends.tolist()):
                self.known[word] = data[start:end]
                start = end


def with_token_counts(docs: DataFrame, tokenizer: str, *columns, text_col: str = "text",
                      count_col: str = "n_tokens") -> DataFrame:
    """The given columns of ``docs`` and each text's number of tokens, as a narrow table."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kept = docs.select(*columns, F.col(text_col).alias("_text"))
    schema = docs.select(*columns, F.lit(0).cast("long").alias(count_col)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [len(ids) for ids in encoder(shared.value).encode(batch.column(batch.num_columns - 1))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counts, pa.int64())], schema.names)
    return kept.mapInArrow(run, schema)
