"""Token ids: each word is encoded once, whatever its case and the marks after it."""

from __future__ import annotations

import pyarrow as pa
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from sitesift.llm import tokens


class Recorder:
    """Passes texts on to a tokenizer and remembers their words."""

    def __init__(self, tokenizer):
        self.tokenizer, self.words = tokenizer, []

    def encode_batch_fast(self, texts, add_special_tokens):
        self.words += [word for text in texts for word in text.split()]
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=add_special_tokens)


def _tokenizer() -> Tokenizer:
    letters = "abcdé!#'"
    vocabulary = {t: i for i, t in enumerate(["?", *letters, *(c + "</w>" for c in letters)])}
    whole = Tokenizer(models.BPE(vocabulary, [], unk_token="?", end_of_word_suffix="</w>"))
    whole.normalizer = normalizers.Lowercase()
    whole.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return whole


def test_a_word_is_encoded_once(monkeypatch):
    monkeypatch.setattr(tokens, "SLAB_BYTES", 10)
    whole = _tokenizer()
    encoder = tokens.Encoder(whole.to_str())
    encoder.tokenizer = recorder = Recorder(whole)
    texts = ["ab! AB## aB", None, "", "é\ncd!\n\nCD ab##", "a'b  ab!"]
    got = [ids.tolist() for ids in encoder.encode(pa.array(texts))]
    assert got == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert sorted(recorder.words) == ["!", "##", "a'b", "ab", "cd", "é"]


def test_no_texts_and_empty_texts():
    encoder = tokens.Encoder(_tokenizer().to_str())
    assert list(encoder.encode([])) == []
    assert [len(ids) for ids in encoder.encode([None, "", " \n "])] == [0, 0, 0]
