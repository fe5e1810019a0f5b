"""Ids and spans of the remembering encoder against encoding each text whole."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marginlens.llm import tokens
from marginlens.llm.tokens import Encoder, tokenizer_path

PIECES = ["the", "The", "it's", "don't", "naïve", "été", "12345", "...", "a|b", "|", "~", "<|endoftext|>", "<", "x\ny", "\n", "\t", "\n\n", "日本語", "🙂", "'s", "", "Ω-3"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = tokenizer_path(request.param)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    return Encoder(path), whole


@pytest.fixture(scope="module")
def spans_and_ids():
    path = tokenizer_path("byte_bpe_50k.json")
    return Encoder(path, spans=True), Encoder(path)


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.one_of(st.none(), st.lists(st.sampled_from(PIECES)).map(" ".join), st.text()), max_size=4))
def test_ids_equal_encoding_whole_texts(both, texts):
    encoder, whole = both
    got = encoder.ids(texts)
    assert got == [b"".join(i.to_bytes(4, "little") for i in whole.encode(x or "", add_special_tokens=False).ids) for x in texts]


@pytest.mark.parametrize("text", ["x \u00a0 \u00a0 y", "\u00a0 \u00a0", "a  b   c", "x\n  \n y ", "it's,then.\nNow", "dió él, sí."])
def test_white_space_and_punctuation_are_cut_without_changing_ids(both, text):
    encoder, whole = both
    assert encoder.ids([text, text]) == [b"".join(i.to_bytes(4, "little") for i in whole.encode(text, add_special_tokens=False).ids)] * 2


def test_a_word_is_learned_once_whatever_punctuation_follows(both):
    encoder, _ = both
    encoder.ids(["a firstword. a firstword, a firstword; a firstword"])
    assert [x for x in encoder._known if "firstword" in x] == [" firstword"]


def test_words_in_use_stay_known_when_the_memory_is_full(monkeypatch):
    path = tokenizer_path("byte_bpe_50k.json")
    encoder, whole = Encoder(path), Tokenizer.from_file(path)
    monkeypatch.setattr(tokens, "REMEMBERED", 4)
    for text in ["one two three four", "one three five", "five three six, one", "a b c d e f three"]:
        assert encoder.ids([text]) == [b"".join(i.to_bytes(4, "little") for i in whole.encode(text, add_special_tokens=False).ids)]
        if text == "one three five":
            assert set(encoder._known) == {"one", " three", " five"}


@settings(max_examples=200, deadline=None)
@given(text=st.lists(st.sampled_from(PIECES)).map(" ".join))
def test_spans_cover_the_text(spans_and_ids, text):
    with_spans, with_ids = spans_and_ids
    spans = with_spans.spans([text])[0]
    assert {k for start, end in spans for k in range(start, end)} == set(range(len(text)))
    assert len(spans) == len(with_ids.ids([text])[0]) // 4
