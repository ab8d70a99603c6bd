import os
import struct
from functools import cache
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wikistale.llm.tokens import Encoder


@cache
def tools():
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    return Tokenizer.from_str(definition), Encoder(definition, 2)


@settings(max_examples=600, deadline=None)
@given(st.text(alphabet="aAbeElst'\"’.,!<|>§_-09 \n\t\x0b\x1f\xa0　éÉßÿÀ×÷ªµİıΣςéＡǅК한中😀", max_size=24) | st.text(max_size=12))
def test_ids_by_word_are_those_of_the_whole_text(text):
    text = text.encode("utf-8", "replace").decode()
    plain, words = tools()
    ids = [*plain.encode(text, add_special_tokens=False).ids, 2]
    assert words.encode(text.encode()) == struct.pack(f"<{len(ids)}I", *ids)


def test_special_tokens_and_contractions():
    plain, words = tools()
    for text in ("a<|endoftext|>b", "<|EndOfText|>", "It's we'LL DON'T 'Re o'clock", "x" * 500 + " Y" * 3, "über-Maß,,, (Ça!)"):
        ids = [*plain.encode(text, add_special_tokens=False).ids, 2]
        assert words.encode(text.encode()) == struct.pack(f"<{len(ids)}I", *ids)
