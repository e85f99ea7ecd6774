"""Characters that only newer Unicode tables know get the tokenizer library's ids."""

import os

import pytest
from tokenizers import Tokenizer

from timeledger.llm.word_bpe import WordBPE, unassigned


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_ids_of_characters_unknown_to_python(vocabulary):
    rare = [chr(c) for c in range(0x33480) if unassigned()[c]]
    texts = [f"a{c}b {c}{c}1 é" for c in rare]
    library, encoder = Tokenizer.from_str(vocabulary), WordBPE(vocabulary)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode([t.encode() for t in texts])] == expected


def test_common_words_beside_rare_ones_keep_their_place(vocabulary):
    text = "Naïve ͸ <|endoftext|>͸x it's ÉTÉ 12 ͸͸, fin."
    expected = Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids
    assert next(WordBPE(vocabulary).encode([text.encode()])).tolist() == expected
