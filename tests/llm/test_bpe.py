"""Token ids and decoded texts against the tokenizers library."""

import os
import pickle
import random

import pytest
from tokenizers import Tokenizer

from moodtide.llm.bpe import WordCodec, load_codec
from moodtide.llm.packing import BlankSplitEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", " \n\t", "it's WE'LL don't 'sx", "ΣΑΣ σς", "é ﬁ ½ ² 12345", "<|endoftext|>a<|startoftext|> b", "a\x1cb\x85c d", "x" * 5000]


@pytest.fixture(scope="module")
def codec():
    return load_codec(PATH)


def random_texts(n: int) -> list[str]:
    """Texts of characters from all over Unicode, among them ones that are new or not assigned yet."""
    draw = random.Random(7)
    blocks = [(0x20, 0x7F), (0x80, 0x250), (0x250, 0x3000), (0xA000, 0xD800), (0x10000, 0x1F000), (0x1C80, 0x1C90), (0xA7C0, 0xA7E0), (0x323B0, 0x33480)]
    return ["".join(chr(draw.randrange(*draw.choice(blocks))) for _ in range(draw.randrange(30))) for _ in range(n)]


def test_ids_and_texts_equal_the_tokenizers_library(codec):
    library = Tokenizer.from_file(PATH)
    texts = ODD + random_texts(5000)
    for text, ids in zip(texts, codec.encode_all(texts), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected, ascii(text)
        assert codec.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_null_counts_as_empty(codec):
    assert [len(ids) for ids in codec.encode_all([None, ""])] == [0, 0]


@pytest.mark.parametrize("kind", [WordCodec, BlankSplitEncoder])
def test_tasks_of_one_worker_share_an_encoder(kind, codec):
    """Each task unpickles its encoder anew; copies would add up in the worker's memory."""
    sent = pickle.dumps(kind(codec.spec))
    first = pickle.loads(sent)
    assert type(first) is kind and first.spec == codec.spec
    assert pickle.loads(sent) is first
