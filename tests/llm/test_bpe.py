import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from martkit.llm.bpe import decode, encode

# Made-up texts: special tokens inside words, composed and decomposed letters, long words.
ODD = [
    None, "", " \n", "It's I'LL <|endoftext|>x<|startoftext|> y", "İstanbul ΣΑΣ ½ ²3 東京 👍🏽 é é \x1c\x85　a",
    "a" * 3000, "ab" * 70 + " !!!???", "<|endoftext|", "_a_1_ ''s 're'd 'S",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_same_tokens_as_the_tokenizers_library(rows, documents, path):
    table = rows(*[(-i - 1, t, None) for i, t in enumerate(ODD)]).unionByName(documents, allowMissingColumns=True)
    texts = {r.doc_id: r.text or "" for r in table.collect()}
    library = Tokenizer.from_file(path)
    for r in decode(encode(table, path), path).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(bytes(r.token_ids), "<u4").tolist() == ids, r.doc_id
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_empty_table(documents, path):
    assert decode(encode(documents.limit(0), path), path).count() == 0
