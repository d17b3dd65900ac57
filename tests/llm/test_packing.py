import os
import random

import numpy as np
import pytest

from tablecheck.llm.packing import Packer, pack_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_sequences(pieces):
    """Pieces cover each sequence without gaps, up to 4096 or a power of two."""
    sequences = {}
    for piece in pieces:
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at and length > 0
            at += length
        assert at <= 4096 and at & (at - 1) == 0


def test_ids_of_every_document_come_back_whole(documents):
    from tokenizers import Tokenizer

    random.seed(3)
    words = ["It's", "the", "THE", "naïve", "éa", "a.b,c", "%%%", "x&&&", "12", "don't!'s", "<|endoftext|>", "ΑΣ.", "日本", "…,", "word...", "a≮b"]
    texts = [None, "", " \n", "one", " ".join(random.choices(words, k=30_000))]
    texts += ["".join(w + random.choice([" ", "\n", "\t", " ", "  "]) for w in random.choices(words, k=random.randrange(1, 900))) for _ in range(60)]
    docs = documents(enumerate(texts))
    pieces = pack_documents(docs, TOKENIZER, 2).collect()
    check_sequences(pieces)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own[:-1])]).tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}


def test_no_documents_and_repeated_ids(documents):
    assert pack_documents(documents([]), TOKENIZER, 2).collect() == []
    pieces = pack_documents(documents([(7, "same text"), (7, "same text"), (None, "x")]).coalesce(1), TOKENIZER, 2).collect()
    assert sum(p.length for p in pieces if p.doc_id == 7) == 6
    assert sum(p.length for p in pieces if p.doc_id is None) == 2


@pytest.mark.parametrize("low,high", [(1, 4000), (2000, 2100), (64, 65), (1, 5)])
def test_patterns_use_most_rests_uncut(low, high):
    random.seed(1)
    packer = Packer(4096, 0)
    sizes = [random.randint(low, high) for _ in range(5000)]
    pieces = [p for i, n in enumerate(sizes) for p in packer.add(i, n)] + list(packer.pack())
    assert sum(p[2] for p in pieces) == sum(sizes)
    assert len(pieces) < 1.7 * len(sizes)
