"""Token alignment against whole texts read by both libraries. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from daybook.llm import token_alignment

ODD = [
    None, "", " ", "a", "  two  spaces ", "line\nbreak\r\n\tx", "<s> <|endoftext|> </s><unk>", "a▁b", "naïve 日本語のテキスト 😀😀 x", "\x00 \x7f\x1f y",
    "1234567 12 3.1415", "don't we'll", "é ﬁn", "　wide \xa0 x", "nospace" * 300, "long words again " * 60,
]


def made_texts():
    pick = random.Random(7)
    words = ["the", "Tokenization", "of", "unaligned", "über", "ants,", "x=1;", "and", "\n", ""]
    return ODD + [" ".join(pick.choice(words) for _ in range(pick.randrange(1, 40))) for _ in range(40)] + ["the ants", "the ants"]


def plain_groups(text, a_tokenizer, b_model):
    """Groups by comparing the byte offsets at which tokens of the whole text end."""
    if not text:
        return []
    a = a_tokenizer.encode(" " + text, add_special_tokens=False)
    b = b_model.encode(text)
    pieces = [b_model.id_to_piece(i) for i in b]
    b_bytes = [bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode() for p in pieces]
    if b"".join(b_bytes) != (" " + text).encode():
        return []
    a_ends = [sum(map(len, a.tokens[: i + 1])) for i in range(len(a.ids))]  # a sign for each byte
    b_ends = [sum(map(len, b_bytes[: i + 1])) for i in range(len(b))]
    groups, start = [], 0
    for end in sorted({*a_ends} & {*b_ends}):
        within = range(start + 1, end + 1)
        groups.append(([i for i, e in zip(a.ids, a_ends, strict=True) if e in within], [i for i, e in zip(b, b_ends, strict=True) if e in within]))
        start = end
    return groups


def expected(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a_tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_tokenizer.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    found = [plain_groups(text, a_tokenizer, b_model) for text in texts]
    links = [[(a, b) for own, other in groups for a in own for b in other] for groups in found]
    counts = Counter(pair for own in links for pair in set(own))
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    for i, (groups, own) in enumerate(zip(found, links, strict=True)):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        sizes = sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(own)
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        yield i, *sizes, digest, sum(counts[p] == highest[p[0]] for p in own), sum(counts[p] for p in own)


@pytest.mark.parametrize("size", [1 << 16, 5])
def test_links(spark, monkeypatch, size):
    monkeypatch.setattr(token_alignment, "CHUNK_CHARACTERS", size)
    monkeypatch.setattr(token_alignment, "BLOCK_DOCUMENTS", 7)
    texts = made_texts()
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string")
    found = token_alignment.linked_tokens(documents).collect()
    assert sorted(map(tuple, found)) == list(expected(texts))


def test_fragments_join_in_any_order():
    folder = os.environ["TOKENIZER_DIR"]
    aligner = token_alignment.Aligner(f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")
    pick = random.Random(3)
    for text in filter(None, made_texts()):
        cuts = sorted(pick.randrange(len(text) + 1) for _ in range(4))
        ends = [0, *cuts, len(text)]
        parts = [token_alignment.fragment(aligner, text[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
        while len(parts) > 1:
            i = pick.randrange(len(parts) - 1)
            parts[i : i + 2] = [token_alignment.join_fragments(aligner, *parts[i : i + 2])]
        whole, once = token_alignment.close(aligner, parts[0]), token_alignment.close(aligner, token_alignment.Fragment(text))
        assert whole.text == once.text and (once.sizes is None or list(whole.sizes) == list(once.sizes))


def test_rows_without_id_and_empty_table(spark):
    documents = spark.createDataFrame([(None, "the ants"), (None, "the ants")], "doc_id long, text string")
    assert [(r.doc_id, r.count_sum) for r in token_alignment.linked_tokens(documents).collect()] == [(None, 6)] * 2
    assert token_alignment.linked_tokens(documents.limit(0)).count() == 0
