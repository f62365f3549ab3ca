"""Piecewise encoding gives the ids of whole texts, whatever the white space."""

import random

from orderlens.llm.tokenizing import TextEncoder, tokenizer_file


def test_same_ids_as_whole_texts():
    rng = random.Random(8)
    parts = [" ", " ", " ", "\n", "\n", "\t", "\r\n", "  ", "\n\n", "\x00", "\x1c", " ", " ", "a", "word", "It's", ".", ",", "?!", "12", "…", "é", "!", "日本"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(4000)]
    texts += ["a  b", "a   b", "a\n", "a \n", "a\n\n", "\n a", " a ", " ", "\n", "a\t b", "a\t\nb", "a\t", "\ta\n b"]
    coder = TextEncoder(tokenizer_file(), memory=500)
    got = [ids.tolist() for low in range(0, len(texts), 50) for ids in coder.encode(texts[low : low + 50])]
    assert got == [coder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [len(x) for x in coder.encode([None, ""])] == [0, 0]


def test_few_pieces_give_the_lengths_of_whole_texts():
    rng = random.Random(9)
    parts = [" ", "  ", "\n", "\x85", "\xa0", "\u1680", "\u2003", "\u2028", "\u205f", "\u3000", "\x1f", "\x7f", "it", "It's", "'", "ll", "7", "é", "”", "×", "日", ".", ",", "-", "😀"]
    texts = [None, *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000))]
    coder = TextEncoder(tokenizer_file())
    want = [coder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in coder.encode(texts)] == want
    assert coder.lengths(texts).tolist() == [len(x) for x in want]
    assert coder.lengths([]).tolist() == []
    coder = TextEncoder(tokenizer_file())
    coder.lengths(["the word, the word. the word; (the word) the word's"])
    assert len(coder.known) < 12
