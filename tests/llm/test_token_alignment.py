"""Token alignment against a plain walk over both token lists."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterflow.llm import token_alignment
from meterflow.llm.encoding import byte_alphabet

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

# Made-up texts: white space of all kinds, special strings, characters of several bytes, long runs, repeated rows.
TEXTS = [
    "The river runs, slowly.\nThe  old bridge  stands\n\n  near it ", " leading", "trailing ", " ", "  ", "\n", "a\n  b\n\tc  \t d",
    "x;\r\ny\r", "<|endoftext|> and <s> </s> <unk>", "日本語のテキスト 𝄞 é ﬁ …", "a\x00b\x1c \x85c\xa0 d", "un▁der▁score", "▁", "x" * 3000,
    "ab" * 200 + " " * 70 + "!" * 90, "Überraschung! L'été, I'm don't 1234567 $$$ ###\n###", None, "", "same text", "same text", "1 2 3\t\t\t4"]


def expected(texts):
    a_model, b_model = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    to_byte = byte_alphabet()
    rows, documents = [], Counter()
    for text in texts:
        full = (" " + (text or "")).encode()
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(to_byte[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if (p := b_model.id_to_piece(i)).startswith("<0x") else p.replace("▁", " ").encode() for i in b]
        groups = []
        if text and b"".join(a_bytes) == full == b"".join(b_bytes):
            i = j = i0 = j0 = at_a = at_b = 0
            while i < len(a):
                if at_a <= at_b:
                    at_a, i = at_a + len(a_bytes[i]), i + 1
                else:
                    at_b, j = at_b + len(b_bytes[j]), j + 1
                while at_b < at_a and j < len(b):
                    at_b, j = at_b + len(b_bytes[j]), j + 1
                if at_a == at_b:
                    groups.append((a[i0:i], b[j0:j]))
                    i0, j0 = i, j
        links = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        documents.update(links.keys())
        rows.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), groups, links))
    highest = defaultdict(int)
    for (x, _), n in documents.items():
        highest[x] = max(highest[x], n)
    return [(n_a, n_b, len(groups), sum(links.values()), ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups),
             sum(n for pair, n in links.items() if documents[pair] == highest[pair[0]]), sum(n * documents[pair] for pair, n in links.items()))
            for n_a, n_b, groups, links in rows]


@pytest.mark.parametrize("most", [10, token_alignment.FREQUENT])
def test_groups_and_counts(spark, most):
    random = np.random.default_rng(4)
    texts = TEXTS + [" ".join(random.choice("the of and river stone bright über été walks slowly near 42 ,".split(), 30)) for _ in range(40)]
    rows = [(i if i % 9 else None, text, i, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long, links string").repartition(3)
    aligned = token_alignment.align_documents(docs.withColumn("doc_id", F.struct("row", "doc_id")), *FILES)
    size = len(token_alignment.load_pair(*FILES).second)
    found = token_alignment.count_links(aligned, size, most).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == expected(texts)
    assert [r.doc_id.doc_id for r in found] == [r[0] for r in rows]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.count_links(token_alignment.align_documents(docs, *FILES), 32000).count() == 0


def test_chunks_beyond_the_limit_are_dropped():
    texts = ["one two three", None, "two three four five", "six one", "x" * 500 + " two"]
    pair = token_alignment.load_pair(*FILES)
    few, many = token_alignment.Chunks(pair, 2), token_alignment.Chunks(pair)
    for text in texts * 2:
        assert few.documents([text])[0].groups == many.documents([text])[0].groups
    assert len(few) == len(few.groups) == 2 and len(many) == 6
