"""Token groups and links against a plain version, on texts made up for these tests."""

import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from gridpulse.llm import alignment


@pytest.fixture(scope="module")
def definitions():
    files = []
    for name in (alignment.FIRST_VOCABULARY, alignment.SECOND_VOCABULARY):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    return files


def test_merged_shares_equal_one_merge():
    rng = random.Random(1)
    for _ in range(300):
        x, y = (np.array(list(accumulate(rng.randint(1, 4) for _ in range(rng.randint(0, 60)))), np.int64)
                for _ in range(2))
        common = sorted(set(x.tolist()) & set(y.tolist()))
        before = [[sum(c < v for c in common) for v in z] for z in (x, y)]
        assert [g.tolist() for g in alignment.merge_groups(x, y, rng.choice([1, 3, 64]))] == before


TEXTS = ["A plain sentence, with some words.", "don't  stop\t \n now", " leading and trailing  ", "x" * 3000,
         "naïve café  wide　 space", "日本語のテキスト と english", "<|endoftext|> </s> <s> [INST]", "\x00 \x1f",
         "a marked ▁ word", "", None, " ", "\n", "🙂🙂 ok", "the the the the", "A plain sentence, with some words."]


def plain(texts, definitions):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    first, second = Tokenizer.from_str(definitions[0].decode()), SentencePieceProcessor(model_proto=definitions[1])
    first.encode_special_tokens = True
    a_bytes = alignment.byte_level_tokenizer(definitions[0]).tokens.to_pylist()
    b_bytes = alignment.piece_tokenizer(definitions[1]).tokens.to_pylist()
    documents, found = Counter(), []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        whole = (" " + (text or "")).encode()
        if b"".join(a_bytes[i] for i in a) != whole or b"".join(b_bytes[i] for i in b) != whole:
            found.append(([], [], [], Counter()))
            continue
        ends = [list(accumulate(len(names[i]) for i in ids)) for names, ids in ((a_bytes, a), (b_bytes, b))]
        groups, start = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for i, e in zip(ids, own) if start < e <= end] for ids, own in zip((a, b), ends)])
            start = end
        links = Counter((i, j) for p, q in groups for i in p for j in q)
        documents.update(links.keys())
        found.append((a, b, groups, links))
    best = Counter()
    for (i, _), n in documents.items():
        best[i] = max(best[i], n)
    return [(len(a), len(b), len(groups), sum(links.values()),
             sum(n for pair, n in links.items() if documents[pair] == best[pair[0]]),
             sum(n * documents[pair] for pair, n in links.items()),
             ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups))
            for a, b, groups, links in found]


@pytest.mark.parametrize("max_shared", [10**6, 20, 0])
def test_equals_plain_version(spark, definitions, max_shared):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, pair string").repartition(2)
    rows = alignment.aligned_tokens(docs, *definitions, max_shared=max_shared).collect()
    assert [tuple(r)[1:] for r in sorted(rows)] == plain(TEXTS, definitions)


def test_repeated_and_missing_ids(spark, definitions):
    docs = spark.createDataFrame([(1, "two words"), (1, "two words"), (None, "two words")], "doc_id long, text string")
    rows = alignment.aligned_tokens(docs, *definitions, max_shared=0).collect()
    assert len(rows) == 3 and len({tuple(r)[1:] for r in rows}) == 1 and rows[0]["count_sum"] == 3 * rows[0]["n_links"]
    assert alignment.aligned_tokens(docs.limit(0), *definitions).count() == 0
