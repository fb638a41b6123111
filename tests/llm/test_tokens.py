import itertools
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tickerforge.llm.byte_bpe import Merger, decode_documents, encode_documents, read_ranks
from tickerforge.llm.chunks import SPLIT_PATTERN
from tickerforge.llm.packing import best_selection, pack_documents, plan_sequences
from tickerforge.llm.prefix_counts import PrefixCounter, count_tokens

# Made-up texts with the odd cases of splitting and merging.
_random = random.Random(5)
TEXTS = [None, "", " ", "  a  b \n\n c\t d", "it's we'll they've 'r 'l !'ll", "a<|endoftext|>b <|endoftext|> <|endo",
         "a" * 3000, "日本語 한국어 😀😀 émigré́ Σας", "\x1c a\x1d\x85 \xa0 b", "=====---- ####", "word, Word. WORD!",
         *("".join(_random.choice("ab 's\n!é1😀lr<|") for _ in range(60)) for _ in range(40))]


def _docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def test_encoding_equals_library_and_decodes(spark, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = read_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = decode_documents(encode_documents(_docs(spark), path), path).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.tokens == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    long_piece = "abcdefgh" * 5000
    pieces = [long_piece, " zyxw", "aaaaaaa", " the", "ÿéÿ"]
    merged = Merger(ranks).encode(pieces)
    for piece in pieces:
        assert np.frombuffer(merged[piece], np.int32).tolist() == library.encode_ordinary(piece)


def test_prefix_counts_equal_library(spark, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)

    def count(text):
        return len(library.encode(text, add_special_tokens=False).ids)

    with open(path, "rb") as file:
        counter = PrefixCounter(file.read())
    for text in TEXTS:
        if text and len(text) < 100:
            assert counter.prefixes(text).tolist() == [count(text[:k]) for k in range(len(text) + 1)]
    for text in [*filter(None, TEXTS), "天地玄黃宇宙洪荒" * 9, "so  \n   it is   <|endoftext|> and..<|endoftext|><|endoftext|>  no"]:
        counts = [count(text[:k]) for k in range(min(len(text), 150) + 1)]
        for budget in range(min(counts[-1], 30)):
            longest = max(k for k, n in enumerate(counts) if n <= budget)
            assert counter.longest_prefix(text[:150], budget) == longest, (text[:150], budget)
    for row in count_tokens(_docs(spark), path, budget=10).collect():
        text = TEXTS[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), count(text), count(text) > 10)
        assert count(text[:row.fits_chars]) <= 10


def test_selection_has_least_slack():
    rng = random.Random(3)
    for _ in range(200):
        items = [rng.randint(1, 30) for _ in range(rng.randint(1, 9))]
        counts = {n: items.count(n) for n in items}
        chosen = best_selection(counts, 40)
        rest = sorted(items)[:-1]
        best = max(sum(c) for k in range(len(rest) + 1) for c in itertools.combinations(rest, k)
                   if sum(c) + max(items) <= 40)
        assert sum(n * k for n, k in chosen.items()) == max(items) + best
        assert all(k <= counts[n] for n, k in chosen.items())


def test_plan_uses_every_piece():
    counts = {n: n % 7 + 1 for n in range(1, 200)}
    used = {}
    for lengths, repeats in plan_sequences(counts, 256):
        assert sum(n * k for n, k in lengths.items()) <= 256
        for n, k in lengths.items():
            used[n] = used.get(n, 0) + k * repeats
    assert used == counts


@pytest.mark.parametrize("capacity", [16, 4096])
def test_packing_places_every_token_once(spark, tokenizers, capacity):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = pack_documents(_docs(spark), path, capacity=capacity, keep_ids=True).toPandas()
    for doc_id, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert [i for part in own.ids for i in part] == ids
        assert set(own.doc_tokens) == {len(ids)}
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    assert all(zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32 for p in pieces.itertuples())
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()
        assert sequence.length.sum() <= capacity
    assert pieces.sequence_id.nunique() == pieces.sequence_id.max() + 1
