"""Packing: every id in exactly one piece, gapless sequences without padding."""

import os
import random
from collections import defaultdict

from tokenizers import Tokenizer

from riskframe.llm import packing


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected_ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(text or "", add_special_tokens=False).ids + [2] for text in texts]


def check(pieces, documents):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert p.length * 4 == len(p.ids) and p.length > 0
    for doc_id, copies in documents.items():
        found = sorted((p.start + i, int.from_bytes(p.ids[4 * i:4 * i + 4], "little"))
                       for p in by_doc.pop(doc_id) for i in range(p.length))
        assert found == sorted((i, token) for ids in copies for i, token in enumerate(ids))
    assert not by_doc
    for sequence in by_sequence.values():
        at = 0
        for p in sorted(sequence, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == sequence[0].context and at & (at - 1) == 0 and at <= 4096
    assert all(len({p.step_group for p in s}) == 1 for s in by_sequence.values())


def test_pool_is_packed_whole_and_long_windows_open_with_long_pieces():
    rng, pool = random.Random(3), packing._Pool()
    lengths = [rng.choice([rng.randint(1, 40), rng.randint(1, 4096)]) for _ in range(400)]
    for doc, length in enumerate(lengths):
        pool.put(doc, 0, length)
    packed = list(packing.pack_pool(pool))
    taken = defaultdict(list)
    for context, sequence in packed:
        assert sum(length for _, _, length in sequence) == context
        for doc, start, length in sequence:
            taken[doc].append((start, length))
    for doc, length in enumerate(lengths):
        at = 0
        for start, size in sorted(taken[doc]):
            assert start == at
            at += size
        assert at == length
    assert sum(len(v) > 1 for v in taken.values()) <= len(packed)


def test_step_groups_are_balanced():
    contexts = [4096] * 50 + [2048] * 33 + [512] * 70
    groups = packing.balanced_groups(contexts, 40_000)
    totals = defaultdict(int)
    for context, group in zip(contexts, groups):
        totals[group] += context
    assert len(totals) == round(sum(contexts) / 40_000)
    assert max(totals.values()) - min(totals.values()) <= 4096
