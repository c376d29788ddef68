"""Token alignment against a plain count of all linked tokens, on small texts made up for these tests."""

import collections
import hashlib
import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tessera.llm.bpe import byte_alphabet
from tessera.llm.token_links import Aligner, link_tokens
from tests.llm.test_corpus import SCHEMA, TEXTS, made_up

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
OWN = [*TEXTS, "a ▁ b", "tab\tand\r\nlines\n\n  two", "naïve façade — “quotes” 你好 🙂🙂", "<s>[INST] 12345 </s>", "don't won't  stop!!", "the cat", "the cat sat"]


def brute_force(texts):
    left, right, alphabet = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1]), byte_alphabet()
    left.encode_special_tokens = True
    content = lambda i: bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode()
    rows, counts = [], collections.Counter()
    for text in texts:
        groups = []
        if text:
            a = [(i, bytes(alphabet[c] for c in left.id_to_token(i))) for i in left.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, content(i)) for i in right.encode(text)]
            if b"".join(c for _, c in a) == b"".join(c for _, c in b) == (" " + text).encode():
                while a:
                    ids, sizes = ([a[0][0]], [b[0][0]]), [len(a.pop(0)[1]), len(b.pop(0)[1])]
                    while sizes[0] != sizes[1]:
                        k = int(sizes[1] < sizes[0])
                        i, c = (a, b)[k].pop(0)
                        ids[k].append(i)
                        sizes[k] += len(c)
                    groups.append(ids)
        links = [(x, y) for x_ids, y_ids in groups for x in x_ids for y in y_ids]
        counts.update(set(links))
        rows.append((groups, links))
    best = collections.defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    for groups, links in rows:
        line = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (
            sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links), sum(counts[p] == best[p[0]] for p in links),
            sum(counts[p] for p in links), hashlib.sha256(line.encode()).hexdigest() if groups else "",
        )


@pytest.mark.parametrize("frequent", [0, 40, 1 << 20])
def test_links_match_a_plain_count(spark, frequent):
    rows = [(i, t, "s", 7, "old", None) for i, t in enumerate(OWN)]
    want = list(brute_force(OWN))
    assert sum(w[0] > 0 for w in want) > 15
    got = link_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), *FILES, frequent=frequent)
    assert got.columns == ["doc_id", "source", "size", "shard", "n", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert [tuple(r)[5:] for r in sorted(got.collect())] == want


def test_empty_table_stays_empty(spark):
    assert link_tokens(spark.createDataFrame([], SCHEMA), *FILES).count() == 0


def test_long_texts_are_cut_at_line_breaks(monkeypatch):
    monkeypatch.setattr("tessera.llm.token_links.CHARACTERS", 50)
    text, both = "\n".join([made_up(9, i) + " " * (i % 3) for i in range(20)]), Aligner(*FILES)
    assert both.piece_ids(text) == both.pieces.encode(text)
