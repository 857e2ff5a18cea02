"""Operators that lay documents and chats out for training: exact round trips."""

from __future__ import annotations

import os
import random
import tracemalloc
from hashlib import sha256
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corpus_pipeline import packed_sequences
from martkit.llm import chat
from martkit.llm.packing import RANKS, Limits, pack, pack_examples
from martkit.llm.sharding import assign_shards, least_loaded
from martkit.llm.tokens import WordEncoder

# invented texts that contain or nearly contain the template's marks
MARKED = st.lists(st.sampled_from([*chat.CONTROLS, "[", "<", "\\", "INST]", "/s>", "ok", "\n", "é"]), max_size=8).map("".join)


@settings(deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "</s>"]), MARKED), max_size=5))
def test_turns_read_back_from_the_rendered_text(turns):
    text, spans, rewrites = chat.locate_turns(chat.render_instructions, turns)
    assert rewrites is None and chat.read_turns(text) == turns
    assert [chat.unescape(text[s.text_start : s.text_end]) for s in spans] == [t for _, t in turns]
    assert not any(control in chat.escape(t) for _, t in turns for control in chat.CONTROLS)


def test_a_template_that_rewrites_history_is_detected():
    last_only = lambda turns: "".join(t if i == len(turns) - 1 else "..." for i, (_, t) in enumerate(turns))
    _, spans, rewrites = chat.locate_turns(last_only, [("user", "hello"), ("assistant", "hi"), ("user", "bye")])
    assert rewrites == 1 and len(spans) == 1


def test_conversations_with_odd_rows(spark):
    rows = [(1, 1, "assistant", None), (1, 0, "user", "a"), (1, None, None, "last"), (None, 0, "user", "x"), (1, 0, "user", "a")]
    found = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    turns = {r.conv_id: chat.read_turns(r.formatted) for r in found}
    assert turns == {1: [("user", "a"), ("user", "a"), ("assistant", ""), ("", "last")], None: [("user", "x")]}


def test_long_conversations_read_back_like_short_ones(spark):
    # invented turns; conversation 1 and the one without an id are long, some turns are repeated or have no number
    said = lambda i: ("assistant" if i % 2 else "user", f"</s> turn {i}" if i % 7 else None)
    rows = [(conv, i, *said(i)) for conv, n in ((1, 700), (2, 3), (None, 300)) for i in range(n)] + [(1, None, "user", "last")] * 200
    random.Random(4).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(table)
    assert formatted.where("part IS NOT NULL").groupBy("conv_id").count().where("count > 4").count() == 2
    assert formatted.where("rewrites_at IS NOT NULL").isEmpty()
    found = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    assert len(found) == 3
    for conv in (1, 2, None):
        turns = [(r, t or "") for c, _, r, t in sorted((x for x in rows if x[0] == conv), key=lambda x: (x[1] is None, x[1] or 0))]
        loss = "".join(t for r, t in turns if r == "assistant")
        digest = lambda text: sha256(text.encode()).hexdigest()
        assert tuple(found[conv]) == (
            conv, len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), digest(loss), len(chat.render_instructions(turns))
        )
    assert chat.conversation_digests(chat.format_conversations(table.limit(0))).count() == 0


def test_a_rewriting_template_is_detected_within_long_conversations(spark):
    forgetful = lambda turns: "".join(f"{r}:{t if i + 3 > len(turns) else ''};" for i, (r, t) in enumerate(turns))
    rows = [(1, i, "assistant" if i % 2 else "user", f"t{i}") for i in range(200)]
    found = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), forgetful).collect()
    assert len(found) >= 4 and all(r.rewrites_at is not None for r in found)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.tuples(st.integers(1, 90), st.integers(0, 90)), max_size=30))
def test_packing_holds_every_token_once_within_the_limits(examples):
    limits = Limits(tokens=32, segments=4, loss_tokens=20)
    pieces = pack([n for n, _ in examples], [min(p, n) for n, p in examples], limits)
    for i, (n, _) in enumerate(examples):
        own = sorted((s, k) for e, s, k, _, _ in pieces if e == i)
        assert sum(k for _, k in own) == n and all(a + k == b for (a, k), (b, _) in zip(own, own[1:], strict=False))
    for sequence in {p[3] for p in pieces}:
        inside = sorted((o, k, s, e) for e, s, k, q, o in pieces if q == sequence)
        assert sum(k for _, k, _, _ in inside) <= 32 and len(inside) <= 4
        assert sum(max(0, s + k - max(s, min(examples[e][1], examples[e][0]))) for _, k, s, e in inside) <= 20
        assert [o for o, _, _, _ in inside] == np.cumsum([0] + [k for _, k, _, _ in inside])[:-1].tolist()


def test_a_million_empty_texts_fill_every_sequence():
    pieces = pack([1] * 1_000_000 + [700], [0] * 1_000_001, Limits())
    assert len(pieces) == 1_000_001 and pieces[-1][3] == 1_000_000 // 256


def test_packed_ids_are_the_tokenizers(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    texts = ["It's  two\n\n lines ", "", None, "tab\there  wide  x", "word " * 3000, "é" * 50, "\n", "a", "one<|endoftext|> two <|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(7, "a")], "doc_id long, text string")
    pieces = pack_examples(docs, f"{folder}/{RANKS}", keep_ids=True).collect()
    for doc, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        assert sum((p.ids for p in own), []) == ids * (2 if doc == 7 else 1)
        assert all(p.ids_crc32 == crc32(np.array(p.ids, "<u4").tobytes()) for p in own)
    assert pack_examples(docs.limit(0), f"{folder}/{RANKS}").count() == 0


def test_the_pipeline_ends_with_training_sequences(spark):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, "two words"), (2, "and three more")], "doc_id long, text string")
    pieces = sorted(packed_sequences(spark, docs, "").collect(), key=lambda p: (p.doc_id, p.start))
    for doc, text in ((1, "two words"), (2, "and three more")):
        assert sum((p.ids for p in pieces if p.doc_id == doc), []) == tokenizer.encode(text, add_special_tokens=False).ids + [0]


def test_shards_keep_groups_whole_and_near_equal(spark):
    assert least_loaded([("a", 5), ("b", 4), ("c", 3), ("d", 3)], 2) == [("a", 0), ("b", 1), ("c", 1), ("d", 0)]
    texts = [f"text {i} " * (i % 17) for i in range(400)] + ["same"] * 150 + [None, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = assign_shards(docs, shards=5).collect()
    assert len(rows) == len(texts)
    home = {}
    for r in rows:
        assert r.size == len(texts[r.doc_id] or "") + 16
        assert home.setdefault(texts[r.doc_id] or "", r.shard) == r.shard
    loads = [sum(r.size for r in rows if r.shard == s) for s in range(5)]
    assert max(loads) - min(loads) <= 200
    for shard in range(5):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert assign_shards(docs.limit(0)).count() == 0


def test_known_words_are_held_in_a_few_bytes_each():
    with open(f"{os.environ['TOKENIZER_DIR']}/{RANKS}", "rb") as file:
        encoder = WordEncoder(file.read())
    texts = [" ".join(f"w{i * 1000 + j}" for j in range(1000)) for i in range(60)]
    encoder.encode(["a " * 240_000 + "a"])
    tracemalloc.start()
    whole = encoder.encode(texts)
    again = encoder.encode(texts[::-1])[::-1]
    size = sum(x.nbytes for x in whole + again)
    held = tracemalloc.get_traced_memory()[0] - size
    tracemalloc.stop()
    assert all((a == b).all() for a, b in zip(whole, again, strict=True))
    assert held < 60_000 * 60
