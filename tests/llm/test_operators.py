"""Operators against plain versions of themselves, over small made-up rows and odd ones."""

import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken

from marketnest.llm import (byte_pairs, chat, components, language_id, mixing, near_duplicates,
                            order_minhash, quality, range_coder, token_files)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def jaccard(a, b):
    return 100 * len(a & b) >= 75 * len(a | b)


@pytest.fixture(scope="module")
def copies():
    """Made-up texts: bases with lines of random words, copies with some words replaced, and one passage in many texts."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 6)))
    texts = []
    for _ in range(25):
        base = [[word() for _ in range(rng.randint(3, 25))] for _ in range(4)]
        for _ in range(rng.randint(1, 8)):
            texts.append("\n".join(" ".join(word() if rng.random() < 0.02 else w for w in line) for line in base))
    passage = [word() for _ in range(90)]
    for k in range(60):
        texts.append(" ".join(passage + [word() for _ in range(k // 2)]))
    return list(enumerate(texts))


def test_components_are_the_reachable_nodes(spark):
    chain = [(k, k + 1) for k in range(1, 40)] + [(100, 90), (90, 95), (7, 7)]
    found = components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {k: 1 for k in range(1, 41)} | {k: 90 for k in (90, 95, 100)}


def test_near_duplicates_match_a_comparison_of_all_pairs(copies, make_docs):
    sets = {}
    for doc, text in copies:
        words = lower_words(text)
        sets[doc] = {tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))}
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and jaccard(sets[a], sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    found = near_duplicates.near_duplicates(make_docs([(d, t, None, None) for d, t in copies])).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(sets[d]), group[d]) for d in sets}


def test_documents_without_an_id_stay(make_docs):
    rows = [(None, "one", None, None), (None, "one", None, None), (1, "one", None, None), (2, "one", None, None)]
    found = near_duplicates.drop_near_duplicates(make_docs(rows)).collect()
    assert sorted(r.doc_id or 0 for r in found) == [0, 0, 1]


def test_mix_meets_targets_and_never_takes_more_than_three_passes(make_docs):
    docs = make_docs([(k, "w " * (k % 17), None, "abcde"[k % 5] if k % 7 else None) for k in range(400)] + [(999, "w w", None, "zz")])
    rows = mixing.mix_sources(docs).collect()
    by_source = {}
    for r in rows:
        assert r.taken <= 3 * r.size
        by_source.setdefault(r.source, [r.target, 0, r.source_size])[1] += r.taken
    assert all(abs(target - taken) <= 1 and target <= 3 * size for target, taken, size in by_source.values())
    assert math.isclose(sum(t for t, _, _ in by_source.values()), sum(r.size for r in rows))
    assert by_source["zz"][0] == 6
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in rows)


def test_ledger_policies_and_ablations(make_docs):
    good = " ".join(f"word{k}" for k in range(60))
    # Made-up junk beside a plain text.
    docs = make_docs([(1, good, None, None), (2, good.replace(" ", "### "), None, None), (3, good.upper() * 2, None, None), (4, "short", None, None)])
    judged = quality.apply_policy(quality.ledger(docs), "v1")
    assert {r.doc_id: r.kept for r in judged.collect()} == {1: True, 2: False, 3: False, 4: False}
    only = {r["rule"]: (r.n_failed, r.n_only_this) for r in quality.ablations(quality.ledger(docs), "v1").collect()}
    assert only["few_words"] == (1, 1) and only["many_symbols"] == (1, 1)


def test_language_of_held_out_texts(make_docs):
    rng = random.Random(1)
    # Made-up languages: two sets of syllables.
    sounds = {"xx": ["ka", "to", "mi", "ru"], "yy": ["schle", "ung", "berg", "ich"]}
    text = lambda lang: " ".join("".join(rng.choice(sounds[lang]) for _ in range(3)) for _ in range(40))
    rows = [(k, text(lang), lang, None) for k, lang in enumerate(["xx", "yy"] * 60)]
    tagger = language_id.train_tagger(make_docs(rows[:80]))
    found = {r.doc_id: r.lang_pred for r in language_id.predict_languages(make_docs(rows[80:]), tagger).collect()}
    assert all(found[doc] == lang for doc, _, lang, _ in rows[80:])


def test_fingerprints_fall_with_edits_and_follow_order():
    rng = random.Random(3)
    text = " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(400))
    unpack = lambda t: np.frombuffer(__import__("base64").b64decode(order_minhash.fingerprint(t)), "<u2")
    like = lambda a, b: (unpack(a) == unpack(b)).mean()
    assert like(text, text) == 1
    assert like(text, text[:-100]) > like(text, text[:1400] + text[:1400][::-1]) > 0.02
    assert like(text, text[1400:] + text[:1400]) < 0.8  # the same k-mers in another order
    assert order_minhash.fingerprint(None) == order_minhash.fingerprint("") == ""


def test_byte_pairs_agree_with_the_library():
    vocab = byte_pairs.vocabulary(byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN.pattern, mergeable_ranks=vocab.ids, special_tokens={})
    rng = random.Random(5)
    texts = ["a" * 999, "x  \n y   z\0 q", "", None, "<|endoftext|>", "é" * 50, "=-" * 300]
    texts += ["".join(rng.choice("ab \n\té'sθ1ing") for _ in range(rng.randint(1, 80))) for _ in range(500)]
    ids, starts = byte_pairs.encoder(vocab).encode(texts)
    for k, text in enumerate(texts):
        own = ids[starts[k]: starts[k + 1]]
        assert own.tolist() == library.encode_ordinary(text or "") and vocab.decode(own).decode() == (text or "")


def test_range_coder_round_trip_and_checksum():
    rng = np.random.default_rng(6)
    for ids in (np.zeros(0, int), np.array([65_535]), rng.integers(0, 65_536, 9_000), rng.zipf(1.4, 30_000) % 49_000, np.full(10_000, 7)):
        assert (range_coder.decode_blocks(range_coder.encode_blocks(ids)) == ids).all()
    block = bytearray(range_coder.encode_blocks(np.arange(500))[0])
    block[40] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        range_coder.decode_blocks([bytes(block)])


def test_range_coder_keeps_its_format():
    """Files that exist already must stay readable, so the same ids always give the same bytes."""
    ids = np.concatenate([np.arange(9_000) ** 2 % 49_999, np.full(5_000, 7), np.arange(6_000) % 11 * 5_957, [65_535, 0]])
    blocks = range_coder.encode_blocks(ids)
    assert (len(blocks), sum(map(len, blocks)), zlib.crc32(b"".join(blocks))) == (5, 18_048, 3_391_097_857)
    assert (range_coder.decode_blocks(blocks[3:] + blocks[:3]) == np.concatenate([ids[3 * 4_096:], ids[: 3 * 4_096]])).all()
    with pytest.raises(ValueError):
        range_coder.decode_blocks([blocks[0][:40]])
    with pytest.raises(ValueError):
        range_coder.decode_blocks([blocks[0][:8]])


def test_segments_are_handed_on_in_portions():
    assert token_files.portions(np.array([0, 4, 9, 11, 12, 50, 51]), 10) == [(0, 3), (3, 5), (5, 6)]
    assert token_files.portions(np.array([0, 1]), 10) == [(0, 1)]


def test_templates_that_rewrite_history_are_reported(spark):
    # Made-up chat turns.
    turns = [("user", "hi #1"), ("assistant", "yes\\"), ("user", ""), ("assistant", "<b>")]
    formatted, spans, rewrites = chat.locate_turns(turns, chat.render_marked)
    assert chat.read_marked(formatted) == turns and not rewrites
    assert [chat.unescape(formatted[a:b]) for _, _, a, b in spans] == [text for _, text in turns]
    last_only = lambda turns: "".join(f"[{r}]{t if k == len(turns) - 1 else '...'}" for k, (r, t) in enumerate(turns))
    assert chat.locate_turns(turns, last_only)[2]
    rows = spark.createDataFrame([(1, 1, None, None, "z"), (1, 0, "user", "a", "z"), (1, 0, "user", "a", "z"), (None, None, "user", "b", "z")],
                                 "conv_id long, turn int, role string, text string, formatted string")
    found = {r.conv_id: chat.read_marked(r.formatted) for r in chat.format_conversations(rows).collect()}
    assert found == {1: [("user", "a"), ("user", "a"), ("", "")], None: [("user", "b")]}


def test_token_files_keep_order_and_ids(odd_docs, tmp_path, spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    token_files.write_token_files(odd_docs, definition, str(tmp_path / "files"))
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 11]
    start, texts = 0, {r.doc_id: r.text for r in odd_docs.collect()}
    for r in found:
        ids = token_files._tokenizer(definition).encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.start, r.ids) == (start, [*ids, token_files.END_ID])
        start += len(r.ids)


def test_range_coder_refuses_ids_out_of_range():
    for ids in ([1, 65_536], [-1]):
        with pytest.raises(ValueError):
            range_coder.encode_blocks(np.array(ids))
