"""Text operators against brute-force versions on small rows.

All texts, turns and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm import (
    bpe_tree,
    chat,
    exact_dedup,
    fingerprints,
    huffman,
    language_id,
    near_dedup,
    packing,
    secrets,
    token_files,
    unigram_counts,
)
from tidewater.llm.word_tokens import WordTokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = f"{FOLDER}/word_bpe_49k.json"
RANKS = f"{FOLDER}/byte_bpe_50k.tiktoken"
ODD = [None, "", " \n", "a", "İ. I", "a\x00b", "<|endoftext|> x", "Ünï̈ J̌. don't 12½", "the end " * 3000, "x" * 9000]


def table(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, "en", i, None, "x") for i, t in enumerate(texts)]
    schema = "doc_id LONG, text STRING, lang STRING, row LONG, ids BINARY, spans STRING"
    return spark.createDataFrame(rows, schema)


def made_up(n: int, seed: int = 1) -> list[str]:
    pick = random.Random(seed)
    words = ["".join(pick.choices("aeinrst", k=pick.randint(1, 7))) for _ in range(400)]
    return [" ".join(pick.choices(words, k=pick.randint(1, 60))) for _ in range(n)]


def test_word_tokens_equal_the_library():
    encoder = WordTokenizer(WORDS, cache_words=50)
    for texts in (ODD, made_up(40), ODD):
        ids, ends = encoder.encode(pa.array(texts, pa.string()))
        starts = np.append(0, ends)
        assert [ids[a:b].tolist() for a, b in zip(starts, ends)] == [encoder._ids(t or "") for t in texts]


def test_packing_places_every_id_once(spark):
    texts = ODD + made_up(60)
    pieces = packing.cut_documents(table(spark, texts), WORDS, end_id=2, capacity=64)
    rows = packing.pack(pieces, capacity=64).collect()
    encoder = WordTokenizer(WORDS)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == [*encoder._ids(text or ""), 2]
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64
    assert sum(filled.values()) > 0.97 * 64 * len(filled)


def test_huffman_lengths_are_optimal_within_the_limit():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34])
    lengths = huffman.code_lengths(counts)
    heap, cost = sorted(counts[counts > 0].tolist()), 0
    while len(heap) > 1:
        both = heap.pop(0) + heap.pop(0)
        cost, heap = cost + both, sorted([*heap, both])
    assert (counts * lengths).sum() == cost
    short = huffman.code_lengths(counts, 4)
    assert short.max() == 4 and sum(2.0 ** -int(x) for x in short if x) <= 1


@pytest.mark.parametrize("texts", [ODD + made_up(50), ["one"], []])
def test_token_files_round_trip(spark, scratch, texts):
    tokens = token_files.token_ids(table(spark, texts), WORDS, end_id=1)
    token_files.write_token_files(tokens, f"{scratch}/t", block_ids=500, part_ids=2000, stride=7)
    encoder, start = WordTokenizer(WORDS), 0
    read = sorted(token_files.read_token_files(spark, f"{scratch}/t", stride=7).collect())
    assert len(read) == len(texts)
    for row, text in zip(read, texts):
        ids = [*encoder._ids(text or ""), 1]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)


def test_bpe_tree_joins_as_if_encoded_whole():
    tree, pick = bpe_tree.BpeTree(RANKS, leaf=3), random.Random(3)
    for _ in range(3000):
        text = "".join(pick.choices("aab tT's'llre  \n\r\t12½٣.,é日本\u0085\x1c\x0b_$", k=pick.randint(0, 30)))
        assert tree.encode(text) == tree.piece(text)
        assert tree.decode(tree.encode(text)).decode() == text


def test_exact_duplicates_by_brute_force(spark):
    long = "same start " * 900
    texts = ODD + ["a  b", "a\tb", "a b", long, long + "x", long + "y", long + "x", long[:64], long[:64] + "z"]
    clean = [re.sub("[\x20\x09-\x0d]+", " ", t or "") for t in texts]
    want = [
        (i, clean.index(t), clean.count(t), clean.index(t) == i, hashlib.sha256(t.encode()).hexdigest())
        for i, t in enumerate(clean)
    ]
    assert sorted(map(tuple, exact_dedup.exact_duplicates(table(spark, texts)).collect())) == want
    assert exact_dedup.exact_duplicates(table(spark, [])).count() == 0


def test_near_duplicates_by_brute_force(spark):
    pick, texts = random.Random(5), ODD + made_up(30, 2)
    for text in made_up(6, 4):
        base = (text + " " + text[::-1]).split() * 2
        for _ in range(5):
            words = list(base)
            words[pick.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    low = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    low[i] = min(low[i], low[j])
    want = [(i, len(sets[i]), low[i], low[i] == i) for i in range(len(texts))]
    assert sorted(map(tuple, near_dedup.near_duplicates(table(spark, texts), 3, 85).collect())) == want
    assert near_dedup.near_duplicates(table(spark, [])).count() == 0


def test_near_duplicates_within_a_shared_template(spark):
    # 88 of 100 words are in all texts, which is just too few; one more is shared by two texts each
    template = [f"all{i}" for i in range(88)]
    texts = [
        " ".join([*template, f"pair{i // 2}", *(f"own{i}x{j}" for j in range(11))]) for i in range(300)
    ]
    found = near_dedup.near_duplicates(table(spark, texts), words=1, percent=80).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i // 2 * 2 for i in range(300)}


def test_templated_texts_are_hardly_compared(spark, monkeypatch):
    # 80 words in all texts and 20 places with one of ten words each, in three-word shingles
    pick, compared, confirmed = random.Random(8), [], near_dedup._confirmed

    def watched(pairs, sets, percent):
        compared[-1] += pairs.count()
        return confirmed(pairs, sets, percent)

    def filled(i):
        words = [f"all{j}" if j % 5 else f"place{j}x{pick.randrange(10)}" for j in range(100)]
        return " ".join(words)

    monkeypatch.setattr(near_dedup, "_confirmed", watched)
    for n in (400, 800):
        texts = [filled(i) for i in range(n)]
        texts[-1] = " ".join([*texts[0].split()[:-1], "changed"])
        compared.append(0)
        found = near_dedup.near_duplicates(table(spark, texts), words=3, percent=80).where("NOT kept").collect()
        assert [(r.doc_id, r.component_id) for r in found] == [(n - 1, 0)]
    assert compared[1] < 3 * compared[0]
    assert compared[1] < 0.1 * n * n / 2


def test_secrets_are_masked_in_every_row(spark):
    # made-up credentials
    one, other = "password = " + "q" * 20, "x " * 9 + "token: " + "z1" * 9 + " end"
    rows = [(1, one), (1, other), (None, other), (None, None), (2, one), (2, one), (3, "clean")]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    masked = [tuple(r) for r in secrets.redact(docs).collect()]
    clean = {one: "[secret]", other: "x " * 9 + "[secret] end"}
    assert sorted(masked, key=repr) == sorted(((i, clean.get(t, t)) for i, t in rows), key=repr)


def test_secrets_and_their_complements(spark):
    key, access = "Ab1" * 13 + "x", "AKIA" + "Z9" * 8
    texts = [None, f"password: secret: {'q' * 20}", f"é {access} then {key}", key, f"{access} {'w ' * 300}{key}", "f" * 16]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.find_secrets(table(spark, texts)).collect()}
    assert found == {0: [], 1: [], 2: [("access", 2, 22), ("key", 28, 68)], 3: [], 4: [("access", 0, 20)], 5: [("hex", 0, 16)]}
    masked = {r.doc_id: r.text for r in secrets.redact(table(spark, texts)).collect()}
    assert masked[2] == "é [secret] then [secret]" and masked[3] == key and masked[0] is None
    assert secrets.redact(table(spark, [])).count() == 0


def test_secret_key_right_after_an_equals_sign(spark):
    # made-up credentials
    access, key = "AKIA" + "Q7" * 8, "aB3/" * 10
    text = f"AWS_ACCESS_KEY_ID={access}\nAWS_SECRET_ACCESS_KEY={key}\n"
    [row] = secrets.redact(table(spark, [text])).collect()
    assert row.text == "AWS_ACCESS_KEY_ID=[secret]\nAWS_SECRET_ACCESS_KEY=[secret]\n"


def test_chat_examples_read_back(spark):
    odd = r"\### Assistant: </turn> <turn user>\s\l ok"
    rows = [
        (1, 0, "user", odd), (1, 1, "assistant", odd), (1, 2, None, None), (1, 3, "assistant", "b"), (1, 4, "user", "c"),
        (2, 0, "user", "only"), (None, None, "assistant", ""),
    ]
    examples = chat.chat_examples(spark.createDataFrame(rows, "conv_id LONG, turn LONG, role STRING, text STRING"))
    assert examples.where("conv_id = 1").count() == 3
    read = {r.conv_id: r for r in chat.read_examples(examples).collect()}
    assert [tuple(t) for t in read[1].turns] == [("user", odd), ("assistant", odd), ("", ""), ("assistant", "b"), ("user", "c")]
    assert read[1].replies == odd + "b" and read[2].replies == "" and len(read) == 3


def test_fingerprints_tell_edits_from_other_texts():
    texts = ["".join(random.Random(i).choices("abcdefghij klm", k=3000)) for i in range(8)]
    edited = [t[:2000] + "z" * 1000 for t in texts]
    prints = fingerprints.fingerprint.func(pa.array([*texts, *edited, None, ""]))
    near = fingerprints.likeness.func(prints.slice(0, 8), prints.slice(8, 8)).to_pylist()
    other = fingerprints.likeness.func(prints.slice(0, 7), prints.slice(1, 7)).to_pylist()
    assert min(near) > max(other) and prints[16] == prints[17]
    assert fingerprints.likeness.func(prints, prints).to_pylist() == [1.0] * 18


def test_language_on_held_out_texts(spark):
    letters = {"one": "abcde", "two": "vwxyz"}
    rows = [
        (i, " ".join("".join(random.Random(i * 99 + j).choices(letters[k], k=5)) for j in range(20)), k)
        for i, k in enumerate(["one", "two"] * 60)
    ]
    docs = spark.createDataFrame([*rows, (900, "12 .", None), (901, None, "one")], "doc_id LONG, text STRING, lang STRING")
    model = language_id.train(docs.where("doc_id < 80"), steps=400)
    found = {r.doc_id: r.p for r in docs.select("doc_id", model.predict(docs.text).alias("p")).collect()}
    assert all(found[i].language == k and found[i].accepted for i, _, k in rows[80:])
    assert found[900].language == found[901].language == "und" and not found[900].accepted
    assert language_id.train(docs.limit(0)).languages == ["und"]


def test_language_rejects_texts_in_no_known_language(spark):
    def words(letters, seed, n=20):
        return ["".join(random.Random(seed * 99 + j).choices(letters, k=5)) for j in range(n)]

    letters = {"one": "abcde", "two": "vwxyz"}
    known = [(i, " ".join(words(letters[k], i)), k) for i, k in enumerate(["one", "two"] * 60)]
    # other words, with one in five from a known language
    foreign = [(1000 + i, " ".join(words("fghijklmn", i, 16) + words("abcde", i, 4)), None) for i in range(20)]
    docs = spark.createDataFrame(known + foreign, "doc_id LONG, text STRING, lang STRING")
    model = language_id.train(docs.where("doc_id < 80"), steps=400)
    found = docs.where("doc_id >= 80").select("doc_id", model.predict(docs.text).accepted.alias("ok")).collect()
    assert all(r.ok == (r.doc_id < 1000) for r in found)


def test_unigram_counts_equal_the_library():
    from tokenizers import Tokenizer, models

    pieces = unigram_counts.ranked_pieces(f"{FOLDER}/piece_bpe_32k.model")
    library = Tokenizer(models.Unigram([("<unk>", min(pieces.values())), *pieces.items()], 0, False))
    trie = unigram_counts.UnigramTrie(pieces)
    texts = made_up(50) + ["", None]
    _, tokens = trie.count_texts(pa.array(texts))
    words = [[unigram_counts.SPACE + w for w in (t or "").split()] for t in texts]
    assert tokens.tolist() == [sum(len(library.encode(w).ids) for w in text) for text in words]


def test_language_training_collects_only_the_buckets_in_use(spark):
    row = spark.createDataFrame([("one two",)], "text STRING").select(language_id._features("text").alias("shares"))
    shares = row.first()["shares"]
    assert len(shares) < 200
    assert abs(np.frombuffer(shares, language_id.SHARE)["share"].sum() - 1) < 1e-5
