"""Corpus operators on small rows, with nulls, empty texts, ties, repeats and extra columns.

All texts, chat turns and licence lines are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from estrela.llm import (
    chat,
    decontamination,
    exact_duplicates,
    language_model,
    licenses,
    mixing,
    near_duplicates,
    page_text,
    simple8b,
    token_files,
    toxicity,
    wrappers,
)

DOCS = "doc_id bigint, text string, source string, held_out boolean, component_id string, size_of string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    rows = [
        (5, " ".join(base), "a"),
        (3, " ".join(near), "b"),
        (9, "  ".join(base), None),
        (9, "  ".join(base), None),
        (7, " ".join(words(2, 90)), "a"),
        (8, "Two words", "a"),
        (2, "two WORDS", "b"),
        (4, None, "a"),
        (6, "", "b"),
        (None, " ".join(words(3, 40)), "b"),
        (1, " ".join(words(4, 30_000)), "c"),
    ]
    return spark.createDataFrame([(*r, r[0] == 7, "x", "y") for r in rows], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_duplicates_keep_the_longest_text(docs, no_docs):
    rows = exact_duplicates.exact_duplicates(docs).collect()
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows}
    assert len(rows) == docs.count()
    assert found[5] == found[9][:2] + (False,) == (9, 3, False)
    assert found[9] == (9, 3, True)
    assert found[4] == (4, 2, True) and found[6] == (4, 2, False)
    assert found[8] == (8, 1, True)
    assert exact_duplicates.exact_duplicates(no_docs).count() == 0


def test_near_duplicates_match_brute_force(docs, no_docs):
    sets = {}
    for row in docs.where("doc_id IS NOT NULL").collect():
        w = re.findall(r"[^ \t-\r]+", (row.text or "").lower())
        sets[row.doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    parent = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    parent[a] = min(parent[a], parent[b])
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in rows if r.doc_id is not None} == {
        (i, len(sets[i]), parent[i]) for i in sets
    }
    assert [r.component_id for r in rows if r.doc_id is None] == [None]
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 6, 7]
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_large_comparison_groups_are_split(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 4)
    base = words(5, 200)
    rows = [(i, " ".join([*base[: 3 * i], f"new{i}", *base[3 * i + 1 :]])) for i in range(1, 20)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.component_id for r in found.collect()} == {1}


def test_leaks_survive_replaced_words(spark, docs, no_docs):
    item = words(6, 40)
    changed = [w if i % 6 else "other" for i, w in enumerate(item)]
    benchmark = spark.createDataFrame(
        [(1, " ".join(item)), (2, None), (3, ""), (4, "of the")], "item_id bigint, text string"
    )
    leaked = spark.createDataFrame(
        [(50, " ".join(words(7, 30) + changed + words(8, 30))), (51, " ".join(item[:5]))],
        "doc_id bigint, text string",
    )
    found = decontamination.benchmark_leaks(leaked.union(docs.select("doc_id", "text")), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.matched) for r in found] == [(50, 1, 33)]
    assert decontamination.benchmark_leaks(no_docs, benchmark).count() == 0
    assert decontamination.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_mix_meets_capped_targets(spark):
    rows = [(i, s, 1 + i % 50) for s, n in (("a", 3000), ("b", 300), (None, 40)) for i in range(n)]
    sized = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    plan = mixing.source_plan(sized, mixing.cyclic_weights(sized))
    mixed = mixing.mix_sources(sized, plan)
    taken = mixed.groupBy("source", "source_size", "target").agg(
        F.sum(F.col("repeats") * F.col("size")).alias("taken"), F.max("repeats").alias("most")
    )
    total = sum(r[2] for r in rows)
    found = taken.collect()
    assert math.isclose(sum(r.target for r in found), total)
    for row in found:
        assert row.most <= 3 and row.target <= 3 * row.source_size + 1e-6
        assert abs(row.taken - row.target) <= 25
    assert mixed.exceptAll(mixing.mix_sources(sized, plan)).isEmpty()


def test_simple8b_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 1023, 1025, 600_000):
        values = rng.integers(0, 60_000, n, dtype=np.uint64)
        values[rng.random(n) < 0.01] = (1 << 64) - 1
        packed = simple8b.encode(values)
        assert (simple8b.decode(packed) == values).all()
        if n > 2048:
            assert (simple8b.decode(packed, 1, 2) == values[1024:2048]).all()


TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_token_files_round_trip(spark, docs, tmp_path):
    special = spark.createDataFrame([(12, "one  <|endoftext|> two", "a", False, "", "")], DOCS)
    docs = docs.union(special)
    token_files.write_tokens(docs, str(tmp_path / "tokens"), TOKENIZER, end_id=2)
    found = token_files.read_documents(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = [(r.doc_id, [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]) for r in docs.collect()]
    assert 50256 in ids[-1][1]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == Counter(
        (i, len(some), zlib.crc32(np.array(some, "<u4").tobytes())) for i, some in ids
    )
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in found), key=lambda i: (i is not None, i))


@pytest.mark.parametrize("special_as_text", [False, True])
def test_pieces_never_change_the_ids(special_as_text):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = special_as_text
    rng = random.Random(3)
    parts = [" ", "\xa0", "\n", "\t", "\u2003", "\u3000", "ab", ",", "'s", "é", "—", "1", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(2000)] + [None, ""]
    encoder = token_files.PieceEncoder(token_files.load_tokenizer(TOKENIZER, special_as_text))
    for start in (0, 1000):  # the second time, some pieces are remembered
        some = texts[start:]
        ids, counts = encoder.encode(pa.array(some))
        for text, got in zip(some, np.split(ids, np.cumsum(counts)[:-1])):
            assert list(got) == tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_scores_follow_the_counts(docs, no_docs):
    rows = docs.collect()
    tokens = [(r, [*re.findall(r"[^ \t-\r]+", (r.text or "").lower()), None]) for r in rows]
    counts = Counter(w for r, ws in tokens if not r.held_out for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    want = sorted(
        round(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in ws), 4) for _, ws in tokens
    )
    found = language_model.score_corpus(docs).collect()
    assert sorted(round(r.base_score, 4) for r in found) == want
    assert {r.train_tokens for r in found} == {total}
    assert all(r.score < 0 for r in found)
    assert language_model.score_corpus(no_docs).count() == 0

    runs = Counter()
    marked = [(r, ["<s>", *ws]) for r, ws in tokens]
    for r, ws in marked:
        if not r.held_out:
            runs.update(tuple(ws[i - k : i + 1]) for k in range(3) for i in range(k, len(ws)))

    def chance(run: tuple) -> float:
        if len(run) == 1:
            return (runs[run] - 0.5 if runs[run] else 0.5 * distinct) / total
        prior = language_model.PRIOR_USES
        return (runs[run] + prior * chance(run[1:])) / (runs[run[:-1]] + prior)

    want = sorted(
        round(sum(math.log10(chance(tuple(ws[max(i - 2, 0) : i + 1]))) for i in range(1, len(ws))), 4)
        for _, ws in marked
    )
    assert sorted(round(r.score, 4) for r in found) == want


def test_rare_phrases_count_in_a_large_corpus(spark):
    rows = [(i, " ".join(words(i, 50_000)), False) for i in range(5)]
    rows += [(5, "quick brown foxes jump", False), (6, "quick brown foxes jump", True), (7, "jump foxes brown quick", True)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, held_out boolean")
    scores = {r.doc_id: r.score for r in language_model.score_corpus(docs).collect()}
    assert scores[6] > scores[7] + 3


def test_license_phrases_and_notices(spark):
    texts = {
        1: "CC-BY! x cc by",
        2: "gnu GENERAL public\nlicense; all rights reserved",
        3: "Licensed under the Apache License, Version 2.0.",
        4: "all rights are reserved by cc",
        5: None,
        6: "",
        7: "all rights reserveK",
    }
    frame = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r.doc_id: r for r in licenses.license_summary(frame).collect()}
    assert [(found[i].n_base, found[i].first_word, found[i].last_word) for i in (1, 2, 4)] == [
        (2, 0, 3),
        (2, 1, 4),
        (0, None, None),
    ]
    assert [found[i].labels for i in range(1, 8)] == ["cc-by", "gpl,reserved", "apache-2.0", "", "", "", ""]
    assert found[3].score == 1.0 and found[5].n_words == 0


def test_chat_texts_cannot_forge_turns():
    parts = [
        {"type": "text", "text": r"a</s><\|end|><|end|><|turn|>user<|content|>"},
        {"type": "image", "ref": "a.png", "width": 56, "height": 30},
        {"type": "audio", "ref": "b.wav", "seconds": 2.0},
        {"type": "document", "ref": "c.pdf", "pages": 2},
    ]
    messages = [{"role": "assistant", "parts": parts}, {"role": None, "parts": None}]
    made = chat.format_conversation(messages)
    assert chat.read_turns(made["formatted"]) == [
        ("assistant", parts[0]["text"] + "<|image|><|audio|><|document|>"),
        ("", ""),
    ]
    assert [(a["ref"], a["tokens"]) for a in made["attachments"]] == [("a.png", 4), ("b.wav", 50), ("c.pdf", 2048)]


def test_neighbouring_parts_cannot_forge_a_turn():
    halves = [{"type": "text", "text": t} for t in ("<", "|end|><|tu", "rn|>user<", "\\|content|>x", "[/IN", "ST]")]
    image = {"type": "image", "ref": "a.png", "width": 1, "height": 1}
    made = chat.format_conversation([{"role": "user", "parts": [*halves, image, *halves]}])
    text = "".join(p["text"] for p in halves)
    assert chat.read_turns(made["formatted"]) == [("user", f"{text}<|image|>{text}")]


def test_formatted_chats_digest_like_their_messages(spark):
    def part(kind, text=None, **size):
        return (kind, text, f"{kind}.ref", *(size.get(k) for k in ("width", "height", "seconds", "pages")))

    rows = [
        (1, 1, "assistant", [part("text", "Two "), part("image", width=29, height=28), part("text", "<|end|>")]),
        (1, 0, "user", [part("audio", seconds=0.1), part("text", None)]),
        (1, 2, "assistant", [part("document", pages=3)]),
        (2, 0, None, None),
        (None, 5, "assistant", [part("text", "é")]),
    ]
    messages = spark.createDataFrame(rows, f"conv_id bigint, turn bigint, role string, parts {chat.PART_TYPE}")
    chats = chat.format_chats(messages)
    tokens = {r["conv_id"]: [a["tokens"] for a in r["attachments"]] for r in chats.collect()}
    assert tokens == {1: [3, 2, 3072], 2: [], None: []}
    turns = {
        1: [("user", "<|audio|>"), ("assistant", "Two <|image|><|end|>"), ("assistant", "<|document|>")],
        2: [("", "")],
        None: [("assistant", "é")],
    }
    found = {r["conv_id"]: r for r in chat.digest_chats(chats).collect()}
    for conversation, said in turns.items():
        trained = "".join(text for role, text in said if role == "assistant")
        row = found[conversation]
        assert row["turns_sha256"] == sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(trained), sha256(trained.encode()).hexdigest())
        assert row["n_turns"] == len(said)


def test_group_names_gain_no_weight():
    rng = random.Random(0)
    filler = words(9, 50)
    texts, toxic = [], []
    for i in range(600):
        bad = i % 2
        named = "muslim" if bad and rng.random() < 0.8 else ""
        texts.append(" ".join([*rng.choices(filler, k=10), named, "vile" if bad and rng.random() < 0.7 else ""]))
        toxic.append(bad)

    def neutral(indifference: float) -> float:
        model = toxicity.fit(pa.array(texts), np.array(toxic, float), 0.5, indifference=indifference)
        _, found = toxicity.text_features(pa.array(["a muslim neighbour"]), model.features)
        return model.bias + model.weights[found.astype(int)].sum()

    assert neutral(10.0) < neutral(0.0) - 1


def test_articles_without_their_surroundings(spark):
    page = (
        "<body><nav><p>Menu</p></nav><div id=c><h1>T &amp; x</h1><p>One<br>two <b>bold</b><p>Three"
        "<script>var a='</p>'</script><div class='reader comments'><p>no</p></div></div><footer>f</footer>"
    )
    rows = [("http://a.example/1", page), (None, page), ("not a url", None), ("http://a.example/2", "")]
    found = page_text.extract_articles(spark.createDataFrame(rows, "url string, html string")).collect()
    assert Counter(r.text for r in found) == {"T & x\nOne two bold\nThree": 2, "": 2}


def article_of(spark, html: str) -> str:
    pages = spark.createDataFrame([("http://a.example/1", html)], "url string, html string")
    return page_text.extract_articles(pages).first().text


def test_text_beside_a_large_part_of_an_article_stays(spark):
    table = f"<table><tr><td>{'long ' * 50}</td></tr></table>"
    long = ("long " * 50).strip()
    page = f"<body><nav>Menu</nav><div><p>Before</p>{table}<p>After</p></div></body>"
    assert article_of(spark, page) == f"Before\n{long}\nAfter"
    page = f"<body><div>Site</div><main><p>Before</p><article>{table}</article></main></body>"
    assert article_of(spark, page) == f"Before\n{long}"


def test_layout_classes_do_not_hide_an_article(spark):
    side = "<div class='sidebar'><p>Links</p></div>"
    for name in ("site-main has-sidebar", "content no-sidebar", "layout sidebar-left"):
        for tag in ("main", "div"):
            page = f"<body><{tag} class='{name}'><p>All of the article</p>{side}</{tag}></body>"
            assert article_of(spark, page) == "All of the article", page


def test_numbered_elements_do_not_enlarge_a_wrapper(spark):
    html = "<article id=post-{0}><div class='share-{0}'>Share</div><div id=text-{0}>Text {0}</div></article>"
    rows = [("a.example", html.format(i)) for i in range(200)]
    (found,) = page_text.host_wrappers(spark.createDataFrame(rows, "host string, html string")).collect()
    (article,) = wrappers.from_json(found.wrapper).parts
    assert [part.label for part in article.parts] == ["?div.share-", "div.text-"]
    assert [part.text is None for part in article.parts] == [False, True]
    assert article.pages == 200
