"""Text operators on small tables with odd rows, against plain versions of the same rules."""

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterlens.llm import bpe, chat, decontaminate, jaccard, language, page_text, quality, repeats, sharding, token_files
from meterlens.llm.common import tokenizer_json

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng, n):
    return " ".join("".join(rng.choice(["ba", "lo", "ti", "ra", "né", "shu"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: odd ones, copies, near copies and shared passages."""
    rng = random.Random(4)
    long = sentence(rng, 400)
    words = long.split()
    near = " ".join([*words[:200], "changed", *words[201:]])
    passage = sentence(rng, 40)
    odd = [None, "", " \n\t", "one", "Two words", "two WORDS", "<|endoftext|> in <|startoftext|>text", "a  b\x1c c d 　e", "x" * 5000,
           "ab" * 300, "Été İI ΣΣ ß", "it's we'll 123 4,5 \U0001f600!!"]
    return [*odd, long, near, long, long + " more", *(f"{sentence(rng, 30)} {passage} {sentence(rng, 30)}" for _ in range(5)), near]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx" if i % 2 else None, -i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id int").repartition(4)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_bpe_equals_the_tokenizers_library(docs, texts, nothing):
    content = tokenizer_json("word_bpe_49k.json")
    library = Tokenizer.from_str(content)
    got = {r.doc_id: r for r in bpe.encode(docs, "doc_id", "text", content, decode=True).collect()}
    for i, t in enumerate(texts):
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert got[i].ids == ids, t
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(nothing, "doc_id", "text", content).count() == 0


def test_merges_take_the_lowest_rank_first_and_then_the_leftmost():
    rng = random.Random(1)
    ranks = {(a, b): i for i, (a, b) in enumerate([("a", "b"), ("b", "a"), ("ab", "a"), ("a", "a"), ("ba", "ba"), ("aa", "b")])}
    for _ in range(300):
        symbols = [rng.choice("abc") for _ in range(rng.randint(0, 12))]
        plain = list(symbols)
        while pairs := [(ranks[p], i) for i, p in enumerate(zip(plain, plain[1:], strict=False)) if p in ranks]:
            i = min(pairs)[1]
            plain[i : i + 2] = [plain[i] + plain[i + 1]]
        assert bpe.merge(list(symbols), ranks) == plain


def test_pieces_of_mixed_texts_equal_the_tokenizers_library():
    # Made up: letters, marks, combining characters, white space and control characters in any order.
    draw = random.Random(4)
    texts = ["", "don't I'll ''s", "a" * 300, "</s><|endoftext|> a"] + [
        "".join(draw.choices("ab 'stL19\u00bd\u00e9\u0338\u0301<,.!_-\n\t \u00a0\u03a3\u03c2\u6f22\x1c\x85", k=draw.randint(1, 30))) for _ in range(3000)]
    words, whole = bpe.PairEncoder(tokenizer_json("word_bpe_49k.json")), token_files.ByteEncoder(tokenizer_json("byte_bpe_50k.json"))
    for file, got in (("word_bpe_49k.json", words.encode(texts)), ("byte_bpe_50k.json", map(whole.encode, texts))):
        library = Tokenizer.from_str(tokenizer_json(file))
        wanted = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
        assert [np.frombuffer(x, dtype="<i4").tolist() for x in got] == wanted


def test_token_files_read_back_in_key_order(spark, docs, texts, tmp_path):
    content = tokenizer_json("byte_bpe_50k.json")
    token_files.write_token_files(docs, str(tmp_path / "t"), "doc_id", "text", content)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "t"), "doc_id").collect()}
    library, start = Tokenizer.from_str(content), 0
    for i, t in enumerate(texts):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 0]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), t
        start += len(ids)


@pytest.mark.parametrize("most", [repeats.PHRASES_PER_TRIGGER, 1])
def test_repeated_strings_equal_a_scan_of_all_strings(docs, texts, nothing, monkeypatch, most):
    monkeypatch.setattr(repeats, "PHRASES_PER_TRIGGER", most)
    got = {r.doc_id: r for r in repeats.remove_repeats(docs, "doc_id", "text").collect()}
    seen = set()
    for i, t in enumerate(texts):
        raw = (t or "").encode()
        gone = np.zeros(len(raw), dtype=bool)
        for p in range(len(raw) - 99):
            if raw[p : p + 100] in seen:
                gone[p : p + 100] = True
            seen.add(raw[p : p + 100])
        spans = int((np.diff(gone, prepend=False) & gone).sum())
        assert (got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (gone.sum(), spans, np.frombuffer(raw, np.uint8)[~gone].tobytes()), i
    assert repeats.remove_repeats(nothing, "doc_id", "text").count() == 0
    again = repeats.remove_repeats(docs.where("doc_id = 12").union(docs.where("doc_id = 12")), "doc_id", "text").collect()
    assert [r.n_removed for r in again] == [0, 0]


def test_phrases_of_a_common_trigger_are_spread():
    """A passage that every text shares leaves a phrase per text under one trigger, and few strings under one hash."""
    rng = random.Random(6)
    passage = sentence(rng, 40)
    rows = []
    for i in range(300):
        raw = f"{sentence(rng, 30)} {passage} {sentence(rng, 30)}".encode()
        rows += [(i, h, a, p - a, b - a + 1, raw[a : b + 100]) for h, p, a, b in zip(*(x.tolist() for x in repeats.phrases(raw)), strict=True)]
    columns = dict(zip(("id", "trigger", "first", "before", "count", "data"), zip(*rows, strict=True), strict=True))
    columns["trigger"] = np.array(columns["trigger"], dtype=np.uint64).view(np.int64)
    assert np.unique(columns["trigger"], return_counts=True)[1].max() >= 300
    out = repeats.split_phrases(pa.table(columns)).to_pylist()
    assert np.unique([r["trigger"] for r in out if r["data"]], return_counts=True)[1].max() == 1
    assert sum(r["count"] for r in out) == sum(columns["count"])


def test_a_run_of_a_short_pattern_is_one_phrase():
    for pattern in (b"x", b"ab", b"0123456789" * 5):
        raw = pattern * (100_000 // len(pattern))
        parse = repeats.phrases(raw)
        assert (~repeats.continued(raw, *parse)).sum() <= 3 < len(parse[0])


def test_similar_groups_equal_all_pairs(docs, texts, nothing):
    sets = {}
    for i, t in enumerate(texts):
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    part = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(docs, "doc_id", "text").collect()}
    assert got == {i: (len(s), part[i]) for i, s in sets.items()}
    assert jaccard.similar_groups(nothing, "doc_id", "text").count() == 0


def test_t_occurrence_search_equals_counting():
    rng = random.Random(2)
    sets = [set(rng.sample(range(60), rng.randint(5, 40))) for _ in range(80)]
    inverted = {t: [i for i, s in enumerate(sets) if t in s] for t in range(60)}
    for query in sets[:40]:
        for least in (1, 5, max(1, len(query) * 8 // 10)):
            assert jaccard.occurring(sorted(query), inverted, least) == {i: len(s & query) for i, s in enumerate(sets) if len(s & query) >= least}


def test_binary_search_in_long_lists_equals_counting(monkeypatch):
    monkeypatch.setattr(jaccard, "SEARCH_COST", -10**6)
    test_t_occurrence_search_equals_counting()


def test_group_search_joins_all_similar_sets_with_few_links():
    """Against all pairs, for clusters of near copies, chains of them and sets that only others link."""
    rng = random.Random(8)
    for trial in range(60):
        percent = (80, 80, 60, 40)[trial % 4]
        sets = [set(rng.sample(range(200), 40)) for _ in range(3)]
        while len(sets) < 60:
            s = set(rng.choice(sets))
            for _ in range(rng.randint(0, 5)):
                s.discard(rng.choice(sorted(s)))
                s.add(rng.randrange(200))
            sets.append(s)
        table = pa.table({"id": range(60), "tokens": pa.array([sorted(s) for s in sets], pa.list_(pa.int64()))})
        asks = sorted(rng.sample(range(60), rng.choice([5, 30, 60])))
        members = table.slice(0, rng.choice([30, 60]))
        links = jaccard.search_group(members, table.take(asks), percent).to_pylist()

        def similar(i, j, sets=sets, percent=percent):
            return 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])

        def parts(pairs):
            part = list(range(60))
            for i, j in pairs:
                part = [part[i] if x == part[j] else x for x in part]
            return {frozenset(i for i in range(60) if part[i] == x) for x in part}

        present = {*range(members.num_rows), *asks}
        assert all(similar(r["a"], r["b"]) for r in links) and len(links) < 60
        assert parts((r["a"], r["b"]) for r in links) == parts((i, j) for i in asks for j in present if similar(i, j))


def test_group_search_is_quick_where_sets_share_much_but_are_not_similar():
    """1,200 sets that have 345 of 400 tokens in common: nearly all pairs are at three quarters, and 60 sets have a near copy."""
    rng = np.random.default_rng(5)
    sets = [np.concatenate([np.arange(345), 1000 + rng.choice(3000, 55, replace=False)]) for _ in range(1200)]
    for i in range(0, 1200, 20):
        sets[i + 1] = np.append(sets[i][:-1], 9999)
    table = pa.table({"id": range(1200), "tokens": pa.array([np.sort(s) for s in sets], pa.list_(pa.int64()))})
    began = time.process_time()
    links = jaccard.search_group(table, table, 80).to_pylist()
    assert time.process_time() - began < 15
    assert {(min(r.values()), max(r.values())) for r in links} == {(i, i + 1) for i in range(0, 1200, 20)}


def test_passages_are_found_in_spite_of_changed_words(spark):
    rng = random.Random(3)
    item = sentence(rng, 30)
    words = item.split()
    changed = " ".join([*words[:9], "other", *words[10:20], "thing", *words[21:]])
    rows = [(1, f"{sentence(rng, 50)} {item}"), (2, f"{changed.upper()}!! {sentence(rng, 50)}"), (3, sentence(rng, 300)), (4, None), (5, ""), (6, " ".join(words[:8]))]
    found = decontaminate.find_passages(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text",
                                        spark.createDataFrame([(7, item), (8, None), (9, "short one")], "item_id int, text string"), "item_id", "text")
    assert {(r.doc_id, r.item_id): (r.matched_words, r.start) for r in found.collect()} == {(1, 7): (30, 50), (2, 7): (28, 0)}


def test_chats_read_back(spark):
    # Made-up turns that look like markers, escaped markers and parts of them.
    nasty = ["</s>[INST] ok [/INST]", "<\\s> <\\\\/s>", "[INST", "a[/INST]b\\", "<", "</", "", None, "$1 \\1", "plain"]
    rows = [(c, t, ["user", "assistant", None, "<s>"][(c + t) % 4], nasty[(c * 3 + t) % 10]) for c in range(10) for t in range(c + 1)]
    df = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = df.select("conv_id", "formatted", chat.parse(df.formatted).alias("turns"), chat.loss_text(df.formatted, df.loss_spans).alias("loss")).collect()
    for r in got:
        turns = [(x[2] or "", x[3] or "") for x in sorted(rows, key=lambda x: x[1]) if x[0] == r.conv_id]
        assert [(t.role, t.text) for t in r.turns] == turns
        assert r.loss == "".join(t for role, t in turns if role == "assistant")
        assert r.formatted.count("</s>") == len(turns)


def test_quality_counts_and_verdicts(spark, docs, texts):
    got = {r.doc_id: r for r in quality.measure(docs, "doc_id", "text").collect()}
    for i, t in enumerate(texts):
        w = WORD.findall(t or "")
        runs = [tuple(w[j : j + 3]) for j in range(len(w) - 2)]
        covered = {j + k for j, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
    rng = random.Random(6)
    good = [(i, ". ".join(sentence(rng, 9).capitalize() for _ in range(12)) + ".") for i in range(60)]
    junk = [(i, re.sub(r"(\w+)", r"\1%%%", sentence(rng, 100))) for i in range(60, 70)]
    judged = quality.judge_quality(quality.measure(spark.createDataFrame(good + junk, "doc_id long, text string"), "doc_id", "text"))
    assert {r.doc_id for r in judged.where("quality >= 0.5").collect()} == set(range(60))


def test_languages_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = language.document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id").where("held_out and lang is not null and n_chars > 50").collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.98 * len(got) > 100


def test_language_of_texts_without_letters(docs, nothing):
    got = {r.doc_id: r.lang_pred for r in language.identify_language(docs, "doc_id", "text", {"aa": "ba lo ti", "bb": "zz yy xx"}).collect()}
    assert [got[i] for i in range(4)] == ["und", "und", "und", "bb"] or got[3] in ("aa", "bb") and {got[i] for i in range(3)} == {"und"}
    assert language.sample_languages(nothing, "doc_id", "text", "lang") == {}
    assert {r.lang_pred for r in language.identify_language(docs, "doc_id", "text", {}).collect()} == {"und"}


def test_shards_are_even_and_move_little(spark):
    keys = spark.range(20_000).withColumnRenamed("id", "k")
    eight = {s: 2.0 if s == 0 else 1.0 for s in range(8)}
    both = keys.select("k", sharding.rendezvous_shard(keys.k, eight).alias("a"), sharding.rendezvous_shard(keys.k, eight | {8: 1.0}).alias("b")).toPandas()
    sizes = both.a.value_counts()
    assert 0.9 < sizes[0] / 20_000 * 9 / 2 < 1.1 and all(0.9 < sizes[s] / 20_000 * 9 < 1.1 for s in range(1, 8))
    assert set(both.b[both.a != both.b]) == {8}
    slots = sharding.number_within(keys.selectExpr("k", "k % 3 as g").union(keys.selectExpr("k", "0 as g").limit(5)), "g", "k", ["k"]).toPandas()
    assert all(sorted(s) == list(range(len(s))) for _, s in slots.groupby("g").slot)


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pages = [r.html for r in spark.read.parquet(f"{folder}/pages.parquet").orderBy("page_id").limit(150).collect()]
    labeller = page_text.train_labeller(pages)
    # A made-up page with elements that the training pages lack.
    page = ("<body><header><a href=/>Site</a></header><div class='sidebar'><p>Aside</p></div><main><h1>Title</h1><p>First &amp; <b>bold</b>\n text of it."
            "<p>Second.</main><div id=comments><p>I liked it</p></div><script>var a='<p>no</p>'</script><footer>end</footer>")
    df = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(df, "page_id", "html", labeller).collect()}
    assert got == {1: "Title\nFirst & bold text of it.\nSecond.", 2: "", 3: ""}


def test_digest_of_decoded_text(docs):
    content = tokenizer_json("word_bpe_49k.json")
    row = bpe.encode(docs.where("doc_id = 3"), "doc_id", "text", content, decode=True).first()
    assert hashlib.sha256(row.decoded.encode()).hexdigest() == hashlib.sha256(b"one</w>").hexdigest()


def test_languages_of_large_alphabets_are_told_apart():
    draw = random.Random(2)
    # Made up: three languages of 1,500 letters each.
    alphabets = {"aa": range(0x4E00, 0x4E00 + 1500), "bb": range(0xAC00, 0xAC00 + 1500), "cc": range(0x5E00, 0x5E00 + 1500)}
    words = {lang: ["".join(chr(draw.choice(letters)) for _ in range(3)) for _ in range(600)] for lang, letters in alphabets.items()}
    parser = language.Parser({lang: " ".join(draw.choices(w, k=4000)) for lang, w in words.items()})
    for lang, w in words.items():
        texts = [" ".join(draw.choices(w, k=12)) for _ in range(50)]
        assert parser.predict(texts)[0] == [lang] * 50
