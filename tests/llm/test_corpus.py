"""Corpus operators against brute force on small tables with odd rows.

All texts, pages and labels here are made up for the tests.
"""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from daybook.llm import (
    exact_dedup,
    fuse_filter,
    html_text,
    lm_scoring,
    mixing,
    packing,
    quality,
    simhash,
    token_counts,
    toxicity,
)
from daybook.llm.attention_model import SYMBOLS, AttentionModel, windows
from daybook.llm.components import component_roots
from daybook.llm.word_groups import WordGroups

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, bin string"


def texts(count=60, seed=3):
    pick = random.Random(seed)
    words = [a + b for a in ("ta", "re", "lo", "mi", "su") for b in ("n", "rk", "sh", "ve", "do")]
    made = [" ".join(pick.choice(words) for _ in range(pick.randrange(5, 90))) + "." for _ in range(count)]
    odd = [None, "", " \n\t", "é", "word", "a  b\n\nc", "ab c", "long " * 9000, made[0], made[0].replace(" ", "\n"), made[1] + " extra"]
    return made + odd


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents, with columns whose names operators use themselves."""
    rows = [(i, t, None, [None, "a", "b"][i % 3], None, "x", None) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, i % 3 % 2) for i in range(60)], "doc_id long, quality int, toxic int")


def bare(text):
    return "".join(c for c in text or "" if c not in " \t\n\v\f\r")


def test_exact_copies(documents, empty):
    groups = {}
    for i, text in enumerate(texts()):
        groups.setdefault(bare(text), []).append((-len(text or ""), i))
    expected = {
        (i, min(group)[1], len(group), i == min(group)[1], hashlib.sha256(key.encode()).hexdigest())
        for key, group in groups.items()
        for _, i in group
    }
    assert {tuple(row) for row in exact_dedup.find_copies(documents).collect()} == expected
    kept = exact_dedup.without_copies(documents)
    assert kept.columns == documents.columns and kept.count() == len(groups)
    assert exact_dedup.find_copies(empty).count() == 0


def test_fuse_filter_holds_its_keys_and_few_others():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 40_000).astype(np.uint64)
    for own in (keys[:0], keys[:1], keys[:77], keys[:20_000]):
        blob = fuse_filter.build(own)
        assert fuse_filter.contains(blob, own).all()
    assert fuse_filter.contains(blob, keys[20_000:]).mean() < 0.01


def test_near_copies(documents, empty):
    def value(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    values = [value(t) for t in texts()]
    component = list(range(len(values)))
    for _ in values:
        component = [min(component[j] for j, w in enumerate(values) if (v ^ w).bit_count() <= 3) for v in values]
    found = {tuple(row) for row in simhash.find_near_copies(documents).collect()}
    assert found == {(i, f"{v:016x}", component[i]) for i, v in enumerate(values)}
    assert simhash.find_near_copies(empty).count() == 0


def test_star_links_connect_what_is_near():
    random_ = np.random.default_rng(4)
    base = random_.integers(0, 1 << 63, 12).astype(np.uint64)
    flips = np.uint64(1) << random_.integers(0, 63, (300, 2)).astype(np.uint64)
    values = np.unique(base[random_.integers(0, 12, 300)] ^ flips[:, 0] ^ flips[:, 1])
    a, b = simhash.star_links(np.zeros(len(values), np.int64), values, 3)
    root = {int(v): int(v) for v in values}
    root.update(zip(a.tolist(), b.tolist(), strict=True))
    for v in values:
        near = values[np.bitwise_count(values ^ v) <= 3]
        assert len({root[int(x)] for x in near}) == 1


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 40).selectExpr("id as a", "id - 1 as b").union(spark.createDataFrame([(90, 80)], "a long, b long"))
    assert {tuple(r) for r in component_roots(links).collect()} == {(i, 0) for i in range(1, 40)} | {(90, 80)}


def test_mix_comes_near_its_targets(documents, empty):
    rows = mixing.mix(documents).join(documents.select("doc_id", "source"), "doc_id").toPandas()
    assert len(rows) == documents.count()
    for _, group in rows.groupby("source", dropna=False):
        assert group["source_size"].iloc[0] == group["size"].sum()
        assert abs(group["taken"].sum() - group["target"].iloc[0]) <= group["size"].max()
    assert (rows["taken"] <= 3 * rows["size"]).all()
    assert rows["target"].groupby(rows["source"].fillna("")).first().sum() == pytest.approx(rows["size"].sum())
    assert mixing.mix(empty).count() == 0


def test_targets_stop_at_three_times_a_source(spark):
    sized = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sized).collect()}
    assert found == pytest.approx({"a": 30.0, "b": 970 * 2 / 3, "c": 970 / 3})


def test_packing_is_gapless_and_keeps_all_tokens(documents, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    placed = packing.pack(packing.token_pieces(documents, path), per_group=9)
    rows = placed.toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (ends - rows["length"] == rows["offset"]).all() and ends.max() <= 2048
    by_document = {i: group.sort_values("piece") for i, group in rows.groupby("doc_id")}
    for i, text in enumerate(texts()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cut = [(s, len(ids[s : s + 2048]), zlib.crc32(ids[s : s + 2048].tobytes())) for s in range(0, len(ids), 2048)]
        assert cut == [tuple(r) for r in by_document[i][["start", "length", "ids_crc32"]].itertuples(index=False)]
    assert packing.pack_documents(empty).count() == 0


def test_token_counts_equal_the_library(documents, empty):
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = {(i, len((t or "").encode()), n := len(library.encode(t or "")), n > 4096) for i, t in enumerate(texts())}
    assert {tuple(row) for row in token_counts.count_tokens(documents).collect()} == expected
    assert token_counts.count_tokens(empty).count() == 0


def test_chunks_do_not_change_token_counts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counter, library, pick = token_counts.TokenCounter(path), SentencePieceProcessor(model_file=path), random.Random(6)
    for _ in range(200):
        text = "".join(pick.choice("the and in  on\né.0日▁<s>") for _ in range(pick.randrange(60)))
        assert {counter.running_counts(text, size)[-1] for size in (1, 4, 7, 99)} == {len(library.encode(text))}


def test_chunk_maps_hold_from_any_place():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counter, pick = token_counts.TokenCounter(path), random.Random(8)
    for _ in range(100):
        a, b, c = ("".join(pick.choices("▁theinr", k=pick.randint(1, 12))) for _ in range(3))
        first, second, third = map(counter.chunk_map, (a, b, c))
        start = (counter.transducer.start, False)
        whole = counter.chunk_map(a + b + c)(start)
        assert first.then(second).then(third)(start) == first.then(second.then(third))(start) == whole


PAGES = [
    (1, "http://a.example/x y", "<p>" + "equal words " * 100),
    (2, None, "<p>" + "equal words " * 100),
    (3, "u", None),
    (4, "u", ""),
    (5, "u", "short"),
    (6, "u", "short"),
    (7, "u", "é" * 3_000_000),
]


def test_main_text_of_a_page(spark):
    page = """<html><head><title>T</title><script>var x="</p>";</script></head><body class="has-sidebar"><div class="cookie-notice">
    We use cookies to make this long notice look like a paragraph of text, which it is not at all, and nobody reads it.</div>
    <nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav><main><h1>A &amp; B</h1><p>First <b>bo</b>ld&nbsp;part<br>goes on.
    <p>Second.<form><label>Name</label></form><aside>Read also</aside></main><section id="comments"><p>I like this one.</p></section>
    <footer>&copy; me</footer></body></html>"""
    pages = spark.createDataFrame([(1, None, page), (2, "u", None), (3, "u", "<!-- open")], "page_id long, url string, html string")
    expected = "A & B First bold part goes on. Second."
    assert [tuple(r) for r in html_text.extract_pages(pages).orderBy("page_id").collect()] == [
        (1, None, expected, len(expected)),
        (2, "u", "", 0),
        (3, "u", "", 0),
    ]


@pytest.mark.parametrize("wrapper", ['div class="has-sidebar"', "form", 'div id="header-nav"'])
@pytest.mark.parametrize("article", ["article", "main", 'article class="no-sidebar"'])
def test_names_around_an_article_do_not_hide_it(wrapper, article):
    page = f"""<body><{wrapper}><nav><a href=/>Home</a></nav><p>{"It opens here. " * 9}</p><{article}><p>{"Words of the article. " * 9}</p></{article.split()[0]}>
    <div class="comments"><article><p>{"I like this one. " * 9}</p></article></div><aside><article><p>Read also this.</p></article></aside>
    </{wrapper.split()[0]}></body>"""
    assert html_text.main_text(page, html_text.trained_tree()) == ("It opens here. " * 9 + "Words of the article. " * 9).strip()


def test_toxicity_is_learned_from_whole_texts():
    pick = random.Random(8)
    clean = texts(600, seed=9)[:600]
    toxic = [t.replace(". ", " ") + " Some zurgs here." if pick.random() < 0.3 else t for t in clean]
    marks = [int("zurgs" in t) for t in toxic]
    model = toxicity.fit(toxic[:400], marks[:400])
    weights = toxicity._WordWeights(model)
    held_out = [model.base + sum(weights[w] for w in t.split()) > 0 for t in toxic[400:]]
    assert held_out == [bool(m) for m in marks[400:]]


def test_long_clean_texts_are_not_toxic(spark):
    clean = texts(600, seed=9)[:600]
    marks = [i % 5 == 0 for i in range(600)]
    model = toxicity.fit([t + " Some zurgs here." * m for t, m in zip(clean, marks, strict=True)], marks)
    long = " ".join((clean * 17)[:10_000])
    rows = spark.createDataFrame([(long,), (long + " Some zurgs here.",)], "text string").select(toxicity.score_column(model)["score"]).collect()
    assert rows[0][0] < toxicity.THRESHOLD <= rows[1][0]


def test_toxicity_scores_cover_all_rows(documents, empty, labels):
    rows = toxicity.score_documents(documents, labels).collect()
    assert len(rows) == documents.count() and all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert toxicity.score_documents(empty, labels).count() == 0


def test_quality_counts(documents, empty, labels):
    for row in quality.judge_documents(documents, labels).collect():
        text = texts()[row.doc_id] or ""
        words = text.split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 5000 else range(9000)
        lines = [line for line in text.split("\n") if line.split()]
        counts = len(words), len(bare(text)), sum(c in quality.SYMBOLS for c in text), len(lines) - len(set(lines)), len(covered)
        assert tuple(row)[1:6] == counts
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (row.kept and row.base_failed)
    assert quality.judge_documents(empty, labels).count() == 0


def test_base_score_and_held_out_words(documents, empty):
    counts, words = {}, {i: lm_scoring.text_words(t or "") for i, t in enumerate(texts())}
    for i, own in words.items():
        if zlib.crc32(str(i).encode()) % 7 != 2:
            for word in own:
                counts[word] = counts.get(word, 0) + 1
    total, distinct = sum(counts.values()), len(counts)
    rows = lm_scoring.score_documents(documents).collect()
    assert len(rows) == len(words)
    for row in rows:
        own = words[row.doc_id]
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + distinct + 1)) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert lm_scoring.score_documents(empty).count() == 0


def test_frequent_and_other_words_share_one_whole():
    pick = np.random.default_rng(3)
    texts_ = [pick.choice([0, 1, 2, -1], 400, p=[0.4, 0.2, 0.1, 0.3]) for _ in range(200)]
    groups = WordGroups(texts_, np.array([0.4, 0.2, 0.1]))
    after = np.exp([groups.log_shares(np.array([0, -1, 1, word]))[-1] for word in (0, 1, 2, -1)])
    assert after.sum() == pytest.approx(1) and after[-1] == pytest.approx(0.3, abs=0.05)


def test_attention_trains_on_every_window(monkeypatch):
    seen, following = windows([np.arange(1, 100)] * 60)
    seen[:, 0] = np.arange(len(seen))
    met, slopes = set(), AttentionModel._slopes

    def watched(model, some, after):
        met.update(some[:, 0].tolist())
        return slopes(model, np.minimum(some, 99), after)

    monkeypatch.setattr(AttentionModel, "_slopes", watched)
    AttentionModel().fit(seen, following, steps=len(seen) // 128 + 1)
    assert met == set(range(len(seen)))


def test_shares_of_all_next_symbols_add_up_to_one():
    model, (seen, following) = AttentionModel(), windows([np.arange(1, 16) * 7])
    model.fit(seen, following, steps=3)
    shares = [np.exp(model.log_shares(seen, np.full_like(following, symbol))) for symbol in range(SYMBOLS)]
    assert np.sum(shares, axis=0) == pytest.approx(np.ones(following.shape), abs=1e-5)


def test_weight_of_frequencies_suits_the_words():
    gains = np.zeros(lm_scoring.weight_logs().shape[1])
    # Frequency says nothing of 30 words in 100 and is far more certain of the others.
    gains[0], gains[-1] = 30, 70
    assert lm_scoring.WEIGHTS[np.argmax(lm_scoring.weight_logs() @ gains)] == pytest.approx(0.7)


def test_language_model_learns_from_all_of_every_text(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "TASK_WINDOWS", 500)
    # A made-up corpus whose second language stands only at the end of long texts.
    rows = [(i, "tan rek lom " * 3000 + "zurg wib " * 2000) for i in range(12)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = lm_scoring.count_words(documents)
    frequent = {bytes(r.word): r.n for r in counts.collect()}
    model = lm_scoring.train(documents, path, counts, frequent, sum(frequent.values()))
    ids = Tokenizer.from_file(path).encode("zurg wib", add_special_tokens=False).ids
    assert len(set(model.symbols.symbol[ids])) == len(set(ids)) and model.symbols.symbol[ids].max() < 112
    ((by_subwords, _),) = model.word_logs(lm_scoring.WordIds(path), [lm_scoring.text_words("zurg wib " * 50)])
    assert by_subwords[20:-1].mean() > np.log(0.25)


def test_attention_learns_from_every_place_whatever_the_size(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "TASK_WINDOWS", 20)
    learned, train_attention = [], lm_scoring.train_attention

    def watched(attention, gathered):
        learned.append(gathered.where("part = 'symbols'").selectExpr("sum(length(packed))").first()[0])
        train_attention(attention, gathered)

    monkeypatch.setattr(lm_scoring, "train_attention", watched)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for size in (2, 60):
        documents = spark.createDataFrame([(i, f"tan rek {i} lom " * 40) for i in range(size)], "doc_id long, text string")
        counts = lm_scoring.count_words(documents)
        frequent = {bytes(r.word): r.n for r in counts.collect()}
        lm_scoring.train(documents, path, counts, frequent, sum(frequent.values()))
        assert learned.pop() == lm_scoring.count_subwords(counts, path).sum() + size


def test_tasks_sum_up_the_weights_of_their_trainings(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "TASK_WINDOWS", 20)
    shuffled, collected = [], lm_scoring._collected

    def watched(parts, size):
        shuffled.append(parts.count() / size)
        return collected(parts, size)

    symbols = bytes([*range(1, 100)] * 4 + [0])
    rows = [("symbols", 0, len(symbols) // 16 + 1.0, symbols)] * 200
    gathered = spark.createDataFrame([("first", 0, 1.0, bytes([1] * 48)), *rows], "part string, number long, n double, packed binary")
    attention = AttentionModel()
    monkeypatch.setattr(lm_scoring, "_collected", watched)
    lm_scoring.train_attention(attention, gathered)
    # 200 texts of 25 windows are 200 trainings or more, whose weights are near each other.
    assert shuffled[0] <= 70 and all(np.isfinite(x).all() for x in attention.weights.values())
    assert np.abs(attention.weights["query"]).max() < 5
