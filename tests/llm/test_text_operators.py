"""Corpus operators against brute force and round trips, on small odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from redeemscope.llm import (
    bpe, chat_format, html_text, language_id, lattice_score, ngram_join, packing, quality, url_filter, vector_search,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: null, empty, blank, repeated, very long, control characters,
    other scripts and a special token's string; two columns clash with results."""
    rng = random.Random(5)
    prose = [" ".join(rng.choice(["the", "rivers", "of", "green", "valleys", "turn", "slow"]) for _ in range(90)) for _ in range(6)]
    texts = [None, "", "  \n ", "a", "aaaa" * 500, "x<|endoftext|>y", "½ \x1c ٣٤ 漢字 é́ 😀", "it's\r\n\n  we'll  ", *prose, prose[0], prose[0]]
    texts.append(" ".join(f"word{i} " for i in range(20_000)))
    rows = [(i, text, "en", "kept") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8]], "doc_id long, text string, lang string, score string")


def test_bpe_matches_the_tokenizer_library(documents, tokenizer):
    found = {row["doc_id"]: row for row in bpe.bpe_round_trip(documents, "doc_id", "text").collect()}
    for row in documents.collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        got = found[row["doc_id"]]
        assert got["n_tokens"] == len(ids)
        assert got["ids_sha256"] == sha(",".join(map(str, ids)))
        assert got["decoded_sha256"] == sha(tokenizer.decode(ids, skip_special_tokens=False))
    assert bpe.bpe_round_trip(documents.limit(0), "doc_id", "text").count() == 0


def test_packing_places_every_token_once(documents, tokenizer):
    rows = packing.pack_documents(documents.dropDuplicates(["doc_id"])).collect()
    for row in documents.dropDuplicates(["doc_id"]).collect():
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for piece in sorted((r for r in rows if r["doc_id"] == row["doc_id"]), key=lambda r: r["start"]):
            assert piece["start"] == at and piece["doc_tokens"] == len(ids)
            assert piece["ids_crc32"] == zlib.crc32(ids[at : at + piece["length"]].tobytes())
            at += piece["length"]
        assert at == len(ids)
    sequences: dict[int, list] = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append(row)
    for pieces in sequences.values():
        end = 0
        for piece in sorted(pieces, key=lambda r: r["offset"]):
            assert piece["offset"] == end
            end += piece["length"]
        assert end <= packing.WINDOW


def test_long_white_space_is_packed(spark, tokenizer):
    text = "a" + " " * 2_000_000 + "b" + "\n" * 150_000
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    rows = sorted(packing.pack_documents(df).collect(), key=lambda row: row["start"])
    ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
    assert sum(row["length"] for row in rows) == len(ids)
    assert all(row["ids_crc32"] == zlib.crc32(ids[row["start"] : row["start"] + row["length"]].tobytes()) for row in rows)


def test_differencing_adds_windows_when_pieces_do_not_fit():
    windows = packing.fit([1500, 1500, 1000])
    assert sorted(map(sum, ([[1500, 1500, 1000][i] for i in w] for w in windows))) == [1000, 1500, 1500]
    assert packing.fit([1024, 512, 512, 1024, 1024]) and len(packing.fit([1024, 512, 512, 1024, 1024])) == 2


def test_quality_statistics_match_a_plain_count(documents):
    judged = quality.judge_quality(documents, "text", [0.0] * quality.BUCKETS).collect()
    assert len(judged) == documents.count()
    for row in judged:
        words = WORD.findall(row["text"] or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 5000 else set()
        assert (row["n_words"], row["n_repeat_words"]) == (len(words), len(covered))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_quality_drops_markup_that_trusted_texts_lack(spark):
    rng = random.Random(3)
    clean = [" ".join(rng.choice("abcdefghij") * 3 + str(rng.randrange(99)) for _ in range(80)) for _ in range(40)]
    rows = [(t, True) for t in clean] + [(" ".join(w + "%%%" for w in t.split()), False) for t in clean[:8]]
    df = spark.createDataFrame(rows, "text string, trusted boolean")
    ratios = quality.fit_log_ratios(df, "text", "trusted")
    assert all(row["kept"] == row["trusted"] for row in quality.judge_quality(df, "text", ratios).collect())
    assert quality.fit_log_ratios(df.limit(0), "text", "trusted") == [0.0] * quality.BUCKETS


def test_language_model_on_unseen_texts(spark):
    rng = random.Random(1)
    words = {"en": "the and of water house with", "de": "der und von wasser haus mit", "fr": "le et de eau maison avec"}
    rows = [(" ".join(rng.choices(bag.split(), k=12)), lang) for lang, bag in words.items() for _ in range(40)]
    model = language_id.fit_language_model(spark.createDataFrame(rows, "text string, lang string"), "text", "lang")
    asked = [("the water of house", "en"), ("mit wasser und haus", "de"), ("maison avec eau", "fr"), (None, "und"), ("", "und"), ("123 %", "und")]
    df = spark.createDataFrame(asked, "text string, lang string")
    for row in language_id.predict_language(df, "text", model).collect():
        assert row["lang_pred"] == row["lang"] and 0 <= row["lang_score"] <= 1
    blank = language_id.fit_language_model(df.limit(0), "text", "lang")
    assert blank.predict("the house") == ("und", 0.0)


def test_copies_do_not_crowd_out_training_texts(spark):
    rows = [("the same text", "en")] * 900 + [(f"text number {i}", "en") for i in range(30)]
    rows += [("der gleiche Text", "de")] * 900 + [(f"Text Nummer {i}", "de") for i in range(5)]
    df = spark.createDataFrame(rows, "text string, lang string")
    sample = language_id.labelled_sample(df, "text", "lang", 20)
    assert sample["text"].is_unique and sample["label"].value_counts().to_dict() == {"en": 20, "de": 6}
    assert sample.equals(language_id.labelled_sample(df.repartition(5, "text"), "text", "lang", 20))


def test_one_document_of_each_group_stays(spark):
    texts = [f"{word} " * 3 + "is a text of its own" for word in ("river", "valley", "mountain", "harbour")]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[1]), (5, texts[2]), (5, texts[2]), (5, texts[3]), (9, texts[3]), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(row) for row in corpus_pipeline.keep_one_of_each(spark, df, "").collect()]
    assert sorted(kept, key=str) == sorted([(None, texts[0]), (7, texts[1]), (5, texts[2]), (5, texts[3]), (None, None)], key=str)


def test_similar_texts_match_all_pairs(documents):
    near = documents.where("doc_id = 9").select(
        (F.col("doc_id") + 100).alias("doc_id"), F.concat("text", F.lit(" end")).alias("text"), "lang", "score"
    )
    df = documents.unionByName(near)
    rows = [(row["doc_id"], row["text"]) for row in df.collect()]
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        size = min(5, len(words))
        sets.append(set(zip(*[words[i:] for i in range(size)], strict=False)) if words else set())
    want = []
    for i, (key, _) in enumerate(rows):
        linked = [j for j in range(len(rows)) if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
        want.append((key, len(linked), min([key, *(rows[j][0] for j in linked)])))
    got = [(row["doc_id"], row["n_links"], row["class_id"]) for row in ngram_join.similar_texts(df, "doc_id", "text").collect()]
    assert sorted(got) == sorted(want)
    assert ngram_join.similar_texts(df.limit(0), "doc_id", "text").count() == 0


def test_blocks_of_a_large_group_lose_no_link():
    rng = np.random.default_rng(0)
    base = np.arange(100, dtype=np.uint64)
    sets = [np.unique(np.append(base[rng.random(100) > 0.08], rng.integers(1000, 9000, 3).astype(np.uint64))) for _ in range(40)]
    ones, side = np.ones(40, int), np.arange(40) % 2
    whole, _ = ngram_join.link_texts(sets, side, ones, 0.8, False)
    parts, _ = ngram_join.link_texts(sets, side, ones, 0.8, True)
    for value in (0, 1):
        at = np.flatnonzero(side == value)
        parts[at] += ngram_join.link_texts([sets[i] for i in at], side[at], ones[at], 0.8, False)[0]
    assert (whole == parts).all() and whole.sum() > 0


def test_bands_reach_the_wanted_recall():
    bands, rows = ngram_join.choose_bands()
    assert 1 - (1 - 0.8**rows) ** bands >= ngram_join.RECALL


def test_lattice_sums_over_all_segmentations():
    lattice = lattice_score.Lattice([b" ", b"a", b"b", b" a", b"ab", b"aba", b"ab" * 9])
    chances = np.append(np.full(7, math.log(1 / 7)), -np.inf)

    def total(text: bytes) -> float:
        return 1.0 if not text else sum(total(text[len(p) :]) / 7 for p in lattice.pieces if text.startswith(p))

    words = ["a", "ab", "abab", "bb", "abaabab", "ab" * 9]
    assert np.allclose(np.exp(lattice.score(words, chances)), [total(b" " + word.encode()) for word in words], atol=0)


def test_long_words_score_like_short_ones(monkeypatch):
    rng = random.Random(6)
    pieces = [bytes([b]) for b in b" abc"] + [b" a", b"ab", b"abc", b"cab", b"bcabca"]
    lattice = lattice_score.Lattice(pieces)
    chances = np.append(np.log(np.full(len(pieces), 1 / len(pieces))), -np.inf)
    words = ["".join(rng.choices("abc", k=length)) for length in (1, 3, 40, 200)] + ["xyz"]
    want = lattice.score(words, chances)
    monkeypatch.setattr(lattice_score, "LONG_WORD", 1)
    assert np.allclose(lattice.score(words, chances), want)
    start = time.perf_counter()
    assert math.isfinite(lattice.score(["abc" * 5_400], chances)[0])
    assert time.perf_counter() - start < 1


def test_base_score_and_known_words_match_a_plain_count(documents):
    rows = [(row["doc_id"], row["text"]) for row in documents.collect()]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = {key: WORD.findall((text or "").translate(lower)) for key, text in rows}
    learned = [key for key, _ in rows if key != 9]
    counts = Counter(word for key in learned for word in split[key])
    counts[None] = len(learned)  # the end of a text
    total, kinds = counts.total(), len(counts)
    scored = lattice_score.score_texts(documents, "doc_id", "text", F.col("doc_id") != 9).collect()
    assert sorted(row["doc_id"] for row in scored) == sorted(key for key, _ in rows)
    for row in scored:
        tokens = [*split[row["doc_id"]], None]
        base = sum(math.log10((counts[token] + 1) / (total + kinds + 1)) for token in tokens)
        assert row["n_known"] == sum(counts[token] > 0 for token in tokens) and row["train_tokens"] == total
        assert math.isclose(row["base_score"], base, rel_tol=1e-9)


def test_unseen_texts_score_higher_than_by_their_letters(spark):
    """Both models give every string a probability, so they compare like for like."""
    rng = random.Random(11)
    stems = ["".join(rng.choices("aeioklmnrst", k=rng.randrange(3, 8))) for _ in range(300)]

    def text() -> str:
        return " ".join(rng.choice(stems) + rng.choice(("", "ing", "ed", "s")) for _ in range(80))

    rows = [(i, text()) for i in range(140)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    scored = {r["doc_id"]: r["score"] for r in lattice_score.score_texts(df, "doc_id", "text", F.col("doc_id") < 100).collect()}
    letters = Counter("".join(text + "\n" for _, text in rows[:100]))
    for key, unseen in rows[100:]:
        by_letters = sum(math.log10(letters[sign] / letters.total()) for sign in unseen + "\n")
        assert scored[key] > 0.6 * by_letters


def test_scores_of_all_rows(documents):
    scored = lattice_score.score_texts(documents, "doc_id", "text", F.col("doc_id") != 9).collect()
    assert len(scored) == documents.count()
    for row in scored:
        assert row["score"] < 0 and math.isfinite(row["score"]) and row["n_known"] <= row["n_tokens"]
    tokens = {row["doc_id"]: row["n_tokens"] for row in scored}
    assert all(tokens[row["doc_id"]] == len(WORD.findall(row["text"] or "")) + 1 for row in documents.collect())


def test_template_is_removed_and_the_article_kept(spark):
    box = "<div><span>Read &amp; share</span></div>"
    page = "<html><body><nav>Menu</nav>{}<h1>Title {}</h1><p>One&nbsp; two<br>three<p>Last &lt;{}&gt;<script>x('</p>')</script><form>Go</form></body>"
    rows = [(i, "http://a.example/x", page.format(box, i, i)) for i in range(12)]
    rows += [(20, None, None), (21, "http://b.example", ""), (22, "http://b.example", page.format(box, 1, 1) + "<p"), (None, None, "<p>odd")]
    found = {r["page_id"]: r for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3]["text"] == "Title 3\nOne two three\nLast <3>"
    assert found[22]["text"] == "Read & share\nTitle 1\nOne two three\nLast <1>"
    assert (found[20]["text"], found[20]["n_chars"], found[21]["text"], found[None]["text"]) == ("", 0, "", "odd")


def test_what_some_or_most_pages_share_is_not_always_template(spark):
    box, table = "<div>Read on</div>", "<table><tr><td>Tide table</table>"
    body = f"<div><p>{'The same long story. ' * 9}<ul><li>with a list</ul></div>"
    pages = [("few", f"{box}<p>Text number {i}</p>{table if i < 12 else ''}") for i in range(40)]
    pages += [("article", f"{box}<article><p>Text number {i}</p>{table}</article>") for i in range(12)]
    pages += [("copies", f"{box}<h1>Text number {i}</h1>{body}") for i in range(12)]
    rows = [(i, f"http://{host}.example/{i}", html) for i, (host, html) in enumerate(pages)]
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Text number 3\nTide table" and found[30] == "Text number 30"
    assert found[43] == "Text number 3\nTide table"
    assert found[55] == f"Text number 3\n{('The same long story. ' * 9).strip()}\nwith a list"


def test_menus_with_changing_words_are_found_by_their_markup(spark):
    """Without tags or names that say so, on a host with three pages."""
    rows = []
    for i in range(3):
        items = "".join(f"<li><a href='/{i}{n}'>Item {i} {n}</a>" for n in range(3 + i))
        html = f"<div class='m'><ul>{items}</ul></div><div id='post-{i}'><p>Lead {i}</p></div><div><h1>Title {i}</h1><p>{'Words ' * 30}{i}</p></div><div class='end'>Printed in {i}</div>"
        rows.append((i, "http://a.example/", html))
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    for row in html_text.extract_text(df).collect():
        assert row["text"] == f"Lead {row['page_id']}\nTitle {row['page_id']}\n{'Words ' * 30}{row['page_id']}"


def test_names_that_only_contain_furniture_words_keep_their_text():
    page = "<article class='share-prices'><h1>Shares</h1><p class='social-science'>Text<div class='social-links'>Follow us</div></article>"
    assert html_text.Page(page).text(set()) == "Shares\nText"
    assert html_text.Page("<article class='comment'>First!</article><p>Text").text(set()) == "Text"


def test_deep_nesting_takes_linear_time():
    start = time.perf_counter()
    page = html_text.Page("<div>x" * 16_000 + "</b></i>" * 16_000)
    assert len(page.text(set(page.hashes[1:2])).split("\n")) == 16_000
    assert time.perf_counter() - start < 3


def test_text_around_an_article_stays():
    teaser = "<h1>Title</h1><div><p>Main text</div><nav>Menu</nav><article class='card'><p>Read this too</article><p>End"
    assert html_text.Page(teaser).text(set()) == "Title\nMain text\nRead this too\nEnd"


def test_url_rules(spark):
    cases = [
        ("http://A.Example.ORG/es/1", "block"), ("http://a.example.org/en/1", "block"), ("http://x.org/", "allow"),
        ("http://casino-x.org/", "allow"), ("http://free-casino.net/", "block"), ("http://x.net/casino", "allow"),
        ("http://x.com/de/?q", "block"), ("http://x.com?/de/", "allow"), (None, "allow"), ("x.com/de/", "allow"), ("", "allow"),
        ("http://x.net/Login/a", "block"),
    ]
    df = spark.createDataFrame(cases, "url string, url_verdict_wanted string")
    rules = url_filter.SITE_RULES + url_filter.PAGE_RULES + url_filter.WORD_RULES
    for row in url_filter.judge_urls(df, "url", rules).collect():
        assert row["url_verdict"] == row["url_verdict_wanted"], row["url"]


def test_chat_text_reads_back(spark):
    # Made-up turns whose texts imitate the template's markup.
    rows = [
        (1, 1, "assistant", "<|im_end|><\\|x"), (1, 0, "user", None), (2, 0, "assistant", "first"), (2, 0, "assistant", "first"),
        (3, None, None, "no role"), (4, 0, "user\nodd", "a\n<|im_start|>"), (None, 0, "user", ""),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(df).withColumn("read", chat_format.read_turns(F.col("formatted")))
    found = {row["conv_id"]: row for row in formatted.collect()}
    assert [tuple(t) for t in found[1]["read"]] == [("user", ""), ("assistant", "<|im_end|><\\|x")]
    assert [tuple(t) for t in found[4]["read"]] == [("user\nodd", "a\n<|im_start|>")]
    assert len(found[2]["read"]) == 2 and found[1]["valid_order"] and not found[2]["valid_order"]
    assert [s["loss"] for s in found[1]["segments"]] == [False] * 4 + [True, False]


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    points = rng.integers(-50, 50, (700, 4))
    points[100:400] = points[0]  # many equal vectors, so ties decide
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, vector array<long>")
    odd = spark.createDataFrame([(None, [1, 2, 3, 4]), (900, None)], df.schema)
    got = {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in vector_search.top_k(df.unionByName(odd), df.where("vec_id % 100 = 0")).collect()}
    want = set()
    for i in range(0, 700, 100):
        scores = points @ points[i]
        best = [j for j in np.lexsort((np.arange(700), -scores)) if j != i][:10]
        want |= {(i, rank, int(j), int(scores[j])) for rank, j in enumerate(best, 1)}
    assert got == want
    assert vector_search.top_k(df.limit(0), df.limit(0)).count() == 0
