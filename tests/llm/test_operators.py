"""The corpus operators on small made-up rows, odd ones included, against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from crawlkit.llm import digest, extraction, language, lines, mixing, packing, quality_rules, quality_score, simhash, substrings

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, fp long, taken string"


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Invented texts: copies, a near copy, shared passages, nothing at all, one very long."""
    rng = random.Random(3)
    base, passage = _words(rng, 400), _words(rng, 30)
    out = [(i, _words(rng, rng.randint(1, 300))) for i in range(40)]
    out += [(100, base), (101, base), (102, base.replace(base.split()[200], "changed", 1)), (103, ""), (104, None), (105, " \n\t ")]
    out += [(110 + i, f"{_words(rng, 40)}\n{passage}\n{_words(rng, 40)}") for i in range(7)]
    out += [(120, _words(rng, 9000)), (None, passage), (7, out[7][1])]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names operators also use."""
    rows = [(d, t, ["de", "en", None][i % 3], ["a", "b", None][i % 3], 0, None, 1, "x") for i, (d, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_places_every_token_once(docs, empty, texts, vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    rows = packing.pack_documents(docs, vocabulary, window=256).collect()
    ids = {}
    for doc, text in texts:
        ids[doc] = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
    assert sum(r.length for r in rows) == sum(len(ids[d]) for d, _ in texts)
    places: dict[int, list] = {}
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert sum(r.length for r in rows) > 0.95 * 256 * len(places)
    assert packing.pack_documents(empty, vocabulary).count() == 0


def test_special_tokens_in_texts_are_one_id(vocabulary):
    from tokenizers import Tokenizer

    text = "An end<|endoftext|>and more <|startoftext|> <|ENDOFTEXT|> done"
    want = Tokenizer.from_file(vocabulary).encode(text, add_special_tokens=False).ids
    assert 49407 in want and np.frombuffer(packing._WordIds(vocabulary).text(text), "<u4").tolist() == want


def test_number_signs_are_no_letters():
    assert language.letter_runs("12 ½ Ⅳ x² ٣ _ don't Überschrift 語") == ["x", "don", "t", "Überschrift", "語"]


def test_least_squares_finds_nonnegative_weights():
    rng = np.random.default_rng(5)
    a, x = rng.random((12, 8)), np.array([0, 2, 0, 1, 0, 0, 3, 0.5])
    assert np.allclose(packing.nonnegative_least_squares(a, a @ x), x, atol=1e-6)
    assert (packing.nonnegative_least_squares(a, -np.ones(12)) == 0).all()


def test_mix_reaches_targets(spark, empty):
    rows = [(i, "abc"[min(i // 40, 2)] if i < 150 else None, (i * 37) % 90) for i in range(170)]
    rows += [(500, "a", None), (501, "silent", 0), (None, "a", 5), (3, "a", 21)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix(sized, shards=8).collect()
    assert len(got) == len(rows)
    by: dict = {}
    for r in got:
        assert 0 <= r.taken <= 3 * (r["size"] or 0)
        assert bool(r.taken) == bool(r.shards) and all(0 <= s < 8 for s in r.shards)
        by.setdefault(r.source, [r.target, r.source_size, 0])[2] += r.taken
    assert sum(t for t, _, _ in by.values()) == pytest.approx(sum(n for _, n, _ in by.values()))
    assert all(abs(t - taken) <= 1 and t <= 3 * n + 1e-6 for t, n, taken in by.values())
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(sized, shards=8).collect()))
    assert mixing.mix(empty).count() == 0


def test_targets_follow_the_weights(spark):
    """Sources a, b, c, d and null weigh 5, 2, 1, 5, 2; those that would get over three times their size give way."""
    sizes = {"a": 10, "b": 400, "c": 300, "d": 200, None: 90}
    weights, total = dict(zip(sizes, [5, 2, 1, 5, 2], strict=True)), 1000.0
    want, full = {}, {}
    while full != (full := {s: 3.0 * n for s, n in sizes.items() if want.get(s, 0) > 3 * n or s in full}) or not want:
        rest = {s: w for s, w in weights.items() if s not in full}
        want = full | {s: (total - sum(full.values())) * w / sum(rest.values()) for s, w in rest.items()}
    got = mixing.mix(spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(sizes.items())], "doc_id long, source string, size long"))
    assert {r.source: r.target for r in got.collect()} == pytest.approx(want)


def test_mixed_documents_are_whole_rows(spark, docs):
    names = "doc_id long, source string, text string, size string, taken int, target int, source_size int, shards int, _words int, _key int, _shard int"
    rows = [(i, "ab"[i % 2], f"some\n\nwords of {i} " + "x " * (i % 7), "s", i, 1, 2, 3, 4, 5, 6) for i in range(60)]
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, names), shards=4)
    counts = Counter(map(tuple, mixed.collect()))
    assert set(counts) <= set(rows) and max(counts.values()) <= 3
    for source, share in (("a", 5 / 7), ("b", 2 / 7)):
        taken = sum(n * len(r[2].split()) for r, n in counts.items() if r[1] == source)
        assert abs(taken - share * sum(len(r[2].split()) for r in rows)) <= 5
    assert mixing.mixed_documents(docs, shards=4).columns == docs.columns
    assert mixing.mixed_documents(docs.where("false")).count() == 0


@pytest.mark.parametrize("pairwise", [32, 1])
def test_simhash_groups_match_all_pairs(docs, empty, texts, pairwise, monkeypatch):
    monkeypatch.setattr(simhash, "PAIRWISE_GROUP", pairwise)
    prints = [simhash.fingerprint(t) for _, t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    least: dict = {}
    for g, (doc, _) in zip(group, texts, strict=True):
        if doc is not None:
            least[g] = min(least.get(g, doc), doc)
    want = sorted((str(d), f"{p:016x}", str(least.get(g))) for (d, _), p, g in zip(texts, prints, group, strict=True))
    got = sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in simhash.near_duplicates(docs).collect())
    assert got == want
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.near_duplicates(empty).count() == 0


def test_fingerprints_follow_the_text(docs, empty, texts):
    rows = digest.compare_with_next(docs).collect()
    assert len(rows) == len(texts)
    order = sorted({d for d, _ in texts if d is not None}, reverse=True)
    text = {d: t or "" for d, t in texts}
    after = dict(zip(order, [*order[1:], None], strict=True)) | {None: order[0]}
    for r in rows:
        own, following = text[r.doc_id], text[after[r.doc_id]]
        half = len(own) // 2
        edited = {own[: len(own) - half] + x[:half] for x in (following, own)}  # id 7 comes twice
        assert r.edited_sha256 in {hashlib.sha256(e.encode()).hexdigest() for e in edited}
    by = {r.doc_id: r for r in rows}
    assert by[100].fingerprint == by[101].fingerprint and by[101].near_next == 1.0
    assert by[102].near_next > 0.9 and by[120].near_next < 0.2 < 0.4 < by[120].near_edited
    assert digest.compare_with_next(empty).count() == 0


def test_main_text_leaves_the_rest_of_a_page(spark):
    # A page made up for the test.
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><header>Shop</header><nav><a>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies</div><article><h1>Green &amp; red</h1><p>One  two\nthree <b>four</b>.<p>Five six seven"
        "<aside>Buy now</aside><form>Name</form></article><div id='comments'>First!</div><footer>Imprint</footer></body>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (1, "u", page)], "page_id long, url string, html string")
    rows = extraction.extract_main_text(pages).collect()
    want = "Green & red\nOne two three four.\nFive six seven"
    assert sorted((r.page_id, r.text, r.n_chars) for r in rows) == [(1, want, len(want))] * 2 + [(2, "", 0), (3, "", 0)]
    assert extraction.extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("wrapper", ["div class='layout has-sidebar'", "form id='page'"])
@pytest.mark.parametrize("content", ["article", "main", "div"])
def test_wrappers_of_the_content_are_no_asides(wrapper, content):
    # A page made up for the test.
    page = (
        f"<body><{wrapper}><div class='sidebar'>Buy now</div><{content}><p>One two three four five six seven eight nine ten</p></{content}>"
        f"<form>Your name</form><div id='comments'><article class='comment'>First!</article></div></{wrapper.split()[0]}></body>"
    )
    assert extraction.main_text(page, {}) == "One two three four five six seven eight nine ten"


def test_articles_keep_lists_and_links_at_their_ends(spark):
    # Pages made up for the test: links and lists otherwise stand in menus only.
    menu = "<nav><ul>" + "<li><a>Go</a></li>" * 10 + "</ul></nav>"
    plain = f"<body>{menu}<article><p>{'word ' * 50}</p></article></body>"
    pages = spark.createDataFrame([(plain + f"<!-- {i} -->",) for i in range(20)], "html string")
    box = "<aside>" + "<a>Buy now</a>" * 10 + "</aside>"
    body = f"<p>{'word ' * 50}</p>{box}<p>After the box</p><ul><li>One</li><li>Two</li></ul><p>See <a>this</a></p>"
    want = " ".join(["word"] * 50) + "\nAfter the box\nOne\nTwo\nSee this"
    weights = extraction.learn_weights(pages)
    for tag in ("article", "main", "div"):
        assert extraction.main_text(f"<body>{menu}<{tag}>{body}</{tag}><footer>Imprint</footer></body>", weights) == want


def test_best_run_of_all_runs():
    rng = random.Random(4)
    for _ in range(300):
        scores = [rng.randint(-4, 4) for _ in range(rng.randint(0, 14))]
        first, last = extraction.best_run(scores)
        sums = [sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        assert sum(scores[first:last]) == max([0, *sums])


def test_weights_decide_what_content_is():
    # A page made up for the test.
    page = "<body><div><h2>Offers</h2><p>Buy this and that</p></div><section><dl><dd>One two three</dd><dd>Four</dd></dl></section></body>"
    tags = {"section": -4.0, "/div": -4.0}
    assert extraction.main_text(page, tags) == "Offers\nBuy this and that"
    assert extraction.main_text(page, tags | {"in p": -1.0, "in h2": -1.0}) == "One two three\nFour"
    assert extraction.main_text(page, dict.fromkeys(("in p", "in h2", "in dd"), -1.0)) == ""


def test_language_of_new_texts(spark, docs, empty):
    rng = random.Random(1)
    german, english = "der hund und die katze gehen nicht nach hause".split(), "the dog and a cat that will not go home".split()
    rows = [(lang, " ".join(rng.choices(words, k=20))) for lang, words in (("de", german), ("en", english)) for _ in range(30)]
    model = language.learn_languages(spark.createDataFrame(rows, "lang string, text string"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    new = spark.createDataFrame([(1, "Die Katze und der Hund!"), (2, "THE CAT AND THE DOG"), (3, "12 !"), (4, None)], "doc_id long, text string")
    assert [(r.doc_id, r.lang_pred) for r in language.predict_language(new, model).orderBy("doc_id").collect()] == [(1, "de"), (2, "en"), (3, "und"), (4, "und")]
    # The forward sum equals the sum over every segmentation.
    toy = language.Model(["x"], {" ": 0, "a": 1, "b": 2, "ab": 3, " a": 4}, np.array([[1.0], [2], [3], [4], [5]]))
    p = toy.chances[:, 0]
    b, ab, long = language.Scorer(toy).words(["b", "ab", "q" * 500])[:, 0]
    assert ab == pytest.approx(np.log(p[0] * p[3] + p[0] * p[1] * p[2] + p[4] * p[2]), rel=1e-5)
    assert b == pytest.approx(np.log(p[0] * p[2]), rel=1e-5)
    assert long == pytest.approx(np.log(p[0]) + 500 * np.log(language.UNKNOWN), rel=1e-5)
    assert language.predict_language(empty, model).count() == 0


def test_long_words_are_scored_and_learned_whole(spark):
    toy = language.Model(["x", "y"], {" ": 0, "a": 1, "b": 2, "ab": 3, "bab": 4, " a": 5}, np.array([[1.0, 5], [2, 4], [3, 3], [4, 2], [5, 1], [6, 6]]))
    rng = random.Random(5)
    for length in (39, 40, 41, 400):
        word = "".join(rng.choices("abc", weights=[9, 9, 1], k=length))
        text, sums = f" {word}", [[Fraction(1)] * 2]
        for at in range(1, len(text) + 1):
            fits = [(len(p), row) for p, row in toy.pieces.items() if text[:at].endswith(p)]
            sums.append([sums[-1][x] * Fraction(language.UNKNOWN) + sum(sums[at - n][x] * Fraction(toy.chances[row, x]) for n, row in fits) for x in (0, 1)])
        want = [math.log(s.numerator) - math.log(s.denominator) for s in sums[-1]]
        assert np.allclose(language.Scorer(toy).words(["ab", word])[1], want, rtol=1e-9)
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    late = language.learn_languages(spark.createDataFrame([("a", "q" * 500 + "the"), ("b", "q" * 500)], "lang string, text string"), pieces)
    assert not np.array_equal(late.chances[:, 0], late.chances[:, 1])


def test_rare_languages_are_learned_and_copies_count_once(spark):
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(4)
    rows = [("en", _words(rng, 5)) for _ in range(5000)] + [("fy", "de kat en de hûn")]
    few = language.learn_languages(spark.createDataFrame(rows + [("nl", "de kat en de hond")] * 3000, "lang string, text string"), pieces, most_texts=50)
    assert few.languages == ["en", "fy", "nl"]
    one = language.learn_languages(spark.createDataFrame([("nl", "de kat en de hond")], "lang string, text string"), pieces)
    assert np.allclose(few.chances[:, 2], one.chances[:, 0])


def _labelled(spark):
    rng = random.Random(2)
    rows = [(i, _words(rng, 60) if i % 3 else " ".join(w + "###" for w in _words(rng, 60).split()), int(i % 3 > 0)) for i in range(600)]
    known = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return known.drop("quality"), known.drop("text")


def test_quality_score_ranks_held_out_documents(spark, empty):
    docs, labels = _labelled(spark)
    ranking = quality_score.learn_ranking(docs, labels.where("doc_id < 400"))
    rows = quality_score.score_documents(docs.where("doc_id >= 400"), ranking).collect()
    assert np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in rows]) > 0.95
    assert quality_score.score_documents(empty, quality_score.learn_ranking(empty, labels)).count() == 0


def _plain_fingerprint(text: str | None) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def test_fingerprints_are_majority_votes_of_shingles(spark, texts):
    odd = [(900, "É Straße\u00a0A B"), (901, "one TWO"), (902, " \t\n"), (903, None), (904, "a b c a b c a b c"), (905, "x\x0by\x1cz w")]
    rows = [(i, t) for i, t in texts if i is not None] + odd
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.fingerprint) for r in found) == sorted((i, _plain_fingerprint(t)) for i, t in rows)


def _plain_statistics(text: str | None) -> tuple[int, ...]:
    text, word = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word, text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if often[window] > 1:
            covered.update(range(i, i + 8))
    lined = [line for line in text.split("\n") if re.search(word, line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lined) - len(set(lined)), len(covered)


def test_text_statistics_match_plain_python(spark, texts):
    rng = random.Random(9)
    rows = [t for _, t in texts]
    rows += ["".join(rng.choices(["a", "b", " ", "\n", "\t", "#", "<", "é", "\U0001f600"], weights=[5, 2, 6, 2, 1, 1, 1, 1, 1], k=rng.randint(0, 250))) for _ in range(150)]
    found = quality_rules.text_statistics(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r.doc_id: tuple(r[n] for n in names) for r in found.collect()} == {i: _plain_statistics(t) for i, t in enumerate(rows)}


def test_quality_rules_reject_what_they_learned(spark, docs, empty, texts):
    known, labels = _labelled(spark)
    kept = {r.doc_id for r in quality_rules.good_documents(known, labels).collect()}
    assert kept == {i for i in range(600) if i % 3}
    odd = quality_rules.judge(docs, labels).collect()
    assert len(odd) == len(texts)
    assert all(r.base_failed and not r.kept for r in odd if not (r.text or "").split())
    assert quality_rules.good_documents(empty, labels).count() == 0


def test_repeated_words_are_counted(spark):
    text = "a b c d e f g h i x a b c d e f g h i y\nq q\nq q"
    row = quality_rules.text_statistics(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.n_repeat_words, row.n_dup_lines) == (24, 18, 1)


def test_recurring_lines_stay_in_the_first_document(spark, docs, empty):
    # Notices made up for the test; only the number differs.
    rows = [(i, f"own {i} words\nPage {i} of this fine report by the office") for i in range(6)] + [(9, None), (10, "")]
    got = {r.doc_id: r for r in lines.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].n_dropped == 0 and all(got[i].text == f"own {i} words" for i in range(1, 6))
    assert got[9].text is None and got[10].text == ""
    assert lines.drop_boilerplate(docs).count() == docs.count() and lines.drop_boilerplate(empty).count() == 0


def test_lines_go_by_template_but_sentences_stay(spark):
    # Towns and notices made up for the test.
    who = ["two brothers", "Danish monks", "young farmers", "salt traders", "old sailors", "Frisian exiles"]
    rows = [(i, f"The old town of Bremen was founded by {w} from the northern islands\nVisited on {i} May 20{i + 10} by the editors of this guide\n(c) the editors") for i, w in enumerate(who)]
    seen: dict = {}
    for i, text in rows:
        for line in text.split("\n"):
            seen.setdefault(re.sub(r"\S*\d\S*", "#", line), []).append(i)
    want = {i: "\n".join(x for x in text.split("\n") if len(d := seen[re.sub(r"\S*\d\S*", "#", x)]) < 5 or i == d[0]) for i, text in rows}
    got = {r.doc_id: r.text for r in lines.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == want and all(w in got[i] and ("Visited" in got[i]) == (i == 0) for i, w in enumerate(who))


def test_short_lines_recur_when_equal(spark):
    # Notices made up for the test.
    rows = [(i, f"own{i} words\nAll rights reserved.\nPage {i}") for i in range(6)]
    got = {r.doc_id: r.text for r in lines.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: rows[0][1]} | {i: f"own{i} words\nPage {i}" for i in range(1, 6)}


def test_rows_of_numbers_are_no_boilerplate(spark):
    # Table rows made up for the test; one of them recurs as it is.
    rows = [(i, f"20{i} 14.{i} 3.1 88 {i} 120\nLower Saxony 14.{i} 3.1 88 {i} 120\n1 2 3 4 5 6 7") for i in range(10, 17)]
    got = {r.doc_id: r.text for r in lines.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: text if i == 10 else text.rpartition("\n")[0] for i, text in rows}


def test_copies_with_short_lines_go_as_a_whole(spark):
    copy = "A title\n\nThe one long line that all of these copies share\nThe end"
    docs = spark.createDataFrame([(i, copy, 0) for i in range(6)] + [(9, "", 0)], "doc_id long, text string, n_chars long")
    left = corpus_pipeline.line_dedup(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text, r.n_chars) for r in left) == [(0, copy, len(copy)), (9, "", 0)]


@pytest.mark.parametrize("chunk_words", [substrings.CHUNK_WORDS, 100])
def test_repeated_passages_go_from_later_documents(docs, empty, texts, chunk_words, monkeypatch):
    monkeypatch.setattr(substrings, "CHUNK_WORDS", chunk_words)
    monkeypatch.setattr(substrings, "GROUP_SUFFIXES", 2_000)
    first: dict = {}
    last = 1 << 62
    for doc, text in texts:
        words = (text or "").split()
        for i in range(len(words) - 12):
            key = tuple(words[i : i + 13])
            first[key] = min(first.get(key, last), last if doc is None else doc)
    want = []
    for doc, text in texts:
        words, gone = (text or "").split(), set()
        for i in range(len(words) - 12):
            if first[tuple(words[i : i + 13])] < (last if doc is None else doc):
                gone.update(range(i, i + 13))
        want.append((str(doc), len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = [(str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in substrings.remove_repeats(docs).collect()]
    assert sorted(got) == sorted(want)
    assert substrings.remove_repeats(empty).count() == 0
