"""The corpus operators against brute force, on small tables with odd rows that each test builds."""

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterflow.llm import (
    exact_dedup,
    language,
    mixing,
    near_dedup,
    packing,
    page_text,
    quality,
    repeated_text,
    token_counts,
    vector_search,
)
from meterflow.llm.suffixes import suffix_order

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, row long, mark string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(random, n, words="the of and river stone bright über été walks slowly near old bridge 42 ,".split()):
    return " ".join(random.choice(words, n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared passages, one long text, nulls, blanks, odd characters."""
    random = np.random.default_rng(5)
    texts = [prose(random, int(n)) for n in random.integers(1, 200, 60)]
    passage = prose(random, 40)
    texts += [texts[3], texts[3].replace(" ", "\n"), texts[4] + " end", "new " + texts[5], texts[6] + passage, passage + texts[7]]
    texts += [None, None, "", " \t\n", "a", "...", "x" * 3000, prose(random, 20_000), "<|endoftext|> 日本語  \x1c 𝄞 é", "I'm  here\r\n\n it's"]
    sources = ["b", "a", None, "é"]
    return [(i, t, "en", sources[i % 4], 7, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_meets_its_targets(docs, rows, empty):
    found = mixing.mix_sources(docs, [5, 2, 1]).collect()
    size = {r[0]: len(WORD.findall(r[1] or "")) for r in rows}
    assert {r.doc_id: r["size"] for r in found} == size
    source = {r[0]: r[3] for r in rows}
    taken, target, own = defaultdict(int), {}, {}
    for r in found:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]], own[source[r.doc_id]] = r.target, r.source_size
        assert r.taken <= 3 * r["size"]
    assert all(abs(taken[s] - target[s]) <= 2 and target[s] <= 3 * own[s] + 1e-6 for s in target)
    assert abs(sum(target.values()) - sum(size.values())) < 1e-3
    assert sorted(found) == sorted(mixing.mix_sources(docs.repartition(5), [5, 2, 1]).collect())
    assert mixing.mix_sources(empty, [5, 2, 1]).count() == 0


def test_packing_round_trip(docs, rows, empty):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = packing.pack_documents(docs, TOKENIZER, length=128, most_per_level=1).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text, *_ in rows:
        ids = b"".join(bytes(p.ids) for p in sorted(by_doc[doc_id], key=lambda p: p.start))
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    filled = sorted(sum(p.length for p in sequence) for sequence in by_sequence.values())
    partitions = {s >> 40 for s in by_sequence}
    assert all(120 <= n <= 128 for n in filled[len(partitions):])
    for sequence in by_sequence.values():
        at = 0
        for p in sorted(sequence, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
    assert packing.pack_documents(empty, TOKENIZER).count() == 0


def test_placements_follow_the_sum_of_squares():
    """Each piece goes where a plain loop over all levels finds the least sum, the fullest window on a tie."""
    packer = packing.WindowPacker(40, most_per_level=1000)
    open_windows = [0] * 41
    for row, size in enumerate(np.random.default_rng(3).integers(1, 41, 3000).tolist()):
        choices = []
        for level in range(41 - size):
            if level == 0 or open_windows[level]:
                after = list(open_windows)
                after[level] -= level > 0
                after[level + size] += level + size < 40
                choices.append((sum(n * n for n in after), -level, after))
        open_windows = min(choices)[2]
        done = list(packer.add((row, 0, np.zeros(size, np.uint32))))
        assert packer.levels.tolist() == open_windows
        assert all(sum(len(p[2]) for p in window) == 40 for window in done)


def test_windows_without_partners_are_joined():
    packer = packing.WindowPacker(64, most_per_level=2)
    windows = [w for row in range(500) for w in packer.add((row, 0, np.full(40, row, np.uint32)))]
    assert packer.levels.max() <= 2
    windows += packer.finish()
    assert sorted(i for w in windows for p in w for i in p[2].tolist()) == sorted(list(range(500)) * 40)
    assert sorted(sum(len(p[2]) for p in w) for w in windows)[1] >= 60


@pytest.mark.parametrize("seed", range(4))
def test_source_targets_equal_a_plain_loop(spark, seed):
    """What sources cannot take is shared again by weight until none is above its limit."""
    random = np.random.default_rng(seed)
    sizes = {s: int(n) for s, n in zip(["a", "b", "c", "é", None], random.choice([0, 1, 10, 500, 40_000], 5))}
    weight = dict(zip(sizes, [5, 2, 1, 5, 2]))
    target, left, free = {}, float(sum(sizes.values())), set(sizes)
    while free:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] >= 3 * sizes[s]}
        if not over:
            target |= share
            break
        target |= {s: 3.0 * sizes[s] for s in over}
        left -= sum(target[s] for s in over)
        free -= over
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), [5, 2, 1])
    assert {r.source: r.target for r in found.collect()} == pytest.approx(target)


def test_token_counts_equal_the_library(docs, rows, empty):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, TOKENIZER, worker_cache=5).collect()}
    assert found == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows}
    assert token_counts.count_tokens(empty, TOKENIZER).count() == 0


def test_exact_duplicates(spark, docs, rows, empty):
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    best = {i: (min(g)[1], len(g), hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    found = exact_dedup.exact_duplicates(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in found} == best
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)
    twice = spark.createDataFrame(rows + rows[:5] + [(None, "alone", None, None, None, None)] * 2, SCHEMA)
    kept = exact_dedup.drop_exact_duplicates(twice)
    assert kept.columns == docs.columns and kept.count() == len(groups) + 1
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_near_duplicates(docs, rows, empty):
    sets = {}
    for i, t, *_ in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_long_near_duplicates_stay_candidates(spark):
    # 400,000 and 300,000 shingles, of which 300,000 are common: 75 % exactly.
    texts = [(n, " ".join(map(str, range(n + 4)))) for n in (400_000, 300_000)]
    sets = near_dedup.shingle_numbers(spark.createDataFrame(texts, "node long, text string")).withColumnRenamed("node", "n_shingles")
    pairs = sets.alias("x").join(sets.alias("y"), near_dedup.must_link("x", "y", 0.75)).select("x.n_shingles", "y.n_shingles")
    assert len(pairs.collect()) == 4


@pytest.mark.parametrize("most_variants", [4, repeated_text.MOST_VARIANTS])
def test_repeated_strings_are_removed(docs, rows, empty, most_variants):
    seen = set()
    found = {r.doc_id: r for r in repeated_text.remove_repeats(docs, route_bytes=20_000, most_variants=most_variants).collect()}
    for i, t, *_ in rows:
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 99):
            part = data[s:s + 100]
            if part in seen:
                gone[s:s + 100] = True
            seen.add(part)
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert (bytes(found[i].kept), found[i].n_removed) == (kept, gone.sum())
    assert repeated_text.remove_repeats(empty).count() == 0


def test_parcels_give_back_their_segments():
    texts = [b"", b"a", b"", b"long " * 900, b"\xc3\xa9 end"]
    rows = {c: list(range(i, i + 5)) for i, c in enumerate(repeated_text.SEGMENT[:5])} | {"text": texts}
    table = pa.table(rows, repeated_text.SENT)
    parcels = repeated_text.packed(table, np.array([0, 2, 3]))
    assert [repeated_text.unpacked([p]).num_rows for p in parcels] == [2, 1, 2]
    assert repeated_text.unpacked(parcels).to_pydict() == rows


def test_later_copies_are_equal_in_text_too():
    # All have one anchor; the third text stands first in document 1.
    rows = {"anchor": [7, 7, 7, 7, 8], "doc": [2, 3, 1, 1, 1], "mark": [0] * 5, "start": [0, 0, 9, 5, 0], "strings": [1] * 5,
            "text": [b"x", b"y", b"x", b"x", b"z"]}
    assert repeated_text.later_copies(pa.table(rows, repeated_text.SENT)).tolist() == [True, False, True, False, False]


def test_two_stage_suffix_order():
    random = np.random.default_rng(2)
    for letters in (1, 2, 5, 255):
        text = np.append(random.integers(1, letters + 1, 399), 0).astype(np.uint8)
        order = suffix_order(text, np.array([399]), 400)
        assert order[1:].tolist() == sorted(range(399), key=lambda i: text[i:399].tolist())


@pytest.mark.parametrize("letters", [1, 2, 5, 255])
def test_suffix_order_without_tails(letters):
    """Suffixes that are asked for keep their order when the last ones of each text are left out."""
    random = np.random.default_rng(letters)
    text = random.integers(1, letters + 1, 600).astype(np.uint8)
    ends = np.array([30, 31, 200, 320, 599])
    text[ends] = 0
    tails = np.array([11, 31, 180, 201, 500])
    asked = np.concatenate([np.arange(a, b) for a, b in zip([0, 31, 32, 201, 321], tails)])
    order = suffix_order(text, ends, 600, tails)
    assert len(order) == len(set(order.tolist()))
    assert order[np.isin(order, asked)].tolist() == [i for i in suffix_order(text, ends, 600) if i in set(asked.tolist())]


def test_top_vectors(spark):
    random = np.random.default_rng(3)
    vectors = [[float(x) for x in random.normal(size=8)] for _ in range(600)]
    vectors[7:10] = [vectors[6]] * 3
    vectors[20], vectors[40], vectors[60], vectors[61] = None, [1.0, None], [float("nan")], [float("inf")] * 8
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    from pyspark.sql import functions as F

    found = vector_search.top_by_inner_product(df, F.col("vec_id") % 20 == 0, k=5, shard_rows=200, block_rows=10).collect()
    x = {i: np.floor(64 * np.array(v)) for i, v in enumerate(vectors) if i not in (20, 40, 60, 61)}
    want = []
    for q in range(0, 600, 20):
        if q in x:
            best = sorted((-int(x[q] @ v), i) for i, v in x.items() if i != q)[:5]
            want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == want
    assert vector_search.top_by_inner_product(df.limit(0), F.lit(True)).count() == 0


PAGE = """<html><head><title>t</title><style>p{}</style></head><body class="has-sidebar"><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Title %d &amp; more</h1><p>First <b>bold</b>word %d<br>next
 line<p>Second&nbsp;part<form><input>Send</form><section id="comments"><p>Nice!</section></article>
<aside>Also read</aside><script>if (a < b) "</p>"</script><footer>&copy; site"""


def test_page_text(spark):
    pages = [(i, "http://one.example/%d" % i, PAGE % (i, i), "x") for i in range(6)]
    # A host without article elements: the template shows which part changes from page to page.
    pages += [(10 + i, "http://two.example/%d" % i, f"<table><tr><td>Our shop<td>Call us</tr></table><div><p>Story {i} text</div>", "x")
              for i in range(6)]
    pages += [(20, None, None, "x"), (21, "http://three.example", "", None), (22, "bad", "plain < text", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, host string")
    found = {r.page_id: r.text for r in page_text.extract_texts(df).collect()}
    want = {i: f"Title {i} & more First boldword {i} next line Second part" for i in range(6)}
    assert found == want | {10 + i: f"Story {i} text" for i in range(6)} | {20: "", 21: "", 22: "plain < text"}


def texts_of(spark, pages):
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in page_text.extract_texts(df).orderBy("page_id").collect()]


def test_names_never_drop_an_article(spark):
    story = ('<h1>Trees</h1><section id="related-work"><h2 id="search-trees">Search trees</h2><p>Old</section>'
             '<section id="search"><h2 id="search">Search</h2><p>New</section>')
    want = "Trees Search trees Old Search New"
    wraps = ['<div class="content-sidebar-wrap">%s</div>', '<div class="widget">%s</div>', "<form>%s</form>",
             '<main><div class="widget">%s</div></main>']
    pages = [(f"http://h{i}.example/", wrap % f"<{tag}>{story}</{tag}>") for i, wrap in enumerate(wraps) for tag in ("article", "main")]
    pages.append(("http://c.example/", '<div><p>Story</div><div class="comments"><article>Nice!</article></div>'))
    assert texts_of(spark, pages) == [want] * (len(pages) - 1) + ["Story"]


def test_shared_headings_of_articles_stay(spark):
    page = "<body><nav>Menu</nav><article><h1>Weather report</h1><p>Sun %d</p><h2>Outlook</h2><p>Rain %d</p></article></body>"
    pages = [("http://one.example/", page % (i, i)) for i in range(6)]
    assert texts_of(spark, pages) == [f"Weather report Sun {i} Outlook Rain {i}" for i in range(6)]
    assert spark.createDataFrame([], "page_id long, url string, html string").transform(page_text.extract_texts).count() == 0


def test_articles_are_found_without_telling_names(spark):
    # Made-up pages of plain div elements with menus and adverts that differ from page to page; the last ones break off.
    page = ('<html><body><div><ul><li><a href="/a">Go %d</a><li><a href="/b">Stay %d</a></ul></div><div>Buy %d now!</div>'
            "<div><h1>Title %d</h1><p>Long story number %d<p>that goes on for %d weeks<div><p>and %d days</div></div><div>Call us</div>")
    pages = [("http://one.example/", page % ((i,) * 7) + "</body></html>" * (i < 8)) for i in range(10)]
    pages.append(("http://long.example/", f"<p>{'word ' * 200_000}</p>"))
    found = texts_of(spark, pages)
    assert found[:10] == [f"Title {i} Long story number {i} that goes on for {i} weeks and {i} days" for i in range(10)]
    assert found[10] == ("word " * 200_000).strip()


def test_template_inside_the_article_goes(spark):
    page = ('<main><ul><li><a href="/">Home</a><li><a href="/n">News</a></ul><div>Read by many</div><p>Tell your friends</p>'
            "<article><h1>Title %d</h1><h2>Summary</h2><p>Story %d</p><p>To be continued</p></article></main>")
    pages = [("http://one.example/", page % (i, i)) for i in range(5)]
    assert texts_of(spark, pages) == [f"Title {i} Summary Story {i} To be continued" for i in range(5)]


def test_every_layout_has_a_template(spark):
    layouts = ["<div>Shop<div>Offers</div></div><div>Story %d</div>", "<div>Blog<div>Writers</div></div><div>Story %d</div>",
               "<table><tr><td>Forum<td>Rules<tr><td>Story %d</table>", "<table><tr><td>Wiki<td>Index<tr><td>Story %d</table>"]
    pages = [("http://one.example/", layouts[i % 4] % i) for i in range(200)]
    # A story that is there many times is no template.
    pages += [("http://one.example/", "<div>Shop<div>Offers</div></div><div>Story again</div>")] * 300
    assert texts_of(spark, pages) == [f"Story {i}" for i in range(200)] + ["Story again"] * 300


def test_language_and_quality_on_held_out_rows(spark):
    random = np.random.default_rng(8)
    vocabularies = {"en": "the river and stone with bridge where".split(), "de": "der fluss und stein mit brücke wohin".split()}
    rows, labels = [], []
    for i in range(400):
        lang = ("en", "de")[i % 2]
        bad = i % 5 == 0
        text = prose(random, 30, vocabularies[lang])
        rows.append((i, re.sub(r"\b ", "!! $$ ", text.upper()) if bad else text, lang, None, 1, None))
        labels.append((i, 0 if bad else 1))
    df = spark.createDataFrame(rows + [(None, None, None, None, None, None), (900, "123", "en", None, 1, None)], SCHEMA)
    known = spark.createDataFrame(labels + [(None, 1), (3, None)], "doc_id long, quality int")
    found = {r.doc_id: r for r in language.identify_languages(df).collect()}
    assert all(found[r[0]].lang_pred == r[2] for r in rows if r[0] % 5)
    assert found[None].lang_pred == found[900].lang_pred == "und" and all(0 <= r.score <= 1 for r in found.values())
    scores = {r.doc_id: r.score for r in quality.score_quality(df, known).collect()}
    assert all((scores[i] >= 0.5) == (label == 1) for i, label in labels) and all(0 <= s <= 1 for s in scores.values())
    assert {r.score for r in quality.score_quality(df, known.limit(0)).collect()} == {0.5}
    assert language.identify_languages(df.limit(0)).count() == 0


def test_every_language_is_learned(spark):
    # Made-up languages, each with syllables of its own; the last ones have the fewest texts.
    random = np.random.default_rng(9)
    rows = []
    for lang in range(70):
        a, b = "bcdfghjklm"[lang // 7], "npqrstv"[lang % 7]
        words = [f"{a}{v}{b}{w}{a}" for v in "aeiou" for w in "aeiou"]
        rows += [(len(rows) + i, prose(random, 40, words), f"x{lang:02}", None, 1, None) for i in range(20 if lang < 64 else 12)]
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {r[0]: r[2] for r in rows}


def test_repeated_strings_of_rows_that_share_an_id(spark):
    random = np.random.default_rng(12)
    passages = [prose(random, 25) for _ in range(40)]
    rows = [(None if i % 2 else i % 50, f"{i} {prose(random, 5)} {passages[int(random.integers(40))]} {i}") for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    from pyspark.sql import functions as F

    place = {(r.doc_id, r.text): r.mark for r in docs.select("*", F.xxhash64("text").alias("mark")).collect()}
    seen, want = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, place[r])):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                gone[s:s + 100] = True
            seen.add(data[s:s + 100])
        want.append((str(doc_id), np.frombuffer(data, np.uint8)[~gone].tobytes()))
    found = [(str(r.doc_id), bytes(r.kept)) for r in repeated_text.remove_repeats(docs, route_bytes=100_000).collect()]
    assert sorted(found) == sorted(want)
