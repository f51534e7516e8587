"""Mixing, languages, page text and archives. All texts and pages are made up for the test."""

import hashlib
import itertools
import random
import zlib

import pyarrow as pa
import pytest

from corpus_pipeline import mix_to_weights
from smogflow.llm.html_text import extract_text, main_text, minimum_cut
from smogflow.llm.language import identify, train
from smogflow.llm.mixing import words_taken
from smogflow.llm.storage import open_folder
from smogflow.llm.warc import RECORDS, _record, page_index, read_archives, salvage, write_archives
from smogflow.session import fresh_dir


def test_mix_meets_targets_and_limits(spark):
    docs = [(i, " ".join(["w"] * (i % 40)), "abc"[i % 3] if i % 7 else None) for i in range(400)] + [(1000, "tiny source", "z"), (1001, None, "n")]
    rows = words_taken(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    assert len(rows) == len(docs) and all(0 <= r.taken <= 3 * r.size for r in rows)
    sources = {}
    for r in rows:
        size, target, taken = sources.get(r.source, (r.source_size, r.target, 0))
        sources[r.source] = (size, target, taken + r.taken)
    assert all(abs(taken - target) <= 1 for _, target, taken in sources.values())
    total = sum(size for size, _, _ in sources.values())
    assert abs(sum(target for _, target, _ in sources.values()) - total) < 1e-6
    assert sources["z"][1] == 6 and sources["n"][1] == 0  # at three times their size
    # In order a, b, c, n, z, null the weights are 5, 2, 1, 5, 2, 1.
    assert abs(sources["a"][1] / sources["c"][1] - 5) < 1e-9 or sources["a"][1] == 3 * sources["a"][0]
    assert words_taken(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_mixed_texts_meet_targets(spark):
    docs = [(i, "w  x\n" * 10, "en", "a", 50) for i in range(20)] + [(100, " y\nz" * 500, "en", "b", 2000), (101, "v " * 900, "en", "c", 1800)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long")
    targets = {r.source: r.target for r in words_taken(table).collect()}
    rows = mix_to_weights(spark, table, "").collect()
    words = {s: sum(len(r.text.split()) for r in rows if r.source == s) for s in targets}
    assert all(abs(words[s] - target) <= 1 for s, target in targets.items())
    texts = {d[0]: d[1] for d in docs}
    assert all(texts[r.doc_id].startswith(r.text) and r.n_chars == len(r.text) for r in rows)


def test_languages_are_told_apart(spark, tokenizers):
    english = ["the cat sat on the mat and looked at the bird", "we went to the market with our friends this morning"]
    german = ["die Katze sitzt auf der Matte und schaut den Vogel an", "wir gingen heute morgen mit unseren Freunden auf den Markt"]
    rows = [(i, text, lang) for i, (text, lang) in enumerate([(t, "en") for t in english] + [(t, "de") for t in german])]
    model = train(spark.createDataFrame(rows + [(9, None, "en"), (10, "x", None)], "doc_id long, text string, lang string"), f"{tokenizers}/piece_bpe_32k.model")
    asked = [(1, "the friends looked at the market"), (2, "die Freunde schauen auf den Markt"), (3, None), (4, "12 + 3 = ?"), (5, ""), (6, "the " * 50_000), (7, "½ ² ①")]
    docs = spark.createDataFrame([(*r, "old") for r in asked + asked[:1]], "doc_id long, text string, lang_pred string")
    rows = identify(docs, model).collect()
    found = {r.doc_id: r for r in rows}
    assert [found[i].lang_pred for i in range(1, 8)] == ["en", "de", "und", "und", "und", "en", "und"] and len(rows) == 8
    assert identify(docs.limit(0), model).count() == 0
    assert all(0 <= r.score <= 1 for r in found.values())


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body><header><nav><a href=/>Home</a></nav></header>
<div class="cookie-notice"><p>We use cookies to improve your experience. By continuing you accept our terms of use.</p></div>
<div class="content"><h1>Tea &amp; more</h1><p>First   paragraph with
 some words and a <a href=x>link</a> that goes on for a while.<p>Short.</p>
<div class="ad-banner"><p>Buy our great product today, the best product you could ever buy for your money.</p></div><p>Last words of the page.</p></div>
<section id="comments"><p>I loved this, it made me think about many things in my life.</p></section>
<form><p>Subscribe to our newsletter to get all the news.</p></form><footer>Copyright</footer><script>var a="<p>x</p>";</script>"""


def test_page_text_is_the_article(spark):
    expected = "Tea & more\nFirst paragraph with some words and a link that goes on for a while.\nShort.\nLast words of the page."
    assert main_text(PAGE) == expected
    rows = extract_text(spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", "")], "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in rows] == [expected, "", ""]


def test_names_around_the_article_do_not_drop_it():
    story = "<p>" + "The river rose by a metre in the night and the lower road was closed. " * 3 + "</p>"
    text = story[3:-5].strip()
    advert = "<div class='sidebar'><p>" + "Buy our great product today for very little money. " * 3 + "</p></div>"
    for name in ("has-sidebar", "no-sidebar", "with-comments", "social-news", "hasSidebar"):
        assert main_text(f"<div class='{name}'><article>{story}</article>{advert}</div>") == text
        assert main_text(f"<div id='{name}'><main>{story}</main></div>{advert}") == text
    assert main_text(f"<div class='content has-sidebar'>{story}</div>{advert}") == text
    teasers = "<div class='related'><article><p>Another story that you may like to read.</p></article></div>"
    comments = "<div id='comments'><article class='comment'><p>I saw it too, it was quite a sight to see.</p></article></div>"
    assert main_text(f"<div class='content'>{story}</div>{teasers}{comments}") == text
    assert main_text(f"<div class='social-news'><article>{story}</article>{comments}{teasers}</div>") == text


def test_name_of_another_thing_does_not_drop_a_story():
    story = "<h1>High water</h1><p>" + "The river rose by a metre in the night and the lower road was closed. " * 3 + "</p>"
    text = "High water\n" + story[22:-5].strip()
    comments = "<div class='comments-thread'>" + "<p>I saw it too, and it was quite a sight to see from the old bridge.</p>" * 20 + "</div>"
    menu = "<ul><li><a href=/>Home</a></li><li><a href=/news>News</a></li></ul>"
    for name in ("skip-intro", "popup-store-story"):
        assert main_text(f"{menu}<section id='{name}'>{story}</section>{comments}") == text
    assert main_text(f"{menu}<div class='story'>{story}</div><div class='popup-store-offer'><p>Come and buy a lamp this week only.</p></div>") == text


def test_short_lines_and_listed_sources_are_kept():
    lines = [f"Rain on roof {i}" for i in range(9)]
    menu = "<nav><a href=/>Home</a></nav>"
    assert main_text(f"{menu}<h1>Rain</h1>{''.join(f'<p>{x}</p>' for x in lines)}<footer>Terms</footer>") == "\n".join(["Rain", *lines])
    sources = "".join(f"<li><a href=/{i}>Report {i}</a></li>" for i in range(5))
    story = "The river rose by a metre in the night and the lower road was closed."
    page = f"{menu}<article><p>{story}</p><h2>Sources</h2><ul>{sources}</ul></article><ul><li><a href=/>More news</a></li></ul>"
    assert main_text(page) == "\n".join([story, "Sources", *(f"Report {i}" for i in range(5))])


def test_page_with_very_many_links():
    links = "".join(f"<li><a href=/{i}>Link {i}</a></li>" for i in range(40_000))
    assert main_text(f"<ul>{links}</ul><article><p>The river rose by a metre in the night.</p></article>") == "The river rose by a metre in the night."


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(5)
    for _ in range(300):
        n = rng.randint(1, 8)
        scores = [rng.uniform(-3, 3) for _ in range(n)]
        ties: list[dict[int, float]] = [{} for _ in range(n)]
        for i, j in itertools.combinations(range(n), 2):
            if rng.random() < 0.5:
                ties[i][j] = ties[j][i] = rng.uniform(0, 2)

        def cost(kept):
            wrong = sum(abs(s) for s, k in zip(scores, kept) if k != (s > 0))
            return wrong + sum(c for i, t in enumerate(ties) for j, c in t.items() if i < j and kept[i] != kept[j])

        assert cost(minimum_cut(scores, ties)) == pytest.approx(min(map(cost, itertools.product([True, False], repeat=n))))


def test_minimum_cut_smooths_a_weak_node():
    assert minimum_cut([5.0, -0.5, 5.0, -5.0], [{1: 1.0}, {0: 1.0, 2: 1.0}, {1: 1.0, 3: 1.0}, {2: 1.0}]) == [True, True, True, False]


def test_archives_share_payloads_and_round_trip(spark):
    long, short = "<p>ä</p>" * 200, "<p>short</p>"
    pages = [(1, "http://a/ b", long), (2, None, long), (3, "u", short), (4, "u", short), (5, "u", None), (6, "u", long), (7, "u", "x\r\n\r\nWARC/1.1\r\n" * 90)]
    folder = fresh_dir(spark, "test-archives")
    rows = {r.page_id: r for r in read_archives(write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder), folder).collect()}
    assert len(rows) == len(pages) and all(r.gap is None for r in rows.values())
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {1: 6, 2: 6}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert rows[page_id].payload_bytes == len(payload) and rows[page_id].payload_digest == hashlib.sha1(payload).hexdigest()
        assert rows[page_id].payload == (None if page_id in (1, 2) else payload)


def test_damaged_page_is_reported_and_its_gap_stored(spark):
    pages = spark.createDataFrame([(i, "u", f"<p>{i}</p>" * 400) for i in (1, 2, 3, 3)], "page_id long, url string, html string").coalesce(1)
    folder = fresh_dir(spark, "test-archives")
    names = write_archives(pages, folder)
    hit = read_archives(names, folder).where("page_id = 2").first()
    files, root = open_folder(folder)
    with files.open_input_file(f"{root}/{hit.file}") as file:
        data = bytearray(file.read())
    data[hit.position + 40 : hit.position + 60] = b"\xff" * 20  # deliberately corrupted for the test
    with files.open_output_stream(f"{root}/{hit.file}", compression=None) as file:
        file.write(bytes(data))
    rows = sorted((r.page_id, r.record_type) for r in page_index(pages, names, folder).collect())
    assert rows == [(1, "response"), (2, None), (3, "response"), (3, "response")]
    gaps = spark.read.schema(RECORDS).parquet(f"{folder}/index").where("gap IS NOT NULL").collect()
    assert [(g.file, g.position, g.size) for g in gaps] == [(hit.file, hit.position, hit.size)]


def test_no_pages_make_no_archive_rows(spark):
    none, folder = spark.createDataFrame([], "page_id long, url string, html string"), fresh_dir(spark, "test-archives")
    assert page_index(none, write_archives(none, folder), folder).count() == 0
    assert extract_text(none).count() == 0


def test_archives_are_read_in_many_tasks(spark):
    names = spark.createDataFrame([(f"pages-{i}.warc.gz",) for i in range(40)], "file string")
    assert read_archives(names, fresh_dir(spark, "test-archives")).rdd.getNumPartitions() == 40


def test_damaged_archive_is_salvaged():
    plain = [_record(i, "http://a", b"<p>hello</p>" * i, None, "2024-01-01T00:00:00Z") for i in range(6)]
    for records in (plain, [(p := zlib.compressobj(wbits=31)).compress(x) + p.flush() for x in plain]):
        at = sum(map(len, records[:2]))
        data = bytearray(b"".join(records))
        data[at + 30 : at + 60] = b"\xff" * 30
        found = list(salvage(pa.BufferReader(bytes(data[:-3]))))
        good = [f.fields["warc-record-id"] for _, _, f in found if not isinstance(f, str)]
        assert good == [f"<urn:page:{i}>" for i in (0, 1, 3, 4)]
        gaps = [(position, size) for position, size, f in found if isinstance(f, str)]
        assert gaps == [(at, len(records[2])), (len(data) - len(records[5]), len(records[5]) - 3)]
    assert list(salvage(pa.BufferReader(b""))) == []
