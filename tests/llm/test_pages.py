from __future__ import annotations

import gzip
import hashlib
import io
import random
import re

import pytest

from starweave.llm import html_wrappers as hw
from starweave.llm import url_rules as ur
from starweave.llm import warc

PAGES = "page_id long, url string, html string, wrapper string, digest string"


def pages_of(spark, rows):
    return spark.createDataFrame([(*row, "x", "y") for row in rows], PAGES)


def test_wrapper_finds_repeats_options_and_slots():
    pages = [f"<body><h1>Site</h1>{'<p>advert</p>' * (n % 2)}<ul>{''.join(f'<li>{n}{i}' for i in range(n + 1))}</ul>"
             f"<i>text {n}</i></body>" for n in range(4)]
    wrapper = hw.stream_of(pages[0])
    for page in pages[1:]:
        wrapper = hw.align(wrapper, hw.stream_of(page))
    described = [(item.key, item.text is None, item.optional) for item in wrapper]
    assert described == [("-body/h1", False, False), ("-body/p", False, True), ("(-body/ul/li)+", True, False),
                         ("-body", True, False)]
    assert hw.load(hw.dump(wrapper)) == wrapper


def test_main_text_of_articles_and_plain_pages(spark):
    article = ("<html><head><title>T</title><script>if (a < b) '</p>'</script></head><body class='has-menu'>"
               "<nav>menu</nav><div class=\"cookie-notice\">we use cookies</div><article><header><h1>Head</h1></header>"
               "<p>One &amp;\n <b>t</b>wo<br>three<p>Four<!-- no --><form>your name</form>"
               "<section id=comments><p>reader</p></section></article><aside>side</aside><footer>foot")
    plain = "<body><div>Same on all pages</div><div class='menu'>menu</div><div>Story {}</div><p>more {}</p></body>"
    rows = [(1, "https://A.example/1", article), (2, "https://b.example/1", plain.format(1, 1)),
            (3, "https://b.example/2", plain.format(2, 2)), (4, None, None), (5, "x", ""), (5, "x", ""),
            (None, "https://b.example", "<p>unclosed <b"), (7, "https://c.example", "just text")]
    found = {row.page_id: row for row in hw.extract_text(pages_of(spark, rows)).collect()}
    assert found[1].text == "Head\n\nOne & two three\n\nFour" and found[1].n_chars == len(found[1].text)
    assert (found[2].text, found[3].text) == ("Story 1\n\nmore 1", "Story 2\n\nmore 2")
    assert (found[4].text, found[5].text, found[None].text, found[7].text) == ("", "", "unclosed", "just text")
    assert hw.extract_text(pages_of(spark, rows).limit(0)).count() == 0


def test_only_strings_of_different_pages_are_template(spark):
    copied, listed = "<h1>Title</h1><p>a</p><p>b</p>", "<p>x</p><p>x</p><ul><li>1<li>2</ul>"
    rows = [(1, "https://a.example/1", copied), (2, "https://a.example/2", copied), (3, "https://b.example", listed),
            (4, "https://c.example/1", copied), (5, "https://c.example/2", copied),
            (6, "https://c.example/3", "<h1>Title</h1><p>c</p><p>d</p>")]
    for parts in (1, 6):
        found = {row.page_id: row.text.split() for row in hw.extract_text(pages_of(spark, rows).repartition(parts)).collect()}
        assert found == {1: ["Title", "a", "b"], 2: ["Title", "a", "b"], 3: ["x", "x", "1", "2"],
                         4: ["a", "b"], 5: ["a", "b"], 6: ["c", "d"]}


def test_names_that_describe_the_page_hide_nothing():
    page = "<article class='post no-comments'><div class=has-sidebar>Story</div><div class=post-comments>reader</div></article>"
    slots = frozenset(path for path, _ in hw.blocks_of(page) if "!" not in path)
    assert hw.main_text(page, slots, frozenset()) == "Story"


@pytest.mark.parametrize(("page", "text"), [
    ('<article class="post category-social-media"><p>Story</p></article>', "Story"),
    ('<div class="page-with-sidebar"><article>Story<p class="social-media-story">More</p></article></div>', "Story\n\nMore"),
    ('<article>Buy <b>one</b> <span class="ad">BUY <span>two</span></span>now<a class="share-buttons-2">share</a></article>', "Buy one now"),
    ('<article>One<span class="ad"><div>BUY</div>ad</span>two<p>Next</article>', "One\n\ntwo\n\nNext"),
    ('<article><div>One <span class="ad">never closed</div><p>Next</article>', "One\n\nNext"),
    ('<article>One<div class="sidebar-left">no</div><ul class="related-posts"><li>no</ul></article>', "One")])
def test_asides_are_known_by_what_they_are(page, text):
    slots = frozenset(path for path, _ in hw.blocks_of(page) if "!" not in path)
    assert hw.main_text(page, slots, frozenset()) == text


def test_archives_give_every_page_back(spark, scratch):
    long = "<p>é</p>" * 300
    rows = [(1, "http://a.example/\r\nx", long), (2, None, long), (3, "u", long), (4, "u", "short"), (5, "u", "short"),
            (6, "u", None), (None, "u", "no id"), (3, "u", long)]
    archives = warc.write_archives(pages_of(spark, rows), f"{scratch}/archives", archive_bytes=500)
    found = sorted(warc.read_archives(archives).collect(), key=lambda row: (row.page_id or 0, row.record_type))
    assert [(row.page_id, row.record_type, row.refers_to) for row in found] == [
        (None, "response", None), (1, "revisit", 3), (2, "revisit", 3), (3, "response", None), (3, "response", None),
        (4, "response", None), (5, "response", None), (6, "response", None)]
    texts = {page_id: (html or "").encode() for page_id, _, html in rows}
    for row in found:
        assert row.payload_bytes == len(texts[row.page_id])
        assert row.payload_digest == hashlib.sha1(texts[row.page_id]).hexdigest()
        assert row.payload is None if row.record_type == "revisit" else bytes(row.payload) == texts[row.page_id]
    empty = warc.write_archives(pages_of(spark, rows).limit(0), f"{scratch}/none")
    assert warc.read_archives(empty).count() == 0


def test_paths_name_their_file_system(spark, scratch):
    assert warc.qualified(spark, scratch) == warc.qualified(spark, f"file://{scratch}") == f"file:{scratch}"
    store, path = warc.open_store(warc.qualified(spark, scratch))
    assert store.get_file_info(path).is_file is False


def test_reader_frames_records_and_rejects_damage():
    records = [warc.record(i, "u", b"WARC/1.1\r\n\r\n" * i, None) for i in range(40)]
    stream = io.BytesIO(b"".join(records))
    assert [payload for _, payload, _ in warc.read_records(stream)] == [b"WARC/1.1\r\n\r\n" * i for i in range(40)]
    changed = gzip.compress(gzip.decompress(records[5]).replace(b"WARC/1.1\r\n\r\nWARC", b"WARC/1.1\r\n\r\nWARX", 1))
    for damaged in (records[5][:-20], changed):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(records[0] + damaged)))


def plain_verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split(r"[/?#]", rest)[0]
    path = re.split(r"[?#]", rest[len(host):])[0]
    host = re.sub(r"[A-Z]", lambda m: m[0].lower(), host)
    fits = [rule for rule in rules if f".{host}".endswith("." + rule.split("/", 1)[0])
            and path.startswith("/" + rule.split("/", 1)[1])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, rules.get(rule, "allow")


def test_url_verdicts_equal_trying_every_rule(spark):
    urls = [None, "", "no scheme/com/", "http://", "HTTP://WWW.Example.COM/en/x?y://z", "http://example.com", "a://net/fr/",
            "http://com/", "http://xexample.com/en/", "http://a.b.net/fr", "http://a.b.net/fr/#x", "http://é.net/es/\nq",
            "http://example.com?/en/", "http://www.example.com/en/"] + ["http://example.com/en/1"] * 3
    frame = pages_of(spark, [(i, url, "") for i, url in enumerate(urls)])
    found = {row[0]: tuple(row[1:]) for row in ur.judge_urls(frame, ur.RULES).collect()}
    assert found == {i: plain_verdict(url, ur.RULES) for i, url in enumerate(urls)}
    assert ur.judge_urls(frame.limit(0), ur.RULES).count() == 0
    assert {row.verdict for row in ur.judge_urls(frame, {"x/": "allow"}).collect()} == {"allow"}


def test_cascade_is_exact_for_its_universe(spark):
    draw = random.Random(8)
    keys = [f"host{draw.random()}" for _ in range(20_000)]
    listed = {*keys[:300]}
    cascade = ur.build_cascade(listed, spark.createDataFrame([(key,) for key in keys], "key string"))
    assert len(cascade.levels) > 1
    assert {key for key in keys if key in cascade} == listed
