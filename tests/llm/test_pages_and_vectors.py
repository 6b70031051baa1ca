"""Page text, archives and neighbour search. Pages and damage are made up for the tests."""

import gzip
import time

import numpy as np

from meridian.llm.html_text import extract_main_text, main_text
from meridian.llm.neighbour_graph import nearest_vectors
from meridian.llm.warc import archive_records, read_archive, read_archives, write_archives

PAGE = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><div class="menu"><a href=1>One</a></div>
<div id="content"><h1>Title &amp; more</h1><p>First   paragraph that is long enough to be the text of an article, surely.</p>
<p>Short.</p><div class="ad">Buy</div><p>End.</p></div><div id="comments"><p>Great post, thanks!</p></div>
<script>var t="</p>";</script><footer>(c)</footer></body></html>"""


def test_main_text_keeps_the_article_only():
    assert main_text(PAGE) == ("Title & more\nFirst paragraph that is long enough to be the text of an article, surely."
                               "\nShort.\nEnd.")
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""


LONG = "A sentence of the article that goes on for long enough to count as its text, and then some more of it."


def test_main_text_is_chosen_by_its_lines():
    body = f"<p>{LONG}</p>" * 5
    cards = "<article><h3>Teaser</h3></article>" * 3
    assert main_text(f"<div><div><h1>Title</h1>{body}</div></div><div>{cards}</div>") == "\n".join(["Title"] + [LONG] * 5)
    assert main_text(f"<main><h1>Title</h1><article>{body}</article></main>") == "\n".join(["Title"] + [LONG] * 5)
    notice = "<div><div><div>All rights reserved.</div></div></div>"
    assert main_text(f"<div><div>{body}</div></div>{notice}") == "\n".join([LONG] * 5)
    assert main_text(f"<p>{LONG}</p>\n\n\n\n\n<p>Imprint</p>") == LONG


def test_containers_of_the_article_stay():
    body = f"<p>{LONG}</p>" * 3
    for start, end in (('<div class="content has-sidebar">', "</div>"), ('<article class="post category-social">', "</article>"),
                       ('<article class="post comments-open">', "</article>"), ('<div class="widget">', "</div>"),
                       ("<form id=page>", "</form>")):
        assert main_text(f'{start}{body}<div class="ad">Buy</div>{end}<div class="sidebar">More</div>') == "\n".join([LONG] * 3)


def test_headings_in_page_headers_stay():
    page = f'<div class="page-header"><h1>Title</h1></div><p>{LONG}</p><div class="newsletter-signup">Join</div>'
    assert main_text(page) == f"Title\n{LONG}"


def test_pages_without_text(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p>aé</p>")], "page_id long, html string")
    assert [(r.text, r.n_chars) for r in extract_main_text(pages).orderBy("page_id").collect()] == [
        ("", 0), ("", 0), ("aé", 2)]


def test_archives_round_trip(spark, scratch_dir):
    rows = [(3, "http://a b", "same"), (1, None, "same"), (2, "http://c", "\r\n\r\nWARC/1.1\r\n"), (4, "u", None)]
    write_archives(archive_records(spark.createDataFrame(rows, "page_id long, url string, html string")),
                   f"{scratch_dir}/archives")
    got = {r.record_id: r for r in read_archives(spark, f"{scratch_dir}/archives").collect()}
    assert {k[10:-1]: (r.type, r.payload_bytes, r.refers_to) for k, r in got.items()} == {
        "1": ("response", 4, None), "2": ("response", 14, None), "3": ("revisit", 4, "<urn:page:1>"),
        "4": ("response", 0, None)}


def test_reader_recovers_after_damage():
    record = lambda text: (f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {len(text)}\r\n\r\n{text}\r\n\r\n").encode()
    plain = record("one") + record("cut off")[:-9] + record("two") + b"junk" + record("three")
    assert [p for _, _, f, p, _ in read_archive(plain) if f] == [b"one", b"two", b"three"]
    packed = [gzip.compress(record(t)) for t in ("one", "two", "three")]
    broken = packed[1][:20] + b"\0" * 5 + packed[1][25:]
    found = list(read_archive(packed[0] + broken + packed[2]))
    assert [p for _, _, f, p, _ in found if f] == [b"one", b"three"]
    assert sum(length for _, length, f, _, _ in found if not f) == len(broken)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((600, 8))
    x[50:80] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest_vectors(table, table.where("vec_id % 50 = 0"), 5).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        near = np.round(unit @ unit[q], 12)
        near[q] = -2
        want = np.lexsort((np.arange(600), -near))[:5].tolist()
        mine = [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)]
        assert len(mine) == 5
        hits += len(set(want) & set(mine))
    assert hits >= 0.95 * 60
    assert nearest_vectors(table.where("false"), table, 5).count() == 0


def test_many_gzip_members_take_linear_time():
    """Made-up records, one damaged."""
    block = b"some text"
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(block), block)
    large = record.replace(b"Content-Length: 9", b"Content-Length: 300000").replace(block, bytes(300_000))
    member = gzip.compress(record)
    start = time.perf_counter()
    got = list(read_archive(member * 20_000 + b"damage" + gzip.compress(large, 0) + member))
    assert time.perf_counter() - start < 20
    assert len(got) == 20_003 and [r[1] for r in got if r[2] is None] == [6] and len(got[-2][3]) == 300_000
