import hashlib
import random

from cellscope.llm import html_text, warc
from cellscope.llm.html_text import extract_text, main_text
from cellscope.llm.warc import coalesced, read_records, write_archives

PAGE = """<html><head><title>No</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div>
<main><article><h1>Caf&eacute; &amp; more</h1><p>First   <b>bold</b>\n text that is long enough to be content, with several words in it.<p>Of.
<script>var x = "</p>";</script><div class="comments"><p>Nice article, I read it twice and liked all of it very much!</p></div>
<p>The last paragraph of this article also has a good number of words.</article></main><aside>More</aside><footer>&copy; 2024</footer>"""


def test_article_text():
    assert main_text(PAGE) == ("Café & more\nFirst bold text that is long enough to be content, with several words in it.\nOf.\n"
                               "The last paragraph of this article also has a good number of words.")
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""
    assert main_text("just text &lt; and <p") .startswith("just text < and")


def test_nothing_of_an_article_is_left_out():
    body = "".join(f"<p>Paragraph {i} of the long body, with enough words in it to count as content.</p>" for i in range(40))
    text = main_text(f'<body><article><h1>Heading</h1><p>The lead.</p><div class="entry">{body}</div></article></body>')
    assert text.startswith("Heading\nThe lead.\nParagraph 0") and text.count("\n") == 41
    text = main_text(f"<body><div><article><h2>One</h2>{body}</article><article><h2>Two</h2>{body[:len(body) // 2]}</article></div></body>")
    assert text.startswith("One\nParagraph 0") and "\nTwo\nParagraph 0" in text


def test_regions_are_found_without_names(monkeypatch):
    menu = "".join(f'<li><a href="/{i}"><b>Menu entry {i}</b></a></li>' for i in range(90))
    article = "".join(f"<p>Paragraph {i} has enough words in it to count as content of the page.</p>" for i in range(12)) + "<p>Short.</p>"
    page = f"<body><div><ul>{menu}</ul></div><div><div><h2>Title</h2>{article}</div></div><div>&copy; somebody, 2024</div></body>"
    text = main_text(page)
    assert text.startswith("Title\nParagraph 0") and text.endswith("\nShort.") and text.count("\n") == 13
    # The menu has more characters than the article, so only the clusters tell them apart.
    monkeypatch.setattr(html_text, "content_cluster", lambda ratios: ratios >= 0)
    assert "Menu entry 5" in main_text(page)


def test_end_tags_may_be_left_out():
    assert main_text('<article><h1>T</h1><p>First.</p><p class="ad">Buy now<p>Second.<p>Third.</article>') == "T\nFirst.\nSecond.\nThird."
    assert main_text('<article><ul><li>a<li class="share">Share<ul><li>x</ul><li>b</ul><p>c</article>') == "a\nb\nc"
    assert main_text('<article><table><tr><td class="ad">x<td>1<tr class="promo"><td>y<tr><td>2</table>') == "1\n2"
    assert main_text('<article><p>a <span class="ad">x <span>y</span> z</span> b</p></div></nav><p>c</article>') == "a b\nc"


def test_the_head_of_an_article_is_part_of_it():
    for head in ('<div class="post-header"><h1>Title</h1></div>', "<header><h1>Title</h1></header>"):
        assert main_text(f'<header>Site</header><div class="header">Site</div><article>{head}<p>Text.</p></article>') == "Title\nText."


def test_every_page_keeps_its_row(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (None, None, None, "x")], "page_id long, url string, html string, text string")
    assert sorted(len(r.text) for r in extract_text(pages).collect()) == [0] + [len(main_text(PAGE))] * 2
    assert extract_text(pages.limit(0)).count() == 0


def test_archives_give_back_every_page(spark, out_dir):
    same, short = "é" * 60, "x" * 99
    rows = [(5, "http://a/\r\nX: y", same), (3, "http://b/ ü", same), (9, None, same), (1, "c", short), (2, "d", short), (4, "e", None), (6, "f", ""),
            (7, "g", "a\r\n\r\nb" * 50), (None, "h", same), (8, "i", "z" * 3_000_000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string").repartition(3)
    folder = f"file://{out_dir}/warc"
    index = write_archives(pages, folder)
    got = {r.page_id: r for r in read_records(index, folder).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), got[page_id]
        revisit = html == same and page_id != 3
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert revisit or bytes(r.payload) == payload
    assert [r.page_id for r in read_records(index.filter("page_id = 7"), folder).collect()] == [7]
    assert write_archives(pages.limit(0), folder).count() == 0


def test_reading_tasks_grow_with_the_archives(spark, out_dir, monkeypatch):
    monkeypatch.setattr(warc, "TASK_BYTES", 4000)
    pages = spark.createDataFrame([(i, "u", random.Random(i).randbytes(500).hex()) for i in range(60)], "page_id long, url string, html string")
    index = write_archives(pages.coalesce(1), f"file://{out_dir}/many")
    records = read_records(index, f"file://{out_dir}/many")
    assert records.count() == 60 and records.rdd.getNumPartitions() > 5


def test_neighbouring_ranges_are_read_together():
    reads = list(coalesced([("a", 0, 10), ("a", 10, 5), ("a", 100_000, 5), ("b", 0, 3)]))
    assert reads == [("a", 0, 15, [(0, 10), (10, 5)]), ("a", 100_000, 100_005, [(100_000, 5)]), ("b", 0, 3, [(0, 3)])]
