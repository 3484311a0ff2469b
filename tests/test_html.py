"""Elements of web pages against an event parser.  All pages are made up for the tests."""

from html.parser import HTMLParser

import pyarrow.parquet as pq

from kestrel.operators.html import first_elements, html_extract
from kestrel.plans.pages import page_headline_records

FIELDS = {"title": "title", "heading": "h1", "ad_text": ".ad"}


def test_odd_pages(spark):
    pages = {
        "<title>A &amp; B</title><h1>x<h1>": ("A & B", None, None),
        '<div class="ad"><div>one</div> two</div><h1></h1>': (None, "", "one two"),
        "<p class='big ad'>a <b>b</b>\n\n c</p>": (None, None, "a b c"),
        "<p class=ad>a</p>": (None, None, "a"),
        '<p class="AD">a</p><p class="ads">b</p><p data-x="a class=ad">c</p>': (None, None, None),
        '<!-- <title>no</title> --><TITLE>yes<!-- not --></Title >': ("yes", None, None),
        '<script>var a = "<h1>no</h1>";</script><h1 title="a > b">y<script>1</script>es</h1>': (None, "yes", None),
        "<h1>one</h1><h1>two</h1>": (None, "one", None),
        "<h1>a<br>b < c &lt; d</h1>": (None, "ab < c < d", None),
        '<img class="ad"><p class="ad">later</p>': (None, None, None),
        "</h1><h1>after a stray end</h1>": (None, "after a stray end", None),
        "<h1>cut off": (None, None, None),
        "<h1>&#233;&eacute;&nbsp;&copy</h1><!-- open <title>no</title>": (None, "éé ©", None),
        "<header>x</header><h1>" + "<i>deep</i> " * 3000 + "</h1>": (None, " ".join(["deep"] * 3000), None),
        "": (None, None, None),
        None: (None, None, None),
    }
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    got = {r.page_id: (r.title, r.heading, r.ad_text) for r in first_elements(rows, "html", FIELDS, "page_id").collect()}
    assert got == dict(enumerate(pages.values()))


def test_records_of_one_page(spark):
    page = "".join(f'<div class="book"><div class="title">T{k} <b>B</b></div><span class="year">{2000 + k}</span></div>' for k in (1, 2))
    df = spark.createDataFrame([(1, page)], "page_id int, html string")
    got = html_extract(df, "html", {"title": ".title", "year": ".year"}, "page_id").collect()
    assert [(r.record, r.title, r.year) for r in got] == [(1, "T1 B", "2001"), (2, "T2 B", "2002")]


class Elements(HTMLParser):
    """Text of the first element of each field."""

    def __init__(self):
        super().__init__()
        self.found, self.open = {}, {}

    def handle_starttag(self, tag, attributes):
        for one in self.open.values():
            one[1] += one[0] == tag
        classes = (dict(attributes).get("class") or "").split()
        for field, hit in (("title", tag == "title"), ("heading", tag == "h1"), ("ad_text", "ad" in classes)):
            if hit and field not in self.found:
                self.found[field] = None
                self.open[field] = [tag, 1, []]

    def handle_endtag(self, tag):
        for field, one in list(self.open.items()):
            one[1] -= one[0] == tag
            if one[1] == 0:
                self.found[field] = " ".join("".join(one[2]).split())
                del self.open[field]

    def handle_data(self, data):
        if self.lasttag not in ("script", "style") or self.cdata_elem is None:
            for one in self.open.values():
                one[2].append(data)


def test_all_pages_equal_an_event_parser(spark, sf001):
    want = {}
    for page in pq.read_table(f"{sf001}/pages.parquet").to_pylist():
        parser = Elements()
        parser.feed(page["html"] or "")
        parser.close()
        want[page["page_id"]] = tuple(parser.found.get(c) for c in FIELDS)
    got = {r.page_id: (r.title, r.heading, r.ad_text) for r in page_headline_records(spark, sf001).collect()}
    assert {k for k in want if want[k] != got[k]} == set()
    assert len(got) == len(want)
