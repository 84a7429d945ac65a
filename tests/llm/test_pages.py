import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from airtide.llm import html_text, url_reputation, warc
from airtide.session import work_path


@pytest.mark.parametrize(("html", "text"), [
    ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<p>one<p>two <b>bold</b>er<br>line", "one\n\ntwo bolder\nline"),
    ("<head><title>t</title><body><h1>Top</h1>text<div>a</div><div>b</div>", "Top\n\ntext\na\nb"),
    ("<ul><li>a<li>b<ol><li>x<li>y</ol></ul>end", "- a\n- b\n\n1. x\n2. y\n\nend"),
    ("<table><tr><th>name<th>n<tr><td>long name<td>1<tr><td>b</td><td>22</td></table>after",
     "name       n\nlong name  1\nb          22\n\nafter"),
    ("<p hidden>no<p style='display: none'>no</p><script>'<p>no'</script><!-- no --><p>yes", "yes"),
    ("<pre>a  b\n  c</pre>", "a  b\n  c"), ("a <i> b </i> c", "a b c"), ("<div>" * 5000 + "deep", "deep"),
    ("<table><tr><td><table><tr><td>in</table></table>", "in"), ("</p></div>x<", "x<"),
    ("<b>" * 50000 + "<table><tr><td>a</td><td>b</td></table>", "a  b"),
    ("<table><tr><td>menu<td><p>one<p>two<ul><li>a<li>b</ul><pre>x\n  y</pre><tr><td>k<td>v</table>",
     "menu\n\none\n\ntwo\n\n- a\n- b\n\nx\n  y\n\nk  v"),
    ("<table><tr><td>a<br>bcd<td>x<br>y<tr><td><p>e</p><td>z</table>", "a    x\nbcd  y\ne    z"),
    ("<table><tr><th colspan=2>both<th>c<tr><td>a<td>b<td>c</table>", "both  c\na  b  c"),
    ("<table><tr><td>k<td colspan=2>wide text<td>e<tr><td>k<td>b<td>c<td>e</table>", "k  wide text  e\nk  b  c       e"),
    ("<table><tr><td rowspan=2>r<td>x<tr><td>y<tr><td>z<td>w</table>", "r  x\n   y\nz  w"),
    ("<table><tr><td>a<td rowspan=0>r<td>x<tr><td>b<td>y</table>", "a  r  x\nb     y"),
    ("<table><tr><td colspan=9999>a<td>b<tr><td colspan=x>c</table>", "a  b\nc"),
    ("see<svg><title>no</title><text>label <tspan>two</tspan></text><desc>no</desc></svg>after", "see label two after"),
    ("pick <select><option>a<option selected>b<option>c</select> now", "pick b now"),
    ("pick <select><optgroup><option>a<option>b</select> now", "pick a now"),
    ("<select multiple><option>a<option>b</select>", "a\nb"),
    ("<div style='visibility:hidden'>no<b style='visibility: visible'>yes</b><ul><li>no</ul></div>", "yes"),
    ("<i>" * 200 + "<div hidden><div>no</div>no</div>yes", "yes"),
])
def test_visible_text(html, text):
    assert html_text.visible_text(html) == text


@pytest.mark.parametrize("html", [
    "<table>" + "<tr><td>a<td>b" * 5000 + "<tr><td>" + "x" * 40000 + "<td>y</table>",
    "<table><tr>" + "<td>a" * 5000 + "<td>b" + "<br>c" * 5000 + "</table>",
    "<table><tr>" + "<td rowspan=9999>a" * 5000 + "<tr><td>b" * 5000 + "</table>",
])
def test_wide_tables_are_not_padded_beyond_a_multiple_of_their_text(html):
    text = html_text.visible_text(html)
    assert len(text) < 3 * len(html)
    assert sorted("".join(text.split())) == sorted("".join(re.sub("<[^>]*>", "", html).split()))


def test_no_pages(spark):
    assert html_text.extract(spark.createDataFrame([], "page_id long, html string")).collect() == []


def test_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "<p>é", "y")], "page_id long, html string, text string")
    assert [tuple(r) for r in html_text.extract(pages).orderBy("page_id").collect()] == [(1, None, ""), (2, "<p>é", "é")]


URLS = {
    "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
    "x://example.org/en/1#t": ("example.org", "/en/1", "example.org/en/1", "block"),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://org": ("org", "", None, "allow"), "http://b.com/fr/": ("b.com", "/fr/", "com/fr/", "allow"),
    "http://b.com?u=://c.com/de/": ("b.com", "", None, "allow"), "no scheme/de/": ("", "", None, "allow"),
    None: ("", "", None, "allow"), "http://É.COM/de/x": ("É.com", "/de/x", "com/de/", "block"),
}


def test_rules(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    found = {r.page_id: tuple(r)[1:] for r in url_reputation.judge(pages).collect()}
    assert found == dict(enumerate(URLS.values()))


def test_a_host_of_blocked_pages_is_blocked_and_its_neighbours_are_not(spark):
    urls = [f"http://bad.site.com/de/{i}" for i in range(300)] + ["http://bad.site.com/en/", "http://www.fine.com/en/"]
    urls += [f"http://h{i}.fine.com/{'fr' if i % 10 else 'de'}/" for i in range(300)] + ["http://one.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {urls[r.page_id]: r.verdict for r in url_reputation.judge(pages).where("rule IS NULL").collect()}
    assert found == {"http://bad.site.com/en/": "block", "http://www.fine.com/en/": "allow", "http://one.net/": "allow"}
    assert url_reputation.judge(pages.where("false")).count() == 0


@pytest.fixture(scope="module")
def pages(spark):
    big = "<p>é\r\n\r\nWARC/1.1\r\n" * 20
    rows = [(i, f"http://h/{i} \n", f"{i}" * 200) for i in range(50)]
    rows += [(70, "u", big), (60, "u", big), (65, None, big), (80, "u", None), (81, "u", ""), (82, "u", "s"), (83, "u", "s")]
    return spark.createDataFrame(rows + [(84, "u", "r" * 100)] * 2 + [(None, "u", "n")], "page_id long, url string, html string")


def test_an_archive_gives_back_every_page(spark, pages):
    folder = warc.write(pages, work_path(spark, "warc"), roll_bytes=500)
    rows = warc.read(spark, folder, html=True).collect()
    given = pages.collect()
    assert sorted(str(r.page_id) for r in rows) == sorted(str(r.page_id) for r in given)
    html = {r.page_id: r.html or "" for r in given}
    for r in rows:
        payload = html[r.page_id].encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = r.page_id in (65, 70)
        assert (r.record_type, r.refers_to) == (("revisit", 60) if revisit else ("response", None))
        assert r.html == ("" if revisit else html[r.page_id])


def test_files_roll_and_repeat(spark, pages):
    folders = [warc.write(pages, work_path(spark, "warc"), roll_bytes=500) for _ in range(2)]
    files = [{p.name: p.read_bytes() for p in Path(f.removeprefix("file://")).glob("*.gz*")} for f in folders]
    assert files[0] == files[1] and len(files[0]) > 8
    assert not any(name.startswith("_") for name in files[0])
    first = gzip.decompress(files[0][min(files[0])]).decode()
    assert re.match(r"WARC/1.1\r\nWARC-Type: response\r\n", first)
    assert warc.read(spark, warc.write(pages.where("false"), work_path(spark, "warc"))).count() == 0


def test_urls_and_records_of_the_landed_pages(spark, small):
    landed = spark.read.parquet(f"{small}/pages.parquet")
    texts = html_text.extract(landed).where(F.col("text").contains("<div") | F.col("text").contains("track("))
    assert texts.count() == 0


def test_copies_over_file_borders_all_come_back(spark, tmp_path):
    rows = [(None if i % 2 else 5, f"http://a/{i}", "x" * 200 + "y" * (i % 3)) for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = warc.read(spark, warc.write(pages, str(tmp_path / "copies"), roll_bytes=1)).collect()
    assert sorted(r["url"] for r in got) == sorted(url for _, url, _ in rows)


def test_shares_equal_a_plain_calculation(spark):
    hosts = {"a.x.co.uk": (40, 38), "b.x.co.uk": (10, 9), "y.co.uk": (30, 1), "z.com": (5, 0), "w.com": (0, 0), "co.uk": (1, 1)}
    rows = spark.createDataFrame([(h, *c) for h, c in hosts.items()], "host string, n long, blocked long")
    names = {r["host"]: (r["suffix"], r["domain"]) for r in rows.select(
        "host", *[c.alias(k) for k, c in url_reputation.levels(rows["host"]).items()]).collect()}
    assert names == {"a.x.co.uk": ("co.uk", "x.co.uk"), "b.x.co.uk": ("co.uk", "x.co.uk"), "y.co.uk": ("co.uk", "y.co.uk"),
                     "z.com": ("com", "z.com"), "w.com": ("com", "w.com"), "co.uk": ("co.uk", "co.uk")}

    share = dict.fromkeys(hosts, 49 / 86)
    for level in (lambda h: names[h][0], lambda h: names[h][1], lambda h: h):
        groups = {}
        for h, (n, blocked) in hosts.items():
            total = groups.setdefault(level(h), [0, 0])
            total[0], total[1] = total[0] + n, total[1] + blocked
        seen = [(n, b) for n, b in groups.values() if n]
        pages, p = sum(n for n, _ in seen), sum(b for _, b in seen) / sum(n for n, _ in seen)
        apart = sum(n * (b / n - p) ** 2 for n, b in seen) - p * (1 - p) * (len(seen) - 1)
        within = apart / (p * (1 - p) * (pages - sum(n * n for n, _ in seen) / pages - (len(seen) - 1)))
        strength = max(1, min(1 / within - 1, pages)) if within > 0 else pages
        share = {h: (groups[level(h)][1] + strength * share[h]) / (groups[level(h)][0] + strength) for h in hosts}
    outcomes = rows.select(*[c.alias(k) for k, c in url_reputation.levels(rows["host"]).items()], "host", "n", "blocked")
    found = {r["host"]: r["share"] for r in url_reputation.reputation(outcomes).collect()}
    assert found == pytest.approx(share)
