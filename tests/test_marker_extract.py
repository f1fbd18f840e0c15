"""Marker extraction against a brute-force pass with Python's HTML parser."""

from __future__ import annotations

from html.parser import HTMLParser

import pytest

from tracewise.sources.pages import extract_markers
from tracewise.sources.tables import read_table


class _Markers(HTMLParser):
    """Start tags whose class list has the token, in document order; the
    parser skips comments and the content of script and style elements."""

    def __init__(self, token):
        super().__init__(convert_charrefs=False)
        self.token, self.found = token, []

    def handle_starttag(self, tag, attrs):
        first = {}
        for k, v in attrs:
            first.setdefault(k, v)
        cls = first.get("class")
        if cls is not None and self.token in cls.split():
            self.found.append((cls, first.get("style")))

    handle_startendtag = handle_starttag


def brute_force(html, token):
    p = _Markers(token)
    p.feed(html)
    p.close()
    return p.found


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_markers_match_html_parser(spark, data_root, sf):
    pages = read_table(spark, f"{data_root}/{sf}", "map_snapshots")
    got = {}
    for r in extract_markers(pages).collect():
        got.setdefault(r.snapshot_id, []).append((r.seq, r.type, r.position))
    for page in pages.select("snapshot_id", "html").collect():
        want = [(i, c, s) for i, (c, s) in enumerate(brute_force(page.html, "leaflet-marker-icon"))]
        assert sorted(got.get(page.snapshot_id, [])) == want


def test_hand_written_page(spark):
    # a made-up page: markers in a comment, a script and a style must not count
    html = ("<html><!-- <div class='leaflet-marker-icon x'></div> -->"
            "<script>var s = \"<div class='leaflet-marker-icon y'>\";</script>"
            "<style>.a{}</style>"
            "<div class=\"leaflet-marker-icon  alert-jam\" style=\"transform: translate3d(1px, 2px, 0px);\"></div>"
            "<img class='leaflet-marker-icon-shadow' src='a.png'>"
            "<div class='Leaflet-marker-icon'></div>"
            "<span data-x=\"a>b\" class=leaflet-marker-icon></span></html>")
    import datetime as dt
    df = spark.createDataFrame([(1, dt.datetime(2026, 3, 2, 1, 2, 3, tzinfo=dt.timezone.utc), "u", html)],
                               "snapshot_id long, captured_at timestamp, url string, html string")
    rows = [tuple(r) for r in extract_markers(df).orderBy("seq").collect()]
    assert rows == [
        (1, 0, "leaflet-marker-icon  alert-jam", "transform: translate3d(1px, 2px, 0px);",
         "2026-03-02T01:02:03.000000"),
        (1, 1, "leaflet-marker-icon", None, "2026-03-02T01:02:03.000000")]


def test_unclosed_tag_before_a_long_text(spark):
    html = "<p>if x <y then " + "word " * 200_000 + '<div class="leaflet-marker-icon a" style="b">'
    page = spark.createDataFrame([(1, html)], "snapshot_id long, html string").selectExpr("*", "timestamp '2026-03-02' AS captured_at")
    assert [(r.type, r.position) for r in extract_markers(page).collect()] == [("leaflet-marker-icon a", "b")]
