"""Main text of small pages made up for the test."""

from periodlens.llm.main_text import extract_main_text, main_blocks

LONG = "This sentence, made up for the test, is long enough to count as running text, and it has commas."
ARTICLE = f"<h1>A title</h1><p>{LONG}</p><p>Short.</p><ul><li>One<li>Two</ul>"
KEPT = ["A title", LONG, "Short.", "One", "Two"]


def test_page_parts_are_left_out():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p {{}}</style></head><body class="with-sidebar">
    <header><p>Site name</p></header><nav><ul><li><a href="/">Home</a></ul></nav>
    <div class="cookie-notice">We use cookies, as {LONG}</div><script>var x = "<p>{LONG}</p>";</script>
    <div id="main"><article>{ARTICLE}<div class="advert">{LONG}</div>
    <form>Mail <input name=a></form></article><aside>{LONG}</aside>
    <section id="comments"><p>{LONG} {LONG} {LONG}</p></section></div><footer>&copy; {LONG}</footer></body></html>"""
    assert main_blocks(page) == KEPT


def test_best_container_without_article_tag():
    page = f"<body><div class=top><a href=/>Home</a> <a href=/x>More</a></div><div class=text>{ARTICLE}</div></body>"
    assert main_blocks(page) == KEPT


def test_siblings_of_the_best_container_are_kept():
    page = f"<main><h1>Title</h1><div><p>{LONG}<p>{LONG}</div><div><p>{LONG}</div><p><a href=/>link only</a></main>"
    assert main_blocks(page) == ["Title", LONG, LONG, LONG]


def test_short_parts_are_kept_without_article_tag():
    text = f"<div><p>{LONG}<p>{LONG}<p>{LONG}</div>"
    page = f"""<body><div class=top><a href=/>Home</a></div><div><div><h1>Title</h1></div>
    <div>{text}<section><p>The end.</p></section></div></div><div class=comments>{LONG}</div></body>"""
    assert main_blocks(page) == ["Title", LONG, LONG, LONG, "The end."]


def test_wrappers_are_no_sidebars():
    side = f"<div class=sidebar><p>{LONG}</div>"
    for title in (["Title"], []):
        heading = "".join(f"<h1>{t}</h1>" for t in title)
        page = f'<body><div class="layout right-sidebar"><div>{heading}<p>{LONG}<p>{LONG}</div>{side}</div></body>'
        assert main_blocks(page) == [*title, LONG, LONG]
        comments = f"<div>{heading}<p>{LONG}</div><div class=comments><p>{LONG}<p>{LONG}<p>{LONG}</div>"
        assert main_blocks(comments) == [*title, LONG]


def test_unclosed_tags_references_and_white_space():
    page = "<article><p><b>Fish &amp; chips&nbsp;&#8212;\n  now<br>here<br><p>a &lt;b&gt;  c<!-- no --> d <p>caf&eacute; <i>x</i>y"
    assert main_blocks(page) == ["Fish & chips — now here", "a <b> c d", "café xy"]


def test_odd_pages():
    assert main_blocks(None) == main_blocks("") == main_blocks("<p></p><br>") == []
    assert main_blocks("only text") == ["only text"]
    assert main_blocks("a < b and <") == ["a < b and <"]
    assert main_blocks("</div></p><p>x</nav>") == ["x"]
    assert main_blocks("<!-- never closed <p>x</p>") == []
    assert main_blocks("<div>" * 3000 + "deep") == ["deep"]
    assert len(main_blocks("<article>" + f"<p>{LONG}</p>" * 20_000)) == 20_000


def test_table(spark):
    rows = [(1, "u", f"<article>{ARTICLE}</article>", "x"), (1, None, None, "x"), (None, "v", "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted((tuple(r) for r in extract_main_text(pages).collect()), key=str)
    assert got == sorted([(1, "u", "\n".join(KEPT)), (1, None, ""), (None, "v", "")], key=str)
    assert extract_main_text(pages.limit(0)).collect() == []
