"""Main text of invented pages that the training did not see."""

from __future__ import annotations

from reportforge.llm.page_examples import composed_pages
from reportforge.llm.page_text import block_features, extract_pages, is_main_text, page_blocks, train_tree

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Start</a></li><li><a href="/b">All our recipes</a></li></ul></nav><!-- advert -->
<div class="ad">Buy one umbrella and get another one free.</div>
<article><h1>Rain &amp; wind</h1><p><b>It rained   for
three days.<br><p>Nobody minded.</p><p>Then the <a href="/wind">wind</a>&nbsp;came from the north, and with it the cold &lt;air&gt;.</p>
<div class="share">Tell your friends</div><form><p>Name</p><input name=x></form></article>
<aside><p>The writer of this page has lived by the sea for many years and owns a boat.</p></aside>
<div id="comments"><p>What a lovely story, it made me think of my grandmother and her garden.</p></div>
<footer>&copy; Weather house</footer></body></html>"""
TEXT = "Rain & wind\n\nIt rained for three days.\n\nNobody minded.\n\nThen the wind came from the north, and with it the cold <air>."
ODD = {2: None, 3: "", 4: "<nav><a href=x>only links</a></nav>", 5: "<article><p>cut <b", 6: "<p title='a>b'>" + "<div>" * 3000}


def pages(spark, rows):
    return spark.createDataFrame([(i, None, h, "x") for i, h in rows], "page_id bigint, url string, html string, text string")


def test_article_without_the_rest(spark):
    got = {r.page_id: r for r in extract_pages(pages(spark, [(1, PAGE), *ODD.items()])).collect()}
    assert got[1].text == TEXT and got[1].n_chars == len(TEXT)
    assert len(got) == 1 + len(ODD)
    assert [got[i].text for i in (2, 3, 4)] == ["", "", ""]
    assert got[5].text.startswith("cut")


def test_names_of_the_whole_page_and_frames_around_the_article(spark):
    body = PAGE.replace("<body>", '<body class="single-post right-sidebar">')
    form = PAGE.replace("<body>", "<body><form action=/>").replace("</body>", "</form></body>").replace("<form><p>Name</p><input name=x></form>", "")
    frame = PAGE.replace("<article>", '<div class="has-sidebar"><article>').replace("</article>", "</article></div>")
    plain = PAGE.replace("<body>", '<body class="no-sidebar"><div class="left-menu">').replace("<article>", "<div>").replace("</article>", "</div>")
    got = {r.page_id: r.text for r in extract_pages(pages(spark, enumerate([body, form, frame, plain]))).collect()}
    assert [got[i] for i in range(3)] == [TEXT] * 3
    assert "came from the north" in got[3]


def test_silent_elements_without_a_closing_tag(spark):
    marks = ["<svg class='i'/>", "<button>", "<select>", "<object data=x>", "<noscript>", "<svg>"]
    made = [PAGE.replace("Nobody", mark + "Nobody") for mark in marks]
    made += [PAGE.replace("Nobody", "<button>Nobody").replace("</article>", "<button>Send</button></article>")]
    made += [PAGE.replace("Nobody", "<button class=b>Send <b>it</b></button><svg><title>x</title></svg>Nobody")]
    got = {r.page_id: r.text for r in extract_pages(pages(spark, enumerate(made))).collect()}
    assert [got[i] for i in range(len(made))] == [TEXT] * len(made)


LINE = "The mill stands by the water, and its wheel has been turning for two hundred years without a stop."


def test_links_and_telling_words_inside_the_article(spark):
    article = (
        f'<h1><a href="/t">A wheel of oak</a></h1><p>{LINE}</p><p><a href="/s">{LINE}</a></p><section class="social-history">'
        f'<p>Once a tavern.</p></section><section id="related-work"><h2>Related work</h2><p>{LINE}</p></section>'
    )
    around = '<div class="relatedPosts"><p>Other mills</p></div>', '<div class="bottom">Copyright Mill House</div><p>Sign in to read more stories</p>'
    page = f'{around[0]}<article>{article}<div class="comment-list"><p>{LINE}</p></div></article>{around[1]}'
    (got,) = extract_pages(pages(spark, [(1, page)])).collect()
    assert got.text == "\n\n".join(["A wheel of oak", LINE, LINE, "Once a tavern.", "Related work", LINE])


def used_features(tree):
    return {tree[0]} | used_features(tree[2]) | used_features(tree[3]) if isinstance(tree, tuple) else set()


def test_held_out_pages_without_names(spark):
    tree = train_tree(spark)
    # Words and links of the block and of its neighbours come first among the features.
    assert 0 in used_features(tree) and used_features(tree) & {2, 3, 4, 5}
    right = total = 0
    for page in composed_pages(150, seed=77):
        marks = [b.text[0] == "+" for b in page_blocks(page)]
        blocks = page_blocks(page.replace("+ ", "").replace("- ", ""))
        found = [is_main_text(tree, f) for f in block_features(blocks)]
        right += sum(a == b for a, b in zip(marks, found, strict=True))
        total += len(marks)
    assert right >= 0.9 * total


def test_empty_table(spark):
    assert extract_pages(pages(spark, [])).count() == 0
