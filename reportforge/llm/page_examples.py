"""Labelled page blocks from which the main-text classifier learns.

The pages are invented for training.  A block that starts with ``+`` is main
text and one that starts with ``-`` is not.  Besides the pages written out here,
``composed_pages`` puts sentences into the layouts that pages usually have, most
of them without telling names, so that the figures of a block and its neighbours
have to decide.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

WRITTEN_PAGES = (
    """<header><a href="/">- Valley Gazette</a></header><nav><ul><li><a href="/n">- News</a></li><li><a href="/s">- Sport</a></li>
    <li><a href="/w">- Weather today</a></li></ul></nav><div class="ad">- Get two bags of garden soil for the price of one this week only.</div>
    <article><h1>+ River rises after a week of rain</h1><p>+ The river rose by a metre overnight and reached the lower meadows, where
    farmers had already moved their sheep to higher ground.</p><p>+ Nobody was hurt.</p><p>+ The council expects the water to fall by
    Friday, and has asked drivers to keep away from the <a href="/b">old bridge</a> until then.</p></article>
    <aside><h3>- Most read</h3><p>- A baker explains how she keeps her bread fresh for a whole week.</p></aside>
    <footer>- Copyright Valley Gazette. All rights reserved.</footer>""",
    """<div id="menu"><a href="/a">- Home</a> <a href="/b">About us</a> <a href="/c">Contact</a></div>
    <div class="cookie-notice"><p>- We use cookies to make this site work and to count its visitors. Do you agree?</p></div>
    <main><h1>+ How to sharpen a knife</h1><h2>+ What you need</h2><ul><li>+ A whetstone</li><li>+ Water</li></ul>
    <p>+ Wet the stone, hold the blade at a shallow angle and draw it towards you in long even strokes.</p><p>+ Turn it over.</p>
    <p>+ Repeat on the fine side until the edge is smooth, then wipe the blade dry and try it on a sheet of paper.</p>
    <form><p>- Your address</p><p>- Subscribe to our letter and never miss a new guide from our workshop.</p></form></main>
    <div class="comments"><h3>- Two comments</h3><p>- I tried this with my old bread knife and it worked very well, thank you so much
    for the clear steps.</p><p>- Great.</p></div><div id="footer">- Printed in the valley</div>""",
    """<div><a href="/1">- Start</a></div><div><a href="/2">- Products and prices</a></div><div><a href="/3">- Help</a></div>
    <div>+ Our walk begins at the station and follows the stream for about two miles before it turns uphill into the beech woods.</div>
    <div>+ From the top you can see three counties on a clear day, and there is a bench on which to eat your lunch in peace.</div>
    <div>+ The way back is shorter but steeper, so take good shoes and allow two hours if the ground is wet after rain.</div>
    <div><a href="/4">- More walks near here</a></div><div><a href="/5">- Maps</a> <a href="/6">Trains</a></div>""",
    """<nav>- You are here: recipes</nav><div class="banner">- Summer sale</div><article><h1>+ Soup</h1><p>+ Boil.</p>
    <p>+ Serve hot.</p><div class="advert">- This soup is even better from one of our new steel pots, now with free delivery.</div>
    <p>+ Any soup that is left over keeps for three days in a cold place, or for some months if you freeze it.</p></article>
    <section id="comments"><p>- My children asked for a second bowl, which never happens with anything that has leeks in it.</p></section>
    <div class="sidebar"><p>- Our cook has written about food for twenty years and lives by the sea with two cats.</p></div>
    <footer><p>- Write to us at the address below if you would like to use a recipe in your own book or paper.</p></footer>""",
    """<body class="single-post right-sidebar"><form id="page-form"><div class="top-menu"><a href="/">- Start</a></div>
    <div class="with-sidebar"><h1>+ A bench for the pond</h1><p>+ The village has built a new bench beside the pond, made from the oak that
    fell in the last storm of the winter.</p><p>+ It seats five.</p><p>+ Two carpenters worked on it for a week and asked for nothing but
    their lunch, which the school kitchen was happy to cook.</p></div>
    <div class="sidebar"><p>- Our paper is printed every second Friday and is free for all who live here.</p></div></form></body>""",
)

# Invented sentences of which the paragraphs of a text are made.
SENTENCES = (
    "The mill was built by two brothers who had come over the hills with nothing but their tools.",
    "In spring the road is closed for some weeks, since the frogs cross it at night.",
    "Nobody knows how old the tree is.",
    "She measured the depth of the lake at twelve places and drew a map of its floor.",
    "It worked.",
    "After the flood most families moved to the upper village, where the ground is dry but the wells are deep.",
    "The bread has to rest for an hour before it goes into the oven.",
    "Their letters were found in a tin box under the stairs, and are now kept in the town library.",
    "A second attempt failed as well.",
    "Most of the birds leave in the first cold week of October and come back in late March.",
    "The new bridge carries trains only, so walkers still take the ferry.",
    "Prices fell by a third.",
)
HEADLINES = ("The brothers of the mill", "Why frogs stop the traffic", "What we found", "A bridge for trains", "Results", "Bread")
# Short parts around a text: links of menus, and remarks that aren't links.
LINK_TEXTS = ("Home", "News", "About us", "All our walks", "Contact", "More stories from the valley", "Prices and dates", "Help")
REMARKS = (
    "Copyright Valley House",
    "Sign in to read more stories",
    "All rights reserved.",
    "Printed on Monday",
    "Free delivery this week",
    "Search",
    "Follow us",
)
COMPOSED_PAGES = 400


def _text_blocks(rng: random.Random, paragraph: str) -> Iterator[str]:
    """A headline and paragraphs; some are one link as a whole, as in articles that point to their source."""
    for part in range(rng.choice((1, 2, 2, 3))):
        headline = "+ " + rng.choice(HEADLINES)
        yield f"<h{part + 1}>" + (f'<a href="/t">{headline}</a>' if rng.random() < 0.3 else headline) + f"</h{part + 1}>"
        for _ in range(rng.randrange(1, 5)):
            text = "+ " + " ".join(rng.sample(SENTENCES, rng.choice((1, 2, 3, 4))))
            yield f"<{paragraph}>{text}</{paragraph}>"


def composed_pages(count: int = COMPOSED_PAGES, seed: int = 1) -> Iterator[str]:
    """``count`` pages, the same in every run with the same ``seed``."""
    rng = random.Random(seed)

    def around(least: int) -> str:
        # One link in four is a teaser as long as a paragraph.
        texts = [rng.choice(LINK_TEXTS if rng.random() < 0.75 else SENTENCES) for _ in range(rng.randrange(least, 6))]
        links = [f'<div><a href="/l">- {text}</a></div>' for text in texts]
        # Remarks of any length, since adverts and notices are short or long.
        cut = [rng.choice((*REMARKS, *SENTENCES)).split()[: rng.randrange(1, 9)] for _ in range(rng.randrange(3))]
        remarks = [f"<div>- {' '.join(words)}</div>" for words in cut]
        return "".join(remarks + links if rng.random() < 0.5 else links + remarks)

    for page in range(count):
        if page % 8 == 1:  # a page that has nothing but a sentence
            yield f"<p>+ {rng.choice(SENTENCES)}</p>"
            continue
        blocks = list(_text_blocks(rng, rng.choice(("p", "div"))))
        advert = "- " + " ".join(rng.sample(SENTENCES, 2))
        if page % 2:  # nothing but figures tells the text from the rest
            yield around(1) + "".join(blocks) + around(0)
            continue
        frame = rng.choice(("article", "main"))
        linked = f'<p><a href="/s">+ {rng.choice(SENTENCES)}</a></p>'
        blocks.insert(rng.randrange(len(blocks) + 1), linked)
        blocks.insert(rng.randrange(len(blocks) + 1), f'<div class="ad">{advert}</div>')
        yield f"{around(1)}<{frame}>{''.join(blocks)}</{frame}><div>{advert}</div>{around(0)}"
