"""Web pages written to train the recognition of main text.

``main="1"`` marks an element whose content is the page's article, ``main="0"``
one inside it that isn't. Digits stand for that many words of text. Some pages
are written out; ``written_pages`` makes many more layouts from lists of the
names and shapes that parts of pages have.
"""

import random
import re

PAGES = """
<body><nav><ul><li><a>2</a><li><a>1</a><li><a>1</a></ul></nav><article main="1"><h1>9</h1><p>60<p>8<p>1<p>45</article>
<footer>9</footer></body>

<body><header><a>2</a><nav><ul><li><a>1</a><li><a>2</a></ul></nav></header><div class="ad">9</div><main main="1">
<h1>7</h1><p>50</p><h2>3</h2><p>2</p><ul><li>12<li>4</ul><blockquote>25</blockquote></main><aside><h3>2</h3><p>20</p>
</aside><footer><p>15</p></footer></body>

<body><div id="header"><div class="logo">2</div><div class="menu"><a>1</a><a>1</a><a>2</a></div></div>
<div class="cookie notice banner"><p>25</p><button>1</button></div><div class="content" main="1"><h1>8</h1><p>70</p>
<p>3</p><p>40</p></div><div id="sidebar" class="widget"><h3>2</h3><ul><li><a>4</a><li><a>5</a></ul></div>
<div id="footer"><p>12</p></div></body>

<body><nav class="navbar"><a>1</a><a>1</a></nav><article class="post" main="1"><header><h1>10</h1></header>
<p>35</p><table><tr><td>2<td>1<tr><td>3<td>1</table><p>55</p><pre>20</pre></article><section id="comments"
class="comments"><h2>2</h2><div class="comment"><p>30</p></div><div class="comment"><p>45</p></div>
<form><label>1</label><textarea>2</textarea></form></section><footer class="site-footer">10</footer></body>

<body><div class="topbar"><a>2</a></div><div class="page"><div class="breadcrumbs"><a>1</a><a>2</a></div>
<div class="article-body story entry" main="1"><h1>9</h1><p>1</p><p>80</p><div class="ad sponsored promo" main="0"><p>14</p>
</div><p>30</p><figure><figcaption>8</figcaption></figure></div><div class="related"><h3>2</h3><a>7</a><a>6</a></div>
<div class="newsletter subscribe"><form><p>12</p><input></form></div></div><div class="copyright legal">8</div></body>

<body><header class="masthead"><h2>3</h2></header><main main="1"><article><h1>6</h1><p>5</p><p>90</p><p>1</p>
<aside class="sidebar" main="0"><p>30</p></aside><p>20</p><div class="share social" main="0"><a>1</a><a>1</a></div>
<section class="comments" main="0"><p>40</p><p>12</p></section></article></main><footer><nav><a>1</a><a>2</a></nav>
<p>20</p></footer></body>

<body><div role="banner">4</div><div role="navigation"><a>1</a><a>1</a></div><div role="main" main="1"><h1>5</h1>
<section><h2>3</h2><p>65</p><p>7</p></section><section><h2>4</h2><p>33</p><ol><li>9<li>15</ol></section></div>
<div role="complementary"><p>22</p></div><div role="contentinfo"><p>9</p></div></body>

<body><div class="advert">12</div><div class="alert warning">15</div><div class="text" main="1"><p>2</p><p>100</p><p>50</p>
<p>4</p></div><div class="comments"><div class="reply"><p>60</p></div></div><div class="footer">7</div></body>

<body main="1"><h1>6</h1><p>40</p><p>70</p><p>3</p><ul><li>10<li>11</ul></body>

<body main="1"><p>120</p><p>15</p><p>1</p></body>

<body><nav><a>1</a></nav><div main="1"><p>45</p><p>2</p><p>60</p></div><footer>12</footer></body>

<body><header><p>14</p></header><form class="search"><label>2</label></form><div><div main="1"><h1>7</h1><div>50</div>
<div>3</div><div>35</div></div></div><div class="popup modal notice">20</div><div class="tags meta"><a>1</a><a>1</a></div>
<footer>9</footer></body>
<body><nav><ul><li><a>1</a><li><a>2</a></ul></nav><div class="ad">8</div><article main="1"><h1>6</h1><p>9</p></article>
<footer>12</footer></body>

<body><nav><a>1</a><a>1</a></nav><div class="promo">12</div><article main="1"><h1>10</h1></article><footer>9</footer></body>

<body><nav><a>1</a></nav><article main="1"><h1>4</h1><p>4</p><p>2</p></article><aside>15</aside><footer>20</footer></body>

<body><div class="site-header"><a>1</a><a>1</a></div><div class="main-content" main="1"><h1>3</h1><p>30</p><p>2</p>
<div class="comments" main="0"><h3>1</h3><p>25</p><p>40</p></div></div><form><p>7</p></form><footer>3</footer></body>

<body><div class="post-content" main="1"><p>35</p><p>50</p><form main="0"><p>10</p><label>3</label></form><p>20</p></div>
<section class="comments"><article class="comment"><p>35</p></article></section></body>

<p main="1">30</p>

<p main="1">3</p><p main="1">50</p>
""".strip().split("\n\n")

#: What sites call the parts of a page that aren't its article, by the part's purpose.
PARTS = {
    "menu": "menu nav navbar navigation topbar breadcrumb breadcrumbs toolbar header masthead pagination toc skip-link",
    "notice": "notice alert warning banner cookie-banner cookie-consent gdpr privacy-notice announcement message popup modal "
    "overlay toast paywall disclaimer info-box",
    "advert": "ad ads advert adverts advertisement advertising ad-slot ad-container adsbygoogle sponsor sponsored "
    "sponsored-content promo promotion promoted banner-ad affiliate commercial",
    "comments": "comments comment-list comment-section reader-comments user-comments disqus_thread discussion replies respond "
    "reactions responses feedback reviews fb-comments guestbook",
    "side": "sidebar side-column widget widgets related related-posts related-articles recommended recommendations "
    "more-stories popular trending most-read read-next author-bio tag-cloud archive",
    "share": "share share-buttons social social-links sharing follow-us post-tags tags post-meta",
    "form": "search search-form login signup sign-up subscribe subscription newsletter contact-form poll",
    "footer": "footer site-footer page-footer bottom copyright legal imprint colophon credits",
}
#: What they call the article and its sections, and elements that only hold others.
ARTICLES = (
    "article article-body article-content post post-content post-body entry entry-content story story-body content "
    "main-content page-content text body-text blog-post news-text rich-text prose markdown"
).split()
SECTIONS = "section chapter paragraph lead intro summary block quote figure gallery table-wrapper list part text".split()
HOLDERS = "page wrapper container site row column col inner outer layout grid wrap center root app".split()
#: What stands in each part. ``{n}`` is its name, as a class or an id.
SHAPES = {
    "menu": ["<div {n}><a>1</a><a>2</a><a>1</a></div>", "<ul {n}><li><a>1</a><li><a>2</a></ul>", "<nav {n}><a>2</a></nav>"],
    "notice": ["<div {n}>12</div>", "<div {n}><p>25</p><button>1</button></div>", "<section {n}><h3>3</h3><p>18</p></section>",
               "<p {n}>14</p>"],
    "advert": ["<div {n}>9</div>", "<div {n}><p>14</p></div>", "<aside {n}><a>6</a></aside>", "<section {n}><h4>4</h4><p>20</p>"
               "<a>2</a></section>", "<p {n}>11</p>"],
    "comments": ["<div {n}><h3>2</h3><div><p>30</p></div><div><p>45</p></div></div>", "<section {n}><p>40</p><p>9</p></section>",
                 "<ol {n}><li><p>25</p><li><p>50</p></ol>", "<div {n}>35</div>"],
    "side": ["<div {n}><h3>2</h3><ul><li><a>5</a><li><a>7</a></ul></div>", "<aside {n}><p>22</p></aside>",
             "<div {n}><h4>2</h4><p>25</p></div>", "<div {n}>10</div>"],
    "share": ["<div {n}><a>1</a><a>1</a><a>1</a></div>", "<ul {n}><li>1<li>1</ul>", "<div {n}>5</div>"],
    "form": ["<form {n}><label>2</label><p>9</p></form>", "<div {n}><h3>3</h3><p>12</p><form><label>1</label></form></div>",
             "<div {n}>9</div>"],
    "footer": ["<div {n}><p>14</p></div>", "<footer {n}>8</footer>", "<div {n}>9</div>"],
}
BODIES = [
    "<h1>8</h1><p>60</p>{i}<p>3</p><p>45</p>", "<h1>6</h1><p>1</p>{i}<p>70</p><ul><li>12<li>4</ul><p>30</p>",
    "<header><h1>7</h1></header><div {s}><p>50</p><p>5</p></div>{i}<div {s}><h2>3</h2><p>65</p></div>",
    "<h2>7</h2><p>40</p><blockquote>25</blockquote>{i}<table><tr><td>2<td>3</table><p>9</p>", "<p>80</p>{i}<p>2</p><p>35</p>",
    "<h1>5</h1><p>12</p>{i}<p>8</p>", "<div {s}>55</div>{i}<div {s}>4</div><div {s}>30</div>",
]


def written_pages(number: int, seed: int = 1, parts: dict[str, list[str]] | None = None) -> list[str]:
    """Pages with parts of every purpose around an article and within it, under names and in shapes drawn from the lists."""
    draw = random.Random(seed)
    parts = parts or {purpose: names.split() for purpose, names in PARTS.items()}

    def name(names: list[str]) -> str:
        chosen = draw.choice(names)
        if draw.random() < 0.2:
            chosen += f" {draw.choice(HOLDERS)}"
        return f'{draw.choice(["class", "class", "id"])}="{chosen}"'

    def part(purpose: str, extra: str = "") -> str:
        return draw.choice(SHAPES[purpose]).replace("{n}", f"{name(parts[purpose])}{extra}")

    def some(purposes: str, share: float, extra: str = "") -> str:
        return "".join(part(purpose, extra) for purpose in purposes.split() if draw.random() < share)

    pages = []
    for _ in range(number):
        inner = some("notice advert share form comments side", 0.2, ' main="0"')
        body = draw.choice(BODIES).replace("{i}", inner)
        while "{s}" in body:
            body = body.replace("{s}", name(SECTIONS) if draw.random() < 0.5 else "", 1)
        tag = draw.choice(["article", "article", "main", "div", "div", "section"])
        named = name(ARTICLES) if tag != "article" or draw.random() < 0.4 else ""
        article = f'<{tag} {named} main="1">{body}</{tag}>'
        page = some("menu notice advert form", 0.5) + article + some("share advert comments side form notice footer", 0.5)
        if draw.random() < 0.5:
            page = f"<div {name(HOLDERS)}>{page}</div>"
        page = re.sub(r"(?<=>)\d+", lambda words: str(max(1, round(int(words[0]) * draw.choice((0.3, 0.6, 1, 1.5))))), page)
        pages.append(f"<body>{page}</body>")
    return pages
