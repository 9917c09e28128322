"""Invented page layouts with known main text, for training the extractor.

Real pages rarely say which part is the article. These pages do, by a marker attribute that is never a
feature: articles and everything around them, named and nested in many ways, some with semantic tags, some
with class names, some with neither.
"""

from __future__ import annotations

from random import Random

SIDE_NAMES = ("ad", "ads top", "advert", "banner", "sidebar", "side-bar", "related", "related-posts", "cookie-notice", "notice", "newsletter", "subscribe",
              "share", "social-links", "menu", "breadcrumbs", "promo", "sponsored", "widget", "login", "search-form", "tags", "pagination", "footer", "header", "navbar")
COMMENT_NAMES = ("comments", "comment-list", "discussion", "replies", "respond", "reader-comments")
MAIN_NAMES = ("content", "post-content", "entry", "article-body", "main", "story", "page-text", "post")
NEUTRAL_NAMES = ("", "", "wrap", "container", "row", "col-8", "inner", "c12", "box")


def words(rng: Random, low: int, high: int) -> str:
    made = ["".join(rng.choice(("an", "ber", "ci", "do", "en", "ga", "hi", "ion", "ka", "lo", "me", "nu", "or", "pa", "que", "ri", "st", "th")) for _ in range(rng.randint(1, 4)))
            for _ in range(rng.randint(low, high))]
    return " ".join(w + ("." if rng.random() < 0.1 else "," if rng.random() < 0.07 else "") for w in made)


def links(rng: Random, low: int = 2, high: int = 12) -> str:
    item = rng.choice(("li", "li", "div", "span"))
    body = "".join(f'<{item}><a href="/x">{words(rng, 1, 4)}</a></{item}> ' for _ in range(rng.randint(low, high)))
    return f"<ul>{body}</ul>" if item == "li" else body


def beside(rng: Random) -> str:
    """A menu, header, footer, sidebar, notice, advert, form or the like."""
    form = f"<form><label>{words(rng, 1, 3)}</label><input><select><option>{words(rng, 1, 2)}</select><button>{words(rng, 1, 2)}</button></form>"
    body = rng.choice((links(rng), words(rng, 2, 60), f"<p>{words(rng, 3, 60)}</p>", f"<h3>{words(rng, 1, 5)}</h3>{links(rng)}", form, f"<p>{words(rng, 5, 40)}</p>{links(rng, 1, 4)}"))
    if rng.random() < 0.4:
        tag = rng.choice(("nav", "header", "footer", "aside"))
        return f"<{tag}>{body}</{tag}>"
    return f'<{rng.choice(("div", "div", "section"))} {rng.choice(("class", "class", "id"))}="{rng.choice(SIDE_NAMES)}">{body}</div></section>'


def comments(rng: Random) -> str:
    each = "".join(f'<div class="{rng.choice(("comment", "reply", "c-item"))}"><b>{words(rng, 1, 2)}</b><p>{words(rng, 4, 80)}</p></div>' for _ in range(rng.randint(1, 8)))
    return f'<{rng.choice(("div", "section"))} class="{rng.choice(COMMENT_NAMES)}" data-main="0"><h3>{words(rng, 1, 3)}</h3>{each}</div></section>'


def article(rng: Random) -> str:
    blocks = [f"<h1>{words(rng, 2, 12)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.choice((1, 2, 3, 5, 8, 15, 30))):
        kind = rng.random()
        text = words(rng, *rng.choice(((1, 6), (5, 40), (30, 150), (100, 400))))
        if kind < 0.75:
            blocks.append(f"<p>{text}</p>")
        elif kind < 0.82:
            blocks.append(f"<p><b>{text}<br>")
        elif kind < 0.9:
            blocks.append(f"<h2>{words(rng, 1, 8)}</h2><p>{text}</p>")
        else:
            blocks.append(rng.choice((f"<blockquote>{text}</blockquote>", f"<ul><li>{text}</li><li>{words(rng, 2, 20)}</li></ul>", f"<pre>{text}</pre>",
                                      f"<table><tr><td>{text}</td><td>{words(rng, 1, 5)}</td></tr></table>", f"<figure><figcaption>{text}</figcaption></figure>")))
        if rng.random() < 0.06:
            blocks.append(beside(rng).replace(">", ' data-main="0">', 1))
    if rng.random() < 0.2:
        blocks.append(comments(rng))
    kind, body = rng.random(), "".join(blocks)
    if kind < 0.55:
        tag = rng.choice(("article", "article", "main"))
        return f'<{tag} data-main="1">{body}</{tag}>'
    name = rng.choice(MAIN_NAMES if kind < 0.9 else NEUTRAL_NAMES)
    return f'<div {rng.choice(("class", "id"))}="{name}" data-main="1">{body}</div>'


def page(seed: int) -> str:
    """One page; the same seed gives the same page."""
    rng = Random(seed)
    body = "".join(beside(rng) for _ in range(rng.randint(0, 4))) + article(rng) + (comments(rng) if rng.random() < 0.25 else "") + "".join(beside(rng) for _ in range(rng.randint(0, 4)))
    for _ in range(rng.randint(0, 3)):
        body = f'<div class="{rng.choice(NEUTRAL_NAMES)}">{body}</div>'
    return f"<html><head><title>{words(rng, 2, 8)}</title></head><body>{body}</body></html>"
