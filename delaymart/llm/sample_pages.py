"""Labelled web pages to train the text extractor on: varied layouts filled with made-up words.

Each page is a list of regions in page order.  A region is one of the kinds
below, written with one of the tags and one of the class names that sites use
for it, and every text in it is labelled as main text or not.
"""

from __future__ import annotations

import random

# Tags and class or id names that sites use for each kind of region.
REGIONS = {
    "main": ("article article main section div td div", "content post article entry story body text main page blog news"),
    "menu": ("nav div ul header", "nav menu navigation navbar topnav breadcrumb tabs links"),
    "header": ("header div", "header masthead top logo brand site-title banner"),
    "footer": ("footer div", "footer bottom copyright legal colophon site-info"),
    "sidebar": ("aside div section td", "sidebar widget aside rail secondary related recommended popular trending"),
    "advert": ("div aside section ins", "ad ads advert advertisement sponsor sponsored promo promotion banner teaser"),
    "notice": ("div section dialog", "cookie consent notice alert gdpr modal popup overlay disclaimer subscribe paywall"),
    "form": ("form", "search login newsletter signup contact subscribe"),
    "comments": ("section div ol ul", "comments comment replies discussion respond disqus feedback reviews"),
    "share": ("div ul", "share social sharing follow tags meta author byline"),
}
SYLLABLES = "ba ke li mo nu ra se ti vo du fen gar hol jin kor lam mer nis pol ster".split()


def _words(rng: random.Random, count: int, sentence: bool = False) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 2, 3, 4]))) for _ in range(count)]
    if not sentence:
        return " ".join(words).capitalize()
    for i in range(0, count, rng.randrange(5, 16)):
        words[i] = words[i].capitalize()
        if i:
            words[i - 1] += rng.choice(".,.?!;")
    return " ".join(words) + rng.choice(["."] * 8 + ["", ":", "?"])


def _region(rng: random.Random, kind: str, texts: list[str]) -> str:
    tags, names = (x.split() for x in REGIONS[kind])
    tag = rng.choice(tags)
    named = tag in ("div", "td", "ul", "ol", "ins", "section", "dialog") or rng.random() < 0.4
    name = f' {rng.choice(["class", "id"])}="{rng.choice(names)}{rng.choice(["", "", "-wrap", " row", "_box"])}"' if named else ""
    if kind == "main" and named and rng.random() < 0.3:
        name = ""  # some sites name nothing
    return f"<{tag}{name}>" + "".join(texts) + f"</{tag}>"


def labelled_page(rng: random.Random) -> tuple[str, list[str]]:
    """A page's html and the texts of its main blocks, in page order."""
    main: list[str] = []

    def prose(keep: bool, count: int) -> list[str]:
        out = []
        for _ in range(count):
            text = _words(rng, rng.choice([1, 3, 8, 20, 40, 80, 150]), sentence=True)
            if keep:
                main.append(text)
            shape = rng.choice(["<p>{}</p>"] * 6 + ["<p>{}", "<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>", "<div>{}</div>", "<h2>{}</h2>"])
            out.append(shape.format(text))
        return out

    def links(count: int) -> list[str]:
        items = [f'<a href="/x">{_words(rng, rng.choice([1, 1, 2, 3, 8]))}</a>' for _ in range(count)]
        return ["<ul>", *(f"<li>{a}</li>" for a in items), "</ul>"] if rng.random() < 0.7 else items

    def other(kind: str) -> str:
        if kind in ("menu", "share"):
            return _region(rng, kind, links(rng.randrange(2, 9)))
        if kind in ("sidebar", "footer", "header"):
            return _region(rng, kind, [f"&copy; {_words(rng, 4)}" if kind == "footer" else f"<h3>{_words(rng, 2)}</h3>"] * rng.randrange(2) + rng.choice([links(5), prose(False, 1)]))
        if kind == "form":
            return _region(rng, kind, [f"<label>{_words(rng, 2)}</label><input>", f"<button>{_words(rng, 1)}</button>"])
        return _region(rng, kind, prose(False, rng.randrange(1, 7 if kind == "comments" else 3)))

    before = [other(k) for k in ("header", "menu", "notice", "advert", "sidebar", "form") if rng.random() < 0.5]
    title = _words(rng, rng.randrange(2, 10))
    main.append(title)
    inside = [f"<h1>{title}</h1>", *prose(True, rng.randrange(1, 14))]
    for kind in ("advert", "share", "form", "sidebar"):
        if rng.random() < 0.4:
            inside.insert(rng.randrange(1, len(inside) + 1), other(kind))
    if rng.random() < 0.2:
        inside.append(other("comments"))
    article = _region(rng, "main", inside)
    after = [other(k) for k in ("comments", "sidebar", "share", "advert", "notice", "menu", "footer") if rng.random() < 0.5]
    page = "".join([*before, article, *after])
    return f"<html><head><title>{title}</title></head><body>{page}</body></html>", main


def labelled_pages(count: int, seed: int = 1) -> list[tuple[str, list[str]]]:
    rng = random.Random(seed)
    return [labelled_page(rng) for _ in range(count)]
