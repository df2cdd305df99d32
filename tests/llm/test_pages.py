"""Main text of made-up pages in many layouts."""

from __future__ import annotations

import pytest

from stockplan.llm import pages


def words(n: int, stem: str = "w") -> str:
    return " ".join(f"{stem}{i}" for i in range(n))


NAV = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a><li><a href=/b>Blog</a></ul>"
LINKS = "".join(f"<p><a href=/{i}>{words(7, 'more')}</a></p>" for i in range(4))
ONE, TWO = words(40), words(25, "v")
LAYOUTS = {
    "link after the last paragraph": (f"<h1>Title</h1><p>{ONE}</p><p><a href=/2>Next page</a></p>", f"Title {ONE}"),
    "list of links after paragraphs": (f"{NAV}<h1>A title</h1><p>{ONE}</p><p>{TWO}</p>{LINKS}", f"A title {ONE} {TWO}"),
    "unclosed notice": (f"<h1>Title</h1><p class=notice>We moved.<p>{ONE}<p>{TWO}", f"Title {ONE} {TWO}"),
    "unclosed hidden paragraph": (f"<article><p hidden>Not shown<p>{ONE}<p>{TWO}</article>", f"{ONE} {TWO}"),
    "long sidebar": (f"<div class=content><h1>Title</h1><p>{ONE}</p></div><div class=sidebar><p>{TWO}</p><p>{ONE}</p><p>{TWO}</p></div>", f"Title {ONE}"),
    "long footer": (f"<div><h1>Title</h1><p>{TWO}</p></div><div id=footer><p>{ONE}</p><p>{ONE}</p></div>", f"Title {TWO}"),
    "long advert": (f"<div class=promo><p>{ONE}</p><p>{ONE}</p></div><h1>Title</h1><p>{TWO}</p>", f"Title {TWO}"),
    "named sidebar beside the text": (f"<p>{ONE}</p><p>{TWO}</p><div class=sidebar-right><p>{ONE}</p><p>{TWO}</p><p>{TWO}</p></div>", f"{ONE} {TWO}"),
    "everything in a form": (f"<form id=page>{NAV}<h2>Title</h2><p>{ONE}</p><p>{TWO}</p></form>", f"Title {ONE} {TWO}"),
    "contact form": (f"<h1>Title</h1><p>{ONE}</p><form><p>{words(30, 'ask')}</p><input><button>Send</button></form>", f"Title {ONE}"),
    "widget around the posts": (f"<div class='widget blog'><h2>Title</h2><p>{ONE}</p><p>{TWO}</p></div>", f"Title {ONE} {TWO}"),
    "table layout with open cells": (f"<table><tr><td class=menu>{NAV}<td><h1>Title</h1><p>{ONE}<p>{TWO}<tr><td class=footer>{words(12, 'f')}</table>", f"Title {ONE} {TWO}"),
    "list items with open tags": (f"<h1>Steps</h1><p>{ONE}</p><ul><li>{words(9, 'a')}<li class=ad>{ONE}<li>{words(11, 'b')}</ul><p>{TWO}</p>", f"Steps {ONE} {words(9, 'a')} {words(11, 'b')} {TWO}"),
    "stray end tags": (f"<main><p>{ONE}</b></p></i><div>{TWO}</a></div></main><p>{ONE}</p>", f"{ONE} {TWO}"),
    "comments longer than the article": (f"<article><h1>Title</h1><p>{TWO}</p></article><section id=comments-area><p>{ONE}</p><p>{ONE}</p></section>", f"Title {TWO}"),
    "short lines within an article": (f"<header><p>{TWO}</p></header><article><header><h1>T</h1></header><p>So.</p><p>No.</p><p>{ONE}</p></article>", f"T So. No. {ONE}"),
    "notice within an article": (f"<article><p>{ONE}</p><div class=newsletter><p>{TWO}</p></div><p>{TWO} &amp;&#33;</p></article>", f"{ONE} {TWO} &!"),
    "only links": (f"{NAV}{LINKS}", ""),
    "only a frame": (f"<div class=sidebar><p>{ONE}</p></div>", ""),
    "text alone": (ONE, ONE),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts_give_their_text(layout):
    html, text = LAYOUTS[layout]
    assert pages.main_text(html, pages.learn()) == text


def test_words_and_links_decide_without_an_article_element():
    def used(tree):
        return {tree.feature} | used(tree.low) | used(tree.high) if isinstance(tree, pages.Split) else set()

    assert used(pages.learn()) >= {0, 1, 2}


@pytest.mark.parametrize("n", [6, 10, 16, 19, 23, 30, 60, 200])
@pytest.mark.parametrize("after", [1, 3, 8, 15])
def test_paragraphs_of_any_length_stay_before_links(n, after):
    html = f"<h1>A title</h1><p>{ONE}</p><p>{words(n, 'x')}</p><p><a href=/>{words(after, 'l')}</a></p>"
    assert pages.main_text(html, pages.learn()) == f"A title {ONE} {words(n, 'x')}"


@pytest.mark.parametrize("n", [19, 30, 60, 200])
@pytest.mark.parametrize("before", [1, 3, 5, 8, 15])
def test_paragraphs_stay_after_links(n, before):
    html = f"<h2><a href=/>{words(before, 'l')}</a></h2><p>{words(n, 'x')}</p><p>{ONE}</p>"
    assert pages.main_text(html, pages.learn()) == f"{words(n, 'x')} {ONE}"
