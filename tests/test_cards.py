"""The card parser on small hand-written pages (the markup is made up for the tests)."""

from __future__ import annotations

from tariffscope.functions.cards import extract_cards


def _card(inner: str, cls: str = "core", article: str = "prd", attrs: str = 'href="/p/1"') -> str:
    return f'<article class="{article}"><a class="{cls}" {attrs}>{inner}</a></article>'


def test_basic_card_fields():
    html = _card(
        '<div class="name"> Phone <b>X</b> </div><div class="prc">2,099.00 Dhs</div>',
        attrs='href="/p/1" data-ga4-item_brand="Acme &amp; Co" data-ga4-item_name="Phone X"',
    )
    (card,) = extract_cards(html)
    assert card["href"] == "/p/1"
    assert card["brand_attr"] == "Acme & Co"
    assert card["name_attr"] == "Phone X"
    assert card["name_text"] == "PhoneX"
    assert card["price_text"] == "2,099.00 Dhs"


def test_extra_class_tokens_match_and_deeper_links_do_not():
    matched = _card("<div class='prc'>1 DH</div>", cls="core big", article="prd _fb col")
    nested = '<article class="prd"><div><a class="core" href="/p/2"></a></div></article>'
    cards = extract_cards(matched + nested)
    assert len(cards) == 1 and cards[0]["price_text"] == "1 DH"


def test_missing_parts_and_repeats():
    no_href = _card('<div class="prc">5 DH</div>', attrs="")
    no_price = _card('<div class="name">A</div>')
    cards = extract_cards(no_href + no_price + no_price)
    assert [c["href"] for c in cards] == [None, "/p/1", "/p/1"]
    assert cards[0]["price_text"] == "5 DH"
    assert cards[1]["price_text"] is None and cards[1]["name_text"] == "A"


def test_first_div_wins_and_void_tags():
    html = _card('<img src="x.jpg"><div class="name">First</div><div class="name">Second</div><br>')
    (card,) = extract_cards(html)
    assert card["name_text"] == "First"


def test_empty_or_broken_pages():
    assert extract_cards(None) == []
    assert extract_cards("") == []
    assert extract_cards("<html><body><h1>Erreur 500</h1></body></html>") == []
    assert len(extract_cards(_card('<div class="prc">1 DH</div>')[:-10])) == 1


def test_price_inside_the_name_is_the_first_price():
    html = (
        '<article class="prd"><a class="core" href="/x"><div class="name">Phone <div class="prc">10 Dhs</div></div>'
        '<div class="prc">20 Dhs</div></a></article>'
    )
    (card,) = extract_cards(html)
    assert (card["name_text"], card["price_text"]) == ("Phone10 Dhs", "10 Dhs")
