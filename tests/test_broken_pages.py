"""Pages with inner tags, missing end tags, broken links or a sudden end. All are made up for the tests."""

from motorframe.operators.html import read_page


def test_cells_keep_text_across_inner_tags():
    page = read_page(
        '<table class="specs"><tr><th><b>Make</b></th><td><a href="/f">Ford</a></td></tr>'
        "<tr><th>Engine<td>2.0 <b>L</b> V6</td><tr><th>Body<td>Coupé <b>new</b> shape<tr><th>Seats</th><td>5</td></tr></table>"
        '<ul class="equipment"><li class="on"><i></i> Air Conditioning</li><li class="on">Roof <b>rails</b><li class="off">4WD</ul>'
        '<ul class="spec-labels"><li><span>Fuel</span></li></ul><ul class="spec-values"><li>Pet<i>rol</i></li></ul></html>',
        None,
    )
    assert [tuple(row.values()) for row in page["spec_rows"]] == [("Make", "Ford"), ("Engine", "2.0 L V6"), ("Body", "Coupé"), ("Seats", "5")]
    assert page["equipment"] == ["Air Conditioning", "Roof rails"]
    assert (page["spec_labels"], page["spec_values"]) == (["Fuel"], ["Petrol"])


def test_a_malformed_link_leaves_the_others():
    page = read_page(
        '<a class="listing-link" href="http://[bad">a</a><a class="listing-link" href="/b">b</a><![odd[ x ]]>'
        '<nav class="pager"><a href="?p=1">1</a><a class="next" href="?p=2">Next</a></nav>',
        "https://site.example.com/list",
    )
    assert [link["url"] for link in page["links"]] == [None, "https://site.example.com/b"]
    assert page["pager_next"] == "https://site.example.com/list?p=2" and page["pager_labels"] == ["1", "Next"]


def test_a_page_cut_off_inside_an_element_keeps_its_text():
    page = read_page('<div class="description">Nice car.\nMileage: 45,000 mi\nFuel: Petrol<sp', None)
    assert page["description"] == "Nice car.\nMileage: 45,000 mi\nFuel: Petrol"


def test_lists_and_tables_inside_a_cell_are_its_text():
    page = read_page(
        '<table class="specs"><tr><th>Audio</th><td>Radio <ul><li>AM</li></ul> and more</td></tr>'
        "<tr><th>Size</th><td>L <table><tr><th>x</th><td>y</td></tr></table> W</td></tr><tr><th>Seats</th><td>5</table>"
        '<ul class="equipment"><li class="on">Seats: <ul><li class="on">heated</li></ul> front</li><li class="on">Roof</ul></html>',
        None,
    )
    assert [tuple(row.values()) for row in page["spec_rows"]] == [("Audio", "Radio AM and more"), ("Size", "L xy W"), ("Seats", "5")]
    assert page["equipment"] == ["Seats: heated front", "Roof"]


def test_cards_pair_a_link_with_its_own_price():
    page = read_page(
        '<div class="card"><a class="listing-link" href="">A</a><span class="card-price">1</span></div>'
        '<div class="card"><a class="listing-link" href="/b">B &amp; <b>co</b></a></div>'
        '<div class="card wide"><div><span class="card-price"> 3 &euro;</span></div><a class="listing-link" href="/c"> </a></div>'
        '<a class="listing-link" href="/d">D</a><section class="card"><a class="listing-link" href="/e">E<span class="card-price">5',
        "https://site.example.com/",
    )
    assert [(link["url"][-1], link.get("title"), link.get("price_text")) for link in page["links"]] == [
        ("b", "B & co", None), ("c", None, "3 €"), ("d", "D", None), ("e", None, None),
    ]


def test_marks_in_attributes_and_boxes():
    page = read_page(
        '<i class="spec-label" title="Make &quot;x&quot;"></i><i class="spec-value" title="A&amp;B"></i><i class="spec-value" title="lost"></i>'
        '<label><input type="checkbox" checked>Roof <b>rails</b></label><label><input type="checkbox">Radio</label>'
        '<label for="q">Alarm</label><input id="q" type="checkbox" checked=""><input type="checkbox" checked>',
        None,
    )
    assert page["marked_rows"] == [{"label": 'Make "x"', "value": "A&B"}]
    assert page["ticked"] == ["Roof rails", "Alarm"]
