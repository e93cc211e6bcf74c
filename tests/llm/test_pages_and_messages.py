"""Page extraction and quotation linking on small inputs made up for the tests."""

from __future__ import annotations

import random

import pytest

from trilha.llm import pages, quotations


def page(i: int) -> str:
    return (f"<html><head><title>t{i}</title><style>p{{}}</style></head><body><nav><a href=/x>menu {i}</a></nav>"
            f"<div class='ad'>buy {i}</div><div><p>Welcome to our site<p>Story&nbsp;{i} &amp; <b>more</b>  text"
            f"<br>next</p><script>var a='<p>no</p>'</script><p>End {i}</div><footer>{i}</footer>")


def test_templates_and_marked_regions_are_left_out(spark):
    rows = [(i, f"http://one.example/{i}", page(i)) for i in range(12)]
    rows += [(20, "http://two.example/", "<article><header><h1>T</h1></header><p>a < b</article><p>after"), (21, None, None),
             (22, "http://two.example/2", ""), (20, "http://two.example/", "<p>same id")]
    got = {(r["page_id"], r["text"]) for r in pages.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {(i, f"Story {i} & more text next\nEnd {i}") for i in range(12)}
    assert got == want | {(20, "T\na < b"), (21, ""), (22, ""), (20, "same id")}


def test_each_layout_of_a_host_has_a_template(spark):
    # pages made up for the test; their notices stand in plain elements
    story = "<body><div class='top'><p>Read our terms</div><div class='story'><p>Story {0}<p>More {0}</div><div><p>All rights reserved</div>"
    home = "<body><div class='top'><p>Choose a topic</div><table class='list'><tr><td>Topic {0}</table><div><p>Made with care</div>"
    rows = [(i, f"http://one.example/{i}", (story if i < 3 else home).format(i)) for i in range(5)]
    rows += [(9, "http://two.example/a", "<p>Same"), (10, "http://two.example/b", "<p>Same")]
    got = {r["page_id"]: r["text"] for r in pages.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i}\nMore {i}" if i < 3 else f"Topic {i}" for i in range(5)} | {9: "Same", 10: "Same"}


def test_names_of_wrappers_do_not_hide_articles():
    for source in ('<body class="has-sidebar"><p>Story', '<div class="layout no-sidebar"><p>Story</div>',
                   '<article class="post comments-open"><p>Story</article>', '<body class="search"><p>Story',
                   '<div class="widget"><p class="ad">buy</p><article class="share">Story</article></div>',
                   '<form><nav>menu</nav><main>Story</main></form>', '<p>Story</p><div class="wide sidebar">links</div>'):
        assert pages.main_text(pages.parse(source), set()) == "Story", source
    teaser = pages.parse("<div><p>Story</div><aside><article>Next</article></aside>")
    assert pages.main_text(teaser, set()) == "Story\nNext"


def aligned_texts(a, b):
    a, b = pages.parse(a), pages.parse(b)
    return {a.texts[i][0]: b.texts[j][0] for i, j in pages.Matcher().align(a, b).items()}


def test_trees_align_in_order():
    assert aligned_texts("<div><h1>x</h1><p>1</p><p>2</p></div>", "<div><p>one</p><ul><li>q</ul><p>two</p></div>") == {"1": "one", "2": "two"}


def match_size(a, b):
    """Simple tree matching as defined, for trees of (tag, children)."""
    if a[0] != b[0]:
        return 0
    best = [[0] * (len(b[1]) + 1) for _ in range(len(a[1]) + 1)]
    for i, x in enumerate(a[1], 1):
        for j, y in enumerate(b[1], 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + match_size(x, y))
    return 1 + best[-1][-1]


@pytest.mark.parametrize("cells", [1, 6, pages.MATCH_CELLS])
def test_matches_are_the_largest(monkeypatch, cells):
    monkeypatch.setattr(pages, "MATCH_CELLS", cells)  # long lists are matched in parts
    rng = random.Random(cells)

    def tree(depth):
        return rng.choice(["div", "ul", "section"]), [tree(depth - 1) for _ in range(rng.randrange(5) if depth else 0)]

    def page_of(node):
        return f"<{node[0]}>" + "".join(map(page_of, node[1])) + f"</{node[0]}>"

    matcher = pages.Matcher()
    for _ in range(150):
        trees = [("", [tree(2) for _ in range(rng.randrange(1, 6))]) for _ in range(2)]
        a, b = (matcher.shapes(pages.parse("".join(map(page_of, t[1])))) for t in trees)
        if a[0] != b[0]:
            matcher._compare(a[0], b[0])
        assert matcher._match_size(a[0], b[0]) == match_size(*trees)


def test_large_and_broken_pages_take_little_time():
    deep = "<div>" * 1200 + "Story" + "</div>" * 1200
    assert aligned_texts(deep, deep.replace("Story", "Other")) == {"Story": "Other"}
    assert aligned_texts(deep, "<div>" * 3000 + "Other") == {}
    long = [f"<p>{i}</p>" + "<ul><li>x</ul>" * (i % 7 == k) for k in (0, 3) for i in range(20_000)]
    assert len(aligned_texts("".join(long[:20_000]), "<h1>top</h1>" + "".join(long[20_000:]))) > 10_000
    for source in ("<a " * 50_000, "<a href=\"" * 50_000, "<p class='" * 50_000 + ">", "</b></i>" * 50_000, "<!-- " * 50_000):
        pages.parse(source)


def test_odd_quotes_leave_no_markup():
    for source in ('<p title="5" tall">Story', "<p title='>'>Story", '<p title = "a>b" class=x>Story', '<p title="open>Story</p>',
                   "<p title=it's>Story", "<p =>Story"):
        assert pages.main_text(pages.parse(source), set()) == "Story", source


def test_articles_keep_an_opening_that_they_share(spark):
    rows = [(i, f"http://one.example/{i}", f"<div>All news</div><article><p>As told before<p>Story {i}</article>") for i in range(4)]
    got = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {(r["page_id"], r["text"]) for r in got} == {(i, f"As told before\nStory {i}") for i in range(4)}


def test_replies_are_ordered_and_free_of_quotes(spark):
    rows = [("f", 5, "ann", "Hello  there\nall"), ("f", 3, "bob", "> hello there\n> all\nHi"),
            ("f", 9, "ann", ">> Hello there\n>> all\n> Hi\nHow are you?"), ("f", 9, "ann", ">> Hello there\n>> all\n> Hi\nHow are you?"),
            ("f", 1, "eve", "> lost message\nAnswer"), (None, None, None, None), ("g", 2, "joe", "Hello there\nall")]
    got = quotations.link_quotations(spark.createDataFrame(rows, "folder string, message_id long, author string, body string"))
    found = {(r["folder"], r["message_id"]): (r["depth"], r["parent_id"], r["text"]) for r in got.collect()}
    assert found == {("f", 5): (0, None, "Hello  there\nall"), ("f", 3): (1, 5, "Hi"), ("f", 9): (2, 3, "How are you?"),
                     ("f", 1): (1, None, "Answer"), (None, None): (0, None, ""), ("g", 2): (0, None, "Hello there\nall")}
    threads = {r["message_id"]: r["conversation"] for r in got.collect() if r["folder"] == "f"}
    assert threads[5] == threads[3] == threads[9] != threads[1]


def test_replies_that_quote_a_part_find_their_parent(spark):
    # messages made up for the test
    rows = [(1, "The pump leaks.\nIt is loud too.\n\nAny advice?"), (2, "> It is loud too.\nSince when?"),
            (3, "> Since when?\nSince May."), (4, ">> It is loud too.\n> Since when?\nThanks"), (5, "> The pump leaks.\nThanks"),
            (6, ">> The pump leaks.\n> Thanks\nWelcome"), (7, ">> Any advice?\n> a lost message\nTry oil."),
            (8, "Any advice?\nMy car is slow."), (9, "> Any advice?\n> My car is slow.\nSell it."),
            (10, "> pong\nping"), (11, "> ping\npong")]
    got = quotations.link_quotations(spark.createDataFrame([(None, i, "x", b) for i, b in rows],
                                                           "folder string, message_id long, author string, body string"))
    found = {r["message_id"]: r for r in got.collect()}
    parents = {i: r["parent_id"] for i, r in found.items()}
    assert {i: parents[i] for i in range(1, 7)} == {1: None, 2: 1, 3: 2, 4: 2, 5: 1, 6: 5}
    assert (parents[7], parents[8], parents[9]) == (None, None, 8)
    assert sorted([parents[10] or 0, parents[11] or 0]) in ([0, 10], [0, 11])
    assert [found[i]["depth"] for i in range(1, 7)] == [0, 1, 2, 2, 1, 2]
    assert len({found[i]["conversation"] for i in range(1, 7)}) == 1 and found[8]["conversation"] != found[1]["conversation"]


def test_conversations_that_begin_alike_stay_apart(spark):
    # messages made up for the test
    rows = [(1, "Hello"), (2, "Hello"), (3, ""), (4, None), (5, "> Hello\nHi Ann"), (6, "> lost\nYes"), (7, "> lost\nNo")]
    got = quotations.link_quotations(spark.createDataFrame([(None, i, "x", b) for i, b in rows],
                                                           "folder string, message_id long, author string, body string"))
    names = {r["message_id"]: r["conversation"] for r in got.collect()}
    assert len({names[i] for i in (1, 2, 3, 4, 6)}) == 5 and names[5] == names[1] and names[6] == names[7]
