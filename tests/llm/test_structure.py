"""Repeated words, damaged conversations and web pages. All texts and turns here are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from sensorflow.llm.conversations import repair_conversations
from sensorflow.llm.main_text import host_of, host_wrappers, main_text, matched_nodes
from sensorflow.llm.periodic_runs import periodic_runs, runs_of_texts
from tests.llm.plain_structure import cheapest_repair, repeated_runs
from tests.llm.samples import ODD, table, words


def looping_text(pick: random.Random) -> str:
    part = [f"w{pick.randrange(3)}" for _ in range(pick.randrange(30))]
    if part and pick.random() < 0.6:
        start = pick.randrange(len(part))
        period = pick.randint(1, max(1, (len(part) - start) // 4))
        part = [w if i < start else part[start + (i - start) % period] for i, w in enumerate(part)]
    return " ".join(part)


def test_runs_equal_plain_search():
    pick = random.Random(3)
    texts = [looping_text(pick) for _ in range(1500)]
    found = runs_of_texts(texts)["runs"]
    assert [[tuple(run.values()) for run in runs] for runs in found] == [repeated_runs(t) for t in texts]
    assert sum(map(bool, found)) > 300


def test_runs_of_odd_and_long_texts(spark):
    long = words(1, 3000) + " and so on" * 20_000 + " the end"
    rows = [*ODD, (20, "a b " * 4), (21, "no\tno\nno no  no no"), (21, "no\tno\nno no  no no"), (22, long)]
    found = periodic_runs(table(spark, rows), ["doc_id", "matches"]).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert by_id[20].collapsed == "a b" and [tuple(r) for r in by_id[20].runs] == [(0, 8, 2)]
    assert by_id[21].collapsed == "no" and by_id[1].collapsed == "" and by_id[1].runs == []
    assert [tuple(r) for r in by_id[22].runs] == [(3000, 60_000, 3)] and by_id[22].collapsed.endswith(" and so on the end")


def test_runs_of_no_documents(spark):
    assert periodic_runs(table(spark, [(1, "x")]).limit(0), ["doc_id"]).collect() == []


TURNS = "conv_id bigint, turn bigint, role string, text string, gaps string"


def damaged_turns(pick: random.Random, conversations: int) -> list[tuple]:
    rows = []
    for conv in range(conversations):
        for turn in range(pick.randrange(1, 12)):
            role = pick.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            text = pick.choice(["Hi.", "What?", "Yes!", "cut of", "", " \n", None, f"Number {turn}.", f"part {turn}"])
            rows += [(conv, pick.choice([turn, turn, turn + 1, None]), role, text, "x")] * pick.choice([1, 1, 1, 2])
    return rows


@pytest.mark.parametrize("piece_turns", [1, 3, 20_000])
def test_repairs_equal_plain_search(spark, piece_turns):
    rows = damaged_turns(random.Random(piece_turns), 150)
    turns = defaultdict(list)
    for conv, *turn, _ in rows:
        turns[conv].append(tuple(turn))
    found = repair_conversations(spark.createDataFrame(rows, TURNS).repartition(5), piece_turns).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {conv: cheapest_repair(t) for conv, t in turns.items()}


def test_a_long_conversation_is_repaired_in_pieces(spark):
    """One conversation holds most turns, with the same greeting again and again."""
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", "Hello." if i % 5 == 0 else f"Line {i}.", "") for i in range(3000)]
    rows += [(conv, 0, "user", "Hi.", "") for conv in range(2, 40)]
    found = {r[0]: tuple(r)[1:] for r in repair_conversations(spark.createDataFrame(rows, TURNS), 100).collect()}
    assert len(found) == 39 and found[1] == cheapest_repair([r[1:4] for r in rows[:3000]])
    assert found[2][-2] == "D"


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], TURNS)).collect() == []


def story(number: int, more: str = "") -> str:
    return (
        f'<title>x</title><div id=top>My site</div><div class=m><a href=1>One</a><a href=2>Two {number}</a></div>'
        f'<div class=story><h2>Title {number % 3}</h2><p>Story {number} is <b>long</b> enough\n to count.<p>The same end.'
        f'<div class=box>Join us!</div></div>{more}<div>Made by us</div>'
    )


PAGES = "page_id int, url string, html string, text string, wrapper string"


def test_main_text_of_pages_with_a_common_template(spark):
    rows = [(i, f"http://H.example/{i}", story(i), "", "") for i in range(12)]
    more = '<div class="comments"><p>nice</div><section><p>More &amp; more.</section>'
    rows += [(50, "http://h.example/50", story(50, more), None, None), (50, "http://h.example/50", story(50, more), None, None)]
    pages = spark.createDataFrame(rows, PAGES)
    found = main_text(pages, ["page_id", "text", "wrapper"])
    texts = {r.page_id: r.text for r in found.collect()}
    assert found.count() == 14 and texts[4] == "Title 1\n\nStory 4 is long enough to count.\n\nThe same end."
    assert texts[50] == "Title 2\n\nStory 50 is long enough to count.\n\nThe same end.\n\nMore & more."
    wrapper = host_wrappers(pages.withColumn("host", host_of(pages.url))).first()
    assert wrapper.wrapper == "html(div.top,div.m,div.story(h,p,div.box),div)".replace("(h,", "(h2,") and wrapper.template == [1, 2, 6, 7]


def test_main_text_of_odd_pages(spark):
    """Single pages, copies, no URL, no page, broken markup, and elements nested very deep."""
    copy = "<nav>A{0}</nav><article><h1>T</h1><p>The text.</p></article><footer>B{0}</footer>"
    cases = {
        "http://a.example/": ("<p>a<b>b<br>c<p>d &lt;e&gt;<aside>no</aside><script>'<p>no</p>'</script><!-- <p>no -->", "ab c\n\nd <e>"),
        "http://b.example/1": (copy.format(1), "T\n\nThe text."), "http://b.example/2": (copy.format(2), "T\n\nThe text."),
        None: (None, ""), "no url": ("", ""), "c": ("<div>" * 3000 + "deep", "deep"), "d": ("<p title='>'>x</p><foot", "x"),
        "http://e.example/": ("<table><tr><td>1<td>2<tr><td>3</table>", "1 2\n\n3"), "http://f.example/": ("word " * 100_000, ("word " * 100_000).strip()),
    }
    rows = [(i, url, html, None, None) for i, (url, (html, _)) in enumerate(cases.items())]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, PAGES), ["page_id"]).collect()}
    assert [found[i] for i in range(len(cases))] == [text for _, text in cases.values()]
    assert main_text(spark.createDataFrame([], PAGES), ["page_id"]).collect() == []


def test_matching_keeps_order_and_takes_the_most_pairs():
    assert matched_nodes("html(nav,div(p),div(h1,p))", "html(div(h1,p),footer)") == (0, -1, -1, -1, 1, 2, 3)
    assert matched_nodes("html", "html(p)") == (0,)
