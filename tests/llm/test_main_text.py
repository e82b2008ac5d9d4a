"""Articles are planted in made-up layouts and must come out exactly, without what surrounds them."""

import random

from eventmart.llm import main_text

SCHEMA = "page_id bigint, url string, html string, host string"


def test_article_is_found_in_every_layout(spark):
    draw = random.Random(8)
    say = lambda n: " ".join(draw.choice(["ab", "cde", "é", "fgh."]) for _ in range(n))
    layouts = [
        "<body><nav><a href=x>{noise}</a></nav><article><h1>{0}</h1><p>{1}<p>{2}</article><aside>{noise}</aside>",
        '<div id=top class="site-header">{noise}</div><div class="post-{id} body"><h1>{0}</h1><p>{1}</p>\n<p>{2}</p><div class=comments>{noise}</div></div><div class=footer>{noise}',
        "<main><section class=text><h2>{0}</h2><ul><li>{1}<li>{2}</ul></section><form>{noise}<input></form><div class='cookie-notice'>{noise}</div></main>",
    ]
    rows, expected = [], {}
    for i in range(90):
        parts = [say(draw.randrange(2, 8)), say(draw.randrange(3, 60)), say(draw.randrange(1, 60))]
        shown = [parts[0] + " &amp; &lt;b&gt;", parts[1].replace(" ", " \n\t<i>", 1) + "<!-- x -->", parts[2] + "<br><script>var a='</p>'</script>"]
        html = "<html><head><title>t</title><style>p{}</style></head>" + layouts[i % 3].format(*shown, noise=say(12), id=i)
        rows.append((i, f"https://Site{i % 3}.example/{i}", html, "x"))
        expected[i] = "\n".join([parts[0] + " & <b>", parts[1], parts[2]])
    rows += [(100, None, None, None), (101, "nonsense", "", None), (102, "http://a.example", "<p>only text", None), (102, "http://a.example", "<p>only text", None), (103, "http://b.example", "<div>" * 3000 + "deep", None)]
    found = [(r.page_id, r.text) for r in main_text.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(found) == len(rows)
    expected |= {100: "", 101: "", 102: "only text", 103: "deep"}
    assert {i: text for i, text in found} == expected


def test_wrappers_named_after_furniture_keep_their_article(spark):
    wrappers = ['<div class="content-sidebar-wrap">', '<div class="site has-sidebar">', '<article class="post comments-open">']
    page = "{}<p>The article of page {} is told here at length.</p><div class=sidebar>Other news</div>"
    rows = [(i, f"http://s{i % 3}.example/{i}", page.format(wrappers[i % 3], i), None) for i in range(9)]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: f"The article of page {i} is told here at length." for i in range(9)}


def test_article_in_several_containers_is_whole(spark):
    page = "<div class=links><a href=x>Read another page of this site</a></div><article><h1>Title {0}</h1><p>Lead</p><div class=body>{1}</div><div class=more>Rest {0}</div></article>"
    rows = [(i, f"http://s.example/{i}", page.format(i, "long text " * 30), None) for i in range(4)]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: f"Title {i}\nLead\n{('long text ' * 30).strip()}\nRest {i}" for i in range(4)}


def test_forms_headers_and_words_in_a_sentence_stay(spark):
    text = "The article of page {0} is told here at length, in several words."
    menu = "<header class=top><h2>My site</h2><a href=x>Home</a></header>"
    layouts = {
        f"<body><form action=x>{menu}<div class=text><p>{text}</p></div><footer>Imprint</footer></form>": text,
        f'<body>{menu}<div class=text><h1 class="page-header">Title {{0}}</h1><p>{text}</p></div>': "Title {0}\n" + text,
        f"<body>{menu}<article><header class='entry-header'><h1>Title {{0}}</h1></header><p>{text}</p><form>Your comment</form></article>": "Title {0}\n" + text,
        f'<body>{menu}<article><p>The <span class="share">12 percent</span> share fell. {text}</p><span class="share">Tell others</span></article>': "The 12 percent share fell. " + text,
    }
    rows = [(10 * i + j, f"http://s{i}.example/{j}", page.format(j), None) for i, page in enumerate(layouts) for j in range(3)]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {10 * i + j: text.format(j) for i, text in enumerate(layouts.values()) for j in range(3)}


def test_one_long_page_does_not_outvote_its_host(spark):
    menu = f"<div class=links><a href=x>{'Another page of this site. ' * 12}</a></div>"
    page = menu + "<div class=story><p>The article of page {} is told here.</p></div><div class=box>Short line</div>"
    rows = [(i, f"http://s.example/{i}", page.format(i), None) for i in range(5)]
    rows.append((9, "http://s.example/9", menu + "<div class=story><p>Few words</p></div><div class=box>" + "very long " * 5000 + "</div>", None))
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: f"The article of page {i} is told here." for i in range(5)} | {9: "Few words"}


def test_empty_table(spark):
    assert main_text.extract_main_text(spark.createDataFrame([], SCHEMA)).collect() == []
