import random

from touchcredit.llm.main_text import blocks, extract_text, fit, labelled_pages, set_anew, train

PAGE = "page_id long, html string, text string"
# Made-up articles of plain sentences.
WORDS = "river stone light morning old house garden road people water small window night long story".split()


def article(rng):
    return [" ".join(rng.choices(WORDS, k=rng.randint(4, 9)))] + [
        " ".join(rng.choices(WORDS, k=rng.randint(3, 60))).capitalize() + "." for _ in range(rng.randint(3, 12))]


def marked(texts):
    return ("<nav><a href=/>home</a></nav><article><h1>" + "</h1><p>".join(texts[:2]) + "</p><p>" + "</p><p>".join(texts[2:])
            + "</p></article><footer>&copy; us</footer>")


def test_blocks_of_untidy_markup():
    page = blocks("<title>no</title><script>var t='</p>';</script><p><b>One &amp;\n two<br>three<p>four</p><!-- x --><li>five<li>six")
    assert [b.text for b in page] == ["One & two three", "four", "five", "six"]
    head = "<html><head><meta charset=utf-8><title>no</title><noscript><img src=x>no</noscript> <style>p {}</style>\n"
    for start in ("<body>", "</head><body>", "", "</head>"):
        page = blocks(f"{head}{start}<article><h1>One</h1><p>two</article>three")
        assert [(b.text, "<article>" in b.around, "<head>" in b.around) for b in page] == [
            ("One", True, False), ("two", True, False), ("three", False, False)]
    assert [b.text for b in blocks(f"{head}One<p>two")] == ["One", "two"]


def test_accuracy_on_held_out_layouts():
    rng = random.Random(1)
    model = fit(labelled_pages([marked(article(rng)) for _ in range(80)]), steps=150)
    right = total = 0
    for _ in range(100):
        html, labels = set_anew(article(rng), rng)
        found = model.label(blocks(html))
        right, total = right + sum(a == b for a, b in zip(found, labels)), total + len(labels)
    assert right / total > 0.97


def test_articles_come_out_whole(spark):
    rng = random.Random(2)
    texts = [article(rng) for _ in range(60)]
    rows = [(i, marked(t), "x") for i, t in enumerate(texts)] + [(100, None, None), (100, None, None), (None, "", ""), (101, "<p", "")]
    pages = spark.createDataFrame(rows, PAGE)
    out = extract_text(pages, train(pages))
    assert out.columns == ["page_id", "text"] and out.count() == len(rows)
    got = {r.page_id: r.text for r in out.collect()}
    assert all(got[i] == "\n".join(t) for i, t in enumerate(texts)) and got[100] == got[None] == ""
    empty = spark.createDataFrame([], PAGE)
    assert extract_text(empty, train(empty)).count() == 0
