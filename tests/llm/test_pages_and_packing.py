"""Packing, archives, addresses and page texts on small made-up rows."""

import hashlib
import os

import numpy as np
import pytest

from parcelstat.llm.html_text import main_text
from parcelstat.llm.packing import best_fit, packed, token_pieces
from parcelstat.llm.url_filter import judged_addresses
from parcelstat.llm.warc import capture_index, captures, read_records, write_captures

RULES = [("block", "net/"), ("allow", "example.net/en/")]


def test_best_fit_takes_the_tightest_window():
    lengths = np.array(sorted(np.random.RandomState(3).randint(1, 100, 500), reverse=True))
    windows, offsets = best_fit(lengths, 100)
    room = {}
    for length, window, offset in zip(lengths, windows, offsets):  # the plain search over all open windows
        fitting = [r for r in room.values() if r >= length]
        assert room.get(window, 100) == (min(fitting) if fitting else 100) == 100 - offset
        room[window] = 100 - offset - length


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_packed_sequences_hold_every_token(spark):
    docs = spark.createDataFrame([(1, "word " * 5000), (2, None), (2, None), (3, "é <|endoftext|>")], "doc_id long, text string")
    rows = packed(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))).collect()
    assert sum(r.length for r in rows if r.doc_id == 1) == next(r.doc_tokens for r in rows if r.doc_id == 1)
    assert [r.ids for r in rows if r.doc_id == 2] == [[1], [1]]
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 2048


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_ids_equal_those_of_the_files_own_library(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made-up texts with end marks in odd places.
    texts = ["é <|endoftext|>", "<|endoftext|><|endoftext|>", "one  <|endoftext|>  two\n\n<|endoftext|>'s", "<|endoftext|", "no mark, 12 words"]
    texts += [before + space * 10_001 + after for before in ("", "word") for space in (" ", "\n", " \t") for after in ("", "next", "<|endoftext|>", "\x1c", "\n.")]
    own = Tokenizer.from_file(file)
    found = {r.doc_id: r.ids for r in token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file, window=1 << 20).collect()}
    assert found == {i: [*own.encode(text, add_special_tokens=False).ids, 1] for i, text in enumerate(texts)}
    assert found[1] == [50256, 50256, 1]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
@pytest.mark.parametrize("after", ["", "word"])
def test_millions_of_spaces(spark, after):
    docs = spark.createDataFrame([(1, " " * 2_000_000 + after)], "doc_id long, text string")
    assert token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=False).first().doc_tokens > 1


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é\r\n\r\nWARC/1.1\r\n\r\n</p>" * 60
    pages = spark.createDataFrame([(1, "http://a.b/c d", long), (2, None, long), (3, "http://a.b", None), (None, "x", "y\n")], "page_id long, url string, html string")
    write_captures(pages, str(tmp_path / "warc"))
    whole = captures(read_records(spark, str(tmp_path / "warc")))
    assert {bytes(r.response.payload).decode() for r in whole.collect() if r.response.type == "response"} == {long, "", "y\n"}
    found = {r.page_id: r for r in capture_index(whole).collect()}
    assert (found[1].record_type, found[1].refers_to, found[2].record_type) == ("revisit", 2, "response")
    assert found[1].payload_bytes == len(long.encode()) and found[1].payload_digest == hashlib.sha1(long.encode()).hexdigest()


def test_listed_rules(spark):
    urls = {1: "HTTP://WWW.Example.NET/en/1?x", 2: "http://a.net/q#x", 3: "http://bnet/x", 4: None, 5: "no address", 6: "http://a.net"}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    found = {r.page_id: tuple(r)[1:] for r in judged_addresses(pages, RULES).collect()}
    assert found[1] == ("www.example.net", "/en/1", "example.net/en/", "allow")
    assert found[2] == ("a.net", "/q", "net/", "block")
    assert found[3][2] is None and found[4] == found[5] == ("", "", None, "allow") and found[6] == ("a.net", "", None, "allow")


def test_mined_rules_decide_addresses_outside_the_list(spark):
    """Two listed rules block "ads"; what only one of them says isn't spread to other addresses."""
    listed = [f"http://a{i}.{rest}/{i}" for i in range(9) for rest in ("net/ads", "com/ads", "com/news")]
    open_ones = {100: "http://b.org/ads/1", 101: "http://b.org/news/1", 102: "http://a1.com/other"} | {i: f"http://c{i}.org/ads/x" for i in range(200, 260)}
    pages = spark.createDataFrame([*enumerate(listed), *open_ones.items()], "page_id long, url string")
    found = {r.page_id: r.verdict for r in judged_addresses(pages, [("block", "net/"), ("block", "com/ads/"), ("allow", "com/news/")]).collect()}
    assert {i: found[i] for i in open_ones} == dict.fromkeys(open_ones, "block") | {101: "allow", 102: "allow"}


def test_long_blocked_address(spark):
    """Each subset of a long address is a combination; those that say the same are mined once."""
    words = "/".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(40))
    urls = [f"http://a{i}.org/news/{i}" for i in range(50)] + [f"http://b.net/{words}", f"http://b.com/ads/{words}", f"http://b.info/{words}"]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    found = {r.page_id: r.verdict for r in judged_addresses(pages, [("block", "net/"), ("block", "com/ads/"), ("allow", "org/")]).collect()}
    assert [found[i] for i in (0, 50, 51, 52)] == ["allow", "block", "block", "block"]
    assert judged_addresses(pages.limit(0), RULES).count() == 0


def test_main_text():
    page = ("<html><head><title>t</title></head><body><nav><a>Home</a></nav><article><h1>Head &amp; line</h1><p>First, long   text.<br>More."
            "<p>Second.</p><div class='comments'><p>Nice!</p></div></article><footer>End</footer><script>var a='</p>'</script>")
    assert main_text(page) == "Head & line\nFirst, long text. More.\nSecond."
    assert main_text(None) == main_text("") == main_text("<nav>Menu</nav>") == ""


@pytest.mark.parametrize("wrapper", ["layout with-sidebar", "content-sidebar-wrap", "elementor-widget"])
def test_main_text_inside_named_layout(wrapper):
    text = "A long line of text, with more in it. " * 5
    side = "<div class='sidebar'><p>Other pages</p></div>"
    for body in (f"<article><p>{text}</p></article>", f"<p>{text}</p>"):
        assert main_text(f"<html><body><div class='{wrapper}'>{body}{side}</div></body></html>") == text.strip()
    parts = "".join(f"<div class='{wrapper}'><p>{text}</p></div>" for _ in range(4))
    assert main_text(f"<html><body>{parts}{side}</body></html>") == "\n".join([text.strip()] * 4)
    talk = f"<div id='comments'><article><p>{text * 3}</p></article></div>"
    assert main_text(f"<html><body><article><p>{text}</p></article>{talk}</body></html>") == text.strip()


def test_main_text_of_awkward_pages():
    """A stray quote, parts of an article with doubtful names, long comments and the teaser of another story."""
    text = "A long line of text, with more in it. " * 5
    article = lambda inner: f"<html><body><article><p>{text}</p>{inner}</article></body></html>"
    assert main_text(article('<p class=x">Said "so".</p><p title=">">Last.</p>')) == f'{text.strip()}\nSaid "so".\nLast.'
    for name in ("related-work", "search"):
        assert main_text(article(f"<section class='{name}'><h2>More</h2><p>{text}</p></section>")) == f"{text.strip()}\nMore\n{text.strip()}"
        assert main_text(article(f"<div class='{name}'><p>Home</p><p>Garden</p><p>Tools</p></div>")) == text.strip()
    comments = f"<div class='comments'>{f'<p>{text}</p>' * 5}</div>"
    assert main_text(f"<html><body><p>{text}</p>{comments}</body></html>") == text.strip()
    teaser = "<article><h2>Other news</h2><p>Something else happened, too.</p></article>"
    for body in (f"<article><p>{text}</p></article>{teaser}", f"{teaser}<main><article><p>{text}</p></article>{teaser}</main>"):
        assert main_text(f"<html><body>{body}</body></html>") == text.strip()


@pytest.mark.parametrize("tag", ["blockquote", "section", "ul"])
def test_main_text_outside_the_longest_block(tag):
    lines = [f"Paragraph {i} says something, and then more of it." for i in range(4)]
    long = "The longest text of the page, by far. " * 8
    inner = "li" if tag == "ul" else "p"
    page = f"<html><body>{''.join(f'<p>{line}</p>' for line in lines)}<{tag}><{inner}>{long}</{inner}></{tag}><p>The end, at last.</p></body></html>"
    assert main_text(page) == "\n".join([*lines, long.strip(), "The end, at last."])
