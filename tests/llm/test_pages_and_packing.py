"""Main text, WARC records and token sequences, by exact comparison and round trips."""

import gzip
import os
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import sequence_packing, template_extraction, warc_derivatives


def page(title, *paragraphs, extra=""):
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    return (
        f"<!doctype html><html><head><title>{title}</title><style>p>a{{}}</style></head><body><header>Site</header><nav><ul><li>Home<li>About</ul></nav>"
        f"<div class='cookie-notice'>We use cookies</div><div id=main><article><h1>{title}</h1>{body}{extra}</article><section class=\"comments\"><p>First!</p></section></div>"
        "<aside>More</aside><form>Search</form><script>if (a<b) '</p>'</script><footer>&copy; Site</footer></body></html>"
    )


def test_articles_without_what_surrounds_them(spark):
    rows = [(i, f"https://one.example.com/{i}", page(f"Title {i}", f"Text  {i} &amp; <b>bold</b>\n words", f"Second &#233; {i}"), 1) for i in range(8)]
    rows += [
        (20, "https://one.example.com/x", page("Odd", "a &lt; b", extra="<div class=ad>Buy</div><p>tail"), 1), (21, "https://two.example.com/", "<p>Only this<br>and that", 1),
        (22, None, None, 1), (23, "https://one.example.com/y", "", 1), (24, "no address", "plain text", 1), (0, "https://one.example.com/0", rows[0][2], 1),
    ]
    found = template_extraction.extract_articles(spark.createDataFrame(rows, "page_id bigint, url string, html string, host int")).collect()
    assert len(found) == len(rows)
    texts = {r.page_id: r.text for r in found}
    for i in range(8):
        assert texts[i] == f"Title {i}\nText {i} & bold words\nSecond é {i}"
    assert texts[20] == "Odd\na < b\ntail"
    assert (texts[21], texts[22], texts[23], texts[24]) == ("Only this\nand that", "", "", "plain text")
    assert all(r.n_chars == len(r.text) for r in found)


def test_an_article_in_several_areas_stays_whole(spark):
    parts = lambda i: (f"Headline {i}", f"Lead {i}", f"Body {i} " + "long text " * 40 + "end", f"Closing {i}")
    inner = "<h1>{}</h1><div class=lead><p>{}</p></div><div class=body><p>{}</p></div><section><p>{}</p></section>"
    rows = [(i, "https://one.example.com/", page("", extra=inner.format(*parts(i)))) for i in range(6)]
    rows += [(10 + i, "https://two.example.com/", f"<p>Before {i}</p><article><p>{'inside ' * 40}{i}</p></article>") for i in range(6)]
    found = {r.page_id: r for r in template_extraction.extract_articles(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    for i in range(6):
        assert found[i].text == "\n".join(parts(i)) and found[i].slot.endswith(">article")
        assert found[10 + i].text == f"Before {i}\n{'inside ' * 40}{i}"


def test_templates_without_telling_names(spark):
    """Menus and footers are known by their repetition alone, and two pages of the host are copies of each other."""
    menu, foot = "<div class=c1><a href=/>Home</a><div>Products</div><div>Jobs</div></div>", "<div class=c3><p>All rights reserved</p></div>"
    story = lambda i: f"<div class=c2><p>Story {i} begins</p><div class=x><p>Products</p></div><p>and ends {i}</p></div>"
    rows = [(i, "https://one.example.com/", f"<html><head><title>T</title><body>{menu}{story(min(i, 8))}{foot}") for i in range(10)]
    rows += [(20 + i, "https://two.example.com/", f"{menu}{story(i)}{foot}") for i in range(2)]
    found = {r.page_id: r for r in template_extraction.extract_articles(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    for i in range(10):
        # "Products" in the story has another path than in the menu, but is on every page, as a heading of a template is.
        assert found[i].text == f"Story {min(i, 8)} begins\nand ends {min(i, 8)}"
    assert found[20].text == "Home\nProducts\nJobs\nStory 0 begins\nProducts\nand ends 0\nAll rights reserved"


def test_nothing_inside_an_article_is_lost_to_its_name(spark):
    inner = "<p>One</p><div class='elementor-widget'><p>Two</p></div><section id=related-work><p>Three</p></section><div class=widget>Four</div><div class='ad big'>Buy</div>"
    rows = [(i, "https://one.example.com/", f"<html><head><meta charset=utf-8><title>T</title><article>{inner}</article>") for i in range(6)]
    found = template_extraction.extract_articles(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.text for r in found} == {"One\nTwo\nThree\nFour"}
    assert template_extraction.extract_articles(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_text_of_chunked_and_compressed_bodies(spark):
    """The responses are made up for the test."""
    html = "<html><body><p>Grüße aus dem Archiv</p></body></html>".encode() * 3
    raw = zlib.compressobj(wbits=-15)
    packed = {"gzip": gzip.compress(html[:50]) + gzip.compress(html[50:]), "deflate": zlib.compress(html), "Deflate": raw.compress(html) + raw.flush()}
    chunked = lambda data: b"".join(b"%x;a=b\r\n%s\r\n" % (len(data[i : i + 40]), data[i : i + 40]) for i in range(0, len(data), 40)) + b"0\r\n\r\n"
    bodies = [("", html), ("Content-Encoding: gzip\r\n", html), ("Transfer-Encoding: chunked\r\n", html), ("Content-Encoding: br\r\n", b"\x8b\x05\x80binary")]
    bodies += [(f"Content-Encoding: {name}\r\n", data) for name, data in packed.items()]
    bodies += [(f"Transfer-Encoding: chunked\r\nContent-Encoding: {name}\r\n", chunked(data)) for name, data in packed.items()] + [("Transfer-Encoding: chunked\r\n", chunked(html))]
    rows = []
    for i, (headers, body) in enumerate(bodies):
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n{headers}\r\n".encode() + body
        rows.append((f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:{i}>\r\nContent-Length: {len(http)}\r\n\r\n".encode() + http + b"\r\n\r\n",))
    found = warc_derivatives.build_derivatives(spark.createDataFrame(rows, "record binary")).collect()
    texts = {int(r.refers_to[10:-1]): r.block for r in found if r.warc_type == "conversion"}
    assert texts == {i: "\n".join(["Grüße aus dem Archiv"] * 3) for i in range(len(bodies)) if i != 3}
    digests = {int(r.refers_to[10:-1]): r.source_payload_digest for r in found}
    assert digests == {i: warc_derivatives.digest(body) for i, (_, body) in enumerate(bodies)}


def test_derived_records_refer_to_their_response(spark):
    """The responses are made up for the test."""
    html = "<html><body><a href='/next'>Next</a><p>Grüße</p></body></html>".encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-Two: a\r\nX-Two: b\r\n\r\n" + html
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.example/\r\nWARC-Date: 2024-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:ABC\r\nContent-Length: %d\r\n\r\n" % len(http) + http + b"\r\n\r\n"
    rows = [(record,), (None,), (b"",), (b"junk",), (record.replace(b"response", b"request"),)]
    found = {r.warc_type: r for r in warc_derivatives.build_derivatives(spark.createDataFrame(rows, "record binary").withColumn("block", F.lit(1))).collect()}
    assert set(found) == {"metadata", "conversion"}
    assert found["conversion"].block == "Next\nGrüße"
    assert found["metadata"].source_headers["x-two"] == "a, b" and "outlink: /next" in found["metadata"].block
    for kind, row in found.items():
        version, headers, rest = warc_derivatives.split_headers(bytes(row.record))
        assert version == "WARC/1.1" and headers["warc-type"] == kind and headers["warc-refers-to"] == row.refers_to == "<urn:uuid:1>"
        block = rest[: int(headers["content-length"])]
        assert block.decode() == row.block and headers["warc-block-digest"] == warc_derivatives.digest(block) == row.block_digest
        assert row.source_payload_digest == "sha1:ABC" and row.source_block_digest == warc_derivatives.digest(http)


def test_words_give_the_ids_of_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, words, chance = Tokenizer.from_file(path), sequence_packing.encoder(path), np.random.default_rng(4)
    letters = list(" \n\t  aáßZ9'sx.!\0　\x85€") + ["<|endoftext|>", "don't", " the"]
    for _ in range(3000):
        text = "".join(chance.choice(letters, chance.integers(1, 14)))
        assert words.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_pieces_cover_every_document_once(spark, docs, prose):
    texts = {i: prose(i, int(n)) for i, n in enumerate(np.random.default_rng(6).integers(1, 900, 150))} | {500: None, 501: "", 502: prose(9, 6000)}
    rows = sequence_packing.pack(docs(list(texts.items())).withColumn("offset", F.lit(1)).repartition(3)).collect()
    encode = sequence_packing.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc, text in texts.items():
        ids, start = [*encode(text or "").tolist(), 0], 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            part = np.array(ids[r.start : r.start + r.length], "<u4").tobytes()
            assert (r.start, r.doc_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(part))
            start += r.length
        assert start == len(ids)
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
    assert sum(r.length for r in rows) > 0.9 * 1024 * len(sequences)
    assert sequence_packing.pack(docs([])).count() == 0
