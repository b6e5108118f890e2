from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from logtiming.llm.html_text import extract_text, main_text
from logtiming.llm.packing import pack_documents, packing_plan

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_plans_place_every_piece_and_waste_little():
    rng = random.Random(1)
    for capacity in (1, 2, 3, 7, 60, 2048):
        for _ in range(40):
            top = rng.randrange(1, capacity + 1)
            counts = {rng.randrange(1, top + 1): rng.randrange(1, 900) for _ in range(rng.randrange(1, 60))}
            filled, placed = {}, dict.fromkeys(counts, 0)
            for length, first, ranks, times, sequence, offset in packing_plan(counts, capacity):
                assert first == placed[length]
                placed[length] += ranks
                for at in range(ranks):
                    filled.setdefault(sequence + at // times, []).append((offset + at % times * length, length))
            assert placed == counts
            for pieces in filled.values():
                end = 0
                for offset, length in sorted(pieces):
                    assert offset == end
                    end += length
                assert end <= capacity
            need = -(-sum(n * c for n, c in counts.items()) // capacity)
            alone = sum(c for n, c in counts.items() if 2 * n > capacity)
            assert max(need, alone) <= len(filled) <= 1.25 * max(need, alone) + 1


def test_pieces_hold_the_tokenizers_own_ids(spark):
    rng = random.Random(2)
    odd = ["a  b", " a", "a ", "\n a", "a \n", "it's  I'm 12 é 😀", "<|endoftext|> x", "  x", "x\x1c y", "", None, "a\tb c\r\nd"]
    texts = odd + [" ".join(rng.choice(["the", "xyzzy,", "Été", "42.", "a\nb", "-"]) for _ in range(rng.randrange(5000))) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, odd[0], "x")], "doc_id long, text string, length string")
    rows = pack_documents(spark, docs, TOKENIZER).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER.replace(".tiktoken", ".json"))
    pieces = {}
    for row in rows:
        assert row.length == len(row.ids) and row.ids_crc32 == zlib.crc32(np.array(row.ids, dtype="<u4").tobytes())
        pieces.setdefault(row.doc_id, {})[row.piece] = row
    for i, text in enumerate(texts):
        own = [pieces[i][k] for k in range(len(pieces[i]))]
        assert sum((row.ids for row in own), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [row.start for row in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert all(row.length == 2048 for row in own[1:])
    ends = {}
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    room = []
    for length in sorted((row.length for row in rows), reverse=True):
        at = next((k for k, free in enumerate(room) if free >= length), None)
        if at is None:
            room.append(2048 - length)
        else:
            room[at] -= length
    assert max(ends.values()) <= 2048 and len(ends) <= len(room)
    assert len(rows) == sum(map(len, pieces.values())) + 1
    assert pack_documents(spark, docs.limit(0), TOKENIZER).count() == 0


LONG = "This is the text of an article that was written for the test, and it is long enough to be decided."


def test_main_text_of_marked_and_plain_pages(spark):
    page = (
        f"<html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body><nav><ul><li><a href='/a'>Menu</a></li></ul></nav><!-- x -->"
        f"<div class='ad'>Buy &amp; buy.</div><article><h1>A  title</h1><p><b>Bold<br>line.<p>{LONG}</p><p>Caf&eacute;&nbsp;&lt;b&gt;.</p><form>Mail <input></form>"
        f"<div class='comments'><p>{LONG}</p></div></article><footer>&copy; x {LONG}</footer></body></html>"
    )
    assert main_text(page) == f"A title\nBold line.\n{LONG}\nCafé <b>."
    plain = f"<div id=sidebar>{LONG}</div><div><h2>Head</h2><p>{LONG}</p><p>Short.</p></div><p><a href=x>{LONG}</a></p><p>Contact</p>"
    assert main_text(plain) == f"Head\n{LONG}\nShort."
    odd = [None, "", "<", "<!-- open", "<script>never closed", "a" * 10, "<p " + "\"'" * 5000, "<div>" * 3000 + LONG, f"<article>{LONG}<p hidden>no</p>"]
    rows = [(i, "u", html, "x") for i, html in enumerate(odd)] + [(8, "u", odd[8], "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    texts = [r.text for r in sorted(extract_text(pages).collect())]
    assert texts[:5] == [""] * 5 and texts[7:] == [LONG] * 3
    assert extract_text(pages.limit(0)).count() == 0


def test_links_inside_an_article_take_nothing_with_them():
    blocks = [LONG, LONG, "<a href=x>All about it</a>", "Short note.", "<a href=y>One</a> <a href=z>two</a>", "The end."]
    page = f"<nav><a>Home</a></nav><p><a>Menu</a></p><article>{''.join(f'<p>{b}</p>' for b in blocks)}</article><p>Foot.</p>"
    assert main_text(page) == "\n".join([LONG, LONG, "All about it", "Short note.", "One two", "The end."])


def test_names_of_layouts_hide_no_content():
    article = f"<h1>Head</h1><p>{LONG}</p><p>{LONG}</p>"
    text = f"Head\n{LONG}\n{LONG}"
    for names in ("content with-sidebar", "no-sidebar", "sidebar", "post promo"):
        assert main_text(f"<div class='{names}'>{article}</div><div class=ad>Buy.</div>") == text
        assert main_text(f"<div class='{names}'><article>{article}<div class=comments>{LONG}</div></article></div>") == text
        assert main_text(f"<div class='{names}'>{article}<div id=comments>{LONG}</div></div><p class=cookies>{LONG}</p>") == text
    assert main_text(f"<article class='post comment-open'>{article}</article><div class=related><article>{LONG}</article></div>") == text
    assert main_text(f"<div class=promo><p>{LONG}</p></div><ul class=menu><li>Home</li></ul>") == LONG
