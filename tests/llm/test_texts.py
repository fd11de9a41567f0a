"""Exact round trips and library comparisons for the text operators, on made-up rows with odd ones among them."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import random
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pricecast.llm import archive, chat, extract, language, packing, secrets, tokencount

ODD = [None, "", " ", "   a  b ", "a\tb\n\n c", "É ﬁ½\xa0x", "▁a▁ b", "中文 字符，测试。" * 40, "x" * 3000, "<|endoftext|> <s>", "it's we'll  've", "\x00 ​", "😀 😀😀 1234 ,.!"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(1)
    made = ["".join(rng.choice(["the ", "tion", " a", "é", "ing ", "\n", "  ", "Zq9", "ß", "中"]) for _ in range(rng.randrange(200))) for _ in range(80)]
    return list(enumerate(ODD + made))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "clashing") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, ids string").repartition(4)


def test_token_counts_equal_the_library(texts, documents):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in tokencount.count_tokens(documents, vocabulary("piece_bpe_32k.model")).collect()}
    assert found == {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in texts}


@pytest.mark.parametrize("weights", [None, {"": 1, "s0": 5, "s1": 1, "s2": 1}])
def test_packing_keeps_every_token_and_the_mixture(texts, documents, weights):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    packed = packing.pack(documents, vocabulary("byte_bpe_50k.tiktoken"), {"<|endoftext|>": 50256}, 1, length=64, window_sequences=4, weights=weights).collect()
    pieces, sequences, windows = defaultdict(list), defaultdict(list), defaultdict(Counter)
    for r in packed:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        windows[r["sequence_id"] // 4][r["source"]] += r["length"]
    for doc, text in texts:
        ids = [i for r in sorted(pieces[doc], key=lambda r: r["start"]) for i in r["ids"]]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    for number, spans in sequences.items():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at == 64 or number == max(sequences)
    total = sum(windows.values(), Counter())
    share = weights or total
    for source in total:
        assert abs(windows[0][source] - 256 * share[source] / sum(share.values())) < len(total)


def test_languages_are_told_apart(spark):
    rng = random.Random(3)
    syllables = {"aa": ["ka", "ro", "mi", "tu"], "bb": ["sch", "ein", "ung", "er"], "cc": ["é", "eau", "ou", "que"]}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randrange(1, 4))) for _ in range(30)) + " 12 %%"

    rows = [(i, text(lang).upper() if i % 5 == 0 else text(lang), lang) for i, lang in enumerate(rng.choices(list(syllables), k=240))]
    pieces = language.read_pieces(vocabulary("piece_bpe_32k.model"))
    df = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 —!", "aa"), (902, text("aa"), None)], "doc_id bigint, text string, lang string")
    model = language.fit_languages(df.where("doc_id < 120 or doc_id >= 900"), pieces)
    found = {r["doc_id"]: r for r in language.identify_language(df, model).collect()}
    held_out = [found[i]["lang_pred"] == lang for i, _, lang in rows if i >= 120]
    assert sum(held_out) / len(held_out) >= 0.98
    assert [found[i]["lang_pred"] for i in (900, 901, 902)] == ["und", "und", "aa"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    wide = df.withColumn("score", F.lit("mine")).withColumn("lower(text)", F.lit(1))
    kept = language.keep_identified(wide, model, 0.9)
    assert kept.columns == wide.columns
    rows_in = {r["doc_id"]: r for r in wide.collect()}
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in found.items() if r["lang_pred"] != "und" and r["score"] >= 0.9}
    assert all(r == rows_in[r["doc_id"]] for r in kept.collect())

    unlabelled = language.fit_languages(df.limit(0), pieces)
    assert {r["lang_pred"] for r in language.identify_language(df, unlabelled).collect()} == {"und"}


def test_segmentations_are_summed():
    pieces = sorted([b"ab", b" a", *(bytes([b]) for b in range(256))])
    theta = dict.fromkeys(pieces, 0.0) | {b" ": 0.1, b"a": 0.2, b"b": 0.3, b"ab": 0.25, b" a": 0.15}
    import numpy as np

    got = language.Lattice(pieces).log_probability([b" ab,"], np.array([[theta[p]] for p in pieces]))
    assert np.exp(got[0, 0]) == pytest.approx(0.1 * 0.2 * 0.3 + 0.1 * 0.25 + 0.15 * 0.3)


def test_long_pieces_are_summed():
    import numpy as np

    word = " привет".encode()
    pieces = sorted([word, *(bytes([b]) for b in range(256))])
    theta = np.array([[0.5 if p == word else 0.001] for p in pieces])
    assert np.exp(language.Lattice(pieces).log_probability([word[1:]], theta)[0, 0]) == pytest.approx(0.5)
    assert max(map(len, language.read_pieces(vocabulary("piece_bpe_32k.model")))) > len(word)


def test_archive_round_trip(spark, tmp_path):
    pages = [(5, "http://a", "same"), (2, "http://b\r\nX: y", "same"), (9, None, "same"), (3, "u", None), (4, "u", ""), (7, "é", "ünï\r\nWARC-Type: resource\r\n")]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string").withColumn("digest", F.lit("clashing"))
    folder = str(tmp_path / "archive")
    archive.write_archive(df, folder, "page_id", "url", "html", date="2024-01-01T00:00:00Z")
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    found = {r["record_id"]: r for r in archive.read_archive(spark, folder).collect()}
    for page, _, html in pages:
        data = (html or "").encode()
        first = min(p for p, _, h in pages if (h or "") == (html or ""))
        row = found[page]
        assert bytes(row["payload"]) == data and row["payload_bytes"] == len(data)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row["record_type"], row["refers_to"]) == (("response", None) if first == page else ("revisit", first))
    archive.export_warc(archive.read_archive(spark, folder).coalesce(1), str(tmp_path / "warc"))
    data, seen = next((tmp_path / "warc").glob("part-*")).read_bytes(), 0
    while data:
        header, _, rest = data.partition(b"\r\n\r\n")
        size = int(header.rpartition(b"Content-Length: ")[2])
        assert header.startswith(b"WARC/1.1\r\n") and rest[size:size + 4] == b"\r\n\r\n"
        data, seen = rest[size + 4:], seen + 1
    assert seen == len(pages)


def der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def test_secrets_are_confirmed_by_structure(spark):
    # All credentials here are made up for the test; none opens anything.
    key = der(0x30, der(2, b"\0"), *(der(2, bytes(range(1, 60))) for _ in range(8)))
    wrapped = "\n".join(base64.b64encode(key).decode()[k:k + 64] for k in range(0, len(key) * 4 // 3 + 3, 64))

    def part(x):
        return base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")

    token, fake = f"{part({'alg': 'HS256'})}.{part({'sub': 1})}.c2ln", f"{part({'typ': 'x'})}.{part({'sub': 1})}.c2ln"
    ssh = b"openssh-key-v1\0" + b"".join(len(x).to_bytes(4, "big") + x for x in (b"none", b"none", b"")) + b"\0\0\0\1" + b"".join(len(x).to_bytes(4, "big") + x for x in (b"p" * 51, b"q" * 90))
    cases = {
        "é password = 'abcdefghijkl' x": [("assign", 2, 26)],
        "token: short": [],
        "AKIA" + "A1" * 8: [("access", 0, 20)],
        f"-----\n{wrapped}\n-----": [("der_key", 6, 6 + len(wrapped))],
        json.dumps({"k": f"-----\n{wrapped}\n-----"}): [("der_key", 14, 14 + len(json.dumps(wrapped)) - 2)],
        json.dumps(json.dumps(f"\r\n{wrapped}\r\nnext")): [("der_key", 9, 9 + len(json.dumps(json.dumps(wrapped))) - 6)],
        "k: |\n  -----\n  " + wrapped.replace("\n", "\n  ") + "\n  -----": [("der_key", 15, 15 + len(wrapped) + 2 * wrapped.count("\n"))],
        "k: |\r\n\t" + wrapped.replace("\n", "\r\n\t") + "\r\n\tnext": [("der_key", 7, 7 + len(wrapped) + 2 * wrapped.count("\n"))],
        key.hex().upper(): [("der_key", 0, 2 * len(key))],
        base64.b64encode(key[:-1]).decode(): [],
        base64.b64encode(ssh).decode(): [("ssh_key", 0, len(base64.b64encode(ssh)))],
        f"see {token} ok": [("signed_token", 4, 4 + len(token))],
        fake: [],
        "M" * 5000: [],
    }
    for text, expected in cases.items():
        # Encoded keys also hold runs of digits, which the hex rule reports.
        found = [s for s in secrets.find_secrets(text) if s[0] != "hex"]
        assert found == expected, text[:60]
    assert secrets.find_secrets("é 0123456789abcdef0 0123456789abcde") == [("hex", 2, 19)]
    df = spark.createDataFrame([(1, "password=abcdefghijklmn!", 3), (2, None, 0), (3, "clean", 5)], "doc_id int, text string, secrets int")
    assert [r["text"] for r in secrets.mask_secrets(df).orderBy("doc_id").collect()] == ["[secret]!", None, "clean"]
    assert [len(r["secrets"]) for r in secrets.scan_secrets(df).orderBy("doc_id").collect()] == [1, 0, 0]


@pytest.mark.parametrize(("html", "expected"), [
    (None, ""),
    ("plain &amp; simple", "plain & simple"),
    ("<nav><a href=x>menu</a></nav><article><h1>T</h1><p><b>One<br>two<p>three\n  four</article><footer>f</footer>", "T\nOne two\nthree four"),
    ("<article><section><p>a a a a</p></section><section><p>b</p></section><div class='comments'><p>no no no no no no</p></div></article>", "a a a a\nb"),
    ("<div id='wrap'><div><p>Long text of the page, really.</p><p>More &lt;b&gt;</p></div><div class='sidebar'>aside aside aside</div></div>",
     "Long text of the page, really.\nMore <b>"),
    ("<div class='ad'>This advert is longer than the article.</div><article><h1>T</h1><p>short</article>", "T\nshort"),
    ("<script>var x='<p>no</p>'</script><form><p>no</p></form><p>yes</p>", "yes"),
])
def test_main_text(spark, html, expected):
    df = spark.createDataFrame([(1, html, "clashing")], "page_id int, html string, text string")
    assert extract.extract_main_text(df).first()["text"] == expected


@pytest.mark.parametrize("wrapper", [
    "<main class='content no-sidebar'>{}</main>",
    "<div class='has-sidebar'>{}</div>",
    "<article class='post comment-open'>{}</article>",
    "<div class='has-sidebar'><main class='no-sidebar'><article class='post comment-open'>{}</article></main></div>",
    "<form id='page'>{}</form>",
    "<div>{}</div>",
])
def test_wrappers_with_boilerplate_words_keep_the_article(wrapper):
    article = [f"Sentence {k} of the article says a little more than the one before it." for k in range(8)]
    body = "".join(f"<p>{x}</p>" for x in article)
    comments = "<div id='comments'>" + "<p>A reader says that this is all wrong.</p>" * 40 + "</div>"
    page = "<div class='menu'><a href=x>Home</a></div>{}<div class='sidebar'>Latest news</div><p>2024</p>"
    assert extract.main_text(page.format(wrapper.format(body))) == "\n".join(article)
    assert extract.main_text(page.format(wrapper.format(body + comments))) == "\n".join(article)
    assert extract.main_text(page.format(wrapper.format(body) + comments)) == "\n".join(article)


def _paragraph(word: str, times=60) -> str:
    return " ".join([word] * times) + "."


@pytest.mark.parametrize(("html", "expected"), [
    # Sections beside each other, without an article around them.
    ("".join(f"<div><h2>Part {k}</h2><p>{_paragraph(f'w{k}', 40 + 30 * k)}</p></div>" for k in range(3)),
     [x for k in range(3) for x in (f"Part {k}", _paragraph(f"w{k}", 40 + 30 * k))]),
    # A title and a lead beside the body, a list of links without any mark, and a closing line.
    (f"<div><a href=a>One page</a> <a href=b>Another page</a></div><div><h1>Title</h1><p>A lead</p><div><p>{_paragraph('a')}</p><p>{_paragraph('b')}</p></div>"
     "<p>Last words.</p></div><p>2024</p>", ["Title", "A lead", _paragraph("a"), _paragraph("b"), "Last words."]),
    # An id that repeats its heading, and two that name what they hold.
    (f"<article><p>{_paragraph('a')}</p><section id='comments-on-the-treaty'><h2>Comments on the treaty</h2><p>{_paragraph('b')}</p></section>"
     f"<section id='related-work'><h2>Related work</h2><p>{_paragraph('c')}</p></section>"
     f"<section id='related-articles'><h2>Related articles</h2><p>no</p></section><section id='comments'><h2>Comments</h2><p>{_paragraph('no')}</p></section></article>",
     [_paragraph("a"), "Comments on the treaty", _paragraph("b"), "Related work", _paragraph("c")]),
])
def test_ordinary_layouts_are_kept_whole(html, expected):
    assert extract.main_text(f"<html><body>{html}</body></html>") == "\n".join(expected)


@pytest.mark.parametrize("start", ["<div>", "<div class='menu'>", "<article>x", "<p><table><td><div>"])
def test_deeply_nested_pages_take_linear_time(start):
    def seconds(times: int) -> float:
        begun = time.process_time()
        extract.main_text(start * times + "text")
        return time.process_time() - begun

    assert seconds(16_000) < 8 * seconds(4_000) + 0.5


def test_conversations_are_read_back(spark):
    # Made-up turns that quote the template's own marks.
    said = [r"\### Assistant: </turn> ok", "<turn user\nhi</turn>\n", "\\", "\\\\<turn", "", None, "é😀 <turnip>", "</turn>", "x" * 100000]
    rows = [(c, t, role, said[(c + t) % len(said)]) for c in range(30) for t, role in enumerate(["sys\ntem\\", "user", "assistant", "assistant", None])]
    rows += [rows[0], (99, None, "assistant", "no turn")]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").withColumn("formatted", F.lit(1))
    found = {r["conv_id"]: r for r in chat.format_conversations(df).collect()}
    by = defaultdict(list)
    for c, t, role, text in rows:
        by[c].append((t is not None, t or 0, role or "", text or ""))
    assert set(found) == set(by)
    for c, turns in by.items():
        expected, data = [x[2:] for x in sorted(turns)], found[c]["formatted"].encode()
        assert chat.read_turns(found[c]["formatted"]) == expected
        learned = [chat.unescape(data[a:b]) for a, b in zip(found[c]["loss_starts"], found[c]["loss_ends"])]
        assert learned == [text for role, text in expected if role == "assistant"]
    assert chat.format_conversations(df.limit(0)).count() == 0
