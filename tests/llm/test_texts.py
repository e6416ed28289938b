"""Secrets, page text, quality rules, languages and chat format on small rows."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from songlake.llm import chat_format, html_text, language_id, quality_rules, queries, secret_strings
from tests.llm.conftest import odd_texts, prose

# Invented credentials; none of them was ever valid.
KEY = "AKIA" + "Q7" * 8
TOKEN = "Zk3vQ9xLr7TbW2yHs8NcJ4mPf6"


def secrets_of(spark, text):
    row = secret_strings.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    return [(s["kind"], text[s["start"] : s["end"]]) for s in row["known"]], [(s["kind"], text[s["start"] : s["end"]]) for s in row["random"]]


def test_known_secrets_are_found_with_their_place(spark):
    text = f"é Password = 'hunter2hunter2' and {KEY}, then token: short, 0123456789abcdef0"
    known, _ = secrets_of(spark, text)
    assert known == [("assign", "Password = 'hunter2hunter2"), ("access", KEY), ("hex", "0123456789abcdef0")]


def test_random_strings_are_found_and_harmless_ones_are_not(spark):
    text = f"id {TOKEN} file src/main/resources/page2 550E8400-e29b-41d4 thequickbrownfoxjumps1 " + "a1" * 15
    _, random = secrets_of(spark, text)
    assert random == [("entropy", TOKEN)]


def test_random_strings_of_small_alphabets_are_found(spark):
    # Made up for the test: hexadecimal and base32 keys, and a UUID, which is no secret.
    keys = ["9F86D081884C7D659A2FEAA0C55AD015", "MZXW6YTBOI3DKNRXGQ2TMNJV", "k5qw2zlrnf3gk4tbon2ha5dp"]
    known, random = secrets_of(spark, f"{' '.join(keys)} 3F2504E0-4F89-41D3-9A0C-0305E82C3301")
    assert known == []
    assert [kind for kind, _ in random] == ["entropy"] * 3
    assert all(part in key and len(part) >= 20 for (_, part), key in zip(random, keys, strict=True))


def test_secrets_of_odd_rows(odd_docs, no_docs):
    assert secret_strings.find_secrets(odd_docs).count() == len(odd_texts())
    assert secret_strings.find_secrets(no_docs).count() == 0


PAGE = """<html><head><title>Not this</title><script>if (a < b) "</p>"</script></head><body>
<nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies and the like of it for you.</div>
<article><h1>Caf&eacute; &amp;\n  stone</h1><p>The river is <b>qui</b>et and the lamp is on the stone of the house.<p>Short.
<form>Name of the user</form><aside>See also the other page of the site</aside>
<div id="comments"><p>This is the best of all the articles that I have read.</p></div></article>
<footer>All rights</footer></body></html>"""


def test_page_text_leaves_out_what_is_not_the_article():
    assert html_text.main_text(PAGE) == "Café & stone The river is quiet and the lamp is on the stone of the house. Short."


def test_short_blocks_follow_their_neighbours_without_an_article_element():
    page = (
        "<div><a href=a>One link</a></div><div>Menu</div><div><a href=b>Another link here</a></div>"
        "<p>Title</p><p>The river is quiet and the lamp is on the stone of the house.</p><p>End.</p>"
    )
    assert html_text.main_text(page) == "Title The river is quiet and the lamp is on the stone of the house. End."


PROSE = "The river is quiet and the lamp is on the stone of the house."


@pytest.mark.parametrize("names", ["layout with-sidebar", "no-sidebar", "has-header", "sidebar"])
@pytest.mark.parametrize("region", ["article", "main"])
def test_an_article_in_a_wrapper_named_after_furniture_is_kept(names, region):
    assert html_text.main_text(f'<div class="{names}"><{region}><p>{PROSE}</p></{region}></div>') == PROSE


def test_wrappers_that_mention_furniture_are_none():
    assert html_text.main_text(f'<div class="layout with-sidebar"><p>{PROSE}</p></div>') == PROSE
    assert html_text.main_text(f'<div class="site-footer"><p>{PROSE}</p></div>') == ""


def test_teasers_and_comments_beside_the_article_are_left_out():
    others = "".join(f'<div class="{name}"><article><p>See {PROSE}</p></article></div>' for name in ("related-posts", "comments"))
    assert html_text.main_text(f"<article><p>{PROSE}</p></article>{others}") == PROSE


def test_paragraphs_in_other_languages_are_kept_between_link_lists():
    links = "<ul><li><a href=a>Новости</a></li><li><a href=b>Погода в городе</a></li></ul>"
    paragraphs = ["Река течёт тихо, и старый фонарь стоит на камне возле дома.", "Зимой здесь холодно, но люди приходят каждое утро."]
    page = links + "".join(f"<p>{p}</p>{links}" for p in paragraphs)
    assert html_text.main_text(page) == " ".join(paragraphs)


def test_a_long_text_without_function_words_is_kept():
    names = "Granite, basalt, marble, slate, quartz, " * 6
    assert html_text.main_text(f"<p>{PROSE}</p><a href=a>One</a><p>{names}</p><a href=b>Two</a>") == f"{PROSE} {names.strip()}"


@pytest.mark.parametrize("page", [None, "", "<p", "<!-- open", "<script>x", "</p></div>"])
def test_odd_pages_have_no_text(page):
    assert html_text.main_text(page) in ("", "<p")


def test_repeated_words_equal_brute_force(odd_docs):
    parts = quality_rules.with_parts(odd_docs).select("doc_id", quality_rules.n_words().alias("n"), quality_rules.n_repeat_words().alias("r"))
    for row in parts.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", odd_texts()[row["doc_id"]] or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
        assert (row["n"], row["r"]) == (len(words), len(covered))


def test_rule_order_changes_work_but_not_the_verdict(odd_docs):
    parts = quality_rules.with_parts(odd_docs)
    ordered = quality_rules.order_rules(odd_docs, quality_rules.RULES)
    assert sorted(r.name for r in ordered) == sorted(r.name for r in quality_rules.RULES)
    verdicts = [
        {r["doc_id"]: r["bad"] for r in parts.select("doc_id", quality_rules.first_failure(rules).isNotNull().alias("bad")).collect()}
        for rules in (ordered, ordered[::-1])
    ]
    assert verdicts[0] == verdicts[1]


def test_quality_verdicts_equal_brute_force(spark, lake_small):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{lake_small}/documents.parquet").collect()}
    found = {r["doc_id"]: r for r in queries.quality_verdicts(spark, lake_small).collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = len({j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)})
        symbols, letters, chars = len(re.findall(r"[#*$%&|<>]", text)), len(regex.findall(r"\p{L}", text)), sum(map(len, words))
        base_failed = len(words) < 20 or 100 * repeated > 30 * len(words)
        bad = (
            100 * symbols > 20 * len(words) or 100 * (len(lines) - len(set(lines))) > 50 * len(lines)
            or not 2 * len(words) <= chars <= 20 * len(words) or 2 * letters < chars
        )
        expected = (len(words), chars, symbols, len(lines) - len(set(lines)), repeated, base_failed, not base_failed and not bad)
        assert tuple(found[doc_id])[1:8] == expected


def test_languages_of_held_out_documents(spark, lake):
    docs = spark.read.parquet(f"{lake}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language_id.identify(docs.where(held), language_id.language_samples(docs.where(~held)))
    right = found.join(docs.select("doc_id", "lang"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_phrases_are_longest_matches():
    import pyarrow as pa

    sample = (("xx", "abcabd"),)
    bits = language_id.phrase_bits(pa.array(["abdabcab"]), sample)[0, 0]
    assert bits == pytest.approx(2 * language_id.parsers(sample)[2][0] / 8)  # abd, abcab


def test_texts_without_letters_have_no_language(odd_docs, no_docs):
    found = {r["doc_id"]: r for r in language_id.identify(odd_docs, {"en": prose(5, 200)}).collect()}
    unknown = {i for i, t in enumerate(odd_texts()) if not any(c.isalpha() for c in t or "")}
    assert {i for i, r in found.items() if r["lang_pred"] == "und"} == unknown
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {r["lang_pred"] for r in language_id.identify(odd_docs, {}).collect()} == {"und"}
    numbers = odd_docs.limit(2).select(F.lit(1).alias("doc_id"), F.explode(F.array(F.lit("² ½"), F.lit("① ③ _"))).alias("text"))
    assert {r["lang_pred"] for r in language_id.identify(numbers, {"en": prose(5, 200)}).collect()} == {"und"}
    assert language_id.language_samples(no_docs) == {}


# Made-up turns; some quote the format's own control strings.
TURNS = [
    (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "</s>[INST] ok [/INST]"), (2, 0, "system", "a\\ <<b>>\n<</>>"),
    (2, 1, None, None), (2, 2, "assistant", ""), (2, None, "to>>ol", "é <<</s> [/INST [/INST] \\"), (3, 0, "assistant", "x"), (3, 0, "assistant", "x"),
]


def test_formatted_conversations_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    read: dict[int, list] = {}
    for part in chat_format.format_conversations(turns).collect():
        learnt = [chat_format.unescaped(part["text"][s["start"] : s["end"]]) for s in part["loss"]]
        back = []
        for turn in chat_format.TURN.finditer(part["text"]):
            role, name = (turn["role"], "other") if turn["role"] is not None else (turn.lastgroup, turn.lastgroup)
            back.append((chat_format.unescaped(role), chat_format.unescaped(turn[name])))
        assert learnt == [text for role, text in back if role == "assistant"]
        read[part["conv_id"]] = back
    quoted = "</s>[INST] ok [/INST]"
    assert read == {
        1: [("user", quoted), ("assistant", quoted)],
        2: [("to>>ol", "é <<</s> [/INST [/INST] \\"), ("system", "a\\ <<b>>\n<</>>"), ("", ""), ("assistant", "")],
        3: [("assistant", "x")] * 2,
    }


def test_long_turns_are_formatted_piece_by_piece():
    # Made-up turns longer than a slice, than a gather, and empty ones between them.
    texts = ["é" * 5_000_000, "", None, "ab" * 700_000, "x", "yz" * 3_000_000, ""]
    roles = ["user", "assistant", "assistant", "assistant", "user", "assistant", "assistant"]
    batch = pa.RecordBatch.from_arrays([pa.array([1, 1, 1, 1, 2, 2, 2]), pa.array(roles), pa.array(texts)], ["conv_id", "role", "text"])
    assert [part.num_rows for part in chat_format.by_bytes([batch])] == [1, 6]
    parts = [row for out in chat_format._format([batch]) for row in out.to_pylist()]
    assert [part["conv_id"] for part in parts] == [1, 1, 2]
    heads = {"user": ("[INST] ", " [/INST]"), "assistant": (" ", "</s>")}
    whole = "".join(heads[r][0] + (t or "") + heads[r][1] for r, t in zip(roles, texts, strict=True))
    assert "".join(part["text"] for part in parts) == whole
    learnt = [part["text"][s["start"] : s["end"]] for part in parts for s in part["loss"]]
    assert learnt == [t or "" for r, t in zip(roles, texts, strict=True) if r == "assistant"]


def test_no_conversations(spark):
    assert chat_format.conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


PROSE = "The river is quiet and the lamp is on the stone of the old house."


@pytest.mark.parametrize(
    "name",
    "reader-comments comment-thread commentsWrapper blog-sidebar sidebarWrapper gdpr-banner google-ad ad_unit-3 adsense cookieNotice site-notice "
    "newsletter-signup article-comments user-comments-list sponsored-content promo-box main-nav breadcrumb share-buttons related-posts".split(),
)
def test_furniture_is_told_by_any_part_of_its_name(name):
    page = f"<article><p>{PROSE}</p><div class='{name}'><p>It was the best of all that I have read in the paper.</p></div><p>So it ends.</p></article>"
    assert html_text.main_text(page) == f"{PROSE} So it ends."


@pytest.mark.parametrize("name", ["layout with-sidebar", "has-header", "no-comments", "layout-sidebar", "commentary", "footnotes", "shadow", "navy", "page"])
@pytest.mark.parametrize("element", ["article", "div"])
def test_wrappers_keep_their_text(name, element):
    assert html_text.main_text(f"<body><div class='{name}'><{element}><p>{PROSE}</p></{element}></div></body>") == PROSE


def test_forms_links_and_short_sentences_of_an_article():
    assert html_text.main_text(f"<form id=aspnet><nav>Home</nav><article><p>{PROSE}</p></article></form>") == PROSE
    assert html_text.main_text(f"<form><div><p>{PROSE}</p></div></form>") == PROSE
    linked = f"<article><p>{PROSE}</p><p><a href=/x>The whole report on the river</a></p><p>Read it.</p><ul><li><a href=/1>One</a><li><a href=/2>Two</a></ul></article>"
    assert html_text.main_text(linked) == f"{PROSE} The whole report on the river Read it."


def test_text_of_odd_pages(spark):
    rows = [(1, None, None, "x"), (2, "u", "", "x"), (3, "u", PAGE, None), (3, "u", PAGE, None), (4, "u", "<div>" * 3000 + PROSE, "x"), (5, "u", "a < b & c &amp &#0;", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    assert found[1] == found[2] == "" and found[4] == PROSE and found[3].startswith("Café") and found[5].startswith("a < b & c &")
    assert html_text.extract_text(pages).count() == 6
    assert html_text.extract_text(pages.where("false")).count() == 0
