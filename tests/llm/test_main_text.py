"""Tests for main text extraction, using synthetic HTML pages."""

import random
from collections import Counter

import numpy as np
import pytest

from farelake.llm.hashing import hash_space_delimited_words, hash_windows, hash_words
from farelake.llm.main_text import TemplateRule, extract_main_text
from farelake.llm.suffix_array import find_shared_passages, build_suffix_array
from farelake.sources.workspace import create_local_dataframe
from tests.llm.support import prose
from tests.support import collect_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"

EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    "no markup, 1 < 2": "no markup, 1 < 2",
    "<nav>Home</nav><article></article><footer>Bye</footer>": "",
    "<P>a &amp;lt; b&#233;\n\t c&nbsp;<b>d</b>e<br>f &am<P title='x>y'>g<!-- <p>h -->i": "a &lt; bé c de\nf &am\ngi",
    "<title>T</title><script>x='</p>'</script><style>p{}</style><p>Kept<script>never closed": "Kept",
    "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>Body<aside>More</aside></article>": (
        "Title\nBody"
    ),
    "<div class='has-sidebar'><p>Story</p><div id=comments><article>A far longer reply</article></div></div>": "Story",
    "<form><main><p>Story<span class=ad>Buy</span><form>Sign up</form><p hidden>x</main></form><p>Other": "Story",
    "<div><a>One</a> <a>Two</a></div><div class='cookie-notice'>Hi</div><div><p>Text<ul><li>x<li>y</div></i>": (
        "Text\nx\ny"
    ),
    "<div><b>" * 20_000 + "deep " * 200_000: " ".join(["deep"] * 200_000),
}


def test_suffix_array_matches_naive_sort():
    symbols = np.random.default_rng(1).integers(3, size=300)
    assert build_suffix_array(symbols, 300)[0].tolist() == sorted(
        range(300), key=lambda i: symbols[i:].tolist()
    )


@pytest.mark.parametrize(("length", "min_streams"), [(1, 2), (5, 2), (6, 4), (50, 1)])
def test_shared_passages_match_brute_force_window_counts(length, min_streams):
    rng = random.Random(2)
    streams = [
        hash_words(rng.choices([b"a", b"b", b"c"], k=rng.randrange(40)))
        for _ in range(60)
    ]
    counts = Counter(
        window
        for stream in streams
        for window in set(hash_windows(stream, length).tolist())
    )
    expected = sorted(
        (window, count) for window, count in counts.items() if count >= min_streams
    )
    assert sorted(zip(*find_shared_passages(streams, length, min_streams))) == expected


@pytest.mark.parametrize("shard_bytes", [8 << 20, 9000, 700])
def test_removes_boilerplate_without_semantic_markup_for_any_shard_size(
    spark, shard_bytes
):
    rng, rows, expected = random.Random(3), [], []
    for host, num_pages in (("big.example", 60), ("small.example", 3)):
        menu, notice, footer, quote = (prose(rng, 12) for _ in range(4))
        ads = [prose(rng, 10) for _ in range(num_pages // 20 or 1)]
        for page_index in range(num_pages):
            paragraphs = [
                prose(rng, 30),
                prose(rng, 2),
                *[quote] * (page_index % 3 > 0),
            ]
            article = (
                f"<p>{paragraphs[0]}<div>{notice}</div><p>{'<p>'.join(paragraphs[1:])}"
            )
            html = f"<div>{menu}</div><div>{ads[page_index % len(ads)]}</div><div>{article}</div><p>{footer}"
            rows.append(
                (
                    len(rows),
                    f"{rng.choice(['http', 'HTTPS'])}://{host}:80/{page_index}",
                    html,
                )
            )
            expected.append((len(expected), "\n".join(paragraphs)))
    rows.append((100, "http://other.example", f"<p>{footer}"))
    extracted_df = extract_main_text(
        create_local_dataframe(spark, rows, PAGES_SCHEMA), shard_bytes=shard_bytes
    )
    assert collect_sorted_tuples(extracted_df, "page_id", "text") == [
        *expected,
        (100, footer),
    ]


@pytest.mark.parametrize("broadcast_rows", [10_000, 0], ids=["broadcast", "shuffled"])
def test_passage_frequency_is_exact_across_shards(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr("farelake.llm.main_text.BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(5)
    frequent_passage = prose(rng, 12)
    rare_passage = prose(rng, 12)
    articles = [prose(rng, 20) for _ in range(200)]
    passages = [frequent_passage] * 20 + [rare_passage] * 19 + [""] * 161
    rows = [
        (page_id, "http://one.example", f"<p>{articles[page_id]}<p>{passages[page_id]}")
        for page_id in range(200)
    ]
    extracted_df = extract_main_text(
        create_local_dataframe(spark, rows, PAGES_SCHEMA),
        TemplateRule(min_share=0.1),
        shard_pages=30,
    )
    assert collect_sorted_tuples(extracted_df, "page_id", "text") == [
        (
            page_id,
            (
                f"{article}\n{rare_passage}"
                if passages[page_id] == rare_passage
                else article
            ),
        )
        for page_id, article in enumerate(articles)
    ]


def test_extracts_text_from_single_page_hosts(spark):
    rows = [
        (page_id, f"http://{page_id}.example", html)
        for page_id, html in enumerate(EXPECTED_TEXT_BY_HTML)
    ]
    extracted_df = extract_main_text(create_local_dataframe(spark, rows, PAGES_SCHEMA))
    assert collect_sorted_tuples(extracted_df, "page_id", "text") == list(
        enumerate(EXPECTED_TEXT_BY_HTML.values())
    )


def test_preserves_duplicate_page_content_and_edge_case_rows(spark):
    article = prose(random.Random(4), 40)
    rows = [
        (None, None, f"<div>Menu</div><article><p>{article}</article>"),
        (1, "?", f"<div>Menu</div><div>{article}"),
    ] * 2
    pages_df = create_local_dataframe(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS host", "2 AS text", "3 AS id", "4 AS shards"
    )
    assert (
        collect_sorted_tuples(extract_main_text(pages_df))
        == [(None, None, article)] * 2 + [(1, "?", article)] * 2
    )
    assert collect_sorted_tuples(extract_main_text(pages_df.limit(0))) == []


def test_keeps_article_published_under_two_titles_but_removes_embedded_notice(spark):
    article = prose(random.Random(6), 200)
    notice = prose(random.Random(7), 12)
    html_template = (
        f"<article><h1>%s</h1><div><p>{article}</div><div>{notice}</div></article>"
    )
    rows = [
        (page_id, "http://one.example", html_template % title)
        for page_id, title in enumerate(["First", "Second"])
    ]
    extracted_df = extract_main_text(create_local_dataframe(spark, rows, PAGES_SCHEMA))
    assert collect_sorted_tuples(extracted_df, "text") == [
        (f"First\n{article}",),
        (f"Second\n{article}",),
    ]


@pytest.mark.parametrize(
    ("shard_pages", "broadcast_rows"), [(2000, 100_000), (40, 100_000), (40, 0)]
)
def test_removes_low_frequency_ads_from_large_host(
    spark, monkeypatch, shard_pages, broadcast_rows
):
    monkeypatch.setattr("farelake.llm.main_text.BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(8)
    ads = [prose(rng, 12) for _ in range(240)]
    articles = [prose(rng, 20) for _ in range(1200)]
    pages = [
        ("http://one.example", f"<p>{article}<p>{ad}")
        for article, ad in zip(articles, ads * 5)
    ]
    pages += [("http://two.example", f"<p>{ad}") for ad in ads]
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    extracted_df = extract_main_text(
        create_local_dataframe(spark, rows, PAGES_SCHEMA), shard_pages=shard_pages
    )
    assert collect_sorted_tuples(extracted_df, "page_id", "text") == list(
        enumerate(articles + ads)
    )


@pytest.mark.parametrize(
    "fingerprints_per_byte", [4, 0], ids=["few match", "all match"]
)
def test_fingerprint_collisions_do_not_affect_results(
    spark, monkeypatch, fingerprints_per_byte
):
    monkeypatch.setattr(
        "farelake.llm.main_text._FINGERPRINTS_PER_BYTE", fingerprints_per_byte
    )
    rng = random.Random(9)
    lines = [prose(rng, rng.randrange(1, 30)) for _ in range(500)]
    pages = [
        ("http://one.example", "<p>".join(rng.choices(lines, k=rng.randrange(5))))
        for _ in range(200)
    ]
    pages += [("http://two.example", prose(rng, 20)) for _ in range(40)] + [
        ("http://void.example", None)
    ] * 40
    pages_df = create_local_dataframe(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    assert collect_sorted_tuples(
        extract_main_text(pages_df, shard_pages=5)
    ) == collect_sorted_tuples(extract_main_text(pages_df))


def test_large_host_shuffles_fewer_bytes_than_input_html(spark):
    def get_shuffle_write_bytes():
        jvm_context = spark.sparkContext._jsc.sc()
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    rng = random.Random(10)
    footer = prose(rng, 12)
    articles = [prose(rng, 500) for _ in range(600)]
    rows = [
        (page_id, "http://one.example", f"<p>{article}<p>{footer}")
        for page_id, article in enumerate(articles)
    ]
    baseline_bytes = get_shuffle_write_bytes()
    extracted_df = extract_main_text(
        create_local_dataframe(spark, rows, PAGES_SCHEMA), shard_pages=100
    )
    assert collect_sorted_tuples(extracted_df, "page_id", "text") == list(
        enumerate(articles)
    )
    assert (
        0
        < get_shuffle_write_bytes() - baseline_bytes
        < 0.75 * sum(len(html) for _, _, html in rows)
    )


def test_word_hashes_are_consistent_and_collision_free():
    paddings = [b"a" * size for size in range(40)]
    words = [
        prefix + middle + suffix
        for prefix in paddings
        for middle in (b"", b"\0", b"b", b"\xe1")
        for suffix in paddings
    ]
    words += random.Random(11).sample(words, len(words))
    hashes = hash_space_delimited_words(b" ".join(words)).tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_suffix_array_handles_large_alphabet():
    symbols = np.random.default_rng(2).integers(3, size=300) << 29
    assert build_suffix_array(symbols, 5)[0].tolist() == sorted(
        range(300), key=lambda i: symbols[i : i + 5].tolist()
    )
