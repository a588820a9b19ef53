"""Tests for style tree boilerplate removal. All pages and reader comments in this module are synthetic."""

import html
import math
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from launchcast.llm import style_tree
from launchcast.llm.branches import main_text_nodes
from launchcast.llm.page_blocks import parse_page
from launchcast.llm.queries import main_texts
from launchcast.llm.style_tree import extract_main_text, node_importances, parse_pages
from launchcast.sources.tables import create_local_df
from tests.llm.corpora import row_multiset, random_text, read_sample_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def paragraphs(seed: int) -> list[str]:
    return [random_text(100 * seed + i, 25) for i in range(1 + seed % 7)]


def unlabelled_page(seed: int, blocks: list[str]) -> str:
    """Build a page with no semantic markup to identify its boilerplate."""
    links = "".join(
        f"<li><a href='/{i}'>{random_text(seed + 5000 + i, 4)}</a>" for i in range(3)
    )
    body = "".join(f"<p>{block}" for block in blocks)
    slogan = f"<div>{random_text(seed % 2, 30)}</div>"
    return f"<div>Site name</div><div><div>{body}<div>Tell a friend</div></div><ul>{links}</ul></div>{slogan}"


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d<br>e<p> &lt;f&gt; &#233;&amp;amp;</p>tail",
            ["a bc d e", "<f> é&amp;", "tail"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->a<?pi?>b<![if x]>",
            ["ab"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><td>f</table>",
            list("abcdef"),
        ),
        (
            "</div></p><svg><svg></svg><p>x</p></svg><select><option>y</select>a<hr>b",
            ["a", "b"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=["inline", "unseen", "implied ends", "stray and nested", "deep"],
)
def test_parsed_blocks_match_browser_rendering(markup, blocks):
    assert [block["text"] for block in parse_page(markup, 0)[0]] == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/![]-&#;= a\x00",
                "<p",
                "<li>",
                "</ul>",
                "<td>",
                "<nav>",
                "<h1 class>",
                "<svg>",
            ]
        )
    )
)
def test_handles_malformed_markup(fragments):
    blocks, outline = parse_page("".join(fragments), 0)
    assert all(block["text"] == block["text"].strip() != "" for block in blocks)
    weights = {block["node"]: 1.0 for block in blocks}
    assert len(
        main_text_nodes(
            [node | {"weight": weights.get(node["node"])} for node in outline], 0.5
        )
    ) == len(outline)


def test_node_importances_match_sequentially_merged_tree(spark):
    pages = [
        unlabelled_page(seed, paragraphs(seed % 9) * (1 + seed % 2))
        for seed in range(14)
    ]
    text_counts = defaultdict(Counter)
    style_counts = defaultdict(Counter)
    parents = {}
    for blocks, _ in (parse_page(page, 0) for page in pages):
        for node, text in {(block["node"], block["text"]) for block in blocks}:
            text_counts[node][text] += 1
        for block in blocks:
            parents[block["node"]] = block["parent"]
            style_counts[block["parent"]].update(
                [block["style"]] if block["style"] else []
            )

    def compute_metrics(node: int) -> tuple[float, ...]:
        n_pages = style_counts[parents[node]].total()
        entropies = [
            -sum(math.log(1 / n, n_pages + 3) / n for _ in range(n))
            for n in text_counts[node].values()
        ]
        n_styles = math.exp(
            -sum(
                n / n_pages * math.log(n / n_pages)
                for n in style_counts[parents[node]].values()
            )
        )
        content = 1 - fmean(entropies)
        presentation = 1 - 0.9 ** (n_styles - 1)
        return (
            sum(map(len, text_counts[node])),
            content,
            presentation,
            content + (1 - content) * presentation / 2,
        )

    pages_df = create_local_df(
        spark,
        [(n, "//site.example", page) for n, page in enumerate(pages + pages[:5])],
        PAGES_SCHEMA,
    )
    actual = (
        node_importances(parse_pages(pages_df))
        .select("n_chars", "content", "presentation", "importance")
        .collect()
    )
    assert list(map(tuple, sorted(actual))) == [
        pytest.approx(metrics) for metrics in sorted(map(compute_metrics, text_counts))
    ]


# Maps each host's page template to its expected main text, with blocks separated by "|".
SITES = {
    '<h1>{title}</h1><article class="post category-social"><p>{body}</article><div>{noise}</div>': "{title}|{body}",
    '<article class="post has-comments"><h2>{title}</h2><p>{body}</article>': "{title}|{body}",
    '<article><p>{body}<section id="related-work"><p>{noise}</section></article>': "{body}|{noise}",
    '<article><h1>{title}</h1><h2 class="sec">Method</h2><p>{body}</article>': "{title}|Method|{body}",
    "<div><p>{body}<table><tr><th>Name<th>Size<tr><td>{short}<td>1</table></div>": "{body}|Name|Size|{short}|1",
    '<div><p>{body}<ul><li><a href="/x">{short}</a></ul></div>': "{body}|{short}",
    '<article><p>{body}<section><h2>See</h2><ul><li><a href="/">{short}</a></section></article>': "{body}|See|{short}",
    '<div><div><h1>{title}</h1><p>{body}</div><div id="commentlist"><p>{more}</div></div>': "{title}|{body}",
    "<main><article><p>{more}</article><div><h2>Replies</h2><p>{body}</div></main>": "{more}",
    '<article><p>{noise}<div class="ad">{short}</div><ol class="comment-list"><li>{body}</ol></article>': "{noise}",
    "<div>{noise}</div><div><p>{body}<p>{short}</div>": "{body}|{short}",
    "<div><div><h2>{title}</h2><p>{body}</div><p>{noise}</div>": "{title}|{body}",
    "<div><p>{short}<div><p>{body}</div></div>": "{short}|{body}",
    '<div class="sidebar"><p>{body}</div>': "{body}",
    "<table><tr><td>Home<br>About<td><p>{body}<p>{short}<td>{noise}</table>": "{body}|{short}",
    "<h1>{title}</h1><p>{body}<h2>Notes</h2><ul><li>{short}</ul><div>{noise}</div>": "{title}|{body}|Notes|{short}",
    "<div><p>{noise}</div><div><p>{terms}</div>": "{noise}",
    "<article><p>{body}<div>Tell a friend</div></article>": "{body}",
}


def test_query_extracts_exact_articles_and_requires_entropy_weighting(
    spark, tmp_path, monkeypatch
):
    n_words = {"title": 5, "body": 200, "more": 130, "short": 6, "noise": 30}
    rows = []
    expected = {}
    for page_id, (template, article) in enumerate(list(SITES.items()) * 30):
        parts = {
            name: random_text(1000 * page_id + size, size)
            for name, size in n_words.items()
        } | {"terms": random_text(1, 300)}
        page = f"<div>Site name</div>{template.format(**parts)}<div>Imprint</div>"
        rows.append((page_id, f"//host{page_id % len(SITES)}.example", page))
        expected[page_id] = article.format(**parts).replace("|", "\n")
    create_local_df(spark, rows, PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    def find_mismatched_sites() -> set[str]:
        actual = dict(
            main_texts(spark, str(tmp_path)).select("page_id", "text").collect()
        )
        return {
            list(SITES)[page_id % len(SITES)]
            for page_id in expected
            if actual[page_id] != expected[page_id]
        }

    def compute_uniform_importances(parsed_df):
        overrides = {
            "importance": lit(1.0),
            "weight": col("weight") / col("importance"),
        }
        return node_importances(parsed_df).withColumns(overrides)

    assert find_mismatched_sites() == set()
    monkeypatch.setattr(style_tree, "node_importances", compute_uniform_importances)
    assert find_mismatched_sites() >= set(list(SITES)[-2:])


@pytest.mark.usefixtures("both_join_paths")
def test_entropy_alone_removes_boilerplate_despite_duplicate_articles(spark):
    articles = [paragraphs(seed) for seed in range(40)]
    articles += [paragraphs(3)] * 30 + [
        [*paragraphs(5), f"edition {i}"] for i in range(30)
    ]
    rows = [
        (n, f"https://Site.example/{n}", unlabelled_page(n, blocks))
        for n, blocks in enumerate(articles)
    ]
    result_df = extract_main_text(
        create_local_df(spark, rows, PAGES_SCHEMA), trust_markup=False
    )
    assert row_multiset(result_df, "page_id", "text") == Counter(
        enumerate(map("\n".join, articles))
    )


@pytest.mark.usefixtures("both_join_paths")
def test_prunes_low_weight_sibling_branches_even_when_unique_per_page(spark):
    # Maps several templates of one site, none with labelled boilerplate, to the parts that form the article.
    templates = {
        "<div>{noise}</div><div><h1>{title}</h1><p>{body}<ul><li>{short}</ul></div>": "title body short",
        "<div><h1>Site</h1></div><div><div><h1>{title}</h1></div><div>{body}</div></div><p>{noise}": "title body",
        "<center><h1>{title}</h1>{body}</center><center>{more}</center><center>{noise}</center>": "title body more",
        "<article><div><h1>{title}</h1>{body}</div><div>{short}</div></article><pre>{noise}": "title body short",
        "<section><h1>{title}</h1><p>{short}<div><h1>{part}</h1>{body}</div></section>": "title short part body",
        "<figure>{short}</figure><main><p>{body}</main>": "body",
        "<main><figure>{short}</figure><p>{body}</main>": "short body",
        "<div><h1>Site</h1></div>": "",
    }
    n_words = {"title": 5, "part": 3, "body": 200, "more": 150, "short": 6, "noise": 30}
    rows, expected = [], {}
    for page_id, (template, article) in enumerate(list(templates.items()) * 12):
        parts = {
            name: random_text(1000 * page_id + size, size)
            for name, size in n_words.items()
        }
        rows.append((page_id, "http://site.example", template.format(**parts)))
        expected[page_id] = "\n".join(parts[name] for name in article.split())
    result_df = extract_main_text(
        create_local_df(spark, rows, PAGES_SCHEMA), trust_markup=False
    )
    assert dict(result_df.select("page_id", "text").collect()) == expected


def test_keeps_article_when_all_site_pages_are_near_duplicates(spark):
    articles = [[*paragraphs(6), f"edition {i % 3}"] for i in range(9)]
    rows = [
        (n, "http://site.example", "<p>".join(["", *blocks]))
        for n, blocks in enumerate(articles)
    ]
    result_df = extract_main_text(create_local_df(spark, rows, PAGES_SCHEMA))
    assert row_multiset(result_df, "page_id", "text") == Counter(
        enumerate(map("\n".join, articles))
    )


def test_templates_are_detected_per_host(spark):
    render_page = "<div>Shared words</div><div>{}</div>".format
    rows = [
        (n, f"http://user@big.example:80/{n}", render_page(random_text(n, 9)))
        for n in range(9)
    ]
    rows += [
        (n, url, render_page("own"))
        for n, url in enumerate(["http://small.example/", None, "no url"], start=9)
    ]
    actual = dict(
        extract_main_text(create_local_df(spark, rows, PAGES_SCHEMA))
        .select("page_id", "text")
        .collect()
    )
    assert actual == {
        n: random_text(n, 9) if n < 9 else "Shared words\nown" for n in range(12)
    }


def test_removes_labelled_boilerplate_from_single_page_and_handles_edge_cases(spark):
    page = """<form><div class="has-sidebar"><header><p>Site</header><nav>Menu</nav><div id="cookieNotice">Accept</div>
        <article><header><h1><a href="/">Title</a></h1></header><p>Body with <a href="/x">a link</a>.
        <div class="ad-slot">Buy</div><ul><li>Point</ul><section class="comments"><article>First!</article></section>
        </article><aside>More</aside><div hidden>Teaser</div><footer>Imprint</footer></div></form>"""
    long_text = random_text(0, 200_000)
    cases = [
        (1, page, "Title\nBody with a link.\nPoint"),
        (2, "<nav>Menu</nav><footer>Imprint</footer>", ""),
        (3, None, ""),
        (None, "", ""),
        (4, long_text, long_text),
        (
            5,
            "".join(f"<div>{i}</div>" for i in range(20_000)),
            "\n".join(map(str, range(20_000))),
        ),
    ]
    rows = [
        (page_id, f"//host{page_id}.example", markup) for page_id, markup, _ in cases
    ]
    result_df = extract_main_text(
        create_local_df(spark, rows * 5, PAGES_SCHEMA).selectExpr(
            "*", "1 AS text", "2 AS host"
        )
    )
    assert row_multiset(result_df, "page_id", "text") == {
        (page_id, text): 5 for page_id, _, text in cases
    }


def extract_article_text(markup: str) -> str:
    blocks = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
    )
    block_texts = [
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    ]
    return "\n".join(filter(None, block_texts))


def test_query_returns_article_text_for_every_sample_page(spark, small_dir):
    pages = read_sample_rows(small_dir, "pages", ("page_id", "url", "html"))
    expected = Counter(
        (page_id, url, text := extract_article_text(markup), len(text))
        for page_id, url, markup in pages
    )
    assert row_multiset(main_texts(spark, small_dir)) == expected


def test_style_tree_cleans_sample_pages_without_semantic_markup(spark, small_dir):
    def strip_semantic_markup(markup: str) -> str:
        return re.sub(r"<(/?)(?:article|nav|footer|div)\b[^>]*>", r"<\1div>", markup)

    pages = read_sample_rows(small_dir, "pages", ("page_id", "url", "html"))
    rows = [
        (page_id, url, strip_semantic_markup(markup)) for page_id, url, markup in pages
    ]
    result_df = extract_main_text(
        create_local_df(spark, rows, PAGES_SCHEMA), trust_markup=False
    )
    expected = Counter(
        (page_id, extract_article_text(markup)) for page_id, _, markup in pages
    )
    assert (
        row_multiset(result_df, "page_id", "text") & expected
    ).total() >= 0.98 * len(pages)
