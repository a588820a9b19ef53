"""Tests for store page scraping. The pages are synthetic, and any malformed HTML is deliberate."""

import html
import re

import pytest

from launchcast.operators.store_html import scrape_pages
from launchcast.plans.collection.queries import scrape_store_pages
from launchcast.sources.tables import create_local_df
from tests.support import collect_by_key, run_sql

DESCRIPTION_OPEN_TAG = '<div id="game_area_description">'
PAGE_CASES = {
    "no page": (None, (None, [], 0)),
    "empty description": (f"{DESCRIPTION_OPEN_TAG} </div>", ("", [], 0)),
    "nested elements": (
        f"{DESCRIPTION_OPEN_TAG}a<div>b</div> c\n d </div>after",
        ("a b c\n d", [], 0),
    ),
    "unclosed children": (
        f"{DESCRIPTION_OPEN_TAG}<p>a<ul><li>b<li>c</ul><br>d</div>after",
        ("a b c d", [], 0),
    ),
    "first description only": (
        f"{DESCRIPTION_OPEN_TAG}a</div>{DESCRIPTION_OPEN_TAG}b</div>",
        ("a", [], 0),
    ),
    "closed with its parent": (
        f"<section>{DESCRIPTION_OPEN_TAG}a</section>after",
        ("a", [], 0),
    ),
    "entities": (
        f"{DESCRIPTION_OPEN_TAG}&nbsp;a &amp; b&#9733;&nbsp;</div>",
        ("a & b★", [], 0),
    ),
    "bare less-than sign": (f"{DESCRIPTION_OPEN_TAG}1 <  2</div>", ("1 <  2", [], 0)),
    "comments": (
        f'{DESCRIPTION_OPEN_TAG}a<!-- </div><a class="app_tag">x</a> -->b</div>',
        ("a b", [], 0),
    ),
    "scripts and styles": (
        f'{DESCRIPTION_OPEN_TAG}<script>"</div><a class=app_tag>"</script>a<style>p{{}}</style>',
        ("a", [], 0),
    ),
    "unknown declaration": (f"{DESCRIPTION_OPEN_TAG}a<![what]>b</div>", ("a b", [], 0)),
    "declarations and instructions": (
        f"{DESCRIPTION_OPEN_TAG}a<!DOCTYPE x>b<?pi?>c</div>",
        ("a b c", [], 0),
    ),
    "cut off in text": (f"{DESCRIPTION_OPEN_TAG}<p>salt &amp", ("salt &", [], 0)),
    "cut off in a tag": (f'{DESCRIPTION_OPEN_TAG}a<p class="x', ("a", [], 0)),
    "tag links": (
        "<A CLASS='x app_tag'> a <b>b </b></A><a class=app_tag></a><a title='>' class=app_tag>a</a>"
        "<div class=app_tag>+</div><a class=app_tags>no</a><a class=App_Tag>no</a><a class>no</a>",
        (None, ["ab", "", "a"], 0),
    ),
    "screenshots": (
        '<img class="a\thighlight_screenshot"><div class="highlight_screenshot"/><a class="highlight_screenshot_link">',
        (None, [], 2),
    ),
    "deep nesting": (
        DESCRIPTION_OPEN_TAG + "<b>" * 50_000 + "a" + "</i>" * 50_000,
        ("a", [], 0),
    ),
}


@pytest.fixture(scope="module")
def scraped(spark):
    pages_df = create_local_df(
        spark,
        [(n, page) for n, (page, _) in enumerate(PAGE_CASES.values())],
        "appid bigint, body string",
    )
    return dict(zip(PAGE_CASES, sorted(scrape_pages(pages_df).collect()), strict=True))


@pytest.mark.parametrize("name", PAGE_CASES)
def test_scrape_pages_extracts_expected_fields(scraped, name):
    assert scraped[name][1:] == PAGE_CASES[name][1]


def test_scraped_sample_pages_match_regex_reference(spark, small_dir):
    latest_pages = run_sql(
        small_dir,
        """SELECT appid, first(body ORDER BY fetched_at DESC, fetch_id DESC) AS body
           FROM responses WHERE feed = 'store' AND status = 200 GROUP BY appid""",
    )
    tag_pattern = r"""<(?:"[^"]*"|[^">])*(?:>|$)"""

    def extract_text_fragments(markup: str) -> list[str]:
        return [
            fragment
            for text in re.split(tag_pattern, markup)
            if (fragment := html.unescape(text).strip())
        ]

    scraped = collect_by_key(scrape_store_pages(spark, small_dir))
    assert len(scraped) == latest_pages.num_rows
    for appid, body in zip(*latest_pages.to_pydict().values(), strict=True):
        page = re.sub(
            r"<!--.*?-->|<(script|style)>.*?</\1>",
            "<hidden>",
            body or "",
            flags=re.DOTALL,
        )
        description_match = re.search(
            r'<div id="game_area_description".*?(?=<div (id=|class="footer")|\Z)',
            page,
            re.DOTALL,
        )
        links = re.findall(r"""(?is)<a [^<]*?\bapp_tag["']?>(.*?)</a>""", page)
        assert scraped[appid] == {
            "appid": appid,
            "description": description_match
            and " ".join(extract_text_fragments(description_match[0])),
            "user_tags": ["".join(extract_text_fragments(link)) for link in links],
            "n_screenshots": page.count('highlight_screenshot"'),
        }
