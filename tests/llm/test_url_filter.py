import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from billsieve.llm.jobs import SITE_RULES, url_verdicts
from billsieve.llm.sql import URL_VERDICTS
from billsieve.llm.url_filter import GlobAutomaton, Rule, apply_url_rules
from tests.llm.corpus import (
    EXTRA_COLUMNS,
    assert_extra_columns_preserved,
    get_executed_plan,
)
from tests.support import assert_matches_sql, collect_rows


@pytest.mark.parametrize("seed", range(10))
def test_glob_automaton_matches_regex_reference(seed):
    rng = random.Random(seed)
    globs = [
        "".join(rng.choices("aab😀#?*", k=rng.choice([0, 3, 5, 9, 70, 150])))
        for _ in range(40)
    ]
    texts = ["".join(rng.choices("ab😀#z", k=rng.randint(0, 9))) for _ in range(300)]
    texts += [
        glob.replace("*", "z" * rng.randint(0, 2)).replace("?", "y") for glob in globs
    ]
    patterns = [
        re.compile(re.sub(r"\*+", "[^#]*", glob).replace("?", "[^#]")) for glob in globs
    ]
    expected = [
        next((n for n, pattern in enumerate(patterns) if pattern.fullmatch(text)), -1)
        for text in texts
    ]
    assert GlobAutomaton(globs).first_matches(texts).tolist() == expected


CASES = [
    (
        "https://WWW.Example.COM/en/a?b#c",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    ("http://a.com?next=http://b.net/es/", "a.com", "", None, "allow"),
    ("http://a.org/b.net/es/", "a.org", "/b.net/es/", None, "allow"),
    ("http://É.net:80/es/", "É.net:80", "/es/", None, "block"),
    ("://net/fr/\n", "net", "/fr/\n", "net/fr/", "block"),
    ("http://casino-win.example.org/", "casino-win.example.org", "/", None, "block"),
    ("http://casino-win.example.com/", "casino-win.example.com", "/", "com/", "allow"),
    (
        "http://a.org/" + "x" * 50_000 + "/cart/",
        "a.org",
        "/" + "x" * 50_000 + "/cart/",
        None,
        "block",
    ),
    *[(url, "", "", None, "allow") for url in (None, None, "", "example.com/en/")],
]


def test_classifies_edge_case_urls_without_shuffle(spark):
    pages = spark.createDataFrame(
        [(None, case[0]) for case in CASES], "page_id bigint, url string"
    )
    result = apply_url_rules(
        pages.withColumns(
            {name: lit(name) for name in ("host", "outcome", *EXTRA_COLUMNS)}
        ),
        SITE_RULES,
    )
    actual = collect_rows(result)
    assert [
        tuple(row[name] for name in ("url", "host", "path", "rule", "verdict"))
        for row in actual
    ] == CASES
    assert_extra_columns_preserved(actual)
    assert "Exchange" not in get_executed_plan(result)
    assert collect_rows(apply_url_rules(pages.limit(0), SITE_RULES)) == []


# The username and password are dummy test credentials.
URL_VARIANTS = {
    "http://guest:secret@ads.example.org/": ("ads.*", "block"),
    "http://a.net.:8080/es/": ("net/es/", "block"),
    "http://a.net/%65%73/": ("net/es/", "block"),
    "http://a.net//en/%2e%2E/./fr/x": ("net/fr/", "block"),
    "http://a.org/../wp-admin/x/..": ("*/wp-admin/", "block"),
    "http://www.example.com:443/en/": ("www.example.com/en/", "allow"),
    "http://a.net/es%2F": (None, "allow"),
    "http://a.org/cart/../%ff%": (None, "allow"),
    "http://casino.example@a.org/": (None, "allow"),
}


def test_url_variants_get_same_verdict_as_canonical_url(spark, tmp_path):
    rng = random.Random(1)
    path_tokens = [
        "/",
        "/",
        "/",
        ".",
        "..",
        "es",
        "%65s",
        "%2e",
        "%2F",
        "%",
        "cart",
        "é",
    ]
    urls = [
        *URL_VARIANTS,
        *(
            "http://a.net/" + "".join(rng.choices(path_tokens, k=6))
            for _ in range(2_000)
        ),
        None,
        "",
    ]
    pq.write_table(
        pa.table({"page_id": range(len(urls)), "url": urls}), tmp_path / "pages.parquet"
    )
    result = url_verdicts(spark, str(tmp_path))
    actual = {
        urls[row["page_id"]]: (row["fallback"], row["verdict"])
        for row in collect_rows(result)
    }
    assert {url: actual[url] for url in URL_VARIANTS} == URL_VARIANTS
    assert_matches_sql(result, URL_VERDICTS, str(tmp_path))


def test_block_wins_ties_and_default_applies_without_rules(spark):
    pages = spark.createDataFrame([("http://ab.org/",)], "url string")
    assert (
        apply_url_rules(
            pages, [Rule("allow", "?b.org"), Rule("block", "a?.org")]
        ).first()["rule"]
        == "a?.org"
    )
    assert apply_url_rules(pages, [], [], default="block").first()["verdict"] == "block"


def test_url_verdicts_job_matches_sql_reference(spark, sample_dir):
    assert_matches_sql(url_verdicts(spark, sample_dir), URL_VERDICTS, sample_dir)
