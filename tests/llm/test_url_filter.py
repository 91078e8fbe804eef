import re

from tabfit.llm.queries import URL_RULES, url_verdicts
from tabfit.llm.url_filter import filter_urls
from tabfit.tables.bounded import create_local_df
from tests.llm.corpus import table
from tests.support import assert_same_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
RULE_SCHEMA = "action string, host string, path string"


def expected_rule_match(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), domain + prefix, action)
        for action, domain, prefix in URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def test_longest_matching_rule_takes_precedence(spark):
    urls = [
        "https://WWW.Example.com/en/1?to=http://x.net/fr/",
        "http://a.b.example.com/en/#top",
        "http://notexample.com/en/",
        "http://example.com/EN/",
        "http://example.com",
        "http://example.net:80/es/",
        "http://ÄB.net/fr/" + "x" * 100_000,
        "http://" + "a." * 20_000 + "net/es/\n",
        "http://example.org?q=/en/",
        "example.com/en/",
        "://",
        "",
        None,
    ]
    rows = [
        *((page_id, url, None) for page_id, url in enumerate(urls)),
        *[(None, urls[1], "")] * 2,
    ]
    rules_df = table(
        spark, [*URL_RULES, ("block", None, "/"), (None, "org", None)], RULE_SCHEMA
    )
    verdicts_df = filter_urls(table(spark, rows, PAGE_SCHEMA), rules_df)
    assert_same_rows(
        verdicts_df,
        [(page_id, url, *expected_rule_match(url)) for page_id, url, _ in rows],
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    def canonical_link(url):
        return f'<LINK href="{url}" rel="alternate Canonical">'

    pages = {
        "http://a.test/1": (
            canonical_link("https://BAD.test/x?a=1&amp;b=2#top"),
            "block",
        ),
        "http://a.test/dir/2": (canonical_link("../1"), "block"),
        "http://a.test/3": (
            "<meta http-equiv=refresh content=\"0; URL='/dir/2'\">",
            "block",
        ),
        "http://b.test/4": (
            "<base href='http://a.test/'>" + canonical_link("3"),
            "block",
        ),
        "http://good.test/": (canonical_link("http://bad.test/y"), "allow"),
        "http://tie.test/": (None, "allow"),
        "https://short.test": (None, "block"),
        "http://a.test/5": (
            "<!-- {0} --><script>{0}</script>".format(canonical_link("/1")),
            "allow",
        ),
        "http://a.test/6": (
            canonical_link("http://[broken") + canonical_link("/5"),
            "allow",
        ),
        "http://a.test/1?page=2": ('<a href="http://bad.test/">canonical</a>', "allow"),
        None: (canonical_link("http://bad.test/"), "allow"),
    }
    rules = [("block", "bad.test", "/"), ("allow", "good.test", "/")]
    rules += [("block", "tie.test", "/"), ("allow", "TIE.test", "/")]
    redirects = [
        ("http://short.test/", "http://hop.test/"),
        ("http://hop.test/", "http://bad.test/z"),
    ]
    verdicts_df = filter_urls(
        table(spark, [(0, url, html) for url, (html, _) in pages.items()], PAGE_SCHEMA),
        table(spark, rules, RULE_SCHEMA),
        create_local_df(spark, [*redirects, (None, None)], "url string, target string"),
    )
    expected = [(url, verdict) for url, (_, verdict) in pages.items()]
    assert_same_rows(verdicts_df.select("url", "verdict"), expected)


def test_report_applies_url_rules(tables):
    expected = [
        (page["page_id"], *expected_rule_match(page["url"]))
        for page in tables.rows("pages")
    ]
    assert_same_rows(tables.run(url_verdicts), expected)
