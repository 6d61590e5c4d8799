"""Test page extraction against pure Python. All pages here are synthetic and most are malformed."""

import html.entities
import json
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime
from html.parser import HTMLParser

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, repeat

from tests.made_up import (
    entry,
    make_fetch,
    make_league_page,
    make_match_page,
    make_payload_script,
)
from tests.support import assert_same_rows, evaluate_expression, records, table, values
from touchline.functions.markup import html_to_text
from touchline.functions.payloads import is_valid_json, script_payloads
from touchline.plans.pages.extraction import load_match_lineups
from touchline.sources import league_pages, match_pages
from touchline.sources.pages import rejected_fetches
from touchline.sources.tables import read_table

ESCAPE_FRAGMENTS = [
    r"\x22",
    r"\x5C",
    r"\xE9",
    r"ø",
    r"\'",
    r"\\",
    r"\n",
    r"\x4",
    r"\u12",
    r"\"",
]
ESCAPE_FRAGMENTS += ['"', '","', "x41", "u0041", "ł", "😀", "\n", "\t", "$1", " "]


def unescape(text: str) -> str:
    def decode_escape(match: re.Match) -> str:
        return chr(int(match[1][1:], 16)) if len(match[1]) > 1 else match[1]

    return re.sub(r"\\(x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|['\\])", decode_escape, text)


@hypothesis_settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(ESCAPE_FRAGMENTS), max_size=8).map("".join),
        min_size=100,
    )
)
def test_escapes_are_decoded_once_from_left_to_right(spark, texts):
    pages = [f"var data = JSON.parse('{text}'); other('x')" for text in texts]
    decoded = evaluate_expression(spark, script_payloads("x", "data"), pages)
    assert decoded == [[unescape(text)] for text in texts]


def test_extracts_first_complete_payload_with_exact_variable_name(spark):
    cases = {
        "var data2=JSON.parse('1'); var data\t=\nJSON.parse('2'); var data=JSON.parse('3')": [
            "2"
        ],
        "var Data=JSON.parse('1'); var olddata=JSON.parse('1'); myvar data=JSON.parse('1')": [],
        r"var data = JSON.parse('cut off\'": [],
        "var data = JSON.parse('" + r"\x41\'" * 200_000 + "')": ["A'" * 200_000],
        "": [],
        None: [],
    }
    assert evaluate_expression(spark, script_payloads("x", "data"), cases) == list(
        cases.values()
    )


def test_large_payload_is_not_truncated(spark):
    page = concat(lit("var data = JSON.parse('"), repeat(lit("a"), "x"), lit("')"))
    length = F.length(script_payloads(page, "data")[0])
    assert (
        spark.range(1).selectExpr("int(id) + 25000000 AS x").select(length).first()[0]
        == 25e6
    )


def test_is_valid_json_requires_exactly_one_complete_value(spark):
    valid = ['{"a": [1, null]}', " [] ", '"text"', "null", "-1.5e3", '{"a": 1, "a": 2}']
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        "{} {}",
        "1, 2",
        "1]",
        "['a']",
        "[1,]",
        "[NaN]",
        "01",
        "",
    ]
    assert (
        evaluate_expression(spark, is_valid_json("x"), valid + invalid)
        == [True] * 6 + [False] * 10
    )


def test_malformed_field_or_team_does_not_affect_others(spark):
    teams = {
        "1": {
            "title": "A",
            "history": [entry("2020-08-08", XG="1.5", ppda=7, scored=[1]), None],
        },
        "2": {
            "history": [
                entry("soon", ppda={"att": "9", "def": {}}, scored=2.0, missed=1.5)
            ]
        },
        "3": {"title": "No list", "history": "none"},
        "4": [],
        "five": {"title": "No id", "history": [entry("2020-08-08")]},
    }
    page = make_fetch(1, "league/La liga/2020", make_payload_script("teamsData", teams))
    pages_df = table(spark, "league_pages", [page])
    history_df = league_pages.history_entries(league_pages.parse_team_pages(pages_df))
    columns = "team_id entry_no team kickoff xg ppda_att scored missed pts".split()
    assert values(history_df, *columns) == [
        (1, 1, "A", datetime(2020, 8, 8), 1.5, None, None, None, 3),
        (1, 2, "A", None, None, None, None, None, None),
        (2, 1, None, None, None, 9.0, 2, None, 3),
    ]


def test_player_fields_flatten_to_any_depth(spark):
    record = {
        "Id": "7",
        "a": {"b": {"c": 1.5}, "empty": {}},
        "tags": ["é", {"x": None}],
        "n": None,
    }
    pages_df = table(
        spark, "league_pages", [make_league_page(1, players=["no object", record])]
    )
    fields_df = league_pages.explode_player_fields(league_pages.player_pages(pages_df))
    assert values(fields_df, "record_no", "field", "field_value") == [
        (2, "Id", "7"),
        (2, "a_b_c", "1.5"),
        (2, "n", None),
        (2, "tags", '["é",{"x":null}]'),
    ]


def test_player_fields_preserve_number_literals_and_strings(spark):
    players_json = r"""[{
        "big": 1e999, "long": 0.12345678901234567890, "round": 1e3, "minus": -0, "yes": true,
        "list": [1.50, "a \"1\" b", {"k": 2E2}], "text": "{\"not\": \"nested\"}", "empty": "",
        "a_b": 1, "a": {"b": 2}
    }]"""
    pages_df = table(spark, "league_pages", [make_league_page(1, players=players_json)])
    fields_df = league_pages.explode_player_fields(league_pages.player_pages(pages_df))
    assert values(fields_df, "field", "field_value") == [
        ("a_b", "1"),
        ("big", "1e999"),
        ("empty", ""),
        ("list", r'[1.50,"a \"1\" b",{"k":2E2}]'),
        ("long", "0.12345678901234567890"),
        ("minus", "-0"),
        ("round", "1e3"),
        ("text", '{"not": "nested"}'),
        ("yes", "true"),
    ]


def test_decodes_html5_character_references(spark):
    references = [f"&{name}" for name in html.entities.html5]
    references += "Vara&zcaron;din &Lstrok;od&zacute; &#146; &#129; &#x1F600; &#X41 &#0065x".split()
    references += "&amp;lt; &notit; &unknown; & &; &# &#x; &&gt;".split()
    references += ["&#0;", "&#xD800;", "&#99999999999;"]
    texts = [f"[{reference}]" for reference in references] + ["&lt;&gt;"]
    assert evaluate_expression(spark, html_to_text("x"), texts) == list(
        map(html.unescape, texts)
    )


def test_parses_rosters_from_valid_pages_and_reports_rejection_reasons(spark):
    pages = [
        make_match_page(
            1, 5, home=[], away=[{"id": "9", "time": 64.0}, {"id": 1.5}, "no object"]
        ),
        make_match_page(2, 6, home=[{"id": 1}], status=503),
        make_match_page(3, 6, home=[{"id": 1}], status=None),
        make_match_page(4, "latest", home=[{"id": 1}]),
        make_fetch(
            5,
            "match/7",
            make_payload_script(
                "rostersData", json.dumps({"h": {"1": {"id": 1}}})[:-1]
            ),
        ),
        make_fetch(6, "match/8", make_payload_script("rostersData", [])),
        make_fetch(7, "match/9", "<html>No payload</html>"),
        make_match_page(8, 10),
    ]
    parsed_df = match_pages.roster_pages(table(spark, "match_pages", pages))
    columns = [
        "match_id",
        "roster_id",
        "minutes",
        "date_text",
        "home_score",
        "away_score",
    ]
    assert values(match_pages.roster_rows(parsed_df), *columns) == [
        (5, 9, 64, "Aug 08 2020", 10, 2)
    ]
    reasons = dict(values(rejected_fetches(parsed_df), "fetch_id", "reason"))
    assert reasons == {
        2: "not_ok",
        3: "error",
        **dict.fromkeys([4, 5, 6, 7], "unusable"),
    }


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    def walk(self) -> Iterator:
        for child in self.children:
            yield child
            if isinstance(child, Element):
                yield from child.walk()

    def all(self, tag: str, css_class: str | None = None) -> list["Element"]:
        tag_matches = (
            node
            for node in self.walk()
            if isinstance(node, Element) and node.tag == tag
        )
        return [
            n
            for n in tag_matches
            if css_class in [None, *n.attributes.get("class", "").split()]
        ]

    def first(self, tag: str, css_class: str | None = None) -> "Element":
        return next(iter(self.all(tag, css_class)), Element("absent"))

    @property
    def text(self) -> str | None:
        text_nodes = (node for node in self.walk() if isinstance(node, str))
        return None if self.tag == "absent" else "".join(text_nodes).strip()


class HtmlTreeParser(HTMLParser):
    def __init__(self, page: str):
        super().__init__()
        self.open = [Element("root")]
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in ("br", "img", "input", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if indexes := [i for i, element in enumerate(self.open) if element.tag == tag]:
            del self.open[indexes[-1] :]

    def handle_data(self, data):
        self.open[-1].children.append(data)


def reference_parse_date(text: str | None):
    for date_format in ("%b %d %Y", "%Y-%m-%d"):
        try:
            return datetime.strptime(text or "", date_format).date()
        except ValueError:
            continue
    return None


def reference_parse_page(page: str) -> tuple[dict, list[dict]]:
    """Parse a page into an element tree and return its match header and players."""
    root = HtmlTreeParser(page).open[0]
    breadcrumbs = root.first("ul", "breadcrumb").all("li")
    title = root.first("div", "header-wrapper").first("span")
    home, away, *_ = [*title.all("a"), Element("absent"), Element("absent")]
    score = None
    if away.tag == "a":
        nodes = list(title.walk())
        score_nodes = nodes[
            nodes.index(home) + 1 + len(list(home.walk())) : nodes.index(away)
        ]
        score_text = "".join(node for node in score_nodes if isinstance(node, str))
        score = re.fullmatch(r"(\d+) - (\d+)", score_text.strip())
    header = {
        "date_text": breadcrumbs[-1].text if breadcrumbs else None,
        "match_date": (
            reference_parse_date(breadcrumbs[-1].text) if breadcrumbs else None
        ),
        "home_team": home.text,
        "away_team": away.text,
        "home_score": score and int(score[1]),
        "away_score": score and int(score[2]),
    }
    players = [
        {
            "h_a": side[0],
            "slot": slot,
            "player_id": (
                int(raw_id)
                if (raw_id := label.attributes.get("data-id", "")).isdigit()
                else None
            ),
            "player": label.first("span", "player-name").text,
            "position": label.first("span", "player-position").text,
            "player_time": label.first("span", "player-time").text,
        }
        for side in ("home", "away")
        for slot, label in enumerate(
            root.first("div", f"roster-{side}").all("label", "player"), 1
        )
    ]
    return header, players


def reference_parse_tables(fetches: list[dict]) -> tuple[list[dict], list[dict]]:
    headers, lineups = [], {}
    for fetch in sorted(fetches, key=lambda fetch: fetch["fetch_id"]):
        url_match = re.search(r"/match/(\d+)$", fetch["url"])
        if fetch["status"] == 200 and url_match:
            header, players = reference_parse_page(fetch["html"] or "")
            header["match_id"] = int(url_match[1])
            headers.append(header | {"fetch_id": fetch["fetch_id"]})
            del header["date_text"]
            if players:
                lineups[header["match_id"]] = [header | player for player in players]
    return headers, [row for rows in lineups.values() for row in rows]


def make_edge_case_markup(rng: random.Random) -> str:
    def make_tag(name: str, css_class: str, content: str, extra_attr: str = "") -> str:
        classes = rng.choice(['"{}"', "'wide {}'", '"{} x-{}"', "{}"]).replace(
            "{}", css_class
        )
        noise_attr = rng.choice(["", 'title="a > b"', 'data-class="player"'])
        attributes = [f"class={classes}", extra_attr, noise_attr]
        name = rng.choice([name, name.upper()])
        markup = f"<{name} {' '.join(rng.sample(attributes, 3))}>{content}</{name}>"
        return rng.choice([markup] * 9 + [""])

    def make_text() -> str:
        names = [
            "1860 A-B 04",
            "O&#x27;Né &amp; Co",
            " <b>B</b>&nbsp;<span>X</span>\n",
            "&amp;lt;",
        ]
        return rng.choice(
            [*names, "a &lt; b &apos;c&apos;", "R&D", "&Scaron;&#128512;", ""]
        )

    def make_player() -> str:
        spans = [
            make_tag("span", f"player-{part}", make_text())
            for part in ("name", "position", "time")
        ]
        data_id = rng.choice(
            [*(f"data-id={i}" for i in ('"7"', "'5000000000'", 8, '"x"')), ""]
        )
        label = make_tag(
            "label", "player", "<input>" + "".join(rng.sample(spans, 3)), data_id
        )
        depth = rng.choice([0, 0, 1, 40])
        return (
            "<div>" * depth
            + label
            + "</div>" * depth
            + make_tag("label", "player-group", make_text())
        )

    date_text = rng.choice(["Aug 08 2020", " <i>2020-08-08</i> ", "Feb 30 2020", ""])
    score = rng.choice([" 10 - 12 ", " <span>0 - 3</span> ", " vs ", " 1 - 2 (pens) "])
    links = f'<a href="#">{make_text()}</a>{score}' + rng.choice(
        [f"<a>{make_text()}</a>"] * 5 + [""]
    )
    parts = [
        '<ul class="menu"><li>Jan 01 2000</li></ul><label class="player">Outside</label>',
        '<!-- <ul class="breadcrumb"><li>Hidden</li></ul> -->',
        """<script>let a = '<div class="roster-home"><label class="player">';</script>""",
        make_tag(
            "ul",
            "breadcrumb",
            f'<li><a href="/">Home</a></li><li class="last">{date_text}</li>',
        ),
        make_tag(
            "div",
            "header-wrapper",
            f"<a>Up</a><div></div><span>{links}</span><span>1 - 9</span>",
        ),
        make_tag(
            "div",
            "roster-home",
            "".join(make_player() for _ in range(rng.randrange(4))),
        ),
        make_tag(
            "div",
            "roster-away",
            "".join(make_player() for _ in range(rng.randrange(3))),
        ),
    ]
    return "\n".join(rng.sample(parts, len(parts)))


@pytest.fixture(scope="module")
def odd_pages() -> list[dict]:
    rng = random.Random(3)
    pages = [
        make_fetch(fetch_id, f"match/{fetch_id % 90}", make_edge_case_markup(rng))
        for fetch_id in range(150)
    ]
    truncated = (
        '<div class="roster-home"><label class="player"><span class="player-name">Cut o'
    )
    corrupt_pages = [
        make_fetch(200 + n, f"match/{n}", page)
        for n, page in enumerate([None, "", truncated])
    ]
    return pages + corrupt_pages


def test_edge_case_headers_match_reference_parser(spark, odd_pages):
    headers, _ = reference_parse_tables(odd_pages)
    assert_same_rows(
        match_pages.parse_match_headers(table(spark, "match_pages", odd_pages)), headers
    )


def test_edge_case_lineups_match_reference_parser(spark, odd_pages):
    _, lineups = reference_parse_tables(odd_pages)
    assert_same_rows(
        match_pages.parse_match_lineups(table(spark, "match_pages", odd_pages)), lineups
    )


def test_stored_page_lineups_match_reference_parser(spark, data):
    _, lineups = reference_parse_tables(records(read_table(spark, data, "match_pages")))
    assert_same_rows(load_match_lineups(spark, data), lineups)
