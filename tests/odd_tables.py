"""Small, deterministic tables of schema-valid edge cases. All data is synthetic and much of it is malformed."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import count
from random import Random

from tests import builders as b

_DAYS = [
    date(2023, 12, 29) + timedelta(days=offset)
    for offset in (0, 1, 3, 7, 10, 19, 31, 35, 38, 62, 72)
]
_PRICES = [None, 0.0, -3.5, float("nan"), float("inf"), -0.04, 0.05, 312.25, 3122.5]
_DATE_TEXTS = [
    None,
    "",
    " 20230801\t",
    "20230231",
    "+7",
    "9" * 20,
    "2023-08-01",
    'a,"b"\nc',
    "x\r\ny\r",
    "N/A",
    "미정",
    "\\",
]
_PUBLISHED = [
    "5 Jan 2024",
    "29&nbsp;DEC\n2023",
    "2024-02-29",
    "31 Feb 2024 or 2024-03-01",
    "14 and 2024",
    "soon",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    dice = Random(seed)
    runs = [
        b.run(
            2**33 - i,
            dice.choice(_DAYS),
            dice.choice([1, 1, 1, 2, 3, 99]),
            dice.choice([0, 0, 200, 600, 90_000]),
        )
        for i in range(70)
    ]
    pages, workbooks = _random_fetches(dice, runs)
    sheets = [
        {
            "sheet_id": n,
            "feed_id": dice.choice([1, 1, 2]),
            "run_date": dice.choice(_DAYS),
        }
        for n in range(60)
    ]
    log_tables = {
        "runs": runs[3:],
        "report_pages": pages,
        "workbooks": workbooks,
        "sheet_cells": [
            cell
            for sheet_id in range(3, 63)
            for cell in b.sheet_cells(sheet_id, _random_sheet_grid(dice))
        ],
        "price_history": _random_price_entries(dice),
        "redirects": _random_link_checks(dice),
        "page_labels": [
            {"capture_id": dice.choice(pages)["capture_id"], "kind": dice.choice("ab")}
            for _ in range(90)
        ],
    }
    with_duplicates = {
        name: rows + dice.choices(rows, k=len(rows) // 8)
        for name, rows in log_tables.items()
    }
    hubs = {1: "gulf", 2: "gulf", 3: None, 4: "gulf", 5: "Gulf", 6: "gulf", 50: "idle"}
    urls = [
        None,
        "mailto:x",
        "https://a.example",
        "http://a.example?q=/",
        "x://b/c://d",
    ]
    return {
        name: dice.sample(rows, len(rows)) for name, rows in with_duplicates.items()
    } | {
        "feeds": [
            {"feed_id": feed_id, "site_root": _site_root(feed_id), "hub": hub}
            for feed_id, hub in hubs.items()
        ],
        "archived_sheets": sheets,
        "pages": [
            {"page_id": n, "url": dice.choice(urls), "html": row["html"]}
            for n, row in enumerate(pages[:80])
        ],
    }


def _site_root(feed_id: int) -> str:
    return "" if feed_id == 99 else f"https://feed-{feed_id}.example"


def _biased_choice(dice: Random, default, *alternatives):
    return default if dice.random() < 0.85 else dice.choice(alternatives)


def _random_fetches(dice: Random, runs: list[dict]) -> tuple[list[dict], list[dict]]:
    ids, pages, workbooks = count(-20), [], []

    def generate_attempts(run: dict):
        for _ in range(_biased_choice(dice, 1, 0, 2, 2, 3)):
            yield {
                "seconds": _biased_choice(
                    dice,
                    10,
                    310,
                    310.000001,
                    610,
                    611,
                    3600,
                    3601,
                    64_500,
                    65_000,
                    400_000,
                ),
                "status": _biased_choice(dice, 200, None, 503, 200),
                "run_date": _biased_choice(
                    dice, run["run_date"], run["run_date"] + timedelta(days=40)
                ),
                "feed_id": _biased_choice(dice, run["feed_id"], run["feed_id"], 2),
            }

    for run in runs:
        site_root = _site_root(run["feed_id"])
        page_specs = [
            ("listing", "/list", _random_listing_page),
            ("search", "/find", _random_search_page),
            ("report", "/d?a=1&b", _random_daily_page),
        ]
        page_specs += [
            ("report", "/w", _random_weekly_page),
            ("report", "/m", _random_monthly_page),
            ("report", f"/e{dice.randrange(9)}", _random_daily_page),
        ]
        for role, path, make_page in page_specs:
            for fields in generate_attempts(run):
                full_html = make_page(dice)
                html = _biased_choice(
                    dice,
                    full_html,
                    full_html,
                    None,
                    "",
                    " \n\xa0",
                    full_html[: full_html.index("</body>")],
                    full_html.upper().replace("&", "+"),
                )
                pages.append(
                    b.capture(
                        next(ids),
                        html,
                        _biased_choice(dice, role, role, role, "Report"),
                        site_root + path,
                        run,
                        **fields,
                    )
                )
        for fields in generate_attempts(run):
            xlsx_bytes = b.xlsx_from_grid(_random_sheet_grid(dice))
            content = _biased_choice(
                dice, xlsx_bytes, None, b"", xlsx_bytes[:-30], b"<html>"
            )
            workbooks.append(
                b.download(next(ids), content, f"{site_root}/t.xlsx", run, **fields)
            )
    return pages, workbooks


def _random_listing_page(dice: Random) -> str:
    daily_title = _biased_choice(
        dice, b.DAILY_TITLE, "<b>daily</b>&nbsp; NORTH\nAmerica", "Daily NorthAmerica"
    )
    return b.page(
        f"<!-- {b.link('/draft', b.DAILY_TITLE)} -->",
        b.link(
            _biased_choice(dice, "/d?a=1&b", None, "", "//d", "d"),
            f"{daily_title} - {dice.choice(_PUBLISHED)}",
        ),
        b.link(
            _biased_choice(dice, "/m", None, "https://other.example/m"),
            f"{b.MONTHLY_TITLE}, January",
        ),
        *(
            b.link(
                f"/d{dice.randrange(4)}", f"{b.DAILY_TITLE} {dice.choice(_PUBLISHED)}"
            )
            for _ in range(2)
        ),
        b.link("/", "2024"),
        f"<A title='a > b' HREF=/open>{b.MONTHLY_TITLE} and {b.WEEKLY_TITLE}",
    )


def _random_search_page(dice: Random) -> str:
    suffixes = [
        "Issue 7",
        "ISSUE12 (Revised)",
        "Reissue 2 of Issue 900",
        "Archive",
        f"Issue {'9' * 20}",
        "Issue 12",
        "Issue 3",
    ]
    other_hits = [
        (dice.choice([None, "", "/x"]), dice.choice(suffixes))
        for _ in range(_biased_choice(dice, 3, 0, 9, 10))
    ]
    hits = [
        *other_hits,
        ("/w", _biased_choice(dice, "Issue 13", "Issue 12", "Issue 200000")),
    ]
    return b.page(
        b.link("/other", "Outlook Issue 99"),
        *(b.link(href, f"{b.WEEKLY_TITLE} {text}") for href, text in hits),
    )


def _random_daily_page(dice: Random) -> str:
    labels = dice.sample(
        ["January", "feb", "MARCH", "December", "Sept", "Prompt"], dice.randrange(6)
    )
    low_prices = [dice.choice([0, 300, 310.25, 1200]) for _ in labels]
    gallon_quotes = [
        f"{label} {_biased_choice(dice, f'{low:,}', '.5', '5.', '7', '1.2.3')} "
        f"{_biased_choice(dice, 'to', 'TO')}&nbsp;{low * 1.01:.2f} fob"
        for label, low in zip(labels, low_prices)
    ]
    ton_quotes = tuple(
        f"{label} {low * _biased_choice(dice, 2.99, 3.5):,.0f} to {low * 3.02:,.0f}"
        for label, low in zip(labels, low_prices)
    )
    heading = _biased_choice(
        dice,
        "Benzene (Houston, TX basis)",
        "<b>BENZENE</b> (Houston,TX Basis)",
        "Benzol (Gulf basis)",
    )
    return b.page(
        b.paragraphs(f"Out {dice.choice(_PUBLISHED)}"),
        _biased_choice(
            dice,
            b.product_block(heading, gallon_quotes, ton_quotes),
            b.paragraphs(heading, *gallon_quotes),
        ),
        b.product_block(
            "Toluene (Gulf basis)",
            ["May 280 to 282\r\n  May 1 to 2"],
            ("May 850 to 860",),
        ),
        b.link(
            _biased_choice(dice, f"/e{dice.randrange(14)}", ""),
            _biased_choice(dice, "Previous edition", "PREVIOUS  edition", "Next"),
        ),
    )


def _random_weekly_page(dice: Random) -> str:
    first_link = _biased_choice(
        dice,
        b.link("/t.pdf", "Text"),
        b.link("", "t.xlsx"),
        b.link(None, "t.xlsx"),
        b.link("/T.XLSX", "T"),
    )
    return b.page(
        first_link,
        b.link("/t.xlsx", "Tables"),
        b.link("/get?f=1", "<i>freight</i>.xlsx"),
    )


def _random_monthly_page(dice: Random) -> str:
    mentions = [
        "a settlement price of $3.45675 per gallon",
        "AN AVERAGE VALUE OF <b>$0</b> PER GALLON",
        "an average value of &#36;3.1 per gallon",
        "a settlement price of $1,003.45 per gallon",
        "a final figure of $ 3.5, or $4 $x",
        "no deal",
    ]
    return b.page(
        b.paragraphs(
            _biased_choice(dice, "", "$5"),
            dice.choice(_PUBLISHED),
            *dice.sample(mentions, dice.choice([1, 2])),
        )
    )


def _random_sheet_grid(dice: Random) -> list[list]:
    series = dice.sample(
        [
            ("Benzene", "Spot"),
            ("Toluene", "Spot"),
            (" Benzene\xa0", "Spot "),
            ("Benzene", "Term"),
        ],
        3,
    )
    market_header = [
        _biased_choice(dice, "MARKET", " market ", "Product", "Benzene market"),
        *(cell for product, _ in series for cell in (product, None)),
    ]
    type_header = [
        _biased_choice(dice, "TYPE", "Spot price type", None),
        *(
            cell
            for _, price_type in series
            for cell in (price_type, _biased_choice(dice, "", " "))
        ),
    ]
    weekly_rows = [
        [
            _biased_choice(
                dice,
                date(2023, 12, 1) + timedelta(weeks=dice.randrange(5)),
                "8 DEC 2023",
                "Source: the desk",
                None,
            ),
            *(
                _biased_choice(
                    dice,
                    300 + 2 * i,
                    0,
                    299.5,
                    "1,316",
                    " +3.1e2 ",
                    "316f",
                    "NaN",
                    None,
                )
                for i in range(6)
            ),
        ]
        for _ in range(dice.choice([1, 3, 12]))
    ]
    body = _biased_choice(
        dice,
        [market_header, type_header, *weekly_rows],
        [market_header, *weekly_rows, [None, *type_header[1:]]],
        [market_header, type_header, [], *weekly_rows],
    )
    preamble = [["Market tables 📈"]] + [[]] * _biased_choice(dice, 0, 17, 18, 19)
    width = _biased_choice(dice, 9, 2, 4, 6)
    return [row[:width] for row in preamble + body] + [
        [None] * 11 + [_biased_choice(dice, "", "", "note")]
    ]


def _random_price_entries(dice: Random) -> list[dict]:
    ids, rows = count(-50), []
    days = [
        day
        for n in range(300)
        if (day := date(2023, 2, 1) + timedelta(days=n)).day <= 9 or day.day >= 29
    ]
    curves = {
        (day, source): 300 + dice.randrange(60) / 4 for day in days for source in "abc"
    }
    # Feed 2 duplicates feed 1 at first; later, feed 3 duplicates feed 2. Feed 6 is constant and feed 4 has a long gap.
    sources = {1: "aa", 2: "ab", 3: "cb", 4: "bc", 5: "cc", 6: "--", 99: "ca"}
    for feed_id, (early_source, late_source) in sources.items():
        for day in (day for day in days if feed_id != 4 or not 4 <= day.month <= 7):
            base_price = (
                curves.get((day, early_source if day.month < 7 else late_source), 250.0)
                + (feed_id in (5, 99)) * feed_id
            )
            for ordinal in (
                n
                for n in (0, 1, 2, 3, 4, 7)
                if dice.random() < (0.95 if n < 3 else 0.3)
            ):
                reference_date = (
                    (day + timedelta(days=5)).replace(day=1) if ordinal == 4 else day
                )
                for _ in range(_biased_choice(dice, 1, 2, 5)):
                    fields = {
                        "reference_date": _biased_choice(
                            dice, f"{reference_date:%Y%m%d}", *_DATE_TEXTS
                        ),
                        "actual_date": _biased_choice(
                            dice,
                            f"{day - timedelta(days=dice.randrange(2)):%Y%m%d}",
                            *_DATE_TEXTS,
                        ),
                        "recorded_at": b.timestamp_at(
                            day, dice.choice([0, 0, 20, 70, 200_000])
                        ),
                    }
                    price = base_price + ordinal * (day.day % 3 - 1)
                    price = (
                        price
                        if feed_id == 6
                        else _biased_choice(dice, price, *[price] * 9, *_PRICES)
                    )
                    rows.append(
                        b.price_entry(next(ids), day, price, ordinal, feed_id, **fields)
                    )
    return [*rows, b.price_entry(next(ids), days[0], None, feed_id=8)]


def _random_link_checks(dice: Random) -> list[dict]:
    redirects = [(f"c{n}", f"c{n + 1}", 301) for n in range(37)] + [
        ("self", "self", 302),
        ("into", "l0", 307),
    ]
    redirects += [(f"l{n}", f"l{(n + 1) % 4}", 303) for n in range(4)]
    redirects += [
        (
            f"r{dice.randrange(40)}",
            _biased_choice(dice, f"r{dice.randrange(45)}", None, "", "c30"),
            _biased_choice(dice, 301, None, 308),
        )
        for _ in range(70)
    ]
    return [
        {
            "check_id": n,
            "url": url,
            "moved_to": target_url,
            "status": status,
            "seen_at": b.timestamp_at(_DAYS[0], dice.randrange(2)),
        }
        for n, (url, target_url, status) in enumerate(redirects)
    ]
