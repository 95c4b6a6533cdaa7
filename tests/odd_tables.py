"""Generate a small test dataset consisting mostly of edge cases.

All data is synthetic, including the credentials in URLs and the deliberately corrupted text.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from urllib.parse import unquote

from tests.support import write_table

EDGE_CASE_URLS = [
    "https://www.example.com/a/b?x=1&y=2#top",
    "http://192.168.0.1/login",
    "http://192.168.0.1:8080/",
    "192.168.0.1/a",
    "http://192.168.0.01/",
    "http://[::1]/",
    "http://::1/",
    "https://2001:db8::1.2.3.4/x",
    "http://[broken/]x",
    "http://user:pw@a-b.c.example.co.uk/",
    "http://a@b:c@example.com:80/",
    "http://example.com/?MONKEY=1&&b& &\u3000",
    "http://example.com/?#",
    "http://example.com#a?b=c",
    "https://bit.ly/x",
    "https://BIT.LY/x",
    "HTTPS://Example.COM./LOGIN",
    "http://example.com/a///b/",
    "http://example.com/a;p/b;q;r",
    "mailto:a;b@example.com",
    "http://example.com/a%3Fu=http%3A%2F%2Fb%23c",
    "http://example.com/a+b%zz%2541%",
    "http://example.com/a%20",
    "%20",
    "%0Ahttp://exa%09mple.com/a%0D%0Ab%0Dc",
    "http://example.com/%00%E2%82%ED%A0%80%F0%9F%8E%A3%C0%AF",
    "http://example.com/caf%C3%A9_%D9%A3²①e\u0301",
    'http://example.com/"quoted",\\back\\"slash\\',
    "http://a_b.example.com/a b",
    "http://a.b.invalid/",
    "http://x.github.io/",
    "http://a.b.c.ck/",
    "http://c.ck/",
    "http://ck/",
    "http://a.www.ck/",
    "http://.a..com/",
    "http://co.uk/",
    "http://ПРИМЕР.РФ/страница",
    "//example.com/x",
    "http:/example.com",
    "http:///path",
    "#only-a-fragment",
    "null",
    "url",
    "http://example.com/" + "ab1-/" * 1600,
]
BLANK_OR_PADDED_URLS = [
    None,
    "",
    " ",
    "\t\u00a0",
    "\u3000https://bit.ly/x\u2003",
    "\r\nhttp://c.ck/ \x1c",
]

HOST_RULES = [
    *(
        (suffix, "public")
        for suffix in (
            "com",
            "uk",
            "co.uk",
            "ly",
            "io",
            "*.ck",
            "!www.ck",
            "рф",
            "o'dd${x}\\",
        )
    ),
    ("github.io", "private"),
    ("bit.ly", "shortener"),
]

START_TIME = datetime(2025, 10, 26, 0, 30, tzinfo=UTC)

_FEED_TIMES = [
    "26-10-2025 00:30:00 UTC",
    "26-10-2025 01:30:00UTC",
    " 1-7-2025 2:3:4  UTC ",
    "26-10-2025 00:25:00",
    "09-03-2025 01:30:00 UTC",
    "31-09-2025 10:00:00 UTC",
    "26-10-2025 24:00:00 UTC",
    "26-10-2025 00:00:60 UTC",
    "2025-10-26T00:30:00Z",
    "",
    None,
]
_LOG_TIMES = ["26/10/25 02:30:00", " 01/10/25 00:00:00 ", "n/a", "", None]
_LABELS = [
    "0",
    "1",
    "0",
    "1",
    "1.0",
    "+1",
    " 00",
    "-0",
    "1e0",
    ".0",
    "2",
    "1d",
    "0x1",
    "NaN",
    "phishing",
    "",
    None,
]
_MALFORMED_BODIES = [
    None,
    "",
    "null",
    "7",
    '"text"',
    "[",
    '[{"url": "a"}',
    "[] more",
    "{} {}",
    "[{'url': 'a'}]",
    "<p>",
]
_MODEL_OUTPUTS = [
    ([0.5, 0.5], None),
    ([0.9, 0.1], -3.0),
    ([0.2, 0.8], None),
    ([0.5], None),
    ([0.75], None),
    ([float("nan"), 0.1], 2.0),
    ([None, 0.1], 0.0),
    ([0.1, 0.2, 0.7], -0.0),
    ([], -1e300),
    (None, float("inf")),
    (None, float("nan")),
    (None, None),
]


def write_edge_case_tables(output_dir: Path) -> str:
    """Write all tables to a directory and return its path."""
    choice = random.Random(7).choice
    urls = EDGE_CASE_URLS + BLANK_OR_PADDED_URLS
    pages = [url for url in urls if url is not None] + [
        f"https://big.example.com/{n}" for n in range(12)
    ]
    decoded_urls = [url and unquote(url) for url in urls]

    def make_match(url):
        return choice(
            [
                {
                    "threatType": choice(["MALWARE", None]),
                    "threat": {"url": url},
                    "more": [1.5],
                },
                {"threat": None},
            ]
        )

    def make_record():
        record = {
            "url": choice(urls[:4] + urls),
            "discover_time": choice(_LOG_TIMES),
            "pulled_time": choice(_LOG_TIMES),
        }
        return choice(
            [
                record,
                record,
                {"url": urls[0]},
                {"url": 5},
                {"URL": "a"},
                [record],
                json.dumps(record),
                None,
            ]
        )

    def make_response():
        matches = [
            choice([make_match(choice(urls)), make_match(urls[0]), "text", None])
            for _ in range(choice(range(6)))
        ]
        return choice(
            [{"matches": matches}] * 5
            + [{}, {"matches": "[]"}, {"error": None, "matches": matches}]
        )

    def make_url_batch():
        return [urls[0], *(choice(urls) for _ in range(9))]

    def add_metadata(bodies):
        return [
            (3 * n, START_TIME + timedelta(minutes=choice(range(0, 200, 10))), body)
            for n, body in enumerate(bodies)
        ]

    entries = [
        (
            url,
            choice(_FEED_TIMES),
            choice(["Bank", " bank", 'A "B", C', "NA", "", None]),
            "::1",
        )
        for url in urls
    ]
    posts = add_metadata(
        [
            json.dumps([make_record() for _ in range(choice(range(12)))])
            for _ in range(25)
        ]
        + _MALFORMED_BODIES
    )
    tables = {
        "labelled_urls": [
            (5 * n, url, choice(_LABELS)) for n, url in enumerate(urls * 4)
        ],
        "evaluation_urls": [
            (n - 3, url, choice([0, 0, 1, 1, 1, 2])) for n, url in enumerate(urls * 2)
        ],
        "lookup_requests": [
            (900 - n, choice(urls), choice(_LOG_TIMES), choice(_LOG_TIMES))
            for n in range(700)
        ],
        "external_predictions": [
            (n, choice(decoded_urls), choice([0, 0, 1, 1, -1, None]))
            for n in range(150)
        ],
        "threat_entries": [
            (99 - n, choice(urls), choice([json.dumps(make_match("a")), "{broken"]))
            for n in range(40)
        ],
        "crawl_pages": [
            (
                choice(pages),
                choice([date(2025, 10, 1)] * 3 + [date(2025, 9, 1)]),
                choice(["desktop", "desktop", "mobile"]),
                choice([1_000, 1_000, 5_000, 1_000_000, 1_000_001, None]),
                choice([True, False, False, None]),
                "https://example.com/",
            )
            for _ in range(900)
        ]
        + [
            (
                "https://example.com/",
                date(2025, 8, 1),
                "mobile",
                None,
                True,
                "https://example.com/",
            )
        ],
        "feed_snapshots": [
            (
                snapshot_id,
                START_TIME
                + timedelta(
                    minutes=10 * (snapshot_id - 4), microseconds=choice([0, 0, 999_999])
                ),
                *choice(entries),
            )
            for snapshot_id in (3, 4, 5, 7, 8, 9, 10, 11)
            for _ in range(60)
        ],
        "ingest_posts": posts + posts[::4],
        "lookup_responses": add_metadata(
            [json.dumps(make_response(), indent=choice([None, 2])) for _ in range(60)]
            + _MALFORMED_BODIES
        ),
        "model_outputs": [
            (
                choice(range(60)),
                choice(["a", "b"]),
                choice(["evaluation", "evaluation", "test"]),
                choice([0, 1, 1, 2]),
                *output,
            )
            for output in _MODEL_OUTPUTS * 60
        ]
        + [(1, "lonely", "test", 1, [0.3], None)],
        "lookup_batches": [
            (
                3 * n,
                START_TIME + timedelta(minutes=n),
                choice([None, [], *(make_url_batch() for _ in range(8))]),
            )
            for n in range(5, 80)
        ],
        "host_rules": HOST_RULES,
        "net_weights": [],
    }
    for table_name, rows in tables.items():
        write_table(output_dir / f"{table_name}.parquet", table_name, rows)
    return str(output_dir)
