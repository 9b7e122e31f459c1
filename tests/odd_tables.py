"""Small edge-case tables: low cardinality, many nulls, ties, duplicates and heavy skew on one user.

All people, keys and malformed values are synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from tests.plain_readers import sha256

SEARCH = "/query"
LOOKUP = "/record/{canonical_key}"

# DST starts on this day in the test session's time zone: clocks skip from 02:00 to 03:00.
START_TIME = datetime(2025, 3, 9, 1, 50)

NAMES = [
    "ra",
    "rae_",
    "ra%",
    "a\\b",
    "a\nb",
    "📇a",
    "📇",
    "a.b",
    "zoë",
    "zoe",
    "ann",
    "nan",
    "",
]
EMAILS = ["a@postbox.example", "b@postbox.example", "a@@x", "a..b@x", "@x", "none", ""]
PHONES = ["0000000000", "0123456789", "01234567890", "123", "０１２３４５６７８９", ""]
DATES = [
    "1900-01-01",
    "2024-02-29",
    "2023-02-29",
    "1900-1-1",
    " 1900-01-01",
    "1900-01-01\n",
    "",
]
SEARCH_TERMS = [
    None,
    "",
    "a",
    "ra",
    "%",
    "___",
    "a_b",
    "\\%",
    "\\_",
    "a\\",
    "\\\\",
    "📇_",
    "_a",
    "a.b",
    "RA",
]
RECORD_KEYS = [sha256(str(number)) for number in range(12)]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    choice = rng.choice

    def random_ts():
        seconds = choice(
            [0, 1, 59, 60, 599, 600, 1800, 2399, 2400, 4200, 86400 * 29, 86400 * 30]
        )
        return START_TIME + timedelta(seconds=seconds, microseconds=choice([0, 0, 1]))

    def random_dirty_value(values):
        value = choice(values)
        return choice(
            [
                value,
                value,
                value.upper(),
                f" {value} ",
                f"{value}\t",
                f"\x1f\xa0{value}",
                None,
            ]
        )

    def random_user_id():
        return choice([1, 1, 1, None, *range(1, 11)])

    def random_email():
        return choice(
            [
                None,
                "",
                "U1",
                "x" * 255,
                "x" * 256,
                "u1",
                *(f"u{n}" for n in range(1, 14)),
            ]
        )

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 4) + rows[:1] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    def random_query_params():
        params = {
            "limit": choice(
                [1, 100, 101, 5000, 0, -1, 100.0, "100", True, None, 10**19]
            ),
            "name_like": choice([*SEARCH_TERMS, 7, ["a"]]),
            "email_like": choice(SEARCH_TERMS),
            "key": choice([*RECORD_KEYS, "", 7, None, {"key": "x"}]),
        }
        text = json.dumps(dict(rng.sample(list(params.items()), 3)))
        return choice(
            [text] * 6 + [None, "", "null", "{}", text[:-1], f"{text} x", f"[{text}]"]
        )

    def random_int():
        return choice([None, 0, 1, 2, 10, 1000])

    def random_endpoint():
        return choice([SEARCH, SEARCH, SEARCH, LOOKUP, LOOKUP, "/Query"])

    def random_api_key():
        return choice(
            [None, "", "guess", "k1 ", "k1", "k1", "k1", *(f"k{n}" for n in range(12))]
        )

    def random_person():
        return (
            choice(NAMES),
            "",
            choice(NAMES[-2:]),
            choice(EMAILS),
            choice(PHONES[:2]),
            choice(DATES),
        )

    ingest_times = [datetime(2025, 1, day, tzinfo=UTC) for day in (1, 2)]
    request_types = [
        "signup",
        "signup",
        "topup",
        "topup",
        "promote",
        "set_balance",
        "list_keys",
        "other",
    ]
    return {
        "users": [
            (n, "n", f"u{n}", n == 2, choice([None, START_TIME, random_ts()]))
            for n in range(1, 9)
        ],
        "api_keys": [(n + 50, n or None, sha256(f"k{n}"), None) for n in range(12)]
        + [(70, 4, sha256("k5"), None)],
        "credits": list(
            zip([1, 2, 3, 4, 5, 10], [40, None, 0, -5, 2**31, 7], [START_TIME] * 6)
        ),
        "master_records": add_duplicates(
            [
                (
                    choice(RECORD_KEYS[:9]),
                    *random_person(),
                    choice(ingest_times),
                    choice("ab"),
                    "",
                )
                for _ in range(90)
            ]
        ),
        "contact_feed": add_duplicates(
            [
                (n, choice("abcé"), None)
                + tuple(
                    map(
                        random_dirty_value,
                        (NAMES, EMAILS, PHONES, DATES, "ab", "ab", NAMES),
                    )
                )
                for n in range(-3, 150)
            ]
        ),
        "usage_logs": [
            (
                n,
                random_user_id(),
                choice([random_endpoint(), random_endpoint(), None]),
                random_query_params(),
            )
            + (
                random_int(),
                random_int(),
                random_int(),
                choice([None, random_ts(), random_ts(), random_ts()]),
            )
            for n in range(900)
        ],
        "api_requests": add_duplicates(
            [
                (n, random_ts(), random_api_key(), random_endpoint())
                + (
                    choice([None, 1, 3, 101, 2**31 - 1, 0]),
                    choice([None, 0, 2, 50, 2**31 - 1, -1]),
                )
                + (choice(SEARCH_TERMS), choice([None, None, "@%.", "x"]))
                + (choice([None, *RECORD_KEYS]), random_int())
                for n in range(500)
            ]
        ),
        "account_requests": add_duplicates(
            [
                (
                    n,
                    random_ts(),
                    "delete" if n % 30 == 0 else choice(request_types),
                    random_email(),
                    random_user_id(),
                )
                + (
                    choice([None, "", "n", "📇" * 255, "n" * 256]),
                    choice([None, "", sha256(f"k{n}")]),
                )
                + (choice([None, 0, -7, 3, 20]),)
                for n in range(1, 240)
            ]
        ),
    }
