"""Tests for URL blocklists and allowlists. All hosts and list entries are synthetic."""

from datetime import datetime
from random import Random

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    create_df,
    create_session_with_conf,
)
from tillhouse.llm.url_lists import (
    ENTRIES_SCHEMA,
    flag_blocked_captures,
    validity_intervals,
)

CAPTURES_SCHEMA = (
    "page_id long, url string, fetched_at timestamp_ntz, blocked string, pattern string"
)
ACTIONS = ["remove", "allow", "block"]


def day(day_of_month: int | None) -> datetime | None:
    return day_of_month and datetime(2024, 1, day_of_month)


def create_entries_df(spark, rows: list[tuple]):
    return create_df(
        spark, ENTRIES_SCHEMA, [(*row[:3], day(row[3]), day(row[4])) for row in rows]
    )


def verdict(url: str, fetch_day: int, entries: list[tuple]) -> tuple:
    """Compute the expected blocking decision by replaying all list entries up to the fetch day."""
    host, _, path = url.partition("/")
    state = {}
    for list_name, pattern, action, effective_day, expiry_day in sorted(
        entries, key=lambda row: (row[3], ACTIONS.index(row[2]), row[4] or 99)
    ):
        if effective_day <= fetch_day:
            state[list_name, pattern] = (
                action if fetch_day < (expiry_day or 99) else "remove"
            )
    active_matches = [
        (pattern.count("."), pattern.count("/"), action, list_name, pattern)
        for (list_name, pattern), action in state.items()
        for pattern_host, slash, pattern_path in [pattern.partition("/")]
        if action != "remove"
        and f".{host}".endswith(f".{pattern_host}")
        and f"/{path}/".startswith(f"{slash}{pattern_path}/")
    ]
    best_match = max(active_matches)[2:] if active_matches else (None, None, None)
    return best_match[0] == "block", len(active_matches), *best_match


def test_entries_become_disjoint_intervals(spark):
    entries = [
        *[("spam", "A.test", "block", 1, None)] * 2,
        ("spam", "*.a.test.", "remove", 5, None),
        ("spam", "https://a.test/", "BLOCK", 8, 20),
        ("spam", "a.test", "remove", 8, None),
        ("spam", "a.test", "allow", 10, None),
        (None, "b.test/x/", "block", 2, 4),
        ("spam", "c.test", "block", 6, 6),
        ("spam", "c.test", "block", None, None),
        ("spam", "c.test", None, 1, None),
        ("spam", None, "block", 1, None),
        ("spam", "", "block", 1, None),
    ]
    assert_same_rows(
        validity_intervals(create_entries_df(spark, entries)),
        [
            ("spam", "a.test", "block", day(1), day(5)),
            ("spam", "a.test", "block", day(8), day(10)),
            ("spam", "a.test", "allow", day(10), None),
            (None, "b.test/x", "block", day(2), day(4)),
        ],
    )


def test_skewed_hosts_match_reference_implementation(spark):
    rng = Random(1)
    session = create_session_with_conf(spark, LARGE_DATA_CONF)

    def random_url() -> str:
        host = rng.choice(
            ["hot.test"] * 4 + ["www.hot.test", "shot.test", "a.b.cold.test"]
        )
        return host + rng.choice(["", "", "/news", "/newsletter", "/news/today"])

    entries = [
        (
            rng.choice("xy"),
            random_url(),
            rng.choice(ACTIONS),
            rng.randint(2, 28),
            expiry_day,
        )
        for expiry_day in [None] * 60 + list(range(1, 30))
    ]
    fetches = [(page_id, random_url(), rng.randint(1, 30)) for page_id in range(500)]
    captures_df = create_df(
        session,
        CAPTURES_SCHEMA,
        [
            (page_id, f"http://{url}?q=/", day(fetch_day))
            for page_id, url, fetch_day in fetches
        ],
    )
    flagged_df = flag_blocked_captures(captures_df, create_entries_df(session, entries))
    assert_same_rows(
        flagged_df.select(
            "page_id", "blocked", "n_active", "action", "list_name", "pattern"
        ),
        [
            (page_id, *verdict(url, fetch_day, entries))
            for page_id, url, fetch_day in fetches
        ],
    )


def test_edge_case_captures(spark):
    blocked_by_url = {
        "HTTPS://user:word@WWW.A.Test.:8080/x#y": True,
        "a.test": True,
        "http://" + "sub." * 20_000 + "a.test" + "/deep" * 20_000: True,
        "http://[::1]:80/admin/": True,
        "http://a.test@b.test/a.test": False,
        "not a url %%": False,
        "": False,
        None: False,
    }
    rows = [
        (None, url, day(2), "clashing", "clashing") for url in blocked_by_url
    ] * 2 + [(1, "a.test", None)]
    entries_df = create_entries_df(
        spark, [(None, "a.test", "block", 2, 3), ("x", "[::1]/admin", "block", 1, 9)]
    )
    flagged_df = flag_blocked_captures(
        create_df(spark, CAPTURES_SCHEMA, rows), entries_df
    ).select("url", "blocked")
    assert_same_rows(
        flagged_df,
        [*blocked_by_url.items(), *blocked_by_url.items(), ("a.test", False)],
    )


def test_handles_empty_captures_or_entries(spark):
    entries_df = create_entries_df(spark, [("x", "a.test", "block", 1, None)])
    assert (
        flag_blocked_captures(create_df(spark, CAPTURES_SCHEMA, []), entries_df).count()
        == 0
    )
    flagged_df = flag_blocked_captures(
        create_df(spark, CAPTURES_SCHEMA, [(1, "a.test", day(1))]),
        create_entries_df(spark, []),
    )
    assert_same_rows(
        flagged_df.select("page_id", "blocked", "n_active"), [(1, False, 0)]
    )
